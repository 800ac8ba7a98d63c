"""Business constants shared by the cleaning rules, derivations and analyses.

These are the business rules of the farm dataset: calendar span, the storefront and support cutover day,
canonical channel labels, season months, segment bands, alert thresholds and the valid ranges of each
sensor measure. Functions take them as default parameters so callers can override any of them.
"""

import datetime as _dt

# Business calendar span and the day the storefront change and the support process fix took effect.
CALENDAR_START = _dt.date(2025, 1, 1)
CALENDAR_END = _dt.date(2026, 4, 30)
CUTOVER = _dt.date(2025, 12, 1)

# Period labels: storefront (traffic) change and support process change.
UX_PERIODS = ("Pre-UX Overhaul", "Post-UX Overhaul")
SUPPORT_PERIODS = ("Pre-Process Fix", "Post-Process Fix")

# Canonical spelling of the seven web traffic channels.
TRAFFIC_CHANNELS = (
    "Organic Search",
    "Social Ads",
    "Direct",
    "Partner/NGO Referral",
    "SMS Campaign",
    "YouTube",
    "Search Ads",
)

# Farming seasons by calendar month: November-February, March-June, July-October.
SEASONS = (
    ("Rabi (Winter)", (11, 12, 1, 2)),
    ("Kharif-1 (Pre-Monsoon/Boro)", (3, 4, 5, 6)),
    ("Kharif-2 (Monsoon/Aman)", (7, 8, 9, 10)),
)

# Farm-size segments: below 2 acres, 2 to 5 acres inclusive, above 5 acres.
SEGMENT_SMALL = "Smallholder (<2 acre)"
SEGMENT_MEDIUM = "Medium (2-5 acre)"
SEGMENT_LARGE = "Large (>5 acre)"
SEGMENT_EDGES = (2.0, 5.0)

# Weekend days of the business calendar.
WEEKEND_DAYS = ("Friday", "Saturday")

# Category of the entry-level sensor, which never counts as a customer's deployed device.
ENTRY_LEVEL_CATEGORY = "Entry IoT Sensor"

# Sensor list item that marks nitrogen, phosphorus and potassium sensors.
NPK_SENSOR = "NPK"

# Alert labels, checked in this order; the first rule that holds wins.
ALERT_NONE = "None"
ALERT_LOW_BATTERY = "Low Battery"
ALERT_PH = "Soil pH Out of Range"
ALERT_MOISTURE = "Moisture Stress"
LOW_BATTERY_BELOW = 15.0
PH_RANGE = (5.2, 7.8)
MOISTURE_RANGE = (15.0, 85.0)

# Valid range and stored decimal places of each sensor measure: column -> (low, high, places).
READING_BOUNDS = {
    "soil_moisture_pct": (5.0, 95.0, 1),
    "soil_ph": (4.2, 8.5, 2),
    "nitrogen_ppm": (5.0, 100.0, 1),
    "phosphorus_ppm": (5.0, 80.0, 1),
    "potassium_ppm": (5.0, 90.0, 1),
    "soil_temp_c": (12.0, 40.0, 1),
    "air_humidity_pct": (25.0, 98.0, 1),
    "battery_pct": (5.0, 100.0, 1),
}
NUTRIENT_COLUMNS = ("nitrogen_ppm", "phosphorus_ppm", "potassium_ppm")

# Support ticket status that counts as resolved.
STATUS_RESOLVED = "Resolved"

# Layouts accepted for raw order dates, tried in this order: ISO date, ISO date and time (the time is
# dropped), day-first with optional leading zeros. Each comes with the text shape it can parse.
ORDER_DATE_FORMATS = (
    ("yyyy-MM-dd", r"^\d{4}-\d{2}-\d{2}$"),
    ("yyyy-MM-dd HH:mm:ss", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
    ("d/M/yyyy", r"^\d{1,2}/\d{1,2}/\d{4}$"),
)

# Placeholder texts that raw exports use for a missing value.
NULL_TOKENS = ("N/A", "")
