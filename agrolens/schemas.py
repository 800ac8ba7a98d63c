"""Declared schemas of the raw exports, reference tables and star tables.

Raw exports are read with these schemas rather than inferred ones, so a malformed file fails loudly and
column types never depend on the data that happens to be present.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, DT, B = StringType(), LongType(), DoubleType(), DateType(), BooleanType()

DIVISION_REF = _schema(
    ("division_id", S), ("division_name", S), ("latitude", D), ("longitude", D),
    ("agri_intensity", S), ("traffic_weight", D),
)
DISTRICT_REF = _schema(("district_id", S), ("district_name", S), ("division_id", S), ("division_name", S))
DEVICE_MODELS = _schema(
    ("product_id", S), ("device_model", S), ("category", S), ("unit_price_bdt", L), ("sensors_included", S),
)
STAKEHOLDER_LOG = _schema(
    ("area", S), ("stakeholder", S), ("current_state_gap", S), ("recommended_solution", S),
    ("priority", S), ("status", S), ("expected_impact", S),
)
FARMERS = _schema(
    ("customer_id", S), ("division_name", S), ("district_name", S), ("farm_size_acres", D),
    ("crop_type", S), ("signup_date", DT), ("acquisition_channel", S),
)
DEVICE_ORDERS = _schema(
    ("order_id", S), ("date", S), ("customer_id", S), ("division_id", S), ("division_name", S),
    ("district_name", S), ("product_id", S), ("device_model", S), ("channel", S), ("quantity", L),
    ("unit_price_bdt", L), ("discount_pct", L), ("total_amount_bdt", MONEY), ("payment_method", S),
)
SENSOR_READINGS = _schema(
    ("reading_id", L), ("device_id", S), ("customer_id", S), ("product_id", S),
    ("reading_ts", TimestampType()), ("ingest_ts", TimestampType()),
    ("soil_moisture_pct", D), ("soil_ph", D), ("nitrogen_ppm", D), ("phosphorus_ppm", D),
    ("potassium_ppm", D), ("soil_temp_c", D), ("air_humidity_pct", D), ("battery_pct", D),
)
TRAFFIC_EXPORT = _schema(
    ("traffic_id", L), ("date", DT), ("division_id", S), ("division_name", S), ("channel", S),
    ("device_category", S), ("sessions", L), ("new_users", L), ("total_users", L),
    ("bounce_rate_pct", D), ("avg_session_duration_sec", D), ("conversions", S), ("conversion_rate_pct", D),
)
HELP_TICKETS = _schema(
    ("ticket_id", S), ("date", DT), ("customer_id", S), ("division_id", S), ("division_name", S),
    ("category", S), ("channel", S), ("resolution_time_hrs", D), ("status", S), ("csat_score", L),
)
WORKBOOK_EXPORTS = _schema(("file_name", S), ("content", BinaryType()))

# Raw table name -> declared schema.
RAW_TABLES = {
    "division_ref": DIVISION_REF,
    "district_ref": DISTRICT_REF,
    "device_models": DEVICE_MODELS,
    "stakeholder_log": STAKEHOLDER_LOG,
    "farmers": FARMERS,
    "device_orders": DEVICE_ORDERS,
    "sensor_readings": SENSOR_READINGS,
    "traffic_export": TRAFFIC_EXPORT,
    "help_tickets": HELP_TICKETS,
    "workbook_exports": WORKBOOK_EXPORTS,
}

# Reference tables are fixed in size (a handful of divisions, districts and models), so joins may
# broadcast them without a runtime size check.
FIXED_SIZE_TABLES = frozenset({"division_ref", "district_ref", "device_models", "stakeholder_log"})
