"""Row-wise business derivations: calendar, labels, bands, amounts, clamps, masks, alerts, lists, schedules."""

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens import constants as K
from agrolens.functions.dates import date_lit, year_month
from agrolens.functions.numeric import clip
from agrolens.functions.text import split_list


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season_of(d, seasons=K.SEASONS) -> Column:
    m = F.month(_col(d))
    expr = None
    for label, months in seasons:
        expr = (F.when(m.isin(*months), label) if expr is None else expr.when(m.isin(*months), label))
    return expr


def period_of(d, cutover: _dt.date = K.CUTOVER, labels=K.UX_PERIODS) -> Column:
    """Pre label before the cutover day, post label on or after it, NULL for a NULL date."""
    x = _col(d)
    return F.when(x < date_lit(cutover), labels[0]).when(x >= date_lit(cutover), labels[1])


def build_calendar(
    spark: SparkSession,
    start: _dt.date = K.CALENDAR_START,
    end: _dt.date = K.CALENDAR_END,
    cutover: _dt.date = K.CUTOVER,
    weekend=K.WEEKEND_DAYS,
    periods=K.UX_PERIODS,
) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive with the calendar attributes of the star.

    The day range is generated with ``spark.range`` so long calendars are split across tasks.
    ``week`` is the ISO week while ``year`` is the calendar year, so never group by the pair.
    """
    n_days = max((end - start).days + 1, 0)
    d = F.date_add(date_lit(start), F.col("id").cast("int"))
    days = spark.range(0, n_days).select(d.alias("date"))
    return days.select(
        "date",
        F.year("date").cast("bigint").alias("year"),
        F.month("date").cast("bigint").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
        year_month("date").alias("year_month"),
        F.concat(F.lit("Q"), F.quarter("date").cast("string")).alias("quarter"),
        F.weekofyear("date").cast("bigint").alias("week"),
        F.date_format("date", "EEEE").alias("day_name"),
        F.date_format("date", "EEEE").isin(*weekend).alias("is_weekend"),
        season_of("date").alias("agri_season"),
        period_of("date", cutover, periods).alias("period_flag"),
    )


def label_season(df: DataFrame, date_col: str = "date", out: str = "agri_season", seasons=K.SEASONS) -> DataFrame:
    return df.withColumn(out, season_of(date_col, seasons))


def label_period(
    df: DataFrame, date_col: str = "date", cutover: _dt.date = K.CUTOVER, labels=K.UX_PERIODS, out: str = "period_flag"
) -> DataFrame:
    return df.withColumn(out, period_of(date_col, cutover, labels))


def band_of(x, edges=K.SEGMENT_EDGES, labels=(K.SEGMENT_SMALL, K.SEGMENT_MEDIUM, K.SEGMENT_LARGE)) -> Column:
    """Below the low edge, between the edges with both ends included, above the high edge."""
    v = _col(x)
    low, high = edges
    return F.when(v < low, labels[0]).when(v <= high, labels[1]).when(v > high, labels[2])


def band_values(df: DataFrame, col: str, out: str, edges=K.SEGMENT_EDGES, labels=None) -> DataFrame:
    labels = labels or (K.SEGMENT_SMALL, K.SEGMENT_MEDIUM, K.SEGMENT_LARGE)
    return df.withColumn(out, band_of(col, edges, labels))


def net_amount(qty, price, discount_pct) -> Column:
    """quantity x price x (1 - discount / 100) in exact decimals, rounded half away from zero to 2 places.

    NULL or negative quantities give NULL.
    """
    q = _col(qty)
    exact = (
        q.cast("decimal(20,4)")
        * _col(price).cast("decimal(20,0)")
        * (F.lit(100) - _col(discount_pct)).cast("decimal(10,0)")
        / F.lit(100).cast("decimal(10,0)")
    )
    return F.when(q >= 0, F.round(exact, 2).cast("decimal(18,2)"))


def clip_values(df: DataFrame, bounds=None, round_mode: str = "half_even") -> DataFrame:
    """Clamp each measure into its valid range and round it to its stored places; NULL stays NULL."""
    bounds = K.READING_BOUNDS if bounds is None else bounds
    rounder = F.bround if round_mode == "half_even" else F.round
    return df.withColumns({c: rounder(clip(c, lo, hi), places) for c, (lo, hi, places) in bounds.items()})


def has_sensor(sensors_col, sensor: str = K.NPK_SENSOR) -> Column:
    """True when a comma-separated sensor list names ``sensor`` exactly (case kept)."""
    return F.coalesce(F.array_contains(split_list(sensors_col), F.lit(sensor)), F.lit(False))


def mask_unsupported(df: DataFrame, capable, cols=K.NUTRIENT_COLUMNS) -> DataFrame:
    """Blank ``cols`` unless ``capable`` is true (a NULL capability blanks them too)."""
    flag = _col(capable)
    return df.withColumns({c: F.when(flag, F.col(c)) for c in cols})


def alert_type_of(
    battery="battery_pct",
    ph="soil_ph",
    moisture="soil_moisture_pct",
    low_battery=K.LOW_BATTERY_BELOW,
    ph_range=K.PH_RANGE,
    moisture_range=K.MOISTURE_RANGE,
) -> Column:
    """First rule that holds; a NULL measure satisfies none of its rule's tests."""
    b, p, m = _col(battery), _col(ph), _col(moisture)
    return (
        F.when(b < low_battery, K.ALERT_LOW_BATTERY)
        .when((p < ph_range[0]) | (p > ph_range[1]), K.ALERT_PH)
        .when((m < moisture_range[0]) | (m > moisture_range[1]), K.ALERT_MOISTURE)
        .otherwise(K.ALERT_NONE)
    )


def classify_alerts(df: DataFrame, **rules) -> DataFrame:
    t = alert_type_of(**rules)
    return df.withColumn("alert_type", t).withColumn("alert_flag", F.col("alert_type") != F.lit(K.ALERT_NONE))


def flatten_list(df: DataFrame, list_col: str, keys, item: str = "item", position: str = "position") -> DataFrame:
    """One row per item of a comma-separated list column, with its 1-based position."""
    exploded = df.select(*keys, F.posexplode(split_list(list_col)).alias("_pos", item))
    return exploded.select(*keys, (F.col("_pos") + 1).cast("int").alias(position), item)


def expand_schedule(
    df: DataFrame, start_col: str, end: _dt.date = K.CALENDAR_END, step_days: int = 7,
    step: str = "week", out: str = "reading_date",
) -> DataFrame:
    """Rows at start + step x w for w < max(1, floor(days(start, end) / step)), keeping those on or before end."""
    end_lit = date_lit(end)
    n = F.greatest(F.lit(1), F.floor(F.datediff(end_lit, F.col(start_col)) / F.lit(step_days)).cast("int"))
    rows = df.withColumn(step, F.explode(F.sequence(F.lit(0), n - 1)))
    rows = rows.withColumn(out, F.date_add(F.col(start_col), (F.col(step) * step_days).cast("int")))
    return rows.filter(F.col(out) <= end_lit).withColumn(step, F.col(step).cast("bigint"))


def filter_selection(df: DataFrame, col: str, value="All") -> DataFrame:
    """Keep one member of ``col``, or every row for ``All``."""
    return df if value == "All" else df.filter(F.col(col) == F.lit(value))
