"""Row-level business rules applied to whole tables: labels, bands, amount checks, sensor rules, keys,
the device registry and its reading schedule, and approximate aggregates for very large inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens import constants as K
from agrolens.functions.dates import utc_date, year_month
from agrolens.operators.derive import (
    alert_type_of,
    band_of,
    clip_values,
    expand_schedule,
    flatten_list,
    has_sensor,
    mask_unsupported,
    period_of,
    season_of,
    net_amount,
)
from agrolens.operators.cleaning import drop_duplicate_rows
from agrolens.operators.joins import join_calendar, unique_lookup
from agrolens.operators.windows import assign_keys, first_qualifying
from agrolens.plans.star import Star, customer_keys, unique_readings
from agrolens.sources.tables import Tables
from agrolens.workspace import output_dir


def label_season(spark: SparkSession, base: str) -> DataFrame:
    """Farming season of every sensor reading, by the UTC date of its measurement."""
    r = unique_readings(Tables(spark, base).sensor_readings, ["reading_id", "reading_ts"]).withColumn("date", utc_date("reading_ts"))
    return r.select("reading_id", "date", season_of("date").alias("agri_season"))


def label_period(spark: SparkSession, base: str) -> DataFrame:
    """Before or after the support process change for every ticket (the cutover day is after)."""
    t = Tables(spark, base).help_tickets
    return t.select("ticket_id", "date", period_of("date", K.CUTOVER, K.SUPPORT_PERIODS).alias("period"))


def farm_size_bands(spark: SparkSession, base: str) -> DataFrame:
    """Farm-size segment of every customer; 2 and 5 acres are medium."""
    f = Tables(spark, base).farmers
    return f.select("customer_id", "farm_size_acres", band_of("farm_size_acres").alias("customer_segment"))


def order_amount_check(spark: SparkSession, base: str) -> DataFrame:
    """Recompute each order's net amount exactly and flag recorded totals that disagree."""
    o = Tables(spark, base).device_orders
    net = net_amount("quantity", "unit_price_bdt", "discount_pct")
    return o.select("order_id", net.alias("net_amount_bdt"), "total_amount_bdt").withColumn(
        "matches", F.col("net_amount_bdt") == F.col("total_amount_bdt")
    )


def clip_readings(spark: SparkSession, base: str) -> DataFrame:
    """Every sensor measure clamped to its valid range and rounded half to even to its stored places."""
    r = clip_values(unique_readings(Tables(spark, base).sensor_readings, ["reading_id", *K.READING_BOUNDS]))
    return r.select("reading_id", *K.READING_BOUNDS.keys())


def mask_unsupported_nutrients(spark: SparkSession, base: str) -> DataFrame:
    """Nutrient readings blanked for devices whose model has no nutrient sensor (or an unknown model)."""
    t = Tables(spark, base)
    caps = unique_lookup(t.device_models.select("product_id", has_sensor("sensors_included").alias("_npk")), ["product_id"], ["_npk"])
    r = unique_readings(t.sensor_readings, ["reading_id", "product_id", *K.NUTRIENT_COLUMNS]).join(F.broadcast(caps), "product_id", "left")
    return mask_unsupported(r, F.col("_npk")).select("reading_id", "product_id", *K.NUTRIENT_COLUMNS)


def classify_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alert type of every raw reading by ordered threshold rules on unrounded values."""
    r = unique_readings(Tables(spark, base).sensor_readings, ["reading_id", "battery_pct", "soil_ph", "soil_moisture_pct"])
    t = alert_type_of()
    return r.select("reading_id", (t != F.lit(K.ALERT_NONE)).alias("alert_flag"), t.alias("alert_type"))


def model_sensor_list(spark: SparkSession, base: str) -> DataFrame:
    """One row per sensor listed for each device model, with its position in the list."""
    m = Tables(spark, base).device_models
    return flatten_list(m, "sensors_included", ["product_id", "device_model"], item="sensor")


def traffic_calendar_join(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned traffic with calendar period, month and season; dates outside the calendar are dropped."""
    s = Star(spark, base)
    t = join_calendar(s.traffic_with("traffic_id", "date", "sessions", "conversions"), s.calendar, "inner",
                      ["period_flag", "year_month", "agri_season"])
    return t.select("traffic_id", "date", "sessions", "conversions", "period_flag", "year_month", "agri_season")


def customer_key_lookup(spark: SparkSession, base: str) -> DataFrame:
    """District and division ids of cleaned customers, looked up by their natural names."""
    s = Star(spark, base)
    keyed = customer_keys(s.customers, s.raw.district_ref, s.raw.division_ref)
    return keyed.select("customer_id", "district_name", "division_name", "district_id", "division_id")


def device_registry_of(sales: DataFrame, models: DataFrame) -> DataFrame:
    """Each customer's earliest dated purchase of a model that is not entry level (ties: smaller order_id)."""
    eligible = models.filter(F.col("category") != K.ENTRY_LEVEL_CATEGORY).select("product_id").distinct()
    orders = sales.filter(F.col("date").isNotNull()).join(F.broadcast(eligible), "product_id", "left_semi")
    return first_qualifying(orders, "customer_id", ["date", "order_id"], ["order_id", "date", "product_id", "device_model"])


def device_registry(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's one deployed device: the earliest purchase of a model above entry level."""
    s = Star(spark, base)
    return device_registry_of(s.sales, s.raw.device_models)


def reading_schedule(spark: SparkSession, base: str) -> DataFrame:
    """Expected weekly reading dates of every deployed device, from its purchase to the calendar end."""
    reg = device_registry(spark, base)
    return expand_schedule(reg, "date", K.CALENDAR_END, 7).select("customer_id", "order_id", "week", "reading_date")


def order_key_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Gapless sequence numbers and ``ORD``-prefixed keys for cleaned orders in date order (undated last)."""
    sales = Star(spark, base).sales.select("order_id", "date")
    order = [F.col("date").asc_nulls_last(), F.col("order_id").asc_nulls_last()]
    staging = output_dir(spark, base, "order_key_assignment") + "/numbered"
    keyed = assign_keys(sales, order, prefix="ORD", width=5, seq_col="seq", key_col="order_key", staging_path=staging)
    return keyed.select("order_id", "seq", "order_key")


def approx_active_devices(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Distinct reporting devices per month and division by HyperLogLog++ (fixed-size sketch per group)."""
    r = Star(spark, base).readings_with("date", "division_name", "device_id")
    return r.groupBy(year_month("date").alias("year_month"), "division_name").agg(
        F.approx_count_distinct("device_id", rsd).alias("active_devices"), F.count("*").alias("readings")
    )


def approx_division_medians(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Per-division medians of bounce rate and duration by a quantile sketch (rank error 1/accuracy)."""
    needed = ["traffic_id", "division_name", "bounce_rate_pct", "avg_session_duration_sec"]
    t = drop_duplicate_rows(Tables(spark, base).traffic_export.select(*needed))
    return t.groupBy("division_name").agg(
        F.percentile_approx("bounce_rate_pct", 0.5, accuracy).alias("bounce_median"),
        F.percentile_approx("avg_session_duration_sec", 0.5, accuracy).alias("duration_median"),
        F.count("bounce_rate_pct").alias("n_bounce"),
        F.count("avg_session_duration_sec").alias("n_duration"),
    )
