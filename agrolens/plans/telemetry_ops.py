"""Running the sensor fleet: reporting gaps, late arrivals, batteries, alerts by type, and badly calibrated sensors.

Missed reporting weeks, falling batteries and odd soil values point at devices to visit; the arrival delay of
readings is what the stream's lateness allowance must cover.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolens import constants as K
from agrolens.functions.dates import date_lit, utc_date, year_month
from agrolens.functions.numeric import pct
from agrolens.operators.derive import classify_alerts
from agrolens.operators.joins import drill_across
from agrolens.plans.derivations import device_registry_of
from agrolens.plans.star import Star, curate_readings, unique_readings
from agrolens.sources.files import read_written, write_table
from agrolens.workspace import output_dir


def reporting_gaps_of(registry: DataFrame, readings: DataFrame, end=K.CALENDAR_END) -> DataFrame:
    """Per deployed device: expected weekly reports up to ``end``, weeks that had a reading, and misses.

    Week w covers the 7 days from purchase date + 7w; the expected weeks follow the reading schedule
    (at least one, none if the purchase is after ``end``). Readings are first reduced to distinct
    (customer, day) pairs, so a customer whose station reports every few minutes weighs no more than
    others, and only then joined to the one-row-per-customer registry.
    """
    end_lit = date_lit(end)
    expected = F.when(F.col("date") > end_lit, F.lit(0)).otherwise(
        F.greatest(F.lit(1), F.floor(F.datediff(end_lit, F.col("date")) / F.lit(7)).cast("int"))
    )
    reg = registry.select("customer_id", "order_id", F.col("date").alias("start"), expected.alias("expected_weeks"))
    days = readings.filter(F.col("date").isNotNull()).select("customer_id", "date").distinct()
    week = F.floor(F.datediff(F.col("date"), F.col("start")) / F.lit(7)).cast("bigint")
    expected_week = F.when((F.col("week") >= 0) & (F.col("week") < F.col("expected_weeks")), F.col("week"))
    hits = (
        days.join(reg.select("customer_id", "start", "expected_weeks"), "customer_id")
        .withColumn("week", week).filter("week >= 0")
        .groupBy("customer_id").agg(F.count_distinct(expected_week).alias("weeks_reported"), F.max("date").alias("last_reading_date"))
    )
    out = reg.join(hits, "customer_id", "left")
    reported = F.coalesce(F.col("weeks_reported"), F.lit(0)).cast("bigint")
    return out.select(
        "customer_id", "order_id", "start", F.col("expected_weeks").cast("bigint"), reported.alias("weeks_reported"),
        (F.col("expected_weeks") - reported).cast("bigint").alias("missed_weeks"), "last_reading_date",
    ).withColumnRenamed("start", "purchase_date")


def device_reporting_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Weeks in which each deployed device sent no reading, between its purchase and the calendar end."""
    s = Star(spark, base)
    return reporting_gaps_of(device_registry_of(s.sales, s.raw.device_models), s.readings_with("customer_id", "date"))


def ingest_lateness_of(raw: DataFrame, late_after_hours: float = 24.0, accuracy: int = 10000) -> DataFrame:
    """Arrival delay of readings per measurement month: counts, share late, maximum and 99th percentile.

    The percentile is a quantile sketch (rank error 1/accuracy), so memory stays fixed per month.
    """
    r = unique_readings(raw, ["reading_id", "reading_ts", "ingest_ts"])
    delay = (F.unix_micros("ingest_ts") - F.unix_micros("reading_ts")) / F.lit(3_600_000_000.0)
    r = r.select(year_month(utc_date("reading_ts")).alias("year_month"), delay.alias("delay_hours"))
    g = r.groupBy("year_month").agg(
        F.count("*").alias("readings"),
        F.count_if(F.col("delay_hours") > late_after_hours).alias("late_readings"),
        F.max("delay_hours").alias("max_delay_hours"),
        F.percentile_approx("delay_hours", 0.99, accuracy).alias("p99_delay_hours"),
    )
    return g.withColumn("late_share_pct", F.col("late_readings") / F.col("readings") * F.lit(100.0))


def ingest_lateness(spark: SparkSession, base: str) -> DataFrame:
    """How late readings arrive after they were measured, per measurement month."""
    return ingest_lateness_of(Star(spark, base).raw.sensor_readings)


def battery_forecast_of(raw: DataFrame, low: float = K.LOW_BATTERY_BELOW, least_drain: float = 0.001) -> DataFrame:
    """Per device: how fast its battery drains, and in how many days from its latest reading it is down to ``low``.

    A least-squares line through all readings, computed as one aggregate per device, gives both. Days are NULL where the
    battery doesn't drain by at least ``least_drain`` a day, and 0 where the line is at or below ``low`` already.
    """
    readings = unique_readings(raw.where("battery_pct IS NOT NULL"), ["reading_id", "device_id", "reading_ts", "battery_pct"])
    # Counted from a day near the readings, so that squares keep their precision.
    days = (F.unix_micros("reading_ts") / F.lit(86_400_000_000.0)) - F.unix_date(date_lit(K.CALENDAR_START))
    fit = readings.withColumn("t", days).groupBy("device_id").agg(
        F.count("*").alias("readings"), F.max("reading_ts").alias("last"), F.max("t").alias("last_t"), F.min("t").alias("first_t"),
        F.avg("t").alias("mean_t"), F.avg("battery_pct").alias("mean_battery"), F.regr_slope("battery_pct", "t").alias("slope"),
    )
    slope = F.when(F.col("first_t") < F.col("last_t"), F.col("slope"))
    line = F.col("mean_battery") + slope * (F.col("last_t") - F.col("mean_t"))
    drain = F.col("drain_pct_per_day")
    until_low = F.when(line <= low, F.lit(0.0)).when(drain >= least_drain, (line - low) / drain)
    return fit.select("*", (-slope).alias("drain_pct_per_day")).select(
        "device_id", "readings", utc_date("last").alias("last_reading_date"), "drain_pct_per_day", F.when(drain.isNotNull(), until_low).alias("days_until_low")
    )


def battery_service_forecast(spark: SparkSession, base: str) -> DataFrame:
    """When each device's battery reaches the level of the low-battery alert, if it goes on draining as it has."""
    return battery_forecast_of(Star(spark, base).raw.sensor_readings)


def alert_types_of(readings: DataFrame) -> DataFrame:
    """Per division and alert type: alerting readings, their share of the division's alerts, and of all its readings."""
    types = readings.groupBy("division_name", "alert_type", "alert_flag").agg(F.count("*").alias("alert_readings"))
    division = Window.partitionBy("division_name")
    alerts = F.sum(F.when(F.col("alert_flag"), F.col("alert_readings"))).over(division)
    shares = types.select("*", pct("alert_readings", alerts).alias("share_of_alerts_pct"), pct("alert_readings", F.sum("alert_readings").over(division)).alias("alert_rate_pct"))
    return shares.where("alert_flag").drop("alert_flag")


def alert_types_by_division(spark: SparkSession, base: str) -> DataFrame:
    """Each division's device alerts broken down by alert type."""
    return alert_types_of(Star(spark, base).readings_with("division_name", "alert_flag", "alert_type"))


def calibration_of(readings: DataFrame) -> DataFrame:
    """Per device: its mean weekly soil pH beside the median of the other devices of its district in the same weeks.

    Leaving one of n sorted values out moves the median by one place at most. So the three values in the middle of a
    district's week are enough to give every device the median of all others, without comparing devices pairwise.
    """
    week = F.date_trunc("week", "date").alias("week")
    known = readings.where("soil_ph IS NOT NULL AND district_name IS NOT NULL")
    weekly = known.groupBy("device_id", "district_name", week).agg(F.avg("soil_ph").alias("ph"))
    group = Window.partitionBy("district_name", "week")
    ranked = weekly.select("*", F.row_number().over(group.orderBy("ph", "device_id")).alias("rank"), F.count("*").over(group).alias("n"))
    at = lambda place: F.max(F.when(F.col("rank") == place, F.col("ph"))).over(group)
    # With n values, the others' median lies at place n / 2 of them (n even), or between places (n - 1) / 2 and the next.
    low = F.floor(F.col("n") / 2)
    middle = ranked.where("n > 1").select("*", low.alias("low"), at(low).alias("v0"), at(low + 1).alias("v1"), at(low + 2).alias("v2"))
    other = lambda place, here, after: F.when(F.col("rank") > place, F.col(here)).otherwise(F.col(after))
    first, second = other(F.col("low"), "v0", "v1"), other(F.col("low") + 1, "v1", "v2")
    neighbour = F.when(F.col("n") % 2 == 0, first).otherwise((first + second) / 2)
    return middle.withColumn("neighbour", neighbour).groupBy("device_id").agg(
        F.count("*").alias("weeks_compared"), F.avg("ph").alias("mean_ph"), F.avg("neighbour").alias("neighbour_ph")
    )


def sensor_calibration_check(spark: SparkSession, base: str) -> DataFrame:
    """Each device's soil pH against that of its neighbours in the same weeks."""
    return calibration_of(Star(spark, base).readings_with("device_id", "district_name", "date", "soil_ph"))


def alert_episodes_of(readings: DataFrame) -> DataFrame:
    """Successive readings of a device with the same alert joined into episodes.

    ``readings`` holds each reading once (reading_id, device_id, reading_ts, alert_type). Runs of equal types are first
    found within each device's days, so that a station with very many readings is spread over as many tasks as it has
    days. Only the first and last run of a day can go on in a neighbouring one; these few are then joined per device.
    """
    within = Window.partitionBy("device_id", "day").orderBy("reading_ts", "reading_id")
    changed = lambda window: ~F.col("alert_type").eqNullSafe(F.lag("alert_type").over(window))
    days = readings.withColumn("day", utc_date("reading_ts"))
    numbered = days.withColumn("begins", changed(within)).withColumn("run", F.count_if("begins").over(within))
    runs = numbered.groupBy("device_id", "day", "run", "alert_type").agg(
        F.min(F.struct("reading_ts", "reading_id")).alias("first"), F.max("reading_ts").alias("last_alert_at"), F.count("*").alias("readings")
    )
    day = Window.partitionBy("device_id", "day").orderBy("run")
    runs = runs.select("*", F.lead("first.reading_ts").over(day).alias("ended_at"), ((F.col("run") == 1) | F.lead("run").over(day).isNull()).alias("edge"))

    across = Window.partitionBy("device_id").orderBy("day", "run")
    same_day = F.col("day").eqNullSafe(F.lag("day").over(across))
    edges = runs.where("edge").select("*", (same_day | changed(across)).alias("begins"), F.coalesce("ended_at", F.lead("first.reading_ts").over(across)).alias("next"))
    joined = edges.withColumn("episode", F.count_if("begins").over(across)).groupBy("device_id", "alert_type", "episode").agg(
        F.min("first").alias("first"), F.max("last_alert_at").alias("last_alert_at"), F.sum("readings").alias("readings"), F.max_by("next", F.struct("day", "run")).alias("ended_at")
    )
    columns = ["first.reading_id", "device_id", "alert_type", "first.reading_ts", "last_alert_at", "ended_at", "readings"]
    episodes = runs.where("NOT edge").select(*columns).unionByName(joined.select(*columns)).where(F.col("alert_type") != K.ALERT_NONE)
    return episodes.withColumnsRenamed({"reading_id": "first_reading_id", "reading_ts": "started_at"})


def alert_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Alerts as episodes with a beginning and an end, instead of single readings."""
    raw = Star(spark, base).raw.sensor_readings
    unique = unique_readings(raw, ["reading_id", "device_id", "reading_ts", "battery_pct", "soil_ph", "soil_moisture_pct"])
    return alert_episodes_of(classify_alerts(unique).select("reading_id", "device_id", "reading_ts", "alert_type"))


def add_to_months(published: str, new: DataFrame, staging: str) -> DataFrame:
    """Add to the readings published by month at ``published`` those of ``new`` that they lack; returns these.

    ``new`` has the published columns, year_month included, and each reading once. Only months that get readings are
    written again, each replaced as a whole; the files of the others stay. After a stop, the next run adds what is missing.
    """
    spark = new.sparkSession
    old = spark.read.schema(new.schema).parquet(published)
    write_table(new.join(old.select("reading_id", "year_month"), ["reading_id", "year_month"], "left_anti").select(new.columns), staging)
    added = spark.read.schema(new.schema).parquet(staging)
    months = [r.year_month for r in added.select("year_month").distinct().collect()]  # as many as the calendar has at most
    if months:
        merged = old.where(F.col("year_month").isin(months)).unionByName(added)
        merged.hint("rebalance", "year_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year_month").parquet(published)
    return added


#: Readings that arrived before this instant make up the first publication of the refresh job.
FIRST_PUBLICATION = "2026-03-16 00:00:00 UTC"


def published_readings_refresh(spark: SparkSession, base: str, first_until: str = FIRST_PUBLICATION) -> DataFrame:
    """Publish the readings of a first period by month, add all that arrived later, and report each month's change."""
    out, t = output_dir(spark, base, "published_readings"), Star(spark, base)
    curated = lambda feed: curate_readings(feed, t.raw.device_models, t.customers, t.raw.division_ref).withColumn("year_month", year_month("date"))
    arrived_before = F.col("ingest_ts") < F.lit(first_until).cast("timestamp")
    first = curated(t.raw.sensor_readings.where(arrived_before))
    write_table(first.hint("rebalance", "year_month"), f"{out}/readings", partition_by=["year_month"])
    write_table(spark.read.schema(first.schema).parquet(f"{out}/readings").groupBy("year_month").agg(F.count("*").alias("rows_before")), f"{out}/before")
    added = add_to_months(f"{out}/readings", curated(t.raw.sensor_readings.where(~arrived_before)), f"{out}/added")
    after = spark.read.schema(first.schema).parquet(f"{out}/readings").groupBy("year_month").agg(F.count("*").alias("rows_after"), F.count_if("alert_flag").alias("alert_readings"))
    counts = [read_written(spark, f"{out}/before"), added.groupBy("year_month").agg(F.count("*").alias("rows_added"))]
    return drill_across(after, counts, "year_month", fill={"rows_before": 0, "rows_added": 0}).select("year_month", "rows_before", "rows_added", "rows_after", "alert_readings")
