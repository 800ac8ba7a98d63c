"""The star schema: customer dimension, curated readings fact, and loading, slicing and publishing the star."""

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens import constants as K
from agrolens.functions.dates import utc_date, year_month
from agrolens.functions.numeric import pct, rounded_mean
from agrolens.operators.derive import band_of, build_calendar, classify_alerts, clip_values, has_sensor, mask_unsupported
from agrolens.operators.joins import adaptive_skew_handling, attach_keys, denormalize, salted_lookup, single_row, slice_star
from agrolens.plans.cleaning_jobs import TRAFFIC_COLUMNS, clean_customers, clean_sales, clean_traffic
from agrolens.sources.catalog import load_tables
from agrolens.sources.files import read_written, write_table
from agrolens.sources.tables import Tables
from agrolens.workspace import output_dir

READING_COLUMNS = [
    "reading_id", "device_id", "customer_id", "date", "division_id", "division_name", "district_name",
    "device_model", "soil_moisture_pct", "soil_ph", "nitrogen_ppm", "phosphorus_ppm", "potassium_ppm",
    "soil_temp_c", "air_humidity_pct", "battery_pct", "alert_flag", "alert_type",
]


def customer_keys(customers: DataFrame, districts: DataFrame, divisions: DataFrame) -> DataFrame:
    """Attach district_id (by district and division name together) and division_id (by division name).

    Both references are fixed-size tables reduced to one row per key, so the lookups are broadcast and
    never change the row count.
    """
    keyed = attach_keys(customers, districts, ["district_name", "division_name"], ["district_id"], broadcast=True)
    return attach_keys(keyed, divisions, "division_name", ["division_id"], broadcast=True)


def customer_dimension_of(customers_clean: DataFrame, districts: DataFrame, divisions: DataFrame) -> DataFrame:
    with_segment = customers_clean.withColumn("customer_segment", band_of("farm_size_acres"))
    keyed = customer_keys(with_segment, districts, divisions)
    return keyed.select(
        "customer_id", "division_name", "district_name", "farm_size_acres", "customer_segment", "crop_type",
        "signup_date", "acquisition_channel", "district_id", "division_id",
    )


FEED_COLUMNS = [
    "reading_id", "device_id", "customer_id", "product_id", "reading_ts", "soil_moisture_pct", "soil_ph",
    "nitrogen_ppm", "phosphorus_ppm", "potassium_ppm", "soil_temp_c", "air_humidity_pct", "battery_pct",
]


def unique_readings(raw: DataFrame, cols=None) -> DataFrame:
    """One row per reading_id. The feed's rows that share a reading_id are exact copies (resends), so
    a distinct over the needed columns keeps each reading once; it plans as a hash aggregate that
    collapses copies map-side and reads only those columns."""
    return raw.select(*(cols or FEED_COLUMNS)).distinct()


# Feed columns from which each column of the readings fact is made, where these aren't just the column of that name.
_OWNER, _ALERT = ["customer_id"], ["battery_pct", "soil_ph", "soil_moisture_pct"]
READING_SOURCES = {
    "date": ["reading_ts"], "device_model": ["product_id"], "division_id": _OWNER, "division_name": _OWNER, "district_name": _OWNER,
    "alert_flag": _ALERT, "alert_type": _ALERT, **{c: [c, "product_id"] for c in K.NUTRIENT_COLUMNS},
}


def curate_readings(raw: DataFrame, models: DataFrame, customers_clean: DataFrame, divisions: DataFrame, columns=READING_COLUMNS) -> DataFrame:
    """Raw telemetry to the readings fact: resends dropped, then enriched as in ``enrich_readings``.

    Only the feed columns behind ``columns`` are read and compared to drop resends.
    """
    needed = {source for c in columns for source in READING_SOURCES.get(c, [c])} | {"reading_id"}
    unique = unique_readings(raw, [c for c in FEED_COLUMNS if c in needed])
    return enrich_readings(unique, models, customers_clean, divisions, columns)


def enrich_readings(unique: DataFrame, models: DataFrame, customers_clean: DataFrame, divisions: DataFrame, columns=READING_COLUMNS) -> DataFrame:
    """Mask absent sensors, classify alerts, clamp and round values, and add model and owner geography.

    Steps that none of ``columns`` needs are left out, with their joins. Model capabilities come from the fixed model
    table (broadcast). Alerts are classified on the raw values, then values are clamped and rounded. Owner geography
    comes from the cleaned customers; that join is left to the planner, which broadcasts a small customer table and
    otherwise uses a sort-merge join whose skewed partitions (a demonstration station owning a large share of rows)
    adaptive execution splits. Where it doesn't, on a stream or with skew splitting off, the lookup is salted instead.
    Works unchanged on a stream (stream-static joins).
    """
    r, columns, nutrients = unique, list(columns), [c for c in K.NUTRIENT_COLUMNS if c in columns]
    if nutrients or "device_model" in columns:
        caps = models.select("product_id", "device_model", has_sensor("sensors_included").alias("_npk"))
        r = attach_keys(r, caps, "product_id", ["device_model", "_npk"], broadcast=True)
        r = mask_unsupported(r, F.col("_npk"), nutrients)
    if "alert_flag" in columns or "alert_type" in columns:
        r = classify_alerts(r)
    r = clip_values(r, {c: bounds for c, bounds in K.READING_BOUNDS.items() if c in columns})
    if "date" in columns:
        r = r.withColumn("date", utc_date("reading_ts"))
    if {"division_id", "division_name", "district_name"} & set(columns):
        owner_cols = ["division_name", "district_name"]
        if adaptive_skew_handling(unique.sparkSession) and not unique.isStreaming:
            r = denormalize(r, [(customers_clean, "customer_id", owner_cols, False, True)])
        else:
            r = salted_lookup(r, customers_clean, "customer_id", owner_cols, salt_of="reading_id")
        if "division_id" in columns:
            r = denormalize(r, [(divisions, "division_name", ["division_id"], True, False)])
    return r.select(*columns)


def telemetry_monthly_of(readings: DataFrame) -> DataFrame:
    """Per month and division: mean moisture, pH and battery, alert rate and distinct reporting devices."""
    return readings.groupBy(year_month("date").alias("year_month"), "division_name").agg(
        rounded_mean("soil_moisture_pct", 1, half_even=True).alias("avg_soil_moisture_pct"),
        rounded_mean("soil_ph", 2, half_even=True).alias("avg_soil_ph"),
        rounded_mean("battery_pct", 1, half_even=True).alias("avg_battery_pct"),
        F.bround(pct(F.count_if("alert_flag"), F.count("*")), 2).alias("alert_rate_pct"),
        F.count_distinct("device_id").alias("active_devices"),
    )


class Star:
    """Lazily built star tables over the raw tables in one folder (nothing is computed until used)."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self.raw = Tables(spark, base)

    @cached_property
    def calendar(self) -> DataFrame:
        return build_calendar(self.spark)

    @cached_property
    def customers(self) -> DataFrame:
        return clean_customers(self.raw.farmers, self.raw.district_ref).df

    @cached_property
    def dim_customer(self) -> DataFrame:
        return customer_dimension_of(self.customers, self.raw.district_ref, self.raw.division_ref)

    @cached_property
    def sales(self) -> DataFrame:
        return clean_sales(self.raw.device_orders).df

    @cached_property
    def traffic(self) -> DataFrame:
        return self.traffic_with(*TRAFFIC_COLUMNS)

    def traffic_with(self, *columns: str) -> DataFrame:
        """The traffic fact with these columns only: the export's other columns aren't read to drop repeated rows."""
        return clean_traffic(self.raw.traffic_export, columns=columns).df

    @cached_property
    def readings(self) -> DataFrame:
        return self.readings_with(*READING_COLUMNS)

    def readings_with(self, *columns: str) -> DataFrame:
        """The readings fact with these columns only: the feed's other columns aren't read to drop resends."""
        r = self.raw
        return curate_readings(r.sensor_readings, r.device_models, self.customers, r.division_ref, columns)

    @cached_property
    def monthly_telemetry(self) -> DataFrame:
        measures = ["soil_moisture_pct", "soil_ph", "battery_pct"]
        return telemetry_monthly_of(self.readings_with("date", "division_name", "device_id", "alert_flag", *measures))

    @cached_property
    def tickets(self) -> DataFrame:
        return self.raw.help_tickets

    def tables(self) -> dict:
        r = self.raw
        return {
            "dim_date": self.calendar,
            "dim_division": r.division_ref,
            "dim_district": r.district_ref,
            "dim_product": r.device_models,
            "dim_customer": self.dim_customer,
            "fact_sales": self.sales,
            "fact_web_traffic": self.traffic,
            "fact_iot_readings": self.readings,
            "fact_support_tickets": self.tickets,
            "stakeholder_gap_analysis": r.stakeholder_log,
        }

    def dimensions(self) -> dict:
        return {
            "dim_date": self.calendar,
            "dim_division": self.raw.division_ref,
            "dim_product": self.raw.device_models,
            "dim_customer": self.dim_customer,
        }

    def facts(self) -> dict:
        return {
            "fact_sales": self.sales,
            "fact_web_traffic": self.traffic,
            "fact_iot_readings": self.readings,
            "fact_support_tickets": self.tickets,
        }


def customer_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Build and write the customer dimension: cleaned customers with segment and natural-key ids."""
    out = output_dir(spark, base, "customer_dimension")
    write_table(Star(spark, base).dim_customer, out)
    return read_written(spark, out)


def readings_curation(spark: SparkSession, base: str) -> DataFrame:
    """Curate the raw telemetry feed into the readings fact and write it."""
    out = output_dir(spark, base, "readings_curation")
    write_table(Star(spark, base).readings, out)
    return read_written(spark, out)


def star_load(spark: SparkSession, base: str) -> DataFrame:
    """Register every star table in the session catalog under its name and report its size.

    Each table is written as Parquet under the job folder and registered as an external table, replacing
    any table of the same name, so a rerun leaves the same tables. Sizes are counted from what was loaded.
    """
    return load_tables(spark, Star(spark, base).tables(), output_dir(spark, base, "star_load"))


# Which dimension filters which fact, and through which key.
STAR_LINKS = {
    ("dim_date", "fact_sales"): "date",
    ("dim_date", "fact_web_traffic"): "date",
    ("dim_date", "fact_iot_readings"): "date",
    ("dim_date", "fact_support_tickets"): "date",
    ("dim_division", "fact_sales"): "division_id",
    ("dim_division", "fact_web_traffic"): "division_id",
    ("dim_division", "fact_iot_readings"): "division_id",
    ("dim_division", "fact_support_tickets"): "division_id",
    ("dim_product", "fact_sales"): "product_id",
    ("dim_customer", "fact_sales"): "customer_id",
    ("dim_customer", "fact_support_tickets"): "customer_id",
    ("dim_customer", "fact_iot_readings"): "customer_id",
}


def star_slice_counts(star: Star, filters: dict) -> DataFrame:
    """Rows of each fact before and after dimension filters (dimension name -> predicate) reach it."""
    facts = star.facts()
    sliced = slice_star(facts, star.dimensions(), filters, STAR_LINKS)
    count = lambda df, name: df.agg(F.count("*").alias(name))
    parts = [
        single_row(star.spark, count(fact, "rows_before"), count(sliced[name], "rows_after"))
        .select(F.lit(name).alias("fact"), "rows_before", "rows_after")
        for name, fact in facts.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def star_slice(spark: SparkSession, base: str) -> DataFrame:
    """Fact sizes before and after filtering product P03 and division D02 through the star's relationships."""
    filters = {"dim_product": F.col("product_id") == "P03", "dim_division": F.col("division_id") == "D02"}
    return star_slice_counts(Star(spark, base), filters)
