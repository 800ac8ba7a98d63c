"""Cleaning jobs for the three dirty exports and the quality report that counts their repairs."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from agrolens import constants as K
from agrolens.functions.dates import parse_mixed_dates
from agrolens.functions.text import strip_ws, title_case
from agrolens.operators.cleaning import (
    coerce_numeric,
    impute_from_lookup,
    impute_group_median,
    normalize_text,
    repair_invalid,
)
from agrolens.schemas import DEVICE_ORDERS, FARMERS, TRAFFIC_EXPORT
from agrolens.operators.ordering import append_batches
from agrolens.sources.files import files_state, read_if_there, read_written, write_csv, write_json_text, write_table
from agrolens.sources.tables import Tables
from agrolens.workspace import output_dir

TRAFFIC_COLUMNS = [f.name for f in TRAFFIC_EXPORT.fields]
SALES_COLUMNS = [f.name for f in DEVICE_ORDERS.fields]
CUSTOMER_COLUMNS = [f.name for f in FARMERS.fields]
ENGAGEMENT = ("bounce_rate_pct", "avg_session_duration_sec")


class Cleaned(NamedTuple):
    """A cleaned export: its rows with the flags of their repairs, its columns, and the counters to take from the rows.

    ``counters`` maps each metric to its value and to how many of the counted values are still missing (None where that
    has no meaning), both as aggregates over ``rows``. They can be observed while the table is written.
    """

    dataset: str
    rows: DataFrame
    columns: list
    counters: dict

    @property
    def df(self) -> DataFrame:
        return self.rows.select(*self.columns)


def _repairs(flag: str, column: str) -> tuple:
    """How many rows were flagged, and how many of these still lack a value."""
    return F.count_if(F.col(flag)), F.count_if(F.col(flag) & F.col(column).isNull())


# Export columns from which a cleaned traffic column is made, besides the one of that name.
TRAFFIC_SOURCES = {
    "conversions": ["sessions", "conversion_rate_pct"], "bounce_rate_pct": ["division_name"], "avg_session_duration_sec": ["division_name"],
}


def clean_traffic(raw: DataFrame, channels=K.TRAFFIC_CHANNELS, columns=TRAFFIC_COLUMNS) -> Cleaned:
    """Normalise channels, drop repeated rows, repair conversions, fill engagement gaps by division median.

    Order matters: labels are unified first so case variants of one row collapse in the deduplication,
    and medians are taken over the deduplicated rows. Rows with the same traffic_id are copies, so only the
    export columns behind ``columns`` are read and compared. The counters need all columns.
    """
    columns = list(columns)
    needed = {"traffic_id", *columns}.union(*(TRAFFIC_SOURCES.get(c, []) for c in columns))
    rows = raw.select(*(c for c in TRAFFIC_COLUMNS if c in needed))
    if "channel" in needed:
        rows = normalize_text(rows, "channel", channels)
    rows = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    if "conversions" in columns:
        parsed = coerce_numeric("conversions")
        # Rates of up to ten places are multiplied exactly, so that a tie is rounded as one.
        per_hundred = F.col("conversion_rate_pct").try_cast("decimal(17,10)") * F.col("sessions")
        estimate = F.bround(per_hundred, -2).try_cast("decimal(38,0)") / F.lit(100)
        rows = rows.withColumns({
            "_conv_fixed": parsed.isNull(),
            "conversions": F.coalesce(parsed.try_cast("bigint"), estimate.try_cast("bigint")),
        })
    engagement = [c for c in ENGAGEMENT if c in columns]
    if engagement:
        # Groups are divisions, a fixed-size dimension, so the medians table is broadcast.
        rows = impute_group_median(rows, engagement, "division_name", few_groups=True)
    return Cleaned("web_traffic_export", rows, columns, {
        "rows_before": (F.coalesce(F.sum("_copies"), F.lit(0)), None),
        "duplicate_rows_removed": (F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)), None),
        "non_numeric_conversions_fixed": _repairs("_conv_fixed", "conversions"),
        "missing_bounce_rate_pct_imputed_by_division_median": _repairs("bounce_rate_pct_missing", "bounce_rate_pct"),
        "missing_avg_session_duration_sec_imputed_by_division_median": _repairs("avg_session_duration_sec_missing", "avg_session_duration_sec"),
        "rows_after": (F.count("*"), None),
    })


def clean_sales(raw: DataFrame, keep=()) -> Cleaned:
    """Parse mixed-format order dates and repair invalid quantities; no row is dropped.

    Negative quantities become missing, then every missing quantity takes the exact median of the
    valid ones over the whole table. Recorded totals are kept as they are. ``keep`` names further columns to keep.
    """
    dated = raw.withColumns({
        "_slash": F.coalesce(F.col("date").contains("/"), F.lit(False)),
        "date": parse_mixed_dates("date"),
    })
    fixed = repair_invalid(dated, "quantity", F.col("quantity") >= 0, "_neg")
    return Cleaned("sales_export", fixed, [*SALES_COLUMNS, *keep], {
        "rows_before": (F.count("*"), None),
        "mixed_date_formats_standardized": _repairs("_slash", "date"),
        "invalid_negative_quantity_fixed": _repairs("_neg", "quantity"),
        "rows_after": (F.count("*"), None),
    })


def district_lookup(districts: DataFrame) -> DataFrame:
    """One row per lower-cased district name with its reference spelling and division."""
    return districts.groupBy(F.lower("district_name").alias("_k")).agg(
        F.min("district_name").alias("_ref_name"),
        F.min_by("division_name", "district_id").alias("_ref_division"),
    )


def clean_customers(raw: DataFrame, districts: DataFrame) -> Cleaned:
    """Normalise district names to the reference spelling and fill missing divisions from the district.

    The district reference is a fixed, small table, so it is broadcast.
    """
    stripped = strip_ws("district_name")
    keyed = raw.withColumns({"_k": F.lower(stripped), "_stripped": stripped, "_div_missing": F.col("division_name").isNull()})
    lookup = F.broadcast(district_lookup(districts))
    filled = impute_from_lookup(keyed, "division_name", lookup, keyed["_k"], "_k", "_ref_division")
    cleaned = filled.withColumn("district_name", F.coalesce(F.col("_ref_name"), title_case(F.col("_stripped"))))
    return Cleaned("customers_export", cleaned, CUSTOMER_COLUMNS, {
        "rows_before": (F.count("*"), None),
        "missing_division_imputed_via_district_lookup": _repairs("_div_missing", "division_name"),
        "rows_after": (F.count("*"), None),
    })


COUNTERS = "dataset string, metric string, value bigint, unresolved bigint"


def write_counted(cleaned: Cleaned, path: str) -> DataFrame:
    """Write the cleaned table and return its counters, which are observed as its rows are written."""
    seen = Observation()
    values = [c.alias(f"{part}{i}") for i, pair in enumerate(cleaned.counters.values()) for part, c in zip("vu", pair) if c is not None]
    write_table(cleaned.rows.observe(seen, *values).select(*cleaned.columns), path)
    got = seen.get
    rows = [(cleaned.dataset, metric, got[f"v{i}"], got.get(f"u{i}")) for i, metric in enumerate(cleaned.counters)]
    return cleaned.rows.sparkSession.createDataFrame(rows, COUNTERS)


def _publish_clean(spark: SparkSession, base: str, job: str) -> DataFrame:
    """Write the cleaned table (Parquet), its counters and its CSV copy, then serve the written table.

    The counters are saved with the state of the export that they count.
    """
    out = output_dir(spark, base, job)
    clean, export = CLEANINGS[job]
    tables = Tables(spark, base)
    state = files_state(spark, tables.path(export))
    counters = write_counted(clean(tables), f"{out}/table")
    write_table(counters.withColumn("state", F.lit(state)).coalesce(1), f"{out}/counters")
    written = read_written(spark, f"{out}/table")
    write_csv(written, f"{out}/csv")
    return written


# Job -> how it cleans the tables, and the export whose rows it cleans.
CLEANINGS = {
    "traffic_cleaning": (lambda t: clean_traffic(t.traffic_export), "traffic_export"),
    "sales_cleaning": (lambda t: clean_sales(t.device_orders), "device_orders"),
    "customer_cleaning": (lambda t: clean_customers(t.farmers, t.district_ref), "farmers"),
}


def traffic_cleaning(spark: SparkSession, base: str) -> DataFrame:
    """Clean the web traffic export and publish it as a table and a CSV."""
    return _publish_clean(spark, base, "traffic_cleaning")


def sales_cleaning(spark: SparkSession, base: str) -> DataFrame:
    """Clean the sales export and publish it as a table and a CSV."""
    return _publish_clean(spark, base, "sales_cleaning")


def customer_cleaning(spark: SparkSession, base: str) -> DataFrame:
    """Clean the customer export and publish it as a table and a CSV."""
    return _publish_clean(spark, base, "customer_cleaning")


def saved_counters(spark: SparkSession, base: str, job: str) -> DataFrame:
    """The counters that a cleaning job saved. The job runs first if it hasn't yet, or if its export has changed since."""
    path = f"{output_dir(spark, base, job)}/counters"
    state = files_state(spark, Tables(spark, base).path(CLEANINGS[job][1]))
    saved = read_if_there(spark, path, f"{COUNTERS}, state string").where(F.col("state") == state)
    if saved.isEmpty():
        _publish_clean(spark, base, job)
        saved = read_written(spark, path)
    return saved.drop("state")


def quality_counters(spark: SparkSession, base: str) -> DataFrame:
    return append_batches(*(saved_counters(spark, base, job) for job in CLEANINGS))


def quality_document(counters: DataFrame) -> DataFrame:
    """One JSON document nested by dataset, then metric: {dataset: {metric: value}}."""
    per_dataset = counters.groupBy("dataset").agg(
        F.map_from_entries(F.collect_list(F.struct("metric", "value"))).alias("metrics")
    )
    doc = per_dataset.agg(F.map_from_entries(F.collect_list(F.struct("dataset", "metrics"))).alias("report"))
    return doc.select(F.to_json("report").alias("value"))


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Counters of all three cleanings as a table, also written as one nested JSON document.

    They are those that the cleaning jobs saved, so nothing that has been cleaned is cleaned again.
    """
    out = output_dir(spark, base, "quality_report")
    write_table(quality_counters(spark, base), f"{out}/table")
    counters = read_written(spark, f"{out}/table")
    write_json_text(quality_document(counters), f"{out}/json")
    return counters
