"""Summary tables behind the filterable dashboard, its headline cards, and publishing them.

Cross-fact tables are built drill-across style: every fact is aggregated to the shared grain (month or
division) first and only the small aggregates are joined, so fact rows are never multiplied.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolens import constants as K
from agrolens.functions.dates import year_month
from agrolens.functions.numeric import pct, rounded_mean
from agrolens.operators.derive import filter_selection
from agrolens.operators.joins import dimension_grid, drill_across, single_row
from agrolens.plans.analyses import top_districts_of
from agrolens.plans.star import Star, telemetry_monthly_of
from agrolens.operators.ordering import append_batches
from agrolens.sources.files import read_written, run_concurrently, write_table
from agrolens.sources.publication import publish, read_partition
from agrolens.sources.tables import Tables
from agrolens.workspace import output_dir

def _zero_money():
    return F.lit(0).cast("decimal(28,2)")


def telemetry_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Monthly sensor health per division: moisture, pH, battery, alert rate and distinct reporting devices."""
    return Star(spark, base).monthly_telemetry


def sales_months(sales: DataFrame) -> DataFrame:
    return sales.filter(F.col("date").isNotNull()).select(year_month("date").alias("year_month")).distinct()


def latest_sales_month(sales: DataFrame) -> DataFrame:
    """One row holding the greatest month with dated sales, over all divisions."""
    return sales.filter(F.col("date").isNotNull()).agg(F.max(year_month("date")).alias("latest_month"))


def _rate_or_zero(num: str, den: str):
    return F.coalesce(pct(num, den), F.lit(0.0))


def monthly_trend_of(star: Star) -> DataFrame:
    months = sales_months(star.sales)
    sales = star.sales.filter(F.col("date").isNotNull()).groupBy(year_month("date").alias("year_month")).agg(
        F.sum("total_amount_bdt").alias("revenue_bdt"), F.count("*").alias("orders")
    )
    traffic = star.traffic_with("date", "sessions", "conversions").groupBy(year_month("date").alias("year_month")).agg(
        F.sum("sessions").alias("sessions"), F.sum("conversions").alias("conversions")
    )
    devices = star.monthly_telemetry.groupBy("year_month").agg(F.sum("active_devices").alias("active_devices"))
    csat = star.tickets.groupBy(year_month("date").alias("year_month")).agg(F.avg("csat_score").alias("avg_csat"))
    t = drill_across(months, [sales, traffic, devices, csat], "year_month")
    return t.select(
        "year_month",
        F.coalesce("revenue_bdt", _zero_money()).cast("decimal(28,2)").alias("revenue_bdt"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce("conversions", F.lit(0)).cast("bigint").alias("conversions"),
        _rate_or_zero("conversions", "sessions").alias("conversion_rate_pct"),
        F.coalesce("active_devices", F.lit(0)).cast("bigint").alias("active_devices"),
        F.coalesce("avg_csat", F.lit(0.0)).alias("avg_csat"),
    )


def monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly trend across all four facts for every month with sales; gaps are zero."""
    return monthly_trend_of(Star(spark, base))


def division_summary_of(star: Star) -> DataFrame:
    spine = star.raw.division_ref.select("division_name").distinct()
    sales = star.sales.groupBy("division_name").agg(F.sum("total_amount_bdt").alias("revenue_bdt"), F.count("*").alias("orders"))
    traffic = star.traffic_with("division_name", "sessions", "conversions").groupBy("division_name").agg(F.sum("sessions").alias("sessions"), F.sum("conversions").alias("conversions"))
    tm = star.monthly_telemetry
    latest = latest_sales_month(star.sales)
    devices = tm.join(F.broadcast(latest), tm["year_month"] == latest["latest_month"]).groupBy("division_name").agg(
        F.sum("active_devices").alias("devices_latest_month")
    )
    alerts = tm.groupBy("division_name").agg(F.avg("alert_rate_pct").alias("alert_rate_pct"))
    t = drill_across(spine, [sales, traffic, devices, alerts], "division_name")
    return t.select(
        "division_name",
        F.coalesce("revenue_bdt", _zero_money()).cast("decimal(28,2)").alias("revenue_bdt"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce("conversions", F.lit(0)).cast("bigint").alias("conversions"),
        _rate_or_zero("conversions", "sessions").alias("conversion_rate_pct"),
        F.coalesce("devices_latest_month", F.lit(0)).cast("bigint").alias("devices_latest_month"),
        F.coalesce("alert_rate_pct", F.lit(0.0)).alias("alert_rate_pct"),
    )


def division_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per reference division: revenue, orders, traffic, conversion, latest-month devices and mean monthly alert rate."""
    return division_summary_of(Star(spark, base))


def product_summary_of(sales: DataFrame, models: DataFrame) -> DataFrame:
    spine = models.select("device_model").distinct()
    g = sales.groupBy("device_model").agg(F.sum("quantity").alias("units_sold"), F.sum("total_amount_bdt").alias("revenue_bdt"))
    t = drill_across(spine, [g], "device_model")
    return t.select(
        "device_model",
        F.coalesce("units_sold", F.lit(0.0)).alias("units_sold"),
        F.coalesce("revenue_bdt", _zero_money()).cast("decimal(28,2)").alias("revenue_bdt"),
    )


def product_summary(spark: SparkSession, base: str) -> DataFrame:
    """Units and revenue for every listed device model; unsold models show zero."""
    s = Star(spark, base)
    return product_summary_of(s.sales, s.raw.device_models)


def ticket_summary_of(tickets: DataFrame) -> DataFrame:
    g = tickets.groupBy("category").agg(
        F.count("*").alias("tickets"), F.avg("resolution_time_hrs").alias("r"), F.avg("csat_score").alias("c")
    )
    return g.select(
        "category", "tickets",
        F.coalesce("r", F.lit(0.0)).alias("avg_resolution_hrs"), F.coalesce("c", F.lit(0.0)).alias("avg_csat"),
    )


def ticket_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per ticket category: count, mean resolution hours and mean satisfaction; undefined means are zero."""
    return ticket_summary_of(Star(spark, base).tickets)


def channel_summary_of(traffic: DataFrame) -> DataFrame:
    g = traffic.groupBy("channel").agg(F.sum("sessions").alias("sessions"), F.sum("conversions").alias("conversions"))
    return g.withColumn("conversion_rate_pct", _rate_or_zero("conversions", "sessions"))


def channel_summary(spark: SparkSession, base: str) -> DataFrame:
    """Sessions, conversions and pooled conversion rate per traffic channel."""
    return channel_summary_of(Star(spark, base).traffic_with("channel", "sessions", "conversions"))


def kpi_cards_of(star: Star, division: str = "All") -> DataFrame:
    """Six headline cards; the division filter applies to each fact, never to the latest month."""
    sales = filter_selection(star.sales, "division_name", division).agg(
        F.sum("total_amount_bdt").cast("decimal(28,2)").alias("total_revenue_bdt"), F.sum("quantity").alias("units_sold")
    )
    traffic = filter_selection(star.traffic_with("division_name", "sessions", "conversions"), "division_name", division).agg(
        F.sum("sessions").alias("_s"), F.sum("conversions").alias("_c")
    ).select(pct("_c", "_s").alias("conversion_rate_pct"), F.col("_s").cast("bigint").alias("total_sessions"))
    tm = filter_selection(star.monthly_telemetry, "division_name", division)
    latest = latest_sales_month(star.sales)
    devices = tm.join(F.broadcast(latest), tm["year_month"] == latest["latest_month"]).agg(
        F.coalesce(F.sum("active_devices"), F.lit(0)).cast("bigint").alias("active_devices")
    )
    csat = filter_selection(star.tickets, "division_name", division).agg(F.avg("csat_score").alias("avg_csat"))
    return single_row(star.raw.spark, sales, traffic, devices, csat)


def kpi_cards(spark: SparkSession, base: str, division: str = "All") -> DataFrame:
    """Six headline dashboard cards for all divisions (default) or one selected division."""
    return kpi_cards_of(Star(spark, base), division)


def kpi_cards_division(spark: SparkSession, base: str, division: str = "Norhaven") -> DataFrame:
    """The six headline cards of one division with the month that its devices are counted in; sums of nothing are 0."""
    star = Star(spark, base)
    cards = single_row(spark, latest_sales_month(star.sales), kpi_cards_of(star, division))
    return cards.select(
        "latest_month", F.coalesce("total_revenue_bdt", _zero_money()).alias("total_revenue_bdt"), F.coalesce("units_sold", F.lit(0.0)).alias("units_sold"),
        "conversion_rate_pct", F.coalesce("total_sessions", F.lit(0)).cast("bigint").alias("total_sessions"), "active_devices", "avg_csat",
    )


def kpi_cards_by_division_of(star: Star) -> DataFrame:
    """The six headline cards for every reference division at once, as ``kpi_cards`` gives for one.

    Each fact is aggregated by division first and the aggregates are lined up on the division list.
    """
    spine = star.raw.division_ref.select("division_name").distinct()
    sales = star.sales.groupBy("division_name").agg(
        F.sum("total_amount_bdt").cast("decimal(28,2)").alias("total_revenue_bdt"), F.sum("quantity").alias("units_sold")
    )
    traffic = star.traffic_with("division_name", "sessions", "conversions").groupBy("division_name").agg(F.sum("sessions").alias("_s"), F.sum("conversions").alias("_c"))
    tm = star.monthly_telemetry
    latest = latest_sales_month(star.sales)
    devices = tm.join(F.broadcast(latest), tm["year_month"] == latest["latest_month"]).groupBy("division_name").agg(
        F.sum("active_devices").alias("_d")
    )
    csat = star.tickets.groupBy("division_name").agg(F.avg("csat_score").alias("avg_csat"))
    t = drill_across(spine, [sales, traffic, devices, csat], "division_name")
    return t.select(
        "division_name", "total_revenue_bdt", "units_sold", pct("_c", "_s").alias("conversion_rate_pct"),
        F.col("_s").cast("bigint").alias("total_sessions"), F.coalesce("_d", F.lit(0)).cast("bigint").alias("active_devices"),
        "avg_csat",
    )


def kpi_cards_by_division(spark: SparkSession, base: str) -> DataFrame:
    """Headline dashboard cards for every division, one row per division of the reference table."""
    return kpi_cards_by_division_of(Star(spark, base))


def distinct_members_of(star: Star) -> DataFrame:
    months = sales_months(star.sales).select(F.lit("month").alias("member_type"), F.col("year_month").alias("member"))
    cats = star.tickets.select(F.lit("category").alias("member_type"), F.col("category").alias("member")).distinct()
    chans = star.traffic_with("channel").select(F.lit("channel").alias("member_type"), F.col("channel").alias("member")).distinct()
    members = months.unionByName(cats).unionByName(chans).filter(F.col("member").isNotNull())
    w = Window.partitionBy("member_type").orderBy("member")
    latest = F.max(F.when(F.col("member_type") == "month", F.col("member"))).over(Window.partitionBy("member_type"))
    return members.select(
        "member_type", "member", F.row_number().over(w).cast("bigint").alias("ordinal"),
        ((F.col("member_type") == "month") & (F.col("member") == latest)).alias("is_latest"),
    )


def distinct_members(spark: SparkSession, base: str) -> DataFrame:
    """Sorted member lists that drive the dashboard filters: sales months, ticket categories, traffic channels."""
    return distinct_members_of(Star(spark, base))


def traffic_grid_of(traffic: DataFrame, calendar: DataFrame, divisions: DataFrame, channels=K.TRAFFIC_CHANNELS) -> DataFrame:
    """Dense date x division x channel grid. The division ids come from the fixed-size reference table."""
    division_ids = sorted(r[0] for r in divisions.select("division_id").distinct().collect())
    grid = dimension_grid(calendar.select("date"), division_id=division_ids, channel=list(channels))
    sums = traffic.groupBy("date", "division_id", "channel").agg(
        F.sum("sessions").alias("sessions"), F.sum("conversions").alias("conversions")
    )
    t = grid.join(sums, ["date", "division_id", "channel"], "left")
    return t.select(
        "date", "division_id", "channel",
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce("conversions", F.lit(0)).cast("bigint").alias("conversions"),
    )


def traffic_grid(spark: SparkSession, base: str) -> DataFrame:
    """Dense grid of every calendar date, division and channel with sessions and conversions (zero when none)."""
    s = Star(spark, base)
    return traffic_grid_of(s.traffic_with("date", "division_id", "channel", "sessions", "conversions"), s.calendar, s.raw.division_ref)


PROFILED_TABLES = ("farmers", "device_orders", "traffic_export", "help_tickets", "stakeholder_log")


def text_length_profile_of(tables: dict, q: float = 0.9) -> DataFrame:
    """Interpolated quantile of text length per string column, by one grouped aggregate over all tables.

    Each table is unpivoted to (table, column, length) rows; the exact percentile's buffer holds one
    count per distinct length, so it stays small however many rows there are.
    """
    parts = []
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        if not cols:
            continue
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.length(F.col(c)).alias("len")) for c in cols])
        parts.append(df.select(F.lit(name).alias("table_name"), F.inline(pairs)))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("table_name", "column_name").agg(
        F.count("len").alias("n_values"), F.percentile(F.col("len").cast("double"), q).alias("p90_length")
    )


def text_length_profile(spark: SparkSession, base: str) -> DataFrame:
    """90th percentile of text length for every text column of the raw exports."""
    t = Tables(spark, base)
    return text_length_profile_of({n: getattr(t, n) for n in PROFILED_TABLES})


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("year_month", year_month("date"))


class PublishedStar:
    """The star as read back from a publication: facts come from the written files, not recomputed."""

    monthly_telemetry: DataFrame

    def __init__(self, star: Star, facts: dict):
        self.raw = star.raw
        self.sales = facts["fact_sales"]
        self.traffic = facts["fact_web_traffic"]
        self.readings = facts["fact_iot_readings"]
        self.tickets = facts["fact_support_tickets"]

    def traffic_with(self, *columns: str) -> DataFrame:
        return self.traffic.select(*columns)


def summaries_of(star) -> dict:
    """The dashboard's summary tables besides the monthly telemetry, each small (bounded by months, divisions, models or channels)."""
    return {
        "monthly_trend": monthly_trend_of(star),
        "division_summary": division_summary_of(star),
        "product_summary": product_summary_of(star.sales, star.raw.device_models),
        "ticket_summary": ticket_summary_of(star.tickets),
        "channel_summary": channel_summary_of(star.traffic),
        "top_districts": top_districts_of(star.sales),
    }


SUMMARIES = ("monthly_trend", "division_summary", "product_summary", "ticket_summary", "channel_summary", "top_districts", "telemetry_monthly")


def write_facts(facts: dict, path: str) -> None:
    """Write each fact below ``path``, partitioned by month.

    A rebalance on the month lets adaptive execution size the files of each month (splitting a heavy month, merging
    light ones). The facts are independent and are written concurrently.
    """
    def write_fact(name, fact):
        return lambda: write_table(_with_month(fact).hint("rebalance", "year_month"), f"{path}/{name}", partition_by=["year_month"])

    run_concurrently({name: write_fact(name, df) for name, df in facts.items()})


def write_dashboard(star: Star, path: str) -> None:
    """Write the facts and the summary tables below ``path``. Summaries are computed from the written facts."""
    spark, facts = star.spark, star.facts()
    write_facts(facts, path)
    written = {name: spark.read.schema(fact.schema).parquet(f"{path}/{name}") for name, fact in facts.items()}
    published = PublishedStar(star, written)
    # The monthly telemetry feeds three summaries; the others read it as written instead of scanning the readings again.
    write_table(telemetry_monthly_of(published.readings).coalesce(1), f"{path}/telemetry_monthly")
    published.monthly_telemetry = read_written(spark, f"{path}/telemetry_monthly")

    def write_summary(name, df):
        return lambda: write_table(df.coalesce(1), f"{path}/{name}")

    run_concurrently({name: write_summary(name, df) for name, df in summaries_of(published).items()})


def dashboard_publish(spark: SparkSession, base: str) -> DataFrame:
    """Publish the detail facts (partitioned by month) and the summary tables as a whole, and count what was written.

    Readers find the datasets below ``current_publication`` of the output folder: those of the previous run until all
    of the new ones are complete.
    """
    star = Star(spark, base)
    path = publish(spark, output_dir(spark, base, "dashboard_publish"), lambda place: write_dashboard(star, place))
    results = []
    for name, fact in star.facts().items():
        written = spark.read.schema(_with_month(fact).schema).parquet(f"{path}/{name}")
        results.append(written.agg(
            F.count("*").alias("n_rows"),
            (F.count_distinct("year_month") + F.coalesce(F.max(F.col("year_month").isNull().cast("int")), F.lit(0))).alias("n_partitions"),
        ).select(F.lit(name).alias("dataset"), "n_rows", F.col("n_partitions").cast("bigint")))
    for name in SUMMARIES:
        results.append(read_written(spark, f"{path}/{name}").agg(F.count("*").alias("n_rows")).select(
            F.lit(name).alias("dataset"), "n_rows", F.lit(1).cast("bigint").alias("n_partitions")
        ))
    return append_batches(*results)


#: The month read by the published_fact_pruning job.
PRUNED_MONTH = "2025-12"


def month_of_facts(star: Star, path: str, month: str) -> DataFrame:
    """Rows and date range of each published fact in one month, reading the files of that month only."""
    parts = []
    for name, fact in star.facts().items():
        rows = read_partition(star.spark, f"{path}/{name}", fact.schema, "year_month", month)
        others = [f for f in rows.inputFiles() if f"/{name}/year_month={month}/" not in f]
        if others:
            raise RuntimeError(f"{name}: files outside {month} would be read, such as {others[0]}")
        parts.append(rows.agg(F.count("*").alias("n_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")).select(
            F.lit(name).alias("fact"), "n_rows", "first_date", "last_date"
        ))
    return append_batches(*parts)


def published_fact_pruning(spark: SparkSession, base: str, month: str = PRUNED_MONTH) -> DataFrame:
    """Publish the facts by month and report one month of each, from that month's files alone."""
    star = Star(spark, base)
    path = publish(spark, output_dir(spark, base, "published_facts"), lambda place: write_facts(star.facts(), place))
    return month_of_facts(star, path, month)
