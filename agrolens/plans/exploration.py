"""Before/after storefront analysis, its significance test, and the exploration tables behind the charts.

The before/after figures follow the exploratory convention: unweighted means of row rates, sessions per
distinct day, rounding half to even, and lifts computed from the rounded means.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolens import constants as K
from agrolens.functions.dates import date_lit, year_month
from agrolens.functions.numeric import exact_mean, pct, ratio
from agrolens.operators.joins import join_calendar, single_row, unique_lookup
from agrolens.operators.ordering import append_batches
from agrolens.operators.stats import welch_ttest as welch
from agrolens.operators.windows import share_of_total
from agrolens.plans.star import Star
from agrolens.sources.files import write_json_document
from agrolens.workspace import output_dir

PRE, POST = K.UX_PERIODS


def _lift(pre: str, post: str):
    return F.bround((F.try_divide(F.col(post), F.col(pre)) - F.lit(1.0)) * F.lit(100.0), 1)


def before_after_of(traffic: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row: mean rate and sessions per day per period (2 places) and both lifts (1 place)."""
    t = join_calendar(traffic, calendar, "inner", ["period_flag"])
    per_period = t.groupBy("period_flag").agg(
        exact_mean("conversion_rate_pct").alias("rate"),
        F.try_divide(F.sum("sessions").cast("decimal(38,0)"), F.count_distinct("date")).alias("daily"),
    )
    pick = lambda label, c: F.max(F.when(F.col("period_flag") == label, F.bround(c, 2).cast("double")))
    row = per_period.agg(
        pick(PRE, F.col("rate")).alias("pre_avg_conversion_rate_pct"),
        pick(POST, F.col("rate")).alias("post_avg_conversion_rate_pct"),
        pick(PRE, F.col("daily")).alias("pre_avg_daily_sessions"),
        pick(POST, F.col("daily")).alias("post_avg_daily_sessions"),
    )
    return row.select(
        "pre_avg_conversion_rate_pct", "post_avg_conversion_rate_pct",
        _lift("pre_avg_conversion_rate_pct", "post_avg_conversion_rate_pct").alias("conversion_rate_lift_pct"),
        "pre_avg_daily_sessions", "post_avg_daily_sessions",
        _lift("pre_avg_daily_sessions", "post_avg_daily_sessions").alias("visitor_traffic_lift_pct"),
    )


def before_after_lift(spark: SparkSession, base: str) -> DataFrame:
    """Mean conversion rate and sessions per day before and after the storefront change, with both lifts."""
    s = Star(spark, base)
    return before_after_of(s.traffic_with("date", "sessions", "conversion_rate_pct"), s.calendar)


def daily_rate_of(traffic: DataFrame, calendar: DataFrame) -> DataFrame:
    t = join_calendar(traffic, calendar, "inner", ["period_flag"])
    return t.groupBy("date", "period_flag").agg(F.avg("conversion_rate_pct").alias("avg_conversion_rate_pct"))


def daily_rate(spark: SparkSession, base: str) -> DataFrame:
    """Unweighted mean conversion rate per day with its period: the samples of the significance test."""
    s = Star(spark, base)
    return daily_rate_of(s.traffic_with("date", "conversion_rate_pct"), s.calendar)


def welch_of(traffic: DataFrame, calendar: DataFrame) -> DataFrame:
    return welch(daily_rate_of(traffic, calendar), "avg_conversion_rate_pct", "period_flag", POST, PRE)


def welch_ttest(spark: SparkSession, base: str) -> DataFrame:
    """Two-sided unequal-variance t-test of daily conversion rates after against before the change."""
    s = Star(spark, base)
    return welch_of(s.traffic_with("date", "conversion_rate_pct"), s.calendar)


def monthly_traffic_of(traffic: DataFrame) -> DataFrame:
    g = traffic.groupBy(year_month("date").alias("year_month")).agg(
        F.sum("sessions").alias("sessions"), F.sum("conversions").alias("conversions")
    )
    return g.withColumn("conversion_rate_pct", F.bround(pct("conversions", "sessions"), 2))


def monthly_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Monthly sessions, conversions and pooled conversion rate."""
    return monthly_traffic_of(Star(spark, base).traffic_with("date", "sessions", "conversions"))


def revenue_by_division_of(sales: DataFrame, divisions: DataFrame) -> DataFrame:
    g = sales.groupBy("division_name").agg(F.sum("total_amount_bdt").alias("revenue_bdt"))
    coords = unique_lookup(divisions, ["division_name"], ["latitude", "longitude"])
    return g.join(F.broadcast(coords), "division_name", "left").select(
        "division_name", "revenue_bdt", "latitude", "longitude"
    ).orderBy(F.col("revenue_bdt").desc())


def revenue_by_division(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per division with the division's map coordinates, largest first."""
    s = Star(spark, base)
    return revenue_by_division_of(s.sales, s.raw.division_ref)


def device_mix_of(sales: DataFrame) -> DataFrame:
    g = sales.groupBy("device_model").agg(F.sum("quantity").alias("units"))
    return share_of_total(g, "units", out="share_of_units_pct").orderBy(F.col("units").desc())


def device_mix(spark: SparkSession, base: str) -> DataFrame:
    """Units sold per device model with each model's share of all units."""
    return device_mix_of(Star(spark, base).sales)


def alert_mix_of(readings: DataFrame) -> DataFrame:
    g = readings.filter(F.col("alert_flag")).groupBy("alert_type").agg(F.count("*").alias("readings"))
    return share_of_total(g, "readings", out="share_pct").orderBy(F.col("readings").desc())


def alert_mix(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of each alert type among alerting readings."""
    return alert_mix_of(Star(spark, base).readings_with("alert_flag", "alert_type"))


def resolution_by_category_of(tickets: DataFrame) -> DataFrame:
    g = tickets.groupBy("category").agg(F.avg("resolution_time_hrs").alias("avg_resolution_hrs"))
    return g.orderBy(F.col("avg_resolution_hrs").asc_nulls_first())


def resolution_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Mean ticket resolution time per category, fastest first."""
    return resolution_by_category_of(Star(spark, base).tickets)


def kpi_summary_of(star: Star) -> DataFrame:
    """One-row headline summary; each part is a one-row aggregate, combined by cross joins of single rows."""
    lift = before_after_of(star.traffic_with("date", "sessions", "conversion_rate_pct"), star.calendar).select(
        F.col("pre_avg_conversion_rate_pct").alias("pre_ux_avg_conversion_rate_pct"),
        F.col("post_avg_conversion_rate_pct").alias("post_ux_avg_conversion_rate_pct"),
        "conversion_rate_lift_pct",
        F.bround("pre_avg_daily_sessions", 1).alias("pre_ux_avg_daily_sessions"),
        F.bround("post_avg_daily_sessions", 1).alias("post_ux_avg_daily_sessions"),
        "visitor_traffic_lift_pct",
    )
    test = welch_of(star.traffic_with("date", "conversion_rate_pct"), star.calendar).select(
        F.bround("t_stat", 3).alias("welch_t_stat"), "p_value",
        F.col("significant").alias("statistically_significant_at_0_05"),
    )
    sales = star.sales.agg(
        F.sum("total_amount_bdt").cast("decimal(28,2)").alias("total_revenue_bdt"), F.count("*").alias("total_orders")
    )
    readings = star.readings_with("device_id", "alert_flag").agg(
        F.count_distinct("device_id").alias("total_devices_deployed"),
        F.bround(pct(F.count_if("alert_flag"), F.count("*")), 2).alias("pct_iot_readings_with_alert"),
    )
    tickets = star.tickets.agg(F.bround(F.avg("csat_score"), 2).alias("avg_csat_score"))
    return single_row(star.spark, lift, test, sales, readings, tickets)


def kpi_summary_report(spark: SparkSession, base: str) -> DataFrame:
    """Headline before/after, revenue, device, alert and satisfaction summary, also written as one JSON object."""
    out = output_dir(spark, base, "kpi_summary_report")
    summary = kpi_summary_of(Star(spark, base))
    write_json_document(summary, out)
    return spark.read.schema(summary.schema).json(out)


def lift_breakdown_of(traffic: DataFrame, dimensions) -> DataFrame:
    """The change of the pooled conversion rate, split by member into a better rate and a different mix of visitors.

    ``traffic`` holds dated rows of both periods. The effects of all members of a dimension add up to the change of the
    overall rate. Only sums per member are compared, so the windows run over a few rows.
    """
    post = F.col("date") >= date_lit(K.CUTOVER)
    part = lambda column, name: [F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0)).alias(f"{name}_{p}") for p, when in (("pre", ~post), ("post", post))]
    parts = [
        traffic.groupBy(F.col(c).alias("member")).agg(*part("sessions", "sessions"), *part("conversions", "conversions")).select(F.lit(c).alias("dimension"), "*")
        for c in dimensions
    ]
    whole = Window.partitionBy("dimension")
    total = lambda c: F.sum(c).over(whole)
    sums = append_batches(*parts).select(
        "*", *(pct(f"conversions_{p}", f"sessions_{p}").alias(f"rate_{p}_pct") for p in ("pre", "post")),
        *(ratio(f"sessions_{p}", total(f"sessions_{p}")).alias(f"share_{p}") for p in ("pre", "post")),
        ((pct(total("conversions_pre"), total("sessions_pre")) + pct(total("conversions_post"), total("sessions_post"))) / 2).alias("overall"),
    )
    pre, after = F.coalesce("rate_pre_pct", "rate_post_pct"), F.coalesce("rate_post_pct", "rate_pre_pct")
    return sums.select(
        "dimension", "member", "sessions_pre", "sessions_post", "rate_pre_pct", "rate_post_pct",
        ((after - pre) * (F.col("share_pre") + F.col("share_post")) / 2).alias("rate_effect_pp"),
        ((F.col("share_post") - F.col("share_pre")) * ((pre + after) / 2 - F.col("overall"))).alias("mix_effect_pp"),
    )


def conversion_lift_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """How much of the conversion change comes from better rates and how much from other visitors, by three dimensions."""
    dimensions = ["channel", "device_category", "division_name"]
    traffic = Star(spark, base).traffic_with("date", "sessions", "conversions", *dimensions)
    return lift_breakdown_of(traffic.where(F.col("date").between(date_lit(K.CALENDAR_START), date_lit(K.CALENDAR_END))), dimensions)
