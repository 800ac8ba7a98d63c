"""Named measures of the reporting model, evaluated per grouping, plus calendar growth, year-to-date and ranks.

A measure is an aggregate Column; a measure set is one grouped aggregate over one fact, so every measure
of a fact shares a single scan. Ratios are taken after aggregation and are NULL when the denominator is
0 or NULL. Measures that must see rows outside the current selection (rank, share, prior month,
year-to-date) are computed over aggregated totals with windows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens import constants as K
from agrolens.functions.dates import date_lit, month_start, year_month
from agrolens.functions.numeric import pct, ratio
from agrolens.operators.joins import single_row
from agrolens.operators.windows import calendar_growth, fill_months, rank_members, year_to_date
from agrolens.plans.analyses import district_totals
from agrolens.plans.star import Star

PRE_FILTER = lambda d: d < date_lit(K.CUTOVER)
POST_FILTER = lambda d: d >= date_lit(K.CUTOVER)


def kpi_set(df: DataFrame, by, measures: dict, filters=None) -> DataFrame:
    """Apply ``filters`` then evaluate named measures per ``by`` in one aggregate."""
    rows = df if filters is None else df.filter(filters)
    return rows.groupBy(*by).agg(*[m.alias(name) for name, m in measures.items()])


def sales_kpis_of(sales: DataFrame) -> DataFrame:
    g = kpi_set(sales, [year_month("date").alias("year_month")], {
        "total_revenue_bdt": F.sum("total_amount_bdt"),
        "total_orders": F.count("*"),
        "devices_sold": F.sum("quantity"),
    })
    return g.withColumn("avg_order_value_bdt", ratio("total_revenue_bdt", "total_orders"))


def sales_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Revenue, orders, devices sold and average order value per month (undated sales form the NULL month)."""
    return sales_kpis_of(Star(spark, base).sales)


def traffic_kpis_of(traffic: DataFrame) -> DataFrame:
    g = kpi_set(traffic, [year_month("date").alias("year_month")], {
        "total_sessions": F.sum("sessions"),
        "total_conversions": F.sum("conversions"),
        "avg_bounce_rate_pct": F.avg("bounce_rate_pct"),
    })
    return g.select(
        "year_month", "total_sessions", "total_conversions",
        pct("total_conversions", "total_sessions").alias("conversion_rate_pct"), "avg_bounce_rate_pct",
    )


def traffic_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Sessions, conversions, pooled conversion rate and mean bounce rate per month."""
    return traffic_kpis_of(Star(spark, base).traffic_with("date", "sessions", "conversions", "bounce_rate_pct"))


def telemetry_kpis_of(readings: DataFrame) -> DataFrame:
    return kpi_set(readings, ["division_name"], {
        "active_devices": F.count_distinct("device_id"),
        "alert_rate_pct": pct(F.count_if("alert_flag"), F.count("*")),
        "avg_soil_moisture_pct": F.avg("soil_moisture_pct"),
        "avg_soil_ph": F.avg("soil_ph"),
    })


def telemetry_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Active devices (distinct over the group), pooled alert rate, mean moisture and pH per division."""
    return telemetry_kpis_of(Star(spark, base).readings_with("division_name", "device_id", "alert_flag", "soil_moisture_pct", "soil_ph"))


def support_kpis_of(tickets: DataFrame) -> DataFrame:
    hrs = F.col("resolution_time_hrs")
    g = kpi_set(tickets, ["category"], {
        "total_tickets": F.count("*"),
        "avg_resolution_hrs": F.avg(hrs),
        "avg_csat": F.avg("csat_score"),
        "_resolved": F.count_if(F.col("status") == K.STATUS_RESOLVED),
        "resolution_hrs_pre": F.avg(F.when(PRE_FILTER(F.col("date")), hrs)),
        "resolution_hrs_post": F.avg(F.when(POST_FILTER(F.col("date")), hrs)),
    })
    return g.select(
        "category", "total_tickets", "avg_resolution_hrs", "avg_csat",
        pct("_resolved", "total_tickets").alias("pct_resolved"),
        "resolution_hrs_pre", "resolution_hrs_post",
        pct(F.col("resolution_hrs_pre") - F.col("resolution_hrs_post"), "resolution_hrs_pre").alias("resolution_improvement_pct"),
    )


def support_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Volume, resolution time, satisfaction, share resolved and resolution time before/after per category."""
    return support_kpis_of(Star(spark, base).tickets)


def customer_kpis_of(customers: DataFrame, sales: DataFrame) -> DataFrame:
    n = customers.agg(F.count_distinct("customer_id").alias("total_customers"))
    rev = sales.agg(F.sum("total_amount_bdt").cast("decimal(28,2)").alias("total_revenue_bdt"))
    both = single_row(customers.sparkSession, n, rev)
    return both.withColumn("revenue_per_customer_bdt", ratio("total_revenue_bdt", "total_customers"))


def customer_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Customer count, revenue and revenue per customer over the whole customer base."""
    s = Star(spark, base)
    return customer_kpis_of(s.customers, s.sales)


def period_kpis_of(traffic: DataFrame) -> DataFrame:
    """Before/after measures on raw totals and per day; any other period filter is deliberately ignored."""
    d = F.col("date")
    in_cal = (d >= date_lit(K.CALENDAR_START)) & (d <= date_lit(K.CALENDAR_END))
    pre, post = in_cal & PRE_FILTER(d), in_cal & POST_FILTER(d)
    g = traffic.filter(in_cal).agg(
        F.sum(F.when(pre, F.col("sessions"))).alias("sessions_pre"),
        F.sum(F.when(post, F.col("sessions"))).alias("sessions_post"),
        F.sum(F.when(pre, F.col("conversions"))).alias("_cpre"),
        F.sum(F.when(post, F.col("conversions"))).alias("_cpost"),
        F.count_distinct(F.when(pre, d)).alias("_dpre"),
        F.count_distinct(F.when(post, d)).alias("_dpost"),
    )
    per_day_pre, per_day_post = ratio("sessions_pre", "_dpre"), ratio("sessions_post", "_dpost")
    g = g.withColumns({
        "conversion_rate_pre_pct": pct("_cpre", "sessions_pre"),
        "conversion_rate_post_pct": pct("_cpost", "sessions_post"),
    })
    return g.select(
        F.col("sessions_pre").cast("bigint"), F.col("sessions_post").cast("bigint"),
        "conversion_rate_pre_pct", "conversion_rate_post_pct",
        pct(F.col("conversion_rate_post_pct") - F.col("conversion_rate_pre_pct"), "conversion_rate_pre_pct").alias("conversion_lift_pct"),
        pct(F.col("sessions_post") - F.col("sessions_pre"), "sessions_pre").alias("traffic_lift_total_pct"),
        pct(per_day_post - per_day_pre, per_day_pre).alias("traffic_lift_per_day_pct"),
    )


def period_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Sessions, pooled conversion rates, conversion lift and traffic lift (totals and per day) before/after."""
    return period_kpis_of(Star(spark, base).traffic_with("date", "sessions", "conversions"))


def _monthly_totals(df: DataFrame, value, name: str) -> DataFrame:
    return df.filter(F.col("date").isNotNull()).groupBy(month_start("date").alias("month")).agg(value.alias(name))


def revenue_mom_growth_of(sales: DataFrame) -> DataFrame:
    totals = _monthly_totals(sales, F.sum("total_amount_bdt").cast("decimal(28,2)"), "revenue_bdt")
    g = calendar_growth(totals, "month", "revenue_bdt")
    return g.select(year_month("month").alias("year_month"), "revenue_bdt", "mom_growth_pct")


def revenue_mom_growth(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per calendar month with growth on the previous calendar month; empty months count as zero."""
    return revenue_mom_growth_of(Star(spark, base).sales)


def sessions_mom_growth_of(traffic: DataFrame) -> DataFrame:
    totals = _monthly_totals(traffic, F.sum("sessions").cast("bigint"), "sessions")
    g = calendar_growth(totals, "month", "sessions")
    return g.select(year_month("month").alias("year_month"), "sessions", "mom_growth_pct")


def sessions_mom_growth(spark: SparkSession, base: str) -> DataFrame:
    """Sessions per calendar month with growth on the previous calendar month; empty months count as zero."""
    return sessions_mom_growth_of(Star(spark, base).traffic_with("date", "sessions"))


def revenue_year_to_date_of(sales: DataFrame) -> DataFrame:
    totals = _monthly_totals(sales, F.sum("total_amount_bdt").cast("decimal(28,2)"), "revenue_bdt")
    ytd = year_to_date(fill_months(totals, "month", "revenue_bdt"), "month", "revenue_bdt", out="ytd_revenue_bdt")
    return ytd.select(year_month("month").alias("year_month"), "revenue_bdt", F.col("ytd_revenue_bdt").cast("decimal(28,2)"))


def revenue_year_to_date(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue with its running year-to-date total, restarting each January."""
    return revenue_year_to_date_of(Star(spark, base).sales)


def division_revenue_rank_of(sales: DataFrame) -> DataFrame:
    totals = sales.groupBy("division_name").agg(F.sum("total_amount_bdt").alias("revenue_bdt"))
    return rank_members(totals, "revenue_bdt", out="revenue_rank")


def division_revenue_rank(spark: SparkSession, base: str) -> DataFrame:
    """Rank divisions by revenue; ties share a rank and leave gaps."""
    return division_revenue_rank_of(Star(spark, base).sales)


def district_revenue_rank_of(sales: DataFrame) -> DataFrame:
    totals = district_totals(sales).select("district_name", "division_name", F.col("total_revenue_bdt").alias("revenue_bdt"))
    return rank_members(totals, "revenue_bdt", out="revenue_rank")


def district_revenue_rank(spark: SparkSession, base: str) -> DataFrame:
    """Rank (district, division) pairs by revenue; same-named districts of different divisions rank separately."""
    return district_revenue_rank_of(Star(spark, base).sales)


def ticket_backlog_of(tickets: DataFrame) -> DataFrame:
    """Tickets opened per category and month by status, with the share still open (pending or escalated)."""
    status = F.col("status")
    g = kpi_set(tickets, ["category", year_month("date").alias("year_month")], {
        "opened": F.count("*"),
        "resolved": F.count_if(status == K.STATUS_RESOLVED),
        "pending": F.count_if(status == "Pending"),
        "escalated": F.count_if(status == "Escalated"),
    })
    return g.withColumn("open_share_pct", pct(F.col("pending") + F.col("escalated"), "opened"))


def ticket_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Support backlog: tickets opened per category and month, how many are resolved, pending or escalated."""
    return ticket_backlog_of(Star(spark, base).tickets)
