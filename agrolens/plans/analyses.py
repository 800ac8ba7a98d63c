"""The ten business analyses: traffic impact, revenue growth, regions, products, districts, segments,
device health, support service levels, signup cohorts and acquisition value.

Each is one grouped aggregate (partial, then final) over a cleaned fact, followed by small windows over
the aggregated rows. Roundings follow the reporting convention of each analysis: half away from zero.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens import constants as K
from agrolens.functions.dates import year_month
from agrolens.functions.numeric import pct_times_first, ratio, rounded_mean
from agrolens.operators.derive import band_of, period_of
from agrolens.operators.joins import customer_activity, join_calendar
from agrolens.operators.ordering import top_k
from agrolens.operators.windows import row_growth, share_of_total
from agrolens.plans.star import Star


def period_impact_of(traffic: DataFrame, calendar: DataFrame) -> DataFrame:
    t = join_calendar(traffic, calendar, "inner", ["period_flag"])
    g = t.groupBy("period_flag").agg(
        F.count_distinct("date").alias("days_in_period"),
        F.sum("sessions").alias("total_sessions"),
        F.sum("conversions").alias("total_conversions"),
    )
    return g.select(
        "period_flag",
        F.col("days_in_period").cast("bigint"),
        F.col("total_sessions").cast("bigint"),
        F.round(ratio("total_sessions", "days_in_period"), 1).alias("avg_daily_sessions"),
        F.col("total_conversions").cast("bigint"),
        F.round(pct_times_first("total_conversions", "total_sessions"), 2).alias("conversion_rate_pct"),
    )


def period_impact(spark: SparkSession, base: str) -> DataFrame:
    """Sessions, daily sessions, conversions and pooled conversion rate before and after the storefront change."""
    s = Star(spark, base)
    return period_impact_of(s.traffic_with("date", "sessions", "conversions"), s.calendar)


def monthly_revenue_growth_of(sales: DataFrame) -> DataFrame:
    monthly = (
        sales.filter(F.col("date").isNotNull())
        .groupBy(year_month("date").alias("year_month"))
        .agg(F.sum("total_amount_bdt").alias("revenue_bdt"), F.count("*").alias("orders"))
    )
    growth = row_growth(monthly, "year_month", "revenue_bdt", out="_growth")
    return growth.select("year_month", "revenue_bdt", "orders", F.round("_growth", 1).alias("mom_growth_pct"))


def monthly_revenue_growth(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue and orders with growth on the previous month that had sales."""
    return monthly_revenue_growth_of(Star(spark, base).sales)


def regional_sales_of(sales: DataFrame) -> DataFrame:
    g = sales.groupBy("division_name").agg(
        F.count("*").alias("total_orders"),
        F.sum("quantity").alias("units_sold"),
        F.sum("total_amount_bdt").alias("total_revenue_bdt"),
        F.avg("total_amount_bdt").alias("_avg"),
    )
    g = share_of_total(g, "total_revenue_bdt", out="_share", times_first=True)
    return g.select(
        "division_name", "total_orders", "units_sold", "total_revenue_bdt",
        F.round("_avg", 0).cast("double").alias("avg_order_value_bdt"),
        F.round("_share", 1).alias("pct_of_total_revenue"),
    ).orderBy(F.col("total_revenue_bdt").desc())


def regional_sales(spark: SparkSession, base: str) -> DataFrame:
    """Orders, units, revenue, average order value and revenue share per division, largest first."""
    return regional_sales_of(Star(spark, base).sales)


def product_mix_of(sales: DataFrame) -> DataFrame:
    g = sales.groupBy("device_model").agg(
        F.sum("quantity").alias("units_sold"), F.sum("total_amount_bdt").alias("revenue_bdt")
    )
    g = share_of_total(g, "revenue_bdt", out="_share", times_first=True)
    return g.select("device_model", "units_sold", "revenue_bdt", F.round("_share", 1).alias("pct_of_revenue")).orderBy(
        F.col("revenue_bdt").desc()
    )


def product_mix(spark: SparkSession, base: str) -> DataFrame:
    """Units sold, revenue and revenue share per device model."""
    return product_mix_of(Star(spark, base).sales)


def district_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy("district_name", "division_name").agg(
        F.count("*").alias("total_orders"), F.sum("total_amount_bdt").alias("total_revenue_bdt")
    )


def top_districts_of(sales: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("total_revenue_bdt").desc(), F.col("district_name").asc_nulls_first(), F.col("division_name").asc_nulls_first()]
    return top_k(district_totals(sales), order, k)


def top_districts(spark: SparkSession, base: str) -> DataFrame:
    """The ten districts with the highest revenue, with their division and order count."""
    return top_districts_of(Star(spark, base).sales)


def _customer_value(customers: DataFrame, sales: DataFrame, by: str) -> DataFrame:
    per_customer = customer_activity(customers, sales, keep=(by,))
    return per_customer.groupBy(by).agg(
        F.count_distinct("customer_id").alias("customers"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("revenue_bdt").alias("_revenue"),
    )


def segment_value_of(customers: DataFrame, sales: DataFrame) -> DataFrame:
    seg = customers.withColumn("customer_segment", band_of("farm_size_acres"))
    g = _customer_value(seg, sales, "customer_segment")
    return g.select(
        "customer_segment", "customers", "orders",
        F.round("_revenue", 0).cast("double").alias("total_revenue_bdt"),
        F.round(ratio("_revenue", "customers"), 0).alias("revenue_per_customer_bdt"),
    ).orderBy(F.col("revenue_per_customer_bdt").desc())


def segment_value(spark: SparkSession, base: str) -> DataFrame:
    """Customers (buyers or not), orders, revenue and revenue per customer per farm-size segment."""
    s = Star(spark, base)
    return segment_value_of(s.customers, s.sales)


def device_health_of(readings: DataFrame) -> DataFrame:
    g = readings.groupBy("division_name").agg(
        F.count("*").alias("total_readings"),
        F.count_if("alert_flag").alias("alert_readings"),
        rounded_mean("soil_moisture_pct", 1).alias("avg_soil_moisture_pct"),
        rounded_mean("soil_ph", 2).alias("avg_soil_ph"),
    )
    return g.select(
        "division_name", "total_readings", "alert_readings",
        F.round(pct_times_first("alert_readings", "total_readings"), 2).alias("alert_rate_pct"),
        "avg_soil_moisture_pct", "avg_soil_ph",
    ).orderBy(F.col("alert_rate_pct").desc())


def device_health(spark: SparkSession, base: str) -> DataFrame:
    """Readings, alerts, alert rate and mean soil moisture and pH per division."""
    return device_health_of(Star(spark, base).readings_with("division_name", "alert_flag", "soil_moisture_pct", "soil_ph"))


def support_sla_of(tickets: DataFrame) -> DataFrame:
    # A ticket without a date counts as one of the current process.
    t = tickets.withColumn("period", F.coalesce(period_of("date", K.CUTOVER, K.SUPPORT_PERIODS), F.lit(K.SUPPORT_PERIODS[1])))
    g = t.groupBy("category", "period").agg(
        F.count("*").alias("tickets"),
        rounded_mean("resolution_time_hrs", 1).alias("avg_resolution_hrs"),
        rounded_mean("csat_score", 2).alias("avg_csat"),
    )
    return g.orderBy("category", "period")


def support_sla(spark: SparkSession, base: str) -> DataFrame:
    """Ticket count, mean resolution time and mean satisfaction per category before and after the process change."""
    return support_sla_of(Star(spark, base).tickets)


def signup_cohorts_of(customers: DataFrame, sales: DataFrame) -> DataFrame:
    activity = customer_activity(customers, sales)
    g = activity.groupBy("signup_month").agg(
        F.count_distinct("customer_id").alias("new_customers"),
        F.sum("same_month_revenue_bdt").alias("_rev"),
    )
    return g.select(
        "signup_month", "new_customers",
        F.coalesce(F.round("_rev", 0).cast("double"), F.lit(0.0)).alias("revenue_from_orders_same_month"),
    )


def signup_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """New customers per signup month and the revenue they brought in that same calendar month."""
    s = Star(spark, base)
    return signup_cohorts_of(s.customers, s.sales)


def acquisition_value_of(customers: DataFrame, sales: DataFrame) -> DataFrame:
    g = _customer_value(customers, sales, "acquisition_channel")
    return g.select(
        "acquisition_channel", "customers",
        F.round("_revenue", 0).cast("double").alias("total_revenue_bdt"),
        F.round(ratio("_revenue", "customers"), 0).alias("revenue_per_customer_bdt"),
    ).orderBy(F.col("revenue_per_customer_bdt").desc())


def acquisition_value(spark: SparkSession, base: str) -> DataFrame:
    """Customers, revenue and revenue per customer per acquisition channel."""
    s = Star(spark, base)
    return acquisition_value_of(s.customers, s.sales)


def customer_order_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per customer: orders and revenue overall and in the signup month, keeping customers who never ordered."""
    s = Star(spark, base)
    return customer_activity(s.customers, s.sales).select(
        "customer_id", "signup_month", "orders", F.col("revenue_bdt").cast("decimal(28,2)"), "same_month_revenue_bdt"
    )

