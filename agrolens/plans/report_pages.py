"""The measures behind the report pages, for any grouping and under filters."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens import constants as K
from agrolens.functions.dates import month_start, year_month
from agrolens.functions.numeric import pct, ratio
from agrolens.operators.joins import dimension_grid, drill_across, slice_star
from agrolens.operators.ordering import append_batches
from agrolens.operators.windows import calendar_growth, year_to_date
from agrolens.plans.star import STAR_LINKS, Star

PAGE_GROUPINGS = ("year_month", "division_name", "device_model", "customer_segment", "acquisition_channel")


def sales_cube_of(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales measures for each subset of ``PAGE_GROUPINGS``, named in ``grouped_by``.

    Sales are first added up per customer and combination of values, so that only these few rows are repeated for the
    32 subsets; buyers stay exact, as each of them is counted once in every group.
    """
    per_customer = sales.groupBy("customer_id", year_month("date").alias("year_month"), "division_name", "device_model").agg(
        F.sum("total_amount_bdt").alias("revenue"), F.count("*").alias("orders"), F.sum("quantity").alias("units")
    )
    base = per_customer.join(customers.select("customer_id", "customer_segment", "acquisition_channel"), "customer_id", "left")
    names = F.concat_ws(",", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in PAGE_GROUPINGS))
    cube = base.cube(*PAGE_GROUPINGS).agg(
        names.alias("grouped_by"), F.sum("revenue").cast("decimal(28,2)").alias("total_revenue_bdt"), F.sum("orders").alias("total_orders"),
        F.sum("units").alias("devices_sold"), F.count_distinct("customer_id").alias("buyers"),
    )
    return cube.select(
        "grouped_by", *PAGE_GROUPINGS, "total_revenue_bdt", "total_orders", "devices_sold", "buyers",
        ratio("total_revenue_bdt", "total_orders").alias("avg_order_value_bdt"),
    )


def sales_measures_cube(spark: SparkSession, base: str) -> DataFrame:
    """Revenue, orders, devices, buyers and order value for every grouping of the report pages, from total to finest."""
    s = Star(spark, base)
    return sales_cube_of(s.sales, s.dim_customer)


def page_measures(star: Star, filters: dict, months: list) -> DataFrame:
    """The measures of all four facts by month and division, under filters on dimensions.

    ``filters`` maps dimension names to conditions; each reaches the facts linked to that dimension and no others. Every
    month of ``months`` and every division has a row.
    """
    facts = {
        "fact_sales": star.sales,
        "fact_web_traffic": star.traffic_with("date", "division_id", "sessions", "conversions"),
        "fact_iot_readings": star.readings_with("date", "division_id", "customer_id", "device_id", "alert_flag"),
        "fact_support_tickets": star.tickets,
    }
    by = ["year_month", "division_id"]
    groups = {name: fact.groupBy(year_month("date").alias("year_month"), "division_id") for name, fact in slice_star(facts, star.dimensions(), filters, STAR_LINKS).items()}
    sums = [
        groups["fact_sales"].agg(F.sum("total_amount_bdt").alias("revenue"), F.count("*").alias("orders"), F.sum("quantity").alias("devices_sold")),
        groups["fact_web_traffic"].agg(F.sum("sessions").alias("sessions"), F.sum("conversions").alias("conversions")),
        groups["fact_iot_readings"].agg(F.count_distinct("device_id").alias("active_devices"), pct(F.count_if("alert_flag"), F.count("*")).alias("alert_rate_pct")),
        groups["fact_support_tickets"].agg(F.count("*").alias("tickets"), F.avg("resolution_time_hrs").alias("avg_resolution_hrs"), F.avg("csat_score").alias("avg_csat")),
    ]
    spine = dimension_grid(star.raw.division_ref.select("division_id", "division_name"), year_month=months)
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return drill_across(spine, sums, by).select(
        "year_month", "division_id", "division_name", F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue_bdt"), count("orders"),
        F.coalesce("devices_sold", F.lit(0.0)).alias("devices_sold"), count("sessions"), pct("conversions", "sessions").alias("conversion_rate_pct"),
        count("active_devices"), "alert_rate_pct", count("tickets"), "avg_resolution_hrs", "avg_csat",
    )


def filtered_page_measures(
    spark: SparkSession, base: str, first=dt.date(2025, 12, 1), last=dt.date(2026, 2, 28), segment: str = K.SEGMENT_MEDIUM
) -> DataFrame:
    """Page measures by month and division for one range of dates (both ends included) and one customer segment."""
    months = [f"{m // 12}-{m % 12 + 1:02}" for m in range(first.year * 12 + first.month - 1, last.year * 12 + last.month)]
    filters = {"dim_date": F.col("date").between(first, last), "dim_customer": F.col("customer_segment") == segment}
    return page_measures(Star(spark, base), filters, months)


def member_revenue_trend_of(sales: DataFrame, dimensions: dict) -> DataFrame:
    """Monthly revenue of each member with growth and year-to-date total; ``dimensions`` maps a name to its column."""
    parts = []
    for name, column in dimensions.items():
        dated = sales.where("date IS NOT NULL").groupBy(F.col(column).alias("member"), month_start("date").alias("month"))
        totals = dated.agg(F.sum("total_amount_bdt").cast("decimal(28,2)").alias("revenue_bdt"))
        grown = calendar_growth(totals, "month", "revenue_bdt", by="member").select(F.lit(name).alias("dimension"), "*")
        parts.append(year_to_date(grown, "month", "revenue_bdt", by="member", out="ytd_revenue_bdt"))
    return append_batches(*parts).select(
        "dimension", "member", year_month("month").alias("year_month"), "revenue_bdt", "mom_growth_pct", F.col("ytd_revenue_bdt").cast("decimal(28,2)").alias("ytd_revenue_bdt")
    )


def member_revenue_trend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue of each division and device model, with calendar growth and running totals per year."""
    return member_revenue_trend_of(Star(spark, base).sales, {"division": "division_name", "device_model": "device_model"})
