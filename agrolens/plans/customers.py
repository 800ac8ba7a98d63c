"""What customers do after they sign up: buying again, adopting models, and one profile row for each of them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens import constants as K
from agrolens.functions.dates import year_month
from agrolens.functions.numeric import pct
from agrolens.operators.joins import drill_across
from agrolens.plans.derivations import device_registry_of
from agrolens.plans.star import Star
from agrolens.sources.publication import publish_table
from agrolens.workspace import output_dir


def _month_number(date: str):
    return F.year(date) * 12 + F.month(date)


def repeat_cohorts_of(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Per signup month and later month: customers of the cohort who buy in that month and had bought in an earlier one.

    A customer's sales are reduced to the set of months with any, so one who orders very often weighs no more than others.
    """
    months = sales.where("date IS NOT NULL").groupBy("customer_id").agg(F.collect_set(_month_number("date")).alias("months"))
    known = customers.select("customer_id", year_month("signup_date").alias("signup_month"), _month_number("signup_date").alias("signup"))
    active = known.join(months, "customer_id")
    again = active.select("signup_month", "signup", F.explode(F.array_except("months", F.array(F.array_min("months")))).alias("month"))
    repeats = again.groupBy("signup_month", (F.col("month") - F.col("signup")).cast("bigint").alias("months_after")).agg(F.count("*").alias("repeat_buyers"))
    last = active.agg(F.max(F.array_max("months"))).scalar()
    cohorts = known.groupBy("signup_month", "signup").agg(F.count("*").alias("cohort_size")).where(F.col("signup") < last)
    spine = cohorts.select("signup_month", "cohort_size", F.explode(F.sequence(F.lit(1).cast("bigint"), (last - F.col("signup")).cast("bigint"))).alias("months_after"))
    return drill_across(spine, [repeats], ["signup_month", "months_after"], fill={"repeat_buyers": 0}).select(
        "signup_month", "months_after", "cohort_size", "repeat_buyers", pct("repeat_buyers", "cohort_size").alias("repeat_share_pct")
    )


def repeat_purchase_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Share of each signup cohort that buys again, for every month after signup."""
    s = Star(spark, base)
    return repeat_cohorts_of(s.customers, s.sales)


def adoption_of(customers: DataFrame, sales: DataFrame, models: DataFrame) -> DataFrame:
    """Per farm-size segment and device model: customers, those who bought the model, and units; unsold models show 0."""
    bought = sales.groupBy("customer_id", "product_id").agg(F.sum("quantity").alias("units"))
    segments = customers.select("customer_id", "customer_segment")
    adopted = segments.join(bought, "customer_id").groupBy("customer_segment", "product_id").agg(F.count("*").alias("adopters"), F.sum("units").alias("units"))
    spine = segments.groupBy("customer_segment").agg(F.count("*").alias("customers")).crossJoin(F.broadcast(models.select("product_id", "device_model")))
    return drill_across(spine, [adopted], ["customer_segment", "product_id"], fill={"adopters": 0, "units": 0.0}).select(
        "customer_segment", "product_id", "device_model", "customers", "adopters", "units", pct("adopters", "customers").alias("adoption_pct")
    )


def device_adoption_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """How many customers of each farm-size segment have bought each device model."""
    s = Star(spark, base)
    return adoption_of(s.dim_customer, s.sales, s.raw.device_models)


def customer_profile_of(star: Star) -> DataFrame:
    """One row per customer with what the facts say of them. Each fact is added up per customer before it is joined."""
    sales = star.sales.groupBy("customer_id").agg(F.count("*").alias("orders"), F.sum("total_amount_bdt").alias("revenue"))
    deployed = device_registry_of(star.sales, star.raw.device_models).select("customer_id", F.col("device_model").alias("deployed_model"))
    readings = star.readings_with("customer_id", "date", "alert_flag").groupBy("customer_id").agg(
        F.count("*").alias("readings"), F.count_if("alert_flag").alias("alert_readings"), F.max("date").alias("last_reading_date")
    )
    unresolved = F.count_if(~F.col("status").eqNullSafe(K.STATUS_RESOLVED)).alias("unresolved_tickets")
    tickets = star.tickets.groupBy("customer_id").agg(F.count("*").alias("tickets"), unresolved, F.avg("csat_score").alias("avg_csat"))
    counts = dict.fromkeys(["orders", "readings", "alert_readings", "tickets", "unresolved_tickets"], 0)
    profile = drill_across(star.dim_customer.select("customer_id", "division_name", "customer_segment"), [sales, deployed, readings, tickets], "customer_id", fill=counts)
    return profile.select(
        "customer_id", "division_name", "customer_segment", "orders", F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue_bdt"),
        "deployed_model", "readings", "alert_readings", "last_reading_date", "tickets", "unresolved_tickets", "avg_csat",
    )


def customer_profile(spark: SparkSession, base: str) -> DataFrame:
    """Publish one wide row per customer across sales, deployed device, telemetry and support."""
    return publish_table(customer_profile_of(Star(spark, base)), output_dir(spark, base, "customer_profile"))
