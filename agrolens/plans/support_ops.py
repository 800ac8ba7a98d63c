"""Support problems that come back, and setup help that buyers need soon after an order."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolens import constants as K
from agrolens.functions.dates import date_lit
from agrolens.functions.numeric import pct
from agrolens.operators.derive import period_of
from agrolens.plans.derivations import device_registry_of
from agrolens.plans.star import Star

SETUP_CATEGORY = "Device Setup"


def recurring_issues_of(tickets: DataFrame, registry: DataFrame, within_days: int = 30) -> DataFrame:
    """Per category and deployed model: tickets, and those that repeat an earlier one of the same customer and category.

    The ticket right before is the nearest one, so only its date needs comparing. Of two tickets on one day, the one with
    the smaller id came first.
    """
    before = F.lag("date").over(Window.partitionBy("customer_id", "category").orderBy("date", "ticket_id"))
    repeat = F.coalesce(F.datediff("date", before) <= within_days, F.lit(False))
    marked = tickets.select("customer_id", "category", repeat.alias("repeat"))
    joined = marked.join(registry.select("customer_id", "device_model"), "customer_id", "left")
    return joined.groupBy("category", "device_model").agg(
        F.count("*").alias("tickets"), F.count_if("repeat").alias("repeat_tickets"),
        F.count_distinct(F.when(F.col("repeat"), F.col("customer_id"))).alias("affected_customers"),
    ).withColumn("repeat_share_pct", pct("repeat_tickets", "tickets"))


def recurring_ticket_issues(spark: SparkSession, base: str) -> DataFrame:
    """Support tickets that follow another of the same kind within 30 days, per category and deployed device model."""
    s = Star(spark, base)
    return recurring_issues_of(s.tickets, device_registry_of(s.sales, s.raw.device_models))


def setup_help_of(sales: DataFrame, tickets: DataFrame, last_order: dt.date, within_days: int = 30) -> DataFrame:
    """Per division and period of the order: how many orders were followed by a setup ticket of the same customer in time.

    Each order is matched with the customer's first setup ticket on or after its date, without pairing orders and tickets:
    both are put in one order of dates per customer, and each order looks ahead to the next ticket.
    """
    orders = sales.where(F.col("date") <= date_lit(last_order)).select("customer_id", "date", "division_name", F.lit(None).cast("date").alias("ticket_date"))
    setup = tickets.where(F.col("category") == SETUP_CATEGORY).select("customer_id", "date", F.lit(None).cast("string").alias("division_name"), F.col("date").alias("ticket_date"))
    # On the day of an order, tickets stand after it, so that they are ahead of it.
    ahead = Window.partitionBy("customer_id").orderBy("date", F.col("ticket_date").isNotNull()).rowsBetween(0, Window.unboundedFollowing)
    both = orders.withColumn("is_order", F.lit(True)).unionByName(setup.withColumn("is_order", F.lit(False)))
    days = F.datediff(F.first("ticket_date", ignorenulls=True).over(ahead), "date")
    followed = both.select("*", days.alias("days")).where("is_order").withColumn("days", F.when(F.col("days") <= within_days, F.col("days")))
    return followed.groupBy("division_name", period_of("date", K.CUTOVER, K.SUPPORT_PERIODS).alias("period")).agg(
        F.count("*").alias("orders"), F.count("days").alias("orders_with_setup_ticket"), F.avg("days").alias("avg_days_to_ticket")
    ).select("division_name", "period", "orders", "orders_with_setup_ticket", pct("orders_with_setup_ticket", "orders").alias("setup_ticket_share_pct"), "avg_days_to_ticket")


def setup_help_after_purchase(spark: SparkSession, base: str) -> DataFrame:
    """Orders followed by a setup ticket within 30 days, per division, before and after the process change.

    Orders of the calendar's last 30 days are left out, as their tickets may still come.
    """
    s = Star(spark, base)
    return setup_help_of(s.sales, s.tickets, K.CALENDAR_END - dt.timedelta(days=30))
