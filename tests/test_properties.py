"""Properties: idempotent normalisation, shares summing to 100, year-to-date totals, partition independence."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from agrolens import constants as K
from agrolens.functions.text import canonical_label, strip_ws, title_case
from agrolens.plans.analyses import product_mix_of, regional_sales_of, segment_value_of
from agrolens.plans.exploration import alert_mix_of, device_mix_of
from agrolens.plans.measures import revenue_year_to_date_of
from agrolens.plans.star import Star

LABEL_CHARS = st.sampled_from(list("abcXYZ '-/\t") + ["ø", "É", "1"])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(LABEL_CHARS, max_size=12), min_size=1, max_size=20))
def test_label_normalisation_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    once = df.select(canonical_label("s", K.TRAFFIC_CHANNELS).alias("s"))
    twice = once.select(canonical_label("s", K.TRAFFIC_CHANNELS).alias("t"), "s")
    for r in twice.collect():
        assert r["t"] == r["s"]
    titled = df.select(title_case(strip_ws("s")).alias("a"), F.lower(strip_ws("s")).alias("b")).collect()
    for r in titled:
        assert r["a"].lower() == r["b"]


def test_shares_sum_to_100(spark, sf001):
    star = Star(spark, sf001)
    for df, col in ((device_mix_of(star.sales), "share_of_units_pct"), (alert_mix_of(star.readings), "share_pct")):
        assert abs(df.agg(F.sum(col)).first()[0] - 100.0) < 1e-9
    assert abs(regional_sales_of(star.sales).agg(F.sum("pct_of_total_revenue")).first()[0] - 100.0) < 0.5


def test_december_year_to_date_equals_year_total(spark, sf001):
    ytd = revenue_year_to_date_of(Star(spark, sf001).sales).collect()
    by_year = {}
    for r in ytd:
        by_year.setdefault(r["year_month"][:4], []).append(r)
    for year, rows in by_year.items():
        total = sum((r["revenue_bdt"] for r in rows), Decimal(0))
        last = max(rows, key=lambda r: r["year_month"])
        assert last["ytd_revenue_bdt"] == total


def test_results_do_not_depend_on_partitioning(spark, sf001):
    star = Star(spark, sf001)
    sales = star.sales
    for fn in (regional_sales_of, product_mix_of):
        assert sorted(fn(sales).collect()) == sorted(fn(sales.repartition(7, "order_id")).collect())
    a = segment_value_of(star.customers, sales).collect()
    b = segment_value_of(star.customers.repartition(3), sales.repartition(5)).collect()
    assert sorted(a) == sorted(b)


def test_lookups_keep_row_counts(spark, sf001):
    star = Star(spark, sf001)
    assert star.dim_customer.count() == star.raw.farmers.count()
    assert star.readings.count() == star.raw.sensor_readings.select("reading_id").distinct().count()
