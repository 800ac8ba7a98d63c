"""Joins that deal the rows of frequent keys over tasks."""

from collections import Counter

from pyspark.sql import functions as F

from agrolens.llm.links import components
from agrolens.llm.staging import join_spread


def test_join_deals_frequent_keys_and_loses_nothing(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 3 > 0, F.lit(7)).otherwise(F.col("id")).alias("k"), "id")
    per_key = rows.groupBy("k").agg(F.count("*").alias("n"), F.max("id").alias("top"))
    joined = join_spread(rows, per_key, "k", 20_000, 50)
    expected = rows.join(per_key.drop("n"), "k")
    assert joined.columns == expected.columns
    assert joined.exceptAll(expected).isEmpty() and expected.exceptAll(joined).isEmpty()


def test_components_around_a_node_with_most_links(spark):
    links = [(5, i) for i in range(10, 4000)] + [(i, i + 1) for i in range(5000, 5040)] + [(3999, 2), (None, 1), (8, 8)]
    found = components(spark.createDataFrame(links, "x long, y long")).collect()
    assert Counter(r.component for r in found) == {2: 3992, 5000: 41} and len({r.node for r in found}) == len(found)
