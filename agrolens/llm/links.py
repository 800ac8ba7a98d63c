"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.llm.staging import checkpointed, join_spread


def one_of_each_group(group: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """One item of each group among ``linked`` (row numbers of ``group``); then all these groups become one.

    Links to the items returned connect the same things as links to all of ``linked``."""
    labels, first = np.unique(group[linked], return_index=True)
    if len(labels) > 1:
        group[np.isin(group, labels)] = labels[0]
    return linked[first]


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def _to_smallest(links: DataFrame, total: int) -> DataFrame:
    """Each link (a, b) with ``low``, the smallest of a and all its partners b. There are at most ``total`` links."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n")).withColumn("low", F.least("a", "low"))
    return join_spread(links, lowest, "a", total)


def components(links: DataFrame) -> DataFrame:
    """Label linked nodes with the smallest node they reach.

    ``links`` has two bigint columns; direction, repeats and links of a node with itself don't matter, and
    links with a null end are ignored. Returns (node, component) for every node that has a link to another.
    Each step hangs nodes on their smallest neighbour (alternating large-star and small-star), so the number
    of steps grows with the logarithm of the longest chain; a node with very many links is never gathered in
    one place, as only minima are taken and its links are dealt over tasks where they are joined.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).isNotNull() & F.col(b).isNotNull())
    links = checkpointed(links.where(F.col(links.columns[2]) & (F.col("a") > F.col("b"))).select("a", "b").distinct())
    before, now = None, _state(links)
    while before != now:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, 2 * now[0]).where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _to_smallest(large, 2 * now[0]).select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
        links = checkpointed(small.select("link.a", "link.b").where("a > b").distinct())
        before, now = now, _state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
