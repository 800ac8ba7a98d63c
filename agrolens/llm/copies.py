"""Exact copies of texts, with frequent texts found first and kept out of the shuffle.

A text that makes up a large share of all rows would send that share to one task. So a first pass runs a Misra-Gries
sketch over the texts' digests: it tracks a bounded number of them and misses none that holds more than a small share
of the rows. The digests it reports are counted exactly, and what is known of them (how many rows, which one stays) is
broadcast, so their rows are decided where they lie. All other digests are rare, and are grouped by a shuffle.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrolens.llm.staging import staged

#: Digests that the sketch tracks; one with more than about 4 / TRACKED of all rows is always reported.
TRACKED = 20_000
#: Digests taken from the sketch, counted exactly and broadcast: a few hundred kilobytes.
FREQUENT = 2_000
#: Sketches are merged in so many groups before the last merge, so that no task reads those of all tasks.
MERGES = 256


def ascii_lower(text: str) -> Column:
    """The text with A-Z in lower case and all other letters as they are; null is empty."""
    filled = F.coalesce(F.col(text), F.lit(""))
    only_ascii = F.length(filled) == F.octet_length(filled)
    return F.when(only_ascii, F.lower(filled)).otherwise(F.translate(filled, ascii_uppercase, ascii_lowercase))


def frequent_digests(rows: DataFrame, digest: str) -> DataFrame:
    """At most ``FREQUENT`` values of ``digest``, among them every one that holds a large share of the rows."""
    tasks = rows.select(digest, (F.spark_partition_id() % MERGES).alias("part"))
    parts = tasks.groupBy("part").agg(F.expr(f"approx_top_k_accumulate({digest}, {TRACKED})").alias("sketch"))
    # Grouped by a constant, an empty table gives no sketch instead of an error.
    top = parts.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED}), {FREQUENT})").alias("top"))
    return top.select(F.explode("top.item").alias(digest))


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, keep_id, group_size, kept, text_sha256) for each row: which row of those with an equal text stays.

    Texts are equal if they are identical but for the case of A-Z; a null text equals an empty one. The row with the
    largest key stays, null keys coming last; if that row is repeated, exactly one of its copies stays. An empty table
    gives an empty result. Other columns of ``docs`` are not read.
    """
    digest = F.sha2(ascii_lower(text), 256)
    rows = staged(docs.select(F.col(key).alias("id"), digest.alias("digest"), F.monotonically_increasing_id().alias("row")))
    group = [F.count("*").alias("n"), F.max(F.struct("id", "row")).alias("stays")]
    frequent = rows.join(F.broadcast(frequent_digests(rows, "digest")), "digest", "left_semi").groupBy("digest").agg(*group)
    frequent = F.broadcast(staged(frequent))
    same = Window.partitionBy("digest")
    rare = rows.join(frequent, "digest", "left_anti").select("*", F.count("*").over(same).alias("n"), F.max(F.struct("id", "row")).over(same).alias("stays"))
    return rows.join(frequent, "digest").select(rare.columns).unionByName(rare).select(
        F.col("id").alias(key), F.col("stays.id").alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("row") == F.col("stays.row")).alias("kept"), F.col("digest").alias("text_sha256"),
    )


def exact_dedup(spark, folder: str) -> DataFrame:
    """For each document, the document that stays of those with the same text."""
    return exact_copies(spark.read.parquet(f"{folder}/documents.parquet"))
