"""Intermediate tables in the shared folder, so that a lost executor costs no recomputation."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.workspace import checkpoint_root


#: Options for tables that hold whole texts: about a quarter smaller than by default, for little more time.
DENSE = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def staged(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` as Parquet, with the writer's ``options``, under the shared checkpoint folder and read it back with its lineage cut."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/agrolens-llm/{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_spread(rows: DataFrame, per_key: DataFrame, key: str, total: int, parts: int = 1000) -> DataFrame:
    """Inner join of ``rows`` with ``per_key``, which has one row per key and in column ``n`` its number of rows.

    No task gets all rows of a frequent key. Keys with more than 1/``parts`` of all ``total`` rows are fewer than
    ``parts``, so a list of them can be sent to every task. Their rows are dealt by a hash, and their row of ``per_key`` is
    repeated for each part. ``n`` is left out of the result.
    """
    share = F.ceil(F.col("n") * parts / max(total, 1)).cast("int")
    frequent = per_key.where(F.col("n") * parts > total).select(key, share.alias("parts"))
    dealt = rows.join(F.broadcast(frequent), key, "left")
    part = F.coalesce(F.pmod(F.xxhash64(*(c for c in rows.columns if c != key)), F.col("parts")).cast("int"), F.lit(0))
    repeated = per_key.withColumn("part", F.explode(F.sequence(F.lit(0), F.greatest(share, F.lit(1)) - 1)))
    return dealt.withColumn("part", part).drop("parts").join(repeated.drop("n"), [key, "part"]).drop("part")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()``; names a checkpoint folder first if the session has none."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def numbered(docs: DataFrame) -> DataFrame:
    """(number, doc): each row of ``docs`` as a struct with a number of its own.

    The numbers are written with the rows, so they stay the same whoever reads them, also after an executor is lost. They
    tell rows apart whose ids are repeated or null, and no column of ``docs`` can clash with them."""
    return staged(docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")))
