"""Top-k and batch union."""

from functools import reduce

from pyspark.sql import DataFrame


def top_k(df: DataFrame, order, k: int) -> DataFrame:
    """First ``k`` rows by ``order``; planned as a take-ordered (per-partition top-k, then merge)."""
    return df.orderBy(*order).limit(k)


def append_batches(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name."""
    return reduce(lambda a, b: a.unionByName(b), dfs)
