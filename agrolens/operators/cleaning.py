"""Cleaning steps for raw exports. Repairs are carried as flag columns so counters need one aggregate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrolens.functions.numeric import parse_number
from agrolens.functions.text import canonical_label, strip_ws, title_case


def normalize_text(df: DataFrame, col: str, labels=None) -> DataFrame:
    """Strip white space, then use the canonical spelling of ``labels`` (case-insensitive) or title case."""
    expr = canonical_label(col, labels) if labels else title_case(strip_ws(col))
    return df.withColumn(col, expr)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column (NULL equals NULL).

    Planned as a hash aggregate on all columns with map-side combining, so a row copied many times is
    collapsed before the shuffle.
    """
    return df.distinct()


def coerce_numeric(c) -> Column:
    """Trimmed text read as a double; empty, non-numeric and non-finite text gives NULL."""
    x = parse_number(strip_ws(c), "double")
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def impute_group_median(df: DataFrame, cols, by: str, suffix: str = "_missing", few_groups: bool = False) -> DataFrame:
    """Fill NULLs of ``cols`` with the exact median of the column's values in the same ``by`` group.

    A NULL group key is a group of its own, present values never change, and a group without values
    stays NULL. Medians come from a grouped aggregate (partial, then final) whose buffer grows with the
    distinct values per group, not the rows. The per-group result is joined back on a null-safe key;
    with ``few_groups`` (the groups are members of a fixed dimension, such as divisions) it is broadcast,
    so a large group never lands in one join task; otherwise the planner decides at run time.
    """
    medians = df.groupBy(F.col(by).alias("_grp")).agg(*[F.median(c).alias(f"_med_{c}") for c in cols])
    if few_groups:
        medians = F.broadcast(medians)
    joined = df.join(medians, df[by].eqNullSafe(medians["_grp"]), "left")
    filled = {c: F.coalesce(F.col(c), F.col(f"_med_{c}")) for c in cols}
    flags = {f"{c}{suffix}": F.col(c).isNull() for c in cols}
    return joined.withColumns(flags).withColumns(filled).drop("_grp", *[f"_med_{c}" for c in cols])


def repair_invalid(df: DataFrame, col: str, valid: Column, flag: str) -> DataFrame:
    """Invalid values become missing; every missing value then takes the exact median of the valid ones.

    The median is an uncorrelated scalar subquery: one aggregate job whose single value every task
    receives, and which Catalyst drops entirely when ``col`` is not used downstream.
    """
    median = df.agg(F.median(F.when(valid & F.col(col).isNotNull(), F.col(col).cast("double")))).scalar()
    value = F.when(valid, F.col(col).cast("double"))
    return df.withColumn(flag, F.col(col).isNotNull() & ~valid).withColumn(col, F.coalesce(value, median))


def impute_from_lookup(df: DataFrame, col: str, lookup: DataFrame, key: Column, lookup_key: str, lookup_value: str) -> DataFrame:
    """Fill a missing ``col`` from a unique-key lookup table; present values are kept, misses stay NULL."""
    joined = df.join(lookup, key == lookup[lookup_key], "left")
    return joined.withColumn(col, F.coalesce(F.col(col), lookup[lookup_value])).drop(lookup[lookup_key]).drop(lookup[lookup_value])
