"""Star joins: calendar attachment, key lookups, customer activity, slicing, drill-across and grids."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.functions.dates import year_month


def join_calendar(fact: DataFrame, calendar: DataFrame, how: str = "inner", cols=None, date_col: str = "date") -> DataFrame:
    """Attach calendar attributes by date. Inner drops dates outside the calendar; left keeps them.

    The calendar has one row per day of a fixed span, so broadcasting it is bounded.
    """
    cal = calendar if cols is None else calendar.select(date_col, *cols)
    return fact.join(F.broadcast(cal), date_col, how)


def unique_lookup(dim: DataFrame, keys, values) -> DataFrame:
    """Reduce a dimension to one row per key (the smallest values win) so a lookup never multiplies rows."""
    return dim.groupBy(*keys).agg(*[F.min(v).alias(v) for v in values])


def attach_keys(df: DataFrame, dim: DataFrame, on, cols, broadcast: bool = False, key_is_unique: bool = False) -> DataFrame:
    """Left lookup of ``cols`` by a single or composite natural key; row count is unchanged.

    The dimension is first reduced to one row per key, unless the caller knows the key is unique
    (``key_is_unique``), which saves a shuffle of a large dimension.
    """
    on = [on] if isinstance(on, str) else list(on)
    lookup = dim.select(*on, *cols) if key_is_unique else unique_lookup(dim, on, cols)
    return df.join(F.broadcast(lookup) if broadcast else lookup, on, "left")


def salted_lookup(fact: DataFrame, dim: DataFrame, key: str, cols, salt_of, buckets: int = 32) -> DataFrame:
    """Left lookup by ``key`` that spreads every key over ``buckets`` join partitions.

    Each fact row gets a salt from a hash of ``salt_of`` (a stable row identity, so a recomputed task
    salts the same way) and the dimension's rows are repeated once per salt, so a key holding a large
    share of the fact is split over ``buckets`` tasks. The dimension must have one row per key. It is never
    broadcast: the planner judges it by its files, but the repeated rows take many times their size.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_of) if isinstance(salt_of, str) else salt_of), F.lit(buckets))
    salted_fact = fact.withColumn("_salt", salt)
    salted_dim = dim.select(key, *cols).withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))))
    return salted_fact.join(salted_dim.hint("merge"), [key, "_salt"], "left").drop("_salt")


def adaptive_skew_handling(spark) -> bool:
    """Whether adaptive execution will split skewed join partitions in this session."""
    conf = spark.conf
    return conf.get("spark.sql.adaptive.enabled", "true").lower() == "true" and conf.get(
        "spark.sql.adaptive.skewJoin.enabled", "true"
    ).lower() == "true"


def denormalize(fact: DataFrame, lookups) -> DataFrame:
    """Copy dimension attributes onto fact rows by chained left lookups; row count is unchanged.

    ``lookups`` holds (dimension, key, columns, broadcast, key_is_unique) tuples applied in order, so a
    later lookup may use a column an earlier one added. Broadcast only dimensions of fixed size;
    data-sized dimensions are left to the planner (a broadcast when small, else a sort-merge join with
    skew splitting).
    """
    out = fact
    for dim, key, cols, broadcast, key_is_unique in lookups:
        out = attach_keys(out, dim, key, cols, broadcast, key_is_unique)
    return out


def customer_activity(customers: DataFrame, sales: DataFrame, signup_col: str = "signup_date", keep=()) -> DataFrame:
    """Per customer: orders, revenue, and revenue in the signup calendar month; non-buyers are kept.

    Sales are first reduced to one row per customer and month (map-side combined, so a customer who
    orders very often costs no more than any other), and only then joined to the customers, so the join
    is one-to-few on both sides. Sales of unknown customers drop out of the left join. ``keep`` names
    customer columns to carry through (for example a segment to group by afterwards).
    """
    monthly = (
        sales.groupBy("customer_id", year_month("date").alias("_ym"))
        .agg(F.count("*").alias("_n"), F.sum("total_amount_bdt").alias("_rev"))
    )
    cust = customers.select("customer_id", year_month(signup_col).alias("signup_month"), *keep)
    joined = cust.join(monthly, "customer_id", "left")
    same = F.when(F.col("_ym") == F.col("signup_month"), F.col("_rev"))
    return joined.groupBy("customer_id", "signup_month", *keep).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orders"),
        F.sum("_rev").alias("revenue_bdt"),
        F.coalesce(F.sum(same), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("same_month_revenue_bdt"),
    )


def slice_star(facts: dict, dims: dict, filters: dict, links: dict) -> dict:
    """Apply dimension filters to the facts related to each dimension, leaving other facts whole.

    ``filters`` maps a dimension name to a predicate, ``links`` maps (dimension, fact) to the join key.
    Each related fact is semi-joined with the filtered dimension; the planner broadcasts it when it is
    small. A dimension without any link is an error: its filter would reach nothing.
    """
    unknown = sorted(set(filters) - {dim_name for dim_name, _ in links})
    if unknown:
        raise ValueError(f"no relationship links these dimensions to a fact: {', '.join(unknown)}")
    out = {}
    for fact_name, fact in facts.items():
        sliced = fact
        for dim_name, predicate in filters.items():
            key = links.get((dim_name, fact_name))
            if key is None:
                continue
            keep = dims[dim_name].filter(predicate).select(key).distinct()
            sliced = sliced.join(keep, key, "left_semi")
        out[fact_name] = sliced
    return out


def drill_across(spine: DataFrame, summaries, key, fill=None) -> DataFrame:
    """Line up per-key aggregates of several facts on one spine of keys, filling gaps.

    Each summary must already be aggregated to ``key`` so no fact rows are multiplied.
    """
    key = [key] if isinstance(key, str) else list(key)
    joined = reduce(lambda acc, s: acc.join(s, key, "left"), summaries, spine)
    return joined.fillna(fill) if fill else joined


def dimension_grid(spine: DataFrame, **members) -> DataFrame:
    """Every row of ``spine`` repeated for every combination of the given member lists.

    ``members`` maps a column name to the values of a small, fixed-size list (divisions of the reference
    table, the seven channels). The lists are expanded with ``explode`` on each spine row, so the grid is
    generated inside the spine's tasks without a join.
    """
    out = spine
    for name, values in members.items():
        out = out.withColumn(name, F.explode(F.array(*[F.lit(v) for v in values])))
    return out


def single_row(spark, *parts: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates side by side in one row.

    The parts are stacked (each row carries only its own columns) and folded with ``first`` ignoring
    NULLs, so every part runs once and no join is needed.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    cols = [c for part in parts for c in part.columns]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])
