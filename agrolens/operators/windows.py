"""Window operators over aggregated totals, plus gapless key assignment over a whole fact."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrolens.functions.numeric import ratio


def _cols(x):
    return [x] if isinstance(x, str) else list(x)


def row_growth(df: DataFrame, order: str, value: str, by=(), out: str = "growth_pct") -> DataFrame:
    """% change on the previous existing row, (value - previous) x 100 / previous; gaps are skipped.

    NULL for the first row or after a zero. Run it over aggregated rows (months, divisions).
    """
    w = Window.partitionBy(*_cols(by)).orderBy(order)
    v = F.col(value).cast("double")
    prev = F.lag(v).over(w)
    return df.withColumn(out, F.try_divide((v - prev) * F.lit(100.0), prev))


def fill_months(totals: DataFrame, month_col: str, value: str, by=()) -> DataFrame:
    """One row per member and calendar month (first day) from the first to the last month of the whole table.

    Months without rows hold 0. Every member gets the same months; a NULL in ``by`` is a member of its own.
    """
    by, kind = _cols(by), totals.schema[value].dataType
    bounds = totals.agg(F.min(month_col).alias("lo"), F.max(month_col).alias("hi")).where("lo IS NOT NULL")
    months = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias(month_col))
    if by:
        # A few hundred months at most, so they are repeated for each member by a broadcast.
        months = totals.select(*by).distinct().crossJoin(F.broadcast(months))
    dense = totals.select(*by, month_col, value).unionByName(months.withColumn(value, F.lit(0).cast(kind)))
    return dense.groupBy(*by, month_col).agg(F.sum(value).cast(kind).alias(value))


def calendar_growth(totals: DataFrame, month_col: str, value: str, by=(), out: str = "mom_growth_pct") -> DataFrame:
    """% change on the previous calendar month, per member of ``by``; months without rows count as zero.

    ``totals`` holds one row per member and month (first day of month), so the windows run over months, never over
    fact rows. NULL for the first month and after a zero.
    """
    prev = F.lag(value).over(Window.partitionBy(*_cols(by)).orderBy(month_col))
    return fill_months(totals, month_col, value, by).withColumn(out, ratio(F.col(value) - prev, prev) * F.lit(100.0))


def year_to_date(totals: DataFrame, date_col: str, value: str, by=(), out: str = "ytd", grain: str = None) -> DataFrame:
    """Running total that restarts every 1 January, per member of ``by``, over one row per member and period.

    With a ``grain`` ("month", "week", "quarter"), rows are first added up to periods of that size, each dated by its
    first day.
    """
    by = _cols(by)
    if grain:
        totals = totals.groupBy(*by, F.trunc(date_col, grain).alias(date_col)).agg(F.sum(value).alias(value))
    w = Window.partitionBy(*by, F.year(date_col)).orderBy(date_col).rowsBetween(Window.unboundedPreceding, 0)
    return totals.withColumn(out, F.sum(value).over(w))


def rank_members(totals: DataFrame, value: str, by=(), out: str = "rank") -> DataFrame:
    """Descending rank; ties share a rank and leave gaps (30, 30, 10 -> 1, 1, 3)."""
    w = Window.partitionBy(*_cols(by)).orderBy(F.col(value).desc())
    return totals.withColumn(out, F.rank().over(w).cast("bigint"))


def share_of_total(totals: DataFrame, value: str, by=(), out: str = "share_pct", times_first: bool = False) -> DataFrame:
    """A member's % of the total over aggregated totals."""
    total = F.sum(value).over(Window.partitionBy(*_cols(by)))
    if times_first:
        share = F.try_divide(F.col(value).cast("double") * F.lit(100.0), total.cast("double"))
    else:
        share = ratio(F.col(value), total) * F.lit(100.0)
    return totals.withColumn(out, share)


def first_qualifying(df: DataFrame, key: str, order, cols, where: Column = None) -> DataFrame:
    """Each key's earliest row by ``order`` (a total order: later columns break ties), among rows passing ``where``.

    Planned as a grouped ``min`` of a struct, so it combines map-side and a key with very many rows never
    gathers them into one task.
    """
    order = _cols(order)
    rows = df if where is None else df.filter(where)
    packed = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in cols])).alias("_first")
    best = rows.groupBy(key).agg(packed)
    return best.select(key, *[F.col(f"_first._v_{c}").alias(c) for c in cols])


def assign_keys(
    df: DataFrame, order, prefix: str = "", width: int = 5, seq_col: str = "seq", key_col: str = "key",
    num_partitions: int = None, staging_path: str = None,
) -> DataFrame:
    """Gapless 1-based sequence numbers in a total order, and ``prefix`` + zero-padded keys.

    Rows are range-partitioned on the sort order (so one heavy leading value is split across tasks),
    sorted within partitions and numbered locally. The numbered rows are then materialised, as a table
    at ``staging_path`` or else as a checkpoint in the shared checkpoint folder, which fixes the
    numbering even if executors are lost; per-partition counts (one row per partition) then give each
    partition's offset.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("_part", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    if staging_path:
        ranged.write.mode("overwrite").parquet(staging_path)
        ranged = spark.read.parquet(staging_path)
    else:
        ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_mono").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    seq = F.col("_offset") + (F.col("_mono") - F.col("_first")) + F.lit(1)
    out = ranged.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
    out = out.withColumn(seq_col, seq.cast("bigint"))
    out = out.withColumn(key_col, F.concat(F.lit(prefix), F.format_string(f"%0{width}d", F.col(seq_col))))
    return out.drop("_part", "_mono", "_first", "_offset")
