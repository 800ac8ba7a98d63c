"""Checks that every fact row finds its dimension rows, before reports are built on the star."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from agrolens.operators.ordering import append_batches
from agrolens.plans.star import STAR_LINKS, Star
from agrolens.sources.files import read_written, run_concurrently, write_table
from agrolens.workspace import output_dir

#: Dimensions of fixed size, whose keys can be broadcast at any scale.
FIXED_DIMENSIONS = ("dim_date", "dim_division", "dim_product")
REPORT = (
    "dimension string, fact string, key_column string, fact_rows bigint, null_keys bigint, orphan_rows bigint, "
    "orphan_keys bigint, repeated_dimension_keys bigint"
)


def with_broken_links(fact: DataFrame, dims: dict, links: dict) -> DataFrame:
    """``fact`` with the column ``breaks``: (dimension, key_column, key) of each link whose key the dimension doesn't have.

    ``links`` maps dimension names to key columns. Keys are compared exactly; a NULL key breaks no link. Row count and
    columns are otherwise unchanged.
    """
    broken = []
    for name, key in links.items():
        known = dims[name].where(F.col(key).isNotNull()).select(F.col(key), F.lit(True).alias(f"_in_{name}")).distinct()
        fact = fact.join(F.broadcast(known) if name in FIXED_DIMENSIONS else known, key, "left")
        orphan = F.col(key).isNotNull() & F.col(f"_in_{name}").isNull()
        broken.append(F.when(orphan, F.struct(F.lit(name).alias("dimension"), F.lit(key).alias("key_column"), F.col(key).cast("string").alias("key"))))
    return fact.withColumn("breaks", F.filter(F.array(*broken), lambda b: b.isNotNull())).drop(*(f"_in_{name}" for name in links))


def set_aside_orphans(name: str, fact: DataFrame, dims: dict, links: dict, path: str) -> list:
    """Write the rows of ``fact`` that break a link to ``path``, with what they break, and count each link in the same pass.

    Returns (dimension, fact, key_column, fact_rows, null_keys, orphan_rows, orphan_keys) for each link.
    """
    seen = Observation()
    nulls = [F.count_if(F.col(key).isNull()).alias(dim) for dim, key in links.items()]
    checked = with_broken_links(fact, dims, links).observe(seen, F.count("*").alias("rows"), *nulls)
    write_table(checked.where(F.size("breaks") > 0), path)
    broken = read_written(fact.sparkSession, path).select(F.explode("breaks").alias("b")).groupBy("b.dimension")
    orphans = {r.dimension: r for r in broken.agg(F.count("*").alias("orphans"), F.count_distinct("b.key").alias("keys")).collect()}
    counts = seen.get
    return [
        (dim, name, key, counts["rows"], counts[dim], *((orphans[dim].orphans, orphans[dim]["keys"]) if dim in orphans else (0, 0)))
        for dim, key in links.items()
    ]


def repeated_keys(dims: dict, links: dict) -> dict:
    """For each dimension, how many of its non-NULL keys several of its rows hold."""
    parts = [
        dims[name].where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").agg(F.count("*").alias("n")).select(F.lit(name).alias("dimension"), "n")
        for name, key in links.items()
    ]
    return {r.dimension: r.n for r in append_batches(*parts).collect()}


def check_links(facts: dict, dims: dict, links: dict, path: str) -> DataFrame:
    """One row per link of ``links``, (dimension, fact) to key, with its counts; orphan rows go to ``path``/<fact>."""
    of = {fact: {d: key for (d, f), key in links.items() if f == fact} for fact in facts}
    check = lambda fact: lambda: set_aside_orphans(fact, facts[fact], dims, of[fact], f"{path}/{fact}")
    counts = run_concurrently({fact: check(fact) for fact in facts})
    repeated = repeated_keys(dims, {d: key for (d, _), key in links.items()})
    rows = [(*row, repeated[row[0]]) for fact in facts for row in counts[fact]]
    return next(iter(facts.values())).sparkSession.createDataFrame(rows, REPORT)


def star_integrity(spark: SparkSession, base: str) -> DataFrame:
    """All relationships of the star with their missing and repeated keys; rows that break one are set aside by fact."""
    star = Star(spark, base)
    out = output_dir(spark, base, "star_integrity")
    write_table(check_links(star.facts(), star.dimensions(), STAR_LINKS, f"{out}/orphans").coalesce(1), f"{out}/report")
    return read_written(spark, f"{out}/report")
