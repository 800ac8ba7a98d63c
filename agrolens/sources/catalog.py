"""Load named tables into the session catalog and report their sizes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.operators.ordering import append_batches
from agrolens.sources.files import run_concurrently


def load_tables(spark: SparkSession, tables: dict, folder: str, max_parallel: int = 4) -> DataFrame:
    """Write each DataFrame under ``folder/<name>`` and register it as the catalog table ``name``.

    An existing table of the same name is replaced, never appended to, so a rerun after a stop leaves the
    same tables. Independent tables are written concurrently. Returns one row per table with the row and
    column counts of the table as loaded.
    """
    def load(name, df):
        def run():
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            df.write.mode("overwrite").option("path", f"{folder}/{name}").saveAsTable(name)
        return run

    run_concurrently({name: load(name, df) for name, df in tables.items()}, max_parallel)
    sizes = []
    for name in tables:
        loaded = spark.table(name)
        sizes.append(loaded.agg(F.count("*").alias("n_rows")).select(
            F.lit(name).alias("table"), F.col("n_rows").cast("bigint"), F.lit(len(loaded.columns)).cast("bigint").alias("n_cols")
        ))
    return append_batches(*sizes)
