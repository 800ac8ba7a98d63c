"""Read the business tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from agrolens.schemas import RAW_TABLES


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` with the declared schema of ``name``."""
    return spark.read.schema(RAW_TABLES[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the raw tables under one folder: ``Tables(spark, base).farmers``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def __getattr__(self, name: str) -> DataFrame:
        if name not in RAW_TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)
