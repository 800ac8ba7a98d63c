"""Publish datasets as a whole: readers see all of the old publication or all of the new one, never a mix.

A publication folder holds two places, ``a`` and ``b``, and the list ``published``. A new publication is written to the
place that isn't in use. Only when all of it is there is one row appended to the list, which is a single file that
appears at once; from then on readers take the new place. A job that stops midway leaves the old publication as it was,
and the next one writes over what the stopped one left.

One job at a time may publish to a folder. Readers that began before the switch can finish: their files stay until the
publication after the next one is written.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from agrolens.sources.files import read_if_there, write_table

PLACES = ("a", "b")


def _last_number(spark: SparkSession, folder: str) -> int | None:
    return read_if_there(spark, f"{folder}/published", "number bigint").agg(F.max("number")).first()[0]


def current_publication(spark: SparkSession, folder: str) -> str | None:
    """The path that holds the datasets of the latest complete publication; None before the first one."""
    number = _last_number(spark, folder)
    return None if number is None else f"{folder}/{PLACES[number % 2]}"


def publish(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Let ``write`` put all datasets below the path it is given, then make them the current publication.

    ``write`` must replace what it finds there. Returns the path.
    """
    number = (_last_number(spark, folder) or 0) + 1
    path = f"{folder}/{PLACES[number % 2]}"
    write(path)
    spark.range(number, number + 1).toDF("number").coalesce(1).write.mode("append").parquet(f"{folder}/published")
    return path


def publish_table(df: DataFrame, folder: str) -> DataFrame:
    """Publish one table and return it as written. ``df`` may be made from the current publication of the same folder."""
    path = publish(df.sparkSession, folder, lambda place: write_table(df, f"{place}/table"))
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/table")


def read_partition(spark: SparkSession, path: str, schema: StructType, column: str, value: str) -> DataFrame:
    """The rows of one partition of the dataset at ``path``, without looking at any other partition.

    Only the partition's own folder is listed, so the time doesn't grow with the number of partitions. ``schema`` has the
    columns in the files. A partition that doesn't exist has no rows. ``value`` is text without characters that Spark
    escapes in folder names, such as a month.
    """
    return read_if_there(spark, f"{path}/{column}={value}", schema)
