"""Table, CSV and JSON writers and readers used by the jobs.

All writes replace earlier output at the same path (Spark's overwrite mode), so a rerun after a stop
leaves the same files behind.
"""

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# CSV dialect: RFC 4180 quoting (a quote inside a field is doubled), no trimming, UTF-8.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_table(df: DataFrame, path: str, partition_by=None) -> None:
    """Write Parquet, replacing whatever an earlier run left at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_written(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_if_there(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet dataset at ``path``; an empty DataFrame if there is none."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def files_state(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of the files at ``path``: another one means that they have changed.

    The files are listed, not read.
    """
    files = spark.read.format("binaryFile").load(path).select(F.xxhash64("path", "length", "modificationTime").alias("h"))
    return str(files.agg(F.struct(F.count("*"), F.sum(F.col("h").cast("decimal(38,0)")))).first()[0])


def write_csv(df: DataFrame, path: str) -> None:
    """CSV folder with a header; NULL is an empty field, an empty string is written as ``""``."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("nullValue", "").option("emptyValue", '""').csv(path)


# Marker the CSV parser substitutes for an unquoted empty field, which is then read as NULL; a quoted
# empty field ("") stays an empty string. A private-use character never appears in business text.
_NULL_MARK = "\ue000"


def read_typed_csv(spark: SparkSession, path: str, schema: StructType = None, line_breaks: bool = True) -> DataFrame:
    """Read a headered CSV with declared types; every column is text when no schema is given.

    An unquoted empty field is NULL and a quoted empty field is an empty string, mirroring ``write_csv``.
    With ``line_breaks``, quoted fields may hold line breaks, and each file is read by one task. Without, large files are
    split over many tasks: set it to False for large exports whose fields have none.
    """
    reader = (
        spark.read.options(**CSV_OPTIONS).option("multiLine", str(line_breaks).lower()).option("mode", "FAILFAST")
        .option("nullValue", _NULL_MARK).option("emptyValue", "")
    )
    if schema is None:
        return reader.option("inferSchema", "false").csv(path)
    return reader.schema(schema).csv(path)


def write_json_document(df: DataFrame, path: str) -> None:
    """Write a one-row DataFrame as a single JSON document (one part file), replacing earlier output."""
    df.coalesce(1).write.mode("overwrite").json(path)


def write_json_text(doc: DataFrame, path: str, column: str = "value") -> None:
    """Write one prepared JSON string column as a single text document."""
    doc.select(F.col(column)).coalesce(1).write.mode("overwrite").text(path)


def run_concurrently(tasks: dict, max_parallel: int = 4) -> dict:
    """Run independent write jobs from a few threads so small jobs overlap on the cluster.

    ``tasks`` maps a name to a function without arguments; returns name -> result. The first failure is
    raised after all submitted jobs have finished.
    """
    if len(tasks) <= 1 or max_parallel <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
