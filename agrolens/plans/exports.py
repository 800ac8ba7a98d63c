"""Export round trips: the customer export written as CSV and read back with declared types."""

from pyspark.sql import DataFrame, SparkSession

from agrolens.schemas import FARMERS
from agrolens.sources.files import read_typed_csv, write_csv
from agrolens.sources.tables import Tables
from agrolens.workspace import output_dir


def typed_csv_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Write the customer export as one headered CSV folder and read it back with the declared schema."""
    out = output_dir(spark, base, "typed_csv_roundtrip")
    write_csv(Tables(spark, base).farmers, out)
    return read_typed_csv(spark, out, FARMERS)
