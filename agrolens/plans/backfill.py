"""Late and corrected orders from dealers' workbooks, and their merge into the sales fact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.functions.numeric import parse_number
from agrolens.functions.text import strip_ws
from agrolens.plans.cleaning_jobs import SALES_COLUMNS, clean_sales
from agrolens.schemas import DEVICE_ORDERS
from agrolens.sources.files import read_written, write_table
from agrolens.sources.publication import publish_table
from agrolens.sources.tables import Tables
from agrolens.sources.workbook import decode_workbooks
from agrolens.workspace import output_dir

SALES_SHEET = "sales_export"


def workbook_sales(files: DataFrame) -> DataFrame:
    """The sales sheet of every workbook in ``files`` (file_name, content), as text columns.

    The files are dealt over the session's shuffle partitions, as the table may be a single scan task.
    """
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return decode_workbooks(files.select("file_name", "content").repartition(parts, "file_name"), SALES_SHEET, SALES_COLUMNS)


def workbook_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Every row of the sales sheets of all workbook exports, with its file and row number."""
    return workbook_sales(Tables(spark, base).workbook_exports)


def _typed(name: str, kind: str):
    """A cell's text as a value of a column's type; text that isn't such a value gives NULL."""
    if kind == "string":
        return F.col(name)
    number = parse_number(strip_ws(name), "decimal(38,10)")
    if kind == "bigint":
        return F.when(number == F.floor(number), number.try_cast("bigint"))
    return number.try_cast(kind)


def latest_versions(sheets: DataFrame) -> DataFrame:
    """One typed row per order_id of the workbook rows, with its ``source_file``.

    The row of the greatest file name wins, then that of the greatest row number. It is taken whole: what it lacks isn't
    filled from other versions. Rows without an order_id are left out.
    """
    typed = [_typed(f.name, f.dataType.simpleString()).alias(f.name) for f in DEVICE_ORDERS.fields]
    rows = sheets.where("order_id IS NOT NULL").select(F.struct("source_file", "sheet_row").alias("version"), F.struct(*typed, "source_file").alias("order"))
    return rows.groupBy("order.order_id").agg(F.max_by("order", "version").alias("order")).select("order.*")


def merge_orders(orders: DataFrame, latest: DataFrame) -> DataFrame:
    """``orders`` with the rows of ``latest`` in place of those with the same order_id, and with those that are new.

    Both hold each order once. Rows of ``orders`` have no ``source_file``. The sales fact, which is much larger, is only
    joined with the ids of the late orders, so it needs no shuffle while these are few enough to broadcast.
    """
    kept = orders.select(*SALES_COLUMNS, F.lit(None).cast("string").alias("source_file"))
    return kept.join(latest.select("order_id"), "order_id", "left_anti").select(kept.columns).unionByName(latest)


def sales_backfill_merge(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned sales fact with each order's latest version, published as a whole.

    It is always merged from the exports, never from an earlier result, so a rerun gives the same table.
    """
    t, out = Tables(spark, base), output_dir(spark, base, "sales_backfill_merge")
    write_table(latest_versions(workbook_sales(t.workbook_exports)), f"{out}/late_orders")
    merged = merge_orders(t.device_orders, read_written(spark, f"{out}/late_orders"))
    return publish_table(clean_sales(merged, keep=["source_file"]).df, f"{out}/sales")
