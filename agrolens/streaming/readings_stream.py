"""Continuous curation of the telemetry feed and daily alert counts, with exactly-once file sinks.

The feed is a folder of Parquet files read in arrival order. Resends are dropped by a watermarked
deduplication on (reading_id, reading_ts): a reading can arrive up to ``max_lateness`` after it was
measured, so its dedup state is kept that long and then evicted, which bounds the state. The state is held on the
executors' disks, since a first run over a large feed keeps every reading in it. Progress (the
files consumed, the dedup and aggregation state, the sink's commit log) lives in a checkpoint folder, so
a stopped job resumes without losing or repeating rows. The checkpoint knows files by their path alone, so the jobs also
keep a list of their times and sizes, and begin anew when a file was replaced.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.functions.dates import utc_date
from agrolens.functions.numeric import pct
from agrolens.plans.cleaning_jobs import clean_customers
from agrolens.plans.star import READING_COLUMNS, enrich_readings
from agrolens.schemas import SENSOR_READINGS
from agrolens.sources.files import read_if_there, read_written, write_table
from agrolens.sources.tables import Tables
from agrolens.workspace import output_dir

MAX_LATENESS = "35 days"
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int = None) -> DataFrame:
    """Stream the Parquet files of the feed with the declared schema.

    ``path`` is a folder of feed files, or a single file, which is then watched in its folder by name.
    """
    reader = spark.readStream.schema(SENSOR_READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def progress_folder(spark: SparkSession, feed_path: str, out: str) -> str:
    """The folder below ``out`` for the table and the checkpoint of a stream over the feed.

    It stays the same while files are only added to the feed or taken from it. Once a listed file has another size or
    time, rows made from the old file would stay in the table, so the stream begins anew in another folder.
    """
    files = spark.read.format("binaryFile").load(feed_path).select("path", "length", "modificationTime")
    number = 0
    while True:
        folder = f"{out}/{number}"
        listed = read_if_there(spark, f"{folder}/files", files.schema)
        if listed.join(files, "path", "left_semi").join(files, files.columns, "left_anti").isEmpty():
            break
        number += 1
    added = files.join(listed, "path", "left_anti")
    if not added.isEmpty():
        added.write.mode("append").parquet(f"{folder}/files")
    return folder


def owner_snapshot(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write the cleaned customers once, so every micro-batch joins a fixed table instead of re-cleaning."""
    t = Tables(spark, base)
    write_table(clean_customers(t.farmers, t.district_ref).df, out)
    return read_written(spark, out)


def curate_stream(feed: DataFrame, models: DataFrame, owners: DataFrame, divisions: DataFrame,
                  max_lateness: str = MAX_LATENESS) -> DataFrame:
    """Deduplicate the feed within the lateness bound and enrich it like the batch curation."""
    unique = feed.withWatermark("reading_ts", max_lateness).dropDuplicates(["reading_id", "reading_ts"])
    return enrich_readings(unique, models, owners, divisions, [*READING_COLUMNS, "reading_ts"])


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams begun in this context keep their state on disk; a resumed one keeps it where it was."""
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    try:
        for name, value in STATE_ON_DISK.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_to_end(spark: SparkSession, writer) -> None:
    """Run an available-now stream until it has read its feed, and surface its failure, if any."""
    with state_on_disk(spark):
        query = writer.start()
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def curate_feed_to_table(spark: SparkSession, feed_path: str, base: str, table: str, checkpoint: str,
                         max_files_per_trigger: int = None, max_lateness: str = MAX_LATENESS) -> DataFrame:
    """Append curated readings of every not yet consumed feed file to ``table``; returns the table."""
    t = Tables(spark, base)
    owners = owner_snapshot(spark, base, f"{checkpoint}_owners")
    curated = curate_stream(read_feed(spark, feed_path, max_files_per_trigger), t.device_models, owners, t.division_ref, max_lateness)
    run_to_end(
        spark, curated.select(*READING_COLUMNS).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint).option("path", table)
        .outputMode("append").trigger(availableNow=True)
    )
    return read_written(spark, table)


def readings_stream_curation(spark: SparkSession, base: str) -> DataFrame:
    """Curate the telemetry feed as a stream into the readings table, resuming from saved progress."""
    feed = f"{base.rstrip('/')}/sensor_readings.parquet"
    out = progress_folder(spark, feed, output_dir(spark, base, "readings_stream_curation"))
    return curate_feed_to_table(spark, feed, base, f"{out}/table", f"{out}/checkpoint")


def _open_days(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Per-day counts still held in the aggregation state: days whose late rows could still arrive.

    Once the feed is exhausted these are final too; they are read with Spark's state data source.
    """
    meta = spark.read.format("state-metadata").load(checkpoint)
    agg_ops = [r["operatorId"] for r in meta.select("operatorId", "operatorName").collect() if "dedup" not in r["operatorName"].lower()]
    state = spark.read.format("statestore").option("operatorId", agg_ops[0]).load(checkpoint)
    window_key = [f.name for f in state.schema["key"].dataType.fields if f.name != "division_name"][0]
    flat = state.select(F.col("key.division_name").alias("division_name"), F.col(f"key.{window_key}.start").alias("_start"), "value.*")
    readings, alerts = flat.columns[2:4]
    return flat.select(
        "division_name", utc_date("_start").alias("date"), F.col(readings).alias("readings"), F.col(alerts).alias("alerts")
    )


def daily_alerts(curated: DataFrame) -> DataFrame:
    """Readings and alerts per division and UTC day; a day is emitted once the watermark passes it."""
    return curated.groupBy("division_name", F.window("reading_ts", "1 day").alias("day")).agg(
        F.count("*").alias("readings"), F.sum(F.col("alert_flag").cast("long")).alias("alerts")
    ).select("division_name", utc_date(F.col("day.start")).alias("date"), "readings", "alerts")


def daily_alerts_to_table(spark: SparkSession, feed_path: str, base: str, out: str,
                          max_files_per_trigger: int = None, max_lateness: str = MAX_LATENESS) -> DataFrame:
    """Run the daily alert stream over every not yet consumed feed file; returns all days seen so far.

    Finalised days are appended to ``out/daily`` as the watermark passes them. The result is that table
    plus the days still open in the aggregation state, which no more input can change once the feed has
    been consumed.
    """
    t = Tables(spark, base)
    owners = owner_snapshot(spark, base, f"{out}/owners")
    feed = read_feed(spark, feed_path, max_files_per_trigger)
    curated = curate_stream(feed, t.device_models, owners, t.division_ref, max_lateness)
    run_to_end(
        spark, daily_alerts(curated).writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/checkpoint").option("path", f"{out}/daily")
        .outputMode("append").trigger(availableNow=True)
    )
    final = read_written(spark, f"{out}/daily").select("division_name", "date", "readings", "alerts")
    days = final.unionByName(_open_days(spark, f"{out}/checkpoint"))
    return days.select(
        "division_name", "date", F.col("readings").cast("bigint"), F.col("alerts").cast("bigint"),
        F.bround(pct("alerts", "readings"), 2).alias("alert_rate_pct"),
    )


def alert_stream_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily readings and alerts per division from the telemetry stream, each day final once closed."""
    feed = f"{base.rstrip('/')}/sensor_readings.parquet"
    return daily_alerts_to_table(spark, feed, base, progress_folder(spark, feed, output_dir(spark, base, "alert_stream_daily")))
