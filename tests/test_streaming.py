"""The telemetry stream: resends and late rows, arrival order, and resuming from a checkpoint."""

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from agrolens.operators.joins import salted_lookup
from agrolens.plans.cleaning_jobs import clean_customers
from agrolens.plans.star import curate_readings
from agrolens.schemas import SENSOR_READINGS
from agrolens.sources.tables import Tables
from agrolens.streaming.readings_stream import curate_feed_to_table, daily_alerts_to_table, progress_folder, readings_stream_curation

UTC = dt.timezone.utc


def _reading(rid, day, hour, ingest_delay_days, battery, device="DEV9", owner="C0000000001", product="P03"):
    ts = dt.datetime(2025, 3, 1, hour, tzinfo=UTC) + dt.timedelta(days=day)
    return (rid, device, owner, product, ts, ts + dt.timedelta(days=ingest_delay_days), 50.0, 6.5, 20.0, 20.0, 20.0, 20.0, 50.0, battery)


def _write_feed(spark, folder, name, rows):
    spark.createDataFrame(rows, SENSOR_READINGS).coalesce(1).write.parquet(os.path.join(folder, name))


def _feed_files(spark, feed):
    """Copy each written feed part into one flat folder in arrival order."""
    flat = os.path.join(feed, "landing")
    os.makedirs(flat, exist_ok=True)
    for i, name in enumerate(sorted(n for n in os.listdir(feed) if n.startswith("batch"))):
        part = [p for p in os.listdir(os.path.join(feed, name)) if p.endswith(".parquet")][0]
        os.link(os.path.join(feed, name, part), os.path.join(flat, f"{i:03d}.parquet"))
    return flat


def test_stream_matches_batch_and_resumes_without_repeats(spark, sf001):
    work = tempfile.mkdtemp(prefix="agrolens-stream-", dir="/tmp")
    feed = os.path.join(work, "feed")
    first = [_reading(1, 0, 1, 0.1, 50.0), _reading(2, 0, 2, 0.1, 10.0), _reading(3, 1, 1, 0.1, 50.0)]
    # The second arrival resends reading 2 and brings a reading measured 30 days before it arrived.
    second = [_reading(2, 0, 2, 0.1, 10.0), _reading(4, 10, 1, 0.1, 12.0), _reading(5, -20, 3, 30.0, 50.0)]
    _write_feed(spark, feed, "batch-0", first)
    _write_feed(spark, feed, "batch-1", second)
    landing = _feed_files(spark, feed)
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    out = curate_feed_to_table(spark, landing, sf001, table, ckpt, max_files_per_trigger=1)
    assert sorted(r["reading_id"] for r in out.collect()) == [1, 2, 3, 4, 5]
    t = Tables(spark, sf001)
    batch = curate_readings(spark.read.parquet(landing), t.device_models, clean_customers(t.farmers, t.district_ref).df, t.division_ref)
    assert sorted(out.collect()) == sorted(batch.select(*out.columns).collect())
    # A restart with the same checkpoint and a new file appends only the new reading.
    _write_feed(spark, feed, "batch-2", [_reading(2, 0, 2, 0.1, 10.0), _reading(6, 11, 1, 0.1, 50.0)])
    os.link(os.path.join(feed, "batch-2", [p for p in os.listdir(os.path.join(feed, "batch-2")) if p.endswith(".parquet")][0]),
            os.path.join(landing, "002.parquet"))
    again = curate_feed_to_table(spark, landing, sf001, table, ckpt, max_files_per_trigger=1)
    ids = [r["reading_id"] for r in again.collect()]
    assert sorted(ids) == [1, 2, 3, 4, 5, 6]


def test_daily_alerts_final_days_and_open_days(spark, sf001):
    work = tempfile.mkdtemp(prefix="agrolens-daily-", dir="/tmp")
    feed = os.path.join(work, "feed")
    _write_feed(spark, feed, "batch-0", [_reading(1, 0, 1, 0.1, 10.0), _reading(2, 0, 5, 0.1, 50.0), _reading(2, 0, 5, 0.1, 50.0)])
    _write_feed(spark, feed, "batch-1", [_reading(3, 60, 1, 0.1, 50.0), _reading(4, 5, 1, 30.0, 10.0)])
    landing = _feed_files(spark, feed)
    out = os.path.join(work, "out")
    days = daily_alerts_to_table(spark, landing, sf001, out, max_files_per_trigger=1)
    got = {r["date"]: (r["readings"], r["alerts"], r["alert_rate_pct"]) for r in days.collect()}
    d0 = dt.date(2025, 3, 1)
    assert got == {d0: (2, 1, 50.0), d0 + dt.timedelta(days=5): (1, 1, 100.0), d0 + dt.timedelta(days=60): (1, 0, 0.0)}
    emitted = spark.read.parquet(os.path.join(out, "daily"))
    assert emitted.filter(F.col("date") == d0).count() == 1


def test_daily_alerts_rerun_adds_nothing(spark, sf001):
    work = tempfile.mkdtemp(prefix="agrolens-daily2-", dir="/tmp")
    feed = os.path.join(work, "feed")
    _write_feed(spark, feed, "batch-0", [_reading(1, 0, 1, 0.1, 10.0), _reading(2, 50, 1, 0.1, 50.0)])
    landing = _feed_files(spark, feed)
    out = os.path.join(work, "out")
    first = sorted(daily_alerts_to_table(spark, landing, sf001, out).collect())
    again = sorted(daily_alerts_to_table(spark, landing, sf001, out).collect())
    assert first == again and len(first) == 2
    assert spark.read.parquet(os.path.join(out, "daily")).count() <= 2


def test_repeated_owners_are_not_broadcast(spark):
    owners = spark.createDataFrame([("a", "x"), ("b", "y")], "owner string, area string")
    readings = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, None)], "id int, owner string")
    found = salted_lookup(readings, owners, "owner", ["area"], salt_of="id")
    assert sorted((r.id, r.area) for r in found.collect()) == [(1, "x"), (2, "y"), (3, None), (4, None)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_state_is_kept_on_disk_and_the_session_stays_as_it_was(spark, sf001):
    work = tempfile.mkdtemp(prefix="agrolens-state-", dir="/tmp")
    feed, option = os.path.join(work, "feed"), "spark.sql.streaming.stateStore.providerClass"
    _write_feed(spark, feed, "batch-0", [_reading(1, 0, 1, 0.1, 50.0)])
    before = spark.conf.get(option, None)
    curate_feed_to_table(spark, _feed_files(spark, feed), sf001, os.path.join(work, "table"), os.path.join(work, "ckpt"))
    with open(os.path.join(work, "ckpt", "offsets", "0")) as f:
        assert "RocksDBStateStoreProvider" in f.read()
    assert spark.conf.get(option, None) == before


def test_replaced_feed_file_is_read_again(spark, sf001):
    base = tempfile.mkdtemp(prefix="agrolens-replaced-", dir="/tmp")
    for name in ("farmers", "district_ref", "division_ref", "device_models"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), base)
    _write_feed(spark, base, "batch-0", [_reading(1, 0, 1, 0.1, 50.0), _reading(2, 0, 2, 0.1, 10.0)])
    _write_feed(spark, base, "batch-1", [_reading(1, 0, 1, 0.1, 50.0), _reading(2, 0, 2, 0.1, 60.0), _reading(3, 0, 3, 0.1, 50.0)])
    landing = _feed_files(spark, base)
    feed = os.path.join(base, "sensor_readings.parquet")
    got = []
    for file in ("000.parquet", "001.parquet", "001.parquet"):
        shutil.copy2(os.path.join(landing, file), feed)
        got.append(sorted((r.reading_id, r.battery_pct) for r in readings_stream_curation(spark, base).collect()))
    assert got == [[(1, 50.0), (2, 10.0)]] + 2 * [[(1, 50.0), (2, 60.0), (3, 50.0)]]


def test_progress_is_kept_while_feed_files_are_only_added(spark):
    work = tempfile.mkdtemp(prefix="agrolens-progress-", dir="/tmp")
    feed, out = os.path.join(work, "feed"), os.path.join(work, "out")
    os.makedirs(feed)
    for step, (file, content, folder) in enumerate([("a b", "1", "0"), ("c", "1", "0"), ("c", "22", "1"), ("d", "1", "1"), ("a b", "333", "2")]):
        with open(os.path.join(feed, file), "w") as f:
            f.write(content)
        assert progress_folder(spark, feed, out) == f"{out}/{folder}", step
