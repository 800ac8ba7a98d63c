"""Refreshing published readings touches only months that change, and can be repeated."""

from pathlib import Path

from pyspark.sql import functions as F

from agrolens.plans.telemetry_ops import add_to_months, alert_episodes_of
from agrolens.sources.files import write_table


def test_only_months_with_new_readings_are_written_again(spark, tmp_path):
    path, staging = str(tmp_path / "readings"), str(tmp_path / "new")
    rows = lambda *ids: spark.createDataFrame([(i, f"2025-{i // 10:02}") for i in ids], "reading_id long, year_month string")
    files = lambda: {str(f): f.stat().st_mtime_ns for f in Path(path).rglob("*.parquet")}
    write_table(rows(10, 11, 20, 30), path, partition_by=["year_month"])
    before = files()
    assert sorted(r.reading_id for r in add_to_months(path, rows(11, 12, 40), staging).collect()) == [12, 40]
    after = files()
    kept = {f for f in before if "2025-01" not in f}
    assert len(kept) == 2 and all(after.get(f) == before[f] for f in kept) and not set(after) & (set(before) - kept)
    assert sorted(r.reading_id for r in spark.read.parquet(path).collect()) == [10, 11, 12, 20, 30, 40]
    assert add_to_months(path, rows(11, 12, 40), staging).count() == 0 and files() == after


def test_episodes_go_on_over_midnight_but_not_over_other_readings(spark):
    types = ["a", "a", "None", "a", "b", "b", "b", "b", "b", "None", "a", "None", "a"]
    hours = [1, 2, 3, 4, 23, 30, 31, 50, 75, 76, 80, 81, 82]
    rows = [(i, "d", h * 3600, t) for i, (h, t) in enumerate(zip(hours, types))]
    readings = spark.createDataFrame(rows, "reading_id long, device_id string, s long, alert_type string").withColumn("reading_ts", F.timestamp_seconds("s")).drop("s")
    hour = lambda c: (F.unix_seconds(c) / 3600).cast("int").alias(c)
    got = alert_episodes_of(readings).select("first_reading_id", "alert_type", hour("started_at"), hour("last_alert_at"), hour("ended_at"), "readings").collect()
    assert sorted(map(tuple, got)) == [(0, "a", 1, 2, 3, 2), (3, "a", 4, 4, 23, 1), (4, "b", 23, 75, 76, 5), (10, "a", 80, 80, 81, 1), (12, "a", 82, 82, None, 1)]
