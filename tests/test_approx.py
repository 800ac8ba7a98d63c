"""Approximate aggregates stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from agrolens.functions.dates import year_month
from agrolens.operators.cleaning import drop_duplicate_rows
from agrolens.plans.derivations import approx_active_devices, approx_division_medians
from agrolens.plans.star import Star
from agrolens.sources.tables import Tables


def test_active_devices_within_six_percent(spark, sf001):
    approx = approx_active_devices(spark, sf001)
    exact = Star(spark, sf001).readings.groupBy(year_month("date").alias("year_month"), "division_name").agg(
        F.count_distinct("device_id").alias("exact"), F.count("*").alias("n")
    )
    joined = approx.join(exact, approx["year_month"].eqNullSafe(exact["year_month"]) & approx["division_name"].eqNullSafe(exact["division_name"]))
    rows = joined.collect()
    assert len(rows) == approx.count() == exact.count()
    for r in rows:
        assert abs(r["active_devices"] - r["exact"]) <= 0.06 * r["exact"]
        assert r["readings"] == r["n"]


def test_division_medians_rank_within_one_percent(spark, sf001):
    approx = {r["division_name"]: r for r in approx_division_medians(spark, sf001).collect()}
    rows = drop_duplicate_rows(Tables(spark, sf001).traffic_export)
    for col, name, count in (("bounce_rate_pct", "bounce_median", "n_bounce"), ("avg_session_duration_sec", "duration_median", "n_duration")):
        for div, r in approx.items():
            values = sorted(x[0] for x in rows.filter(F.col("division_name") == div).select(col).collect() if x[0] is not None)
            n = len(values)
            assert r[count] == n
            m = r[name]
            assert m in values
            lo = values.index(m) + 1
            hi = n - values[::-1].index(m)
            middle = (n + 1) / 2
            assert min(abs(k - middle) for k in range(lo, hi + 1)) <= 0.01 * n


def test_ingest_lateness_against_brute_force(spark):
    import datetime as dt
    import math

    from agrolens.plans.telemetry_ops import ingest_lateness_of
    from agrolens.schemas import SENSOR_READINGS

    utc = dt.timezone.utc
    rows = []
    for i in range(400):
        ts = dt.datetime(2025, 1 + (i % 3), 1 + (i % 27), 6, tzinfo=utc)
        delay = dt.timedelta(hours=(i * 37) % 200 / 3.0)
        rows.append((i, "D", "C", "P01", ts, ts + delay, None, None, None, None, None, None, None, None))
    rows.append(rows[0])  # a resend, counted once
    out = {r["year_month"]: r for r in ingest_lateness_of(spark.createDataFrame(rows, SENSOR_READINGS)).collect()}
    by_month = {}
    for r in rows[:-1]:
        by_month.setdefault(r[4].strftime("%Y-%m"), []).append((r[5] - r[4]).total_seconds() / 3600)
    assert set(out) == set(by_month)
    for m, delays in by_month.items():
        got = out[m]
        assert got["readings"] == len(delays)
        assert got["late_readings"] == sum(d > 24 for d in delays)
        assert math.isclose(got["max_delay_hours"], max(delays))
        ordered = sorted(delays)
        assert got["p99_delay_hours"] in ordered
        rank = ordered.index(got["p99_delay_hours"]) + 1
        assert abs(rank - 0.99 * len(delays)) <= 0.01 * len(delays) + 1
