"""Publications switch as a whole, single months are read alone, and saved counters are used again."""

import shutil
from pathlib import Path

import pytest

from agrolens.plans import cleaning_jobs, dashboard
from agrolens.plans.star import Star
from agrolens.sources.files import write_table
from agrolens.sources.publication import current_publication, publish, publish_table, read_partition
from agrolens.workspace import output_dir


def test_a_stopped_publication_leaves_the_old_one_whole(spark, tmp_path):
    folder = str(tmp_path / "out")

    def write(n, stop=False):
        def run(place):
            write_table(spark.range(n), f"{place}/fact")
            if stop:
                raise RuntimeError("stopped midway")
            write_table(spark.range(n * 10), f"{place}/summary")
        return run

    def sizes():
        path = current_publication(spark, folder)
        return tuple(spark.read.parquet(f"{path}/{name}").count() for name in ("fact", "summary"))

    assert current_publication(spark, folder) is None
    publish(spark, folder, write(1))
    publish(spark, folder, write(2))
    assert sizes() == (2, 20)
    with pytest.raises(RuntimeError):
        publish(spark, folder, write(3, stop=True))
    assert sizes() == (2, 20)
    publish(spark, folder, write(4))
    assert sizes() == (4, 40)


def test_a_table_can_be_made_from_its_own_publication(spark, tmp_path):
    folder = str(tmp_path / "out")
    first = publish_table(spark.range(5), folder)
    assert publish_table(first.union(first), folder).count() == 10 and first.count() == 5


def test_dashboard_facts_and_summaries_agree(spark, sf001):
    """A second run replaces the first: nothing is added, and the summaries are those of the published facts."""
    before = sorted(dashboard.dashboard_publish(spark, sf001).collect())
    assert sorted(dashboard.dashboard_publish(spark, sf001).collect()) == before
    path = current_publication(spark, output_dir(spark, sf001, "dashboard_publish"))
    read = lambda name: spark.read.parquet(f"{path}/{name}")
    revenue = read("fact_sales").groupBy("division_name").sum("total_amount_bdt").collect()
    summary = {r.division_name: r.revenue_bdt for r in read("division_summary").collect()}
    assert all(summary[name] == total for name, total in revenue)
    want = sorted(dashboard.monthly_trend(spark, sf001).collect())
    assert [r[:4] for r in sorted(read("monthly_trend").collect())] == [r[:4] for r in want]


def test_one_month_is_read_without_the_others(spark, sf001, tmp_path):
    star, path = Star(spark, sf001), str(tmp_path / "facts")
    dashboard.write_facts({"fact_support_tickets": star.tickets}, path)
    fact = Path(path) / "fact_support_tickets"
    other = next(p for p in fact.glob("year_month=*") if "2025-12" not in p.name)
    for part in other.glob("*.parquet"):
        part.write_bytes(b"made up for the test: unreadable")
    month = read_partition(spark, str(fact), star.tickets.schema, "year_month", "2025-12")
    want = star.tickets.where("date BETWEEN '2025-12-01' AND '2025-12-31'")
    assert sorted(month.collect()) == sorted(want.collect())
    assert read_partition(spark, str(fact), star.tickets.schema, "year_month", "1999-01").count() == 0


def test_quality_report_uses_saved_counters(spark, sf001, tmp_path, monkeypatch):
    base = str(tmp_path / "tables")
    shutil.copytree(sf001, base, ignore=shutil.ignore_patterns("doc*", "emb*", "pages*", "lineitem*", "sensor*", "events*"))
    Path(base).chmod(0o755)  # the copy of a read-only folder is read-only too
    tables = cleaning_jobs.Tables(spark, base)
    report = sorted(cleaning_jobs.quality_report(spark, base).collect(), key=str)
    with monkeypatch.context() as m:
        m.setattr(cleaning_jobs, "write_counted", None)  # cleaning anything again would fail
        assert sorted(cleaning_jobs.quality_report(spark, base).collect(), key=str) == report
    orders = spark.createDataFrame(tables.device_orders.limit(7).collect(), tables.device_orders.schema)
    orders.write.mode("append").parquet(f"{base}/extra")
    shutil.move(tables.path("device_orders"), f"{base}/old")
    shutil.move(f"{base}/extra", tables.path("device_orders"))
    changed = {(r.dataset, r.metric): r.value for r in cleaning_jobs.quality_report(spark, base).collect()}
    assert changed["sales_export", "rows_before"] == 7
    assert all(changed[r.dataset, r.metric] == r.value for r in report if r.dataset != "sales_export")


def test_empty_exports_have_counters(spark, tmp_path):
    tables = {"traffic": cleaning_jobs.TRAFFIC_EXPORT, "sales": cleaning_jobs.DEVICE_ORDERS}
    for name, schema in tables.items():
        cleaned = getattr(cleaning_jobs, f"clean_{name}")(spark.createDataFrame([], schema))
        counters = {r.metric: r.value for r in cleaning_jobs.write_counted(cleaned, str(tmp_path / name)).collect()}
        assert counters["rows_before"] == counters["rows_after"] == 0
