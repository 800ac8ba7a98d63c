"""Plan checks: work stays in JVM expressions, scans read only needed columns, facts are never windowed whole."""

import pytest

from agrolens.plans import analyses, dashboard, derivations, exploration, measures

QUERIES = [
    analyses.regional_sales, analyses.segment_value, analyses.device_health, analyses.top_districts,
    exploration.before_after_lift, exploration.welch_ttest, dashboard.monthly_trend, dashboard.traffic_grid,
    dashboard.kpi_cards, dashboard.text_length_profile, measures.revenue_mom_growth, measures.district_revenue_rank,
    derivations.device_registry, derivations.reading_schedule, derivations.classify_alerts,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(derivations.label_period(spark, sf001))
    assert "ReadSchema: struct<ticket_id:string,date:date>" in plan


def test_order_keys_avoid_a_single_partition_window_over_orders(spark, sf001):
    df = derivations.order_key_assignment(spark, sf001)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "row_number()" not in plan


def test_alert_mix_reads_only_the_alert_measures(spark, sf001):
    """Repeated readings are told by their id and the columns in use; owners aren't joined."""
    plan = _plan(exploration.alert_mix(spark, sf001))
    assert "ReadSchema: struct<reading_id:bigint,soil_moisture_pct:double,soil_ph:double,battery_pct:double>" in plan
    assert "farmers" not in plan and "Join" not in plan


def test_monthly_sessions_read_only_their_columns(spark, sf001):
    assert "ReadSchema: struct<traffic_id:bigint,date:date,sessions:bigint>" in _plan(measures.sessions_mom_growth(spark, sf001))
