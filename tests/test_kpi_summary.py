"""The headline summary agrees with the jobs that report its parts, is one JSON document, and is replaced by a rerun."""

import json
from pathlib import Path

from agrolens.plans import exploration
from agrolens.plans.star import Star
from agrolens.workspace import output_dir


def test_summary_equals_its_parts(spark, sf001):
    exploration.kpi_summary_report(spark, sf001)
    row = exploration.kpi_summary_report(spark, sf001).collect()
    assert len(row) == 1
    row, star = row[0], Star(spark, sf001)
    lift = exploration.before_after_lift(spark, sf001).first()
    assert (row.pre_ux_avg_conversion_rate_pct, row.conversion_rate_lift_pct) == (lift.pre_avg_conversion_rate_pct, lift.conversion_rate_lift_pct)
    assert abs(row.post_ux_avg_daily_sessions - lift.post_avg_daily_sessions) <= 0.051
    test = exploration.welch_ttest(spark, sf001).first()
    assert (round(test.t_stat, 3), test.significant) == (row.welch_t_stat, row.statistically_significant_at_0_05)
    orders, readings = star.raw.device_orders.collect(), star.readings.collect()
    assert (row.total_revenue_bdt, row.total_orders) == (sum(r.total_amount_bdt for r in orders), len(orders))
    assert row.total_devices_deployed == len({r.device_id for r in readings})
    assert abs(row.pct_iot_readings_with_alert - 100 * sum(r.alert_flag for r in readings) / len(readings)) <= 0.0051
    files = list(Path(output_dir(spark, sf001, "kpi_summary_report")).glob("*.json"))
    assert len(files) == 1 and json.loads(files[0].read_text())["total_orders"] == len(orders)
