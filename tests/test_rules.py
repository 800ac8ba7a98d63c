"""Hand-computed cases for the business rules, on small rows built here (including NULLs and ties)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from agrolens import constants as K
from agrolens.functions.dates import parse_mixed_dates, utc_date
from agrolens.functions.text import canonical_label, title_case
from agrolens.operators import cleaning, derive, windows
from agrolens.operators.stats import welch_ttest
from agrolens.plans.cleaning_jobs import clean_customers, clean_sales, clean_traffic, write_counted
from agrolens.plans.measures import period_kpis_of
from agrolens.plans.exploration import before_after_of
from agrolens.schemas import DEVICE_ORDERS, DISTRICT_REF, FARMERS, TRAFFIC_EXPORT

D = dt.date


def test_calendar_span_periods_weeks_and_weekend(spark):
    cal = derive.build_calendar(spark)
    rows = {r["date"]: r for r in cal.collect()}
    assert len(rows) == 485
    periods = [r["period_flag"] for r in rows.values()]
    assert periods.count("Pre-UX Overhaul") == 334 and periods.count("Post-UX Overhaul") == 151
    assert rows[D(2025, 12, 29)]["week"] == 1 and rows[D(2025, 12, 29)]["year"] == 2025
    assert rows[D(2025, 1, 3)]["is_weekend"] and rows[D(2025, 1, 3)]["day_name"] == "Friday"
    assert not rows[D(2025, 1, 5)]["is_weekend"]
    assert rows[D(2025, 12, 1)]["period_flag"] == "Post-UX Overhaul"
    assert rows[D(2025, 2, 1)]["agri_season"] == "Rabi (Winter)"
    assert rows[D(2025, 3, 1)]["agri_season"] == "Kharif-1 (Pre-Monsoon/Boro)"
    assert rows[D(2025, 10, 31)]["agri_season"] == "Kharif-2 (Monsoon/Aman)"
    assert rows[D(2025, 4, 1)]["quarter"] == "Q2" and rows[D(2025, 4, 1)]["month_name"] == "April"
    assert rows[D(2025, 4, 1)]["year_month"] == "2025-04"


def test_farm_size_bands_edges(spark):
    df = spark.createDataFrame([(1.99,), (2.0,), (5.0,), (5.01,), (None,)], "x double")
    got = [r[0] for r in df.select(derive.band_of("x")).collect()]
    assert got == [K.SEGMENT_SMALL, K.SEGMENT_MEDIUM, K.SEGMENT_MEDIUM, K.SEGMENT_LARGE, None]


def test_net_amount_is_exact(spark):
    df = spark.createDataFrame([(3, 4800, 5), (3, 4900, 5), (-1, 100, 0), (None, 100, 0), (0, 2600, 10)], "q long, p long, d long")
    got = [r[0] for r in df.select(derive.net_amount("q", "p", "d")).collect()]
    assert got == [Decimal("13680.00"), Decimal("13965.00"), None, None, Decimal("0.00")]


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(2.0,), (50.0,), (99.0,), (None,)], "soil_moisture_pct double")
    got = [r[0] for r in derive.clip_values(df, {"soil_moisture_pct": (5.0, 95.0, 1)}).collect()]
    assert got == [5.0, 50.0, 95.0, None]


def test_clip_rounds_half_to_even_on_recorded_decimals(spark):
    df = spark.createDataFrame([(6.585,), (6.575,), (29.65,), (29.75,)], "soil_ph double")
    got = [r[0] for r in derive.clip_values(df, {"soil_ph": (4.2, 8.5, 2)}).collect()]
    assert got[:2] == [6.58, 6.58]
    df = spark.createDataFrame([(29.65,), (29.75,)], "m double")
    got = [r[0] for r in derive.clip_values(df, {"m": (5.0, 95.0, 1)}).collect()]
    assert got == [29.6, 29.8]


@pytest.mark.parametrize("battery,ph,moisture,expected", [
    (14.0, 4.0, 10.0, K.ALERT_LOW_BATTERY),
    (15.0, 5.19, 10.0, K.ALERT_PH),
    (15.0, 5.2, 14.9, K.ALERT_MOISTURE),
    (15.0, 7.8, 85.0, K.ALERT_NONE),
    (None, 7.9, None, K.ALERT_PH),
    (None, None, None, K.ALERT_NONE),
    (None, None, 86.0, K.ALERT_MOISTURE),
])
def test_alert_rules_first_match_wins(spark, battery, ph, moisture, expected):
    df = spark.createDataFrame([(battery, ph, moisture)], "battery_pct double, soil_ph double, soil_moisture_pct double")
    row = derive.classify_alerts(df).first()
    assert row["alert_type"] == expected
    assert row["alert_flag"] == (expected != K.ALERT_NONE)


def test_schedule_edges(spark):
    end = K.CALENDAR_END
    starts = [end - dt.timedelta(days=d) for d in (20, 14, 3, 0)] + [end + dt.timedelta(days=1)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(starts)], "k int, start date")
    counts = dict(derive.expand_schedule(df, "start", end).groupBy("k").count().collect())
    assert [counts.get(i, 0) for i in range(5)] == [2, 2, 1, 1, 0]


def test_sensor_list_split(spark):
    df = spark.createDataFrame([("P1", "Moisture, pH ,NPK,, Temperature")], "product_id string, sensors string")
    rows = derive.flatten_list(df, "sensors", ["product_id"], item="sensor").orderBy("position").collect()
    assert [(r["position"], r["sensor"]) for r in rows] == [(1, "Moisture"), (2, "pH"), (3, "NPK"), (4, "Temperature")]
    flag = spark.createDataFrame([("Moisture, npk",), ("NPK",), (None,)], "s string").select(derive.has_sensor("s")).collect()
    assert [r[0] for r in flag] == [False, True, False]


def test_labels_title_case_and_canonical(spark):
    # Labels as they appear in a messy export.
    df = spark.createDataFrame([(" sms campaign ",), ("youtube",), ("\tSEARCH ADS\t",), ("new   channel",), (None,)], "s string")
    got = [r[0] for r in df.select(canonical_label("s", K.TRAFFIC_CHANNELS)).collect()]
    assert got == ["SMS Campaign", "YouTube", "Search Ads", "New   Channel", None]
    df = spark.createDataFrame([("cox's bazar",), ("3rd-street o'neil",), ("ärzte",)], "s string")
    assert [r[0] for r in df.select(title_case("s")).collect()] == ["Cox'S Bazar", "3Rd-Street O'Neil", "Ärzte"]


def test_mixed_dates(spark):
    df = spark.createDataFrame([(s,) for s in ["2025-04-03", "03/04/2025", "3/4/2025", "31/02/2025", " 2025-04-03 00:00:00", "TBD", None]], "s string")
    got = [r[0] for r in df.select(parse_mixed_dates("s")).collect()]
    assert got == [D(2025, 4, 3)] * 3 + [None, D(2025, 4, 3), None, None]


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2025, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Dhaka")
        assert df.select(utc_date("t")).first()[0] == D(2025, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def _traffic(spark, rows):
    return spark.createDataFrame(rows, TRAFFIC_EXPORT)


def test_traffic_conversion_repair_and_median(spark, tmp_path):
    base = (D(2025, 1, 1), "D01", "North", "Direct", "Mobile")
    rows = [
        (1, *base, 50, 1, 1, 1.0, 10.0, "N/A", 5.0),
        (2, *base, 70, 1, 1, 2.0, None, "", 5.0),
        (3, *base, 10, 1, 1, 3.0, 30.0, " 3.0 ", 5.0),
        (4, *base, 10, 1, 1, 4.0, None, "2", 5.0),
        (5, *base, 10, 1, 1, None, None, "1", 5.0),
        (5, *base, 10, 1, 1, None, None, "1", 5.0),
        (6, D(2025, 1, 1), "D02", "South", "direct ", "Mobile", 10, 1, 1, None, None, "1", 5.0),
    ]
    cleaned = clean_traffic(_traffic(spark, rows))
    out = {r["traffic_id"]: r for r in cleaned.df.collect()}
    assert len(out) == 6
    assert out[1]["conversions"] == 2 and out[2]["conversions"] == 4 and out[3]["conversions"] == 3
    assert out[5]["bounce_rate_pct"] == 2.5
    assert out[2]["avg_session_duration_sec"] == 20.0
    assert out[6]["bounce_rate_pct"] is None and out[6]["channel"] == "Direct"
    counters = {r["metric"]: (r["value"], r["unresolved"]) for r in write_counted(cleaned, str(tmp_path / "table")).collect()}
    assert counters["rows_before"] == (7, None)
    assert counters["duplicate_rows_removed"] == (1, None)
    assert counters["non_numeric_conversions_fixed"] == (2, 0)
    assert counters["missing_bounce_rate_pct_imputed_by_division_median"] == (2, 1)
    assert counters["missing_avg_session_duration_sec_imputed_by_division_median"] == (4, 1)
    assert counters["rows_after"] == (6, None)


def test_case_variants_collapse_in_dedup(spark):
    base = (D(2025, 1, 1), "D01", "North")
    rows = [(1, *base, "youtube", "Mobile", 5, 1, 1, 1.0, 1.0, "1", 1.0), (1, *base, " YouTube ", "Mobile", 5, 1, 1, 1.0, 1.0, "1", 1.0)]
    assert clean_traffic(_traffic(spark, rows)).df.count() == 1


def test_sales_quantity_repair_keeps_zero(spark, tmp_path):
    def order(i, q, d="2025-01-01"):
        return (f"O{i}", d, "C1", "D01", "North", "Town", "P01", "M", "Web", q, 100, 0, Decimal("100.00"), "Cash")
    rows = [order(1, -1), order(2, 0), order(3, 1), order(4, 2), order(5, 3), order(6, None, "03/04/2025"), order(7, None, "31/02/2025")]
    cleaned = clean_sales(spark.createDataFrame(rows, DEVICE_ORDERS))
    q = {r["order_id"]: r["quantity"] for r in cleaned.df.collect()}
    assert q == {"O1": 1.5, "O2": 0.0, "O3": 1.0, "O4": 2.0, "O5": 3.0, "O6": 1.5, "O7": 1.5}
    counters = {r["metric"]: (r["value"], r["unresolved"]) for r in write_counted(cleaned, str(tmp_path / "table")).collect()}
    assert counters["mixed_date_formats_standardized"] == (2, 1)
    assert counters["invalid_negative_quantity_fixed"] == (1, 0)
    assert counters["rows_before"] == (7, None) and counters["rows_after"] == (7, None)


def test_customer_district_and_division_fill(spark, tmp_path):
    districts = spark.createDataFrame(
        [("DT1", "Cox's Bazar", "D1", "Chattogram"), ("DT2", "Mølleby", "D2", "North")], DISTRICT_REF
    )
    rows = [
        ("C1", None, "COX'S BAZAR ", 1.0, None, D(2025, 1, 1), None),
        ("C2", None, "\tunknown place ", 1.0, None, D(2025, 1, 1), None),
        ("C3", "Elsewhere", "mølleby", 1.0, None, D(2025, 1, 1), None),
        ("C4", None, None, 1.0, None, D(2025, 1, 1), None),
    ]
    cleaned = clean_customers(spark.createDataFrame(rows, FARMERS), districts)
    out = {r["customer_id"]: (r["district_name"], r["division_name"]) for r in cleaned.df.collect()}
    assert out == {
        "C1": ("Cox's Bazar", "Chattogram"),
        "C2": ("Unknown Place", None),
        "C3": ("Mølleby", "Elsewhere"),
        "C4": (None, None),
    }
    counters = {r["metric"]: (r["value"], r["unresolved"]) for r in write_counted(cleaned, str(tmp_path / "table")).collect()}
    assert counters["missing_division_imputed_via_district_lookup"] == (3, 2)


def test_group_median_null_group_and_empty_group(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 4.0), ("a", None), ("b", None), (None, 7.0), (None, None)], "g string, v double")
    out = cleaning.impute_group_median(df, ["v"], "g").collect()
    got = sorted((r["g"] or "", r["v"]) for r in out if r["v_missing"])
    assert got == [("", 7.0), ("a", 2.5), ("b", None)]


def test_mean_of_rates_versus_pooled(spark):
    base = (D(2025, 1, 1), "D01", "North", "Direct", "Mobile")
    rows = [(1, *base, 10, 1, 1, 1.0, 1.0, "1", 10.0), (2, *base, 90, 1, 1, 1.0, 1.0, "0", 0.0)]
    traffic = clean_traffic(_traffic(spark, rows)).df
    lift = before_after_of(traffic, derive.build_calendar(spark)).first()
    assert lift["pre_avg_conversion_rate_pct"] == 5.0
    pooled = period_kpis_of(traffic).first()
    assert pooled["conversion_rate_pre_pct"] == pytest.approx(1.0)


def test_traffic_lift_total_versus_per_day(spark):
    rows = []
    start = D(2025, 11, 11)
    for i in range(30):
        d = start + dt.timedelta(days=i)
        rows.append((i, d, "D01", "North", "Direct", "Mobile", 100 if i < 20 else 130, 1, 1, 1.0, 1.0, "1", 1.0))
    k = period_kpis_of(clean_traffic(_traffic(spark, rows)).df).first()
    assert k["traffic_lift_total_pct"] == pytest.approx(-35.0)
    assert k["traffic_lift_per_day_pct"] == pytest.approx(30.0)


def test_welch_known_answer(spark):
    df = spark.createDataFrame([("a", float(x)) for x in (2, 4, 6, 8, 10)] + [("b", float(x)) for x in (1, 2, 3, 4, 5)], "g string, v double")
    r = welch_ttest(df, "v", "g", "a", "b").first()
    assert r["t_stat"] == pytest.approx(1.897367, abs=1e-6)
    assert r["df"] == pytest.approx(5.882353, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.107531, abs=1e-6)
    assert r["significant"] is False


def test_welch_degenerate_groups(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("b", 1.0)], "g string, v double")
    r = welch_ttest(df, "v", "g", "a", "b").first()
    assert r["t_stat"] is None and r["p_value"] is None and r["significant"] is None
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 2.0), ("b", 2.0)], "g string, v double")
    assert welch_ttest(df, "v", "g", "a", "b").first()["t_stat"] is None


def test_row_growth_skips_gaps_and_calendar_growth_does_not(spark):
    totals = spark.createDataFrame([(D(2025, 1, 1), 100.0), (D(2025, 3, 1), 150.0)], "month date, v double")
    rg = {r["month"]: r["growth_pct"] for r in windows.row_growth(totals, "month", "v").collect()}
    assert rg[D(2025, 3, 1)] == pytest.approx(50.0) and rg[D(2025, 1, 1)] is None
    cg = {r["month"]: r["mom_growth_pct"] for r in windows.calendar_growth(totals, "month", "v").collect()}
    assert cg == {D(2025, 1, 1): None, D(2025, 2, 1): -100.0, D(2025, 3, 1): None}


def test_year_to_date_restarts(spark):
    totals = spark.createDataFrame([(D(2025, 12, 1), 10), (D(2026, 1, 1), 5), (D(2026, 2, 1), 7)], "month date, v long")
    got = [r["ytd"] for r in windows.year_to_date(totals, "month", "v").orderBy("month").collect()]
    assert got == [10, 5, 12]


def test_rank_ties_leave_gaps(spark):
    totals = spark.createDataFrame([("a", 30), ("b", 30), ("c", 10)], "m string, v long")
    assert dict((r["m"], r["rank"]) for r in windows.rank_members(totals, "v").collect()) == {"a": 1, "b": 1, "c": 3}


def test_assign_keys_is_gapless_in_total_order(spark):
    rows = [(f"O{i:04d}", None if i % 7 == 0 else D(2025, 1, 1) + dt.timedelta(days=i % 3)) for i in range(500)]
    df = spark.createDataFrame(rows, "order_id string, date date").repartition(5)
    order = [F.col("date").asc_nulls_last(), F.col("order_id").asc()]
    got = windows.assign_keys(df, order, prefix="ORD", width=5, seq_col="seq", key_col="key", num_partitions=6).collect()
    expected = sorted(rows, key=lambda r: (r[1] is None, r[1] or D(1, 1, 1), r[0]))
    by_id = {r["order_id"]: (r["seq"], r["key"]) for r in got}
    assert [by_id[r[0]][0] for r in expected] == list(range(1, 501))
    assert by_id[expected[0][0]][1] == "ORD00001"
    big = spark.createDataFrame([(1,)], "x int")
    assert big.select(F.format_string("%05d", F.lit(1234567))).first()[0] == "1234567"


def test_first_qualifying_breaks_ties_on_order_id(spark):
    df = spark.createDataFrame([("c1", D(2025, 1, 2), "O9"), ("c1", D(2025, 1, 2), "O3"), ("c1", D(2025, 1, 5), "O1")], "customer_id string, date date, order_id string")
    got = windows.first_qualifying(df, "customer_id", ["date", "order_id"], ["order_id", "date"]).first()
    assert got["order_id"] == "O3"


def test_slice_star_reaches_only_related_facts(spark):
    from agrolens.operators.joins import slice_star
    from agrolens.plans.star import STAR_LINKS

    products = spark.createDataFrame([("P01",), ("P03",)], "product_id string")
    divisions = spark.createDataFrame([("D01",), ("D02",)], "division_id string")
    sales = spark.createDataFrame([("P01", "D02"), ("P03", "D02"), ("P03", None)], "product_id string, division_id string")
    traffic = spark.createDataFrame([("D01",), ("D02",), (None,)], "division_id string")
    facts = {"fact_sales": sales, "fact_web_traffic": traffic}
    dims = {"dim_product": products, "dim_division": divisions}
    only_product = slice_star(facts, dims, {"dim_product": F.col("product_id") == "P03"}, STAR_LINKS)
    assert only_product["fact_sales"].count() == 2 and only_product["fact_web_traffic"].count() == 3
    both = slice_star(facts, dims, {"dim_product": F.col("product_id") == "P03", "dim_division": F.col("division_id") == "D02"}, STAR_LINKS)
    assert both["fact_sales"].count() == 1 and both["fact_web_traffic"].count() == 1


def test_date_and_customer_filters_reach_every_related_fact(spark):
    from agrolens.operators.joins import slice_star
    from agrolens.plans.star import STAR_LINKS

    rows = spark.createDataFrame([(D(2025, 1, 1), "C1"), (D(2025, 1, 2), "C1"), (D(2025, 1, 2), "C2"), (None, None)], "date date, customer_id string")
    facts = {name: rows for name in ("fact_sales", "fact_web_traffic", "fact_iot_readings", "fact_support_tickets")}
    filters = {"dim_date": F.col("date") == D(2025, 1, 1), "dim_customer": F.col("customer_id") == "C2"}
    count = lambda name: [df.count() for df in slice_star(facts, dict.fromkeys(filters, rows), {name: filters[name]}, STAR_LINKS).values()]
    assert count("dim_date") == [1, 1, 1, 1]
    assert count("dim_customer") == [1, 4, 1, 1]
    with pytest.raises(ValueError, match="dim_season"):
        slice_star(facts, {}, {"dim_season": F.lit(True)}, STAR_LINKS)


def test_salted_owner_lookup_gives_the_same_readings(spark, sf001):
    from agrolens.plans.star import Star

    expected = sorted(Star(spark, sf001).readings.collect())
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    try:
        salted = Star(spark, sf001).readings
        assert "xxhash64" in salted._jdf.queryExecution().optimizedPlan().toString()
        assert sorted(salted.collect()) == expected
    finally:
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def test_cards_by_division_equal_filtered_cards(spark, sf001):
    from agrolens.plans.dashboard import kpi_cards_by_division_of, kpi_cards_of
    from agrolens.plans.star import Star

    star = Star(spark, sf001)
    table = {r["division_name"]: r for r in kpi_cards_by_division_of(star).collect()}
    for name in table:
        one = kpi_cards_of(star, name).first().asDict()
        row = table[name].asDict()
        row.pop("division_name")
        assert row == one


def test_growth_and_running_totals_per_member(spark):
    rows = [("x", D(2025, 11, 1), 10), ("x", D(2026, 1, 1), 30), ("y", D(2025, 12, 1), 5), (None, D(2026, 1, 1), 7)]
    totals = spark.createDataFrame(rows, "m string, month date, v long")
    grown = windows.year_to_date(windows.calendar_growth(totals, "month", "v", by="m"), "month", "v", by="m")
    got = {(r.m, r.month.month): (r.v, r.mom_growth_pct, r.ytd) for r in grown.collect()}
    assert got == {
        ("x", 11): (10, None, 10), ("x", 12): (0, -100.0, 10), ("x", 1): (30, None, 30),
        ("y", 11): (0, None, 0), ("y", 12): (5, None, 5), ("y", 1): (0, -100.0, 0),
        (None, 11): (0, None, 0), (None, 12): (0, None, 0), (None, 1): (7, None, 7),
    }
    days = spark.createDataFrame([(D(2025, 1, 5), 1), (D(2025, 1, 9), 2), (D(2025, 4, 2), 4)], "day date, v long")
    assert sorted(tuple(r) for r in windows.year_to_date(days, "day", "v", grain="quarter").collect()) == [(D(2025, 1, 1), 3, 3), (D(2025, 4, 1), 4, 7)]
