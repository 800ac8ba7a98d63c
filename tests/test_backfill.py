"""Merging workbook orders into the sales fact, against plain dictionaries over the decoded files."""

import statistics
import zipfile
from decimal import Decimal

from agrolens.plans import backfill
from agrolens.plans.cleaning_jobs import SALES_COLUMNS
from agrolens.sources.tables import Tables
from agrolens.sources.workbook import decode_sheet


def merged(tables):
    """order_id -> (its latest version, the file that it comes from)."""
    orders = {r.order_id: (r.asDict(), None) for r in tables.device_orders.collect()}
    for name, content in sorted((r.file_name, bytes(r.content)) for r in tables.workbook_exports.collect()):
        try:
            rows = list(decode_sheet(content, backfill.SALES_SHEET))
        except zipfile.BadZipFile:
            continue
        for row in rows[1:]:
            order = dict.fromkeys(SALES_COLUMNS) | dict(zip(rows[0], row))
            if order["order_id"] is not None:
                orders[order["order_id"]] = order, name
    return orders


def test_latest_versions_win_and_reruns_change_nothing(spark, odd):
    want = merged(Tables(spark, odd))
    first = backfill.sales_backfill_merge(spark, odd).collect()
    assert len(first) == len(want) and {r.order_id: r.source_file for r in first} == {k: name for k, (_, name) in want.items()}
    assert any(r.source_file for r in first) and any(r.source_file is None for r in first)
    quantities = [float(o["quantity"]) for o, _ in want.values() if o["quantity"] is not None]
    median = statistics.median(q for q in quantities if q >= 0)
    for r in first:
        order = want[r.order_id][0]
        q = order["quantity"]
        assert r.quantity == (median if q is None or float(q) < 0 else float(q))
        assert r.total_amount_bdt == (None if order["total_amount_bdt"] is None else Decimal(order["total_amount_bdt"]))
        assert (r.customer_id, r.payment_method) == (order["customer_id"], order["payment_method"])
    assert sorted(backfill.sales_backfill_merge(spark, odd).collect(), key=str) == sorted(first, key=str)


def test_versions_and_cells(spark):
    """Made-up sheet rows: the greatest file wins, then the greatest row; it is taken whole, with typed cells."""
    cells = lambda **given: tuple(given.get(c) for c in SALES_COLUMNS)
    rows = [
        ("b.xlsx", 9, *cells(order_id="1", quantity="2", discount_pct="5")),
        ("b.xlsx", 10, *cells(order_id="1", quantity="3.0", unit_price_bdt="2.5", total_amount_bdt=" 2470 ")),
        ("a.xlsx", 99, *cells(order_id="1", quantity="4")),
        ("a.xlsx", 1, *cells(order_id="1 ", quantity="many", total_amount_bdt="1.5E2")),
        ("a.xlsx", None, *cells()),
    ]
    sheets = spark.createDataFrame(rows, "source_file string, sheet_row long, " + ", ".join(f"{c} string" for c in SALES_COLUMNS))
    got = {r.order_id: r for r in backfill.latest_versions(sheets).collect()}
    assert set(got) == {"1", "1 "}
    assert (got["1"].quantity, got["1"].discount_pct, got["1"].unit_price_bdt, got["1"].total_amount_bdt) == (3, None, None, Decimal("2470.00"))
    assert (got["1 "].quantity, got["1 "].total_amount_bdt, got["1 "].source_file) == (None, Decimal("150.00"), "a.xlsx")
