"""Every query that has a DuckDB statement of its result must agree with it on the sf0.01 tables."""

import importlib

import pytest

from agrolens.plans.sql import sql_statements
from tests.compare import duckdb_views, rows_equal

MODULES = [
    "agrolens.plans.analyses", "agrolens.plans.cleaning_jobs", "agrolens.plans.customers", "agrolens.plans.dashboard",
    "agrolens.plans.derivations", "agrolens.plans.exploration", "agrolens.plans.exports",
    "agrolens.plans.integrity", "agrolens.plans.measures", "agrolens.plans.report_pages", "agrolens.plans.star", "agrolens.plans.support_ops",
    "agrolens.plans.telemetry_ops", "agrolens.streaming.readings_stream",
]


def find_query(name):
    for m in MODULES:
        mod = importlib.import_module(m)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


SQL = sql_statements()

# DuckDB type names of the Spark types that results use.
DUCK_TYPES = {"BIGINT": "bigint", "DOUBLE": "double", "VARCHAR": "string", "DATE": "date", "BOOLEAN": "boolean", "INTEGER": "int"}


def check(spark, folder, name):
    df = find_query(name)(spark, folder)
    con = duckdb_views(folder)
    res = con.execute(SQL[name])
    duck_cols = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    assert df.columns == duck_cols
    duck_types = [DUCK_TYPES.get(r[1], r[1].lower().replace(" ", "")) for r in con.execute(f"DESCRIBE {SQL[name]}").fetchall()]
    assert [t for _, t in df.dtypes] == duck_types
    diff = rows_equal([tuple(r) for r in df.collect()], duck_rows)
    assert diff == "", diff


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, sf001, name):
    check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql_on_odd_rows(spark, odd, name):
    """The copy of the tables with NULLs, repeated rows and repeated keys."""
    check(spark, odd, name)
