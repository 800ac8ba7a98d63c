"""Exact copies against a dictionary of texts, and against SQL over the documents."""

from importlib import resources

from agrolens.llm import copies
from tests.compare import duckdb_views, rows_equal


def test_equals_sql_over_the_documents(spark, sf001):
    got = copies.exact_dedup(spark, sf001)
    want = duckdb_views(sf001).execute(resources.files("agrolens.llm").joinpath("exact_dedup.sql").read_text())
    assert got.columns == [d[0] for d in want.description]
    assert rows_equal([tuple(r) for r in got.collect()], want.fetchall()) == ""


def test_odd_texts_and_repeated_rows(spark):
    texts = [None, "", " ", "Straße", "straße", "STRASSE", "É", "é", "É́", "a\nb", "A\nB", "x" * 300_000, "X" * 300_000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(2, " ")] * 3 + [(None, "alone"), (None, "alone"), (None, "é")]
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], "doc_id long, text string, digest string, row string")
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "")
    groups = {}
    for key, text in rows:
        groups.setdefault(lower(text), []).append(key)
    got = copies.exact_copies(docs).collect()
    largest = {t: max((k for k in keys if k is not None), default=None) for t, keys in groups.items()}
    want = sorted(((k, largest[t], len(keys)) for t, keys in groups.items() for k in keys), key=str)
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in got), key=str) == want
    assert sum(r.kept for r in got) == len(groups) and all(r.doc_id == r.keep_id for r in got if r.kept)
    assert copies.exact_copies(docs.limit(0)).count() == 0


def test_frequent_texts_are_found_and_treated_alike(spark, monkeypatch):
    """Few places in the sketch, so that most texts take the way of the rare ones."""
    monkeypatch.setattr(copies, "TRACKED", 64)
    monkeypatch.setattr(copies, "FREQUENT", 4)
    rows = spark.range(30_000).selectExpr("id AS doc_id", "CASE WHEN id % 3 = 0 THEN 'common' ELSE concat('t', id % 9000) END AS text")
    frequent = copies.frequent_digests(rows, "text")
    assert frequent.count() <= 4 and frequent.where("text = 'common'").count() == 1
    want = {r.text: (r.n, r.top) for r in rows.groupBy("text").agg({"*": "count", "doc_id": "max"}).toDF("text", "n", "top").collect()}
    got = rows.join(copies.exact_copies(rows), "doc_id").collect()
    assert len(got) == 30_000
    assert all((r.group_size, r.keep_id) == want[r.text] and r.kept == (r.doc_id == r.keep_id) for r in got)
