"""The stages of the corpus pipeline, each on small tables with odd rows. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

WORDS = {"en": "the of and river stone house when under light wind field water".split(), "de": "der und nicht haus über wasser stein wenn licht feld wind unter".split()}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rate double, number long"


def prose(rng, lang="en", n=60):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "s", "er"]) for _ in range(n))


@pytest.fixture
def table(spark):
    return lambda rows: spark.createDataFrame([(i, t, lang, "s", len(t or ""), 7.0, 7) for i, t, lang in rows], SCHEMA)


def test_languages_that_can_be_told_stay(spark, table):
    rng = random.Random(1)
    rows = [(i, prose(rng, lang), lang) for i, lang in enumerate(["en", "de"] * 30)]
    odd = [(None, prose(rng), "en"), (100, None, "en"), (101, "", "en"), (102, "123 456", "de")]
    kept = pipeline.known_language(spark, table(rows + odd), "")
    assert kept.columns == table(rows).columns
    ids = {r.doc_id for r in kept.collect()}
    assert None in ids and not ids & {100, 101, 102} and len(ids) > 55


def test_one_of_each_group_of_copies_stays(spark, table):
    rng = random.Random(2)
    alone, copied = prose(rng, n=300), prose(rng, "de", n=300)
    rows = [(1, alone, "en"), (5, copied, "de"), (5, copied, "de"), (3, copied, "de"), (None, copied, "de"), (None, prose(rng, n=200), "en"), (7, None, "en"), (8, "", "en")]
    kept = pipeline.one_of_near_copies(spark, table(rows), "").collect()
    texts = [r.text or "" for r in kept]
    assert len(kept) == 4 and set(texts) == {t or "" for _, t, _ in rows} and all((r.rate, r.number) == (7.0, 7) for r in kept)


def test_benchmarks_and_personal_data_go(spark, table, tmp_path):
    item = "which river flows under the old stone house at night"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = table([(1, f"so: {item}!", "en"), (None, "write to ann@example.org now", "en"), (3, None, "en"), (3, None, "en")])
    clean = pipeline.without_benchmarks(spark, docs, str(tmp_path))
    private = pipeline.without_personal_data(spark, clean, "")
    assert private.columns == docs.columns
    assert sorted(map(str, ((r.doc_id, r.text, r.n_chars) for r in private.collect()))) == sorted(map(str, [(None, "write to [email] now", 20), (3, None, None), (3, None, None)]))


def test_the_mix_leaves_out_toxic_texts_and_keeps_harmless_ones(spark, table, tmp_path):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(300):
        kind = rng.choice(["good", "good", "poor", "toxic"])
        text = prose(rng) if kind != "poor" else " | ".join(prose(rng).split()[:25])
        rows.append((i, text + (" you stupid worthless scum" if kind == "toxic" else ""), kind))
        if i % 2:
            labels.append((i, int(kind == "good"), int(kind == "toxic")))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    odd = [(None, prose(rng), "good"), (0, rows[0][1], rows[0][2]), (400, None, "none"), (401, "...", "none")]
    docs = table(rows + odd)
    mixed = pipeline.mixed_to_targets(spark, docs, str(tmp_path))
    assert sorted(mixed.columns) == sorted(docs.columns)
    kept = {r.lang: r.n for r in mixed.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    there = {kind: sum(k == kind for *_, k in rows + odd) for kind in ("good", "poor", "toxic")}
    assert kept["good"] == there["good"] and kept["poor"] >= 0.9 * there["poor"] and kept.get("toxic", 0) <= 0.1 * there["toxic"] and "none" not in kept
    assert mixed.agg(F.min("rate")).first()[0] >= pipeline.LEAST_RATE
    assert mixed.where("doc_id IS NULL").count() == 1


def test_stages_of_an_empty_table_are_empty(spark, table, tmp_path):
    spark.createDataFrame([(1, "an item")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in pipeline.STAGES:
        assert stage(spark, table([]), str(tmp_path)).count() == 0
