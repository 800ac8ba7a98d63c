"""Mixing: held-out accuracy of the classifier, and rates against a plain solution of the same problem."""

import random

import numpy as np

from agrolens.llm import mixing

SCHEMA = "doc_id long, text string, domain string, tokens string, posterior string"


def documents(rng, n, first=0):
    kinds = {"law": "court judge claim appeal".split(), "food": "bread salt oven taste".split(), "sport": "goal race team score".split()}
    rows = []
    for i in range(first, first + n):
        kind = rng.choice(["law", "law", "food", "sport"])
        words = [rng.choice(kinds[kind] if rng.random() < 0.3 else ["the", "and", "of", "with"]) for _ in range(rng.randrange(12, 60))]
        rows.append((i, " ".join(words).title() + ".", kind, "clash", "clash"))
    return rows


def test_held_out_documents_get_their_domain(spark):
    rng = random.Random(2)
    docs = spark.createDataFrame(documents(rng, 300) + [(900, "x", None, "", ""), (901, None, "law", "", "")], SCHEMA)
    learned = mixing.learn_domains(docs.drop("domain"), docs.select("doc_id", "domain"))
    new = documents(rng, 200, 1000)
    got = {r.doc_id: r for r in mixing.domain_posteriors(spark.createDataFrame(new, SCHEMA), learned).collect()}
    right = sum(learned.domains[int(np.argmax(got[i].posterior))] == kind for i, _, kind, *_ in new)
    assert learned.domains == ["food", "law", "sport"] and right >= 195
    assert all(abs(sum(r.posterior) - 1) < 0.01 for r in got.values())
    assert all(got[i].tokens == len(text.split()) for i, text, *_ in new)


def plain_solution(tokens, p, wanted, steps=20000):
    rate, scale = np.ones(len(tokens)), np.linalg.pinv((p * tokens[:, None]).T @ p)
    for _ in range(steps):
        rate = np.maximum(0, rate - p @ scale @ ((tokens * rate) @ p - wanted))
    return (tokens * rate) @ p


def test_rates_meet_the_targets_or_come_as_close_as_can_be(spark):
    rng = np.random.default_rng(1)
    p, tokens = rng.dirichlet([2, 2, 2], 80), rng.integers(0, 500, 80)
    table = spark.createDataFrame([(i, int(t), x.tolist()) for i, (t, x) in enumerate(zip(tokens, p))], "doc_id long, tokens long, posterior array<double>")
    for targets in ({"a": 0.2, "b": 0.5, "c": 0.3}, {"a": 0.6, "b": 0.3, "c": 0.1}, {"a": 0.9, "b": 0.1}):
        rows = mixing.document_rates(table, ["a", "b", "c"], targets, steps=90).orderBy("doc_id").collect()
        rates = np.array([r.rate for r in rows])
        assert (rates >= 0).all() and (rates[tokens == 0] == 0).all()
        wanted = tokens.sum() * np.array([targets.get(d, 0) for d in "abc"])
        assert np.allclose((tokens * rates) @ p, plain_solution(tokens, p, wanted), atol=0.01 * tokens.sum())


def test_only_documents_of_an_unwanted_domain_get_rate_zero(spark):
    rng = np.random.default_rng(4)
    p, tokens = np.vstack([rng.dirichlet([3, 1, 1], 170), rng.dirichlet([0.1, 0.1, 9], 30)]), rng.integers(1, 500, 200)
    table = spark.createDataFrame([(i, int(t), x.tolist()) for i, (t, x) in enumerate(zip(tokens, p))], "doc_id long, tokens long, posterior array<double>")
    rates = np.array([r.rate for r in mixing.document_rates(table, ["a", "b", "c"], {"a": 0.9, "b": 0.1, "c": 0.0}, steps=8, least=0.1).orderBy("doc_id").collect()])
    unwanted = p[:, 2] >= mixing.CERTAIN
    assert unwanted.any() and (rates[~unwanted] >= 0.1).all() and (rates[unwanted] == 0).any()


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "42 !"), (4, "good words " * 60_000), (4, "good words")], "doc_id long, text string")
    labels = spark.createDataFrame([(4, 1, 0), (4, 1, 0), (9, 0, 1), (1, None, None)], "doc_id long, quality int, toxic int")
    got = sorted((r.doc_id, r.tokens, r.rate > 0) for r in mixing.mix_by_quality(docs, labels).collect())
    assert got == [(1, 0, False), (2, 0, False), (3, 0, False), (4, 2, True), (4, 120_000, True)]
    assert mixing.mix_by_quality(docs, labels.limit(0)).count() == 5
    assert mixing.mix_by_quality(docs.limit(0), labels).count() == 0
