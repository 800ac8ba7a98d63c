"""Language-model scores: frequencies against a direct count, and the model against held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from agrolens.llm import scoring
from agrolens.llm.batches import span_hashes, word_spans

SCHEMA = "doc_id long, text string, learn boolean, hash string, bits string"


def texts(rng, n):
    """Made-up texts in two languages, and odd rows."""
    parts = [["tion", "er", "the", "in", "st", "re", "ble"], ["eau", "que", "oi", "lle", "ment", "ou"]]
    frequent = [["the", "of", "and", "it"], ["le", "la", "et", "un"]]
    word = lambda k: rng.choice(frequent[k]) if rng.random() < 0.5 else "".join(rng.choice(parts[k]) for _ in range(rng.randrange(1, 4)))
    text = lambda k: " \n".join(word(k) for _ in range(rng.randrange(5, 80))).title()
    rows = [(i, text(i // 7 % 2), i % 7 != 2, "clash", "clash") for i in range(n)]
    return rows + [(n, None, True, "", ""), (n + 1, "", False, "", ""), (n + 2, "É " + "the " * 50_000, False, "", ""), (n + 3, "one", None, "", ""), (0, rows[0][1], True, "", "")]


def test_frequencies_equal_a_direct_count_and_the_model_beats_byte_frequencies(spark):
    rows = texts(random.Random(3), 300)
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "").split()
    counts = Counter(w for _, t, learn, *_ in rows if learn for w in [*lower(t), None])
    total, different = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in scoring.score_texts(spark.createDataFrame(rows, SCHEMA), common_words=40).collect()}
    for i, t, *_ in rows:
        words = [*lower(t), None]
        base = sum(math.log10((counts[w] + 1) / (total + different + 1)) for w in words)
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert r.score < 0 and math.isclose(r.bits_per_byte, -r.score / math.log10(2) / (sum(len(w.encode()) + 1 for w in words[:-1]) + 1), rel_tol=1e-9)
    held_out = [i for i, _, learn, *_ in rows[:300] if not learn]
    lines = {i: " ".join([*lower(t), ""]).encode() + b" " for i, t, *_ in rows[:300]}
    bytes_ = Counter(b for i, line in lines.items() if i not in held_out for b in line)
    by_bytes = sum(math.log10(bytes_[b] / bytes_.total()) for i in held_out for b in lines[i])
    assert sum(got[i].score for i in held_out) > 0.7 * by_bytes


def test_scores_do_not_depend_on_how_many_words_every_task_holds(spark):
    docs = spark.createDataFrame(texts(random.Random(5), 200), SCHEMA)
    few, all_ = (sorted((r.doc_id, r.n_known, r.base_score, r.score) for r in scoring.score_texts(docs, common_words=n).collect()) for n in (10, 500_000))
    assert np.allclose(few, all_, rtol=1e-6)


def test_scores_do_not_depend_on_how_texts_are_dealt_over_tasks(spark):
    docs = spark.createDataFrame(texts(random.Random(7), 200), SCHEMA)
    one, other = (sorted((r.doc_id, r.n_known, r.base_score, r.score) for r in scoring.score_texts(d).collect()) for d in (docs.coalesce(1), docs.repartition(5, "text")))
    assert np.allclose(one, other, rtol=1e-9)


def test_weights_are_learned_from_every_word(spark, monkeypatch):
    seen, mix = [], scoring.mix
    monkeypatch.setattr(scoring, "mix", lambda counts, found: seen.append(found.sum(axis=1).tolist()) or mix(counts, found))
    rows = [(1, "the cat " * 20_000, True), (2, "a dog", True), (3, "not learned", False)]
    scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"))
    assert seen == [[len("a dog ")] * 8, [40_000 + 2 + 2] * scoring.CELL_BITS]


def test_probabilities_add_up_to_one():
    words = [b"ab", b"ba", b""] * 20
    counts = np.zeros((2, scoring.PREDICTORS << scoring.SLOT_BITS))
    learned, _ = scoring.spelling(words, np.zeros(len(words), dtype=int))
    scoring.count_bits(counts, learned)
    model = scoring.fit(counts, [learned])
    first = scoring.spelling([bytes([c]) for c in range(256)], np.zeros(256, dtype=int))[0]
    shares = 2 ** -scoring.symbol_bits(model, first)[::2]
    assert math.isclose(sum(shares), 1, rel_tol=1e-4) and shares[ord("a")] > 0.2


def test_a_text_costs_the_same_in_parts_of_any_size():
    words = scoring.Words(pa.array(["a b c a b", None, "B a " * 50]))
    places = np.unique(words.hashes, return_inverse=True)[1] - 1
    whole, = (cells for cells, _ in words.cells(np.array([34, 66]), places, np.arange(3)))
    parts = [cells for cells, _ in words.cells(np.array([34, 66]), places, np.arange(3), 7)]
    assert len(whole.values) == 108 and (np.concatenate([p.values for p in parts]) == whole.values).all()
    assert (np.concatenate([p.contexts for p in parts], axis=1) == whole.contexts).all()


def test_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([(1, "a b", False), (2, None, False)], "doc_id long, text string, learn boolean")
    got = {r.doc_id: r for r in scoring.score_texts(rows).collect()}
    assert (got[1].n_tokens, got[1].n_known, got[1].train_tokens, got[1].base_score) == (3, 0, 0, 0.0)
    assert scoring.score_texts(rows.limit(0)).count() == 0


def test_places_of_hashes():
    rng = np.random.default_rng(1)
    hashes = np.unique(np.append(rng.integers(0, 1 << 64, 3000, dtype=np.uint64), np.arange(50, dtype=np.uint64)))
    wanted = np.concatenate([hashes[::-3], hashes + np.uint64(1), np.array([0, (1 << 64) - 1], dtype=np.uint64)])
    at = {h: i for i, h in enumerate(hashes.tolist())}
    assert scoring.Places(hashes).of(wanted).tolist() == [at.get(h, -1) for h in wanted.tolist()]
    assert scoring.Places(hashes[:0]).of(wanted[-2:]).tolist() == [-1, -1]


def test_tasks_count_in_small_tables_without_overflow(monkeypatch):
    parts = [scoring.spelling([b"ab", b"ba", b""] * n, np.zeros(3 * n, dtype=int))[0] for n in (20, 30, 40)]
    shape = (2, scoring.PREDICTORS << scoring.SLOT_BITS)
    whole, = scoring._tallied(iter(parts), shape, scoring.count_bits)
    monkeypatch.setattr(scoring, "MOST", 400)
    some = list(scoring._tallied(iter(parts), shape, scoring.count_bits))

    def total(batches):
        found = Counter()
        for piece, raw in (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))):
            counts = np.frombuffer(raw, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()
            found.update({(piece, i): int(counts[i]) for i in np.flatnonzero(counts)})
        return found

    assert len(some) == 2 and total(some) == total([whole])
    assert scoring._keys(np.zeros(shape, dtype=np.uint32), True).itemsize == 2


def test_word_hashes_do_not_depend_on_the_parts_they_are_made_in():
    text, starts, ends, _ = word_spans(pa.array(["one two " * 30, None, "", "x" * 100 + " two one"]))
    whole, parts = span_hashes(text, starts, ends), span_hashes(text, starts, ends, 7)
    assert (whole == parts).all() and len(set(whole.tolist())) == 3
