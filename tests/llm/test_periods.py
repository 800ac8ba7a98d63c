"""Periodic runs against a search of all periods."""

import random
from hashlib import sha256

import numpy as np
import pytest

from agrolens.llm import periods


def brute(words, least=6, exponent=4):
    """(start, length, period) of every maximal stretch with its smallest period."""
    found = {}
    for q in range(1, len(words) // exponent + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and (j + q - i) >= max(least, exponent * q):
                found.setdefault((i, j + q - i), q)  # a multiple of the period covers the same stretch
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def sequences():
    rng = random.Random(5)
    for letters in (1, 2, 3, 40):
        for n in (0, 1, 5, 6, 7, 8, 30, 300):
            yield [rng.randrange(letters) for _ in range(n)]
    for _ in range(150):
        words = []
        while len(words) < 200:
            phrase = [rng.randrange(rng.choice([2, 5, 60])) for _ in range(rng.randrange(1, 30))]
            times = rng.choice([1, 2, 4, 5, 9])
            words += (phrase * times)[: max(1, len(phrase) * times - rng.randrange(3))]
        yield words


def test_runs_equal_a_search_of_all_periods():
    for words in sequences():
        got = [tuple(r) for r in periods.runs_of(np.array(words, dtype=np.int64)).tolist()]
        assert got == brute(words), words


def test_squared_differences_are_exact_for_large_numbers():
    rng = np.random.default_rng(3)
    blocks = rng.integers(0, 1 << 24, (6, 64)).astype(np.uint64)
    windows = rng.integers(0, 1 << 24, (6, 128)).astype(np.uint64)
    windows[2, 10:74], windows[4, 63:127] = blocks[2], blocks[4]
    windows[5, 0:64] = blocks[5]
    windows[5, 63] += np.uint64(1)
    assert np.argwhere(periods.squared_differences_are_zero(blocks, windows)).tolist() == [[2, 10], [4, 63]]


def test_too_few_periods_are_refused():
    with pytest.raises(ValueError):
        periods.runs_of(np.zeros(9, np.int64), periods=3)


def test_texts_and_digests(spark):
    phrase = "one two  three\nfour "
    texts = [None, "", " \t", "la " * 5, "la " * 6, "ça " * 50_000, "start " + phrase * 4 + "end", phrase * 2000, " ".join(map(str, range(5000)))]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts + texts[:5])], "doc_id long, text string, runs string")
    rows = {r.row.doc_id: r for r in periods.periodic_runs(docs).collect()}
    digests = {r.doc_id: r for r in periods.run_digests(docs).collect()}
    for i, text in enumerate(texts + texts[:5]):
        words = (text or "").encode().split()
        want = brute(words[:400]) if len(words) < 400 else {5: [(0, 50_000, 1)], 7: [(0, 8000, 4)], 8: []}[i]
        dropped = {k for s, n, q in want for k in range(s + q, s + n)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in dropped)
        assert [tuple(r) for r in rows[i].runs] == want and rows[i].n_words == len(words) and rows[i].collapsed.encode() == kept
        top = min(want, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        d = digests[i]
        assert (d.n_runs, d.start, d.length, d.period) == (len(want), *top)
        assert d.exponent_milli == (top[1] and 1000 * top[1] // top[2])
        assert d.runs_sha256 == sha256("".join("%d,%d,%d\n" % r for r in want).encode()).hexdigest()
        assert d.collapsed_sha256 == sha256(kept).hexdigest()
    assert periods.run_digests(docs.limit(0)).count() == 0
