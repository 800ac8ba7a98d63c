"""Removal of repeated passages against a search of all windows."""

import random
from collections import Counter

import numpy as np

from agrolens.llm import repeats


def brute(texts, window):
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def corpus(rng, n, window):
    vocabulary = ["the", "of", "a"] * 8 + [f"w{i}" for i in range(60)]
    prose = lambda k: [rng.choice(vocabulary) for _ in range(k)]
    passages = [prose(rng.choice([window - 1, window, window + 1, 2 * window, 5 * window])) for _ in range(8)]
    texts = []
    for _ in range(n):
        words = prose(rng.randrange(0, 3 * window))
        for _ in range(rng.randrange(3)):
            passage = list(rng.choice(passages))
            if rng.random() < 0.3:
                passage[rng.randrange(len(passage))] = "changed"
            words += passage + prose(rng.randrange(5))
        texts.append(words)
    texts += [["la"] * 200, ["la"] * 90 + prose(5), ["la", "li"] * 60, ["la", "li", "lo"] * 50 + prose(9), texts[0], texts[0] + ["x"]]
    return ["\n ".join(t) for t in texts] + [None, "", " \t"]


def test_kept_words_equal_a_search_of_all_windows(spark):
    for seed, window in ((1, 35), (2, 9), (3, 2)):
        texts = corpus(random.Random(seed), 150, window)
        docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], "doc_id long, text string, row string, symbol string")
        got = {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept_text)) for r in repeats.remove_repeats(docs, window).collect()}
        assert [got[i] for i in range(len(texts))] == brute(texts, window)


def test_equal_windows_have_equal_symbols():
    rng = np.random.default_rng(1)
    passage = rng.integers(1, 9, 60).astype(np.uint64)
    texts = [np.concatenate([rng.integers(1, 9, rng.integers(0, 40)).astype(np.uint64), passage, rng.integers(1, 9, rng.integers(0, 40)).astype(np.uint64)]) for _ in range(30)]
    of, first, number, symbol, _ = repeats._stretches(np.concatenate(texts), np.array([len(t) for t in texts]), 35)
    by_window = {}
    for t, f, n, s in zip(of, first, number, symbol):
        for p in range(f, f + n):
            by_window.setdefault(tuple(texts[t][p : p + 35]), set()).add(int(s))
    assert sum(len(t) - 34 for t in texts) == number.sum() and all(len(s) == 1 for s in by_window.values())


def test_long_regular_words_are_told_apart(spark):
    # Words of two letters in the Thue-Morse order and with the letters swapped.
    order = [bin(i).count("1") % 2 for i in range(2048)]
    one, other = ("".join(letters[i] for i in order) for letters in ("ab", "ba"))
    docs = spark.createDataFrame([(i, f"{word} " + " ".join(map(str, range(34)))) for i, word in enumerate((one, other))], "doc_id long, text string")
    assert [r.n_removed for r in repeats.remove_repeats(docs).collect()] == [0, 0]


def test_repeated_rows_and_empty_table(spark):
    row = (1, " ".join(map(str, range(40))))
    docs = spark.createDataFrame([row, row, (None, row[1] + " end"), (2, "x")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed, bytes(r.kept_text)) for r in repeats.remove_repeats(docs).collect())
    assert got == [(0, 40, b"end"), (1, 40, b""), (1, 40, b""), (2, 0, b"x")]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
