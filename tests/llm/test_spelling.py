"""Spelling variants against a comparison of all words."""

import random

from agrolens.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute(counts, times=5):
    near = {w: [v for v in counts if v != w and one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        top = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = top if top and counts[top] >= times * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(near[w]), form[w] and counts[form[w]])
    return out


def vocabulary(rng, size):
    """Words made of few syllables, so that many have the same letters, and misspelled ones."""
    syllables = ["th", "tion", "er", "an", "é", "ß", "a", "ee", "on", "st", "ÿ×"]
    words = {"".join(rng.choice(syllables) for _ in range(rng.randrange(3, 6))) for _ in range(size)}
    for w in rng.sample(sorted(words), size // 3):
        for _ in range(3):
            i = rng.randrange(len(w))
            w = w[:i] + rng.choice(["", "x", "e" + w[i], "a"]) + w[i + 1 :]
            words.add(w)
    return {w: int(5 ** rng.uniform(1, 6)) for w in words if w}


def test_variants_equal_a_comparison_of_all_words(spark):
    counts = vocabulary(random.Random(4), 500)
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(words).collect()}
    assert got == brute(counts)
    assert any(r[1] != r[0] for r in got.values() if r[0])  # some chain has two steps


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "123 ,", "Letter letter LETTER's lettér", "ÉCOLIER école Écolier", "letter-letter " * 40_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts + texts[3:5])], "doc_id long, text string, word string")
    got = {r.word: r.n for r in spelling.word_counts(docs, least_count=2).collect()}
    assert got == {"letter": 80_006, "lettér": 2, "Écolier": 4}


def test_empty_vocabulary(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
