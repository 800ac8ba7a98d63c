"""Benchmark items in texts, against a plain edit distance."""

import random

from agrolens.llm.benchmarks import closest_distance, contaminated, decontaminate, item_blocks


def closest(pattern, text):
    row = list(range(len(pattern) + 1))
    best = row[-1]
    for c in text:
        new = [0]
        for i, x in enumerate(pattern):
            new.append(min(row[i] + (x != c), row[i + 1] + 1, new[i] + 1))
        row = new
        best = min(best, row[-1])
    return best


def test_closest_distance_equals_the_plain_table():
    rng = random.Random(1)
    for _ in range(1500):
        pattern = "".join(rng.choice("abé") for _ in range(rng.randrange(1, 90)))
        text = "".join(rng.choice("abé") for _ in range(rng.randrange(0, 120)))
        assert closest_distance(pattern, text) == closest(pattern, text)


def edited(rng, text, n):
    chars = list(text)
    for _ in range(n):
        at = rng.randrange(len(chars))
        chars[at : at + 1] = rng.choice([[], ["q"], [chars[at], "q"]])
    return "".join(chars)


def test_items_within_the_budget_are_found_and_no_others(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(i, prose(rng.choice([3, 20, 40]))) for i in range(25)]
    docs = []
    for i in range(120):
        item = items[rng.randrange(25)][1]
        docs.append((i, prose(30) + " " + edited(rng, item, rng.randrange(0, len(item) // 5)).upper() + " \n" + prose(30), "clash"))
    docs += [(200, None, ""), (201, "", ""), (202, prose(100_000) + " " + items[1][1], "")]
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items + [(90, None), (91, " "), items[0]], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.distance for r in contaminated(table, benchmark).collect()}
    want = {}
    for key, text, _ in docs[:122]:
        for item, pattern in items:
            text = " ".join((text or "").lower().split())
            distance, budget = closest(pattern, text), int(len(pattern) * 0.1)
            if distance <= budget and (budget or f" {pattern} " in f" {text} "):
                want[key, item] = distance
    assert {k: v for k, v in got.items() if k[0] != 202} == want
    assert got[202, 1] == 0
    clean = decontaminate(table, benchmark)
    assert clean.columns == table.columns
    assert {r.doc_id for r in clean.collect()} == {d[0] for d in docs} - {k for k, _ in got}
    assert sum(len(block) for block in item_blocks(benchmark, block_chars=500)) == 25
    assert contaminated(table.limit(0), benchmark).count() == 0 and contaminated(table, benchmark.limit(0)).count() == 0


def test_short_items_are_whole_words(spark):
    texts = ["we concatenate", "a cat.", "(Cat)", "cats", "bobcat", "cat", "the CAT  sat"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = contaminated(docs, spark.createDataFrame([(1, "cat")], "item_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == [1, 2, 5, 6]
