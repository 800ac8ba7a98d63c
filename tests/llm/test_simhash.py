"""SimHash near copies against a comparison of all pairs."""

import random

import numpy as np
import xxhash

from agrolens.llm import simhash


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(values, distance):
    label = {k: k for k in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= distance and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([1, 2, 3, 400, 1500]))]
        for edits in (0, 0, 1, 2):
            words = list(base)
            for _ in range(edits):
                words[rng.randrange(len(words))] = "CHANGEDÉ"
            texts.append("\n\t ".join(words))
    texts += [None, "", " \x0b\n", "one", "One", "a b c", "x " * 50_000]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in simhash.near_copies(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component long".replace("component long", "component string"))).collect()}
    want = {i: brute_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{v:016x}" for i, v in want.items()}
    assert {i: r.component_id for i, r in got.items()} == brute_components(want, 2)


def planted(rng, n):
    centres = [rng.getrandbits(64) for _ in range(n)]
    near = [c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in centres for _ in range(8)]
    return sorted(set(centres + near))


def linked(spark, values, distance):
    signed = [(int(np.uint64(v).view(np.int64)),) for v in values]
    found = simhash.fingerprint_links(spark.createDataFrame(signed, "value long"), distance)
    labels = {r.node: r.component for r in simhash.components(found).collect()}
    return [labels.get(v, v) for (v,) in signed]


def same_partition(one, other):
    return len(set(one)) == len(set(other)) == len(set(zip(one, other)))


def test_links_at_anchors_lose_no_pair(spark, monkeypatch):
    values = planted(random.Random(5), 60)
    for distance in (1, 2, 3):
        want = brute_components(dict(enumerate(values)), distance)
        assert same_partition(linked(spark, values, distance), [want[i] for i in range(len(values))])
    monkeypatch.setattr(simhash, "COMPARE_UP_TO", 2)
    want = brute_components(dict(enumerate(values)), 2)
    assert same_partition(linked(spark, values, 2), [want[i] for i in range(len(values))])


def test_empty_table(spark):
    assert simhash.near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
