"""Similar vectors against a comparison of all pairs."""

import numpy as np

from agrolens.llm.vectors import similar_vectors

SCHEMA = "vec_id long, embedding array<float>, n_links string, component string"


def brute(rows, threshold=0.9):
    good = {i: np.array(v, dtype=np.float32).astype(float) for i, v in rows if v and None not in v and np.isfinite(np.array(v, dtype=float)).all() and any(v)}
    links = {i: set() for i, _ in rows}
    for i, a in good.items():
        for j, b in good.items():
            if i != j and a @ b / np.sqrt((a @ a) * (b @ b)) >= threshold:
                links[i].add(j)
    label = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i in links:
            low = min([label[i], *(label[j] for j in links[i])])
            changed |= low < label[i]
            label[i] = low
    return {i: (len(links[i]), label[i], label[i] == i) for i in links}


def test_links_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(2)
    rows = []
    for _ in range(40):
        centre = rng.normal(size=16)
        for spread in (0, 0, 0.2, 0.3, 0.35, 0.4):
            rows.append((centre + spread * rng.normal(size=16)).astype(np.float32).tolist())
    rows += rng.normal(size=(200, 16)).astype(np.float32).tolist()
    rows += [None, [], [0.0] * 16, [1.0, None], [float("nan")] * 16, [float("inf")] * 16, [2.0] * 16, [1.0] * 16, [1e-30] * 16]
    rows = [(i * 7 % 1009, v) for i, v in enumerate(rows)]
    vectors = spark.createDataFrame([(i, v, "clash", "clash") for i, v in rows], SCHEMA)
    for settings in ({}, {"box_rows": 40, "part_rows": 100, "blocks": 3, "sample_rows": 100}):
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(vectors, **settings).collect()}
        assert got == brute(rows)


def test_tables_without_usable_vectors(spark):
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    assert [tuple(r) for r in similar_vectors(spark.createDataFrame([(3, None, "", "")], SCHEMA)).collect()] == [(3, 0, 3, True)]
