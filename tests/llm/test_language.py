"""Language identification: held-out accuracy, and texts without a language."""

import random

from agrolens.llm import language

WORDS = {"en": "the of and house water with from which river never".split(), "de": "der und nicht Haus Wasser mit von welche Fluss niemals".split(), "fr": "le et pas maison eau avec depuis quelle rivière jamais".split()}
SCHEMA = "doc_id long, text string, lang string, lang_pred string"


def texts(rng, n, length):
    rows = []
    for i in range(n):
        name = rng.choice(list(WORDS))
        rows.append((i, " ".join(rng.choice(WORDS[name]) for _ in range(length)), name, "clash"))
    return rows


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(1)
    profiles = language.learn(spark.createDataFrame(texts(rng, 150, 30) + [(900, None, "en", ""), (901, "x", None, ""), (902, "", "xx", "")], SCHEMA))
    assert {p.language for p in profiles} == set(WORDS)
    new = texts(rng, 200, 12) + texts(rng, 2, 60_000)
    got = language.identify(spark.createDataFrame(new, SCHEMA), profiles).collect()
    right = sum(r.lang_pred == r.row.lang for r in got)
    assert len(got) == 202 and right >= 200
    assert all(0 <= r.score <= 1 for r in got)


def test_texts_in_no_learned_language_are_not_accepted(spark):
    """All texts here are made up, the letter junk too."""
    rng = random.Random(3)
    profiles = language.learn(spark.createDataFrame(texts(rng, 150, 30), SCHEMA).where("lang != 'fr'"))
    junk = [(i, "".join(rng.choice("abcdefghijklmnopqrstuvwxyz   ") for _ in range(3000)), "junk", "") for i in range(40)]
    new = spark.createDataFrame(texts(rng, 150, 8) + texts(rng, 150, 400) + junk, SCHEMA)
    accepted = {name: [] for name in (*WORDS, "junk")}
    for r in language.identify(new, profiles).collect():
        accepted[r.row.lang].append(r.accepted)
    share = {name: sum(found) / len(found) for name, found in accepted.items()}
    assert share["en"] > 0.95 and share["de"] > 0.95 and share["junk"] < 0.1, share


def test_odd_texts(spark):
    profiles = language.learn(spark.createDataFrame(texts(random.Random(2), 60, 20), SCHEMA))
    odd = [(1, None, None, None), (2, "", None, None), (3, "123 !?\n", None, None), (4, "é", None, None), (5, "дом", None, None)]
    got = {r.row.doc_id: r for r in language.identify(spark.createDataFrame(odd, SCHEMA), profiles).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and not any(got[i].accepted for i in (1, 2, 3))
    assert got[4].lang_pred in WORDS and got[5].lang_pred in WORDS
    assert {r.lang_pred for r in language.identify(spark.createDataFrame(odd, SCHEMA), []).collect()} == {"und"}
    one = language.identify(spark.createDataFrame(odd, SCHEMA), profiles[:1]).collect()
    assert {r.lang_pred for r in one} == {"und", profiles[0].language}
    assert language.identify(spark.createDataFrame([], SCHEMA), profiles).count() == 0
    assert language.learn(spark.createDataFrame([], SCHEMA)) == []
