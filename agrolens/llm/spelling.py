"""Spelling variants: rare words that are one letter away from a much more frequent one.

Words one edit apart have nearly the same letters. Each word's letters, with their repetitions, are a set (the first e, the
second e, ...), so a binary vector. Words of equal length one edit apart differ in two places of it, others in one. The
PartEnum signatures of a vector find all such pairs without comparing all words: the places are dealt into parts, and for
every choice of as many parts as places may differ, the letters in the other parts are a signature. Two vectors that differ
in no more places have a signature in common, so an equi-join finds them; the edit distance decides.

Words with the same letters have the same signatures, so these are made and joined once for each set of letters.
"""

from __future__ import annotations

from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.llm.staging import staged

#: Parts into which the places of a vector are dealt. More make signatures rarer, so fewer pairs to compare, but more of them.
PARTS = 8
#: Runs of letters, the Latin ones with accents included.
LETTERS = r"([A-Za-zÀ-ÿ]+)"


def word_counts(docs: DataFrame, text: str = "text", least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n): how often each word of at least ``least_letters`` letters stands in the texts, if ``least_count`` times or more.

    Words are runs of letters, with A-Z in lower case. Null and empty texts have none; repeated rows count again.
    """
    lower = F.translate(text, ascii_uppercase, ascii_lowercase)
    words = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(LETTERS))).alias("word"))
    return words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _signatures(letters: DataFrame) -> DataFrame:
    """(letters, signature): the PartEnum signatures of each sorted string of letters.

    A signature also says which lengths it pairs. Words of lengths L and L - 1 meet at that pair: the longer one as the
    long side, the shorter one as the short side.
    """
    choices = [(len(c), c) for k in (1, 2) for c in combinations(range(PARTS), k)]
    left_out = F.array(*(F.struct(F.lit(k).alias("k"), F.array(*map(F.lit, c)).alias("parts")) for k, c in choices))
    places = F.expr("transform(split(letters, ''), (c, i) -> struct(c, i - instr(letters, c) AS again))")
    vectors = letters.select("letters", F.length("letters").alias("size"), F.transform(places, lambda p: F.struct(p.c.alias("c"), F.pmod(F.xxhash64(p.c, p.again), F.lit(PARTS)).cast("int").alias("part"))).alias("places"))
    kept = F.transform(left_out, lambda o: F.struct(
        o.k.alias("k"), o.parts.alias("parts"),
        F.array_join(F.transform(F.filter("places", lambda p: ~F.array_contains(o.parts, p.part)), lambda p: p.c), "").alias("rest"),
    ))
    each = vectors.select("letters", "size", F.explode(kept).alias("s")).select("letters", "size", "s.*")
    pairs = F.when(F.col("k") == 2, F.array("size")).otherwise(F.array("size", F.col("size") - 1))
    return each.select("letters", "size", F.explode(pairs).alias("shorter"), F.struct("k", "parts", "rest").alias("rest")).select(
        "letters", "size", F.xxhash64("shorter", "rest").alias("signature")
    )


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all pairs of ``words`` (word, n) that differ by one inserted, deleted or replaced letter, both ways."""
    words = words.withColumn("letters", F.array_join(F.array_sort(F.split("word", "")), ""))
    signatures = staged(_signatures(words.select("letters").distinct()))
    a, b = signatures.alias("a"), signatures.alias("b")
    differ = (F.col("a.letters") != F.col("b.letters")) & (F.abs(F.col("a.size") - F.col("b.size")) <= 1)
    alike = a.join(b, (F.col("a.signature") == F.col("b.signature")) & differ).select(F.col("a.letters").alias("letters"), F.col("b.letters").alias("others")).distinct()
    others = words.select(F.col("letters").alias("others"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    one_edit = F.levenshtein("word", "near", 1) == 1
    return words.join(alike, "letters").join(others, (alike.others == others.others) & one_edit).select("word", "n", "near", "near_n")


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each row of ``words`` (word, n), which holds each word once.

    ``n_near`` counts the other words one edit away. ``form`` is the most frequent of them, the first in code-point order
    among equals, if it is at least ``times`` times as frequent as the word itself, else null; ``form_n`` is its n.
    ``root`` is the last word reached by going from form to form, the word itself if it has no form. An empty table gives
    an empty one.
    """
    if times < 2:
        raise ValueError("forms must be at least twice as frequent, so that no chain of forms is long")
    words = staged(words.select("word", "n"))
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    form = -F.col("best.less") >= times * F.col("n")
    out = staged(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(form, F.col("best.near")).alias("form"), F.when(form, -F.col("best.less")).alias("form_n"),
    ))
    # Counts at least double at each step and fit in 63 bits, so six doublings reach the end of every chain.
    steps = out.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(6):
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = staged(steps.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return out.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
