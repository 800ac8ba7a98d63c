"""Mixing documents to target weights of domains that only some documents are labelled with.

A naive Bayes classifier, learned from the labelled documents, gives every document a posterior over the domains.
Each document then gets a nonnegative rate, such that the expected tokens of each domain (tokens x posterior x
rate, summed over all documents) come as close to its target as possible in the least-squares sense. The rates
are found by projected gradient steps; all documents take part in each of them, and only one number per domain
is summed up for the next. Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrolens.llm.staging import staged


#: Probability from which a document counts as one of an unwanted domain. Poor but harmless text often looks more like toxic
#: text than like good text, so that the most probable domain alone would condemn much of it.
CERTAIN = 0.97


class Classifier(NamedTuple):
    """Domains, the logarithms of their shares, and what each signal adds to them."""

    domains: list[str]
    priors: list[float]
    weights: dict[str, list[float]]


def _words(text: str) -> Column:
    """The text's runs of letters in lower case; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"), "")


def _style() -> Column:
    """Signals of form: the length, the share of characters outside words, and the share of repeated words."""
    tenths = lambda part, whole: F.coalesce((10 * part / F.greatest(whole, F.lit(1))).cast("int"), F.lit(0)).cast("string")
    chars, words = F.coalesce(F.length("text"), F.lit(0)), F.size("words")
    outside = chars - F.length(F.array_join("words", " "))
    return F.array(
        F.concat(F.lit("length "), F.log2(words + F.lit(1)).cast("int").cast("string")),
        F.concat(F.lit("signs "), tenths(outside, chars)),
        F.concat(F.lit("repeats "), tenths(words - F.size(F.array_distinct("words")), words)),
    )


def learn_domains(docs: DataFrame, labels: DataFrame, signals: int = 300, sample_rows: int = 20000, key: str = "doc_id", text: str = "text") -> Classifier:
    """Learn from ``labels`` (key, domain), of which at most ``sample_rows`` are used: those with the smallest
    hashes of their keys. They are few enough to send them to where the texts are.

    The ``signals`` that tell most about the domain are kept: words of the text, and signals of its form. Labels
    without a domain are ignored; without any labelled text there is one domain named ``unknown``.
    """
    chosen = labels.where("domain is not null").select(F.col(key).alias("key"), "domain").orderBy(F.xxhash64("key"), "domain").limit(sample_rows)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key").withColumn("words", _words("text"))
    seen = staged(rows.select("domain", F.concat(F.array_distinct("words"), _style()).alias("signals")))
    totals = {r.domain: r["count"] for r in seen.groupBy("domain").count().collect()}
    if not totals:
        return Classifier(["unknown"], [0.0], {})
    domains, rows_seen = sorted(totals), sum(totals.values())
    counts = seen.select("domain", F.explode("signals").alias("signal")).groupBy("signal").agg(*(F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(domains)))
    n = [F.col(f"n{i}") for i in range(len(domains))]
    every = sum(n[1:], n[0])
    told = sum((x * F.log((x + 0.5) / (every + 0.5) * (rows_seen / totals[d])) for x, d in zip(n, domains)), F.lit(0.0))
    best = counts.orderBy(told.desc(), "signal").limit(signals).collect()
    weights = {r.signal: [float(np.log((r[f"n{i}"] + 0.5) / (totals[d] + 1))) for i, d in enumerate(domains)] for r in best}
    return Classifier(domains, [float(np.log(totals[d] / rows_seen)) for d in domains], weights)


def domain_posteriors(docs: DataFrame, classifier: Classifier, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, tokens, posterior): words of each text, and its probability for each of the classifier's domains, to
    three places."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).withColumn("words", _words("text"))
    known = F.array(*map(F.lit, classifier.weights)) if classifier.weights else F.array().cast("array<string>")
    found = rows.select("key", F.size("words").cast("bigint").alias("tokens"), F.array_intersect(F.concat("words", _style()), known).alias("signals"))

    def score(i: int) -> Column:
        if not classifier.weights:
            return F.lit(classifier.priors[i])
        table = F.create_map(*(F.lit(x) for signal, w in classifier.weights.items() for x in (signal, w[i])))
        return F.aggregate("signals", F.lit(classifier.priors[i]), lambda total, signal: total + table[signal])

    scored = found.select("key", "tokens", F.array(*(score(i) for i in range(len(classifier.domains)))).alias("scores"))
    share = lambda x: F.round(x / F.aggregate("scores", F.lit(0.0), lambda a, b: a + b), 3)
    odds = scored.withColumn("scores", F.transform("scores", lambda x: F.exp(x - F.array_max("scores"))))
    return odds.select(F.col("key").alias(key), "tokens", F.transform("scores", share).alias("posterior"))


def document_rates(posteriors: DataFrame, domains: list[str], targets: dict[str, float], tolerance: float = 1e-3, steps: int = 60, least: float = 0.0) -> DataFrame:
    """``posteriors`` with the column ``rate``: how often to draw each document.

    ``targets`` gives each domain's share of the whole; a domain that it doesn't name has target 0. The whole is
    as many tokens as there are now. Steps end when the domains' totals miss their targets by less than
    ``tolerance`` of the whole, or hardly change. Documents without words have rate 0. All others have a rate of
    ``least`` or more, except where the domains whose target is given as 0 are as good as certain (``CERTAIN``).
    """
    documents = staged(posteriors)
    table = staged(documents.groupBy("posterior").agg(F.sum("tokens").alias("tokens")))  # equal posteriors get equal rates
    count = range(len(domains))
    p = [F.col("posterior")[i] for i in count]
    sums = table.agg(*(F.coalesce(F.sum(F.col("tokens") * p[i] * p[j]), F.lit(0.0)) for i in count for j in count), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    whole = float(sums[-1])
    wanted = whole * np.array([targets.get(d, 0.0) for d in domains])
    # In this metric a step of one is exact as long as no rate meets zero; momentum speeds up the steps after that.
    scale = np.linalg.pinv(np.array(sums[:-1], dtype=float).reshape(len(domains), -1))
    turns: list[list[float]] = []
    unwanted = sum((p[i] for i in count if targets.get(domains[i]) == 0), F.lit(0.0))
    floor = F.when(unwanted >= CERTAIN, 0.0).otherwise(least) if least else F.lit(0.0)

    def rates(ahead: float = 0.0) -> Column:
        """The rates after all turns so far, moved on by ``ahead`` of the last change."""
        state = lambda now, last: F.struct(now.alias("now"), last.alias("last"))
        moved = lambda r, by: r["now"] + by * (r["now"] - r["last"])
        turn = lambda r, t: state(F.greatest(floor, moved(r, t[len(domains)]) - sum((p[i] * t[i] for i in count[1:]), p[0] * t[0])), r["now"])
        every = F.array(*(F.array(*map(F.lit, t)) for t in turns)) if turns else F.array().cast("array<array<double>>")
        return F.aggregate(every, state(F.lit(1.0), F.lit(1.0)), turn, lambda r: moved(r, F.lit(ahead)))

    last, momentum = np.full(len(domains), np.inf), 1.0
    for _ in range(steps if whole else 0):
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = float((momentum - 1) / following)
        drawn = table.select("tokens", "posterior", rates(ahead).alias("rate")).agg(*(F.sum(F.col("tokens") * F.col("rate") * p[i]) for i in count)).first()
        apart = np.array(drawn, dtype=float) - wanted
        if np.abs(apart).max() < tolerance * whole or np.abs(apart - last).max() < tolerance * whole / 10:
            break
        turns.append([*(scale @ apart).tolist(), ahead])
        last, momentum = apart, following
    return documents.withColumn("rate", F.when(F.col("tokens") > 0, rates()).otherwise(0.0))


#: Shares of the mix by the labels of quality and toxicity.
QUALITY_MIX = {"good": 0.9, "poor": 0.1, "toxic": 0.0}


def quality_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) from labels (doc_id, quality, toxic); of several labels of a document, the worst counts."""
    kind = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return labels.select("doc_id", kind.alias("domain")).groupBy("doc_id").agg(F.max("domain").alias("domain"))


def mix_by_quality(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = QUALITY_MIX, least: float = 0.0, key: str = "doc_id") -> DataFrame:
    """(key, tokens, posterior, rate) of each document, for a mix of good, poor and toxic text.

    ``docs`` has doc_id, by which labels are found, and text; ``key`` names the column that tells its rows in the result.
    ``least`` is the lowest rate of documents that are not judged toxic."""
    classifier = learn_domains(docs, quality_domains(labels))
    return document_rates(domain_posteriors(docs, classifier, key), classifier.domains, targets, least=least)


def source_mixing(spark, folder: str) -> DataFrame:
    """How often to draw each document for a mix without toxic and with little poor text."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return mix_by_quality(docs, labels)
