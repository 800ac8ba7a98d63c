"""Stretches of text that repeat with a period, such as a phrase said over and over, found by block convolution.

A run with period q and at least four periods contains, at the dyadic scale B with B/2 < q <= B, a block of B words that
stands again q words later, and not sooner. So at each scale every block is compared with the window that follows it: the
sum of squared differences between the block and the window at distance d is zero exactly where the words are equal. All
distances of a block come from one convolution, done in whole numbers by number-theoretic transforms. The smallest
distance without a difference is the period, and seeds the run, which is then extended to both sides.

Blocks with a word that doesn't return within the window can't match anywhere, and are left out of the convolution.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.llm.batches import raw_texts, sections, with_columns_of_texts

#: Primes of the form k * 2**m + 1 with m >= 25, below 2**31, each with a generator of its multiplicative group.
PRIMES = ((2013265921, 31), (469762049, 3), (1811939329, 13), (2113929217, 5), (167772161, 3))
#: Numbers transformed at once: bounds a task's memory.
AT_ONCE = 1 << 20


@cache
def _roots(size: int, prime: int, generator: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(generator, (prime - 1) // size, prime)
    root = pow(root, -1, prime) if inverse else root
    out = np.ones(1, dtype=np.uint64)
    while len(out) < size // 2:
        out = np.concatenate([out, out * np.uint64(pow(root, len(out), prime)) % np.uint64(prime)])
    return out


def _forward(rows: np.ndarray, prime: int, generator: int) -> np.ndarray:
    """The transform of each row, in bit-reversed order."""
    p, size = np.uint64(prime), rows.shape[1]
    while size > 1:
        parts = rows.reshape(len(rows), -1, 2, size // 2)
        low, high = parts[:, :, 0], parts[:, :, 1]
        rows = np.stack([(low + high) % p, (low + p - high) * _roots(size, prime, generator, False) % p], axis=2).reshape(len(rows), -1)
        size //= 2
    return rows


def _backward(rows: np.ndarray, prime: int, generator: int) -> np.ndarray:
    """The inverse of ``_forward``."""
    p, size = np.uint64(prime), 2
    while size <= rows.shape[1]:
        parts = rows.reshape(len(rows), -1, 2, size // 2)
        low, high = parts[:, :, 0], parts[:, :, 1] * _roots(size, prime, generator, True) % p
        rows = np.stack([(low + high) % p, (low + p - high) % p], axis=2).reshape(len(rows), -1)
        size *= 2
    return rows * np.uint64(pow(rows.shape[1], -1, prime)) % p


def squared_differences_are_zero(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Whether blocks[i] equals windows[i, d : d + B], for each i and d; ``windows`` is twice as wide as ``blocks``.

    The sums of squares are exact: they are computed modulo so many primes that their product is larger than any sum.
    """
    width = blocks.shape[1]
    largest = int(max(blocks.max(initial=0), windows.max(initial=0)))
    equal, product = np.ones((len(blocks), width), dtype=bool), 1
    for prime, generator in PRIMES:
        p = np.uint64(prime)
        block, window = blocks % p, windows % p
        turned = np.zeros_like(window)
        turned[:, 0], turned[:, width + 1 :] = block[:, 0], block[:, :0:-1]
        products = _backward(_forward(turned, prime, generator) * _forward(window, prime, generator) % p, prime, generator)[:, :width]
        sums = np.zeros((len(window), 2 * width + 1), dtype=np.uint64)
        np.cumsum(window * window % p, axis=1, out=sums[:, 1:])
        squares = sums[:, width : 2 * width] - sums[:, :width] + (block * block % p).sum(axis=1, keepdims=True)
        equal &= squares % p == 2 * products % p
        product *= prime
        if product > width * largest * largest:
            return equal
    raise ValueError("a text with so many different words needs more primes")


def _next_distance(words: np.ndarray) -> np.ndarray:
    """How many words later each word stands again; the number of words if it doesn't."""
    order = np.argsort(words, kind="stable")
    out = np.full(len(words), len(words))
    again = words[order[1:]] == words[order[:-1]]
    out[order[:-1][again]] = np.diff(order)[again]
    return out


def _seeds(words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """For each block of ``width`` words, the smallest distance at which it stands again, or 0 if that is beyond ``width``."""
    out = np.zeros(len(starts), dtype=np.int64)
    padded = np.append(words, np.full(2 * width, words.max(initial=0) + 1, dtype=np.uint64))
    step = max(1, AT_ONCE // (2 * width))
    for i in range(0, len(starts), step):
        at = starts[i : i + step, None]
        equal = squared_differences_are_zero(padded[at + np.arange(width)], padded[at + 1 + np.arange(2 * width)])
        out[i : i + step] = np.where(equal.any(axis=1), equal.argmax(axis=1) + 1, 0)
    return out


def _reach(words: np.ndarray, at: np.ndarray, other: np.ndarray, step: int, most: int) -> np.ndarray:
    """How many words from ``at`` on equal those from ``other`` on, going by ``step``; ``most`` at most."""
    out = np.zeros(len(at), dtype=np.int64)
    going = np.arange(len(at))
    for n in range(most):
        a, b = at[going] + n * step, other[going] + n * step
        inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) < len(words))
        going = going[inside][words[a[inside]] == words[b[inside]]]
        if not len(going):
            break
        out[going] += 1
    return out


def runs_of(words: np.ndarray, least: int = 6, periods: int = 4) -> np.ndarray:
    """All (start, length, period) of maximal runs of at least ``least`` words and ``periods`` periods, by start and period.

    ``words`` are numbers that are equal where words are; ``periods`` is 4 at least.
    """
    if periods < 4:
        raise ValueError("blocks are sure to find runs of four periods or more only")
    words, found = words.astype(np.uint64), [np.zeros((0, 3), dtype=np.int64)]
    returns, width = _next_distance(words), 1
    while periods * (width // 2 + 1) <= len(words):
        stride = max(width // 2, 1)
        starts = np.arange(0, len(words) - width, stride)
        furthest = np.maximum.reduceat(returns, np.arange(0, len(words), stride)) if len(words) else returns
        if width > 1:
            furthest = np.maximum(furthest, np.append(furthest[1:], len(words)))
        starts = starts[furthest[: len(starts)] <= width]
        period = _seeds(words, starts, width)
        seeds = period > width // 2  # smaller periods belong to smaller scales
        starts, period = starts[seeds], period[seeds]
        if len(starts):
            new = np.append(True, (np.diff(starts) > stride) | (np.diff(period) != 0))
            first, last, q = starts[new], starts[np.append(np.flatnonzero(new)[1:], len(starts)) - 1], period[new]
            begin = first - _reach(words, first - 1, first - 1 + q, -1, stride)
            end = last + width + q
            end += _reach(words, end, end - q, 1, stride)
            found.append(np.stack([begin, end - begin, q], axis=1))
        width *= 2
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(least, periods * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _numbered(raw: bytes) -> np.ndarray:
    """The words of a text as numbers, equal ones for equal words."""
    number = defaultdict(count().__next__)
    parts = [np.fromiter(map(number.__getitem__, words), np.int64, len(words)) for words in map(bytes.split, sections(raw))]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _without_repeats(raw: bytes, words: int, runs: np.ndarray) -> bytes:
    """The words joined by one space, without those that stand in a run after its first period."""
    if not len(runs):
        return b" ".join(raw.split())
    steps = np.zeros(words + 1, dtype=np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(compress(raw.split(), (np.cumsum(steps[:-1]) == 0).tolist()))


def periodic_runs(docs: DataFrame, text: str = "text", least: int = 6, periods: int = 4) -> DataFrame:
    """``docs`` as the struct column ``row``, with n_words, ``runs`` and ``collapsed`` for each text.

    A run is a stretch of words in which each word equals the one ``period`` words before, for the smallest such period,
    and which no neighbouring word continues. ``runs`` lists (start, length, period) of those with ``least`` words and
    ``periods`` periods at least, by start and period; they may overlap. ``collapsed`` is the text without the words that
    a run repeats after its first period, joined by one space.

    Words end at ASCII white space. Null, empty and blank texts have no words and no runs. Each row is judged alone:
    repeated rows get equal results, and an empty table gives an empty one.
    """

    def prepare():
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

        def add(texts: pa.Array) -> list[pa.Array]:
            sizes, found, collapsed = [], [], []
            for raw in raw_texts(texts):
                words = _numbered(raw)
                runs = runs_of(words, least, periods)
                sizes.append(len(words))
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs.tolist()])
                collapsed.append(_without_repeats(raw, len(words), runs))
            return [pa.array(sizes, pa.int64()), pa.array(found, kind), pa.array(collapsed, pa.binary()).cast(pa.string())]

        return add

    return with_columns_of_texts(docs, text, prepare, "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document, how many runs it has, the longest one, and digests of all runs and of the collapsed text."""
    # The longest run has the smallest (-length, start, period).
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("l"), r.start.alias("start"), r.period.alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    return periodic_runs(docs.select("doc_id", "text")).select("row.doc_id", "runs", "collapsed", longest.alias("top")).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "top.start", (-F.col("top.l")).alias("length"), "top.period",
        F.expr("1000 * -top.l div top.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
