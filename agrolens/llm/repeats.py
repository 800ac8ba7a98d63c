"""Removal of passages that stand elsewhere too, found by recompression.

Recompression shortens a sequence of words step by step: equal neighbours become one symbol, then pairs do, where
the first symbol belongs to one half of the names and the second to the other. Names are hashes of what they stand
for, so every task gives equal things equal names. Each symbol knows how far the words reach that it depends on;
where two texts share a passage, they share all symbols that depend on nothing outside it.

Every window of words is represented by a symbol of the highest level at which one depends on the window alone: the
one with the smallest hash, so that neighbouring windows mostly share it.
Spark counts these symbols over all texts. Where all occurrences of a symbol agree on the whole stretch of windows
that it represents, these are repeats; where only some agree (at the ends of a shared passage), the windows are
compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.llm.batches import mixed, range_hashes, raw_texts, span_hashes, text_blocks, word_spans
from agrolens.llm.staging import staged

#: Rounds of naming pairs. More make symbols stand for more words, until few fit in a window.
ROUNDS = 4


class _Symbols:
    """The symbols of some texts at one level, in order, with the range of words that each depends on."""

    def __init__(self, names: np.ndarray, text: np.ndarray, first: np.ndarray, last: np.ndarray):
        self.names, self.text, self.first, self.last = names, text, first, last

    def _neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """How far a symbol depends on words if it depends on the symbol before it, or after it. Where there is
        none, it depends on the text's end, which no window includes."""
        new = self.text[1:] != self.text[:-1]
        before, after = np.append(self.first[:1] - 1, self.first[:-1]), np.append(self.last[1:], self.last[-1:] + 1)
        before[1:][new] = self.first[1:][new] - 1
        after[:-1][new] = self.last[:-1][new] + 1
        return before, after

    def runs(self) -> _Symbols:
        """Name each run of equal symbols by the symbol and the run's length."""
        before, after = self._neighbours()
        starts = np.flatnonzero(np.append(True, (self.names[1:] != self.names[:-1]) | (self.text[1:] != self.text[:-1])))
        ends = np.append(starts[1:], len(self.names)) - 1
        length = (ends - starts).astype(np.uint64)
        names = np.where(length > 0, mixed(self.names[starts] + length * np.uint64(0x9E3779B97F4A7C15)), self.names[starts])
        return _Symbols(names, self.text[starts], before[starts], after[ends])

    def pairs(self, turn: int) -> _Symbols:
        """Name the pairs of a symbol of one half of the names and a symbol of the other."""
        before, after = self._neighbours()
        left = mixed(self.names ^ np.uint64(turn * 0x2545F4914F6CDD1D & (1 << 64) - 1)) & np.uint64(1) == 0
        joined = np.append(left[:-1] & ~left[1:] & (self.text[1:] == self.text[:-1]), False)
        kept = ~np.append(False, joined[:-1])
        names, first, last = self.names.copy(), self.first.copy(), self.last.copy()
        at = np.flatnonzero(joined)
        names[at] = mixed(self.names[at] * np.uint64(0xD6E8FEB86659FD93) + self.names[at + 1])
        last[at] = self.last[at + 1]
        alone = kept & ~joined  # it depends on the neighbour that it could have joined
        last[alone & left], first[alone & ~left] = after[alone & left], before[alone & ~left]
        return _Symbols(names[kept], self.text[kept], first[kept], last[kept])


def _smallest(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each range [low, high), where the smallest value stands, the first one among equals."""
    size = np.frexp(high - low)[1] - 1  # the largest power of two within the range
    best, out = np.arange(len(values)), np.zeros(len(low), dtype=np.int64)
    for power in range(int(size.max(initial=-1)) + 1):
        if power:
            a, b = best[: -(1 << power - 1)], best[1 << power - 1 :]
            best = np.where(values[a] <= values[b], a, b)
        at = np.flatnonzero(size == power)
        a, b = best[low[at]], best[high[at] - (1 << power)]
        out[at] = np.where(values[a] <= values[b], a, b)
    return out


def _stretches(words: np.ndarray, counts: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """For texts given as their words' hashes: text, first window, number of windows, symbol and content of each
    stretch of windows that one symbol represents."""
    text = np.repeat(np.arange(len(counts)), counts)
    starts = np.cumsum(counts) - counts
    place = np.arange(len(words))
    windows = np.flatnonzero(place + window <= (starts + counts)[text])
    symbols = _Symbols(words, text, place, place + 1)
    levels = [symbols := symbols.runs()] if len(words) else []
    for turn in range(1, ROUNDS + 1 if len(words) else 0):
        levels.append(symbols := symbols.pairs(turn))
    first, last, owner = windows.copy(), windows + window, -1 - windows  # alone, if no symbol fits
    open_ = np.arange(len(windows))
    for level, symbols in reversed(list(enumerate(levels))):
        low = np.searchsorted(symbols.first, windows[open_])
        high = np.searchsorted(symbols.last, windows[open_] + window, side="right")
        fits = low < high
        at = open_[fits]
        nth = _smallest(mixed(symbols.names), low[fits], high[fits])
        first[at], last[at], owner[at] = symbols.first[nth], symbols.last[nth], nth * len(levels) + level
        open_ = open_[~fits]
    cuts = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (windows[1:] != windows[:-1] + 1))) if len(windows) else windows
    number = np.diff(np.append(cuts, len(windows)))
    begin = windows[cuts]
    level = np.where(owner[cuts] < 0, len(levels), owner[cuts] % max(len(levels), 1))
    symbol = range_hashes(words, first[cuts], last[cuts]) + level.astype(np.uint64)
    content = range_hashes(words, begin, begin + number + window - 1)
    return text[begin], begin - starts[text[begin]], number, symbol, content


def _word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    text, starts, ends, counts = word_spans(column)
    return span_hashes(text, starts, ends), counts


def _covered(n: int, stretches: list[tuple[int, int]], window: int) -> np.ndarray:
    """Which of n words lie in a window of the stretches (first window, number of windows)."""
    steps = np.zeros(n + 1, dtype=np.int32)
    for first, number in stretches:
        steps[first] += 1
        steps[first + number + window - 1] -= 1
    return np.cumsum(steps[:-1]) > 0


def remove_repeats(docs: DataFrame, window: int = 35, key: str = "doc_id", text: str = "text", finish=bytes, finished: str = "kept_text") -> DataFrame:
    """(key, n_words, n_removed, kept_text): each text without the words that a repeated window covers.

    A window is ``window`` consecutive words of one text; it is repeated if the same words also start anywhere
    else, be it in the same text. All windows are judged on the texts as they come, so of several copies none is
    left. Words end at ASCII white space; kept words are joined by one space, as UTF-8. ``finish`` is applied to
    them in the tasks and ``finished`` names its result, so that a digest can be returned instead of the text.
    Null and empty texts have no words; repeated rows count as copies of each other.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(key, text).alias("row"))
    key_type = docs.schema[key].dataType.simpleString()

    def represent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            of, first, number, symbol, content = _stretches(*_word_hashes(block.column("text")), window)
            columns = [pa.array(symbol.view(np.int64)), pa.array(content.view(np.int64)), block.column("row").take(pa.array(of)), pa.array(first.astype(np.int32)), pa.array(number.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["symbol", "content", "row", "first", "number"])

    found = rows.select("text", "row").mapInArrow(represent, "symbol bigint, content bigint, row bigint, first int, number int")
    shared = found.groupBy("symbol").agg(F.count("*").alias("n"), (F.min("content") == F.max("content")).alias("agreed")).where("n > 1")
    repeats = found.join(shared.drop("n"), "symbol")
    by_text = repeats.groupBy("row").agg(F.collect_set(F.struct("first", "number", "agreed", "symbol")).alias("stretches"))

    def finish_or_ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Finish texts whose stretches are all agreed on; of the others, give the windows to compare."""
        for block in text_blocks(batches):
            out = []
            for raw, stretches in zip(raw_texts(block.column("text")), block.column("stretches").to_pylist()):
                stretches = stretches or []
                agreed = [(x["first"], x["number"]) for x in stretches if x["agreed"]]
                asked = [x for x in stretches if not x["agreed"]]
                if not asked:
                    out.append((*_kept(raw, agreed), None, None, None))
                    continue
                words, _ = _word_hashes(pa.array([raw], pa.binary()))
                at = np.concatenate([np.arange(x["first"], x["first"] + x["number"]) for x in asked])
                symbols = np.concatenate([np.full(x["number"], x["symbol"], np.int64) for x in asked])
                hashes = range_hashes(words, at, at + window).view(np.int64)
                out.append((None, None, None, raw, [{"first": a, "number": b} for a, b in agreed], [{"symbol": s, "content": h, "first": f} for s, h, f in zip(symbols.tolist(), hashes.tolist(), at.tolist())]))
            yield pa.RecordBatch.from_arrays([block.column("key"), block.column("row"), *(pa.array(c, t) for c, t in zip(zip(*out), kinds))], names)

    def _kept(raw: bytes, stretches: list[tuple[int, int]]) -> tuple:
        words = raw.split()
        covered = _covered(len(words), stretches, window)
        return len(words), int(covered.sum()), finish(b" ".join(compress(words, (~covered).tolist()) if stretches else words))

    result = pa.string() if finished != "kept_text" else pa.binary()
    kinds = [pa.int64(), pa.int64(), result, pa.binary(), pa.list_(pa.struct([("first", pa.int32()), ("number", pa.int32())])), pa.list_(pa.struct([("symbol", pa.int64()), ("content", pa.int64()), ("first", pa.int32())]))]
    names = ["key", "row", "n_words", "n_removed", finished, "text", "agreed", "asked"]
    result_type = "string" if finished != "kept_text" else "binary"
    schema = f"key {key_type}, row bigint, n_words bigint, n_removed bigint, {finished} {result_type}"
    first_pass = rows.join(by_text, "row", "left").select("key", "row", "text", "stretches")
    parts = staged(first_pass.mapInArrow(finish_or_ask, f"{schema}, text binary, agreed array<struct<first:int,number:int>>, asked array<struct<symbol:bigint,content:bigint,first:int>>"))

    windows = parts.where("text is not null").select("row", F.inline("asked"))
    again = windows.groupBy("symbol", "content").count().where("count > 1").select("symbol", "content")
    starts = windows.join(again, ["symbol", "content"]).groupBy("row").agg(F.collect_set("first").alias("starts"))
    open_texts = parts.where("text is not null").select("key", "row", "text", "agreed").join(starts, "row", "left").select("key", "row", "text", "agreed", "starts")

    def finish_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            columns = (block.column(c).to_pylist() for c in ("text", "agreed", "starts"))
            out = [_kept(raw, [(x["first"], x["number"]) for x in agreed] + [(s, 1) for s in starts or []]) for raw, agreed, starts in zip(*columns)]
            yield pa.RecordBatch.from_arrays([block.column("key"), block.column("row"), *(pa.array(c, t) for c, t in zip(zip(*out), kinds))], names[:5])

    done = parts.where("text is null").select(*names[:5]).unionByName(open_texts.mapInArrow(finish_rest, schema))
    return done.select(F.col("key").alias(key), "n_words", "n_removed", finished)


def substring_dedup(spark, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words that stand elsewhere too, as a digest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeats(docs, finish=lambda kept: hashlib.sha256(kept).hexdigest(), finished="kept_sha256")
