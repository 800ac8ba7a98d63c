"""Language-model scores by logistic mixing of hashed contexts.

A text is a sequence of words, in lower case, and an end. A word is coded in two steps: first its cell, then the word
within the cell. A cell holds the learned words of about equal frequency that are at home in the same kind of texts,
and its words are told apart by their frequency; one cell stands for all new words, which are spelled out byte by
byte. The most frequent words are sent to all tasks, the others are joined to the texts that hold them. Kinds of texts
are found by clustering their byte pairs.

Cells and bytes are coded bit by bit. Several predictors each know how often a bit was 0 or 1 in their context: the
preceding cells, kinds or words, or the preceding bytes of the word. Their counts stand in tables of fixed size,
addressed by a hash of the context and of the bits before. Each predictor's log-odds are rounded to a few steps, and
the steps of all predictors make up a key. A second pass over all that was learned counts how often a bit was 0 or 1
after each key, when its own occurrence is left out. From these counts come the weights with which the log-odds are
added up, for each bit and longest context seen before, and the sum is refined by the key's own counts. All this is
learned from sums of whole numbers over all texts, so it doesn't depend on how the texts are dealt over tasks. The bits
of all predictions add up to the text's total.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.llm.batches import mixed, span_hashes, text_blocks, word_spans
from agrolens.llm.staging import DENSE, staged

PREDICTORS, SLOT_BITS = 5, 18
#: So many bits share a place in the tables.
GROUP = 3
#: The most symbols that a task adds up in 32 bits; each adds one to a place for each of its groups at most.
MOST = 1 << 30
#: Each predictor's log-odds are told apart in so many steps of such a width; step 0 stands for no odds.
STEPS, WIDTHS = (13, 11, 9, 7, 7), (0.8, 1.0, 1.2, 1.5, 1.5)
KEYS, STEP_BITS = int(np.prod(STEPS)), 4
#: Room for the zeros and ones after each key, in whole pieces.
SEEN = -(-2 * KEYS // 512) * 512
#: The mixed odds weigh as much as so many occurrences of a key.
PRIOR = 30
KINDS, PAIRS = 16, 1024
#: Cells are numbered by kind and by the number of binary digits of the word's frequency, up to 31.
CELL_BITS, END, SPELLED = 9, 0, 32
PIECES = "piece int, counts binary"


class Symbols(NamedTuple):
    """Numbers of ``width`` bits to code, and a hash of each one's context for each predictor."""

    values: np.ndarray
    contexts: np.ndarray
    width: int


class Model(NamedTuple):
    """Each predictor's steps, by slot and bits, and what a bit costs by its number, key and value."""

    keys: np.ndarray
    costs: np.ndarray


class Known(NamedTuple):
    """Learned words: hashes in order, how often each was learned, its cell, and its bits within the cell.

    ``others`` is the cell that the word would have without one of its occurrences. Learning uses it, so that a word
    seen once counts as the new word that it was."""

    hashes: np.ndarray
    times: np.ndarray
    cells: np.ndarray
    bits: np.ndarray
    others: np.ndarray


def _contexts(parts: list[np.ndarray]) -> np.ndarray:
    return np.stack([mixed(part.astype(np.uint64) + np.uint64((i + 1) << 56)) for i, part in enumerate(parts)])


def _before(values: np.ndarray, nth: np.ndarray, back: int, none: int = 0) -> np.ndarray:
    """The values ``back`` places before, or ``none`` for the first ``back`` values of a sequence; ``nth`` counts from 0 in each."""
    out = np.full(len(values), none, dtype=np.uint64)
    np.copyto(out[back:], values[:-back], where=nth[back:] >= back, casting="unsafe")
    return out


def spelling(words: list[bytes], kinds: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """The words' bytes with a space after each, and each byte's word. ``kinds`` are those of the words' texts."""
    text = np.frombuffer(b" ".join([*words, b""]), dtype=np.uint8)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
    word = np.repeat(np.arange(len(words)), lengths)
    nth = np.arange(len(text)) - (np.cumsum(lengths) - lengths)[word]
    known, parts, symbols = np.zeros(len(text), dtype=np.uint64), [], text.astype(np.uint64) + np.uint64(1)
    for back in range(1, PREDICTORS + 1):
        known = known * np.uint64(257) + _before(symbols, nth, back)
        parts.append(known * np.uint64(KINDS) + kinds[word].astype(np.uint64) if back <= 2 else known)
    return Symbols(text, _contexts(parts), 8), word


def cell_sequence(cells: np.ndarray, hashes: np.ndarray, first: np.ndarray, text_kinds: np.ndarray) -> Symbols:
    """The cells of texts' words and ends; ``hashes`` are the words' own, ``first`` where each one's text starts."""
    nth = np.arange(len(cells)) - first
    one, two, three = (_before(cells, nth, back, 1 << CELL_BITS) for back in range(1, 4))
    kinds = ((one >> np.uint64(5)) * np.uint64(64) + (two >> np.uint64(5))) * np.uint64(4096) + (three >> np.uint64(5)) * np.uint64(64) + (_before(cells, nth, 4, 1 << CELL_BITS) >> np.uint64(5))
    return Symbols(cells, _contexts([text_kinds, one * np.uint64(KINDS) + text_kinds.astype(np.uint64), kinds, one * np.uint64(1024) + two, _before(hashes, nth, 1) >> np.uint64(8)]), CELL_BITS)


def _groups(symbols: Symbols) -> Iterator[tuple[int, np.ndarray, Iterator[np.ndarray]]]:
    """The symbols' bits in groups of ``GROUP``: the first bit's number, the group's bits, and its slots for each predictor.

    The number is negative where the first group is filled up with zeros in front. Predictors come one by one, so that a
    processor's cache holds the part of the tables that is in use."""
    values = symbols.values.astype(np.uint64)

    def slots(before: np.ndarray) -> Iterator[np.ndarray]:
        for i, context in enumerate(symbols.contexts):
            slot = context ^ before
            slot *= np.uint64(0xD6E8FEB86659FD93)
            slot >>= np.uint64(64 - SLOT_BITS + GROUP)
            slot <<= np.uint64(GROUP)
            slot += np.uint64(i << SLOT_BITS)
            yield slot.view(np.int64)

    for left in range((symbols.width - 1) // GROUP * GROUP, -1, -GROUP):
        before = (values >> np.uint64(left + GROUP)) + np.uint64(1 << 32 + left)
        yield symbols.width - GROUP - left, (values >> np.uint64(left)).view(np.int64) & (1 << GROUP) - 1, slots(before * np.uint64(0x9E3779B97F4A7C15))


def count_bits(counts: np.ndarray, symbols: Symbols) -> None:
    """Add the last bit of each of the symbols' groups to ``counts``, zeros first and ones second."""
    flat, one = counts.reshape(-1), counts.dtype.type(1)
    for _, bits, slots in _groups(symbols):
        last = (1 << GROUP - 1) + (bits >> 1) + (bits & 1) * (PREDICTORS << SLOT_BITS)
        for slot in slots:
            slot += last
            np.add.at(flat, slot, one)


def _keys(counts: np.ndarray, others: bool) -> np.ndarray:
    """For each predictor's slots and a group's bits: the steps of the log-odds of each of these bits, in ``STEP_BITS`` each.

    With ``others``, each bit is predicted from all occurrences but one of its own."""
    counts = counts.reshape(2, PREDICTORS, -1, 1 << GROUP).astype(float)
    for node in range((1 << GROUP - 1) - 1, 0, -1):
        for one in (0, 1):
            counts[one, ..., node] = counts[..., 2 * node + one].sum(axis=0)
    keys = np.zeros(counts.shape[1:], dtype=np.uint16)
    for bit in range(GROUP):
        for path in range(2 << bit):
            zeros, ones = (np.maximum(counts[one, ..., (2 << bit) + path >> 1] - (others and path & 1 == one), 0) for one in (0, 1))
            odds = np.log((ones + 0.4) / (zeros + 0.4))
            for i, (steps, width) in enumerate(zip(STEPS, WIDTHS)):
                half = steps // 2
                step = np.where(odds[i] == 0, 0, np.clip(np.floor(odds[i] / width), -half, half - 1) + half + 1).astype(np.uint16)
                values = slice(path << GROUP - 1 - bit, path + 1 << GROUP - 1 - bit)
                keys[i, :, values] += (step << STEP_BITS * bit)[:, None]
    return keys.ravel()


def _keyed_bits(keys: np.ndarray, symbols: Symbols) -> Iterator[tuple[int, np.ndarray]]:
    """For each of the symbols' bits: its number, and for each symbol twice its key, plus one if the bit is set.

    A key is the number whose digits are all predictors' steps."""
    for first, bits, slots in _groups(symbols):
        found = np.zeros((GROUP, len(bits)), dtype=np.uint16)
        for i, slot in enumerate(slots):
            slot += bits
            steps = keys.take(slot)
            for bit in range(GROUP):
                found[bit] += (steps >> STEP_BITS * bit & (1 << STEP_BITS) - 1) * np.uint16(np.prod(STEPS[:i]))
        for bit in range(max(0, -first), GROUP):
            yield first + bit, found[bit].astype(np.int64) * 2 + (bits >> GROUP - 1 - bit & 1)


def count_keys(seen: np.ndarray, keys: np.ndarray, symbols: Symbols) -> None:
    """Add to ``seen`` how often each bit was 0 or 1 after each key."""
    for bit, found in _keyed_bits(keys, symbols):
        np.add.at(seen[bit], found, seen.dtype.type(1))


def symbol_bits(model: Model, symbols: Symbols) -> np.ndarray:
    """How many bits each symbol takes."""
    cost = np.zeros(len(symbols.values))
    for bit, found in _keyed_bits(model.keys, symbols):
        cost += model.costs[bit].take(found)
    return cost


def _mixed_odds(seen: np.ndarray, turns: int = 12) -> np.ndarray:
    """For each key in ``seen`` (zeros and ones by key), the sum of its predictors' log-odds with the best weights."""
    digits = np.stack(np.unravel_index(np.arange(KEYS), STEPS[::-1])[::-1])
    odds = np.zeros((KEYS, PREDICTORS + 1))
    odds[:, -1] = 1
    for i, steps in enumerate(STEPS):
        zeros, ones = (np.bincount(digits[i], seen[:, one], steps) for one in (0, 1))
        odds[:, i] = np.log((ones + 0.4) / (zeros + 0.4))[digits[i]]
    longest = np.max(np.where(digits > 0, np.arange(1, PREDICTORS + 1)[:, None], 0), axis=0)
    total, usual = np.zeros(KEYS), np.append(np.full(PREDICTORS, 0.3), 0)
    for gate in range(PREDICTORS + 1):
        here = longest == gate
        some = np.flatnonzero(here & (seen.sum(axis=1) > 0))
        x, times, ones, weights = odds[some], seen[some].sum(axis=1), seen[some, 1], usual
        for _ in range(turns):
            share = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (ones - times * share) - 2 * (weights - usual)
            change = np.linalg.solve((x.T * (times * share * (1 - share))) @ x + 2 * np.eye(PREDICTORS + 1), slope)
            weights = weights + change / max(1, np.abs(change).max() * 2)
        total[here] = odds[here] @ weights
    return np.clip(total, -30, 30)


def mix(counts: np.ndarray, seen: np.ndarray) -> Model:
    """The model of all learned symbols, from their ``counts`` and from what was ``seen`` after each key."""
    costs = np.empty(seen.shape, dtype=np.float32)
    for bit, found in enumerate(seen.reshape(len(seen), KEYS, 2).astype(float)):
        share = 1 / (1 + np.exp(-_mixed_odds(found)))
        shares = found + PRIOR * np.stack([1 - share, share], axis=1)
        costs[bit] = -np.log2(shares / shares.sum(axis=1, keepdims=True)).ravel()
    return Model(_keys(counts, False), costs)


def fit(counts: np.ndarray, parts: list[Symbols]) -> Model:
    """The model of symbols that ``counts`` include: each is predicted from all others."""
    keys, seen = _keys(counts, True), np.zeros((parts[0].width, 2 * KEYS))
    for symbols in parts:
        count_keys(seen, keys, symbols)
    return mix(counts, seen)


def cluster(sums: np.ndarray, turns: int = 15) -> np.ndarray:
    """Centres of ``KINDS`` clusters of sums of directions; they start at sums drawn by their distance from those before."""
    sizes = np.linalg.norm(sums, axis=1)
    sums, sizes = sums[sizes > 0], sizes[sizes > 0]
    directions, distance, rng = sums / sizes[:, None], sizes, np.random.default_rng(0)
    centres = np.zeros((KINDS, sums.shape[1]))
    for k in range(KINDS if len(sums) else 0):
        centres[k] = directions[rng.choice(len(sums), p=distance / distance.sum())]
        distance = np.minimum(distance, sizes * (np.maximum(1 - directions @ centres[k], 0) + 1e-9))
    for _ in range(turns):
        kind = np.argmax(directions @ centres.T, axis=1)
        for k in np.unique(kind):
            centres[k] = sums[kind == k].sum(axis=0)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres


def lowered(texts: pa.Array) -> pa.Array:
    """The texts with A-Z in lower case; null is empty."""
    return pc.fill_null(pc.ascii_lower(texts), "")


def byte_pairs(texts: pa.Array) -> np.ndarray:
    """Each text's direction by the square roots of its byte pairs' numbers, pairs hashed to ``PAIRS``."""
    found = np.zeros((len(texts), PAIRS))
    for i, text in enumerate(texts):
        raw = np.frombuffer(text.as_buffer(), dtype=np.uint8).astype(np.uint16)
        if len(raw) > 1:
            found[i] = np.bincount(raw[:-1] * np.uint16(31) + raw[1:] * np.uint16(7) & np.uint16(PAIRS - 1), minlength=PAIRS)
    found = np.sqrt(found)
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1)


class Places:
    """Finds hashes among others, which are in order, from where those with the same leading bits begin."""

    def __init__(self, hashes: np.ndarray) -> None:
        bits = len(hashes).bit_length() + 1
        self.number, self.shift = len(hashes), np.uint64(64 - bits)
        self.hashes = np.append(hashes, np.uint64((1 << 64) - 1))
        self.begin = np.zeros((1 << bits) + 1, dtype=np.int64)
        np.cumsum(np.bincount((hashes >> self.shift).view(np.int64), minlength=1 << bits), out=self.begin[1:])

    def of(self, wanted: np.ndarray) -> np.ndarray:
        """Each wanted hash's place, or -1."""
        at = self.begin.take((wanted >> self.shift).view(np.int64))
        found = self.hashes.take(at)
        after = np.flatnonzero(found < wanted)
        while len(after):
            at[after] += 1
            found[after] = self.hashes.take(at[after])
            after = after[found[after] < wanted[after]]
        return np.where((found == wanted) & (at < self.number), at, -1)


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order in which equal keys stand together, and where each key begins in it.

    Keys are sorted by their leading bits, with their places in the others. In the rare case that different keys have the
    same leading bits, a key may begin more than once."""
    low = np.uint64(len(keys).bit_length())
    order = (np.sort((keys >> low << low) + np.arange(len(keys), dtype=np.uint64)) & np.uint64((1 << int(low)) - 1)).view(np.int64)
    found = keys[order]
    return order, np.flatnonzero(np.append(np.ones(min(1, len(keys)), dtype=bool), found[1:] != found[:-1]))


class Words:
    """The words of some texts, in lower case, each text with an end after its words."""

    def __init__(self, texts: pa.Array) -> None:
        self.lower = lowered(texts)
        self.text, self.starts, self.ends, self.counts = word_spans(self.lower)
        self.hashes = span_hashes(self.text, self.starts, self.ends)
        self.of = np.repeat(np.arange(len(self.counts)), self.counts)

    def kinds(self, centres: np.ndarray) -> np.ndarray:
        """Each text's kind."""
        return np.argmax(byte_pairs(self.lower) @ centres.T, axis=1)

    def spelled(self, which: np.ndarray) -> list[bytes]:
        raw = memoryview(self.text)
        return [bytes(raw[s:e]) for s, e in zip(self.starts[which].tolist(), self.ends[which].tolist())]

    def taken(self, which: np.ndarray) -> pa.Array:
        """The same words as ``spelled``, as a binary column."""
        stops = np.append(0, np.cumsum(self.ends[which] - self.starts[which]))
        at = np.arange(stops[-1]) + np.repeat(self.starts[which] - stops[:-1], np.diff(stops))
        return pa.Array.from_buffers(pa.binary(), len(which), [None, pa.py_buffer(stops.astype(np.int32)), pa.py_buffer(self.text[at])])

    def cells(self, cells: np.ndarray, places: np.ndarray, kinds: np.ndarray, size: int = 1 << 16) -> Iterator[tuple[Symbols, np.ndarray]]:
        """The cells of all words and ends in parts of bounded size, and each one's text.

        ``cells`` are those of the known words, ``places`` says which of these each word is,
        ``kinds`` are the texts'."""
        stops = np.cumsum(self.counts)
        cells = np.insert(np.where(places < 0, SPELLED, np.append(cells, SPELLED)[places]), stops, END)
        hashes, of = np.insert(self.hashes, stops, np.uint64(0)), np.insert(self.of, stops, np.arange(len(stops)))
        first = (np.cumsum(self.counts + 1) - self.counts - 1)[of]
        for start in range(0, len(cells), size):
            low, part = max(0, start - 4), slice(max(0, start - 4), start + size)
            found = cell_sequence(cells[part], hashes[part], first[part] - low, kinds[of[part]])
            yield Symbols(found.values[start - low :], found.contexts[:, start - low :], found.width), of[start : start + size]


def _pieces(counts: np.ndarray, size: int = 512) -> pa.RecordBatch:
    """``counts`` in pieces, without those that are all zero. Bytes of equal rank stand together, since they compress well."""
    pieces = counts.reshape(-1, size)
    some = np.flatnonzero(pieces.any(axis=1))
    raw = [piece.view(np.uint8).reshape(size, -1).T.tobytes() for piece in pieces[some]]
    return pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(raw, pa.binary())], ["piece", "counts"])


def _tallied(parts: Iterator[Symbols], shape: tuple[int, ...], count: Callable[[np.ndarray, Symbols], None]) -> Iterator[pa.RecordBatch]:
    """What ``count`` adds up over all parts, in pieces."""
    counts, number = np.zeros(shape, dtype=np.uint32), 0
    for symbols in parts:
        if number + len(symbols.values) > MOST:
            yield _pieces(counts)
            counts[:], number = 0, 0
        count(counts, symbols)
        number += len(symbols.values)
    yield _pieces(counts)


def _summed(found: DataFrame, shape: tuple[int, ...], size: int = 512) -> np.ndarray:
    """The sum of all tasks' counts, given in pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for piece, raw in zip(batch.column("piece").to_pylist(), batch.column("counts")):
                ranks = np.frombuffer(raw.as_buffer(), dtype=np.uint8).reshape(-1, size)
                counts = ranks.T.copy().view(f"u{len(ranks)}").ravel().astype(np.int64)
                sums[piece] = sums[piece] + counts if piece in sums else counts
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["piece", "counts"])

    rows, total = found.repartition("piece").mapInArrow(run, PIECES).toArrow(), np.zeros((int(np.prod(shape)) // size, size), dtype=np.int64)
    for piece, raw in zip(rows.column("piece").to_pylist(), rows.column("counts").to_pylist()):
        total[piece] = np.frombuffer(raw, dtype=np.int64)
    return total.reshape(shape)


def _centres(learned: DataFrame) -> np.ndarray:
    """The centres of the kinds of texts. Texts are first added up by their most frequent byte pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((PAIRS, PAIRS), dtype=np.int64)
        for block in text_blocks(batches):
            pairs = np.rint(byte_pairs(lowered(block.column("text"))) * 4096).astype(np.int64)
            np.add.at(sums, np.argmax(pairs, axis=1), pairs)
        yield _pieces(sums)

    return cluster(_summed(learned.select("text").mapInArrow(run, PIECES), (PAIRS, PAIRS)).astype(float))


def _vocabulary(docs: DataFrame, centres: np.ndarray) -> DataFrame:
    """(word, times, kind) of all texts; ``times`` counts the occurrences in texts to learn from."""

    def merged(parts: list[tuple]) -> pa.RecordBatch:
        keys, times, kinds = (np.concatenate([p[i] for p in parts]) for i in range(3))
        order, begin = _grouped(keys)
        first = order[begin]
        words = pa.concat_arrays([p[3] for p in parts]).take(pa.array(first))
        return pa.RecordBatch.from_arrays([words, pa.array(np.add.reduceat(times[order], begin)), pa.array(kinds[first].astype(np.int32))], ["word", "times", "kind"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for block in text_blocks(batches):
            words = Words(block.column("text"))
            kinds = words.kinds(centres)[words.of]
            if not len(words.hashes):
                continue
            learn = block.column("learn").to_numpy(zero_copy_only=False).astype(np.int64)[words.of]
            keys = words.hashes + mixed(np.arange(1, KINDS + 1, dtype=np.uint64))[kinds]
            order, begin = _grouped(keys)
            first = order[begin]
            parts.append((keys[first], np.add.reduceat(learn[order], begin), kinds[first], words.taken(first)))
            held += len(first)
            if held > 500_000:
                yield merged(parts)
                parts, held = [], 0
        if held:
            yield merged(parts)

    found = docs.select("text", "learn").mapInArrow(run, "word binary, times bigint, kind int")
    return found.groupBy("word").agg(F.sum("times").alias("times"), (F.max(F.col("times") * KINDS + F.col("kind")) % KINDS).cast("int").alias("kind"))


def _hashed(vocabulary: DataFrame) -> DataFrame:
    """The words' hashes instead of the words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = span_hashes(*word_spans(batch.column("word"))[:3]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), batch.column("times"), batch.column("kind")], ["hash", "times", "kind"])

    return vocabulary.mapInArrow(run, "hash bigint, times bigint, kind int")


def _cell_totals(vocabulary: DataFrame) -> np.ndarray:
    """How often the words of each cell were learned."""
    digits = F.least(F.length(F.bin("times")), F.lit(31))
    totals = np.zeros(1 << CELL_BITS)
    for row in vocabulary.where("times > 0").groupBy((F.col("kind") * 32 + digits).alias("cell")).agg(F.sum("times").alias("times")).collect():
        totals[row.cell] = row.times
    return totals


def _known(words: pa.StructArray | pa.Table, totals: np.ndarray) -> Known:
    """The words given by hash, times and kind, which may be repeated."""
    hashes, times, kinds = (np.asarray(column) for column in (words.columns if isinstance(words, pa.Table) else words.flatten()))
    hashes, first = np.unique(hashes.astype(np.int64).view(np.uint64), return_index=True)
    times, kinds = times[first].astype(np.int64), kinds[first].astype(np.int64)
    digits = lambda n: np.minimum(np.frexp(n.astype(float))[1], 31)
    cells = kinds * 32 + digits(times)
    return Known(hashes, times, cells, np.log2(totals[cells] / times), np.where(times > 1, kinds * 32 + digits(times - 1), SPELLED))


def _with_rare_words(rows: DataFrame, common: Broadcast, rare: DataFrame, centres: np.ndarray) -> DataFrame:
    """``rows`` (key, text, learn) with each text's kind and ``rare``: hash, times and kind of its learned words that aren't common."""
    key = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, row = Places(common.value[0]), TaskContext.get().partitionId() << 40
        for block in text_blocks(batches):
            words, n = Words(block.column("text")), block.num_rows
            rest = np.flatnonzero(places.of(words.hashes) < 0)
            rest = rest[np.lexsort((words.hashes[rest], words.of[rest]))]
            of, hashes = words.of[rest], words.hashes[rest]
            new = np.ones(len(rest), dtype=bool)
            new[1:] = (of[1:] != of[:-1]) | (hashes[1:] != hashes[:-1])
            bounds = np.append(0, np.cumsum(np.bincount(of[new], minlength=n))).astype(np.int32)
            open_ = pa.ListArray.from_arrays(pa.array(bounds), pa.array(hashes[new].view(np.int64)))
            kinds = pa.array(words.kinds(centres).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in ("key", "text", "learn")), kinds, pa.array(row + np.arange(n)), open_], ["key", "text", "learn", "kind", "row", "open"])
            row += n

    placed = staged(rows.mapInArrow(run, f"key {key}, text string, learn boolean, kind int, row bigint, open array<bigint>"), **DENSE)
    found = placed.select("row", F.explode("open").alias("hash")).join(rare, "hash")
    found = found.groupBy("row").agg(F.collect_list(F.struct("hash", "times", "kind")).alias("rare"))
    return staged(placed.drop("open").join(found, "row", "left").drop("row"), **DENSE)


def _found(blocks: Iterator[pa.RecordBatch], common: Known, totals: np.ndarray) -> Iterator[tuple[pa.RecordBatch, Words, Callable[[str], np.ndarray], np.ndarray]]:
    """Each block, its words, what is known by name of the common words and then the block's rare ones, and each word's place among these or -1."""
    places = Places(common.hashes)
    for block in blocks:
        words, rare = Words(block.column("text")), _known(block.column("rare").flatten(), totals)
        at = places.of(words.hashes)
        rest = np.flatnonzero(at < 0)
        more = Places(rare.hashes).of(words.hashes[rest])
        at[rest] = np.where(more < 0, -1, more + len(common.hashes))
        yield block, words, lambda name, rare=rare: np.concatenate([getattr(common, name), getattr(rare, name)]), at


def _spelling(once: DataFrame, shape: tuple[int, ...], count: Callable[[np.ndarray, Symbols], None]) -> np.ndarray:
    """What ``count`` adds up over the bytes of all words that were learned once."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Symbols]:
        for batch in batches:
            words, kinds = batch.column("word").to_pylist(), batch.column("kind").to_numpy()
            for start in range(0, len(words), 8192):
                yield spelling(words[start : start + 8192], kinds[start : start + 8192])[0]

    return _summed(once.select("word", "kind").mapInArrow(lambda batches: _tallied(parts(batches), shape, count), PIECES), shape)


def _cells(learned: DataFrame, common: Broadcast, totals: np.ndarray, shape: tuple[int, ...], count: Callable[[np.ndarray, Symbols], None]) -> np.ndarray:
    """What ``count`` adds up over the cells of all learned texts."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Symbols]:
        for block, words, known, places in _found(text_blocks(batches), Known(*common.value), totals):
            for cells, _ in words.cells(known("others"), places, block.column("kind").to_numpy()):
                yield cells

    return _summed(learned.select("text", "kind", "rare").mapInArrow(lambda batches: _tallied(parts(batches), shape, count), PIECES), shape)


def _learned(spark: SparkSession, width: int, add_up: Callable[..., np.ndarray]) -> Model:
    """The model of symbols of ``width`` bits that ``add_up`` goes through: once to count them, once to see what follows each key."""
    counts = add_up((2, PREDICTORS << SLOT_BITS), count_bits)
    keys = spark.sparkContext.broadcast(_keys(counts, True))
    return mix(counts, add_up((width, SEEN), lambda seen, symbols: count_keys(seen, keys.value, symbols))[:, : 2 * KEYS])


def score_texts(docs: DataFrame, learn: str = "learn", key: str = "doc_id", text: str = "text", common_words: int = 500_000) -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte) of each text.

    Counts, kinds of texts and mixing weights are learned from the whole of all texts whose boolean column ``learn`` is
    true. At most ``common_words`` words, the most frequent ones, are held by every task; the scores don't depend on
    it. Tokens are the words (up to ASCII white space, A-Z in lower case) and one end; ``n_known``
    of them were learned. ``score`` is the model's log10 probability of the text, ``base_score`` that of word
    frequencies with one added to each count. Null and empty texts consist of the end; repeated rows get equal scores;
    without texts to learn from nothing is known.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(F.col(learn), F.lit(False)).alias("learn"))
    key_type = docs.schema[key].dataType.simpleString()
    learned = rows.where("learn")
    texts = learned.count()

    centres = _centres(learned)
    vocabulary = staged(_vocabulary(rows, centres), **DENSE)
    level = F.floor(F.log2("times") * 8).cast("int")
    levels = sorted(vocabulary.where("times > 0").groupBy(level.alias("level")).agg(F.count("*").alias("words"), F.sum("times").alias("times")).collect(), reverse=True)
    tokens, different = texts + sum(r.times for r in levels), (texts > 0) + sum(r.words for r in levels)
    held = np.cumsum([r.words for r in levels])
    least = min((r.level for r, n in zip(levels, held) if n <= common_words), default=1 << 30)
    totals = _cell_totals(vocabulary)
    known = _known(_hashed(vocabulary.where(level >= least)).toArrow(), totals)
    common = spark.sparkContext.broadcast(tuple(known))
    rare = _hashed(vocabulary.where((F.col("times") > 0) & (level < least)))
    rows = _with_rare_words(rows, common, rare, centres)
    speller = _learned(spark, 8, partial(_spelling, vocabulary.where("times = 1")))
    writer = _learned(spark, CELL_BITS, partial(_cells, rows.where("learn"), common, totals))
    models = spark.sparkContext.broadcast((tuple(speller), tuple(writer)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller, writer = (Model(*m) for m in models.value)
        for block, words, known, places in _found(text_blocks(batches), Known(*common.value), totals):
            n, kinds = block.num_rows, block.column("kind").to_numpy()
            hit, rest = np.flatnonzero(places >= 0), np.flatnonzero(places < 0)
            at, who = places[hit], words.of[hit]
            bits = np.bincount(who, known("bits")[at], n).astype(float)
            for cells, of in words.cells(known("cells"), places, kinds):
                bits += np.bincount(of, symbol_bits(writer, cells), n)
            for start in range(0, len(rest), 8192):
                part = rest[start : start + 8192]
                symbols, word = spelling(words.spelled(part), kinds[words.of[part]])
                bits += np.bincount(words.of[part][word], symbol_bits(speller, symbols), n)
            size = np.bincount(words.of, words.ends - words.starts + 1, n).astype(np.int64) + 1
            base = np.bincount(who, np.log10(known("times")[at] + 1.0), n).astype(float)
            columns = [block.column("key"), *map(pa.array, (words.counts + 1, size, np.bincount(who, minlength=n), base, bits + np.log2(KINDS)))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n_tokens", "size", "known", "base", "bits"])

    scored = rows.select("key", "text", "kind", "rare").mapInArrow(add_up, f"key {key_type}, n_tokens bigint, size bigint, known bigint, base double, bits double")
    base_score = F.col("base") + float(np.log10(texts + 1)) - F.col("n_tokens") * float(np.log10(tokens + different + 1))
    return scored.select(
        F.col("key").alias(key), "n_tokens", (F.col("known") + int(texts > 0)).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"), base_score.alias("base_score"),
        (-F.col("bits") * float(np.log10(2))).alias("score"), (F.col("bits") / F.col("size")).alias("bits_per_byte"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; one in seven, by a checksum of its id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", (~held_out).alias("learn"))
    scores = score_texts(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
