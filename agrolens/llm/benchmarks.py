"""Benchmark items in training texts, also with small changes.

An item may differ from the text in a share of its characters (edits: a character more, less or another). With
a budget of k edits, the item is cut into k + 1 pieces: at least one of them must stand in the text unchanged.
An Aho-Corasick automaton finds all pieces in one pass. Around each hit, the item's character triples that the
text lacks give a lower bound of the edits; where it is within budget, Myers' bit-parallel algorithm gives the
distance of the item to the closest passage there.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.llm.batches import with_columns_of_texts


class Item(NamedTuple):
    """A benchmark item, normalised."""

    item_id: int
    text: str


def _normal(text: str) -> str:
    return " ".join(text.lower().split())


def item_blocks(benchmark: DataFrame, key: str = "item_id", text: str = "text", block_chars: int = 1_000_000) -> Iterator[list[Item]]:
    """The items in blocks of about ``block_chars`` characters, one at a time; null and empty items are left out.

    A benchmark of any size is so matched in passes that each need bounded memory."""
    items = benchmark.select(F.col(key).cast("bigint").alias("item_id"), F.col(text).alias("text")).where(F.length(F.trim("text")) > 0).distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(chars / block_chars)
    for i in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).collect()
        if found := [Item(r.item_id, _normal(r.text)) for r in rows if _normal(r.text)]:
            yield found


def closest_distance(pattern: str, text: str) -> int:
    """The smallest edit distance between ``pattern`` and any passage of ``text``."""
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    more, less, distance = full, 0, len(pattern)
    best = distance
    for c in text:
        same = masks.get(c, 0)
        across = (((same & more) + more) ^ more) | same
        up, down = less | ~(across | more) & full, more & across
        distance += bool(up & top) - bool(down & top)
        best = min(best, distance)
        up, down, steep = up << 1 & full, down << 1 & full, same | less
        more, less = down | ~(steep | up) & full, up & steep
    return best


def _in_word(text: str, at: int) -> bool:
    """Whether the place before character ``at`` lies within a word."""
    return 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()


class _Matcher:
    def __init__(self, items: list[Item], edit_share: float):
        self.items, self.budgets = items, [int(len(item.text) * edit_share) for item in items]
        self.triples = [[item.text[i : i + 3] for i in range(len(item.text) - 2)] for item in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (item, budget) in enumerate(zip(items, self.budgets)):
            cuts = [i * len(item.text) // (budget + 1) for i in range(budget + 2)]
            for start, stop in zip(cuts, cuts[1:]):
                pieces.setdefault(item.text[start:stop], []).append((n, stop))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def matches(self, text: str) -> dict[int, int]:
        """The ids of the items in ``text``, with their distances."""
        text, found, seen = _normal(text), {}, set()
        for end, places in self.automaton.iter(text):
            for n, stop in places:
                first, budget = end + 1 - stop, self.budgets[n]
                if (n, first) in seen:
                    continue
                seen.add((n, first))
                item = self.items[n]
                if not budget and (_in_word(text, first) or _in_word(text, end + 1)):
                    continue
                window = text[max(0, first - budget) : first + len(item.text) + budget]
                there = {window[i : i + 3] for i in range(len(window) - 2)}
                if sum(map(there.__contains__, self.triples[n])) < len(self.triples[n]) - 3 * budget:
                    continue
                distance = closest_distance(item.text, window)
                if distance <= min(budget, found.get(item.item_id, budget)):
                    found[item.item_id] = distance
        return found


def match_items(docs: DataFrame, items: list[Item], text: str = "text", edit_share: float = 0.1) -> DataFrame:
    """``docs`` as the struct column ``row``, with ``matches``: the items in its text and their edit distances.

    Case and the kind and amount of white space don't matter. Texts are searched whole; null and empty ones match
    nothing. An item matches if at most ``edit_share`` of its length is edited; of several passages, the closest
    counts. An item too short for any edit must stand there as whole words. Without items nothing matches.
    """
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())]))

    def prepare() -> Callable[[pa.Array], list[pa.Array]]:
        matches = _Matcher(items, edit_share).matches if items else lambda t: {}
        return lambda texts: [pa.array([[{"item_id": i, "distance": d} for i, d in sorted(matches(t).items())] for t in pc.fill_null(texts, "").to_pylist()], kind)]

    return with_columns_of_texts(docs, text, prepare, "matches array<struct<item_id:bigint,distance:int>>")


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", edit_share: float = 0.1) -> DataFrame:
    """(key, item_id, distance) for each item found in a text."""
    out = docs.select(key).limit(0).selectExpr(f"`{key}`", "cast(null as bigint) item_id", "cast(null as int) distance")
    for items in item_blocks(benchmark):
        found = match_items(docs.select(key, text), items, text, edit_share).where(F.size("matches") > 0)
        out = out.unionByName(found.select(F.col("row")[key].alias(key), F.inline("matches")))
    return out


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text", edit_share: float = 0.1) -> DataFrame:
    """``docs`` without the rows whose text holds an item."""
    for items in item_blocks(benchmark):
        docs = match_items(docs, items, text, edit_share).where(F.size("matches") == 0).select("row.*")
    return docs


def benchmark_decontamination(spark, folder: str) -> DataFrame:
    """Every benchmark item that stands in a document, with up to a tenth of its characters edited."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
