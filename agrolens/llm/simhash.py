"""Near copies by SimHash fingerprints, compared at the anchors of a covering code.

A fingerprint holds, for each of 64 bits, whether more than half of the text's word shingles have that bit
set in their hash. Texts whose fingerprints differ in few bits are linked.

To find them without comparing all fingerprints, the 64 bits are covered by a code: the direct product of
four perfect codes (two binary Golay codes of 23 bits, a Hamming code of 15 bits and a repetition code of 3),
whose 2**36 words are the anchors. Every 64-bit value is within the covering radius of an anchor. Two
fingerprints that differ in at most t bits have a value half-way, at most h = ceil(t/2) bits from each, so
both are within covering radius plus h of that value's anchor. Each fingerprint is therefore sent to all
anchors at that distance (17 on average for t = 2), and fingerprints are only compared where they meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.llm.batches import raw_texts, sections, text_blocks
from agrolens.llm.links import components, one_of_each_group
from agrolens.llm.staging import staged

SEED = 42
#: Perfect cyclic codes: length in bits, generator polynomial, covering radius.
CODES = ((23, 0b110001110101, 3), (23, 0b110001110101, 3), (15, 0b10011, 1), (3, 0b111, 1))
#: Beyond this many different fingerprints at one anchor, they are linked through the values half-way.
COMPARE_UP_TO = 2048


def _fingerprint(raw: bytes, shingle: int) -> int:
    counts, total, carried = np.zeros(64, dtype=np.int64), 0, []
    for section in sections(raw.lower()):
        words = carried + section.split()
        if len(words) >= shingle:
            joined = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
            starts = [0, *ends[: len(words) - shingle].tolist()]
            hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts, (ends[shingle - 1 :] - 1).tolist())], dtype="<u8")
            counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            total += len(hashes)
        carried = words[-(shingle - 1) :] if shingle > 1 else []
    if not total and carried:
        return xxhash.xxh64_intdigest(b" ".join(carried), SEED)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint as bigint) of each text.

    A-Z are lower-cased; words end at ASCII white space. A text with fewer words than a shingle counts as one
    shingle; without words (also null) it has fingerprint 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            found = np.array([_fingerprint(raw, shingle) for raw in raw_texts(block.column("text"))], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([block.column("key"), pa.array(found.view(np.int64))], ["key", "fingerprint"])

    return docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text")).mapInArrow(run, "key bigint, fingerprint bigint").withColumnRenamed("key", key)


def _options(length: int, generator: int, radius: int, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ways from a word to code words, by the word's remainder: what to flip, ordered by how far beyond
    the radius that goes, with the first option of each remainder and the options for each excess."""
    degree = generator.bit_length() - 1
    remainders, value = [], 1
    for _ in range(length):
        remainders.append(value)
        value <<= 1
        value ^= generator if value >> degree else 0
    found: list[list[list[int]]] = [[[] for _ in range(reach + 1)] for _ in range(1 << degree)]
    for weight in range(min(length, radius + reach) + 1):
        for bits in combinations(range(length), weight):
            at = flip = 0
            for b in bits:
                at ^= remainders[b]
                flip |= 1 << b
            found[at][max(0, weight - radius)].append(flip)
    counts = np.array([[len(x) for x in one] for one in found])
    flips = np.array([flip for one in found for x in one for flip in x], dtype=np.uint64)
    return flips, np.concatenate([[0], np.cumsum(counts.sum(axis=1))[:-1]]), np.cumsum(counts, axis=1)


def code_tables(reach: int) -> list[tuple]:
    return [_options(length, generator, radius, reach) for length, generator, radius in CODES]


def anchors(values: np.ndarray, reach: int, tables: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """For 64-bit values: row numbers and anchors, all anchors within covering radius plus ``reach``."""
    rows, at, left, shift = np.arange(len(values)), values.copy(), np.full(len(values), reach), 0
    for (length, generator, _), (flips, first, up_to) in zip(CODES, tables):
        degree, part = generator.bit_length() - 1, (values[rows] >> np.uint64(shift)) & np.uint64((1 << length) - 1)
        for bit in range(length - 1, degree - 1, -1):  # long division leaves the remainder
            part = np.where((part >> np.uint64(bit)) & np.uint64(1), part ^ np.uint64(generator << (bit - degree)), part)
        part = part.astype(np.int64)
        n = up_to[part, left]
        source = np.repeat(np.arange(len(rows)), n)
        nth = np.arange(len(source)) - np.repeat(np.cumsum(n) - n, n)
        excess = (nth[:, None] >= up_to[part[source]]).sum(axis=1)
        at = at[source] ^ (flips[first[part[source]] + nth] << np.uint64(shift))
        rows, left, shift = rows[source], left[source] - excess, shift + length
    return rows, at


def _links_at_anchor(group: np.ndarray, distance: int) -> list[np.ndarray]:
    """Links that join what is within ``distance`` among the different values of one anchor: one for each
    value and partial group it joins, not one for each pair."""
    if len(group) > COMPARE_UP_TO and distance == 2:
        near = np.concatenate([group[:, None] ^ (np.uint64(1) << np.arange(64, dtype=np.uint64)), group[:, None]], axis=1)
        return [np.stack([np.repeat(group, 65), near.ravel()], axis=1)]
    label, out = np.arange(len(group)), []
    for i in range(1, len(group)):
        near = np.flatnonzero(np.bitwise_count(group[:i] ^ group[i]) <= distance)
        if len(near):
            first = one_of_each_group(label, near)
            label[i] = label[near[0]]
            out.append(np.stack([np.full(len(first), group[i]), group[first]], axis=1))
    return out


def fingerprint_links(values: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) whose components are those of all pairs of values that differ in at most ``distance`` bits.

    ``values`` has one bigint column without repeats. At an anchor that very many different values share, each
    value is linked to the values one bit away instead (for a distance of 2): two values have one of these in
    common exactly if they differ in at most 2 bits, so the work stays in proportion to the values.
    """
    reach = (distance + 1) // 2
    tables = code_tables(reach)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            rows, at = anchors(value, reach, tables)
            yield pa.RecordBatch.from_arrays([pa.array(at.view(np.int64)), pa.array(value[rows].view(np.int64))], ["anchor", "value"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_at, held = None, []

        def close(parts: list[np.ndarray]) -> list[np.ndarray]:
            return _links_at_anchor(np.concatenate(parts), distance) if sum(map(len, parts)) > 1 else []

        for batch in batches:
            if not batch.num_rows:
                continue
            at, value = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            starts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
            stops, found = np.append(starts[1:], len(at)), []
            value = value.view(np.uint64)
            if at[0] != open_at:
                found += close(held)
                open_at, held = at[0], []
            held.append(value[: stops[0]])
            if len(starts) > 1:
                found += close(held)
                for i in np.flatnonzero(stops[1:-1] - starts[1:-1] > 1) + 1:
                    found += _links_at_anchor(value[starts[i] : stops[i]], distance)
                open_at, held = at[-1], [value[starts[-1] :]]
            if found:
                pairs = np.concatenate(found).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(pairs[:, i])) for i in (0, 1)], ["a", "b"])
        if found := close(held):
            pairs = np.concatenate(found).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(pairs[:, i])) for i in (0, 1)], ["a", "b"])

    met = values.mapInArrow(spread, "anchor bigint, value bigint").repartition("anchor").sortWithinPartitions("anchor")
    return met.mapInArrow(compare, "a bigint, b bigint").distinct()


def near_copies(docs: DataFrame, shingle: int = 3, distance: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint as 16 hex digits, component_id): the smallest key reachable over near copies.

    Works on each text as a whole. Null and empty texts have fingerprint 0 and are linked like any other;
    repeated rows get the same values; an empty table gives an empty result. Other columns are not read.
    """
    prints = staged(fingerprints(docs, shingle, key, text))
    values = prints.groupBy("fingerprint").agg(F.min(key).alias("first_key"))
    labels = components(fingerprint_links(values.select("fingerprint"), distance))
    grouped = values.join(labels, values.fingerprint == labels.node, "left").select("fingerprint", "first_key", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_key").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return prints.join(named, "fingerprint").select(key, digits, "component_id")


def simhash_near_dedup(spark, folder: str) -> DataFrame:
    """Near-copy groups of the documents: 3-word shingles, at most 2 differing bits."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
