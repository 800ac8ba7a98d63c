"""Text columns of Arrow batches in pieces of bounded size, and words as numpy arrays."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of the batches that hold about ``limit`` bytes of text each, and one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def raw_texts(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8; null is empty."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()


def sections(raw: bytes, limit: int = 4 << 20) -> Iterator[bytes]:
    """``raw`` in sections of about ``limit`` bytes that end at white space, so that no word is cut."""
    start = 0
    while start < len(raw):
        found = _SPACE.search(raw, start + limit) if start + limit < len(raw) else None
        stop = found.start() if found else len(raw)
        yield raw[start:stop]
        start = stop


def word_spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts' bytes, each word's start and end among them, and the number of words of each text."""
    filled = pc.fill_null(column.cast(pa.binary()), b"")
    if isinstance(filled, pa.ChunkedArray):
        filled = filled.combine_chunks()
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int32)[filled.offset : filled.offset + len(filled) + 1].astype(np.int64)
    base = offsets[0] if len(offsets) else 0
    text = np.frombuffer(data, dtype=np.uint8)[base : offsets[-1]] if data is not None and len(offsets) else np.zeros(0, np.uint8)
    bounds = offsets - base
    inside = np.zeros(len(text) + 1, dtype=bool)
    inside[:-1] = (text != 0x20) & (text - np.uint8(0x09) > 0x0D - 0x09)
    before = np.zeros(len(text) + 1, dtype=bool)
    before[1:] = inside[:-1]
    before[bounds] = False
    starts = np.flatnonzero(inside & ~before)
    after = inside[1:].copy()
    after[bounds[(bounds > 0)] - 1] = False
    ends = np.flatnonzero(inside[:-1] & ~after) + 1
    return text, starts, ends, np.diff(np.searchsorted(starts, bounds))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective mixing of 64-bit values in which every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def with_columns_of_texts(docs: DataFrame, text: str, prepare: Callable[[], Callable[[pa.Array], list[pa.Array]]], schema: str) -> DataFrame:
    """``docs`` as the struct column ``row`` beside the columns of ``schema``, made from the texts.

    ``prepare`` is called once in each task and returns the function that makes the columns. The rows stay where they are: nothing is shuffled, and no column of ``docs`` can clash with a new one.
    """
    at, types = docs.columns.index(text), ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in docs.schema)
    names = StructType.fromDDL(schema).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        add = prepare()
        for batch in batches:
            rows = batch.column(0)
            texts = pa.RecordBatch.from_arrays([rows, rows.flatten()[at]], ["row", "text"])
            for block in text_blocks(iter([texts]), "text"):
                yield pa.RecordBatch.from_arrays([block.column("row"), *add(block.column("text"))], ["row", *names])

    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")).mapInArrow(run, f"row struct<{types}>, {schema}")


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int, kept: int = 4 << 20) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64, not to be written to. Up to ``kept`` of them are kept for later calls."""
    if n > len(_POWERS.get(base, ())):
        out = np.full(max(n, 1), base, dtype=np.uint64)
        out[0] = 1
        out = np.multiply.accumulate(out)
        if n > kept:
            return out
        _POWERS[base] = out
    return _POWERS[base][:n] if n else np.zeros(0, dtype=np.uint64)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the ranges [start, end) of ``values``: equal for equal content wherever it stands."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.multiply(values, powers(_BASE, len(values)), out=sums[1:])
    np.cumsum(sums, out=sums)
    return mixed((sums[ends] - sums[starts]) * powers(_INVERSE, len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


def span_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, part: int = 4096) -> np.ndarray:
    """64-bit hashes of the spans [start, end) of bytes, given in order: equal for equal content wherever it stands.

    ``part`` spans are hashed at once, so that what is needed for them fits into a processor's cache. Some long, very regular spans that differ have the same ``range_hashes``, so spans over 64 bytes are hashed one by one."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    for i in range(0, len(starts), part):
        first, last = starts[i : i + part], ends[i : i + part]
        hashes[i : i + part] = range_hashes(_BYTES[text[first[0] : last[-1]]], first - first[0], last - first[0])
    for i in np.flatnonzero(ends - starts > 64).tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(text[starts[i] : ends[i]])
    return hashes
