"""Near copies among embeddings: every pair whose cosine reaches a threshold.

For unit vectors, a cosine of at least c is a squared distance of at most 2 - 2c. The vectors are rotated to
their principal axes, which are dealt to a few blocks of dimensions. The squared distances in the blocks add up
to the whole one, so in at least one block the two vectors are within that block's share of the budget. Each
block is therefore searched by a range join: its space is split into boxes, every vector lies in one box and is
sent to all boxes within reach, and the candidates met there are verified with the whole vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.llm.links import components, one_of_each_group
from agrolens.llm.staging import staged

#: Allowance for rounding in the search; what it finds is then decided in double precision.
SLACK = 1e-5
#: So many vectors of a box are compared at once, for the distances to stay in the processor's cache.
TILE = 2048


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The column's vectors as rows of unit length; shorter ones are filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True)  # so that no square overflows
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _boxes(points: np.ndarray, levels: int, first: int = 0) -> tuple | int:
    """Split the points' space at medians, along the widest dimension each time; leaves are numbered."""
    if not levels or len(points) < 2:
        return first
    axis = int(np.argmax(points.std(axis=0)))
    at = float(np.median(points[:, axis]))
    below = points[:, axis] < at
    return axis, at, _boxes(points[below], levels - 1, first), _boxes(points[~below], levels - 1, first + (1 << (levels - 1)))


def _in_reach(node: tuple | int, points: np.ndarray, reach: float, rows: np.ndarray, gaps: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each box, the rows of the points within squared distance ``reach`` of it, and whether each lies in it."""
    if isinstance(node, int):
        yield node, rows, ~gaps.any(axis=1)
        return
    axis, at, *sides = node
    place = points[rows, axis]
    for side, outside in zip(sides, (place >= at, place < at)):
        wider = gaps.copy()
        wider[outside, axis] = np.maximum(wider[outside, axis], np.abs(place - at)[outside] + 1e-300)
        keep = (wider**2).sum(axis=1) <= reach
        yield from _in_reach(side, points, reach, rows[keep], wider[keep])


def similar_vectors(vectors: DataFrame, threshold: float = 0.9, blocks: int = 4, box_rows: int = 16384, part_rows: int = 131072, sample_rows: int = 20000, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, n_links, component_id, kept): how many other vectors each is linked to, and the smallest key reachable.

    All pairs with a cosine of ``threshold`` or more are linked. Copies of a vector are compared once and counted
    in full. Vectors that are null, empty or zero or hold a null or non-finite component have no links; of vectors
    of different lengths, the shorter counts as filled up with zeros. Rotation and boxes are fitted to at most
    ``sample_rows`` vectors, which affects speed alone. A box holds about ``box_rows`` vectors; what is compared
    with it comes in parts of about ``part_rows``, each of which a task reads as a stream.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(whole, F.lit(False))
    distinct = staged(rows.where(usable).groupBy("vector").agg(F.min("key").alias("first_key"), F.count("*").alias("copies")))
    count, width = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    if not count:
        return rows.select(F.col("key").alias(key), F.lit(0).cast("bigint").alias("n_links"), F.col("key").alias("component_id"), F.lit(True).alias("kept"))

    sample = _matrix(distinct.orderBy(F.xxhash64("first_key")).limit(sample_rows).select("vector").toArrow().column(0).combine_chunks(), width)
    blocks = min(blocks, width)
    axes = np.linalg.eigh(sample.T @ sample)[1][:, ::-1]
    turns = [axes[:, b::blocks] for b in range(blocks)]
    budget = (2 - 2 * threshold) / blocks + SLACK
    levels = max(0, math.ceil(math.log2(count / box_rows)))
    trees = [_boxes(sample @ turn, levels) for turn in turns]
    parts = math.ceil(count / part_rows)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = _matrix(batch.column("vector"), width)
            for b, (turn, tree) in enumerate(zip(turns, trees)):
                turned = unit @ turn
                for box, at, inside in _in_reach(tree, turned, budget, np.arange(len(unit)), np.zeros_like(turned)):
                    part = batch.column("first_key").to_numpy()[at] % parts
                    homes = np.repeat(at[inside], parts)
                    home_parts = np.tile(np.arange(parts), int(inside.sum()))
                    take = batch.take(pa.array(np.concatenate([homes, at])))
                    n = len(take)
                    place = [pa.array(np.full(n, b, np.int32)), pa.array(np.full(n, box, np.int32)), pa.array(np.concatenate([home_parts, part]).astype(np.int64))]
                    yield pa.RecordBatch.from_arrays([*place, pa.array(np.arange(n) >= len(homes)), *take.columns], ["block", "box", "part", "visits", *take.schema.names])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, home = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4)], axis=1)
            starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)])) if len(keys) else []
            for start, stop in zip(starts, [*starts[1:], len(keys)]):
                part = batch.slice(start, stop - start)
                if tuple(keys[start][:3]) != place:
                    place, held, home = tuple(keys[start][:3]), [], None
                if not keys[start][3]:
                    held.append(part)
                elif held:
                    home = home or _Home(held, turns, place[0], width, budget - SLACK / 2, threshold)
                    for i in range(0, len(part), 256):
                        yield from home.links(part.slice(i, 256))

    spread_schema = f"block int, box int, part bigint, visits boolean, vector {distinct.schema['vector'].dataType.simpleString()}, first_key bigint, copies bigint"
    met = distinct.mapInArrow(spread, spread_schema).repartition("block", "box", "part").sortWithinPartitions("block", "box", "part", "visits")
    found = staged(met.mapInArrow(compare, "a bigint, b bigint, n bigint"))
    counts = found.groupBy(F.col("a").alias("first_key")).agg(F.sum("n").alias("n"))
    labels = components(found.select("a", "b"))
    named = distinct.join(counts, "first_key", "left").join(labels, F.col("first_key") == F.col("node"), "left")
    named = named.select("vector", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "first_key").alias("component_id"))
    joined = rows.withColumn("vector", F.when(usable, F.col("vector"))).join(named, "vector", "left")
    component = F.coalesce("component_id", "key")
    return joined.select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), (component == F.col("key")).alias("kept"))


class _Home:
    """The vectors that lie in one box, ready to be compared with those within reach."""

    def __init__(self, held: list[pa.RecordBatch], turns: list[np.ndarray], block: int, width: int, budget: float, threshold: float):
        table = pa.Table.from_batches(held).combine_chunks()
        self.unit = _matrix(table.column("vector").combine_chunks(), width)
        self.keys, self.copies = (table.column(c).to_numpy() for c in ("first_key", "copies"))
        self.turns, self.block, self.width, self.budget, self.threshold = turns, block, width, budget, threshold
        self.group = np.arange(len(self.keys))
        turned = self.unit @ turns[block]
        #: With these two rows added, one matrix product gives the squared distances within the block.
        self.near = np.column_stack([turned, (turned**2).sum(axis=1), np.ones(len(turned))]).astype(np.float32).T.copy()

    def links(self, visitors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """(visitor, a linked vector of each group it joins, number of linked rows, on the visitor's first row).

        A pair is counted in the first block in which it is within budget, and there alone."""
        unit, keys = _matrix(visitors.column("vector"), self.width), visitors.column("first_key").to_numpy()
        there = unit @ self.turns[self.block]
        there = np.column_stack([-2 * there, np.ones(len(there)), (there**2).sum(axis=1)]).astype(np.float32)
        found = []
        for start in range(0, len(self.keys), TILE):
            apart = there @ self.near[:, start : start + TILE]
            near = np.flatnonzero(apart <= self.budget + SLACK)
            found.append(np.stack([near // apart.shape[1], near % apart.shape[1] + start]))
        who, whom = np.concatenate(found, axis=1)
        keep = keys[who] != self.keys[whom]
        who, whom = who[keep], whom[keep]
        links = []
        for i in np.unique(who):
            mates = whom[who == i]
            mates = mates[self.unit[mates] @ unit[i] >= self.threshold]
            gap = self.unit[mates] - unit[i]
            within = np.stack([((gap @ turn) ** 2).sum(axis=1) <= self.budget for turn in self.turns], axis=1)
            mates = mates[np.argmax(within, axis=1) == self.block]
            if len(mates):
                joined = one_of_each_group(self.group, mates)
                counts = [int(self.copies[mates].sum())] + [0] * (len(joined) - 1)
                links.append(np.stack([np.full(len(joined), keys[i]), self.keys[joined], counts]))
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(links, axis=1)], ["a", "b", "n"])


def embedding_near_dedup(spark, folder: str) -> DataFrame:
    """Near copies among all embeddings: pairs with a cosine of 0.9 or more."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
