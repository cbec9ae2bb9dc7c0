"""Token sequences of fixed length for training, packed best-fit decreasing.

Documents longer than a sequence are cut without loss into full sequences and a
rest.  The rests, longest first, each go to the open sequence that they fill
best, found by descending a segment tree over the free capacities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pricefold.llm.pieces import load_model, read_model
from pricefold.llm.textkernel import chunks
from pricefold.session import ship_package

SEQUENCE = 2048
# Tokens that are packed together in one task.
GROUP_TOKENS = 4_000_000


class CapacityTree:
    """Open bins by free capacity, with a search for the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, free: int, number: int) -> None:
        self.bins[free].append(number)
        node = free + self.leaves
        while node:
            self.count[node] += 1
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return a bin with the least free capacity of at least
        `size`, as (free, bin), or None."""
        node = size + self.leaves
        if not self.count[node]:
            # Up to the first right neighbour that holds bins, then down its left side.
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        free = node - self.leaves
        while node:
            self.count[node] -= 1
            node >>= 1
        return free, self.bins[free].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin number of each item; no item is longer than the capacity."""
    tree, bins, used = CapacityTree(capacity), np.zeros(len(lengths), np.int64), 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        free, number = tree.take(size) or (capacity, used)
        used += number == used
        bins[item] = number
        if free > size:
            tree.add(free - size, number)
    return bins


def _pack(ids: np.ndarray, offsets: np.ndarray, doc_ids: pa.Array, capacity: int, padding: int) -> pa.RecordBatch:
    """Sequences of `capacity` ids from documents lying end to end."""
    pieces = -(-np.diff(offsets) // capacity)
    document = np.repeat(np.arange(len(pieces)), pieces)
    part = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = offsets[document] + part * capacity
    length = np.minimum(capacity, offsets[document + 1] - start)
    bins = best_fit_decreasing(length, capacity)
    order = np.argsort(bins, kind="stable")
    start, length, bins, document = start[order], length[order], bins[order], document[order]
    count = int(bins[-1]) + 1 if len(bins) else 0
    in_bin = np.bincount(bins, minlength=count)
    before = np.cumsum(length) - length
    first = np.cumsum(in_bin) - in_bin
    place = before - before[first][bins]
    matrix, resets = np.full(count * capacity, padding, np.int32), np.zeros(count * capacity, np.int32)
    position = np.arange(capacity, dtype=np.int32)
    for source, target, size in zip(start.tolist(), (bins * capacity + place).tolist(), length.tolist()):
        matrix[target:target + size] = ids[source:source + size]
        resets[target:target + size] = position[:size]
    # Cumulative lengths: a zero, then the end of each segment.
    bounds = np.insert(place + length, first, 0)
    rows = pa.array(np.arange(count + 1) * capacity, pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.ListArray.from_arrays(rows, pa.array(matrix)), pa.ListArray.from_arrays(
            pa.array(np.r_[0, np.cumsum(in_bin + 1)], pa.int32()), pa.array(bounds, pa.int32())),
         pa.ListArray.from_arrays(rows, pa.array(resets)), pa.ListArray.from_arrays(
            pa.array(np.r_[0, np.cumsum(in_bin)], pa.int32()), doc_ids.take(pa.array(document)))],
        names=["input_ids", "cu_seqlens", "position_ids", "doc_ids"])


def packed_sequences(docs: DataFrame, model_path: str, length: int = SEQUENCE) -> DataFrame:
    """All tokens of `docs` (doc_id, text) in rows of `length` ids.

    Columns: `input_ids` (padded with the end id), `cu_seqlens` (0 and the end
    of each segment in the row), `position_ids` (counting from 0 in each
    segment, 0 in the padding) and `doc_ids` (document of each segment).  Every
    document has begin and end ids, so a null or empty text gives two tokens;
    repeated rows are packed as often as they occur.  Written as Parquet, the
    rows are the id matrix a training job reads.
    """
    if length < 1:
        raise ValueError("a sequence needs at least one token")
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, held, size = load_model(model.value), [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            ids = np.concatenate([h[0] for h in held])
            offsets = np.r_[0, np.cumsum(np.concatenate([np.diff(h[1]) for h in held]))]
            whole = _pack(ids, offsets, pa.concat_arrays([h[2] for h in held]), length, tables.eos)
            for start in range(0, whole.num_rows, 256):
                yield whole.slice(start, 256)

        for batch in batches:
            for part in chunks(batch, "text"):
                ids, offsets = tables.encode(part.column("text").fill_null("").to_pylist())
                held.append((ids, offsets, part.column("doc_id")))
                size += len(ids)
                if size >= GROUP_TOKENS:
                    yield from packed()
                    held, size = [], 0
        if held:
            yield from packed()

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        pack, "input_ids array<int>, cu_seqlens array<int>, position_ids array<int>, "
              f"doc_ids array<{docs.schema['doc_id'].dataType.simpleString()}>")
