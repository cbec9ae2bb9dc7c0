"""Removal of documents that contain benchmark passages.

The training texts are indexed in shards: a shard's suffix array lists all its
word positions in the order of the words that follow.  Every benchmark window is
binary-searched in every shard's array; hits at consecutive positions join into
the longest verbatim matches, with their places in document and item.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pricefold.llm.textkernel import ALPHANUMERIC, chunks, hash_words, text_buffer
from pricefold.session import ship_package

WINDOW = 13
# Text bytes under one suffix array, and benchmark bytes sent to workers at once.
SHARD_BYTES = 16 << 20
BLOCK_BYTES = 32 << 20

MATCH_TYPE = "struct<start:bigint,length:bigint,item_id:string,item_start:bigint>"


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """All word positions, in the order of the `depth` words that begin there.

    Positions are sorted by one word, then by two, four and so on: the rank of
    the second half is known from the step before.  Each step sorts only those
    that are still tied."""
    order = np.argsort(words, kind="stable")
    ordered = words[order]
    head = np.r_[True, ordered[1:] != ordered[:-1]][:len(words)]
    rank = np.zeros(len(words) + depth, np.int64)  # places past the end come first
    slots, covered = np.arange(len(words)), 1
    while len(slots):
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(head, np.arange(len(slots)), 0))] + 1
        if covered >= depth:
            break
        slots = slots[~(head & np.r_[head[1:], True])]
        tied = order[slots]
        keys = rank[tied] * (len(words) + 1) + rank[tied + covered]
        by_key = np.argsort(keys)
        order[slots], keys = tied[by_key], keys[by_key]
        head = np.r_[True, keys[1:] != keys[:-1]][:len(slots)]
        covered *= 2
    return order


class BenchmarkWindows:
    """The windows of a block of benchmark items, by their number of words.

    An item gives a window at each of its words that `window` words follow; an
    item with fewer words, but not none, is one window as a whole.
    """

    def __init__(self, item_ids: list[str | None], texts: list[str], window: int):
        self.item_ids, self.window = item_ids, window
        self.words, self.rows = hash_words(*text_buffer(pa.array(texts, pa.string())), ALPHANUMERIC)
        sizes = np.minimum(np.diff(self.rows), window)
        self.by_size = {
            size: np.concatenate([np.arange(self.rows[i], self.rows[i + 1] - size + 1) for i in np.flatnonzero(sizes == size)])
            for size in np.unique(sizes[sizes > 0]).tolist()}

    def find(self, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Longest verbatim matches in a shard: first word in the shard, number
        of words, item, and first word in the item."""
        found = []
        suffixes = suffix_array(words, self.window)
        padded = np.r_[words, np.zeros(self.window, np.uint64)]
        for size, starts in self.by_size.items():
            low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(suffixes))
            for depth in range(size):
                sought = self.words[starts + depth]
                low, high = (_bisect(padded[depth:], suffixes, sought, low, high, after) for after in (False, True))
                starts, low, high = starts[low < high], low[low < high], high[low < high]
            count = high - low
            heads = np.cumsum(count) - count
            place = suffixes[np.arange(int(count.sum())) + np.repeat(low - heads, count)]
            starts = np.repeat(starts, count)
            whole = place + size <= rows[np.minimum(np.searchsorted(rows, place, side="right"), len(rows) - 1)]
            found.append((place[whole], np.full(int(whole.sum()), size), starts[whole]))
        if not sum(len(place) for place, _, _ in found):
            return (np.zeros(0, np.int64),) * 4
        place, size, start = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort([place, start - place])
        place, size, start = place[order], size[order], start[order]
        item = np.searchsorted(self.rows, start, side="right") - 1
        row = np.searchsorted(rows, place, side="right") - 1
        joined = (np.diff(place) == 1) & (np.diff(start) == 1) & (np.diff(item) == 0) & (np.diff(row) == 0)
        first = np.flatnonzero(np.r_[True, ~joined])
        last = np.r_[first[1:], len(place)] - 1
        return place[first], place[last] + size[last] - place[first], item[first], start[first] - self.rows[item[first]]


def _bisect(column: np.ndarray, suffixes: np.ndarray, sought: np.ndarray,
            low: np.ndarray, high: np.ndarray, after: bool) -> np.ndarray:
    """For each range [low, high) of the suffixes, in which column[suffix]
    ascends, the place of the first value not before (or: after) the one sought."""
    low, high = low.copy(), high.copy()
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        value = column[suffixes[middle]]
        right = (value <= sought[open_]) if after else (value < sought[open_])
        low[open_[right]] = middle[right] + 1
        high[open_[~right]] = middle[~right]
        open_ = open_[low[open_] < high[open_]]
    return low


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Consecutive documents up to SHARD_BYTES: ids, word hashes, word offsets."""
    ids, words, counts, size = [], [], [], 0
    for batch in batches:
        for part in chunks(batch, "text"):
            data, offsets = text_buffer(part.column("text"))
            hashes, rows = hash_words(data, offsets, ALPHANUMERIC)
            ids.append(part.column("doc_id"))
            words.append(hashes)
            counts.append(np.diff(rows))
            size += len(data)
            if size >= SHARD_BYTES:
                yield pa.concat_arrays(ids), np.concatenate(words), np.r_[0, np.cumsum(np.concatenate(counts))]
                ids, words, counts, size = [], [], [], 0
    if ids:
        yield pa.concat_arrays(ids), np.concatenate(words), np.r_[0, np.cumsum(np.concatenate(counts))]


def _search_block(docs: DataFrame, items: list, window: int) -> DataFrame:
    ids, texts = [r["item_id"] for r in items], [r["text"] or "" for r in items]
    windows = docs.sparkSession.sparkContext.broadcast(BenchmarkWindows(ids, texts, window))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = windows.value
        for doc_ids, words, rows in _shards(batches):
            place, length, item, start = index.find(words, rows)
            row = np.searchsorted(rows, place, side="right") - 1
            order = np.argsort(row, kind="stable")
            names = pa.array(index.item_ids, pa.string()).take(pa.array(item[order]))
            matches = pa.StructArray.from_arrays(
                [pa.array((place - rows[row])[order]), pa.array(length[order]), names, pa.array(start[order])],
                names=["start", "length", "item_id", "item_start"])
            offsets = np.r_[0, np.cumsum(np.bincount(row, minlength=len(doc_ids)))]
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(np.diff(rows)), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), matches)],
                names=["doc_id", "n_words", "matches"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        search, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words bigint, matches array<{MATCH_TYPE}>")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per doc_id: `n_words` and `matches`, the longest verbatim matches of at
    least `window` words (or of a whole shorter item) with benchmark items.

    Words are runs of ASCII letters, digits and characters outside ASCII, with
    A-Z taken as a-z.  A null text has no words.  Rows that share a doc_id give
    one row with the matches of all and the largest n_words.  The benchmark is
    sent to the workers in blocks of at most BLOCK_BYTES (or one item), each
    searched in all documents.
    """
    ship_package(docs.sparkSession)
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES) or 1
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    parts = [_search_block(docs, items.where(number == k).collect(), window) for k in range(blocks)]
    return reduce(DataFrame.unionByName, parts).groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, one_in: int = 20) -> DataFrame:
    """Adds to benchmark_matches: `n_hit` (words inside any match), `items`
    (ids of the items found, sorted; an item without an id is not listed) and `contaminated`: some word is hit, and
    at least one word in `one_in`."""
    hit = F.expr("""aggregate(array_sort(transform(matches, m -> struct(m.start AS low, m.start + m.length AS high))),
        struct(0L AS n, 0L AS high),
        (a, m) -> struct(a.n + greatest(0L, m.high - greatest(a.high, m.low)) AS n, greatest(a.high, m.high) AS high),
        a -> a.n)""")
    return (benchmark_matches(docs, benchmark, window)
            .withColumn("n_hit", hit)
            .withColumn("items", F.array_sort(F.array_compact(F.array_distinct("matches.item_id"))))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, one_in: int = 20) -> DataFrame:
    """`docs` without the contaminated documents, all columns kept; rows
    without a doc_id stay."""
    found = contamination(docs, benchmark, window, one_in).where("contaminated").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
