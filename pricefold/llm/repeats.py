"""Passages that repeat across documents, found by content-defined seeds.

A rolling hash goes over the bytes of a text, and in every stretch as long as
the shortest passage the seed with the smallest hash is marked.  The choice
depends only on the bytes of the stretch, so two texts that share a passage
have at least one marked seed of it in common, wherever it stands.  Shared seeds
that overlap alike in both texts are joined, and the two ends are extended to
the exact common text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from pricefold.llm.textkernel import BYTE_CODES, chunks, mix, powers, text_buffer
from pricefold.session import ship_package, stage_table

# Bytes of common text from which it counts as a passage.
MIN_PASSAGE = 160
# Bytes that a side shares with the seed, enough for a whole character.
MARGIN = 4
# Longer spans around a seed that are compared before all of them are.
GUARDS = 4
# Stands for what is before or after a text; no UTF-8 text holds it.
OUTSIDE = 0xFF


def seed_size(min_bytes: int) -> int:
    """Bytes of a seed: over half of the shortest passage, so that neighbouring
    seeds of a passage touch, and few are mere turns of phrase."""
    return min_bytes // 2 + 1


def seed_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` bytes from each place on; joining neighbours, then
    pairs of neighbours, gives it for all places in a few steps."""
    count = len(data) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total, at, span, part, power = np.zeros(count, np.uint64), 0, 1, BYTE_CODES[data], powers(1)[0]
    while True:
        if size & span:
            total = total * power + part[at:at + count]
            at += span
        if at == size:
            return mix(total) | np.uint64(1)
        part = part[:-span] * power + part[span:]
        span, power = 2 * span, power * power


def mark_seeds(data: np.ndarray, offsets: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """First byte and hash of the marked seeds: those with the smallest hash in
    some stretch of `min_bytes` bytes of one row."""
    size = seed_size(min_bytes)
    hashes, width = seed_hashes(data, size), min_bytes - size + 1
    if len(data) < min_bytes:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def slide(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
        span = 1
        while 2 * span <= width:
            values, span = pick(values[:-span], values[span:]), 2 * span
        return pick(values[:len(values) - width + span], values[width - span:]) if width > span else values

    least = slide(hashes, np.minimum)
    ends = np.repeat(offsets[1:], np.diff(offsets))[:len(least)]
    least[np.arange(len(least)) + min_bytes > ends] = 0  # runs into the next row
    edge = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(slide(np.r_[edge, least, edge], np.maximum) == hashes)
    # Where a text repeats itself at short distance, not every equal seed is needed.
    found = hashes[at]
    again = np.r_[False, (found[1:] == found[:-1]) & (np.diff(at) < width)][:len(at)]
    if again.any():
        opens = np.flatnonzero(~again)
        step = (at - np.repeat(at[opens], np.diff(np.r_[opens, len(at)]))) // max(1, width // 2)
        kept = ~again | np.r_[False, step[1:] != step[:-1]]
        at, found = at[kept], found[kept]
    return at, found


def guard_hashes(data: np.ndarray, offsets: np.ndarray, row: np.ndarray, at: np.ndarray, min_bytes: int) -> np.ndarray:
    """Per seed GUARDS hashes of 16 bits, packed into one number, of spans that
    begin at equal steps to its left and are one step shorter than a passage.
    Every passage around the seed holds one of them whole, so documents without
    an equal one share no passage there.  A span that leaves the text has 0."""
    step = -(-(min_bytes - seed_size(min_bytes) + 1) // GUARDS)
    length = min_bytes - step + 1
    hashes, packed = seed_hashes(data, length), np.zeros(len(at), np.uint64)
    for k in range(GUARDS):
        start = at - k * step
        inside = (start >= offsets[row]) & (start + length <= offsets[row + 1])
        packed[inside] |= np.maximum(hashes[start[inside]] >> np.uint64(48), np.uint64(1)) << np.uint64(16 * k)
    return packed


def _surroundings(data: np.ndarray, offsets: np.ndarray, row: np.ndarray, at: np.ndarray, min_bytes: int) -> np.ndarray:
    """Per seed the bytes to its left, read leftwards, then those to its right,
    both beginning MARGIN bytes inside the seed.  Common text goes no further
    beyond its last common seed on either side."""
    size = seed_size(min_bytes)
    reach = np.arange(min_bytes - size + 1 + 2 * MARGIN)
    place = np.concatenate([at[:, None] + MARGIN - 1 - reach, at[:, None] + size - MARGIN + reach], axis=1)
    inside = (place >= offsets[row][:, None]) & (place < offsets[row + 1][:, None])
    return np.where(inside, data[np.clip(place, 0, len(data) - 1)], np.uint8(OUTSIDE))


def _binary(table: np.ndarray) -> pa.Array:
    ends = np.arange(len(table) + 1, dtype=np.int32) * table.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(table), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(table))])


def _common(mine: np.ndarray, theirs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes that two sides of surroundings share, left and right of where they
    begin, whole characters only."""
    half = mine.shape[1] // 2
    reach = []
    for side, first in ((slice(0, half), 1), (slice(half, None), 0)):
        own = mine[:, side]
        same = np.logical_and.accumulate((own == theirs[:, side]) & (own != OUTSIDE), axis=1).sum(axis=1)
        # Leftwards the last byte taken begins a character, rightwards the next one does.
        border = ((own & 0xC0) != 0x80) & (np.arange(half) + first <= same[:, None])
        reach.append(half - 1 - np.argmax(border[:, ::-1], axis=1) + first)
    return reach[0], reach[1]


def _with_first(rows: DataFrame) -> DataFrame:
    """Rows whose `key` an earlier document has too, with the first place of it
    and how many there are.  Rows are shuffled once, where a join with the first
    places would write them and all distinct keys to disk."""
    same = Window.partitionBy("key")
    return (rows.withColumn("first", F.min(F.struct("doc_id", "at")).over(same)).withColumn("places", F.count(F.lit(1)).over(same))
            .where("doc_id > first.doc_id")
            .select(*rows.columns, "places", F.col("first.doc_id").alias("first_id"), F.col("first.at").alias("first_at")))


def repeated_passages(docs: DataFrame, min_bytes: int = MIN_PASSAGE) -> DataFrame:
    """One row per repeated passage that a later document shares with an
    earlier one: doc_id, `start` and `length` in bytes of its UTF-8 text, and
    `first_id`, the document with the longest part of it.

    A passage is made of parts that each have at least `min_bytes` in common with
    one earlier document.  Where the first holder of a part shares enough, up to
    half of `min_bytes` more that only later holders share beyond its ends may
    be left out.  Documents are taken in the order of doc_id; the first keeps the passage.
    Whole copies are passages too, and passages that overlap are one.  A null
    or empty text has none, and rows without a doc_id are left out.  Rows that
    share a doc_id count as one document.
    """
    if min_bytes < 3 * MARGIN:
        raise ValueError(f"min_bytes must be at least {3 * MARGIN}")
    ship_package(docs.sparkSession)
    size = seed_size(min_bytes)
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("string").alias("text"))

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                data, offsets = text_buffer(part.column("text"))
                at, hashes = mark_seeds(data, offsets, min_bytes)
                row = np.searchsorted(offsets, at, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), part.column("doc_id").take(pa.array(row)), pa.array(at - offsets[row], pa.int32()),
                     pa.array(guard_hashes(data, offsets, row, at, min_bytes).view(np.int64))],
                    names=["seed", "doc_id", "at", "guards"])

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                data, offsets = text_buffer(part.column("text"))
                wanted, hashes = part.column("seeds"), seed_hashes(data, size)
                row, fields = wanted.value_parent_indices().to_numpy(), wanted.flatten()
                at = fields.field("at").to_numpy() + offsets[row]
                # Another text under the same doc_id does not have the seed there.
                held = np.flatnonzero(at + size <= offsets[row + 1])
                held = held[hashes[at[held]].view(np.int64) == fields.field("seed").to_numpy()[held]]
                for some in np.array_split(held, len(held) // 20_000 + 1):
                    yield pa.RecordBatch.from_arrays(
                        [*fields.take(pa.array(some)).flatten(), part.column("doc_id").take(pa.array(row[some])),
                         _binary(_surroundings(data, offsets, row[some], at[some], min_bytes))],
                        names=["seed", "at", "first_id", "first_at", "opens", "closes", "doc_id", "around"])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                mine, theirs = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                                for c in ("around", "first_around"))
                left, right = _common(mine, theirs)
                at, opens, closes = (batch.column(c).to_numpy() for c in ("at", "opens", "closes"))
                start, end = np.minimum(opens, at + MARGIN - left), np.maximum(closes, at + size - MARGIN + right)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("doc_id", "first_id", "opens", "closes")), pa.array(start, pa.int32()), pa.array(end, pa.int32())],
                    names=["doc_id", "first_id", "opens", "closes", "start", "end"])

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                data, offsets = text_buffer(part.column("text"))
                hashes, places = seed_hashes(data, min_bytes), part.column("places")
                begins = np.r_[(data & 0xC0) != 0x80, True]  # whole characters only
                last = np.maximum.accumulate(np.where(begins, np.arange(len(begins)), 0))
                row = places.value_parent_indices().to_numpy()
                for some in np.array_split(np.arange(len(row)), len(row) // 2_000 + 1):
                    start = (places.flatten().to_numpy()[some] + offsets[row[some]])[:, None] - np.arange(min_bytes - size + 1)
                    inside = (start >= offsets[row[some]][:, None]) & (start + min_bytes <= offsets[row[some] + 1][:, None])
                    inside[inside] = begins[start[inside]]
                    owner = np.broadcast_to(row[some][:, None], start.shape)[inside]
                    start = start[inside]
                    at = np.broadcast_to(places.flatten().to_numpy()[some][:, None] + offsets[row[some]][:, None], inside.shape)[inside]
                    # One number for start, seed and cut-off character, to keep the many rows short.
                    place = (start - offsets[owner] << 32) | (at - start << 2) | (start + min_bytes - last[start + min_bytes])
                    yield pa.RecordBatch.from_arrays([pa.array(hashes[start].view(np.int64)), part.column("doc_id").take(pa.array(owner)), pa.array(place)],
                                                     names=["span", "doc_id", "place"])

    found = stage_table(texts.mapInArrow(seeds, f"seed bigint, doc_id {kind}, at int, guards bigint"), "seeds")
    enough = F.col("end") - F.col("start") >= min_bytes

    def compare(later: DataFrame) -> tuple[DataFrame, DataFrame]:
        """What documents share with the first holders of their keys, and the keys
        of which other holders may share more than the first does."""
        # Runs of seeds that touch, at one distance from those of the first document; only their ends need extending.
        run = ("doc_id", "first_id", "shift")
        line = Window.partitionBy(*run).orderBy("at")
        apart = F.coalesce(F.col("at") - F.lag("at").over(line) > size, F.lit(True)).cast("int")
        end = F.struct("at", "seed")
        runs = (later.withColumn("shift", F.col("at") - F.col("first_at")).withColumn("apart", apart)
                .withColumn("run", F.sum("apart").over(line)).withColumn("opens", F.min("at").over(Window.partitionBy(*run, "run")))
                .groupBy(*run, "opens")
                .agg(F.min(end).alias("low"), F.max(end).alias("high"),
                     F.collect_set(F.when((F.col("at") - F.col("opens") <= min_bytes - size) & (F.col("places") > 2), F.col("key"))).alias("opening")))
        runs = stage_table(runs.withColumn("closes", F.col("high.at") + size), "passage-runs")
        ends = (runs.select(*run, "opens", "closes", F.inline(F.array_distinct(F.array("low", "high"))))
                .withColumn("first_at", F.col("at") - F.col("shift")))
        asked = ends.select("doc_id", "seed", "at", "first_id", "first_at", "opens", "closes").unionAll(ends.select(
            F.col("first_id").alias("doc_id"), "seed", "first_at", "first_id", "first_at", F.lit(0), F.lit(0)).distinct())
        wanted = asked.groupBy("doc_id").agg(F.collect_list(F.struct("seed", "at", "first_id", "first_at", "opens", "closes")).alias("seeds"))
        around = stage_table(texts.join(wanted, "doc_id").mapInArrow(
            surround, f"seed bigint, at int, first_id {kind}, first_at int, opens int, closes int, doc_id {kind}, around binary"), "seed-surroundings")
        first = around.where("doc_id = first_id").select("seed", "first_id", "first_at", F.col("around").alias("first_around"))
        compared = stage_table(
            around.where("doc_id > first_id").join(first, ["seed", "first_id", "first_at"])
            .select("doc_id", "first_id", "at", "opens", "closes", "around", "first_around")
            .mapInArrow(extend, f"doc_id {kind}, first_id {kind}, opens int, closes int, start int, end int")
            .groupBy("doc_id", "first_id", "opens", "closes").agg(F.min("start").alias("start"), F.max("end").alias("end")), "compared-parts")
        disputed = (compared.where(~enough).join(runs, ["doc_id", "first_id", "opens", "closes"])
                    .select(F.explode("opening").alias("key")).distinct())
        return compared.where(enough).select("doc_id", "first_id", "start", "end"), disputed

    by_seed, disputed = compare(_with_first(found.select(F.col("seed").alias("key"), "doc_id", "at")).withColumn("seed", F.col("key")))
    # Where the first holder of a seed shares too little, others may share more: its
    # holders are compared again with the first one that has a guard in common.
    guard = [F.shiftrightunsigned("guards", 16 * k).bitwiseAND(0xFFFF) for k in range(GUARDS)]
    keys = F.array_compact(F.array(*[F.when(g != 0, F.xxhash64("seed", F.lit(k), g)) for k, g in enumerate(guard)]))
    guarded = stage_table(found.join(disputed.withColumnRenamed("key", "seed"), "seed").select("seed", "doc_id", "at", keys.alias("keys")),
                          "guarded-seeds").select("seed", "doc_id", "at", F.explode("keys").alias("key"))
    by_guard, disputed = compare(_with_first(guarded))
    # The few that are still open are compared by every span of min_bytes around the seed.
    places = guarded.join(disputed, "key").groupBy("doc_id").agg(F.collect_set("at").alias("places"))
    held = stage_table(texts.join(places, "doc_id").mapInArrow(spans, f"span bigint, doc_id {kind}, place bigint"), "passage-spans")
    firsts = held.groupBy("span").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    by_span = (held.join(firsts, "span").where("doc_id > first_id")
               .withColumn("start", F.shiftright("place", 32).cast("int"))
               .withColumn("at", F.col("start") + F.shiftright(F.col("place").bitwiseAND(2**32 - 1), 2).cast("int"))
               .withColumn("end", F.col("start") + min_bytes - F.col("place").bitwiseAND(3).cast("int"))
               .groupBy("doc_id", "first_id", "at").agg(F.min("start").alias("start"), F.max("end").alias("end"))
               .select("doc_id", "first_id", "start", "end"))
    parts = by_seed.unionByName(by_guard).unionByName(by_span)
    # Parts that touch or overlap make one passage.
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = parts.withColumn("opens", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
    return (opened.withColumn("passage", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "passage").agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"),
                                              F.max(F.struct(F.col("end") - F.col("start"), "first_id")).alias("longest"))
            .select("doc_id", "start", "length", F.col("longest.first_id").alias("first_id")))


def drop_repeated_passages(docs: DataFrame, min_bytes: int = MIN_PASSAGE) -> DataFrame:
    """`docs` with every repeated passage cut out of `text`, except where it
    stands first; all rows and columns stay."""
    cuts = repeated_passages(docs, min_bytes).groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("start", "length"))).alias("_cuts"))
    kept = F.expr("""aggregate(concat(_cuts, array(struct(octet_length(text) AS start, 0 AS length))),
        struct(cast('' AS binary) AS kept, 0 AS at),
        (a, c) -> struct(concat(a.kept, substring(cast(text AS binary), a.at + 1, c.start - a.at)) AS kept, c.start + c.length AS at),
        a -> cast(a.kept AS string))""")
    return docs.join(cuts, "doc_id", "left").withColumn("text", F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(kept)).select(*docs.columns)
