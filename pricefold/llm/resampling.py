"""Choosing documents that look like a target set, by importance resampling.

Words and pairs of words are hashed into buckets.  A bucket gains weight the
more common it is in the target texts than in the documents; a document's weight
is the mean gain of what it holds.  Gumbel noise on the weights then turns
"the highest scores" into a draw without replacement.

The hash of every run of words is its CRC-32.  A text is read once, noting the
running CRC at each border of a word; the CRC of any run follows from those at
its two ends, as the part before it can be shifted along and cancelled in GF(2).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pricefold.llm.textkernel import chunks
from pricefold.operators.ranking import positions_within_groups
from pricefold.session import ship_package, stage_table

LONGEST_RUN = 2
BUCKETS = 10_000

# What separates words becomes a space, A-Z become a-z.
_WORDS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def _shift_tables() -> list[np.ndarray]:
    """Tables that move a CRC past 1, 2, 4, ... bytes, by its four bytes."""
    bit = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        bit = np.where(bit & 1, bit >> 1 ^ np.uint32(0xEDB88320), bit >> 1)
    tables = [np.stack([bit, *(np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(3))])]
    for _ in range(40):
        tables.append(_apply(tables[-1], tables[-1]))
    return tables


def _apply(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24]


_SHIFTS = _shift_tables()


def shift_checksums(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC moved past as many bytes as its length says."""
    crcs = crcs.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        longer = np.flatnonzero(lengths >> power & 1)
        crcs[longer] = _apply(_SHIFTS[power], crcs[longer])
    return crcs


def run_checksums(texts: list[bytes | None], longest: int = LONGEST_RUN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of every run of 1 to `longest` words (joined by one space) in each
    text: row numbers, CRCs, and the number of words per text."""
    split = [t.translate(_WORDS).split() if t else [] for t in texts]
    words = [b" " + w for part in split for w in part]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    row = np.repeat(np.arange(len(texts)), counts)
    if not words:
        return row, np.zeros(0, np.uint32), counts
    # Running CRCs over all words of all texts, each with a space before it.
    ends = np.fromiter(accumulate(words, lambda run, word: crc32(word, run), initial=0), np.uint32, len(words) + 1)
    before = ~(_SHIFTS[0][0][(~ends[:-1] ^ np.uint32(0x20)) & 255] ^ ~ends[:-1] >> 8)
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
    starts = np.r_[0, stops[:-1]] + 1
    rows, crcs = [], []
    for size in range(1, min(longest, len(words)) + 1):
        first = np.flatnonzero(row[:len(row) - size + 1] == row[size - 1:])
        last = first + size - 1
        rows.append(row[first])
        crcs.append(ends[last + 1] ^ shift_checksums(before[first], stops[last] - starts[first]))
    return np.concatenate(rows), np.concatenate(crcs), counts


def _batches(batches: Iterator[pa.RecordBatch], longest: int):
    for batch in batches:
        for part in chunks(batch, "text"):
            yield part, *run_checksums(part.column("text").cast(pa.binary()).to_pylist(), longest)


def bucket_counts(texts: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words of all `texts` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, _, crcs, _ in _batches(batches, longest):
            total += np.bincount(crcs % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    found = (texts.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket bigint, n bigint")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())  # at most one row per bucket
    total = np.zeros(buckets, np.int64)
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which the logarithm of each bucket's share is higher in
    the target than in the source; every bucket counts once more than seen."""
    buckets, have, want = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log(float(t + 1) * (have + buckets) / (float(s + 1) * (want + buckets))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
                      longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """Per row of `docs` (doc_id, text): `n_features` (runs of words), `weight`,
    `score` (weight and noise drawn from seed and doc_id) and `rank`: 1, 2, ...
    for the `percent` of all documents of at least `min_words` words that have
    the highest scores, null for the others.

    Ties go to the smaller doc_id.  Words are runs of ASCII letters, digits and
    characters outside ASCII, with A-Z taken as a-z.  A null text has none and
    weighs 0; a null doc_id draws its noise as an empty one.
    """
    ship_package(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    sent = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows, crcs, words in _batches(batches, longest):
            features = np.bincount(rows, minlength=part.num_rows)
            order = np.argsort(rows, kind="stable")
            sums = np.r_[0, np.cumsum(sent.value[crcs[order] % np.uint32(buckets)])]
            ends = np.cumsum(features)
            weight = (sums[ends] - sums[ends - features]) // np.maximum(features, 1)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(words), pa.array(features), pa.array(weight)],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("bigint") + 0.5) / 4294967296)))
    scored = stage_table(
        docs.select("doc_id", F.col("text").cast("string").alias("text"))
        .mapInArrow(weigh, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")
        .withColumn("score", F.col("weight") + noise), "resampling-scores")
    able = F.col("n_words") >= min_words
    places = percent * scored.where(able).count() // 100
    ranked = positions_within_groups(scored.where(able), [], [F.col("score").desc(), F.col("doc_id").asc()], "rank")
    return (ranked.withColumn("rank", F.when(F.col("rank") <= places, F.col("rank")))
            .unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("bigint"))).drop("n_words"))
