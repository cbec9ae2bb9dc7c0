"""Questions that blocks of documents ask of the whole corpus.

Some scores need, for every word or pair in a document, a figure that takes all
documents to compute.  Sending every occurrence to where its key is counted
would move many times the corpus.  So documents travel in packed blocks, a block
asks for each of its distinct keys once, and the answers meet the block again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from pricefold.session import stage_table


def block_numbers() -> Iterator[int]:
    """Numbers for the blocks of this task that no other task uses."""
    first = TaskContext.get().partitionId() << 32
    while True:
        yield first
        first += 1


def squeeze_bytes(data: bytes | np.ndarray) -> bytes:
    """Some bytes, or the bytes of an array, compressed behind their length."""
    raw = data.tobytes() if isinstance(data, np.ndarray) else data
    return len(raw).to_bytes(8, "little") + (pa.compress(raw, codec="zstd", asbytes=True) if raw else b"")


def restore_bytes(packed: bytes) -> bytes:
    """The bytes that squeeze_bytes was given."""
    length = int.from_bytes(packed[:8], "little")
    return pa.decompress(packed[8:], decompressed_size=length, codec="zstd", asbytes=True) if length else b""


def question_batches(block: int, keys: np.ndarray, counts: np.ndarray, rows: int = 100_000) -> Iterator[pa.RecordBatch]:
    """A block's distinct keys and its own counts of them as (block, key, n)."""
    for start in range(0, len(keys), rows):
        part = slice(start, start + rows)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys[part]), block)), pa.array(keys[part]), pa.array(counts[part])],
                                         names=["block", "key", "n"])


def count_keys(questions: DataFrame) -> DataFrame:
    """(key, n) over all blocks, from the (block, key, n) of each."""
    return stage_table(questions.groupBy("key").agg(F.sum("n").alias("n")), "key-counts")


def answer_blocks(blocks: DataFrame, questions: DataFrame, answers: DataFrame,
                  finish: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Call `finish` with each block (one row) and the answers to its questions
    (key and the other columns of `answers`, in no order).

    A key that every block asks for has one row per block, not one per
    occurrence, so no key gathers a large share of the rows.
    """
    found = questions.select("block", "key").join(answers.hint("merge"), "key")
    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(finish, schema)
