"""Exact duplicates by an exchange of compressed fingerprints.

Texts are equal when they are identical after every run of white space is
replaced by one space.  Finding the copies costs little traffic:

1. every block of documents sends the sorted 64-bit fingerprints of its texts,
   Golomb-coded, to the owners of their value ranges;
2. each owner answers every block with a bitmap of the fingerprints that other
   blocks hold too;
3. only documents under a marked fingerprint send their text, and the texts
   themselves are grouped, byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pricefold.llm.textkernel import chunks
from pricefold.session import ship_package, stage_table

# Documents whose fingerprints travel together, and fingerprints one owner holds.
BLOCK_ROWS = 50_000
OWNER_ROWS = 500_000
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def squeeze(text: bytes) -> bytes:
    """Replace every run of ASCII white space by one space."""
    words = b" ".join(text.split())
    if not words:
        return b" " if text else b""
    return (b" " if text[:1].isspace() else b"") + words + (b" " if text[-1:].isspace() else b"")


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Golomb-Rice code of ascending distinct values: the number of remainder
    bits, the unary quotients of the gaps, and their remainders."""
    gaps = np.diff(values, prepend=np.uint64(0))
    mean = int(values[-1]) // len(values) if len(values) else 0
    bits = max(0, mean.bit_length() - 1)
    ends = np.cumsum((gaps >> np.uint64(bits)).astype(np.int64) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1 if len(ends) else 0, np.uint8)
    unary[ends] = 1
    shifts = np.arange(bits - 1, -1, -1, dtype=np.uint64)
    return bits, np.packbits(unary).tobytes(), np.packbits((gaps[:, None] >> shifts & np.uint64(1)).astype(np.uint8)).tobytes()


def golomb_decode(count: int, bits: int, unary: bytes, rest: bytes) -> np.ndarray:
    """The values that golomb_encode was given."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:count]
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(bits)
    if bits:
        digits = np.unpackbits(np.frombuffer(rest, np.uint8))[:count * bits].reshape(count, bits)
        gaps |= digits.astype(np.uint64) @ (np.uint64(1) << np.arange(bits - 1, -1, -1, dtype=np.uint64))
    return np.cumsum(gaps, dtype=np.uint64)


def _fingerprints(digests: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The first eight bytes of each SHA-256 digest as a number."""
    data = b"".join(d[:8] for d in digests.to_pylist())
    return np.frombuffer(data, ">u8").astype(np.uint64)


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    block, rows = TaskContext.get().partitionId() << 24, 0
    for batch in batches:
        for part in chunks(batch, "text"):
            rows += part.num_rows
            texts = part.column("text").cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([hashlib.sha256(squeeze(t or b"")).digest() for t in texts], pa.binary()),
                 pa.array(np.full(part.num_rows, block + rows // BLOCK_ROWS))], names=["doc_id", "digest", "block"])


def text_digests(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, SHA-256 of its white-space-normalised text, and
    the block of documents it was read in."""
    ship_package(docs.sparkSession)
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _digest_batches, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, digest binary, block bigint")


def suspects(digests: DataFrame) -> DataFrame:
    """The rows of `digests` whose fingerprint another row has too."""
    spark = digests.sparkSession
    owners = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-digests.count() // OWNER_ROWS))
    owner_bits = np.uint64(min(30, (owners - 1).bit_length()))

    def send(table: pa.Table) -> pa.Table:
        """One message per owner with the distinct fingerprints of a block."""
        values = np.unique(_fingerprints(table["digest"]))
        whose = (values >> np.uint64(1) >> (np.uint64(63) - owner_bits)).astype(np.int64)
        cuts = np.r_[0, np.flatnonzero(np.diff(whose)) + 1, len(values)]
        low = np.uint64((1 << (64 - int(owner_bits))) - 1)
        rows = [(table["block"][0].as_py(), int(whose[a]), int(b - a), *golomb_encode(values[a:b] & low))
                for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                        names=["block", "owner", "n", "bits", "quotients", "remainders"])

    def answer(table: pa.Table) -> pa.Table:
        """Per message, one bit for each fingerprint: sent by another block too."""
        messages = [golomb_decode(m["n"], m["bits"], m["quotients"], m["remainders"]) for m in
                    table.select(["n", "bits", "quotients", "remainders"]).to_pylist()]
        values, counts = np.unique(np.concatenate(messages), return_counts=True)
        shared = values[counts > 1]
        bitmaps = [np.packbits(np.isin(m, shared, assume_unique=True)).tobytes() for m in messages]
        return table.select(["block", "owner"]).append_column("bitmap", pa.array(bitmaps, pa.binary()))

    def mark(rows: pa.Table, answers: pa.Table) -> pa.Table:
        """The rows of a block under a marked fingerprint or repeated inside it."""
        own = _fingerprints(rows["digest"])
        values, place, counts = np.unique(own, return_inverse=True, return_counts=True)
        whose = (values >> np.uint64(1) >> (np.uint64(63) - owner_bits)).astype(np.int64)
        marked = counts > 1
        for owner, bitmap in zip(answers["owner"].to_pylist(), answers["bitmap"].to_pylist()):
            at = np.flatnonzero(whose == owner)
            marked[at] |= np.unpackbits(np.frombuffer(bitmap, np.uint8))[:len(at)].astype(bool)
        return rows.select(["doc_id"]).filter(pa.array(marked[place]))

    messages = digests.groupBy("block").applyInArrow(
        send, "block bigint, owner bigint, n bigint, bits int, quotients binary, remainders binary")
    answers = messages.groupBy("owner").applyInArrow(answer, "block bigint, owner bigint, bitmap binary")
    return digests.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        mark, f"doc_id {digests.schema['doc_id'].dataType.simpleString()}")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, `keep_id` (the
    smallest doc_id among equal texts), `group_size` (rows with that text),
    `kept` (doc_id = keep_id) and `text_sha256` of the normalised text.

    A null text equals an empty one.  Rows may repeat, whole or by doc_id: each
    counts.  A null doc_id stays only if no equal text has an id.
    """
    digests = stage_table(text_digests(docs), "text-digests")
    found = suspects(digests)
    texts = docs.join(found, docs["doc_id"].eqNullSafe(found["doc_id"]), "left_semi").select(
        "doc_id", F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), WHITE_SPACE, " ").alias("text"))
    groups = (texts.groupBy("text").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1")
              .select(F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size"))
    keep = F.coalesce("keep_id", "doc_id")
    return digests.join(groups, "digest", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """`docs` with one document of each group of equal texts, all columns kept.

    Of rows that repeat a doc_id together with its text, all share the fate of
    that id; rows without a doc_id stay.
    """
    dropped = exact_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
