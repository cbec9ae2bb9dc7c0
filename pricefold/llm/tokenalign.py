"""Alignment of the token ids of two tokenizers over a corpus.

Both tokenizers cut the same bytes.  Where tokens of both end at one place, the
tokens since the last such place form a group, and every token of one side in a
group is linked with every one of the other.  A pair of ids counts in as many
documents as hold it linked, which tells which ids stand for each other.

Most shared ends stand before a space that opens a token on both sides.  Those
anchors cut a document into windows, mostly one word each, and a window is
aligned once for each pair of id sequences and then looked up.
"""

from __future__ import annotations

import hashlib
import json
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from pricefold.llm.blocks import answer_blocks, block_numbers, count_keys, question_batches, restore_bytes, squeeze_bytes
from pricefold.llm.pieces import PieceModel, _ragged, load_model, read_model
from pricefold.llm.textkernel import chunks
from pricefold.session import ship_package, stage_table

# Text whose windows are numbered and looked up together, or one batch of it.
BLOCK_BYTES = 8 << 20
# How the byte-level tokenizer cuts texts before it merges bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary writes for each byte: itself if
    it is visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Surfaces:
    """How many bytes each token id stands for, and whether a space opens them."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.lengths = lengths
        self.spaced = np.array([n > 0 and data[a] == 0x20 for a, n in zip(starts.tolist(), lengths.tolist())])


class ByteModel:
    """A byte-level BPE tokenizer read from the bytes of its JSON file, in which
    ids follow the order of merges."""

    def __init__(self, model: bytes):
        import tiktoken

        vocabulary, letters = json.loads(model)["model"]["vocab"], byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if all(c in letters for c in token)}
        special = {t["id"] for t in json.loads(model)["added_tokens"]}
        ranks = {token: i for token, i in ranks.items() if i not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        by_id = {i: token for token, i in ranks.items()}
        tokens = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.surfaces = Surfaces(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths)

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, disallowed_special=()).astype(np.int64)


@lru_cache(maxsize=1)
def load_byte_model(model: bytes) -> ByteModel:
    """The tables of a model, built once per worker process."""
    return ByteModel(model)


def _marks(places: np.ndarray) -> np.ndarray:
    """A table that is true at the given ascending places."""
    table = np.zeros(int(places[-1]) + 1 if len(places) else 1, bool)
    table[places] = True
    return table


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]][:len(values)]]


class Alignment:
    """The groups of two token sequences over the same bytes."""

    def __init__(self, left: np.ndarray, right: np.ndarray, left_lengths: np.ndarray, right_lengths: np.ndarray):
        self.left, self.right = left, right
        ends = [np.cumsum(left_lengths), np.cumsum(right_lengths)]
        # First token of each group on both sides, and the ends.
        self.left_starts, self.right_starts = (
            np.r_[0, np.flatnonzero(_marks(other)[own]) + 1] if len(own) else np.zeros(1, np.int64) for own, other in (ends, ends[::-1]))

    def links(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All linked id pairs of some groups, and their number in each."""
        n_left, n_right = np.diff(self.left_starts)[groups], np.diff(self.right_starts)[groups]
        times = np.repeat(n_right, n_left)
        first = np.repeat(self.left[_ragged(self.left_starts[groups], n_left)], times)
        second = self.right[_ragged(np.repeat(self.right_starts[groups], n_left), times)]
        return first << 32 | second, n_left * n_right

    def spell(self, groups: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Groups as text, each as ;a1,a2|b1,b2 and their lengths in bytes."""
        n_left, n_right = np.diff(self.left_starts)[groups], np.diff(self.right_starts)[groups]
        heads = np.cumsum(n_left + n_right) - n_left - n_right
        ids = np.empty(int((n_left + n_right).sum()), np.int64)
        marks = np.full(len(ids), ord(","), np.uint8)
        ids[_ragged(heads, n_left)] = self.left[_ragged(self.left_starts[groups], n_left)]
        ids[_ragged(heads + n_left, n_right)] = self.right[_ragged(self.right_starts[groups], n_right)]
        marks[heads], marks[heads + n_left] = ord(";"), ord("|")
        digits, starts, lengths = decimals(int(ids.max(initial=0)))
        places = np.cumsum(lengths[ids] + 1) - lengths[ids] - 1
        text = np.empty(int((lengths[ids] + 1).sum()), np.uint8)
        text[places] = marks
        text[_ragged(places + 1, lengths[ids])] = digits[_ragged(starts[ids], lengths[ids])]
        return text.tobytes(), np.add.reduceat(lengths[ids] + 1, heads) if len(heads) else heads


@lru_cache(maxsize=8)
def decimals(largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The digits of all numbers from 0 to `largest`, end to end."""
    numbers = [str(n).encode() for n in range(1 << largest.bit_length())]
    lengths = np.fromiter(map(len, numbers), np.int64, len(numbers))
    return np.frombuffer(b"".join(numbers), np.uint8), np.cumsum(lengths) - lengths, lengths


class Windows:
    """Windows met in a block by their ids, each aligned once, numbered as they come."""

    def __init__(self) -> None:
        self.numbers: defaultdict[tuple[bytes, bytes], int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.texts: list[bytes] = []
        self.groups = self.lengths = self.links = np.zeros(0, np.int64)

    def look_up(self, aligned: Alignment, starts: np.ndarray) -> np.ndarray:
        """Numbers of the windows that begin at the given groups (and the end)."""
        cuts, sides = (aligned.left_starts[starts], aligned.right_starts[starts]), (aligned.left, aligned.right)
        parts = []
        for side, cut in zip(sides, cuts):
            data, ends = side.astype(np.int32).tobytes(), (4 * cut).tolist()
            parts.append([data[i:j] for i, j in zip(ends[:-1], ends[1:])])
        known = len(self.numbers)
        found = np.fromiter(map(self.numbers.__getitem__, zip(*parts)), np.int64, len(starts) - 1)
        # New windows are numbered in the order in which they first stand here.
        fresh = np.flatnonzero(found > np.r_[known - 1, np.maximum.accumulate(np.maximum(found, known - 1))[:-1]]) if len(found) else found
        sizes = np.diff(starts)[fresh]
        if len(fresh):
            groups, heads = _ragged(starts[:-1][fresh], sizes), np.cumsum(sizes) - sizes
            text, lengths = aligned.spell(groups)
            ends = np.r_[0, np.cumsum(np.add.reduceat(lengths, heads))].tolist()
            self.texts += [text[i:j] for i, j in zip(ends[:-1], ends[1:])]
            links, counts = aligned.links(groups)
            self.groups, self.links = np.r_[self.groups, sizes], np.r_[self.links, links]
            self.lengths = np.r_[self.lengths, np.add.reduceat(counts, heads)]
        return found


def tokenize(texts: list[str | None], byte_model: ByteModel, pieces: PieceModel, surfaces: Surfaces) -> tuple[np.ndarray, ...]:
    """Ids of both tokenizers, each with the n+1 offsets of the texts.  Texts
    that either one does not give back byte by byte have none.

    That shows in the length: the only character that comes back as another is
    the one that pieces write for a space, and it is longer than a space.
    """
    sizes = np.array([len(t.encode()) + 1 if t else 0 for t in texts], np.int64)
    left = [byte_model.encode(" " + t) if t else np.zeros(0, np.int64) for t in texts]
    right, bounds = pieces.encode([t or "" for t in texts])
    inside = np.ones(len(right), bool)
    inside[bounds[:-1]] = inside[bounds[1:] - 1] = False
    sides = ((np.concatenate([*left, np.zeros(0, np.int64)]), np.fromiter(map(len, left), np.int64, len(left)), byte_model.surfaces),
             (right[inside].astype(np.int64), np.diff(bounds) - 2, surfaces))
    good = np.ones(len(texts), bool)
    for ids, counts, own in sides:
        good &= np.diff(np.r_[0, np.cumsum(own.lengths[ids])][np.r_[0, np.cumsum(counts)]]) == sizes
    return tuple(part for ids, counts, _ in sides for part in (
        ids if good.all() else ids[np.repeat(good, counts)], np.r_[0, np.cumsum(np.where(good, counts, 0))]))


def cut_windows(aligned: Alignment, text_ends: np.ndarray, left_spaced: np.ndarray, right_spaced: np.ndarray) -> np.ndarray:
    """First group of each window, and the end.  A window begins where a space
    opens the next token on both sides, or a text begins."""
    a, b = aligned.left_starts, aligned.right_starts
    anchor = np.r_[left_spaced[aligned.left], True][a] & np.r_[right_spaced[aligned.right], True][b] | _marks(text_ends)[a]
    return np.flatnonzero(anchor)


def _held_pairs(row: np.ndarray, found: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Distinct linked pairs, and how many rows hold each, however often."""
    once = _distinct(row * max(1, len(windows.lengths)) + found)
    row, kind = np.divmod(once, max(1, len(windows.lengths)))
    heads = np.cumsum(windows.lengths) - windows.lengths
    pairs, at = np.unique(windows.links[_ragged(heads[kind], windows.lengths[kind])], return_inverse=True)
    held = _distinct(np.repeat(row, windows.lengths[kind]) * max(1, len(pairs)) + at)
    return pairs, np.bincount(held % max(1, len(pairs)), minlength=len(pairs))


def _pack(batches: Iterator[pa.RecordBatch], byte_model: ByteModel, pieces: PieceModel) -> Iterator[pa.RecordBatch]:
    """Blocks of documents: what is known of each, its windows by number, the
    links of every window by number, and the linked pairs of the block with the
    number of documents that hold them."""
    numbers = block_numbers()
    left_surfaces, right_surfaces = byte_model.surfaces, Surfaces(pieces.surface, pieces.surface_start, pieces.surface_length)
    windows, held, met, holders, size = Windows(), [], [], [], 0

    def block() -> pa.RecordBatch:
        pairs, at = np.unique(windows.links, return_inverse=True)
        docs = np.zeros(len(pairs), np.int64)
        for keys, times in holders:
            docs[np.searchsorted(pairs, keys)] += times
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0].to_struct_array()
        arrays = [np.concatenate(met).astype(np.int32), windows.lengths.astype(np.int32), at.astype(np.int32), pairs, docs]
        return pa.RecordBatch.from_arrays(
            [pa.array([next(numbers)]), pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)]
            + [pa.array([squeeze_bytes(v)], pa.binary()) for v in arrays],
            names=["block", "docs", "windows", "lengths", "links", "pairs", "holders"])

    for batch in batches:
        for part in chunks(batch, "text"):
            left, left_offsets, right, right_offsets = tokenize(part.column("text").to_pylist(), byte_model, pieces, right_surfaces)
            aligned = Alignment(left, right, left_surfaces.lengths[left], right_surfaces.lengths[right])
            starts = cut_windows(aligned, left_offsets, left_surfaces.spaced, right_surfaces.spaced)
            found = windows.look_up(aligned, starts)
            bounds = np.searchsorted(aligned.left_starts[starts], left_offsets)
            counts, listed, ends = np.diff(bounds), found.tolist(), bounds.tolist()
            digests = [hashlib.sha256(b"".join([windows.texts[w] for w in listed[i:j]])[1:]).hexdigest() if j > i else ""
                       for i, j in zip(ends[:-1], ends[1:])]
            sums = [np.diff(np.r_[0, np.cumsum(v[found])][bounds]) for v in (windows.groups, windows.lengths)]
            holders.append(_held_pairs(np.repeat(np.arange(part.num_rows), counts), found, windows))
            held.append(pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(left_offsets)), pa.array(np.diff(right_offsets)), *map(pa.array, sums),
                 pa.array(digests, pa.string()), pa.array(counts)],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_windows"]))
            met.append(found)
            size += part.column("text").nbytes
            if size >= BLOCK_BYTES:
                yield block()
                windows, held, met, holders, size = Windows(), [], [], [], 0
    if held:
        yield block()


def aligned_tokens(docs: DataFrame, byte_model_path: str, piece_model_path: str) -> DataFrame:
    """Per row of `docs` (doc_id, text): how the ids of a byte-level BPE
    tokenizer (A, of the text after a space) and of a SentencePiece model (B)
    line up.

    Returns doc_id, `n_a` and `n_b` (tokens), `n_groups`, `n_links`, `n_best`
    (links to the B id with which the A id is linked in the most documents, ties
    included), `count_sum` (those numbers of documents over all links) and
    `groups_sha256` of the groups written as a1,a2|b1;a3|b2,b3.

    Null and empty texts, and those that a tokenizer does not give back byte by
    byte, have no tokens, zeros and an empty digest.  Repeated rows count each.
    """
    ship_package(docs.sparkSession)
    models = docs.sparkSession.sparkContext.broadcast((read_model(byte_model_path), read_model(piece_model_path)))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _pack(batches, load_byte_model(models.value[0]), load_model(models.value[1]))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from question_batches(row["block"], *(np.frombuffer(restore_bytes(row[c]), np.int64) for c in ("pairs", "holders")))

    def finish(block: pa.Table, found: pa.Table) -> pa.Table:
        docs = block["docs"].combine_chunks().flatten()
        windows, lengths, links = (np.frombuffer(restore_bytes(block[c][0].as_py()), np.int32) for c in ("windows", "lengths", "links"))
        order = np.argsort(found["key"].to_numpy())
        bounds = np.r_[0, np.cumsum(docs.field("n_windows").to_numpy())]
        ends = np.r_[0, np.cumsum(lengths, dtype=np.int64)]
        sums = []
        for column in ("best", "n"):
            values = np.r_[0, np.cumsum(found[column].to_numpy()[order][links])][ends]
            sums.append(np.diff(np.r_[0, np.cumsum(np.diff(values)[windows])][bounds]))
        fields = {n: docs.field(n) for n in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
        return pa.table({**fields, "n_best": sums[0], "count_sum": sums[1], "groups_sha256": docs.field("groups_sha256")})

    row = f"doc_id:{kind},n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups_sha256:string,n_windows:bigint"
    blocks = stage_table(docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        pack, f"block bigint, docs array<struct<{row}>>, windows binary, lengths binary, links binary, pairs binary, holders binary"), "aligned-blocks")
    questions = blocks.select("block", "pairs", "holders").mapInArrow(ask, "block bigint, key bigint, n bigint")
    counts = count_keys(questions)
    # One A id has at most as many partners as B has ids.
    most = F.max("n").over(Window.partitionBy(F.shiftright("key", 32)))
    answers = counts.select("key", "n", (F.col("n") == most).cast("bigint").alias("best"))
    return answer_blocks(blocks.drop("pairs", "holders"), questions, answers, finish,
                         f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string")
