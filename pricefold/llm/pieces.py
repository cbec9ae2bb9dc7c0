"""SentencePiece BPE encoding and decoding of whole documents.

Encoding merges in vectorised rounds: the symbols of all new words lie in one
flat array; each round finds, for every word, its pair of neighbours with the
lowest rank, merges all its leftmost occurrences at once and closes the gaps,
until no word has a pair left.  Words recur, so a worker encodes each distinct
word once and documents are put together by array indexing.

The ids are those of the sentencepiece library for BPE models with identity
normalisation and a leading dummy space.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricefold.llm.textkernel import chunks
from pricefold.session import ship_package

SPACE = "▁"  # how pieces write a space
NO_PAIR = np.int32(2**31 - 1)
# Words kept encoded in a worker, about 200 bytes each.
WORD_CACHE = 300_000
# Words longer than this are first cut where no piece can reach across.
LONG_WORD = 64


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the ranges [start, start+length) one after another."""
    heads = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - heads, lengths)


class PieceModel:
    """Vocabulary tables of one SentencePiece BPE model, read from its bytes."""

    def __init__(self, model: bytes):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        pieces = [library.id_to_piece(i) for i in range(size)]
        self.bos, self.eos = library.bos_id(), library.eos_id()
        special = [library.is_control(i) or library.is_unknown(i) for i in range(size)]
        as_byte = [library.is_byte(i) for i in range(size)]
        usual = [i for i in range(size) if not (special[i] or as_byte[i])]
        if library.normalize("A  ﬁ  b") != f"{SPACE}A {SPACE}ﬁ{SPACE * 2}b" or not any(as_byte):
            raise ValueError("only models with identity normalisation, a dummy space and byte fallback are supported")
        if any(SPACE in pieces[i].lstrip(SPACE) or "\n" in pieces[i][1:] or "\n" in pieces[i][:-1] for i in usual):
            raise ValueError("only models whose pieces hold spaces at their front and no line feed are supported")

        # Surfaces for decoding.
        surfaces = [b"" if special[i] else bytes([int(pieces[i][3:5], 16)]) if as_byte[i]
                    else pieces[i].replace(SPACE, " ").encode() for i in range(size)]
        surfaces[library.unk_id()] = " ⁇ ".encode()
        self.surface_length = np.array([len(s) for s in surfaces], dtype=np.int64)
        self.surface_start = np.cumsum(self.surface_length) - self.surface_length
        self.surface = np.frombuffer(b"".join(surfaces), np.uint8)
        self.byte_ids = np.zeros(256, np.int32)
        for i in range(size):
            if as_byte[i]:
                self.byte_ids[int(pieces[i][3:5], 16)] = i

        # Symbols are piece ids; characters without a piece get ids above them.
        self.size = size
        self.known = {pieces[i]: i for i in usual}
        self.of_char = np.arange(0x110000, dtype=np.int32) + np.int32(size)
        for i in usual:
            if len(pieces[i]) == 1:
                self.of_char[ord(pieces[i])] = i

        # Every way to put a piece together from two symbols.
        order = sorted(usual, key=library.get_score, reverse=True)
        rank = {i: r for r, i in enumerate(order)}
        self.by_rank = np.array(order, dtype=np.int32)
        pairs, bigrams = {}, set()
        for i in usual:
            piece = pieces[i]
            for cut in range(1, len(piece)):
                left, right = self._symbol(piece[:cut]), self._symbol(piece[cut:])
                bigrams.add(ord(piece[cut - 1]) << 21 | ord(piece[cut]))
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank[i]
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[k] for k in sorted(pairs)], dtype=np.int32)
        self.bigrams = np.array(sorted(bigrams), dtype=np.int64)
        # A piece is eager if it can join a neighbour into a piece of better
        # rank than its own: then its occurrences must be merged one by one.
        self.eager = np.zeros(len(order), dtype=bool)
        for key, merged in pairs.items():
            for part in (key >> 32, key & 0xFFFFFFFF):
                if part in rank and merged < rank[part]:
                    self.eager[rank[part]] = True
        self._forget()

    def _symbol(self, text: str) -> int | None:
        return self.known.get(text, int(self.of_char[ord(text)]) if len(text) == 1 else None)

    def _forget(self) -> None:
        # Numbers each word when it is first looked up.
        self.index: defaultdict[str, int] = defaultdict()
        self.index.default_factory = self.index.__len__
        self.ids = np.zeros(0, np.int32)
        self.word_start = np.zeros(0, np.int64)
        self.word_length = np.zeros(0, np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_PAIR)

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge all words to the end: symbols end to end and their number per
        word, before and after."""
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        words = np.arange(len(lengths))
        ranks = np.full(len(symbols), NO_PAIR, np.int32)
        if len(symbols) > 1:
            ranks[:-1] = self._ranks(symbols[:-1], symbols[1:])
            ranks[np.cumsum(lengths) - 1] = NO_PAIR
        while len(words):
            starts = np.cumsum(lengths) - lengths
            best = np.minimum.reduceat(ranks, starts)
            over = best == NO_PAIR
            if over.any():
                mask = np.repeat(over, lengths)
                done.append((words[over], lengths[over], symbols[mask]))
                symbols, ranks = symbols[~mask], ranks[~mask]
                words, lengths, best = words[~over], lengths[~over], best[~over]
                if not len(words):
                    break
                starts = np.cumsum(lengths) - lengths
            owner = np.repeat(np.arange(len(words)), lengths)
            at = np.flatnonzero(ranks == best[owner])
            # Of overlapping occurrences, every second one from the left.
            fresh = np.r_[True, np.diff(at) != 1]
            first = at[fresh][np.cumsum(fresh) - 1]
            at = at[(at - first) % 2 == 0]
            single = self.eager[ranks[at]]
            if single.any():
                again = np.r_[False, owner[at[1:]] == owner[at[:-1]]]
                at = at[~(single & again)]
            symbols[at] = self.by_rank[ranks[at]]
            ends = starts + lengths - 1
            last = at + 1 == ends[owner[at]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            lengths = lengths - np.bincount(owner[at], minlength=len(words))
            owner = owner[at]
            at = at - np.arange(len(at))  # one gap closed for each merge before
            symbols, ranks = symbols[keep], ranks[keep]
            starts = np.cumsum(lengths) - lengths
            ranks[at] = NO_PAIR
            right = at[~last]
            ranks[right] = self._ranks(symbols[right], symbols[right + 1])
            left = at[at > starts[owner]] - 1
            ranks[left] = self._ranks(symbols[left], symbols[left + 1])
        order = np.concatenate([d[0] for d in done])
        sizes = np.concatenate([d[1] for d in done])
        flat = np.concatenate([d[2] for d in done])
        back = np.argsort(order)
        return flat[_ragged((np.cumsum(sizes) - sizes)[back], sizes[back])], sizes[back]

    def _learn(self, words: list[str]) -> None:
        """Encode words not met before and keep their ids."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        cut = np.zeros(len(codes) + 1, dtype=bool)
        starts = np.cumsum(lengths) - lengths
        cut[starts] = True
        inner = _ragged(starts[lengths > LONG_WORD] + 1, lengths[lengths > LONG_WORD] - 1)
        if len(inner):
            keys = codes[inner - 1].astype(np.int64) << 21 | codes[inner]
            cut[inner] = self.bigrams[np.minimum(np.searchsorted(self.bigrams, keys), len(self.bigrams) - 1)] != keys
        cut[-1] = True
        parts = np.flatnonzero(cut)
        symbols, sizes = self._merge(self.of_char[codes], np.diff(parts))
        sizes = np.add.reduceat(sizes, np.searchsorted(parts, starts))
        # Characters without a piece become the pieces of their bytes.
        odd = np.flatnonzero(symbols >= self.size)
        if len(odd):
            spelled = [chr(c - self.size).encode() for c in symbols[odd].tolist()]
            extra = np.ones(len(symbols), np.int64)
            extra[odd] = [len(s) for s in spelled]
            sizes = np.add.reduceat(extra, np.cumsum(sizes) - sizes)
            symbols = np.repeat(symbols, extra)
            where = (np.cumsum(extra) - extra)[odd]
            symbols[_ragged(where, extra[odd])] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        self.word_start = np.concatenate([self.word_start, len(self.ids) + np.cumsum(sizes) - sizes])
        self.word_length = np.concatenate([self.word_length, sizes])
        self.ids = np.concatenate([self.ids, symbols.astype(np.int32)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each with begin and end ids, and the
        n+1 offsets of the texts in them."""
        if len(self.index) > WORD_CACHE:
            self._forget()
        index, before = self.index, len(self.index)
        flat: list[int] = []
        counts = []
        for text in texts:
            words = _WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else ()
            flat += map(index.__getitem__, words)
            counts.append(len(words))
        if len(index) > before:
            self._learn(list(index)[before:])
        words = np.array(flat, dtype=np.int64)
        lengths = self.word_length[words]
        ids = self.ids[_ragged(self.word_start[words], lengths)]
        bounds = np.r_[0, np.cumsum(lengths)][np.r_[0, np.cumsum(counts, dtype=np.int64)]]
        out = np.empty(len(ids) + 2 * len(texts), np.int32)
        offsets = bounds + 2 * np.arange(len(texts) + 1)
        inside = np.ones(len(out), dtype=bool)
        inside[offsets[:-1]] = inside[offsets[1:] - 1] = False
        out[inside] = ids
        out[offsets[:-1]], out[offsets[1:] - 1] = self.bos, self.eos
        return out, offsets

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """UTF-8 text of each range of ids, without the leading dummy space."""
        lengths = self.surface_length[ids]
        data = self.surface[_ragged(self.surface_start[ids], lengths)].tobytes()
        bounds = np.r_[0, np.cumsum(lengths)][offsets].tolist()
        return [data[a:b].removeprefix(b" ") if data[a:a + 1] == b" " else data[a:b]
                for a, b in zip(bounds[:-1], bounds[1:])]


# A word is a run of spaces with what follows up to the next space; a line
# feed stands alone.  No piece reaches across these borders.
_WORDS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


@lru_cache(maxsize=2)
def load_model(model: bytes) -> PieceModel:
    """The tables of a model, built once per worker process."""
    return PieceModel(model)


def read_model(path: str) -> bytes:
    """A model file's bytes (half a megabyte), to be sent to the workers."""
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Every row of `docs` with its token ids and the text decoded from them.

    Adds `ids` (array<int>, begin and end ids included) and `decoded`
    (string); columns of these names are replaced, all others, nulls and
    repeated rows pass through.  A null text is encoded as an empty one.
    """
    return _encode(docs, model_path, text, {"ids": pa.list_(pa.int32()), "decoded": pa.string()},
                   {"ids": "array<int>", "decoded": "string"}, _token_columns, list(docs.columns))


def token_digests(docs: DataFrame, model_path: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per row of `docs`: the columns `keep`, `n_tokens` (all ids), and SHA-256
    of the ids (little-endian 32-bit) and of the decoded text.  Same treatment
    of nulls and repeated rows as encode_documents."""
    return _encode(docs, model_path, text,
                   {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()},
                   {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}, _digest_columns, list(keep))


def _token_columns(ids: np.ndarray, offsets: np.ndarray, decoded: list[bytes]) -> list[pa.Array]:
    return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)),
            pa.array([d.decode("utf-8", "replace") for d in decoded], pa.string())]


def _digest_columns(ids: np.ndarray, offsets: np.ndarray, decoded: list[bytes]) -> list[pa.Array]:
    data, at = memoryview(ids.astype("<u4").tobytes()), (4 * offsets).tolist()
    return [pa.array(np.diff(offsets)),
            pa.array([hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(at[:-1], at[1:])], pa.string()),
            pa.array([hashlib.sha256(d).hexdigest() for d in decoded], pa.string())]


def _encode(docs, model_path, text, arrow_types, sql_types, columns, kept) -> DataFrame:
    ship_package(docs.sparkSession)
    kept = [c for c in kept if c not in arrow_types]
    source = docs.select(*[docs[c] for c in kept], docs[text].cast("string").alias("_text"))
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = load_model(model.value)
        for batch in batches:
            for part in chunks(batch, "_text"):
                ids, offsets = tables.encode(part.column("_text").fill_null("").to_pylist())
                new = columns(ids, offsets, tables.decode(ids, offsets))
                yield pa.RecordBatch.from_arrays([part.column(i) for i in range(len(kept))] + new,
                                                 names=[*kept, *arrow_types])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1]]
                       + [f"{n} {t}" for n, t in sql_types.items()])
    return source.mapInArrow(encode_batches, schema)
