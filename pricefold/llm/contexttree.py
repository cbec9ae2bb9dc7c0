"""Language-model scores of documents by context-tree weighting.

A text is coded byte by byte, each byte as eight binary choices.  For every
choice there is a tree of contexts: the last byte, the last two, and so on up
to DEPTH.  Each context estimates the choice from its own counts (Krichevsky and
Trofimov), and context-tree weighting mixes the estimates of all depths by how
well each would have coded the training texts.

The counts of all contexts follow from those of runs of DEPTH + 1 bytes.  Runs
are counted over the whole corpus, the trees below any two last bytes are
weighted where their runs are gathered, and only the contexts of up to one byte,
at most 65,280 choices, are put together in one place.  Documents then fetch the
code length of each distinct run in their block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from pricefold.llm.blocks import answer_blocks, block_numbers, count_keys, question_batches, restore_bytes, squeeze_bytes
from pricefold.llm.textkernel import NOT_SPACE, hash_words
from pricefold.session import ship_package, stage_table

DEPTH = 5                # bytes of the longest context
BLOCK_BYTES = 32 << 20   # text that asks for its runs together, or one document
PART_BYTES = 2 << 20     # text handled at once
TREE_ROWS = 1 << 20      # runs weighted at once, or all those after the same two bytes
END = 0x0A               # closes a text; no word holds it, and it stands for what is before a text
END_KEY = -1
HALF = np.log(2.0)
_SMALL = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
_U = np.uint64


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0."""
    far = x + 8
    product = np.ones_like(x)
    for k in range(8):
        product *= x + k
    return (far - 0.5) * np.log(far) - far + 0.9189385332046727 + 1 / (12 * far) - 1 / (360 * far**3) + 1 / (1260 * far**5) - np.log(product)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the probability that the Krichevsky-Trofimov estimator
    gives to a sequence of so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


def text_runs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte of the texts: the bytes before it, nearest first, then
    itself, as one number.  Before a text there are only END bytes."""
    runs = data.astype(_U)
    room = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    for back in range(1, DEPTH + 1):
        earlier = np.full(len(data), END, _U)
        earlier[back:] = data[:-back] if back < len(data) else data[:0]
        earlier[room < back] = END
        runs |= earlier << _U(8 * (DEPTH + 1 - back))
    return runs


def weigh_subtrees(runs: np.ndarray, counts: np.ndarray, top: np.ndarray | None = None):
    """Weight the trees below each two last bytes.

    `runs` holds all runs after some two last bytes, ascending, with their
    counts.  Without `top`, returns the zeros, ones and log probabilities of the
    choices below each last byte; with it (see join_top), log10 of the
    probability of each run's final byte after the others.
    """
    final, found, total = runs & _U(255), [], np.zeros(len(runs))
    for done in range(8):
        bit = (final >> _U(7 - done) & _U(1)).astype(bool)
        choice = _U(1 << done) | final >> _U(8 - done)  # the bits so far
        nodes, at = np.unique(runs >> _U(8) << _U(8) | choice, return_inverse=True)
        zeros, ones = np.bincount(at, counts * ~bit), np.bincount(at, counts * bit)
        weighted = log_estimate(zeros, ones)
        chance = _estimate(zeros, ones, at, bit)
        for _ in range(DEPTH - 2):
            known = (zeros + ones > 0)[at]
            nodes, up = np.unique(_shorten(nodes), return_inverse=True)
            zeros, ones, below, at = np.bincount(up, zeros), np.bincount(up, ones), np.bincount(up, weighted), up[at]
            own = log_estimate(zeros, ones)
            weighted = np.logaddexp(own, below) - HALF
            chance = _mix(np.exp(own - HALF - weighted)[at], _estimate(zeros, ones, at, bit), chance, known)
        if top is None:
            places, up = np.unique(_shorten(nodes), return_inverse=True)
            found.append((places.astype(np.int64), *(np.bincount(up, v) for v in (zeros, ones, weighted))))
            continue
        known = (zeros + ones > 0)[at]
        for row in (runs >> _U(8 * DEPTH)).astype(np.int64) + 1, np.zeros(len(runs), np.int64):
            zeros, ones, stop = top[row, choice.astype(np.int64)].T
            chance = _mix(stop, _estimate(zeros, ones, slice(None), bit), chance, known)
            known = zeros + ones > 0
        total += np.log10(chance)
    return total if top is not None else [np.concatenate(c) for c in zip(*found)]


def _shorten(nodes: np.ndarray) -> np.ndarray:
    """Drop the farthest byte of each context, before the bits so far."""
    return nodes >> _U(16) << _U(8) | nodes & _U(255)


def _estimate(zeros: np.ndarray, ones: np.ndarray, at: np.ndarray | slice, bit: np.ndarray) -> np.ndarray:
    zeros, ones = zeros[at], ones[at]
    return (np.where(bit, ones, zeros) + 0.5) / (zeros + ones + 1)


def _mix(stop: np.ndarray, own: np.ndarray, below: np.ndarray, known: np.ndarray) -> np.ndarray:
    """A context's probability of a bit.  A longer context that never occurred
    says nothing, and the shorter one speaks alone."""
    return np.where(known, stop * own + (1 - stop) * below, own)


def join_top(place: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Zeros, ones and weight of the own estimate, for each choice after no byte
    (row 0) and after one (row: byte + 1)."""
    top, level = np.zeros((257, 256, 3)), np.zeros((3, 256 * 256))
    level[:, place] = zeros, ones, below
    level = level.reshape(3, 256, 256)
    for rows in slice(1, None), slice(0, 1):
        own = log_estimate(level[0], level[1])
        both = np.logaddexp(own, level[2])
        top[rows] = np.stack([level[0], level[1], np.exp(own - both)], axis=-1)
        level = np.stack([level[0], level[1], both - HALF]).sum(axis=1, keepdims=True)
    return top


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs and counts of an ascending stream, cut only between two last bytes."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for batch in batches:
        held.append((batch.column("key").to_numpy().astype(_U), batch.column("n").to_numpy()))
        size += batch.num_rows
        if size >= TREE_ROWS:
            runs, counts = (np.concatenate(c) for c in zip(*held))
            pair = runs >> _U(8 * (DEPTH - 1))
            cut = int(np.searchsorted(pair, pair[-1]))
            if cut:
                yield runs[:cut], counts[:cut]
            held, size = [(runs[cut:], counts[cut:])], len(runs) - cut
    if size:
        runs, counts = (np.concatenate(c) for c in zip(*held))
        yield runs, counts


def pack_blocks(docs: DataFrame, learn: Column) -> DataFrame:
    """The documents in blocks of up to BLOCK_BYTES: small letters a-z, words
    separated by one space, END after the last."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, held, size = block_numbers(), [], 0

        def block() -> pa.RecordBatch:
            ids, learns, texts = (sum(c, []) for c in zip(*held))
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            return pa.RecordBatch.from_arrays(
                [pa.array([next(numbers)]), pa.array([ids], pa.list_(id_type)), pa.array([learns], pa.list_(pa.bool_())),
                 pa.array([sizes]), pa.array([squeeze_bytes(b"".join(texts))], pa.binary())],
                names=["block", "doc_ids", "learns", "sizes", "data"])

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for start in range(0, batch.num_rows, 100):
                part = batch.slice(start, 100)
                texts = [b" ".join((t or b"").translate(_SMALL).split()) + b"\n" for t in part.column("text").cast(pa.binary()).to_pylist()]
                held.append((part.column("doc_id").to_pylist(), part.column("learn").to_pylist(), texts))
                size += sum(map(len, texts))
                if size >= BLOCK_BYTES:
                    yield block()
                    held, size = [], 0
        if held:
            yield block()

    return docs.select("doc_id", F.col("text").cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn")).mapInArrow(
        pack, f"block bigint, doc_ids array<{kind}>, learns array<boolean>, sizes array<bigint>, data binary")


def _parts(block: dict) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Consecutive documents of a block, up to PART_BYTES or one: their places
    in it, their bytes and offsets."""
    data = np.frombuffer(restore_bytes(block["data"]), np.uint8)
    ends = np.r_[0, np.cumsum(block["sizes"], dtype=np.int64)]
    first = 0
    while first < len(ends) - 1:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + PART_BYTES, side="right")) - 1)
        yield slice(first, last), data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def _word_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words, below every key of a run, and the texts' offsets."""
    words, rows = hash_words(data, offsets, NOT_SPACE)
    return (words | _U(1 << 63)).view(np.int64), rows


def _ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct runs and words of each block, and how often its training
    texts have them."""
    for batch in batches:
        for block in batch.to_pylist():
            learns, found = np.array(block["learns"], bool), []
            for places, data, offsets in _parts(block):
                words, rows = _word_keys(data, offsets)
                for keys, sizes in ((text_runs(data, offsets).view(np.int64), np.diff(offsets)), (words, np.diff(rows))):
                    known = np.repeat(learns[places], sizes)
                    found += [np.unique(keys[known], return_counts=True), (new := np.unique(keys[~known]), np.zeros(len(new), np.int64))]
            found.append((np.array([END_KEY]), np.array([learns.sum()])))
            keys, at = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([n for _, n in found])).astype(np.int64)
            yield from question_batches(block["block"], keys, counts)


def context_tree_scores(docs: DataFrame, learn: Column) -> DataFrame:
    """Per row of `docs` (doc_id, text): `n_tokens`, `n_known`, `train_tokens`,
    `base_score`, `score` and `bits_per_byte`.

    The model learns from the rows where `learn` is true.  `score` is log10 of
    its probability of the text, read as words separated by white space with A-Z
    taken as a-z, and `bits_per_byte` the code length that follows.  `base_score`
    is the same from smoothed counts of single tokens: the words and one end.
    `n_known` of the `n_tokens` occur among the `train_tokens`.

    A null text is an empty one.  Repeated rows are scored each.  Without any
    training text all bits are equally likely.  Words are told apart by a 64-bit
    hash.
    """
    ship_package(docs.sparkSession)
    blocks = stage_table(pack_blocks(docs, learn), "score-blocks")
    questions = stage_table(blocks.mapInArrow(_ask, "block bigint, key bigint, n bigint"), "score-questions")
    counts = count_keys(questions)
    tokens, kinds = counts.where("key < 0 and n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    # Runs after the same two bytes meet in one task, ascending.
    runs = counts.where("key >= 0").repartition(F.shiftright("key", 8 * (DEPTH - 1))).sortWithinPartitions("key")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _subtrees(batches):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in weigh_subtrees(keys, n)], names=["place", "zeros", "ones", "below"])

    summary = (runs.mapInArrow(summarise, "place bigint, zeros double, ones double, below double")
               .groupBy("place").agg(F.sum("zeros"), F.sum("ones"), F.sum("below")).toArrow())  # at most 65,280 rows
    top = docs.sparkSession.sparkContext.broadcast(join_top(*(c.to_numpy() for c in summary.columns)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _subtrees(batches):
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(weigh_subtrees(keys, n, top.value))], names=["key", "value"])

    answers = runs.mapInArrow(weigh, "key bigint, value double").unionByName(
        counts.where("key < 0").select("key", F.col("n").cast("double").alias("value")))

    def finish(block: pa.Table, found: pa.Table) -> pa.Table:
        ids, block = block["doc_ids"].combine_chunks().flatten(), block.drop_columns("doc_ids").to_pylist()[0]
        keys, values = found["key"].to_numpy(), found["value"].to_numpy()
        order = np.argsort(keys)
        keys, values = keys[order], values[order]
        smallest = np.log10(tokens + 0.1 * (kinds + 1))
        columns = []
        for _, data, offsets in _parts(block):
            score = np.add.reduceat(values[np.searchsorted(keys, text_runs(data, offsets).view(np.int64))], offsets[:-1])
            words, rows = _word_keys(data, offsets)
            ends = np.full(len(rows) - 1, values[np.searchsorted(keys, END_KEY)])
            times = np.r_[values[np.searchsorted(keys, words)], ends]
            row = np.r_[np.repeat(np.arange(len(ends)), np.diff(rows)), np.arange(len(ends))]
            columns.append((np.diff(rows) + 1, np.bincount(row, times > 0).astype(np.int64),
                            np.bincount(row, np.log10(times + 0.1) - smallest), score, -score / np.log10(2) / np.diff(offsets)))
        n_tokens, n_known, base, score, bits = (np.concatenate(c) for c in zip(*columns))
        return pa.table({"doc_id": ids, "n_tokens": n_tokens, "n_known": n_known,
                         "train_tokens": np.full(len(score), tokens), "base_score": base, "score": score, "bits_per_byte": bits})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return answer_blocks(blocks, questions, answers, finish,
                         f"doc_id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double, bits_per_byte double")
