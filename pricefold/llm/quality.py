"""Document quality by co-training.

Two classifiers look at a document from different sides: one at its text, one
at its metadata (source, language, length).  Over several rounds each labels
the unlabelled documents it is sure of, and the other learns from them.  In the
end both are calibrated on labelled documents kept apart, and a last small
model weighs them into one score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from pricefold.llm.linear import fit_logistic
from pricefold.llm.textkernel import NOT_SPACE, byte_class, chunks, hash_runs, hash_words, text_buffer
from pricefold.session import ship_package, stage_table

# Labelled documents used for training, rounds of exchange, and pseudo-labels
# that a view passes on per class and round.
TRAINING_ROWS, ROUNDS, PASSED_ON = 20_000, 3, 500
SURE = 0.95
PENALTY = 1.0

# One column per class of bytes.
_CLASSES = np.stack([byte_class((0x41, 0x5A)), byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)), byte_class((0x30, 0x39)),
            byte_class((0x23, 0x26), (0x2A, 0x2B), (0x3C, 0x3E), (0x40, 0x40), (0x5C, 0x5C), (0x5E, 0x60), (0x7B, 0x7B), (0x7D, 0x7E)),
            byte_class((0x7C, 0x7C)), byte_class((0x21, 0x21), (0x3F, 0x3F)), byte_class((0x0A, 0x0A))], axis=1).astype(np.int64)
_BUCKETS = {"source": 32, "lang": 8}


def content_view(texts: pa.Array) -> np.ndarray:
    """What a text looks like: shares of capitals, letters, digits, symbols,
    bars, exclamations and line ends, length, word length, and repetition."""
    data, offsets = text_buffer(texts)
    words, rows = hash_words(data, offsets, NOT_SPACE)
    size, count = np.diff(offsets), np.diff(rows)
    share = lambda part, whole: np.log((part + 0.5) / (whole + 25))
    # Short loops over rows: whole-buffer arrays would take 8 bytes per text byte and class.
    histogram = np.zeros((len(size), 256), np.int64)
    for row, (start, end) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
        histogram[row] = np.bincount(data[start:end], minlength=256)
    columns = [share(total, size) for total in (histogram @ _CLASSES).T]
    owner = np.repeat(np.arange(len(count)), count)
    for lag in (1, 2):
        same = np.zeros(len(words), dtype=bool)
        same[lag:] = (words[lag:] == words[:-lag]) & (owner[lag:] == owner[:-lag])
        columns.append(share(np.bincount(owner[same], minlength=len(count)), count))
    runs, again = hash_runs(words, 3), np.zeros(len(count), np.int64)
    for row, (start, end) in enumerate(zip(rows.tolist(), rows[1:].tolist())):
        if end - start > 3:
            own = np.sort(runs[start:end - 2])
            again[row] = np.count_nonzero(own[1:] == own[:-1])
    columns.append(share(again, count))
    columns += [np.log1p(count), size / np.maximum(count, 1) / 10 / (1 + 10 / np.maximum(count, 1))]
    return np.stack(columns, axis=1).astype(np.float32)


def metadata_view(batch: pa.RecordBatch) -> np.ndarray:
    """Hashed source and language (nulls have a place of their own) and the
    stated length."""
    length = np.array([np.log1p(max(n or 0, 0)) for n in batch.column("n_chars").to_pylist()], np.float32)
    parts = [length[:, None], (length[:, None] == 0).astype(np.float32)]
    for name, buckets in _BUCKETS.items():
        hot = np.zeros((batch.num_rows, buckets + 1), np.float32)
        values = batch.column(name).dictionary_encode()
        places = np.array([crc32(str(v).encode()) % buckets for v in values.dictionary.to_pylist()] + [buckets])
        hot[np.arange(batch.num_rows), places[values.indices.fill_null(len(places) - 1).to_numpy()]] = 1
        parts.append(hot)
    return np.concatenate(parts, axis=1)


@dataclass
class View:
    """A linear classifier with its own scaling and calibration."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def fit(cls, rows: np.ndarray, good: np.ndarray) -> "View":
        mean, spread = rows.mean(axis=0), rows.std(axis=0) + 1e-3
        return cls(mean, spread, fit_logistic((rows - mean) / spread, good.astype(np.float32), PENALTY))

    def calibrate(self, rows: np.ndarray, good: np.ndarray) -> "View":
        self.slope, self.shift = 1.0, 0.0
        self.slope, self.shift = fit_logistic(self.logit(rows)[:, None], good.astype(np.float32), PENALTY).tolist()
        return self

    def logit(self, rows: np.ndarray) -> np.ndarray:
        raw = (rows - self.mean) / self.spread @ self.weights[:-1] + self.weights[-1]
        return (self.slope * np.clip(raw, -15, 15) + self.shift).astype(np.float32)


@dataclass
class QualityModel:
    content: View
    metadata: View
    blend: np.ndarray

    def score(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        both = np.stack([self.content.logit(content), self.metadata.logit(metadata)], axis=1)
        return 1 / (1 + np.exp(-(both @ self.blend[:-1] + self.blend[-1]).astype(np.float64)))


def _prepared(docs: DataFrame) -> list:
    """The columns both views read; metadata columns may be missing."""
    has = lambda name, kind: (docs[name] if name in docs.columns else F.lit(None)).try_cast(kind)
    return [has("text", "string").alias("text"), has("source", "string").alias("source"), has("lang", "string").alias("lang"),
            has("n_chars", "bigint").alias("n_chars")]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 1), np.float32)


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel | float:
    """Co-train on at most `rows` labelled documents (labels: doc_id, quality
    0/1), those with the smallest hash of doc_id, and on pseudo-labels from all
    others.  With labels of one kind only, the result is that score for all
    documents; with fewer than 20 labels, too few to learn from, it is 1."""
    def views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                both = [content_view(part.column("text")), metadata_view(part)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id")] + [pa.ListArray.from_arrays(pa.array(np.arange(len(v) + 1) * v.shape[1], pa.int32()),
                                                                        pa.array(v.ravel())) for v in both],
                    names=["doc_id", "content", "metadata"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    table = stage_table(docs.where("text is not null").select("doc_id", *_prepared(docs)).mapInArrow(
        views, f"doc_id {kind}, content array<float>, metadata array<float>"), "quality-views")
    chosen = (labels.where("quality is not null and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("good"))
              .orderBy(F.xxhash64("doc_id"), "good").limit(rows))
    known = table.join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id")).drop("doc_id").toArrow()
    good = known["good"].to_numpy()
    if len(good) < 20:
        return 1.0
    if good.min() == good.max():
        return float(good[0])
    sides = {"content": _matrix(known["content"]), "metadata": _matrix(known["metadata"])}
    apart = np.arange(len(good)) % 4 == 0  # for calibration
    taught = {side: (rows_[~apart], good[~apart]) for side, rows_ in sides.items()}
    fitted = lambda: {side: View.fit(*taught[side]).calibrate(sides[side][apart], good[apart]) for side in sides}

    unknown = table.join(labels.where("quality is not null").select("doc_id"), "doc_id", "left_anti")
    for number in range(ROUNDS):
        models = fitted()
        found = _sure_labels(unknown, models, number)
        for side, other in (("content", "metadata"), ("metadata", "content")):
            told = found.filter(pa.compute.equal(found["by"], other))
            if len(told):
                rows_, labels_ = taught[side]
                taught[side] = np.concatenate([rows_, _matrix(told[side])]), np.concatenate([labels_, told["good"].to_numpy()])
    models = fitted()
    logits = np.stack([models[side].logit(sides[side][apart]) for side in ("content", "metadata")], axis=1)
    return QualityModel(models["content"], models["metadata"], fit_logistic(logits, good[apart].astype(np.float32), PENALTY))


def _sure_labels(table: DataFrame, models: dict[str, View], number: int) -> pa.Table:
    """Of the documents that a view is sure of, PASSED_ON per view and class,
    chosen anew in each round by hash.

    One pass judges all documents for both views; of each batch only those that
    can still be among the chosen go on.
    """
    sure = np.log(SURE / (1 - SURE))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            for side, model in models.items():
                if batch.num_rows:
                    logit = model.logit(_matrix(pa.chunked_array([batch.column(side)])))
                    for good, found in enumerate((logit <= -sure, logit >= sure)):
                        found = np.flatnonzero(found)
                        part = batch.take(pa.array(found[np.argsort(place[found], kind="stable")[:PASSED_ON]]))
                        yield pa.RecordBatch.from_arrays(
                            [*part.columns, pa.array([side] * part.num_rows, pa.string()), pa.array([good] * part.num_rows, pa.int32())],
                            names=[*part.schema.names, "by", "good"])

    placed = table.select("content", "metadata", F.xxhash64(F.lit(number), "doc_id").alias("place"))
    judged = placed.mapInArrow(judge, "content array<float>, metadata array<float>, place bigint, by string, good int")
    rank = F.row_number().over(Window.partitionBy("by", "good").orderBy("place"))
    chosen = judged.withColumn("rank", rank).where(F.col("rank") <= PASSED_ON)
    return chosen.toArrow().sort_by([("good", "ascending"), ("rank", "ascending")])


def quality_scores(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """`docs` with a column `quality_score`: the probability that the document
    is good, learnt from `labels` (see fit).

    Reads doc_id and text, and source, lang and n_chars if they are there; any
    of them may be null, and a null text is scored as an empty one.  All rows
    and columns pass through; an older quality_score is replaced.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, rows))
    kept = [c for c in docs.columns if c != "quality_score"]
    carried = [docs[c].alias(f"_{i}") for i, c in enumerate(kept)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = model.value
        for batch in batches:
            for part in chunks(batch, "text"):
                scores = np.full(part.num_rows, judge) if isinstance(judge, float) else judge.score(
                    content_view(part.column("text")), metadata_view(part))
                yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], pa.array(scores)],
                                                 names=[*part.schema.names[:len(kept)], "quality_score"])

    source = docs.select(*carried, *_prepared(docs))
    schema = [f"{f.name} {f.dataType.simpleString()}" for f in source.schema.fields[:len(kept)]]
    scored = source.mapInArrow(score, ", ".join([*schema, "quality_score double"]))
    return scored.select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(kept)], "quality_score")


def drop_low_quality(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """`docs` without the documents scored below `least`, columns unchanged."""
    return quality_scores(docs, labels).where(F.col("quality_score") >= least).select(
        *[c for c in docs.columns if c != "quality_score"])
