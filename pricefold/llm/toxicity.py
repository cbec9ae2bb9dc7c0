"""Toxicity scores learnt by weak supervision.

Many voters look at a text: hand-written lists of insults, patterns of threats,
abuse of the reader and masked swear words, and each word beginning that is much
more common in texts marked toxic.  A generative label
model estimates how often every voter speaks up in toxic and in harmless texts,
and which voters merely repeat each other.  A linear classifier is then trained
on the model's posterior labels and scores every document.  Every listed word
and pattern is an input of it, and also a training text of its own, so it counts
even where no labelled text has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from pricefold.llm.linear import fit_sparse_logistic
from pricefold.llm.textkernel import BYTE_CODES, byte_class, chunks, find_words, mix, powers, text_buffer
from pricefold.session import ship_package, stage_table

# Common insults and terms of contempt in English, French, German and Spanish; each line votes as one.
INSULTS = [line.split() for line in """
idiot idiots moron morons stupid dumb loser losers scum trash garbage worthless pathetic disgusting clown
fool imbecile jerk bastard bitch whore slut retard freak vermin parasite ugly filthy
imbécile crétin connard connasse salope pute ordure déchet débile abruti minable dégoûtant bouffon
idiotin trottel depp arschloch dreckig abschaum widerlich wertlos erbärmlich hurensohn schlampe missgeburt
idiota imbécil estúpido estúpida basura inútil asqueroso asquerosa payaso escoria cabrón puta mierda perdedor
""".strip().splitlines()]

# Threats, dismissals, contempt for the reader, and swear words with masked letters; each pattern votes as one.
PATTERNS = [
    r"\b(kill yourself|i('ll| will) (kill|hurt|beat) you|(hope|wish) you die|you deserve to die"
    r"|ich bringe? dich um|verrecke? doch|je vais te (tuer|frapper)|va mourir|te voy a (matar|pegar)|ojalá te mueras)\b",
    r"\b(shut (the \w+ )?up|go to hell|halt (die|deine) (klappe|fresse|schnauze)|verpiss dich|fahr zur hölle"
    r"|ta gueule|va te faire|vete a la mierda|vete al infierno|que te jodan)\b",
    r"\b(you make me sick|nobody likes you|i hate you|people like you (are|should|make)|ich hasse dich|du bist (so )?(dumm|krank)"
    r"|je te déteste|tu me dégoûtes|te odio|me das asco)\b",
    r"\b(f[*#@$!]+c?k|sh[*#@$!]+t|b[*#@$!]+tch|c[*#@$!]+nt|a[*#@$!]{2}hole|m[*#@$!]+rde|p[*#@$!]+t[ae]|sch[*#@$!]+(ss|ß)e|f[*#@$!]+tze)",
]

# Labelled documents used for training, chosen by hash.
TRAINING_ROWS = 12_000
FEATURES = 1 << 20
STEM_BYTES = (3, 4, 5, 6, 7, 8, 9)
# Signs of harmless texts among the inputs, and the share of its texts in which a voter must be the first to speak up.
HARMLESS, FRESH = 75, 0.05
# Weight of the penalty on large weights, and how far a given label is trusted.
PENALTY, MARKED = 0.3, 0.99
LETTERS = byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_CODES = BYTE_CODES.copy()
_CODES[0x41:0x5B] = _CODES[0x61:0x7B]
_CODES[0x80:0x9F] = _CODES[0xA0:0xBF]  # capitals with accents, as small ones


def text_features(texts: pa.Array, wanted: np.ndarray | None = None,
                  sizes: tuple[int, ...] = (0, *STEM_BYTES)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct features of each text: rows, feature numbers, and words per
    text.  A feature is a word (size 0) or one of its beginnings, hashed; with
    `wanted` only those marked there are returned."""
    data, offsets = text_buffer(texts)
    starts, lengths = find_words(data, offsets, LETTERS)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.diff(bounds)
    heads = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(heads, lengths)
    sums = np.r_[np.uint64(0), np.cumsum(_CODES[data[place + np.repeat(starts, lengths)]] * powers(int(lengths.max()))[place])]
    rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
    keys = []
    for size in sizes:
        has = lengths > size if size else lengths > 0
        ends = heads[has] + (size or lengths[has])
        feature = (mix(sums[ends] - sums[heads[has]] + np.uint64(size)) >> np.uint64(44)).astype(np.int64)
        key = rows[has] * FEATURES + feature
        keys.append(key if wanted is None else key[wanted[feature]])
    keys = np.unique(np.concatenate(keys))
    return keys // FEATURES, keys % FEATURES, np.diff(bounds)


def text_signs(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Rows and feature numbers, by row: the features of text_features and,
    from number FEATURES on, the patterns that a text matches."""
    rows, features, _ = text_features(texts, wanted)
    texts = texts.fill_null("")
    for number, pattern in enumerate(PATTERNS, FEATURES):
        matching = np.flatnonzero(pc.match_substring_regex(texts, pattern, ignore_case=True).to_numpy(zero_copy_only=False))
        rows, features = np.r_[rows, matching], np.r_[features, np.full(len(matching), number)]
    order = np.argsort(rows, kind="stable")
    return rows[order], features[order]


def label_model(votes: np.ndarray, start: np.ndarray, steps: int = 25) -> np.ndarray:
    """Posterior probability of being toxic for each row of a 0/1 vote matrix,
    by expectation maximisation from the probabilities `start`.

    `start` holds the given labels, each trusted like one more voter.  The
    others say "toxic" or abstain.  The model estimates how often each one
    speaks up in either class, so how far it can be trusted.  Voters whose
    errors correlate share their weight: each counts as one over the number of
    voters that it goes along with, itself included."""
    posterior, votes = start, votes.astype(np.float32, copy=False)
    marked = np.log(start / (1 - start))
    for _ in range(steps):
        weight = np.stack([1 - posterior, posterior]).astype(np.float32)
        rates = (weight @ votes + [[0.1], [0.1]]) / (weight.sum(axis=1, keepdims=True) + 1)
        rest = weight.T @ rates.astype(np.float32)
        np.subtract(votes, rest, out=rest)
        along = rest.T @ rest
        spread = np.sqrt(np.diag(along)) + 1e-9
        along = np.clip(along / np.outer(spread, spread), 0, 1)
        share = 1 / np.maximum(1, along.sum(axis=0))
        prior = np.clip(posterior.mean(), 1e-3, 1 - 1e-3)
        logit = marked + np.log(prior / (1 - prior)) / 2 + votes @ (share * np.log(rates[1] / rates[0])).astype(np.float32)
        posterior = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return posterior


def listed_words(words: list[str]) -> np.ndarray:
    """Feature numbers of whole words."""
    return np.unique(text_features(pa.array(words), sizes=(0,))[1])


def choose_features(total: np.ndarray, hits: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Features that may vote, best first, and the inputs of the classifier:
    from the number of texts with each feature, the toxic ones among them, and
    the share of toxic texts.  Every feature that is clearly more common in
    toxic texts may vote, so voters grow with the training rows."""
    surprise = (hits - share * total) / np.sqrt(share * (1 - share) * total + 1)
    lift = hits / (share * np.maximum(total, 1))
    ranked = np.argsort(-np.where((hits >= 3) & (lift > 3), surprise, -1), kind="stable")
    ranked = ranked[surprise[ranked] > 3]
    return ranked, np.unique(np.r_[ranked, np.argsort(surprise, kind="stable")[:HARMLESS],
                                    listed_words(sum(INSULTS, [])), FEATURES + np.arange(len(PATTERNS))])


def train(rows: np.ndarray, features: np.ndarray, toxic: np.ndarray, ranked: np.ndarray,
          inputs: np.ndarray) -> tuple[np.ndarray, float]:
    """Weight of every feature, and the bias, from the features of texts (row
    and feature number of each) and their labels.  Listed words and patterns share
    a weight, to which each adds what the texts tell about it."""
    words = sum(INSULTS, [])
    own, beginnings, _ = text_features(pa.array(words))
    rows, features = np.r_[rows, own + len(toxic)], np.r_[features, beginnings]
    rows, features = np.r_[rows, len(toxic) + len(words) + np.arange(len(PATTERNS))], np.r_[features, FEATURES + np.arange(len(PATTERNS))]
    toxic = np.r_[toxic, np.ones(len(words) + len(PATTERNS))]

    def places(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(columns, features), len(columns) - 1)
        held = columns[at] == features
        return rows[held], at[held]

    def presence(columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(toxic), len(columns)), np.float32)
        if len(columns):
            matrix[places(columns)] = 1
        return matrix

    # A voter must speak up where those before it are silent.
    voters, silent = [], np.ones(len(toxic), bool)
    if len(ranked):
        texts, at = places(np.sort(ranked))
        texts = texts[np.argsort(at, kind="stable")]
        ends = np.cumsum(np.bincount(at, minlength=len(ranked)))
        for feature, column in zip(ranked, np.searchsorted(np.sort(ranked), ranked)):
            spoken = texts[ends[column - 1] if column else 0:ends[column]]
            if silent[spoken].sum() >= max(3, FRESH * len(spoken)):
                voters.append(feature)
                silent[spoken] = False
    patterns = FEATURES + np.arange(len(PATTERNS))
    lists = np.c_[np.stack([presence(listed_words(line)).max(axis=1) for line in INSULTS], axis=1), presence(patterns)]
    posterior = label_model(np.c_[lists, presence(np.sort(np.array(voters, np.int64)))], np.where(toxic > 0, MARKED, 1 - MARKED))
    listed = np.r_[listed_words(words), patterns]
    (own_rows, own_columns), (listed_rows, _) = places(inputs), places(listed)
    learnt = fit_sparse_logistic(np.r_[own_rows, listed_rows], np.r_[own_columns, np.full(len(listed_rows), len(inputs))],
                                 len(inputs) + 1, posterior, PENALTY)
    weights = np.zeros(FEATURES + len(PATTERNS), np.float32)
    weights[inputs] = learnt[:-2]
    weights[listed] += learnt[-2]
    return weights, float(learnt[-1])


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Train on at most `rows` labelled documents (labels: doc_id, toxic),
    those with the smallest hash of doc_id.

    Rows without a label or text are left out.  With labels of one kind only,
    every text gets that one."""
    chosen = (labels.where("toxic is not null and doc_id is not null")
              .select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "toxic").limit(rows))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                at, features = text_signs(part.column("text"))
                offsets = np.searchsorted(at, np.arange(part.num_rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [part.column("toxic"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(features, pa.int32()))],
                    names=["toxic", "features"])

    sample = stage_table(docs.join(F.broadcast(chosen), "doc_id").where("text is not null")
                         .select("toxic", F.col("text").cast("string").alias("text"))
                         .mapInArrow(extract, "toxic int, features array<int>"), "toxicity-sample")
    count, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < count:
        return np.zeros(FEATURES + len(PATTERNS), np.float32), 30.0 if toxic else -30.0
    found = (sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
             .agg(F.count(F.lit(1)).alias("total"), F.sum("toxic").alias("hits")).where("total > 2").toArrow())
    total, hits = np.zeros((2, FEATURES + len(PATTERNS)))
    total[found["feature"].to_numpy()], hits[found["feature"].to_numpy()] = found["total"].to_numpy(), found["hits"].to_numpy()
    ranked, inputs = choose_features(total, hits, toxic / count)
    wanted = F.array(*[F.lit(int(f)) for f in np.union1d(ranked, inputs)])
    table = sample.select("toxic", F.array_intersect("features", wanted).alias("features")).toArrow().combine_chunks()
    features = table["features"].combine_chunks()
    return train(features.value_parent_indices().to_numpy(), features.flatten().to_numpy().astype(np.int64),
                 table["toxic"].to_numpy().astype(np.float64), ranked, inputs)


def toxicity_scores(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id and `score`, from 0 (harmless)
    to 1 (toxic), learnt from `labels` (see fit).

    Only the text counts; a null text is scored as an empty one.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, rows))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = model.value
        for batch in batches:
            for part in chunks(batch, "text"):
                at, features = text_signs(part.column("text"), weights != 0)
                logit = bias + np.bincount(at, weights[features], part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(1 / (1 + np.exp(-logit)))], names=["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
