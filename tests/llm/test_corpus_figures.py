"""Scores that take the whole corpus to compute, against plain Python versions."""

import hashlib
import math
import os
import random
import re
from collections import Counter
from itertools import product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricefold.llm import contexttree
from pricefold.llm.contexttree import context_tree_scores, log_estimate
from pricefold.llm.resampling import importance_sample, run_checksums
from pricefold.llm.tokenalign import aligned_tokens, byte_letters

DRAW = random.Random(11)
WORDS = ["".join(DRAW.choice("abcdeéñ") for _ in range(DRAW.randint(1, 6))) for _ in range(60)]
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(words):
    return DRAW.choice(["", " ", "\n"]) + DRAW.choice([" ", "  ", "\n", ", "]).join(DRAW.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    texts = [prose(DRAW.randint(1, 70)).capitalize() for _ in range(70)]
    texts += [None, "", " ", "\n", "one", "▁a", "a▁ b", "<s> <|endoftext|>", "x" * 3000, "\U0001f600 \x00 ok", prose(4000), texts[0], texts[0]]
    return [(i, t, "made up", -i, i, i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Documents with columns named like those that the operators add."""
    return spark.createDataFrame(rows, "doc_id long, text string, block string, n long, score long, key long").repartition(5).cache()


# -- context trees --

def tree_probability(sequences, context, choice, depth, text_bits):
    """Weighted probability of all bits of one choice after a context, straight
    from the definition; text_bits holds (context bytes, choice, bit)."""
    mine = [b for c, k, b in text_bits if k == choice and c[:len(context)] == context]
    own = math.exp(log_estimate(np.array([float(mine.count(0))]), np.array([float(mine.count(1))]))[0])
    if len(context) == depth or not mine:
        return own
    below = 1.0
    for byte in {c[len(context)] for c, k, _ in text_bits if k == choice and c[:len(context)] == context}:
        below *= tree_probability(sequences, context + (byte,), choice, depth, text_bits)
    return 0.5 * own + 0.5 * below


def test_estimate_equals_its_recursion():
    for bits in product((0, 1), repeat=6):
        seen, chance = [0, 0], 1.0
        for b in bits:
            chance *= (seen[b] + 0.5) / (sum(seen) + 1)
            seen[b] += 1
        assert math.isclose(math.log(chance), log_estimate(np.array([float(seen[0])]), np.array([float(seen[1])]))[0], rel_tol=1e-9)


def test_one_more_byte_costs_what_the_weighted_tree_says(spark):
    """The score of a text whose contexts all occur is the ratio of the weighted
    probabilities with and without its next bit, for each bit in turn."""
    text = "abba ab"
    docs = spark.createDataFrame([(0, text), (1, text)], "doc_id long, text string")
    found = {r.doc_id: r.score for r in context_tree_scores(docs, F.col("doc_id") == 0).collect()}
    data, bits = (text + "\n").encode(), []
    for at, byte in enumerate(data):
        context = tuple((data[at - k] if at >= k else 0x0A) for k in range(1, contexttree.DEPTH + 1))
        bits += [(context, 1 << done | byte >> 8 - done, byte >> 7 - done & 1) for done in range(8)]
    expected = 0.0
    for one in bits:
        before = tree_probability(None, (), one[1], contexttree.DEPTH, bits)
        expected += math.log10(tree_probability(None, (), one[1], contexttree.DEPTH, bits + [one]) / before)
    assert math.isclose(found[0], expected, rel_tol=1e-9) and found[0] == found[1]


def test_token_counts_and_base_scores(docs, rows):
    learns = {i: crc32(str(i).encode()) % 3 != 0 for i, *_ in rows}
    tokens = {i: [w for w in re.split("[\x20\x09-\x0d]+", (t or "").translate(SMALL)) if w] + [None] for i, t, *_ in rows}
    counts = Counter(w for i, own in tokens.items() if learns[i] for w in own)
    total, kinds = sum(counts.values()), len(counts)
    found = context_tree_scores(docs, F.crc32(F.col("doc_id").cast("string")) % 3 != 0).collect()
    assert len(found) == len(rows)
    for r in found:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in own), rel_tol=1e-9)
        assert r.score < 0 and math.isfinite(r.score)


def test_held_out_texts_cost_less_than_single_tokens(spark):
    phrases = [" ".join("".join(DRAW.choice("abdeiklmnorst") for _ in range(5)) for _ in range(6)) for _ in range(40)]
    texts = [" ".join(DRAW.choice(phrases) for _ in range(12)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held = context_tree_scores(docs, F.col("doc_id") < 250).where("doc_id >= 250").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]


def test_without_training_texts_all_bits_are_even(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, None)], "doc_id long, text string")
    found = {r.doc_id: (round(r.bits_per_byte, 6), r.n_known, r.train_tokens) for r in context_tree_scores(docs, F.lit(False)).collect()}
    assert found == {1: (8.0, 0, 0), 2: (8.0, 0, 0)}
    assert context_tree_scores(docs.where("doc_id > 5"), F.lit(True)).count() == 0


# -- importance resampling --

def features(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(SMALL))
    return len(words), [crc32(" ".join(words[k:k + n]).encode()) for n in (1, 2) for k in range(len(words) - n + 1)]


def test_checksums_of_runs_equal_direct_ones(rows):
    texts = [t.encode() if t is not None else None for _, t, *_ in rows]
    row, crcs, words = run_checksums(texts)
    assert words.tolist() == [features(t)[0] for _, t, *_ in rows]
    for k, (_, text, *_) in enumerate(rows):
        assert sorted(crcs[row == k].tolist()) == sorted(features(text)[1])


def test_importance_sample(spark, docs, rows):
    bench = [("q1", prose(30)), ("q2", None), ("q3", "é é"), (None, "")]
    found = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in
             importance_sample(docs, spark.createDataFrame(bench, "item_id string, text string")).collect()}
    source, target = Counter(), Counter()
    for counter, texts in ((source, [t for _, t, *_ in rows]), (target, [t for _, t in bench])):
        for text in texts:
            counter.update(c % 10000 for c in features(text)[1])
    have, want = sum(source.values()), sum(target.values())
    expected, able = {}, []
    for i, text, *_ in rows:
        words, own = features(text)
        gains = [math.floor(1000 * math.log((target[c % 10000] + 1) * (have + 10000) / ((source[c % 10000] + 1) * (want + 10000)))) for c in own]
        weight = sum(gains) // len(gains) if gains else 0
        drawn = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))
        expected[i] = (len(own), weight, score)
        if words >= 20:
            able.append((-score, i))
    ranks = {i: k + 1 for k, (_, i) in enumerate(sorted(able)[:25 * len(able) // 100])}
    assert found == {i: (*e, ranks.get(i)) for i, e in expected.items()}


def test_importance_sample_of_empty_tables(docs):
    none = docs.where("doc_id < 0")
    assert importance_sample(none, none).count() == 0
    assert {r["rank"] for r in importance_sample(docs.where("text is null"), none).collect()} == {None}


# -- two tokenizers --

def test_aligned_tokens(docs, rows):
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    letters = byte_letters()

    def piece_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    groups = {}
    for i, text, *_ in rows:
        own, a, b = [], [], []
        left = first.encode(" " + (text or ""), add_special_tokens=False).ids
        right = second.encode(text or "")
        spelled = [bytes(letters[c] for c in first.id_to_token(t)) for t in left], [piece_bytes(t) for t in right]
        if text and b"".join(spelled[0]) == b"".join(spelled[1]) == (" " + text).encode():
            ends = [list(np.cumsum([len(s) for s in side])) for side in spelled]
            start = 0
            for end in sorted(set(ends[0]) & set(ends[1])):
                own.append(tuple([t for t, e in zip(ids, places) if start < e <= end] for ids, places in zip((left, right), ends)))
                start = end
        groups[i] = own
    links = {i: [pair for a, b in own for pair in product(a, b)] for i, own in groups.items()}
    counts = Counter(pair for own in links.values() for pair in set(own))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    expected = {}
    for i, own in groups.items():
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
        expected[i] = (sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(links[i]),
                       sum(counts[p] == best[p[0]] for p in links[i]), sum(counts[p] for p in links[i]),
                       hashlib.sha256(written.encode()).hexdigest() if own else "")
    found = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in aligned_tokens(docs, *paths).collect()}
    assert found == expected
    assert sum(not own for own in groups.values()) >= 4
    assert aligned_tokens(docs.where("doc_id < 0"), *paths).count() == 0
    assert [tuple(r)[1:] for r in aligned_tokens(docs.where("text is null"), *paths).collect()] == [(0, 0, 0, 0, 0, 0, "")]
