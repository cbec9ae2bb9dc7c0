"""Text operators on small tables: brute force, planted cases, odd rows."""

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from pricefold.llm.decontaminate import contamination, drop_contaminated
from pricefold.llm.exactdedup import drop_exact_duplicates, exact_duplicates
from pricefold.llm.license import FULL_TEXTS, license_matches
from pricefold.llm.maintext import extract_main_text
from pricefold.llm.neardedup import drop_near_duplicates, near_duplicates
from pricefold.llm.packing import packed_sequences
from pricefold.llm.pieces import encode_documents
from pricefold.llm.quality import drop_low_quality, quality_scores
from pricefold.llm.repeats import drop_repeated_passages, repeated_passages
from pricefold.llm.toxicity import toxicity_scores

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, digest int, component int"
DRAW = random.Random(5)
WORDS = ["".join(DRAW.choice("abcdeilnorstu") for _ in range(DRAW.randint(2, 9))) for _ in range(3000)]


def prose(words):
    return " ".join(DRAW.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    texts = [prose(DRAW.randint(6, 120)) for _ in range(60)]
    texts += [texts[0], texts[0].replace(" ", "\n "), texts[1], texts[2].upper()]
    for base in texts[3:9]:
        words = base.split(" ")
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    texts += [None, "", " ", "one", "One", "two words", "é" * 9000, prose(9000)]
    return [(i, t, "en" if i % 3 else None, None if i % 5 == 0 else f"s{i % 4}", len(t or ""), i, i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_exact_duplicates(docs, rows):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", text or ""), []).append(i)
    expected = {(i, ids[0], len(ids), i == ids[0], hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_duplicates(docs).collect()} == expected
    assert drop_exact_duplicates(docs).columns == docs.columns


def test_near_duplicates(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if all(component[component[i]] == component[i] for i in sets):
            break
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert found == {i: (len(s), component[i], component[i] == i) for i, s in sets.items()}


def test_contaminated_documents_go(spark):
    item = prose(30)
    docs = spark.createDataFrame([(1, prose(40) + " " + item.upper()), (2, prose(60)), (3, None), (4, ""), (4, "")], "doc_id long, text string")
    bench = spark.createDataFrame([("q1", item), ("q2", None), ("q3", ""), (None, item[:80])], "item_id string, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in contamination(docs, bench).collect()}
    assert found == {1: (70, 30, ["q1"], True), 2: (60, 0, [], False), 3: (0, 0, [], False), 4: (0, 0, [], False)}
    assert sorted(r.doc_id for r in drop_contaminated(docs, bench).collect()) == [2, 3, 4, 4]


def test_repeated_passages(spark):
    passage = prose(60)
    clean = [(i, prose(80)) for i in range(20)]
    shared = [(30, f"{prose(20)} {passage} {prose(9)}"), (31, f"{passage} {prose(30)}"), (32, None), (33, "")]
    docs = spark.createDataFrame(clean + shared, "doc_id long, text string")
    found = repeated_passages(docs).collect()
    assert {(r.doc_id, r.first_id) for r in found} == {(31, 30)}
    texts = {r.doc_id: r.text for r in drop_repeated_passages(docs).collect()}
    assert len(texts[31]) < len(shared[1][1]) - 160 and all(texts[i] == t for i, t in clean + shared if i != 31)


def test_short_passages_are_found_to_the_byte(spark):
    # Made-up texts: each pair shares one passage of just 160 bytes or a little more, between different capitals.
    shared = [("é " * 9 + prose(60))[:160 + i % 30] for i in range(150)]
    rows = [(2 * i + k, f"{prose(20)} {'AB'[k]}{s}{'CD'[k]} {prose(20)}") for i, s in enumerate(shared) for k in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = dict(rows)
    found = {r.doc_id: (texts[r.doc_id].encode()[r.start:r.start + r.length].decode(), r.first_id) for r in repeated_passages(docs).collect()}
    assert found == {2 * i + 1: (s, 2 * i) for i, s in enumerate(shared)}


def test_repeated_passages_against_brute_force(spark):
    """Nothing is reported that no earlier document holds, and of what one holds
    at most the last bytes of a passage are left out, where two documents each
    share a different end of it."""
    # Made-up texts from a few sentences cut at random, so that most documents share
    # parts just above and just below the shortest passage with several others.
    sentences = [prose(60)[:230] for _ in range(6)]
    rows = []
    for i in range(90):
        cuts = [(s, DRAW.randint(0, 60), DRAW.randint(90, 230)) for s in DRAW.sample(sentences, 3)]
        rows.append((i, "".join(f"{chr(0x100 + 3 * i + k)}{s[a:b]}{prose(2)}" for k, (s, a, b) in enumerate(cuts))))
    found = {i: set() for i, _ in rows}
    for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found[r.doc_id] |= set(range(r.start, r.start + r.length))
    data, seen, total, left_out = {i: t.encode() for i, t in rows}, set(), 0, 0
    for i, text in data.items():
        spans = {text[k:k + 160]: k for k in range(len(text) - 159)}
        expected = {p for span, k in spans.items() if span in seen for p in range(k, k + 160)}
        assert found[i] <= expected
        left_out += len(expected - found[i])
        assert all(found[i] & set(range(p - 80, p + 80)) for p in expected - found[i])
        total += len(expected)
        seen |= set(spans)
    assert total > 5000 and left_out < 0.02 * total


def test_licenses(spark):
    docs = spark.createDataFrame([
        (1, "Copyright (c) 2020 Jane Doe\n\n" + FULL_TEXTS["MIT"].upper()), (2, "Text.\nReleased under the MIT Licence!"),
        (3, "licensed under the apache license v2.0"), (4, None), (5, ""), (6, "!!"), (7, "The MIT license is short.")], "doc_id long, text string")
    assert {(r.doc_id, r.line_no, r.license_id) for r in license_matches(docs).collect()} == {
        (1, 0, "MIT"), (2, 2, "MIT"), (3, 1, "Apache-2.0")}


def test_full_license_texts(spark):
    folder = os.path.join(os.path.dirname(license_matches.__code__.co_filename), "licenses")
    texts = {name[:-4]: open(os.path.join(folder, name), encoding="utf-8").read() for name in sorted(os.listdir(folder))}
    assert {"BSD-2-Clause", "BSD-3-Clause", "Unlicense", "CC0-1.0", "Apache-2.0", "GPL-3", "LGPL-3", "MPL-2.0"} <= set(texts)
    texts["MIT"] = "The MIT License (MIT)\n\nCopyright (c) 2020 Jane Doe\n\n" + FULL_TEXTS["MIT"]
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    found = license_matches(docs).where("line_no = 0").collect()
    assert sorted((r.doc_id, r.license_id) for r in found) == sorted((i, i) for i in texts)


def test_tokens_and_sequences(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_documents(docs, path).collect()
    assert {r.doc_id: r.decoded for r in encoded} == {i: t or "" for i, t, *_ in rows}
    packed = packed_sequences(docs, path, length=128).collect()
    assert all(len(r.input_ids) == 128 and r.cu_seqlens[-1] <= 128 for r in packed)
    assert sum(r.cu_seqlens[-1] for r in packed) == sum(len(r.ids) for r in encoded)


def test_toxicity_and_quality_on_held_out_rows(spark):
    # Made-up insults and noise around random words.
    rows = [(i, prose(40) + (" you idiot moron " if i % 4 == 0 else " ") + prose(40) if i % 5 else " ".join(f"{w}%%%" for w in prose(50).split()),
             int(i % 4 == 0 and i % 5 > 0), int(i % 5 > 0)) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    learnt = docs.where("doc_id < 600")
    scores = toxicity_scores(docs.select("doc_id", "text"), learnt).join(docs, "doc_id").where("doc_id >= 600")
    assert scores.where((F.col("score") >= 0.3) != (F.col("toxic") == 1)).count() <= 4
    good = quality_scores(docs.select("doc_id", "text"), learnt).join(docs.select("doc_id", "quality"), "doc_id").where("doc_id >= 600")
    assert good.where((F.col("quality_score") >= 0.5) != (F.col("quality") == 1)).count() <= 4


def test_few_quality_labels_drop_nothing(spark):
    docs = spark.createDataFrame([(i, prose(20)) for i in range(12)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i == 0)) for i in range(10)], "doc_id long, quality int")
    assert drop_low_quality(docs, labels).count() == 12


def test_listed_insults_count_without_labelled_examples(spark):
    # Made-up texts; of the listed words only two occur in labelled ones.
    rows = [(i, prose(40) + (" you idiot moron " if i % 4 == 0 else " ") + prose(40), int(i % 4 == 0)) for i in range(400)]
    unseen = ["dumb", "garbage", "fool", "jerk", "vermin", "filthy", "abschaum", "escoria", "connard"]
    unseen += ["f**k", "sh*t", "Shut up", "go to hell", "I hate you", "verpiss dich", "te odio", "ta gueule"]
    new = [(1000 + i, f"{prose(30)} {word} {prose(30)}") for i, word in enumerate(unseen)] + [(2000 + i, prose(60)) for i in range(50)]
    docs = spark.createDataFrame([(i, text) for i, text, _ in rows] + new, "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows], "doc_id long, toxic int")
    found = {r.doc_id for r in toxicity_scores(docs, labels).where("doc_id >= 1000 and score >= 0.3").collect()}
    assert found == {1000 + i for i in range(len(unseen))}


def test_main_text_keeps_other_columns(spark):
    pages = spark.createDataFrame([(1, "a", "<p>One</p>"), (1, "a", "<p>One</p>"), (2, None, None)], "page_id long, _html string, html string")
    assert sorted(map(str, extract_main_text(pages).collect())) == [
        "Row(page_id=1, _html='a', text='One')"] * 2 + ["Row(page_id=2, _html=None, text='')"]


def test_empty_tables(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    none = docs.where("doc_id < 0")
    labels = none.select("doc_id", F.lit(1).alias("toxic"), F.lit(1).alias("quality"))
    bench = none.select(F.col("doc_id").cast("string").alias("item_id"), "text")
    for result in (drop_exact_duplicates(none), drop_near_duplicates(none), drop_contaminated(none, bench), drop_low_quality(none, labels),
                   drop_repeated_passages(none), license_matches(none), packed_sequences(none, path), encode_documents(none, path),
                   toxicity_scores(none, labels), extract_main_text(none, "text")):
        assert result.count() == 0
