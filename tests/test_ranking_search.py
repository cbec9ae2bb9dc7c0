"""Distributed ranking and batched search against brute-force versions."""

import decimal
import random
import re

from pyspark.sql import Window, functions as F

from pricefold.operators.joins import frequent_keys, join_splitting_hot_keys
from pricefold.operators.ranking import positions_within_groups


def test_positions_match_row_number_with_a_hot_group(spark):
    rnd = random.Random(7)
    # one group holds most rows, others are small; (g, v, k) is a total order
    rows = [("hot" if rnd.random() < 0.7 else f"g{rnd.randint(0, 20)}", rnd.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, k int")
    order = [F.col("v").desc(), F.col("k").asc()]
    got = positions_within_groups(df, ["g"], order, num_partitions=16)
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(got.collect()) == sorted(want.collect())


def test_positions_without_groups(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("x"))
    got = positions_within_groups(df, [], [F.col("x").asc()], num_partitions=7).collect()
    assert sorted((r.x, r.position) for r in got) == [(i, i + 1) for i in range(500)]


def python_like(text, term):
    """LIKE '%term%' with backslash escapes, as a Python regex."""
    out, i, pattern = [], 0, "%" + term + "%"
    while i < len(pattern):
        c = pattern[i]
        if c == "\\" and i + 1 < len(pattern):
            out.append(re.escape(pattern[i + 1]))
            i += 2
            continue
        out.append(".*" if c == "%" else "." if c == "_" else re.escape(c))
        i += 1
    return re.fullmatch("".join(out), text, re.S) is not None


# Made-up descriptions and search terms, with wildcards, escapes and accents.
DESCRIPTIONS = ["leche entera 1 l", "Leche descremada", "dulce de leche", "50% off yogur", "x_mayor arroz",
                "arroz xamayor", "té verde", "te verde", "a\\b barra", "ab", "", "l", "100% natural_",
                "pan", "x" * 300 + "leche"]
TERMS = ["leche", "Leche", "", "%", "_", "__", "50\\%", "x\\_mayor", "x_mayor", "té", "a\\\\b", "\\a",
         "e%e", "l", "ch", "natural\\_", "zzz", "end\\"]


def test_hot_key_join_equals_plain_join(spark):
    rnd = random.Random(3)
    # made-up requests: one barcode takes about a third of them
    log = spark.createDataFrame([(i, "hot" if rnd.random() < 0.33 else rnd.choice([None, f"b{rnd.randint(0, 40)}"])) for i in range(4000)],
                                "request_id int, barcode string")
    answers = spark.createDataFrame([(f"b{i}", p) for i in range(0, 40, 2) for p in (1, 2)] + [("hot", 1), ("hot", 2), (None, 3)],
                                    "barcode string, position int")
    for share in (0.5, 0.1, 0.001):
        hot = frequent_keys(log, "barcode", share)
        assert len(hot) <= 1 / share and (share > 0.3 or "hot" in hot)
        got = join_splitting_hot_keys(log, answers, "barcode", hot)
        assert sorted(got.collect()) == sorted(log.join(answers, "barcode").collect())
    assert frequent_keys(log.limit(0), "barcode") == []
