"""Barcodes that were probably meant by a text that matches none.

Two texts that differ by one slip have a text in common once up to one
character is left out of each.  Every text therefore sends hashes of those
shorter texts, an equi-join brings together the few that may be close, and an
exact comparison decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from pricefold.functions.text import strip_blank


def without_zeros(text: str) -> Column:
    """The text without leading zeros."""
    return F.ltrim(F.col(text), F.lit("0"))


def _with_keys(texts: DataFrame, column: str) -> DataFrame:
    """One row per text and hash under which a close text can be found."""
    shorter = F.expr(f"""transform(sequence(1, greatest(char_length({column}), 1)),
        i -> xxhash64(concat(substr({column}, 1, i - 1), substr({column}, i + 1))))""")
    own = F.array(F.xxhash64(column), F.xxhash64(F.lit("code"), without_zeros(column)))
    return texts.select(column, F.explode(F.array_distinct(F.concat(own, shorter))).alias("key"))


def is_one_slip(text: str, other: str) -> Column:
    """Whether one character added, removed or replaced, or two neighbours
    swapped, turns one column's text into the other's."""
    swapped = F.expr(f"""char_length({text}) = char_length({other}) AND char_length({text}) > 1 AND exists(
        sequence(1, greatest(char_length({text}) - 1, 1)),
        i -> concat(substr({text}, 1, i - 1), substr({text}, i + 1, 1), substr({text}, i, 1), substr({text}, i + 2)) = {other})""")
    return (F.levenshtein(text, other, 1) == 1) | swapped


def suggest_barcodes(missing: DataFrame, barcodes: DataFrame) -> DataFrame:
    """For each barcode text of the `missing` requests, the `barcodes` it
    probably meant: 'same_code' if both are equal without leading zeros, else
    'one_slip'.  White space around a text is ignored, blank texts get nothing."""
    asked = (missing.groupBy("barcode").agg(F.count_distinct("request_id").alias("n_requests"))
             .withColumn("typed", strip_blank("barcode")).where("typed <> ''"))
    known = barcodes.select(F.col("barcode").alias("suggested_barcode")).distinct()
    pairs = (_with_keys(asked.select("typed").distinct(), "typed").join(_with_keys(known, "suggested_barcode"), "key")
             .select("typed", "suggested_barcode").distinct())
    reason = (F.when(without_zeros("typed") == without_zeros("suggested_barcode"), "same_code")
              .when(is_one_slip("typed", "suggested_barcode"), "one_slip"))
    close = pairs.withColumn("reason", reason).where("reason is not null")
    return asked.join(close, "typed").select("barcode", "suggested_barcode", "reason", "n_requests")
