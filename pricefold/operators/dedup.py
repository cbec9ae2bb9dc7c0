"""Keeping one row per key: cheapest price, last write wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by `order`.

    row_number() == 1 is planned with a partial WindowGroupLimit before the
    shuffle, so each map task forwards at most one row per key and a hot key
    cannot pile up in one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == F.lit(1)).drop("_rank"))


def cheapest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row with the lowest list_price, then the smallest
    description, then the smallest brand, nulls last (binary string order)."""
    return keep_first(df, keys, [F.col("list_price").asc_nulls_last(),
                                 F.col("description").asc_nulls_last(),
                                 F.col("brand").asc_nulls_last()])


def last_write_wins(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key, the row with the greatest values of `order` (latest write)."""
    return keep_first(df, keys, [F.col(c).desc_nulls_last() for c in order])


def upsert(table: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """`table` with every incoming row in place of the one with its key, or
    added.  `incoming` has one row per key."""
    return table.join(incoming.select(*keys), list(keys), "left_anti").unionByName(incoming)
