"""Joins of logs in which a few keys draw a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

HOT_SHARE = 0.001


def frequent_keys(log: DataFrame, key: str, hot_share: float = HOT_SHARE) -> list:
    """Keys of at least `hot_share` of the rows, found in one pass, with possibly
    some others: 1 / hot_share in all at most."""
    return [k for k in log.stat.freqItems([key], hot_share).first()[0] or [] if k is not None]


def join_splitting_hot_keys(log: DataFrame, answers: DataFrame, key: str, hot: list) -> DataFrame:
    """Inner join of `log` with `answers` on `key`, whatever the share of the
    keys in `hot` (see frequent_keys).

    The answers of hot keys are broadcast, so that the log's rows under them stay
    where they are; all other keys are joined by shuffling.  `answers` must have
    few rows per key, as the broadcast takes up to len(hot) times as many.
    """
    if not hot:
        return log.join(answers, key)
    is_hot = F.col(key).isin(hot)
    return log.where(~is_hot).join(answers.where(~is_hot), key).unionByName(
        log.where(is_hot).join(F.broadcast(answers.where(is_hot)), key))
