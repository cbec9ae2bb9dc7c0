"""Whole-file failure: a file loads completely or not at all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def may_be_fatal(price_text: Column, banner_text: Column) -> Column:
    """A cheap necessary condition for a line to hold a value that cannot be
    stored, tested on the raw texts before any parsing.

    A price of 10^8 or more after rounding to cents needs at least nine
    characters (99999999.995 has twelve, 100000000 nine) unless it is written
    with an exponent or as infinity, which need an 'e' or an 'i'.  A banner
    outside 32 bits needs at least ten digits.  Padding and underscores only
    make texts longer, so no fatal line is missed.
    """
    return (F.coalesce(F.length(price_text) >= 9, F.lit(False))
            | F.coalesce(price_text.rlike("[eEiI]"), F.lit(False))
            | F.coalesce(F.length(banner_text) >= 10, F.lit(False)))


def failed_files(classified: DataFrame) -> DataFrame:
    """Files holding at least one fatal line (a valid line whose value cannot be
    stored), with the number of such lines and the first one.

    Fatal lines are filtered before the aggregation, so the shuffle carries
    only those few rows.
    """
    return (classified.where(F.col("fatal"))
            .groupBy("bundle", "source_file")
            .agg(F.count(F.lit(1)).alias("fatal_lines"),
                 F.min("line_no").alias("first_fatal_line")))


def without_failed_files(classified: DataFrame, failed: DataFrame) -> DataFrame:
    """Lines of files that did not fail.

    The failed-file list has at most one row per file named in the
    bundle listing, so it is broadcast: the lines are filtered where they are
    read and never shuffled by file (one file can hold a large share of all
    lines).
    """
    return classified.join(F.broadcast(failed.select("source_file")), "source_file", "left_anti")
