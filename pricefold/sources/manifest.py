"""Which archives of a bundle the loader opens, and which member files it reads.

Works on the bundle listing alone (one row per archive member), so archives
are pruned by name before any of them is opened.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from pricefold.config import DEFAULT_ALLOWED_RETAILERS, PRICE_MEMBER, RETAILER_MEMBER

# Shape of a dated top-level folder (the calendar is not checked).
DATE_FOLDER_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Retailer id embedded in an inner archive's name.
ARCHIVE_RETAILER_PATTERN = "comercio-sepa-([0-9]+)"

DECISIONS = ("outside_folder", "ignored", "omitted", "unreadable", "selected")


def _last_segment(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def _depth(path: Column) -> Column:
    return F.size(F.split(path, "/", -1)) - 1


def _first_member(member: Column, name: str) -> Column:
    """Aggregate: the member named exactly `name` with the fewest '/' and then
    the smallest path."""
    candidate = F.when(_last_segment(member) == F.lit(name), F.struct(_depth(member).alias("d"), member.alias("p")))
    return F.min(candidate).getField("p")


def date_folders(entries: DataFrame) -> DataFrame:
    """Per bundle, the greatest top-level folder named like YYYY-MM-DD."""
    path = F.col("entry_path")
    top = F.when(path.contains("/"), F.substring_index(path, "/", 1))
    return (entries.where(top.rlike(DATE_FOLDER_PATTERN))
            .groupBy("bundle").agg(F.max(top).alias("date_folder")))


def archive_selection(entries: DataFrame,
                      allowed: Sequence[int] = DEFAULT_ALLOWED_RETAILERS) -> DataFrame:
    """One row per (bundle, entry_path) with the loader's decision.

    decision is 'outside_folder' (not a direct child of the date folder, or of
    the root when the bundle has none), 'ignored' (not a .zip), 'omitted' (no
    retailer id in the name, or one not allowed), 'unreadable' (corrupt
    archive) or 'selected'.  Selected archives name their first price and
    retailer members; a missing one is null.
    """
    member = F.col("member_path")
    per_entry = (entries.groupBy("bundle", "entry_path").agg(
        F.max(F.coalesce(F.col("status") == F.lit("corrupt"), F.lit(False))).alias("corrupt"),
        _first_member(member, PRICE_MEMBER).alias("price_member"),
        _first_member(member, RETAILER_MEMBER).alias("retailer_member"),
    ))
    path = F.col("entry_path")
    name = _last_segment(path)
    parent = F.when(path.contains("/"),
                    F.expr("substring(entry_path, 1, length(entry_path) - length(substring_index(entry_path, '/', -1)) - 1)")
                    ).otherwise(F.lit(""))
    folder = F.col("date_folder")
    direct = F.when(folder.isNull(), parent == F.lit("")).otherwise(parent == folder)
    id_text = F.regexp_extract(name, ARCHIVE_RETAILER_PATTERN, 1)
    id_value = F.when(id_text != F.lit(""), id_text.try_cast("bigint"))
    decision = (F.when(~direct, F.lit("outside_folder"))
                .when(~name.endswith(".zip"), F.lit("ignored"))
                .when(~F.coalesce(id_value.isin(list(allowed)), F.lit(False)), F.lit("omitted"))
                .when(F.col("corrupt"), F.lit("unreadable"))
                .otherwise(F.lit("selected")))
    selected = decision == F.lit("selected")
    return (per_entry.join(date_folders(entries), "bundle", "left")
            .select(
                "bundle", "entry_path",
                decision.alias("decision"),
                F.when(id_text != F.lit(""), id_text.try_cast("int")).alias("retailer_id"),
                F.when(selected, F.col("price_member")).alias("price_member"),
                F.when(selected, F.col("retailer_member")).alias("retailer_member"),
            ))


def member_source(bundle: Column, entry_path: Column, member: Column) -> Column:
    """The source_file name of a member: bundle/entry_path/member_path."""
    return F.concat_ws("/", bundle, entry_path, member)


def selected_members(selection: DataFrame, kind: str) -> DataFrame:
    """(bundle, source_file) of the chosen price ('productos') or retailer
    ('comercio') member of every selected archive."""
    column = {"productos": "price_member", "comercio": "retailer_member"}[kind]
    return (selection.where((F.col("decision") == F.lit("selected")) & F.col(column).isNotNull())
            .select("bundle", member_source(F.col("bundle"), F.col("entry_path"), F.col(column)).alias("source_file")))
