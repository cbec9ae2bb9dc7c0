"""Opening bundles that arrive as table rows: name, landing time and the bytes
of a ZIP of per-retailer ZIPs.

Opening happens in two steps, so that the retailers of one large bundle are
parsed by many tasks:

1. each bundle is taken apart into its inner archives, which are stored once
   as a table, and
2. each inner archive is read by a task of its own.

A bundle counts as readable only when every entry can be extracted intact, an
inner archive only when every member can.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pricefold.config import DEFAULT_ALLOWED_RETAILERS, PRICE_MEMBER, RETAILER_MEMBER
from pricefold.session import ship_package, stage_table
from pricefold.sources.bundles import (BATCH_ROWS, RECORD_SCHEMA, UNREADABLE, archive_records, feed_tables_from_scan,
                                       open_zip, read_through, record_batch, scanned_entries)
from pricefold.sources.manifest import archive_selection
from pricefold.sources.tables import FeedTables

BUNDLE_FILE_SCHEMA = "bundle string, landed_at timestamp, content binary"
_ENTRY_SCHEMA = "bundle string, landed bigint, entry_path string, size_bytes bigint, archive binary, status string"
_ENTRY_ARROW = pa.schema([("bundle", pa.string()), ("landed", pa.int64()), ("entry_path", pa.string()),
                          ("size_bytes", pa.int64()), ("archive", pa.binary()), ("status", pa.string())])


def _entry_row(*values) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(_ENTRY_ARROW.names, values))], schema=_ENTRY_ARROW)


def _take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per bundle (entry_path null), with a status when the bundle is
    unreadable, and one row per entry of a readable one."""
    for batch in batches:
        for bundle, landed, content in zip(batch.column("bundle").to_pylist(), batch.column("landed").to_pylist(),
                                           batch.column("content")):
            try:
                with open_zip(io.BytesIO(content.as_buffer())) as outer:
                    entries = [info for info in outer.infolist() if not info.is_dir()]
                    for info in entries:
                        read_through(outer, info)
                    yield _entry_row(bundle, landed, None, None, None, None)
                    for info in entries:
                        archive = outer.read(info) if info.filename.endswith(".zip") else None
                        yield _entry_row(bundle, landed, info.filename, info.file_size, archive, None)
            except UNREADABLE as exc:
                yield _entry_row(bundle, landed, None, None, None, f"unreadable_bundle: {exc}"[:200])


def _loaded_member(path: str) -> bool:
    return path.rsplit("/", 1)[-1] in (PRICE_MEMBER, RETAILER_MEMBER)


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        for bundle, entry, archive in zip(batch.column("bundle").to_pylist(), batch.column("entry_path").to_pylist(),
                                          batch.column("archive")):
            rows: list[tuple] = []
            try:
                for record in archive_records(bundle, entry, io.BytesIO(archive.as_buffer()), wanted=_loaded_member):
                    rows.append(record)
                    if len(rows) >= BATCH_ROWS:
                        yield record_batch(rows)
                        rows.clear()
            except UNREADABLE as exc:
                rows.append((bundle, entry, None, None, 0, None, f"corrupt: {exc}"[:200]))
            if rows:
                yield record_batch(rows)


@dataclass(frozen=True)
class OpenedBundles:
    """Bundles taken apart: `listing` has one row per bundle (entry_path null,
    status set when it is unreadable) and one per entry of a readable bundle;
    `records` has the lines of the archives that the load opens."""

    listing: DataFrame
    records: DataFrame
    allowed: Sequence[int]

    @cached_property
    def bundles(self) -> DataFrame:
        """One row per bundle: bundle, landed_at, status (null when readable)."""
        return self.listing.where(F.col("entry_path").isNull()).select("bundle", "landed_at", "status")

    @cached_property
    def entries(self) -> DataFrame:
        """One row per entry of every readable bundle."""
        return self.listing.where(F.col("entry_path").isNotNull())

    @cached_property
    def tables(self) -> FeedTables:
        """The feed tables of the readable bundles, ready for BundleLoad."""
        return feed_tables_from_scan(self.entries, self.records)

    @cached_property
    def report(self) -> DataFrame:
        """Per bundle: readable or not, its archives found, opened, omitted and
        unreadable, and the member files read, in binary order."""
        entries = scanned_entries(self.entries, stage_table(self.records, "scanned-records"))
        decision = F.col("decision")
        members = F.filter(F.array("price_member", "retailer_member"), lambda m: m.isNotNull())
        archives = (archive_selection(entries, self.allowed)
                    .where(decision.isin("omitted", "unreadable", "selected"))
                    .groupBy("bundle").agg(
                        F.count(F.lit(1)).alias("archives_found"),
                        *[F.count_if(decision == F.lit(d)).alias(f"archives_{name}") for name, d in
                          (("opened", "selected"), ("omitted", "omitted"), ("unreadable", "unreadable"))],
                        F.array_sort(F.flatten(F.collect_list(F.transform(
                            members, lambda m: F.concat_ws("/", "entry_path", m))))).alias("members_read")))
        counts = ("archives_found", "archives_opened", "archives_omitted", "archives_unreadable")
        return self.bundles.join(archives, "bundle", "left").select(
            "bundle", F.col("status").isNull().alias("readable"),
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
            F.coalesce("members_read", F.array().cast("array<string>")).alias("members_read"))


def open_bundles(files: DataFrame, allowed: Sequence[int] = DEFAULT_ALLOWED_RETAILERS) -> OpenedBundles:
    """Open every bundle in `files` (bundle, landed_at, content).

    A null content is an unreadable bundle.  Each bundle must fit in one binary
    value (2 GiB); larger ones are scanned from their files by sources.bundles.
    """
    spark = files.sparkSession
    ship_package(spark)
    tasks = spark.sparkContext.defaultParallelism
    contents = files.select("bundle", F.unix_micros("landed_at").alias("landed"),
                            F.coalesce("content", F.lit(b"")).alias("content"))
    entries = contents.repartition(tasks, "bundle").mapInArrow(_take_apart, _ENTRY_SCHEMA)
    opened = stage_table(entries.withColumn("landed_at", F.timestamp_micros("landed")).drop("landed"), "opened-bundles")
    listing = opened.drop("archive")
    chosen = archive_selection(
        listing.where(F.col("entry_path").isNotNull()).withColumn("member_path", F.lit(None).cast("string")), allowed
    ).where(F.col("decision") == F.lit("selected")).select("bundle", "entry_path")
    archives = opened.select("bundle", "entry_path", "archive").join(chosen, ["bundle", "entry_path"])
    records = archives.repartition(tasks, "bundle", "entry_path").mapInArrow(_read_archives, RECORD_SCHEMA)
    return OpenedBundles(listing, records, tuple(allowed))
