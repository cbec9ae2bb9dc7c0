"""Scanning landed bundles: a ZIP of per-retailer ZIPs of delimited files.

Spark's file sources cannot look inside nested archives, and a whole bundle
in one binary value is limited to 2 GiB and one task.  The scan is therefore
two Spark jobs over small listings:

1. list the bundle files (paths only) and, one task per bundle, read each
   outer archive's central directory into a listing row per entry;
2. prune the listing by name (date folder, '.zip', retailer allowlist) in
   Spark, before any inner archive is opened, then spread the surviving
   archives over tasks; each task opens its archive from shared storage
   (spooled to task-local disk when it is large, since seeking inside a
   compressed member re-inflates it) and streams every member's records
   as bounded Arrow batches.

An unreadable inner archive becomes one 'corrupt' row and the others go on.
"""

from __future__ import annotations

import csv
import io
import lzma
import shutil
import struct
import sys
import tempfile
import zipfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from pricefold.config import DEFAULT_ALLOWED_RETAILERS
from pricefold.session import ship_package, stage_table
from pricefold.sources.delimited import _open_binary, arrow_uri, bind_by_header, delimited_records, spread_by_size
from pricefold.sources.manifest import archive_selection
from pricefold.sources.tables import FeedTables

LISTING_SCHEMA = ("bundle string, bundle_path string, entry_path string, member_path string, "
                  "size_bytes bigint, status string")
RECORD_SCHEMA = ("bundle string, entry_path string, member_path string, source_file string, "
                 "line_no bigint, fields array<string>, error string")
# Inner archives larger than this are copied to task-local disk before reading.
SPOOL_BYTES = 64 << 20
BATCH_ROWS = 8192
# What opening or reading an archive raises when it is no ZIP, cut short,
# damaged, encrypted (RuntimeError) or compressed by an unknown method.
UNREADABLE = (OSError, zipfile.BadZipFile, EOFError, zlib.error, lzma.LZMAError, struct.error, RuntimeError,
              NotImplementedError)


def _bundle_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def _open_seekable(path: str):
    if path.startswith("file:"):
        return _open_binary(path)
    from pyarrow import fs
    filesystem, inner = fs.FileSystem.from_uri(arrow_uri(path))
    return filesystem.open_input_file(inner)


def _list_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for batch in batches:
        for path in batch.column("path").to_pylist():
            bundle = _bundle_name(path)
            try:
                with _open_seekable(path) as raw, open_zip(raw) as outer:
                    for info in outer.infolist():
                        if not info.is_dir():
                            rows.append((bundle, path, info.filename, None, info.file_size, None))
            except UNREADABLE as exc:
                rows.append((bundle, path, "", None, 0, f"unreadable_bundle: {exc}"[:200]))
    yield pa.RecordBatch.from_pylist(
        [dict(zip(["bundle", "bundle_path", "entry_path", "member_path", "size_bytes", "status"], r)) for r in rows],
        schema=pa.schema([("bundle", pa.string()), ("bundle_path", pa.string()), ("entry_path", pa.string()),
                          ("member_path", pa.string()), ("size_bytes", pa.int64()), ("status", pa.string())]))


def list_bundle_entries(spark: SparkSession, landing: str, glob: str = "*.zip") -> DataFrame:
    """One row per entry of every bundle under `landing` (central directories
    only; nothing is decompressed), with the bundle file's modification time
    as landed_at."""
    ship_package(spark)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(landing).select("path", "modificationTime"))
    listed = files.select("path").repartition(spark.sparkContext.defaultParallelism, "path").mapInArrow(
        _list_bundles, LISTING_SCHEMA)
    return listed.join(files.select(F.col("path").alias("bundle_path"),
                                    F.col("modificationTime").alias("landed_at")), "bundle_path")


def candidate_archives(listing: DataFrame, allowed: Sequence[int] = DEFAULT_ALLOWED_RETAILERS) -> DataFrame:
    """Entries the loader would open, decided by their names alone (see
    sources.manifest.archive_selection)."""
    entries = listing.where(F.col("status").isNull())
    chosen = archive_selection(entries, allowed).where(F.col("decision") == F.lit("selected")).select(
        "bundle", "entry_path")
    return entries.join(chosen, ["bundle", "entry_path"]).select("bundle", "bundle_path", "entry_path", "size_bytes")


def _spooled(outer: zipfile.ZipFile, entry: str, size: int):
    """A seekable file object for an inner archive: in memory when small,
    otherwise copied to task-local scratch disk."""
    if size <= SPOOL_BYTES:
        return io.BytesIO(outer.read(entry))
    spool = tempfile.TemporaryFile()
    with outer.open(entry) as src:
        shutil.copyfileobj(src, spool, 1 << 20)
    spool.seek(0)
    return spool


_RECORD_ARROW = pa.schema([("bundle", pa.string()), ("entry_path", pa.string()), ("member_path", pa.string()),
                           ("source_file", pa.string()), ("line_no", pa.int64()),
                           ("fields", pa.list_(pa.string())), ("error", pa.string())])


def record_batch(rows: list[tuple]) -> pa.RecordBatch:
    """Rows of RECORD_SCHEMA as one Arrow batch."""
    columns = zip(*rows) if rows else [()] * len(_RECORD_ARROW)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _RECORD_ARROW.types)], schema=_RECORD_ARROW)


def archive_records(bundle: str, entry: str, archive, sep: str = "|",
                    wanted: Callable[[str], bool] = lambda member: True) -> Iterator[tuple]:
    """Rows of RECORD_SCHEMA for the wanted members of one inner archive.

    Every member is first read to its end, wanted or not, so an archive that
    cannot be extracted whole raises (see UNREADABLE) before any row comes
    out.  Each member gives a row with line_no 0 that names it, then its
    records.
    """
    with open_zip(archive) as inner:
        members = [info for info in inner.infolist() if not info.is_dir()]
        for info in members:
            read_through(inner, info)
        for info in members:
            if wanted(info.filename):
                source = f"{bundle}/{entry}/{info.filename}"
                yield (bundle, entry, info.filename, source, 0, None, None)
                with inner.open(info) as member:
                    for _, line_no, fields, error in delimited_records(source, member, sep):
                        yield (bundle, entry, info.filename, source, line_no, fields, error)


def open_zip(file) -> zipfile.ZipFile:
    """Open a ZIP that begins where its file begins.

    A bundle cut short can end with the directory of one of its inner
    archives, which would pass for the bundle's own; its entries then begin
    later in the file, and it is refused as damaged.
    """
    archive = zipfile.ZipFile(file)
    if min((info.header_offset for info in archive.infolist()), default=archive.start_dir) != 0:
        archive.close()
        raise zipfile.BadZipFile("File is cut short")
    return archive


def read_through(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> None:
    """Extract an entry without keeping it; its checksum is verified at the end."""
    with archive.open(info) as member:
        while member.read(1 << 20):
            pass


def _scan_archives(sep: str):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        rows = []
        # A bundle's directory names all its archives, so a task reads it once.
        bundles: dict[str, zipfile.ZipFile] = {}
        with ExitStack() as opened:
            for batch in batches:
                for item in batch.to_pylist():
                    bundle, entry, path = item["bundle"], item["entry_path"], item["bundle_path"]
                    try:
                        if path not in bundles:
                            bundles[path] = opened.enter_context(open_zip(opened.enter_context(_open_seekable(path))))
                        with _spooled(bundles[path], entry, item["size_bytes"] or 0) as inner_file:
                            for record in archive_records(bundle, entry, inner_file, sep):
                                rows.append(record)
                                if len(rows) >= BATCH_ROWS:
                                    yield record_batch(rows)
                                    rows.clear()
                    except UNREADABLE as exc:
                        rows.append((bundle, entry, None, None, 0, None, f"corrupt: {exc}"[:200]))
        if rows:
            yield record_batch(rows)

    return scan


def scan_archives(archives: DataFrame, sep: str = "|", num_partitions: int | None = None) -> DataFrame:
    """Records of every member of every archive in `archives` (bundle,
    bundle_path, entry_path, size_bytes).  Archives are dealt out to tasks
    in descending size, so retailers are read in parallel and the largest
    archives land in different tasks."""
    spark = archives.sparkSession
    ship_package(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = archives.withColumn("path", F.concat_ws("/", "bundle_path", "entry_path"))
    return (spread_by_size(keyed, "size_bytes", n).drop("path")
            .mapInArrow(_scan_archives(sep), RECORD_SCHEMA))


def scan_bundles(spark: SparkSession, landing: str, allowed: Sequence[int] = DEFAULT_ALLOWED_RETAILERS,
                 glob: str = "*.zip") -> DataFrame:
    """Every member record of the archives the loader opens, for all bundles
    under `landing`."""
    records = scan_archives(candidate_archives(list_bundle_entries(spark, landing, glob), allowed))
    return records.where((F.col("line_no") > F.lit(0)) | F.col("error").isNotNull())


def scanned_entries(listing: DataFrame, records: DataFrame) -> DataFrame:
    """The bundle listing with the members of every opened archive (from
    list_bundle_entries and scan_archives); an archive that could not be opened
    is marked corrupt."""
    arrivals = listing.groupBy("bundle").agg(F.first("landed_at").alias("landed_at"))
    opened = records.where(F.col("member_path").isNotNull()).select(
        "bundle", "entry_path", "member_path").distinct()
    corrupt = records.where(F.col("member_path").isNull()).select("bundle", "entry_path").distinct()
    plain = listing.where(F.col("status").isNull()).select("bundle", "entry_path", "size_bytes")
    member_rows = opened.join(plain, ["bundle", "entry_path"]).select(
        "bundle", "entry_path", "member_path", "size_bytes", F.lit("ok").alias("status"))
    corrupt_rows = corrupt.join(plain, ["bundle", "entry_path"]).select(
        "bundle", "entry_path", F.lit(None).cast("string").alias("member_path"), "size_bytes",
        F.lit("corrupt").alias("status"))
    unopened = plain.join(opened.select("bundle", "entry_path").distinct(), ["bundle", "entry_path"], "left_anti") \
        .join(corrupt, ["bundle", "entry_path"], "left_anti").select(
            "bundle", "entry_path", F.lit(None).cast("string").alias("member_path"), "size_bytes",
            F.lit(None).cast("string").alias("status"))
    return (member_rows.unionByName(corrupt_rows).unionByName(unopened)
            .join(arrivals, "bundle")
            .select("bundle", "landed_at", "entry_path", "member_path", "size_bytes", "status"))


def feed_tables_from_scan(listing: DataFrame, records: DataFrame) -> FeedTables:
    """The four feed tables from a bundle scan, ready for BundleLoad.

    listing: list_bundle_entries output with a landed_at column; records:
    scan_archives output.  Each member's first record is its header; its other
    records become lines bound by that header's names, which is how the tables
    of a landed feed look.  Empty lines are skipped.  The scan runs once, and
    so does the binding: records and tables are staged.  The few records that
    describe files (names, headers and errors) are stored apart from the lines,
    and lines by the kind of their file, so that each is read only where needed.
    """
    kind = (F.when(F.substring_index("member_path", "/", -1) == F.lit("productos.csv"), F.lit("productos"))
            .when(F.substring_index("member_path", "/", -1) == F.lit("comercio.csv"), F.lit("comercio"))
            .otherwise(F.lit("otros")))
    describes = (F.col("line_no") <= F.lit(1)) | F.col("error").isNotNull()
    records = stage_table(records.withColumn("part", F.when(describes, F.lit("files")).otherwise(kind)),
                          "scanned-records", partition_by=["part"])
    described = records.where(F.col("part") == F.lit("files"))
    entries = scanned_entries(stage_table(listing, "scanned-listing"), described)
    filled = F.col("member_path").isNotNull() & F.col("error").isNull() & (F.size("fields") > 0)
    files = described.where(filled)
    headers = (files.where(F.col("line_no") == F.lit(1))
               .select("source_file", "bundle", kind.alias("kind"),
                       F.array_join("fields", "|").alias("header")))
    price_columns = ("id_comercio", "id_bandera", "id_sucursal", "id_producto", "productos_descripcion",
                     "productos_marca", "productos_precio_lista")
    retailer_columns = ("id_comercio", "id_bandera", "comercio_razon_social", "comercio_bandera_nombre",
                        "comercio_bandera_url", "comercio_cuit", "comercio_ultima_actualizacion")
    price_lines, retailer_lines = (
        bind_by_header(records.where((F.col("part") == F.lit(name)) & filled), columns,
                       headers=files.where(kind == F.lit(name)), keep=["bundle"])
        for name, columns in (("productos", price_columns), ("comercio", retailer_columns)))
    read_errors = (described.where(F.col("member_path").isNotNull() & F.col("error").isNotNull())
                   .groupBy("bundle", "source_file")
                   .agg(F.min("line_no").alias("error_line"), F.first("error").alias("error")))
    tables = {"entries": entries, "price_lines": price_lines, "retailer_lines": retailer_lines, "headers": headers,
              "read_errors": read_errors}
    return FeedTables(**{name: stage_table(table, f"scanned-{name}") for name, table in tables.items()})
