"""A folder of snapshot versions that readers see only when complete.

Parquet overwrites are not atomic and two tables (prices and retailers) must
change together.  Each load therefore writes a new version folder

    <store>/versions/<version>/<attempt>/prices/
    <store>/versions/<version>/<attempt>/retailers/
    <store>/versions/<version>/_manifest/     written last, names the attempt

and readers take the greatest version whose manifest exists.  A version is
named after what it loads (arrival time and bundle) and never changes once it
is complete: publishing it again, for example when a stream batch is retried,
leaves it as it is, and a retry after a failure writes to a folder of its own.

Next to the versions, <store>/reports/ has one row per load, of bundles that
could not be read as well.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession, functions as F

from pricefold.operators.dedup import keep_first
from pricefold.plans.ingest import RETAILER_COLUMNS, SNAPSHOT_COLUMNS

MANIFEST = "_manifest"
ROW_GROUP_BYTES = 16 << 20
# Versions whose tables are written at the same time.
VERSIONS_AT_ONCE = 8
PRICE_SCHEMA = ("retailer_id int, banner_id int, barcode string, list_price decimal(10,2), description string, "
                "brand string")
RETAILER_SCHEMA = "retailer_id int, banner_id int, legal_name string, banner_name string, banner_url string"

REPORT_SCHEMA = ("bundle string, landed_at timestamp, unreadable string, archives_with_prices bigint, retailer_rows bigint, "
                 "price_rows bigint, rejected_lines bigint, failed_files bigint, omitted_archives bigint, "
                 "unreadable_archives bigint, failures array<struct<source_file:string,reason:string,line_no:bigint,"
                 "kind:string,fatal_lines:bigint>>, reported_at timestamp")


def is_missing_path(error: Exception) -> bool:
    """Whether a read failed because nothing was written there yet."""
    return "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error)


def version_name(landed_at_micros: int, bundle: str) -> str:
    """Version folder name that sorts in arrival order (landed_at, bundle),
    from the landing instant in microseconds since the epoch (UTC), so it
    does not depend on any time zone setting."""
    instant = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=landed_at_micros)
    safe = re.sub(r"[^A-Za-z0-9._-]", lambda c: f"~{ord(c.group()):x}~", bundle)
    return f"{instant.strftime('%Y%m%dT%H%M%S%f')}_{safe}"


def cluster_by_barcode(prices: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Range-partition prices by barcode and sort each partition, so every
    written file and row group covers a narrow barcode range and Parquet
    min/max statistics let a lookup of a few barcodes skip the rest."""
    keys = ["barcode", "retailer_id", "banner_id"]
    ranged = (prices.repartitionByRange(num_partitions, "barcode") if num_partitions
              else prices.repartitionByRange("barcode"))
    return ranged.sortWithinPartitions(*keys)


def write_for_lookups(prices: DataFrame, folder: str) -> None:
    """Write prices with a Bloom filter on barcode in every row group, so that a
    lookup of barcodes from all over the range reads only row groups that hold
    one; min/max statistics cannot rule those out."""
    (prices.write.option("parquet.bloom.filter.enabled#barcode", "true")
     .option("parquet.block.size", str(ROW_GROUP_BYTES)).parquet(folder))


def publish(spark: SparkSession, store: str, version: str, prices: DataFrame,
            retailers: DataFrame, bundle: str) -> str:
    """Write one complete version, both tables and then the manifest, unless
    it is there already.  Returns the folder of its tables."""
    done = published_versions(spark, store).where(F.col("version") == version).first()
    if done is not None:
        return done["folder"]
    return _complete(spark, store, version, bundle, _write_tables(store, version, prices, retailers))


def publish_in_order(spark: SparkSession, store: str, loads: Sequence[tuple[str, DataFrame, DataFrame, str]]) -> list[str]:
    """Publish versions (version, prices, retailers, bundle) that are not there
    yet, and return their folders.  The tables of several versions are written
    side by side, as each takes a few short jobs; the versions become visible one
    after another, in the given order."""
    write = inheritable_thread_target(spark)(_write_tables)
    with ThreadPoolExecutor(VERSIONS_AT_ONCE) as pool:
        attempts = [pool.submit(write, store, version, prices, retailers) for version, prices, retailers, _ in loads]
        return [_complete(spark, store, version, bundle, attempt.result())
                for (version, _, _, bundle), attempt in zip(loads, attempts)]


def _write_tables(store: str, version: str, prices: DataFrame, retailers: DataFrame) -> str:
    """Write both tables of a version, not visible yet; returns the attempt."""
    attempt = uuid.uuid4().hex[:12]
    folder = f"{store.rstrip('/')}/versions/{version}/{attempt}"
    write_for_lookups(cluster_by_barcode(prices.select(*SNAPSHOT_COLUMNS)), f"{folder}/prices")
    retailers.select(*RETAILER_COLUMNS).coalesce(1).write.parquet(f"{folder}/retailers")
    return attempt


def _complete(spark: SparkSession, store: str, version: str, bundle: str, attempt: str) -> str:
    """Make a written version visible; returns the folder of its tables."""
    home = f"{store.rstrip('/')}/versions/{version}"
    manifest = spark.createDataFrame([(version, bundle, attempt)], "version string, bundle string, attempt string")
    manifest.coalesce(1).write.mode("overwrite").json(f"{home}/{MANIFEST}")
    return f"{home}/{attempt}"


def published_versions(spark: SparkSession, store: str) -> DataFrame:
    """(version, bundle, folder) of every complete version."""
    versions = f"{store.rstrip('/')}/versions"
    try:
        found = spark.read.schema("version string, bundle string, attempt string").json(f"{versions}/*/{MANIFEST}")
    except Exception as exc:
        if is_missing_path(exc):  # no version written yet
            return spark.createDataFrame([], "version string, bundle string, folder string")
        raise
    return found.select("version", "bundle", F.concat_ws("/", F.lit(versions), "version", "attempt").alias("folder"))


def arrived_versions(spark: SparkSession, store: str) -> list[Row]:
    """(bundle, folder) of every complete version in arrival order: landing
    time, then bundle name.  One row per bundle."""
    return published_versions(spark, store).orderBy(F.substring_index("version", "_", 1), "bundle").select("bundle", "folder").collect()


def current_version(spark: SparkSession, store: str) -> Row | None:
    """(bundle, folder) of the newest complete version, or None: the last
    landed, ties to the greatest bundle name."""
    arrival = F.struct(F.substring_index("version", "_", 1), "bundle")
    newest = published_versions(spark, store).agg(F.max_by(F.struct("bundle", "folder"), arrival).alias("newest"))
    return newest.first()["newest"]


def read_current(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame]:
    """(prices, retailers) of the newest complete version."""
    current = current_version(spark, store)
    if current is None:
        raise FileNotFoundError(f"no complete snapshot version under {store}")
    return read_version(spark, current["folder"])


def read_version(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(prices, retailers) in the folder that publish returned."""
    return spark.read.parquet(f"{folder}/prices"), spark.read.parquet(f"{folder}/retailers")


def append_load_report(report: DataFrame, store: str) -> None:
    """Add one row per load to the store's report.  A retried load adds its row
    again; read_load_report keeps the last."""
    report.withColumn("reported_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(
        f"{store.rstrip('/')}/reports")


def read_load_report(spark: SparkSession, store: str) -> DataFrame:
    """The last report of every bundle that was loaded or could not be read.
    An empty store has none."""
    try:
        reports = spark.read.parquet(f"{store.rstrip('/')}/reports")
    except Exception as exc:
        if is_missing_path(exc):
            return spark.createDataFrame([], REPORT_SCHEMA)
        raise
    return keep_first(reports, ["bundle"], [F.col("reported_at").desc()])


def read_history(spark: SparkSession, store: str, table: str = "prices") -> DataFrame:
    """Prices (or retailers) of every complete version side by side, tagged
    with version and bundle.  Versions are read through their folder path, so a half-written
    version (no manifest yet) is never included.  An empty store has no rows."""
    schema = PRICE_SCHEMA if table == "prices" else RETAILER_SCHEMA
    if published_versions(spark, store).isEmpty():
        return spark.createDataFrame([], f"{schema}, version string, bundle string")
    versions = published_versions(spark, store).withColumn("_attempt", F.substring_index("folder", "/", -2)).drop("folder")
    rows = (spark.read.schema(schema).option("basePath", f"{store.rstrip('/')}/versions")
            .parquet(f"{store.rstrip('/')}/versions/*/*/{table}")
            .withColumn("_attempt", F.substring_index(F.substring_index("_metadata.file_path", "/", -4), "/", 2)))
    return rows.join(versions, "_attempt").drop("_attempt")
