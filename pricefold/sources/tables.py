"""Access to the landed feed tables stored as Parquet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

ENTRY_COLUMNS = ("bundle", "landed_at", "entry_path", "member_path", "size_bytes", "status")
PRICE_LINE_COLUMNS = (
    "source_file", "line_no", "bundle", "id_comercio", "id_bandera", "id_sucursal",
    "id_producto", "productos_descripcion", "productos_marca", "productos_precio_lista",
)
RETAILER_LINE_COLUMNS = (
    "source_file", "line_no", "bundle", "id_comercio", "id_bandera", "comercio_razon_social",
    "comercio_bandera_nombre", "comercio_bandera_url", "comercio_cuit",
    "comercio_ultima_actualizacion",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the feed folder: <root>/<name>.parquet."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class FeedTables:
    """The four listings an archive scan hands over for a set of bundles."""

    entries: DataFrame
    price_lines: DataFrame
    retailer_lines: DataFrame
    headers: DataFrame
    # Files that could not be read whole (source_file, bundle, error,
    # error_line), for example invalid UTF-8; None when reading tables.
    read_errors: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "FeedTables":
        return cls(
            entries=read_table(spark, root, "bundle_entries"),
            price_lines=read_table(spark, root, "price_lines"),
            retailer_lines=read_table(spark, root, "retailer_lines"),
            headers=read_table(spark, root, "file_headers"),
        )

    def only_bundles(self, bundles: list[str]) -> "FeedTables":
        """Restrict every table to a few bundles (an IN filter on a literal
        list, pushed to the Parquet scans)."""
        cond = F.col("bundle").isin(list(bundles))
        return FeedTables(
            entries=self.entries.where(cond),
            price_lines=self.price_lines.where(cond),
            retailer_lines=self.retailer_lines.where(cond),
            headers=self.headers.where(cond),
            read_errors=None if self.read_errors is None else self.read_errors.where(cond),
        )

    def only_bundle(self, bundle: str) -> "FeedTables":
        """Restrict every table to one bundle.  The equality on a literal
        reaches the Parquet scans as a pushed filter, so row groups and (with a
        bundle-partitioned layout) whole folders of other bundles are skipped."""
        cond = F.col("bundle") == F.lit(bundle)
        return FeedTables(
            entries=self.entries.where(cond),
            price_lines=self.price_lines.where(cond),
            retailer_lines=self.retailer_lines.where(cond),
            headers=self.headers.where(cond),
            read_errors=None if self.read_errors is None else self.read_errors.where(cond),
        )


def bundle_arrivals(entries: DataFrame) -> DataFrame:
    """One row per bundle with its landing time, and its arrival order
    (landed_at, then bundle name).  The listing has one row per member, so the
    result is tiny."""
    return entries.groupBy("bundle").agg(F.min("landed_at").alias("landed_at"))


def latest_bundle(entries: DataFrame) -> str | None:
    """Name of the last landed bundle (greatest landed_at, ties to the greatest
    name), or None when nothing has landed.

    Runs one small aggregation over the bundle listing and returns a single
    value, so later scans can filter on it as a literal.
    """
    row = (bundle_arrivals(entries)
           .agg(F.max(F.struct("landed_at", "bundle")).alias("last"))
           .first())
    if row is None or row["last"] is None:
        return None
    return row["last"]["bundle"]
