"""Loading bundles: from archive listings and raw lines to a price snapshot,
a retailer dimension and the load report.

A `BundleLoad` holds the lazily built DataFrames of one load.  Nothing is
computed until a result is read or written; each result is one Spark plan
that scans only the columns and bundles it needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, functions as F

from pricefold.config import DEFAULT_ALLOWED_RETAILERS, REJECT_REASONS
from pricefold.operators.dedup import last_write_wins
from pricefold.operators.quarantine import failed_files, may_be_fatal, without_failed_files
from pricefold.operators.validation import bind_price_lines, classify_prices, classify_retailers
from pricefold.session import stage_table
from pricefold.sources.headers import price_header_bindings
from pricefold.sources.manifest import archive_selection, selected_members
from pricefold.sources.tables import FeedTables

SNAPSHOT_COLUMNS = ("retailer_id", "banner_id", "barcode", "list_price", "description", "brand")
RETAILER_COLUMNS = ("retailer_id", "banner_id", "legal_name", "banner_name", "banner_url")
PRICE_KEY = ("bundle", "retailer_id", "banner_id", "barcode")


class BundleLoad:
    """The load of every bundle present in `tables` (restrict the tables with
    FeedTables.only_bundle to load one)."""

    def __init__(self, tables: FeedTables, allowed: Sequence[int] = DEFAULT_ALLOWED_RETAILERS):
        self.tables = tables
        self.allowed = tuple(allowed)

    # -- archives and files -------------------------------------------------
    @cached_property
    def selection(self) -> DataFrame:
        """Decision per listed entry (see sources.manifest.archive_selection)."""
        return archive_selection(self.tables.entries, self.allowed)

    @cached_property
    def bindings(self) -> DataFrame:
        """How each price file's header binds the canonical columns."""
        return price_header_bindings(self.tables.headers)

    @cached_property
    def price_files(self) -> DataFrame:
        """Every selected price member: bundle, source_file, yields_rows."""
        members = selected_members(self.selection, "productos")
        yields = self.bindings.select("source_file", "yields_rows")
        return (members.join(yields, "source_file", "left")
                .select("bundle", "source_file",
                        F.coalesce("yields_rows", F.lit(False)).alias("yields_rows")))

    # -- price lines --------------------------------------------------------
    @cached_property
    def file_bindings(self) -> DataFrame:
        """Header bindings of the selected price files that yield rows."""
        files = self.price_files.where("yields_rows").select("source_file")
        return self.bindings.join(files, "source_file", "left_semi")

    @cached_property
    def classified(self) -> DataFrame:
        """Lines of selected price files that yield rows, each with its
        reject_reason, fatal flag and typed values."""
        return classify_prices(bind_price_lines(self.tables.price_lines, self.file_bindings), self.allowed)

    @cached_property
    def failure_reasons(self) -> DataFrame:
        """Selected price files that fail whole, with the reason:
        'unstorable_value' (a valid line holds a value that cannot be stored)
        or the read error ('invalid_utf8', ...) of a file that could not be
        read whole.  Only lines whose raw texts could hold an unstorable
        value are classified for this pass."""
        lines = self.tables.price_lines.where(
            may_be_fatal(F.col("productos_precio_lista"), F.col("id_bandera")))
        return self._failures_among(classify_prices(bind_price_lines(lines, self.file_bindings), self.allowed))

    def _failures_among(self, classified: DataFrame) -> DataFrame:
        by_value = failed_files(classified).withColumn("reason", F.lit("unstorable_value"))
        return self._with_unread(by_value, self.price_files)

    def stage_lines(self) -> None:
        """Read the price lines once and store the classified ones, for the
        results that need no raw texts.

        Lines arrive file by file, and those of the selected files may lie close
        together.  They are dealt out by barcode before the rules run, so that no
        task has to check most of them, and lines of one product meet early."""
        lines = bind_price_lines(self.tables.price_lines, self.file_bindings)
        unnamed = F.coalesce("id_producto", F.lit("")) == F.lit("")
        dealt = lines.repartition("id_producto", F.when(unnamed, F.col("line_no")))
        self.classified = stage_table(classify_prices(dealt, self.allowed).select(
            "bundle", "source_file", "line_no", "reject_reason", "fatal", *SNAPSHOT_COLUMNS), "classified-lines")
        self.failure_reasons = stage_table(self._failures_among(self.classified), "failure-reasons")

    def _with_unread(self, by_value: DataFrame, files: DataFrame) -> DataFrame:
        """Files that fail by value, and those of `files` not readable whole.  A
        file that does both counts as failing by value."""
        if self.tables.read_errors is None:
            return by_value
        unread = (self.tables.read_errors.join(files.select("source_file"), "source_file", "left_semi")
                  .select("bundle", "source_file", F.lit(0).cast("bigint").alias("fatal_lines"),
                          F.col("error_line").cast("bigint").alias("first_fatal_line"),
                          F.col("error").alias("reason")))
        # Taking the first of both kinds reads the lines behind by_value once.
        failure = F.struct(F.col("fatal_lines") == F.lit(0), "fatal_lines", "first_fatal_line", "reason")
        return (by_value.unionByName(unread).groupBy("bundle", "source_file").agg(F.min(failure).alias("first"))
                .select("bundle", "source_file", "first.fatal_lines", "first.first_fatal_line", "first.reason"))

    @cached_property
    def failed(self) -> DataFrame:
        """Selected price files that fail whole (see failure_reasons)."""
        return self.failure_reasons.drop("reason")

    @cached_property
    def counted(self) -> DataFrame:
        """Classified lines of files that did not fail: each is valid or
        rejected for exactly one reason."""
        return without_failed_files(self.classified, self.failed)

    @cached_property
    def staged(self) -> DataFrame:
        """Typed valid lines before dedup, repeated lines kept."""
        return (self.counted.where(F.col("reject_reason").isNull())
                .select("bundle", "source_file", "line_no", *SNAPSHOT_COLUMNS))

    @cached_property
    def keyed(self) -> DataFrame:
        """Lines gathered by the key of the snapshot: its columns from the
        cheapest line (ties: smallest description, then brand, nulls last) and
        the number of `lines`.  All rejected lines of a bundle count under a
        null key, so prices, rejects and dedup counts come from one pass."""
        valid = F.col("reject_reason").isNull()
        order = [F.col("list_price"), F.col("description"), F.col("brand").isNull().alias("unbranded"), F.col("brand")]
        keys = [F.when(valid, F.col(k)).alias(k) for k in PRICE_KEY[1:]]
        return (self.counted.groupBy("bundle", *keys)
                .agg(F.min(F.when(valid, F.struct(*order))).alias("first"), F.count(F.lit(1)).alias("lines"))
                .select(*PRICE_KEY, *[F.col(f"first.{c}") for c in SNAPSHOT_COLUMNS if c not in PRICE_KEY], "lines"))

    @cached_property
    def prices(self) -> DataFrame:
        """The price snapshot: one row per bundle, retailer, banner and barcode."""
        return self.keyed.where("barcode is not null").select("bundle", *SNAPSHOT_COLUMNS)

    # -- retailer lines -----------------------------------------------------
    @cached_property
    def retailer_lines(self) -> DataFrame:
        """Lines of the selected retailer members, with kept, retailer_id and
        banner_id."""
        files = selected_members(self.selection, "comercio").select("source_file")
        lines = self.tables.retailer_lines.join(files, "source_file", "left_semi")
        return classify_retailers(lines, self.allowed)

    @cached_property
    def retailer_failures(self) -> DataFrame:
        """Selected retailer files that fail whole, with the reason (see
        failure_reasons)."""
        by_value = failed_files(self.retailer_lines).withColumn("reason", F.lit("unstorable_value"))
        return self._with_unread(by_value, selected_members(self.selection, "comercio"))

    @cached_property
    def retailer_rows(self) -> DataFrame:
        """Kept lines of retailer files that did not fail, under the
        dimension's column names."""
        return without_failed_files(self.retailer_lines.where("kept"), self.retailer_failures).select(
            "bundle", "source_file", "line_no", "retailer_id", "banner_id",
            F.col("comercio_razon_social").alias("legal_name"),
            F.col("comercio_bandera_nombre").alias("banner_name"),
            F.col("comercio_bandera_url").alias("banner_url"))

    @cached_property
    def retailers(self) -> DataFrame:
        """Retailer dimension per bundle: last write wins per (retailer,
        banner), by (source_file, line_no); names copied exactly."""
        return last_write_wins(self.retailer_rows, ["bundle", "retailer_id", "banner_id"],
                               ["source_file", "line_no"]).select("bundle", *RETAILER_COLUMNS)

    # -- reports ------------------------------------------------------------
    @cached_property
    def reject_report(self) -> DataFrame:
        """Per selected price file: failed flag, lines read, lines valid and one
        count per reject reason, zeros included."""
        reason = F.col("reject_reason")
        counts = self.counted.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("lines_read"),
            F.count_if(reason.isNull()).alias("lines_valid"),
            *[F.count_if(reason == F.lit(r)).alias(r) for r in REJECT_REASONS])
        failed = self.failed.select("source_file", F.lit(True).alias("failed"))
        measures = ["lines_read", "lines_valid", *REJECT_REASONS]
        return (self.price_files.join(failed, "source_file", "left")
                .join(counts, "source_file", "left")
                .select("bundle", "source_file",
                        F.coalesce("failed", F.lit(False)).alias("failed"),
                        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures]))

    @cached_property
    def reject_counts_long(self) -> DataFrame:
        """The reject report unpivoted: one row per file and reason."""
        return self.reject_report.unpivot(
            ["bundle", "source_file"], list(REJECT_REASONS), "reject_reason", "n_lines")

    @cached_property
    def summary(self) -> DataFrame:
        """One closing line per bundle."""
        sel = self.selection
        decisions = sel.groupBy("bundle").agg(
            F.count_if((F.col("decision") == F.lit("selected")) & F.col("price_member").isNotNull())
            .alias("archives_with_prices"),
            F.count_if(F.col("decision") == F.lit("omitted")).alias("omitted_archives"),
            F.count_if(F.col("decision") == F.lit("unreadable")).alias("unreadable_archives"))
        retailers = self.retailers.groupBy("bundle").agg(F.count(F.lit(1)).alias("retailer_rows"))
        prices = self.keyed.groupBy("bundle").agg(
            F.count("barcode").alias("price_rows"),
            F.sum(F.when(F.col("barcode").isNull(), F.col("lines"))).alias("rejected_lines"))
        failed = self.failed.groupBy("bundle").agg(F.count(F.lit(1)).alias("failed_files"))
        out = decisions
        for part in (retailers, prices, failed):
            out = out.join(part, "bundle", "left")
        cols = ["archives_with_prices", "retailer_rows", "price_rows", "rejected_lines",
                "failed_files", "omitted_archives", "unreadable_archives"]
        return out.select("bundle", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])

    @cached_property
    def failures(self) -> DataFrame:
        """Per bundle, the price and retailer files that failed whole, each
        with its kind, the reason, the line where it failed first and the
        number of lines that make it fail."""
        files = self.failure_reasons.withColumn("kind", F.lit("productos")).unionByName(
            self.retailer_failures.withColumn("kind", F.lit("comercio")))
        entry = F.struct("source_file", "reason", F.col("first_fatal_line").alias("line_no"), "kind", "fatal_lines")
        return files.groupBy("bundle").agg(F.array_sort(F.collect_list(entry)).alias("failures"))

    @cached_property
    def dedup_counts(self) -> DataFrame:
        """Per bundle and retailer: staged lines, prices kept, banners."""
        banners = self.keyed.where("barcode is not null").groupBy("bundle", "retailer_id", "banner_id").agg(
            F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("prices"))
        return banners.groupBy("bundle", "retailer_id").agg(
            F.sum("lines").alias("staged_lines"), F.sum("prices").alias("kept_prices"),
            F.count(F.lit(1)).alias("banners"))
