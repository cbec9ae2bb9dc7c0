"""Runnable jobs over a feed folder: each takes (spark, root) and returns a
DataFrame.  `root` is the folder holding the feed tables as <name>.parquet.

These are the entry points a scheduler or notebook calls; the building
blocks they compose live in sources, operators, plans, sinks and streaming.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from pricefold.config import DEFAULT_SEARCH_LIMIT, PRICE_COLUMNS
from pricefold.functions.calendar import feed_day, local_date
from pricefold.functions.numbers import is_float_text, is_infinite_text, is_integer_text, parse_price
from pricefold.functions.text import strip_blank
from pricefold.operators.dedup import cheapest, last_write_wins, upsert
from pricefold.operators.history import HISTORY_SCHEMA, in_force, merge_retailers, numbered_versions
from pricefold.operators.history import price_changes as follow_prices, price_index as chain_prices
from pricefold.operators.outliers import suspect_prices as far_from_usual
from pricefold.operators.suggestions import suggest_barcodes
from pricefold.operators.validation import bind_price_lines, classify_prices
from pricefold.plans import lookup as lk
from pricefold.plans.ingest import RETAILER_COLUMNS, SNAPSHOT_COLUMNS, BundleLoad
from pricefold.plans.search import answer_searches, price_stats, search_term, top_products
from pricefold.plans.snapshot import OFFER_COLUMNS, CurrentSnapshot, attach_retailers
from pricefold.session import new_work_dir, stage_table
from pricefold.sinks.delimited import clean_rows, write_clean_feed
from pricefold.sinks.json_lines import write_documents, write_responses
from pricefold.sinks.running_table import follow_bundles
from pricefold.sinks.snapshot_store import (RETAILER_SCHEMA, arrived_versions, cluster_by_barcode, current_version, publish,
                                            read_current, read_history, read_load_report, read_version,
                                            write_for_lookups)
from pricefold.sources.bundle_contents import open_bundles
from pricefold.sources.headers import price_header_bindings
from pricefold.sources.manifest import archive_selection as select_archives, member_source
from pricefold.sources.tables import FeedTables, bundle_arrivals, read_table
from pricefold.streaming.refresh import load_and_publish, publish_bundle_files, refresh_snapshots
from pricefold.streaming.requests import answer_stream, read_answers

REQUEST_SCHEMA = "request_id bigint, requested_at timestamp, barcode string, client string"
PUBLISHED_SCHEMA = ("bundle string, retailer_id int, banner_id int, barcode string, list_price decimal(10,2), "
                    "description string, brand string, legal_name string, banner_name string")
SEARCH_SCHEMA = "search_id bigint, asked_at timestamp, term string, max_results int"


def _load(spark: SparkSession, root: str) -> BundleLoad:
    return BundleLoad(FeedTables.read(spark, root))


def _current(spark: SparkSession, root: str) -> CurrentSnapshot:
    """The last landed bundle, published once per application and folder and
    then served from its stored, barcode-sorted prices."""
    snapshot = CurrentSnapshot(FeedTables.read(spark, root))
    key = (spark.sparkContext.applicationId, root, snapshot.bundle)
    if key not in _PUBLISHED:
        _PUBLISHED[key] = publish(spark, new_work_dir(spark, "current"), "current", snapshot.prices, snapshot.retailers,
                                  snapshot.bundle or "")
    return snapshot.served_from(*read_version(spark, _PUBLISHED[key]))


_PUBLISHED: dict[tuple, str] = {}


# -- archives, headers and validation -------------------------------------------------

def archive_selection(spark: SparkSession, root: str) -> DataFrame:
    """Per bundle entry: whether the load opens it, and which members it reads."""
    return select_archives(read_table(spark, root, "bundle_entries"))


def header_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Per price file: how its header binds the canonical columns."""
    return price_header_bindings(read_table(spark, root, "file_headers")).select(
        "source_file", "retailer_column", "bound_columns", "yields_rows")


def price_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every price file whose header yields rows, with its first
    failing rule (or null)."""
    bindings = price_header_bindings(read_table(spark, root, "file_headers"))
    bound = bind_price_lines(read_table(spark, root, "price_lines"), bindings)
    return classify_prices(bound).select("source_file", "line_no", "reject_reason")


def scan_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per price or retailer file listed in the bundles: read or not, and why."""
    entries = read_table(spark, root, "bundle_entries")
    headers = read_table(spark, root, "file_headers").where(F.col("kind").isin("productos", "comercio"))
    selection = select_archives(entries)
    files = (entries.where(F.col("member_path").isNotNull())
             .select("bundle", "entry_path", "member_path",
                     member_source(F.col("bundle"), F.col("entry_path"), F.col("member_path")).alias("source_file"))
             .dropDuplicates(["source_file"]))
    bindings = price_header_bindings(headers).select("source_file", "yields_rows")
    chosen = F.when(F.col("kind") == F.lit("productos"), F.col("price_member")).otherwise(F.col("retailer_member"))
    joined = (headers.select("source_file", "kind")
              .join(files, "source_file", "left")
              .join(selection, ["bundle", "entry_path"], "left")
              .join(bindings, "source_file", "left"))
    is_chosen = F.coalesce(F.col("member_path") == chosen, F.lit(False))
    selected = F.col("decision") == F.lit("selected")
    yields = (F.col("kind") != F.lit("productos")) | F.coalesce(F.col("yields_rows"), F.lit(False))
    read = F.coalesce(selected & is_chosen & yields, F.lit(False))
    reason = (F.when(read, F.lit(None).cast("string"))
              .when(~F.coalesce(selected, F.lit(False)), F.concat(F.lit("entry_"), F.col("decision")))
              .when(~is_chosen, F.lit("not_first_member"))
              .otherwise(F.lit("no_retailer_column")))
    return joined.select("source_file", "kind", F.col("decision").alias("entry_decision"),
                         read.alias("read"), reason.alias("reason"))


# -- loads of every bundle ----------------------------------------------------------

def ingest_failed_files(spark: SparkSession, root: str) -> DataFrame:
    """Load new bundles; from the load report, the selected price files that
    failed whole on a value that cannot be stored."""
    reports = read_load_report(spark, _all_versions(spark, root))
    return (reports.select("bundle", F.inline("failures")).where("kind = 'productos' and reason = 'unstorable_value'")
            .select("bundle", "source_file", "fatal_lines", F.col("line_no").alias("first_fatal_line")))


def ingest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Load new bundles, publish each as one version of prices and retailers,
    and return every bundle's prices (cheapest row per retailer, banner, barcode)."""
    return read_history(spark, _all_versions(spark, root)).select("bundle", *SNAPSHOT_COLUMNS)


def ingest_retailers(spark: SparkSession, root: str) -> DataFrame:
    """Load new bundles and return every bundle's retailer dimension (last write
    wins per banner), published with its prices."""
    return read_history(spark, _all_versions(spark, root), "retailers").select("bundle", *RETAILER_COLUMNS)


def ingest_reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Per selected price file: lines read, valid and rejected per reason."""
    return _load(spark, root).reject_report


def reject_counts_long(spark: SparkSession, root: str) -> DataFrame:
    """The reject report with one row per file and reason."""
    return _load(spark, root).reject_counts_long


def ingest_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """One closing line per bundle load."""
    return _load(spark, root).summary


def staged_prices(spark: SparkSession, root: str) -> DataFrame:
    """Typed valid lines of each load before dedup, written to a staging table
    with a folder per bundle."""
    return stage_table(_load(spark, root).staged, "staged-prices", partition_by=["bundle"])


def suspect_prices(spark: SparkSession, root: str) -> DataFrame:
    """Valid price lines far from what the product costs elsewhere in the same
    bundle, and whether such a price was published."""
    published = read_history(spark, _all_versions(spark, root))
    return far_from_usual(staged_prices(spark, root), published)


def clean_export(spark: SparkSession, root: str) -> DataFrame:
    """Write every selected, unfailed price file's valid lines as a clean
    six-column pipe-delimited file (one per source file) under the
    checkpoint root, and return the rows written."""
    rows = stage_table(clean_rows(_load(spark, root).counted), "clean-rows")
    write_clean_feed(rows, new_work_dir(spark, "clean-export"))
    return rows.select("source_file", "line_no", *PRICE_COLUMNS)


def dedup_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per bundle and retailer: staged lines against prices kept."""
    return _load(spark, root).dedup_counts


def retailer_line_check(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the selected retailer files: kept, parsed ids, overwritten."""
    lines = _load(spark, root).retailer_lines
    winners = last_write_wins(lines.where("kept"), ["bundle", "retailer_id", "banner_id"],
                              ["source_file", "line_no"]).select(
        "source_file", "line_no", F.lit(True).alias("_wins"))
    return (lines.join(winners, ["source_file", "line_no"], "left")
            .select("source_file", "line_no", "kept", "retailer_id", "banner_id",
                    (F.col("kept") & F.col("_wins").isNull()).alias("overwritten"))
            .dropDuplicates(["source_file", "line_no"]))


def retailer_merge(spark: SparkSession, root: str) -> DataFrame:
    """The running retailer dimension: each bundle's retailers replace the rows
    of the same banners, in arrival order.  Only bundles that are new since the
    last call are read."""
    def merge(dimension: DataFrame, bundle: str, retailers: DataFrame) -> DataFrame:
        return upsert(dimension, retailers.withColumn("last_bundle", F.lit(bundle)), ["retailer_id", "banner_id"])

    return _follow_retailers(spark, root, "dimension", f"{RETAILER_SCHEMA}, last_bundle string", merge)


# -- the current snapshot -------------------------------------------------------------

def offer_join(spark: SparkSession, root: str) -> DataFrame:
    """Every offer of the current snapshot with its retailer's names and link."""
    return _current(spark, root).offers.select(*OFFER_COLUMNS)


def orphan_prices(spark: SparkSession, root: str) -> DataFrame:
    """Current prices whose retailer and banner have no retailer row."""
    return _current(spark, root).orphans


def store_names(spark: SparkSession, root: str) -> DataFrame:
    """Display and store name of every current banner."""
    return lk.store_names(_current(spark, root).retailers)


def offers_undeduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Offers built at query time from the last bundle's valid lines without
    the load-time dedup, keeping the cheapest per banner."""
    cur = _current(spark, root)
    staged = cur.load.staged.select(*SNAPSHOT_COLUMNS)
    offers = attach_retailers(staged, cur.retailers)
    return cheapest(offers, ["barcode", "retailer_id", "banner_id"]).select(*OFFER_COLUMNS)


def lookup_barcodes(spark: SparkSession, root: str) -> DataFrame:
    """Every logged barcode request answered with its offers in document order."""
    return lk.lookup_requests(read_table(spark, root, "barcode_requests"), _current(spark, root).offers)


def lookup_one_barcode(spark: SparkSession, root: str, barcode: str | None = None) -> DataFrame:
    """One barcode's offers at each current banner; by default the barcode
    asked by the most requests."""
    if barcode is None:
        barcode = lk.most_requested_barcode(read_table(spark, root, "barcode_requests"))
    return lk.lookup_barcode(_current(spark, root).offers, "" if barcode is None else barcode)


def missing_barcodes(spark: SparkSession, root: str) -> DataFrame:
    """Barcode requests that find no offer in the current snapshot."""
    return lk.missing_barcodes(read_table(spark, root, "barcode_requests"), _current(spark, root).offers)


def barcode_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """For barcode requests that found nothing, the products probably meant:
    lost zeros, stray spaces, one slip in typing."""
    offers = _current(spark, root).offers
    return suggest_barcodes(lk.missing_barcodes(read_table(spark, root, "barcode_requests"), offers), offers)


def product_documents(spark: SparkSession, root: str) -> DataFrame:
    """One nested document per barcode of the current snapshot."""
    return lk.product_documents(_current(spark, root).offers)


def product_documents_json(spark: SparkSession, root: str) -> DataFrame:
    """Each product document as the service's JSON text, written as JSON lines
    to a folder."""
    documents = lk.document_json(lk.product_documents(_current(spark, root).offers))
    return write_documents(documents, new_work_dir(spark, "documents-json"))


def lookup_responses_json(spark: SparkSession, root: str) -> DataFrame:
    """Every logged request's full response body, found or not found, written
    as JSON lines to a folder."""
    docs = lk.document_json(lk.product_documents(_current(spark, root).offers))
    responses = lk.lookup_responses(read_table(spark, root, "barcode_requests"), docs)
    return write_responses(responses, new_work_dir(spark, "responses-json"))


def best_offer_per_barcode(spark: SparkSession, root: str) -> DataFrame:
    """Per barcode: the cheapest banner, the dearest price and the offer count."""
    return lk.best_offers(_current(spark, root).offers)


def price_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Price range and offer count per product variant of the current snapshot."""
    return price_stats(_current(spark, root).prices)


def top_products_job(spark: SparkSession, root: str, limit: int = DEFAULT_SEARCH_LIMIT) -> DataFrame:
    """The variants offered at the most banners."""
    return top_products(price_stats(_current(spark, root).prices), limit)


def split_products(spark: SparkSession, root: str) -> DataFrame:
    """Barcodes whose current prices carry several descriptions or brands."""
    prices = _current(spark, root).prices
    return (prices.groupBy("barcode")
            .agg(F.count_distinct(F.struct("description", "brand")).alias("n_variants"),
                 F.count(F.lit(1)).alias("n_offers"))
            .where(F.col("n_variants") >= 2))


def search_one_term(spark: SparkSession, root: str, term: str = "leche",
                    limit: int | None = DEFAULT_SEARCH_LIMIT) -> DataFrame:
    """Top variants matching one term, with price range and offer count."""
    return search_term(price_stats(_current(spark, root).prices), term, limit)


def search_products(spark: SparkSession, root: str) -> DataFrame:
    """Every logged description search answered with its top hits."""
    stats = price_stats(_current(spark, root).prices)
    return answer_searches(read_table(spark, root, "search_requests"), stats)


def banner_comparison(spark: SparkSession, root: str) -> DataFrame:
    """For every two banners of the current snapshot: the barcodes both offer,
    at how many of them the first is cheaper or dearer, and both totals."""
    snapshot = _current(spark, root)
    banner = ("retailer_id", "banner_id")
    offers = snapshot.prices.join(snapshot.retailers.select(*banner), list(banner), "left_semi").select(
        "barcode", *banner, "list_price")
    others = offers.select("barcode", *[F.col(c).alias(f"other_{c}") for c in (*banner, "list_price")])
    comes_first = F.struct(*banner) < F.struct(*[F.col(f"other_{c}") for c in banner])
    price, other_price = F.col("list_price"), F.col("other_list_price")
    return (offers.join(others, "barcode").where(comes_first)
            .groupBy(*banner, *[f"other_{c}" for c in banner])
            .agg(F.count(F.lit(1)).alias("n_shared"), F.count_if(price < other_price).alias("n_cheaper"),
                 F.count_if(price > other_price).alias("n_dearer"),
                 F.sum(price).cast("decimal(20,2)").alias("total"),
                 F.sum(other_price).cast("decimal(20,2)").alias("other_total")))


# -- audits of raw values ---------------------------------------------------------

def strip_blank_audit(spark: SparkSession, root: str) -> DataFrame:
    """Distinct brand texts with their stripped value and blankness."""
    raw = read_table(spark, root, "price_lines").select(F.col("productos_marca").alias("raw")).distinct()
    return raw.select("raw", strip_blank("raw").alias("stripped"),
                      (strip_blank("raw") == F.lit("")).alias("blank"))


def parse_int_audit(spark: SparkSession, root: str) -> DataFrame:
    """Distinct retailer and banner id texts: integer or not, and the value."""
    texts = None
    for table in ("price_lines", "retailer_lines"):
        df = read_table(spark, root, table)
        for c in ("id_comercio", "id_bandera"):
            part = df.select(F.col(c).alias("raw"))
            texts = part if texts is None else texts.unionByName(part)
    raw = texts.where(F.col("raw").isNotNull()).distinct()
    s = strip_blank("raw")
    ok = is_integer_text(s)
    return raw.select("raw", ok.alias("is_integer"),
                      F.when(ok, F.replace(s, F.lit("_"), F.lit("")).try_cast("bigint")).alias("value"))


def parse_price_audit(spark: SparkSession, root: str) -> DataFrame:
    """Distinct list price texts: blank, not a number, too large, or the price."""
    raw = read_table(spark, root, "price_lines").select(
        F.col("productos_precio_lista").alias("raw")).distinct()
    s = strip_blank("raw")
    price = parse_price(s)
    kind = (F.when(s == F.lit(""), F.lit("blank"))
            .when(~(is_float_text(s) | is_infinite_text(s)), F.lit("not_a_number"))
            .when(price.isNull(), F.lit("too_large"))
            .otherwise(F.lit("ok")))
    return raw.select("raw", kind.alias("kind"),
                      F.when(kind == F.lit("ok"), price).alias("price"))


def daily_feed_choice(spark: SparkSession, root: str) -> DataFrame:
    """For each refresh run, the weekday feed file the job fetches."""
    runs = read_table(spark, root, "job_runs")
    day = local_date("started_at")
    return runs.select("run_id", day.alias("local_date"), feed_day(day).alias("feed_day"))



# -- published snapshots and streams --------------------------------------------------

def _stream_path(root: str, name: str) -> str:
    """A table's path as a pattern (of one match): file streams take a single
    file, as well as a folder of part files, only by pattern."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def _refreshed_store(spark: SparkSession, root: str, name: str) -> str:
    """Run the snapshot refresh over the folder's bundle listing into a fresh
    work folder under the checkpoint root (the store is <work>/store) and
    return the work folder."""
    work = new_work_dir(spark, name)
    refresh_snapshots(spark, _stream_path(root, "bundle_entries"), FeedTables.read(spark, root), f"{work}/store",
                      f"{work}/refresh-checkpoint")
    return work


def snapshot_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed bundle listings, publish one snapshot version per
    bundle in arrival order, and read the newest complete version."""
    prices, _ = read_current(spark, _refreshed_store(spark, root, "snapshot-refresh") + "/store")
    return prices.select(*SNAPSHOT_COLUMNS)


def price_snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """Every bundle's published snapshot side by side, tagged with its version
    and bundle, so earlier loads stay readable after newer ones."""
    history = read_history(spark, _refreshed_store(spark, root, "snapshot-history") + "/store")
    return history.select("version", "bundle", *SNAPSHOT_COLUMNS)


def _all_versions(spark: SparkSession, root: str) -> str:
    """The store with every bundle's snapshot, one per application and folder.
    Bundles that landed since the last call are loaded and published first."""
    store = _PUBLISHED.setdefault((spark.sparkContext.applicationId, root), new_work_dir(spark, "versions"))
    tables = FeedTables.read(spark, root)
    load_and_publish(spark, tables.entries, tables, store)
    return store


def _follow_retailers(spark: SparkSession, root: str, name: str, schema: str,
                      merge: Callable[[DataFrame, str, DataFrame], DataFrame]) -> DataFrame:
    """A stored table that takes in every published bundle's retailers in
    arrival order; `merge` gets the table, the next bundle and its retailers."""
    store = _all_versions(spark, root)
    folders = {row["bundle"]: row["folder"] for row in arrived_versions(spark, store)}
    return follow_bundles(spark, f"{store}/{name}", list(folders), schema,
                          lambda table, bundle: merge(table, bundle, read_version(spark, folders[bundle])[1]))


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per retailer, banner and barcode, the price in each published version
    next to the one in the version before."""
    versions = numbered_versions(bundle_arrivals(read_table(spark, root, "bundle_entries")))
    return follow_prices(read_history(spark, _all_versions(spark, root)).drop("version"), versions)


def price_index(spark: SparkSession, root: str) -> DataFrame:
    """Inflation at each banner: how prices of the same products moved from one
    published version to the next, as a chained index."""
    versions = numbered_versions(bundle_arrivals(read_table(spark, root, "bundle_entries")))
    return chain_prices(read_history(spark, _all_versions(spark, root)).drop("version"), versions)


def replayed_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Every logged barcode request answered from the snapshot in force when it
    was asked: the number of offers and the cheapest."""
    store = _all_versions(spark, root)
    banner = ["bundle", "retailer_id", "banner_id"]
    offers = read_history(spark, store).join(read_history(spark, store, "retailers").select(*banner), banner, "left_semi")
    answers = offers.groupBy("bundle", "barcode").agg(
        F.count(F.lit(1)).alias("n_offers"), F.min(F.struct("list_price", "retailer_id", "banner_id")).alias("best"))
    requests = read_table(spark, root, "barcode_requests").select("request_id", "requested_at", "barcode") \
        .dropDuplicates(["request_id"])
    asked = in_force(requests, bundle_arrivals(read_table(spark, root, "bundle_entries")), "requested_at")
    return asked.join(answers, ["bundle", "barcode"], "left").select(
        "request_id", "barcode", "bundle", F.coalesce("n_offers", F.lit(0)).cast("bigint").alias("n_offers"), "best.*")


def retailer_history(spark: SparkSession, root: str) -> DataFrame:
    """The retailer dimension's history: one row per banner and period without
    a change.  Only bundles that are new since the last call are merged."""
    return _follow_retailers(spark, root, "history", HISTORY_SCHEMA,
                             lambda history, bundle, retailers: merge_retailers(history, retailers, bundle))


def bundle_scan_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed bundle file: whether it can be read, its archives found,
    opened, omitted and unreadable, and the member files read."""
    return open_bundles(read_table(spark, root, "bundle_files")).report


def publish_landed_bundles(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed bundle files, load and publish each readable one in
    arrival order, and return the prices published in the end with their
    retailer's names."""
    work = new_work_dir(spark, "landed-bundles")
    publish_bundle_files(spark, _stream_path(root, "bundle_files"), f"{work}/store", f"{work}/checkpoint")
    current = current_version(spark, f"{work}/store")
    if current is None:
        return spark.createDataFrame([], PUBLISHED_SCHEMA)
    prices, retailers = read_version(spark, current["folder"])
    names = retailers.select("retailer_id", "banner_id", "legal_name", "banner_name")
    return prices.join(names, ["retailer_id", "banner_id"], "left").select(
        F.lit(current["bundle"]).alias("bundle"), *SNAPSHOT_COLUMNS, "legal_name", "banner_name")


def lookup_layout(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the current price snapshot clustered and sorted by barcode and
    read it back; lookups of a few barcodes then skip files and row groups by
    their min/max statistics."""
    folder = new_work_dir(spark, "lookup-layout")
    write_for_lookups(cluster_by_barcode(_current(spark, root).prices), folder)
    return spark.read.parquet(folder).select(*SNAPSHOT_COLUMNS)


def _stream_folder(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """All files that landed since the last run make one batch: every batch
    matches its requests against the whole snapshot."""
    return spark.readStream.format("parquet").schema(schema).load(_stream_path(root, name))


def lookup_request_stream(spark: SparkSession, root: str) -> DataFrame:
    """Answer barcode requests read as a stream against the published current
    snapshot, each request id once; the answers accumulate in a sink table."""
    work = _refreshed_store(spark, root, "lookup-stream")
    prices, retailers = read_current(spark, f"{work}/store")
    offers = attach_retailers(prices, retailers)
    sink = f"{work}/answers"
    answer_stream(spark, _stream_folder(spark, root, "barcode_requests", REQUEST_SCHEMA),
                  lambda batch: lk.lookup_requests(batch, offers), "request_id", sink,
                  f"{work}/answer-checkpoint")
    return read_answers(spark, sink).select(
        "request_id", "barcode", "position", "retailer_id", "banner_id", "store_name", "price_label", "list_price")


def search_request_stream(spark: SparkSession, root: str) -> DataFrame:
    """Answer description searches read as a stream against the published
    current snapshot, each search id once."""
    work = _refreshed_store(spark, root, "search-stream")
    prices, _ = read_current(spark, f"{work}/store")
    stats = price_stats(prices)
    sink = f"{work}/answers"
    answer_stream(spark, _stream_folder(spark, root, "search_requests", SEARCH_SCHEMA),
                  lambda batch: answer_searches(batch, stats), "search_id", sink,
                  f"{work}/answer-checkpoint")
    return read_answers(spark, sink).select(
        "search_id", "position", "barcode", "description", "brand", "min_price", "max_price", "n_offers")
