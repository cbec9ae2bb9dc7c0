"""Laws that tie the jobs' results together, on the smallest feed folder."""

import os

import pytest
from pyspark.sql import functions as F

from compare import normalise_rows
from pricefold import jobs
from pricefold.config import REJECT_REASONS
from pricefold.operators.dedup import cheapest
from pricefold.plans.ingest import PRICE_KEY, BundleLoad
from pricefold.sources.tables import FeedTables


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_read_equals_valid_plus_rejected(spark, folder):
    report = jobs.ingest_reject_report(spark, folder)
    bad = report.where(F.col("lines_read") != F.col("lines_valid") + sum(F.col(r) for r in REJECT_REASONS))
    assert bad.count() == 0
    assert report.where("failed and lines_read > 0").count() == 0


def test_staged_lines_per_bundle_equal_valid_lines(spark, folder):
    staged = {r.bundle: r.n for r in jobs.staged_prices(spark, folder).groupBy("bundle").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    valid = {r.bundle: r.n for r in jobs.ingest_reject_report(spark, folder).groupBy("bundle").agg(
        F.sum("lines_valid").alias("n")).collect() if r.n}
    assert staged == valid


def test_offers_plus_orphans_are_the_prices(spark, folder):
    offers = jobs.offer_join(spark, folder).count()
    orphans = jobs.orphan_prices(spark, folder).count()
    assert offers + orphans == jobs.snapshot_refresh(spark, folder).count()


def test_every_request_is_answered_or_missing(spark, folder):
    answered = {r.request_id for r in jobs.lookup_barcodes(spark, folder).select("request_id").distinct().collect()}
    missing = {r.request_id for r in jobs.missing_barcodes(spark, folder).collect()}
    asked = {r.request_id for r in spark.read.parquet(f"{folder}/barcode_requests.parquet")
             .select("request_id").distinct().collect()}
    assert answered.isdisjoint(missing)
    assert answered | missing == asked


def test_dedup_is_idempotent_and_independent_of_partitioning(spark, folder):
    staged = BundleLoad(FeedTables.read(spark, folder)).staged.drop("source_file", "line_no")
    once = normalise_rows(cheapest(staged, PRICE_KEY).collect())
    assert normalise_rows(cheapest(cheapest(staged, PRICE_KEY), PRICE_KEY).collect()) == once
    for n in (1, 7, 23):
        assert normalise_rows(cheapest(staged.repartition(n), PRICE_KEY).collect()) == once


def test_kept_prices_never_exceed_staged_lines(spark, folder):
    assert jobs.dedup_counts(spark, folder).where("kept_prices > staged_lines").count() == 0
