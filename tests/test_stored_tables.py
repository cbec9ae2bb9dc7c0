"""Stored tables that follow landed bundles: what is new is taken in, and only that."""

import json

from pyspark.sql import functions as F

from pricefold import jobs
from pricefold.sinks.running_table import complete_states, follow_bundles
from pricefold.sources.tables import read_table

TABLES = ("bundle_entries", "price_lines", "retailer_lines", "file_headers")


def land(spark, source, target, bundles):
    """Write the feed tables with only some bundles, as part files of a folder."""
    for name in TABLES:
        read_table(spark, source, name).where(F.col("bundle").isin(bundles)).coalesce(1).write.mode("append").parquet(f"{target}/{name}.parquet")


def rows(df):
    return sorted(map(str, df.collect()))


def test_jobs_take_in_bundles_that_land_between_calls(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    landed = [r.bundle for r in read_table(spark, source, "bundle_entries").groupBy("bundle").agg(
        F.min("landed_at").alias("at")).orderBy("at", "bundle").collect()]
    followers = (jobs.ingest_snapshot, jobs.ingest_retailers, jobs.ingest_failed_files, jobs.price_changes, jobs.retailer_history, jobs.retailer_merge)
    first, late = landed[:1] + landed[2:], landed[1:2]
    land(spark, source, f"{tmp_path}/growing", first)
    for job in followers:
        job(spark, f"{tmp_path}/growing").collect()
    land(spark, source, f"{tmp_path}/growing", late)  # between the others in time
    for job in followers:
        assert rows(job(spark, f"{tmp_path}/growing")) == rows(job(spark, source)), job.__name__


def test_a_running_table_merges_each_bundle_once(spark, tmp_path):
    merged = []

    def merge(table, bundle):
        merged.append(bundle)
        return table.unionByName(spark.createDataFrame([(bundle,)], "bundle string"))

    def follow(*bundles):
        merged.clear()
        return [r.bundle for r in follow_bundles(spark, f"{tmp_path}/store", bundles, "bundle string", merge).orderBy("bundle").collect()], list(merged)

    assert follow() == ([], [])
    assert follow("a", "c") == (["a", "c"], ["a", "c"])
    assert follow("a", "c") == (["a", "c"], [])
    assert follow("a", "c", "d") == (["a", "c", "d"], ["d"])
    assert follow("a", "b", "c", "d") == (["a", "b", "c", "d"], ["b", "c", "d"])
    assert follow("a", "c") == (["a", "c"], [])
    assert len(complete_states(spark, f"{tmp_path}/store")) == 6


def test_load_jobs_of_an_empty_feed_return_nothing(spark, data_dir, tmp_path):
    land(spark, f"{data_dir}/sf0.001", f"{tmp_path}/none", [])
    for job in (jobs.ingest_snapshot, jobs.ingest_retailers, jobs.ingest_failed_files, jobs.retailer_merge, jobs.retailer_history, jobs.staged_prices):
        assert job(spark, f"{tmp_path}/none").collect() == []


def test_json_jobs_write_one_document_per_line(spark, data_dir, monkeypatch, tmp_path):
    folders = []
    monkeypatch.setattr(jobs, "new_work_dir", lambda _, name: folders.append(f"{tmp_path}/{name}-{len(folders)}") or folders[-1])
    for job, key in ((jobs.product_documents_json, "id_producto"), (jobs.lookup_responses_json, "request_id")):
        returned = job(spark, f"{data_dir}/sf0.001").collect()
        lines = [json.loads(r.value) for r in spark.read.text(folders[-1]).collect()]
        assert lines and len(lines) == len(returned) and all(key in line for line in lines)
