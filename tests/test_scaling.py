"""Properties that keep the jobs fast and small in memory on large tables."""

import re
import threading
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter, functions as F

from pricefold import jobs
from pricefold.llm import repeats
from pricefold.llm.packing import _pack
from pricefold.llm.quality import View, _sure_labels, content_view
from pricefold.llm.textkernel import NOT_SPACE, hash_words, text_buffer
from pricefold.operators.validation import classify_prices
from pricefold.plans import ingest
from pricefold.session import stage_table
from pricefold.sinks import snapshot_store
from pricefold.sources.tables import PRICE_LINE_COLUMNS, FeedTables

PRICE_TEXTS = ("id_comercio", "id_bandera", "id_producto", "productos_descripcion", "productos_marca", "productos_precio_lista")


def best_time(action, runs=5):
    times = []
    for _ in range(runs):
        start = time.process_time()
        action()
        times.append(time.process_time() - start)
    return min(times)


def test_text_features_cost_little_beside_word_hashes():
    texts = pa.array(["some words of a made-up text | 12 times! " * 40] * 1000)
    data, offsets = text_buffer(texts)
    assert best_time(lambda: content_view(texts)) < 2.5 * best_time(lambda: hash_words(data, offsets, NOT_SPACE))


def test_one_round_of_labelling_reads_the_documents_once(spark, tmp_path):
    log = str(tmp_path / "read")

    def noted(batches):
        for batch in batches:
            with open(log, "a") as file:
                file.write("x" * batch.num_rows)
            yield batch

    sides = [F.array((F.col("id") % 2 * 2 - 1).cast("float")).alias(side) for side in ("content", "metadata")]
    table = spark.range(1200).select(F.col("id").alias("doc_id"), *sides).mapInArrow(
        noted, "doc_id bigint, content array<float>, metadata array<float>")
    view = View(np.zeros(1, np.float32), np.ones(1, np.float32), np.array([9, 0], np.float32))
    found = _sure_labels(table, {"content": view, "metadata": view}, 0).to_pylist()
    assert sorted((row["by"], row["good"]) for row in found) == [
        (side, good) for side in ("content", "metadata") for good in (0, 1) for _ in range(500)]
    assert all(row["content"] == [2 * row["good"] - 1] for row in found)
    with open(log) as file:
        assert len(file.read()) == 1200


def test_waiting_request_files_are_answered_in_one_batch(spark, tmp_path):
    spark.range(30).withColumnRenamed("id", "search_id").repartition(3).write.parquet(str(tmp_path / "asked.parquet"))
    batches = []
    query = (jobs._stream_folder(spark, str(tmp_path), "asked", "search_id bigint").writeStream
             .foreachBatch(lambda batch, number: batches.append(batch.count()))
             .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert batches == [30]


def test_price_rules_fit_methods_that_java_compiles(spark):
    lines = spark.range(5).select(*[F.col("id").cast("string").alias(c) for c in PRICE_TEXTS])
    classify_prices(lines).createOrReplaceTempView("classified_lines")
    plan = spark.sql("EXPLAIN CODEGEN SELECT * FROM classified_lines").first()[0]
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", plan)]
    assert sizes and max(sizes) <= 8000


def test_staging_by_folder_does_not_sort_the_rows(spark, monkeypatch):
    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet

    def noted(self, *args, **kwargs):
        seen.append(int(spark.conf.get(setting)))
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    rows = spark.range(40).withColumn("bundle", F.concat(F.lit("b"), F.col("id") % 20))
    before = spark.conf.get(setting, "0")
    stored = stage_table(rows, "folders", partition_by=["bundle"])
    assert seen and min(seen) > 0 and spark.conf.get(setting) == before
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, rows.collect()))


def test_packing_costs_little_per_token():
    ids, ends = np.arange(2_000_000, dtype=np.int32), np.arange(0, 2_000_001, 1000)
    documents = pa.array(np.arange(len(ends) - 1))
    assert best_time(lambda: _pack(ids, ends, documents, 2048, 3)) < 5 * best_time(lambda: np.repeat(ids, 2) + 1)


def physical_plan(df):
    df.createOrReplaceTempView("planned")
    return df.sparkSession.sql("EXPLAIN SELECT * FROM planned").first()[0]


def test_versions_are_written_side_by_side_and_appear_in_order(spark, tmp_path, monkeypatch):
    both, store, write = threading.Barrier(2, timeout=60), str(tmp_path), snapshot_store.write_for_lookups

    def meet(prices, folder):
        both.wait()  # fails unless another version is being written as well
        if "/2_b/" in folder:
            raise OSError("no space left (made up for the test)")
        write(prices, folder)

    monkeypatch.setattr(snapshot_store, "write_for_lookups", meet)
    prices = spark.createDataFrame([(9, 1, "x", None, "d", None)], snapshot_store.PRICE_SCHEMA)
    retailers = spark.createDataFrame([], snapshot_store.RETAILER_SCHEMA)
    loads = [(version, prices, retailers, version[2:]) for version in ("1_a", "2_b", "3_c", "4_d")]
    with pytest.raises(OSError, match="no space left"):
        snapshot_store.publish_in_order(spark, store, loads)
    assert [row["bundle"] for row in snapshot_store.arrived_versions(spark, store)] == ["a"]


def test_first_places_of_seeds_take_one_shuffle(spark):
    rows = spark.createDataFrame([(7, 1, 0), (7, 2, 5), (7, 1, 9), (8, 2, 3)], "key bigint, doc_id bigint, at int")
    found = repeats._with_first(rows)
    assert [row.asDict() for row in found.collect()] == [
        {"key": 7, "doc_id": 2, "at": 5, "places": 3, "first_id": 1, "first_at": 0}]
    assert physical_plan(found).count("Exchange hashpartitioning") == 1


def test_failed_files_take_one_pass_over_the_lines(spark):
    archive = "comercio-sepa-10.zip"
    names = [f"b/{archive}/productos.csv", f"b/{archive}/x/productos.csv"]
    entries = spark.createDataFrame([("b", archive, "productos.csv", 1, "ok")],
                                    "bundle string, entry_path string, member_path string, size_bytes long, status string")
    lines = spark.createDataFrame([(names[0], 2, "b", "10", "1", "1", "779", "yerba", "x", "1e12")],
                                  ", ".join(f"{c} {'long' if c == 'line_no' else 'string'}" for c in PRICE_LINE_COLUMNS))
    headers = spark.createDataFrame([(names[0], "b", "productos", "|".join(PRICE_LINE_COLUMNS[3:]))],
                                    "source_file string, bundle string, kind string, header string")
    errors = spark.createDataFrame([("b", name, 7, "invalid_utf8") for name in names],
                                   "bundle string, source_file string, error_line long, error string")
    failed = ingest.BundleLoad(FeedTables(entries, lines, lines.limit(0), headers, errors)).failure_reasons
    # A file that fails by value and could not be read whole is listed once.
    assert [(r.source_file, r.fatal_lines, r.first_fatal_line, r.reason) for r in failed.collect()] == [
        (names[0], 1, 2, "unstorable_value")]
    failed.createOrReplaceTempView("failed_files")
    plan = spark.sql("EXPLAIN SELECT * FROM failed_files").first()[0].split("\n")
    assert sum("Scan" in line and "productos_precio_lista" in line for line in plan) == 1
