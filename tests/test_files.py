"""File reading and writing: header binding, clean export, snapshot store, streams."""

import decimal
import os
import random

import pytest
from pyspark.sql import functions as F

from pricefold.plans.ingest import SNAPSHOT_COLUMNS
from pricefold.sinks.delimited import write_clean_feed
from pricefold.sinks.snapshot_store import publish, read_current, read_history
from pricefold.sources.delimited import bind_by_header, file_errors, list_files, read_delimited

COLUMNS = ("id_comercio", "id_bandera", "id_producto", "productos_precio_lista",
           "productos_descripcion", "productos_marca")


def write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def read_folder(spark, folder):
    files = list_files(spark, str(folder), "*.csv").withColumn("name", F.regexp_extract("path", "([^/]+)$", 1))
    return read_delimited(files, name_column="name")


def test_each_file_bound_by_its_own_header(spark, tmp_path):
    # made-up files: BOM and CRLF, reordered columns with an extra one, quotes,
    # an empty line, a short line and a retailer column spelled in capitals
    write(f"{tmp_path}/a.csv", "﻿id_comercio|id_bandera|id_producto|productos_precio_lista|"
          "productos_descripcion|productos_marca\r\n9|1|779|10.5|pan \"grande\"|X\r\n".encode())
    write(f"{tmp_path}/b.csv", ("extra|productos_marca|ID_COMERCIO|productos_descripcion|productos_precio_lista|"
                                "id_producto|id_bandera\n"
                                'z|Y|10|"yerba ""suave"" | 1kg"|0|0002|2\n\n12|\n').encode())
    rows = {(r.source_file, r.line_no): r for r in bind_by_header(read_folder(spark, tmp_path), COLUMNS).collect()}
    a = rows[("a.csv", 2)]
    assert (a.id_comercio, a.productos_descripcion, a.productos_marca) == ("9", 'pan "grande"', "X")
    b = rows[("b.csv", 2)]
    assert (b.id_comercio, b.id_bandera, b.productos_descripcion, b.productos_marca) == \
        ("10", "2", 'yerba "suave" | 1kg', "Y")
    empty = rows[("b.csv", 3)]
    assert all(getattr(empty, c) is None for c in COLUMNS)
    short = rows[("b.csv", 4)]
    assert (short.productos_marca, short.id_comercio) == ("", None)


def test_invalid_utf8_is_reported(spark, tmp_path):
    # made-up file with a byte sequence that is not UTF-8 on its third line
    write(f"{tmp_path}/bad.csv", b"id_comercio|id_bandera\n9|1\n9|\xff\xfe\n")
    write(f"{tmp_path}/good.csv", b"id_comercio|id_bandera\n9|1\n")
    errors = {r.source_file: (r.error, r.error_line) for r in file_errors(read_folder(spark, tmp_path)).collect()}
    assert errors == {"bad.csv": ("invalid_utf8", 3)}


def test_clean_export_round_trip(spark, tmp_path):
    rows = spark.createDataFrame(
        [("f/1.csv", 2, "9", "1", "779", "1200.5", 'pan | "grande"', ""),
         ("f/1.csv", 3, "9", "2", "780", "1000.0", "leche\nentera", "M"),
         ("f/2.csv", 2, "10", "1", "781", "0.5", "  ", "X")],
        "source_file string, line_no bigint, " + ", ".join(f"{c} string" for c in COLUMNS))
    write_clean_feed(rows, str(tmp_path / "out"))
    back = spark.read.option("sep", "|").option("header", "true").option("escape", '"') \
        .option("multiLine", "true").option("ignoreLeadingWhiteSpace", "false") \
        .option("ignoreTrailingWhiteSpace", "false").schema(", ".join(f"{c} string" for c in COLUMNS)) \
        .csv(str(tmp_path / "out")).select(*COLUMNS)
    got = sorted(tuple("" if v is None else v for v in r) for r in back.collect())
    assert got == sorted(tuple(r)[2:] for r in rows.collect())
    assert sorted(n for n in os.listdir(tmp_path / "out") if n.startswith("source=")) == \
        ["source=f%2F1.csv", "source=f%2F2.csv"]


def snapshot(spark, price):
    prices = spark.createDataFrame([(9, 1, "779", decimal.Decimal(price), "pan", None)],
                                   "retailer_id int, banner_id int, barcode string, list_price decimal(10,2), "
                                   "description string, brand string")
    retailers = spark.createDataFrame([(9, 1, "Nueve SA", "Nuevo", "")],
                                      "retailer_id int, banner_id int, legal_name string, banner_name string, "
                                      "banner_url string")
    return prices, retailers


def test_store_publishes_complete_versions_only(spark, tmp_path):
    store = str(tmp_path / "store")
    publish(spark, store, "20240101T000000000000_a", *snapshot(spark, "1.00"), bundle="a")
    publish(spark, store, "20240102T000000000000_b", *snapshot(spark, "2.00"), bundle="b")
    # a newer version whose manifest was never written stays invisible
    prices, _ = snapshot(spark, "3.00")
    prices.write.parquet(f"{store}/versions/20240103T000000000000_c/attempt/prices")
    current, _ = read_current(spark, store)
    assert [r.list_price for r in current.collect()] == [decimal.Decimal("2.00")]
    # a complete version never changes, also when it is published again
    publish(spark, store, "20240102T000000000000_b", *snapshot(spark, "2.50"), bundle="b")
    assert [r.list_price for r in read_current(spark, store)[0].collect()] == [decimal.Decimal("2.00")]
    history = read_history(spark, store).select("bundle", *SNAPSHOT_COLUMNS).collect()
    assert sorted((h.bundle, h.list_price) for h in history) == [("a", decimal.Decimal("1.00")),
                                                                  ("b", decimal.Decimal("2.00"))]


def test_clustered_layout_gives_disjoint_barcode_ranges(spark, tmp_path):
    import pyarrow.parquet as pq

    from pricefold.sinks.snapshot_store import cluster_by_barcode

    prices = spark.range(0, 5000).select(
        F.lit(9).alias("retailer_id"), (F.col("id") % 3).cast("int").alias("banner_id"),
        F.format_string("779%010d", (F.col("id") * 7919) % 100000).alias("barcode"),
        F.lit(1).cast("decimal(10,2)").alias("list_price"), F.lit("x").alias("description"),
        F.lit(None).cast("string").alias("brand"))
    folder = str(tmp_path / "layout")
    cluster_by_barcode(prices, num_partitions=8).write.parquet(folder)
    ranges = []
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            meta = pq.ParquetFile(os.path.join(folder, name)).metadata
            col = meta.schema.names.index("barcode")
            stats = [meta.row_group(i).column(col).statistics for i in range(meta.num_row_groups)]
            ranges.append((min(s.min for s in stats), max(s.max for s in stats)))
    ranges.sort()
    assert len(ranges) > 1
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert spark.read.parquet(folder).count() == 5000


def test_a_file_cut_into_ranges_reads_like_a_whole_one(spark, tmp_path):
    # made-up files of separators, quotes and line ends in any order, and one
    # quoted field that runs over many ranges
    draw = random.Random(4)
    parts = ['"', '""', "|", "\n", "\r\n", "\r", "a", 'b"', "é", "|\"", "\"|", "x" * 30]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 120))) for _ in range(60)]
    texts += ['a|"' + "line\n" * 40 + '"|b\n1|2\n', "y" * 200 + "\nz", "", "\n" * 50, '"']
    for i, text in enumerate(texts):
        write(f"{tmp_path}/{i}.csv", text.encode())
    files = list_files(spark, str(tmp_path), "*.csv")
    expected = sorted(tuple(r) for r in read_delimited(files.drop("length")).collect())
    for size in (1, 7, 64):
        assert sorted(tuple(r) for r in read_delimited(files, range_bytes=size).collect()) == expected


def test_a_bad_byte_in_any_range_fails_the_file(spark, tmp_path):
    # made-up file with a byte that is not UTF-8 on its 61st line
    write(f"{tmp_path}/bad.csv", b"9|1\n" * 60 + b"9|\xff\n" + b"9|1\n" * 60)
    files = list_files(spark, str(tmp_path), "*.csv")
    for size in (50, 1000):
        assert [(r.error, r.error_line) for r in file_errors(read_delimited(files, range_bytes=size)).collect()] == [("invalid_utf8", 61)]
