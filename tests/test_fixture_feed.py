"""The hand-written feed: validation, dedup, retailers, lookups and search."""

import decimal

from pyspark.sql import functions as F

from feed_fixture import PRICE_FILE, PRICE_HEADER, PRICE_ROWS, feed_tables
from pricefold.plans import lookup as lk
from pricefold.plans.ingest import BundleLoad
from pricefold.plans.snapshot import CurrentSnapshot


def report(load):
    return load.reject_report.where(F.col("source_file") == PRICE_FILE).first().asDict()


def test_archive_decisions(spark):
    sel = {r.entry_path: r.decision for r in BundleLoad(feed_tables(spark)).selection.collect()}
    assert sel == {"2024-01-04/a_comercio-sepa-9_x.zip": "selected",
                   "2024-01-04/a_comercio-sepa-20_x.zip": "omitted",
                   "2024-01-04/misc.zip": "omitted",
                   "2024-01-04/notes.txt": "ignored"}


def test_validation_counts(spark):
    r = report(BundleLoad(feed_tables(spark)))
    assert (r["lines_read"], r["lines_valid"]) == (13, 6)
    assert r["missing_barcode"] == 2
    for reason in ("bad_retailer_id", "retailer_not_allowed", "bad_banner_id", "bad_price", "missing_description"):
        assert r[reason] == 1, reason
    assert r["failed"] is False


def test_retailers_last_write_wins(spark):
    rows = {(r.retailer_id, r.banner_id): r.banner_name for r in BundleLoad(feed_tables(spark)).retailers.collect()}
    assert rows == {(9, 1): "Nuevo", (10, 1): "Express", (12, 1): ""}


def test_dedup_and_orphans(spark):
    cur = CurrentSnapshot(feed_tables(spark))
    prices = cur.prices.collect()
    assert len(prices) == 5
    assert {p.list_price for p in prices if p.retailer_id == 9 and p.barcode == "7790000000001"} == \
        {decimal.Decimal("1200.50")}
    assert [(o.retailer_id, o.banner_id) for o in cur.orphans.collect()] == [(15, 7)]


def test_lookup_document_order_and_labels(spark):
    cur = CurrentSnapshot(feed_tables(spark))
    rows = lk.lookup_barcode(cur.offers, "7790000000001").orderBy("position").collect()
    assert [(r.store_name, r.price_label) for r in rows] == [
        ("Nuevo", "$1200"), ("Carrefour Express", "$1182"), ("Doce SA", "$1250")]
    doc = lk.product_documents(cur.offers).where("barcode = '7790000000001'").first()
    assert (doc.description, doc.brand) == ("galletita de agua", "ACME")
    yerba = lk.product_documents(cur.offers).where("barcode = '0000000000002'").first()
    assert (yerba.description, yerba.brand, [o.price_label for o in yerba.offers]) == \
        ('yerba "suave" | 1kg', "", ["$0"])


def test_missing_barcodes(spark):
    cur = CurrentSnapshot(feed_tables(spark))
    requests = spark.createDataFrame([(1, "2"), (2, "7790000000003"), (3, "7790000000001"), (3, "7790000000001")],
                                     "request_id bigint, barcode string")
    assert sorted(r.request_id for r in lk.missing_barcodes(requests, cur.offers).collect()) == [1, 2]
    answered = lk.lookup_requests(requests, cur.offers)
    assert answered.count() == 3


def test_retailer_header_variants(spark):
    upper = BundleLoad(feed_tables(spark, price_header=PRICE_HEADER.replace("id_comercio", "ID_COMERCIO", 1)))
    assert report(upper)["lines_valid"] == 6
    unbound = BundleLoad(feed_tables(spark, price_header=PRICE_HEADER.replace("id_comercio", "comercio", 1)))
    r = report(unbound)
    assert (r["lines_read"], r["lines_valid"], r["missing_barcode"]) == (0, 0, 0)
    assert unbound.prices.count() == 0


def test_unstorable_price_fails_the_file(spark):
    for price in ("99999999.995", "inf", "1e12"):
        load = BundleLoad(feed_tables(spark, PRICE_ROWS + [("9", "2", "7790000000009", "pan", "Y", price)]))
        r = report(load)
        assert r["failed"] is True and r["lines_read"] == 0, price
        assert load.prices.count() == 0
        assert [f.fatal_lines for f in load.failed.collect()] == [1]


def test_banner_outside_32_bits_fails_the_file(spark):
    load = BundleLoad(feed_tables(spark, PRICE_ROWS + [("9", "2147483648", "7790000000009", "pan", "Y", "1")]))
    assert report(load)["failed"] is True


def test_largest_storable_price_and_bad_spellings(spark):
    extra = [("9", "2", "7790000000009", "pan", "Y", "99999999.994"),
             ("9", "2", "7790000000010", "pan", "Y", "1.5d"),
             ("9", "2", "7790000000011", "pan", "Y", "nan")]
    load = BundleLoad(feed_tables(spark, PRICE_ROWS + extra))
    r = report(load)
    assert r["bad_price"] == 3 and r["failed"] is False
    kept = {p.barcode: p.list_price for p in load.prices.collect()}
    assert kept["7790000000009"] == decimal.Decimal("99999999.99")
