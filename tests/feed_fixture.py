"""A small hand-written feed (invented rows) in the form an archive scan
hands over: bundle listing, file headers, and lines bound to canonical names."""

from __future__ import annotations

import datetime

from pricefold.sources.tables import FeedTables

BUNDLE = "feed_2024-01-04.zip"
LANDED = datetime.datetime(2024, 1, 4, 16, 0, tzinfo=datetime.timezone.utc)
ARCHIVE = "2024-01-04/a_comercio-sepa-9_x.zip"
PRICE_FILE = f"{BUNDLE}/{ARCHIVE}/productos.csv"
RETAILER_FILE = f"{BUNDLE}/{ARCHIVE}/comercio.csv"

PRICE_HEADER = "id_comercio|id_bandera|id_producto|productos_descripcion|productos_marca|productos_precio_lista|extra"
RETAILER_HEADER = "id_comercio|id_bandera|comercio_razon_social|comercio_bandera_nombre|comercio_bandera_url"

# (id_comercio, id_bandera, id_producto, descripcion, marca, precio); the
# letters in the comments name the rows.
PRICE_ROWS = [
    ("9", "1", "7790000000001", "galletita de agua", "ACME", "1300"),            # a
    ("9", "1", "7790000000001", "galletita de agua", "ACME", "1200.50"),         # b
    ("10", "1", "7790000000001", "GALLETITA DE AGUA", "ACME", "1181.50"),        # c
    ("12", "1", " 7790000000001 ", " galletita de agua ", "ACME", "1250"),       # d
    ("15", "7", "7790000000001", "galletita de agua", "ACME", "999"),            # e
    ("9", "1", "0000000000002", 'yerba "suave" | 1kg', "", "0"),                 # f
    ("9", "1", "", "arroz", "X", "abc"),                                         # g
    ("x", "1", "7790000000003", "arroz", "X", "10"),                             # h
    ("20", "", "7790000000003", "arroz", "X", "10"),                             # i
    ("9", "1.0", "7790000000003", "arroz", "X", "10"),                           # j
    ("9", "1", "7790000000003", "arroz", "X", "10,5"),                           # k
    ("9", "1", "7790000000003", " ", "X", "10"),                                 # l
    ("footer text", None, None, None, None, None),                               # footer
]

RETAILER_ROWS = [
    ("9", "1", "Nueve SA", "Viejo", "http://old.example"),
    ("9", "1", "Nueve SA", "Nuevo", "http://nine.example"),
    ("10", "1", "Diez SA", "Express", ""),
    ("12", "1", "Doce SA", "", ""),
    ("20", "1", "Veinte SA", "Otro", ""),
    ("15", "", "Quince SA", "Quince", ""),
    ("footer text", None, None, None, None),
]


def feed_tables(spark, price_rows=PRICE_ROWS, price_header=PRICE_HEADER) -> FeedTables:
    entries = spark.createDataFrame([
        (BUNDLE, LANDED, ARCHIVE, "comercio.csv", 10, "ok"),
        (BUNDLE, LANDED, ARCHIVE, "productos.csv", 10, "ok"),
        (BUNDLE, LANDED, ARCHIVE, "other.csv", 10, "ok"),
        (BUNDLE, LANDED, "2024-01-04/a_comercio-sepa-20_x.zip", "productos.csv", 10, "ok"),
        (BUNDLE, LANDED, "2024-01-04/misc.zip", "productos.csv", 10, "ok"),
        (BUNDLE, LANDED, "2024-01-04/notes.txt", None, 10, None),
    ], "bundle string, landed_at timestamp, entry_path string, member_path string, size_bytes bigint, status string")
    headers = spark.createDataFrame([
        (PRICE_FILE, BUNDLE, "productos", price_header),
        (RETAILER_FILE, BUNDLE, "comercio", RETAILER_HEADER),
    ], "source_file string, bundle string, kind string, header string")
    prices = spark.createDataFrame(
        [(PRICE_FILE, i + 2, BUNDLE, r[0], r[1], None, r[2], r[3], r[4], r[5]) for i, r in enumerate(price_rows)],
        "source_file string, line_no bigint, bundle string, id_comercio string, id_bandera string, "
        "id_sucursal string, id_producto string, productos_descripcion string, productos_marca string, "
        "productos_precio_lista string")
    retailers = spark.createDataFrame(
        [(RETAILER_FILE, i + 2, BUNDLE, *r, None, None) for i, r in enumerate(RETAILER_ROWS)],
        "source_file string, line_no bigint, bundle string, id_comercio string, id_bandera string, "
        "comercio_razon_social string, comercio_bandera_nombre string, comercio_bandera_url string, "
        "comercio_cuit string, comercio_ultima_actualizacion string")
    return FeedTables(entries=entries, price_lines=prices, retailer_lines=retailers, headers=headers)
