"""Bundles that arrive as ZIP bytes: the load and the scan report against a
plain Python reading of the same bytes."""

import csv
import datetime
import decimal
import io
import os
import re
import zipfile

import pytest

from pricefold import jobs

ALLOWED = {9, 10, 12, 15}


def extracted(content):
    """{name: bytes} of a ZIP, or None when any entry cannot be extracted."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            return {i.filename: z.read(i) for i in z.infolist() if not i.is_dir()}
    except Exception:
        return None


def lines(data):
    """Rows of a file as dictionaries; ValueError when it is not UTF-8."""
    return csv.DictReader(io.StringIO(data.decode("utf-8-sig"), newline=None), delimiter="|")


def integer(text):
    try:
        return int(text or "")
    except ValueError:
        return None


def first_member(members, name):
    found = [m for m in members if m.rsplit("/", 1)[-1] == name]
    return min(found, key=lambda m: (m.count("/"), m)) if found else None


def expected(content):
    """(report, prices, retailers) of one bundle, or None when unreadable."""
    entries = extracted(content)
    if entries is None:
        return None
    dated = [e.split("/")[0] for e in entries if re.fullmatch(r"\d{4}-\d\d-\d\d", e.split("/")[0]) and "/" in e]
    parent = max(dated) if dated else ""
    counts = {"found": 0, "opened": 0, "omitted": 0, "unreadable": 0}
    read, prices, retailers = [], {}, {}
    for entry in sorted(e for e in entries if e.rpartition("/")[0] == parent and e.endswith(".zip")):
        counts["found"] += 1
        retailer = re.search(r"comercio-sepa-(\d+)", entry.rpartition("/")[2])
        if not retailer or int(retailer[1]) not in ALLOWED:
            counts["omitted"] += 1
            continue
        members = extracted(entries[entry])
        if members is None:
            counts["unreadable"] += 1
            continue
        counts["opened"] += 1
        for name, load, into in (("productos.csv", price_rows, prices), ("comercio.csv", retailer_rows, retailers)):
            member = first_member(members, name)
            if member is not None:
                read.append(f"{entry}/{member}")
                try:
                    load(members[member], into)
                except ValueError:
                    pass  # the file fails whole
    return {**counts, "members": sorted(read, key=str.encode)}, prices, retailers


def price_rows(data, into):
    reader = lines(data)
    id_column = next((c for c in reader.fieldnames or []
                      if "id_comercio" in c.lower().replace(" ", "").replace("﻿", "")), None)
    rows = []
    for row in reader if id_column else []:
        text = {k: (row.get(k) or "").strip() for k in (
            id_column, "id_producto", "id_bandera", "productos_precio_lista", "productos_descripcion", "productos_marca")}
        retailer, banner = integer(text[id_column]), integer(text["id_bandera"])
        try:
            price = float(text["productos_precio_lista"])
        except ValueError:
            continue
        if (not text["id_producto"] or retailer not in ALLOWED or banner is None or price != price
                or not text["productos_descripcion"]):
            continue
        if abs(price) >= 99999999.995 or not -2**31 <= banner < 2**31:
            raise ValueError("cannot be stored")
        cents = decimal.Decimal(repr(price)).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)
        rows.append(((retailer, banner, text["id_producto"]),
                     (cents, text["productos_descripcion"], text["productos_marca"] or None)))
    for key, value in rows:
        order = lambda v: (v[0], v[1].encode(), v[2] is None, (v[2] or "").encode())
        into[key] = min(into.get(key, value), value, key=order)


def retailer_rows(data, into):
    rows = {}
    for row in lines(data):
        retailer, banner = integer(row.get("id_comercio")), integer(row.get("id_bandera"))
        if retailer in ALLOWED and banner is not None:
            if not -2**31 <= banner < 2**31:
                raise ValueError("cannot be stored")
            rows[retailer, banner] = (row.get("comercio_razon_social"), row.get("comercio_bandera_nombre"))
    into.update(rows)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_landed_bundles_against_plain_python(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    files = spark.read.parquet(f"{folder}/bundle_files.parquet").orderBy("landed_at", "bundle").collect()
    want = {f.bundle: expected(f.content) for f in files}
    report = {r.bundle: (r.readable, r.archives_found, r.archives_opened, r.archives_omitted, r.archives_unreadable,
                         r.members_read) for r in jobs.bundle_scan_report(spark, folder).collect()}
    assert report == {b: (False, 0, 0, 0, 0, []) if w is None else (True, *w[0].values()) for b, w in want.items()}

    last = [b for b, w in want.items() if w is not None][-1]
    _, prices, retailers = want[last]
    got = {(r.retailer_id, r.banner_id, r.barcode): tuple(r) for r in jobs.publish_landed_bundles(spark, folder).collect()}
    assert got == {key: (last, *key, *value, *retailers.get(key[:2], (None, None))) for key, value in prices.items()}


def zipped(files):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        for name, data in files.items():
            z.writestr(name, data)
    return buffer.getvalue()
