"""Barcode suggestions and suspect prices against plain Python."""

import random
from decimal import Decimal

from pricefold.operators.outliers import suspect_prices
from pricefold.operators.suggestions import suggest_barcodes


def slips(text, alphabet):
    out = {text[:i] + text[i + 1:] for i in range(len(text))}
    out |= {text[:i] + c + text[i + k:] for i in range(len(text) + 1) for c in alphabet for k in (0, 1)}
    return (out | {text[:i] + text[i + 1] + text[i] + text[i + 2:] for i in range(len(text) - 1)}) - {text}


def test_suggestions_equal_brute_force(spark):
    draw = random.Random(3)
    codes = sorted({"".join(draw.choice("012a") for _ in range(draw.randint(1, 5))) for _ in range(150)})
    # Made-up requests: short codes over few characters, so that most are close to several.
    texts = ["".join(draw.choice("012aA") for _ in range(draw.randint(1, 6))) for _ in range(150)]
    texts += ["", " ", " 012 ", " 12", "12", "000", "0" * 3000 + "12", "é1"]
    texts = [t for t in texts if t not in codes]
    requests = [(i, t) for i, t in enumerate(texts)] + [(0, texts[0]), (9999, texts[0])]
    expected = set()
    for text in set(texts):
        typed, asked = text.strip(), len({i for i, t in requests if t == text})
        near = slips(typed, "012aAé") if len(typed) < 100 else set()
        for code in codes if typed else ():
            if typed.lstrip("0") == code.lstrip("0"):
                expected.add((text, code, "same_code", asked))
            elif code in near:
                expected.add((text, code, "one_slip", asked))
    found = suggest_barcodes(spark.createDataFrame(requests, "request_id long, barcode string"),
                             spark.createDataFrame([(c,) for c in codes * 2], "barcode string")).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_suspect_prices(spark):
    def line(no, barcode, price, banner=1):
        return "b", "f", no, 1, banner, barcode, Decimal(price)

    # Made-up prices: usual price 3.00 for A (lower middle of four), none for B, which has two priced lines.
    lines = [line(1, "A", "3.00"), line(2, "A", "9.01"), line(3, "A", "9.00", 2), line(4, "A", "1.00", 3), line(5, "A", "0.00", 4),
             line(6, "B", "1.00"), line(7, "B", "50.00"), line(8, "B", "0.00")]
    kept = {}
    for bundle, _, _, retailer, banner, barcode, price in lines:
        key = (bundle, retailer, banner, barcode)
        kept[key] = min(price, kept.get(key, price))
    found = suspect_prices(
        spark.createDataFrame(lines, "bundle string, source_file string, line_no long, retailer_id int, banner_id int, barcode string, list_price decimal(10,2)"),
        spark.createDataFrame([(*k, p) for k, p in kept.items()], "bundle string, retailer_id int, banner_id int, barcode string, list_price decimal(10,2)"))
    assert {(r.line_no, r.usual_price, r.published) for r in found.collect()} == {(2, Decimal("3.00"), False), (5, Decimal("3.00"), True)}
