"""Row validation of price and retailer lines.

All rules are one projection of built-in expressions, evaluated below any
shuffle and inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from pricefold.config import DEFAULT_ALLOWED_RETAILERS, PRICE_COLUMNS
from pricefold.functions.numbers import is_float_text, is_infinite_text, is_integer_text, stored_price
from pricefold.functions.text import strip_blank


def bind_price_lines(lines: DataFrame, bindings: DataFrame) -> DataFrame:
    """Price lines of files whose header yields rows, with every column the
    header does not bind set to null (which reads blank).

    `bindings` is a per-file table with source_file, yields_rows and the
    has_<column> flags (see price_header_bindings), restricted to the files to
    load.  It has one row per file; adaptive execution broadcasts it after
    measuring it.  The inner join also drops lines of every other file.
    """
    files = bindings.where("yields_rows").select(
        "source_file", *[f"has_{c}" for c in PRICE_COLUMNS[1:]])
    joined = lines.join(files, "source_file", "inner")
    masked = [F.when(F.col(f"has_{c}"), F.col(c)).alias(c) for c in PRICE_COLUMNS[1:]]
    keep = [c for c in lines.columns if c not in PRICE_COLUMNS[1:]]
    return joined.select(*keep, *masked)


def _int_value(stripped: Column, to: str) -> Column:
    return F.when(is_integer_text(stripped), F.replace(stripped, F.lit("_"), F.lit("")).try_cast(to))


def classify_prices(bound: DataFrame,
                    allowed: Sequence[int] = DEFAULT_ALLOWED_RETAILERS) -> DataFrame:
    """Add reject_reason (the first failing rule, or null), a `fatal` flag and
    the typed values of a valid line (price_value is the parsed double the
    stored list_price is rounded from).

    Rules, first failure wins: blank barcode; retailer blank or not an integer;
    retailer not allowed; banner blank or not an integer; price blank or not a
    decimal float ('nan' included); blank description.  A valid line is fatal
    when its value cannot be stored: an infinite price, a price of 10^8 or more
    after rounding to cents, or a banner outside 32 bits.  The line's retailer
    is never compared with the archive's.
    """
    texts = {"_barcode": "id_producto", "_retailer": "id_comercio", "_banner": "id_bandera",
             "_price": "productos_precio_lista", "_description": "productos_descripcion",
             "_brand": "productos_marca"}
    # Three projections, so that every strip, pattern test and cast runs once
    # per line: Spark does not share work between branches of a CASE, and
    # keeps separate projections apart when merging them would repeat
    # expensive expressions.
    stripped = bound.select("*", *[strip_blank(src).alias(alias) for alias, src in texts.items()])
    price = F.col("_price")
    parsed = stripped.select(
        "*",
        is_integer_text(F.col("_retailer")).alias("_retailer_ok"),
        is_integer_text(F.col("_banner")).alias("_banner_ok"),
        (is_float_text(price) | is_infinite_text(price)).alias("_price_ok"))
    valued = parsed.select(
        "*",
        F.when(F.col("_retailer_ok"), F.replace("_retailer", F.lit("_"), F.lit("")).try_cast("bigint"))
        .alias("_retailer_value"),
        F.when(F.col("_banner_ok"), F.replace("_banner", F.lit("_"), F.lit("")).try_cast("int")).alias("_banner_value"),
        F.when(F.col("_price_ok") & ~is_infinite_text(price), F.replace(price, F.lit("_"), F.lit("")).try_cast("double"))
        .alias("_price_double"))
    reason = (F.when(F.col("_barcode") == F.lit(""), F.lit("missing_barcode"))
              .when(~F.col("_retailer_ok"), F.lit("bad_retailer_id"))
              .when(~F.coalesce(F.col("_retailer_value").isin(list(allowed)), F.lit(False)),
                    F.lit("retailer_not_allowed"))
              .when(~F.col("_banner_ok"), F.lit("bad_banner_id"))
              .when(~F.col("_price_ok"), F.lit("bad_price"))
              .when(F.col("_description") == F.lit(""), F.lit("missing_description")))
    brand = F.col("_brand")
    typed = valued.select(
        *bound.columns,
        reason.alias("reject_reason"),
        F.col("_retailer_value").try_cast("int").alias("retailer_id"),
        F.col("_banner_value").alias("banner_id"),
        F.col("_barcode").alias("barcode"),
        stored_price(F.col("_price_double")).alias("list_price"),
        F.col("_price_double").alias("price_value"),
        F.col("_description").alias("description"),
        F.when(brand != F.lit(""), brand).alias("brand"))
    return typed.withColumn("fatal", F.col("reject_reason").isNull()
                            & (F.col("list_price").isNull() | F.col("banner_id").isNull()))


def classify_retailers(lines: DataFrame,
                       allowed: Sequence[int] = DEFAULT_ALLOWED_RETAILERS) -> DataFrame:
    """Add `kept`, `fatal` and the parsed retailer_id and banner_id of retailer
    lines.

    A line is dropped, uncounted, when its retailer id is blank, not an
    integer or not allowed, or its banner id is blank or not an integer.  Ids
    are compared after stripping whitespace; text fields are left untouched.
    A line that passes is fatal instead of kept when its banner does not fit
    32 bits, so that it cannot be stored.
    """
    retailer = strip_blank("id_comercio")
    banner = strip_blank("id_bandera")
    retailer_value = _int_value(retailer, "bigint")
    banner_value = _int_value(banner, "int")
    passes = F.coalesce(retailer_value.isin(list(allowed)), F.lit(False)) & is_integer_text(banner)
    kept = passes & banner_value.isNotNull()
    return (lines.withColumn("kept", kept).withColumn("fatal", passes & banner_value.isNull())
            .withColumn("retailer_id", F.when(kept, retailer_value.cast("int")))
            .withColumn("banner_id", F.when(kept, banner_value)))
