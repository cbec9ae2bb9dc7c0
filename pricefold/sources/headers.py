"""How each file's header line binds the canonical feed columns.

Every file is bound by its own header, by name, never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pricefold.config import PRICE_COLUMNS

_OTHER_PRICE_COLUMNS = PRICE_COLUMNS[1:]


def header_names(header) -> F.Column:
    """Header split on '|' after removing one leading BOM and trailing CR/LF."""
    text = F.regexp_replace(F.regexp_replace(header, "^\ufeff", ""), "[\r\n]+$", "")
    return F.split(text, "\\|", -1)


def price_header_bindings(headers: DataFrame) -> DataFrame:
    """One row per price file (kind 'productos').

    retailer_column is the first name that, lower-cased without spaces and BOM,
    contains 'id_comercio'; without one the file yields no rows.  Each other
    canonical column binds only to an exactly equal name.  has_<column> flags
    say which canonical columns the file binds; an unbound column reads blank.
    """
    names = header_names(F.col("header"))
    retailer = F.try_element_at(
        F.filter(names, lambda n: F.lower(F.regexp_replace(n, "[ \ufeff]", "")).contains("id_comercio")),
        F.lit(1))
    flags = {c: F.array_contains(names, c) for c in _OTHER_PRICE_COLUMNS}
    bound = F.filter(
        F.array(F.when(retailer.isNotNull(), F.lit(PRICE_COLUMNS[0])),
                *[F.when(flags[c], F.lit(c)) for c in _OTHER_PRICE_COLUMNS]),
        lambda x: x.isNotNull())
    return headers.where(F.col("kind") == F.lit("productos")).select(
        "source_file", "bundle",
        retailer.alias("retailer_column"),
        bound.alias("bound_columns"),
        retailer.isNotNull().alias("yields_rows"),
        *[flags[c].alias(f"has_{c}") for c in _OTHER_PRICE_COLUMNS],
    )
