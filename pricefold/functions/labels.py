"""Display rules of the lookup service: store names and price labels."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from pricefold.config import DEFAULT_STORE_ALIASES


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def display_name(banner_name: Column | str, legal_name: Column | str) -> Column:
    """The banner name, or the legal name when the banner name is null or ''.
    A banner name made of spaces is kept."""
    b = _c(banner_name)
    return F.when(b.isNull() | (b == F.lit("")), _c(legal_name)).otherwise(b)


def store_name(retailer_id: Column | str, display: Column | str,
               aliases: dict[int, tuple[str, tuple[str, ...]]] | None = None) -> Column:
    """Apply the alias rules: for a listed retailer, a display name exactly equal
    to one of its names gets the retailer's prefix."""
    rules = DEFAULT_STORE_ALIASES if aliases is None else aliases
    rid, name = _c(retailer_id), _c(display)
    out = None
    for retailer, (prefix, names) in rules.items():
        cond = (rid == F.lit(retailer)) & name.isin(list(names))
        value = F.concat(F.lit(prefix), name)
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return name if out is None else out.otherwise(name)


def price_label(price: Column | str) -> Column:
    """'$' and the price rounded half to even to a whole number, no separators.

    Works on the stored decimal, so halves are exact: 1200.50 -> '$1200',
    1201.50 -> '$1202', and -0.40 -> '$0'.
    """
    p = _c(price).cast("decimal(12,2)")
    return F.concat(F.lit("$"), F.bround(p, 0).cast("decimal(12,0)").cast("string"))
