"""Integer and price parsing with the feed's rules.

Validity is decided by pattern before any cast: Spark's casts accept forms
the feed rejects ('1.5d', '2f', hex floats) and reject forms it accepts
('1_000').  Values are then produced with try_cast, so nothing throws.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from pricefold.functions.text import strip_blank

_DIGITS = "[0-9](?:_?[0-9])*"
# Optional sign, ASCII digits, single underscores between digits.
INTEGER_PATTERN = f"^[+-]?{_DIGITS}$"
# Decimal float: optional sign, digits with an optional point (or a point and
# digits), optional exponent; underscores only between digits.
FLOAT_PATTERN = f"^[+-]?(?:{_DIGITS}(?:\\.(?:{_DIGITS})?)?|\\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?$"
# Infinity spelled 'inf' or 'infinity' in any case, with an optional sign.
INFINITY_PATTERN = "^(?i)[+-]?inf(?:inity)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_integer_text(stripped: Column | str) -> Column:
    """True when an already stripped text is an integer literal."""
    return _c(stripped).rlike(INTEGER_PATTERN)


def _int_digits(stripped: Column) -> Column:
    return F.replace(stripped, F.lit("_"), F.lit(""))


def parse_int(col: Column | str) -> Column:
    """Strip, check the integer pattern, and return an int, or null when the
    text is not an integer or does not fit 32 bits."""
    s = strip_blank(col)
    return F.when(is_integer_text(s), _int_digits(s).try_cast("int"))


def parse_long(col: Column | str) -> Column:
    """Like parse_int, for 64-bit values."""
    s = strip_blank(col)
    return F.when(is_integer_text(s), _int_digits(s).try_cast("bigint"))


def is_float_text(stripped: Column | str) -> Column:
    """True when an already stripped text is a finite decimal float literal."""
    return _c(stripped).rlike(FLOAT_PATTERN)


def is_infinite_text(stripped: Column | str) -> Column:
    """True when an already stripped text spells infinity ('nan' does not count)."""
    return _c(stripped).rlike(INFINITY_PATTERN)


def price_double(stripped: Column | str) -> Column:
    """The double a decimal float text parses to, or null for other texts.
    Exponents beyond the double range give +-Infinity, as Python's float does."""
    s = _c(stripped)
    return F.when(is_float_text(s), F.replace(s, F.lit("_"), F.lit("")).try_cast("double"))


def stored_price(d: Column) -> Column:
    """decimal(10,2) of a parsed price double; null when infinite, NaN or of
    magnitude 10^8 or more after rounding half away from zero to cents.

    Spark's double -> decimal cast goes through the shortest decimal text of
    the double and rounds HALF_UP.
    """
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d.try_cast("decimal(10,2)"))


def parse_price(stripped: Column | str) -> Column:
    """Stored price: the parsed float's shortest decimal text rounded half away
    from zero to cents, as decimal(10,2); null when not a number, infinite or
    too large to store.

    Spark's double -> decimal cast goes through the shortest decimal text of
    the double and rounds HALF_UP, which is exactly that rule.
    """
    return stored_price(price_double(stripped))


_SCI = "^(-?)([0-9])\\.([0-9]+)E(-?[0-9]+)$"


def python_float_text(d: Column | str) -> Column:
    """Shortest decimal text of a double in Python's repr() form.

    Spark writes 1.23456789E7 where Python writes 12345678.9, and 1.0E-5 where
    Python writes 1e-05.  Both carry the same shortest digits, so only the
    notation is rewritten: plain for decimal exponents -4..15, otherwise
    '<mantissa>e<sign><two or more exponent digits>', a whole mantissa bare.
    """
    s = _c(d).cast("string")
    sign = F.regexp_extract(s, _SCI, 1)
    lead = F.regexp_extract(s, _SCI, 2)
    frac = F.regexp_replace(F.regexp_extract(s, _SCI, 3), "0+$", "")
    exp = F.regexp_extract(s, _SCI, 4).try_cast("int")
    digits = F.concat(lead, frac)
    n_digits = F.length(digits)
    whole = exp + 1
    plain_large = F.when(
        n_digits > whole,
        F.concat(sign, F.substring(digits, F.lit(1), whole), F.lit("."),
                 F.substring(digits, whole + 1, n_digits)),
    ).otherwise(F.concat(sign, F.rpad(digits, whole, "0"), F.lit(".0")))
    plain_small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    mantissa = F.when(frac == F.lit(""), lead).otherwise(F.concat(lead, F.lit("."), frac))
    scientific = F.concat(
        sign, mantissa, F.lit("e"), F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(exp) < 10, F.concat(F.lit("0"), F.abs(exp).cast("string")))
        .otherwise(F.abs(exp).cast("string")))
    converted = (F.when((exp >= 0) & (exp < 16), plain_large)
                 .when((exp < 0) & (exp >= -4), plain_small)
                 .otherwise(scientific))
    return F.when(s.rlike(_SCI), converted).otherwise(s)
