"""Whitespace handling that matches the feed loader's notion of blank."""

from __future__ import annotations

import sys

from pyspark.sql import Column, functions as F

# Every character Python's str.isspace() accepts: ASCII and Unicode spaces,
# tabs, line breaks, the no-break spaces, line and paragraph separators and the
# information separators U+001C..U+001F.  Spark's trim() only removes ' '.
WHITESPACE_CHARS = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())


def strip_blank(col: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; null becomes ''.

    Inner whitespace is kept.  One call without a test of the ends before it:
    Java compiles only methods of up to 8,000 bytes to machine code, and the
    rules for price lines, which strip six columns, all end up in one method.
    """
    return F.btrim(F.coalesce(col, F.lit("")), F.lit(WHITESPACE_CHARS))


def is_blank(col: Column | str) -> Column:
    """True when the value is null, empty or only whitespace."""
    return strip_blank(col) == F.lit("")
