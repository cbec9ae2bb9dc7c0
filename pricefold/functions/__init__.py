"""Column -> Column functions: text cleanup, number parsing and display rules."""

from pricefold.functions.text import strip_blank, is_blank
from pricefold.functions.numbers import (
    is_integer_text, parse_int, parse_long, is_float_text, is_infinite_text,
    price_double, parse_price, python_float_text,
)
from pricefold.functions.labels import display_name, store_name, price_label
from pricefold.functions.calendar import local_date, feed_day

__all__ = [
    "strip_blank", "is_blank", "is_integer_text", "parse_int", "parse_long",
    "is_float_text", "is_infinite_text", "price_double", "parse_price",
    "python_float_text", "display_name", "store_name", "price_label",
    "local_date", "feed_day",
]
