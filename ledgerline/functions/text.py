"""Text helpers: code points and fixed-width cuts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _hex_code_point(char: Column) -> Column:
    digits = F.regexp_replace(F.hex(F.encode(char, "UTF-32")), "^0+", "")
    return F.concat(F.lit("U+"), F.when(F.length(digits) < 4, F.lpad(digits, 4, "0")).otherwise(digits))


def code_points(text: Column) -> Column:
    """Unicode code points of a string, written U+XXXX and joined by spaces."""
    chars = F.regexp_extract_all(text, F.lit("(?s)."), 0)
    return F.array_join(F.transform(chars, _hex_code_point), " ")


def cut(text: Column, width: int) -> Column:
    return F.substring(text, 1, width)
