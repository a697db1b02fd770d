"""CSV line splitting and strict parsers for numeric and date fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf',((?:"{_INSIDE_QUOTES}"?)?+[^,]*+)'
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"?(.*)'
_US_DATE = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4})\z"


def split_line(column: str) -> Column:
    """Split a CSV line into any number of fields and unquote them. An unclosed quote runs to the end of the line."""
    line = col(column)
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    suffix = regexp_extract(field, _QUOTED_FIELD, 2)
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse an integer with optional sign and surrounding spaces; null if it is malformed or overflows ``data_type``."""
    return when(text.rlike(r"\A *+[+-]?\d++ *+\z"), text.try_cast(data_type))


def parse_finite_double(text: Column) -> Column:
    """Parse a finite double, such as ``5.`` or ``.5``, with optional sign, exponent and surrounding spaces; else null."""
    is_well_formed = text.rlike(
        r"\A *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+\z"
    )
    number = text.try_cast("double")
    return when(is_well_formed & (F.abs(number) < float("inf")), number)


def parse_us_date(text: Column) -> Column:
    """Parse an ``M/d/yyyy`` date, or return null if it is invalid."""
    return when(
        text.rlike(_US_DATE),
        regexp_replace(text, _US_DATE, "$3-$1-$2").try_cast("date"),
    )
