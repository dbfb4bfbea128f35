"""Column expressions that clean free text: currency, ZIP codes, padding, names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c: Column | str) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


# The white-space characters stripped from both ends of a text field.
WHITE_SPACE = " \t\n\r\f\v"


def strip_ws(c: Column | str) -> Column:
    """Text without leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(as_column(c), F.lit(WHITE_SPACE))


def trim_and_cast(c: Column | str, type_name: str) -> Column:
    """Strip outer white space and convert; NULL when empty or not of the type."""
    text = strip_ws(c)
    return F.when(text != "", text.try_cast(type_name))


def blank_to_null(c: Column | str) -> Column:
    """Text without outer white space, NULL when nothing is left."""
    text = strip_ws(c)
    return F.when(text != "", text)


def parse_currency(c: Column | str, type_name: str = "decimal(12,2)") -> Column:
    """``$33,887`` -> 33887.00: drop every ``$`` and ``,``, trim, read as a number; else NULL."""
    text = strip_ws(F.regexp_replace(as_column(c), r"[$,]", ""))
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), text.try_cast(type_name))


def first_integer(c: Column | str) -> Column:
    """First run of ASCII digits as an int; NULL when there is none or it exceeds int range."""
    digits = F.regexp_extract(as_column(c), r"[0-9]+", 0)
    return F.when(digits != "", digits.try_cast("int"))


def collapse_spaces(c: Column | str) -> Column:
    """Outer white space removed and inner runs of white space made one space."""
    return F.trim(F.regexp_replace(as_column(c), r"\s+", " "))


def snake_case(name: str) -> str:
    """Source header to column name: trim, lower case, spaces and ``-`` become ``_``."""
    return re.sub(r"[\s\-]+", "_", name.strip().lower())
