"""Column expressions over the text dates of the reports.

Dates arrive as ``MM/DD/YYYY 12:00:00 AM`` with optional leading zeros, sometimes as ISO
text, empty or NULL. Two readings exist and both are needed:

* token reading (:func:`date_token`): split the text before the first space on ``/`` and
  read tokens as integers, without validating the date. ``02/30/2015`` is year 2015,
  month 2. This is how years and months are grouped.
* calendar reading (:func:`calendar_date`): the same text must be a real calendar date,
  else NULL. This is used wherever day arithmetic is done.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.text import as_column


def date_text(c: Column | str) -> Column:
    """The part of a date text before its first space."""
    return F.substring_index(as_column(c), " ", 1)


def split_token(c: Column | str, sep: str, index: int) -> Column:
    """Token ``index`` (0-based) of ``c`` split on the regex ``sep``; NULL when missing."""
    return F.get(F.split(as_column(c), sep), index)


def date_token(c: Column | str, index: int) -> Column:
    """Token ``index`` (0-based) of the ``/``-split date text, as an int; NULL if not one."""
    return split_token(date_text(c), "/", index).try_cast("int")


def month_of(c: Column | str) -> Column:
    """Month number read from a ``month/day/year`` text date, not validated."""
    return date_token(c, 0)


def year_of(c: Column | str) -> Column:
    """Year read from a ``month/day/year`` text date, not validated."""
    return date_token(c, 2)


def calendar_date(c: Column | str) -> Column:
    """The text before the first space as a ``DATE``; NULL unless a valid calendar date.

    Leading zeros are optional (``1/8/2015`` and ``01/08/2015`` agree) and the year has
    four digits.
    """
    text = date_text(c)
    return F.when(text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(text, "M/d/yyyy"))


def is_readable_date(c: Column | str) -> Column:
    """True when the text before the first space has the ``month/day/year`` digit shape."""
    return date_text(c).rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")


def valid_time_of_day(t: Column | str) -> Column:
    """True for an HHMM time with hour 0-23 and minutes 0-59."""
    t = as_column(t)
    return t.isNotNull() & (t >= 0) & (F.floor(t / 100) <= 23) & (t % 100 <= 59)


def occurrence_timestamp(date_col: Column | str, time_col: Column | str) -> Column:
    """Occurrence as ``TIMESTAMP_NTZ``: calendar date plus HHMM time; NULL if either is invalid."""
    d = calendar_date(date_col)
    t = as_column(time_col)
    minutes = F.floor(t / 100) * 60 + t % 100
    midnight = F.to_timestamp_ntz(F.date_format(d, "yyyy-MM-dd"), F.lit("yyyy-MM-dd"))
    return F.when(
        d.isNotNull() & valid_time_of_day(t),
        midnight + F.make_dt_interval(F.lit(0), F.lit(0), minutes.cast("int")),
    )
