"""Column expressions that map codes and measures to labels, with native ``CASE`` logic."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.text import as_column
from blotter.schemas import (
    AGE_BAND_NONE,
    AGE_BANDS,
    DAY_PART_DEFAULT,
    DAY_PARTS,
    DESCENT_DEFAULT,
    DESCENT_LABELS,
    FIREARM_CODES,
)


def day_part(
    time_occ: Column | str,
    parts: list[tuple[str, int, int]] = DAY_PARTS,
    default: str = DAY_PART_DEFAULT,
) -> Column:
    """Part of the day for an HHMM time: ``hour = floor(t / 100)`` bucketed by ``parts``.

    Hours outside every part, out-of-range times included, get ``default``; a NULL time
    gives NULL rather than ``default``.
    """
    t = as_column(time_occ)
    hour = F.floor(t / 100)
    expr = F.when(t.isNull(), F.lit(None).cast("string"))
    for label, lo, hi in parts:
        expr = expr.when((hour >= lo) & (hour < hi), F.lit(label))
    return expr.otherwise(F.lit(default))


def decode_labels(code: Column | str, labels: dict[str, str], default: str) -> Column:
    """Look ``code`` up in a literal map; unknown codes give ``default``, NULL stays NULL."""
    table = F.create_map(*[F.lit(x) for x in chain.from_iterable(labels.items())])
    c = as_column(code)
    return F.when(c.isNotNull(), F.coalesce(F.try_element_at(table, c), F.lit(default)))


def descent_label(code: Column | str) -> Column:
    """Readable victim descent for a one-letter code (case-sensitive)."""
    return decode_labels(code, DESCENT_LABELS, DESCENT_DEFAULT)


def is_firearm(weapon_code: Column | str, codes: tuple[int, int] = FIREARM_CODES) -> Column:
    """True for weapon codes in the firearm range, NULL for a NULL code."""
    return as_column(weapon_code).between(codes[0], codes[1])


def weapon_class(weapon_code: Column | str) -> Column:
    """``firearm`` for codes 100-199, ``none`` for NULL, else ``other``."""
    w = as_column(weapon_code)
    return F.when(w.isNull(), "none").when(is_firearm(w), "firearm").otherwise("other")


def age_band(age: Column | str) -> Column:
    """Victim age band; 0 (a business), negative or NULL ages are ``none``."""
    a = as_column(age)
    expr = F.when(a.isNull() | (a <= 0), F.lit(AGE_BAND_NONE))
    for label, lo, hi in AGE_BANDS:
        cond = a >= lo if hi is None else a.between(lo, hi)
        expr = expr.when(cond, F.lit(label))
    return expr
