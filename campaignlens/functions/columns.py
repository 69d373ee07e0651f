"""Column expressions shared by the operators.

All are built from Spark's own functions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000.0


def col_or(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def micros_to_units(c: str | Column) -> Column:
    """Integer micros to currency units."""
    return col_or(c) / F.lit(MICROS)


def first_positive(*cols: str | Column) -> Column:
    """The first strictly positive value among ``cols``, else 0."""
    picks = [F.when(col_or(c) > 0, col_or(c)) for c in cols]
    return F.coalesce(*picks, F.lit(0))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den``; NULL when the denominator is NULL or zero."""
    return F.try_divide(col_or(num), F.when(col_or(den) != 0, col_or(den)))


def last_segment(c: str | Column, sep: str = "/") -> Column:
    """Text after the last ``sep`` (the whole text when there is none)."""
    return F.substring_index(col_or(c), sep, -1)


def text_to_long(c: str | Column) -> Column:
    """Text read as an integer; NULL when it is not one."""
    return col_or(c).try_cast("bigint")


def yes_no(cond: Column) -> Column:
    """'YES' when ``cond`` holds, else 'NO' (NULL included)."""
    return F.when(cond, F.lit("YES")).otherwise(F.lit("NO"))


def window_bounds(as_of: date, start_days: int = 90, end_days: int = 1) -> tuple[date, date]:
    """First and last day of the reporting window ending before ``as_of``."""
    return as_of - timedelta(days=start_days), as_of - timedelta(days=end_days)


def in_window(c: str | Column, as_of: date, start_days: int = 90, end_days: int = 1) -> Column:
    """``as_of - start_days <= c <= as_of - end_days``, with date literals so the
    range reaches the Parquet scan."""
    lo, hi = window_bounds(as_of, start_days, end_days)
    return col_or(c).between(F.lit(lo), F.lit(hi))


def mask_text(c: str | Column, filler: str) -> Column:
    """First two characters + filler + last character (code points)."""
    c = col_or(c)
    return F.concat(F.substring(c, 1, 2), F.lit(filler), F.substring(c, -1, 1))


def classify_orientation(ratio: str | Column) -> Column:
    """landscape, square or portrait from a ratio; NULL stays NULL."""
    r = col_or(ratio)
    return (F.when(r > 1, F.lit("landscape"))
            .when(r == 1, F.lit("square"))
            .when(r < 1, F.lit("portrait")))


def video_label(ratio: str | Column) -> Column:
    """Report label of a video asset from its ratio; unknown ratios read as vertical."""
    r = col_or(ratio)
    return (F.when(r == 1, F.lit("SQUARE VIDEO"))
            .when(r > 1, F.lit("HORIZONTAL VIDEO"))
            .otherwise(F.lit("VERTICAL VIDEO")))


def two_decimal_ratio(w: str | Column, h: str | Column) -> Column:
    """Width / height to two decimals, with the square band made exact.

    ``199*h < 200*w <= 201*h`` gives exactly 1.00; above the band the value is
    at least 1.01 and below it at most 0.99. Elsewhere the quotient is rounded
    half up with exact decimal arithmetic, so no binary rounding creeps in and
    no product of two large integers can overflow.
    """
    w, h = col_or(w).cast("decimal(20,0)"), col_or(h).cast("decimal(20,0)")
    hundredths = F.floor((F.lit(200) * w + h) / (F.lit(2) * h))
    rounded = hundredths / F.lit(100.0)
    square = (F.lit(199) * h < F.lit(200) * w) & (F.lit(200) * w <= F.lit(201) * h)
    return (F.when(square, F.lit(1.0))
            .when(F.lit(200) * w > F.lit(201) * h, F.greatest(rounded, F.lit(1.01)))
            .otherwise(F.least(rounded, F.lit(0.99))))
