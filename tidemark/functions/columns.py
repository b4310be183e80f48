"""Column expressions shared by the operators: parsing, normalising, percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed writes dates as e.g. "2021-03-04 00:00"; the time of day is discarded.
FEED_DATE_FORMAT = "yyyy-MM-dd HH:mm"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_feed_date(c: str | Column = "transfer_date") -> Column:
    """Date of a feed timestamp string; null unless it is a real date written exactly
    ``yyyy-MM-dd HH:mm`` with two-digit fields.

    ``try_to_date`` is strict under Spark's default parser: one-digit fields, impossible
    days such as 30 February, other layouts and trailing text all give null, and it
    never raises, whatever the session's ANSI setting.
    """
    # the parser also takes signed years of more digits
    return F.when(_col(c).rlike(r"\A[0-9]{4}-"), F.try_to_date(_col(c), FEED_DATE_FORMAT))


def normalize_postcode(c: str | Column = "postcode") -> Column:
    """Upper case, with leading and trailing U+0020 spaces removed; tabs stay.

    A blank postcode becomes the empty string.
    """
    return F.trim(F.upper(_col(c)), F.lit(" "))


def postcode_district(c: str | Column = "postcode") -> Column:
    """The outward code: the text before the first space, or all of it."""
    return F.substring_index(_col(c), " ", 1)


def year_month(c: str | Column = "transfer_date") -> Column:
    """The ``yyyy-MM`` month of a date column."""
    return F.date_format(_col(c), "yyyy-MM")


def round_half_away(c: Column, scale: int = 2) -> Column:
    """Round half away from zero on the decimal value that the double prints as.

    Spark's ``round`` on a double rounds its shortest decimal representation
    half-up, so ``round(1.005, 2)`` is 1.01.
    """
    return F.round(c, scale)


def pct_change(new: str | Column, base: str | Column, scale: int = 2) -> Column:
    """``(new - base) / base * 100`` rounded to ``scale`` places; null when base is 0 or null."""
    n, b = _col(new), _col(base)
    return round_half_away(F.try_divide(n - b, b) * F.lit(100), scale)


def status_is(statuses: tuple[str, ...] | list[str], c: str | Column = "record_status") -> Column:
    """True when the record status is exactly one of ``statuses`` (case matters);
    false, never null, otherwise."""
    return F.coalesce(_col(c).isin(list(statuses)), F.lit(False))
