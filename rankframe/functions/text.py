"""Text expressions: cleaning lookup-table text, parsing feed lines and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_to_null(c: Column | str) -> Column:
    """Remove leading and trailing blanks; text that is then empty becomes null."""
    t = F.trim(_col(c))
    return F.when(F.length(t) > 0, t)


def composite_label(*cols: str, sep: str = ", ") -> Column:
    """Display id such as ``"city, state, station"``."""
    return F.concat_ws(sep, *[F.col(c) for c in cols])


def feed_fields(line: Column | str) -> Column:
    """Split a raw feed line into its fields.

    One trailing carriage return is removed, the line is split on every comma,
    and trailing empty fields are dropped (so an empty line has one empty field).
    Quotes are ordinary characters.
    """
    no_cr = F.regexp_replace(_col(line), r"\r\z", "")
    no_trailing = F.regexp_replace(no_cr, r",+\z", "")
    return F.split(no_trailing, ",", -1)


def is_integer_text(c: Column | str) -> Column:
    """True when the text is an optional sign followed by ASCII digits only."""
    return F.coalesce(_col(c).rlike(r"^[+-]?[0-9]+\z"), F.lit(False))


def reading_date(c: Column | str) -> Column:
    """``YYYYMMDD`` text to a date."""
    return F.to_date(_col(c), "yyyyMMdd")


def year_of(c: Column | str) -> Column:
    """Year of ``YYYYMMDD`` text, from its first four characters, as int."""
    return F.substring(_col(c), 1, 4).cast("int")


def month_text(c: Column | str) -> Column:
    """``YYYYMM`` month of ``YYYYMMDD`` text."""
    return F.substring(_col(c), 1, 6)
