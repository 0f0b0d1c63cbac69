"""Date parsing and quarter labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}$"
ISO_PREFIX_PATTERN = r"^(\d{4}-\d{2}-\d{2})([T ].*)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first_date(c: Column | str) -> Column:
    """Parse ``d/M/yyyy`` (one or two digit day and month); anything else is null."""
    col = _col(c)
    return F.when(col.rlike(DAY_FIRST_PATTERN), F.try_to_date(col, "d/M/yyyy"))


def parse_iso_date_prefix(c: Column | str) -> Column:
    """Parse a text that begins with a real ``yyyy-mm-dd`` date.

    The date may be followed by ``T`` or a space and a time of day; any other text,
    or an impossible date such as ``2020-02-30``, gives null.
    """
    col = _col(c)
    return F.when(col.rlike(ISO_PREFIX_PATTERN),
                  F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd"))


def parse_iso_date_start(c: Column | str) -> Column:
    """The real ``yyyy-mm-dd`` date that a text begins with, whatever follows it."""
    return F.try_to_date(F.regexp_extract(_col(c), r"^\d{4}-\d{2}-\d{2}", 0), "yyyy-MM-dd")


def quarter_label(date: Column | str) -> Column:
    """Quarter label such as ``2020Q1``; labels sort in time order as text."""
    d = _col(date)
    return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))


def year_from_quarter(label: Column | str) -> Column:
    """The year of a quarter label, as text."""
    return F.substring(_col(label), 1, 4)
