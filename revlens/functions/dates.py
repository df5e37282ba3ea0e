"""Date columns parsed strictly from review text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A review date is accepted only in this exact shape; anything else is unknown.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_DAY_FORMAT = "yyyy-MM-dd"
ISO_SECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(text) -> Column:
    """DATE for text that is exactly ``yyyy-MM-dd`` and a real calendar day, else null."""
    t = _col(text)
    return F.when(t.rlike(ISO_DAY_PATTERN), F.try_to_date(t, ISO_DAY_FORMAT))


def review_year(text) -> Column:
    """Year of a strictly parsed review date, else null."""
    return F.year(strict_date(text))


def review_month(text) -> Column:
    """Month (1-12) of a strictly parsed review date, else null."""
    return F.month(strict_date(text))


def year_prefix(text, year: int) -> Column:
    """A cheap, pushable pre-filter for one year: the text starts with ``yyyy-``.

    Parquet can skip row groups with it; callers still compare the parsed year.
    """
    return _col(text).startswith(f"{int(year):04d}-")


def in_year(text, year: int | None) -> Column:
    """Rows whose parsed review date falls in ``year``; every row when ``year`` is None."""
    if year is None:
        return F.lit(True)
    return year_prefix(text, year) & (review_year(text) == F.lit(int(year)))


def iso_second(ts) -> Column:
    """ISO-8601 text to the second, in UTC whatever the session time zone, e.g. ``2017-01-02T03:04:05Z``."""
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), _col(ts)), ISO_SECOND_FORMAT)


def utc_day(ts) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
