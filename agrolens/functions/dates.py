"""Date expressions: UTC day of an instant, month labels and mixed-format parsing."""

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from agrolens.constants import ORDER_DATE_FORMATS
from agrolens.functions.text import strip_ws

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def year_month(d) -> Column:
    """``yyyy-MM`` label of a date; NULL for NULL."""
    return F.date_format(_col(d), "yyyy-MM")


def month_start(d) -> Column:
    return F.trunc(_col(d), "month")


def parse_mixed_dates(c, formats=ORDER_DATE_FORMATS) -> Column:
    """First (format, shape) whose shape matches the stripped text and whose format parses it.

    Impossible dates (31/02/2025) and junk give NULL. Matching the shape first means a value is only
    handed to the parsers that can read it, which keeps failed parses (costly) to impossible dates.
    """
    s = strip_ws(c)
    return F.coalesce(*[F.when(s.rlike(shape), F.try_to_date(s, fmt)) for fmt, shape in formats])


def date_lit(d: _dt.date) -> Column:
    return F.lit(d).cast("date")
