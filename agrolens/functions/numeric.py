"""Numeric rules: safe ratios, rounding modes and null-preserving clamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """num / den as double; NULL when den is 0 or NULL (never an error under ANSI mode)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct(num, den) -> Column:
    """num / den x 100; NULL when den is 0 or NULL."""
    return ratio(num, den) * F.lit(100.0)


def pct_times_first(num, den) -> Column:
    """num x 100 / den, multiplying before dividing; NULL when den is 0 or NULL."""
    return F.try_divide(_col(num).cast("double") * F.lit(100.0), _col(den).cast("double"))


def round_half_up(c, places: int = 0) -> Column:
    """Round half away from zero."""
    return F.round(_col(c), places)


def round_half_even(c, places: int = 0) -> Column:
    """Round half to even (banker's rounding)."""
    return F.bround(_col(c), places)


def clip(c, low: float, high: float) -> Column:
    """Clamp into [low, high]; NULL stays NULL (``greatest`` alone would turn NULL into ``low``)."""
    x = _col(c)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.greatest(x, F.lit(low)), F.lit(high)))


def zero_if_null(c) -> Column:
    return F.coalesce(_col(c), F.lit(0))


def exact_mean(c) -> Column:
    """Mean of values of up to twelve decimals, summed and divided as decimals.

    Double sums depend on the order rows arrive in, which can tip a mean that lies exactly on a rounding
    tie either way; decimal sums cannot.
    """
    return F.avg(_col(c).cast("decimal(28,12)"))


def rounded_mean(c, places: int, half_even: bool = False) -> Column:
    """``exact_mean`` rounded to ``places`` (half to even or half away from zero), as a double."""
    rounder = F.bround if half_even else F.round
    return rounder(exact_mean(c), places).cast("double")


# Text shapes of a decimal number (optional sign, digits with an optional fraction, optional exponent)
# and of an integer.
NUMBER_SHAPE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
INTEGER_SHAPE = r"^[+-]?\d+$"


def parse_number(text, to: str = "double") -> Column:
    """Text read as a number when it has the shape of one, else NULL, also when ``to`` cannot hold it."""
    t = _col(text)
    shape = INTEGER_SHAPE if to in ("bigint", "long", "int") else NUMBER_SHAPE
    return F.when(t.rlike(shape), t.try_cast(to))
