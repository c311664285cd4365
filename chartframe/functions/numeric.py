"""Numeric expressions: order-independent rounding, finiteness, safe correlation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this magnitude a 12-significant-digit value has no fractional part left to round.
_ROUND_LIMIT = 9e12


def is_finite(c: Column) -> Column:
    """True for a non-null number that is neither NaN nor infinite (Spark has no isfinite)."""
    # NaN compares above infinity in Spark, and null gives false through coalesce.
    return F.coalesce(F.abs(c.cast("double")) < F.lit(float("inf")), F.lit(False))


def finite_or_null(c: Column) -> Column:
    """The value as double when finite, else null."""
    d = c.cast("double")
    return F.when(is_finite(d), d)


def zero_normalized(c: Column) -> Column:
    """Map -0.0 to 0.0 so that both count as one value; NaN stays NaN."""
    d = c.cast("double")
    return F.when(d == F.lit(0.0), F.lit(0.0)).otherwise(d)


def round_half_up(c: Column, places: int) -> Column:
    """Round half away from zero to ``places`` decimals, exact on ties of the decimal text.

    Rounds through DECIMAL so that 0.125 -> 0.13 regardless of binary representation.
    """
    d = c.cast("double")
    txt = F.format_string("%.17g", d)
    dec = txt.try_cast("decimal(38,18)")
    rounded = F.round(dec, places).cast("double")
    return F.when(is_finite(d) & (F.abs(d) < F.lit(1e18)), rounded).otherwise(d)


def stable_round(c: Column) -> Column:
    """Cut to 12 significant digits, then round half away from zero to 6 decimals.

    Sums and averages of doubles depend on the order in which Spark adds partial
    results. Cutting to 12 significant digits first removes that noise, so the
    same data gives the same value on every run and any partitioning. NaN and
    infinities pass through unchanged; null stays null.
    """
    cut = F.format_string("%.12g", c.cast("double")).try_cast("double")
    scaled = F.floor(F.abs(cut) * F.lit(1e6) + F.lit(0.5)).cast("double") / F.lit(1e6)
    # NaN, infinities and null fail the comparison and pass through as they are.
    return F.when(F.abs(cut) < F.lit(_ROUND_LIMIT), F.signum(cut) * scaled + F.lit(0.0)).otherwise(cut)


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation aggregate over rows where both sides are non-null.

    Null instead of an error when a side is constant or fewer than two pairs exist.
    NaN or infinity among the values give a NaN result; pass the aggregated value
    through :func:`finite_pearson` to turn that into null.
    """
    xd = x.cast("double")
    yd = y.cast("double")
    both = xd.isNotNull() & yd.isNotNull()
    xp = F.when(both, xd)
    yp = F.when(both, yd)
    return F.try_divide(F.covar_pop(xp, yp), F.stddev_pop(xp) * F.stddev_pop(yp))


def finite_pearson(r: Column) -> Column:
    """A correlation as computed by :func:`pearson`, null unless finite.

    Apply it to a column holding the aggregate's result (after the aggregation),
    not to the aggregate itself, to keep the plan's expressions small.
    """
    return F.when(is_finite(r), r)
