"""Ratios rounded half up at a fixed number of decimal places."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_ratio(num: Column | str, den: Column | str, scale: int = 4) -> Column:
    """``num / den`` as an exact ratio, rounded half up to ``scale`` places.

    Rounding a floating-point quotient can land on the wrong side of a
    midpoint (57/800 is 0.07125 exactly, but not as a double), and rounding a
    decimal quotient rounds twice. This stays in exact integer arithmetic:
    ``(2 * |num| * 10^scale + |den|) div (2 * |den|)`` is the half-up rounded
    magnitude, and the sign is applied afterwards (half away from zero).
    NULL when either side is NULL or the denominator is zero.
    """
    n = (F.col(num) if isinstance(num, str) else num).cast("decimal(38,0)")
    d = (F.col(den) if isinstance(den, str) else den).cast("decimal(38,0)")
    unit = 10**scale
    magnitude = F.call_function(
        "div",
        (F.abs(n) * F.lit(2 * unit) + F.abs(d)).cast("decimal(38,0)"),
        # A zero denominator gives NULL below; it must not fail the division.
        F.nullif(F.abs(d) * F.lit(2), F.lit(0)).cast("decimal(38,0)"),
    )
    signed = F.signum(n) * F.signum(d) * magnitude.cast("double")
    return F.when(d != 0, signed / F.lit(float(unit)))
