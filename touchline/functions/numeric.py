"""Exact rounding of ratios.

Dividing decimals in Spark rounds the quotient at a working scale, and a
second rounding to the wanted scale can then move a value across a tie.  The
ratios here are computed with integer arithmetic instead and rounded half away
from zero exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for integers a >= 0, b > 0, exact in decimal(38,0)."""
    a = a.cast(_WIDE)
    b = b.cast(_WIDE)
    return ((a - F.pmod(a, b)) / b).cast(_WIDE)


def round_div(num: Column, den: Column, scale: int, precision: int = 38) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places.

    Both arguments are integers (integral or scale-0 decimal columns).  A zero
    or NULL denominator gives NULL.
    """
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    unit = F.lit(10**scale).cast(_WIDE)
    magnitude = _floor_div(F.abs(n) * unit * 2 + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    value = (signed.cast(f"decimal(38,{scale})") / unit).cast(f"decimal({precision},{scale})")
    return F.when(d != 0, value)
