"""Exact rounding and safe division.

Rates are rounded half up from exact integer or decimal values, never from
doubles, so that the same inputs give the same digits on every engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RATIO_DECIMAL = "decimal(38,18)"


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def percent_half_up(num: Column, den: Column, digits: int = 2) -> Column:
    """``num / den * 100`` rounded half up to ``digits``; NULL when ``den`` is 0 or NULL.

    Works on non-negative integer counts with integer arithmetic only.
    """
    scale = 10**digits
    n = num.cast("long")
    d = den.cast("long")
    scaled = _div(n * F.lit(200 * scale) + d, d * F.lit(2))
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast("double")).otherwise(
        scaled.cast("double") / F.lit(float(scale))
    )


def micros_to_units_half_up(micros: Column, unit_micros: int, digits: int = 0) -> Column:
    """A duration in microseconds as ``unit_micros`` units, rounded half up to ``digits``."""
    m = micros.cast("decimal(38,0)")
    value = m / F.lit(unit_micros).cast("decimal(38,0)")
    return F.round(value.cast("decimal(38,8)"), digits).cast("double")


def ms_half_up(micros: Column) -> Column:
    """Microseconds to whole milliseconds, half up, exactly."""
    m = micros.cast("long")
    whole = F.when(m >= 0, _div(m * 2 + 1000, F.lit(2000))).otherwise(-_div(-m * 2 + 1000, F.lit(2000)))
    return F.when(m.isNull(), F.lit(None).cast("double")).otherwise(whole.cast("double"))


def seconds_1dp_half_up(micros: Column) -> Column:
    """Microseconds to seconds with one decimal, half up, exactly."""
    m = micros.cast("long")
    tenths = F.when(m >= 0, _div(m * 2 + 100000, F.lit(200000))).otherwise(-_div(-m * 2 + 100000, F.lit(200000)))
    return F.when(m.isNull(), F.lit(None).cast("double")).otherwise(tenths.cast("double") / F.lit(10.0))


def as_ratio_decimal(ratio: Column) -> Column:
    """A 0..1 ratio as a decimal, so that sums and means are exact."""
    return ratio.cast(RATIO_DECIMAL)


def mean_percent_half_up(mean_ratio: Column, digits: int) -> Column:
    """A decimal mean ratio times 100, rounded half up."""
    return F.round(mean_ratio * F.lit(100), digits).cast("double")


def round_half_up(value: Column, digits: int) -> Column:
    """Round a double half up through its decimal form."""
    return F.round(value.cast("decimal(38,12)"), digits).cast("double")


def exact_delta(current: Column, base: Column) -> Column:
    """``current - base`` computed on decimals, NULL when either side is."""
    return (current.cast("decimal(38,12)") - base.cast("decimal(38,12)")).cast("double")
