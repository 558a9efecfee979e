"""Two-place ratios with the two rounding conventions reports use.

* exact: the exact rational ``scale * num / den`` rounded half away from
  zero, as SQL ``ROUND`` on a numeric does.  It is computed in integer
  arithmetic, so 1/8 always gives 0.13 and never depends on binary floating
  point.
* even: the double value rounded half to even on ``x * 100``, as dataframe
  libraries round.

A zero or NULL denominator gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _exact(scale: int, num: Column, den: Column) -> Column:
    a = num.cast("long") * F.lit(scale)
    b = den.cast("long")
    # round(|a| / b, 2) half up == floor((200 |a| + b) / (2 b)) / 100.
    n = F.lit(200) * F.abs(a) + b
    d = F.lit(2) * b
    # n - n % d is an exact multiple of d, so the quotient is an integer; the
    # final round() absorbs the double division's last-bit error.
    quotient = F.round((n - n % d) / d)
    return F.when(b > 0, F.signum(a) * quotient / F.lit(100.0)).cast("double")


def exact_mean(total: Column | str, count: Column | str) -> Column:
    """``total / count`` rounded to two places, half away from zero."""
    return _exact(1, _col(total), _col(count))


def exact_percent(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` rounded to two places, half away from zero."""
    return _exact(100, _col(part), _col(whole))


def even_round(x: Column | str) -> Column:
    """Round a double to two places, half to even on ``x * 100``."""
    return F.rint(_col(x) * 100.0) / 100.0


def even_percent(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` as a double, rounded half to even; NULL when whole is 0."""
    w = _col(whole)
    return F.when(w > 0, even_round(F.lit(100.0) * _col(part) / w))
