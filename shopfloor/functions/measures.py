"""Per-row measures as Spark column expressions.

Everything here is a built-in expression, so it stays inside whole-stage
code generation; nothing evaluates in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopfloor.schema import EFFICIENCY_BANDS

MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: Column | str) -> Column:
    """The value with NaN turned into null, so aggregates skip it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Exact microseconds from ``start`` to ``end`` (negative when reversed)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from ``start`` to ``end``; null if either is null."""
    return micros_between(start, end) / float(MICROS_PER_HOUR)


def on_time(actual_end: Column | str = "actual_end", scheduled_end: Column | str = "scheduled_end") -> Column:
    """Ended at or before the planned end; false when either end is missing."""
    return F.coalesce(_col(actual_end) <= _col(scheduled_end), F.lit(False))


def _half_even_quotient(n: Column, d: Column) -> Column:
    """Integer nearest to ``n / d``, ties to even; ``n`` and ``d`` integral."""
    d = F.when(d != 0, d)
    sign = F.signum(n) * F.signum(d)
    a = F.abs(n)
    b = F.abs(d)
    r = a % b
    q = ((a - r) / b).cast("decimal(38,0)")
    up = (r * 2 > b) | ((r * 2 == b) & (q % 2 == 1))
    return sign.cast("decimal(38,0)") * (q + F.when(up, 1).otherwise(0))


def round_ratio_half_even(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half-to-even to ``places`` decimals, computed exactly.

    ``num`` and ``den`` must be integral (long or decimal with scale 0). The
    quotient is rounded on integers, so ties such as 69.625 are decided by the
    exact value and not by binary floating-point error. Null when ``den`` is
    zero or either side is null.
    """
    scale = 10**places
    n = num.cast("decimal(38,0)") * F.lit(scale).cast("decimal(38,0)")
    return _half_even_quotient(n, den.cast("decimal(38,0)")).cast("double") / float(scale)


def pct_hundredths(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100`` in whole hundredths of a percent, rounded half-to-even.

    A long, so means over many jobs can be summed exactly. Null when ``whole``
    is zero or either side is null.
    """
    n = _col(part).cast("long") * F.lit(10000)
    return _half_even_quotient(n, _col(whole).cast("long")).cast("long")


def segment_order(score: Column | str) -> Column:
    """Band number 1 to 4 of an efficiency score; null outside (0, 100] or NaN."""
    s = clean(score)
    expr = None
    for order, _, lo, hi in EFFICIENCY_BANDS:
        cond = (s > lo) & (s <= hi)
        expr = F.when(cond, F.lit(order)) if expr is None else expr.when(cond, F.lit(order))
    return expr


def segment_label(order: Column | str) -> Column:
    """Band label for a band number."""
    o = _col(order)
    expr = None
    for n, label, _, _ in EFFICIENCY_BANDS:
        expr = F.when(o == n, F.lit(label)) if expr is None else expr.when(o == n, F.lit(label))
    return expr
