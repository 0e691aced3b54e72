"""Integer division, truncated means and exact half-up rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a, b) -> Column:
    """Integral division truncating toward zero (SQL ``a div b``); exact for
    integers and decimals, result bigint."""
    return F.call_function("div", _col(a), _col(b))


def truncated_mean(total, count) -> Column:
    """``total div count`` for an integer sum and a count; null when nothing
    was counted."""
    count = _col(count)
    return F.when(count > 0, int_div(total, count))


def round_half_up_ratio(numerator, denominator, digits: int = 2) -> Column:
    """Exact ``round(numerator / denominator, digits)`` with halves away from
    zero, as a double, for non-negative decimal or integer inputs.

    The quotient is never materialised at a fixed scale: with ``k = 10**digits``
    the result is ``(2*k*n + d) div (2*d) / k``, computed on exact decimals, so
    there is no double rounding. Null when either side is null or the
    denominator is 0.
    """
    # 28 digits leave room for the factor and the sum, so Spark drops no decimals.
    n = _col(numerator).cast("decimal(28,9)")
    d = _col(denominator).cast("decimal(28,9)")
    k = 10 ** digits
    q = int_div(n * F.lit(2 * k).cast("decimal(6,0)") + d, d * F.lit(2).cast("decimal(1,0)"))
    return F.when(d != 0, q.cast("double") / F.lit(float(k)))
