"""Exact rounding for reported money, means, shares and ratios.

Reports round to two places, half away from zero. Averaging money as doubles
and rounding the double lands on the wrong side of exact ties (1.005 is stored
as 1.00499...), and the result would change with partitioning because double
sums are order dependent. So money is summed as an exact decimal, and every
reported quotient is formed from exact integers:

    round_half_up(n / d) = sign * floor((2|n| + |d|) / (2|d|))

which Spark evaluates with the integral ``div`` operator on ``decimal(38,0)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def _column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(money_sum: str | Column) -> Column:
    """An exact two-place money amount as an integral number of cents."""
    return (_column(money_sum) * 100).cast(_EXACT)


def div_half_up(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double.

    ``num`` and ``den`` must hold integral values (counts, cents). The result is
    NULL when ``den`` is 0 or NULL or ``num`` is NULL.
    """
    scale = 10**places
    n = (_column(num).cast(_EXACT) * F.lit(scale).cast(_EXACT)).cast(_EXACT)
    d = _column(den).cast(_EXACT)
    a, b = F.abs(n), F.abs(d)
    quotient = F.when(b != 0, F.call_function("div", (a * 2 + b).cast(_EXACT), (b * 2).cast(_EXACT)))
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    return signed.cast("double") / F.lit(float(scale))


def money_avg(money_sum: str | Column, count: str | Column) -> Column:
    """Mean of exact money from its decimal sum and its count, rounded to cents."""
    return div_half_up(cents(money_sum), _column(count) * 100)


def pct(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole`` rounded half up to two places; NULL for an empty whole."""
    return div_half_up(_column(part).cast(_EXACT) * 100, whole)


def round2(x: str | Column) -> Column:
    """Round a computed double half up to two places.

    The value is first fixed to eight decimals, which undoes binary noise: an
    interpolated quartile of cent prices whose exact value is 23.715 may be
    computed as 23.714999999999996, and must still round to 23.72.
    """
    return F.round(_column(x).cast("decimal(38,8)"), 2).cast("double")


def money_double(money_sum: str | Column) -> Column:
    """An exact money sum reported as a double (already on whole cents)."""
    return _column(money_sum).cast("double")
