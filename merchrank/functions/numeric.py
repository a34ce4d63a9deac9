"""Numeric Column expressions.

Money is summed in exact decimals and rounded half away from zero with
integer arithmetic, so a rounded monthly figure is the same on every engine
and for any partitioning.  Rounded figures feed later arithmetic (growth,
expected profit), so a different tie rule would change the ranking.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money columns are cast to this type before summing; two places is the
# currency's resolution, and the cast rounds half up, like the currency.
MONEY = "decimal(18,2)"
# Sums of MONEY grow to this type; 38 digits hold any realistic total.
WIDE_INT = "decimal(38,0)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """A double amount as an exact two-place decimal."""
    return col_of(c).cast(MONEY)


def cents(c: str | Column) -> Column:
    """An exact two-place decimal (or double amount) as integer cents."""
    return (col_of(c).cast(MONEY) * F.lit(100)).cast(WIDE_INT)


def round_half_away_ratio(num: str | Column, den: str | Column,
                          places: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``places``, exactly.

    ``num`` and ``den`` must be integral (long or ``decimal(38,0)``).  The
    quotient is formed by integral division of non-negative operands:
    ``q = (2 |num| 10^p + |den|) div (2 |den|)``, then signed and scaled.
    Returns a double; NULL when either side is NULL or ``den`` is 0.
    """
    n = col_of(num).cast(WIDE_INT)
    d = col_of(den).cast(WIDE_INT)
    scale = F.lit(10 ** places).cast(WIDE_INT)
    two = F.lit(2).cast(WIDE_INT)
    q = F.call_function("div", two * F.abs(n) * scale + F.abs(d), two * F.abs(d))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10 ** places)))


def round_half_away(c: str | Column, places: int = 2) -> Column:
    """Round a double half away from zero to ``places``.

    Spark rounds a double through its shortest decimal form, so 1.005 gives
    1.01; the result is a double.
    """
    return F.round(col_of(c), places)


def safe_log(c: str | Column) -> Column:
    """Natural log where the value is positive, else NULL."""
    x = col_of(c)
    return F.when(x > 0, F.log(x))


def commission(amount: str | Column, rate_pct: str | Column) -> Column:
    """The firm's commission on an amount at a take rate given in percent."""
    return col_of(amount) * col_of(rate_pct) / F.lit(100.0)


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """``a / b``; NULL when ``b`` is 0 or NULL (no error under ANSI mode)."""
    return F.try_divide(col_of(a), col_of(b))


def zscore_or_zero(x: str | Column, mean: str | Column, std: str | Column) -> Column:
    """``(x - mean) / std``, or 0 when the spread is NULL or 0."""
    s = col_of(std)
    return (F.when(s.isNull() | (s == 0), F.lit(0.0))
            .otherwise((col_of(x) - col_of(mean)) / s))


def logistic_weight(x: str | Column, centre: str | Column) -> Column:
    """``1 / (1 + exp(-(x - centre)))``, exponentiating the difference only.

    Exponentiating each side separately overflows once either passes about
    709; the difference keeps the weight finite (0.5 at the centre).
    """
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(col_of(x) - col_of(centre))))
