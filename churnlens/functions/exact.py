"""Exact percentages, means and rounding on Spark columns.

Reports round half away from zero.  Binary doubles misround such values
(23 of 80 is 28.75 %, which a double rounds to 28.7), and Spark's decimal
division keeps a bounded scale, so a quotient can be rounded twice.  Every
helper here therefore works on integer-valued columns (counts, or money in
cents) and uses integer division only; results are exact at any table size.
A zero or NULL denominator gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WIDE = T.DecimalType(38, 0)


def _wide(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(WIDE)


def _lit_wide(value: int) -> Column:
    return F.lit(value).cast(WIDE)


def _idiv(a: Column, b: Column) -> Column:
    """Integer division of non-negative wide integers, truncating."""
    return F.call_function("div", a, b)


def _usable(d: Column) -> Column:
    return d.isNotNull() & (d != 0)


def round_ratio(num: Column | str, den: Column | str, places: int = 1,
                factor: int = 100) -> Column:
    """``round(factor * num / den, places)`` half away from zero, as double.

    ``num`` and ``den`` must hold whole numbers (counts, or cents).
    """
    n = _wide(num) * _lit_wide(factor * 10 ** places)
    d = _wide(den)
    q = _idiv(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -q).otherwise(q)
    return F.when(_usable(d), signed.cast("double") / F.lit(float(10 ** places)))


def ceil_ratio(num: Column | str, den: Column | str, factor: int = 100) -> Column:
    """``ceil(factor * num / den)`` as bigint; whole-number inputs."""
    t = _wide(num) * _lit_wide(factor)
    d = _wide(den)
    same_sign = ((t >= 0) & (d > 0)) | ((t <= 0) & (d < 0))
    up = _idiv(F.abs(t) + F.abs(d) - 1, F.abs(d))
    down = -_idiv(F.abs(t), F.abs(d))
    return F.when(_usable(d), F.when(same_sign, up).otherwise(down)).cast("bigint")


def cents(money: Column | str) -> Column:
    """A ``decimal(p,2)`` amount as a whole number of cents."""
    m = F.col(money) if isinstance(money, str) else money
    return (m * 100).cast(WIDE)


def money_ratio(num: Column | str, den: Column | str, places: int = 1) -> Column:
    """Percentage of one money sum in another, exact."""
    return round_ratio(cents(num), cents(den), places)


def mean_money(total: Column | str, count: Column | str, places: int = 2) -> Column:
    """Exact mean of money (sum over count), rounded half away from zero."""
    c = F.col(count) if isinstance(count, str) else count
    return round_ratio(cents(total), c * 100, places, factor=1)


def ceil_mean_money(total: Column | str, count: Column | str) -> Column:
    """Ceiling of the exact mean of money."""
    c = F.col(count) if isinstance(count, str) else count
    return ceil_ratio(cents(total), c * 100, factor=1)


def truncated_mean(total: Column | str, count: Column | str) -> Column:
    """Integer mean with the fraction dropped (sum div count), as double.

    Some SQL engines average integer columns this way; reports that follow
    them use it for tenure and referral means.
    """
    t = _wide(total)
    d = _wide(count)
    q = _idiv(F.abs(t), F.abs(d))
    signed = F.when((t < 0) != (d < 0), -q).otherwise(q)
    return F.when(_usable(d), signed.cast("double"))


def ceil_money(amount: Column | str) -> Column:
    """Ceiling of a money amount, as bigint."""
    m = F.col(amount) if isinstance(amount, str) else amount
    return F.ceil(m).cast("bigint")


def round_money(amount: Column | str, places: int = 0) -> Column:
    """Money rounded half away from zero (decimal rounding), as double."""
    m = F.col(amount) if isinstance(amount, str) else amount
    return F.round(m, places).cast("double")
