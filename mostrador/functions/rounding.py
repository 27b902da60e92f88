"""Rounding rules of the ERP, as native column expressions.

Three rules are in use and they differ on ties:

* quantities: ``floor(x * 10^d + 0.5) / 10^d`` in double precision (ties toward +infinity, and the
  double product decides: 1.005 -> 1.0), negatives clamped to 0;
* money: ``ceil(x - 0.5)`` in double precision (ties toward -infinity), missing -> 0;
* report amounts: SQL ``ROUND`` (ties away from zero) on exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _dbl(x: Column | str) -> Column:
    col = F.col(x) if isinstance(x, str) else x
    return col.cast("double")


def round_quantity(x: Column | str, places: int = 2, clamp: bool = True) -> Column:
    """Ties toward +infinity at ``places`` decimals; negatives become 0 when ``clamp``; null stays null."""
    scale = float(10 ** places)
    r = F.floor(_dbl(x) * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale)
    if clamp:
        r = F.when(r < 0, F.lit(0.0)).otherwise(r)
    return r


def round_money(x: Column | str) -> Column:
    """Whole units, ties toward -infinity; a missing value becomes 0."""
    return F.coalesce(F.ceil(_dbl(x) - F.lit(0.5)).cast("double"), F.lit(0.0))


def _trunc(x: Column) -> Column:
    return F.when(x < 0, F.ceil(x)).otherwise(F.floor(x)).cast("double")


def round_to_step(x: Column | str, digits: int = 0, is_decimal: bool = False,
                  places: int = 2) -> Column:
    """Cash rounding to steps of ``10^digits`` whole units, or of cents when ``is_decimal``.

    Whole mode: ``ceil(x / 10^digits - 0.5) * 10^digits``. Decimal mode rounds the fraction, taken
    to ``places`` decimals, to a step of ``10^digits`` of those cents, arithmetically (1.96 to the
    nearest 10 cents is 2.0). A null value gives 0.
    """
    if digits < 0 or places < 1:
        raise ValueError("digits must be >= 0 and places >= 1")
    v = _dbl(x)
    step = float(10 ** digits)
    whole = F.ceil(v / F.lit(step) - F.lit(0.5)).cast("double") * F.lit(step)
    if not is_decimal:
        return F.coalesce(whole, F.lit(0.0))
    unit = float(10 ** places)
    t = _trunc(v)
    cents = F.floor((v - t) * F.lit(unit) + F.lit(0.5)).cast("double")
    dec = t + F.ceil(cents / F.lit(step) - F.lit(0.5)).cast("double") * F.lit(step) / F.lit(unit)
    return F.coalesce(F.when(cents == 0, whole).otherwise(dec), F.lit(0.0))


def round_half_away(x: Column | str, places: int = 2) -> Column:
    """SQL ``ROUND``: ties away from zero. Exact on decimal input; returned as double."""
    col = F.col(x) if isinstance(x, str) else x
    return F.round(col, places).cast("double")
