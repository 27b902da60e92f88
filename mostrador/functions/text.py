"""Text helpers: lenient number reading and plate normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest leading decimal number after optional white space: sign, digits, fraction, exponent.
LEADING_NUMBER = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
# Leading integer, the way the gate rules read hours.
LEADING_INTEGER = r"^\s*([+-]?[0-9]+)"
# Motorcycle plates: three letters, two digits and an optional letter.
MOTORCYCLE_PLATE = r"^[A-Z]{3}[0-9]{2}[A-Z]?$"


def _col(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def lenient_number(x: Column | str) -> Column:
    """The number formed by the leading numeric prefix of a text, or null when there is none."""
    s = _col(x).cast("string")
    m = F.regexp_extract(s, LEADING_NUMBER, 1)
    return F.when(m != "", m.try_cast("double"))


def leading_int(x: Column | str, default: int | None = 0) -> Column:
    """Leading integer of a text (``"7.5"`` -> 7); ``default`` when there is none."""
    s = _col(x).cast("string")
    m = F.regexp_extract(s, LEADING_INTEGER, 1)
    v = F.when(m != "", m.try_cast("int"))
    return F.coalesce(v, F.lit(default)) if default is not None else v


def normalize_plate(x: Column | str) -> Column:
    """Plate with leading and trailing white space removed, upper-cased; nothing else removed."""
    return F.upper(F.regexp_replace(_col(x), r"^\s+|\s+$", ""))


def vehicle_class(normalized_plate: Column | str) -> Column:
    """``'M'`` for a motorcycle plate pattern, otherwise ``'A'``."""
    return F.when(_col(normalized_plate).rlike(MOTORCYCLE_PLATE), F.lit("M")).otherwise(F.lit("A"))
