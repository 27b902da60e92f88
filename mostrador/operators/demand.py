"""Demand-series building blocks: look-back windows, calendar fill and price imputation.

Series keys are the stocked products, ``(id_empresa, id_sucursal, id_producto)`` of the branch
stock table, so a product that never sold still gets a full window of zeros. Days are generated
per key with ``explode(sequence(...))`` (a generator bounded by the 12-month look-back), never by a
cross join, and sales are attached with an equi-join on the series key and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.functions.rounding import round_half_away
from mostrador.operators.sales import counting_lines, daily_sums

MAX_LOOKBACK_MONTHS = 12
SERIES_KEY = ["id_empresa", "id_sucursal", "id_producto"]


def check_lookback(months: int) -> int:
    if not isinstance(months, int) or months < 1:
        raise ValueError(f"look-back must be a positive number of months, got {months!r}")
    if months > MAX_LOOKBACK_MONTHS:
        raise ValueError(f"look-back of {months} months exceeds {MAX_LOOKBACK_MONTHS}")
    return months


def _as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def series_keys(branch_rows: DataFrame) -> DataFrame:
    return branch_rows.select(*SERIES_KEY).distinct()


def cutoff_date(as_of: dt.date, months: int):
    """``as_of`` minus N months with the day clamped to the month end (``add_months`` does that)."""
    return F.add_months(F.lit(as_of), -months)


def lookback_window(keys: DataFrame, first_sale: DataFrame, as_of: dt.date | str,
                    months: int) -> DataFrame:
    """Per key: first sale day, window start (later of cutoff and first sale), window end, days.

    Further columns of ``first_sale`` are kept.
    """
    months = check_lookback(months)
    as_of = _as_date(as_of)
    fs = first_sale.withColumn("first_sale", F.to_date("first_sale"))
    more = [c for c in fs.columns if c not in (*SERIES_KEY, "first_sale")]
    start = F.greatest(cutoff_date(as_of, months), F.col("first_sale"))
    end = F.date_sub(F.lit(as_of), 1)
    days = F.datediff(F.col("window_end"), F.col("window_start")) + 1
    return (keys.join(fs, SERIES_KEY, "left")
            .select(*SERIES_KEY, "first_sale", start.alias("window_start"),
                    end.alias("window_end"), *more)
            .withColumn("days", F.when(F.col("window_start") > F.col("window_end"), 0)
                        .otherwise(days).cast("int")))


def first_sale_days(sums: DataFrame, *also: Column) -> DataFrame:
    """Earliest sale day per key from per-day sums (each summed day holds a counting line).

    ``also`` holds further aggregates of the key's days.
    """
    return sums.groupBy(*SERIES_KEY).agg(F.min("sale_date").alias("first_sale"), *also)


def explode_days(windows: DataFrame, start: str = "window_start", end: str = "window_end"
                 ) -> DataFrame:
    """One row per key and day of its window; empty windows give no rows."""
    return (windows.where(F.col(start) <= F.col(end))
            .select(*SERIES_KEY, F.explode(F.sequence(F.col(start), F.col(end))).alias("ds")))


def calendar_fill(keys: DataFrame, headers: DataFrame, lines: DataFrame,
                  as_of: dt.date | str, months: int) -> DataFrame:
    """Every day from the cutoff to the day before ``as_of`` for every key, with net units sold."""
    months = check_lookback(months)
    as_of = _as_date(as_of)
    since = _python_add_months(as_of, -months)
    windows = keys.select(*SERIES_KEY, cutoff_date(as_of, months).alias("window_start"),
                          F.date_sub(F.lit(as_of), 1).alias("window_end"))
    units = (counting_lines(headers, lines, since=since, until=as_of)
             .groupBy(*SERIES_KEY, F.col("sale_date").alias("ds"))
             .agg(F.sum(F.col("cantidad") - F.col("cantidad_develta")).alias("units_raw")))
    return (explode_days(windows).join(units, SERIES_KEY + ["ds"], "left")
            .select(*SERIES_KEY, "ds",
                    F.coalesce(round_half_away("units_raw"), F.lit(0.0)).alias("units")))


def _python_add_months(d: dt.date, months: int) -> dt.date:
    """Same clamping as Spark's ``add_months``: the day is clamped to the target month's end."""
    y, m = divmod(d.year * 12 + (d.month - 1) + months, 12)
    m += 1
    nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
    last = (nxt - dt.timedelta(days=1)).day
    return dt.date(y, m, min(d.day, last))


def impute_avg_price(series: DataFrame, key: list[str] | None = None,
                     order: str = "ds", value: str = "avg_price") -> DataFrame:
    """Replace 0, null, NaN or infinite prices with the previous good one, back-filling the start.

    A series with no good value is unchanged. Windows are per series, which the look-back bounds
    to at most 366 rows.
    """
    key = key or SERIES_KEY
    v = F.col(value)
    good = F.when(v.isNotNull() & ~F.isnan(v) & (v != 0) & (F.abs(v) != float("inf")), v)
    w_prev = Window.partitionBy(*key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*key).orderBy(order).rowsBetween(Window.unboundedPreceding,
                                                                 Window.unboundedFollowing)
    filled = F.coalesce(F.last(good, ignorenulls=True).over(w_prev),
                        F.first(good, ignorenulls=True).over(w_all), v)
    return series.withColumn(value, filled)


__all__ = ["calendar_fill", "check_lookback", "daily_sums", "explode_days", "first_sale_days",
           "impute_avg_price", "lookback_window", "series_keys"]
