"""Gap-free daily demand series for every stocked product, and what is built on them.

One job answers for every company, branch and product: headers and lines are joined and summed
per key and day once (partial aggregation before the shuffle, so a product on many tickets costs
one row per day after the map side). Until the last step a series is one row that holds its days
with sales, at most 366. The days between them are generated where that row lies, so the full
calendar is never shuffled or joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.operators.demand import (SERIES_KEY, _as_date, check_lookback, cutoff_date, first_sale_days,
                                        impute_avg_price, lookback_window, series_keys)
from mostrador.operators.sales import counting_lines, daily_sums, finish_daily, to_features
from mostrador.session import staged

SERIES_COLUMNS = ["id_empresa", "id_sucursal", "id_producto", "ds", "y", "total_price",
                  "avg_price", "avg_discount", "num_promotions", "num_discounts",
                  "promotions_flag", "discounts_flag"]


# Days that one task generates and writes; it sorts them by company in memory.
TASK_DAYS = 1_000_000


def _by_company(series: DataFrame) -> DataFrame:
    """Deal series with a column ``days`` so that a company's lie together and no task gets too many days."""
    series = staged(series, "series")
    days = series.agg(F.sum("days")).first()[0] or 0
    return series.repartitionByRange(days // TASK_DAYS + 1, *SERIES_KEY)


def demand_series(branch_rows: DataFrame, headers: DataFrame, lines: DataFrame, as_of: dt.date | str,
                  months: int, impute: bool = False, by_company: bool = False) -> DataFrame:
    """One row per stocked key and day of its look-back window; days without sales are zeros.

    ``impute=True`` also fills bad average prices from neighbouring days. ``by_company=True`` stores
    the days with sales first and deals the series to as many tasks as their calendar needs, with those of a
    company together, as ``write_series`` wants them.
    """
    months = check_lookback(months)
    as_of = _as_date(as_of)
    values = SERIES_COLUMNS[4:]
    sums = to_features(finish_daily(daily_sums(counting_lines(headers, lines)))).withColumnRenamed("ds", "sale_date")
    in_window = (F.col("sale_date") >= cutoff_date(as_of, months)) & (F.col("sale_date") < F.lit(as_of))
    sold = F.collect_list(F.when(in_window, F.struct(F.col("sale_date").alias("ds"), *values))).alias("sold")
    series = lookback_window(series_keys(branch_rows), first_sale_days(sums, sold), as_of, months).where("days > 0")
    if by_company:
        series = _by_company(series)
    # A span is a day with sales, or the first of the window, and the days without sales that follow it.
    types = sums.select(*values).schema
    first = F.struct(F.col("window_start").alias("ds"), *(F.lit(0).cast(f.dataType).alias(f.name) for f in types))
    starts = F.concat(F.array(first), F.coalesce(F.array_sort("sold"), F.array()))
    ends = F.concat(F.transform(F.array_sort("sold"), lambda day: F.date_sub(day["ds"], 1)), F.array("window_end"))
    ends = F.coalesce(ends, F.array("window_end"))
    spans = (series.select(*SERIES_KEY, F.explode(F.arrays_zip(starts.alias("day"), ends.alias("until"))).alias("span"))
             .select(*SERIES_KEY, "span.day.*", "span.until").where("ds <= until"))
    if impute:
        spans = impute_avg_price(spans)
    sale = F.col("ds") == F.col("start")
    return (spans.withColumnRenamed("ds", "start")
            .withColumn("ds", F.explode(F.sequence("start", "until")))
            .select(*SERIES_KEY, "ds", *(
                # A filled price holds until the next day with sales.
                F.col(f.name) if impute and f.name == "avg_price"
                else F.when(sale, F.col(f.name)).otherwise(F.lit(0).cast(f.dataType)).alias(f.name)
                for f in types)))


def write_series(series: DataFrame, path: str) -> None:
    """Write series partitioned by company. The rows of a company should lie together, or it gets many files."""
    series.write.mode("overwrite").partitionBy("id_empresa").parquet(path)


def demand_cache_refresh(spark: SparkSession, series: DataFrame, path: str,
                         as_of: dt.date | str, months: int) -> DataFrame:
    """Store the series of one ``(as_of, months)`` pair in a folder of its own, partitioned by company.

    The folder is replaced whole: other pairs are untouched, a rerun (or a restart after a failed run) leaves
    one copy, and companies that left the series, or all of them, leave no rows. Returns the stored rows of the
    pair.
    """
    months = check_lookback(months)
    as_of = _as_date(as_of)
    write_series(series.select(*SERIES_COLUMNS), f"{path}/as_of={as_of}/meses={months}")
    schema = series.select(F.lit(as_of).alias("as_of"), F.lit(months).alias("meses"), *SERIES_COLUMNS).schema
    stored = spark.read.schema(schema).parquet(path)
    return stored.where((F.col("as_of") == F.lit(as_of)) & (F.col("meses") == months)).select(*schema.names)


def demand_forecast(series: DataFrame, as_of: dt.date | str, horizon: int = 14,
                    half_life: int = 42) -> DataFrame:
    """Forecast of daily units for ``horizon`` days from ``as_of``, from all days that ``series`` holds.

    A future day gets the mean of its weekday in the series, in which a day counts half as much for
    every ``half_life`` days that it lies back; a weekday without history gets the mean of all days
    weighted alike. Every series with at least one day of history gets ``horizon`` rows. One
    aggregation per series gives all weekdays.
    """
    if horizon < 1 or half_life < 1:
        raise ValueError("horizon and half_life must be positive")
    as_of = _as_date(as_of)
    weight = F.pow(F.lit(0.5), F.date_diff(F.lit(as_of), "ds") / half_life)
    past = series.where(F.col("ds") < F.lit(as_of)).withColumn("w", weight)
    mean = lambda only: F.sum(F.when(only, F.col("w") * F.col("y"))) / F.sum(F.when(only, F.col("w")))
    level = past.groupBy(*SERIES_KEY).agg(mean(F.lit(True)).alias("level"), F.array(
        *(mean(F.dayofweek("ds") == d) for d in range(1, 8))).alias("days"))
    future = level.withColumn("ds", F.explode(F.sequence(
        F.lit(as_of), F.date_add(F.lit(as_of), horizon - 1))))
    return future.select(*SERIES_KEY, "ds", F.round(F.coalesce(
        F.element_at("days", F.dayofweek("ds")), "level", F.lit(0.0)), 4).alias("yhat"))
