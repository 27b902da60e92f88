"""Daily demand forecasts judged on days that they have not seen."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.operators.demand import SERIES_KEY, series_keys
from mostrador.operators.sales import counting_lines

# An earlier day counts half as much for every so many days that it lies back.
HALF_LIFE = 90
# Days of the plain average, and units of an even week, that steady a short history.
STEADY_DAYS = 30
STEADY_UNITS = 100


def daily_forecasts(branch_rows: DataFrame, headers: DataFrame, lines: DataFrame, start: dt.date,
                    days: int = 28) -> DataFrame:
    """Forecast and actual units of every series for each of ``days`` days from ``start``.

    A series is a stocked product of a branch that sold before ``start``. Its forecast is a level times the
    share that the weekday has in its company's sales, both from earlier days alone. The level is the mean of
    daily units since the first sale, recent days counting most. ``mean`` is the plain average that a forecast
    has to beat. Days without sales are in every mean without being generated: only the held-out days become
    rows.
    """
    end = start + dt.timedelta(days=days)
    net = F.coalesce(F.sum(F.col("cantidad") - F.col("cantidad_develta")), F.lit(0)).cast("double")
    sold = (counting_lines(headers, lines, until=end).groupBy(*SERIES_KEY, F.col("sale_date").alias("ds"))
            .agg(net.alias("y")))
    before = F.col("ds") < F.lit(start)
    fade = 0.5 ** (1 / HALF_LIFE)
    history = F.date_diff(F.lit(start), "first")
    weights = fade * (1 - F.pow(F.lit(fade), history)) / (1 - fade)
    series = (sold.groupBy(*SERIES_KEY).agg(
        F.min(F.when(before, F.col("ds"))).alias("first"), F.sum(F.when(before, F.col("y"))).alias("units"),
        F.sum(F.when(before, F.col("y") * F.pow(F.lit(fade), F.date_diff(F.lit(start), "ds")))).alias("faded"),
        F.map_from_entries(F.collect_list(F.when(~before, F.struct("ds", "y")))).alias("held_out"))
        .where("first IS NOT NULL").join(series_keys(branch_rows), SERIES_KEY)
        .withColumn("mean", F.col("units") / history)
        .withColumn("level", (F.col("faded") + STEADY_DAYS * F.col("mean")) / (weights + STEADY_DAYS)))
    on = lambda day: F.sum(F.when(F.dayofweek("ds") == day, F.greatest("y", F.lit(0.0))).otherwise(0.0))
    week = sold.where(before).groupBy("id_empresa").agg(F.array(*(on(d) for d in range(1, 8))).alias("week"))
    total = F.aggregate("week", F.lit(0.0), lambda a, b: a + b)
    share = (F.element_at("week", F.dayofweek("ds")) + STEADY_UNITS / 7) * 7 / (total + STEADY_UNITS)
    return (series.join(week, "id_empresa")
            .withColumn("ds", F.explode(F.sequence(F.lit(start), F.lit(end - dt.timedelta(days=1)))))
            .select(*SERIES_KEY, "ds", F.coalesce(F.try_element_at("held_out", F.col("ds")), F.lit(0.0)).alias("y"),
                    (F.col("level") * share).alias("yhat"), "mean"))


def forecast_errors(daily: DataFrame) -> DataFrame:
    """Actual and forecast units of each series, with the mean squared daily error of average and forecast."""
    error = lambda guess: F.avg(F.pow(F.col("y") - F.col(guess), 2))
    return daily.groupBy(*SERIES_KEY).agg(F.sum("y").alias("actual"), F.sum("yhat").alias("predicted"),
                                          error("mean").alias("baseline_mse"), error("yhat").alias("model_mse"))
