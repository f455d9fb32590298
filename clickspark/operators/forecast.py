"""Forecast of summed clicks per series by exponential smoothing with a season.

Spark adds the events up to one value per series and day or hour, which leaves
short series. Each is then smoothed by one task; series are independent. Steps
without events count as 0, from a series' first step to the last one of all.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Season lengths that are tried for daily values: none, and a week.
DAILY_SEASONS = (1, 7)
#: Smoothing weights that are tried, for the level and for the season.
LEVEL_WEIGHTS = (0.0, 0.002, 0.01, 0.05)
SEASON_WEIGHTS = (0.0, 0.02, 0.1, 0.3)

# Executors need not have this package installed: the helpers here travel with the pandas function.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def smooth_seasons(values: np.ndarray, horizon: int, seasons: Sequence[int]) -> np.ndarray:
    """Forecast the next ``horizon`` values by a smoothed level and a smoothed season.

    Every season length and pair of weights runs through the values side by
    side. The one whose forecasts of the next value were best makes the forecast.
    """
    best, forecast = np.inf, np.full(horizon, values.mean() if len(values) else 0.0)
    a, g = (x.ravel() for x in np.meshgrid(LEVEL_WEIGHTS, SEASON_WEIGHTS))
    for season in seasons:
        rounds = len(values) // season
        if rounds < 2:
            continue
        # The season starts as its mean over the first half of the rounds, which is not judged.
        start = season * max(1, rounds // 2)
        shape = values[:start].reshape(-1, season).mean(axis=0)
        level = np.full(len(a), shape.mean())
        shape = np.tile(shape - shape.mean(), (len(a), 1))
        error = np.zeros(len(a))
        for i in range(start, len(values)):
            own = shape[:, i % season]
            error += (values[i] - np.maximum(level + own, 0)) ** 2
            before, level = level, level + a * (values[i] - own - level)
            shape[:, i % season] = own + g * (values[i] - before - own)
        k = int(error.argmin())
        mean = error[k] / (len(values) - start)
        if mean < best:
            ahead = np.arange(len(values), len(values) + horizon) % season
            best, forecast = mean, np.maximum(level[k] + shape[k, ahead], 0)
    return forecast


def seasonal_forecast(counts: DataFrame, series: str, step: str, value: str, length: int, horizon: int,
                      seasons: Sequence[int]) -> DataFrame:
    """(series, step, forecast) for the ``horizon`` steps after the ``length`` known ones.

    ``counts`` has at most one row per series and step (0 to ``length`` - 1). A
    series begins with its first row; later steps without one count as 0.
    """
    kind = counts.schema[series].dataType.simpleString()

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows[step].min()
        values = np.zeros(length - first)
        values[rows[step].to_numpy() - first] = rows[value].to_numpy(float)
        return pd.DataFrame({series: rows[series].iloc[0], step: np.arange(length, length + horizon),
                             "forecast": smooth_seasons(values, horizon, seasons)})

    return counts.select(series, step, value).groupBy(series).applyInPandas(forecast, f"{series} {kind}, {step} long, forecast double")


def daily_forecast(df: DataFrame, series: str, day: str, value: str, horizon: int = 7) -> DataFrame:
    """(series, day, value, kind): the actual daily sums ('actual') and ``horizon``
    estimates after the last day of all ('estimate')."""
    daily = df.groupBy(series, day).agg(F.sum(value).cast("double").alias("value"))
    first, last = daily.agg(F.min(day), F.max(day)).first()
    length = (last - first).days + 1 if first else 0
    start = F.lit(first).cast(daily.schema[day].dataType)
    steps = daily.select(series, F.datediff(day, start).alias("step"), "value")
    spans = steps.groupBy(series).agg(F.min("step").alias("first"))
    grid = spans.select(series, F.explode(F.sequence("first", F.lit(length - 1))).alias("step"))
    known = grid.alias("g").join(steps.alias("s"), F.col(f"g.{series}").eqNullSafe(F.col(f"s.{series}"))
                                 & (F.col("g.step") == F.col("s.step")), "left")
    actual = known.select(F.col(f"g.{series}").alias(series), F.date_add(start, F.col("g.step")).alias(day),
                          F.coalesce("s.value", F.lit(0.0)).alias("value"), F.lit("actual").alias("kind"))
    ahead = seasonal_forecast(steps, series, "step", "value", length, horizon, DAILY_SEASONS)
    return actual.unionByName(ahead.select(series, F.date_add(start, F.col("step").cast("int")).alias(day),
                                           F.col("forecast").alias("value"), F.lit("estimate").alias("kind")))
