"""Monthly spend of each department, forecast half a year ahead and tested on the half year before."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.marts import valid_rows

AHEAD = 6
"""Months to forecast, and months held back for the test."""


def overall_mean(history: np.ndarray) -> np.ndarray:
    return np.full(AHEAD, np.nanmean(history))


def last_year_mean(history: np.ndarray) -> np.ndarray:
    return overall_mean(history[-12:])


def same_months(history: np.ndarray) -> np.ndarray:
    """Each month's mean over earlier years, drawn halfway to the mean of all months."""
    mean = np.nanmean(history)
    years = [history[len(history) % 12 + month :: 12] if len(history) >= 12 else history[:0] for month in range(AHEAD)]
    return np.array([(mean + (np.nanmean(year) if np.isfinite(year).any() else mean)) / 2 for year in years])


METHODS = [overall_mean, last_year_mean, same_months]


def forecast(history: np.ndarray) -> np.ndarray:
    """The next months of a series that may have gaps, by the method that did best on its latest months.

    Every method first forecasts the last half year from what lies before. A series too short for
    this, or without any value there, gets its mean.
    """
    before, latest = history[:-AHEAD], history[-AHEAD:]
    if np.isfinite(before[-12:]).any() and np.isfinite(latest).any() and np.isfinite(history[-12:]).any():
        errors = [np.nansum(np.abs(method(before) - latest)) for method in METHODS]
        return METHODS[int(np.argmin(errors))](history)
    return overall_mean(history)


def forecast_department(rows: pd.DataFrame) -> pd.DataFrame:
    """Tested and future months of one department; ``month`` counts months from year 0, ``base`` is the latest."""
    base = int(rows["base"].iloc[0])
    actual = dict(zip(rows["month"], rows["actual_usd"]))
    series = np.array([float(actual.get(month, np.nan)) for month in range(min(actual), base + 1)])
    months = np.arange(base - AHEAD + 1, base + AHEAD + 1)
    return pd.DataFrame(
        {
            "area_interna": rows["area_interna"].iloc[0],
            "periodo": months // 12 * 100 + months % 12 + 1,
            "is_backtest": months <= base,
            "actual_usd": [actual.get(month) if month <= base else None for month in months],
            "forecast_usd": np.concatenate([forecast(series[:-AHEAD]), forecast(series)]).clip(0),
        }
    )


def spend_forecast(fact: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Constant-dollar spend per department and month: half a year tested, half a year ahead.

    The latest month of ``time_dim`` is the last one known. Tested months are forecast from earlier
    ones alone. Departments without spend before the tested months are left out. Spark sums the
    invoices; a department's forecast then reads one row per month.
    """
    number = lambda month: F.floor(month / 100) * 12 + month % 100 - 1
    spend = valid_rows(fact).filter(F.col("area_interna").isNotNull()).groupBy("area_interna", "periodo").agg(
        F.sum("monto_homogeneo_usd").cast("decimal(38,9)").alias("actual_usd")
    )
    base = time_dim.agg(number(F.max("periodo"))).scalar()
    series = spend.filter(F.col("actual_usd").isNotNull()).select("area_interna", number(F.col("periodo")).alias("month"), "actual_usd", base.alias("base"))
    series = series.filter(F.col("month") <= F.col("base"))
    started = series.filter(F.col("month") <= F.col("base") - AHEAD).select("area_interna").distinct()
    return series.join(started, "area_interna", "left_semi").groupBy("area_interna").applyInPandas(
        forecast_department, "area_interna string, periodo bigint, is_backtest boolean, actual_usd decimal(38,9), forecast_usd double"
    )
