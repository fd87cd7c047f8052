"""Demand forecasting jobs over many series at once."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabweave.models import series
from tabweave.operators import forecast
from tabweave.session import run_dir, table

HORIZON = 28


def clean_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest load per (series, day), rows without demand dropped."""
    d = table(spark, data_dir, "demand_daily")
    return forecast.latest_per_day(d).where(F.col("y").isNotNull())


def future_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """History dates of every series plus the next 28 days."""
    return forecast.future_dates(table(spark, data_dir, "demand_daily"), HORIZON)


def forecast_series_ar(spark: SparkSession, data_dir: str) -> DataFrame:
    """AR(1) with intercept per series, forecast 28 days ahead."""
    fit = forecast.fit_ar1(clean_demand(spark, data_dir))
    return forecast.forecast_ar1(fit, HORIZON)


def forecast_series_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend plus weekly and yearly terms per series (60+ days), 28 days ahead."""
    fit = forecast.fit_additive(clean_demand(spark, data_dir))
    return forecast.forecast_additive(fit, HORIZON)


def _compared(frame: pd.DataFrame) -> pd.DataFrame:
    """Both models of one series, tuned on its validation days; the better one is scored on the
    holdout and forecasts the days after the last."""
    frame = frame.sort_values("day")
    day, y = frame["day"].to_numpy(), frame["y"].to_numpy(float)
    last = day[-1]
    known, judged = day <= last - 2 * HORIZON, (day > last - 2 * HORIZON) & (day <= last - HORIZON)
    early, late = day <= last - HORIZON, day > last - HORIZON

    def forecast_of(model: str, order, rows: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        if model == "additive":
            return series.forecast_additive(day[rows], y[rows], wanted)
        if not rows.any():
            raise ValueError("no earlier values")
        ahead = wanted - day[rows][-1]
        return series.fit_arima(y[rows], order).forecast(int(ahead.max()))[ahead - 1]

    def error(model: str, order, rows: np.ndarray, held: np.ndarray) -> float:
        if not held.any():
            raise ValueError("no values on the days to be forecast")
        found = float(np.abs(forecast_of(model, order, rows, day[held]) - y[held]).mean())
        if not np.isfinite(found):
            raise ArithmeticError("the forecast is not finite")
        return found

    made = []
    for model, orders in (("arima", series.ORDERS), ("additive", (None,))):
        scores, problem = [], None
        for order in orders:
            try:
                scores.append((error(model, order, known, judged), order))
            except (ValueError, ArithmeticError, np.linalg.LinAlgError) as exc:
                problem = f"{type(exc).__name__}: {exc}"
        score, order = min(scores, key=lambda s: s[0]) if scores else (None, None)
        made.append({"series_key": frame["series_key"].iloc[0], "model": model, "n_history": int(known.sum()), "val_mae": score,
                     "best_params": json.dumps({"order": order}) if order else None, "test_mae": None, "is_best": False,
                     "error": None if scores else problem, "last_day": int(last), "forecast": None, "order": order})
    able = [m for m in made if m["val_mae"] is not None]
    if able:
        best = min(able, key=lambda m: m["val_mae"])  # the first of equals
        best["is_best"] = True
        best["test_mae"] = error(best["model"], best["order"], early, late)
        best["forecast"] = forecast_of(best["model"], best["order"], day <= last, last + 1 + np.arange(HORIZON)).tolist()
    return pd.DataFrame(made).drop(columns="order")


def compare_forecasters(demand: DataFrame, path: str) -> DataFrame:
    """One row per series and model with its errors; the best models' forecasts for the 28 days
    after each series' last are written to ``path``/forecasts.

    ``demand`` has one row per series_key and ds, so a group is as long as its days.  A model that
    can't be fitted or scored has an error instead; other series go on.
    """
    days = demand.select("series_key", F.unix_date("ds").cast("long").alias("day"), F.col("y").cast("double").alias("y"))
    days.groupBy("series_key").applyInPandas(_compared, (
        "series_key string, model string, n_history long, val_mae double, best_params string, test_mae double, is_best boolean, "
        "error string, last_day long, forecast array<double>")).write.parquet(f"{path}/models")
    models = demand.sparkSession.read.parquet(f"{path}/models")
    models.where("is_best").select("series_key", "model", "last_day", F.posexplode("forecast").alias("h", "yhat")).select(
        "series_key", F.date_from_unix_date((F.col("last_day") + F.col("h") + 1).cast("int")).alias("ds"), "model", "yhat"
    ).write.parquet(f"{path}/forecasts")
    return models.drop("last_day", "forecast")


def auto_train_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ARIMA and the additive model on every demand series and forecast with the better one."""
    return compare_forecasters(clean_demand(spark, data_dir).where(~F.isnan("y")), run_dir(spark, "auto_train_forecast"))


def driver_coefficients(demand: DataFrame) -> DataFrame:
    """How price and promotion move each series' demand: one row of coefficients per series.

    ``demand`` has one row per series_key and ds with y, price and on_promo.  Null, NaN and infinite
    numbers are missing.  A series with too few whole days, or one that can't be fitted, has no coefficients.
    """
    names = ["n_used", "c", "b_price", "b_promo", "phi", "phi_week", "sse"]

    def fitted(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("day")
        try:
            found = series.fit_drivers(*[frame[c].to_numpy(t) for c, t in (("day", int), ("y", float), ("price", float), ("promo", float))])
        except (ValueError, ArithmeticError, np.linalg.LinAlgError):
            found = {"n_used": 0}
        return pd.DataFrame([{"series_key": frame["series_key"].iloc[0], **{n: found.get(n) for n in names}}])

    days = demand.select("series_key", F.unix_date("ds").cast("long").alias("day"), F.col("y").cast("double").alias("y"),
                         F.col("price").cast("double").alias("price"), F.coalesce(F.col("on_promo").cast("double"), F.lit(0.0)).alias("promo"))
    return days.groupBy("series_key").applyInPandas(fitted, "series_key string, n_used long, " + ", ".join(f"{n} double" for n in names[1:]))


def demand_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of price and promotion on every demand series, beside its memory of the day and week before."""
    return driver_coefficients(forecast.latest_per_day(table(spark, data_dir, "demand_daily")))


FUTURE_FRAME_SQL = """
SELECT DISTINCT series_key, ds, false AS is_future FROM demand_daily
UNION ALL
SELECT series_key, CAST(m + INTERVAL (h) DAY AS DATE) AS ds, true AS is_future
FROM (SELECT series_key, max(ds) AS m FROM demand_daily GROUP BY series_key),
     range(1, 29) t(h)
"""

FORECAST_SERIES_AR_SQL = """
WITH c AS (SELECT * FROM (SELECT DISTINCT ON (series_key, ds) * FROM demand_daily
                          ORDER BY series_key, ds, loaded_at DESC) WHERE y IS NOT NULL),
p AS (SELECT series_key, ds, y, lag(y) OVER (PARTITION BY series_key ORDER BY ds) AS x FROM c),
f AS (SELECT series_key, count(*) AS n, covar_pop(x, y) / var_pop(x) AS phi,
             avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) AS c
      FROM p WHERE x IS NOT NULL GROUP BY series_key
      HAVING count(*) >= 3 AND var_pop(x) > 0),
l AS (SELECT series_key, arg_max(y, ds) AS last_y, max(ds) AS last_ds FROM c GROUP BY series_key)
SELECT f.series_key, CAST(last_ds + INTERVAL (h) DAY AS DATE) AS ds, CAST(h AS INT) AS horizon,
       CASE WHEN phi = 1 THEN last_y + c * h
            ELSE pow(phi, h) * last_y + c * (1 - pow(phi, h)) / (1 - phi) END AS yhat, c, phi
FROM f JOIN l USING (series_key), range(1, 29) t(h)
"""
