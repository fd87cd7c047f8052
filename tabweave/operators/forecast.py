"""Many-series forecasting: every series is fitted on its own, in parallel.

Series are cleaned (latest load per day), fitted from grouped sufficient
statistics (sums over the series' rows), and forecast with column
expressions.  The additive model's small per-series solve runs in
``mapInPandas`` over one row of statistics per series.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_day(df: DataFrame, key: str = "series_key", ds: str = "ds",
                   loaded: str = "loaded_at") -> DataFrame:
    """One row per (series, day): the one with the latest load."""
    w = Window.partitionBy(key, ds).orderBy(F.col(loaded).desc())
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def future_dates(df: DataFrame, periods: int, key: str = "series_key",
                 ds: str = "ds") -> DataFrame:
    """(key, ds, is_future): history dates plus ``periods`` days after the last."""
    hist = df.select(key, ds).distinct().withColumn("is_future", F.lit(False))
    last = df.groupBy(key).agg(F.max(ds).alias("_last"))
    fut = last.select(key, F.explode(F.sequence(F.date_add("_last", 1),
                                                F.date_add("_last", periods))).alias(ds)
                      ).withColumn("is_future", F.lit(True))
    return hist.unionByName(fut)


def fit_ar1(df: DataFrame, key: str = "series_key", ds: str = "ds", y: str = "y",
            min_pairs: int = 3) -> DataFrame:
    """(key, c, phi, last_ds, last_y) from least squares of y_t on y_{t-1}
    over consecutive rows; series with too few pairs or constant lag are left out."""
    w = Window.partitionBy(key).orderBy(ds)
    pairs = df.withColumn("_x", F.lag(y).over(w)).where(F.col("_x").isNotNull())
    # the window's partitioning by series is reused by the aggregate (one shuffle);
    # the last observation is the latest pair's current value
    stats = pairs.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), F.covar_pop("_x", y).alias("_sxy"),
        F.var_pop("_x").alias("_sxx"), F.avg("_x").alias("_mx"), F.avg(y).alias("_my"),
        F.max_by(y, ds).alias("last_y"), F.max(ds).alias("last_ds"))
    fit = stats.where((F.col("_n") >= min_pairs) & (F.col("_sxx") > 0)).select(
        key, (F.col("_sxy") / F.col("_sxx")).alias("phi"), "_mx", "_my", "last_y", "last_ds")
    return fit.select(key, "phi", (F.col("_my") - F.col("phi") * F.col("_mx")).alias("c"),
                      "last_ds", "last_y")


def forecast_ar1(fit: DataFrame, horizon: int, key: str = "series_key") -> DataFrame:
    """(key, ds, horizon, yhat, c, phi) with yhat_h = c + phi * yhat_{h-1}."""
    h = F.col("horizon")
    ph = F.pow(F.col("phi"), h)
    geo = F.when(F.col("phi") == 1.0, h.cast("double")).otherwise(
        (1 - ph) / (1 - F.col("phi")))
    out = fit.select(key, "c", "phi", "last_ds", "last_y",
                     F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    return out.select(key, F.date_add("last_ds", h).alias("ds"), h.cast("int").alias("horizon"),
                      (ph * F.col("last_y") + F.col("c") * geo).alias("yhat"), "c", "phi")


# ---------------------------------------------------------- additive model ----

N_CHANGEPOINTS = 10
WEEKLY_ORDER = 3
YEARLY_ORDER = 3


def _design(t_days: F.Column, span: F.Column, start_dow: F.Column) -> list[F.Column]:
    """Trend, changepoint hinges and Fourier terms for day index ``t_days``."""
    tt = t_days / span
    cols = [F.lit(1.0), tt]
    for j in range(1, N_CHANGEPOINTS + 1):
        cp = 0.8 * j / (N_CHANGEPOINTS + 1)
        cols.append(F.greatest(tt - F.lit(cp), F.lit(0.0)))
    dow = t_days + start_dow
    for k in range(1, WEEKLY_ORDER + 1):
        cols += [F.sin(2 * math.pi * k * dow / 7.0), F.cos(2 * math.pi * k * dow / 7.0)]
    for k in range(1, YEARLY_ORDER + 1):
        cols += [F.sin(2 * math.pi * k * t_days / 365.25), F.cos(2 * math.pi * k * t_days / 365.25)]
    return cols


def _n_terms() -> int:
    return 2 + N_CHANGEPOINTS + 2 * WEEKLY_ORDER + 2 * YEARLY_ORDER


def fit_additive(df: DataFrame, key: str = "series_key", ds: str = "ds", y: str = "y",
                 min_days: int = 60, ridge: float = 1.0) -> DataFrame:
    """Per series: trend with changepoints plus weekly and yearly terms, by
    penalised least squares on grouped normal equations.  Returns (key, start,
    span, start_dow, coef array, sigma, last_ds)."""
    whole = Window.partitionBy(key)
    # per-series extent as window aggregates: the grouped sums below reuse the
    # same partitioning, so the series are shuffled once
    rows = (df.withColumn("_start", F.min(ds).over(whole))
            .withColumn("last_ds", F.max(ds).over(whole))
            .withColumn("_n", F.count(F.lit(1)).over(whole))
            .where(F.col("_n") >= min_days)
            .withColumn("_span", F.greatest(F.datediff("last_ds", "_start").cast("double"),
                                            F.lit(1.0)))
            .withColumn("_dow", F.dayofweek("_start").cast("double")))
    t = F.datediff(F.col(ds), F.col("_start")).cast("double")
    xs = _design(t, F.col("_span"), F.col("_dow"))
    p = len(xs)
    aggs = [F.sum(xs[i] * xs[j]).alias(f"a{i}_{j}") for i in range(p) for j in range(i, p)]
    aggs += [F.sum(xs[i] * F.col(y)).alias(f"b{i}") for i in range(p)]
    aggs += [F.sum(F.col(y) * F.col(y)).alias("yy"), F.count(F.lit(1)).alias("n")]
    sums = rows.groupBy(key, "_start", "_span", "_dow", "last_ds").agg(*aggs)
    names = [f"a{i}_{j}" for i in range(p) for j in range(i, p)] + [f"b{i}" for i in range(p)]
    packed = sums.select(key, "_start", "_span", "_dow", "last_ds", "yy", "n",
                         F.array(*[F.col(c) for c in names]).alias("_s"))
    schema = (f"{key} string, _start date, _span double, _dow double, last_ds date, "
              "coef array<double>, sigma double")

    def solve(batches):
        for pdf in batches:
            out = []
            for r in pdf.to_dict("records"):
                s = np.asarray(r["_s"], dtype=float)
                a = np.zeros((p, p))
                pos = 0
                for i in range(p):
                    for j in range(i, p):
                        a[i, j] = a[j, i] = s[pos]
                        pos += 1
                b = s[pos:pos + p]
                pen = np.full(p, ridge)
                pen[0] = 0.0
                coef = np.linalg.solve(a + np.diag(pen) + 1e-9 * np.eye(p), b)
                sse = max(float(r["yy"] - 2 * coef @ b + coef @ a @ coef), 0.0)
                sigma = math.sqrt(sse / max(r["n"] - p, 1))
                out.append((r[key], r["_start"], r["_span"], r["_dow"], r["last_ds"],
                            coef.tolist(), sigma))
            yield pd.DataFrame(out, columns=[key, "_start", "_span", "_dow", "last_ds",
                                             "coef", "sigma"])
    return packed.mapInPandas(solve, schema)


def forecast_additive(fit: DataFrame, horizon: int, key: str = "series_key",
                      z: float = 1.96) -> DataFrame:
    """(key, ds, yhat, yhat_lower, yhat_upper) for ``horizon`` days after each
    series' last date; the band is z times the residual deviation."""
    fut = fit.select("*", F.explode(F.sequence(F.date_add("last_ds", 1),
                                               F.date_add("last_ds", horizon))).alias("ds"))
    t = F.datediff("ds", "_start").cast("double")
    xs = _design(t, F.col("_span"), F.col("_dow"))
    yhat = sum((F.col("coef")[i] * xs[i] for i in range(len(xs))), F.lit(0.0))
    return fut.select(key, "ds", yhat.alias("yhat"), "sigma").select(
        key, "ds", "yhat", (F.col("yhat") - z * F.col("sigma")).alias("yhat_lower"),
        (F.col("yhat") + z * F.col("sigma")).alias("yhat_upper"))
