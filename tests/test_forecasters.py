"""Models of single series, and their comparison over many."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabweave.models import series
from tabweave.plans import forecasting


def _made_up(lag, shock, steps, n=6000):
    rng = np.random.default_rng(4)
    e, w = rng.normal(size=n), np.zeros(n)
    for t in range(1, n):
        w[t] = (0 if steps else 2) + lag * w[t - 1] + e[t] + shock * e[t - 1]
    return w.cumsum() if steps else w


@pytest.mark.parametrize("order, lag, shock", [((1, 0, 0), 0.6, 0), ((1, 1, 0), -0.4, 0), ((1, 1, 1), 0.5, 0.4)])
def test_coefficients_are_recovered(order, lag, shock):
    model = series.fit_arima(_made_up(lag, shock, order[1]), order)
    assert model.lag == pytest.approx(lag, abs=0.05) and model.shock == pytest.approx(shock, abs=0.06)


def test_weekly_season_goes_on():
    day = np.arange(300)
    found = series.forecast_additive(day, 50 + 10 * (day % 7 == 2) + day / 30, np.arange(300, 328))
    assert np.abs(found - (60 + 10 * (np.arange(300, 328) % 7 == 2) + (np.arange(300, 328) - 300) / 30)).max() < 1.5


def test_one_short_series_does_not_stop_the_others(spark, tmp_path):
    start = datetime.date(2024, 1, 1)
    rows = [("long", start + datetime.timedelta(d), float(d % 7)) for d in range(200)] + [("short", start, 1.0), ("level", start, 3.0)]
    rows += [("level", start + datetime.timedelta(d), 3.0) for d in range(1, 90)]
    found = forecasting.compare_forecasters(spark.createDataFrame(rows, "series_key string, ds date, y double"), str(tmp_path / "f")).collect()
    by = {(r.series_key, r.model): r for r in found}
    assert by["short", "arima"].error and by["short", "additive"].val_mae is None and not by["short", "arima"].is_best
    assert by["long", "additive"].is_best and by["long", "additive"].test_mae < 0.2 and by["long", "arima"].test_mae is None
    assert by["level", "arima"].val_mae == pytest.approx(0, abs=1e-6)
    ahead = spark.read.parquet(str(tmp_path / "f/forecasts"))
    assert ahead.groupBy("series_key").count().collect() and ahead.where("series_key = 'long'").agg(F.min("ds")).first()[0] == start + datetime.timedelta(200)


def test_best_models_beat_the_last_week_repeated(spark, sf_dir):
    found = forecasting.auto_train_forecast(spark, sf_dir).where("is_best and n_history >= 60").select("series_key", "test_mae")
    days = forecasting.clean_demand(spark, sf_dir).where(~F.isnan("y"))
    days = days.join(days.groupBy("series_key").agg(F.max("ds").alias("last")), "series_key").withColumn("left", F.datediff("last", "ds"))
    weekday = F.dayofweek("ds").alias("weekday")
    before = days.where("left >= 28").groupBy("series_key", weekday).agg(F.max_by("y", "ds").alias("repeated"))
    naive = days.where("left < 28").withColumn("weekday", weekday).join(before, ["series_key", "weekday"]).groupBy("series_key").agg(
        F.avg(F.abs(F.col("y") - F.col("repeated"))).alias("naive"))
    total = found.join(naive, "series_key").agg(F.sum("test_mae"), F.sum("naive")).first()
    assert total[0] < total[1]


def _promoted(days=700, level=40.0):
    """Made-up demand with a price, a promotion and errors that remember the day and week before."""
    rng = np.random.default_rng(8)
    price, promo, u = 5 + rng.random(days), (rng.random(days) < 0.2) * 1.0, np.zeros(days)
    e = rng.normal(size=days)
    for t in range(8, days):
        u[t] = 0.5 * u[t - 1] + 0.3 * (u[t - 7] - 0.5 * u[t - 8]) + e[t]
    return np.arange(days), level - 3 * price + 6 * promo + u, price, promo


def _errors(day, y, price, promo, found, phi, week):
    u = y - found["c"] - found["b_price"] * price - found["b_promo"] * promo
    return ((u[8:] - phi * u[7:-1] - week * (u[1:-7] - phi * u[:-8])) ** 2).sum()


def test_drivers_are_recovered_and_no_near_fit_is_better():
    rows = _promoted()
    found = series.fit_drivers(*rows)
    assert [found[n] for n in ("b_price", "b_promo", "phi", "phi_week")] == pytest.approx([-3, 6, 0.5, 0.3], abs=0.25)
    assert found["n_used"] == 692 and found["sse"] == pytest.approx(_errors(*rows, found, found["phi"], found["phi_week"]))
    for name in ("c", "b_price", "b_promo", "phi", "phi_week"):
        for step in (-1e-2, 1e-2):
            other = found | {name: found[name] + step}
            assert _errors(*rows, other, other["phi"], other["phi_week"]) > found["sse"]


def test_drivers_with_gaps_constants_and_another_level():
    day, y, price, promo = _promoted(300)
    once, moved = series.fit_drivers(day, y, price, promo), series.fit_drivers(day, y + 1000, price, promo)
    assert moved["c"] == pytest.approx(once["c"] + 1000, abs=1e-3) and moved["b_price"] == pytest.approx(once["b_price"], abs=1e-5)
    level = series.fit_drivers(day, y, 5 + promo, promo)
    assert level["b_price"] == 0 and level["b_promo"] != 0
    assert series.fit_drivers(day, y, price, promo * 0)["b_promo"] == 0
    y[100] = np.nan
    assert series.fit_drivers(day, y, price, promo)["n_used"] == 292 - 4
    assert series.fit_drivers(day[:37], y[:37], price[:37], promo[:37])["c"] is None


def test_every_series_has_a_row_of_drivers(spark, sf_dir):
    found = forecasting.demand_drivers(spark, sf_dir).collect()
    demand = forecasting.table(spark, sf_dir, "demand_daily")
    assert len(found) == demand.select("series_key").distinct().count() == len({r.series_key for r in found})
    assert all((r.n_used < 30) == (r.c is None) == (r.sse is None) for r in found) and any(r.b_promo for r in found)
