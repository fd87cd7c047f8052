"""Invariants checked against independent numpy / Python computations."""

import csv
import io
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tabweave.models.ensembles import Tables
from tabweave.operators import preprocess as pp, quantiles
from tabweave.plans import models, profiling, splits, streams


def test_stratified_split_and_folds_balance(spark, sf_dir):
    s = splits.split_stratified(spark, sf_dir).toPandas()
    n = len(s)
    assert (s["split"] == "test").sum() == math.ceil(0.2 * n)
    for _, grp in s.groupby("outcome"):
        k = (grp["split"] == "test").sum()
        assert math.floor(0.2 * len(grp)) <= k <= math.ceil(0.2 * len(grp))
    f = splits.kfold_stratified(spark, sf_dir).toPandas()
    for _, grp in f.groupby("outcome"):
        c = grp["fold"].value_counts()
        assert c.max() - c.min() <= 1
    tot = f["fold"].value_counts()
    assert tot.max() - tot.min() <= f["outcome"].nunique()
    k = splits.kfold_assign(spark, sf_dir).toPandas()["fold"].value_counts()
    assert k.max() - k.min() <= 1 and set(k.index) == set(range(5))


def test_kth_value_narrowing_matches_numpy(spark, monkeypatch):
    rng = np.random.default_rng(1)
    vals = np.concatenate([rng.normal(size=3000), np.full(1995, 5.0), rng.pareto(1.0, 500),
                           [np.inf, np.inf, -np.inf, 1.7e308, -1.7e308]])
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    monkeypatch.setattr(quantiles, "_BUCKETS", 16)
    s = np.sort(vals)
    for k in (1, 2, 777, 3500, 5498, 5500):
        assert quantiles.kth_value(df, "x", k) == s[k - 1]
    med, n = quantiles.exact_median(df, "x")
    assert n == len(vals) and med == pytest.approx(float(np.median(vals)))


def test_document_frequency_counts_rows(spark):
    rows = [("loan loan loan",), ("house",), ("house car",), (None,)]
    fitted = pp.fit_tfidf(spark.createDataFrame(rows, "notes string"), "notes")
    assert fitted["idf"] == pytest.approx({"car": np.log(5 / 2) + 1, "house": np.log(5 / 3) + 1, "loan": np.log(5 / 2) + 1})


def test_linear_solutions_match_numpy(spark, sf_dir):
    df = models.complete_blocks(spark, sf_dir).toPandas()
    x = df[models.HOUSE_FEATURES].to_numpy()
    y = df["med_house_val"].to_numpy()
    xd = np.column_stack([np.ones(len(x)), x])
    want = np.linalg.lstsq(xd, y, rcond=None)[0]
    got = {r["term"]: r["coefficient"] for r in models.fit_linear(spark, sf_dir).collect()}
    assert got["intercept"] == pytest.approx(want[0], rel=1e-6)
    for i, f in enumerate(models.HOUSE_FEATURES):
        assert got[f] == pytest.approx(want[i + 1], rel=1e-6, abs=1e-9)
    xc, yc = x - x.mean(0), y - y.mean()
    ridge = np.linalg.solve(xc.T @ xc + 10.0 * np.eye(x.shape[1]), xc.T @ yc)
    r = {t: c for a, t, c in models.fit_ridge(spark, sf_dir).collect() if a == 10.0}
    assert [r[f] for f in models.HOUSE_FEATURES] == pytest.approx(list(ridge), rel=1e-6)


def test_logistic_gradient_vanishes(spark, sf_dir):
    df = spark.read.parquet(f"{sf_dir}/loan_applications.parquet")
    for c in ["repaid"] + models.LOGISTIC_FEATURES:
        df = df.where(F.col(c).isNotNull())
    pdf = df.where(~F.isnan("income")).toPandas()
    x = np.column_stack([pdf[c].astype(float) for c in models.LOGISTIC_FEATURES])
    y = pdf["repaid"].to_numpy(float)
    out = models.fit_logistic(spark, sf_dir).toPandas()
    for c_val in (0.1, 1.0, 10.0):
        co = out[out["C"] == c_val].set_index("term")["coefficient"]
        w = np.array([co[t] for t in models.LOGISTIC_FEATURES])
        p = 1 / (1 + np.exp(-(co["intercept"] + x @ w)))
        g = w + c_val * x.T @ (p - y)
        g0 = c_val * np.sum(p - y)
        scale = c_val * np.abs(x).sum(0)
        assert np.all(np.abs(g) <= 1e-5 * np.maximum(scale, 1)) and abs(g0) < 1e-4 * len(y)


def test_saved_preprocessor_round_trip(spark, sf_dir, tmp_path):
    loans = spark.read.parquet(f"{sf_dir}/loan_applications.parquet")
    from tabweave.plans.preprocessing import fit_loan_preprocessor
    fitted, _ = fit_loan_preprocessor(loans)
    fitted.save(spark, str(tmp_path / "pp"))
    loaded = pp.FittedPreprocessor.load(spark, str(tmp_path / "pp"))
    a = fitted.transform_long(loans, ["app_id"]).orderBy("app_id", "feature").collect()
    b = loaded.transform_long(loans, ["app_id"]).orderBy("app_id", "feature").collect()
    assert a == b


def test_streamed_column_stats_equal_batch(spark, sf_dir):
    s = {r["column"]: tuple(r) for r in streams.streaming_column_stats(spark, sf_dir).collect()}
    readings = spark.read.parquet(f"{sf_dir}/sensor_readings.parquet")
    from tabweave.operators import stats
    b = {r["column"]: tuple(r) for r in stats.column_stats(readings).collect()}
    assert s == b


def test_profile_types_on_boundary_columns(spark, sf_dir):
    roles = {r["column"]: r["role"] for r in profiling.column_roles(spark, sf_dir).collect()}
    assert roles["ts"] == "datetime" and roles["status"] == "categorical_low"
    assert "value" not in roles
