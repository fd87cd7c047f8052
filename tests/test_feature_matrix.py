"""The feature matrix and the comparison of new rows, against pandas and the long TF-IDF table."""

import numpy as np
import pytest

from tabweave.operators import preprocess as pp
from tabweave.plans import preprocessing


def test_feature_matrix_is_complete_and_holds_the_text_weights(spark, sf_dir):
    matrix = preprocessing.build_feature_matrix(spark, sf_dir).toPandas()
    loans = spark.read.parquet(f"{sf_dir}/loan_applications.parquet").toPandas()
    assert sorted(matrix["app_id"]) == sorted(loans["app_id"])
    features, texts = np.stack(matrix["features"]), np.stack(matrix["text_features"])
    assert np.isfinite(features).all() and np.isfinite(texts).all()
    amount = loans.set_index("app_id")["amount"].astype(float).reindex(matrix["app_id"])
    amount = amount.fillna(amount.median())
    assert features[:, 0] == pytest.approx(((amount - amount.mean()) / amount.std(ddof=0)).to_numpy(), abs=1e-9)
    notes = preprocessing.tfidf(spark, sf_dir).toPandas().pivot(index="app_id", columns="feature", values="weight")
    notes = notes.reindex(matrix["app_id"]).fillna(0.0)
    assert texts[:, -notes.shape[1]:] == pytest.approx(notes.to_numpy(), abs=1e-9)


def test_new_rows_are_compared_with_the_fitted_ones(spark, sf_dir):
    found = preprocessing.check_new_rows(spark, sf_dir).toPandas().set_index("column")
    loans = spark.read.parquet(f"{sf_dir}/loan_applications.parquet").toPandas()
    fit, new = (loans[side] for side in (loans.app_id < loans.app_id.median(), loans.app_id >= loans.app_id.median()))
    for column in ("income", "branch_code", "has_cosigner"):
        assert found.loc[column, "fit_missing_frac"] == pytest.approx(fit[column].isna().mean())
        assert found.loc[column, "new_missing_frac"] == pytest.approx(new[column].isna().mean())
    channels = new["channel"].dropna()
    assert found.loc["channel", "unseen_frac"] == pytest.approx((~channels.isin(fit["channel"])).mean())
    filled = [side["income"].fillna(fit["income"].median()) for side in (fit, new)]
    assert found.loc["income", "mean_shift"] == pytest.approx((filled[1].mean() - filled[0].mean()) / filled[0].std(ddof=0))


def test_the_length_of_a_text_vector_is_worked_out_once(spark):
    rows = spark.createDataFrame([("red red blue",), ("none",), (None,)], "said string")
    found = pp.with_text_weights(rows, {"said": {"vocab": ["blue", "red"], "idf": {"blue": 1.5, "red": 1.0}}})
    weights = [r[1] for r in found.collect()]
    assert weights[0] == pytest.approx([0.6, 0.8]) and weights[1:] == [[0.0, 0.0]] * 2
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("aggregate(") == 1
