"""Registered jobs against independent pandas and numpy computations."""

import numpy as np
import pandas as pd
import pytest

from tabweave.plans import  models, preprocessing, profiling

HOUSE = ["med_inc", "house_age", "ave_rooms", "ave_bedrms", "population", "ave_occup", "latitude", "longitude"]


def _read(spark, sf_dir, name):
    return spark.read.parquet(f"{sf_dir}/{name}.parquet").toPandas()


@pytest.fixture(scope="module")
def loans(spark, sf_dir):
    return _read(spark, sf_dir, "loan_applications").sort_values("app_id").reset_index(drop=True)


@pytest.fixture(scope="module")
def blocks(spark, sf_dir):
    return _read(spark, sf_dir, "house_blocks")


def test_first_and_most_frequent_values(spark, sf_dir, loans):
    found = profiling.sample_values(spark, sf_dir).toPandas()
    for column in ("channel", "occupation", "score_band"):
        mine = found[found["column"] == column].sort_values("position")["value"].tolist()
        assert mine == [str(int(v)) if column == "score_band" else v for v in loans[column].dropna().head(7)]
    readings = _read(spark, sf_dir, "sensor_readings")
    top = profiling.top_values(spark, sf_dir).toPandas()
    for column in ("sensor", "status", "firmware"):
        counts = sorted(((-n, v) for v, n in readings[column].value_counts().items()))[:5]
        mine = top[top["column"] == column].sort_values("rank")
        assert list(zip(-mine["count"], mine["value"])) == counts
    preview = profiling.preview_rows(spark, sf_dir).toPandas()
    assert preview["app_id"].tolist() == loans["app_id"].head(10).tolist()


def test_sizes_and_shares(spark, sf_dir, loans):
    sizes = profiling.column_bytes(spark, sf_dir).toPandas().set_index("column")["bytes"]
    assert sizes["notes"] == loans["notes"].dropna().map(lambda s: len(s.encode())).sum()
    assert sizes["income"] == 8 * spark.read.parquet(f"{sf_dir}/loan_applications.parquet").where("income IS NOT NULL").count()
    readings = _read(spark, sf_dir, "sensor_readings")
    summary = profiling.table_summary(spark, sf_dir).collect()[0]
    assert (summary["n_rows"], summary["n_cols"]) == readings.shape
    shares = profiling.missingness_matrix(spark, sf_dir).toPandas().set_index(["column", "bucket"])["present_share"]
    bucket = 10 * np.arange(len(loans)) // len(loans)
    for column in ("income", "notes", "outcome"):
        assert shares[column].sort_index().tolist() == pytest.approx(loans[column].notna().groupby(bucket).mean().tolist())
    kinds = profiling.select_by_type(spark, sf_dir).toPandas().set_index("column")["kind"]
    assert "outcome" not in kinds and kinds["has_cosigner"] == "boolean" and kinds["submitted_at"] == "timestamp"


def test_variances_and_correlations(spark, sf_dir, blocks):
    numbers = blocks.drop(columns="block_id")
    ranked = profiling.top_variance_columns(spark, sf_dir).toPandas().sort_values("rank")
    wanted = numbers.var().sort_values(ascending=False)
    assert ranked["column"].tolist() == wanted.index.tolist() and ranked["var"].tolist() == pytest.approx(wanted.tolist())
    for row in profiling.correlation_matrix(spark, sf_dir).collect():
        both = numbers[[row.col_a, row.col_b]].dropna()
        assert row.n_pairs == len(both) and row.corr == pytest.approx(both.corr().iloc[0, 1], abs=1e-9)


def test_filled_and_scaled_blocks(spark, sf_dir, blocks):
    once = blocks.drop_duplicates("block_id").set_index("block_id").sort_index()[HOUSE]
    train = once[once.index < np.median(once.index)]
    filled = once.fillna(train.median())
    found = preprocessing.impute_numeric(spark, sf_dir).toPandas().set_index("block_id").sort_index()[HOUSE]
    assert found.to_numpy() == pytest.approx(filled.to_numpy())
    fitted = filled.loc[train.index]
    scaled = preprocessing.standardize(spark, sf_dir).toPandas().set_index("block_id").sort_index()[HOUSE]
    assert scaled.to_numpy() == pytest.approx(((filled - fitted.mean()) / fitted.std(ddof=0)).to_numpy(), abs=1e-8)
    approximate = preprocessing.approx_median_impute(spark, sf_dir).toPandas().set_index("column")
    for column in HOUSE:
        present = blocks[column].dropna().sort_values().to_numpy()
        rank = np.searchsorted(present, approximate.loc[column, "fitted"])
        assert abs(rank - len(present) / 2) <= 0.001 * len(present) + (present == approximate.loc[column, "fitted"]).sum()


def test_categories(spark, sf_dir, loans):
    by_id = lambda job: job(spark, sf_dir).toPandas().sort_values("app_id").reset_index(drop=True)
    train = loans[loans.app_id < loans.app_id.median()]
    mode = sorted((-n, v) for v, n in train["channel"].value_counts().items())[0][1]
    assert by_id(preprocessing.impute_mode)["channel"].tolist() == loans["channel"].fillna(mode).tolist()
    assert by_id(preprocessing.impute_constant)["occupation_filled"].tolist() == loans["occupation"].fillna("__MISSING__").tolist()
    codes = {v: i for i, v in enumerate(sorted(train["branch_code"].fillna("__MISSING__").unique()))}
    assert by_id(preprocessing.ordinal_encode)["code"].tolist() == [codes.get(v, -1) for v in loans["branch_code"].fillna("__MISSING__")]
    labels = loans["outcome"].fillna("__MISSING__")
    order = sorted(labels.unique())
    assert by_id(preprocessing.encode_target)["label_index"].tolist() == [order.index(v) for v in labels]


def test_nearest_neighbour_predictions_equal_brute_force(spark, sf_dir, blocks):
    once = blocks.drop_duplicates("block_id").sort_values("block_id")
    cut = np.percentile(once["block_id"], 80)
    known = once[once["med_house_val"].notna()]
    train, test = known[known.block_id < cut], known[known.block_id >= cut]
    medians = train[HOUSE].median()
    x, y = train[HOUSE].fillna(medians), test[HOUSE].fillna(medians)
    mean, spread = x.mean(), x.std(ddof=0).replace(0, 1)
    a, b = ((x - mean) / spread).to_numpy(), ((y - mean) / spread).to_numpy()
    found = models.knn_predict(spark, sf_dir).toPandas().set_index("block_id").loc[test.block_id]
    far = np.sqrt(((b[:, None, :] - a[None, :, :]) ** 2).sum(2))
    near = np.argsort(far, axis=1, kind="stable")[:, :5]
    assert found["max_distance"].to_numpy() == pytest.approx(np.take_along_axis(far, near, 1)[:, -1], abs=1e-6)
    assert found["prediction"].to_numpy() == pytest.approx(train["med_house_val"].to_numpy()[near].mean(1), abs=1e-6)
