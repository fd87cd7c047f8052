"""Small hand-built tables with nulls, ties and boundary values."""

import datetime as dt
import math

import pytest
from tabweave.operators import preprocess as pp, stats
from tabweave.plans import features, profiling


def test_calendar_parts_and_flags(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 1),), (None,)], "d timestamp_ntz")
    out = features.add_date_features(df, ["d"], ["weekday", "weekofyear", "is_month_start"])
    rows = out.collect()
    assert [r["d__weekday"] for r in rows] == [4, None]
    assert [r["d__weekofyear"] for r in rows] == [53, None]
    assert [r["d__is_month_start"] for r in rows] == [1, 0]
    block = pp.FittedPreprocessor([pp.ColumnSpec("d", "datetime", "dt")]).transform(df).collect()
    assert [block[1][c] for c in block[1].asDict()] == [0.0] * 6


def test_median_fill_then_mean(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    med = pp.fit_medians(df, ["x"])
    assert med["x"] == 2.5
    mean, _ = pp.fit_moments(df, med)["x"]
    assert mean == pytest.approx(3.7)


def test_binary_category_keeps_second_only(spark):
    train = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "c string")
    fitted = pp.fit_preprocessor(train, {"c": "categorical_low"})
    apply = spark.createDataFrame([("a",), ("b",), (None,), ("z",)], "c string")
    out = fitted.transform(apply).collect()
    assert list(out[0].asDict()) == ["c_b"]
    assert [r["c_b"] for r in out] == [0.0, 1.0, 1.0, 0.0]


def test_ordinal_sorted_with_sentinel_and_unseen(spark):
    train = spark.createDataFrame([("A",), ("b",), (None,)], "c string")
    fitted = pp.fit_preprocessor(train, {"c": "categorical_high"})
    apply = spark.createDataFrame([("A",), (None,), ("b",), ("z",)], "c string")
    assert [r["c"] for r in fitted.transform(apply).collect()] == [0.0, 1.0, 2.0, -1.0]


def test_date_sniffing_rules_disagree_as_specified(spark):
    vals = [f"2024-01-0{i + 1}" for i in range(7)] + [f"junk-{i}" for i in range(13)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "k int, s string")
    sniff = stats.date_parse_counts(df, ["k"], ["s"], 20)["s"]
    sniff50 = stats.date_parse_counts(df, ["k"], ["s"], 50)["s"]
    st = df.schema["s"].dataType
    assert stats.schema_type(st, 20, sniff) == "datetime"
    assert stats.profile_type(st, 20, sniff) == "categorical"
    assert stats.encoding_role(st, 20, sniff50) == "categorical_low"


def test_constant_column_correlation_and_scaling(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "a double, b double")
    assert stats.correlation_pairs(df, ["a", "b"]).collect()[0]["corr"] is None
    fitted = pp.fit_preprocessor(df, {"a": "numeric", "b": "numeric"})
    assert [r["a"] for r in fitted.transform(df).collect()] == [0.0, 0.0]


@pytest.mark.parametrize("nulls,status", [(5, "ok"), (6, "warning"), (10, "error")])
def test_target_checks(spark, nulls, status):
    df = spark.createDataFrame([(None if i < nulls else i,) for i in range(10)], "y int")
    assert profiling.validate_targets(df, ["y"]).collect()[0]["status"] == status
