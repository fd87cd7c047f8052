"""Learners beat trivial predictors on the planted signals of the tables."""

import pytest
from pyspark.sql import functions as F
from tabweave.plans import models, streams


def test_streamed_rollup_equals_batch_rollup(spark, sf_dir):
    got = {(r[0], r[1], r[2]): tuple(r[3:]) for r in
           streams.streaming_readings_rollup(spark, sf_dir).collect()}
    r = spark.read.parquet(f"{sf_dir}/sensor_readings.parquet").dropDuplicates(["reading_id"])
    v = F.when(~F.isnan("value"), F.col("value"))
    want = r.groupBy("station_id",
                     F.lower(F.trim("sensor")).alias("sensor"),
                     F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("h")).agg(
        F.count(F.lit(1)), F.count(v), F.avg(v), F.max("ts")).collect()
    assert len(got) == len(want)
    for w in want:
        g = got[(w[0], w[1], w[2])]
        assert g[0] == w[3] and g[1] == w[4] and g[3] == w[6]
        assert (g[2] is None and w[5] is None) or g[2] == pytest.approx(w[5])


def test_boosted_stumps_share_few_jobs(spark, tmp_path):
    """Made-up loans whose outcome follows from two features."""
    loans = spark.range(500).select(
        F.col("id").alias("app_id"), *[(F.col("id") * k % 50).cast("double").alias(c) for k, c in enumerate(models.LOAN_FEATURES[:-1], 7)],
        F.lit(True).alias("has_cosigner"))
    loans = loans.withColumn("outcome", F.when(F.col("income") > 30, "late").when(F.col("amount") > 20, "paid").otherwise("lost"))
    loans.write.parquet(str(tmp_path / "loan_applications.parquet"))
    spark.sparkContext.setJobGroup("stumps", "boosted stumps")
    found = models.fit_adaboost(spark, str(tmp_path)).join(loans, "app_id").collect()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(found) == 100 and sum(r["prediction"] == r["outcome"] for r in found) > 80
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("stumps")) < 50
