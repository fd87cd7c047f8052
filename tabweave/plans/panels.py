"""Lag and rolling features over the sensor readings panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabweave.operators.windows import lag_features
from tabweave.session import table


def distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with redelivered copies removed (copies are identical rows)."""
    return table(spark, data_dir, "sensor_readings").dropDuplicates(["reading_id"])


def panel_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (station, sensor): previous value and rolling mean, deviation and sum
    of the three earlier readings, ordered by station, sensor, time."""
    r = distinct_readings(spark, data_dir).select(
        "reading_id", "station_id", "sensor", "ts", "value")
    out = lag_features(r, ["value"], group_cols=["station_id", "sensor"], time_col="ts",
                       tiebreak=["reading_id"], lags=[1], roll_windows=[3],
                       roll_aggs=["mean", "std", "sum"])
    out = out.select("reading_id", "station_id", "sensor", "ts", "value",
                     F.col("value__lag_1").alias("value_lag_1"),
                     F.col("value__roll_mean_3").alias("value_roll_mean_3"),
                     F.col("value__roll_std_3").alias("value_roll_std_3"),
                     F.col("value__roll_sum_3").alias("value_roll_sum_3"))
    return out.orderBy(*[F.col(c).asc_nulls_last()
                         for c in ("station_id", "sensor", "ts", "reading_id")])


def lag_ungrouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous and next value and rolling mean of three with the whole readings
    table as one series ordered by time then reading id."""
    r = distinct_readings(spark, data_dir).select("reading_id", "ts", "value")
    out = lag_features(r, ["value"], group_cols=None, time_col="ts", tiebreak=["reading_id"],
                       lags=[1], leads=[1], roll_windows=[3], roll_aggs=["mean"])
    return out.select("reading_id", "ts",
                      F.col("value__lag_1").alias("value_lag_1"),
                      F.col("value__lead_1").alias("value_lead_1"),
                      F.col("value__roll_mean_3").alias("value_roll_mean_3"))


PANEL_LAG_FEATURES_SQL = """
WITH r AS (
  SELECT reading_id, station_id, sensor, ts, value,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS v
  FROM (SELECT *, row_number() OVER (PARTITION BY reading_id) AS k FROM sensor_readings)
  WHERE k = 1)
SELECT reading_id, station_id, sensor, ts, value,
       lag(v) OVER w AS value_lag_1,
       avg(v) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS value_roll_mean_3,
       stddev_samp(v) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS value_roll_std_3,
       sum(v) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS value_roll_sum_3
FROM r
WINDOW w AS (PARTITION BY station_id, sensor ORDER BY ts ASC NULLS LAST, reading_id)
ORDER BY station_id NULLS LAST, sensor NULLS LAST, ts NULLS LAST, reading_id
"""

LAG_UNGROUPED_SQL = """
WITH r AS (
  SELECT reading_id, ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS v
  FROM (SELECT *, row_number() OVER (PARTITION BY reading_id) AS k FROM sensor_readings)
  WHERE k = 1)
SELECT reading_id, ts,
       lag(v) OVER w AS value_lag_1,
       lead(v) OVER w AS value_lead_1,
       avg(v) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS value_roll_mean_3
FROM r
WINDOW w AS (ORDER BY ts, reading_id)
"""
