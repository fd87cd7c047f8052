"""Lag and rolling features of the readings panel, kept up to date as deliveries arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabweave.operators.windows import lag_features
from tabweave.session import cut_lineage, run_dir, table
from tabweave.sources.tables import finished_parts, next_part

GROUP = ["station_id", "sensor"]
READING = ["reading_id", *GROUP, "ts", "value", "ingested_at"]
FEATURES = {"value__lag_1": "value_lag_1", "value__roll_mean_3": "value_roll_mean_3",
            "value__roll_std_3": "value_roll_std_3", "value__roll_sum_3": "value_roll_sum_3"}
BEFORE = 3  # readings that a row's features look back on
LOADS = 4


def _micros(column: str) -> Column:
    """Microseconds since 1970 of a time without zone, whatever the session's zone."""
    return F.expr(f"CAST(CAST(CAST({column} - TIMESTAMP_NTZ'1970-01-01 00:00:00' AS INTERVAL SECOND) AS DECIMAL(18, 6)) * 1000000 AS LONG)")


def _time(micros: Column) -> Column:
    seconds = (micros.cast("decimal(18, 0)") / 1000000).cast("decimal(18, 6)")
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds)


class PanelFeatures:
    """A saved table of features of readings, one part for each load.

    A part holds the features of the load's new readings and new versions of the saved rows that
    have one of them among the readings before them; of each reading the newest version counts.  A part
    counts once Spark has finished it, so a load may stop at any moment and run again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _parts(self) -> DataFrame | None:
        done = finished_parts(self.spark, self.path)
        return self.spark.read.parquet(*[f"{self.path}/{name}" for name in done]) if done else None

    def load(self, delivery: DataFrame) -> None:
        """Add the readings that the table lacks and correct the rows after them.

        Every reading needs an id and a time; repeated ones count once."""
        if delivery.isEmpty():
            return
        saved = self._parts()
        new = delivery.select(*READING).dropDuplicates(["reading_id"])
        if saved is not None:
            # a copy has the time of its reading, so older saved rows needn't be compared
            since = F.lit(str(delivery.agg(F.min("ts")).first()[0])).cast(delivery.schema["ts"].dataType)
            new = new.join(saved.where(F.col("added") & (F.col("ts") >= since)).select("reading_id"), "reading_id", "left_anti")
        new = cut_lineage(new.withColumn("added", F.lit(True)))
        if new.isEmpty():
            return
        rows = new if saved is None else new.unionByName(self._around(saved, new))
        found = lag_features(rows.withColumns({"_came": _micros("ingested_at"), "_new": F.col("added").cast("int")}),
                             ["value", "_came", "_new"], group_cols=GROUP, time_col="ts", tiebreak=["reading_id"],
                             lags=[1, 2, 3], roll_windows=[BEFORE], roll_aggs=["mean", "std", "sum"])
        latest = F.greatest("_came", *[F.col(f"_came__lag_{k}").cast("long") for k in (1, 2, 3)])
        number = next_part(self.spark, self.path)
        found.where(F.col("added") | (F.col("_new__roll_sum_3") > 0)).select(
            *READING, *[F.col(a).alias(b) for a, b in FEATURES.items()], _time(latest).alias("changed_at"), "added",
            F.lit(number).alias("part")).write.parquet(f"{self.path}/{number:06d}")

    def _around(self, saved: DataFrame, new: DataFrame) -> DataFrame:
        """Saved readings from each group's first new one on, and the few before it."""
        first = new.groupBy(*GROUP).agg(F.min("ts").alias("_first")).select(*[F.col(c).alias(f"_{c}") for c in GROUP], "_first")
        same = F.col("station_id").eqNullSafe(F.col("_station_id")) & F.col("sensor").eqNullSafe(F.col("_sensor"))
        old = saved.where("added").select(*READING).join(first, same).drop("_station_id", "_sensor").withColumn("added", F.lit(False))
        back = Window.partitionBy(*GROUP).orderBy(F.col("ts").desc(), F.col("reading_id").desc())
        before = old.where("ts < _first").withColumn("_r", F.row_number().over(back)).where(F.col("_r") <= BEFORE)
        return old.where("ts >= _first").drop("_first").unionByName(before.drop("_r", "_first"))

    def read(self) -> DataFrame:
        """The newest version of every reading's row."""
        saved = self._parts()
        values = F.struct("part", *[c for c in saved.columns if c not in ("reading_id", "part", "added")])
        return saved.groupBy("reading_id").agg(F.max_by(values, "part").alias("_v")).select("reading_id", "_v.*").drop("part")


def refresh_panel_features(spark: SparkSession, data_dir: str, loads: int = LOADS) -> DataFrame:
    """Features of all readings after several loads in the order of delivery, the last run twice.

    ``changed_at`` is the delivery since which a row's features hold."""
    readings = table(spark, data_dir, "sensor_readings").withColumn("_at", F.unix_micros(F.col("ingested_at").cast("timestamp")))
    cuts = [int(c) for c in readings.approxQuantile("_at", [i / loads for i in range(1, loads)], 0.01)]
    features = PanelFeatures(spark, run_dir(spark, "refresh_panel_features"))
    load = sum((F.when(F.col("_at") > c, 1).otherwise(0) for c in cuts), F.lit(0))
    for number in [*range(loads), loads - 1]:
        features.load(readings.where(load == number))
    return features.read().select("reading_id", *GROUP, "ts", *FEATURES.values(), "changed_at")


REFRESHED_FEATURES_SQL = """
WITH r AS (
  SELECT reading_id, station_id, sensor, ts, ingested_at, CASE WHEN isnan(value) THEN NULL ELSE value END AS v
  FROM (SELECT *, row_number() OVER (PARTITION BY reading_id) AS k FROM sensor_readings)
  WHERE k = 1)
SELECT reading_id, station_id, sensor, ts,
       lag(v) OVER w AS value_lag_1,
       avg(v) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS value_roll_mean_3,
       stddev_samp(v) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS value_roll_std_3,
       sum(v) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS value_roll_sum_3,
       max(ingested_at) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS changed_at
FROM r
WINDOW w AS (PARTITION BY station_id, sensor ORDER BY ts ASC NULLS LAST, reading_id)
"""
