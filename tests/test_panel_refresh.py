"""Saved panel features that follow late deliveries."""

from oracle import assert_same_rows
from pyspark.sql import functions as F

from tabweave.plans import panel_refresh
from tabweave.session import table


def test_features_after_all_loads_equal_those_of_all_readings(spark, sf_dir):
    assert_same_rows(panel_refresh.refresh_panel_features(spark, sf_dir), sf_dir, panel_refresh.REFRESHED_FEATURES_SQL, rel=1e-6)


def test_late_reading_corrects_saved_rows_and_a_rerun_changes_nothing(spark, tmp_path):
    # made-up readings: the one of 02:00 arrives last, after three later ones
    rows = [(i, 7 if i else None, "temp", f"2025-01-01 0{hour}:00:00", float(i), f"2025-03-0{day} 02:30:00.000001")
            for i, hour, day in [(1, 1, 1), (2, 3, 1), (3, 4, 2), (4, 5, 2), (5, 6, 2), (6, 2, 3), (0, 1, 1)]]
    readings = spark.createDataFrame(rows, "reading_id long, station_id long, sensor string, ts string, value double, ingested_at string")
    readings = readings.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("ts", "ingested_at")})
    features = panel_refresh.PanelFeatures(spark, str(tmp_path / "features"))
    for day in (1, 2, 3):
        features.load(readings.where(F.dayofmonth("ingested_at") == day))
    found = {r.reading_id: r for r in features.read().collect()}
    assert [found[i].value_lag_1 for i in range(7)] == [None, None, 6.0, 2.0, 3.0, 4.0, 1.0]
    assert [found[i].changed_at.day for i in range(7)] == [1, 1, 3, 3, 3, 2, 3]
    assert found[6].changed_at.microsecond == 1 and found[5].value_roll_sum_3 == 9
    features.load(readings.where(F.dayofmonth("ingested_at") == 2))
    features.load(readings.limit(0))
    assert {r.reading_id: r for r in features.read().collect()} == found


def test_cuts_between_loads_do_not_matter(spark, sf_dir):
    two, five = ({r.reading_id: r for r in panel_refresh.refresh_panel_features(spark, sf_dir.replace("sf0.01", "sf0.001"), n).collect()} for n in (2, 5))
    assert two == five and len(two) == table(spark, sf_dir.replace("sf0.01", "sf0.001"), "sensor_readings").select("reading_id").distinct().count()
