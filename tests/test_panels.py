from oracle import assert_same_rows

from tabweave.plans import panels


def test_panel_lag_features_matches_sql(spark, sf_dir):
    df = panels.panel_lag_features(spark, sf_dir)
    assert_same_rows(df, sf_dir, panels.PANEL_LAG_FEATURES_SQL, ordered=True, rel=1e-6)


def test_lag_ungrouped_matches_sql(spark, sf_dir):
    df = panels.lag_ungrouped(spark, sf_dir)
    assert_same_rows(df, sf_dir, panels.LAG_UNGROUPED_SQL, rel=1e-6)


def test_lag_ungrouped_independent_of_partitioning(spark, sf_dir):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = {r[0]: tuple(r) for r in panels.lag_ungrouped(spark, sf_dir).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = {r[0]: tuple(r) for r in panels.lag_ungrouped(spark, sf_dir).collect()}
    assert a == b
