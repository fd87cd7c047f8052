"""Schema inference, column statistics and table profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabweave.functions.values import (is_boolean, is_numeric, is_string, is_time,
                                       missing, present, type_name)
from tabweave.operators import stats
from tabweave.operators.windows import global_positions
from tabweave.session import run_dir, table

LOANS_KEY = ["app_id"]
READINGS_KEY = ["reading_id", "ingested_at"]


def _loans(spark, data_dir):
    return table(spark, data_dir, "loan_applications")


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and share, exact distinct count and row count per column of
    the loan applications."""
    return stats.column_stats(_loans(spark, data_dir))


def sample_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """First seven present values of every column in app_id order, as text."""
    df = _loans(spark, data_dir)
    return stats.first_values(df, LOANS_KEY, df.columns, 7)


def detect_schema(df: DataFrame, key_cols: list[str], max_unique: int = 50,
                  sample_size: int = 20, ratio: float = 0.35) -> DataFrame:
    """Loader schema report: physical and semantic type, statistics, 7 samples."""
    spark = df.sparkSession
    vc = stats.value_counts(df).persist()
    st = {r["column"]: r for r in stats.column_stats(df, vc=vc).collect()}
    sniff = stats.date_parse_counts(df, key_cols, stats.string_columns(df), sample_size)
    samples = stats.first_values(df, key_cols, df.columns, 7).groupBy("column").agg(
        F.sort_array(F.collect_list(F.struct("position", "value"))).alias("_s")).select(
        "column", F.expr("transform(_s, x -> x.value)").alias("samples"))
    rows = []
    for f in df.schema.fields:
        s = st[f.name]
        rows.append((f.name, type_name(f.dataType),
                     stats.schema_type(f.dataType, s["n_distinct"], sniff.get(f.name),
                                       max_unique, ratio),
                     s["n_missing"], s["missing_frac"], s["n_distinct"], s["n_rows"]))
    base = spark.createDataFrame(rows, "column string, physical_type string, semantic_type string, "
                                       "n_missing bigint, missing_frac double, n_distinct bigint, "
                                       "n_rows bigint")
    out = base.join(F.broadcast(samples), "column", "left").withColumn(
        "samples", F.coalesce("samples", F.array().cast("array<string>")))
    vc.unpersist()
    return out


def detect_schema_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema report of the loan applications, samples in app_id order."""
    return detect_schema(_loans(spark, data_dir), LOANS_KEY)


def profile(df: DataFrame, key_cols: list[str], max_top: int = 5) -> DataFrame:
    """Profile rows: (column, position, semantic_type, missing_frac, n_distinct,
    top_values, data_bytes)."""
    spark = df.sparkSession
    vc = stats.value_counts(df).persist()
    g = stats.global_counts(df)
    nd = {r["column"]: r["n_distinct"] for r in stats.distinct_counts(vc).collect()}
    sniff = stats.date_parse_counts(df, key_cols, stats.string_columns(df), 20)
    rows = []
    for i, f in enumerate(df.schema.fields):
        n = g["n_rows"]
        rows.append((f.name, i, stats.profile_type(f.dataType, nd.get(f.name, 0),
                                                   sniff.get(f.name)),
                     (g["missing"][f.name] / n) if n else None, nd.get(f.name, 0),
                     g["text_bytes"][f.name]))
    base = spark.createDataFrame(rows, "column string, position int, semantic_type string, "
                                       "missing_frac double, n_distinct bigint, data_bytes bigint")
    top = stats.top_values_array(vc, max_top)
    out = base.join(F.broadcast(top), "column", "left").select(
        "column", "position", "semantic_type", "missing_frac", "n_distinct",
        F.coalesce("top_values", F.array().cast(stats.TOP_STRUCT)).alias("top_values"),
        "data_bytes")
    return out


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every readings column: type, missing share, distinct count, top five."""
    df = table(spark, data_dir, "sensor_readings")
    return profile(df, READINGS_KEY).select(
        "column", "semantic_type", "missing_frac", "n_distinct", "top_values")


def column_roles_of(df: DataFrame, key_cols: list[str], target: str | None = None,
                    max_ohe: int = 20, sample_size: int = 50, ratio: float = 0.4) -> DataFrame:
    """(column, role, n_distinct): encoding role by type and cardinality."""
    cols = [c for c in df.columns if c != target]
    vc = stats.value_counts(df, cols)
    nd = {r["column"]: r["n_distinct"] for r in stats.distinct_counts(vc).collect()}
    strings = [c for c in stats.string_columns(df) if c in cols]
    sniff = stats.date_parse_counts(df, key_cols, strings, sample_size)
    rows = [(c, stats.encoding_role(df.schema[c].dataType, nd.get(c, 0), sniff.get(c),
                                    max_ohe, ratio), nd.get(c, 0)) for c in cols]
    return df.sparkSession.createDataFrame(rows, "column string, role string, n_distinct bigint")


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoding role of each readings column (value is the target)."""
    return column_roles_of(table(spark, data_dir, "sensor_readings"), READINGS_KEY, "value")


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most frequent values of the readings' text columns with counts."""
    df = table(spark, data_dir, "sensor_readings")
    return stats.top_values(stats.value_counts(df, ["sensor", "status", "firmware"]), 5)


def column_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logical bytes per column of the loan applications."""
    df = _loans(spark, data_dir)
    aggs = [F.sum(stats.logical_bytes(F.col(c), df.schema[c].dataType)).alias(c)
            for c in df.columns]
    wide = df.agg(*aggs)
    return wide.unpivot([], df.columns, "column", "bytes").select(
        "column", F.coalesce(F.col("bytes"), F.lit(0)).cast("long").alias("bytes"))


def table_summary_of(df: DataFrame) -> DataFrame:
    """One row: rows, columns and total logical bytes."""
    total = None
    for f in df.schema.fields:
        b = stats.logical_bytes(F.col(f.name), f.dataType)
        total = b if total is None else total + b
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.coalesce(F.sum(total), F.lit(0)).cast("long").alias("total_bytes")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_cols"), "total_bytes")


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, column and byte totals of the readings."""
    return table_summary_of(table(spark, data_dir, "sensor_readings"))


def missingness_of(df: DataFrame, key_cols: list[str], buckets: int = 10,
                   max_cols: int = 80) -> DataFrame:
    """Present share per column within equal row buckets in key order, for the
    ``max_cols`` most complete columns."""
    g = stats.global_counts(df)
    n = g["n_rows"]
    ranked_cols = sorted(range(len(df.columns)),
                         key=lambda i: (g["missing"][df.columns[i]], i))[:max_cols]
    cols = [df.columns[i] for i in sorted(ranked_cols)]
    ranked, n = global_positions(df, [F.col(c).asc_nulls_last() for c in key_cols])
    bucket = F.floor(F.lit(buckets) * (F.col("_grank") - 1) / F.lit(max(n, 1))).cast("int")
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.sum(present(F.col(c), df.schema[c].dataType).cast("long")).alias(c) for c in cols]
    per = ranked.groupBy(bucket.alias("bucket")).agg(*aggs)
    long = per.unpivot(["bucket", "_n"], cols, "column", "_p")
    return long.select("column", "bucket", (F.col("_p") / F.col("_n")).alias("present_share"))


def missingness_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present share per loan column within ten app_id-ordered row buckets."""
    return missingness_of(_loans(spark, data_dir), LOANS_KEY)


def _house_numeric(spark, data_dir):
    df = table(spark, data_dir, "house_blocks")
    return df, stats.numeric_columns(df, ["block_id"])


def top_variance_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to forty house-block columns with the largest sample variance."""
    df, cols = _house_numeric(spark, data_dir)
    return stats.variance_ranking(df, cols, 40)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlation of the high-variance house-block columns."""
    df, cols = _house_numeric(spark, data_dir)
    keep = {r["column"] for r in stats.variance_ranking(df, cols, 40).collect()}
    return stats.correlation_pairs(df, [c for c in cols if c in keep])


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten loan applications with the smallest app_id."""
    return (_loans(spark, data_dir).select("app_id", "applied_on", "income", "channel", "outcome")
            .orderBy("app_id").limit(10))


def kind_of(dt) -> str:
    if is_boolean(dt):
        return "boolean"
    if is_numeric(dt):
        return "numeric"
    if is_time(dt):
        return "timestamp"
    if is_string(dt):
        return "string"
    return dt.simpleString()


def select_by_type_of(df: DataFrame, target: str | None) -> DataFrame:
    rows = [(f.name, i, kind_of(f.dataType)) for i, f in enumerate(df.schema.fields)
            if f.name != target]
    return df.sparkSession.createDataFrame(rows, "column string, position int, kind string")


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature columns of the loan applications by kind, target excluded."""
    return select_by_type_of(_loans(spark, data_dir), "outcome")


def validate_targets(df: DataFrame, candidates: list[str]) -> DataFrame:
    """(target, missing_frac, status): error when absent or all missing,
    warning above half missing, else ok."""
    present_cols = [c for c in candidates if c in df.columns]
    aggs = [F.count(F.lit(1)).alias("__n")] + [
        F.sum(missing(F.col(c), df.schema[c].dataType).cast("long")).alias(c)
        for c in present_cols]
    row = df.agg(*aggs).collect()[0]
    rows = []
    for c in candidates:
        if c not in df.columns or row["__n"] == 0:
            rows.append((c, None, "error"))
            continue
        frac = row[c] / row["__n"]
        status = "error" if frac == 1.0 else ("warning" if frac > 0.5 else "ok")
        rows.append((c, frac, status))
    return df.sparkSession.createDataFrame(rows, "target string, missing_frac double, status string")


def validate_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check candidate targets of the loan applications."""
    return validate_targets(_loans(spark, data_dir),
                            ["outcome", "repaid", "income", "absent_column"])


def approx_stats_of(df: DataFrame, rsd: float = 0.015) -> DataFrame:
    """Exact row and missing counts with HyperLogLog distinct counts, one pass.

    The default relative standard deviation of 1.5% keeps a 5% error bound at
    more than four standard deviations while using a quarter of the register
    memory of 1%."""
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs.append(F.sum(missing(c, f.dataType).cast("long")).alias(f"m{i}"))
        aggs.append(F.approx_count_distinct(F.when(present(c, f.dataType), c), rsd)
                    .alias(f"d{i}"))
    wide = df.agg(*aggs)
    parts = [F.struct(F.lit(f.name).alias("column"), F.col(f"m{i}").alias("n_missing"),
                      F.col(f"d{i}").alias("approx_distinct"))
             for i, f in enumerate(df.schema.fields)]
    return wide.select("__n", F.explode(F.array(*parts)).alias("s")).select(
        F.col("s.column").alias("column"), F.col("__n").alias("n_rows"),
        F.coalesce("s.n_missing", F.lit(0)).cast("long").alias("n_missing"),
        F.col("s.approx_distinct").cast("long").alias("approx_distinct"))


def approx_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing counts and approximate distinct counts of the readings, one scan."""
    return approx_stats_of(table(spark, data_dir, "sensor_readings"))


def profile_table(df: DataFrame, key_cols: list[str], out_dir: str,
                  sample_fraction: float | None = None, seed: int = 42) -> DataFrame:
    """Whole profile with its artifacts written under ``out_dir``: profile JSON,
    table summary, missingness by bucket, correlation table and preview."""
    from tabweave.operators.sampling import sample_exact
    if sample_fraction is not None:
        df = sample_exact(df, key_cols, sample_fraction, seed)
    prof = profile(df, key_cols).persist()
    write_profile_json(prof, f"{out_dir}/profile_json")
    table_summary_of(df).write.mode("overwrite").parquet(f"{out_dir}/summary")
    missingness_of(df, key_cols).write.mode("overwrite").parquet(f"{out_dir}/missingness")
    nums = stats.numeric_columns(df, key_cols)
    keep = {r["column"] for r in stats.variance_ranking(df, nums, 40).collect()}
    stats.correlation_pairs(df, [c for c in nums if c in keep]).write.mode(
        "overwrite").parquet(f"{out_dir}/correlation")
    df.orderBy(*key_cols).limit(10).write.mode("overwrite").parquet(f"{out_dir}/preview")
    return prof


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the loan applications, artifacts written to a new run folder."""
    out = run_dir(spark, "profile_report")
    profile_table(_loans(spark, data_dir), LOANS_KEY, out)
    return read_profile_json(spark, f"{out}/profile_json", with_position=True)


PROFILE_JSON_SCHEMA = ("column string, position int, semantic_type string, missing_frac double, "
                       "n_distinct bigint, top_values array<struct<value:string,count:bigint>>, "
                       "data_bytes bigint")


def write_profile_json(prof: DataFrame, path: str) -> None:
    """One JSON document per column; values are already text, so times never fail."""
    prof.coalesce(1).write.mode("overwrite").json(path)


def read_profile_json(spark: SparkSession, path: str, with_position: bool = False) -> DataFrame:
    df = spark.read.schema(PROFILE_JSON_SCHEMA).json(path)
    if with_position:
        return df
    return df.select("column", "semantic_type", "missing_frac", "n_distinct", "top_values")


def export_profile_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the loan profile as JSON documents and read them back."""
    out = run_dir(spark, "export_profile_json")
    prof = profile(_loans(spark, data_dir), LOANS_KEY)
    write_profile_json(prof, f"{out}/profile_json")
    return read_profile_json(spark, f"{out}/profile_json")
