"""Fitted preprocessing jobs: statistics learned on training rows only, then
applied to every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabweave.functions import dates
from tabweave.operators import preprocess as pp
from tabweave.operators import quantiles
from tabweave.plans.profiling import LOANS_KEY, column_roles_of
from tabweave.plans.splits import distinct_blocks
from tabweave.session import run_dir, table

HOUSE_FEATURES = ["med_inc", "house_age", "ave_rooms", "ave_bedrms", "population",
                  "ave_occup", "latitude", "longitude"]


def below_median(df: DataFrame, key: str) -> DataFrame:
    """Training rows: key strictly below the median key."""
    med, _ = quantiles.exact_median(df, key)
    return df.where(F.col(key) < F.lit(med))


def _loans(spark, data_dir):
    return table(spark, data_dir, "loan_applications")


def impute_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """House features with NULL and NaN replaced by training medians."""
    df = distinct_blocks(spark, data_dir)
    medians = pp.fit_medians(below_median(df, "block_id"), HOUSE_FEATURES)
    kept = [c for c in HOUSE_FEATURES if medians[c] is not None]
    return df.select("block_id", *[pp.fill_numeric(c, medians[c]).alias(c) for c in kept])


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """House features median-filled, then centred and scaled by the training
    mean and population deviation."""
    df = distinct_blocks(spark, data_dir)
    train = below_median(df, "block_id")
    medians = {c: m for c, m in pp.fit_medians(train, HOUSE_FEATURES).items() if m is not None}
    moments = pp.fit_moments(train, medians)
    return df.select("block_id", *[pp.scaled(c, medians[c], *moments[c]).alias(c)
                                   for c in medians])


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """channel, branch_code and has_cosigner filled with the training mode."""
    df = _loans(spark, data_dir)
    cols = ["channel", "branch_code", "has_cosigner"]
    modes = pp.fit_modes(below_median(df, "app_id"), cols)

    def fill(c):
        m = modes[c]
        if m is None:
            return F.col(c)
        lit = F.lit(m == "true") if df.schema[c].dataType.typeName() == "boolean" else F.lit(m)
        return F.coalesce(F.col(c), lit).alias(c)
    return df.select("app_id", *[fill(c) for c in cols])


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form indicators of reading status over categories fitted on January."""
    r = table(spark, data_dir, "sensor_readings").dropDuplicates(["reading_id"]).select(
        "reading_id", "ts", "status")
    fit_rows = r.where(F.col("ts") < F.lit("2025-02-01").cast("timestamp_ntz"))
    cats = pp.one_hot_kept(pp.fit_categories(fit_rows, ["status"], {})["status"])
    cat_df = spark.createDataFrame([(c,) for c in cats], "category string")
    # categories are at most the one-hot limit, so the broadcast side is bounded
    return r.crossJoin(F.broadcast(cat_df)).select(
        "reading_id", "category",
        F.when(F.col("status") == F.col("category"), 1).otherwise(0).alias("indicator"))


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupation with NULL replaced by the '__MISSING__' sentinel."""
    return _loans(spark, data_dir).select(
        "app_id", F.coalesce(F.col("occupation"), F.lit(pp.MISSING)).alias("occupation_filled"))


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """branch_code as its index among sorted training categories, unseen -1."""
    df = _loans(spark, data_dir)
    cats = pp.fit_categories(below_median(df, "app_id"), ["branch_code"],
                             {"branch_code": pp.MISSING})["branch_code"]
    v = F.coalesce(F.col("branch_code"), F.lit(pp.MISSING))
    return df.select("app_id", "branch_code", pp.ordinal_code(v, cats).cast("int").alias("code"))


def datetime_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six calendar parts of submitted_at and of parsed applied_on, 0 when missing."""
    df = _loans(spark, data_dir).select("app_id", "submitted_at", "applied_on")
    spec = pp.FittedPreprocessor([pp.ColumnSpec("submitted_at", "datetime", "dt"),
                                  pp.ColumnSpec("applied_on", "datetime", "dt")])
    return spec.transform(df, ["app_id"])


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weights of the application notes over the top-100 term vocabulary."""
    df = _loans(spark, data_dir).select("app_id", "notes")
    fitted = pp.fit_tfidf(df, "notes", 100)
    return pp.tfidf_long(df, ["app_id"], "notes", fitted)


def encode_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome labels encoded to sorted indices, missing as its own class."""
    df = _loans(spark, data_dir).select("app_id", "outcome")
    enc, classes = pp.encode_labels(df, "outcome")
    return enc.select("app_id", pp.decode_labels(F.col("label_index"), classes).alias("label"),
                      "label_index")


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians of the house features with bounded rank error, one pass."""
    df = table(spark, data_dir, "house_blocks")
    meds = quantiles.approx_medians(df, HOUSE_FEATURES)
    return spark.createDataFrame([(c, m, n) for c, (m, n) in meds.items()],
                                 "column string, fitted double, n bigint")


def fit_loan_preprocessor(df: DataFrame, target: str = "outcome", include_datetime: bool = True,
                          exclude: list[str] | None = None,
                          judged: DataFrame | None = None) -> tuple[pp.FittedPreprocessor, dict]:
    """Roles from the whole table or from ``judged``, statistics from app_id-below-median
    rows; ``exclude`` columns (such as identifiers) get no role."""
    roles = {r["column"]: r["role"] for r in column_roles_of(judged or df, LOANS_KEY, target).collect()
             if r["column"] not in (exclude or [])}
    fitted = pp.fit_preprocessor(below_median(df, "app_id"), roles, target,
                                 include_datetime=include_datetime)
    return fitted, roles


def fit_save_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign roles, fit on training loans, save the preprocessor and write the
    transformed training table; returns the role and block of every column."""
    df = _loans(spark, data_dir)
    fitted, _ = fit_loan_preprocessor(df)
    out = run_dir(spark, "fit_save_preprocessor")
    fitted.save(spark, f"{out}/preprocessor")
    fitted.transform(below_median(df, "app_id"), ["app_id"]).write.mode("overwrite").parquet(
        f"{out}/train_features")
    return spark.createDataFrame([(s.column, s.role, s.block, s.n_outputs())
                                  for s in fitted.specs],
                                 "column string, role string, block string, n_outputs int")


def _saved_and_new_rows(spark: SparkSession, df: DataFrame, job: str) -> tuple[pp.FittedPreprocessor, DataFrame]:
    """A preprocessor fitted on the loans below the median app_id, saved and loaded, and the other loans."""
    fitted, _ = fit_loan_preprocessor(df, judged=below_median(df, "app_id"))
    out = run_dir(spark, job)
    fitted.save(spark, f"{out}/preprocessor")
    med, _ = quantiles.exact_median(df, "app_id")
    return pp.FittedPreprocessor.load(spark, f"{out}/preprocessor"), df.where(F.col("app_id") >= F.lit(med))


def apply_saved_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a saved preprocessor to the loans at or above the median app_id, in long form, without refitting."""
    loaded, new_rows = _saved_and_new_rows(spark, _loans(spark, data_dir), "apply_saved_preprocessor")
    return loaded.transform_long(new_rows, ["app_id"])


def check_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the loans at or above the median app_id differ from those a saved preprocessor was
    fitted on: missing shares, values never seen and shifted means, column by column."""
    loaded, new_rows = _saved_and_new_rows(spark, _loans(spark, data_dir), "check_new_rows")
    return spark.createDataFrame(
        pp.compare_rows(loaded, new_rows),
        "column string, block string, fit_missing_frac double, new_missing_frac double, unseen_frac double, mean_shift double")


BLOCK_ORDER = ["num", "cat_ohe", "cat_ord", "dt"]


def build_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans as a training matrix: feature array, TF-IDF array of the free text, label index.

    The preprocessor, the feature names in array order and the matrix are written as tables."""
    df = _loans(spark, data_dir)
    roles = {r["column"]: r["role"] for r in column_roles_of(df, LOANS_KEY, "outcome").collect()
             if r["column"] not in ("app_id", "repaid")}
    fitted = pp.fit_preprocessor(df, roles, "outcome", include_text=True)
    # within a block, columns keep the order of the table, flags last
    order = lambda s: (BLOCK_ORDER.index(s.block), roles[s.column] == "bool")
    blocks = pp.FittedPreprocessor(sorted((s for s in fitted.specs if s.block in BLOCK_ORDER), key=order), "outcome")
    texts = [s for s in fitted.specs if s.block == "text"]
    out = run_dir(spark, "build_feature_matrix")
    fitted.save(spark, f"{out}/preprocessor")
    names = [*blocks.feature_names(df), *[f"{s.column}__{t}" for s in texts for t in sorted(s.params["vocab"])]]
    spark.createDataFrame([*enumerate(names)], "position long, feature string").write.parquet(f"{out}/names")
    labelled, _ = pp.encode_labels(fitted.with_texts(df), "outcome")
    weights = [F.col(pp.TEXT_PREFIX + s.column) for s in texts]
    labelled.select(
        "app_id", F.array(*blocks.outputs(df).values()).alias("features"),
        (F.concat(*weights) if weights else F.array().cast("array<double>")).alias("text_features"),
        "label_index").write.parquet(f"{out}/matrix")
    return spark.read.parquet(f"{out}/matrix")


DATE_EXTRACT_PARTS = dates.EXTRACT_PARTS
