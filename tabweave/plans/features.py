"""Stateless feature derivation: date parsing, calendar parts, flags and
pairwise interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabweave.functions import dates, interactions
from tabweave.functions.values import is_numeric, is_time
from tabweave.session import table


def _loans(spark, data_dir):
    return table(spark, data_dir, "loan_applications")


def parse_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-form application dates parsed to timestamps; failures are NULL."""
    return _loans(spark, data_dir).select(
        "app_id", "applied_on", dates.parse_date_text("applied_on").alias("parsed"))


def add_date_features(df: DataFrame, date_cols: list[str] | None = None,
                      features: list[str] | None = None) -> DataFrame:
    """Add ``{c}__{part}`` for each date column; NULL dates give NULL parts and
    0 flags.  Text columns are parsed first."""
    if date_cols is None:
        date_cols = [f.name for f in df.schema.fields if is_time(f.dataType)]
    features = features or dates.DEFAULT_DATE_FEATURES
    new = {}
    for c in date_cols:
        ts = dates.as_timestamp(F.col(c), df.schema[c].dataType)
        for part in features:
            new[f"{c}__{part}"] = dates.date_part(ts, part)
    return df.withColumns(new)


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight calendar parts of submitted_at per application."""
    df = _loans(spark, data_dir).select("app_id", "submitted_at")
    return add_date_features(df, ["submitted_at"], dates.DATE_PARTS).drop("submitted_at")


def date_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend, month-start and month-end flags of submitted_at."""
    df = _loans(spark, data_dir).select("app_id", "submitted_at")
    return add_date_features(df, ["submitted_at"], dates.DATE_FLAGS).drop("submitted_at")


def pair_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of each pair of three house-block columns."""
    cols = ["med_inc", "house_age", "ave_rooms"]
    df = table(spark, data_dir, "house_blocks").select("block_id", *cols)
    return interactions.pair_products(df, cols).drop(*cols)


def pair_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratios of each ordered pair of three house-block columns."""
    cols = ["ave_rooms", "ave_bedrms", "ave_occup"]
    df = table(spark, data_dir, "house_blocks").select("block_id", *cols)
    return interactions.pair_ratios(df, cols).drop(*cols)


def auto_features(df: DataFrame, target_col: str | None = None, add_interactions: bool = True,
                  max_interaction_pairs: int = 10, add_polynomial: bool = False,
                  polynomial_degree: int = 2) -> DataFrame:
    """Default derivation: date parts of timestamp columns, products of the first
    five numeric columns (new date parts included), optional polynomial terms of
    the first three, target moved last."""
    out = add_date_features(df)
    nums = [f.name for f in out.schema.fields
            if is_numeric(f.dataType) and f.name != target_col]
    if add_interactions:
        out = interactions.pair_products(out, nums[:5], max_pairs=max_interaction_pairs)
    if add_polynomial:
        out = interactions.polynomial_terms(out, nums[:3], degree=polynomial_degree)
    if target_col and target_col in out.columns:
        out = out.select(*[c for c in out.columns if c != target_col], target_col)
    return out


def auto_feature_engineering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default feature derivation over the loan applications, outcome last."""
    return auto_features(_loans(spark, data_dir), target_col="outcome")


PARSE_DATETIME_SQL = """
SELECT app_id, applied_on,
  CASE
    WHEN regexp_full_match(trim(applied_on), '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(trim(applied_on), '%Y-%m-%d')
    WHEN regexp_full_match(trim(applied_on), '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}') THEN try_strptime(trim(applied_on), '%Y-%m-%dT%H:%M:%S')
    WHEN regexp_full_match(trim(applied_on), '\\d{2}/\\d{2}/\\d{4}') THEN try_strptime(trim(applied_on), '%m/%d/%Y')
    WHEN regexp_full_match(trim(applied_on), '[A-Za-z]{3} \\d{1,2} \\d{4}') THEN try_strptime(trim(applied_on), '%b %d %Y')
    WHEN regexp_full_match(trim(applied_on), '\\d{8}') THEN try_strptime(trim(applied_on), '%Y%m%d')
  END AS parsed
FROM loan_applications
"""

DATE_PARTS_SQL = """
SELECT app_id,
  CAST(year(submitted_at) AS INT) AS submitted_at__year,
  CAST(month(submitted_at) AS INT) AS submitted_at__month,
  CAST(day(submitted_at) AS INT) AS submitted_at__day,
  CAST(hour(submitted_at) AS INT) AS submitted_at__hour,
  CAST(isodow(submitted_at) - 1 AS INT) AS submitted_at__weekday,
  CAST(quarter(submitted_at) AS INT) AS submitted_at__quarter,
  CAST(dayofyear(submitted_at) AS INT) AS submitted_at__dayofyear,
  CAST(weekofyear(submitted_at) AS INT) AS submitted_at__weekofyear
FROM loan_applications
"""

DATE_FLAGS_SQL = """
SELECT app_id,
  CASE WHEN isodow(submitted_at) >= 6 THEN 1 ELSE 0 END AS submitted_at__is_weekend,
  CASE WHEN day(submitted_at) = 1 THEN 1 ELSE 0 END AS submitted_at__is_month_start,
  CASE WHEN CAST(submitted_at AS DATE) = last_day(submitted_at) THEN 1 ELSE 0 END
    AS submitted_at__is_month_end
FROM loan_applications
"""

PAIR_PRODUCTS_SQL = """
WITH h AS (
  SELECT block_id,
    CASE WHEN isnan(med_inc) THEN NULL ELSE med_inc END AS a,
    CASE WHEN isnan(house_age) THEN NULL ELSE house_age END AS b,
    CASE WHEN isnan(ave_rooms) THEN NULL ELSE ave_rooms END AS c
  FROM house_blocks)
SELECT block_id, a * b AS med_inc__x__house_age, a * c AS med_inc__x__ave_rooms,
       b * c AS house_age__x__ave_rooms
FROM h
"""

PAIR_RATIOS_SQL = """
WITH h AS (
  SELECT block_id,
    CASE WHEN isnan(ave_rooms) THEN NULL ELSE ave_rooms END AS a,
    CASE WHEN isnan(ave_bedrms) THEN NULL ELSE ave_bedrms END AS b,
    CASE WHEN isnan(ave_occup) THEN NULL ELSE ave_occup END AS c
  FROM house_blocks)
SELECT block_id,
  CASE WHEN b = 0 THEN NULL ELSE a / b END AS ave_rooms__div__ave_bedrms,
  CASE WHEN c = 0 THEN NULL ELSE a / c END AS ave_rooms__div__ave_occup,
  CASE WHEN c = 0 THEN NULL ELSE b / c END AS ave_bedrms__div__ave_occup
FROM h
"""
