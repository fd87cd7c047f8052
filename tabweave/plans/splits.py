"""Reproducible samples, holdout splits and folds over the project tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabweave.operators import sampling
from tabweave.session import table


def distinct_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """House blocks with repeated block_id rows (identical copies) counted once."""
    return table(spark, data_dir, "house_blocks").dropDuplicates(["block_id"])


def labelled_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "loan_applications").where(F.col("outcome").isNotNull())


def sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly bround(0.3 n) loan applications, seed 42."""
    df = table(spark, data_dir, "loan_applications")
    return sampling.sample_exact(df, ["app_id"], 0.3, 42).select("app_id", "outcome")


def split_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test split of distinct house blocks with ceil(0.2 n) test rows."""
    df = distinct_blocks(spark, data_dir).select("block_id")
    return sampling.split_holdout(df, ["block_id"], 0.2, 42).select("block_id", "split")


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test split of labelled loans keeping class shares."""
    df = labelled_loans(spark, data_dir).select("app_id", "outcome")
    return sampling.split_stratified(df, "outcome", ["app_id"], 0.2, 42).select(
        "app_id", "outcome", "split")


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five shuffled folds of near-equal size over distinct house blocks."""
    df = distinct_blocks(spark, data_dir).select("block_id")
    return sampling.kfold(df, ["block_id"], 5, 42).select("block_id", "fold")


def kfold_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five folds over labelled loans with every class spread evenly."""
    df = labelled_loans(spark, data_dir).select("app_id", "outcome")
    return sampling.kfold_stratified(df, "outcome", ["app_id"], 5, 42).select(
        "app_id", "outcome", "fold")
