"""Intermediate tables in the shared working folder, and reading of named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabweave.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    The result no longer depends on earlier stages, so a lost executor costs only
    the reads of this table.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
