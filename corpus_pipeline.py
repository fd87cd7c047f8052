"""From raw documents to a sharded training corpus, one stage after another.

Every stage takes what the one before it kept, stored as Parquet, and its decisions take
effect: documents of poor quality, near copies and documents with benchmark passages go,
the rest is mixed by source and cut into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabweave.llm.decontamination import without_benchmark
from tabweave.llm.mixing import mix_documents
from tabweave.llm.near_copies import one_of_each
from tabweave.llm.quality import fit_grader, keep_good, ratings_of
from tabweave.llm.sharding import shard_documents
from tabweave.llm.storage import stored
from tabweave.session import table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a grader trained on the labelled ones finds poor or toxic."""
    return keep_good(docs, fit_grader(docs, ratings_of(table(spark, sf_dir, "labels"))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return without_benchmark(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every document as often as the target weight of its source asks for."""
    return mix_documents(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every row its shard."""
    return shard_documents(docs)


STAGES = [
    ("quality classifier", keep_quality),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the result has its columns and ``shard``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
