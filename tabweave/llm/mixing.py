"""Mix sources to target weights by repeating documents.

Each source has a target number of words.  Its repetition rate is target / size;
every document is taken floor(rate) times, plus once more with a chance equal to
the fraction, decided by a hash of the document id and a seed.  Of ``SEEDS``
seeds, each source uses the one whose outcome lies nearest to its target, so small
sources with a few long documents also come close and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabweave.llm.storage import stored
from tabweave.session import table

SEEDS = 32
MOST_REPEATS = 3


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and \\t to \\r; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most: int = MOST_REPEATS) -> DataFrame:
    """Targets by source from (source, size) rows: source, source_size, target.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on.  They
    share the sum of all sizes by weight; none gets more than ``most`` times its own
    size, and what is over goes to the others by weight.  With sources sorted by
    size / weight the full ones come first, so one running sum finds the level.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = by_source.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)
    ratio = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, whole = ratio.rowsBetween(Window.unboundedPreceding, -1), ratio.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    level = left / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    fits = F.when(level * F.col("weight") <= most * F.col("source_size"), level)
    leveled = weighed.withColumn("fits", fits)
    leveled = leveled.withColumn("level", F.first("fits", ignorenulls=True).over(whole))
    return leveled.select("source", "source_size", F.least(
        (F.col("level") * F.col("weight")), (most * F.col("source_size")).cast("double")).alias("target"))


def _drawn(seed: Column | int) -> Column:
    """Whether the fraction of the rate gives the document one more copy under ``seed``."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.shiftrightunsigned(F.xxhash64("doc_id", seed), 11) / float(1 << 53) < F.col("part")


def plan_mix(documents: DataFrame, most: int = MOST_REPEATS) -> DataFrame:
    """How often the mix takes each document: source, source_size, target, part, whole, seed.

    One row per source (null is a source of its own).  ``documents`` needs doc_id,
    text and source; other columns play no role.
    """
    sizes = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = source_targets(sizes, most).withColumn("whole", F.floor(rate)).withColumn("part", rate - F.col("whole"))
    known = targets.withColumnRenamed("source", "_source")
    rows = sizes.join(known, F.col("source").eqNullSafe(F.col("_source")))
    tries = rows.groupBy("source").agg(*[
        F.sum(F.when(_drawn(k), F.col("size")).otherwise(0)).alias(f"s{k}") for k in range(SEEDS)])
    tries = tries.withColumnRenamed("source", "_source")
    plan = targets.join(tries, F.col("source").eqNullSafe(F.col("_source")))
    wanted = F.col("part") * F.col("source_size")
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"s{k}") - wanted).alias("off"), F.lit(k).alias("seed"))
                                 for k in range(SEEDS)]))
    return stored(plan.select("source", "source_size", "target", "whole", "part", best["seed"].alias("seed")), "mix-plan")


def with_repeats(documents: DataFrame, plan: DataFrame, most: int = MOST_REPEATS) -> DataFrame:
    """``documents`` with source_size, target and ``repeats``, the copies that the mix takes."""
    plan = plan.withColumnRenamed("source", "_source")
    repeats = F.least(F.col("whole") + _drawn(F.col("seed")).cast("long"), F.lit(most))
    return (documents.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("repeats", repeats).drop("_source", "whole", "part", "seed"))


def mix_documents(documents: DataFrame, most: int = MOST_REPEATS) -> DataFrame:
    """The mixed corpus: every document as often as its source's rate asks for.

    Returns the columns of ``documents``; a document taken twice appears twice.
    Documents without words count nothing towards a target and follow their source's
    rate; an empty table gives an empty one.
    """
    columns = documents.columns
    planned = documents.select("doc_id", "source", F.struct(*columns).alias("_row"))
    mixed = with_repeats(planned, plan_mix(documents, most), most)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("repeats").cast("int")))
    return mixed.select("_row", copies.alias("_copy")).select("_row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document of ``documents``."""
    documents = table(spark, data_dir, "documents")
    counted = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return with_repeats(counted, plan_mix(documents)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "repeats")
