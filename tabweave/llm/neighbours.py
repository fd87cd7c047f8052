"""Approximate nearest vectors by a permutation index.

Pivots come from a bounded sample of the vectors, few of them from any one group of near
copies, which would say nothing about the other vectors.  Every vector is represented by the order
of its nearest pivots and posted in the inverted files of the first few.  A query visits
the files of its own nearest pivots, ranks what it finds there by the footrule distance
between the two pivot orders, and compares the best with the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabweave.llm.storage import stored
from tabweave.session import table


@dataclass(frozen=True)
class PermutationIndex:
    """Settings: pivots in all, vectors sampled for each, how many pivots may have a cosine above
    ``alike`` to one another, length of a pivot order, files a vector is posted in, files a
    query visits, share of a visited block (and least number) that is compared with the
    original vectors, and rows that a block of a file holds on average.

    Every vector is posted.  ``visited`` and ``compared`` trade time for recall.
    """

    pivots: int = 128
    sampled: int = 16
    alike_most: int = 8
    alike: float = 0.8
    order: int = 64
    posted: int = 6
    visited: int = 24
    compared: float = 0.35
    compared_least: int = 200
    block_rows: int = 20_000


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding) with a vector of finite components that isn't zero."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0)))


def _pivots(sample: np.ndarray, index: PermutationIndex) -> np.ndarray:
    """Pivots of length one: the first sampled vectors that have few like them among those taken before.

    Where these are too few, the first of the others fill up the number.
    """
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    taken, others = [], []
    for i, vector in enumerate(unit):
        if len(taken) == index.pivots:
            break
        crowded = (unit[taken] @ vector > index.alike).sum() >= index.alike_most
        (others if crowded else taken).append(i)
    return unit[taken + others[:index.pivots - len(taken)]]


def _orders(vectors: DataFrame, pivots: np.ndarray, length: int) -> DataFrame:
    """Add ``pivots``, the numbers of each vector's nearest pivots, nearest first."""
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
            near = flat.reshape(batch.num_rows, -1) @ pivots.T
            best = np.argsort(-near, axis=1, kind="stable")[:, :length].astype(np.int16)
            yield pa.record_batch([batch.column("vec_id"), batch.column("embedding"),
                                   pa.array(list(best), pa.list_(pa.int16()))], names=["vec_id", "embedding", "pivots"])

    return vectors.mapInArrow(rank, "vec_id long, embedding array<double>, pivots array<smallint>")


def _places(orders: pd.Series, length: int, count: int) -> np.ndarray:
    """Place of every pivot in each order; ``length`` for those that an order leaves out."""
    places = np.full((len(orders), count), length, np.int16)
    np.put_along_axis(places, np.stack(orders.to_numpy()).astype(np.int64), np.arange(length, dtype=np.int16)[None, :], 1)
    return places


def _search_block(index: PermutationIndex, k: int, length: int, count: int):
    """The k nearest in one block of an inverted file, for every query that visits it."""
    def search(queries: pd.DataFrame, posts: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})]
        if len(queries) and len(posts):
            posts = posts.sort_values("vec_id")
            ids, vectors = posts["vec_id"].to_numpy(), np.stack(posts["embedding"].to_numpy())
            norms, there = np.sqrt((vectors ** 2).sum(1)), _places(posts["pivots"], length, count)
            most = max(index.compared_least, int(index.compared * len(posts))) + 1
            for query, vector, here in zip(queries["vec_id"], queries["embedding"],
                                           _places(queries["pivots"], length, count), strict=True):
                footrule = np.abs(there - here).sum(1, dtype=np.int32)
                near = np.argsort(footrule, kind="stable")[:most]
                near = near[ids[near] != query]
                score = (vectors[near] * vector).sum(1) / (norms[near] * np.sqrt((vector ** 2).sum()))
                best = np.lexsort((ids[near], -score))[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": score[best]}))
        return pd.concat(found)

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, index: PermutationIndex = PermutationIndex()) -> DataFrame:
    """The ``k`` nearest found for every query: query_id, rank from 1, vec_id, score (cosine).

    Both tables need vec_id and embedding; a query never finds its own vec_id.  Equal
    scores rank by vec_id.  Vectors that are null, zero or hold a null or a number that
    is not finite take no part, nor do those of another length than most.  Of identical
    vectors only the k + 1 with the smallest ids can be among the nearest, so only those
    are posted.
    """
    spark = vectors.sparkSession
    usable = _usable(vectors)
    width = usable.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    same = Window.partitionBy("embedding").orderBy("vec_id")
    posted = stored(usable.where(F.size("embedding") == width[0]).withColumn("n", F.row_number().over(same))
                    .where(F.col("n") <= k + 1).drop("n"), "nearest-vectors")
    sample = posted.orderBy(F.xxhash64("vec_id"), "vec_id").limit(index.pivots * index.sampled)
    pivots = _pivots(np.stack(sample.toPandas()["embedding"].to_numpy()), index)
    length = min(index.order, len(pivots))
    posts = _orders(posted, pivots, length).withColumn("pivot", F.explode(F.slice("pivots", 1, index.posted)))
    posts = stored(posts, "nearest-posts")
    blocks = stored(posts.groupBy("pivot").agg(F.ceil(F.count("*") / index.block_rows).cast("int").alias("blocks")),
                    "nearest-blocks")
    posts = posts.join(F.broadcast(blocks), "pivot").withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")).drop("blocks")
    asked = _usable(queries).where(F.size("embedding") == width[0])
    visits = _orders(asked, pivots, length).withColumn("pivot", F.explode(F.slice("pivots", 1, index.visited)))
    visits = visits.join(F.broadcast(blocks.withColumnRenamed("blocks", "many")), "pivot").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("many") - 1))).drop("many")
    found = visits.groupBy("pivot", "block").cogroup(posts.groupBy("pivot", "block")).applyInPandas(
        _search_block(index, k, length, len(pivots)), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest others of every fiftieth vector of ``embeddings``."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
