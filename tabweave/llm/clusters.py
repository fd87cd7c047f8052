"""Centroid clustering with the dimensions of the vectors dealt out over tasks.

The vectors are cut into blocks of columns.  In each round a task that holds some columns
computes the exact part of every squared distance that lies in them; adding the parts of all
blocks gives the distances, whose least names the cluster.  The labels then travel back to the
column blocks, which stay where they are, and every block moves its own slice of the centroids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabweave.llm.storage import stored
from tabweave.llm.whole_vectors import floor_mean, matrix, squared_distances, whole_vectors
from tabweave.session import table


@dataclass(frozen=True)
class ClusterSettings:
    """Clusters, rounds, seed of the first centroids, components of a vector, blocks of columns,
    the factor that makes components whole numbers, and vectors that travel together."""

    clusters: int = 8
    rounds: int = 10
    seed: int = 3
    width: int = 64
    column_blocks: int = 4
    scale: int = 1024
    group_rows: int = 4096

    def slices(self) -> list[slice]:
        edges = [self.width * i // self.column_blocks for i in range(self.column_blocks + 1)]
        return [slice(a, b) for a, b in zip(edges, edges[1:])]


def _column_blocks(vectors: DataFrame, settings: ClusterSettings) -> DataFrame:
    """Groups of vectors cut into blocks of columns: group, block, cells; ids go with block 0."""
    slices, rows = settings.slices(), settings.group_rows

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = TaskContext.get().partitionId() << 32
        for batch in batches:
            cells = matrix(batch.column("cells"), settings.width).astype(np.int32)
            ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
            for start in range(0, len(ids), rows):
                part = cells[start:start + rows]
                yield pa.record_batch({
                    "group": pa.array([group] * len(slices), pa.int64()),
                    "block": pa.array(range(len(slices)), pa.int32()),
                    "cells": pa.array([part[:, s].tobytes() for s in slices], pa.binary()),
                    "ids": pa.array([ids[start:start + rows].tobytes()] + [None] * (len(slices) - 1), pa.binary())})
                group += 1

    return vectors.mapInArrow(cut, "group long, block int, cells binary, ids binary")


def _first_centroids(vectors: DataFrame, settings: ClusterSettings) -> np.ndarray:
    order = F.sha2(F.concat(F.lit(f"{settings.seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.select("cells", "vec_id", order.alias("order")).orderBy("order", "vec_id", "cells")
    return np.array([r["cells"] for r in first.limit(settings.clusters).collect()], np.int64).reshape(-1, settings.width)


def _distances(blocks: RDD, centroids: np.ndarray, slices: list[slice]) -> RDD:
    """(group, distance of each of its vectors to each centroid), added up over the column blocks."""
    def partial(record):
        (group, block), cells = record
        return group, squared_distances(cells.astype(np.int64), centroids[:, slices[block]])
    return blocks.map(partial).reduceByKey(np.add)


def _moved(blocks: RDD, distances: RDD, centroids: np.ndarray, slices: list[slice]) -> np.ndarray:
    """The centroids after every column block has moved its slice to the means of the members."""
    count = len(centroids)

    def add_up(records):
        # a partition's labels come before its column blocks
        labels, sums = {}, {}
        for (group, block), value in records:
            if value.ndim == 1:
                labels[group, block] = value
                continue
            label = labels.pop((group, block))
            total = np.zeros((count, value.shape[1] + 1), np.int64)
            for k in np.unique(label):
                members = value[label == k]
                total[k, 0], total[k, 1:] = len(members), members.sum(0, dtype=np.int64)
            sums[block] = sums.get(block, 0) + total
        return iter(sums.items())

    labels = distances.mapValues(lambda d: d.argmin(1).astype(np.int32)).flatMap(
        lambda r: [((r[0], block), r[1]) for block in range(len(slices))]).partitionBy(blocks.getNumPartitions())
    moved = labels.union(blocks).mapPartitions(add_up).reduceByKey(np.add).map(
        lambda r: (r[0], floor_mean(r[1][:, 1:], r[1][:, 0], centroids[:, slices[r[0]]])))
    return np.hstack([part for _, part in sorted(moved.collect(), key=lambda r: r[0])])


def cluster_vectors(vectors: DataFrame, settings: ClusterSettings = ClusterSettings()) -> tuple[DataFrame, list[list[int]]]:
    """Lloyd's rounds in whole numbers: (vec_id, cluster, distance) of every vector, and the centroids.

    ``vectors`` needs vec_id and embedding; other columns are ignored.  A component x counts as
    floor(scale * x).  Vectors that are null, hold a null or non-finite component, or have another
    length than ``width`` take no part.  The first centroids are the vectors whose hashed ids come
    first; with fewer vectors than clusters there are fewer clusters, and none for an empty table.
    Ties go to the smaller cluster, clusters without members keep their centroid, and repeated
    rows count as often as they occur.  Only centroids (clusters * width numbers) reach the driver.
    """
    spark = vectors.sparkSession
    whole = stored(whole_vectors(vectors, F.col("vec_id").cast("long").alias("vec_id"), scale=settings.scale)
                   .where(F.size("cells") == settings.width), "cluster-vectors")
    centroids, slices = _first_centroids(whole, settings), settings.slices()
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), []
    cut = stored(_column_blocks(whole, settings), "cluster-columns")
    records = cut.select("group", "block", "cells").rdd.map(lambda r: (
        (r["group"], r["block"]), np.frombuffer(r["cells"], np.int32).reshape(-1, slices[r["block"]].stop - slices[r["block"]].start)))
    parts = max(records.getNumPartitions(), spark.sparkContext.defaultParallelism)
    blocks = records.partitionBy(parts).persist(StorageLevel.MEMORY_AND_DISK)
    for _ in range(settings.rounds):
        centroids = _moved(blocks, _distances(blocks, centroids, slices), centroids, slices)
    final = _distances(blocks, centroids, slices).map(
        lambda r: (r[0], bytearray(r[1].argmin(1).astype(np.int32).tobytes()), bytearray(r[1].min(1).tobytes())))
    groups = spark.createDataFrame(final, "group long, clusters binary, distances binary").join(
        cut.where(F.col("block") == 0).select("group", "ids"), "group")
    found = stored(groups.mapInArrow(_rows, "vec_id long, cluster int, distance long"), "cluster-members")
    blocks.unpersist()
    return found, centroids.tolist()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per vector again."""
    for batch in batches:
        for ids, clusters, distances in zip(*(batch.column(c).to_pylist() for c in ("ids", "clusters", "distances"))):
            yield pa.record_batch({"vec_id": np.frombuffer(ids, np.int64), "cluster": np.frombuffer(clusters, np.int32),
                                   "distance": np.frombuffer(distances, np.int64)})


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete vector of ``embeddings`` with its cluster, squared distance to the centroid,
    their sums over the cluster and over all, and a digest of the centroid."""
    members, centroids = cluster_vectors(table(spark, data_dir, "embeddings"))
    digests = spark.createDataFrame(
        [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids)],
        "cluster int, centroid_sha256 string")
    # one row per cluster, so both tables stay small
    sums = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(digests, "cluster")
    total = members.agg(F.sum("distance").alias("inertia"))
    return members.join(F.broadcast(sums.crossJoin(total)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
