"""Rows of several training tables as number blocks that stay in their tasks.

A learner that trains many models at once (folds, settings, classes) reads these blocks in each
pass: tasks return sums, never rows.  A block belongs to one table, its ``group``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Block:
    """``x`` holds a row per training row; ``key`` is a hash of the row, for draws that don't
    depend on how rows are dealt out."""

    group: int
    x: np.ndarray
    y: np.ndarray
    key: np.ndarray


def uniform(key: np.ndarray, seed: int) -> np.ndarray:
    """A number in [0, 1) from each key, other ones for each seed."""
    mixed = key ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2 ** 64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
    return (mixed ^ mixed >> np.uint64(31)) / 2.0 ** 64


def blocks_of(tables: list[tuple[DataFrame, list[str]]], label: str = "label") -> RDD:
    """Persisted blocks of all (table, features); a table's place in the list is its group."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                key, *columns = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
                yield pa.record_batch({"key": [key.tobytes()], "cells": [np.column_stack(columns).astype(float).tobytes()]})

    packed = None
    for group, (frame, features) in enumerate(tables):
        numbers = [F.col(c).cast("double").alias(c) for c in [label, *features]]
        rows = frame.select(F.xxhash64(*numbers).alias("_key"), *numbers).mapInArrow(pack, "key binary, cells binary")
        rows = rows.select(F.lit(group).alias("group"), F.lit(len(features) + 1).alias("width"), "key", "cells")
        packed = rows if packed is None else packed.unionByName(rows)

    def unpack(r) -> Block:
        cells = np.frombuffer(r["cells"]).reshape(-1, r["width"])
        return Block(r["group"], cells[:, 1:].copy(), cells[:, 0].copy(), np.frombuffer(r["key"], np.uint64))

    def joined(items) -> Iterator[Block]:
        # few large blocks a task instead of many small ones
        held: dict[int, list[Block]] = {}
        for b in items:
            held.setdefault(b.group, []).append(b)
            if sum(len(h.y) for h in held[b.group]) > 1 << 16:
                yield stacked(held.pop(b.group))
        yield from map(stacked, held.values())

    parts = packed.sparkSession.sparkContext.defaultParallelism
    rdd = packed.rdd.map(unpack)
    return rdd.coalesce(max(parts, rdd.getNumPartitions() // (2 * len(tables)))).mapPartitions(joined).persist(StorageLevel.MEMORY_AND_DISK)


def stacked(parts: list[Block]) -> Block:
    """One block of several of the same group."""
    return Block(parts[0].group, *(np.concatenate([getattr(b, name) for b in parts]) for name in ("x", "y", "key")))


def summed(blocks: RDD, measure: Callable[[Block], dict], then: Callable | None = None) -> dict:
    """The arrays that ``measure`` returns by key, added up over all blocks; with ``then``, what it
    makes of a key and its sum, in the tasks."""
    def add(parts: Iterator[Block]) -> Iterator[tuple]:
        total: dict = {}
        for block in parts:
            for key, value in measure(block).items():
                total[key] = total[key] + value if key in total else value
        return iter(total.items())
    sums = blocks.mapPartitions(add).reduceByKey(lambda a, b: a + b)
    return dict((sums.map(lambda item: (item[0], then(*item))) if then else sums).collect())


def tally(y: np.ndarray, found: np.ndarray, classes: int) -> np.ndarray:
    """What a score needs of some rows and their predictions; tallies of more rows add up."""
    if classes:
        return np.bincount(y.astype(int) * classes + found.astype(int), minlength=classes ** 2).reshape(classes, classes).astype(float)
    return np.array([len(found), y.sum(), (y ** 2).sum(), ((y - found) ** 2).sum()])


def mean_scores(tallies: dict[tuple[int, int], np.ndarray], settings: int, classes: int) -> list[float]:
    """Mean score over the groups for each setting, from tallies by (setting, group): macro F1 with
    ``classes``, R² without."""
    def score(sums: np.ndarray) -> float:
        if classes:
            ends = sums.sum(0) + sums.sum(1)
            return float((2 * np.diag(sums)[ends > 0] / ends[ends > 0]).mean())
        n, y, yy, errors = sums
        spread = yy - y * y / n
        return float(1 - errors / spread) if spread > 0 else float(errors == 0)

    return [float(np.mean([score(v) for (s, _), v in sorted(tallies.items()) if s == setting])) for setting in range(settings)]


def fold_scores(valid: RDD, models: dict[int, list], classes: int) -> list[float]:
    """Mean score over the groups for each setting, as in ``mean_scores``.

    ``models`` has, for each group, one model per setting; their ``predict`` takes a matrix.
    """
    sent = valid.context.broadcast(models)

    def measure(block: Block) -> dict:
        return {(setting, block.group): tally(block.y, model.predict(block.x), classes) for setting, model in enumerate(sent.value[block.group])}

    sums = summed(valid, measure)
    sent.destroy()
    return mean_scores(sums, len(next(iter(models.values()))), classes)
