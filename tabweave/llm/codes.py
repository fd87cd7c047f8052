"""Vector compression: every part of a vector becomes the number of its nearest codebook entry.

The parts are sorted along a Hilbert curve, so neighbours in space lie side by side, and cut
into flat blocks that know the box around their points and the sum of them.  In each round a
block first measures entries against its box: only those that can be nearest to one of its
points make its shortlist, and an exact whole-number kernel settles the points among them.  A
block with one entry on its list joins it as a whole, by its stored sum.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabweave.llm.storage import stored
from tabweave.llm.whole_vectors import floor_mean, matrix, squared_distances, whole_vectors
from tabweave.session import table

CURVE_BITS = 4


@dataclass(frozen=True)
class CodeSettings:
    """Parts of a vector, entries of a codebook (256 at most, for two hex digits), rounds of
    improvement, the factor that makes components whole numbers, and points in a block."""

    parts: int = 4
    entries: int = 256
    rounds: int = 4
    scale: int = 1024
    block_rows: int = 128

    def slices(self, width: int) -> list[slice]:
        edges = [width * i // self.parts for i in range(self.parts + 1)]
        return [slice(a, b) for a, b in zip(edges, edges[1:])]


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> list[bytes]:
    """Place of each point (rows of numbers below 2**bits) on a Hilbert curve, as sortable bytes.

    Skilling's transform: undo the turns of the curve from the coarsest bit down, then take
    the Gray code of the axes.
    """
    axes = cells.T.astype(np.uint8).copy()
    if not len(axes):
        return [b""] * len(cells)
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        low = np.uint8(bit - 1)
        for axis in axes:
            turned = (axis & bit) != 0
            swap = np.where(turned, 0, (axes[0] ^ axis) & low).astype(np.uint8)
            axes[0] ^= np.where(turned, low, swap).astype(np.uint8)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flips = np.zeros(len(cells), np.uint8)
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        flips ^= np.where(axes[-1] & bit, bit - 1, 0).astype(np.uint8)
    axes ^= flips
    digits = np.stack([(axes >> b) & 1 for b in range(bits - 1, -1, -1)])
    return [bytes(row) for row in np.packbits(digits.reshape(-1, len(cells)).T, axis=1)]


def _points(rows: DataFrame, width: int, slices: list[slice], middle: np.ndarray, spread: np.ndarray) -> DataFrame:
    """Every part of every vector with its place on the curve."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = matrix(batch.column("cells"), width)
            steps = np.clip((cells - middle) / spread * 4 + 8, 0, 2 ** CURVE_BITS - 1).astype(np.uint8)
            for part, columns in enumerate(slices):
                yield pa.record_batch({
                    "part": np.full(len(cells), part, np.int32), "curve": pa.array(hilbert_keys(steps[:, columns]), pa.binary()),
                    "row": batch.column("row"),
                    "cells": pa.array([p.tobytes() for p in cells[:, columns].astype(np.int32)], pa.binary())})

    return rows.mapInArrow(cut, "part int, curve binary, row long, cells binary")


def _flat_blocks(points: DataFrame, size: int) -> DataFrame:
    """Runs of sorted points: part, rows, cells, and box and sum (least, greatest, total)."""
    def pack(part: int, rows: list, cells: list) -> pa.RecordBatch:
        block = np.frombuffer(b"".join(cells), np.int32).reshape(len(rows), -1).astype(np.int64)
        box = np.stack([block.min(0), block.max(0), block.sum(0)])
        return pa.record_batch({"part": pa.array([part], pa.int32()), "box": pa.array([box.tobytes()], pa.binary()),
                                "rows": pa.array([np.array(rows, np.int64).tobytes()], pa.binary()),
                                "cells": pa.array([b"".join(cells)], pa.binary())})

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows, cells = None, [], []
        for batch in batches:
            for p, row, cell in zip(*(batch.column(c).to_pylist() for c in ("part", "row", "cells"))):
                if rows and (p != part or len(rows) == size):
                    yield pack(part, rows, cells)
                    rows, cells = [], []
                part = p
                rows.append(row)
                cells.append(cell)
        if rows:
            yield pack(part, rows, cells)

    # the row number as last key splits points that are all equal
    ordered = points.repartitionByRange("part", "curve", "row").sortWithinPartitions("part", "curve", "row")
    return ordered.select("part", "row", "cells").mapInArrow(gather, "part int, box binary, rows binary, cells binary")


def shortlist(box: np.ndarray, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Numbers of the entries that can be nearest to a point of the block, ascending.

    An entry is out if even the near side of the box is farther from it than every point is
    from the entry nearest to the block's mean.
    """
    least, greatest, total = box
    outside = np.maximum(np.maximum(least - entries, entries - greatest), 0)
    near = np.einsum("ij,ij->i", outside, outside)
    apart = np.maximum(entries - least, greatest - entries)
    central = squared_distances((total // len(points))[None, :], entries)[0].argmin()
    reach = min(np.einsum("ij,ij->i", apart, apart).min(), squared_distances(points, entries[central:central + 1]).max())
    return np.flatnonzero(near <= reach)


def _block(record) -> tuple[int, np.ndarray, np.ndarray]:
    box = np.frombuffer(record["box"], np.int64).reshape(3, -1)
    return record["part"], box, np.frombuffer(record["cells"], np.int32).reshape(len(record["rows"]) // 8, -1).astype(np.int64)


def _improved(blocks: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks after one round: each entry moves to the mean of the points it is nearest to."""
    def add_up(records):
        sums = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books]
        for part, box, points in map(_block, records):
            entries, total = shortlist(box, points, books[part]), sums[part]
            if len(entries) == 1:
                total[entries[0]] += np.append(box[2], len(points))
                continue
            chosen = entries[squared_distances(points, books[part][entries]).argmin(1)]
            np.add.at(total, chosen, np.column_stack([points, np.ones(len(points), np.int64)]))
        yield sums

    # partial sums have the size of the codebooks and are added in a tree of tasks
    sums = blocks.rdd.mapPartitions(add_up).treeReduce(lambda a, b: [x + y for x, y in zip(a, b)])
    return [floor_mean(s[:, :-1], s[:, -1], b) for s, b in zip(sums, books)]


def _nearest_entries(blocks: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """row, part, entry and error (squared distance) of every point."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for record in batch.to_pylist():
                part, box, points = _block(record)
                entries = shortlist(box, points, books[part])
                distances = squared_distances(points, books[part][entries])
                yield pa.record_batch({"row": np.frombuffer(record["rows"], np.int64), "part": np.full(len(points), part, np.int32),
                                       "entry": entries[distances.argmin(1)].astype(np.int32), "error": distances.min(1)})

    return blocks.mapInArrow(assign, "row long, part int, entry int, error long")


def compress_vectors(vectors: DataFrame, *keep: str, settings: CodeSettings = CodeSettings()
                     ) -> tuple[DataFrame, list[list[list[int]]]]:
    """``vec_id``, the columns ``keep``, code and error of every vector, and the codebook of each part.

    ``vectors`` needs vec_id and embedding.  A component x counts as floor(scale * x).  Vectors
    that are null or hold a null or non-finite component take no part, nor do those of another
    length than most (of equally common lengths the smaller counts).  Codebooks start as the
    parts of the vectors with the smallest ids; a table with fewer vectors gives fewer entries,
    an empty one gives no rows.  Ties go to the lower entry, entries that no part uses stay, and
    repeated rows count as often as they occur.  ``code`` holds two hex digits a part.
    """
    rows = stored(whole_vectors(vectors, "vec_id", *keep, scale=settings.scale)
                  .withColumn("row", F.monotonically_increasing_id()), "code-vectors")
    common = rows.groupBy(F.size("cells").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = common["width"] if common else 0
    rows = rows.where(F.size("cells") == width)
    first = rows.select("cells", "vec_id").orderBy("vec_id", "cells").limit(settings.entries).collect()
    first = np.array([r["cells"] for r in first], np.int64).reshape(len(first), width)
    slices = settings.slices(width)
    books = [first[:, s] for s in slices]
    if not len(first):
        return rows.select("vec_id", *keep, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), [b.tolist() for b in books]
    points = _points(rows.select("row", "cells"), width, slices, first.mean(0), first.std(0) * 2 + 1)
    blocks = stored(_flat_blocks(points, settings.block_rows), "code-blocks")
    for _ in range(settings.rounds):
        books = _improved(blocks, books)
    digits = F.transform(F.array_sort(F.collect_list(F.struct("part", "entry"))), lambda x: F.lpad(F.hex(x["entry"]), 2, "0"))
    codes = _nearest_entries(blocks, books).groupBy("row").agg(
        F.lower(F.concat_ws("", digits)).alias("code"), F.sum("error").alias("error"))
    return rows.join(codes, "row").select("vec_id", *keep, "code", "error"), [b.tolist() for b in books]


def with_group_sum(rows: DataFrame, group: str, value: str, name: str, spread_by: str, copies: int = 32) -> DataFrame:
    """Add ``name``, the sum of ``value`` over all rows of equal ``group`` (nulls together).

    The sums are repeated ``copies`` times and the rows of a group dealt out over them, so a
    group that holds a third of the table doesn't end up in one task.
    """
    sums = rows.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(name)).withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    dealt = rows.withColumn("_deal", F.pmod(F.xxhash64(spread_by), F.lit(copies)).cast("int"))
    return dealt.join(sums, dealt[group].eqNullSafe(sums["_group"]) & (dealt["_deal"] == sums["_copy"])).drop(
        "_group", "_copy", "_deal")


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every complete vector of ``embeddings``, the error of all vectors with
    the same label, and a digest of the codebooks."""
    codes, books = compress_vectors(table(spark, data_dir, "embeddings"), "label")
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    codes = stored(codes, "codes")
    return with_group_sum(codes, "label", "error", "label_error", "vec_id").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
