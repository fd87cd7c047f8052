"""Find benchmark passages in documents, also with substituted words, by spaced seeds.

A mask keeps some word positions of a window and ignores the others, so a substituted
word at an ignored position does not change the hash.  The two masks together hit every
13 words of which at most 2 were replaced.  Hashes of documents and benchmark are joined,
and each hit is verified by comparing the words around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabweave.llm.storage import stored
from tabweave.llm.words import mix, slices, word_codes
from tabweave.session import table

MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 6, 7, 8))
WINDOW = 13
REPLACED = 2
FILTER_BITS = 23
_PAIRS = "doc_id long, item_id long, matched_words int, item_words int"


def _masks(short: list[int]) -> list[tuple[int, ...]]:
    """The spaced masks, and for each length of items shorter than the window one that keeps all words."""
    return [*MASKS, *(tuple(range(n)) for n in short)]


def _seeds(codes: np.ndarray, number: int, mask: tuple[int, ...]) -> np.ndarray:
    """Hash of the kept words of every window that fits into ``codes``."""
    fit = len(codes) - mask[-1]
    if fit <= 0:
        return np.empty(0, np.uint64)
    total = np.full(fit, number + 1, np.uint64)
    for k, at in enumerate(mask):
        total += codes[at:at + fit] * np.uint64(0x9E3779B97F4A7C15 + 2 * k * 0x632BE59BD9B4E019 & (1 << 64) - 1)
    return mix(total)


def _item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        codes, starts = word_codes(batch.column("text"))
        words = [codes[a:z].view(np.int64) for a, z in zip(starts[:-1], starts[1:], strict=True)]
        yield pa.record_batch([batch.column("item_id"), pa.array(words, pa.list_(pa.int64()))], names=["item_id", "words"])


def _item_seeds(masks: list[tuple[int, ...]]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds, items, places = [], [], []
            for item, words in zip(batch.column("item_id").to_pylist(), batch.column("words"), strict=True):
                codes = words.values.to_numpy().view(np.uint64)
                for number, mask in enumerate(masks):
                    if number >= len(MASKS) and len(mask) != len(codes):
                        continue
                    found = _seeds(codes, number, mask)
                    seeds.append(found.view(np.int64))
                    items += [item] * len(found)
                    places.append(np.arange(len(found)))
            if seeds:
                yield pa.record_batch([pa.array(np.concatenate(seeds)), pa.array(items, pa.int64()),
                                       pa.array(np.concatenate(places))], names=["seed", "item_id", "place"])
    return rows


def _seed_filter(seeds: DataFrame, bits: int) -> np.ndarray:
    """Bit field of fixed size in which each seed sets two bits."""
    low, high = F.col("seed").bitwiseAND((1 << bits) - 1), F.shiftrightunsigned("seed", 64 - bits)
    marks = seeds.select(F.explode(F.array(low, high)).alias("bit")).distinct().toArrow().column("bit").to_numpy()
    field = np.zeros(1 << bits, bool)
    field[marks] = True
    return np.packbits(field, bitorder="little")


def _spots(masks: list[tuple[int, ...]], field: np.ndarray, bits: int):
    """Rows (doc_id, first, words, seeds, places): stretches of documents in which seeds pass the filter."""
    def passes(at: np.ndarray) -> np.ndarray:
        return (field[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            codes, starts = word_codes(batch.column("text"))
            seeds, places = [], []
            for number, mask in enumerate(masks):
                found = _seeds(codes, number, mask)
                hit = np.flatnonzero(passes(found & np.uint64((1 << bits) - 1)))
                hit = hit[passes(found[hit] >> np.uint64(64 - bits))]
                text = np.searchsorted(starts, hit, "right") - 1
                hit = hit[hit + mask[-1] < starts[text + 1]]
                seeds.append(found[hit])
                places.append(hit)
            seed, place = np.concatenate(seeds), np.concatenate(places)
            order = np.argsort(place, kind="stable")
            seed, place = seed[order].view(np.int64), place[order]
            text = np.searchsorted(starts, place, "right") - 1
            apart = (np.diff(place, prepend=-WINDOW - 1) > WINDOW) | (np.diff(text, prepend=-1) > 0)
            cuts = np.flatnonzero(apart)
            out: list[list] = [[], [], [], [], []]
            for a, z in zip(cuts, np.flatnonzero(np.append(apart[1:], len(place) > 0)) + 1, strict=True):
                first = max(starts[text[a]], place[a] - WINDOW)
                last = min(starts[text[a] + 1], place[z - 1] + 2 * WINDOW)
                for column, value in zip(out, (text[a], first, codes[first:last].view(np.int64), seed[a:z], place[a:z]),
                                         strict=True):
                    column.append(value)
            many = pa.list_(pa.int64())
            yield pa.record_batch([batch.column("doc_id").take(pa.array(out[0], pa.int64())), pa.array(out[1], pa.int64()),
                                   pa.array(out[2], many), pa.array(out[3], many), pa.array(out[4], many)],
                                  names=["doc_id", "first", "words", "seeds", "places"])
    return rows


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose words agree, but for the allowed replacements, in some window along the alignment."""
    for batch in batches:
        kept, matched, lengths = [], [], []
        for row, (words, item, shift) in enumerate(zip(
                batch.column("words"), batch.column("item"), batch.column("shift").to_pylist(), strict=True)):
            here, there = words.values.to_numpy(), item.values.to_numpy()
            a, z = max(0, -shift), min(len(there), len(here) - shift)
            same = np.cumsum(np.r_[0, here[a + shift:z + shift] == there[a:z]])
            span = min(WINDOW, len(there))
            allowed = REPLACED if span == WINDOW else 0
            if len(same) > span and (same[span:] - same[:-span]).max() >= span - allowed:
                kept.append(row)
                matched.append(int(same[-1]))
                lengths.append(len(there))
        found = batch.take(pa.array(kept, pa.int64()))
        yield pa.record_batch([found.column("doc_id"), found.column("item_id"), pa.array(matched, pa.int32()),
                               pa.array(lengths, pa.int32())], names=["doc_id", "item_id", "matched_words", "item_words"])


def overlaps(documents: DataFrame, benchmark: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """Which documents hold which benchmark items: doc_id, item_id, matched_words, item_words.

    A document (doc_id, text) holds an item (item_id, text) when 13 of its words in a row
    equal the item's but for at most 2; an item of fewer words must occur as a whole.
    Letters A-Z count as a-z.  Null and empty texts hold nothing and are held by nothing.
    A bit field of 2**``bits`` bits, whatever the size of the benchmark, keeps most hashes
    of documents out of the join; a larger field lets fewer needless ones through.
    """
    items = stored(benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(
        _item_rows, "item_id long, words array<long>").where(F.size("words") > 0), "benchmark-words")
    short = [r[0] for r in items.select(F.size("words").alias("n")).where(F.col("n") < WINDOW).distinct().collect()]
    masks = _masks(sorted(short))
    seeds = stored(items.mapInArrow(_item_seeds(masks), "seed long, item_id long, place long"), "benchmark-seeds")
    field = _seed_filter(seeds, bits)
    spots = stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _spots(masks, field, bits), "doc_id long, first long, words array<long>, seeds array<long>, places array<long>")
        .withColumn("spot", F.monotonically_increasing_id()), "benchmark-spots")
    hits = (spots.select("spot", "first", F.explode(F.arrays_zip("seeds", "places")).alias("hit"))
            .select("spot", "first", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("at")))
    aligned = (hits.join(seeds, "seed").select(
        "spot", "item_id", (F.col("at") - F.col("first") - F.col("place")).alias("shift")).distinct())
    pairs = (aligned.join(spots.select("spot", "doc_id", "words"), "spot")
             .join(items.withColumnRenamed("words", "item"), "item_id")
             .select("doc_id", "item_id", "words", "item", F.col("shift").cast("int")))
    return pairs.mapInArrow(_verified, _PAIRS).groupBy("doc_id", "item_id").agg(
        F.max("matched_words").alias("matched_words"), F.max("item_words").alias("item_words"))


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows of ``documents`` that hold no benchmark item, unchanged."""
    held = overlaps(documents, benchmark).select(F.col("doc_id").alias("_held")).distinct()
    return documents.join(held, F.col("doc_id") == F.col("_held"), "left_anti")


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document of ``documents`` and an item of ``benchmark`` that it holds."""
    return overlaps(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
