"""Removal of long passages that occur more than once, found by a family of suffix arrays.

Documents come in batches.  Each batch gets its own suffix array: sampled suffixes, sorted so that
equal beginnings stand together.  The array is scanned against every level that earlier batches
left; beginnings found twice are the candidates for long matches.  Levels of equal size are merged,
so each suffix is sorted again only a logarithmic number of times.  Beginnings are sorted by their
hashes: a scan only needs equal ones side by side.

The sample misses no match: the suffix that stands for a passage (a window of ``length`` bytes) is
chosen by the window's bytes alone, so equal windows choose equal suffixes.  Each sampled suffix
answers for a run of windows.  Runs whose whole text occurs again are settled at once; the few that
share only a part of it, at the edges of matches, are cut into shorter runs until single windows
are compared.  Only hashes, places and the texts around such edges are shuffled for that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabweave.llm.storage import stored
from tabweave.session import table

PIECE = 1 << 20
FIELD_WORDS = 1 << 20  # 64 bits each
TEXT = ["id", "size"]  # a text is known by its hash and its length
RUN = "id long, size long, first long, at long, last long"


@dataclass(frozen=True)
class RepeatSettings:
    """Bytes of a passage that counts as repeated, bytes by which suffixes are sorted, batches in
    which a whole table is added, and windows in the runs into which edges of matches are cut before
    single windows are compared."""

    length: int = 200
    head: int = 32
    batches: int = 4
    runs: tuple[int, ...] = (16,)


def sampled_suffixes(data: np.ndarray, offsets: np.ndarray, length: int, head: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The sampled suffixes of texts that lie one after another in ``data``, text i from offsets[i]
    to offsets[i + 1]: arrays (first, at, last), piece by piece.

    ``at`` is where the suffix starts; it answers for the windows that start from first to last.
    A window is represented by the position whose next 8 bytes have the least hash, the leftmost
    of equals.
    """
    reach = length - head + 1
    for start in range(0, int(offsets[-1]), PIECE):
        stop = min(start + PIECE, int(offsets[-1]))
        part = np.zeros(stop - start + reach + 7, np.uint64)
        seen = data[start:start + len(part)]
        part[:len(seen)] = seen
        for step in (1, 2, 4):
            part = part[:-step] << np.uint64(8 * step) | part[step:]
        mixed = (part ^ part >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)
        least = mixed >> np.uint64(24) << np.uint64(24) | np.arange(len(mixed), dtype=np.uint64)
        span = 1
        while span * 2 <= reach:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        least = np.minimum(least[:len(least) - (reach - span)], least[reach - span:])
        whole = np.ones(stop - start, bool)  # windows that end within their text
        low, high = np.searchsorted(offsets, [start, stop - 1], "right") - 1
        for begin, end in zip(offsets[low:high + 1], offsets[low + 1:high + 2]):
            whole[max(begin, end - length + 1, start) - start:max(end - start, 0)] = False
        windows = np.flatnonzero(whole)
        if not len(windows):
            continue
        at = (least[windows] & np.uint64(0xFFFFFF)).astype(np.int64)
        cuts = np.flatnonzero((np.diff(at) != 0) | (np.diff(windows) != 1)) + 1
        begins, ends = np.append(0, cuts), np.append(cuts, len(windows)) - 1
        yield windows[begins] + start, at[begins] + start, windows[ends] + start


def _signed(hashes: list[int]) -> pa.Array:
    return pa.array(np.array(hashes, np.uint64).view(np.int64))


def _suffixes(texts: DataFrame, settings: RepeatSettings, places: bool) -> DataFrame:
    """The sampled suffixes of all texts: core (hash of the first bytes) and, with ``places``,
    cover (hash of all bytes of its windows) and place."""
    length, head = settings.length, settings.head

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("bytes").cast(pa.large_binary())
            offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
            if not len(column) or offsets[-1] == offsets[0]:
                continue
            data = memoryview(column.buffers()[2])[int(offsets[0]):int(offsets[-1])]
            offsets = offsets - offsets[0]
            ids, sizes = (batch.column(c).to_numpy() for c in TEXT)
            for first, at, last in sampled_suffixes(np.frombuffer(data, np.uint8), offsets, length, head):
                found = {"core": _signed([xxhash.xxh3_64_intdigest(data[a:a + head]) for a in at.tolist()])}
                if places:
                    text = np.searchsorted(offsets, first, "right") - 1
                    begin = offsets[text]
                    found |= {"cover": _signed([xxhash.xxh3_64_intdigest(data[a:b + length]) for a, b in zip(first.tolist(), last.tolist())]),
                              "id": ids[text], "size": sizes[text], "first": first - begin, "at": at - begin, "last": last - begin}
                yield pa.record_batch(found)

    return texts.mapInArrow(sample, f"core long, cover long, {RUN}" if places else "core long")


def _likely(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``column`` (a hash) is in the table ``keys``, and some others.

    A bit field of fixed size spares most other rows the shuffle; results don't depend on it.
    """
    def split(key):
        return F.pmod(key, F.lit(FIELD_WORDS)).alias("word"), F.shiftrightunsigned(key, 40).bitwiseAND(63).cast("int").alias("bit")

    word, bit = split(F.col(keys.columns[0]))
    bits = keys.select(word, bit).groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    word, bit = split(F.col(column))
    return rows.withColumn("word", word).join(F.broadcast(bits), "word").where(F.getbit("bits", bit) == 1).drop("word", "bits")


@dataclass
class SuffixFamily:
    """Suffix arrays of all batches so far, in levels of geometrically growing size.

    An array holds each beginning once, so passages with very many copies don't weigh on it.
    """

    settings: RepeatSettings = RepeatSettings()
    levels: list[tuple[int, DataFrame]] = field(default_factory=list)
    repeated: list[DataFrame] = field(default_factory=list)

    def add(self, texts: DataFrame) -> None:
        """Add a batch (id, size, bytes) and note which beginnings of its suffixes occur again."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, newer), (_, older) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, self._sorted(older.unionByName(newer))))
        array = self._sorted(_suffixes(texts, self.settings, places=False))
        found = array.where("copies > 1").select("core")
        for _, level in self.levels:
            found = found.union(array.select("core").join(level.select("core").hint("merge"), "core", "left_semi"))
        self.repeated.append(stored(found, "repeated-suffixes"))
        self.levels.append((1, array))

    @staticmethod
    def _sorted(suffixes: DataFrame) -> DataFrame:
        return stored(suffixes.groupBy("core").agg(F.count("*").alias("copies")).sortWithinPartitions("core"), "suffix-array")

    def candidates(self, texts: DataFrame) -> DataFrame:
        """The suffixes of ``texts`` whose beginning occurs more than once, with places, and a few others."""
        heads = reduce(DataFrame.union, self.repeated)
        return stored(_likely(_suffixes(texts, self.settings, places=True), "core", heads), "match-candidates")


def _settled(runs: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Runs whose whole text occurs again, and one run of each text that may share a part.

    Texts without a common core share no window.  Runs of equal text need one of them to be
    compared further, and only if some other text with that core has no copy yet.
    """
    kinds = runs.groupBy("core", "cover").agg(
        F.count("*").alias("copies"), F.min(F.struct(*(c for c in runs.columns if c not in ("core", "cover")))).alias("one"))
    cores = kinds.groupBy("core").agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest"))
    kinds = stored(kinds.join(cores.where("kinds > 1 or fewest > 1"), "core"), name)
    return _copied(runs, kinds), kinds.where("kinds > 1 and fewest = 1").select("one.*")


def _copied(runs: DataFrame, kinds: DataFrame) -> DataFrame:
    return runs.join(kinds.where("copies > 1").select("core", "cover"), ["core", "cover"]).select(*TEXT, "first", "last")


def _shorter_runs(around: DataFrame, windows: int, length: int) -> DataFrame:
    """Cut runs into shorter ones of ``windows`` windows, counted from the sampled suffix, so that
    equal texts are cut at equal places.  ``around`` holds the text from ``base`` on."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                text, base, at = memoryview(r["around"]), r["base"], r["at"]
                for k in range((at - r["last"]) // windows, (at - r["first"]) // windows + 1):
                    near, far = at - k * windows, at - (k + 1) * windows + 1  # its last and first window
                    first, last = max(far, r["first"]), min(near, r["last"])
                    out.append((xxhash.xxh3_64_intdigest(text[near - base:far + length - base]),
                                xxhash.xxh3_64_intdigest(text[first - base:last + length - base], near - first + 1),
                                r["id"], r["size"], first, at, last, base))
            if out:
                core, cover, *places = zip(*out)
                yield pa.record_batch([_signed(core), _signed(cover), *map(pa.array, places)],
                                      ["core", "cover", "id", "size", "first", "at", "last", "base"])

    return around.mapInArrow(cut, f"core long, cover long, {RUN}, base long")


def _texts(documents: DataFrame) -> DataFrame:
    """One row per different text: a part of the copies is folded before anything is shuffled."""
    return documents.groupBy(*TEXT).agg(F.first("bytes").alias("bytes"))


def _surroundings(documents: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The text of each run's windows, from ``base`` on."""
    wanted = runs.groupBy(*TEXT).agg(F.collect_list(F.struct("first", "at", "last")).alias("runs"))
    found = _texts(_likely(documents, "id", runs.select("id"))).join(wanted.hint("merge"), TEXT).select(*TEXT, "bytes", F.explode("runs").alias("r"))
    return found.select(*TEXT, "r.*", F.col("r.first").alias("base"), F.substring(
        F.col("bytes"), (F.col("r.first") + 1).cast("int"), (F.col("r.last") - F.col("r.first") + length).cast("int")).alias("around"))


def repeated_windows(documents: DataFrame, settings: RepeatSettings = RepeatSettings()) -> DataFrame:
    """(id, size, first, last): all windows of a text that start from first to last occur again.

    ``documents`` needs id, size and bytes; rows with equal texts count as copies of each other.
    """
    family = SuffixFamily(settings)
    for number in range(settings.batches):
        family.add(documents.where(F.pmod("id", F.lit(settings.batches)) == number))
    again, left = _settled(family.candidates(documents), "suffix-kinds")
    around = stored(_surroundings(documents, left, settings.length), "match-edges")
    runs = around
    for windows in settings.runs:
        more, left = _settled(stored(_shorter_runs(runs, windows, settings.length), "shorter-runs"), "run-kinds")
        again = again.union(more)
        runs = left.join(around.select(*TEXT, "base", "at", "around"), [*TEXT, "base", "at"])
    single = stored(_shorter_runs(runs, 1, settings.length), "single-windows")
    return again.union(_copied(single, single.groupBy("core", "cover").agg(F.count("*").alias("copies"))))


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                spans = []
                for run in sorted(r["runs"], key=lambda s: s["first"]):
                    first, end = run["first"], run["last"] + length
                    if spans and first <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], end)
                    else:
                        spans.append([first, end])
                edges = [0, *(edge for span in spans for edge in span), r["size"]]
                kept = b"".join(r["bytes"][a:b] for a, b in zip(edges[::2], edges[1::2]))
                yield pa.record_batch({"id": [r["id"]], "size": [r["size"]], "spans": pa.array([spans], pa.list_(pa.list_(pa.int64()))),
                                       "kept": [kept]})
    return cut


def without_repeats(documents: DataFrame, settings: RepeatSettings = RepeatSettings()) -> DataFrame:
    """(id, size, spans, kept) of every different text with a repeated passage: the removed
    stretches as [start, end) in bytes, and the bytes that stay, joined.

    Every byte goes that lies in a string of ``length`` bytes which also starts elsewhere, in the
    same or another document, overlapping or not.  ``documents`` is made by ``hashed_texts``.
    """
    runs = stored(repeated_windows(documents, settings).groupBy(*TEXT).agg(
        F.collect_list(F.struct("first", "last")).alias("runs")), "repeated-windows")
    return _texts(_likely(documents, "id", runs.select("id"))).join(runs.hint("merge"), TEXT).mapInArrow(
        _cut(settings.length), "id long, size long, spans array<array<long>>, kept binary")


def hashed_texts(documents: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep``, the text as UTF-8 ``bytes`` (null: empty), and its id and size."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return documents.select(*keep, F.xxhash64(text).alias("id"), F.octet_length(text).cast("long").alias("size"), text.alias("bytes"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, removed bytes and stretches, and digest of what stays, for every row of ``documents``."""
    documents = hashed_texts(table(spark, data_dir, "documents"), "doc_id")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span[1] - span[0])
    cut = without_repeats(documents).select(*TEXT, removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                                            F.sha2("kept", 256).alias("kept_sha256"))
    whole = documents.select("doc_id", *TEXT, F.sha2("bytes", 256).alias("whole"))
    return whole.join(stored(cut, "cut-texts"), TEXT, "left").select(
        "doc_id", F.col("size").alias("n_bytes"), F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("kept_sha256", "whole").alias("kept_sha256"))
