"""Language identification in two steps: the family first, then the language within it.

Both steps decide one against one: a linear support vector machine for every pair of
families, and for every pair of languages of one family, so closely related languages
are told apart by features that matter between just those two.  The features are the
relative frequencies of hashed two- and three-byte sequences of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabweave.llm.words import slices, text_bytes
from tabweave.session import table

UNKNOWN = "und"
PER_LANGUAGE = 700
# ISO 639 codes of languages by family; a language that is missing here is a family of its own
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indo-aryan": "as bn gu hi mr ne or pa si ur",
    "turkic": "az kk ky tk tr tt ug uz",
    "finnic": "et fi",
    "baltic": "lt lv",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
    "celtic": "br cy ga gd",
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
_DIM = 4096
_CHUNK = 1 << 21
_SCALE = 30.0
# bytes as the features see them: letters in lower case, ASCII signs and digits as blanks
_SEEN = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.int64)


@dataclass
class Identifier:
    """Machines by pair of classes; ``pairs`` holds (class won, class lost) per column of ``weights``."""

    pairs: list[tuple[str, str]] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((_DIM + 1, 0), np.float32))
    languages: dict[str, list[str]] = field(default_factory=dict)

    def _winner(self, classes: list[str], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the class with most duels won (then largest margins), and its least margin."""
        won = np.zeros((len(margins), len(classes)))
        least = np.full((len(margins), len(classes)), np.inf)
        for k, (a, b) in enumerate(self.pairs):
            if a in classes and b in classes:
                for name, margin in ((a, margins[:, k]), (b, -margins[:, k])):
                    at = classes.index(name)
                    won[:, at] += (margin > 0) + 1e-3 * np.tanh(margin)
                    least[:, at] = np.minimum(least[:, at], margin)
        best = won.argmax(1)
        return best, least[np.arange(len(best)), best]

    def predict(self, counts: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) for rows of sequence frequencies."""
        if not self.languages:
            return [UNKNOWN] * len(counts), np.zeros(len(counts))
        margins = counts @ self.weights[:-1] + self.weights[-1]
        families = sorted(self.languages)
        family, sure = self._winner([f"family:{f}" for f in families], margins)
        found = np.empty(len(counts), object)
        for k, name in enumerate(families):
            inside = self.languages[name]
            rows = np.flatnonzero(family == k)
            best, least = self._winner(inside, margins[rows])
            found[rows] = [inside[i] for i in best]
            sure[rows] = np.minimum(sure[rows], least)
        return list(found), 1 / (1 + np.exp(-2 * np.clip(sure, -15, 15)))


def sequence_frequencies(texts: pa.Array) -> np.ndarray:
    """Relative frequencies of hashed two- and three-byte sequences; one row per text."""
    raw, starts = text_bytes(texts)
    n = len(starts) - 1
    total = np.zeros(n * _DIM)
    row_of = np.repeat(np.arange(n), np.diff(starts))
    for at in range(0, len(raw), _CHUNK):
        seen, row = _SEEN[raw[at:at + _CHUNK + 2]], row_of[at:at + _CHUNK + 2]
        for width in (2, 3):
            last = min(_CHUNK, len(seen) - width + 1)
            if last <= 0:
                continue
            code = np.zeros(last, np.int64)
            for k in range(width):
                code = code * 257 + seen[k:k + last]
            whole = (row[:last] == row[width - 1:width - 1 + last]) & (seen[1:1 + last] != 32)
            bucket = ((code * 2654435761 + width) >> 13) % _DIM
            total += np.bincount(row[:last][whole] * _DIM + bucket[whole], minlength=n * _DIM)
    total = total.reshape(n, _DIM)
    return (_SCALE * total / np.maximum(total.sum(1, keepdims=True), 1)).astype(np.float32)


def _machine(rows: np.ndarray, side: np.ndarray, cost: float = 10.0, epochs: int = 30) -> np.ndarray:
    """Linear support vector machine by dual coordinate steps; the last weight is the offset."""
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    weights, share = np.zeros(rows.shape[1], np.float32), np.zeros(len(rows))
    norms = (rows ** 2).sum(1)
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            slope = side[i] * float(rows[i] @ weights) - 1
            new = min(max(share[i] - slope / norms[i], 0.0), cost)
            if new != share[i]:
                weights += np.float32((new - share[i]) * side[i]) * rows[i]
                share[i] = new
    return weights


def train(counts: np.ndarray, languages: list[str]) -> Identifier:
    """Fit all pairs of families, and within each family all pairs of languages."""
    names = np.array(languages, object)
    families = {}
    for name in sorted(set(languages)):
        families.setdefault(_FAMILY.get(name.split("-")[0].lower(), name), []).append(name)
    family = np.array([f"family:{_FAMILY.get(n.split('-')[0].lower(), n)}" for n in languages], object)
    duels = [(family, a, b) for a, b in combinations([f"family:{f}" for f in sorted(families)], 2)]
    duels += [(names, a, b) for inside in families.values() for a, b in combinations(inside, 2)]
    columns = []
    for label, a, b in duels:
        used = (label == a) | (label == b)
        columns.append(_machine(counts[used], np.where(label[used] == a, 1.0, -1.0)))
    weights = np.stack(columns, 1) if columns else np.zeros((_DIM + 1, 0), np.float32)
    return Identifier([(a, b) for _, a, b in duels], weights, families)


def fit_identifier(examples: DataFrame, per_language: int = PER_LANGUAGE) -> Identifier:
    """Learn from (doc_id, text, lang) rows, at most ``per_language`` of each language.

    Rows without a text or language are left out; a hash of the document id chooses the
    examples, so reruns agree.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (examples.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "lang")
              .withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).select("doc_id"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [x.tobytes() for x in sequence_frequencies(batch.column("text"))]
            yield pa.record_batch([batch.column("lang"), pa.array(rows, pa.binary())], names=["lang", "counts"])

    texts = examples.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    rows = (texts.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text")
            .mapInArrow(count, "lang string, counts binary").toArrow())
    if not rows.num_rows:
        return Identifier()
    counts = np.frombuffer(b"".join(rows.column("counts").to_pylist()), np.float32).reshape(-1, _DIM)
    return train(counts, rows.column("lang").to_pylist())


def identify(documents: DataFrame, identifier: Identifier) -> DataFrame:
    """(doc_id, lang_pred, score) for every row, from the whole text alone.

    A null text, and one without any letter, gets ``und`` with score 0.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text")
            found, score = identifier.predict(sequence_frequencies(texts))
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
            yield pa.record_batch([
                batch.column("doc_id"), pc.if_else(letters, pa.array(found, pa.string()), UNKNOWN),
                pc.if_else(letters, pa.array(score, pa.float64()), 0.0)], names=["doc_id", "lang_pred", "score"])

    schema = T.StructType([T.StructField("doc_id", documents.schema["doc_id"].dataType),
                           T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return documents.select("doc_id", "text").mapInArrow(predict, schema)


def identified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document of ``documents``; a third of them, by checksum of the id, is never learned from."""
    documents = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    identifier = fit_identifier(documents.where(~held_out))
    return identify(documents, identifier).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
