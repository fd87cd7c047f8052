"""Extract the main text of HTML pages with a linear-chain conditional random field.

The blocks of a page form a chain; each is main text or not.  Weights of block features
and of steps between neighbours are trained on labelled pages, and the most likely
labelling of a new page is found by the Viterbi algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabweave.llm.page_blocks import Block, blocks, example_page
from tabweave.session import table

EXAMPLE_PAGES = 400
_EPOCHS = 100


@dataclass
class Labeller:
    """``weights``: what a feature adds to main text against other text; ``steps[i][j]``: from i to j."""

    weights: dict[str, float]
    steps: list[list[float]]

    def main_blocks(self, page: list[Block]) -> list[Block]:
        """Blocks that are main text in the most likely labelling."""
        if not page:
            return []
        best, back = None, []
        for block in page:
            gain = (0.0, sum(self.weights.get(f, 0.0) for f in block.features))
            if best is None:
                best = gain
                continue
            ways = [[best[i] + self.steps[i][j] for i in (0, 1)] for j in (0, 1)]
            back.append([int(way[1] > way[0]) for way in ways])
            best = tuple(max(way) + gain[j] for j, way in enumerate(ways))
        label = int(best[1] > best[0])
        labels = [label]
        for choice in reversed(back):
            label = choice[label]
            labels.append(label)
        return [block for block, main in zip(page, reversed(labels), strict=True) if main]


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis)
    return top + np.log(np.exp(values - np.expand_dims(top, axis)).sum(axis))


def fit_labeller(pages: list[list[Block]]) -> Labeller:
    """Maximum likelihood with a small squared penalty on pages with known labels."""
    pages = [page for page in pages if page]
    names = sorted({f for page in pages for block in page for f in block.features})
    number = {name: k for k, name in enumerate(names)}
    longest = max(map(len, pages))
    seen = np.zeros((len(pages), longest, len(names)), np.float32)
    truth, there = np.zeros((len(pages), longest), int), np.zeros((len(pages), longest), bool)
    for p, page in enumerate(pages):
        for t, block in enumerate(page):
            seen[p, t, [number[f] for f in block.features]] = 1
            truth[p, t], there[p, t] = block.main, True
    both = there[:, 1:] & there[:, :-1]
    known = np.array([[((truth[:, :-1] == i) & (truth[:, 1:] == j) & both).sum() for j in (0, 1)] for i in (0, 1)])
    size = len(names) + 4
    flat = seen.reshape(-1, len(names))
    values, first, second = np.zeros(size), np.zeros(size), np.zeros(size)
    for epoch in range(1, _EPOCHS + 1):
        steps = values[-4:].reshape(2, 2)
        gain = np.stack([np.zeros(truth.shape), (flat @ values[:-4].astype(np.float32)).reshape(truth.shape)], 2)
        ahead, behind = np.zeros_like(gain), np.zeros_like(gain)
        ahead[:, 0] = gain[:, 0]
        for t in range(1, longest):
            new = _log_sum(ahead[:, t - 1, :, None] + steps, 1) + gain[:, t]
            ahead[:, t] = np.where(there[:, t, None], new, ahead[:, t - 1])
        for t in range(longest - 1, 0, -1):
            new = _log_sum(steps + (gain[:, t] + behind[:, t])[:, None, :], 2)
            behind[:, t - 1] = np.where(there[:, t, None], new, behind[:, t])
        total = _log_sum(ahead[:, -1], 1)
        chance = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None]) * there
        pair = np.exp(ahead[:, :-1, :, None] + steps + (gain + behind)[:, 1:, None, :] - total[:, None, None, None])
        slope = np.concatenate([(chance - truth * there).astype(np.float32).ravel() @ flat,
                                ((pair * both[:, :, None, None]).sum((0, 1)) - known).ravel()]) / len(pages) + 1e-3 * values
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        values -= 0.1 * (first / (1 - 0.9 ** epoch)) / (np.sqrt(second / (1 - 0.99 ** epoch)) + 1e-6)
    return Labeller(dict(zip(names, values[:-4].tolist(), strict=True)), values[-4:].reshape(2, 2).tolist())


def example_labeller(pages: int = EXAMPLE_PAGES) -> Labeller:
    """A labeller fitted on built-in example pages in common layouts."""
    return fit_labeller([blocks(example_page(seed)) for seed in range(pages)])


def main_text(pages: DataFrame, labeller: Labeller) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    The text holds the main blocks in page order, one a line, white space inside a block
    as one blank.  A null or empty page, and one without main text, gives an empty text.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n".join(b.text for b in labeller.main_blocks(blocks(html.as_py() or ""))) for html in batch.column("html")]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                   pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    schema = T.StructType([T.StructField("page_id", pages.schema["page_id"].dataType), T.StructField("url", T.StringType()),
                           T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    return pages.select("page_id", "url", "html").mapInArrow(extract, schema)


def main_text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of ``pages``."""
    return main_text(table(spark, data_dir, "pages"), example_labeller())
