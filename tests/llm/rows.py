"""Made-up documents for the tests, odd ones included."""

import random

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, size string, mark string, shard int"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abdeklmnorstu") for _ in range(rng.randint(2, 7))) for _ in range(words))


def documents(spark, texts, sources=("a",)):
    """Rows in the shape of a document table with two columns whose names operators also use inside."""
    rows = [(i, t, None, sources[i % len(sources)], len(t or ""), "kept", "kept", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


ODD_TEXTS = [None, "", "   \n\t ", "one", "12 34 !!", "x" * 300_000, "same words here", "same words here"]
