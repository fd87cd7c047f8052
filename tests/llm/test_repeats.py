"""Removed passages against a count of every window."""

import hashlib
import random
from collections import Counter

import pytest

from tabweave.llm.repeats import RepeatSettings, documents_without_repeats, hashed_texts, without_repeats
from tabweave.session import table


def _expected(texts, length):
    """(bytes that stay, removed stretches) of every text."""
    counts = Counter(t[p:p + length] for t in texts for p in range(len(t) - length + 1))
    for text in texts:
        gone = bytearray(len(text))
        for p in range(len(text) - length + 1):
            if counts[text[p:p + length]] > 1:
                gone[p:p + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        yield bytes(b for b, g in zip(text, gone) if not g), runs


def _made_up(seed):
    """Random texts with copied, edited, nested, overlapping and periodic passages."""
    rng = random.Random(seed)
    letters = lambda n, of="abcdefgh é": "".join(rng.choice(of) for _ in range(n))
    shared, notice = letters(300), letters(45)
    texts = [None, "", "x", letters(39), letters(40), "a" * 130, "ab" * 90, shared, shared, shared[20:200]]
    for i in range(60):
        cut = sorted(rng.randrange(300) for _ in range(2))
        texts.append(letters(rng.randrange(80)) + shared[cut[0]:cut[1]] + letters(rng.randrange(60)) + notice * (i % 3)
                     + letters(rng.randrange(60)))
        texts.append(texts[-1][:50] + "#" + texts[-1][51:])  # a near copy
    return texts + texts[12:14] * 15


@pytest.mark.parametrize("seed", range(3))
def test_removed_passages_equal_a_count_of_all_windows(spark, seed):
    texts = _made_up(seed)
    frame = spark.createDataFrame([(i % 50, t, 7, 8) for i, t in enumerate(texts)], "doc_id long, text string, id int, size int")
    settings = RepeatSettings(length=40, head=12, batches=5)
    found = {(r.id, r.size): (bytes(r.kept), len(r.spans)) for r in without_repeats(hashed_texts(frame), settings).collect()}
    raw = [(t or "").encode() for t in texts]
    keys = [(r.id, r.size) for r in hashed_texts(frame).collect()]
    assert [found.get(k, (t, 0)) for k, t in zip(keys, raw)] == list(_expected(raw, 40))


def test_no_documents(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeats(hashed_texts(frame)).count() == 0


def test_every_document_of_the_table(spark, sf_dir):
    rows = documents_without_repeats(spark, sf_dir).collect()
    documents = table(spark, sf_dir, "documents").collect()
    raw = [(d.text or "").encode() for d in documents]
    assert sorted(map(tuple, rows)) == sorted(
        (d.doc_id, len(t), len(t) - len(kept), runs, hashlib.sha256(kept).hexdigest())
        for d, t, (kept, runs) in zip(documents, raw, _expected(raw, 200)))
