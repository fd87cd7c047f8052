import random

from tabweave.llm import decontamination
from llm.rows import ODD_TEXTS, documents, sentence


def test_passages_are_found_with_replaced_words(spark):
    rng = random.Random(3)
    items = [sentence(rng, n) for n in (13, 20, 40, 6)]
    texts, wanted = [*ODD_TEXTS], set()
    for number, item in enumerate(items):
        for replaced in range(4):
            words = item.split()
            for at in rng.sample(range(13 if len(words) >= 13 else len(words)), replaced):
                words[at] = "other"
            if replaced <= 2 and len(words) >= 13 or not replaced or len(words) >= 40:
                wanted.add((len(texts), number))
            texts.append(f"{sentence(rng, 30)}\n{' '.join(words).title()} {sentence(rng, 30)}")
    texts += [sentence(rng, 300) for _ in range(20)]
    table = documents(spark, texts)
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, " ")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.overlaps(table, benchmark).collect()}
    assert wanted <= found
    assert found - wanted <= {(8 + 3, 0), (8 + 4 + 3, 1)}  # three words replaced, maybe not all in one window
    clean = decontamination.without_benchmark(table, benchmark)
    assert clean.columns == table.columns and clean.count() == len(texts) - len({d for d, _ in found})
    assert decontamination.overlaps(table.limit(0), benchmark).count() == 0
    assert decontamination.overlaps(table, benchmark.limit(0)).count() == 0


def test_masks_hit_every_window_with_two_replaced_words():
    for a in range(decontamination.WINDOW):
        for b in range(a):
            assert any(not {a - start, b - start} & set(mask) for mask in decontamination.MASKS
                       for start in range(decontamination.WINDOW - mask[-1]))
