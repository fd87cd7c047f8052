import random
from collections import Counter
from fractions import Fraction

from tabweave.llm import mixing, sharding
from llm.rows import ODD_TEXTS, documents, sentence


def _targets(sizes, most):
    """Shares by weight, handing on what is over again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: k % 3 + 1 for k, s in enumerate(names)}
    target, left, free = {}, Fraction(sum(sizes.values())), set(names)
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= full
    return target


def test_targets_hand_on_what_a_small_source_cannot_take(spark):
    for seed in range(3):
        rng = random.Random(seed)
        sizes = {s: rng.choice([0, 1, 10, 100, 5000]) for s in ("b", "a", "é", "Z", "c", None)}
        rows = mixing.source_targets(spark.createDataFrame([*sizes.items()], "source string, size long")).collect()
        for source, target in _targets(sizes, 3).items():
            assert abs(next(r.target for r in rows if r.source == source) - target) < 1e-6 * (1 + target)


def test_mix_comes_near_its_targets_and_repeats(spark):
    rng = random.Random(1)
    texts = [*ODD_TEXTS, *(sentence(rng, rng.randint(1, 60)) for _ in range(600))]
    table = documents(spark, texts, sources=("b", "a", "a", "a", None, "a"))
    mixed = mixing.mix_documents(table).select("doc_id", "source", "size").collect()
    assert sorted(mixed) == sorted(mixing.mix_documents(table).select("doc_id", "source", "size").collect())
    assert max(Counter(r.doc_id for r in mixed).values()) <= 3
    plan = {r.source: r.target for r in mixing.plan_mix(table).collect()}
    taken = Counter()
    for r in mixed:
        taken[r.source] += len((texts[r.doc_id] or "").split())
    assert all(abs(taken[s] - plan[s]) <= 0.02 * plan[s] for s in plan)
    assert mixing.mix_documents(table.limit(0)).count() == 0


def test_shards_are_near_equal_and_slots_have_no_gap(spark):
    rng = random.Random(2)
    copies = ["one text that many rows repeat " * 8] * 700
    texts = [None, "", *copies, *(sentence(rng, rng.randint(1, 80)) for _ in range(1300))]
    table = documents(spark, texts)
    rows = sharding.shard_documents(table, shards=8).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    size = Counter()
    for r in rows:
        size[r.shard] += len((r.text or "").encode()) + 16
    mean = sum(size.values()) / 8
    assert set(size) == set(range(8)) and all(abs(s - mean) < 0.05 * mean for s in size.values())
    assert sharding.shard_documents(table.limit(0)).count() == 0


def test_every_document_has_a_slot_of_its_own(spark, sf_dir):
    rows = sharding.sharded_documents(spark, sf_dir).select("shard", "slot").collect()
    slots = {}
    for shard, slot in rows:
        slots.setdefault(shard, []).append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
