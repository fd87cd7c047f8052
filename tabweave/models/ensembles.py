"""Forests and boosted trees, trained for all folds and settings of a search at once.

Every ``fit_...`` takes ``Tables`` and a grid and returns, for each group, one model per grid
point.  Settings that only cut a model short (fewer trees or rounds, a smaller depth, a larger
least split size) share the longest one.

Boosting takes a pass over the rows for each round.  A table no larger than a branch that one
task would finish anyway is boosted in one task by the same rules, so it takes no passes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabweave.models import trees as growing
from tabweave.models.rows import Block, blocks_of, fold_scores, mean_scores, stacked, summed, tally, uniform
from tabweave.models.trees import Growth, Tree, bin_borders, binned, finish_branch, finished_rows, grow_tops, grow_trees
from tabweave.session import cut_lineage

CHECKPOINT_ROUNDS = 25
TASK_TREES = 20  # trees of a fold's forest that one task grows
_POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


class Tables:
    """Blocks of training tables with what all tree learners need of them."""

    def __init__(self, blocks: RDD, classes: int) -> None:
        self.blocks, self.classes = blocks, classes
        self.borders = bin_borders(blocks)
        sums = summed(blocks, lambda b: {b.group: np.concatenate([[len(b.y), b.y.sum()], np.bincount(b.y.astype(int), minlength=classes) if classes else []])})
        self.counts = {g: int(s[0]) for g, s in sums.items()}
        self.means = {g: s[1] / s[0] for g, s in sums.items()}
        self.shares = {g: s[2:] / s[0] for g, s in sums.items()}
        self.small = {g for g, n in self.counts.items() if n <= growing.BRANCH_ROWS}

    def in_tasks(self, ways: int, train) -> list:
        """``train(way, block, bins)`` for every small table and way, each in a task of its own; the
        last ways, as a rule the longest, start first."""
        small, borders = sorted(self.small), self.borders
        if not small:
            return []
        place = {g: i for i, g in enumerate(small)}
        dealt = self.blocks.filter(lambda b: b.group in place).flatMap(
            lambda b: [((ways - 1 - way) * len(small) + place[b.group], b) for way in range(ways)])

        def run(found):
            number, parts = found
            group, way = small[number % len(small)], ways - 1 - number // len(small)
            block = stacked(sorted(parts, key=lambda b: b.key[0]))
            return group, way, train(way, block, binned(block.x, borders[group]))
        # numbered tasks, as hashes would put several into one
        return dealt.groupByKey(len(small) * ways, int).map(run).collect()


@dataclass
class Forest:
    """Mean of trees, or the class with the greatest mean share."""

    trees: list[Tree]
    classes: int
    depth: int = 30
    split: int = 2

    def predict(self, x: np.ndarray) -> np.ndarray:
        total = sum(t.value[t.nodes(x, self.depth, self.split)] for t in self.trees) / len(self.trees)
        return total.argmax(1).astype(float) if self.classes else total[:, 0]


def _forest_plan(tables: Tables, grid: list[dict], kind: str, seed: int):
    """Trees of the longest forest by group, and their stats, growth and seeds."""
    count = max(q.get("n_estimators", 1) for q in grid)
    depth = max(q.get("max_depth") or 30 for q in grid)
    split = min(q.get("min_samples_split", 2) for q in grid)
    groups, classes = {g * count + i: g for g in tables.counts for i in range(count)}, tables.classes

    def growth(g: int) -> Growth:
        features = len(tables.borders[g])
        tried = max(1, int(features ** 0.5)) if classes and kind != "single" else None
        return Growth(depth, split, tried, kind == "extra")

    def stats(block: Block, tree: int) -> np.ndarray:
        drawn = np.searchsorted(_POISSON, uniform(block.key, seed * 1000 + tree % count)) if kind == "bagged" else np.ones(len(block.y))
        return np.column_stack([drawn, drawn, drawn[:, None] * _targets(block.y, classes)])

    return groups, stats, {t: growth(g) for t, g in groups.items()}, {t: seed * 1000 + t % count for t in groups}


def fit_forests(tables: Tables, grid: list[dict], kind: str, seed: int = 42) -> dict[int, list[Forest]]:
    """``kind``: "single" tree, "bagged" (each tree weighs rows by a Poisson draw) or "extra" (all
    rows, thresholds drawn at random).  Grid: n_estimators, max_depth (None: 30), min_samples_split."""
    groups, stats, growth, seeds = _forest_plan(tables, grid, kind, seed)
    count = len(groups) // len(tables.counts)
    trees = grow_trees(tables.blocks, groups, tables.borders, tables.counts, stats, growth, seeds)
    return {g: [Forest([trees[g * count + i] for i in range(q.get("n_estimators", 1))], tables.classes, q.get("max_depth") or 30,
                       q.get("min_samples_split", 2)) for q in grid] for g in tables.counts}


def forest_fold_scores(tables: Tables, valid: RDD, grid: list[dict], kind: str, seed: int = 42) -> list[float]:
    """What ``fold_scores`` finds for the forests of ``fit_forests``.

    Trees of full depth have about as many leaves as there are rows, so those of all folds are never
    held together: a task grows some trees of a fold, asks them, and returns sums of leaf values.
    """
    if len(tables.small) < len(tables.counts):
        return fold_scores(valid, fit_forests(tables, grid, kind, seed), tables.classes)
    groups, stats, growth, seeds = _forest_plan(tables, grid, kind, seed)
    classes, borders, order = tables.classes, tables.borders, sorted(tables.counts)
    count = len(groups) // len(order)
    cuts = [(q.get("max_depth") or 30, q.get("min_samples_split", 2)) for q in grid]
    lengths = [q.get("n_estimators", 1) for q in grid]
    shares = -(-count // TASK_TREES)
    place = {g: i for i, g in enumerate(order)}

    def deal(item):
        b, number = item
        return [(share * len(order) + place[b.group], (number, b)) for share in range(shares)]

    def grow(found):
        task, parts = found
        share, group = task // len(order), order[task % len(order)]
        parts = sorted(parts, key=lambda p: (p[0], p[1].key[0]))
        block = stacked([b for number, b in parts if number < 0])
        asked = [(number, b) for number, b in parts if number >= 0]
        if not asked:
            return
        x, bins = np.concatenate([b.x for _, b in asked]), binned(block.x, borders[group])
        total = np.zeros((len(grid), len(x), classes or 1))
        for i in range(share * TASK_TREES, min(count, (share + 1) * TASK_TREES)):
            t = group * count + i
            s = stats(block, t)
            used = s[:, 0] > 0
            root = Tree.root(seeds[t])
            tree = finish_branch(root, *((bins, s) if used.all() else (bins[used], s[used])), borders[group], growth[t])
            leaves = tree.nodes(x)
            for cut in {c for c, n in zip(cuts, lengths) if i < n}:
                value = tree.value[tree.ends_of_cut(*cut)[leaves]]
                for q in range(len(grid)):
                    if cuts[q] == cut and i < lengths[q]:
                        total[q] += value
        ends = np.cumsum([len(b.y) for _, b in asked])[:-1]
        for (number, b), part in zip(asked, np.split(total, ends, 1)):
            yield number, (share, group, b.y, part)

    def judge(found) -> dict:
        parts = sorted(found[1], key=lambda p: p[0])
        _, group, y, _ = parts[0]
        total = sum(p[3] for p in parts)
        return {(q, group): tally(y, total[q].argmax(1) if classes else total[q][:, 0] / lengths[q], classes) for q in range(len(grid))}

    dealt = tables.blocks.map(lambda b: (b, -1)).union(valid.zipWithIndex()).flatMap(deal)
    found = dealt.groupByKey(shares * len(order), int).flatMap(grow).groupByKey(valid.getNumPartitions())
    return mean_scores(summed(found, judge), len(grid), classes)


def forest_predictions(train: DataFrame, asked: DataFrame, features: list[str], classes: int, kind: str,
                       count: int = 1, seed: int = 42) -> DataFrame:
    """``asked`` without its features, with the ``prediction`` of a forest of ``count`` trees grown on
    ``train`` (column ``label``) to their full depth; ``kind`` as in ``fit_forests``.

    Such trees have about as many leaves as there are rows, so the forest is never held in one place:
    the asked rows go to the tasks that finish the branches they fall into, and only sums of leaf
    values come out.
    """
    blocks = blocks_of([(train, features)])
    tables = Tables(blocks, classes)
    groups, stats, growth, seeds = _forest_plan(tables, [{"n_estimators": count}], kind, seed)
    tops = grow_tops(blocks, groups, tables.borders, tables.counts, stats, growth, seeds)
    closed = {t: growing.closed_nodes(tree, growth[t]) for t, tree in tops.items()}
    borders = tables.borders[0]
    # written out, so that a row keeps its number however often it is read
    numbered = cut_lineage(asked.withColumn("_row", F.monotonically_increasing_id()))
    questions = blocks_of([(numbered, features)], "_row")
    parts = max(blocks.getNumPartitions(), blocks.context.defaultParallelism,
                -(-tables.counts[0] * count // (8 * growing.BRANCH_ROWS)))

    def summed_rows(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        rows, place = np.unique(np.concatenate([r for r, _ in found]), return_inverse=True)
        values = np.concatenate([v for _, v in found])
        return rows, np.stack([np.bincount(place, v, len(rows)) for v in values.T], 1)

    def deal(block: Block, asking: bool):
        bins = binned(block.x, borders)
        for t, top in tops.items():
            at = top.nodes(block.x)
            s = None if asking else stats(block, t).astype(np.float32)
            order = np.argsort(at, kind="stable") if asking else np.flatnonzero(s[:, 0] > 0)[np.argsort(at[s[:, 0] > 0], kind="stable")]
            nodes, starts = np.unique(at[order], return_index=True)
            for node, rows in zip(nodes, np.split(order, starts[1:])):
                if asking or not closed[t][node]:
                    # a leaf needs no training rows, so its questions needn't meet in one task
                    yield (t, int(node), int(block.y[0]) if closed[t][node] else 0), (asking, bins[rows], block.y[rows] if asking else s[rows])

    def answer(items):
        held: list[tuple] = []
        for (t, node, _), found in items:
            found = list(found)
            own, others = ([p[1:] for p in found if p[0] == asking] for asking in (False, True))
            if not others:
                continue
            bins, rows = (np.concatenate(p) for p in zip(*others))
            if closed[t][node]:
                values = np.repeat(tops[t].value[[node]], len(rows), 0)
            else:
                branch = growing.branch_of(tops[t], node, *(np.concatenate(p) for p in zip(*own)), borders, growth[t])
                values = branch.value[branch.of_bins(borders).nodes(bins)]
            held.append((rows, values))
            if sum(len(r) for r, _ in held) > 1 << 20:
                held = [summed_rows(held)]
        if held:
            rows, values = summed_rows(held)
            to = (rows.astype(np.int64) % parts).astype(int)
            for part in np.unique(to):
                yield int(part), (rows[to == part], values[to == part])

    def decided(found):
        rows, values = summed_rows(list(found[1]))
        best = values.argmax(1).astype(float) if classes else values[:, 0] / count
        return zip(rows.astype(np.int64).tolist(), best.tolist())

    dealt = blocks.flatMap(lambda b: deal(b, False)).union(questions.flatMap(lambda b: deal(b, True)))
    found = dealt.groupByKey(parts).mapPartitions(answer).groupByKey(parts).flatMap(decided)
    predictions = cut_lineage(train.sparkSession.createDataFrame(found, "_row long, prediction double"))
    blocks.unpersist()
    questions.unpersist()
    return numbered.drop(*features).join(predictions, "_row").drop("_row")


def _targets(y: np.ndarray, classes: int) -> np.ndarray:
    return np.eye(classes)[y.astype(int)] if classes else y[:, None]


@dataclass
class Boosted:
    """Sums of small trees, one row of trees a round; with classes, one tree per class."""

    start: np.ndarray
    rate: float
    rounds: list[list[Tree]]
    classes: int

    def scores(self, x: np.ndarray) -> np.ndarray:
        total = np.tile(self.start, (len(x), 1))
        for trees in self.rounds:
            for k, tree in enumerate(trees):
                total[:, k] += self.rate * tree.value[tree.nodes(x), 0]
        return total

    def predict(self, x: np.ndarray) -> np.ndarray:
        scores = self.scores(x)
        return scores.argmax(1).astype(float) if self.classes else scores[:, 0]


class _States:
    """Blocks with numbers per row that change from round to round."""

    def __init__(self, blocks: RDD, first) -> None:
        self.items = blocks.map(lambda b: (b, first(b))).persist(StorageLevel.MEMORY_AND_DISK)
        self.before, self.rounds = None, 0

    def change(self, update) -> None:
        """Takes effect with the next pass, so the states before last can go."""
        if self.before is not None:
            self.before.unpersist()
        self.before = self.items
        self.items = self.items.map(lambda item: (item[0], update(*item))).persist(StorageLevel.MEMORY_AND_DISK)
        self.rounds += 1
        if self.rounds % CHECKPOINT_ROUNDS == 0:
            self.items.checkpoint()

    def close(self) -> None:
        for items in (self.before, self.items):
            if items is not None:
                items.unpersist()


def fit_boosted(tables: Tables, grid: list[dict], seed: int = 42) -> dict[int, list[Boosted]]:
    """Gradient boosting of the squared error or, with classes, of the log loss by softmax.
    Grid: n_estimators, learning_rate, max_depth."""
    classes, width = tables.classes, max(tables.classes, 1)
    ways = sorted({(q["learning_rate"], q["max_depth"]) for q in grid}, key=lambda way: way[::-1])
    lengths = [max(q["n_estimators"] for q in grid if (q["learning_rate"], q["max_depth"]) == w) for w in ways]
    start = {g: np.log(np.maximum(tables.shares[g], 1e-9)) if classes else np.array([tables.means[g]]) for g in tables.counts}
    number = lambda g, way, k: (g * len(ways) + way) * width + k

    def stats(item, tree: int) -> np.ndarray:
        block, scores = item
        way, k = tree // width % len(ways), tree % width
        now = scores[way]
        if not classes:
            return np.column_stack([np.ones(len(now)), np.ones(len(now)), block.y - now[:, 0]])
        odds = np.exp(now - now.max(1, keepdims=True))
        share = odds[:, k] / odds.sum(1)
        return np.column_stack([np.ones(len(now)), np.maximum(share * (1 - share), 1e-4) * classes / (classes - 1 or 1), (block.y == k) - share])

    def train(way: int, block: Block, bins: np.ndarray) -> list[list[Tree]]:
        scores, rounds, borders = {way: np.tile(start[block.group], (len(block.y), 1))}, [], all_borders[block.group]
        for _ in range(lengths[way]):
            found = [finished_rows(Tree.root(seed), bins, stats((block, scores), number(block.group, way, k)), borders, Growth(ways[way][1]))
                     for k in range(width)]
            rounds.append([tree for tree, _ in found])
            scores[way] = scores[way] + ways[way][0] * np.column_stack([tree.value[ends, 0] for tree, ends in found])
        return rounds

    all_borders = tables.borders
    made: dict[tuple, list] = {(g, way): [] for g in tables.counts for way in range(len(ways))}
    made |= {(g, way): rounds for g, way, rounds in tables.in_tasks(len(ways), train)}
    large = [g for g in tables.counts if g not in tables.small]
    states = _States(tables.blocks, lambda b: [np.tile(start[b.group], (len(b.y), 1)) for _ in ways])
    for turn in range(max(lengths) if large else 0):
        going = [way for way in range(len(ways)) if turn < lengths[way]]
        groups = {number(g, way, k): g for g in large for way in going for k in range(width)}
        trees = grow_trees(states.items, groups, tables.borders, tables.counts, stats,
                           {t: Growth(ways[t // width % len(ways)][1]) for t in groups}, dict.fromkeys(groups, seed), lambda item: item[0])
        for g in large:
            for way in going:
                made[g, way].append([trees[number(g, way, k)] for k in range(width)])
        latest = {(g, way): made[g, way][-1] for g in large for way in going}

        def update(block: Block, scores: list, latest=latest) -> list:
            return [s + ways[way][0] * np.column_stack([t.value[t.nodes(block.x), 0] for t in latest[block.group, way]])
                    if (block.group, way) in latest else s for way, s in enumerate(scores)]
        states.change(update)
    states.close()
    return {g: [Boosted(start[g], q["learning_rate"], made[g, ways.index((q["learning_rate"], q["max_depth"]))][:q["n_estimators"]], classes)
                for q in grid] for g in tables.counts}


@dataclass
class Reweighted:
    """Trees with weights: the class with most weight, or the weighted median of the predictions."""

    trees: list[Tree]
    weights: list[float]
    classes: int

    def predict(self, x: np.ndarray) -> np.ndarray:
        values = [t.value[t.nodes(x)] for t in self.trees]
        if self.classes:
            return sum(w * np.eye(self.classes)[v.argmax(1)] for w, v in zip(self.weights, values)).argmax(1).astype(float)
        found = np.column_stack([v[:, 0] for v in values])
        order = found.argsort(1)
        passed = np.asarray(self.weights)[order].cumsum(1)
        middle = (passed >= passed[:, -1:] / 2).argmax(1)
        return found[np.arange(len(x)), order[np.arange(len(x)), middle]]


def fit_reweighted(tables: Tables, grid: list[dict], seed: int = 42) -> dict[int, list[Reweighted]]:
    """AdaBoost: each round fits a tree to rows weighed up where earlier ones were wrong (SAMME with
    stumps for classes, R2 with linear loss and trees of depth 3 for numbers).  Grid: n_estimators."""
    classes, rounds = tables.classes, max(q["n_estimators"] for q in grid)
    growth = Growth(1 if classes else 3, 0)

    def stats(item, _: int) -> np.ndarray:
        block, weight = item
        return np.column_stack([weight, weight, weight[:, None] * _targets(block.y, classes)])

    def losses(block: Block, tree: Tree) -> np.ndarray:
        value = tree.value[tree.nodes(block.x)]
        return (value.argmax(1) != block.y).astype(float) if classes else np.abs(block.y - value[:, 0])

    def judged(loss: float, first: bool) -> tuple[float | None, bool]:
        """Weight of a tree (None: it is left out) and whether boosting goes on."""
        limit = 1 - 1 / classes if classes else 0.5
        if loss <= 0 or loss >= limit:
            return (1.0 if first or loss <= 0 else None), False
        return math.log((1 - loss) / loss) + (math.log(classes - 1) if classes > 2 else 0.0), True

    def reweighed(weight: np.ndarray, lost: np.ndarray, power: float, most: float, total: float) -> np.ndarray:
        # for numbers, rows with a small loss weigh less; for classes, missed rows weigh more
        return weight * np.exp(power * (lost / most - (0 if classes else 1))) / total

    def train(_: int, block: Block, bins: np.ndarray) -> tuple[list[Tree], list[float]]:
        weight, trees, weights = np.ones(len(block.y)), [], []
        for _ in range(rounds):
            tree = finish_branch(Tree.root(seed), bins, stats((block, weight), 0), all_borders[block.group], growth)
            lost = losses(block, tree)
            most = lost.max() or 1.0
            power, on = judged(float((lost * weight).sum() / most / weight.sum()), not trees)
            if power is not None:
                trees.append(tree)
                weights.append(power)
            if not on:
                break
            weight = reweighed(weight, lost, power, most, 1.0)
            weight *= len(weight) / weight.sum()
        return trees, weights

    all_borders = tables.borders
    made = {g: found for g, _, found in tables.in_tasks(1, train)}
    going = {g for g in tables.counts if g not in tables.small}
    made |= {g: ([], []) for g in going}
    states = _States(tables.blocks, lambda b: np.ones(len(b.y)))
    for _ in range(rounds if going else 0):
        trees = grow_trees(states.items, {g: g for g in going}, tables.borders, tables.counts, stats,
                           dict.fromkeys(going, growth), dict.fromkeys(going, seed), lambda item: item[0])

        def measure(item, trees=trees):
            lost = losses(item[0], trees[item[0].group])
            return item[0].group, (lost.max(), (lost * item[1]).sum(), item[1].sum())
        found = states.items.filter(lambda item, trees=trees: item[0].group in trees).map(measure).reduceByKey(
            lambda a, b: (max(a[0], b[0]), a[1] + b[1], a[2] + b[2])).collect()
        factors = {}
        for g, (most, lost, weight) in found:
            most = most or 1.0
            power, on = judged(float(lost / most / weight), not made[g][0])
            if power is not None:
                made[g][0].append(trees[g])
                made[g][1].append(power)
            if on:
                # keeps the weights near one on average
                factors[g] = (trees[g], power, most, weight / tables.counts[g])
        going = set(factors)
        if not going:
            break

        def update(block: Block, weight: np.ndarray, factors=factors) -> np.ndarray:
            if block.group not in factors:
                return weight
            tree, power, most, total = factors[block.group]
            return reweighed(weight, losses(block, tree), power, most, total)
        states.change(update)
    states.close()
    return {g: [Reweighted(made[g][0][:q["n_estimators"]], made[g][1][:q["n_estimators"]], classes) for q in grid] for g in made}
