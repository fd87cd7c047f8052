"""Trees grown in passes against a plain search over all splits; quality of the ensembles."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabweave.models import ensembles, trees
from tabweave.models.rows import blocks_of, fold_scores


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows: a step function of two features, one feature without use, and three classes."""
    frame = spark.range(0, 900, 1, 6).select((F.col("id") * 37 % 100 / 10).alias("a"), (F.col("id") * 91 % 53 / 5).alias("b"), F.rand(3).alias("c"))
    number = F.when(F.col("a") > 4, F.col("b") * 2).otherwise(F.col("a") - F.col("b"))
    return frame.withColumn("number", number).withColumn("kind", F.when(number > 8, 2.0).when(number > 0, 1.0).otherwise(0.0)).persist()


def _plain_tree(x, y, depth):
    """Squared errors of the best tree that a greedy search over all borders finds."""
    if depth == 0 or len(y) < 2:
        return ((y - y.mean()) ** 2).sum()
    best = (((y - y.mean()) ** 2).sum() - 1e-9, None)
    for f in range(x.shape[1]):
        for t in np.unique(x[:, f])[:-1]:
            left = x[:, f] <= t
            error = sum(((y[s] - y[s].mean()) ** 2).sum() for s in (left, ~left))
            if error < best[0] - 1e-9:
                best = (error, left)
    return best[0] if best[1] is None else sum(_plain_tree(x[s], y[s], depth - 1) for s in (best[1], ~best[1]))


@pytest.mark.parametrize("branch_rows", [50, 1 << 14])
def test_one_tree_equals_a_plain_search(rows, monkeypatch, branch_rows):
    monkeypatch.setattr(trees, "BRANCH_ROWS", branch_rows)
    few = rows.where("a * 10 % 4 = 0").withColumn("label", F.col("number"))
    data = np.array(few.select("a", "b", "number").collect())
    tables = ensembles.Tables(blocks_of([(few, ["a", "b"])]), 0)
    model = ensembles.fit_forests(tables, [{"max_depth": 3}], "single")[0][0]
    error = ((model.predict(data[:, :2]) - data[:, 2]) ** 2).sum()
    assert error == pytest.approx(_plain_tree(data[:, :2], data[:, 2], 3), rel=1e-4)


FITS = {"single": lambda t, g: ensembles.fit_forests(t, g, "single"), "bagged": lambda t, g: ensembles.fit_forests(t, g, "bagged"),
        "extra": lambda t, g: ensembles.fit_forests(t, g, "extra"), "boosted": ensembles.fit_boosted, "reweighted": ensembles.fit_reweighted}


@pytest.mark.parametrize("label, classes", [("number", 0), ("kind", 3)])
@pytest.mark.parametrize("name", ["boosted", "reweighted"])
def test_boosting_in_passes_equals_boosting_in_a_task(rows, monkeypatch, name, label, classes):
    blocks = blocks_of([(rows.withColumn("label", F.col(label)), ["a", "b", "c"])])
    x = np.random.default_rng(1).uniform(0, 10, (300, 3))
    found = []
    for branch_rows in (1 << 14, 200):
        monkeypatch.setattr(trees, "BRANCH_ROWS", branch_rows)
        model = FITS[name](ensembles.Tables(blocks, classes), [{"n_estimators": 5, "max_depth": 2, "learning_rate": 0.3}])[0][0]
        found.append(model.predict(x))
    assert np.isclose(*found, rtol=1e-3).mean() > 0.98


@pytest.mark.parametrize("label, classes", [("number", 0), ("kind", 3)])
@pytest.mark.parametrize("name", FITS)
def test_ensembles_learn_and_longer_ones_include_shorter(rows, name, label, classes):
    data = rows.withColumn("label", F.col(label))
    odd = F.col("a") * 10 % 3 == 0
    blocks, valid = (blocks_of([(data.where(w), ["a", "b", "c"]) for w in which]) for which in ((odd, ~odd), (~odd, odd)))
    grid = [{"n_estimators": n, "max_depth": d, "learning_rate": 0.2} for n in (4, 30) for d in (2, 4)]
    models = FITS[name](ensembles.Tables(blocks, classes), grid)
    scores = fold_scores(valid, models, classes)
    alone = fold_scores(valid, FITS[name](ensembles.Tables(blocks, classes), grid[:1]), classes)
    assert scores[0] == pytest.approx(alone[0], abs=1e-9) and max(scores) > (0.5 if name == "reweighted" else 0.8)


@pytest.mark.parametrize("kind, label, classes", [("single", "number", 0), ("extra", "number", 0), ("bagged", "kind", 3)])
def test_predictions_without_a_whole_forest_equal_those_of_one(rows, monkeypatch, kind, label, classes):
    monkeypatch.setattr(trees, "BRANCH_ROWS", 100)
    train, features = rows.withColumn("label", F.col(label)), ["a", "b", "c"]
    asked = rows.select(F.floor(F.col("a")).alias("id"), (F.col("a") + 0.3).alias("a"), "b", "c")
    asked = asked.union(asked.limit(5))  # rows may repeat
    count = 1 if kind == "single" else 7
    forest = ensembles.fit_forests(ensembles.Tables(blocks_of([(train, features)]), classes), [{"n_estimators": count}], kind)[0][0]
    found = ensembles.forest_predictions(train, asked, features, classes, kind, count).collect()
    data = np.array(asked.collect(), float)
    expected = sorted(zip(data[:, 0], forest.predict(data[:, 1:])))
    assert np.allclose(sorted((r["id"], r["prediction"]) for r in found), expected)


@pytest.mark.parametrize("random", [False, True])
def test_splits_from_rows_equal_those_from_histograms(random):
    rng = np.random.default_rng(5)
    borders = [np.sort(rng.uniform(0, 9, n)) for n in (63, 20, 0, 40)]
    bins = np.column_stack([rng.integers(0, len(b) + 1, 400) for b in borders]).astype(np.uint8)
    stats = np.column_stack([np.ones(400), np.ones(400), rng.integers(-50, 50, 400)])  # whole numbers: equal gains are exactly equal
    at, paths = rng.permutation(np.arange(400) % 90), rng.integers(1, 1 << 60, 90).astype(np.uint64)
    growth = trees.Growth(tried=3, random=random)
    tried = trees._tried(paths, 4, growth)
    plain = trees._splits(trees._histogram(bins, stats, at, tried), tried, paths, borders, growth)
    for a, b in zip(plain, trees._row_splits(bins, stats, at, tried, paths, borders, growth)):
        assert np.allclose(a, b)


def test_shallow_trees_are_grown_without_dealing_out_rows(rows, monkeypatch):
    def dealt(*_):
        raise AssertionError("rows were dealt out")
    monkeypatch.setattr(trees, "branch_of", dealt)
    monkeypatch.setattr(trees, "BRANCH_ROWS", 300)
    tables = ensembles.Tables(blocks_of([(rows.withColumn("label", F.col("number")), ["a", "b", "c"])]), 0)
    tree = ensembles.fit_forests(tables, [{"max_depth": 3}], "single")[0][0].trees[0]
    leaves = tree.feature < 0
    assert leaves.sum() == 8 and tree.rows[leaves].sum() == 900


@pytest.mark.parametrize("kind, label, classes", [("single", "number", 0), ("extra", "number", 0), ("bagged", "kind", 3)])
def test_folds_scored_where_trees_grow_equal_those_of_whole_forests(rows, monkeypatch, kind, label, classes):
    monkeypatch.setattr(ensembles, "TASK_TREES", 3)
    data, odd = rows.withColumn("label", F.col(label)), F.col("a") * 10 % 3 == 0
    train, valid = (blocks_of([(data.where(w), ["a", "b", "c"]) for w in which]) for which in ((odd, ~odd), (~odd, odd)))
    tables = ensembles.Tables(train, classes)
    grid = [{"n_estimators": 1 if kind == "single" else n, "max_depth": d, "min_samples_split": s} for n in (4, 7) for d, s in ((None, 2), (3, 5))]
    expected = fold_scores(valid, ensembles.fit_forests(tables, grid, kind), classes)
    assert ensembles.forest_fold_scores(tables, valid, grid, kind) == pytest.approx(expected, abs=0.01)


@pytest.mark.parametrize("depth", [4, 9])
def test_a_finished_branch_knows_the_leaf_of_every_row(depth):
    rng = np.random.default_rng(2)
    x = rng.integers(0, 20, (500, 3)).astype(float)
    borders = [np.arange(19) + 0.5] * 3
    stats = np.column_stack([np.ones((500, 2)), x[:, 0] * x[:, 1] + rng.random(500)])
    tree, leaves = trees.finished_rows(trees.Tree.root(1), trees.binned(x, borders), stats, borders, trees.Growth(depth))
    assert len(np.unique(leaves)) > depth and (leaves == tree.nodes(x)).all()


def test_histograms_are_never_longer_than_their_rows(monkeypatch):
    made, plain = [], trees._histogram

    def watched(bins, stats, at, tried):
        made.append((len(at), len(tried) * trees.BINS))
        return plain(bins, stats, at, tried)
    monkeypatch.setattr(trees, "_histogram", watched)
    rng = np.random.default_rng(4)
    x = rng.random((3000, 2))
    borders = [np.arange(1, 64) / 64] * 2
    stats = np.column_stack([np.ones((3000, 2)), rng.random(3000)])
    trees.finish_branch(trees.Tree.root(1), trees.binned(x, borders), stats, borders, trees.Growth(tried=1))
    assert made and all(cells <= rows for rows, cells in made)


@pytest.mark.parametrize("depth, split", [(30, 2), (5, 2), (30, 40), (4, 100), (0, 2)])
def test_ends_of_a_cut_tree_follow_from_its_leaves(depth, split):
    rng = np.random.default_rng(6)
    x = rng.integers(0, 20, (600, 3)).astype(float)
    borders = [np.arange(19) + 0.5] * 3
    tree = trees.finish_branch(trees.Tree.root(1), trees.binned(x, borders), np.column_stack([np.ones((600, 2)), rng.random(600)]), borders, trees.Growth())
    assert (tree.ends_of_cut(depth, split)[tree.nodes(x)] == tree.nodes(x, depth, split)).all()
