"""Decision trees for many folds, classes and settings, grown in the same passes over the rows.

Features are cut into bins once.  In a pass every task fills histograms of its rows for all open
nodes of all trees; their sums decide the splits, so a level of any number of trees is one Spark
job.  A node with few rows isn't worth a pass: its rows are sent to one task, which finishes the
branch by the same rules.  What is drawn at random depends on the tree and the path to a node, so
a tree with a smaller depth or a larger least split size is a part of the full one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark import RDD

from tabweave.models.rows import Block, summed, uniform

BINS = 64
BRANCH_ROWS = 1 << 17  # a node with at most so many rows is finished in one task
SHALLOW = 6            # trees no deeper are grown by passes alone, as dealing out the rows costs more
BIN_SAMPLE = 20_000    # rows of a table from which the borders of bins are taken
CELLS = 1 << 21
THIN = 64              # nodes with fewer rows on average are split by sorting their rows
EQUAL = 1e-9           # gains that differ by no more than this share of them count as equal


@dataclass(frozen=True)
class Growth:
    """Greatest depth, least rows of a split, features tried in a split (None: all), and whether
    thresholds are drawn at random between a node's least and greatest value."""

    depth: int = 30
    split: int = 2
    tried: int | None = None
    random: bool = False


@dataclass
class Tree:
    """Arrays over nodes: feature (-1: leaf) and threshold (up to it: left), place of the left child
    (the right one follows), rows, value, and the hash of the path."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    rows: np.ndarray
    value: np.ndarray
    path: np.ndarray
    depth: np.ndarray = field(repr=False)

    @staticmethod
    def root(seed: int) -> "Tree":
        return Tree(np.array([-1]), np.zeros(1), np.array([-1]), np.zeros(1), np.zeros((1, 1)),
                    np.array([seed * 2 + 1], np.uint64), np.zeros(1, int))

    def nodes(self, x: np.ndarray, depth: int = 1 << 30, split: int = 0) -> np.ndarray:
        """The node in which each row ends, in a tree cut at ``depth`` and nodes below ``split`` rows."""
        at = np.zeros(len(x), int)
        going = np.arange(len(x))
        for _ in range(depth):
            going = going[(self.feature[at[going]] >= 0) & (self.rows[at[going]] >= split)]
            if not len(going):
                break
            now = at[going]
            at[going] = self.left[now] + (x[going, self.feature[now]] > self.threshold[now])
        return at

    def ends_of_cut(self, depth: int, split: int) -> np.ndarray:
        """For each node, the one that holds its rows in the tree cut as in ``nodes``."""
        end, parents = np.arange(len(self.feature)), np.flatnonzero(self.feature >= 0)
        for level in np.unique(self.depth[parents]):
            now = parents[self.depth[parents] == level]
            now = now[(end[now] != now) | (level >= depth) | (self.rows[now] < split)]
            for child in (self.left[now], self.left[now] + 1):
                end[child] = end[now]
        return end

    def of_bins(self, borders: list[np.ndarray]) -> "Tree":
        """The same tree for rows given by their bins."""
        cuts = np.zeros(len(self.feature))
        for f, b in enumerate(borders):
            cuts[self.feature == f] = np.searchsorted(b, self.threshold[self.feature == f])
        return replace(self, threshold=cuts)

    def grow(self, node: np.ndarray, feature: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Split nodes; returns the places of the left children."""
        left = len(self.feature) + 2 * np.arange(len(node))
        self.feature[node], self.threshold[node], self.left[node] = feature, threshold, left
        more = 2 * len(node)
        paths = np.repeat(self.path[node], 2) * np.uint64(0x5851F42D4C957F2D) + np.tile(np.array([1, 2], np.uint64), len(node))
        for name, new in (("feature", np.full(more, -1)), ("threshold", np.zeros(more)), ("left", np.full(more, -1)),
                          ("rows", np.zeros(more)), ("value", np.zeros((more, self.value.shape[1]))), ("path", paths),
                          ("depth", np.repeat(self.depth[node] + 1, 2))):
            setattr(self, name, np.concatenate([getattr(self, name), new]))
        return left

    def graft(self, node: int, branch: "Tree") -> None:
        """Put a branch grown elsewhere in the place of a leaf."""
        shift = len(self.feature) - 1
        place = lambda left: np.where(left > 0, left + shift, left)
        for name in ("feature", "threshold", "rows", "value", "path", "depth", "left"):
            own, new = getattr(self, name), getattr(branch, name)
            if name == "value" and own.shape[1] != new.shape[1]:
                own = np.zeros((len(own), new.shape[1]))
            new = place(new) if name == "left" else new
            own[node] = new[0]
            setattr(self, name, np.concatenate([own, new[1:]]))


def bin_borders(blocks: RDD) -> dict[int, list[np.ndarray]]:
    """Borders of the bins of every feature by group, from an even sample of ``BIN_SAMPLE`` rows."""
    counts = summed(blocks, lambda b: {b.group: len(b.y)})

    def sample(block: Block):
        return block.group, block.x[uniform(block.key, 0) * counts[block.group] < BIN_SAMPLE]
    found: dict[int, list] = {}
    for group, x in blocks.map(sample).collect():
        found.setdefault(group, []).append(x)
    borders = {}
    for group, parts in found.items():
        x = np.concatenate(parts)
        borders[group] = []
        for column in x.T:
            values = np.unique(column)
            if len(values) > BINS:
                values = np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:], method="lower"))
            borders[group].append((values[:-1] + values[1:]) / 2 if len(values) > 1 else np.zeros(0))
    return borders


def binned(x: np.ndarray, borders: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(b, c) for b, c in zip(borders, x.T)]).astype(np.uint8)


def _tried(paths: np.ndarray, features: int, growth: Growth) -> np.ndarray:
    """The features that each node tries, ascending."""
    if growth.tried is None or growth.tried >= features:
        return np.tile(np.arange(features), (len(paths), 1))
    order = np.stack([uniform(paths, f + 1) for f in range(features)], 1)
    return np.sort(np.argpartition(order, growth.tried - 1, 1)[:, :growth.tried], 1)


def _histogram(bins: np.ndarray, stats: np.ndarray, at: np.ndarray, tried: np.ndarray) -> np.ndarray:
    """Sums of ``stats`` by node, tried feature and bin; ``at`` is the row's place in ``tried``."""
    nodes, width = tried.shape
    found = np.empty((nodes, width, BINS, stats.shape[1]))
    first, columns = at * BINS, [np.ascontiguousarray(s) for s in stats.T]
    alike = np.array_equal(columns[0], columns[1])
    if (columns[0] == 1).all():
        columns[0] = None
    # one feature at a time, so that what is added up stays in the processor's cache
    for j in range(width):
        cells = first + _column(bins, at, tried, j)
        for i, column in enumerate(columns):
            found[:, j, :, i] = found[:, j, :, 0] if i == 1 and alike else np.bincount(cells, column, nodes * BINS).reshape(nodes, BINS)
    return found


def _column(bins: np.ndarray, at: np.ndarray, tried: np.ndarray, j: int) -> np.ndarray:
    """The bin of every row in the ``j``-th feature that its node tries."""
    return bins[:, j] if tried.shape[1] == bins.shape[1] else bins[np.arange(len(bins)), tried[at, j]]


def _child_histograms(bins: np.ndarray, stats: np.ndarray, at: np.ndarray, tried: np.ndarray, parents: np.ndarray | None) -> np.ndarray:
    """Histograms of pairs of children: that of the smaller one from its rows, the other by what is left of the parent's."""
    if parents is None:
        return _histogram(bins, stats, at, tried)
    sizes = np.bincount(at, minlength=len(tried)).reshape(-1, 2)
    small = sizes.argmin(1)
    rows = np.flatnonzero(small[at >> 1] == (at & 1))
    own = _histogram(bins[rows], stats[rows], at[rows] >> 1, tried[::2])
    found = np.empty((len(tried), *own.shape[1:]))
    pairs = 2 * np.arange(len(small))
    found[pairs + small], found[pairs + 1 - small] = own, parents - own
    return found


def _edges(borders: list[np.ndarray]) -> np.ndarray:
    edges = np.full((len(borders), BINS - 1), np.inf)
    for row, b in zip(edges, borders):
        row[:len(b)] = b
    return edges


def _splits(hist: np.ndarray, tried: np.ndarray, paths: np.ndarray, borders: list[np.ndarray], growth: Growth):
    """Best split of each node: (gains, features, thresholds).  The gain is the fall of the squared
    error, which for one column a class is that of the Gini impurity."""
    left = hist.cumsum(2)
    whole = left[:, :, -1:]
    left = left[:, :, :-1]
    right = whole - left
    fine = (left[..., 0] > 0) & (right[..., 0] > 0)
    gain = np.where(fine, _score(left) + _score(right) - _score(whole), -1.0)
    edges = _edges(borders)
    if growth.random:
        inside = np.where(fine, edges[tried], np.nan)
        some = fine.any(-1)
        low, high = (np.where(some, f(np.where(fine, edges[tried], e), -1), 0.0) for f, e in ((np.min, np.inf), (np.max, -np.inf)))
        draw = np.stack([uniform(paths, 1000 + j) for j in range(tried.shape[1])], 1)
        wanted = low + draw * (high - low)
        near = np.where(np.isnan(inside), np.inf, np.abs(inside - wanted[..., None])).argmin(-1)
        gain = np.where(np.arange(BINS - 1) == near[..., None], gain, -1.0)
    flat = gain.reshape(len(gain), -1)
    # of equal gains the first counts, whatever rounding says
    top = flat.max(1, keepdims=True)
    best = (flat >= top - EQUAL * np.abs(top)).argmax(1)
    feature = tried[np.arange(len(tried)), best // (BINS - 1)]
    return flat[np.arange(len(flat)), best], feature, edges[feature, best % (BINS - 1)]


def _score(sums: np.ndarray) -> np.ndarray:
    return (sums[..., 2:] ** 2).sum(-1) / np.maximum(sums[..., 1], 1e-300)


def _drawn_splits(bins: np.ndarray, stats: np.ndarray, at: np.ndarray, tried: np.ndarray, paths: np.ndarray, borders: list[np.ndarray]):
    """What ``_splits`` finds for thresholds drawn at random, from the rows themselves: only the
    sums beside one threshold a feature are needed, so small nodes cost no more than their rows."""
    # few nodes are sorted faster by short numbers
    order = np.argsort(at.astype(np.uint16) if len(tried) < 1 << 16 else at, kind="stable")
    at, bins = at[order], bins[order]
    columns = [np.ascontiguousarray(s[order]) for s in stats.T]
    starts = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    whole = np.stack([np.add.reduceat(s, starts) for s in columns], -1)
    alike = np.array_equal(columns[0], columns[1])
    edges, gain, near = _edges(borders), np.empty(tried.shape), np.zeros(tried.shape, int)
    for j in range(tried.shape[1]):
        own = np.ascontiguousarray(_column(bins, at, tried, j))
        low, high = (f.reduceat(own, starts).astype(int) for f in (np.minimum, np.maximum))
        some = high > low
        first, last = (np.where(some, edges[tried[:, j], np.minimum(e, BINS - 2)], 0.0) for e in (low, np.maximum(high - 1, 0)))
        wanted = first + uniform(paths, 1000 + j) * (last - first)
        for f in np.unique(tried[:, j]):
            b = borders[f]
            if len(b):
                here = np.flatnonzero(tried[:, j] == f)
                above = np.clip(np.searchsorted(b, wanted[here]), 0, len(b) - 1)
                below = np.maximum(above - 1, 0)
                near[here, j] = np.where(wanted[here] - b[below] <= b[above] - wanted[here], below, above)
        near[:, j] = np.clip(near[:, j], low, np.maximum(high - 1, low))
        beside = own <= near[:, j].astype(np.uint8)[at]
        sums = []
        for i, s in enumerate(columns):
            sums.append(sums[0] if i == 1 and alike else np.add.reduceat(beside * s, starts))
        left = np.stack(sums, -1)
        gain[:, j] = np.where(some, _score(left) + _score(whole - left) - _score(whole), -1.0)
    best = gain.argmax(1)
    node = np.arange(len(tried))
    feature = tried[node, best]
    return gain[node, best], feature, edges[feature, np.minimum(near[node, best], BINS - 2)]


def _thin_splits(bins: np.ndarray, stats: np.ndarray, at: np.ndarray, tried: np.ndarray, borders: list[np.ndarray]):
    """What ``_splits`` finds, from the filled cells of the histogram alone: for many small nodes."""
    nodes, edges = len(tried), _edges(borders)
    sizes = np.bincount(at, minlength=nodes)
    starts = sizes.cumsum() - sizes
    columns = [np.ascontiguousarray(s) for s in stats.T]
    alike = np.array_equal(columns[0], columns[1])
    columns = columns[alike:]
    whole = [np.bincount(at, s, nodes) for s in columns]
    before = _part_score(whole[-stats.shape[1] + 1:])
    most, feature, cut = np.full(nodes, -1.0), tried[:, 0].copy(), np.zeros(nodes, int)
    # a cell and a row in one number are sorted faster than rows by their cells
    shift = len(at).bit_length()
    numbered = (at << shift + 6) + np.arange(len(at))
    for j in range(tried.shape[1]):
        packed = np.sort(numbered + (_column(bins, at, tried, j).astype(np.int64) << shift))
        order, cells = packed & (1 << shift) - 1, packed >> shift
        node = cells >> 6
        ends = np.flatnonzero((cells[1:] != cells[:-1]) & (node[1:] == node[:-1]))
        if not len(ends):
            continue
        node, left = node[ends], []
        for s in columns:
            passed = np.append(0.0, s[order].cumsum())
            left.append(passed[ends + 1] - passed[starts[node]])
        used = slice(-stats.shape[1] + 1, None)
        gain = _part_score(left[used]) + _part_score([w[node] - part for w, part in zip(whole, left)][used]) - before[node]
        firsts = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        top = np.maximum.reduceat(gain, firsts)
        own = node[firsts]
        # of equal gains the first counts, whatever rounding says
        least = top - EQUAL * np.abs(top)
        near = np.flatnonzero(gain >= np.repeat(least, np.diff(np.append(firsts, len(node)))))
        best = near[np.searchsorted(near, firsts)]
        better = least > most[own]
        own, best = own[better], best[better]
        most[own], feature[own], cut[own] = gain[best], tried[own, j], cells[ends[best]] % BINS
    return most, feature, edges[feature, np.minimum(cut, BINS - 2)]


def _part_score(sums: list[np.ndarray]) -> np.ndarray:
    """``_score`` of a column for the weight and one for each target."""
    return sum(s * s for s in sums[1:]) / np.maximum(sums[0], 1e-300)


def _row_splits(bins: np.ndarray, stats: np.ndarray, at: np.ndarray, tried: np.ndarray, paths: np.ndarray, borders: list[np.ndarray], growth: Growth):
    """Best split of each node from all its rows, by the way that costs least."""
    if growth.random:
        return _drawn_splits(bins, stats, at, tried, paths, borders)
    if len(at) < THIN * len(tried):
        return _thin_splits(bins, stats, at, tried, borders)
    return _splits(_histogram(bins, stats, at, tried), tried, paths, borders, growth)


def finish_branch(tree: Tree, bins: np.ndarray, stats: np.ndarray, borders: list[np.ndarray], growth: Growth) -> Tree:
    """Grow a branch to its end from all its rows."""
    return finished_rows(tree, bins, stats, borders, growth)[0]


def finished_rows(tree: Tree, bins: np.ndarray, stats: np.ndarray, borders: list[np.ndarray], growth: Growth) -> tuple[Tree, np.ndarray]:
    """A branch grown to its end from all its rows, and the leaf of every row."""
    ends = np.zeros(len(bins), int)
    tree.value = np.zeros((1, stats.shape[1] - 2))
    open_nodes = np.array([0])
    # rows of open nodes, and the place of each one's node among them
    rows, at = np.arange(len(bins)), np.zeros(len(bins), int)
    # histograms are handed down while they are worth it
    handed, sums = growth.tried is None and not growth.random, None
    while len(open_nodes):
        handed = handed and len(at) >= THIN * len(open_nodes)
        total = np.stack([np.bincount(at, s, len(open_nodes)) for s in stats.T], 1)
        tree.rows[open_nodes], tree.value[open_nodes] = total[:, 0], total[:, 2:] / np.maximum(total[:, 1:2], 1e-300)
        going = (total[:, 0] >= growth.split) & (tree.depth[open_nodes] < growth.depth)
        squares = (tree.value[open_nodes] ** 2).sum(1) * total[:, 0]
        if not going.any():
            break
        if handed:
            sums = _child_histograms(bins, stats, at, np.tile(np.arange(bins.shape[1]), (len(going), 1)), sums)[going]
        open_nodes, squares = open_nodes[going], squares[going]
        if not going.all():
            kept = going[at]
            at = (np.cumsum(going) - 1)[at[kept]]
            rows, bins, stats = rows[kept], bins[kept], stats[kept]
        tried = _tried(tree.path[open_nodes], bins.shape[1], growth)
        # only histograms need room for all bins of a node
        filled = handed or not growth.random and len(at) >= THIN * len(open_nodes)
        step = max(1, CELLS // (tried.shape[1] * BINS * stats.shape[1])) if filled else len(open_nodes)
        left, feature, cut = (np.full(len(open_nodes), -1) for _ in range(3))
        for start in range(0, len(open_nodes), step):
            nodes, some = open_nodes[start:start + step], tried[start:start + step]
            if handed:
                found = _splits(sums[start:start + step], some, tree.path[nodes], borders, growth)
            elif len(nodes) == len(open_nodes):
                found = _row_splits(bins, stats, at, some, tree.path[nodes], borders, growth)
            else:
                here = np.flatnonzero((at >= start) & (at < start + step))
                found = _row_splits(bins[here], stats[here], at[here] - start, some, tree.path[nodes], borders, growth)
            gain, by, threshold = found
            good = np.flatnonzero(gain > 1e-9 * np.maximum(squares[start:start + step], 1e-12))
            if len(good):
                left[start + good] = tree.grow(nodes[good], by[good], threshold[good])
                feature[start + good] = by[good]
                for f in np.unique(by[good]):
                    # a bin's values lie above the border before it, so comparing bins compares values
                    own = good[by[good] == f]
                    cut[start + own] = np.searchsorted(borders[f], threshold[own])
        split = left >= 0
        if handed:
            sums = sums[split]
        if not split.all():
            kept = split[at]
            at, rows, bins, stats = at[kept], rows[kept], bins[kept], stats[kept]
        now = left[at] + (bins[np.arange(len(bins)), feature[at]] > cut[at])
        ends[rows] = now
        open_nodes = np.sort(np.concatenate([left[split], left[split] + 1]))
        at = now - open_nodes[0] if len(open_nodes) else now
    return tree, ends


def grow_tops(blocks: RDD, groups: dict[int, int], borders: dict[int, list[np.ndarray]], counts: dict[int, int],
              stats: Callable[[object, int], np.ndarray], growth: dict[int, Growth], seeds: dict[int, int],
              block: Callable[[object], Block] = lambda item: item) -> dict[int, Tree]:
    """The upper parts of all trees, down to nodes that one task can finish; see ``grow_trees``."""
    trees = {t: Tree.root(seeds[t]) for t in groups}
    of = {g: [t for t in groups if groups[t] == g] for g in set(groups.values())}
    open_nodes = {t: np.array([0]) for t in groups if counts[groups[t]] > BRANCH_ROWS}
    while open_nodes:
        tried = {t: _tried(trees[t].path[n], len(borders[groups[t]]), growth[t]) for t, n in open_nodes.items()}
        paths = {t: trees[t].path[n] for t, n in open_nodes.items()}

        def measure(item) -> dict:
            b, out = block(item), {}
            bins = binned(b.x, borders[b.group])
            for t in of.get(b.group, ()):
                if t in open_nodes:
                    place = np.full(len(trees[t].feature), -1)
                    place[open_nodes[t]] = np.arange(len(open_nodes[t]))
                    s, at = stats(item, t), place[trees[t].nodes(b.x)]
                    rows = np.flatnonzero((at >= 0) & (s[:, 0] > 0))
                    out[t] = _histogram(bins[rows], s[rows], at[rows], tried[t])
            return out

        def decide(t: int, hist: np.ndarray):
            # histograms stay in the tasks, only splits and sums of nodes leave them
            gain, feature, threshold = _splits(hist, tried[t], paths[t], borders[groups[t]], growth[t])
            cut = np.array([np.searchsorted(borders[groups[t]][f], c) for f, c in zip(feature, threshold)])
            own = hist[np.arange(len(hist)), (tried[t] == feature[:, None]).argmax(1)]
            return gain, feature, threshold, own.sum(1), (own * (np.arange(BINS) <= cut[:, None])[..., None]).sum(1)

        following = {}
        for t, (gain, feature, threshold, total, beside) in summed(blocks, measure, decide).items():
            nodes, tree = open_nodes[t], trees[t]
            if tree.value.shape[1] != total.shape[1] - 2:
                tree.value = np.zeros((len(tree.feature), total.shape[1] - 2))
            tree.rows[nodes], tree.value[nodes] = total[:, 0], total[:, 2:] / np.maximum(total[:, 1:2], 1e-300)
            good = (gain > 1e-9 * np.maximum((tree.value[nodes] ** 2).sum(1) * total[:, 0], 1e-12)) & (total[:, 0] >= growth[t].split)
            if good.any():
                left = tree.grow(nodes[good], feature[good], threshold[good])
                for child, sums in ((left, beside[good]), (left + 1, (total - beside)[good])):
                    tree.rows[child], tree.value[child] = sums[:, 0], sums[:, 2:] / np.maximum(sums[:, 1:2], 1e-300)
                # of deep trees, smaller nodes are finished by their rows
                least = 0 if growth[t].depth <= SHALLOW else BRANCH_ROWS
                new = np.sort(np.concatenate([left, left + 1]))
                new = new[(tree.rows[new] > least) & (tree.depth[new] < growth[t].depth)]
                if len(new):
                    following[t] = new
        open_nodes = following
    return trees


def closed_nodes(tree: Tree, growth: Growth) -> np.ndarray:
    """Which nodes of an upper part are leaves for good, or are split."""
    whole = growth.depth <= SHALLOW and len(tree.feature) > 1
    return (tree.depth >= growth.depth) & (tree.rows > 0) | (tree.rows > BRANCH_ROWS) | whole


def branch_of(tree: Tree, node: int, bins: np.ndarray, stats: np.ndarray, borders: list[np.ndarray], growth: Growth) -> Tree:
    """The branch below an open node of an upper part, from all rows of the node."""
    root = Tree.root(0)
    root.path, root.depth = tree.path[[node]], tree.depth[[node]]
    return finish_branch(root, bins, stats.astype(float), borders, growth)


def grow_trees(blocks: RDD, groups: dict[int, int], borders: dict[int, list[np.ndarray]], counts: dict[int, int],
               stats: Callable[[object, int], np.ndarray], growth: dict[int, Growth], seeds: dict[int, int],
               block: Callable[[object], Block] = lambda item: item) -> dict[int, Tree]:
    """Grow all trees at once.  ``groups`` names the group of each tree.

    ``stats(item, tree)`` gives for each row of an item of ``blocks`` its count, weight and
    weighted targets; rows of count 0 are left out.  The value of a leaf is its mean target.
    Finished trees live on the driver, as their users broadcast them.
    """
    trees = grow_tops(blocks, groups, borders, counts, stats, growth, seeds, block)
    of = {g: [t for t in groups if groups[t] == g] for g in set(groups.values())}
    closed = {t: closed_nodes(tree, growth[t]) for t, tree in trees.items()}

    def deal(item):
        b = block(item)
        bins = binned(b.x, borders[b.group])
        for t in of.get(b.group, ()):
            s = stats(item, t).astype(np.float32)
            used = np.flatnonzero(s[:, 0] > 0)
            at = trees[t].nodes(b.x)[used]
            for node in np.unique(at[~closed[t][at]]):
                rows = used[at == node]
                yield (t, int(node)), (bins[rows], s[rows])

    def finish(found):
        (t, node), parts = found
        bins, s = (np.concatenate(p) for p in zip(*parts))
        return t, node, branch_of(trees[t], node, bins, s, borders[groups[t]], growth[t])

    if all(c[t.feature < 0].all() for c, t in zip(closed.values(), trees.values())):
        return trees
    tasks = min(len(groups) * 4, max(blocks.getNumPartitions(), blocks.context.defaultParallelism))
    for t, node, branch in sorted(blocks.flatMap(deal).groupByKey(tasks).map(finish).collect(), key=lambda r: r[:2]):
        trees[t].graft(node, branch)
    return trees
