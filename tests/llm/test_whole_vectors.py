"""Clusters and codes of vectors against the same rounds in plain Python."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabweave.llm.clusters import ClusterSettings, cluster_vectors, clustered_embeddings
from tabweave.llm.codes import CodeSettings, compress_vectors, compressed_embeddings, hilbert_keys, shortlist
from tabweave.session import table

NAN, INF = float("nan"), float("inf")
ODD = [None, [], [None] * 8, [NAN] * 8, [INF] + [0.0] * 7, [1.0] * 7]


def _vectors(spark, vectors):
    rows = [(i * 3 % 1009, v, None if i % 5 == 0 else i % 3, 1, 2) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, row int, cells int").repartition(5)


def _nearest(points, centres):
    distances = ((points[:, None, :] - centres[None]) ** 2).sum(2)
    return distances.argmin(1), distances.min(1)


def _rounds(points, centres, rounds):
    for _ in range(rounds):
        label, _ = _nearest(points, centres)
        centres = np.array([points[label == k].sum(0) // (label == k).sum() if (label == k).any() else c
                            for k, c in enumerate(centres)])
    return centres


def _kept(frame, width):
    rows = [r for r in frame.collect() if r.embedding is not None and len(r.embedding) == width
            and all(x is not None and np.isfinite(x) for x in r.embedding)]
    rows.sort(key=lambda r: r.vec_id)
    return rows, np.floor(np.array([r.embedding for r in rows], float) * 1024).astype(np.int64).reshape(-1, width)


def _made_up(n=400, width=8):
    rng = np.random.default_rng(6)
    vectors = (rng.normal(size=(12, width))[rng.integers(0, 12, n)] + rng.normal(size=(n, width)) / 3).astype(np.float32)
    vectors[::3] = vectors[0]  # a third of all rows are copies
    return ODD + vectors.tolist()


def _check_clusters(frame, found, settings):
    rows, points = _kept(frame, settings.width)
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"{settings.seed}:{rows[i].vec_id}".encode()).hexdigest())
    centres = _rounds(points, points[order[:settings.clusters]], settings.rounds)
    label, distance = _nearest(points, centres)
    got = sorted((r.vec_id, r.cluster, r.distance) for r in found[0].collect())
    assert found[1] == centres.tolist()
    assert got == sorted((r.vec_id, int(k), int(d)) for r, k, d in zip(rows, label, distance))


def test_clusters_equal_plain_rounds(spark):
    frame = _vectors(spark, _made_up())
    settings = ClusterSettings(width=8, clusters=7, column_blocks=3, group_rows=50)
    _check_clusters(frame, cluster_vectors(frame, settings), settings)


def test_clusters_of_few_or_no_vectors(spark):
    frame = _vectors(spark, ODD + [[0.5] * 8] * 2)
    settings = ClusterSettings(width=8)
    _check_clusters(frame, cluster_vectors(frame, settings), settings)
    members, centroids = cluster_vectors(frame.limit(0), settings)
    assert members.count() == 0 and centroids == []


def test_clusters_of_the_embeddings_table(spark, sf_dir):
    rows = clustered_embeddings(spark, sf_dir).collect()
    vectors = table(spark, sf_dir, "embeddings")
    kept, points = _kept(vectors, 64)
    order = sorted(range(len(kept)), key=lambda i: hashlib.sha256(f"3:{kept[i].vec_id}".encode()).hexdigest())
    centres = _rounds(points, points[order[:8]], 10)
    label, distance = _nearest(points, centres)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    assert sorted(map(tuple, rows)) == sorted(
        (r.vec_id, int(k), int(d), int(distance[label == k].sum()), int(distance.sum()), digests[k])
        for r, k, d in zip(kept, label, distance))


def _expected_codes(rows, points, settings):
    codes, errors, books = [""] * len(rows), np.zeros(len(rows), np.int64), []
    for columns in settings.slices(points.shape[1]):
        books.append(_rounds(points[:, columns], points[:settings.entries, columns], settings.rounds))
        entry, error = _nearest(points[:, columns], books[-1])
        codes = [c + f"{e:02x}" for c, e in zip(codes, entry)]
        errors += error
    return codes, errors, [b.tolist() for b in books]


@pytest.mark.parametrize("entries", [16, 256])
def test_codes_equal_plain_rounds(spark, entries):
    frame = _vectors(spark, _made_up())
    settings = CodeSettings(entries=entries, block_rows=20)
    rows, points = _kept(frame, 8)
    codes, errors, books = _expected_codes(rows, points, settings)
    found, got = compress_vectors(frame, "label", settings=settings)
    assert got == books
    assert sorted(tuple(r)[::2] + (r.error,) for r in found.collect()) == sorted(
        (r.vec_id, c, int(e)) for r, c, e in zip(rows, codes, errors))


def test_codes_of_few_or_no_vectors(spark):
    frame = _vectors(spark, ODD[:5] + [[0.5] * 8] * 2)
    assert {tuple(r) for r in compress_vectors(frame)[0].select("code", "error").collect()} == {("00000000", 0)}
    assert compress_vectors(frame.limit(0))[0].count() == 0


def test_codes_of_the_embeddings_table(spark, sf_dir):
    rows = compressed_embeddings(spark, sf_dir).collect()
    kept, points = _kept(table(spark, sf_dir, "embeddings"), 64)
    codes, errors, books = _expected_codes(kept, points, CodeSettings())
    labels = np.array([-1 if r.label is None else r.label for r in kept])
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    assert sorted(map(tuple, rows)) == sorted(
        (r.vec_id, c, int(e), int(errors[labels == n].sum()), digest) for r, c, e, n in zip(kept, codes, errors, labels))


def test_curve_visits_neighbours_one_after_another():
    cells = np.stack(np.meshgrid(*[np.arange(4)] * 3), -1).reshape(-1, 3)
    path = cells[sorted(range(64), key=lambda i, k=hilbert_keys(cells, 2): k[i])]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_shortlist_drops_far_entries_only():
    rng = np.random.default_rng(1)
    points, entries = rng.integers(0, 50, (30, 4)), rng.integers(0, 400, (80, 4))
    box = np.stack([points.min(0), points.max(0), points.sum(0)])
    listed = shortlist(box, points, entries)
    assert set(_nearest(points, entries)[0]) <= set(listed) and len(listed) < 40


def test_components_beyond_exact_distances_are_refused(spark):
    frame = spark.range(3).select(F.col("id").alias("vec_id"), F.array(F.lit(1e30), F.lit(0.0)).alias("embedding"))
    with pytest.raises(Exception, match="must stay within"):
        cluster_vectors(frame, ClusterSettings(width=2, column_blocks=1))
