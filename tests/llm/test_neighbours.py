import numpy as np

from tabweave.llm.neighbours import nearest


def _table(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, score string")


def test_recall_against_comparison_with_all(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(10, 32))[rng.integers(0, 10, 3000)] + rng.normal(size=(3000, 32))).astype(np.float32)
    table = _table(spark, vectors.tolist())
    rows = nearest(table, table.where("vec_id % 50 = 0")).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    found = 0
    for query in range(0, 3000, 50):
        score = unit @ unit[query]
        score[query] = -2
        mine = sorted((r.rank, r.vec_id, r.score) for r in rows if r.query_id == query)
        assert [r[0] for r in mine] == [1, 2, 3, 4, 5] and all(abs(s - score[v]) < 1e-12 for _, v, s in mine)
        found += len({v for _, v, _ in mine} & set(np.argsort(-score)[:5].tolist()))
    assert found >= 0.9 * 300


def test_recall_beside_a_large_group_of_near_copies(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(30_000, 64))
    vectors[::3] = vectors[0] + 0.05 * rng.normal(size=(10_000, 64))
    vectors = vectors.astype(np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    table = _table(spark, vectors.tolist())
    rows = nearest(table, table.where("vec_id % 200 < 2")).toPandas()
    recall = {True: [], False: []}
    for query, mine in rows.groupby("query_id")["vec_id"]:
        score = unit @ unit[query]
        score[query] = -2
        recall[query % 3 == 0].append(len(set(mine) & set(np.argsort(-score)[:5].tolist())) / 5)
    assert len(recall[True]) + len(recall[False]) == 300
    assert np.mean(recall[True]) >= 0.9 and np.mean(recall[False]) >= 0.9, {k: np.mean(v) for k, v in recall.items()}


def test_ties_and_vectors_that_take_no_part(spark):
    vectors = [[1.0, 0.0]] * 9 + [None, [0.0, 0.0], [float("nan"), 1.0], [1.0, None], [float("inf"), 1.0], [1.0], [0.0, 2.0]]
    table = _table(spark, vectors)
    rows = nearest(table, table).collect()
    by_query = {q: [r.vec_id for r in sorted(rows, key=lambda r: r.rank) if r.query_id == q] for q in range(16)}
    assert by_query[0] == [1, 2, 3, 4, 5] and by_query[3] == [0, 1, 2, 4, 5] and by_query[8] == [0, 1, 2, 3, 4]
    assert by_query[15] == [0, 1, 2, 3, 4] and not any(by_query[q] for q in range(9, 15))
    assert nearest(table.limit(0), table).count() == 0
