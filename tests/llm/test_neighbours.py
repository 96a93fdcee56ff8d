import numpy as np
from pyspark.sql import functions as F

from claimflow.llm.neighbours import hadamard, nearest


def exact(vectors, k):
    ids = np.array(sorted(vectors))
    held = np.array([vectors[i] for i in ids], np.float32).astype(float)
    out = {}
    for i in ids[ids % 20 == 0]:
        scores = held @ np.array(vectors[i], np.float32).astype(float)
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
        out[int(i)] = [int(ids[j]) for j in order]
    return out


def test_transform_keeps_lengths():
    x = np.random.default_rng(1).normal(size=(5, 16))
    assert np.allclose(np.linalg.norm(hadamard(x), axis=1), np.linalg.norm(x, axis=1)) and np.allclose(hadamard(hadamard(x)), x)


def test_recall_and_scores(spark):
    draw = np.random.default_rng(3)
    for scale in (0, 1):
        held = draw.normal(size=(3000, 64))
        held *= (1 + scale * draw.random((3000, 1))) / np.linalg.norm(held, axis=1, keepdims=True)
        held[100:400] = held[100]
        vectors = {i: v.tolist() for i, v in enumerate(held)}
        table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")
        got = nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").toPandas()
        want = exact(vectors, 20)
        found = got.groupby("query_id")["vec_id"].apply(list).to_dict()
        assert set(found) == set(want)
        assert np.mean([len(set(found[i]) & set(want[i])) / 20 for i in want]) > 0.9
        assert (got.groupby("query_id")["rank"].apply(list).map(lambda r: r == list(range(1, len(r) + 1)))).all()
        assert found[120] == [i for i in range(100, 121) if i != 120]


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, None), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [1.0]), (None, [1.0, 1.0]), (20, [0.5, 0.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as id", "2 as v")
    got = nearest(table, F.col("vec_id") % 20 == 0, probed=1.0).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 1.0), (0, 2, 20, 0.5), (20, 1, 0, 0.5), (20, 2, 1, 0.5)]
    assert nearest(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_every_query_finds_enough(spark):
    draw = np.random.default_rng(5)
    crowd = draw.normal(size=(1000, 64)) * 0.02
    crowd[:, 0] += 1
    crowd[:100:20] *= -1
    for held in (draw.normal(size=(15, 64)), crowd):
        vectors = {i: v.tolist() for i, v in enumerate(held / np.linalg.norm(held, axis=1, keepdims=True))}
        table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")
        found = nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").toPandas().groupby("query_id")["vec_id"].apply(list).to_dict()
        want = exact(vectors, 20)
        assert {i: len(ids) for i, ids in found.items()} == {i: len(ids) for i, ids in want.items()}
        assert all(found[i] == want[i] for i in want if i < 100)
