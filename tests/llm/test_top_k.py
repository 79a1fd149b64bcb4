import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import top_k


def best(rows, queries, k):
    """Every pair compared."""
    out = set()
    for q, a in queries:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q)
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("rows, k", [
    ([(i, np.random.default_rng(i).integers(-300, 300, 12).tolist()) for i in range(400)], 7),
    ([(i, [1, -2]) for i in range(300)] + [(900, [5, 5]), (901, [-4, 0])], 5),
    ([(1, [3]), (2, [0]), (3, [-3])], 5),
    ([(1, []), (2, [1, 2, 3]), (3, [4]), (4, [2**30, -(2**30)])], 2),
    ([(7, [1, 1])], 3),
])
def test_equals_comparing_every_pair(spark, monkeypatch, rows, k):
    monkeypatch.setattr(top_k, "QUERY_ROWS", 40)
    vectors = spark.createDataFrame(rows, "id long, vector array<bigint>").repartition(3)
    found = top_k.nearest(vectors, vectors, k)
    assert {tuple(r) for r in found.collect()} == best(rows, rows, k)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_equal_comparing_every_pair(spark, data_root, folder):
    usable = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    rows = [(r.vec_id, [math.floor(256 * x) for x in r.embedding]) for r in spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").collect() if usable(r.embedding)]
    found = {tuple(r) for r in top_k.nearest_embeddings(spark, f"{data_root}/{folder}").collect()}
    assert found == best(rows, [r for r in rows if r[0] % 50 == 0], 5)


def test_vectors_that_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    given = spark.createDataFrame([(1, [0.5, -0.001]), (2, None), (3, [1.0, None]), (4, [nan]), (5, [-inf]), (None, [1.0])], "id long, v array<float>")
    vectors = given.select("id", top_k.quantised(F.col("v")).alias("vector"))
    assert {r.id: r.vector for r in vectors.collect()} == {1: [128, -1], 2: None, 3: None, 4: None, 5: None, None: [256]}
    assert top_k.nearest(vectors, vectors, 5).count() == 0
    assert top_k.nearest(vectors.limit(0), vectors.limit(0), 5).count() == 0
