"""Generic operators on small rows built here, odd rows (nulls, repeats, empty text) included."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kestrel.functions import columns as C
from kestrel.operators import features as FE
from kestrel.operators import graph as G
from kestrel.operators import models as M
from kestrel.operators import relational as R
from kestrel.operators import sampling as S
from kestrel.operators import udfs as U


@pytest.fixture(scope="module")
def people(spark):
    rows = [(1, "ann", 30, "NL"), (2, "bob", None, "NL"), (3, "", 19, "DE"), (4, None, 45, "DE"), (4, None, 45, "DE"), (5, "eve", 19, None)]
    return spark.createDataFrame(rows, "id long, name string, age int, country string")


def test_filters_and_projection(people):
    assert R.filter_equal(people, "country", "NL").count() == 2
    assert R.filter_equal(people, "country", "NL", negate=True).count() == 3
    assert R.filter_range(people, "age", lo=19).count() == 3
    assert R.filter_range(people, "age", lo=19, hi=30, inclusive=True).count() == 3
    assert R.filter_present(people, ["name"]).count() == 3
    assert R.filter_text(people, "name", "a", "startswith").count() == 1
    p = R.project(people, {"who": "name", "older": F.col("age") + 1})
    assert p.columns == ["who", "older"]


def test_joins_and_prefix_joins(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k long, l string")
    right = spark.createDataFrame([(2, "x"), (4, "y")], "k long, r string")
    assert R.join_inner(left, right, "k").count() == 1
    assert R.join_left(left, right, "k").count() == 3
    assert R.join_right(left, right, "k").count() == 2
    assert sorted(r.k for r in R.join_full(left, right, ["k"]).collect()) == [1, 2, 3, 4]
    dim = spark.createDataFrame([("QX1", "North"), ("QX12", "South"), ("AB", "West")], "code string, region string")
    pcs = spark.createDataFrame([("QX12 3AB",), ("QX1 9ZZ",), ("ZZ9 1AA",), (None,), ("QX123",)], "pc string")
    got = {r.pc: r.region for r in R.shortest_prefix_join(pcs, dim, "pc", "code", "region").collect()}
    assert got["QX12 3AB"] == "North" and got["ZZ9 1AA"] == "Unknown" and got["QX123"] == "North"
    pj = R.prefix_join(pcs, dim, "pc", "code").collect()
    assert {(r.pc, r.region) for r in pj} == {("QX12 3AB", "South"), ("QX1 9ZZ", "North"), ("ZZ9 1AA", None), (None, None), ("QX123", None)}
    lk = R.lookup_join(pcs, dim, F.substring_index("pc", " ", 1), "code", "region")
    assert {r.pc: r.region for r in lk.collect()}["QX1 9ZZ"] == "North"


def test_aggregations(people):
    assert R.count_rows(people).first()[0] == 6
    assert {r.country: r["count"] for r in R.count_by(people, ["country"]).collect()} == {"NL": 2, "DE": 3, None: 1}
    cd = R.count_distinct(people, ["id"]).first()
    assert cd.rows == 6 and cd.distinct_id == 5
    a = {r.country: (r["count"], r.mean) for r in R.avg_by(people, ["country"], "age").collect()}
    assert a["NL"] == (1, 30.0)
    assert R.product(people.where("age is not null"), "age").first()[0] == 30 * 19 * 45 * 45 * 19
    h = R.bucket_histogram(people, "age", 20).collect()
    assert [(r.bucket, r["count"]) for r in h] == [(None, 1), (0, 2), (20, 1), (40, 2)]
    hr = {r.bucket: r["count"] for r in R.bucket_histogram(people, "age", 20, mode="round").collect()}
    assert hr[20] == 2 and hr[40] == 3
    cls = R.class_distribution(people.where("country is not null"), "country").collect()
    assert [(r.country, r["index"]) for r in cls] == [("DE", 0), ("NL", 1)]


def test_sorts_sets_and_samples(spark, people):
    s = R.sort_rows(people, ["age"]).collect()
    assert s[0].age is None and s[-1].age == 45
    assert R.sort_rows(people, ["age"], False).collect()[-1].age is None
    assert [r.id for r in R.top_k(people.where("age is not null"), "age", 2, "id").collect()] == [4, 4]
    a = spark.createDataFrame([("h1",), ("h2",), ("h2",)], "host string")
    b = spark.createDataFrame([("h2",), ("h3",)], "host string")
    assert [r.host for r in R.intersect(a, b, ["host"]).collect()] == ["h2"]
    assert R.union_all([a, b]).count() == 5
    big = spark.range(1000).withColumnRenamed("id", "k")
    assert S.sample_n(big, 17, seed=3).count() == 17
    assert sorted(r.k for r in S.sample_n(big, 17, seed=3).collect()) == sorted(r.k for r in S.sample_n(big.repartition(7), 17, seed=3).collect())
    parts = S.random_split(big, [0.7, 0.3], seed=1, id_cols=["k"])
    assert sum(p.count() for p in parts) == 1000 and parts[0].join(parts[1], "k").count() == 0
    strat = big.withColumn("g", F.col("k") % 2)
    with_rep = S.sample_by_key(strat, "g", {0: 0.5, 1: 0.1}, seed=5, replace=True).groupBy("g").count().collect()
    n = {r.g: r["count"] for r in with_rep}
    assert abs(n[0] - 250) < 4 * math.sqrt(250) + 1 and abs(n[1] - 50) < 4 * math.sqrt(50) + 1


def test_row_index_is_consecutive(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("v"), F.col("id"))
    got = R.with_row_index(df, ["v", "id"], partitions=6).toPandas().sort_values("row_index")
    assert list(got.row_index) == list(range(5000))
    assert list(got.v) == sorted(got.v)


def test_features(spark):
    df = spark.createDataFrame([(0, "The quick brown fox", 0.2, 1.0), (1, "a lazy dog  jumps", 0.8, 3.0)], "id int, text string, x double, y double")
    words = FE.regex_tokenize(df, "text", pattern=r"\W")
    filt = FE.remove_stop_words(words, "words", extra=["quick"])
    assert "the" not in filt.first().filtered and "quick" not in filt.first().filtered
    assert FE.ngrams(filt, "filtered").first().ngrams == ["brown fox"]
    assert FE.binarize(df, "x").select("binary").collect()[1][0] == 1.0
    assert [r.bucket for r in FE.bucketize(df, "y", [0.0, 2.0, 4.0]).collect()] == [0.0, 1.0]
    a = FE.assemble(df, ["x", "y"])
    poly = FE.polynomial_expand(a, "features", 2).first().poly
    assert len(poly) == 5
    d = FE.dct(a, "features").first().dct
    assert np.allclose(d.toArray(), [(0.2 + 1.0) / math.sqrt(2), (0.2 - 1.0) / math.sqrt(2)])
    m, idx = FE.string_index(spark.createDataFrame([("a",), ("b",), ("b",)], "c string"), "c")
    assert idx.where("c = 'b'").first().c_index == 0.0
    back = FE.index_to_string(idx, "c_index")
    assert {r.category for r in back.collect()} == {"a", "b"}
    assert FE.sql_transform(df, "SELECT id * 2 AS d FROM __THIS__").first().d == 0
    rf = FE.r_formula(spark.createDataFrame([(1.0, "u", 2.0), (0.0, "v", 3.0)], "y double, s string, z double"), "y ~ s + z")
    assert rf.first().features.size == 2


def test_graph_building_blocks(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 2.0), (1, 3, 5.0), (3, 4, 1.0)], "src long, dst long, weight double")
    vertices = spark.createDataFrame([(1, 30), (2, 40), (3, 20), (4, 50), (5, 10)], "id long, age int")
    d = {r.id: r.distance for r in G.shortest_paths(vertices, edges, 1).collect()}
    assert d == {1: 0.0, 2: 1.0, 3: 3.0, 4: 4.0, 5: float("inf")}
    kept, e = G.subgraph(vertices, edges, F.col("age") >= 20)
    assert kept.count() == 4 and e.count() == 4
    msgs = G.aggregate_messages(vertices, edges, F.col("src_age"), F.avg, where=F.col("src_age") > F.col("dst_age"))
    assert {r.id: r.msg for r in msgs.collect()} == {3: 35.0}
    hop = G.pregel(vertices.select("id", F.when(F.col("id") == 1, 0).alias("value")), edges, None,
                   F.col("src_value") + 1, F.min, lambda v, m: F.when(v.isNull(), m).otherwise(F.least(v, m)))
    assert {r.id: r.value for r in hop.collect()} == {1: 0, 2: 1, 3: 1, 4: 2, 5: None}
    pr = {r.id: r.rank for r in G.pagerank_to_tolerance(vertices.select("id"), edges.select("src", "dst"), tol=1e-9).collect()}
    assert pr[5] == pytest.approx(0.15)


def test_models_and_extension_points(spark, tmp_path):
    from pyspark.ml.linalg import Vectors

    # Made-up separable points for the test.
    rows = [(float(i % 2), Vectors.dense([1.0 if i % 2 else -1.0, (i % 5) / 10.0])) for i in range(40)]
    df = spark.createDataFrame(rows, ["label", "features"])
    zero = U.custom_classifier(max_iter=0).fit(df)
    assert {r.prediction for r in zero.transform(df).collect()} == {0.0}
    fitted = U.custom_classifier(max_iter=5).fit(df)
    acc = fitted.transform(df).where(F.col("prediction") == F.col("label")).count() / 40
    assert acc == 1.0
    again = M.save_load_model(fitted, str(tmp_path / "margins"))
    assert again.transform(df).select("prediction", "rawPrediction").collect() == fitted.transform(df).select("prediction", "rawPrediction").collect()
    lr = M.logistic_regression(df, reg=0.01)
    assert len(lr.summary.objectiveHistory) > 0
    t = U.column_transformer(shift=0.5, input_col="label", output_col="shifted")
    assert t.transform(df).first().shifted == 0.5
    t.write().overwrite().save(str(tmp_path / "t"))
    assert U.ShiftTransformer.load(str(tmp_path / "t")).getOrDefault("shift") == 0.5
    nums = spark.createDataFrame([(1, 2.0), (1, 4.0), (2, 6.0)], "k int, v double")
    sq = U.apply_scalar(nums, lambda s: s * s, ["v"], "double")
    assert [r.result for r in sq.orderBy("v").collect()] == [4.0, 16.0, 36.0]
    agg = U.aggregate_custom(
        nums, ["k"], lambda g: pd.DataFrame({"k": [g.k.iloc[0]], "s": [g.v.sum()], "n": [len(g)]}), "k int, s double, n long",
        lambda g: pd.DataFrame({"k": [g.k.iloc[0]], "mean": [g.s.sum() / g.n.sum()]}), "k int, mean double",
    )
    assert {r.k: r.mean for r in agg.collect()} == {1: 3.0, 2: 6.0}
    fm = U.flat_map_rows(nums, lambda p: p.loc[p.index.repeat(p.k)], "k int, v double")
    assert fm.count() == 4
    proj = M.matrix_project(spark.createDataFrame([([1.0, 2.0],)], "x array<double>"), "x", [[1.0, 0.0], [0.0, 2.0]])
    assert proj.first().projected == [1.0, 4.0]
    merged = M.fit_with_params(M.C.LogisticRegression(), df, [{M.C.LogisticRegression().maxIter: 1}])
    assert merged is not None


def _brute_closure(edges):
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
    out = set()
    for s in {a for a, _ in edges}:
        seen, stack = set(), list(adj.get(s, ()))
        while stack:
            v = stack.pop()
            if v not in seen:
                seen.add(v)
                stack.extend(adj.get(v, ()))
        out |= {(s, t) for t in seen}
    return out


@pytest.mark.parametrize("edges", [
    [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 4), (6, 6), (7, 1), (2, 8)],
    [(1, 2), (2, 3), (1, 3)],
    [(1, 1)],
])
def test_transitive_closure_against_brute_force(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {(r.src, r.dst) for r in G.transitive_closure(df, bucket_size=2).collect()}
    assert got == _brute_closure(edges)
