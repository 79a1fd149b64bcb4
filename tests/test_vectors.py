"""Embedding jobs against NumPy brute force and the stated laws."""

import math

import numpy as np
import pandas as pd
import pytest

from kestrel.plans import vectors as V


@pytest.fixture(scope="module")
def emb(sf):
    e = pd.read_parquet(f"{sf}/embeddings.parquet")
    e = e[e.embedding.notna()].sort_values("vec_id").reset_index(drop=True)
    X = np.stack(e.embedding.values).astype(np.float32).astype(np.float64)
    return e, X


def test_kmeans_nearest_centre(spark, sf, emb):
    e, X = emb
    model = V.kmeans_model(spark, sf)
    centres = np.array(model.clusterCenters())
    got = V.kmeans_embeddings(spark, sf).toPandas().set_index("vec_id").loc[e.vec_id]
    d = ((X[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    assert (d[np.arange(len(X)), got.cluster.values] <= d.min(1) + 1e-9).all()
    assert set(got.cluster) <= set(range(10))


def test_lloyd_against_numpy(spark, sf, emb):
    e, X = emb
    c = X[:4].copy()
    for _ in range(100):
        a = ((X[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
        new = np.array([X[a == i].mean(0) if (a == i).any() else c[i] for i in range(4)])
        moved = ((new - c) ** 2).sum()
        c = new
        if moved <= 0.001:
            break
    got = V.kmeans_lloyd_fixed_start(spark, sf).toPandas().sort_values(["centre", "dim"])
    assert np.allclose(got.value.values.reshape(4, -1), c, atol=1e-9)


def test_logistic_descent_against_numpy(spark, sf, emb):
    e, X = emb
    m = e.label.notna().values
    Xl, y = X[m], np.where(e.label[m] >= 5, 1.0, -1.0)
    w = np.zeros(X.shape[1])
    for _ in range(5):
        g = ((1 / (1 + np.exp(-y * (Xl @ w))) - 1) * y) @ Xl
        w = w - g
    got = V.logistic_gradient_descent(spark, sf).toPandas().sort_values("dim").weight.values
    assert np.allclose(got, w, rtol=1e-9, atol=1e-9)


def test_classifiers_laws(spark, sf, emb):
    e, _ = emb
    labels = set(e.label.dropna().astype(int))
    m = V.multinomial_logistic_embeddings(spark, sf).toPandas()
    assert np.allclose(m.probability.map(sum), 1.0, atol=1e-9) and all(len(p) == 10 for p in m.probability)
    t = V.tree_classifier_embeddings(spark, sf).toPandas()
    assert (t.prediction == t.label).mean() >= e.label.value_counts(normalize=True).max()
    assert set(t.prediction.astype(int)) <= labels
    f = V.forest_classifier_embeddings(spark, sf).toPandas()
    assert np.allclose(f.probability.map(sum), 1.0, atol=1e-9)
    g = V.gbt_classifier_embeddings(spark, sf).toPandas()
    assert set(g.prediction) <= {0.0, 1.0} and set(g.target) <= {0, 1}
    s = V.linear_svm_embeddings(spark, sf).toPandas()
    assert ((s.margin > 0) == (s.prediction == 1.0)).all()
    o = V.one_vs_rest_embeddings(spark, sf).toPandas()
    assert set(o.prediction.astype(int)) <= labels
    p = V.mlp_classifier_embeddings(spark, sf).toPandas()
    assert set(p.prediction.astype(int)) <= set(range(10))


def test_mixture_and_bisecting(spark, sf, emb):
    e, X = emb
    gm = V.gaussian_mixture_embeddings(spark, sf).toPandas()
    assert np.allclose(gm.probability.map(sum), 1.0, atol=1e-9)
    assert (gm.cluster == gm.probability.map(np.argmax)).all()
    model = V.bisecting_kmeans_model(spark, sf)
    centres = np.array(model.clusterCenters())
    b = V.bisecting_kmeans_embeddings(spark, sf).toPandas().set_index("vec_id").loc[e.vec_id]
    d = ((X[:, None, :] - centres[None]) ** 2).sum(-1)
    assert (d[np.arange(len(X)), b.cluster.values] <= d.min(1) + 1e-9).all()


def test_summary_correlation_scalers(spark, sf, emb):
    e, X = emb
    s = V.vector_summary_embeddings(spark, sf).toPandas().sort_values("dim")
    assert np.allclose(s["mean"], X.mean(0)) and np.allclose(s.variance, X.var(0, ddof=1))
    assert (s.nonzeros.values == (X != 0).sum(0)).all()
    c = V.embedding_correlation_matrix(spark, sf).toPandas().sort_values(["i", "j"])
    assert np.allclose(c.correlation.values.reshape(X.shape[1], -1), np.corrcoef(X.T), atol=1e-9)
    sc = V.embedding_scalers(spark, sf).toPandas().set_index("vec_id").loc[e.vec_id]
    std = X.std(0, ddof=1)
    assert np.allclose(np.stack(sc.std_scaled.values), np.where(std > 0, X / np.where(std > 0, std, 1), 0))
    mn, mx = X.min(0), X.max(0)
    assert np.allclose(np.stack(sc.minmax.values), np.where(mx > mn, (X - mn) / np.where(mx > mn, mx - mn, 1), 0.5))
    assert np.allclose(np.stack(sc.unit.values), X / np.linalg.norm(X, axis=1, keepdims=True))


def test_pca_svd(spark, sf, emb):
    e, X = emb
    cov = np.cov(X.T)
    vals, vecs = np.linalg.eigh(cov)
    comps = vecs[:, np.argsort(vals)[::-1][:3]]
    want = X @ comps
    got = np.stack(V.pca_embeddings(spark, sf).toPandas().set_index("vec_id").loc[e.vec_id].projection.values)
    for j in range(3):
        sign = np.sign(want[:, j] @ got[:, j])
        assert np.allclose(got[:, j] * sign, want[:, j], atol=1e-6)
    sv = V.svd_embeddings(spark, sf).toPandas().sort_values("index").singular_value.values
    assert np.allclose(sv, np.linalg.svd(X, compute_uv=False)[:5], rtol=1e-6)


def test_column_cosine_error_bounds(spark, sf, emb):
    _, X = emb
    n = np.linalg.norm(X, axis=0)
    exact = (X.T @ X) / np.outer(n, n)
    est = V.column_cosine_similarity(spark, sf).toPandas()
    got = {(r.i, r.j) for r in est.itertuples()}
    d = X.shape[1]
    need = {(i, j) for i in range(d) for j in range(i + 1, d) if exact[i, j] >= 0.1}
    assert need <= got
    errs = np.abs(est.similarity.values - exact[est.i.values, est.j.values])
    assert errs.mean() <= 0.05 and errs.max() <= 0.2


def test_euclidean_lsh_recall(spark, sf, emb):
    e, X = emb
    d = np.sqrt(((X[:, None] - X[None]) ** 2).sum(-1))
    ids = e.vec_id.values
    truth = {(ids[i], ids[j]) for i in range(len(X)) for j in range(len(X)) if ids[i] < ids[j] and d[i, j] <= 1.2}
    got = V.euclidean_lsh_join(spark, sf).toPandas()
    pairs = set(zip(got.id_a, got.id_b))
    assert len(pairs) == len(got) and pairs <= truth
    assert len(pairs) >= 0.5 * len(truth)
    idx = {v: i for i, v in enumerate(ids)}
    assert np.allclose(got.distance, [d[idx[a], idx[b]] for a, b in zip(got.id_a, got.id_b)], rtol=1e-9)


def test_nearest_neighbors(spark, sf, emb):
    e, X = emb
    d = np.sqrt(((X - X[0]) ** 2).sum(1))[1:]
    allowed = set(e.vec_id.values[1:][np.argsort(d)[: max(2, math.ceil(0.01 * len(d)))]])
    got = V.nearest_neighbors_lsh(spark, sf).toPandas()
    assert 0 < len(got) <= 2 and set(got.vec_id) <= allowed


def test_jaccard_recall(spark, sf):
    docs = pd.read_parquet(f"{sf}/documents.parquet")
    import re

    sets = {}
    for r in docs.itertuples():
        if r.text is None:
            continue
        w = {t for t in re.split("[ \t\r\n]+", r.text.lower()) if t}
        if w:
            sets[r.doc_id] = w
    keys = sorted(sets)
    truth = {}
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            A, B = sets[a], sets[b]
            dist = 1 - len(A & B) / len(A | B)
            if dist <= 0.6:
                truth[(a, b)] = dist
    got = V.jaccard_lsh_near_duplicates(spark, sf).toPandas()
    pairs = dict(zip(zip(got.doc_a, got.doc_b), got.distance))
    assert len(pairs) == len(got) and set(pairs) <= set(truth)
    assert len(pairs) >= 0.8 * len(truth)
    for k, v in pairs.items():
        assert v == pytest.approx(truth[k], abs=1e-12)


def test_near_pairs_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(V, "BLOCK_POINTS", 20)
    rng = np.random.default_rng(4)
    X, ids = rng.normal(size=(90, 3)), rng.permutation(90)
    hashes = np.floor(X[:, :2])
    rows = [(int(i), x.tolist(), h.tolist()) for i, x, h in zip(ids, X, hashes)] * 2  # repeated rows give no further pairs
    got = V.near_pairs(spark.createDataFrame(rows, "vec_id long, x array<double>, hashes array<double>"), 0.8).toPandas()
    d = np.sqrt(((X[:, None] - X[None]) ** 2).sum(-1))
    near = (d <= 0.8) & (hashes[:, None] == hashes[None]).any(-1)
    truth = {(ids[i], ids[j]): d[i, j] for i, j in zip(*np.nonzero(near)) if ids[i] < ids[j]}
    assert len(got) == len(truth) and {(a, b): pytest.approx(x) for a, b, x in got.itertuples(index=False)} == truth
