"""Model jobs: laws from their descriptions and independent NumPy checks."""

import numpy as np
import pandas as pd
import pytest

from kestrel.plans import pricing, recommend


@pytest.fixture(scope="module")
def houses(sf):
    h = pd.read_parquet(f"{sf}/houses.parquet")
    return h[h.bathrooms.notna()]


def test_linear_regression_against_lstsq(spark, sf, houses):
    X = np.column_stack([np.ones(len(houses)), houses[pricing.FEATURES].values.astype(float)])
    beta = np.linalg.lstsq(X, houses.price.values, rcond=None)[0]
    got = dict(pricing.house_price_linear_regression(spark, sf).toPandas().values)
    assert np.allclose([got[t] for t in pricing.TERMS], beta, rtol=1e-6)
    glm0 = pricing.glm_fit(spark, sf, reg=0.0)
    assert np.allclose([glm0.intercept] + list(glm0.coefficients), beta, rtol=1e-6)
    g = pricing.glm_fit(spark, sf)
    assert np.isfinite(g.summary.deviance) and np.isfinite(g.summary.aic)
    assert len(pricing.house_price_glm(spark, sf).collect()) == 4


def test_tree_models_law(spark, sf, houses):
    got = {r.model: r for r in pricing.house_price_tree_models(spark, sf).collect()}
    assert set(got) == {"tree", "forest", "boosted"}
    for r in got.values():
        assert np.isfinite(r.train_rmse) and np.isfinite(r.test_rmse) and r.train_rmse >= 0
    assert got["tree"].train_rmse <= houses.price.std() * 1.05


def pava(x, y):
    order = np.argsort(x, kind="stable")
    xs, ys = x[order], y[order]
    ux = np.unique(xs)
    means = [ys[xs == v].mean() for v in ux]
    w = [float((xs == v).sum()) for v in ux]
    blocks = [[m, c, [v]] for m, c, v in zip(means, w, ux)]
    out = []
    for b in blocks:
        out.append(b)
        while len(out) > 1 and out[-2][0] > out[-1][0]:
            m2, c2, v2 = out.pop()
            m1, c1, v1 = out.pop()
            out.append([(m1 * c1 + m2 * c2) / (c1 + c2), c1 + c2, v1 + v2])
    return {v: m for m, _, vs in out for v in vs}


def test_isotonic_against_pava(spark, sf):
    h = pd.read_parquet(f"{sf}/houses.parquet")
    want = pava(h["size"].values.astype(float), h.price.values)
    got = pricing.isotonic_price_by_size(spark, sf).toPandas()
    assert len(got) == len(want)
    for r in got.itertuples():
        assert r.fitted == pytest.approx(want[float(r.size)], rel=1e-9)


def test_isotonic_fit_gets_one_row_a_size(spark, sf, monkeypatch):
    given, fit = [], pricing.R.IsotonicRegression.fit
    monkeypatch.setattr(pricing.R.IsotonicRegression, "fit", lambda self, rows: given.append(rows.count()) or fit(self, rows))
    pricing.isotonic_price_by_size(spark, sf)
    h = pd.read_parquet(f"{sf}/houses.parquet")
    assert given == [h["size"].nunique()] and given[0] < len(h)


def test_train_validation_split(spark, sf, houses):
    model = pricing.price_penalty_search(spark, sf)
    assert len(model.validationMetrics) == 12
    out = pricing.train_validation_split_houses(spark, sf).toPandas()
    assert len(out) == len(houses) and np.isfinite(out.prediction).all()


def test_als_explicit_beats_mean_on_low_rank_ratings(spark):
    # Made-up ratings for the test: a rank-2 preference structure, rounded to the half-star scale.
    rng = np.random.default_rng(3)
    users, movies = rng.normal(size=(80, 2)), rng.normal(size=(60, 2))
    rows = []
    for u in range(80):
        for m in range(60):
            if rng.random() < 0.5:
                r = float(np.clip(np.round((3.0 + users[u] @ movies[m]) * 2) / 2, 0.5, 5.0))
                rows.append((u + 1, m + 1, r))
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating float")
    _, train, pred = recommend.explicit_factorisation(df)
    p = pred.toPandas()
    mean = train.agg({"rating": "avg"}).first()[0]
    assert recommend.rmse(pred, "rating", "prediction") < np.sqrt(((p.rating - mean) ** 2).mean())


def test_als_explicit_on_tables(spark, sf, tmp_path):
    model, _, pred = recommend.als_ratings_predictions(spark, sf)
    p = pred.toPandas()
    assert len(p) > 0 and np.isfinite(p.prediction).all() and p.prediction.between(0.5, 5.0).all()
    assert np.isfinite(recommend.rmse(pred, "rating", "prediction"))
    again = recommend.save_and_reload(model, str(tmp_path / "als"))
    test = pred.select(pred.user_id.cast("int").alias("u"), pred.movie_id.cast("int").alias("i"))
    a = model.transform(test).orderBy("u", "i").toPandas().prediction.values
    b = again.transform(test).orderBy("u", "i").toPandas().prediction.values
    assert np.allclose(a, b)


def test_recommendations_and_ranking(spark, sf):
    recs = recommend.movie_top10_recommendations(spark, sf).toPandas()
    for _, g in recs.groupby("user_id"):
        g = g.sort_values("position")
        assert list(g.position) == list(range(1, len(g) + 1)) and g.movie_id.is_unique
        assert (np.diff(g.score.values) <= 1e-6).all()
    m = dict(recommend.recommendation_ranking_metrics(spark, sf).toPandas().values)
    assert set(m) == {"precision_at_1", "precision_at_3", "precision_at_5", "mean_average_precision", "ndcg_at_1", "ndcg_at_3", "ndcg_at_5"}
    assert all(0 <= v <= 1 for v in m.values())
    imp = recommend.als_implicit_ratings(spark, sf).toPandas()
    assert imp.prediction.between(0, 1).all() and set(imp.actual) <= {0.0, 1.0}


def test_itemsets_and_rules(spark, sf):
    baskets = recommend.liked_baskets(spark, sf).toPandas()
    n = len(baskets)
    sets = [set(b) for b in baskets["items"]]
    items = recommend.movie_itemsets(spark, sf).toPandas()
    for r in items.itertuples():
        s = set(r.items)
        assert r.freq == sum(s <= b for b in sets) and r.freq >= 0.05 * n
    singles = {r.items[0]: r.freq for r in items.itertuples() if len(r.items) == 1}
    for r in recommend.movie_association_rules(spark, sf).collect():
        assert r.confidence >= 0.8
        assert r.lift == pytest.approx(r.confidence / (singles[r.consequent] / n))


def test_sequence_patterns_support(spark, sf):
    pats = recommend.url_sequence_patterns(spark, sf).toPandas()
    assert len(pats) > 0
    assert all(sum(len(s) for s in p) <= 5 for p in pats.pattern)
