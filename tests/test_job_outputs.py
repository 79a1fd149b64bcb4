"""What registered jobs write and report beside the rows they return."""

import csv
import glob
import os

import numpy as np
import pytest

from kestrel.plans import pricing, recommend, vectors, visits
from kestrel.session import shared_dir
from tests.oracle import duck


def newest(spark, name):
    return max(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/{name}-*"), key=os.path.getmtime)


def test_clusterings(report_of, spark, sf):
    points = vectors.points(spark, sf).select("vec_id", "x").toPandas().set_index("vec_id")
    for job, name in ((vectors.kmeans_embeddings, "kmeans"), (vectors.bisecting_kmeans_embeddings, "bisecting_kmeans")):
        out, report = report_of(job, name)
        x, centres = np.stack(points.x.loc[out.vec_id]), np.array(report["centres"])
        assert ((x - centres[out.cluster]) ** 2).sum() <= report["cost"] * (1 + 1e-6)


def test_components(report_of, spark, sf):
    x = np.stack(vectors.points(spark, sf).select("x").toPandas().x)
    _, report = report_of(vectors.pca_embeddings, "pca")
    spread = np.linalg.eigvalsh(np.cov(x.T))[::-1]
    assert report["explained_variance"] == pytest.approx((spread / spread.sum())[:3].tolist())
    out, report = report_of(vectors.svd_embeddings, "svd")
    assert np.allclose(np.linalg.norm(x @ np.array(report["right_singular_vectors"]).T, axis=0), out.sort_values("index").singular_value)


def test_price_models(report_of, spark, sf):
    houses = duck(sf, "SELECT * FROM houses WHERE bathrooms IS NOT NULL")
    out, report = report_of(pricing.house_price_linear_regression, "house_price_linear")
    terms = out.set_index("term").coefficient
    errors = houses.price - terms["intercept"] - houses[pricing.FEATURES] @ terms[pricing.FEATURES]
    assert report["rmse"] == pytest.approx((errors**2).mean() ** 0.5)
    assert report["r2"] == pytest.approx(1 - (errors**2).sum() / ((houses.price - houses.price.mean()) ** 2).sum())
    assert [report["residual_quartiles"][0], report["residual_quartiles"][-1]] == pytest.approx([errors.min(), errors.max()])
    _, report = report_of(pricing.house_price_glm, "house_price_glm")
    assert report["null_deviance"] == pytest.approx(((houses.price - houses.price.mean()) ** 2).sum()) and report["deviance"] < report["null_deviance"]
    _, report = report_of(pricing.train_validation_split_houses, "price_penalties")
    assert len(report["rmse"]) == 12 and report["chosen"] == report["settings"][int(np.argmin(report["rmse"]))]


def test_factorisations(report_of):
    for job, name, actual in ((recommend.als_ratings_rmse, "als_ratings", "rating"), (recommend.als_implicit_ratings, "als_implicit", "actual")):
        out, report = report_of(job, name)
        assert report["rmse"] == pytest.approx(((out[actual] - out.prediction) ** 2).mean() ** 0.5, rel=1e-4)


def test_urls_of_unknown_users_count(spark, tmp_path):
    from datetime import datetime

    day = [datetime(2025, 11, d) for d in (3, 10)]  # made-up views: one user changes page, nobody known sees the third
    rows = [(1, day[0], day[0], "/a", 200, 1, 7), (2, day[1], day[1], "/b", 200, 1, 7), (3, day[1], day[1], "/c", 200, 1, None)]
    spark.createDataFrame(rows, "visit_id long, event_time timestamp, ingest_time timestamp, url string, status int, zip_code int, user_id long").write.parquet(str(tmp_path / "page_visits.parquet"))
    found = {r.metric: r.value for r in visits.multilabel_url_metrics(spark, str(tmp_path)).collect()}
    assert found["hamming_loss"] == pytest.approx(2 / 3)
