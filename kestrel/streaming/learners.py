"""Online learners on streams: k-means centres, least-squares and logistic weights updated per micro-batch.

Each micro-batch does its work with Spark aggregates (per-cluster sums, gradient sums) and stores the new
model as a small table under ``<model>/batch_id=<n>``.  The model used by batch n is the newest version
before n, so a replayed batch recomputes the same update, and a restarted query continues from the last
stored version.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.vectors import clean_points, dot, nearest_centre
from kestrel.session import run_dir
from kestrel.sources.tables import read_table
from kestrel.streaming.runner import all_batches, previous_batch, run, table_stream, write_batch

SEED = 42


def _load_vectors(spark, model_path, batch_id, default):
    prev = previous_batch(spark, model_path, batch_id)
    if prev is None:
        return default
    rows = sorted(prev.collect(), key=lambda r: r.idx)
    return [list(r.v) for r in rows], [float(r.w) for r in rows]


def _store_vectors(spark, model_path, batch_id, vectors, weights):
    df = spark.createDataFrame([(i, [float(x) for x in v], float(w)) for i, (v, w) in enumerate(zip(vectors, weights))], "idx int, v array<double>, w double")
    write_batch(df, model_path, batch_id)


def kmeans_update(centres, counts, batch: DataFrame, decay: float = 1.0):
    """One streaming k-means step: c' = (c n d + Σx) / (n d + m) per cluster; empty clusters keep their centre."""
    assigned = batch.select(nearest_centre(F.col("x"), centres).alias("c"), array_to_vector("x").alias("f"))
    sums = assigned.groupBy("c").agg(Summarizer.sum(F.col("f")).alias("s"), F.count(F.lit(1)).alias("m")).collect()
    centres = [list(c) for c in centres]
    counts = list(counts)
    for r in sums:
        n = counts[r.c] * decay
        s = r.s.toArray()
        centres[r.c] = list((np.array(centres[r.c]) * n + s) / (n + r.m))
        counts[r.c] = n + r.m
    return centres, counts


def start_centres(points: DataFrame, k: int, seed: int = SEED) -> list[list[float]]:
    """``k`` different points of the training set, chosen by a seeded hash; fewer if it has fewer."""
    drawn = points.groupBy("x").agg(F.min("vec_id").alias("vec_id")).orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id").limit(k)
    return [list(r.x) for r in drawn.collect()]


def streaming_kmeans_job(spark, tables_dir, out, model_path, checkpoint, k=10, decay=1.0, files_per_trigger=1) -> DataFrame:
    """Train on even ids, then assign odd ids, batch by batch: test points get the nearest centre stored for their batch."""
    stream = clean_points(table_stream(spark, tables_dir, "embeddings", files_per_trigger)).select("vec_id", "x")
    chosen = start_centres(clean_points(read_table(spark, tables_dir, "embeddings")).where("vec_id % 2 = 0"), k)
    start = (chosen, [0.0] * len(chosen))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        centres, counts = _load_vectors(spark, model_path, batch_id, start)
        centres, counts = kmeans_update(centres, counts, batch.where(F.col("vec_id") % 2 == 0), decay)
        _store_vectors(spark, model_path, batch_id, centres, counts)
        test = batch.where(F.col("vec_id") % 2 == 1)
        write_batch(test.select("vec_id", nearest_centre(F.col("x"), centres).alias("cluster")), out, batch_id)
        batch.unpersist()

    run(stream.writeStream.foreachBatch(per_batch), checkpoint)
    return all_batches(spark, out, "vec_id long, cluster int")


def streaming_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "streaming_kmeans")
    return streaming_kmeans_job(spark, tables_dir, f"{base}/assignments", f"{base}/centres", f"{base}/checkpoint")


def gradient_steps(batch: DataFrame, w: list[float], kind: str, step: float, iters: int) -> list[float]:
    """Full-batch gradient descent steps on one micro-batch (mean gradient).

    For least squares the gradient is (XᵀX w - Xᵀy) / n, so one aggregate of XᵀX and Xᵀy (d² + d numbers,
    partially aggregated per partition) serves every step and the steps run on that small summary.  The
    logistic gradient has no such summary, so each of its steps is one aggregate.
    """
    pts = batch.select("x", "y").persist()
    n = pts.count()
    if n == 0:
        pts.unpersist()
        return w
    if kind == "squared":
        x = F.col("x")
        outer = F.flatten(F.transform(x, lambda a: F.transform(x, lambda b: a * b)))
        xy = F.transform(x, lambda a: a * F.col("y"))
        row = pts.agg(Summarizer.sum(array_to_vector(outer)).alias("g"), Summarizer.sum(array_to_vector(xy)).alias("b")).first()
        d = len(w)
        gram, xty = row.g.toArray().reshape(d, d), row.b.toArray()
        wv = np.asarray(w, dtype=float)
        for _ in range(iters):
            wv = wv - step * (gram @ wv - xty) / n
        pts.unpersist()
        return wv.tolist()
    for _ in range(iters):
        margin = dot(F.col("x"), w)
        err = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)) - F.col("y")
        g = pts.agg(Summarizer.mean(array_to_vector(F.transform("x", lambda v: v * err))).alias("g")).first().g.toArray()
        w = [wi - step * gi for wi, gi in zip(w, g)]
    pts.unpersist()
    return w


def _online_job(spark, stream: DataFrame, test_key, train_filter, out, model_path, checkpoint, dim, kind, step, iters) -> DataFrame:
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        vecs, _ = _load_vectors(spark, model_path, batch_id, ([[0.0] * dim], [0.0]))
        w = gradient_steps(batch.where(train_filter), vecs[0], kind, step, iters)
        _store_vectors(spark, model_path, batch_id, [w], [float(batch_id)])
        write_batch(batch.where(~train_filter).select(test_key, "x", "y"), out, batch_id)
        batch.unpersist()

    run(stream.writeStream.foreachBatch(per_batch), checkpoint)
    tests = all_batches(spark, out, f"{test_key} long, x array<double>, y double")
    final = previous_batch(spark, model_path, 1 << 60)
    w = [0.0] * dim if final is None else list(final.first().v)
    return tests, w


def linear_regression_job(spark, tables_dir, out, model_path, checkpoint, step=0.5, iters=50, files_per_trigger=1) -> DataFrame:
    """Online least squares of price / 1e6 on bedrooms / 10, bathrooms / 10 and size / 10000 from zero weights.

    Even listing ids train, odd ids are scored with the weights after the last batch.
    """
    h = table_stream(spark, tables_dir, "houses", files_per_trigger).where(F.col("bathrooms").isNotNull())
    x = F.array((F.col("bedrooms") / 10.0), (F.col("bathrooms") / 10.0), (F.col("size") / 10000.0))
    s = h.select("mls", x.alias("x"), (F.col("price") / 1e6).alias("y"))
    tests, w = _online_job(spark, s, "mls", F.col("mls") % 2 == 0, out, model_path, checkpoint, 3, "squared", step, iters)
    return tests.select("mls", F.col("y").alias("target"), dot(F.col("x"), w).alias("prediction"))


def streaming_linear_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "streaming_linreg")
    return linear_regression_job(spark, tables_dir, f"{base}/test", f"{base}/weights", f"{base}/checkpoint")


def logistic_regression_job(spark, tables_dir, out, model_path, checkpoint, step=1.0, iters=10, files_per_trigger=1) -> DataFrame:
    """Online logistic classifier (target: label >= 5) trained on even ids, applied to odd ids.

    Each micro-batch takes ``iters`` full-batch gradient steps; every step is one Spark aggregate, so the
    step count is the main cost per batch.
    """
    e = clean_points(table_stream(spark, tables_dir, "embeddings", files_per_trigger)).where(F.col("label").isNotNull())
    s = e.select("vec_id", "x", F.when(F.col("label") >= 5, 1.0).otherwise(0.0).alias("y"))
    dim = len(clean_points(read_table(spark, tables_dir, "embeddings")).select("x").first().x)
    tests, w = _online_job(spark, s, "vec_id", F.col("vec_id") % 2 == 0, out, model_path, checkpoint, dim, "logistic", step, iters)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-dot(F.col("x"), w)))
    return tests.select("vec_id", F.col("y").cast("int").alias("target"), F.when(p > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def streaming_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "streaming_logreg")
    return logistic_regression_job(spark, tables_dir, f"{base}/test", f"{base}/weights", f"{base}/checkpoint")
