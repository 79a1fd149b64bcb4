"""Vector operators: array and ML-vector conversions, distances, per-dimension statistics and the
hand-written learners (Lloyd k-means from fixed centres, full-batch logistic gradient descent).

Per-iteration work is one distributed aggregate (``Summarizer`` over a vector column); only model-sized
results (k × d centres, d weights) come back to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_points(df: DataFrame, col: str = "embedding") -> DataFrame:
    """Rows whose vector is present with no null element, as ``features`` (ML vector) and ``x`` (array<double>)."""
    ok = F.col(col).isNotNull() & ~F.exists(col, lambda v: v.isNull())
    x = F.col(col).cast("array<double>")
    return df.where(ok).withColumn("x", x).withColumn("features", array_to_vector(x))


def squared_distance(x: Column, c: list[float]) -> Column:
    """Squared Euclidean distance between an array column and a constant vector."""
    lit = F.array(*[F.lit(float(v)) for v in c])
    return F.aggregate(F.zip_with(x, lit, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v)


def dot(x: Column, w: list[float]) -> Column:
    lit = F.array(*[F.lit(float(v)) for v in w])
    return F.aggregate(F.zip_with(x, lit, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)


def nearest_centre(x: Column, centres: list[list[float]]) -> Column:
    """Index of the closest centre; ties go to the lower index."""
    best = F.lit(0)
    best_d = squared_distance(x, centres[0])
    for i in range(1, len(centres)):
        d = squared_distance(x, centres[i])
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return best


def lloyd_kmeans(points: DataFrame, start: list[list[float]], tol: float = 0.001, max_iter: int = 100) -> tuple[list[list[float]], int]:
    """Lloyd iterations from given centres until the summed squared movement is <= tol.

    Returns the centres and the number of iterations run.  A centre with no points keeps its place.
    """
    centres = [list(map(float, c)) for c in start]
    pts = points.select("x", "features").persist()
    it = 0
    for it in range(1, max_iter + 1):
        assigned = pts.select(nearest_centre(F.col("x"), centres).alias("c"), "features")
        means = assigned.groupBy("c").agg(Summarizer.mean(F.col("features")).alias("m")).collect()
        new = [list(c) for c in centres]
        for r in means:
            new[r.c] = list(map(float, r.m.toArray()))
        moved = float(sum(np.sum((np.array(a) - np.array(b)) ** 2) for a, b in zip(centres, new)))
        centres = new
        if moved <= tol:
            break
    pts.unpersist()
    return centres, it


def logistic_descent(points: DataFrame, dim: int, rounds: int = 5, step: float = 1.0) -> list[float]:
    """Full-batch gradient descent for a logistic model with labels ±1 and no intercept, from zero weights.

    g = Σ (1 / (1 + exp(-y w·x)) - 1) y x; w ← w - step g.  One aggregate per round.
    """
    w = [0.0] * dim
    pts = points.select("x", "y").persist()
    for _ in range(rounds):
        margin = F.col("y") * dot(F.col("x"), w)
        scale = (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)) - F.lit(1.0)) * F.col("y")
        grad = array_to_vector(F.transform("x", lambda v: v * scale))
        g = pts.agg(Summarizer.sum(grad).alias("g")).first().g.toArray()
        w = [wi - step * gi for wi, gi in zip(w, g)]
    pts.unpersist()
    return w


def to_array(col: str) -> Column:
    return vector_to_array(F.col(col)).alias(col)
