"""Evaluation of scored tables: threshold curves, areas under curves, confusion-based metrics.

Curves aggregate to one row per distinct score first; cumulative sums then run over that small table, so
the raw scored rows are read once and never sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ratio(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def binary_curves(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """tp, fp, precision, recall, fpr, F1 and F0.5 at every distinct score used as a threshold (score >= t)."""
    per_score = df.groupBy(F.col(score).alias("threshold")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).alias("neg"),
    )
    down = Window.orderBy(F.desc("threshold")).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    c = per_score.select(
        "threshold",
        F.sum("pos").over(down).alias("tp"),
        F.sum("neg").over(down).alias("fp"),
        F.sum("pos").over(everything).alias("P"),
        F.sum("neg").over(everything).alias("N"),
    )
    p = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _ratio(F.col("tp"), F.col("P"))

    def fbeta(beta2: float) -> Column:
        return _ratio((1 + beta2) * p * r, beta2 * p + r)

    return c.select(
        F.col("threshold").cast("double").alias("threshold"),
        F.col("tp").cast("bigint").alias("tp"),
        F.col("fp").cast("bigint").alias("fp"),
        p.alias("precision"),
        r.alias("recall"),
        _ratio(F.col("fp"), F.col("N")).alias("fpr"),
        fbeta(1.0).alias("f1"),
        fbeta(0.25).alias("f05"),
    )


def areas_under_curves(curve: DataFrame) -> DataFrame:
    """Trapezoid areas under ROC (from (0,0) to (1,1)) and PR (starting at recall 0 with the first precision)."""
    w = Window.orderBy(F.desc("threshold"))
    pts = curve.select(
        "threshold",
        "fpr",
        "recall",
        "precision",
        F.lag("fpr", 1, 0.0).over(w).alias("fpr0"),
        F.lag("recall", 1, 0.0).over(w).alias("rec0"),
        F.coalesce(F.lag("precision", 1).over(w), F.first("precision").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("prec0"),
        F.row_number().over(w).alias("i"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("k"),
    )
    roc_seg = (F.col("fpr") - F.col("fpr0")) * (F.col("recall") + F.col("rec0")) / 2
    pr_seg = (F.col("recall") - F.col("rec0")) * (F.col("precision") + F.col("prec0")) / 2
    last = F.when(F.col("i") == F.col("k"), (1 - F.col("fpr")) * (1 + F.col("recall")) / 2).otherwise(0.0)
    return pts.agg(F.sum(roc_seg + last).alias("roc_auc"), F.sum(pr_seg).alias("pr_auc"))


def best_threshold(curve: DataFrame) -> DataFrame:
    """The threshold of highest F1, the highest threshold among ties."""
    best = curve.agg(F.max_by(F.struct("threshold", "f1"), F.struct("f1", "threshold")).alias("b"))
    return best.select("b.threshold", "b.f1")


def multiclass_metrics(df: DataFrame, prediction: str, label: str, classes: list[str]) -> DataFrame:
    """Confusion counts ('a/p'), per-class precision, recall, fpr and F1, accuracy and weighted averages."""
    cells = df.groupBy(F.col(label).cast("string").alias("a"), F.col(prediction).cast("string").alias("p")).agg(
        F.count(F.lit(1)).alias("n")
    )
    aggs = [F.sum("n").alias("total")]
    for a in classes:
        for p in classes:
            aggs.append(F.sum(F.when((F.col("a") == a) & (F.col("p") == p), F.col("n")).otherwise(0)).alias(f"c_{a}_{p}"))
    m = cells.agg(*aggs)
    out = []
    for a in classes:
        for p in classes:
            out.append(F.struct(F.lit("count").alias("metric"), F.lit(f"{a}/{p}").alias("class"), F.col(f"c_{a}_{p}").cast("double").alias("value")))
    total = F.col("total")
    w_p, w_r, w_f = F.lit(0.0), F.lit(0.0), F.lit(0.0)
    correct = F.lit(0)
    for c in classes:
        tp = F.col(f"c_{c}_{c}")
        actual = sum((F.col(f"c_{c}_{p}") for p in classes), F.lit(0))
        predicted = sum((F.col(f"c_{a}_{c}") for a in classes), F.lit(0))
        fp = predicted - tp
        neg = total - actual
        prec = _ratio(tp, predicted)
        rec = _ratio(tp, actual)
        f1 = _ratio(2 * prec * rec, prec + rec)
        share = _ratio(actual, total)
        w_p, w_r, w_f = w_p + share * prec, w_r + share * rec, w_f + share * f1
        correct = correct + tp
        for name, v in [("precision", prec), ("recall", rec), ("fpr", _ratio(fp, neg)), ("f1", f1)]:
            out.append(F.struct(F.lit(name).alias("metric"), F.lit(c).alias("class"), v.cast("double").alias("value")))
    for name, v in [("accuracy", _ratio(correct, total)), ("weighted_precision", w_p), ("weighted_recall", w_r), ("weighted_f1", w_f)]:
        out.append(F.struct(F.lit(name).alias("metric"), F.lit("all").alias("class"), v.cast("double").alias("value")))
    return m.select(F.explode(F.array(*out)).alias("s")).select("s.*")
