"""Classifier evaluation over a scored event set derived from ``events``.

Each event with an integer member ``k`` (0 to 99) in its JSON ``props`` is a scored row: score k / 100 and
label 1 when k + (event_id mod 50) >= 75.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import evaluation as ev
from kestrel.sources.tables import read_table


def scored_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = read_table(spark, tables_dir, "events").select("event_id", "props")
    k_text = F.get_json_object("props", "$.k")
    k = F.when(k_text.rlike(r"^-?[0-9]+$"), k_text.try_cast("int"))
    s = e.select("event_id", k.alias("k")).where(F.col("k").between(0, 99))
    return s.select(
        "event_id",
        (F.col("k") / 100.0).alias("score"),
        F.when(F.col("k") + (F.col("event_id") % 50) >= 75, 1).otherwise(0).alias("label"),
    )


_SCORED_SQL = """(SELECT event_id, k / 100.0 AS score, CASE WHEN k + (event_id % 50) >= 75 THEN 1 ELSE 0 END AS label
  FROM (SELECT event_id, try_cast(json_extract_string(props, '$.k') AS INTEGER) AS k FROM events
        WHERE json_type(props, '$.k') IN ('UBIGINT', 'BIGINT')) WHERE k BETWEEN 0 AND 99)"""


def binary_classification_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.binary_curves(scored_events(spark, tables_dir))


BINARY_CLASSIFICATION_CURVES_SQL = f"""
WITH s AS {_SCORED_SQL},
g AS (SELECT score AS threshold, sum(label) AS pos, sum(1 - label) AS neg FROM s GROUP BY 1),
c AS (SELECT threshold, sum(pos) OVER (ORDER BY threshold DESC) AS tp, sum(neg) OVER (ORDER BY threshold DESC) AS fp,
        sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM g),
m AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS pr, CASE WHEN P > 0 THEN tp / P ELSE 0.0 END AS rc FROM c)
SELECT threshold::DOUBLE AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, pr AS precision, rc AS recall,
  CASE WHEN N > 0 THEN fp / N ELSE 0.0 END AS fpr,
  CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0.0 END AS f1,
  CASE WHEN 0.25 * pr + rc > 0 THEN 1.25 * pr * rc / (0.25 * pr + rc) ELSE 0.0 END AS f05
FROM m
"""


def binary_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.areas_under_curves(binary_classification_curves(spark, tables_dir))


BINARY_AUC_SQL = f"""
WITH c AS ({BINARY_CLASSIFICATION_CURVES_SQL}),
p AS (SELECT *, lag(fpr, 1, 0.0) OVER w AS f0, lag(recall, 1, 0.0) OVER w AS r0,
        coalesce(lag(precision) OVER w, first_value(precision) OVER w) AS p0,
        row_number() OVER w AS i, count(*) OVER () AS k FROM c WINDOW w AS (ORDER BY threshold DESC))
SELECT sum((fpr - f0) * (recall + r0) / 2 + CASE WHEN i = k THEN (1 - fpr) * (1 + recall) / 2 ELSE 0 END) AS roc_auc,
       sum((recall - r0) * (precision + p0) / 2) AS pr_auc FROM p
"""


def best_f1_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.best_threshold(binary_classification_curves(spark, tables_dir))


BEST_F1_THRESHOLD_SQL = f"""
SELECT threshold, f1 FROM ({BINARY_CLASSIFICATION_CURVES_SQL}) ORDER BY f1 DESC, threshold DESC LIMIT 1
"""


def multiclass_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = scored_events(spark, tables_dir).select("label", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("prediction"))
    return ev.multiclass_metrics(s, "prediction", "label", ["0", "1"])
