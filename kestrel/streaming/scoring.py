"""Saved models applied to streams."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from kestrel.plans.doc_models import saved_text_classifier
from kestrel.session import run_dir
from kestrel.streaming.runner import all_batches, batch_writer, run, table_stream

SCORE_SCHEMA = "doc_id bigint, prediction double, probability double"


def document_scores(docs: DataFrame, model_path: str) -> DataFrame:
    """Class and probability of class 1 for documents with a text, whether they are a table or a stream."""
    scored = PipelineModel.load(model_path).transform(docs.where("text IS NOT NULL").select("doc_id", "text"))
    return scored.select("doc_id", "prediction", vector_to_array("probability")[1].alias("probability"))


def scoring_job(spark, tables_dir, model_path, out, checkpoint, files_per_trigger=1) -> DataFrame:
    """Scores documents as they arrive.  The model is loaded once and never changes while the stream runs.

    Spark replays an unfinished batch with the same documents, which overwrites its folder: every document is scored once.
    """
    scores = document_scores(table_stream(spark, tables_dir, "documents", files_per_trigger), model_path)
    run(scores.writeStream.foreachBatch(batch_writer(out)), checkpoint)
    return all_batches(spark, out, SCORE_SCHEMA)


def document_stream_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "document_scores")
    return scoring_job(spark, tables_dir, saved_text_classifier(spark, tables_dir), f"{base}/scores", f"{base}/checkpoint")
