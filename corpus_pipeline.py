"""From raw documents to a weighted training mix, in five stages.

Each stage is a function (spark, docs, tables_dir) -> DataFrame over all documents that the stage before it kept.
``run`` writes every stage's result as Parquet below the shared work folder and goes on from there, so a failure
costs one stage at most.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import contamination, language, mixing, near_duplicates, repeats
from kestrel.llm.rows import pack, unpack
from kestrel.session import run_dir
from kestrel.sources.tables import read_table

#: Posterior probability from which a predicted language is trusted more than the stated one.
CLEAR = 0.99


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose language can't be told, such as those without a letter, and states the language of the rest.

    A clear prediction replaces the stated language; others only fill in missing ones.
    """
    languages = language.learn_languages(docs.select("doc_id", "text", "lang"), "text", "lang")
    told = pack(docs, lang=F.col("lang"), told=language.identify_language(spark, F.col("text"), languages))
    stated = F.when(F.col("told.score") >= CLEAR, F.col("told.lang")).otherwise(F.coalesce("lang", "told.lang"))
    return unpack(told.where(F.col("told.lang") != language.UNKNOWN), docs.columns, lang=stated).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near-identical ones."""
    return near_duplicates.without_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes passages of over 50 words that occur more than once out of the texts; every document stays."""
    shorter = repeats.without_repeated_passages(docs, words=51)
    return shorter.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more consists of benchmark passages."""
    rows = pack(docs, text=F.col("text"))
    found = contamination.find_passages(rows, read_table(spark, tables_dir, "benchmark"))
    return unpack(found.where(~contamination.is_contaminated()), docs.columns)


def weighted_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that a mix of 150% of the words left uses, with the number of words it takes of each."""
    mixed = mixing.mix_sources(docs, mixing.cycled_weights(docs, "source", (3, 1, 2)), mixing.word_count(F.col("text")), F.xxhash64("doc_id", "text"))
    return mixed.where("taken > 0")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeated_passages),
    ("benchmarks", without_benchmarks),
    ("mix", weighted_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; the result of the last."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
