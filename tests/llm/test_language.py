import pytest
from pyspark.sql import functions as F

from kestrel.llm import language


def test_held_out_accuracy(spark, sf):
    told = language.document_languages(spark, sf).join(spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "lang"), "doc_id")
    rows = told.where("held_out and lang is not null").toPandas()
    assert len(rows) > 250
    assert (rows["lang"] == rows["lang_pred"]).mean() > 0.98
    assert rows["score"].between(0, 1).all()


@pytest.fixture(scope="module")
def known(spark):
    texts = [("aa", "kala kalo pami " * 5), ("bb", "xuzo qizu wyx " * 5), (None, "kala"), ("aa", None)]
    return language.learn_languages(spark.createDataFrame(texts, "lang string, text string"), "text", "lang")


def test_odd_texts(spark, known):
    long = "kalo " * 600_000  # over two pieces
    texts = [None, "", "123 !? \n", "Kalo", "WYX qizu", long, "kalo\n\n\n", "😀"]
    given = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    told = {r.i: r.t for r in given.select("i", language.identify_language(spark, F.col("text"), known).alias("t")).collect()}
    assert [told[i].lang for i in range(8)] == ["und", "und", "und", "aa", "bb", "aa", "aa", "und"]
    assert told[0].score == 0


def test_a_text_is_judged_by_itself(spark, known):
    reader = language.NgramReader()
    _, _, together = reader.read(["kala", "wyx"])
    _, _, alone = reader.read(["wyx"])
    assert (together[:, -alone.shape[1] :] == alone).all()


def test_nothing_learned(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    languages = language.learn_languages(empty, "text", "lang")
    assert languages == {}
    given = spark.createDataFrame([("kala",)], "text string")
    assert given.select(language.identify_language(spark, F.col("text"), languages).alias("t")).first().t.lang == "und"


def test_copies_teach_once(spark):
    rows = [("en", "the house by the river"), ("de", "das Haus am Fluss")]
    learn = lambda texts: language.learn_languages(spark.createDataFrame(texts, "lang string, text string"), "text", "lang")
    once, often = learn(rows), learn(rows * 20)
    assert once.keys() == often.keys() and all((once[k] == often[k]).all() for k in once)


def test_filtered_results_are_judged_once(spark, known, capsys):
    given = spark.createDataFrame([("kala",), ("?",)], "text string").withColumn("t", language.identify_language(spark, F.col("text"), known))
    told = given.where(F.col("t.lang") != language.UNKNOWN)
    assert [r.t.lang for r in told.collect()] == ["aa"]
    told.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
