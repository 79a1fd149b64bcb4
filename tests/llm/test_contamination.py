import pytest
from pyspark.sql import functions as F

from kestrel.llm import contamination
from tests.llm.plain import passages, words

DOCS = [
    (1, "the cat"), (2, "a The b the, the"), (3, None), (4, ""), (5, "x " * 20), (6, "é1 b3 " * 9), (7, "... !!"),
    (8, " ".join(f"w{i}" for i in range(100))), (8, " ".join(f"w{i}" for i in range(100))), (9, " ".join(f"W{i}" for i in range(30, 42))),
]
ITEMS = [(1, "cat"), (2, "x " * 14), (3, None), (4, "É1"), (5, "b3 é1 b3"), (6, " ".join(f"w{i}" for i in range(20, 60))), (6, "the"), (7, "--")]


def found(docs, items):
    rows = contamination.find_passages(docs, items).collect()
    return {r.doc_id: (r.n_words, r.n_hit, {int(m.item) for m in r.matches}) for r in rows}


@pytest.fixture
def tables(spark):
    return spark.createDataFrame(DOCS, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")


def test_built_rows_equal_plain_search(tables):
    assert found(*tables) == passages(DOCS, ITEMS)


def test_benchmark_in_several_parts(tables, monkeypatch):
    monkeypatch.setattr(contamination, "PART", 10)
    assert found(*tables) == passages(DOCS, ITEMS)


def test_longest_match_and_its_place(tables):
    row = contamination.find_passages(*tables).where("doc_id = 8").first()
    assert [(m.item, m.first_word, m.n_words) for m in row.matches] == [("6", 20, 40)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_equal_plain_search(spark, data_root, folder):
    read = lambda name: spark.read.parquet(f"{data_root}/{folder}/{name}.parquet")
    docs, items = read("documents"), read("benchmark")
    plain = passages([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert found(docs, items) == plain
    assert sum(1 for _, hit, _ in plain.values() if hit) > 10


def test_long_text(spark):
    text = "filler words here " * 400_000 + ITEMS[5][1] + " end" * 10
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS[5:6], "item_id long, text string")
    assert found(docs, items) == {1: (len(words(text)), 40, {6})}


def test_empty_tables_and_clashing_names(tables):
    docs, items = tables
    assert found(docs.limit(0), items) == {}
    assert {hit for _, hit, _ in found(docs, items.limit(0)).values()} == {0}
    out = contamination.find_passages(docs.withColumns({"n_hit": F.lit("old"), "new": F.lit(1)}), items)
    assert out.columns == ["doc_id", "text", "new", "n_words", "n_hit", "matches"]
    assert out.where("doc_id = 8").first().n_hit == 40
