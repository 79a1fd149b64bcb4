import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kestrel.llm import repeats
from tests.llm.plain import without_repeats


def built_texts():
    """A passage common to many texts, copies, periodic texts and lengths around the limit."""
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    common, other = text(520), text(700)
    texts = [text(rng.randint(0, 300)) + common[rng.randint(0, 40) : 520 - rng.randint(0, 40)] + text(rng.randint(0, 600)) for _ in range(60)]
    texts += ["a" * n for n in (399, 400, 401, 1_500, 5_000)] + ["ab" * 2_000, "x" + "ab" * 300 + "y"]
    return texts + [None, "", other, other, "z" + other + "k", other[:399], text(399), "é" * 500 + text(100)]


def told(docs):
    short = repeats.shortened_texts(docs).select("key", "n_removed", "n_spans", F.sha2("kept", 256).alias("sha"))
    whole = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", repeats.text_key(F.col("text")).alias("key"), F.length(whole).alias("n"), F.sha2(whole, 256).alias("all")).join(short, "key", "left")
    return [(r.n, r.n_removed or 0, r.n_spans or 0, r.sha or r["all"]) for r in rows.orderBy("doc_id").collect()]


@pytest.mark.parametrize("group", [2_000, 5])
def test_built_texts_equal_plain_search(spark, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP", group)  # with 5, the common passage's groups are divided
    texts = built_texts()
    assert told(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)) == without_repeats(texts)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_equal_plain_search(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    assert told(docs) == without_repeats([r.text for r in docs.orderBy("doc_id").collect()])


def test_string_across_segments(spark):
    rng = random.Random(1)
    common = "".join(rng.choice("abcdefgh") for _ in range(450))
    filler = "".join(rng.choice("ijklmnop") for _ in range(repeats.BLOCK - 200))
    docs = spark.createDataFrame([(0, filler + common + "q" * 50), (1, common)], "doc_id long, text string")
    assert [row[1:3] for row in told(docs)] == [(450, 1), (450, 1)]


def test_texts_are_cut_and_all_rows_stay(spark):
    # ä and Ť end in the same byte, which belongs to the repeated string
    common = "ü" * 3 + "".join(random.Random(2).choice("abcdefgh") for _ in range(400))
    rows = [(1, "ä" + common), (2, "Ť" + common + " end"), (3, None), (4, "short"), (4, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"key": F.lit(0), "kept": F.lit("mine")})
    out = repeats.without_repeats(docs)
    assert out.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in out.where("text is not null").collect()) == [(1, ""), (2, " end"), (4, "short"), (4, "short")]
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_passages_of_words_equal_plain_search(spark):
    rng = random.Random(9)
    text = lambda n: [rng.choice(["the", "old", "é", "town", "x1", "market,"]) + str(rng.randrange(40)) for _ in range(n)]
    common = text(70)
    texts = [text(rng.randrange(80)) + common[rng.randrange(15) : 70 - rng.randrange(15)] + text(rng.randrange(60)) for _ in range(40)] + [["a"] * 50, ["a"] * 51, ["b"] * 52, []]
    seen = {}
    for words in texts:
        for i in range(len(words) - 50):
            seen[tuple(words[i : i + 51])] = seen.get(tuple(words[i : i + 51]), 0) + 1
    expected = []
    for words in texts:
        gone = {j for i in range(len(words) - 50) if seen[tuple(words[i : i + 51])] > 1 for j in range(i, i + 51)}
        expected.append([w for j, w in enumerate(words) if j not in gone])
    rows = [(i, rng.choice([" ", "\n ", "\t"]).join(words)) for i, words in enumerate(texts)] + [(len(texts), None)]
    left = {r.doc_id: r.text for r in repeats.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()}
    assert left.pop(len(texts)) is None
    # words on both sides of a removed passage touch
    assert {i: "".join(t.split()) for i, t in left.items()} == {i: "".join(words) for i, words in enumerate(expected)}
    assert sum(len(w) for w in expected) < sum(len(w) for w in texts)


def test_word_codes_are_handed_on_some_at_a_time():
    texts = pa.array([f"word{i} " * 30_000 for i in range(12)] + [None, "", "a b"])
    parts = [part for part in repeats.word_codes.func(iter([texts]))]
    assert [len(code) for part in parts for code in part.to_pylist()] == [240_000] * 12 + [0, 0, 16]
    assert max(part.nbytes for part in parts) < sum(part.nbytes for part in parts) / 3


def built_pieces(spark, groups, copies):
    """For each group some equal pieces of one string of 64 bytes, dealt over 8 partitions."""
    text = lambda group: "".join(random.Random(group).choice("abcdefgh") for _ in range(64)).encode()
    rows = [(f"{group}-{i}".encode(), 0, group, 0, 1, False, text(group)) for i in range(copies) for group in range(groups)]
    return spark.createDataFrame(rows, "key binary, at int, group long, before int, strings int, twice boolean, piece binary").repartition(8).localCheckpoint()


def test_one_of_equal_pieces_keeps_its_bytes(spark):
    pieces = built_pieces(spark, 3, 400).union(built_pieces(spark, 4, 1).where("group = 3"))
    told = repeats.mark_equal_pieces(pieces).groupBy("group").agg(F.count(F.lit(1)), F.count("piece"), F.count_if("twice"))
    assert sorted(tuple(r) for r in told.collect()) == [(0, 400, 1, 400), (1, 400, 1, 400), (2, 400, 1, 400), (3, 1, 1, 0)]


def test_groups_are_exchanged_after_a_join_by_group(spark):
    pieces = built_pieces(spark, 200, 2)
    members = pieces.groupBy("group").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    runs = repeats.merge_groups(pieces.join(members.hint("merge"), "group").select(*pieces.columns), 64)
    # the join's own exchange may be read in parts, which would divide groups
    assert "REPARTITION_BY_COL" in runs._jdf.queryExecution().executedPlan().toString()
    assert runs.select("key").distinct().count() == 400
