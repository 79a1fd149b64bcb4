import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import mixing


def highest_quotients(votes, seats):
    """Seats dealt one by one."""
    won = [0] * len(votes)
    for _ in range(seats if sum(votes) else 0):
        won[max(range(len(votes)), key=lambda i: (votes[i] / (2 * won[i] + 1), -i))] += 1
    return won


@pytest.mark.parametrize("votes, seats", [([53.0, 24.0, 23.0], 10), ([1.0, 1.0, 1.0, 1.0], 6), ([1000.0, 1.0, 0.0], 7), ([0.0, 0.0], 5), ([3.0], 4), ([5.0, 2.0], 0)])
def test_apportion_deals_like_one_by_one(spark, votes, seats):
    parties = spark.createDataFrame([("x", i, v) for i, v in enumerate(votes)] + [("y", 0, 2.0), ("y", 1, 1.0)], "g string, i int, votes double")
    dealt = mixing.apportion(parties, "votes", F.when(F.col("g") == "x", seats).otherwise(3), ["g"], ["i"])
    quotas = {(r.g, r.i): r.quota for r in dealt.collect()}
    assert [quotas["x", i] for i in range(len(votes))] == highest_quotients(votes, seats)
    assert [quotas["y", 0], quotas["y", 1]] == [2, 1]


def mixed(docs, **options):
    return mixing.mix_sources(docs, mixing.cycled_weights(docs, "source", (3, 1, 2)), mixing.word_count(F.col("text")), F.xxhash64("doc_id", "text"), **options)


@pytest.fixture
def docs(spark):
    rng = np.random.default_rng(3)
    rows = [(i, "w " * int(rng.integers(0, 90)), ["hot", "hot", "b", "c", None][i % 5]) for i in range(600)]
    rows += [(900, None, "b"), (901, "", "c"), (902, "  x\ty", "tiny"), (902, "  x\ty", "tiny")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_sources_come_near_their_targets(docs):
    rows = mixed(docs).toPandas()
    assert len(rows) == docs.count()
    sources = rows.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert sources["target"].sum() == pytest.approx(1.5 * rows["size"].sum())
    assert (sources["target"] <= 2 * sources["size"] + 1e-6).all()
    assert ((sources["taken"] - sources["target"]).abs() <= 0.02 * sources["target"] + 16).all()
    assert (rows["taken"] <= 2 * rows["size"]).all() and (rows["taken"] >= 0).all()
    # b, c, hot, tiny, none weigh 3, 1, 2, 3, 1: below its limit, a source's target follows its weight
    free = sources[sources["target"] < 2 * sources["size"] - 1e-6]["target"].to_dict()
    weights = {"b": 3, "c": 1, "hot": 2, "tiny": 3}
    factors = [t / weights.get(s, 1) for s, t in free.items()]
    assert factors == pytest.approx([factors[0]] * len(factors))


def test_same_mix_in_another_layout(docs):
    rows = lambda df: sorted(map(tuple, mixed(df).select("doc_id", "size", "taken").collect()), key=str)
    assert rows(docs) == rows(docs.repartition(7, "text"))


def test_clashing_names_and_no_rows(spark, docs):
    clashing = docs.withColumns({"taken": F.lit("old"), "shard": F.lit(1), "input_row": F.lit("mine"), "Target": F.lit(0)})
    out = mixed(clashing)
    assert out.columns == ["doc_id", "text", "source", "shard", "input_row", "size", "source_size", "target", "taken"]
    assert out.where("input_row = 'mine'").agg(F.sum("taken")).first()[0] > 0
    assert mixed(docs.limit(0)).count() == 0
    assert {r.taken for r in mixed(docs.where("text is null")).collect()} == {0}


def test_rare_source_of_short_texts_reaches_its_target(spark):
    rows = [(i, "w " * 5, "rare") for i in range(600)] + [(i, "w " * 20, "usual") for i in range(600, 90_000)]
    out = mixed(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("source = 'rare'")
    row = out.agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).first()
    assert row.target == 6_000 and row.taken >= 0.99 * row.target
