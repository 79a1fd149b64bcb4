import random

import pytest
from pyspark.sql import functions as F

from kestrel.llm import url_filter

CASES = [
    ("https://www.Example.ORG/es/1?x=/en/", "www.example.org", "/es/1", "example.org/es/", "block"),
    ("http://example.org/en/12#a", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://a.com/fr/x", "a.com", "/fr/x", "com/fr/", "allow"),
    ("http://a.com/de/", "a.com", "/de/", "com/de/", "block"),
    ("http://org", "org", "", None, "allow"),
    ("http://a.org?u=http://b.com/de/", "a.org", "", None, "allow"),
    ("http://fr.com/x", "fr.com", "/x", None, "allow"),
    ("x\ny://ÄB.com/a b", "Äb.com", "/a b", None, "allow"),
    ("no scheme", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_hosts_paths_and_rules(spark, tmp_path):
    """There are too few different examples of both kinds only without rules; here the rules decide."""
    spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    rows = {r.page_id: r for r in url_filter.judged_urls(spark, str(tmp_path)).collect()}
    for i, (url, host, path, rule, verdict) in enumerate(CASES):
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule), url
        assert rows[i].verdict == verdict if rule or not url else rows[i].verdict in ("allow", "block")


def made_up_urls(n, seed):
    """Invented addresses; those of one kind are about gardens, the others about lotteries."""
    rng = random.Random(seed)
    words = {"allow": ["rose", "tulip", "garden", "soil", "fern"], "block": ["lotto", "jackpot", "win", "bonus", "spin"]}
    return [(f"http://{rng.choice(w)}-{rng.choice(w)}.net/{rng.choice(w)}/{rng.randrange(999)}", kind) for kind, w in words.items() for _ in range(n)]


def test_held_out_urls_are_told_apart(spark):
    judge = url_filter.learn_judge(spark.createDataFrame(made_up_urls(300, 1), "url string, verdict string"), "url", "verdict")
    unseen = spark.createDataFrame(made_up_urls(200, 2) + [(None, "allow"), ("", "allow"), ("http://rose.net/" + "fern/" * 50_000, "allow")], "url string, verdict string")
    judged = unseen.withColumn("told", url_filter.model_verdict(spark, F.col("url"), judge))
    assert judged.where("told = verdict").count() / judged.count() > 0.97


def test_all_examples_are_learned_from(spark):
    """Four fifths of the characters are counted once in each order; the rest is held out."""
    urls = spark.range(50_000).select(F.format_string("http://a.b/%05d", "id").alias("url"), F.when(F.col("id") < 49_000, "allow").otherwise("block").alias("verdict"))
    judge = url_filter.learn_judge(urls, "url", "verdict")
    assert judge.accepted.contexts.sum(dtype=float) / (49_000 * 17 * (url_filter.ORDER + 1)) == pytest.approx(0.8, abs=0.02)


@pytest.mark.parametrize("kinds", [[], ["allow"], ["block"]])
def test_without_examples_of_both_kinds_all_are_allowed(spark, kinds):
    examples = spark.createDataFrame([("http://a.b/c", k) for k in kinds], "url string, verdict string")
    judge = url_filter.learn_judge(examples, "url", "verdict")
    assert judge is None
    assert spark.createDataFrame([("http://a.b/c",)], "url string").select(url_filter.model_verdict(spark, F.col("url"), judge)).first()[0] == "allow"
