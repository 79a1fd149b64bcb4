import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import near_duplicates
from tests.llm.plain import duplicate_classes


def built_documents():
    """Groups of near copies around single texts, chains, exact copies and texts that share a passage only."""
    rng = random.Random(7)
    text = lambda n: [f"{rng.choice('abcdefgh')}{rng.randrange(300)}" for _ in range(n)]
    docs, base, passage = [], text(200), text(40)
    for _ in range(150):
        own = list(base)
        own[rng.randrange(200)] = "changed"
        docs.append(" ".join(own))
    docs += [" ".join(text(60) + passage + text(60)) for _ in range(100)]
    chain = text(120)
    docs += [" ".join(chain[i : i + 100]) for i in range(0, 20, 4)]
    docs += ["one two", "One, two!", "one two three", None, "", "?!", " ".join(base).upper()]
    return list(enumerate(docs))


def classes(docs):
    return {r.id: r.class_id for r in near_duplicates.duplicate_groups(docs).collect()}


def test_built_groups_equal_plain_comparison(spark):
    rows = built_documents()
    assert classes(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)) == duplicate_classes(rows)


def test_pairs_inside_a_template_family(spark):
    """All texts share a template, but only the two of each pair are near copies."""
    rng = random.Random(3)
    text = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    template, docs = text(175), []
    for _ in range(150):
        own = text(12)
        docs += [" ".join(template + own + text(17)) for _ in range(2)]
    docs += [" ".join(template + text(29)) for _ in range(150)]
    rng.shuffle(docs)
    rows = list(enumerate(docs))
    expected = duplicate_classes(rows)
    assert len(set(expected.values())) == 300
    assert classes(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)) == expected


def test_all_texts_that_share_a_rare_run_are_compared(spark):
    rare = spark.createDataFrame([(7, node, 10 + node % 2, 1) for node in range(100)], "run int, node long, n int, place int")
    groups = spark.createDataFrame([(node, max(node, 1)) for node in range(100)], "node long, group long")
    met = {tuple(sorted((r.a, r.b))) for r in near_duplicates.candidates(rare, groups, 0.8).collect()}
    assert met == set(itertools.combinations(range(100), 2)) - {(0, 1)}


def test_a_family_is_connected_without_listing_its_pairs(spark, monkeypatch):
    """Sets that differ from a common one in 0 to 24 of 200 runs; those that differ most are linked to few others."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 50)
    rng = np.random.default_rng(5)
    sets = []
    for n in range(300):
        own = np.arange(200)
        own[rng.choice(200, n % 25, replace=False)] = 1000 * (n + 1) + np.arange(n % 25)
        sets.append(set(own.tolist()))
    nodes = [n.to_bytes(2) for n in range(300)]
    texts = spark.createDataFrame([(node, np.array(sorted(s), np.uint32).tobytes()) for node, s in zip(nodes, sets)], "node binary, runs binary")
    links = near_duplicates.family_links(spark.createDataFrame([(7, node) for node in nodes], "run int, node binary"), texts, 0.8).collect()
    linked = [(int.from_bytes(r.src), int.from_bytes(r.dst)) for r in links]
    alike = lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8
    pairs = [p for p in itertools.combinations(range(300), 2) if alike(*p)]
    assert all(alike(a, b) for a, b in linked)
    assert components(300, linked) == components(300, pairs)
    assert len(linked) < 300 * 6 < len(pairs)


def components(n, links):
    group = list(range(n))
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_equal_plain_comparison(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    assert classes(docs) == duplicate_classes([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])


def test_signatures_estimate_probability_similarity():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 2**63, 300).astype(np.uint64)
    weights = rng.uniform(1, 4, (2, 300))
    weights[0, :60] = weights[1, 240:] = 0
    ratios = [sum(np.maximum(weights[0] / a, weights[1] / b)) for a, b in weights.T if a and b]
    expected, agreed = sum(1 / r for r in ratios), []
    for salt in range(40):
        rows = [near_duplicates.signatures(np.zeros(int((w > 0).sum()), int), near_duplicates.mix(items + np.uint64(salt))[w > 0], w[w > 0], 1) for w in weights]
        agreed.append((rows[0] == rows[1]).mean())
    assert np.mean(agreed) == pytest.approx(expected, abs=0.03)


def test_one_of_each_group_stays(spark):
    rows = [(3, "a b c d e f g"), (2, "A b c d e f g"), (2, "A b c d e f g"), (5, None), (5, None), (6, ""), (None, "z y x"), (7, "a b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"key": F.lit("k"), "first": F.lit(1)})
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect() if r.text) == [(0, "z y x"), (2, "A b c d e f g"), (7, "a b c")]
    assert sorted(r.doc_id for r in kept.collect() if not r.text) == [5, 6]
    assert near_duplicates.without_near_duplicates(docs.limit(0)).count() == 0
