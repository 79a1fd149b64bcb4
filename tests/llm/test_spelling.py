import random
from collections import Counter

import pytest

from kestrel.llm import spelling
from tests.llm.plain import SMALL


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(words, shortest=7, fewest=2, factor=10):
    """Every word compared with every other."""
    n = {w: c for w, c in Counter(w for w in words if w is not None).items() if len(w) >= shortest and c >= fewest}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= factor * n[w] else None
    out = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return sorted(out)


def made_up_words(seed=3):
    """Invented for the test: words of few letters, their misspellings and chains of ever rarer forms."""
    pick = random.Random(seed)
    words = []
    for _ in range(150):
        word = "".join(pick.choice("abcé") for _ in range(pick.choice((6, 7, 8, 9))))
        words += [word] * pick.choice((1, 2, 3, 30, 300))
    words += ["letters"] * 4_000 + ["leters"] * 900 + ["lettters"] * 400 + ["letttters"] * 40 + ["lettttters"] * 4 + ["aaaaaaaa"] * 50 + ["aaaaaaaaa"] * 5
    long = "long" * 2_000
    return words + [long] * 20 + [long[:-1]] * 2 + ["x" + long] * 2 + [None, "", "short", "once upon"]


def result(df):
    return sorted(tuple(r[c] for c in ("word", "form", "root", "n", "n_near", "form_n")) for r in df.collect())


@pytest.mark.parametrize("partition_words", [20_000, 5])
def test_variants_equal_a_plain_comparison(spark, monkeypatch, partition_words):
    monkeypatch.setattr(spelling, "PARTITION_WORDS", partition_words)
    words = made_up_words()
    found = spelling.spelling_variants(spark.createDataFrame([(w,) for w in words], "word string"))
    assert result(found) == plain(words)


def test_short_words(spark):
    words = ["a", "a", "ab", "ab", "b", "b", "ba", "ba", "abc", "abc"] + ["abd"] * 4
    found = spelling.spelling_variants(spark.createDataFrame([(w,) for w in words], "word string"), shortest=1, factor=2)
    assert result(found) == plain(words, shortest=1, factor=2)


def test_acceptor_is_minimal():
    words = sorted(a + b + "ing" for a in ("walk", "talk", "stalk") for b in ("", "er", "ed"))
    acceptor = spelling.Acceptor(words)
    assert list(sorted(acceptor.common(0, 0))) == words
    endings = {frozenset(w[len(p) :] for w in words if w.startswith(p)) for word in words for p in (word[:i] for i in range(len(word) + 1))}
    assert len(acceptor.next) == len(endings)


def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Overflow OVERFLOWS short été-Élégante x1234567 naïveté"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.words_of(docs).collect()] == [(1, w.translate(SMALL)) for w in ("Overflow", "OVERFLOWS", "Élégante", "naïveté")]


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
