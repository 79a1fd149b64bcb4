import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from kestrel.llm import exact_duplicates as ed
from tests.llm.plain import SMALL

#: What the query returns, stated for a table of unique ids.
DUPLICATE_DOCUMENTS_SQL = ed.DUPLICATE_DOCUMENTS_SQL


def plain(rows):
    groups = defaultdict(list)
    for i, (doc, text) in enumerate(rows):
        groups[(text or "").translate(SMALL)].append((doc is not None, doc or 0, doc))
    out = []
    for text, members in groups.items():
        keep = max(members)[2]
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(doc, keep, len(members), digest) for _, _, doc in members]
    return sorted(out, key=str)


def made_up_rows():
    long = " ".join(f"word{i * 7919 % 1009} the late boat" for i in range(40_000))
    texts = ["Same text", "same TEXT", "same text ", None, "", "É", "é", long, long.upper(), long + "x", "x" + long, "no spaces" * 3_000, "NO spaces" * 3_000, "\U0001F600" * 9_000]
    return [(i, t) for i, t in enumerate(texts)] + [(None, "same text"), (None, "alone"), (7, long), (7, long)]


def result(df):
    return sorted([(r.id, r.keep_id, r.group_size, r.text_sha256) for r in df.collect()], key=str)


def test_groups_equal_a_plain_comparison(spark):
    rows = made_up_rows()
    found = ed.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).cache()
    assert result(found) == plain(rows)
    assert found.where("kept").count() == len({(t or "").translate(SMALL) for _, t in rows})
    assert found.where("kept").where(~F.col("id").eqNullSafe(F.col("keep_id"))).isEmpty()


def test_clashing_identifiers_are_found_out(spark):
    rows = [(i, "x" * (i % 5 + 1) + "y" * (i % 3)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    by_length = lambda chunk: F.length(chunk)
    assert not ed.tells_apart(docs, by_length)
    assert result(ed.exact_duplicates(docs, identifiers=(by_length, ed.long_identifier))) == plain(rows)


def test_chunks_are_whole_and_found_again_after_an_insertion(spark):
    text = made_up_rows()[7][1]
    a, b = [r[0] for r in spark.createDataFrame([(text,), (text[:5_000] + " new words " + text[5_000:],)], "text string").select(ed.chunks(F.col("text"))).collect()]
    assert "".join(a) == text
    assert len(set(a) & set(b)) > 0.9 * len(set(a))


def test_kept_rows_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "A", "x"), (2, "a", "y"), (2, "a", "y"), (None, "b", None)], "doc_id long, text string, kept string")
    assert sorted(map(tuple, ed.without_duplicates(docs).collect()), key=str) == [(2, "a", "y"), (None, "b", None)]


def test_empty_table(spark):
    assert ed.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_query_equals_its_sql(spark, sf, odd):
    from tests.oracle import assert_same

    for folder in (sf, odd):
        assert_same(ed.duplicate_documents(spark, folder), folder, DUPLICATE_DOCUMENTS_SQL)
