import re

import pytest

from kestrel.plans import text
from tests.oracle import assert_same

CASES = [
    (text.word_count, text.WORD_COUNT_SQL),
    (text.sorted_word_count, text.SORTED_WORD_COUNT_SQL),
    (text.bigram_counts, text.BIGRAM_COUNTS_SQL),
    (text.sum_of_numbers, text.SUM_OF_NUMBERS_SQL),
    (text.tfidf_terms, text.TFIDF_TERMS_SQL),
    (text.json_field_extract, text.JSON_FIELD_EXTRACT_SQL),
]


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)


def test_texts_move_to_their_document_before_they_are_cut_into_terms(spark):
    docs = spark.createDataFrame([(1, "a b a"), (1, "b"), (None, "a")], "doc_id long, text string")
    out = text.tf_idf(docs)
    assert sorted((r.doc_id or 0, r.term, r.tf, r.df) for r in out.collect()) == [(0, "a", 1, 2), (1, "a", 2, 2), (1, "b", 2, 1)]
    assert not re.search(r"hashpartitioning\(doc_id#\d+L?, term#", out._jdf.queryExecution().executedPlan().toString())


def test_bigrams_are_made_in_generated_code(spark, sf, capsys):
    text.bigram_counts(spark, sf).explain()
    assert "lambda" not in capsys.readouterr().out
