import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm import token_counts

TEXTS = [
    None, "", " \t\n", "the", "The THE don't we'LL", "naïve café ΣΑΣ ΟΔΟΣ İstanbul", "<|endoftext|> a <|startoftext|>b<|endoftext|>",
    "a" * 5_000, "x1y22z333 !?...", "é \x1c a\x1fb   　日本語のテキスト", "word " * 3_000, "😀😀 \U0001f468‍\U0001f469",
]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_counts_equal_the_library(spark, vocabulary, sf):
    library = Tokenizer.from_file(vocabulary)
    given = spark.createDataFrame([(t,) for t in TEXTS], "text string").union(spark.read.parquet(f"{sf}/documents.parquet").select("text").limit(200))
    for text, n in given.select("text", token_counts.token_count(spark, F.col("text"), vocabulary)).collect():
        assert n == len(library.encode(text or "", add_special_tokens=False).ids), text


def test_merging_takes_the_lowest_rank_first():
    class Vocabulary:
        ranks = {("b", "c"): 0, ("a", "b"): 1, ("a", "bc"): 2, ("abc", "d/"): 3}
        word_end, special, pattern = "/", [], r"\S+"

    counter = token_counts.TokenCounter(Vocabulary)
    assert [counter.word(w) for w in ("abcd", "abd", "ab", "d", "bcbc")] == [1, 2, 2, 1, 3]


def test_empty_table(spark, vocabulary):
    assert spark.createDataFrame([], "text string").select(token_counts.token_count(spark, F.col("text"), vocabulary)).count() == 0
