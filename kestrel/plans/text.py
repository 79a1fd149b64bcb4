"""Document text jobs (table ``documents``): word, bigram and number counts, TF-IDF and JSON fields.

Tokens are produced by ``split`` and ``filter`` in the JVM and counted with hash aggregates (map-side
partial counts, then a shuffle on the word), which is the Spark form of the classic reduce-by-key word
count.  A very frequent word costs one partial row per partition, never one task holding its occurrences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import INTEGER_TOKEN, lower_tokens, tokens
from kestrel.sources.tables import read_table, spread


def documents(spark: SparkSession, tables_dir: str, cols: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """The documents' columns, spread over the cluster before tokenising."""
    return spread(read_table(spark, tables_dir, "documents").select(*cols))


def word_counts(df: DataFrame, text: str = "text") -> DataFrame:
    return df.select(F.explode(tokens(F.col(text))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive frequency of every white-space token."""
    return word_counts(documents(spark, tables_dir, ("text",)))


_TOKENS_SQL = "list_filter(string_split_regex(coalesce(text, ''), '[ \\t\\r\\n]+'), lambda t: t <> '')"

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({_TOKENS_SQL}) AS word FROM documents) GROUP BY word
"""


def sorted_word_count(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent words, ties by word; planned as a top-k (TakeOrderedAndProject), no full sort."""
    top = word_count(spark, tables_dir).orderBy(F.desc("count"), F.asc("word")).limit(k)
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("count"), F.asc("word"))
    return top.select(F.row_number().over(w).alias("rank"), "word", "count")


SORTED_WORD_COUNT_SQL = f"""
SELECT rank::INTEGER AS rank, word, count FROM (
  SELECT word, count, row_number() OVER (ORDER BY count DESC, word) AS rank
  FROM (SELECT word, count(*) AS count FROM (SELECT unnest({_TOKENS_SQL}) AS word FROM documents) GROUP BY word)
) WHERE rank <= 100
"""


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of adjacent lower-cased token pairs within each document.

    Pairs come from the tokens beside themselves moved by one, all in generated code; no token holds a space, so each
    pair is one bigram.
    """
    docs = documents(spark, tables_dir, ("text",)).select(lower_tokens(F.col("text")).alias("t")).where(F.size("t") >= 2)
    moved = F.slice("t", F.lit(2), F.size("t") - 1)
    pairs = docs.select(F.inline(F.arrays_zip(F.col("t").alias("a"), moved.alias("b")))).toDF("a", "b").where(F.col("b").isNotNull())
    return pairs.select(F.concat("a", F.lit(" "), "b").alias("bigram")).groupBy("bigram").agg(F.count(F.lit(1)).alias("count"))


BIGRAM_COUNTS_SQL = """
WITH t AS (SELECT list_filter(string_split_regex(coalesce(lower(text), ''), '[ \\t\\r\\n]+'), lambda x: x <> '') AS toks FROM documents)
SELECT bigram, count(*) AS count FROM (
  SELECT unnest(list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1])) AS bigram FROM t WHERE len(toks) >= 2
) GROUP BY bigram
"""


def sum_of_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many integer tokens (optional '-', ASCII digits, fitting 64 bits) occur, and their exact sum."""
    toks = documents(spark, tables_dir, ("text",)).select(F.explode(tokens(F.col("text"))).alias("t"))
    nums = toks.where(F.col("t").rlike(INTEGER_TOKEN)).select(F.col("t").try_cast("bigint").alias("v")).where(
        F.col("v").isNotNull()
    )
    return nums.agg(
        F.count(F.lit(1)).alias("numbers"),
        F.coalesce(F.sum(F.col("v").cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)").alias("total"),
    )


SUM_OF_NUMBERS_SQL = f"""
WITH t AS (SELECT unnest({_TOKENS_SQL}) AS tok FROM documents),
n AS (SELECT try_cast(tok AS BIGINT) AS v FROM t WHERE regexp_full_match(tok, '-?[0-9]+'))
SELECT count(v) AS numbers, coalesce(sum(v::HUGEINT), 0)::DECIMAL(38,0) AS total FROM n WHERE v IS NOT NULL
"""


def tf_idf(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """tf × ln((N + 1) / (df + 1)) for every (document, term); N counts documents with text.

    Term frequencies are one aggregate on (doc, term); document frequencies a second aggregate on the
    result, joined back on the term.  N is counted first and enters as a constant.  Texts move to their document's
    partition before they are cut into terms, since they are smaller than rows of terms.
    """
    docs = df.where(F.col(text).isNotNull())
    n_docs = docs.count()
    docs = docs.select(doc_id, text).repartition(doc_id)
    tf = docs.select(doc_id, F.explode(lower_tokens(F.col(text))).alias("term")).groupBy(doc_id, "term").agg(
        F.count(F.lit(1)).alias("tf")
    )
    dfreq = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    j = tf.join(dfreq, "term")
    return j.select(
        doc_id, "term", "tf", "df", (F.col("tf") * F.log(F.lit(n_docs + 1.0) / (F.col("df") + 1))).alias("tfidf")
    )


def tfidf_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tf_idf(documents(spark, tables_dir))


TFIDF_TERMS_SQL = """
WITH d AS (SELECT doc_id, text FROM documents WHERE text IS NOT NULL),
n AS (SELECT count(*) AS n FROM d),
t AS (SELECT doc_id, unnest(list_filter(string_split_regex(lower(text), '[ \\t\\r\\n]+'), lambda x: x <> '')) AS term FROM d),
tf AS (SELECT doc_id, term, count(*) AS tf FROM t GROUP BY 1, 2),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY 1)
SELECT doc_id, term, tf, df, tf * ln((n + 1.0) / (df + 1.0)) AS tfidf FROM tf JOIN df USING (term), n
"""


def json_field_extract(spark: SparkSession, tables_dir: str, field: str = "k") -> DataFrame:
    """A top-level member of each event's JSON ``props`` as text; null when absent or not an object."""
    ev = read_table(spark, tables_dir, "events")
    return ev.select("event_id", F.get_json_object("props", f"$.{field}").alias(field))


JSON_FIELD_EXTRACT_SQL = "SELECT event_id, json_extract_string(props, '$.k') AS k FROM events"
