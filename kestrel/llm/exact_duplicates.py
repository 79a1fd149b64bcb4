"""Exact duplicates by recipes of content-defined chunks.

A text is cut where its own content says so: at the first place after 512 characters where a word with a vowel at its end
meets one with a common consonant at its start.  Equal texts are cut alike, and texts that share long passages share
chunks.  Each chunk gets an identifier, a text becomes the list of its chunks' identifiers, and equal lists
make a group.

Identifiers are verified: the distinct chunks are gathered once and no two of them may have the same one.  So texts
cross the network once, as chunks that every task has already deduplicated; everything else moves as short lists.

Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import shared_dir
from kestrel.sources.tables import read_table, spread

#: Chunks have 513 to 8,192 characters, the last one of a text may be shorter.
CHUNK = r"(?s).{512,8190}?[aeiou]\s(?=[b-dk-p])|(?s).{1,8192}"

DUPLICATE_DOCUMENTS_SQL = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)
"""


def short_identifier(chunk: Column) -> Column:
    """128 bits; fast, but someone who wants to can make two chunks that share them."""
    return F.struct(F.xxhash64(F.lit(1), chunk).alias("a"), F.xxhash64(F.lit(2), chunk).alias("b"))


def long_identifier(chunk: Column) -> Column:
    return F.sha2(chunk.cast("binary"), 256)


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and nothing else changed; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def chunks(text: Column) -> Column:
    """The text cut by content; an empty text has no chunks."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def tells_apart(texts: DataFrame, identifier: Callable[[Column], Column]) -> bool:
    """Whether all distinct chunks of the column ``text`` have identifiers of their own."""
    found = texts.select(F.explode(chunks(F.col("text"))).alias("chunk")).select(identifier(F.col("chunk")).alias("id"), "chunk")
    return found.distinct().groupBy("id").count().where("count > 1").isEmpty()


def verified_identifier(texts: DataFrame, identifiers: Sequence[Callable[[Column], Column]]) -> Callable[[Column], Column]:
    """The first of the identifiers that tells all chunks apart."""
    for identifier in identifiers:
        if tells_apart(texts, identifier):
            return identifier
    raise ValueError("no identifier tells all chunks apart")


def exact_duplicates(
    docs: DataFrame, document_id: str = "doc_id", text: str = "text",
    identifiers: Sequence[Callable[[Column], Column]] = (short_identifier, long_identifier),
) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal when they are identical after A-Z are taken in lower case; a null text counts as empty.  The row with
    the largest id of a group stays, and ``keep_id`` is that id.  Null ids come before all others.  If several rows of
    a group have the largest id, as repeated rows do, one of them stays.  ``text_sha256`` is that of the text in lower
    case, in UTF-8.  Other columns of ``docs`` play no part.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(document_id).alias("id"), normalised(F.col(text)).alias("text"))
    identifier = verified_identifier(texts, identifiers)
    # the checkpoint fixes the row numbers, and from it the join below can split a large group over several tasks
    rows = texts.select(
        "id", F.transform(chunks(F.col("text")), identifier).alias("recipe"),
        F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"), F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    groups = rows.groupBy("recipe").agg(F.max(F.struct("id", "row")).alias("last"), F.count(F.lit(1)).alias("size")).where("size > 1").checkpoint()
    alone = F.col("last").isNull()
    return rows.join(groups, "recipe", "left").select(
        "id", F.when(alone, F.col("id")).otherwise(F.col("last.id")).alias("keep_id"), F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("last.row"))).alias("kept"), "text_sha256",
    )


def without_duplicates(docs: DataFrame, document_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with their columns unchanged; of rows with equal id and text one stays."""
    kept = exact_duplicates(docs, document_id, text).where("kept").select(F.struct("id", "text_sha256").alias("kept_key")).distinct()
    key = F.struct(F.col(document_id).alias("id"), F.sha2(normalised(F.col(text)).cast("binary"), 256).alias("text_sha256"))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("input_row"), key.alias("key"))
    held = whole.join(kept, F.col("key").eqNullSafe(F.col("kept_key")), "left_semi").dropDuplicates(["key"])
    return held.select(*[F.col("input_row")[c].alias(c) for c in docs.columns])


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays of those with the same text."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return exact_duplicates(docs).withColumnRenamed("id", "doc_id")
