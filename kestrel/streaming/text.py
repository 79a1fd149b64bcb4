"""Text streams: per-batch word counts without blocklisted words, seeded running counts, grep by file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import tokens
from kestrel.operators.reports import keep_report
from kestrel.session import run_dir
from kestrel.streaming.runner import all_batches, batch_writer, latest_batch, run, table_stream

BLOCKLIST = ["a", "b", "c"]


def recoverable_word_counts(spark, tables_dir, out, checkpoint, blocklist=BLOCKLIST, files_per_trigger=1) -> tuple[DataFrame, int]:
    """Per-batch counts of non-blocklisted tokens, written by batch id, plus the blocklisted total.

    Each batch folder holds that batch's counts and a ``dropped`` row (word null); a replayed batch
    overwrites its own folder, so stopping and restarting from the checkpoint changes nothing.
    """
    docs = table_stream(spark, tables_dir, "documents", files_per_trigger).select(F.explode(tokens(F.col("text"))).alias("word"))
    blocked = F.array(*[F.lit(w) for w in blocklist])

    def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        flagged = batch.select(F.when(F.array_contains(blocked, F.col("word")), F.lit(None)).otherwise(F.col("word")).alias("word"))
        return flagged.groupBy("word").agg(F.count(F.lit(1)).alias("count"))

    run(docs.writeStream.foreachBatch(batch_writer(out, per_batch)), checkpoint)
    allb = all_batches(spark, out, "word string, count long")
    totals = allb.groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))
    dropped = totals.where(F.col("word").isNull()).select("count").first()
    return totals.where(F.col("word").isNotNull()), int(dropped[0]) if dropped else 0


def stream_recoverable_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "recoverable_words")
    counts, dropped = recoverable_word_counts(spark, tables_dir, f"{base}/out", f"{base}/checkpoint")
    keep_report(spark, "recoverable_words", {"dropped": dropped})
    return counts


SEED_COUNTS = [("hello", 1), ("world", 1)]


def stateful_counts(spark, tables_dir, out, checkpoint, initial=SEED_COUNTS, files_per_trigger=1) -> DataFrame:
    """Running per-word counts kept in streaming state, added to seeded starting counts."""
    words = table_stream(spark, tables_dir, "documents", files_per_trigger).select(F.explode(tokens(F.col("text"))).alias("word"))
    agg = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    run(agg.writeStream.outputMode("complete").foreachBatch(batch_writer(out)), checkpoint)
    counts = latest_batch(spark, out, "word string, count long")
    seed = spark.createDataFrame(initial, "word string, count long")
    return seed.unionByName(counts).groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))


def stateful_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "stateful_words")
    return stateful_counts(spark, tables_dir, f"{base}/out", f"{base}/checkpoint")


def grep_counts(streams: list[DataFrame], needle: str) -> DataFrame:
    """Union several line streams (say one per server) and count lines containing ``needle`` per log file."""
    unioned = streams[0]
    for s in streams[1:]:
        unioned = unioned.unionByName(s)
    return unioned.where(F.col("line").contains(needle)).groupBy("log_file").agg(F.count(F.lit(1)).alias("matches"))


def grep_by_file(spark, tables_dir, out, checkpoint, needle='HTTP/1.1" 500 ', files_per_trigger=1) -> DataFrame:
    """Count lines reporting server errors per log file.

    The landing table already holds every server's lines, so it is one stream here; sources landing per
    server are passed to ``grep_counts`` as separate streams and unioned there.
    """
    lines = table_stream(spark, tables_dir, "weblog_lines", files_per_trigger).select("log_file", "line")
    hits = grep_counts([lines], needle)
    run(hits.writeStream.outputMode("complete").foreachBatch(batch_writer(out)), checkpoint)
    return latest_batch(spark, out, "log_file string, matches long")


def stream_grep_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "grep_lines")
    return grep_by_file(spark, tables_dir, f"{base}/out", f"{base}/checkpoint", files_per_trigger=None)


_TOKENS_SQL = "unnest(list_filter(string_split_regex(coalesce(text, ''), '[ \\t\\r\\n]+'), lambda t: t <> ''))"

STREAM_RECOVERABLE_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT {_TOKENS_SQL} AS word FROM documents) WHERE word NOT IN ('a', 'b', 'c') GROUP BY word
"""

STATEFUL_WORD_COUNTS_SQL = f"""
SELECT word, sum(n)::BIGINT AS count FROM (
  SELECT word, count(*) AS n FROM (SELECT {_TOKENS_SQL} AS word FROM documents) GROUP BY word
  UNION ALL SELECT 'hello', 1 UNION ALL SELECT 'world', 1
) GROUP BY word
"""

STREAM_GREP_LINES_SQL = """
SELECT log_file, count(*) AS matches FROM weblog_lines WHERE contains(line, 'HTTP/1.1" 500 ') GROUP BY log_file
"""
