"""Streaming building blocks: sources (files, Kafka, socket), per-batch counts and SQL, windowed counts
and sinks.  Transformations accept any streaming frame, whatever its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stream_files(spark: SparkSession, path: str, fmt: str, schema, files_per_trigger: int = 1) -> DataFrame:
    """New files landing in a folder, with a declared schema."""
    return spark.readStream.schema(schema).format(fmt).option("maxFilesPerTrigger", files_per_trigger).load(path)


def kafka_options(servers: str, topics: str, how: str = "subscribe", starting: str = "earliest") -> dict[str, str]:
    """Kafka source options: ``how`` is subscribe (list), assign (JSON partitions) or subscribePattern."""
    if how not in ("subscribe", "assign", "subscribePattern"):
        raise ValueError(how)
    return {"kafka.bootstrap.servers": servers, how: topics, "startingOffsets": starting, "failOnDataLoss": "true"}


def stream_kafka(spark: SparkSession, servers: str, topics: str, how: str = "subscribe", starting: str = "earliest", as_text: bool = False) -> DataFrame:
    """A Kafka topic stream (needs the Kafka connector on the classpath); value as bytes or text."""
    df = spark.readStream.format("kafka").options(**kafka_options(servers, topics, how, starting)).load()
    return df.withColumn("value", F.col("value").cast("string")) if as_text else df


def stream_socket(spark: SparkSession, host: str, port: int, timestamp: bool = False) -> DataFrame:
    """Lines from a TCP feed, optionally stamped on arrival (for tests and demos only)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).option("includeTimestamp", timestamp).load()


def batch_counts(key: str, out_path: str):
    """A ``foreachBatch`` sink counting rows per key within each batch only, written by batch id."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(key).agg(F.count(F.lit(1)).alias("count")).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    return sink


def event_count(observed: dict[int, int]):
    """A ``foreachBatch`` sink recording the number of events of each batch (in ``observed``)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        observed[batch_id] = batch.count()

    return sink


def batch_sql(sql: str, view: str, out_path: str):
    """A ``foreachBatch`` sink running SQL over each batch as a view, in the batch frame's own session."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.createOrReplaceTempView(view)
        batch.sparkSession.sql(sql).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    return sink


def tumbling_counts(stream: DataFrame, ts: str, key: str, size: str, watermark: str | None = None) -> DataFrame:
    """Counts per key in fixed event-time windows (slide equals size)."""
    s = stream.withWatermark(ts, watermark) if watermark else stream
    return s.groupBy(F.window(ts, size).alias("window"), key).agg(F.count(F.lit(1)).alias("count"))


def sliding_counts(stream: DataFrame, ts: str, key: str, size: str = "10 seconds", slide: str = "2 seconds", watermark: str | None = None) -> DataFrame:
    s = stream.withWatermark(ts, watermark) if watermark else stream
    return s.groupBy(F.window(ts, size, slide).alias("window"), key).agg(F.count(F.lit(1)).alias("count"))


def stream_sink(stream: DataFrame, fmt: str, mode: str, checkpoint: str, path: str | None = None, query_name: str | None = None):
    """Start a query writing to console, memory or files."""
    w = stream.writeStream.format(fmt).outputMode(mode).option("checkpointLocation", checkpoint)
    if path:
        w = w.option("path", path)
    if query_name:
        w = w.queryName(query_name)
    return w
