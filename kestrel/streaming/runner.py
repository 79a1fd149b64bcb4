"""Running streams: table sources, idempotent per-batch sinks and run-until-caught-up.

Every job writes through ``foreachBatch`` into ``<out>/batch_id=<n>``, overwriting that folder.  Spark
replays an unfinished batch with the same id and the same data after a restart, so a replay rewrites the
same folder: the output is exactly-once without a transactional table format.  Complete-mode results are
read from the newest batch folder, append-mode results from all of them.
"""

from __future__ import annotations


from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


from kestrel.sources.tables import table_schema


#: Size of the files that a micro-batch takes when their number is left open.
BATCH_BYTES = 256 << 20


def table_stream(spark: SparkSession, tables_dir: str, name: str, files_per_trigger: int | None = 1) -> DataFrame:
    """A table of a tables folder read as a file stream, one file per micro-batch by default.

    With None a micro-batch takes files of ``BATCH_BYTES`` in all, at least one, so that many small files don't make
    many batches, each with its own state commits, task results and output files.  The table may be one Parquet file or a folder of them; files are taken in order of their modification time.
    """
    schema = table_schema(spark, tables_dir, name)
    path = f"{tables_dir.rstrip('/')}/{name}.parque[t]"
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return spark.readStream.schema(schema).option(*limit).parquet(path)


def batch_path(out: str, batch_id: int) -> str:
    return f"{out}/batch_id={batch_id}"


def write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(out, batch_id))


def batch_writer(out: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each (optionally transformed) batch to its own folder."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch, batch_id) if transform else batch, out, batch_id)

    return sink


def run(stream_writer, checkpoint: str, available_now: bool = True, processing_time: str | None = None):
    """Start a query with its checkpoint; by default process everything available, then stop."""
    w = stream_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "20 seconds")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def batch_ids(spark: SparkSession, out: str) -> list[int]:
    """Batch folders present under ``out`` (listed through Hadoop, so any shared file system works)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(out)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    ids = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def latest_batch(spark: SparkSession, out: str, schema=None) -> DataFrame:
    """The newest complete batch output (for complete-mode results)."""
    ids = batch_ids(spark, out)
    if not ids:
        if schema is None:
            raise FileNotFoundError(f"no batch output under {out}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(batch_path(out, ids[-1]))


def all_batches(spark: SparkSession, out: str, schema=None) -> DataFrame:
    """The union of every batch output (for append-mode results)."""
    ids = batch_ids(spark, out)
    if not ids:
        if schema is None:
            raise FileNotFoundError(f"no batch output under {out}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*[batch_path(out, i) for i in ids])


def previous_batch(spark: SparkSession, out: str, batch_id: int) -> DataFrame | None:
    """The newest batch output strictly before ``batch_id`` (model state as of the previous batch)."""
    ids = [i for i in batch_ids(spark, out) if i < batch_id]
    return spark.read.parquet(batch_path(out, ids[-1])) if ids else None



