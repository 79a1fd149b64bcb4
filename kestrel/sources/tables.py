"""Loading the named Parquet tables of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table, ``<tables_dir>/<name>.parquet``.  Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_schema(spark: SparkSession, tables_dir: str, name: str):
    """The stored schema of a table, for readers (such as streams) that need it declared."""
    return read_table(spark, tables_dir, name).schema


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Fan a narrow scan out before CPU-heavy per-row work (parsing XML, regexes, tokenising).

    A table stored as one file with one row group is read by a single task; when the scan yields fewer
    partitions than the cluster's default parallelism, the rows are redistributed round-robin.  Large
    tables already scan in many splits and pass through unchanged, so no shuffle is added at scale.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)
