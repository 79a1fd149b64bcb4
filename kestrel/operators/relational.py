"""Relational operators: first-arrival deduplication, row indexes, top-k per group and prefix joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.session import shared_dir


def first_by(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """One row per key: the row with the smallest ``order`` value (the first arrival).

    A hash aggregate with ``min_by``, so map-side partial aggregation collapses redeliveries before the
    shuffle and a hot key costs one row per partition, not one task holding the whole group.
    """
    rest = [c for c in df.columns if c not in key]
    picked = df.groupBy(*key).agg(F.min_by(F.struct(*rest), F.col(order)).alias("_first"))
    return picked.select(*key, *[F.col(f"_first.{c}").alias(c) for c in rest])


def last_by(df: DataFrame, key: Sequence[str], order: str | Column) -> DataFrame:
    """One row per key: the row with the largest ``order`` value (the latest version)."""
    rest = [c for c in df.columns if c not in key]
    order_col = F.col(order) if isinstance(order, str) else order
    picked = df.groupBy(*key).agg(F.max_by(F.struct(*rest), order_col).alias("_last"))
    return picked.select(*key, *[F.col(f"_last.{c}").alias(c) for c in rest])


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds a column that is costly to compute and read by several later steps.

    Filters and projections above would otherwise each repeat the expression; they do not move through a generator.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def with_row_index(df: DataFrame, order_by: Sequence[str], name: str = "row_index", partitions: int | None = None) -> DataFrame:
    """Consecutive 0-based positions in the order of ``order_by`` without a single-partition window.

    The rows are range-partitioned on the ordering columns, with a hash of the row after them so that one common value
    spreads over several partitions.  Rows are numbered inside their partition; the counts of the partitions (one
    small row each) give the offsets.  The numbered rows are checkpointed, since a partition that is computed again
    must not number them differently.
    """
    shared_dir(df.sparkSession)
    n_parts = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.withColumn("_tie", F.xxhash64(*df.columns)).repartitionByRange(n_parts, *order_by, "_tie").sortWithinPartitions(*order_by, "_tie")
    place = F.monotonically_increasing_id()  # partition in the upper bits, place in it in the lower 33
    numbered = ranged.drop("_tie").withColumn("_place", place).checkpoint()
    part, local = F.shiftright("_place", 33), F.col("_place").bitwiseAND((1 << 33) - 1)
    numbered = numbered.select(*df.columns, part.alias("_pid"), local.alias("_local"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return numbered.join(F.broadcast(offsets), "_pid").select(*df.columns, (F.col("_local") + F.col("_offset")).alias(name))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (which must end in a unique tie-break)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)


def prefixes(text: Column, max_len: Column | None = None) -> Column:
    """All non-empty prefixes of a string, shortest first."""
    n = F.length(text) if max_len is None else F.least(F.length(text), max_len)
    return F.transform(F.sequence(F.lit(1), n), lambda i: F.substring(text, 1, i))


# --- projections and filters ----------------------------------------------------------------------


def project(df: DataFrame, exprs: dict[str, Column | str]) -> DataFrame:
    """Select, rename and compute columns (nested fields by dotted name): ``{"out": expr}``."""
    return df.select(*[(F.col(e) if isinstance(e, str) else e).alias(name) for name, e in exprs.items()])


def filter_equal(df: DataFrame, col: str, value, negate: bool = False) -> DataFrame:
    """Rows equal (or, negated, unequal) to a value; nulls never match either way."""
    cond = F.col(col) == F.lit(value)
    return df.where(~cond if negate else cond)


def filter_range(df: DataFrame, col: str, lo=None, hi=None, inclusive: bool = False) -> DataFrame:
    """Strict thresholds by default, ``BETWEEN`` when inclusive; nulls fail."""
    c = F.col(col)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & ((c >= lo) if inclusive else (c > lo))
    if hi is not None:
        cond = cond & ((c <= hi) if inclusive else (c < hi))
    return df.where(cond & c.isNotNull())


def filter_text(df: DataFrame, col: str, pattern: str, how: str = "contains", negate: bool = False) -> DataFrame:
    """Case-sensitive ``contains``, ``startswith`` or SQL ``like`` filter."""
    c = F.col(col)
    cond = {"contains": c.contains(pattern), "startswith": c.startswith(pattern), "like": c.like(pattern)}[how]
    return df.where(~cond if negate else cond)


def filter_present(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows with a null or empty-string value in any of ``cols``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & (F.col(c).cast("string") != "")
    return df.where(cond)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows of a declared record type matched by field name; values that do not convert become null."""
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def split_fields(df: DataFrame, col: str, sep: str, names: list[str]) -> DataFrame:
    """Split a string into named, trimmed fields (missing parts are null)."""
    parts = F.split(F.col(col), sep)
    return df.select("*", *[F.trim(F.get(parts, i)).alias(n) for i, n in enumerate(names)])


def explode_tokens(df: DataFrame, col: str, pattern: str = "[ \t\r\n]+", name: str = "token") -> DataFrame:
    """One row per non-empty token."""
    toks = F.array_remove(F.split(F.coalesce(F.col(col), F.lit("")), pattern), "")
    return df.select("*", F.explode(toks).alias(name))


def explode_nested(df: DataFrame, paths: list[tuple[str, str]]) -> DataFrame:
    """Flatten nested arrays level by level, keeping parent fields: ``[(array_path, alias), ...]``."""
    out = df
    for path, alias in paths:
        out = out.select("*", F.explode(F.col(path)).alias(alias))
    return out


def run_sql(spark, sql: str, views: dict[str, DataFrame], scope: str = "session") -> DataFrame:
    """Register frames as session (or cross-session ``global_temp``) views and run SQL over them."""
    for name, frame in views.items():
        if scope == "global":
            frame.createOrReplaceGlobalTempView(name)
        else:
            frame.createOrReplaceTempView(name)
    return spark.sql(sql)


# --- joins ----------------------------------------------------------------------------------------


def join_inner(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "inner")


def join_left(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "left")


def join_right(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "right")


def join_full(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Full outer join with one merged key column per key (USING semantics)."""
    return left.join(right, on, "full")


def lookup_join(df: DataFrame, dim: DataFrame, key: Column, dim_key: str, value: str, default: str | None = "Unknown") -> DataFrame:
    """Left lookup of ``value`` in a dimension with unique keys; a missing key gives ``default``.

    Spark broadcasts the dimension when its size statistics are under the broadcast threshold and
    shuffles both sides otherwise, so a dimension that grows never floods executor memory.
    """
    looked = df.withColumn("_lookup_key", key).join(dim.select(F.col(dim_key).alias("_lookup_key"), F.col(value).alias("_lookup_value")), "_lookup_key", "left")
    return looked.withColumn(value, F.coalesce("_lookup_value", F.lit(default))).drop("_lookup_key", "_lookup_value")


def shortest_prefix_join(df: DataFrame, dim: DataFrame, col: str, prefix: str, value: str, default: str | None = "Unknown") -> DataFrame:
    """For each row, ``value`` of the shortest dimension ``prefix`` that starts ``col`` (an equi-join on
    generated prefixes, not a nested loop).  Rows are counted once per distinct text before the join."""
    keys = df.select(F.col(col).alias("_t")).distinct()
    cand = keys.select("_t", F.posexplode(prefixes(F.col("_t"))).alias("_len", "_p"))
    best = cand.join(dim.select(F.col(prefix).alias("_p"), F.col(value).alias("_v")), "_p").groupBy("_t").agg(F.min_by("_v", "_len").alias("_v"))
    out = df.join(best, df[col].eqNullSafe(best["_t"]), "left")
    return out.withColumn(value, F.coalesce("_v", F.lit(default))).drop("_t", "_v")


def prefix_join(df: DataFrame, dim: DataFrame, col: str, prefix: str, sep: str = " ") -> DataFrame:
    """Left join on ``col`` starting with ``prefix + sep``; every match kept, no match gives nulls.

    Candidate prefixes are the texts before each separator, so the join is an equi-join.
    """
    parts = F.split(F.col("_t"), sep)
    heads = F.transform(F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(0))), lambda k: F.array_join(F.slice(parts, 1, k), sep))
    keys = df.select(F.col(col).alias("_t")).distinct().where(F.col("_t").contains(sep))
    cand = keys.select("_t", F.explode(F.array_distinct(heads)).alias(prefix))
    matches = cand.join(dim, prefix)
    return df.join(matches, df[col] == matches["_t"], "left").drop("_t")


# --- aggregations ---------------------------------------------------------------------------------


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("count"))


def count_by(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def count_distinct(df: DataFrame, cols: list[str]) -> DataFrame:
    """Exact distinct count of each column beside the row total."""
    return df.agg(F.count(F.lit(1)).alias("rows"), *[F.count_distinct(c).alias(f"distinct_{c}") for c in cols])


def product(df: DataFrame, col: str, keys: list[str] | None = None) -> DataFrame:
    """Multiplicative reduction (a double), per key or overall."""
    agg = F.product(F.col(col).cast("double")).alias("product")
    return df.groupBy(*keys).agg(agg) if keys else df.agg(agg)


def avg_by(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Count, total and mean per key, ignoring nulls of ``col``."""
    return df.groupBy(*keys).agg(F.count(col).alias("count"), F.sum(col).alias("total"), F.avg(col).alias("mean"))


def collect_by(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Sorted list of values per key, duplicates kept.  Each list lives in one row, so use it only where a
    group's values are known to be few (the airport names of a country, for instance)."""
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(col)).alias(col))


def bucket_histogram(df: DataFrame, col: str, width: float, mode: str = "truncate") -> DataFrame:
    """Ordered counts per fixed-width bucket, by truncation toward zero or by rounding half up; null is a bucket."""
    x = F.col(col) / F.lit(width)
    b = (x.cast("bigint") if mode == "truncate" else F.floor(x + F.lit(0.5))) * F.lit(width)
    return df.groupBy(b.alias("bucket")).agg(F.count(F.lit(1)).alias("count")).orderBy(F.asc_nulls_first("bucket"))


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Count and share per class, with a dense index in label order (a window over the small result)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    w = Window.orderBy(label)
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(label, "count", (F.col("count") / total).alias("share"), (F.dense_rank().over(w) - 1).alias("index"))


# --- sorts, limits, sets --------------------------------------------------------------------------


def sort_rows(df: DataFrame, cols: list[str], ascending: bool | list[bool] = True) -> DataFrame:
    """Total order: nulls first ascending and last descending."""
    asc = ascending if isinstance(ascending, list) else [ascending] * len(cols)
    return df.orderBy(*[F.asc_nulls_first(c) if a else F.desc_nulls_last(c) for c, a in zip(cols, asc)])


def sorted_avg_by(df: DataFrame, key: str, col: str, by: str = "key") -> DataFrame:
    means = avg_by(df, [key], col)
    return means.orderBy(key) if by == "key" else means.orderBy(F.desc("mean"), key)


def take(df: DataFrame, n: int, order_by: list[Column]) -> DataFrame:
    """First n rows of a total order (planned as a top-k, no full sort)."""
    return df.orderBy(*order_by).limit(n)


def top_k(df: DataFrame, score: str, k: int, tie_break: str) -> DataFrame:
    return df.orderBy(F.desc(score), F.asc(tie_break)).limit(k)


def union_all(frames: list[DataFrame], drop_lines_starting: str | None = None, line_col: str = "line") -> DataFrame:
    """Bag union by column name, optionally without header or directive lines."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    if drop_lines_starting is not None:
        out = out.where(~F.col(line_col).startswith(drop_lines_starting))
    return out


def intersect(a: DataFrame, b: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct values present in both inputs."""
    return a.select(*cols).intersect(b.select(*cols))


def distinct(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    return df.select(*cols).distinct() if cols else df.distinct()
