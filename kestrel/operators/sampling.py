"""Sampling and splitting: seeded, and where stated independent of partitioning."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TWO_63 = float(2**63)


def hash_uniform(seed: int, cols: Sequence[str | Column]) -> Column:
    """A value in [0, 1) from a 64-bit hash of the seed and the row's columns: same row, same value, anywhere."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.abs(h.cast("double")) / F.lit(_TWO_63))


def random_split_parts(df: DataFrame, test_fraction: float, seed: int, part: str = "part") -> DataFrame:
    """Label each row 'train' or 'test' by a hash of its values; the split does not depend on partitioning."""
    u = hash_uniform(seed, df.columns)
    return df.withColumn(part, F.when(u < test_fraction, F.lit("test")).otherwise(F.lit("train")))


def with_copy_number(df: DataFrame, name: str = "_copy") -> DataFrame:
    """Rows with a number that tells equal rows apart, from 1 on.

    Equal rows are counted and laid out again, so draws from a row's hash and its number depend on the data alone, not
    on files, partitions or cores.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_times"))
    return counted.withColumn(name, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_times")))).drop("_times")


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``; the same seed keeps the same rows in any layout."""
    return with_copy_number(df).where(hash_uniform(seed, [*df.columns, "_copy"]) < fraction).drop("_copy")


def poisson_draw(u: Column, rate: Column, most_rate: float) -> Column:
    """A Poisson count by inversion of the uniform draw ``u``.

    Terms are added until what is left is below the resolution of a double for every rate up to ``most_rate``.
    """
    terms = math.ceil(most_rate + 12 * math.sqrt(most_rate) + 25)
    start = F.struct(F.exp(-rate).alias("below"), F.exp(-rate).alias("p"), F.lit(0).alias("k"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)), start,
        lambda a, j: F.struct((a["below"] + a["p"] * rate / j).alias("below"), (a["p"] * rate / j).alias("p"), (a["k"] + F.when(a["below"] <= u, 1).otherwise(0)).alias("k")),
        lambda a: a["k"],
    )


def sample_with_replacement(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Poisson sample: each row appears k ~ Poisson(fraction) times, the same in any layout."""
    times = poisson_draw(hash_uniform(seed, [*df.columns, "_copy"]), F.lit(float(fraction)), fraction)
    return with_copy_number(df).withColumn("_times", times).where("_times > 0").select(*df.columns, F.explode(F.sequence(F.lit(1), "_times")).alias("_copy")).drop("_copy")


def exact_stratified_sample(df: DataFrame, stratum: str, fraction: float, seed: int, buckets: int = 4096, rounded: Callable[[Column], Column] = F.ceil) -> DataFrame:
    """Exactly ``fraction * n`` rows, rounded up or by ``rounded``, from each stratum of ``n`` rows, without replacement.

    Every row gets a 64-bit draw from its hash.  Draws are cut into ``buckets`` ranges; counting rows per
    (stratum, range) gives a small table whose running totals show, for each stratum, which ranges are taken
    whole and which single range holds the cut.  Only the rows of that boundary range are ranked, so a
    stratum holding a third of all rows is never gathered into one task.
    """
    draw = F.xxhash64(F.lit(seed), *df.columns, "_copy")
    b = (F.shiftrightunsigned(draw, 64 - buckets.bit_length() + 1)).cast("int")
    drawn = with_copy_number(df).withColumn("_draw", draw).withColumn("_bucket", b)
    per_bucket = drawn.groupBy(stratum, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(stratum).orderBy("_bucket")
    totals = per_bucket.select(
        stratum,
        "_bucket",
        "_n",
        F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.sum("_n").over(Window.partitionBy(stratum)).alias("_total"),
    ).fillna(0, ["_before"])
    quota = rounded(F.col("_total") * F.lit(fraction))
    plan = totals.select(stratum, "_bucket", "_before", (quota - F.col("_before")).alias("_room"), "_n").where(F.col("_room") > 0)
    joined = drawn.join(plan, [stratum, "_bucket"])
    whole = joined.where(F.col("_room") >= F.col("_n"))
    edge = joined.where(F.col("_room") < F.col("_n"))
    rank = F.row_number().over(Window.partitionBy(stratum, "_bucket").orderBy("_draw", *[c for c in df.columns]))
    edge = edge.withColumn("_r", rank).where(F.col("_r") <= F.col("_room")).drop("_r")
    return whole.unionByName(edge).select(*df.columns)


def sample_n(df: DataFrame, n: int, seed: int, cols: Sequence[str] | None = None) -> DataFrame:
    """Exactly n rows (or all when fewer), the n smallest seeded hashes: a top-k, not a full sort."""
    u = hash_uniform(seed, list(cols or df.columns))
    return df.withColumn("_h", u).orderBy("_h", *df.columns).limit(n).drop("_h")


def sample_by_key(df: DataFrame, key: str, fractions: dict, seed: int, replace: bool = False) -> DataFrame:
    """Approximate stratified sample; with replacement each row repeats Poisson(fraction) times."""
    rate = F.coalesce(*[F.when(F.col(key) == F.lit(k), F.lit(float(v))) for k, v in fractions.items()], F.lit(0.0))
    numbered, draw = with_copy_number(df), hash_uniform(seed, [*df.columns, "_copy"])
    if not replace:
        return numbered.where(draw < rate).drop("_copy")
    drawn = numbered.withColumn("_times", poisson_draw(draw, rate, max(fractions.values(), default=0.0))).where("_times > 0")
    return drawn.select(*df.columns, F.explode(F.sequence(F.lit(1), "_times")).alias("_copy")).drop("_copy")


def random_split(df: DataFrame, weights: list[float], seed: int, id_cols: Sequence[str] | None = None) -> list[DataFrame]:
    """Disjoint parts by hash ranges of the id columns (independent of partitioning); ``randomSplit``
    when no id is given."""
    if not id_cols:
        return df.randomSplit(weights, seed)
    total = float(sum(weights))
    u = hash_uniform(seed, list(id_cols))
    tagged = df.withColumn("_u", u)
    parts, lo = [], 0.0
    for i, w in enumerate(weights):
        hi = 2.0 if i == len(weights) - 1 else lo + w / total
        parts.append(tagged.where((F.col("_u") >= lo) & (F.col("_u") < hi)).drop("_u"))
        lo = hi
    return parts
