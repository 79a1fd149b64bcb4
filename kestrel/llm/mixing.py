"""Mixing sources to target weights.

Every source gets a target number of words from its weight.  The mix is dealt in equal blocks of words:
Sainte-Laguë apportionment gives each block to the source with the highest quotient target / (2 n + 1), n being
the blocks it already has, and then deals a source's blocks to its shards in the same way.  Inside a shard
the documents lie in a seeded random order, and the shard's quota of consecutive blocks is taken from a seeded
starting block, going round as often as the quota says.

Only DataFrame functions are used.  The quotients that are certain to win are counted, not listed, so
apportioning costs a few rows for each source or shard however many blocks there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.rows import pack, unpack
from kestrel.session import shared_dir
from kestrel.sources.tables import read_table

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Blocks of a shard from which on it hardly matters that its quota is rounded to whole ones.
SHARD_BLOCKS = 100


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def apportion(parties: DataFrame, votes: str, seats: Column, within: list[str], ties: list[str]) -> DataFrame:
    """Adds ``quota``: the seats of each party by highest quotients votes / (2 n + 1), separately in each group.

    ``seats`` is the number to deal in the party's group.  Equal quotients go by the columns ``ties``.  With a
    divisor a little above and a little below the final one, the seats of a party are known up to about two;
    only the quotients in between are listed and ranked.  Groups without votes deal nothing.
    """
    group = Window.partitionBy(*within)
    half = F.sum(F.when(F.col(votes) > 0, 0.5).otherwise(0.0)).over(group)
    per_vote = lambda n: F.when(F.col("all_votes") > 0, F.col(votes) * n / F.col("all_votes")).otherwise(0.0)
    known = (
        parties.withColumn("seats_to_deal", seats.cast("long"))
        .withColumn("all_votes", F.sum(votes).over(group))
        .withColumn("half_parties", half)
        .withColumn("sure", F.greatest(F.lit(0), F.floor(per_vote(F.col("seats_to_deal") - F.col("half_parties")) + 0.5) - 1))
        .withColumn("possible", F.when(F.col(votes) > 0, F.floor(per_vote(F.col("seats_to_deal") + F.col("half_parties")) + 0.5) + 1).otherwise(0))
        .withColumn("contested_seats", F.col("seats_to_deal") - F.sum("sure").over(group))
    )
    by_quotient = group.orderBy(F.desc("quotient"), *[F.asc_nulls_last(c) for c in ties], "nth")
    keys = [c for c in parties.columns]
    won = (
        known.withColumn("nth", F.explode(F.when(F.col("possible") > F.col("sure"), F.sequence("sure", F.col("possible") - 1)).otherwise(F.array(F.col("sure")))))
        .withColumn("quotient", F.when(F.col("possible") > F.col("sure"), F.col(votes) / (2 * F.col("nth") + 1)).otherwise(-1.0))
        .withColumn("place", F.row_number().over(by_quotient))
        .groupBy(*keys, "sure")
        .agg(F.count(F.when((F.col("place") <= F.col("contested_seats")) & (F.col("quotient") > 0), 1)).alias("contested_won"))
    )
    return won.select(*keys, (F.col("sure") + F.col("contested_won")).cast("long").alias("quota"))


def source_targets(sizes: DataFrame, share: float, most_repeats: int) -> DataFrame:
    """Adds ``target`` to rows (source, source_size, weight): ``share`` of all words, split by weight.

    No source gets more than ``most_repeats`` times its size; what is cut there goes to the others by weight.
    Sources are taken by the factor at which they reach that limit, so one pass finds all that do.
    """
    limit = F.col("source_size") * most_repeats
    everything = Window.partitionBy()
    order = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum(limit).over(before), F.lit(0))
    free = ~F.col("full")
    return (
        sizes.withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("full", limit <= left / F.sum("weight").over(after) * F.col("weight"))
        .withColumn("factor", (F.col("budget") - F.coalesce(F.sum(F.when(~free, limit)).over(everything), F.lit(0))) / F.sum(F.when(free, F.col("weight"))).over(everything))
        .select("source", "source_size", "weight", F.when(free, F.col("factor") * F.col("weight")).otherwise(limit).cast("double").alias("target"))
    )


def cycled_weights(docs: DataFrame, source: str, weights: tuple[float, ...]) -> DataFrame:
    """(source, weight): the sources by code point, null last, take the given weights in turn."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return docs.select(F.col(source).alias("source")).distinct().select("source", F.get(cycle, place % len(weights)).alias("weight"))


def mix_sources(
    docs: DataFrame, weights: DataFrame, words: Column, identity: Column, source: str = "source",
    share: float = 1.5, most_repeats: int = 2, block_words: int = 16, seed: int = 17,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken``: the words the mix takes of each document.

    ``weights`` has a row (source, weight > 0) for every source, null included.  ``identity`` is a hash of what
    tells documents apart; with it and the seed the order is fixed, so reruns agree in any file layout, and equal
    rows are interchangeable.  ``taken`` counts repeats and never exceeds ``most_repeats`` times the size.
    Documents without words take nothing; an empty table gives an empty table.  New columns replace input
    columns of the same names.

    A source is split into at most about half the square root of the row count shards, so neither a dominant source nor
    the list of its shards becomes one large sort, and into so few that a shard holds about SHARD_BLOCKS blocks or more.
    """
    packed = pack(docs, source=F.col(source), size=words, place=F.xxhash64(F.lit(seed), identity))
    shards = max(1, math.ceil(math.sqrt(docs.count()) / 2))
    filled = F.floor(F.sum("size") / (SHARD_BLOCKS * block_words))
    split = packed.groupBy("source").agg(F.greatest(F.lit(1), F.least(F.lit(shards), filled)).alias("shards")).withColumnRenamed("source", "split_source")
    packed = packed.join(F.broadcast(split), F.col("source").eqNullSafe(F.col("split_source"))).drop("split_source")
    packed = packed.withColumn("shard", F.pmod("place", "shards").cast("int")).drop("shards")
    cells = packed.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    sources = (
        cells.groupBy("source").agg(F.sum("shard_size").alias("source_size")).alias("s")
        .join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")))
        .select("s.source", "s.source_size", "w.weight")
    )
    targets = source_targets(sources, share, most_repeats)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words)
    quotas = apportion(targets, "target", blocks, [], ["source"]).withColumnRenamed("quota", "source_quota")
    dealt = (
        cells.alias("c").join(quotas.alias("q"), F.col("c.source").eqNullSafe(F.col("q.source")))
        .select("c.source", "c.shard", "c.shard_size", "q.source_size", "q.target", "q.source_quota")
    )
    dealt = apportion(dealt, "shard_size", F.col("source_quota"), ["source"], ["shard"]).select(
        "source", "shard", "shard_size", "source_size", "target",
        F.least(F.col("quota") * block_words, F.col("shard_size") * most_repeats).alias("shard_taken"),
    )
    line = Window.partitionBy("source", "shard").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = packed.withColumn("stop", F.sum("size").over(line)).alias("p")
    n = F.col("shard_size")
    start = F.pmod(F.xxhash64(F.lit(seed), "p.source", "p.shard"), F.ceil(n / block_words)) * block_words
    overlap = lambda a, b: F.greatest(F.lit(0), F.least(F.col("stop"), b) - F.greatest(F.col("stop") - F.col("size"), a))
    mixed = (
        placed.join(dealt.alias("d"), F.col("p.source").eqNullSafe(F.col("d.source")) & (F.col("p.shard") == F.col("d.shard")))
        .withColumn("rounds", F.when(n > 0, F.floor(F.col("shard_taken") / n)).otherwise(0))
        .withColumn("rest", F.col("shard_taken") - F.col("rounds") * n)
        .withColumn("first", F.when(n > 0, start).otherwise(0))
    )
    end = F.col("first") + F.col("rest")
    taken = F.col("rounds") * F.col("size") + overlap(F.col("first"), F.least(end, n)) + overlap(F.lit(0), end - n)
    return unpack(
        mixed, docs.columns, size=F.col("size").cast("long"), source_size=F.col("source_size").cast("long"),
        target=F.col("target"), taken=taken.cast("long"),
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words a mix of 150% of the corpus takes of it, sources weighing 3, 1, 2 in turn."""
    shared_dir(spark)
    text = F.col("text")
    sizes = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count(text).alias("words"), F.xxhash64("doc_id", "text").alias("identity")).checkpoint()
    mixed = mix_sources(sizes, cycled_weights(sizes, "source", (3, 1, 2)), F.col("words"), F.col("identity"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")
