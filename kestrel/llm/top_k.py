"""Exact search for the vectors with the largest inner product, on a bit-sliced index.

Vectors are quantised to whole numbers and indexed in shards: for every component and bit there is one bitmap over
the shard's rows.  A query's scores come from adding bitmaps.  Where the query's component has a bit, the component's
slices are added at that bit's weight, inverted if the query's component is negative; three bitmaps of equal weight
become a sum and a carry until one of each weight is left.  The best rows are then picked from the most significant
slice downward, and ties at the boundary go to the smaller identifiers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.session import shared_dir
from kestrel.sources.tables import read_table

#: Rows of an index shard, and queries that a task runs on a shard at once.
SHARD_ROWS, QUERY_ROWS = 8_192, 256
SHARDS = "ids binary, low binary, bits int, slices binary"


def quantised(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component; null for vectors with null, infinite or undefined components."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def padded(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of one matrix; missing components count as zero."""
    out = np.zeros((len(vectors), max((len(v) for v in vectors), default=0)), dtype=np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def build_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Bit slices of (id, vector) rows in shards of up to SHARD_ROWS rows, each sorted by id."""

    def shard(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        values = padded(rows["vector"])
        low = values.min(axis=0)
        values -= low
        bits = int(values.max(initial=0)).bit_length()
        fill = -len(rows) % 64
        planes = (values.T[:, None, :] >> np.arange(bits)[None, :, None]) & 1
        slices = np.packbits(np.pad(planes.astype(np.uint8), ((0, 0), (0, 0), (0, fill))), axis=2, bitorder="little")
        return pd.DataFrame([(rows["id"].to_numpy(dtype=np.int64).tobytes(), low.tobytes(), bits, slices.tobytes())], columns=["ids", "low", "bits", "slices"])

    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        while len(held) >= SHARD_ROWS:
            yield shard(held.iloc[:SHARD_ROWS])
            held = held.iloc[SHARD_ROWS:]
    if held is not None and len(held):
        yield shard(held)


def add_slices(slices: np.ndarray, query: np.ndarray) -> list[np.ndarray]:
    """Bit slices, least significant first, of the rows' scores for ``query`` up to a constant.

    ``slices`` has the axes component, bit and word of 64 rows.
    """
    by_weight: dict[int, list[np.ndarray]] = defaultdict(list)
    size = np.abs(query)
    for bit in range(int(size.max(initial=0)).bit_length()):
        has = (size >> bit) & 1 == 1
        planes = slices[has] ^ np.where(query[has] < 0, np.uint64(2**64 - 1), np.uint64(0))[:, None, None]
        for k in range(slices.shape[1]):
            by_weight[bit + k].append(planes[:, k])
    total, weight = [], 0
    while by_weight:
        rows = np.concatenate(by_weight.pop(weight, [np.zeros((1, slices.shape[2]), np.uint64)]))
        while len(rows) > 1:
            if len(rows) == 2:
                a, b = rows
                rows, carry = (a ^ b)[None], (a & b)[None]
            else:
                third = len(rows) // 3
                a, b, c = rows[:third], rows[third : 2 * third], rows[2 * third : 3 * third]
                either = a ^ b
                rows, carry = np.concatenate([either ^ c, rows[3 * third :]]), (a & b) | (c & either)
            by_weight[weight + 1].append(carry)
        total.append(rows[0] if len(rows) else np.zeros(slices.shape[2], np.uint64))
        weight += 1
    return total


def pick(total: list[np.ndarray], candidates: np.ndarray, k: int) -> np.ndarray:
    """Rows of the k highest scores among ``candidates``, ties by smaller row."""
    sure, open_ = np.zeros_like(candidates), candidates
    count = lambda rows: int(np.bitwise_count(rows).sum())
    for plane in reversed(total):
        high = open_ & plane
        n = count(sure | high)
        if n > k:
            open_ = high
        else:
            sure, open_ = sure | high, open_ & ~plane
            if n == k:
                break
    places = lambda rows: np.flatnonzero(np.unpackbits(rows.view(np.uint8), bitorder="little"))
    chosen = places(sure)
    return np.concatenate([chosen, places(open_)[: k - len(chosen)]]) if len(chosen) < k else chosen


def search_shards(k: int):
    """A function that runs blocks of queries on shards and returns the k best rows of each shard for each query."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, low = np.frombuffer(row.ids, np.int64), np.frombuffer(row.low, np.int64)
                slices = np.frombuffer(row.slices, np.uint64).reshape(len(low), row.bits, -1) if row.bits and len(low) else np.zeros((len(low), 0, -(-len(ids) // 64)), np.uint64)
                everyone = np.packbits(np.arange(slices.shape[2] * 64) < len(ids), bitorder="little").view(np.uint64)
                found = []
                for query_id, query in zip(row.query_ids, padded(pd.Series(row.query_vectors))):
                    query = np.pad(query, (0, max(0, len(low) - len(query))))[: len(low)]
                    candidates = everyone.copy()
                    for own in range(*np.searchsorted(ids, [query_id, query_id + 1])):
                        candidates[own // 64] &= ~(np.uint64(1) << np.uint64(own % 64))
                    rows = pick(add_slices(slices, query), candidates, k)
                    planes = (slices[:, :, rows // 64] >> (rows % 64).astype(np.uint64)) & np.uint64(1)
                    values = (planes.astype(np.int64) << np.arange(row.bits)[None, :, None]).sum(axis=1) + low[:, None]
                    found.append(pd.DataFrame({"query_id": query_id, "id": ids[rows], "score": query @ values}))
                yield pd.concat(found, ignore_index=True)

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` vectors with the largest inner product for each query, all if there are fewer.

    Both tables have rows (id, vector) with whole-numbered components; null vectors and ids take no part, vectors of
    different lengths are compared as if filled up with zeros.  Rows with the query's own id are left out.  Equal
    scores rank by id.  Every block of queries meets every shard once, and only the k best rows of a shard
    leave it.
    """
    shared_dir(vectors.sparkSession)
    known = "id is not null and vector is not null"
    shards = vectors.where(known).select("id", "vector").mapInPandas(build_shards, SHARDS).checkpoint()
    asked = queries.where(known)
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    asked = asked.groupBy(block.alias("block")).agg(F.collect_list("id").alias("query_ids"), F.collect_list("vector").alias("query_vectors"))
    meetings = shards.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(asked, "block").repartition("ids", "block")
    best = meetings.mapInPandas(search_shards(k), "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int").alias("rank"), "id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding among all others."""
    vectors = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), quantised(F.col("embedding")).alias("vector"))
    return nearest(vectors, vectors.where("id % 50 = 0"), 5).withColumnRenamed("id", "vec_id")
