"""Groups of near-identical documents: ProbMinHash signatures, banding and verification.

Every distinct run of five words has a weight, 1 + log(count), and sends arrivals of a Poisson process of that rate
to the components of its text's signature; each component keeps the earliest.  A run stops when its next arrival
would be later than all that are kept.  Two texts agree in a component with their probability Jaccard similarity.

Texts with the same runs count as one.  The others meet in buckets of four equal components.  Each text is first
compared with the first one of its buckets, which links most texts of a group.  Where a bucket's texts are still in
several groups, as texts made from one template are, all of them meet again at their rarest runs: similar texts of two
groups must share one of those, and texts that have only the template in common rarely do.  Where few texts share such
a run, their pairs are compared.  Texts joined by runs that more of them share are a family, which is compared in
blocks: a task finds what connects the texts of two blocks and never lists their pairs.  Texts are linked if the exact
Jaccard similarity of their runs is high enough, and linked texts form a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.rows import pack, unpack, values
from kestrel.llm.words import BASE, WordScanner, mix, runs
from kestrel.operators.graph import component_stars
from kestrel.session import shared_dir
from kestrel.sources.tables import read_table, spread

SHINGLE = 5
#: 20 bands of 4 components find a pair of similarity 0.8 with probability 0.99997.
BANDS, ROWS = 20, 4
#: A prime, so that any step visits all components; the last one is not used in bands.
COMPONENTS = 83
ITEM_BITS = 24
#: Texts that share a rare run and are still compared pair by pair.
FEW = 8
#: Texts of a family's block, and bytes of their runs.
BLOCK_TEXTS, BLOCK_BYTES = 1_000, 2_000_000
SIGNATURE = T.StructType().add("runs_id", T.BinaryType()).add("n_runs", T.IntegerType()).add("bands", T.ArrayType(T.LongType()))


def weighted_shingles(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash, count) of the distinct runs of five words of each text; a shorter text is one run."""
    hashes, inside = runs(words, counts, SHINGLE)
    owner = np.repeat(np.arange(len(counts)), counts)
    owners, found = owner[inside], hashes[inside]
    for short in np.flatnonzero((counts > 0) & (counts < SHINGLE)):
        at = int(counts[:short].sum())
        own = words[at : at + counts[short]]
        owners = np.append(owners, short)
        found = np.append(found, runs(own, np.array([len(own)]), len(own))[0][0])
    order = np.lexsort((found, owners))
    owners, found = owners[order], found[order]
    first = np.ones(len(found), dtype=bool)
    first[1:] = (owners[1:] != owners[:-1]) | (found[1:] != found[:-1])
    at = np.flatnonzero(first)
    return owners[at], found[at], np.diff(np.append(at, len(found)))


def signatures(owners: np.ndarray, items: np.ndarray, weights: np.ndarray, n_texts: int) -> np.ndarray:
    """ProbMinHash signatures, a row of COMPONENTS for each text.

    The k-th arrival of an item goes to a component it has not visited, after an exponential wait whose rate is the
    item's weight times the share of components left.  A component's value packs the arrival's time into its upper
    bits and the item into its lower ones, so the smallest value is the earliest arrival.
    """
    kept = np.full(n_texts * COMPONENTS, np.iinfo(np.uint64).max, dtype=np.uint64)
    item_mask = np.uint64((1 << ITEM_BITS) - 1)
    start = (items >> np.uint64(8)) % np.uint64(COMPONENTS)
    step = (items >> np.uint64(32)) % np.uint64(COMPONENTS - 1) + np.uint64(1)
    time = np.zeros(len(items))
    for k in range(COMPONENTS):
        random = (mix(items + np.uint64((k + 1) * BASE & (1 << 64) - 1)) >> np.uint64(11)).astype(np.float64)
        time = time - np.log((random + 0.5) / (1 << 53)) / weights * (COMPONENTS / (COMPONENTS - k))
        value = (time.view(np.uint64) & ~item_mask) | (items & item_mask)
        np.minimum.at(kept, owners * COMPONENTS + ((start + np.uint64(k) * step) % np.uint64(COMPONENTS)).astype(np.int64), value)
        latest = kept.reshape(n_texts, COMPONENTS).max(axis=1)
        live = value < latest[owners]
        if not live.any():
            break
        owners, items, weights, start, step, time = (x[live] for x in (owners, items, weights, start, step, time))
    return (kept & item_mask).reshape(n_texts, COMPONENTS)


def sign(texts: pa.Array, scanner: WordScanner) -> pa.Array:
    """For each text an id of its set of runs, their number, and its bands' hashes; nulls for texts without words."""
    ids, sizes, bands = [], [], []
    for begin, stop, words, counts in scanner.texts(values(texts)):
        n = stop - begin
        owners, items, times = weighted_shingles(words, counts)
        size = np.bincount(owners, minlength=n)
        sums = np.zeros((n, 2), dtype=np.uint64)
        for column, salt in enumerate((0, BASE)):
            np.add.at(sums[:, column], owners, mix(items ^ np.uint64(salt)))
        rows = signatures(owners, items, 1 + np.log(times), n)[:, : BANDS * ROWS].reshape(n, BANDS, ROWS)
        keys = mix((rows * np.cumprod(np.full(ROWS, BASE, dtype=np.uint64))).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
        ids += [s.tobytes() if c else None for s, c in zip(sums, size)]
        sizes += size.tolist()
        bands += [k if c else None for k, c in zip(keys, size)]
    columns = [pa.array(ids, pa.binary()), pa.array(sizes, pa.int32()), pa.array(bands, pa.list_(pa.int64()))]
    return pa.StructArray.from_arrays(columns, ["runs_id", "n_runs", "bands"])


@F.arrow_udf(SIGNATURE)
def signature(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    scanner = WordScanner()
    for texts in batches:
        yield sign(texts, scanner)


@F.arrow_udf(T.BinaryType())
def shingle_set(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The distinct runs of each text as sorted 32-bit hashes, handed on some texts at a time to keep a task's memory small."""
    scanner = WordScanner()
    for texts in batches:
        for begin, stop, words, counts in scanner.texts(values(texts)):
            owners, items, _ = weighted_shingles(words, counts)
            parts = np.split((items >> np.uint64(32)).astype(np.uint32), np.searchsorted(owners, np.arange(1, stop - begin)))
            yield pa.array([np.unique(p).tobytes() for p in parts], pa.binary())


@F.pandas_udf(T.DoubleType())
def jaccard(left: pd.Series, right: pd.Series) -> pd.Series:
    """Jaccard similarity of two shingle sets."""
    out = []
    for a, b in zip(left, right):
        both = np.sort(np.concatenate([np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)]))
        shared = int((both[1:] == both[:-1]).sum())
        out.append(shared / max(1, len(both) - shared))
    return pd.Series(out, dtype="float64")


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def run_hashes(sets: pa.Array) -> pa.Array:
    """Shingle sets as lists of numbers."""
    return pa.array([np.frombuffer(s, np.int32) for s in values(sets)], pa.list_(pa.int32()))


def rare_runs(texts: DataFrame, threshold: float) -> DataFrame:
    """(run, node, n, place): the rarest shared runs of ``texts`` (node, group, runs), as many as a similar text must share one of.

    With the runs of each text in one common order, the first run that two texts share lies so near the start of
    both that enough runs follow it.  Runs that only one group holds come first, then the others from rare to frequent.
    """
    held = texts.select("node", F.xxhash64("group").alias("group"), (F.length("runs") / 4).cast("int").alias("n"), F.explode(run_hashes("runs")).alias("run"))
    by_group = held.groupBy("run", "group").agg(F.count(F.lit(1)).alias("times"))
    shared = by_group.groupBy("run").agg(F.sum("times").alias("times"), F.count(F.lit(1)).alias("groups")).where("groups > 1").drop("groups").checkpoint()
    ordered = held.join(shared, "run").groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("times", "run"))).alias("runs"))
    # a little off for rounding; the pairs are compared exactly later
    last = F.col("n") - F.ceil(F.col("n") * threshold - 1e-6) + 1
    early = ordered.select("node", "n", F.size("runs").alias("size"), F.posexplode("runs").alias("at", "r"))
    return early.select("r.run", "node", "n", (F.col("n") - F.col("size") + 1 + F.col("at")).alias("place")).where(F.col("place") <= last).checkpoint()


def candidates(rare: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """(a, b): all pairs of texts that share one of their rare runs, are in other groups and can reach the threshold.

    At the first run that two similar texts share, enough runs follow in both.  The one with fewer runs has its share
    of them nearer to its start than the other needs, so only such places of it are joined to the others' rare runs.
    A run of a template, which stands behind the texts' own ones, then brings no pairs, however many texts have it.
    """
    share = threshold / (1 + threshold)
    placed = rare.join(groups.hint("merge"), "node").select("run", "node", "group", "n", (F.col("n") - F.col("place") + 1).alias("left"))
    # from its checkpoint this joins by a plain exchange, so that a frequent run's rows can be split over tasks
    placed = placed.checkpoint()
    shorter = placed.where(F.col("left") >= 2 * share * F.col("n") - 1e-6).toDF("run", "a", "group_a", "n_a", "left_a")
    possible = (
        (F.struct("n_a", "a") < F.struct("n", "node")) & (F.col("group_a") != F.col("group"))
        & (F.least("left_a", "left") >= share * (F.col("n_a") + F.col("n")) - 1e-6)
    )
    return shorter.hint("merge").join(placed, "run").where(possible).select("a", F.col("node").alias("b")).distinct()


def connecting_links(sets: list[bytes], threshold: float) -> list[tuple[int, int]]:
    """Similar pairs of shingle sets, only as many as connect what all similar pairs connect.

    Runs that many sets hold are counted by a matrix product, the others by the lists of their holders.
    """
    n = len(sets)
    sizes = np.array([len(s) // 4 for s in sets])
    owners = np.repeat(np.arange(n), sizes)
    _, which, times = np.unique(np.frombuffer(b"".join(sets), np.uint32), return_inverse=True, return_counts=True)
    frequent = times > n // 8
    often, rare = frequent[which], (times > 1) & ~frequent
    held = np.zeros((n, int(frequent.sum())), dtype=np.float32)
    held[owners[often], (np.cumsum(frequent) - 1)[which[often]]] = 1
    shared = held @ held.T
    owners, which = owners[rare[which]], (np.cumsum(rare) - 1)[which[rare[which]]]
    holders = np.split(owners[np.argsort(which, kind="stable")], np.cumsum(np.bincount(which, minlength=int(rare.sum())))[:-1])
    own = np.split(which, np.searchsorted(owners, np.arange(1, n)))

    links, waiting = [], np.ones(n, dtype=bool)
    for start in range(n):
        reached = [start] if waiting[start] else []
        waiting[start] = False
        while reached:
            at = reached.pop()
            both = shared[at] + np.bincount(np.concatenate([holders[run] for run in own[at]] or [own[at]]), minlength=n)
            found = np.flatnonzero(waiting & (both / np.maximum(1, sizes[at] + sizes - both) >= threshold))
            waiting[found] = False
            links += [(at, other) for other in found]
            reached += found.tolist()
    return links


def family_links(rare: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Edges that connect all similar texts among those that share runs of ``rare`` (run, node).

    Texts that such runs join, directly or through others, are a family.  It is dealt to blocks of bounded size, and a
    task takes two of them, so that families of any size are compared by many tasks.
    """
    heads = rare.groupBy("run").agg(F.min("node").alias("dst"))
    stars = component_stars(rare.join(heads.hint("merge"), "run").select(F.col("node").alias("src"), "dst"))
    named = rare.select("node").distinct().join(stars.withColumnRenamed("id", "node").hint("merge"), "node", "left")
    members = named.select("node", F.coalesce("component", "node").alias("family")).join(sets.select("node", "runs").hint("merge"), "node").checkpoint()
    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum(F.length("runs")) / BLOCK_BYTES)).cast("int")
    sized = members.groupBy("family").agg(blocks.alias("blocks")).checkpoint()
    dealt = members.join(sized, "family").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    # two blocks are compared as one, which covers the pairs inside each
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block")))
    met = dealt.select("family", "block", "node", "runs", F.explode(others).alias("other"))

    def compare(texts: pd.DataFrame) -> pd.DataFrame:
        links = np.array(connecting_links(texts["runs"].tolist(), threshold), dtype=np.int64).reshape(-1, 2)
        nodes = texts["node"].to_numpy()
        return pd.DataFrame({"src": nodes[links[:, 0]], "dst": nodes[links[:, 1]]})

    pairs = met.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).select("family", "low", "high", "node", "runs")
    return pairs.groupBy("family", "low", "high").applyInPandas(compare, "src binary, dst binary")


def similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose exact similarity reaches the threshold, as edges.

    Several of these joins follow each other, and what each would broadcast adds up on the driver; so they sort and merge.
    """
    sets = sets.hint("merge")
    with_a = pairs.join(sets.select(F.col("node").alias("a"), F.col("runs").alias("runs_a"), F.col("n").alias("n_a")), "a")
    with_b = with_a.join(sets.select(F.col("node").alias("b"), F.col("runs").alias("runs_b"), F.col("n").alias("n_b")), "b")
    possible = F.least("n_a", "n_b") >= threshold * F.greatest("n_a", "n_b")
    return with_b.where(possible).where(jaccard("runs_a", "runs_b") >= threshold).select(F.col("a").alias("src"), F.col("b").alias("dst"))


def followed(groups: DataFrame, steps: int) -> DataFrame:
    """``groups`` (node, group) with each group replaced by the group of the text it is named after, ``steps`` times."""
    for _ in range(steps):
        groups = groups.join(groups.toDF("group", "next"), "group", "left").select("node", F.coalesce("next", "group").alias("group"))
    return groups


def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (node, group) after each group that ``links`` join to smaller ones has taken the name of the smallest.

    Texts of one name belong together, but a long row of linked groups needs several turns to get one name.
    """
    ends = links.join(groups.toDF("src", "group_a").hint("merge"), "src").join(groups.toDF("dst", "group_b").hint("merge"), "dst")
    smaller = ends.groupBy(F.greatest("group_a", "group_b").alias("group")).agg(F.min(F.least("group_a", "group_b")).alias("smaller")).checkpoint()
    return groups.join(smaller.hint("merge"), "group", "left").select("node", F.coalesce("smaller", "group").alias("group")).checkpoint()


def document_key(document_id: Column, text: Column) -> Column:
    """Tells documents apart by id and text; equal rows share a key."""
    return F.md5(F.concat(F.coalesce(document_id.cast("string"), F.lit("")), F.lit("\0"), F.coalesce(text, F.lit(""))).cast("binary"))


def duplicate_groups(docs: DataFrame, document_id: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """(key, id, class_id, first): for every row of ``docs`` its key, its group and whether its key leads the group.

    Two texts are linked if the Jaccard similarity of their runs of five words (in lower case) is at least
    ``threshold``; a text of fewer words is one run.  A group is what links connect; ``class_id`` is its smallest id.
    Null texts and texts without words are alone under their own ids.  Equal rows share a key, and if it
    leads, all of them are marked ``first``.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    rows = docs.select(document_key(F.col(document_id), F.col(text)).alias("key"), F.col(document_id).alias("id"), F.col(text).alias("text"))
    signed = rows.withColumn("s", signature("text")).select("key", "id", F.coalesce("s.runs_id", F.col("key").cast("binary")).alias("node"), "s.bands").checkpoint()

    nodes = signed.where(F.col("bands").isNotNull()).groupBy("node").agg(F.min("bands").alias("bands"), F.min("key").alias("key"))
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    # from its checkpoint this joins by a plain exchange, so that a large bucket's rows can be split over tasks
    heads = buckets.groupBy("bucket").agg(F.min("node").alias("head"), F.count(F.lit(1)).alias("members")).where("members > 1").checkpoint()
    met = buckets.join(heads, "bucket").checkpoint()
    pairs = met.where("node != head").select(F.col("node").alias("a"), F.col("head").alias("b")).distinct()

    wanted = nodes.select("node", "key").join(met.select("node").distinct(), "node")
    sets = rows.select("key", "text").join(wanted, "key").dropDuplicates(["node"]).select("node", shingle_set("text").alias("runs")).withColumn("n", F.length("runs")).checkpoint()

    # most texts of a group share a head; the other heads are compared where that leaves groups apart
    nearest = pairs.groupBy("a").agg(F.min("b").alias("b"))
    links = [similar(nearest, sets, threshold).checkpoint()]
    # a head is smaller than its texts, so following heads leads to the smallest; groups cut short cost comparisons, not links
    headed = sets.select("node").join(links[0].toDF("node", "group"), "node", "left").select("node", F.coalesce("group", "node").alias("group"))
    groups = followed(headed.checkpoint(), 2).checkpoint()
    apart = (
        pairs.join(nearest, ["a", "b"], "left_anti").join(groups.toDF("a", "group_a"), "a").join(groups.toDF("b", "group_b"), "b")
        .where("group_a != group_b").select("a", "b")
    )
    links.append(similar(apart, sets, threshold).checkpoint())
    groups = merged(groups, links[-1])

    # in a bucket of two, the pair has been compared
    placed = met.where("members > 2").join(groups, "node").select("bucket", "node", "group")
    several = placed.groupBy("bucket").agg(F.min("group").alias("least"), F.max("group").alias("greatest")).where("least != greatest").select("bucket")
    divided = placed.join(several, "bucket").select("node", "group").distinct().join(sets, "node").select("node", "group", "runs").checkpoint()
    rare = rare_runs(divided, threshold)
    held = rare.join(rare.groupBy("run").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1").checkpoint(), "run").checkpoint()
    few = held.where(F.col("holders") <= FEW).drop("holders")
    links.append(similar(candidates(few, divided.select("node", "group"), threshold), sets, threshold))
    links.append(family_links(held.where(F.col("holders") > FEW).select("run", "node"), divided, threshold))
    stars = component_stars(reduce(DataFrame.unionByName, links))

    grouped = signed.select("key", "id", "node").join(stars.withColumnRenamed("id", "node"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    # from its checkpoint this joins by a plain exchange, so that a large group's rows can be split over tasks
    leads = grouped.groupBy("component").agg(F.min("id").alias("class_id"), F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("lead")).checkpoint()
    return grouped.join(leads, "component").select("key", "id", "class_id", (F.col("key") == F.col("lead.key")).alias("first"))


def without_near_duplicates(docs: DataFrame, document_id: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """One document of each group, the one with the smallest id; of equal rows one stays.  Columns are unchanged."""
    followers = duplicate_groups(docs, document_id, text, threshold).where(F.col("first")).select("key").distinct()
    packed = pack(docs, key=document_key(F.col(document_id), F.col(text)))
    return unpack(packed.join(followers, "key").dropDuplicates(["key"]), docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-identical documents that each document belongs to, named by its smallest ``doc_id``."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return duplicate_groups(docs).select(F.col("id").alias("doc_id"), "class_id")
