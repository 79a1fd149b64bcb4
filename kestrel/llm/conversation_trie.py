"""Shared beginnings of conversations as one prefix trie.

Every turn becomes a digest of its role and text, so texts stay where they are and conversations are short sequences of
digests.  Equal sequences become one row before anything is sorted, however many conversations have them.

The distinct sequences are sorted into range shards.  A shard numbers its digests and puts its sequences into a ternary
search tree, the middle one first, which keeps the search among a node's children short.  Going through the
nodes from the last to the first adds up members, leaves and savings without recursion.

Only nodes on a shard's border can be in two shards: beginnings that its first sequence has in common with the shard
before, or its last one with the shard after.  How long those are is known before the trees are built, and each
node counts as new in its first shard alone, so the shards' figures for a border node only need adding up.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import shared_dir

#: Turns of one shard; its tree takes about 1 kB for each.
SHARD_TURNS = 200_000
#: Nodes written at once.
BATCH = 20_000

FIGURES = "n_convs long, n_children long, n_leaves long, saved_tokens long"
NODES = f"key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, {FIGURES}, ends_sha256 string"


class TernaryTree:
    """A trie of number sequences: ``low`` and ``high`` lead to siblings, ``down`` to the first child; node 0 is the root.

    A node's parent always has a smaller number than the node.
    """

    def __init__(self):
        self.number, self.low, self.high, self.down, self.parent, self.depth = [-1], [0], [0], [0], [-1], [0]

    def new(self, number: int, parent: int) -> int:
        for column, value in ((self.number, number), (self.low, 0), (self.high, 0), (self.down, 0), (self.parent, parent), (self.depth, self.depth[parent] + 1)):
            column.append(value)
        return len(self.number) - 1

    def path(self, sequence: list[int]) -> list[int]:
        """The nodes of a sequence from the root down; missing ones are added."""
        nodes = [0]
        for number in sequence:
            parent = nodes[-1]
            links, at = self.down, parent
            while links[at] and self.number[links[at]] != number:
                at = links[at]
                links = self.low if number < self.number[at] else self.high
            if not links[at]:
                links[at] = self.new(number, parent)
            nodes.append(links[at])
        return nodes


def middle_first(n: int) -> Iterator[int]:
    """0 to n - 1: the middle, then each half in the same way."""
    spans = [(0, n)]
    while spans:
        begin, stop = spans.pop()
        if begin < stop:
            middle = (begin + stop) // 2
            yield middle
            spans += [(middle + 1, stop), (begin, middle)]


def id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(sequence, ends_sha256) from (sequence, ids) in order, where a sequence's ids may come in several pieces."""
    sequence, digest = None, None
    for batch in batches:
        done = []
        for at in range(batch.num_rows):
            row = {name: batch.column(name)[at].as_py() for name in ("sequence", "ids")}
            if row["sequence"] != sequence:
                done += [(sequence, digest.hexdigest())] if digest else []
                sequence, digest = row["sequence"], hashlib.sha256(row["ids"].encode())
            else:
                digest.update(b"," + row["ids"].encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["sequence", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (sequence, digest.hexdigest())], ["sequence", "ends_sha256"])


def shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard.  Those with a ``key`` may have parts in other shards, all others are complete."""
    found = [row for batch in batches for at in range(0, batch.num_rows, 1_000) for row in batch.slice(at, 1_000).to_pylist()]
    if not found:
        return
    before, after = found[0]["before"], found[0]["after"]
    numbers = {code: i for i, code in enumerate(sorted({c for e in found for c in e["codes"]}))}
    tree, chars, ends = TernaryTree(), [0], {}
    for i in middle_first(len(found)):
        path = tree.path([numbers[c] for c in found[i]["codes"]])
        new = len(tree.number) - len(chars)
        chars += found[i]["chars"][len(found[i]["chars"]) - new :] if new else []
        ends[path[-1]] = found[i]

    first, last = (tree.path([numbers[c] for c in e["codes"]]) for e in (found[0], found[-1]))
    seen_before = set(first[: before + 1])
    keys: dict[int, bytes] = {}
    for path, ending, shared in ((first, found[0], before), (last, found[-1], after)):
        prefix = hashlib.sha256()
        for depth in range(shared + 1):
            prefix.update(ending["codes"][depth - 1] if depth else b"")
            keys[path[depth]] = prefix.digest()

    size = len(tree.number)
    members, children, leaves, saved, least = [0] * size, [0] * size, [0] * size, [0] * size, [None] * size
    goes_on = last[-1] if after == len(last) - 1 else None
    for node in range(size - 1, -1, -1):
        if node in ends:
            members[node] += ends[node]["n"]
            least[node] = ends[node]["least"] if least[node] is None else min(least[node], ends[node]["least"])
        if not tree.down[node] and node != goes_on:
            leaves[node] = 1
        new = node not in seen_before
        saved[node] += (members[node] - new) * chars[node]
        parent = tree.parent[node]
        if parent >= 0:
            members[parent] += members[node]
            children[parent] += new
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
            least[parent] = least[node] if least[parent] is None else min(least[parent], least[node])

    for at in range(0, size, BATCH):
        nodes = range(at, min(size, at + BATCH))
        parents = [tree.parent[n] for n in nodes]
        columns = {
            "key": [keys.get(n) for n in nodes], "parent_key": [keys.get(p) for p in parents],
            "conv_id": [least[n] for n in nodes], "depth": [tree.depth[n] for n in nodes], "parent_conv_id": [least[p] if p >= 0 else None for p in parents],
            "n_convs": members[at : at + BATCH], "n_children": children[at : at + BATCH], "n_leaves": leaves[at : at + BATCH], "saved_tokens": saved[at : at + BATCH],
            "ends_sha256": [ends[n]["ends_sha256"] if n in ends else None for n in nodes],
        }
        types = {"key": pa.binary(), "parent_key": pa.binary(), "ends_sha256": pa.string()}
        yield pa.RecordBatch.from_pydict({name: pa.array(c, types.get(name, pa.int64())) for name, c in columns.items()})


def sequences(turns: DataFrame, ids: DataFrame, conversation_id: str, turn: str, role: str, text: str) -> DataFrame:
    """(conv, codes, chars, sequence): for each conversation its turns' digests and lengths in order, and a digest of them all."""
    part = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    # the role's length keeps a role's end apart from a text's beginning
    code = F.unhex(F.sha2(F.concat(F.char_length(part(role)).cast("string"), F.lit(":"), part(role), part(text)).cast("binary"), 256))
    one = F.struct(F.col(turn).alias("turn"), code.alias("code"), F.char_length(part(text)).cast("long").alias("chars"))
    rows = turns.select(F.col(conversation_id).cast("long").alias("conv"), one.alias("one"))
    rows = rows.unionByName(ids.select(F.col(ids.columns[0]).cast("long").alias("conv")), allowMissingColumns=True).where("conv IS NOT NULL")
    ordered = rows.groupBy("conv").agg(F.sort_array(F.collect_list("one")).alias("turns"))
    codes = F.col("turns.code")
    return ordered.select("conv", codes.alias("codes"), F.col("turns.chars").alias("chars"), F.sha2(F.array_join(F.transform(codes, F.hex), "").cast("binary"), 256).alias("sequence"))


def endings(held: DataFrame) -> DataFrame:
    """(sequence, ends_sha256): the SHA-256 of the ascending, comma-joined ids of the conversations with that sequence.

    A sequence of very many conversations is sorted in several tasks, each of which joins its ids to one piece of text.
    """
    dealt = held.select("sequence", "conv").repartitionByRange("sequence", "conv")
    pieces = dealt.groupBy("sequence", F.spark_partition_id().alias("part")).agg(F.min("conv").alias("first"), F.array_join(F.sort_array(F.collect_list("conv")), ",").alias("ids"))
    return pieces.repartition("sequence").sortWithinPartitions("sequence", "first").select("sequence", "ids").mapInArrow(id_digests, "sequence string, ends_sha256 string")


def shared_length(a: Column, b: Column) -> Column:
    """How many elements two different arrays have in common at their beginning; -1 if one is null."""
    differs = F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y))
    return F.coalesce(F.array_position(differs, F.lit(True)) - 1, F.lit(-1)).cast("int")


def conversation_trie(
    turns: DataFrame, conversation_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", ids: DataFrame | None = None,
) -> DataFrame:
    """One row for each node of the trie of all conversations' turns, the textless root included.

    A node is a distinct sequence of first turns (role and text, null being empty); conversations that begin with it are its
    members.  The row has ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``, null for the root; ``n_convs``,
    ``n_children`` and ``n_leaves``, the childless nodes below it or itself; ``saved_tokens``, the characters
    that need not be stored or computed again if each node's text is kept once, summed over the node and all below it; and
    ``ends_sha256``, the SHA-256 of the comma-joined ids of the members that end at the node.

    Turns go by ``turn``, null first, equal ones by a digest of what they say; repeated rows are repeated turns.
    Rows without a conversation id are left out.  Conversations without turns can be named in the first column of
    ``ids`` and are members of the root.  Without any conversation the result is empty.  A conversation's digests
    (40 bytes a turn) must fit into a task.
    """
    spark = turns.sparkSession
    shared_dir(spark)
    held = sequences(turns, turns.limit(0).select(conversation_id) if ids is None else ids, conversation_id, turn, role, text).checkpoint()
    distinct = held.groupBy("sequence", "codes", "chars").agg(F.min("conv").alias("least"), F.count(F.lit(1)).alias("n")).join(endings(held), "sequence").checkpoint()
    size = distinct.agg(F.sum(F.size("codes") + 1)).first()[0] or 0
    shards = max(min(spark.sparkContext.defaultParallelism, size // 1_000), math.ceil(size / SHARD_TURNS), 1)
    ranged = distinct.repartitionByRange(shards, "codes").sortWithinPartitions("codes").withColumn("shard", F.spark_partition_id()).checkpoint()

    borders = ranged.groupBy("shard").agg(F.min("codes").alias("first"), F.max("codes").alias("last"))
    line = Window.orderBy("shard")  # one row a shard
    context = borders.select("shard", shared_length(F.lag("last").over(line), F.col("first")).alias("before"), shared_length(F.col("last"), F.lead("first").over(line)).alias("after"))
    # a broadcast of three numbers a shard leaves the shards as they are
    nodes = ranged.join(F.broadcast(context), "shard").select("codes", "chars", "least", "n", "ends_sha256", "before", "after").mapInArrow(shard_nodes, NODES).checkpoint()

    figures = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = nodes.where("key IS NOT NULL").groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        F.min("parent_conv_id").alias("parent_conv_id"), *figures, F.max("ends_sha256").alias("ends_sha256"),
    ).select(*nodes.columns).checkpoint()
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("merged_parent"))
    inner = nodes.where("key IS NULL")
    below = inner.where("parent_key IS NOT NULL").unionByName(merged).join(parents, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("merged_parent", "parent_conv_id"))
    whole = inner.where("parent_key IS NULL").unionByName(below.select(*nodes.columns))
    return whole.drop("key", "parent_key").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
