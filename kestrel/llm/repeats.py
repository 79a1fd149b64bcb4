"""Removal of long byte strings that occur more than once in a corpus.

A string of a given length repeats if it starts anywhere else as well, in the same document or another.  Every start is
handled at its anchor, the 64-byte gram with the smallest hash inside the string: equal strings have
equal anchors at equal places.  Only anchors that occur twice can belong to repeats, so most text is set aside after
its anchors are counted.  What remains are pieces of text, aligned at their common anchor.

The pieces of an anchor are shards of one Burrows-Wheeler transform and are merged without sorting their suffixes.
The interleave, the order in which the shards' suffixes take turns, is refined from right to left: each round takes
the next symbol to the left from every shard in the order so far and deals the shards out by it, keeping their order
within a symbol.  The common prefix of neighbours follows from the round before.  Where it reaches that length, neighbours
share a string, which makes it a repeated interval.

Anchors with very many pieces are divided: strings that start within a shorter range around the anchor have more text
in common, and only pieces that agree in it stay together, until the groups are small.  Of equal pieces one stands for all.

Passages of a number of words are found in the same way, in texts where each word has become eight bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from kestrel.llm.rows import pack, unpack, values
from kestrel.llm.words import BASE, WordScanner, mix, powers, printed_bytes
from kestrel.session import shared_dir
from kestrel.sources.tables import read_table, spread

#: Bytes of the shortest string that is removed, unless told otherwise; at least GRAM.
LENGTH = 400
GRAM = 64
#: Bytes scanned at once, unless one text is longer.
BLOCK = 1 << 19
#: Pieces of one anchor that are merged without dividing them first.
GROUP = 2_000
#: Pieces of all anchors that a task merges at once.
MERGED = 20_000


class AnchorFinder:
    """Finds the anchor of every string of ``length`` bytes; one per task."""

    def __init__(self, length: int):
        self.length = length
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums from which ``hashes`` makes hashes of any stretch."""
        if len(self.up) <= len(data):
            self.up, self.down = powers(BASE, len(data) + 1), powers(pow(BASE, -1, 1 << 64), len(data) + 1)
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[: len(data)], dtype=np.uint64)])

    def hashes(self, sums: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((sums[stop] - sums[first]) * self.down[first])

    def pieces(self, texts: list[bytes]) -> tuple[bytes, pd.DataFrame]:
        """(all texts joined, rows (text, at, first, last, anchor)): strings starting from ``first`` to ``last`` have
        the anchor that begins at ``at``; places count from the start of the joined texts."""
        joined = b"".join(texts)
        columns = {"text": [], "at": [], "first": [], "last": [], "anchor": []}
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        begins = np.cumsum(lengths) - lengths
        data = np.frombuffer(joined, dtype=np.uint8)
        if len(data) >= self.length:
            sums = self.sums(data)
            n = len(data) - GRAM + 1
            grams = self.hashes(sums, np.arange(n), np.arange(GRAM, len(data) + 1))
            place = np.arange(n, dtype=np.uint64)
            low = np.uint64((1 << 32) - 1)
            anchors = smallest_ahead((grams & ~low) | place, self.length - GRAM + 1) & low
            change = np.ones(len(anchors), dtype=bool)
            change[1:] = anchors[1:] != anchors[:-1]
            inside = begins[lengths >= self.length]
            change[inside] = True  # strings don't cross from one text to the next
            first = np.flatnonzero(change)
            last = np.append(first[1:], len(anchors)) - 1
            owner = np.searchsorted(begins, first, side="right") - 1
            last = np.minimum(last, begins[owner] + lengths[owner] - self.length)
            own = last >= first
            at = anchors[first[own]].astype(np.int64)
            columns = {"text": owner[own], "at": at, "first": first[own], "last": last[own], "anchor": grams[at].view(np.int64)}
        return joined, pd.DataFrame(columns)


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    to_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(to_right[:n], from_left[width - 1 : width - 1 + n])


def segments(texts, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """(rows, offsets, segments) in blocks of about BLOCK bytes; longer texts are cut so that every string lies in one."""
    owners, offsets, held, size = [], [], [], 0
    for i, text in enumerate(texts):
        text = bytes(text or b"")
        for offset in range(0, max(1, len(text) - length + 1), BLOCK):
            owners.append(i)
            offsets.append(offset)
            held.append(text[offset : offset + BLOCK + length - 1])
            size += len(held[-1])
            if size >= BLOCK:
                yield np.array(owners), np.array(offsets), held
                owners, offsets, held, size = [], [], [], 0
    if held:
        yield np.array(owners), np.array(offsets), held


def anchor_counts(texts: Column, length: int, read: Callable[[pa.Array], Iterator[bytes]] = values) -> Column:
    """The anchors of each text and how often they occur in it; ``read`` gives the bytes of a batch's texts."""

    @F.arrow_udf(T.ArrayType(T.StructType().add("anchor", T.LongType()).add("times", T.LongType())))
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = AnchorFinder(length)
        for texts in batches:
            found = [[] for _ in range(len(texts))]
            for owners, _, block in segments(read(texts), length):
                rows = finder.pieces(block)[1]
                for owner, part in zip(owners, np.split(rows["anchor"].to_numpy(dtype=np.int64), np.searchsorted(rows["text"], np.arange(1, len(block))))):
                    found[owner].append(part)
            counted = [np.unique(np.concatenate(parts or [np.zeros(0, np.int64)]), return_counts=True) for parts in found]
            anchors, times = (np.concatenate([c[i] for c in counted]).astype(np.int64) for i in (0, 1))
            offsets = np.cumsum([0, *(len(c[0]) for c in counted)])
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([pa.array(anchors), pa.array(times)], ["anchor", "times"]))

    return count(texts)


PIECES = pa.schema({
    "key": pa.binary(), "at": pa.int32(), "group": pa.int64(), "before": pa.int32(), "strings": pa.int32(), "twice": pa.bool_(), "piece": pa.binary(),
})


def cut_pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The pieces of texts (key, bytes, anchors) at the given anchors, grouped by anchor.

    ``strings`` strings start from ``at`` on, the first of them ``before`` bytes ahead of the anchor.  Of equal pieces
    in a block only one carries its bytes; all of them are marked ``twice``, since their strings repeat.
    """
    finder = AnchorFinder(length)
    salted = lambda anchors, texts: mix(anchors.astype(np.int64).view(np.uint64) ^ (texts.astype(np.uint64) * np.uint64(BASE)))
    for batch in batches:
        keys, anchors = (batch[c].to_numpy(zero_copy_only=False) for c in ("key", "anchors"))
        for owners, offsets, block in segments(values(batch["bytes"]), length):
            joined, rows = finder.pieces(block)
            begins = np.cumsum([0] + [len(t) for t in block])
            wanted = [np.asarray(anchors[i]) for i in owners]
            wanted = salted(np.concatenate(wanted), np.repeat(np.arange(len(wanted)), [len(w) for w in wanted]))
            rows = rows[np.isin(salted(rows["anchor"].to_numpy(), rows["text"].to_numpy()), wanted)]
            if not len(rows):
                continue
            first, last, text = (rows[c].to_numpy() for c in ("first", "last", "text"))
            sums = finder.sums(np.frombuffer(joined, dtype=np.uint8))
            before = rows["at"].to_numpy() - first
            same = finder.hashes(sums, first, last + length) ^ mix(before.astype(np.uint64) * np.uint64(1 << 20) + (last - first).astype(np.uint64))
            _, one, which, times = np.unique(same, return_index=True, return_inverse=True, return_counts=True)
            carries = np.zeros(len(rows), dtype=bool)
            carries[one] = True
            whole = pd.DataFrame({
                "key": keys[owners[text]], "at": first - begins[text] + offsets[text], "group": rows["anchor"].to_numpy(), "before": before,
                "strings": last - first + 1, "twice": times[which] > 1,
            })
            for some in range(0, len(rows), MERGED):
                part = slice(some, some + MERGED)
                rows = whole.iloc[part].assign(piece=[joined[a : b + length] if c else None for a, b, c in zip(first[part], last[part], carries[part])])
                yield pa.RecordBatch.from_pandas(rows, PIECES, preserve_index=False)


def merge_transforms(groups: np.ndarray, pieces: list[bytes], before: np.ndarray, strings: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """(offset, pieces): pieces whose string starting ``offset`` bytes ahead of the anchor is in another piece of the group.

    ``groups`` numbers the pieces' groups in ascending order.  The interleave of all groups is refined at once.
    """
    data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    lengths = np.array([len(p) for p in pieces], dtype=np.int64)
    origin = np.cumsum(lengths) - lengths + before  # where each piece's anchor lies in data
    ends = lengths - before
    order = np.arange(len(pieces))
    common = np.zeros(len(pieces) + 1, dtype=np.int32)  # shared with the one ahead in the interleave
    blank = 256
    for column in range(int(ends.max()) - 1, -int(before.max()) - 1, -1):
        held = (column < ends[order]) & (column >= -before[order])
        symbols = np.where(held, data[np.minimum(np.maximum(origin[order] + column, 0), len(data) - 1)], blank)
        dealt = groups[order] * 512 + symbols
        to = np.argsort(dealt, kind="stable")
        dealt = dealt[to]
        same = np.zeros(len(to), dtype=bool)
        same[1:] = (dealt[1:] == dealt[:-1]) & (symbols[to[1:]] != blank)
        refined = np.zeros(len(to) + 1, dtype=np.int32)
        pairs = np.flatnonzero(same)
        if len(pairs):
            bounds = np.stack([to[pairs - 1] + 1, to[pairs] + 1], axis=1).ravel()
            refined[pairs] = np.minimum.reduceat(common, bounds)[::2] + 1
        order, common = order[to], refined
        if column <= 0:
            shared = common[:-1] >= length
            shared[:-1] |= shared[1:]
            found = order[shared]
            found = found[(-column <= before[found]) & (-column > before[found] - strings[found])]
            if len(found):
                yield -column, found


def repeated_starts(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """(key, at, stop) of runs of starts whose strings repeat, from pieces that come sorted by group."""

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows[rows["piece"].notna()].reset_index(drop=True)
        found = []
        if len(rows):
            groups = (rows["group"] != rows["group"].shift()).cumsum().to_numpy()
            before, at = rows["before"].to_numpy(dtype=np.int64), rows["at"].to_numpy(dtype=np.int64)
            found = [(np.full(len(who), offset), who) for offset, who in merge_transforms(groups, rows["piece"].tolist(), before, rows["strings"].to_numpy(), length)]
        if not found:
            return pd.DataFrame({"key": pd.Series(dtype=object), "at": pd.Series(dtype="int32"), "stop": pd.Series(dtype="int32")})
        offsets, who = (np.concatenate(x) for x in zip(*found))
        start = at[who] + before[who] - offsets
        order = np.lexsort((start, who))
        start, who = start[order], who[order]
        new = np.ones(len(who), dtype=bool)
        new[1:] = (who[1:] != who[:-1]) | (start[1:] != start[:-1] + 1)
        first = np.flatnonzero(new)
        return pd.DataFrame({"key": rows["key"].to_numpy()[who[first]], "at": start[first], "stop": start[np.append(first[1:], len(who)) - 1] + 1})

    held, size = [], 0
    for batch in batches:
        twice = batch[batch["twice"]]
        yield pd.DataFrame({"key": twice["key"], "at": twice["at"], "stop": twice["at"] + twice["strings"]})
        held.append(batch)
        size += len(batch)
        if size >= MERGED:
            rows = pd.concat(held, ignore_index=True)
            whole = rows["group"] != rows["group"].iloc[-1]  # the last group may go on
            if whole.any():
                yield merged(rows[whole])
            held, size = [rows[~whole]], int((~whole).sum())
    if size:
        yield merged(pd.concat(held, ignore_index=True))


def merge_groups(pieces: DataFrame, length: int) -> DataFrame:
    """Runs (key, at, stop) of repeated starts in groups of bounded size."""
    # by an expression, since after a join by group Spark would leave out an exchange by the same column, and may then read the join's in parts
    return pieces.repartition(F.xxhash64("group")).sortWithinPartitions("group").mapInPandas(partial(repeated_starts, length=length), "key binary, at int, stop int")


def mark_equal_pieces(pieces: DataFrame) -> DataFrame:
    """``pieces`` with all equal ones marked ``twice`` and their bytes left to one of them.

    Equal pieces meet in a thousand parts first and then one of each part, so that no task gets all of them.
    """
    marked = pieces.withColumn("same", F.md5("piece"))
    for parts in (1_000, 1):
        place = F.xxhash64("key", "at")
        # pieces without bytes are marked already and stay apart
        part = F.when(F.col("piece").isNull(), place).otherwise(F.pmod(place, F.lit(parts)))
        equal = Window.partitionBy("group", "before", "strings", "same", part).orderBy("at")
        marked = marked.withColumns({"nth": F.row_number().over(equal), "next": F.lead("at").over(equal)})
        marked = marked.withColumns({"twice": F.col("twice") | (F.col("nth") > 1) | F.col("next").isNotNull(), "piece": F.when(F.col("nth") == 1, F.col("piece"))})
    return marked.select(*pieces.columns)


def merge_large_groups(pieces: DataFrame, length: int) -> DataFrame:
    """As ``merge_groups``, for groups of any size.

    Of equal pieces one stands for all.  A group that still has more than GROUP pieces is divided by the half of the
    range in which strings start, and by the text that all strings of the half have in common.  In a range of one
    start that text is the string itself, so nothing is left to divide there.
    """
    columns = pieces.columns
    rest = pieces.withColumns({"low": F.lit(0), "high": F.lit(length - GRAM)})
    found = None
    while True:
        rest = mark_equal_pieces(rest).checkpoint()
        twice = rest.where("twice").select("key", "at", (F.col("at") + F.col("strings")).alias("stop"))
        found = twice if found is None else found.unionByName(twice)
        rest = rest.where(F.col("piece").isNotNull()).withColumn("twice", F.lit(False))
        if rest.isEmpty():
            return found
        members = rest.groupBy("group").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
        sized = rest.join(members, "group")
        found = found.unionByName(merge_groups(sized.where(f"members <= {GROUP}").select(*columns), length))
        large = sized.where(f"members > {GROUP}")
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = F.array(F.struct(F.col("low").alias("l"), middle.alias("h")), F.struct((middle + 1).alias("l"), F.col("high").alias("h")))
        half = large.where("low < high").select(*columns, F.inline(halves))
        first, last = F.least("before", "h"), F.greatest(F.col("before") - F.col("strings") + 1, "l")
        shared = F.substring("piece", F.col("before") - F.col("l") + 1, F.col("l") - F.col("h") + length)
        rest = half.where(first >= last).select(
            "key", (F.col("at") + F.col("before") - first).alias("at"), F.xxhash64("group", "l", shared).alias("group"), first.alias("before"),
            (first - last + 1).alias("strings"), "twice", F.substring("piece", F.col("before") - first + 1, first - last + length).alias("piece"),
            F.col("l").alias("low"), F.col("h").alias("high"),
        )


def text_key(text: Column) -> Column:
    """Identifies a text, null as the empty one."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def stretches(runs: list[dict], length: int) -> list[tuple[int, int]]:
    """What the strings of ``length`` bytes cover that start in the given runs: (begin, end) in order, touching ones joined."""
    spans = []
    for run in sorted(runs, key=lambda r: r["at"]):
        at, stop = run["at"], run["stop"] + length - 1
        if spans and at <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], stop))
        else:
            spans.append((at, stop))
    return spans


def without_covered(texts: Column, runs: Column, length: int) -> Column:
    """Each text without the bytes of strings that start in the given runs."""

    @F.pandas_udf(T.StructType().add("kept", T.BinaryType()).add("n_removed", T.LongType()).add("n_spans", T.LongType()))
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, runs):
            spans = stretches(found, length)
            kept = [text[end:at] for end, at in zip([0, *(stop for _, stop in spans)], [*(at for at, _ in spans), len(text)])]
            out.append((b"".join(kept), sum(stop - at for at, stop in spans), len(spans)))
        return pd.DataFrame(out, columns=["kept", "n_removed", "n_spans"])

    return cut(texts, runs)


@F.pandas_udf(T.StringType())
def readable(texts: pd.Series) -> pd.Series:
    """Bytes as text, leaving out what is left of divided characters."""
    return pd.Series([None if t is None else bytes(t).decode("utf-8", "ignore") for t in texts], dtype=object)


def repeated_runs(long: DataFrame, anchors: DataFrame, length: int) -> DataFrame:
    """(key, bytes, runs) for every different text (key, bytes) that holds a repeated string; runs (at, stop) are where those start.

    ``anchors`` has the ``anchor_counts`` of the same texts by key.  No text may be shorter than ``length``.  One that
    occurs twice repeats as a whole, and takes part once in the comparison with others.
    """
    texts = long.groupBy("key").agg(F.first("bytes").alias("bytes"), F.count(F.lit(1)).alias("copies"))
    anchors = anchors.dropDuplicates(["key"]).select("key", F.inline("anchors")).checkpoint()
    # from its checkpoint this joins by a plain exchange, so that a frequent anchor's rows can be split over tasks
    members = anchors.groupBy("anchor").agg(F.sum("times").alias("members")).where("members > 1").checkpoint()
    listed = anchors.join(members, "anchor").groupBy("key").agg(
        F.collect_set(F.when(F.col("members") <= GROUP, F.col("anchor"))).alias("few"), F.collect_set(F.when(F.col("members") > GROUP, F.col("anchor"))).alias("many")
    )
    held = texts.join(listed, "key", "left").where((F.col("copies") > 1) | F.col("few").isNotNull()).checkpoint()
    cut = lambda anchors: held.where(F.size(anchors) > 0).select("key", "bytes", F.col(anchors).alias("anchors")).mapInArrow(partial(cut_pieces, length=length), from_arrow_schema(PIECES))
    found = merge_groups(cut("few"), length)
    if not held.where(F.size("many") > 0).isEmpty():
        found = found.unionByName(merge_large_groups(cut("many"), length))
    whole = F.array(F.struct(F.lit(0).alias("at"), (F.length("bytes") - length + 1).alias("stop")))
    runs = found.groupBy("key").agg(F.collect_list(F.struct("at", "stop")).alias("runs"))
    covered = held.select("key", "bytes", "copies").join(runs, "key", "left").withColumn("runs", F.when(F.col("copies") > 1, whole).otherwise(F.col("runs")))
    return covered.where(F.col("runs").isNotNull()).select("key", "bytes", "runs")


def shortened_texts(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """(key, kept, n_removed, n_spans) for every different text that holds a repeated string of ``length`` bytes.

    ``key`` is ``text_key`` of the text, ``kept`` the bytes left of its UTF-8 form, ``n_spans`` the number of removed
    stretches.  Strings are judged on the texts as given.  Texts shorter than ``length`` bytes lose nothing.
    """
    shared_dir(docs.sparkSession)
    long = docs.where(F.octet_length(text) >= length).select(text_key(F.col(text)).alias("key"), F.col(text).cast("binary").alias("bytes"))
    anchors = long.select("key", anchor_counts(F.col("bytes"), length).alias("anchors"))
    return repeated_runs(long, anchors, length).select("key", without_covered(F.col("bytes"), F.col("runs"), length).alias("r")).select("key", "r.*")


def coded(texts: pa.Array) -> Iterator[list[bytes]]:
    """Texts with eight bytes for every word, some at a time; words stand between white space."""
    for _, _, words, counts in WordScanner(printed_bytes()).texts(values(texts)):
        yield [part.tobytes() for part in np.split(words, np.cumsum(counts)[:-1])]


@F.arrow_udf(T.BinaryType())
def word_codes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Each text with eight bytes for every word, handed on some at a time to keep a task's memory small."""
    for texts in batches:
        for some in coded(texts):
            yield pa.array(some, pa.binary())


def without_words(texts: Column, runs: Column, words: int) -> Column:
    """Each text without the passages whose codes start in the given runs, and without the white space around them."""

    @F.pandas_udf(T.StringType())
    def cut(texts: pd.Series, runs: pd.Series) -> pd.Series:
        printed, out = printed_bytes() != 0, []
        for text, found in zip(texts, runs):
            if text is None:
                out.append(None)
                continue
            data = text.encode()
            edges = np.flatnonzero(np.diff(printed[np.frombuffer(data, np.uint8)], prepend=False, append=False))
            begins, ends = np.append(edges[::2], len(data)), np.append(0, edges[1::2])
            kept, at = [], 0
            for first, stop in stretches(found, 8 * words):
                kept.append(data[at : ends[-(-first // 8)]])
                at = begins[stop // 8]
            out.append(b"".join([*kept, data[at:]]).decode())
        return pd.Series(out, dtype=object)

    return cut(texts, runs)


def without_repeated_passages(docs: DataFrame, text: str = "text", words: int = 51) -> DataFrame:
    """``docs`` without passages of at least ``words`` words that occur more than once in the texts; all rows stay.

    Passages are equal if their words are, whatever white space lies between; that around a passage goes with it.
    Of two equal texts both lose everything.  Null stays null, and shorter texts lose nothing.
    """
    shared_dir(docs.sparkSession)
    # the filter on the codes would otherwise make them a second time, in a second Python process
    codes = word_codes.asNondeterministic()(text)
    long = docs.select(text_key(F.col(text)).alias("key"), codes.alias("bytes")).where(F.length("bytes") >= 8 * words)
    # from the text itself, since anchors of a column of codes would take a second Python process in each task
    anchors = docs.select(text_key(F.col(text)).alias("key"), anchor_counts(F.col(text), 8 * words, lambda texts: chain.from_iterable(coded(texts))).alias("anchors"))
    packed = pack(docs, text=F.col(text), key=text_key(F.col(text)))
    joined = packed.join(repeated_runs(long, anchors, 8 * words).select("key", "runs"), "key", "left")
    repeats = F.col("runs").isNotNull()
    left = F.when(repeats, without_words(F.when(repeats, F.col("text")), F.col("runs"), words)).otherwise(F.col("text"))
    return unpack(joined, docs.columns, **{text: left}).select(*docs.columns)


def without_repeats(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` with the repeated strings of ``length`` bytes removed from the texts; all rows stay.

    Where a removed stretch ends within a character, what is left of the character goes too.  Null stays null.
    """
    packed = pack(docs, text=F.col(text), key=text_key(F.col(text)))
    joined = packed.join(shortened_texts(docs, text, length), "key", "left")
    left = F.when(F.col("kept").isNull(), F.col("text")).otherwise(readable("kept"))
    return unpack(joined, docs.columns, **{text: left}).select(*docs.columns)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document how much of it repeats elsewhere, and a digest of what is left."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    whole = F.coalesce("text", F.lit("")).cast("binary")
    short = shortened_texts(docs).select("key", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    told = docs.select("doc_id", text_key(F.col("text")).alias("key"), F.length(whole).cast("long").alias("n_bytes"), F.sha2(whole, 256).alias("whole_sha256"))
    none = F.lit(0).cast("long")
    removed = F.coalesce("n_removed", none)
    return told.join(short, "key", "left").select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.coalesce("n_spans", none).alias("n_spans"), F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"),
        (F.col("n_bytes") - removed).alias("n_kept"),
    )
