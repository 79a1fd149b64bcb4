"""Benchmark passages in documents, found with suffix arrays over the documents.

Each task turns the documents it holds into shards of word hashes, sorts the shard's suffixes, and binary-searches
every window of the benchmark in them.  Nothing is shuffled, because a match never leaves its document.
Suffixes whose first words begin no window are left out before sorting.  Windows found on the same diagonal join to
the longest verbatim matches, which are returned with their places.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.rows import pack, unpack, values
from kestrel.llm.words import WordScanner, runs
from kestrel.session import shared_dir
from kestrel.sources.tables import read_table, spread

#: Consecutive words that make a match.
WINDOW = 13
#: Words by which suffixes are chosen for sorting.
LEAD = 4
FILTER_BITS = 22
#: Characters of benchmark text that a task searches for at once.
PART = 1 << 21
MATCHES = "array<struct<item: string, first_word: int, n_words: int>>"


@dataclass
class Windows:
    """Windows of one part of the benchmark: word hashes padded to WINDOW columns, and the items that hold each."""

    words: np.ndarray
    lengths: np.ndarray
    items: list[list[tuple[str, int]]]  # for each distinct window the items and positions in them
    leads: dict[int, np.ndarray]

    @classmethod
    def of(cls, rows: list[tuple[str, str]]) -> Windows:
        scanner, found = WordScanner(), {}
        for begin, stop, words, counts in scanner.texts([text for _, text in rows]):
            at = 0
            for (item, _), n in zip(rows[begin:stop], counts):
                for i in range(max(1, n - WINDOW + 1) if n else 0):
                    found.setdefault(tuple(words[at + i : at + min(i + WINDOW, n)].tolist()), []).append((item, i))
                at += n
        lengths = np.array([len(w) for w in found], dtype=np.int64)
        table = np.zeros((len(found), WINDOW), dtype=np.uint64)
        for row, window in zip(table, found):
            row[: len(window)] = window
        leads = {}
        for n in range(1, LEAD + 1):
            own = table[lengths == n] if n < LEAD else table[lengths >= n]
            if len(own):
                hashes, _ = runs(np.ascontiguousarray(own[:, :n]).ravel(), np.full(len(own), n), n)
                leads[n] = np.zeros(1 << FILTER_BITS, dtype=bool)
                leads[n][hashes[::n] >> np.uint64(64 - FILTER_BITS)] = True
        return cls(table, lengths, list(found.values()), leads)


def sorted_suffixes(words: np.ndarray, counts: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """(places, their first WINDOW words): the suffixes that begin like a window, in order; 0 follows a text's end."""
    chosen = np.zeros(len(words), dtype=bool)
    for n, lead in windows.leads.items():
        hashes, inside = runs(words, counts, n)
        chosen |= inside & lead[hashes >> np.uint64(64 - FILTER_BITS)]
    places = np.flatnonzero(chosen)
    ends = np.repeat(np.cumsum(counts), counts)[places]
    steps = places[:, None] + np.arange(WINDOW)
    table = np.where(steps < ends[:, None], words[np.minimum(steps, len(words) - 1)], 0).astype(np.uint64)
    order = np.lexsort(table.T[::-1]) if len(table) else places
    return places[order], table[order]


def search(suffixes: np.ndarray, windows: Windows, after: bool) -> np.ndarray:
    """For every window the number of suffixes below it, or, with ``after``, also of those that begin with it."""
    low, high = np.zeros(len(windows.words), dtype=np.int64), np.full(len(windows.words), len(suffixes))
    beyond = np.arange(WINDOW) >= windows.lengths[:, None]
    rows = np.arange(len(windows.words))
    while (open_ := low < high).any():
        middle = np.minimum((low + high) // 2, len(suffixes) - 1)
        other = suffixes[middle]
        differs = (other != windows.words) & ~beyond
        at = differs.argmax(axis=1)
        less = np.where(differs.any(axis=1), other[rows, at] < windows.words[rows, at], after)
        low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
    return low


def matches(words: np.ndarray, counts: np.ndarray, windows: Windows) -> list[list[tuple[str, int, int]]]:
    """For each text its longest matches (item, first word, number of words)."""
    out: list[list[tuple[str, int, int]]] = [[] for _ in counts]
    if not len(windows.words) or not len(words):
        return out
    places, suffixes = sorted_suffixes(words, counts, windows)
    if not len(places):
        return out
    first, stop = search(suffixes, windows, False), search(suffixes, windows, True)
    starts = np.cumsum(counts) - counts
    runs_of: dict[tuple[int, str], dict[int, list[list[int]]]] = {}
    for w in np.flatnonzero(stop > first):
        length = int(windows.lengths[w])
        for place in np.sort(places[first[w] : stop[w]]):
            doc = int(np.searchsorted(starts, place, side="right")) - 1
            for item, position in windows.items[w]:
                runs_of.setdefault((doc, item), {}).setdefault(int(place) - position, []).append([int(place - starts[doc]), length])
    for (doc, item), diagonals in runs_of.items():
        for found in diagonals.values():
            found.sort()
            begin, end = found[0][0], sum(found[0])
            for at, length in found[1:]:
                if at > end:
                    out[doc].append((item, begin, end - begin))
                    begin = at
                end = max(end, at + length)
            out[doc].append((item, begin, end - begin))
    return [sorted(m) for m in out]


def benchmark_parts(items: DataFrame, item: str, text: str) -> Iterator[Windows]:
    """The windows of the benchmark in parts of bounded size; the driver holds one at a time."""
    rows, size = [], 0
    named = items.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    for row in named.toLocalIterator():
        rows.append((row["item"], row["text"]))
        size += len(row["text"])
        if size >= PART:
            yield Windows.of(rows)
            rows, size = [], 0
    yield Windows.of(rows)


def searcher(spark: SparkSession, part: Windows):
    """A function of a text column: number of words, and matches with the given windows."""
    shared = spark.sparkContext.broadcast(part)

    @F.arrow_udf(f"n_words long, matches {MATCHES}")
    def search_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = WordScanner()
        match = pa.struct([("item", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())])
        for texts in batches:
            n_words, found = [], []
            for _, _, words, counts in scanner.texts(values(texts)):
                n_words.extend(counts)
                found.extend(matches(words, counts, shared.value))
            yield pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(found, pa.list_(match))], ["n_words", "matches"])

    return search_texts


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` and ``matches``: the longest verbatim matches with benchmark items.

    A match is a run of at least 13 words, or a whole item of fewer words; ``n_hit`` counts the words in any match.
    Null texts have no words.  Items of one id count as one, a null id as the empty one.  An empty benchmark
    matches nothing.  New columns replace input columns of the same names.

    The benchmark is broadcast in parts of about 2 MB of text.  Should it have several, the documents are read once
    for each, and what was found so far is kept in checkpoints.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    found = pack(docs, text=F.col(text), n_words=F.lit(0).cast("long"), matches=F.array().cast(MATCHES))
    for number, part in enumerate(benchmark_parts(items, item, item_text)):
        if number:
            found = found.checkpoint()
        found = found.withColumn("new", searcher(spark, part)("text")).withColumns({"n_words": F.col("new.n_words"), "matches": F.concat("matches", "new.matches")}).drop("new")
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m["first_word"].alias("at"), (m["first_word"] + m["n_words"]).alias("stop"))))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).alias("hit"), F.lit(0).alias("stop")),
        lambda done, s: F.struct((done["hit"] + F.greatest(F.lit(0), s["stop"] - F.greatest(s["at"], done["stop"]))).alias("hit"), F.greatest(s["stop"], done["stop"]).alias("stop")),
        lambda done: done["hit"].cast("long"),
    )
    return unpack(found, docs.columns, n_words=F.col("n_words"), n_hit=covered, matches=F.col("matches"))


def is_contaminated(n_hit="n_hit", n_words="n_words"):
    """Whether at least a twentieth of a document's words lie in benchmark passages."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and which items they come from."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    found = find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.col("matches.item")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
    )
