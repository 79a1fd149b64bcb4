"""Spelling variants: words that differ by one character from a much more frequent word.

The vocabulary's minimal acceptor (an automaton without loops that accepts exactly its words) is composed with a
transducer that makes one edit and with the acceptor again.  What the composition accepts are the pairs of words
one edit apart, and they are found by going through the automaton, not by comparing words.

The composition is divided by where it starts.  Of two words one edit apart, the part before or the part after the edit
covers half of the word.  So words go to partitions by their length and one half, every partition starts in the state
behind its common beginning, and it makes edits in the other half only.  That finds each pair once.  A partition that
many words share is halved again until it is small or leaves one place for the edit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import shared_dir

#: Letters a word may consist of: those of English and of most western European languages.
LETTERS = r"A-Za-zÀ-ÿ"
#: Words of one partition; its automaton takes about 2 kB for each.
PARTITION_WORDS = 20_000
#: Pairs written at once.
BATCH = 10_000


class Acceptor:
    """The smallest automaton that accepts the given words, which must be sorted and distinct; state 0 is its start."""

    def __init__(self, words: list[str]):
        self.next: list[dict[str, int]] = [{}]
        self.final = [False]
        known: dict[tuple, int] = {}
        path, last = [0], ""
        for word in words:
            shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            self._merge(path, last, shared, known)
            for char in word[shared:]:
                self.next.append({})
                self.final.append(False)
                self.next[path[-1]][char] = len(self.next) - 1
                path.append(len(self.next) - 1)
            self.final[path[-1]], last = True, word
        self._merge(path, last, 0, known)

    def _merge(self, path: list[int], word: str, keep: int, known: dict[tuple, int]) -> None:
        """Replaces the states behind the first ``keep`` characters, the last one first, by equal states seen before."""
        while len(path) > keep + 1:
            state = path.pop()
            same = known.setdefault((self.final[state], tuple(self.next[state].items())), state)
            if same != state:  # then nothing was made after it that is still in use
                self.next[path[-1]][word[len(path) - 1]] = same
                self.next.pop()
                self.final.pop()

    def common(self, a: int, b: int, not_first: str = "") -> Iterator[str]:
        """Endings accepted from both states, without those that begin with the character ``not_first``."""
        path: list[str] = []
        todo = [(0, "", a, b)]
        while todo:
            depth, char, a, b = todo.pop()
            path[max(depth - 1, 0) :] = char
            if self.final[a] and self.final[b]:
                yield "".join(path)
            for c, to in self.next[a].items():
                if c in self.next[b] and (depth or c != not_first):
                    todo.append((depth + 1, c, to, self.next[b][c]))

    def one_edit_apart(self, begin: int, stop: int) -> Iterator[tuple[str, str]]:
        """Pairs of accepted words that first differ at a place in [begin, stop): by another character or by one that only the second has."""
        path: list[str] = []
        todo = [(0, "", 0)]
        while todo:
            depth, char, state = todo.pop()
            path[max(depth - 1, 0) :] = char
            out = self.next[state]
            if depth >= begin:
                head = "".join(path)
                for c, to in out.items():
                    for d, other in out.items():
                        if c < d:
                            yield from ((head + c + tail, head + d + tail) for tail in self.common(to, other))
                    yield from ((head + tail, head + c + tail) for tail in self.common(state, to, not_first=c))
            if depth + 1 < stop:
                todo += [(depth + 1, c, to) for c, to in out.items()]


def near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n, near, near_n) for the words one edit apart in each partition; a row is a partition with its words."""

    def pairs(shorter: int, begin: int, stop: int, words: list[str], n: list[int]) -> Iterator[tuple]:
        times = dict(zip(words, n))
        for a, b in Acceptor(sorted(words)).one_edit_apart(begin, stop):
            if len(a) == shorter:
                yield a, times[a], b, times[b]

    parts = (part.values() for batch in batches for at in range(0, batch.num_rows, 1_000) for part in batch.slice(at, 1_000).to_pylist())
    for some in batched((pair for part in parts for pair in pairs(*part)), BATCH):
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*some)], ["word", "n", "near", "near_n"])


def words_of(docs: DataFrame, document_id: str = "doc_id", text: str = "text", shortest: int = 7) -> DataFrame:
    """(document id, word): every run of letters of at least ``shortest`` characters, A-Z in lower case; null has none."""
    runs = F.regexp_extract_all(F.col(text), F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    return docs.select(document_id, F.explode(runs).alias("word")).withColumn("word", F.translate("word", ascii_uppercase, ascii_lowercase))


def divided(words: DataFrame, places: Column) -> DataFrame:
    """The words once for each place (shorter, begin, stop), with the partition that holds what may be one edit apart there.

    ``shorter`` is the length of a pair's shorter word, and the two words first differ at a character in [begin, stop).
    """
    rows = words.select("word", "n", F.explode(places).alias("place")).select("word", "n", "place.*").where("shorter > 0 AND begin < stop")
    head = F.expr("substring(word, 1, begin)")
    tail = F.expr("right(word, greatest(shorter - stop, 0))")
    return rows.withColumn("part", F.xxhash64("shorter", "begin", "stop", head, tail))


def place(shorter: Column, begin: Column, stop: Column) -> Column:
    return F.struct(shorter.cast("int").alias("shorter"), begin.cast("int").alias("begin"), stop.cast("int").alias("stop"))


def halves(shorter: Column, begin: Column, stop: Column, middle: Column) -> list[Column]:
    return [place(shorter, begin, middle), place(shorter, middle, stop)]


def partitions(vocabulary: DataFrame) -> DataFrame:
    """The words in partitions of which none is large, unless only one place is left to differ at."""
    length = F.char_length("word")
    whole = [half for shorter in (length, length - 1) for half in halves(shorter, F.lit(0), shorter + 1, F.floor(shorter / 2))]
    rows = divided(vocabulary, F.array(*whole)).checkpoint()
    small = []
    while True:
        large = rows.groupBy("part").count().where(F.col("count") > PARTITION_WORDS).select("part").checkpoint()
        if large.isEmpty():
            break
        divisible = F.col("stop") - F.col("begin") > 1
        inside = rows.join(large, "part", "left_semi")
        small += [rows.join(large, "part", "left_anti"), inside.where(~divisible)]
        again = F.array(*halves(F.col("shorter"), F.col("begin"), F.col("stop"), F.floor((F.col("begin") + F.col("stop")) / 2)))
        rows = divided(inside.where(divisible), again).checkpoint()
    for part in small:
        rows = rows.unionByName(part)
    return rows


def last_forms(links: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from word to word ends.  Every round doubles the steps taken."""
    roots = links.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        further = roots.join(ahead, "root", "left").select("word", F.coalesce("ahead", "root").alias("root"), F.col("ahead").isNotNull().alias("moved")).checkpoint()
        if further.where("moved").isEmpty():
            return further.drop("moved")
        roots = further.drop("moved")


def spelling_variants(words: DataFrame, word: str = "word", shortest: int = 7, fewest: int = 2, factor: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every distinct word of at least ``shortest`` characters that occurs ``fewest`` times.

    ``words`` has a row for each occurrence; null is no word.  Two words are near if one inserted, deleted or replaced character
    makes one the other; ``n_near`` counts a word's near words.  ``form`` is the most frequent of them, of equally frequent ones the
    first in code-point order, if it occurs at least ``factor`` times as often as the word, else null.  ``root`` is what
    following the forms leads to, the word itself if it has none.  Without words the result is empty.
    """
    if factor <= 1:
        raise ValueError("factor must be above 1, or two words could be each other's form")
    shared_dir(words.sparkSession)
    long_enough = words.select(F.col(word).alias("word")).where(F.char_length("word") >= max(shortest, 1))
    vocabulary = long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= fewest).checkpoint()
    held = F.collect_list(F.struct("word", "n")).alias("held")  # few words a partition, and those alone are left out
    parts = partitions(vocabulary).groupBy("part", "shorter", "begin", "stop").agg(held).where(F.size("held") > 1)
    pairs = parts.select("shorter", "begin", "stop", "held.word", "held.n").mapInArrow(near_pairs, "word string, n long, near string, near_n long").checkpoint()
    both = pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    first = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    best = both.groupBy("word").agg(first.alias("best"), F.count(F.lit(1)).alias("n_near"))
    known = vocabulary.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.near").alias("form"), (-F.col("best.order")).alias("form_n"))
    frequent = F.col("form_n") >= factor * F.col("n")
    known = known.withColumns({"form": F.when(frequent, F.col("form")), "form_n": F.when(frequent, F.col("form_n"))}).checkpoint()
    return known.join(last_forms(known.where("form IS NOT NULL")), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
