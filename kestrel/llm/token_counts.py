"""Token counts of a byte-pair vocabulary, without producing token ids.

A word starts as its single symbols in a linked list.  A heap holds the adjacent pairs that the vocabulary can
merge; the pair of lowest rank is merged until none is left.  Each merge removes one symbol, so the count is the
number of initial symbols less the number of merges.  Short runs between white space are counted once
and remembered.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.rows import values
from kestrel.sources.tables import read_table, spread

#: Runs remembered by a worker process; the store is emptied when full.
REMEMBERED = 500_000
RUNS = regex.compile(r"\S+")
#: Letters that str.lower() treats otherwise than one by one: the sigma at a word's end, and two newer than its tables.
LOWER = (("\u03a3", "\u03c3"), ("\ua7cb", "\u0264"), ("\ua7dc", "\u019b"))


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for the characters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordVocabulary:
    """A lower-casing byte-pair vocabulary with word ends, read from its JSON description."""

    def __init__(self, description: str):
        parsed = json.loads(description)
        model = parsed["model"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.word_end = model["end_of_word_suffix"]
        self.special = [t["content"] for t in parsed["added_tokens"]]
        self.pattern = next(p["pattern"]["Regex"] for p in parsed["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")


class TokenCounter:
    """Counts tokens of texts; one per worker process, which keeps what it remembers from task to task."""

    def __init__(self, vocabulary: WordVocabulary):
        self.ranks, self.word_end = vocabulary.ranks, vocabulary.word_end
        self.words = regex.compile(vocabulary.pattern)
        self.special = regex.compile("|".join(map(regex.escape, vocabulary.special))) if vocabulary.special else None
        self.symbols = byte_symbols()
        self.seen: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Tokens of one word."""
        symbols: list[str | None] = [self.symbols[b] for b in word.encode("utf-8", "surrogatepass")]
        symbols[-1] += self.word_end
        n = len(symbols)
        following, previous = [*range(1, n), -1], [*range(-1, n - 1)]
        rank = self.ranks.get
        heap = [(r, i, symbols[i] + symbols[i + 1]) for i in range(n - 1) if (r := rank((symbols[i], symbols[i + 1]))) is not None]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, i, merged = heapq.heappop(heap)
            j = following[i]
            if j < 0 or symbols[i] is None or symbols[i] + symbols[j] != merged or (symbols[i], symbols[j]) not in self.ranks:
                continue  # one of the two was merged meanwhile
            symbols[i], symbols[j] = merged, None
            following[i] = k = following[j]
            following[j] = -1
            merges += 1
            if k >= 0:
                previous[k] = i
                if (r := rank((symbols[i], symbols[k]))) is not None:
                    heapq.heappush(heap, (r, i, merged + symbols[k]))
            if (h := previous[i]) >= 0 and (r := rank((symbols[h], symbols[i]))) is not None:
                heapq.heappush(heap, (r, h, symbols[h] + merged))
        return n - merges

    def text(self, text: str | None) -> int:
        """Tokens of a text; special tokens spelled out in it count as one each, null as none."""
        if not text:
            return 0
        total, parts = 0, [text]
        if self.special:
            parts = self.special.split(text)
            total = len(parts) - 1
        for part in parts:
            # split() also parts at four control characters that the vocabulary's white space leaves out
            chunks = RUNS.findall(part) if any(c in part for c in "\x1c\x1d\x1e\x1f") else part.split()
            for chunk, times in Counter(chunks).items():
                n = self.seen.get(chunk)
                if n is None:
                    n = self.chunk(chunk)
                    if len(chunk) <= 100:
                        if len(self.seen) >= REMEMBERED:
                            self.seen.clear()
                        self.seen[chunk] = n
                total += times * n
        return total

    def chunk(self, chunk: str) -> int:
        """Tokens of a run without white space, which words never cross."""
        plain = unicodedata.normalize("NFC", chunk)
        for capital, small in LOWER:
            plain = plain.replace(capital, small)
        return sum(map(self.word, self.words.findall(plain.lower())))


def token_count(spark: SparkSession, text: Column, vocabulary_file: str) -> Column:
    """Tokens of each text by the vocabulary in a local JSON file, read here and broadcast to the tasks.

    The broadcast is as large as the vocabulary, whatever the data.  Null and empty texts have no tokens.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(TokenCounter(WordVocabulary(f.read())))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = shared.value
        for texts in batches:
            yield pa.array([counter.text(t) for t in values(texts)], pa.int64())

    return count(text)


def document_token_counts(spark: SparkSession, tables_dir: str, vocabulary_dir: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document and whether it is longer than a context of ``limit`` tokens."""
    path = os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_count(spark, F.col("text"), path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
