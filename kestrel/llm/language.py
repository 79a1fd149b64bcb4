"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are read as lower-case letters with single gaps between words.  Each run of one to three characters falls
into one of 65,536 buckets; a language is the log-probabilities of its buckets.  The matrix of all languages is
broadcast (256 kB a language), and tasks score whole texts in numpy by adding up the columns of their n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.rows import values
from kestrel.sources.tables import read_table, spread

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
#: Characters handled at once; longer texts are cut into pieces of this length and their pieces added up.
PIECE = 1 << 18
UNKNOWN = "und"


class NgramReader:
    """Turns texts into bucket numbers; one per task."""

    def __init__(self):
        self.letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)

    def pieces(self, texts) -> Iterator[tuple[np.ndarray, list[str]]]:
        """Blocks of (positions of the texts, pieces of them) with about PIECE characters each."""
        owners, held, size = [], [], 0
        for i, text in enumerate(texts):
            for at in range(0, len(text or ""), PIECE):
                part = text[at : at + PIECE]
                owners.append(i)
                held.append(part)
                size += len(part)
                if size >= PIECE:
                    yield np.array(owners), held
                    owners, held, size = [], [], 0
        if held:
            yield np.array(owners), held

    def read(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(starts, letters, buckets): where each part begins in the rows of ``buckets``, its number of letters,
        and a row of bucket numbers for each order.  Bucket BUCKETS stands for no n-gram."""
        joined = "\n".join("\n" + p.lower() for p in parts) + "\n"
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        lengths = np.array([len(p.lower()) for p in parts]) + 2
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        letter = self.letter[codes]
        letters = np.add.reduceat(letter, starts, dtype=np.int64)
        keep = letter.copy()
        keep[1:] |= letter[:-1]  # the first of several characters that aren't letters
        keep[starts] = True
        codes = np.where(letter, codes, 32)[keep].astype(np.uint64)
        starts = np.concatenate([[0], np.cumsum(np.add.reduceat(keep, starts, dtype=np.int64))[:-1]])
        ends = np.append(starts[1:], len(codes))
        buckets = np.full((len(ORDERS), len(codes)), BUCKETS, dtype=np.int64)
        mixed = np.zeros(len(codes), dtype=np.uint64)
        for row, order in enumerate(ORDERS):
            n = len(codes) - order + 1
            if n <= 0:
                break
            mixed = mixed[:n] * np.uint64(0x100000001B3) + codes[order - 1 :] + np.uint64(order)
            buckets[row, :n] = (mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
            for back in range(1, order):
                buckets[row, np.maximum(ends - back, starts)] = BUCKETS
        return starts, letters, buckets


def learn_languages(docs: DataFrame, text: str, lang: str, most_texts: int = 5_000, smoothing: float = 0.5) -> dict[str, np.ndarray]:
    """Log-probabilities of the buckets for every language named in ``lang``.

    At most about ``most_texts`` texts of each language are read, chosen by a hash of the text; copies of a text
    count once.  Rows without text or language teach nothing.
    """
    rows = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    shares = [c for r in rows.groupBy(lang).count().collect() for c in (F.lit(r[0]), F.lit(most_texts / r[1]))]
    if not shares:
        return {}
    draw = F.pmod(F.xxhash64(text), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.where(draw < F.create_map(*shares)[F.col(lang)]).select(F.col(lang).alias("lang"), F.col(text).alias("text")).distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, totals = NgramReader(), {}
        for batch in batches:
            for name in batch["lang"].unique().to_pylist():
                total = totals.setdefault(name, np.zeros(BUCKETS + 1, dtype=np.int64))
                for _, parts in reader.pieces(values(batch.filter(pc.equal(batch["lang"], name))["text"])):
                    for row in reader.read(parts)[2]:
                        total += np.bincount(row, minlength=BUCKETS + 1)
        for name, total in totals.items():
            found = np.flatnonzero(total[:BUCKETS])
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(found), "bucket": found, "n": total[found]})

    def weigh(counts: pd.DataFrame) -> pd.DataFrame:
        dense = np.full(BUCKETS, smoothing)
        dense[counts["bucket"]] += counts["n"]
        return pd.DataFrame({"lang": counts["lang"].iloc[:1], "weights": [np.log(dense / dense.sum()).astype(np.float32).tobytes()]})

    summed = sample.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    learned = summed.groupBy("lang").applyInPandas(weigh, "lang string, weights binary").collect()
    return {r["lang"]: np.frombuffer(r["weights"], dtype=np.float32) for r in sorted(learned, key=lambda r: r["lang"])}


def identify_language(spark: SparkSession, text: Column, languages: dict[str, np.ndarray]) -> Column:
    """A struct (lang, score) for each text: the most likely language and its posterior probability.

    Languages are taken as equally likely beforehand; if several fit a text equally well, the first by name is told.  Null texts, texts without a letter, and all texts if no
    language is known, are ``und`` with score 0.
    """
    names = list(languages)
    table = np.stack([np.append(languages[n], np.float32(0)) for n in names]) if names else None
    shared = spark.sparkContext.broadcast((names, table))

    @F.arrow_udf("lang string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = NgramReader()
        names, table = shared.value
        for texts in batches:
            letters = np.zeros(len(texts), dtype=np.int64)
            scores = np.zeros((len(texts), max(1, len(names))))
            for owners, parts in reader.pieces(values(texts)):
                starts, found, buckets = reader.read(parts)
                np.add.at(letters, owners, found)
                for k in range(len(names)):
                    value = sum(table[k][row] for row in buckets)
                    np.add.at(scores[:, k], owners, np.add.reduceat(value, starts, dtype=np.float64))
            best = scores.argmax(axis=1)
            posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
            known = (letters > 0) & bool(names)
            told = np.where(known, np.array(names or [UNKNOWN], dtype=object)[best], UNKNOWN)
            yield pa.StructArray.from_arrays([pa.array(told, pa.string()), pa.array(np.where(known, posterior, 0.0))], ["lang", "score"])

    # a filter on the result would otherwise judge every text a second time, in a second Python process
    return identify.asNondeterministic()(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of those with a language.

    The remaining third (``held_out``) shows how well the prediction does on texts it hasn't seen.
    """
    docs = read_table(spark, tables_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    languages = learn_languages(docs.where(fold != 1).select("doc_id", "text", "lang"), "text", "lang")
    told = spread(docs.select("doc_id", "text")).select("doc_id", F.coalesce(fold == 1, F.lit(False)).alias("held_out"), identify_language(spark, F.col("text"), languages).alias("told"))
    return told.select("doc_id", "held_out", F.col("told.lang").alias("lang_pred"), F.col("told.score").alias("score"))
