"""Judging URLs: host rules first, and a character model for the rest.

URLs that the rules decide are the accepted and rejected examples.  For either kind a Markov model of variable order
predicts each character from up to five before it; an order that has seen little passes most of its weight on to
the next shorter one (Witten-Bell smoothing).  A URL is blocked if the rejected model explains it better by more than a
threshold, as the mean difference of log-likelihood for each character.  The threshold is calibrated on examples
that the models haven't seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.words import mix
from kestrel.sources.tables import read_table

ORDER = 5
#: Size of the tables of counts; contexts are hashed into them.
SLOTS = 1 << 19
#: Steps of a score that are told apart when the threshold is calibrated.
SCORE_STEPS = 1 << 12
ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (verdict, host, path): sections of sites with a known verdict.
RULES = [
    (ALLOW, "org", "/"), (BLOCK, "example.org", "/es/"), (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"), (BLOCK, "com", "/de/"),
]


def host(url: Column) -> Column:
    """What lies between the first ``://`` and the path, query or fragment, in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_verdict(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """A struct (rule, verdict) of the longest rule that fits, null if none does.

    A rule holds for its host and all subdomains, where the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, site, section in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(section)
        found = F.when(fits, F.struct(F.lit(site + section).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


class Contexts:
    """Slots of all characters of URLs in their contexts."""

    def read(self, urls: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(lengths, contexts, characters): for each order a row of slots of the context alone and with its character."""
        encoded = [b"\0" * ORDER + u.encode("utf-8", "surrogatepass") + b"\n" for u in urls]
        data = np.frombuffer(b"".join(encoded), dtype=np.uint8).astype(np.uint64) + np.uint64(1)
        lengths = np.array([len(e) for e in encoded])
        counts = np.ones(len(data), dtype=bool)
        starts = np.cumsum(lengths) - lengths
        counts[(starts[:, None] + np.arange(ORDER)).ravel()] = False
        at = np.flatnonzero(counts)
        context = np.zeros(len(at), dtype=np.uint64)
        slots, full = [], []
        for order in range(ORDER + 1):
            if order:
                context = context * np.uint64(257) + data[at - order]
            slots.append(mix(context * np.uint64(8) + np.uint64(order)) % np.uint64(SLOTS))
            full.append(mix((context * np.uint64(257) + data[at]) * np.uint64(8) + np.uint64(order)) % np.uint64(SLOTS))
        return lengths - ORDER, np.array(slots, dtype=np.int64), np.array(full, dtype=np.int64)


@dataclass
class UrlModel:
    """Counts of contexts, of characters in contexts, and of different characters in contexts."""

    contexts: np.ndarray
    characters: np.ndarray
    different: np.ndarray

    @classmethod
    def learn(cls, counts: pd.DataFrame) -> UrlModel:
        """From sums for each slot of each table."""
        tables = [np.zeros(SLOTS, dtype=np.float32) for _ in range(3)]
        for table, of_table in counts.groupby("table"):
            tables[table][of_table["slot"]] = of_table["n"]
        return cls(*tables)

    def log_likelihood(self, contexts: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """For every character its log-probability."""
        p = np.full(contexts.shape[1], 1 / 256)
        for context, character in zip(contexts, characters):
            seen, different = self.contexts[context], self.different[context]
            p = np.where(seen > 0, (self.characters[character] + different * p) / np.maximum(seen + different, 1), p)
        return np.log(np.clip(p, 1e-9, 1))


def score_urls(urls: list[str], accepted: UrlModel, rejected: UrlModel) -> np.ndarray:
    """Mean log-likelihood ratio for each character; positive where the rejected model fits better."""
    if not urls:
        return np.zeros(0)
    lengths, contexts, characters = Contexts().read(urls)
    ratio = rejected.log_likelihood(contexts, characters) - accepted.log_likelihood(contexts, characters)
    return np.add.reduceat(ratio, np.cumsum(lengths) - lengths) / lengths


@dataclass
class UrlJudge:
    accepted: UrlModel
    rejected: UrlModel
    threshold: float


def calibrate(scores: np.ndarray, accepted: np.ndarray, rejected: np.ndarray) -> float:
    """The threshold with the highest mean of the shares judged right, from the numbers of accepted and rejected URLs at each score."""
    order = np.argsort(scores, kind="stable")
    scores, accepted, rejected = scores[order], accepted[order], rejected[order]
    right = np.append(0, np.cumsum(accepted)) / max(1, accepted.sum()) + np.append(rejected.sum(), rejected.sum() - np.cumsum(rejected)) / max(1, rejected.sum())
    at = int(right.argmax())
    edges = np.concatenate([[scores[0] - 1], scores, [scores[-1] + 1]])
    return float((edges[at] + edges[at + 1]) / 2)


def learn_judge(examples: DataFrame, url: str, verdict: str) -> UrlJudge | None:
    """Models and threshold from all different URLs with a verdict; None unless there are examples of both kinds.

    A fifth of the URLs is held out for the threshold.  What reaches the driver are the tables of counts and the
    numbers of URLs at each score, to ``SCORE_STEPS`` steps for each unit, however many URLs there are.
    """
    known = examples.where(F.col(url).isNotNull() & F.col(verdict).isNotNull()).select(F.col(url).alias("url"), F.col(verdict).alias("verdict")).distinct()
    sizes = {r["verdict"]: r["count"] for r in known.groupBy("verdict").count().collect()}
    if not (sizes.get(ALLOW) and sizes.get(BLOCK)):
        return None
    split = known.withColumn("held", F.pmod(F.xxhash64("url", F.lit(1)), F.lit(5)) == 0)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for kind, urls in batch.groupby("verdict")["url"]:
                _, contexts, characters = Contexts().read(urls.tolist())
                found, n = np.unique(contexts.ravel() * SLOTS + characters.ravel(), return_counts=True)
                yield pd.DataFrame({"verdict": kind, "context": found // SLOTS, "character": found % SLOTS, "n": n})

    counted = split.where("not held").mapInPandas(count, "verdict string, context int, character int, n long")
    pairs = counted.groupBy("verdict", "context", "character").agg(F.sum("n").alias("n"))
    cell = lambda table, slot, n: F.struct(F.lit(table).alias("table"), F.col(slot).alias("slot"), n.cast("long").alias("n"))
    cells = F.array(cell(0, "context", F.col("n")), cell(1, "character", F.col("n")), cell(2, "context", F.lit(1)))
    counts = pairs.select("verdict", F.explode(cells).alias("c")).groupBy("verdict", "c.table", "c.slot").agg(F.sum("c.n").alias("n")).toPandas()
    accepted, rejected = (UrlModel.learn(counts[counts["verdict"] == kind]) for kind in (ALLOW, BLOCK))
    shared = examples.sparkSession.sparkContext.broadcast((accepted, rejected))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 5_000):
                part = batch.iloc[at : at + 5_000]
                yield pd.DataFrame({"verdict": part["verdict"], "step": np.rint(score_urls(part["url"].tolist(), *shared.value) * SCORE_STEPS).astype(np.int64)})

    steps = split.where("held").mapInPandas(score, "verdict string, step long").groupBy("step").agg(*[F.count_if(F.col("verdict") == kind).alias(kind) for kind in (ALLOW, BLOCK)]).toPandas()
    threshold = calibrate(steps["step"].to_numpy() / SCORE_STEPS, steps[ALLOW].to_numpy(), steps[BLOCK].to_numpy()) if len(steps) else 0.0
    return UrlJudge(accepted, rejected, threshold)


def model_verdict(spark: SparkSession, url: Column, judge: UrlJudge | None) -> Column:
    """``block`` or ``allow`` by the model; null and empty URLs, and all without a model, are allowed."""
    shared = spark.sparkContext.broadcast(judge)

    @F.pandas_udf("string")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        judge = shared.value
        for urls in batches:
            out = np.full(len(urls), ALLOW, dtype=object)
            known = np.flatnonzero(urls.fillna("") != "")
            if judge:
                for some in range(0, len(known), 5_000):
                    part = known[some : some + 5_000]
                    out[part[score_urls(urls.iloc[part].tolist(), judge.accepted, judge.rejected) > judge.threshold]] = BLOCK
            yield pd.Series(out)

    return judged(url)


def judged_urls(spark: SparkSession, tables_dir: str, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    ruled = pages.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    ruled = ruled.withColumn("by_rule", rule_verdict(F.col("host"), F.col("path"), rules))
    judge = learn_judge(ruled.where("by_rule is not null").select("url", "by_rule.verdict"), "url", "verdict")
    return ruled.select("page_id", "host", "path", "by_rule.rule", F.coalesce("by_rule.verdict", model_verdict(spark, F.col("url"), judge)).alias("verdict"))
