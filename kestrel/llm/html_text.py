"""Main text of web pages: the contiguous region in which words outweigh tags.

A page is read as a row of words and tags.  Each word scores by the elements around it: their names and the words of
their ``class`` and ``id`` weigh as much as they tell article text from the rest on labelled pages, which are those
that mark their text with ``article`` or ``main``.  Tags score below zero.  One linear scan finds the region with the
highest sum.  Inside it, elements that never hold article text, such as forms and reader comments, are left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.rows import values
from kestrel.sources.tables import read_table, spread

#: Comments, elements whose content is no markup, tags, and text.
TOKENS = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|iframe|title|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^<>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>|(?P<text>[^<]+|<)""",
    re.DOTALL | re.IGNORECASE,
)
LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
NAME_PARTS = re.compile(r"[a-z]+")
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that run on within a line; all others separate words.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q",
    "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements that mark the text of labelled pages.
MARKED = {"article", "main"}
#: Names of elements, and words in their class, id or role, that never hold article text.
NEVER = {
    "ad", "ads", "advert", "advertisement", "adverts", "aside", "banner", "breadcrumb", "breadcrumbs", "button", "comment", "comments",
    "consent", "cookie", "cookies", "dialog", "disqus", "footer", "form", "menu", "menubar", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "popup", "promo", "related", "replies", "select", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "widget",
}
#: Elements around the whole text, whose class tells what else the page has, as in ``has-sidebar``.
WHOLE = {"html", "body", "main"}
#: Elements that never hold article text unless they are part of a marked one.
OUTSIDE = {"header", "head"}


def wide_elements(page: str) -> set[int]:
    """Where those elements begin that hold most of the page's words."""
    around: list[tuple[str, int, int]] = []
    words, wide = 0, []
    for token in TOKENS.finditer(page):
        if token["text"] is not None:
            words += len(token["text"].split())
        elif token["name"] and not token["raw"]:
            name = token["name"].lower()
            closed = len(around)
            if token["close"]:
                closed = next((d for d in range(len(around) - 1, -1, -1) if around[d][0] == name), closed)
            elif name == "p" and around and around[-1][0] == "p":
                closed -= 1
            wide += [(begin, words - before) for _, begin, before in around[closed:]]
            del around[closed:]
            if not token["close"] and name not in VOID and not token["attributes"].endswith("/"):
                around.append((name, token.start(), words))
    wide += [(begin, words - before) for _, begin, before in around]
    return {begin for begin, held in wide if 2 * held > words}


def chunks(page: str) -> Iterator[tuple[str | None, int, frozenset[str], bool]]:
    """(text, tags, features, separate) in page order: texts with the features of the elements around them.

    ``tags`` counts the tags since the text before, ``separate`` tells whether one of them separates words.
    Words of NEVER don't count where they only describe what is around or beside the text: on the page's outer
    elements, and as part of a longer name, such as ``comments-open``, on articles and elements with most of the words.
    """
    wide = None
    around: list[tuple[str, frozenset[str]]] = []
    none: frozenset[str] = frozenset()
    tags, separate = 0, True
    for token in TOKENS.finditer(page):
        text, name = token["text"], token["name"]
        if text is not None:
            yield text, tags, around[-1][1] if around else none, separate
            tags, separate = 0, False
        elif token["raw"]:
            tags, separate = tags + 2, True
        elif name:
            name = name.lower()
            tags += 1
            separate = separate or name not in INLINE
            if token["close"]:
                for depth in range(len(around) - 1, -1, -1):
                    if around[depth][0] == name:
                        del around[depth:]
                        break
            elif name not in VOID and not token["attributes"].endswith("/"):
                if name == "p" and around and around[-1][0] == "p":
                    around.pop()
                names = [NAME_PARTS.findall(n) for value in LABEL.findall(token["attributes"]) for n in value.lower().split()] if "=" in token["attributes"] else []
                labels = [part for parts in names for part in parts]
                if not NEVER.isdisjoint(labels):
                    if wide is None:
                        wide = wide_elements(page)
                    most = token.start() in wide
                    single = name not in WHOLE and not (name == "article" and most)
                    longer = single and name != "article" and not most
                    labels = [part for parts in names for part in parts if part not in NEVER or (longer if len(parts) > 1 else single)]
                around.append((name, (around[-1][1] if around else none) | {name, *("." + part for part in labels)}))
    yield None, tags, none, True


def never(features: frozenset[str]) -> bool:
    return any(f.lstrip(".") in NEVER for f in features) or (not features & MARKED and bool(features & OUTSIDE))


class Weights:
    """What each feature adds to a word's score, and the score of a tag.

    ``inside`` and ``outside`` count words by feature in and beyond the marked text of labelled pages, under ""
    all words and under "<" all tags.
    """

    #: Words of a feature that weigh as much as not knowing it.
    PRIOR = 1_000

    def __init__(self, inside: dict[str, int], outside: dict[str, int]):
        share = (inside.get("", 0) + 1) / (inside.get("", 0) + outside.get("", 0) + 2)
        grown = lambda counts, f, part: 1 + counts.get(f, 0) / (self.PRIOR * part)
        self.features = {f: float(np.clip(np.log(grown(inside, f, share) / grown(outside, f, 1 - share)), -3, 3)) for f in inside.keys() | outside.keys() if f not in ("", "<")}
        # the share of tags in article text, but so that a word outweighs the tags of its paragraph
        self.tag = -float(np.clip((inside.get("<", 0) + 1) / (inside.get("<", 0) + inside.get("", 0) + 1), 0.02, 0.1))

    def word(self, features: frozenset[str]) -> float:
        return 0.0 if never(features) else 1.0 + sum(self.features.get(f, 0.0) for f in features)


def main_text(page: str | None, weights: Weights) -> str:
    """The text of the best region; empty if no region scores above zero."""
    if not page:
        return ""
    best, best_region, total, begin, kept, scores = 0.0, (0, 0), 0.0, 0, [], {}
    for text, tags, features, separate in chunks(page):
        if text is None:
            break
        score = scores.get(features)
        if score is None:
            score = scores[features] = weights.word(features)
        total += tags * weights.tag
        if total <= 0:
            total, begin = 0.0, len(kept)
        kept.append((text, separate, features))
        total += score * len(text.split())
        if total > best:
            best, best_region = total, (begin, len(kept))
    out = []
    for text, separate, features in kept[slice(*best_region)]:
        out.append(" " if separate else "")
        out.append(" " if never(features) else html.unescape(text))
    return " ".join("".join(out).split())


def learn_weights(pages: DataFrame, page: str, most_pages: int = 5_000) -> Weights:
    """Weights from at most about ``most_pages`` labelled pages, chosen by hash.  Without any, all words count alike."""
    labelled = pages.where(F.col(page).rlike("(?i)<(" + "|".join(sorted(MARKED)) + r")[\s>]")).select(F.col(page).alias("page"))
    n = labelled.count()
    draw = F.pmod(F.xxhash64("page"), F.lit(1 << 30)) / float(1 << 30)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = {True: Counter(), False: Counter()}
        for batch in batches:
            for text in batch["page"]:
                for part, tags, features, _ in chunks(text):
                    if never(features):
                        continue  # known already, and would count against the elements it shares with articles
                    own = found[bool(features & MARKED)]
                    own["<"] += tags
                    if words := len((part or "").split()):
                        own.update(dict.fromkeys(features, words))
                        own[""] += words
        yield pd.DataFrame([(f, kind, n) for kind, own in found.items() for f, n in own.items()], columns=["feature", "inside", "n"])

    counted = labelled.where(draw < most_pages / max(n, 1)).mapInPandas(count, "feature string, inside boolean, n long")
    # features of a single page say nothing about others
    totals = counted.groupBy("feature", "inside").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "feature").limit(10_000).collect()
    return Weights({r["feature"]: r["n"] for r in totals if r["inside"]}, {r["feature"]: r["n"] for r in totals if not r["inside"]})


def extract_text(spark: SparkSession, page: Column, weights: Weights) -> Column:
    """The main text of each page, its blocks joined by single spaces; empty for null and for pages without text."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p, shared.value) for p in values(pages)], pa.string())

    return extract(page)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page and its length in characters."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    weights = learn_weights(pages, "html")
    texts = spread(pages).select("page_id", "url", extract_text(spark, F.col("html"), weights).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
