"""Slow, direct versions of the corpus operators, for comparison."""

import hashlib
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(SMALL))


def passages(docs, items, window=13):
    """{doc: (words, words in windows, item ids)}."""
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - window + 1) if w else 0):
            windows[tuple(w[k : k + window])].add(item)
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for k in range(len(w) - n + 1):
                if (own := tuple(w[k : k + n])) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[own]
        out[doc] = (len(w), len(hit), found)
    return out


def duplicate_classes(docs, threshold=0.8, run=5):
    """{doc: smallest id of its group}, comparing every pair that shares a run of words."""
    sets, holders = [], defaultdict(list)
    group = list(range(len(docs)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, (_, text) in enumerate(docs):
        w = words(text)
        sets.append({tuple(w[k : k + run]) for k in range(max(1, len(w) - run + 1) if w else 0)})
        shared = Counter(j for s in sets[i] for j in holders[s])
        for j, n in shared.items():
            if n >= threshold * (len(sets[i]) + len(sets[j]) - n):
                group[root(i)] = root(j)
        for s in sets[i]:
            holders[s].append(i)
    ids = defaultdict(list)
    for i, (doc, _) in enumerate(docs):
        ids[root(i)].append(doc)
    return {doc: min(members) for members in ids.values() for doc in members}


def without_repeats(texts, length=400):
    """For each text (bytes, removed bytes, removed stretches, digest of the rest)."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        covered = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                covered[i : i + length] = b"\1" * length
        stretches = sum(1 for i, c in enumerate(covered) if c and (not i or not covered[i - 1]))
        out.append((len(d), sum(covered), stretches, hashlib.sha256(bytes(b for b, c in zip(d, covered) if not c)).hexdigest()))
    return out
