"""Words of texts as 64-bit hashes, computed for many texts at once in numpy.

A word is a run of ASCII letters and digits, taken in lower case, and of all characters beyond ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes scanned at once; working arrays take about thirty times as much memory.
BLOCK = 1 << 19
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse


def word_bytes() -> np.ndarray:
    """For each byte what it counts as: letters in lower case, digits and bytes beyond ASCII as they are, others 0."""
    table = np.zeros(256, dtype=np.uint8)
    for b in range(256):
        c = chr(b)
        if b >= 0x80 or c.isdigit() or c.islower():
            table[b] = b
        elif c.isupper():
            table[b] = ord(c.lower())
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base², ... modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def cut(text: bytes, size: int = BLOCK) -> Iterator[bytes]:
    """Pieces of about ``size`` bytes, cut at spaces so that no word is divided."""
    at = 0
    while len(text) - at > size:
        space = text.rfind(b" ", at, at + size)
        if space < at:
            space = text.find(b" ", at + size)
            if space < 0:
                break
        yield text[at:space]
        at = space
    yield text[at:]


def printed_bytes() -> np.ndarray:
    """For each byte itself, white space 0: then a word is whatever stands between white space."""
    return np.array([0 if chr(b) in " \t\n\v\f\r" else b for b in range(256)], dtype=np.uint8)


class WordScanner:
    """Hashes words; one per task.  ``table`` has what each byte counts as, 0 for those between words."""

    def __init__(self, table: np.ndarray | None = None):
        self.table = word_bytes() if table is None else table
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def scan(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(hashes of all words in order, number of words of each piece)."""
        data = self.table[np.frombuffer(b"\n".join([b"", *pieces, b""]), dtype=np.uint8)]
        if len(self.up) < len(data):
            self.up, self.down = powers(BASE, len(data)), powers(pow(BASE, -1, 1 << 64), len(data))
        inside = data != 0
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        first, stop = edges[::2], edges[1::2]
        total = np.cumsum(data * self.up[: len(data)], dtype=np.uint64)
        hashes = mix((total[stop - 1] - total[first - 1]) * self.down[first])
        ends = np.cumsum([len(p) + 1 for p in pieces])
        return hashes, np.diff(np.searchsorted(first, ends, side="right"), prepend=0)

    def texts(self, texts) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Blocks (first text, stop, hashes, number of words of each text) of whole texts; null has no words."""
        begin, size, held = 0, 0, []
        for i, text in enumerate(texts):
            held.append(text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b"")
            size += len(held[-1])
            if size >= BLOCK:
                yield begin, i + 1, *self.whole(held, size)
                begin, size, held = i + 1, 0, []
        if held:
            yield begin, begin + len(held), *self.whole(held, size)

    def whole(self, texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
        if size <= 2 * BLOCK:
            return self.scan(texts)
        found = [[self.scan([piece]) for piece in cut(text)] for text in texts]
        return np.concatenate([h for parts in found for h, _ in parts]), np.array([sum(int(n[0]) for _, n in parts) for parts in found])


def runs(words: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash of the n words from each position on, whether they lie within one text)."""
    if len(words) < n:
        return np.zeros(len(words), dtype=np.uint64), np.zeros(len(words), dtype=bool)
    out = np.zeros(len(words), dtype=np.uint64)
    whole = len(words) - n + 1
    for k, factor in enumerate(powers(BASE, n)):
        out[:whole] += words[k : k + whole] * factor
    owner_end = np.repeat(np.cumsum(counts), counts)
    return mix(out), np.arange(len(words)) + n <= owner_end
