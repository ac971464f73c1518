"""Words and word shingles of whole texts as 64-bit hashes, computed over Arrow text buffers.

A word's hash is a polynomial of its bytes, taken as a difference of running sums over the buffer,
so a batch needs a handful of numpy passes and no Python object per word. Buffers are walked in
segments that end between words: memory does not depend on the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crawlink.session import ship_by_value

ship_by_value(__name__)

SEGMENT_BYTES = 1 << 15
GROUP_BYTES = 1 << 22

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]

# Bytes inside a word: all but ASCII white space, or ASCII letters and digits and everything
# beyond ASCII. A-Z counts as a-z in either.
BETWEEN_SPACES = np.ones(256, dtype=bool)
BETWEEN_SPACES[[0x20, *range(0x09, 0x0E)]] = False
LETTERS_AND_DIGITS = np.array([b > 0x7F or chr(b).isalnum() for b in range(256)])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(_BASE, SEGMENT_BYTES)
_DOWN = _powers(pow(_BASE, -1, 2**64), SEGMENT_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit number."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC2B2AE3D27D4EB4F)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x165667B19E3779F9)
    return x ^ (x >> np.uint64(32))


def _segment_words(data: np.ndarray, inside: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and starts of the words in ``data``; ``first`` marks bytes that begin a new text."""
    global _UP, _DOWN
    if len(data) > len(_UP):  # one word longer than a segment
        _UP, _DOWN = _powers(_BASE, len(data)), _powers(pow(_BASE, -1, 2**64), len(data))
    word = inside[data]
    before = np.concatenate(([False], word[:-1])) & ~first
    starts = np.flatnonzero(word & ~before)
    after = np.concatenate(((word & ~first)[1:], [False]))
    ends = np.flatnonzero(word & ~after) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _UP[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _DOWN[starts]), starts


def word_hashes(texts: pa.Array, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All words of ``texts`` in order as hashes, and the bounds of each text in that list
    (``len(texts) + 1`` numbers). A null text has no words."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.empty(0, np.uint8)
    bounds = bounds - bounds[0]
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + SEGMENT_BYTES, len(data))
        while end < len(data) and inside[data[end]]:
            gaps = np.flatnonzero(~inside[data[end : end + SEGMENT_BYTES]])
            end = end + int(gaps[0]) if len(gaps) else min(end + SEGMENT_BYTES, len(data))
        first = np.zeros(end - at, dtype=bool)
        inner = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, end)]
        first[inner - at] = True
        h, s = _segment_words(data[at:end], inside, first)
        hashes.append(h)
        starts.append(s + at)
        at = end
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def text_groups(texts: pa.Array, limit: int = GROUP_BYTES) -> Iterator[slice]:
    """Runs of texts of about ``limit`` bytes together (a longer text is its own run)."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    at, total = 0, 0
    for i, n in enumerate(sizes):
        if i > at and total + n > limit:
            yield slice(at, i)
            at, total = i, 0
        total += n
    if at < len(sizes):
        yield slice(at, len(sizes))


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each text its sorted distinct ``width``-word shingles as hashes. A text with fewer
    words is one shingle; a text without words has none."""
    def joined(words: np.ndarray, size: int) -> np.ndarray:
        total = np.zeros(len(words) - size + 1, dtype=np.uint64)
        for i in range(size):
            total = total * np.uint64(_BASE) + words[i : len(words) - size + 1 + i]
        return mix(total + np.uint64(size))

    every = joined(hashes, width) if len(hashes) >= width else hashes[:0]
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= width:
            found = np.sort(every[start : end - width + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif end > start:
            yield joined(hashes[start:end], end - start)
        else:
            yield hashes[:0]
