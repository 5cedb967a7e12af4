"""Word hashes of whole texts, computed on byte arrays.

A word is a run of letters and digits; case is ignored.  Bytes of ASCII punctuation,
of Latin-1 signs (U+0080-U+00BF) and of general and CJK punctuation separate words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: A word of more bytes is hashed piece by piece.
BLOCK = 1 << 19
#: Bytes hashed at once, so few that their sums stay in the processor's cache.
NEARBY = 1 << 15
#: Characters of text that the functions below hold as arrays at once.
SLICE_CHARS = 2_000_000

_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int) -> np.ndarray:
    out = np.full(BLOCK, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(_BASE)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64))
_IN_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _long_hash(word: np.ndarray) -> int:
    """Hash of the bytes of a word of any length."""
    total = 0
    for at in range(0, len(word), BLOCK):
        piece = word[at : at + BLOCK].astype(np.uint64) + np.uint64(1)
        total = (total * 0x100000001B3 + int((piece * _POWER[: len(piece)]).sum())) % (1 << 64)
    return total


def _in_word(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to words."""
    word = _IN_WORD[data]
    sign = np.flatnonzero(data == 0xC2)
    word[sign] = False
    word[np.minimum(sign + 1, len(data) - 1)] = False
    for lead, seconds in ((0xE2, (0x80, 0x81)), (0xE3, (0x80,))):
        at = np.flatnonzero(data[:-2] == lead) if len(data) > 2 else np.zeros(0, dtype=np.int64)
        at = at[np.isin(data[at + 1], seconds)]
        for k in range(3):
            word[at + k] = False
    return word


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, and where each text's words begin.

    The words of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``.  Null is an empty text.
    """
    return measured_words(texts)[::2]


def measured_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`word_hashes`, with the length of each word in bytes between the two."""
    parts = [(t or "").lower().encode() + b"\n" for t in texts]
    data = np.frombuffer(b"".join(parts), dtype=np.uint8)
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(len(texts) + 1, dtype=np.int64)
    word = _in_word(data)
    edges = np.flatnonzero(np.diff(word, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        begin = starts[first]
        if ends[first] - begin > BLOCK:
            hashes[first] = _long_hash(data[begin : ends[first]])
            first += 1
            continue
        last = max(first + 1, int(np.searchsorted(ends, begin + NEARBY, side="right")))
        stop = int(ends[last - 1])
        sums = np.zeros(stop - begin + 1, dtype=np.uint64)
        # No byte of UTF-8 is 255, so adding one fits into a byte.
        np.cumsum((data[begin:stop] + np.uint8(1)) * _POWER[: stop - begin], out=sums[1:])
        s, e = starts[first:last] - begin, ends[first:last] - begin
        hashes[first:last] = (sums[e] - sums[s]) * _INVERSE[s]
        first = last
    bounds = np.searchsorted(starts, np.concatenate([[0], np.cumsum([len(p) for p in parts])]))
    return mix(hashes), ends - starts, bounds


def slices(texts: list[str | None], chars: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of texts of about ``chars`` characters, at least one text each."""
    begin = held = 0
    for i, t in enumerate(texts):
        if held and held + len(t or "") > chars:
            yield begin, i
            begin, held = i, 0
        held += len(t or "") + 1
    if begin < len(texts):
        yield begin, len(texts)


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a text, and where each text's runs begin.

    A text of fewer words has one shingle of all its words; a text without words has none.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(runs)])
    text = np.repeat(np.arange(len(counts)), runs)
    start = np.arange(out_bounds[-1]) - out_bounds[text] + bounds[text]
    stop = bounds[text + 1]
    out = np.zeros(len(start), dtype=np.uint64)
    for k in range(width):
        at = start + k
        inside = at < stop
        word = np.where(inside, hashes[np.minimum(at, max(len(hashes) - 1, 0))], np.uint64(0)) if len(hashes) else out
        out = out * np.uint64(0x100000001B3) + word
    return mix(out), out_bounds
