"""Range asymmetric numeral system over arrays of token ids.

Many states take turns on the ids (state ``j`` codes the ids ``j``, ``j + lanes``, ...), so that
one array operation advances all of them.  Each holds 63 bits at most and gives up 32 at a time.
"""

from __future__ import annotations

import numpy as np

#: Frequencies of a table add up to this power of two.
TOTAL_BITS = 20
#: Ids that one state should code at least; short blocks use fewer states.
LEAST_PER_LANE = 256
MOST_LANES = 1024

_LOW = np.uint64(1 << 31)
_BITS, _WORD = np.uint64(TOTAL_BITS), np.uint64(32)
_MASK = np.uint64((1 << TOTAL_BITS) - 1)


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale ``counts`` to whole numbers that add up to ``1 << TOTAL_BITS``, none of them lost.

    At most ``1 << (TOTAL_BITS - 1)`` ids may occur.
    """
    total = 1 << TOTAL_BITS
    present = np.flatnonzero(counts)
    if not len(present):
        return np.zeros(len(counts), dtype=np.uint32)
    if len(present) > total // 2:
        raise ValueError(f"{len(present)} different ids do not fit a table of {total} places")
    spare = total - len(present)
    own = counts[present].astype(np.float64)
    scaled = 1 + np.floor(own * (spare / own.sum())).astype(np.int64)
    scaled[own.argmax()] += total - scaled.sum()
    out = np.zeros(len(counts), dtype=np.uint32)
    out[present] = scaled
    return out


class Table:
    """Frequencies with what coding and decoding look up."""

    def __init__(self, frequency: np.ndarray):
        self.frequency = frequency.astype(np.uint64)
        self.begin = np.cumsum(self.frequency) - self.frequency
        self._symbol: np.ndarray | None = None

    @property
    def symbol(self) -> np.ndarray:
        """The id that owns each place of the table."""
        if self._symbol is None:
            self._symbol = np.repeat(np.arange(len(self.frequency), dtype=np.uint32), self.frequency.astype(np.int64))
        return self._symbol


def encode(ids: np.ndarray, table: Table) -> tuple[np.ndarray, np.ndarray]:
    """Final states and 32-bit words of ``ids``; decoding reads the words from the front."""
    lanes = int(min(MOST_LANES, max(1, len(ids) // LEAST_PER_LANE)))
    states = np.full(lanes, _LOW, dtype=np.uint64)
    frequency, begin = table.frequency[ids], table.begin[ids]
    most = frequency << np.uint64(63 - TOTAL_BITS)
    words: list[np.ndarray] = []
    for start in range((max(len(ids), 1) - 1) // lanes * lanes, -1, -lanes):
        f, b, top = (x[start : start + lanes] for x in (frequency, begin, most))
        x = states[: len(f)]
        full = x >= top
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> _WORD, x)
        whole = x // f
        states[: len(f)] = (whole << _BITS) + (x - whole * f) + b
    return states, np.concatenate(words[::-1])


def decode(states: np.ndarray, words: np.ndarray, n: int, table: Table) -> np.ndarray:
    """The ``n`` ids that :func:`encode` turned into ``states`` and ``words``."""
    states, lanes, at = states.copy(), len(states), 0
    out = np.empty(n, dtype=np.uint32)
    frequency, begin, symbol = table.frequency, table.begin, table.symbol
    for start in range(0, n, lanes):
        x = states[: min(lanes, n - start)]
        place = x & _MASK
        ids = symbol[place]
        out[start : start + lanes] = ids
        x = frequency[ids] * (x >> _BITS) + place - begin[ids]
        short = np.flatnonzero(x < _LOW)
        x[short] = (x[short] << _WORD) | words[at : at + len(short)]
        at += len(short)
        states[: len(x)] = x
    return out
