"""Stretches of words that repeat with a fixed period, found through a dictionary of basic factors.

For each power of two, equal factors (stretches of that many words) of a text get the same name.
If a factor of length L recurs first after d words, L / 2 < d <= L, at several places in a row, the
words there have period d.  The occurrences of a factor inside such a run are an arithmetic
progression, so its step is the run's smallest period.  Only factors that recur are named on the
next level, so levels soon become small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankframe.llm.words import slices

#: A run has at least this many words and this many periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4

_RUNS = (
    "doc_id long, n_runs long, start long, length long, period long, exponent_milli long,"
    " runs_sha256 string, collapsed_sha256 string"
)


def periodic_runs(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and smallest periods of all maximal runs, in order of start.

    ``words`` are numbers for the words of several texts, one after another; ``text`` is the
    number of the text that each belongs to.  Runs do not cross texts.
    """
    found: list[tuple[np.ndarray, ...]] = []
    names = text.astype(np.int64) << 32 | words
    places = np.arange(len(words))
    length = 1
    while len(places):
        # Equal names in a row, each with its next occurrence.
        order = np.argsort(names, kind="stable")
        ordered = places[order]
        change = np.flatnonzero(np.diff(names[order], prepend=-1))
        again = np.ones(len(order), dtype=bool)
        again[change] = False
        gap = np.where(again[1:], np.diff(ordered), 0)
        near = (gap > length // 2) & (gap <= length)
        start, step = ordered[:-1][near], gap[near]
        if len(start):
            # Neighbouring places with the same step belong to one run.
            by_place = np.argsort(start)
            start, step = start[by_place], step[by_place]
            first = np.flatnonzero((np.diff(start, prepend=-2) != 1) | (np.diff(step, prepend=0) != 0))
            last = np.append(first[1:], len(start)) - 1
            total = start[last] - start[first] + length + step[first]
            long = total >= np.maximum(LEAST_WORDS, LEAST_PERIODS * step[first])
            found.append((start[first][long], total[long], step[first][long]))
        # The next level: factors whose two halves both recur somewhere in their text.
        recurs = again.copy()
        recurs[:-1] |= again[1:]
        number = np.cumsum(~again) - 1
        kept = np.flatnonzero(recurs)
        by_place = kept[np.argsort(ordered[kept])]
        places, number = ordered[by_place], number[by_place]
        half = np.minimum(np.searchsorted(places, places + length), max(len(places) - 1, 0))
        whole = np.flatnonzero(places[half] == places + length) if len(places) else half
        names = number[whole] << 32 | number[half[whole]]
        places = places[whole]
        length *= 2
    if not found:
        return (np.zeros(0, dtype=np.int64),) * 3
    starts, lengths, periods = (np.concatenate(column) for column in zip(*found))
    order = np.lexsort((periods, starts))
    return starts[order], lengths[order], periods[order]


def _digests(texts: list[str | None], doc_ids: list[int | None]) -> pa.RecordBatch:
    split = [(t or "").encode().split() for t in texts]
    numbers: dict[bytes, int] = {}
    words = np.array([numbers.setdefault(w, len(numbers)) for own in split for w in own], dtype=np.int64)
    bounds = np.concatenate([[0], np.cumsum([len(own) for own in split])])
    text = np.repeat(np.arange(len(split)), np.diff(bounds))
    starts, lengths, periods = periodic_runs(words, text)
    at = np.searchsorted(starts, bounds)
    rows = []
    for k, own in enumerate(split):
        if at[k] == at[k + 1]:
            nothing = hashlib.sha256().hexdigest()
            rows.append((0, None, None, None, None, nothing, hashlib.sha256(b" ".join(own)).hexdigest()))
            continue
        runs = [x[at[k] : at[k + 1]] for x in (starts - bounds[k], lengths, periods)]
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in zip(*(x.tolist() for x in runs)))
        start, length, period = (int(x[runs[1].argmax()]) for x in runs)
        change = np.zeros(len(own) + 1, dtype=np.int64)
        np.add.at(change, runs[0] + runs[2], 1)
        np.add.at(change, runs[0] + runs[1], -1)
        kept = b" ".join([own[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])
        rows.append((
            len(runs[0]), start, length, period, 1000 * length // period,
            hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept).hexdigest(),
        ))
    kinds = [pa.int64()] * 5 + [pa.string()] * 2
    columns = [pa.array(doc_ids, pa.int64()), *(pa.array(c, kind) for c, kind in zip(zip(*rows), kinds))]
    return pa.record_batch(columns, [f.split()[0] for f in _RUNS.split(", ")])


def repeated_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document's words, and what is left without the repeats.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Words are separated by ASCII
    white space and numbered from 0.  A run is a stretch with a smallest period q, at least
    ``LEAST_WORDS`` words and ``LEAST_PERIODS`` * q long, that cannot be extended.  Returned are
    the number of runs, the longest one (ties: the first, then the shortest period; null if there
    is none), ``exponent_milli`` (its thousandfold length by period), the SHA-256 of the lines
    ``start,length,period`` of all runs, and that of the words kept, joined by blanks: a run keeps
    its first period only.

    A null or empty text has no words and no runs.  Repeated rows each have their result, a null
    ``doc_id`` stays null, and an empty table gives none.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for begin, end in slices(texts):
                yield _digests(texts[begin:end], doc_ids[begin:end])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(measure, _RUNS)
