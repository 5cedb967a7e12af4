"""Find benchmark items in training documents, even with some words replaced.

Every item and every document is hashed under fixed masks that skip some of the words they
span (spaced seeds), so a replaced word spoils only the hashes that look at it.  Equal hashes
point to an alignment of document and item, which is then compared word by word.  Short items,
which ordinary prose can hold by chance, count only if every word is in place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankframe.llm.storage import read_table
from rankframe.llm.words import mix, slices, word_hashes

#: Word positions that each seed looks at.
MASKS = ((0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 6), (0, 1, 4, 6), (0, 3, 5, 6), (0, 2, 5, 7))
#: Share of an item's words that a document must hold in place.
OVERLAP = 0.7
#: Items of fewer words must be held word for word.
LEAST_WORDS = 8
#: Items of fewer words still say too little within a text; they must be a document's only words.
LEAST_WITHIN = 5
#: Characters of benchmark text compared in one pass; a larger benchmark takes several.
PASS_CHARS = 4_000_000

_PLACES = 1 << 22


@dataclass
class Seeds:
    """Hashes of benchmark items under all masks, sorted, with the item and place of each.

    ``masks`` holds those in use, and ``alone`` the items that count only as a whole document.
    """

    masks: list[tuple[int, ...]]
    alone: dict[bytes, list[int]]
    item_ids: list
    words: np.ndarray
    bounds: np.ndarray
    keys: np.ndarray
    items: np.ndarray
    places: np.ndarray
    filled: np.ndarray


def _seed_hashes(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """The hash at each position from which the mask fits into ``words``."""
    n = max(len(words) - mask[-1], 0)
    out = np.full(n, len(mask) + sum(1 << m for m in mask), dtype=np.uint64)
    for k in mask:
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n]
    return mix(out)


def _seeds(rows: list) -> Seeds:
    words, bounds = word_hashes([r["text"] for r in rows])
    item_of = np.repeat(np.arange(len(rows)), np.diff(bounds))
    lengths = np.diff(bounds)
    # A short item has one seed, of all its words.
    short = [n for n in range(LEAST_WITHIN, LEAST_WORDS) if (lengths == n).any()]
    fits = [(mask, lengths >= LEAST_WORDS) for mask in MASKS] + [(tuple(range(n)), lengths == n) for n in short]
    alone = {}
    for item in np.flatnonzero((lengths > 0) & (lengths < LEAST_WITHIN)):
        alone.setdefault(words[bounds[item] : bounds[item + 1]].tobytes(), []).append(int(item))
    keys, at = [], []
    for mask, fit in fits:
        hashes = _seed_hashes(words, mask)
        start = np.arange(len(hashes))
        own = (item_of[start] == item_of[start + mask[-1]]) & fit[item_of[start]] if len(start) else start > 0
        keys.append(hashes[own])
        at.append(start[own])
    keys, at = np.concatenate(keys), np.concatenate(at)
    order = np.argsort(keys)
    keys, at = keys[order], at[order]
    filled = np.zeros(_PLACES, dtype=bool)
    filled[keys % np.uint64(_PLACES)] = True
    items = item_of[at] if len(at) else at
    return Seeds([mask for mask, _ in fits], alone, [r["item_id"] for r in rows], words, bounds, keys, items, at - bounds[items], filled)


def _overlap(document: np.ndarray, item: np.ndarray, shifts: np.ndarray) -> tuple[int, int]:
    """How many words of ``item`` the document holds in or near dense runs, and where the first is."""
    held = np.zeros(len(item), dtype=bool)
    first = len(document)
    # The neighbours of a shift hold the rest of the item after a word that was added or left out.
    for shift in np.unique(shifts[:, None] + np.arange(-1, 2)):
        low, high = max(0, -shift), min(len(item), len(document) - shift)
        if low >= high:
            continue
        same = document[low + shift : high + shift] == item[low:high]
        sums = np.concatenate([[0], np.cumsum(same)])
        left, right = np.maximum(np.arange(len(same)) - 4, 0), np.minimum(np.arange(len(same)) + 5, len(same))
        dense = np.concatenate([[0], np.cumsum(sums[right] - sums[left] > 0.55 * (right - left))])
        run = same & (dense[right] > dense[left])
        held[low:high] |= run
        if run.any():
            first = min(first, int(low + shift + run.argmax()))
    return int(held.sum()), first


def find_items(texts: list[str | None], seeds: Seeds) -> Iterator[tuple[int, int, float, int]]:
    """(text number, item number, share of the item's words, first word) of every overlap."""
    for begin, end in slices(texts):
        words, bounds = word_hashes(texts[begin:end])
        for text in np.flatnonzero(np.diff(bounds) < LEAST_WITHIN) if seeds.alone else ():
            for item in seeds.alone.get(words[bounds[text] : bounds[text + 1]].tobytes(), ()):
                yield begin + int(text), item, 1.0, 0
        hits = []
        for mask in seeds.masks:
            hashes = _seed_hashes(words, mask)
            maybe = np.flatnonzero(seeds.filled[hashes % np.uint64(_PLACES)])
            low = np.searchsorted(seeds.keys, hashes[maybe], side="left")
            count = np.searchsorted(seeds.keys, hashes[maybe], side="right") - low
            at = np.repeat(maybe, count)
            seed = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            text = np.searchsorted(bounds, at, side="right") - 1
            hits.append(np.stack([text, seeds.items[seed], at - bounds[text] - seeds.places[seed]], axis=1))
        hits = np.unique(np.concatenate(hits), axis=0)
        pairs, where = np.unique(hits[:, :2], axis=0, return_index=True)
        for (text, item), own in zip(pairs, np.split(hits[:, 2], where[1:]) if len(where) else []):
            wanted = seeds.words[seeds.bounds[item] : seeds.bounds[item + 1]]
            held, first = _overlap(words[bounds[text] : bounds[text + 1]], wanted, own)
            if held >= (OVERLAP if len(wanted) >= LEAST_WORDS else 1) * len(wanted):
                yield begin + int(text), int(item), held / len(wanted), first


def _passes(benchmark: DataFrame) -> Iterator[Broadcast]:
    """Seeds of the benchmark, in parts of about PASS_CHARS characters each."""
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
    parts = 1 + int(items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]) // PASS_CHARS
    for part in range(parts):
        own = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part
        yield items.sparkSession.sparkContext.broadcast(_seeds(items.where(own).collect()))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document that holds a benchmark item: ``doc_id``, ``item_id``, ``overlap``, ``first_word``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are ignored.  ``overlap`` is the share of the item's words found in place: at least
    OVERLAP, or all words of an item of fewer than LEAST_WORDS.  An item of fewer than LEAST_WITHIN
    words counts only where a document has no other words.  Empty tables give no rows.  Null and empty texts hold nothing; repeated documents are reported each, repeated
    items once; a null id stays null.  The documents are read once for each PASS_CHARS
    characters of the benchmark and never shuffled.
    """

    def finder(seeds: Broadcast) -> Callable:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [*find_items(batch.column(1).to_pylist(), seeds.value)]
                ids = seeds.value.item_ids
                yield pa.record_batch(
                    [
                        batch.column(0).take(pa.array([f[0] for f in found], pa.int64())),
                        pa.array([ids[f[1]] for f in found], pa.int64()),
                        pa.array([f[2] for f in found], pa.float64()),
                        pa.array([f[3] for f in found], pa.int64()),
                    ],
                    ["doc_id", "item_id", "overlap", "first_word"],
                )

        return find

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    out = None
    for seeds in _passes(benchmark):
        found = texts.mapInArrow(finder(seeds), "doc_id long, item_id long, overlap double, first_word long")
        out = found if out is None else out.unionAll(found)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs``, all columns unchanged, without the documents that hold a benchmark item."""

    def dropper(seeds: Broadcast, text: int) -> Callable:
        def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), dtype=bool)
                keep[[f[0] for f in find_items(batch.column(text).to_pylist(), seeds.value)]] = False
                yield batch.filter(pa.array(keep))

        return drop

    for seeds in _passes(benchmark):
        docs = docs.mapInArrow(dropper(seeds, docs.columns.index("text")), docs.schema)
    return docs


def benchmark_overlaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark."""
    return benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
