"""Best-fit packing of tokenized documents into sequences of fixed length.

1. Documents are tokenized once; a long one is cut into pieces of the sequence length.
2. The driver sees only the histogram of piece lengths.  Patterns of one to three lengths that
   fill a sequence are enumerated on a coarse grid, non-negative least squares fits how often
   each repeats, and the counts are rounded down.
3. What remains of the histogram is packed best-fit, longest first, also into the gaps that
   the patterns leave.
4. Every piece finds its place from its length and its number among the pieces of that length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankframe.llm.storage import read_table, stored
from rankframe.llm.tokens import BYTE_CHARS, Memo, id_bytes, is_latin_word

SEQUENCE_LENGTH = 2048
#: Cells of the grid on which patterns are enumerated.
GRID = 128

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, number long"


class WordTokenizer:
    """Token ids of texts under a tokenizer whose tokens never span white space.

    The ids of every white-space-separated word are remembered, since most words recur.  Control
    strings of the vocabulary inside a text become their own ids, as the library does by default;
    pass ``control_strings=False`` to keep them ordinary text.
    """

    def __init__(self, path: str, control_strings: bool = True):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not control_strings
        self.known = Memo(self._ids)
        self.tails = Memo(self._plain_ids)

    def _plain_ids(self, text: str) -> bytes:
        return id_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _ids(self, word: str) -> bytes:
        core = word.rstrip(".,")
        if not is_latin_word(core):
            return self._plain_ids(word)
        # One run of letters: no normalization or splitting applies but lower case.
        letters = core.lower().encode().decode("latin-1").translate(BYTE_CHARS)
        ids = id_bytes([t.id for t in self.tokenizer.model.tokenize(letters)])
        return ids + self.tails[word[len(core):]] if len(core) < len(word) else ids

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids of ``text``."""
        self.known.trim()
        return b"".join(map(self.known.__getitem__, text.replace("\n", " ").split(" ")))


_tokenizers: dict[str, WordTokenizer] = {}


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pieces of every document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    ``part`` and ``number`` count the pieces of one length within the task that made them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _tokenizers:
            _tokenizers[tokenizer_path] = WordTokenizer(tokenizer_path)
        encode, part = _tokenizers[tokenizer_path].encode, TaskContext.get().partitionId()
        seen = [0] * (length + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + b"\0\0\0\0"
                for k in range(0, len(ids) // 4, length):
                    own = ids[4 * k : 4 * (k + length)] if k or len(ids) > 4 * length else ids
                    n = len(own) // 4
                    rows.append((doc_id, k // length, k, n, zlib.crc32(own), part, seen[n]))
                    seen[n] += 1
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "number"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(cut, _PIECES)


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that brings ``a @ x`` closest to ``b`` (active-set method)."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(b).max(initial=0)))
    for _ in range(6 * a.shape[0]):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= tolerance:
            break
        active[gain.argmax()] = True
        while True:
            at = np.flatnonzero(active)
            best = np.linalg.lstsq(a[:, at], b, rcond=None)[0]
            if best.min(initial=0) >= -tolerance:
                x[:] = 0
                x[at] = np.maximum(best, 0)
                break
            falling = best < 0
            step = (x[at][falling] / (x[at][falling] - best[falling])).min()
            x[at] += step * (best - x[at])
            active[at[falling & (x[at] <= tolerance)]] = False
            x[~active] = 0
    return x


def packing_plan(histogram: np.ndarray) -> np.ndarray:
    """Places for all pieces, given ``histogram[n]`` pieces of length ``n``.

    Rows are runs of equal sequences: (length, first number, how many, first sequence, offset).
    The plan's size depends on the number of different lengths, not on that of the pieces.
    """
    full = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    used = np.zeros(full + 1, dtype=np.int64)
    plan: list[tuple[int, int, int, int, int]] = []
    sequences = 0
    #: Runs of open sequences by the room they have left: room -> [(first sequence, how many)].
    room: dict[int, list[tuple[int, int]]] = {}

    def place(length: int, count: int, first: int, offset: int) -> None:
        plan.append((length, int(used[length]), count, first, offset))
        used[length] += count
        left[length] -= count

    def leave(gap: int, first: int, count: int) -> None:
        if gap:
            room.setdefault(gap, []).append((first, count))

    if left[full]:
        sequences = int(left[full])
        place(full, sequences, 0, 0)

    # Patterns of up to three grid cells that fill a sequence, and how often each repeats.
    cell = -(-full // GRID)
    cells = -(-full // cell)
    of_length = -(-np.arange(full + 1) // cell)
    wanted = np.bincount(of_length, weights=left, minlength=cells + 1)[1:]
    patterns = [
        (i, j, cells - i - j) for i in range(1, cells) for j in range(0, i + 1) if 0 <= cells - i - j <= j and j
    ]
    matrix = np.zeros((cells, len(patterns)))
    for k, pattern in enumerate(patterns):
        for c in pattern:
            if c:
                matrix[c - 1, k] += 1
    repeats = np.floor(non_negative_least_squares(matrix, wanted) + 1e-6).astype(np.int64) if wanted.any() else []
    for pattern, count in reversed([*zip(patterns, repeats)]):
        parts = [c for c in pattern if c]
        while count > 0:
            # The longest piece of each cell; the last one is the best fit for the gap that is left.
            chosen: list[int] = []
            for k, c in enumerate(parts):
                gap = full - sum(chosen)
                top, low = (gap, gap - 2 * cell) if k and k == len(parts) - 1 else (min(c * cell, gap), (c - 1) * cell)
                n = next((n for n in range(top, max(low, 0), -1) if left[n] > chosen.count(n)), 0)
                if not n:
                    break
                chosen.append(n)
            if len(chosen) < len(parts):
                break
            run = int(min(count, *(left[n] // chosen.count(n) for n in chosen)))
            offset = 0
            for n in chosen:
                place(n, run, sequences, offset)
                offset += n
            leave(full - offset, sequences, run)
            sequences += run
            count -= run

    # The rest: best fit, longest first, one run of equal gaps at a time.
    for n in range(full, 0, -1):
        while left[n] > 0:
            gap = min((g for g in room if g >= n), default=0)
            if gap:
                first, count = room[gap].pop()
                run = int(min(count, left[n]))
                if count > run:
                    room[gap].append((first + run, count - run))
                if not room[gap]:
                    del room[gap]
                place(n, run, first, full - gap)
                leave(gap - n, first, run)
            else:
                each = full // n
                run = max(1, int(left[n]) // each)
                each = int(min(each, left[n]))
                for k in range(each):
                    place(n, run, sequences, k * n)
                leave(full - each * n, sequences, run)
                sequences += run
    return np.array(sorted(plan), dtype=np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Place every document in a sequence of at most ``length`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A document is its token
    ids and a final id 0; only one longer than ``length`` is cut.  Returns a row per piece:
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    A null or empty text is the final id alone.  A null ``doc_id`` stays null and repeated rows
    are packed one by one.  No documents give no pieces.
    """
    pieces = stored(tokenized_pieces(docs, tokenizer_path, length), "pieces")
    per_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    histogram = np.zeros(length + 1, dtype=np.int64)  # one count for each possible length
    for row in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    plan = pieces.sparkSession.sparkContext.broadcast(packing_plan(histogram))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = plan.value
        keys = runs[:, 0] * (1 << 48) + runs[:, 1]
        for batch in batches:
            n, number = (batch.column(k).to_numpy() for k in ("length", "number"))
            run = runs[np.searchsorted(keys, n * (1 << 48) + number, side="right") - 1]
            columns = [batch.column(k) for k in ("doc_id", "piece", "start", "length", "ids_crc32")]
            columns += [pa.array(run[:, 3] + number - run[:, 1]), pa.array(run[:, 4])]
            yield pa.record_batch(columns, [f.name for f in out])

    numbered = pieces.join(before, ["part", "length"]).withColumn("number", F.col("number") + F.col("before"))
    out = numbered.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        F.col("number").alias("sequence_id"), F.col("number").alias("offset"),
    ).schema
    return numbered.mapInArrow(locate, out)


def packed_documents_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
