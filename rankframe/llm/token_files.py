"""Files of token ids, packed by a range asymmetric numeral system and decodable in parallel.

A file image holds whole documents, about ``FILE_IDS`` ids in all:

* ``RFTI``, then five 64-bit numbers: documents, ids, different ids, blocks, length of the
  compressed directory;
* the directory: which documents lack an id, the others' ids, how many token ids each document
  has, the frequency table that all blocks share, and a checkpoint for each block (its ids,
  states, words and CRC-32);
* the blocks, each independent of the others: final states, then 32-bit words.

All numbers are little-endian.  Images lie in the ``image`` column of a Parquet table, so that
Spark commits them as a whole on any file system and a lost executor leaves nothing half written.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankframe.llm import rans
from rankframe.llm.storage import read_table
from rankframe.llm.tokens import ByteTokenizer
from rankframe.session import fresh_path

FILE_IDS = 1 << 20
BLOCK_IDS = 1 << 18
_MAGIC = b"RFTI"
_FILES = "part int, number int, start_in_part long, n_ids long, image binary"
_DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"

_tokenizers: dict[str, ByteTokenizer] = {}


def pack_image(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    """The file image of documents with ``lengths[k]`` of ``ids`` each."""
    counts = np.bincount(ids, minlength=1)
    table = rans.Table(rans.frequencies(counts))
    used = np.flatnonzero(counts)
    checkpoints, blocks = [], []
    for start in range(0, len(ids), BLOCK_IDS):
        own = ids[start : start + BLOCK_IDS]
        states, words = rans.encode(own, table)
        blocks.append(states.astype("<u8").tobytes() + words.astype("<u4").tobytes())
        checkpoints.append((len(own), len(states), len(words), zlib.crc32(blocks[-1])))
    directory = zlib.compress(b"".join([
        np.array([d is None for d in doc_ids], dtype="u1").tobytes(),
        np.array([d or 0 for d in doc_ids], dtype="<i8").tobytes(),
        np.array(lengths, dtype="<i8").tobytes(),
        np.diff(used, prepend=0).astype("<u4").tobytes(),
        table.frequency[used].astype("<u4").tobytes(),
        np.array(checkpoints, dtype="<i8").tobytes(),
    ]), 1)
    sizes = np.array([len(doc_ids), len(ids), len(used), len(checkpoints), len(directory)], dtype="<i8")
    return b"".join([_MAGIC, sizes.tobytes(), directory, *blocks])


class Image:
    """A file image opened for reading."""

    def __init__(self, image: bytes | memoryview):
        data = memoryview(image)
        if bytes(data[:4]) != _MAGIC:
            raise ValueError("not a file of token ids")
        docs, self.n_ids, used, blocks, size = (int(n) for n in np.frombuffer(data[4:44], dtype="<i8"))
        directory, at = zlib.decompress(data[44 : 44 + size]), 0

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            out = np.frombuffer(directory, dtype=kind, count=count, offset=at)
            at += out.nbytes
            return out

        missing, doc_ids = take("u1", docs), take("<i8", docs)
        self.doc_ids = pa.array(doc_ids, pa.int64(), mask=missing.astype(bool))
        self.lengths = take("<i8", docs)
        symbols = np.cumsum(take("<u4", used), dtype=np.int64)
        frequency = np.zeros(int(symbols[-1]) + 1 if used else 1, dtype=np.uint32)
        frequency[symbols] = take("<u4", used)
        self.table = rans.Table(frequency)
        self.checkpoints = take("<i8", 4 * blocks).reshape(-1, 4)
        self.blocks = data[44 + size :]

    def ids(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` to ``stop``; only the blocks that hold them are decoded."""
        stop = self.n_ids if stop is None else min(stop, self.n_ids)
        found, first, at = [np.zeros(0, dtype=np.uint32)], 0, 0
        for n, n_states, n_words, checksum in self.checkpoints.tolist():
            end = at + 8 * n_states + 4 * n_words
            if first < stop and first + n > start:
                states = np.frombuffer(self.blocks[at : at + 8 * n_states], dtype="<u8")
                words = np.frombuffer(self.blocks[at + 8 * n_states : end], dtype="<u4")
                if zlib.crc32(self.blocks[at:end]) != checksum:
                    raise ValueError(f"the block of ids from {first} on is damaged")
                own = rans.decode(states, words, n, self.table)
                found.append(own[max(start - first, 0) : stop - first])
            first, at = first + n, end
        return np.concatenate(found)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2) -> None:
    """Write the token ids of ``docs``, in ascending order of ``doc_id``, to new files at ``path``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``end_id`` closes every
    document, and is all that a null or empty text has.  Documents without an id come first;
    repeated rows are written one by one.  An empty table gives a table without images.
    """

    def images(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _tokenizers:
            _tokenizers[tokenizer_path] = ByteTokenizer(tokenizer_path)
        encode = _tokenizers[tokenizer_path].encode
        end = np.array([end_id], dtype="<u4").tobytes()
        part, number, start = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        texts: list[bytes] = []
        held = 0

        def image() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), dtype="<u4")
            packed = pack_image(doc_ids, [len(t) // 4 for t in texts], ids)
            columns = [[part], [number], [start], [len(ids)], [packed]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], [f.split()[0] for f in _FILES.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                texts.append(encode(text.as_py() or "") + end)
                held += len(texts[-1]) // 4
                if held >= FILE_IDS:
                    yield image()
                    number, start, held = number + 1, start + held, 0
                    doc_ids, texts = [], []
        if doc_ids:
            yield image()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(images, _FILES).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Where each document of the files at ``path`` begins, its number of ids and their CRC-32.

    ``start`` counts the ids of all documents before it.  Raises an error if a block is damaged.
    """
    files = spark.read.schema(_FILES).parquet(path)
    # One row for each task that wrote files.
    sizes = files.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).orderBy("part").collect()
    before = np.concatenate([[0], np.cumsum([r["n_ids"] for r in sizes], dtype=np.int64)])
    starts = spark.sparkContext.broadcast({r["part"]: int(n) for r, n in zip(sizes, before)})

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, start_in_part, image in zip(*(batch.column(k) for k in range(3))):
                opened = Image(image.as_buffer())
                ids = memoryview(opened.ids().astype("<u4", copy=False)).cast("B")
                ends = np.cumsum(opened.lengths)
                begins = ends - opened.lengths
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(begins.tolist(), ends.tolist())]
                start = starts.value[part.as_py()] + start_in_part.as_py()
                columns = [opened.doc_ids, pa.array(start + begins), pa.array(opened.lengths), pa.array(sums, pa.int64())]
                yield pa.record_batch(columns, [f.split()[0] for f in _DOCUMENTS.split(", ")])

    return files.select("part", "start_in_part", "image").mapInArrow(documents, _DOCUMENTS)


def token_files_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents written as files of token ids and read back."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = fresh_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, os.path.join(folder, "byte_bpe_50k.json"))
    return read_token_files(spark, path)
