"""How the tokens of two vocabularies line up, over a whole corpus.

1. The shuffle on the full text leaves each distinct text once, with its number of copies.
2. Texts are tokenized and aligned in blocks of bounded size.  Both vocabularies split texts at
   the same gaps, so that alignments are remembered word by word; a block keeps its words'
   links, its texts as word numbers and how often each pair of ids is linked.
3. Pair counts are added up over all blocks.  Blocks meet the totals of their own pairs in groups
   of about one full block each, so that few copies of the totals are sent.
4. The measures of distinct texts are joined to the documents.  Texts with many copies are spread
   over several tasks.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankframe.llm.storage import read_table, stored
from rankframe.llm.tokens import BYTE_CHARS, ByteTokenizer, chunks, spelled
from rankframe.llm.words import slices

#: Characters of text in one block.
BLOCK_CHARS = 16_000_000
#: Characters of text cut into chunks at once.
SLICE_CHARS = 1_000_000
#: Chunks whose alignment one worker remembers.
REMEMBERED = 500_000
#: A text whose copies are more than one in so many documents is spread over several tasks.
HOT = 1000

_TEXT = "struct<text_key: binary, copies: bigint, n_a: bigint, n_b: bigint, n_groups: bigint, groups_sha256: string>"
_BLOCKS = (
    f"block long, chars long, texts array<{_TEXT}>, words binary, text_ends binary, word_links binary, word_ends binary,"
    " pairs array<struct<pair: bigint, n: bigint>>"
)
_MEASURES = (
    "text_key binary, copies long, n_a long, n_b long, n_groups long, n_links long, n_best long,"
    " count_sum long, groups_sha256 string"
)


class Aligner:
    """Aligned tokens of text chunks under a byte-level vocabulary and a sentencepiece model.

    Chunks get numbers in the order in which they are met.  For each: its numbers of tokens, its
    groups as text, and the (first vocabulary, second vocabulary) ids whose byte ranges end
    together, as one 64-bit number per pair.  A chunk that either vocabulary cannot spell has no
    tokens.
    """

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor

        self.first = ByteTokenizer(byte_path, control_strings=False)
        self.second = SentencePieceProcessor(model_file=piece_path)
        to_byte = {c: b for b, c in BYTE_CHARS.items()}
        vocabulary = self.first.tokenizer.get_vocab(with_added_tokens=False)
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.first_bytes[i] = bytes(map(to_byte.__getitem__, token))
        self.second_bytes = [self._piece_bytes(i) for i in range(self.second.get_piece_size())]
        self.blank = self.second.piece_to_id("▁")
        #: Every id of either vocabulary as text, inside and at the end of its half of a group.
        self.written = [f"{i}{mark}" for i in range(len(self.first_bytes)) for mark in ",|"]
        self.written += [f"{i}{mark}" for i in range(len(self.second_bytes)) for mark in ",;"]
        self.written_chars = np.array([*map(len, self.written)])
        self.sizes = [np.array([*map(len, b)]) for b in (self.first_bytes, self.second_bytes)]
        self.start()

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        if self.second.is_byte(i):
            return bytes([int(re.fullmatch("<0x(..)>", piece)[1], 16)])
        return piece.replace("▁", " ").encode()

    def start(self) -> None:
        """Forget all chunks."""
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        self.n_first, self.n_second, self.n_links = array("q"), array("q"), array("q")
        self.links = array("q")

    def learn(self, new: list[str]) -> None:
        """Number and align chunks that are not known yet."""
        whole = [*map(spelled, new)]
        first = [self.first.chunk_ids(c) for c in new]
        # The model puts a blank before what it gets.
        second = self.second.encode([w[1:] if w[0] == " " else w for w in whole], num_threads=1)
        for k, w in enumerate(whole):
            if w == " ":
                second[k] = [self.blank]
            elif w[0] != " " and second[k][:1] == [self.blank]:
                second[k] = second[k][1:]
        self._drop_misspelt(whole, first, second)

        a = np.frombuffer(b"".join(first), dtype="<u4").astype(np.int64)
        b = np.array([i for ids in second for i in ids], dtype=np.int64)
        n_a, n_b = np.array([len(x) // 4 for x in first]), np.array([*map(len, second)])
        end_a, end_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        last_a, last_b = np.isin(end_a, end_b), np.isin(end_b, end_a)
        # Write each group's first ids, then its second ids.
        groups_a, groups_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        group_of_a, group_of_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        codes = np.empty(len(a) + len(b), dtype=np.int64)
        codes[np.arange(len(a)) + np.append(0, groups_b)[group_of_a]] = 2 * a + last_a
        codes[np.arange(len(b)) + groups_a[group_of_b]] = 2 * (len(self.first_bytes) + b) + last_b
        text = "".join(map(self.written.__getitem__, codes.tolist()))
        ends = np.append(0, np.cumsum(self.written_chars[codes]))[np.append(0, np.cumsum(n_a + n_b))].tolist()

        self.number |= zip(new, range(len(self.groups), len(self.groups) + len(new)))
        self.groups += [text[i:j] for i, j in zip(ends, ends[1:])]
        self.n_first.frombytes(n_a.tobytes())
        self.n_second.frombytes(n_b.tobytes())
        self.n_links.frombytes(stretch_sums(last_a.astype(np.int64), np.cumsum(n_a)).tobytes())
        self.links.frombytes((a[last_a] << 32 | b[last_b]).tobytes())

    def _drop_misspelt(self, whole: list[str], first: list[bytes], second: list[list[int]]) -> None:
        """Leave no tokens to chunks whose tokens do not spell them."""
        for k, (w, a, b) in enumerate(zip(whole, first, second)):
            text = w.encode()
            ids = memoryview(a).cast("I")
            if b"".join([self.first_bytes[i] for i in ids]) != text or b"".join([self.second_bytes[i] for i in b]) != text:
                first[k], second[k] = b"", []


def stretch_sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the stretches of ``values`` that stop at ``ends``, one after another."""
    return np.diff(np.append(0, np.cumsum(values))[ends], prepend=0)


_aligners: dict[tuple[str, str], Aligner] = {}


def _block(aligner: Aligner, number: int, texts: list[str], copies: list[int]) -> pa.RecordBatch:
    """Alignments of the distinct ``texts`` as one row."""
    digests, held, lengths = [], [], []
    for begin, end in slices(texts, SLICE_CHARS):
        cut = [chunks(" " + t) for t in texts[begin:end]]
        if new := set().union(*cut).difference(aligner.number):
            aligner.learn([*new])
        for own in cut:
            numbers = [*map(aligner.number.__getitem__, own)]
            groups = [*map(aligner.groups.__getitem__, numbers)]
            spelt = all(groups)
            digests.append(hashlib.sha256("".join(groups)[:-1].encode()).hexdigest() if spelt else "")
            held.append(np.array(numbers if spelt else [], dtype=np.uint32))
            lengths.append(len(held[-1]))
    text_ends = np.cumsum(lengths)
    used, words = np.unique(np.concatenate(held), return_inverse=True)
    n_links = np.array(aligner.n_links, dtype=np.int64)
    link_ends, n_links = np.cumsum(n_links)[used], n_links[used]
    word_ends = np.cumsum(n_links)
    at = np.repeat(link_ends - word_ends, n_links) + np.arange(n_links.sum())
    pairs, link = np.unique(np.array(aligner.links, dtype=np.int64)[at], return_inverse=True)

    times = np.zeros(len(used), dtype=np.int64)
    np.add.at(times, words, np.repeat(np.array(copies, dtype=np.int64), lengths))
    counts = np.zeros(len(pairs), dtype=np.int64)
    np.add.at(counts, link, np.repeat(times, n_links))

    n_a, n_b, n_groups = (
        stretch_sums(np.array(n, dtype=np.int64)[used][words], text_ends)
        for n in (aligner.n_first, aligner.n_second, aligner.n_links)
    )
    columns = {
        "text_key": pa.array([hashlib.sha256(t.encode()).digest() for t in texts], pa.binary()),
        "copies": pa.array(copies, pa.int64()), "n_a": pa.array(n_a), "n_b": pa.array(n_b),
        "n_groups": pa.array(n_groups), "groups_sha256": pa.array(digests, pa.string()),
    }

    def one_list(fields: dict[str, pa.Array]) -> pa.ListArray:
        values = pa.StructArray.from_arrays([*fields.values()], [*fields])
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

    row = {
        "block": pa.array([number], pa.int64()),
        "chars": pa.array([sum(map(len, texts))], pa.int64()),
        "texts": one_list(columns),
        "words": pa.array([words.astype("<u4").tobytes()], pa.binary()),
        "text_ends": pa.array([text_ends.astype("<i8").tobytes()], pa.binary()),
        "word_links": pa.array([link.astype("<u4").tobytes()], pa.binary()),
        "word_ends": pa.array([word_ends.astype("<i8").tobytes()], pa.binary()),
        "pairs": one_list({"pair": pa.array(pairs), "n": pa.array(counts)}),
    }
    return pa.record_batch([*row.values()], [*row])


def _measures(blocks: pa.Table, totals: pa.Table) -> pa.Table:
    """Measures of the blocks' texts, given the corpus-wide counts of all pairs in them."""
    names = [f.split()[0] for f in _MEASURES.split(", ")]
    totals = totals.sort_by("pair")
    known, total, best = (totals.column(c).to_numpy() for c in ("pair", "total", "best"))
    parts = []
    for k in range(blocks.num_rows):
        row = {name: blocks.column(name)[k] for name in blocks.column_names}
        words, links = (np.frombuffer(row[c].as_py(), dtype="<u4") for c in ("words", "word_links"))
        text_ends, word_ends = (np.frombuffer(row[c].as_py(), dtype="<i8") for c in ("text_ends", "word_ends"))
        at = np.searchsorted(known, row["pairs"].values.field("pair").to_numpy())[links]
        texts = row["texts"].values
        columns = {name: texts.field(name) for name in ("text_key", "copies", "n_a", "n_b", "n_groups", "groups_sha256")}
        for name, values in (("n_links", np.ones_like(at)), ("n_best", best[at].astype(np.int64)), ("count_sum", total[at])):
            columns[name] = pa.array(stretch_sums(stretch_sums(values, word_ends)[words], text_ends))
        parts.append(pa.table([columns[name] for name in names], names))
    return pa.concat_tables(parts) if parts else pa.table({name: [] for name in names})


def aligned_blocks(texts: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Alignments of distinct texts in blocks of about ``BLOCK_CHARS`` characters.

    ``texts`` has ``text`` and ``copies``, the times that it counts in the corpus.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (byte_path, piece_path)
        if paths not in _aligners:
            _aligners[paths] = Aligner(*paths)
        aligner, number = _aligners[paths], TaskContext.get().partitionId() << 32
        held: list[str] = []
        copies: list[int] = []
        chars = 0
        for batch in batches:
            for text, n in zip(batch.column(0), batch.column(1).to_pylist()):
                held.append(text.as_py())
                copies.append(n)
                chars += len(held[-1])
                if chars >= BLOCK_CHARS:
                    yield _block(aligner, number, held, copies)
                    held, copies, chars, number = [], [], 0, number + 1
                    if len(aligner.groups) > REMEMBERED:
                        aligner.start()
        if held:
            yield _block(aligner, number, held, copies)

    return stored(texts.select("text", "copies").mapInArrow(blocks, _BLOCKS), "aligned-blocks")


def text_measures(blocks: DataFrame) -> DataFrame:
    """Measures of each distinct text of ``blocks``, with counts of linked pairs over all of them."""
    groups = (blocks.agg(F.sum("chars")).first()[0] or 0) // BLOCK_CHARS + 1
    grouped = blocks.withColumn("bucket", F.pmod(F.xxhash64("block"), F.lit(groups)))
    pairs = grouped.select(F.col("bucket").alias("pair_bucket"), F.inline("pairs"))
    counts = pairs.groupBy("pair").agg(F.sum("n").alias("total"))
    of_second = Window.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))
    ranked = counts.withColumn("best", F.col("total") == F.max("total").over(of_second))
    own_totals = pairs.select("pair_bucket", "pair").distinct().join(ranked, "pair").groupBy("pair_bucket")
    return grouped.drop("block", "chars").groupBy("bucket").cogroup(own_totals).applyInArrow(_measures, _MEASURES)


def align_documents(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align the tokens of every document under two vocabularies.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A blank is put before each
    text, and control strings inside texts are ordinary text.  Byte offsets at which tokens of both
    vocabularies end cut them into groups; the two tokens that end there are linked.  Per document:
    ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best`` links whose pair of ids is the
    commonest in the corpus for its second id (ties included), ``count_sum`` of the links' pair
    counts, and ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2,b3``.

    A text that is null, empty or not spelled alike by its tokens has zeros and an empty digest.
    Repeated rows each have their result and count as copies, a null ``doc_id`` stays null, and an
    empty table gives none.
    """
    texts = docs.where(F.length("text") > 0).groupBy("text").agg(F.count("*").alias("copies"))
    blocks = aligned_blocks(texts, byte_path, piece_path)
    copies = blocks.select(F.inline("texts")).select("text_key", "copies")
    everything = copies.agg(F.sum("copies")).first()[0] or 1
    # Copies of a hot text meet its measures in this many tasks; at most HOT texts are hot.
    tasks = F.ceil(F.col("copies") * HOT / everything).cast("int")
    hot = copies.where(F.col("copies") * HOT > everything).select("text_key", tasks.alias("tasks"))
    keys = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.sha2("text", 256)).alias("text_key"))
    dealt = keys.join(F.broadcast(hot), "text_key", "left").select(
        "doc_id", "text_key", F.pmod(F.xxhash64("doc_id"), F.coalesce("tasks", F.lit(1))).cast("int").alias("task")
    )
    spread = F.when(F.col("copies") * HOT > everything, tasks).otherwise(1)
    measures = text_measures(blocks).withColumn("task", F.explode(F.sequence(F.lit(0), spread - 1)))
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return dealt.join(measures, ["text_key", "task"], "left").select(
        "doc_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in numbers),
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"),
    )


def token_alignment_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents aligned under a byte-level and a sentencepiece vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_documents(read_table(spark, data_dir, "documents"), *paths)
