"""Alignments equal those of whole texts tokenized one by one.  All texts are made up."""

import collections
import hashlib
import os
import random

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rankframe.llm import token_alignment
from rankframe.llm.token_alignment import align_documents
from rankframe.llm.tokens import BYTE_CHARS
from tests.llm.test_tokens import PARTS, byte_vocabulary

MORE = ["a\u2581b", "<s>", "\x00", "x;\r\n", "  \r", "<0x0A>", "ab ab"]


def piece_model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain_alignment(rows):
    first = Tokenizer.from_file(byte_vocabulary())
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=piece_model())
    to_byte = {c: b for b, c in BYTE_CHARS.items()}

    def piece_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("\u2581", " ").encode()

    counts, aligned = collections.Counter(), []
    for doc_id, text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spelled_a = [bytes(to_byte[c] for c in first.id_to_token(i)) for i in a]
        spelled_b = [piece_bytes(i) for i in b]
        if not b"".join(spelled_a) == b"".join(spelled_b) == (" " + text if text else "").encode():
            a, b, spelled_a, spelled_b = [], [], [], []
        ends_a, ends_b = (np.cumsum([*map(len, s)]).tolist() for s in (spelled_a, spelled_b))
        links, groups, i, j = [], [], 0, 0
        for end in sorted({*ends_a} & {*ends_b}):
            next_i, next_j = ends_a.index(end) + 1, ends_b.index(end) + 1
            links.append((a[next_i - 1], b[next_j - 1]))
            groups.append(",".join(map(str, a[i:next_i])) + "|" + ",".join(map(str, b[j:next_j])))
            i, j = next_i, next_j
        counts.update(links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        aligned.append((doc_id, len(a), len(b), links, digest))
    top = collections.Counter()
    for (_, b), n in counts.items():
        top[b] = max(top[b], n)
    return [
        (doc_id, n_a, n_b, len(links), len(links), sum(counts[x] == top[x[1]] for x in links), sum(counts[x] for x in links), digest)
        for doc_id, n_a, n_b, links, digest in aligned
    ]


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda r: (str(r[0]), r))


def test_alignment_of_odd_texts_copies_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", 5000)
    rng = random.Random(1)
    parts = PARTS + MORE
    rows = [(k, ("" if k % 2 else " ").join(rng.choices(parts, k=rng.randrange(1, 6)))) for k in range(1500)]
    rows += [(None, "a b"), (5, None), (7, ""), (8, "again"), (8, "again")]
    rows += [(9000 + k, "many copies of one text") for k in range(700)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, copies int").repartition(5)
    assert in_order(align_documents(docs, byte_vocabulary(), piece_model()).collect()) == in_order(plain_alignment(rows))


def test_white_space_other_than_blanks_at_the_start_and_after_a_blank(spark):
    rows = [*enumerate(["\ta", "a \tb", "\u3000a", "a \rb", "\r\r\r\u00b2", "\x0b", "a b"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert in_order(align_documents(docs, byte_vocabulary(), piece_model()).collect()) == in_order(plain_alignment(rows))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_documents(docs, byte_vocabulary(), piece_model()).count() == 0
