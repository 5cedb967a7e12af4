"""Packed pieces rebuild every document's tokens, and few sequences are needed."""

import math
import os
import random
import zlib

import numpy as np
import pytest

from rankframe.llm.packing import WordTokenizer, non_negative_least_squares, pack_documents, packing_plan


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain_ids(path, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return [[*e.ids, 0] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


ODD = [None, "", " ", "a", "It's 12% OF\tthe\u00a0day...\r\n'S", "<|endoftext|> é É ß İ ſ ǅ", "e\u0301a  \u2003b",
       "日本語 テキスト", "x" * 5000, "ΑΣ. Σ", "ªµº", "don't,.", "\u0301a", "naïve.co,uk", "😀👍🏽", "\x1c \x85"]


def test_word_ids_equal_whole_text_ids(tokenizer_path):
    rng = random.Random(1)
    texts = ODD + [" ".join(rng.choices([t for t in ODD if t], k=9)) for _ in range(50)]
    tokenizer = WordTokenizer(tokenizer_path)
    for text, ids in zip(texts, plain_ids(tokenizer_path, texts)):
        assert np.frombuffer(tokenizer.encode(text or ""), dtype="<u4").tolist() == ids[:-1], text


def test_every_token_has_one_place(spark, tokenizer_path):
    rng = random.Random(2)
    texts = ODD + [" ".join(rng.choices(["the", "of", "Word", "zq,"], k=rng.randrange(1, 400))) for _ in range(300)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (3, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(5)
    limit = 256
    got = pack_documents(docs, tokenizer_path, limit).collect()
    ids = dict(enumerate(plain_ids(tokenizer_path, texts)))
    pieces, sequences = {}, {}
    for r in got:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, own in ids.items():
        mine = sorted(pieces[doc_id], key=lambda r: r.start)
        if doc_id == 3:  # the repeated row
            assert len(mine) == 2
            continue
        assert [r.piece for r in mine] == list(range(math.ceil(len(own) / limit)))
        assert sum(r.length for r in mine) == len(own)
        for r in mine:
            assert r.ids_crc32 == zlib.crc32(np.array(own[r.start : r.start + r.length], dtype="<u4").tobytes())
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= limit
    total = sum(r.length for r in got)
    assert len(sequences) <= math.ceil(1.02 * total / limit) + 1
    assert pack_documents(docs.limit(0), tokenizer_path).count() == 0


def best_fit_decreasing(lengths, full=2048):
    """How many sequences the usual packing, one piece at a time, needs."""
    room = np.zeros(full + 1, dtype=int)
    sequences = 0
    for n in sorted(lengths, reverse=True):
        open_rooms = np.flatnonzero(room[n:])
        gap = n + open_rooms[0] if len(open_rooms) else full
        room[gap] -= len(open_rooms) > 0
        sequences += len(open_rooms) == 0
        room[gap - n] += gap > n
    return sequences


@pytest.mark.parametrize("kind", ["uniform", "short", "long", "one length", "few"])
def test_plan_places_each_piece_once_in_few_sequences(kind):
    rng = np.random.default_rng(4)
    lengths = {
        "uniform": rng.integers(1, 2049, 20_000), "short": rng.geometric(0.01, 50_000).clip(1, 2048),
        "long": rng.integers(1100, 2049, 5_000), "one length": np.full(7_001, 700), "few": np.array([5, 2048, 2043]),
    }[kind]
    plan = packing_plan(np.bincount(lengths, minlength=2049))
    fill = {}
    placed = np.zeros(2049, dtype=int)
    for length, number, count, first, offset in plan:
        assert number == placed[length]
        placed[length] += count
        for s in range(first, first + count):
            fill.setdefault(s, []).append((offset, length))
    assert (placed == np.bincount(lengths, minlength=2049)).all()
    for places in fill.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(fill) <= 1.001 * best_fit_decreasing(lengths) + 1


def test_least_squares_stays_non_negative():
    a = np.array([[1.0, 0, 1], [0, 1, 1]])
    assert np.allclose(a @ non_negative_least_squares(a, np.array([3.0, 5.0])), [3, 5])
    assert (non_negative_least_squares(a, np.array([-1.0, 2.0])) >= 0).all()
