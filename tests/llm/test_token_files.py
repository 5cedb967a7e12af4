"""Files of token ids hold exactly the ids of all documents, in order.  All texts are made up."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from rankframe.llm import rans, token_files
from rankframe.llm.token_files import Image, pack_image, read_token_files, write_token_files
from tests.llm.test_tokens import PARTS, byte_vocabulary


@pytest.mark.parametrize("n", [1, 255, 256, 513, 70_000])
@pytest.mark.parametrize("kind", ["skewed", "one id", "all ids"])
def test_coded_ids_come_back(n, kind):
    rng = np.random.default_rng(n)
    ids = {"skewed": np.minimum(rng.zipf(1.3, n), 50_256), "one id": np.full(n, 7), "all ids": np.arange(n) % 50_257}[kind]
    table = rans.Table(rans.frequencies(np.bincount(ids)))
    states, words = rans.encode(ids, table)
    assert (rans.decode(states, words, n, table) == ids).all()


def test_any_stretch_is_read_from_its_blocks_alone(monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 1000)
    ids = np.random.default_rng(1).integers(0, 90, 5300).astype(np.uint32)
    image = bytearray(pack_image([4, None], [5000, 300], ids))
    opened = Image(bytes(image))
    assert opened.doc_ids.to_pylist() == [4, None] and opened.lengths.tolist() == [5000, 300]
    for start, stop in [(0, None), (0, 0), (999, 1001), (1000, 2000), (2500, 5300), (5299, 9999)]:
        assert (opened.ids(start, stop) == ids[start:stop]).all()
    image[-1] ^= 1  # deliberate damage to the last block
    damaged = Image(bytes(image))
    assert (damaged.ids(0, 5000) == ids[:5000]).all()
    with pytest.raises(ValueError, match="damaged"):
        damaged.ids()


def test_files_hold_all_documents_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_IDS", 700)
    rows = [(k * 7 % 400 - 50, " ".join(PARTS[k % 27 :: 5]) * (k % 4), "clash") for k in range(400)]
    rows += [(None, "no number", "x"), (1000, None, "x"), (1001, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(7)
    write_token_files(docs, f"{scratch}/files", byte_vocabulary())
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_files(spark, f"{scratch}/files").collect()}
    plain, start = Tokenizer.from_file(byte_vocabulary()), 0
    assert len(got) == len(rows)
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert got[doc_id] == (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)


def test_empty_table_gives_no_files(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(docs, f"{scratch}/files", byte_vocabulary())
    assert read_token_files(spark, f"{scratch}/files").count() == 0
