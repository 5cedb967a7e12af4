"""Chunk-wise token ids equal those of the whole text.  All texts are made up."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from rankframe.llm.tokens import ByteTokenizer

PARTS = [
    " ", "a", "It's 12% OF\tthe\u00a0day...\r\n'S", "<|endoftext|> é É ß İ ſ ǅ", "e\u0301a  \u2003b", "日本語 テキスト", "x" * 500,
    "ΑΣ. Σ", "ªµº", "don't,.", "\u0301a", "naïve.co,uk", "😀👍🏽", "\x1c \x85", "\n", "\n\n", "\n\n\n", "  ", "foo.\nBar", "a \n b",
    "\t x", "foo,  ", "x:\n- y", "we'll.", "'s", ".'s", "a\x1c b",
]


def byte_vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_those_of_whole_texts():
    rng = random.Random(1)
    plain = Tokenizer.from_file(byte_vocabulary())
    for control_strings in (True, False):
        own = ByteTokenizer(byte_vocabulary(), control_strings)
        plain.encode_special_tokens = not control_strings
        for k in range(3000):
            text = ("" if k % 2 else " ").join(rng.choices(PARTS, k=rng.randrange(8)))
            ids = np.frombuffer(own.encode(text), dtype="<u4").tolist()
            assert ids == plain.encode(text, add_special_tokens=False).ids, text


def test_blank_before_other_white_space_is_kept():
    plain, own = Tokenizer.from_file(byte_vocabulary()), ByteTokenizer(byte_vocabulary())
    for text in ("a \tb", "a \u3000b c", " \r", "a\n\tb \x85", "a \x0bb"):
        assert np.frombuffer(own.encode(text), dtype="<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text
