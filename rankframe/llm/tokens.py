"""Token ids of whole texts, looked up chunk by chunk.

Vocabularies of byte pairs never join a sign with a blank or newline after it.  A text can
therefore be cut there: every chunk has the same tokens alone as in its text.  Most chunks are
single words that recur, so their tokens are remembered.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from typing import Any

#: Chunks that one worker remembers.
REMEMBERED = 1_000_000

_WIDE_GAP = re.compile(r"\s\s")
_CUT = re.compile(r"(?<=\S)(?=[ \n])")
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
#: The character by which byte-level vocabularies write each byte.
BYTE_CHARS = {b: chr(b) for b in _PRINTABLE} | {b: chr(256 + k) for k, b in enumerate(_OTHERS)}
#: Signs that may close a word without changing its own tokens; the apostrophe may.
_CLOSING = ".,;:!?)]}\"#$%&*|-_/"


def chunks(text: str) -> list[str]:
    """Cut ``text``, which begins with white space, before each gap.

    A chunk of one blank and what follows it comes without the blank; every other chunk begins
    with its white space.  :func:`spelled` gives the text of a chunk.
    """
    if text[:1] in (" ", "\n") and not _WIDE_GAP.search(text):
        return text.replace("\n", " \n").split(" ")[1:]
    return [c[1:] if c[0] == " " and not c[1:2].isspace() else c for c in _CUT.split(text)]


def spelled(chunk: str) -> str:
    return chunk if chunk[:1].isspace() else " " + chunk


class Memo(dict):
    """A dict that computes a missing value from its key."""

    def __init__(self, compute: Callable[[str], Any]):
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str) -> Any:
        value = self[key] = self.compute(key)
        return value

    def trim(self) -> None:
        """Start anew once too much is remembered."""
        if len(self) > REMEMBERED:
            self.clear()


def is_latin_word(text: str) -> bool:
    """Whether ``text`` is letters of Latin-1 only, so that no rule but those for letters applies."""
    return text.isalpha() and (text.isascii() or max(text) < "\u0100")


def id_bytes(ids: list[int]) -> bytes:
    """Little-endian 32-bit ids."""
    out = array("I", ids)
    if BIG_ENDIAN:
        out.byteswap()
    return out.tobytes()


BIG_ENDIAN = array("H", [1]).tobytes() == b"\0\1"


class ByteTokenizer:
    """A byte-level vocabulary of the tokenizers library.

    ``control_strings`` tells whether the vocabulary's control strings inside a text become
    their own ids, as the library does by default, or stay ordinary text.
    """

    def __init__(self, path: str, control_strings: bool = True):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not control_strings
        self.tokenize = self.tokenizer.model.tokenize
        self.known = Memo(self.chunk_ids)
        self.closings = Memo(self._plain_ids)

    def _plain_ids(self, text: str) -> bytes:
        return id_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _word_ids(self, word: str) -> bytes:
        """Ids of one run of letters, with or without a blank before it."""
        letters = word.encode().decode("latin-1").translate(BYTE_CHARS)
        return id_bytes([t.id for t in self.tokenize(letters)])

    def chunk_ids(self, chunk: str) -> bytes:
        """Ids of a chunk as :func:`chunks` gives it, as little-endian 32-bit integers."""
        if chunk.isalpha() and chunk.isascii():  # as most chunks are
            return id_bytes([t.id for t in self.tokenize(BYTE_CHARS[32] + chunk)])
        newline = chunk[:1] == "\n" and not chunk[1:2].isspace()
        core = chunk[newline:].rstrip(_CLOSING)
        if not is_latin_word(core):
            return self._plain_ids(spelled(chunk))
        closing = chunk[newline + len(core) :]
        ids = self.closings["\n"] + self._word_ids(core) if newline else self._word_ids(" " + core)
        return ids + self.closings[closing] if closing else ids

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian 32-bit integers."""
        self.known.trim()
        self.closings.trim()
        if not text:
            return b""
        if text[0].isspace():
            return b"".join(map(self.known.__getitem__, chunks(text)))
        first, *rest = chunks(" " + text)
        return self._plain_ids(first) + b"".join(map(self.known.__getitem__, rest))
