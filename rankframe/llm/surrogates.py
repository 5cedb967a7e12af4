"""Replace personal data and secrets by surrogates of the same kind and look.

Each surrogate is a keyed permutation of the value within its own format: letters stay letters
of the same script and case, digits stay digits, and a given name becomes another of the same
gender.  The same value therefore always gets the same surrogate, in all documents and without
a shared table, and two values never get the same one; :func:`checked_surrogates` makes sure of it.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
import secrets
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankframe.llm.storage import read_table, stored

#: Given names by script and gender.
GIVEN_NAMES = [
    "james john robert michael william david richard thomas daniel paul mark peter hans karl jean pierre carlos juan".split(),
    "mary patricia jennifer linda elizabeth susan sarah karen nancy anna emma julia claudia marie sophie maria carmen lucia".split(),
    "иван сергей александр дмитрий алексей андрей николай михаил".split(),
    "анна мария елена ольга наталья ирина татьяна светлана".split(),
    "wei jun hiroshi kenji amit rahul raj ahmed mohammed omar ali ibrahim".split(),
    "mei ling yuki sakura priya anita deepa fatima aisha leila noor zainab".split(),
]
#: Forms of address, which gendered names follow.
TITLES = "Mr Mrs Ms Miss Dr Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
#: Letters that replace each other; a word stays pronounceable and in its script.
ALPHABETS = [
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóú", "àèìòù", "äëïöü", "âêîôû",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ",
]
_ALPHABET_OF = {c: a for a in ALPHABETS for c in a}

_NAME = r"[^\W\d_a-zа-яà-þ][^\W\d_]+"
_LISTED = "|".join(n.title() for names in GIVEN_NAMES for n in names)
#: What is looked for, by kind; the first kind that matches at a place wins.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]*[^\W_]@[^\W_][\w-]*(?:\.[\w-]+)*\.[^\W\d_]{2,}",
    "secret": r"(?<![^\W_])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128}|(?:AKIA|ghp_|sk-|xox[bp]-)[A-Za-z0-9-]{16,})(?![^\W_])",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\w)"
    # National forms: an area code of three digits, or one that begins with 0.
    r"|(?<![\w+])(?<!\d[.-])(?:(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}|0\d(?:[ .-]\d{2}){4}"
    r"|(?:\(0\d{1,4}\) ?|0\d{2,4}[ /-])(?:\d{3,4}[ -]\d{3,6}|\d{5,8})(?![ -]\d{4}(?!\d)))(?!\w)",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "id_number": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<!\w)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w)",
    "name": rf"(?<!\w)(?:(?:{'|'.join(TITLES)})\.?\s{_NAME}(?:\s{_NAME})?|(?:{_LISTED})\s{_NAME}"
    rf"|(?:(?<=[Nn]ame is )|(?<=[Nn]ame: )){_NAME}(?:\s{_NAME})?)(?!\w)",
}
_ANY = re.compile("|".join(f"(?P<{k}>{p})" for k, p in PATTERNS.items() if k != "name"))
_NAMES = re.compile(PATTERNS["name"])
_CAPITALIZED = re.compile(rf"(?<!\w){_NAME}(?!\w)")


def permute(value: int, size: int, key: bytes, label: str) -> int:
    """A keyed permutation of 0..size-1 without fixed points (for sizes over 1)."""
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    mask = (1 << half) - 1

    def mixed(side: int, turn: int) -> int:
        text = f"{label}|{size}|{turn}|{side}".encode()
        return int.from_bytes(hashlib.blake2b(text, key=key, digest_size=half + 7 >> 3 if half <= 512 else 64).digest(), "little") & mask

    def feistel(x: int, turns: range) -> int:
        while True:  # until the number is inside again
            a, b = x >> half, x & mask
            for t in turns:
                a, b = (b, a ^ mixed(b, t)) if turns.step > 0 else (b ^ mixed(a, t), a)
            x = a << half | b
            if x < size:
                return x

    if size < 2:
        return value
    # A step along the hidden order that the Feistel network defines never returns the value itself.
    return feistel((feistel(value, range(5, -1, -1)) + 1) % size, range(6))


def _same_format(text: str, key: bytes, label: str) -> str:
    """Another text of the same format: each letter or digit within its alphabet, case kept."""
    low = [c.lower() if len(c.lower()) == 1 else c for c in text]
    alphabets = [_ALPHABET_OF.get(c, c) for c in low]
    value = 0
    size = 1
    for c, own in zip(low, alphabets):
        value, size = value * len(own) + own.index(c), size * len(own)
    value = permute(value, size, key, f"{label}|{'|'.join(alphabets)}")
    out = []
    for c, own in zip(reversed(text), reversed(alphabets)):
        value, k = divmod(value, len(own))
        out.append(own[k].upper() if c != c.lower() else own[k])
    return "".join(reversed(out))


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def _digits_replaced(text: str, replace: Callable[[str], str]) -> str:
    new = iter(replace(re.sub(r"\D", "", text)))
    return re.sub(r"\d", lambda _: next(new), text)


def _name_part(word: str, key: bytes) -> str:
    low = word.lower()
    for k, names in enumerate(GIVEN_NAMES):
        if low in names:
            new = names[permute(names.index(low), len(names), key, f"given|{k}")]
            return new.upper() if word.isupper() and len(word) > 1 else new.title()
    listed = {n for names in GIVEN_NAMES for n in names}
    new = _same_format(word, key, "surname")
    while new.lower() in listed:
        new = _same_format(new, key, "surname")
    return new


@lru_cache(maxsize=100_000)
def surrogate(kind: str, text: str, key: bytes) -> str:
    """The replacement of one value found as ``kind``."""
    if kind == "email":
        name, _, host = text.rpartition("@")
        labels, _, top = host.rpartition(".")
        return _same_format(f"{name}@{labels}", key, kind + "|" + top.lower()) + "." + top
    if kind == "secret":
        if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", text):
            new = f"{permute(int(text, 16), 16 ** len(text), key, kind):0{len(text)}x}"
            return new if text == text.lower() else new.upper()
        start = re.match(r"AKIA|ghp_|sk-|xox[bp]-", text)[0]
        return start + _same_format(text[len(start):], key, kind)
    if kind == "ip":
        return str(ipaddress.IPv4Address(permute(int(ipaddress.IPv4Address(".".join(str(int(p)) for p in text.split(".")))), 1 << 32, key, kind)))
    if kind == "phone":
        country = re.match(r"\+\d{1,3}(?=\D)|\+\d|\(?0|", text)[0]
        return country + _digits_replaced(text[len(country):], lambda d: _same_format(d, key, kind + country))
    if kind == "card":

        def same_check(digits: str) -> str:
            new = _same_format(digits, key, kind)
            while _luhn(new) != _luhn(digits):
                new = _same_format(new, key, kind)
            return new

        return _digits_replaced(text, same_check)
    if kind == "id_number":
        return _same_format(text, key, kind)
    return re.sub(r"[^\W\d_]+", lambda m: m[0] if m[0] in TITLES else _name_part(m[0], key), text)


def _with_free(found: list[tuple[int, int, str]], names: Iterable[re.Match]) -> list[tuple[int, int, str]]:
    """``found``, in the order of the text, with those of the names that overlap nothing in it."""
    starts, out = [a for a, _, _ in found], list(found)
    for m in names:
        after = bisect_left(starts, m.end())  # the first that begins behind the name
        if not after or found[after - 1][1] <= m.start():
            out.append((m.start(), m.end(), "name"))
    return sorted(out)


def replace_in_text(text: str, key: bytes) -> tuple[str, list[tuple[str, int, str, str]]]:
    """The text with surrogates, and for each its kind, place, text and a keyed digest of the original."""
    found = [(m.start(), m.end(), m.lastgroup) for m in _ANY.finditer(text)]
    found = _with_free(found, _NAMES.finditer(text))
    # A part of a name that was found gives the person away wherever it stands alone.
    parts = {w for a, b, kind in found if kind == "name" for w in _CAPITALIZED.findall(text, a, b) if w not in TITLES}
    if parts:
        found = _with_free(found, (m for m in _CAPITALIZED.finditer(text) if m[0] in parts))
    out, entities, end, length = [], [], 0, 0
    for a, b, kind in found:
        new = surrogate(kind, text[a:b], key)
        digest = hashlib.blake2b(text[a:b].lower().encode(), key=key, digest_size=16).hexdigest()
        out += [text[end:a], new]
        length += a - end
        entities.append((kind, length, new, digest))
        length += len(new)
        end = b
    return "".join([*out, text[end:]]), entities


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Every document with surrogates: ``doc_id``, ``text``, ``entities``.

    ``entities`` lists each surrogate's ``kind``, ``start`` in the new text, ``surrogate`` and
    ``original_digest``, a keyed digest that tells equal originals without showing them.  A null
    text stays null, repeated rows are treated alike, and other columns are ignored.  ``key``
    (up to 64 bytes) must be kept secret: it leads back to the originals.
    """
    entity = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("surrogate", pa.string()), ("original_digest", pa.string())])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, entities = [], []
            for text in batch.column(1):
                new, found = replace_in_text(text.as_py() or "", key)
                texts.append(new if text.is_valid else None)
                entities.append([dict(zip(("kind", "start", "surrogate", "original_digest"), e)) for e in found])
            yield pa.record_batch(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(entities, pa.list_(entity))],
                ["doc_id", "text", "entities"],
            )

    schema = "doc_id long, text string, entities array<struct<kind:string,start:int,surrogate:string,original_digest:string>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(replace, schema)


def colliding_surrogates(replaced: DataFrame) -> DataFrame:
    """Surrogates that stand for several originals, over all documents; there should be none."""
    found = replaced.select(F.inline("entities")).groupBy("kind", F.lower("surrogate").alias("surrogate"))
    return found.agg(F.min("original_digest").alias("a"), F.max("original_digest").alias("b")).where("a <> b").select("kind", "surrogate")


def checked_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """:func:`replace_personal_data`, written to a table; an error if a surrogate stands for two originals."""
    replaced = stored(replace_personal_data(docs, key), "surrogates")
    if not colliding_surrogates(replaced).isEmpty():
        raise ValueError("some surrogates stand for several originals")
    return replaced


def surrogate_documents_job(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """All documents with surrogates.

    The key comes from the session's ``spark.rankframe.surrogateKey``.  Without one, a random key
    is drawn for this run and forgotten, so other runs give other surrogates.
    """
    key = key or spark.conf.get("spark.rankframe.surrogateKey", None)
    return checked_surrogates(read_table(spark, data_dir, "documents"), key.encode() if key else secrets.token_bytes(32))
