"""Surrogates keep format, distinctness and coreference. All personal data is made up."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from rankframe.llm import surrogates
from rankframe.llm.surrogates import GIVEN_NAMES, checked_surrogates, colliding_surrogates, permute, replace_in_text, replace_personal_data

KEY = b"test key"
MADE_UP = {
    "email": "heitlich.60@mail8.example.com", "phone": "+1 (136) 555-7479", "ip": "128.212.154.77",
    "card": "4183 4186 3717 1908", "id_number": "123-45-6789", "secret": "2abc3ff2ca8fb1e4c565a0eb63815530a948bdde",
    "name": "Mrs. Anna Müller",
}


def shape(text):
    return re.sub(r"[A-ZÀ-Þ]", "A", re.sub(r"[a-zß-ÿ]", "a", re.sub(r"\d", "9", text)))


def test_each_kind_keeps_its_format():
    for kind, value in MADE_UP.items():
        text, entities = replace_in_text(f"Before {value}%%% after, and {value}!!", KEY)
        assert [e[0] for e in entities] == [kind, kind], kind
        assert entities[0][2] == entities[1][2] != value
        assert value not in text and text.startswith("Before ") and text.endswith("!!")
        assert all(text[start : start + len(new)] == new for _, start, new, _ in entities)
        if kind not in ("ip", "secret", "name"):
            assert shape(entities[0][2]) == shape(value)
    new = replace_in_text("Mary Smith met Dr. Smith and mary@x.org, MARY@X.ORG", KEY)[0]
    given, surname = new.split()[:2]
    assert given.lower() in GIVEN_NAMES[1] and new.split()[4] == surname
    assert new.split()[6].strip(",").upper() == new.split()[7]
    assert replace_in_text("Анна Иванова", KEY)[0].split()[0].lower() in GIVEN_NAMES[3]


def test_national_phone_numbers_are_replaced():
    for value in ["(509) 555-6973", "509-555-6973", "509.555.6973", "01 23 45 67 89", "030 1234567", "(030) 123 4567", "020 7946 0958"]:
        text, entities = replace_in_text(f"Call ({value}) or {value}, 12 times", KEY)
        assert [e[0] for e in entities] == ["phone", "phone"] and value not in text, value
        assert shape(entities[0][2]) == shape(value) and entities[0][2] == entities[1][2]
    for text in ["On 01.02.2019 or 01-02-2019", "pages 100-200, 007 123", "0.123 4567"]:
        assert replace_in_text(text, KEY) == (text, [])


def test_ordinary_text_stays():
    for text in ["", "Version 2.0.1, page 12 of 1,234", "It cost 1234567 in 2019-12-31", "a@b", "The Mark of", "1.2.3.4.5"]:
        assert replace_in_text(text, KEY) == (text, [])


def test_permutation_has_no_fixed_points():
    for size in (2, 3, 10, 257):
        images = [permute(v, size, KEY, "x") for v in range(size)]
        assert sorted(images) == list(range(size)) and all(a != b for a, b in enumerate(images))
    assert permute(0, 1, KEY, "x") == 0


def test_no_collisions_over_documents(spark):
    rng = random.Random(21)
    rows = [(i, f"a{rng.randrange(3000)}@mail.example.org +1 (555) 000-{rng.randrange(10**4):04d} Mr. {rng.choice('BCDF')}{rng.choice('aeiou')}{rng.choice('klmn')}", "x")
            for i in range(3000)] + [(None, None, "x"), (1, "", "x"), (2, "word " * 200_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, entities string")
    replaced = replace_personal_data(docs, KEY).cache()
    assert replaced.count() == len(rows) and replaced.where("text is null").count() == 1
    assert colliding_surrogates(replaced).count() == 0
    found = replaced.select(F.inline("entities"))
    assert found.count() == 9000
    assert found.select("surrogate").distinct().count() == found.select("original_digest").distinct().count()
    assert replace_personal_data(docs.limit(0), KEY).count() == 0


def test_later_mentions_of_a_name_are_replaced():
    # All names are made up.
    for text, names in [
        ("Mary Smith wrote. Smith said Mary left", ["Mary", "Smith"]), ("Wei Zhang met Priya Patel; Patel left", ["Wei", "Zhang", "Priya", "Patel"]),
        ("My name is Tova Lindqvist. Tova is 40", ["Tova", "Lindqvist"]),
    ]:
        new, entities = replace_in_text(text, KEY)
        assert not any(re.search(rf"\b{n}\b", new) for n in names), new
        assert all(new[start : start + len(s)] == s for _, start, s, _ in entities)
    first, last = replace_in_text("Mary Smith wrote. Smith said Mary left", KEY)[0].split(" wrote. ")
    assert last == "{1} said {0} left".format(*first.split())  # still the same person


def test_long_unbroken_runs_take_little_time():
    rng = random.Random(22)
    for text in ["".join(rng.choices("abcXYZ019+-._", k=1_000_000)), "a@" * 200_000, "x@" + "1." * 300_000, "Ab" * 500_000]:
        start = time.perf_counter()
        replace_in_text(text, KEY)
        assert time.perf_counter() - start < 5
    many = "Mary Smith a.b@mail.org " * 20_000
    start = time.perf_counter()
    assert len(replace_in_text(many, KEY)[1]) == 40_000
    assert time.perf_counter() - start < 5


def test_surrogates_for_two_originals_are_an_error(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a@mail.org"), (2, "b@mail.org")], "doc_id long, text string")
    assert checked_surrogates(docs, KEY).count() == 2
    clash = "array(named_struct('kind', 'email', 'start', 0, 'surrogate', 'c@mail.org', 'original_digest', text)) AS entities"
    monkeypatch.setattr(surrogates, "replace_personal_data", lambda docs, key: docs.selectExpr("doc_id", "text", clash))
    with pytest.raises(ValueError):
        checked_surrogates(docs, KEY)
