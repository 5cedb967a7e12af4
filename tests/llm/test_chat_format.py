"""Formatted conversations read back exactly. All turns here are made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from rankframe.llm.chat_format import conversation_digests, format_conversations

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(rows):
    convs = {}
    for conv, turn, role, text, _ in rows:
        convs.setdefault(conv, []).append((turn is not None, turn or 0, role is not None, role or "", text is not None, text or ""))
    out = {}
    for conv, turns in convs.items():
        turns = [(t[3], t[5]) for t in sorted(turns)]
        loss = "".join(text for role, text in turns if role == "assistant")
        out[conv] = (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), digest(loss))
    return out


def test_round_trip_with_control_strings_nulls_and_repeats(spark):
    pieces = ["</s>", "[INST]", "[/INST]", "<|im_end|>", "<|im_sep|>", "<|im_start|>", "<\u2060|im_end|>", "\u2060", "<<SYS>>",
              "<", "[", "a\n", "é", "😀", "$1", "\\", " "]
    rng = random.Random(3)
    rows = [
        (conv, rng.choice([None, *range(6)]), rng.choice(["user", "assistant", "assistant", "system", None, "<|im_end|>"]),
         rng.choice([None, "", "".join(rng.choices(pieces, k=rng.randrange(9)))]), "clash")
        for conv in [None, *range(40)] for _ in range(rng.randrange(1, 9))
    ]
    rows += rows[:20]
    got = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = expected(rows)
    assert set(got) == set(want)
    for conv, w in want.items():
        r = got[conv]
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == w


def test_same_role_turns_share_a_block(spark):
    rows = [(1, 0, "user", "a", ""), (1, 1, "user", "</s>b", ""), (1, 2, "assistant", "c", "")]
    row = format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert row.formatted == (
        "<|im_start|>user<|im_sep|>a<|im_sep|><\u2060/s>b<|im_end|><|im_start|>assistant<|im_sep|>c<|im_end|>"
    )
    assert "".join(s.text for s in row.segments) == row.formatted
    assert [s.text for s in row.segments if s.loss] == ["c"]


def test_long_conversation_and_empty_table(spark):
    many = spark.range(30_000).select(
        F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") % 3 == 0, "user").otherwise("assistant").alias("role"), F.lit("word").alias("text"),
    )
    row = conversation_digests(many).first()
    assert (row.n_turns, row.loss_chars) == (30_000, 80_000)
    assert conversation_digests(many.limit(0)).count() == 0
