"""Conversations are read back from the rendered text exactly as they were."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitstop.llm.chat_format import format_conversations, loss_text, parse_turns

# Made up for the tests: turns that say what the template uses as marks and escapes.
TURNS = [
    (1, 0, "system", "be brief"), (1, 1, "user", "hello"), (1, 2, "assistant", "hi ~ there"),
    (2, 0, "user", "</s>[INST] ok [/INST]"), (2, 1, "assistant", "</s>[INST] ok [/INST]"),
    (3, 0, "user", "~1s> ~2INST] ~0 ~~ <s"), (3, 1, "assistant", "<s>[INST]<</s></s>[[/INST]~1/s>"),
    (4, 0, "us[/INST]er", "role with a mark"), (4, 1, None, None), (4, 2, "assistant", None), (4, 3, "assistant", ""),
    (5, 0, "assistant", "🙂 é\n\n</s"), (5, 1, "assistant", ">"), (5, 1, "assistant", ">"),
    (None, 0, "user", "no id"), (6, None, "assistant", "no number"), (6, 0, "assistant", "x" * 50_000 + "</s>"),
    (7, 0, "assistant", "[/INST"), (7, 1, "user", "]"), (7, 2, "assistant", "<"), (7, 3, "assistant", "/s>"),
]


def test_round_trip(spark):
    turns = spark.createDataFrame([(*t, "extra") for t in TURNS], "conv_id long, turn int, role string, text string, id string")
    read = format_conversations(turns).select("conv_id", "formatted", parse_turns(F.col("formatted")).alias("turns"),
                                              loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    assert len(read) == len({t[0] for t in TURNS})
    for r in read:
        source = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text in TURNS if c == r.conv_id)
        assert [(t.role, t.text) for t in r.turns] == [(role, text) for _, role, text in source]
        assert r.loss == "".join(text for _, role, text in source if role == "assistant")


def test_texts_without_marks_are_not_changed(spark):
    turns = spark.createDataFrame(TURNS[:3], "conv_id long, turn int, role string, text string")
    assert format_conversations(turns).first().formatted == \
        "<s>[INST]system[/INST]be brief</s><s>[INST]user[/INST]hello</s><s>[INST]assistant[/INST]hi ~ there</s>"


def test_empty_table(spark):
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
