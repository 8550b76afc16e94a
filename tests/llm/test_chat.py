"""Tests for resolving chat events into final turns and rendering them. All turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from milepost.llm.chat import ChatTemplate, resolve_final_turns, format_chats
from tests.llm.corpora import with_colliding_columns
from tests.support import make_dataframe, collect_sorted_rows

EVENT_SCHEMA = (
    "conv_id BIGINT, seq BIGINT, turn BIGINT, kind STRING, role STRING, text STRING"
)


def test_final_turns_match_sequential_event_replay(spark):
    rng = random.Random(13)
    events = []
    turn_states = {}
    kinds = ["message", "edit", "regenerate", "delete", *["delta"] * 6]
    for seq in range(1_500):
        conv_id = rng.randrange(40)
        turn = rng.randrange(6)
        kind = rng.choice(kinds)
        role = rng.choice([None, "user", "assistant"])
        text = f"<{seq}>"
        events.append((conv_id, seq, turn, kind, role, text))
        old_role, old_text, is_deleted = turn_states.get(
            (conv_id, turn), ("", "", False)
        )
        if kind != "delta":
            old_text, is_deleted = "", kind == "delete"
        turn_states[conv_id, turn] = role or old_role, old_text + text, is_deleted
    shuffled_events = rng.sample(events + events[:300], 1_800)
    turns_df = resolve_final_turns(
        make_dataframe(spark, shuffled_events, EVENT_SCHEMA), turns_per_part=4
    ).drop("part")
    expected = [
        (*key, *message)
        for key, (*message, deleted) in turn_states.items()
        if not deleted
    ]
    assert collect_sorted_rows(turns_df) == sorted(expected)


def test_renders_conversation_with_loss_mask(spark, capsys):
    events = [
        (1, 1, 0, "message", "user", "Hi 😀"),
        (1, 2, 1, "message", "assistant", "Go away"),
        (1, 3, 1, "regenerate", None, None),
        (1, 4, 1, "delta", None, "Hello </"),
        (1, 5, 1, "delta", None, "s>"),
    ]
    rendered_df = format_chats(make_dataframe(spark, events, EVENT_SCHEMA))
    (row,) = rendered_df.collect()
    assert row.text == (
        "<|im_start|>user<|im_sep|>Hi 😀<|im_end|>"
        "<|im_start|>assistant<|im_sep|>Hello <\\/s><|im_end|>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Hello <\\/s>"]
    rendered_df.explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>")]
)
def test_adversarial_texts_round_trip(spark, template):
    rng = random.Random(14)
    control_tokens = [template.opening, template.separator, template.closing]
    fragments = [
        *control_tokens,
        *(token[1:] for token in control_tokens),
        "<",
        "[",
        "\\",
        "\\\\",
        "$1",
        "\n",
        "😀",
        "<s>",
    ]
    roles = ["assistant", "user", template.separator]
    turns = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=12))) for _ in range(300)
    ]
    events_df = make_dataframe(
        spark,
        [(1, n, n, "message", *turn) for n, turn in enumerate(turns)],
        EVENT_SCHEMA,
    )
    text_col = F.col("text")
    spans_col = F.col("loss_spans")
    parts_df = format_chats(events_df, template, turns_per_part=128).orderBy("part")
    rows = parts_df.select(
        text_col, template.parse(text_col), template.trained_text(text_col, spans_col)
    ).collect()
    assert [rendered.count(template.closing) for rendered, _, _ in rows] == [
        128,
        128,
        44,
    ]
    assert [tuple(turn) for _, parsed, _ in rows for turn in parsed] == turns
    assistant_text = "".join(content for role, content in turns if role == "assistant")
    assert "".join(trained_text for _, _, trained_text in rows) == assistant_text


def test_handles_edge_case_rows(spark):
    long_text = "word " * 400_000
    events = [
        (None, None, None, None, None, None),
        (1, None, None, "message", "user", "last"),
        (1, None, 0, "delta", None, "d"),
        (1, 5, 0, None, None, "c"),
        (1, 5, 0, "delta", None, "b"),
        (1, 5, 0, "message", "user", "z"),
        (2, 1, 0, "message", "user", "gone"),
        (2, 2, 0, "delete", None, None),
        (3, 1, 0, "message", "assistant", long_text),
        (3, 2, 1, "message", "assistant", ""),
    ]
    events_df = with_colliding_columns(
        make_dataframe(spark, events, EVENT_SCHEMA), "part", "step"
    )
    parts_df = format_chats(events_df, ChatTemplate("<(", "<:", "<)", ())).drop(
        "part", "loss_spans"
    )
    assert collect_sorted_rows(parts_df) == [
        (1, 1, "<(user<:last<)"),
        (1, 1, "<(user<:zbcd<)"),
        (3, 2, f"<(assistant<:{long_text}<)<(assistant<:<)"),
        (None, 1, "<(<:<)"),
    ]


def test_handles_empty_input(spark):
    assert format_chats(make_dataframe(spark, [], EVENT_SCHEMA)).collect() == []


def test_rejects_control_tokens_that_could_overlap():
    with pytest.raises(ValueError, match="control"):
        ChatTemplate(reserved=("<<SYS>>",))
