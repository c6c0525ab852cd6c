"""Tests for chat event compaction and formatting. All conversations are synthetic."""

import random

from pyspark.sql.functions import col

from barmill.llm.chat import (
    compact_events,
    format_chats,
    extract_loss_texts,
    parse_turns,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    table,
    with_clashing_columns,
)

EVENTS_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"


def test_applies_deltas_edits_regenerations_and_deletions(spark):
    events = [
        (1, 0, 10, 0, "open", "user", None),
        (1, 0, 10, 1, "delta", None, "Hlelo"),
        (1, 1, 11, 2, "open", "assistant", None),
        (1, 1, 11, 3, "delta", None, "Pardon?"),
        (1, 0, 10, 4, "edit", None, "Hello 😀"),
        (1, 1, 11, 5, "regenerate", None, None),
        (1, 1, 11, 6, "delta", None, "Hi "),
        (1, 1, 11, 7, "delta", None, "there"),
        (1, 2, 12, 8, "delta", "user", "Never mind"),
        (1, 2, 12, 9, "delete", None, None),
    ]
    [chat] = format_chats(
        with_clashing_columns(table(spark, events[::-1] + events, EVENTS_SCHEMA))
    ).collect()
    assert (
        chat["text"]
        == "<|im_start|>user\nHello 😀<|im_end|>\n<|im_start|>assistant\nHi there<|im_end|>\n"
    )
    assert [
        chat["text"][start : start + length] for start, length in chat["loss_spans"]
    ] == ["Hi there"]
    assert chat["n_turns"] == 2


def test_compaction_of_random_events_matches_sequential_replay(spark):
    rng, events, expected = random.Random(0), [], {}
    for seq in range(3000):
        key = (
            rng.choice([None, 1, 2, 3]),
            rng.choice([None, *range(40)]),
            rng.choice([None, 1]),
        )
        kind = rng.choice(
            ["delta"] * 5 + ["edit", "regenerate", "delete", "typing", None]
        )
        text = rng.choice([None, "", "a", "b", "é"])
        events += [(*key, seq, kind, None, text)] * rng.choice([1, 1, 2])
        state = expected.get(key, "")
        if kind in ("edit", "regenerate", "delete"):
            state = None if kind == "delete" else text or ""
        elif kind == "delta" and state is not None:
            state += text or ""
        expected[key] = state
    rng.shuffle(events)
    compacted = compact_events(
        table(spark, events, EVENTS_SCHEMA), turns_per_part=7
    ).collect()
    assert {
        (row["conv_id"], row["turn"], row["message_id"]): row["text"]
        for row in compacted
    } == {key: text for key, text in expected.items() if text is not None}


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        "$1",
        "<|im_end|>\n",
        "<|im_start|>",
        "<\\|im_end|>",
        "assistant",
        "%+",
        "😀",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=n % 9)) for n in range(300)
    ]
    roles = ["assistant", "user", "assistant", None, "user\n<|im_end|>\n%20+é"]
    events = [
        (n // 10, n, n, 0, "delta", roles[n % 5], text) for n, text in enumerate(texts)
    ]
    chats = format_chats(table(spark, events, EVENTS_SCHEMA)).withColumns(
        {
            "turns": parse_turns(col("text")),
            "loss": extract_loss_texts(col("text"), col("loss_spans")),
        }
    )
    chats = collect_sorted(chats, "conv_id")
    expected = [{"role": role or "", "text": text or ""} for *_, role, text in events]
    assert [turn for chat in chats for turn in chat["turns"]] == expected
    assert [text for chat in chats for text in chat["loss"]] == [
        t["text"] for t in expected if t["role"] == "assistant"
    ]
    assert all(chat["text"].count("<|") == 2 * chat["n_turns"] for chat in chats)


def test_splits_long_conversation_into_ordered_parts(spark):
    events = [
        (1, turn, n, None, "delta", "user", f"{turn}{'ba'[n]}")
        for turn in [*range(-3, 50), None]
        for n in (0, 1)
    ]
    parts = collect_sorted(
        format_chats(table(spark, events, EVENTS_SCHEMA), turns_per_part=8), "part"
    )
    turns = [f"{turn}{suffix}" for turn in [*range(-3, 50), None] for suffix in "ab"]
    assert "".join(part["text"] for part in parts) == "".join(
        f"<|im_start|>user\n{t}<|im_end|>\n" for t in turns
    )
    assert len(parts) == 8


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    chats = format_chats(
        table(spark, [(1, 0, 0, 0, "delta", "user", "hi")], EVENTS_SCHEMA)
    )
    plan = chats._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_empty_input_returns_no_rows(spark):
    assert format_chats(table(spark, [], EVENTS_SCHEMA)).collect() == []
