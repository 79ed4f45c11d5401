"""Tests for merging chat events, formatting and parsing. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit, transform

from callcycle.llm import chat, queries
from callcycle.relational import create_local_df
from tests.llm.support import (
    assert_no_python_udfs,
    collect_by_id,
    get_physical_plan,
    read_sample_rows,
)
from tests.support import rows

EVENT_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)


def format_and_collect(spark, events, template=chat.DEFAULT_TEMPLATE):
    df = create_local_df(spark, events, EVENT_SCHEMA).withColumn(
        "message", lit("clash")
    )
    masked_spans = chat.extract_masked_spans(col("formatted"), col("loss_mask"))
    columns = {
        "turns": template.parse("formatted"),
        "trained": transform(masked_spans, lambda text: template.unescape(text)),
    }
    return collect_by_id(
        chat.format_conversations(df, template).withColumns(columns), "conv_id"
    )


def test_merges_deltas_edits_regenerations_and_deletions_into_final_messages(spark):
    log = [
        (0, "message", "user", "Helo"),
        (1, "message", "assistant", "Go "),
        (1, "delta", None, "away"),
        (0, "edit", None, "Héllo"),
        (1, "regenerate", None, None),
        (1, "delta", None, "Good "),
        (2, "message", "user", "Never mind"),
        (1, "delta", None, "day"),
        (2, "delete", None, None),
        (2, "delta", None, "too late"),
        (1, "typing", None, "..."),
    ]
    events = [(1, turn, seq, *rest) for seq, (turn, *rest) in enumerate(log)]
    actual = format_and_collect(spark, [*reversed(events), events[5]])[1]
    assert actual.formatted == (
        "<|start|>user<|message|>Héllo<|end|><|start|>assistant<|message|>Good day<|end|>"
    )
    assert (actual.loss_mask, actual.trained) == ([(66, 8)], ["Good day"])


def test_handles_nulls_ties_and_duplicate_rows(spark):
    actual = format_and_collect(
        spark,
        [
            (None, None, None, None, None, None),
            (None, 0, None, None, "user", "b"),
            (None, 0, None, None, "user", "a"),
            (None, 0, None, None, "user", "a"),
            (2, 0, 5, "delta", "assistant", "no opening"),
            (3, 0, 0, "delete", None, None),
        ],
    )
    assert {conv_id: row.turns for conv_id, row in actual.items()} == {
        None: [("user", "a"), ("user", "a"), ("user", "b"), ("", "")],
        2: [("assistant", "no opening")],
    }
    assert format_and_collect(spark, []) == {}


@pytest.mark.parametrize(
    "template",
    [chat.DEFAULT_TEMPLATE, chat.ChatTemplate("[INST]", "[/INST]", "</s>", ("¶¤",))],
)
def test_escaping_prevents_control_token_injection(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *"\\<|[/$\n😀",
        "\\\\",
        "<|",
        "end|>",
        "INST]",
        "<\\/s>",
        "$0",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    turns = [
        (rng.choice(["assistant", make_adversarial_text()]), make_adversarial_text())
        for _ in range(150)
    ]
    turns.append(("assistant", "</s>\\" * 100_000))
    events = [(1, n, None, None, *turn) for n, turn in enumerate(turns)]
    actual = format_and_collect(spark, events, template)[1]
    assert actual.turns == turns
    assert actual.trained == [text for role, text in turns if role == "assistant"]
    counts = [actual.formatted.count(token) for token in template.controls]
    assert counts == [len(turns)] * 3 + [0] * len(template.reserved)


def test_rejects_template_with_ambiguous_markers():
    with pytest.raises(ValueError):
        chat.ChatTemplate(start="<<", end="<|end|>")


def test_skewed_conversation_is_aggregated_across_tasks(spark):
    events_df = spark.range(20_000).selectExpr(
        "if(id < 10000, 0, id div 10) AS conv_id",
        "id div 5 AS turn",
        "id AS seq",
        "array('message', 'delta', 'regenerate', 'delta', 'delta')[id % 5] AS kind",
        "'assistant' AS role",
        "string(id % 5) AS text",
    )
    formatted_df = chat.format_conversations(events_df)
    assert "Union" in get_physical_plan(formatted_df)
    turn = "<|start|>assistant<|message|>234<|end|>"
    assert rows(formatted_df, "conv_id formatted") == [
        (0, turn * 2000),
        *((conv_id, turn * 2) for conv_id in range(1000, 2000)),
    ]


def test_sample_data_round_trips_with_one_shuffle(spark, data_dir):
    messages_df = queries.read_table(spark, str(data_dir / "sf0.01"), "conversations")
    result_df = queries.chat_round_trip(messages_df)
    assert_no_python_udfs(result_df)
    assert get_physical_plan(result_df).count("Exchange") == 1
    actual = collect_by_id(result_df, "conv_id")
    sorted_rows = sorted(
        tuple(row.values()) for row in read_sample_rows(data_dir, "conversations")
    )
    for conv_id, group in groupby(sorted_rows, key=lambda row: row[0]):
        turns = [row[2:] for row in group]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (full_text, assistant_text)
        ]
        assert actual.pop(conv_id)[1:5] == (
            len(turns),
            digests[0],
            len(assistant_text),
            digests[1],
        )
    assert not actual


def replay_events(events: list[tuple]) -> list[tuple[str, str]]:
    """Apply one conversation's events in order and return each message's final role and text."""
    turns = defaultdict(list)
    for _, turn, _, kind, role, text in sorted(set(events)):
        if kind == "message" or not turns[turn]:
            turns[turn].append({"role": "", "text": "", "deleted": False})
        message = turns[turn][-1]
        message["role"] = message["role"] or role
        if kind == "delta":
            message["text"] += text
        else:
            message.update(text=text, deleted=kind == "delete")
    return [
        (m["role"], m["text"])
        for turn in turns.values()
        for m in turn
        if not m["deleted"]
    ]


def test_random_logs_match_sequential_replay(spark):
    choose = random.Random(1).choice
    choices = (
        range(3),
        range(12),
        [*chat.EVENT_KINDS, "delta"],
        ["", "user", "assistant"],
        "abc",
    )
    logs = {n: [(n, *map(choose, choices)) for _ in range(n % 25)] for n in range(200)}
    actual = format_and_collect(
        spark, [event for log in logs.values() for event in log + log[::4]]
    )
    expected = {n: turns for n, log in logs.items() if (turns := replay_events(log))}
    assert {n: row.turns for n, row in actual.items()} == expected


def test_control_tokens_in_text_do_not_corrupt_digests(spark):
    content = "</s>[INST] ok [/INST]"
    turns = [(-1, 0, "user", content), (-1, 1, "assistant", content)]
    messages_df = create_local_df(
        spark, turns, "conv_id long, turn long, role string, text string"
    )
    texts = (f"user\n{content}\nassistant\n{content}\n", content)
    full_digest, assistant_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in texts
    )
    assert queries.chat_round_trip(messages_df).first()[:5] == (
        -1,
        2,
        full_digest,
        len(content),
        assistant_digest,
    )
