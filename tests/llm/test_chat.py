"""Tests for chat example expansion and auditing. All conversations are synthetic."""

from __future__ import annotations

from hashlib import sha256
from itertools import cycle, product

import pytest

from tests.llm.corpus import create_dataframe, generate_prose, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows
from tipsight.llm.chat import ChatTemplate, audit_examples, expand_examples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
AUDIT_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def compute_digests(conv_id, turns: list[tuple[str, str]]) -> tuple:
    turns_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    turns_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
    )
    return conv_id, len(turns), turns_digest, len(loss_text), loss_digest


def test_each_reply_yields_example_with_prefix_and_loss_on_reply_only(spark):
    messages = zip(cycle(["user", "assistant"]), ["Hi 😀", "Yo", "2+2?", "4", "k"])
    turns_df = create_dataframe(
        spark, [(1, n, *turn) for n, turn in enumerate(messages)][::-1], TURNS_SCHEMA
    )
    first_text = "<turn>user<text>Hi 😀</turn><turn>assistant<text>Yo</turn>"
    second_text = (
        first_text + "<turn>user<text>2+2?</turn><turn>assistant<text>4</turn>"
    )

    def collect_examples(**options) -> list[tuple]:
        rows = expand_examples(turns_df, **options).orderBy("n_turns").collect()
        return [
            (r.n_turns, r.text, r.text[r.loss_start : r.loss_end], r.complete)
            for r in rows
        ]

    assert collect_examples() == [
        (2, first_text, "Yo", False),
        (4, second_text, "4", False),
    ]
    full_text = second_text + "<turn>user<text>k</turn>"
    assert collect_examples(keep_unanswered=True)[2:] == [(5, full_text, "", True)]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|go|>", "<|is|>", "<|end|>\n")]
)
def test_markers_and_backslashes_round_trip(spark, template):
    turn_end = template.turn_end
    fragments = [
        template.turn_start,
        template.text_start,
        turn_end,
        turn_end[1:],
        "<",
        "\\",
        "$1",
        "\n",
        "",
    ]
    texts = ["".join(parts) for parts in product(fragments, repeat=3)]
    conversations = [[(text, text), ("assistant", text)] for text in texts]
    rows = [
        (i, n, *turn)
        for i, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    examples_df = expand_examples(create_dataframe(spark, rows, TURNS_SCHEMA), template)
    assert {row.text.count(turn_end) for row in examples_df.collect()} == {2}
    expected = [compute_digests(i, turns) for i, turns in enumerate(conversations)]
    assert (
        collect_sorted_rows(audit_examples(examples_df, template), *AUDIT_COLUMNS)
        == expected
    )


def test_edge_case_and_long_conversations_round_trip(spark):
    long_conversation = [
        ("assistant" if n % 2 else "user", generate_prose(n, 5)) for n in range(301)
    ]
    rows = [(9, n, *turn) for n, turn in enumerate(long_conversation)]
    rows += [(8, n, "user", "hello?") for n in range(100)]
    rows += [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", None),
        (1, 2, None, "who"),
        (2, 0, "assistant", "x" * 200_000),
        (2, 0, "assistant", "x" * 200_000),
        (None, 0, "user", ""),
    ]
    turns_df = with_conflicting_columns(
        create_dataframe(spark, rows, TURNS_SCHEMA), "turns", "pieces", "loss_end"
    )
    audit_df = audit_examples(
        expand_examples(turns_df, keep_unanswered=True, examples_per_task=16)
    )
    tied_turns = [
        ("user", "a"),
        ("user", "b"),
        ("assistant", ""),
        ("", "who"),
        ("assistant", "last"),
    ]
    assert collect_sorted_rows(audit_df, *AUDIT_COLUMNS, "n_examples") == [
        (*compute_digests(None, [("user", "")]), 1),
        (*compute_digests(1, tied_turns), 2),
        (*compute_digests(2, [("assistant", "x" * 200_000)] * 2), 2),
        (*compute_digests(8, [("user", "hello?")] * 100), 1),
        (*compute_digests(9, long_conversation), 151),
    ]
    assert "Python" not in get_physical_plan(audit_df)


def test_empty_input_returns_no_examples(spark):
    assert (
        audit_examples(
            expand_examples(create_dataframe(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "markers", [("<a>", "<b>", "[c]"), ("<a<", "<b>", "<c>"), ("<a", "<ab", "<c")]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
