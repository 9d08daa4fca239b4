"""Round-trip tests for chat formatting. All conversation turns are synthetic."""

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pulseloom.llm.chat import (
    ChatTemplate,
    audit_formatted,
    format_and_audit,
    format_conversations,
)
from pulseloom.session import with_settings
from tests.llm.support import with_clashing_columns
from tests.support import collect_sorted_rows, table

ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(["<turn>", "</turn>", "<text>", "\\", "<", "/turn>", "\n", "é😀"])
).map("".join)


def turns(spark, rows):
    return with_clashing_columns(
        table(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    )


def digests(conversation: list[tuple[str, str]]) -> tuple:
    loss_text = "".join(text for role, text in conversation if role == "assistant")
    full_text = "".join(f"{role}\n{text}\n" for role, text in conversation)
    turns_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    )
    return len(conversation), turns_digest, len(loss_text), loss_digest


def test_loss_mask_covers_exactly_the_assistant_text(spark):
    formatted = format_conversations(
        turns(spark, [(1, 1, "assistant", "😀 </turn>"), (1, 0, "user", "é\\")])
    ).first()
    assert (
        formatted.text
        == "<turn>user<text>é\\\\</turn>\n<turn>assistant<text>😀 <\\/turn></turn>\n"
    )
    assert [formatted.text[start:end] for start, end in formatted.loss_spans] == [
        "😀 <\\/turn>"
    ]


@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), min_size=1))
def test_escaping_prevents_marker_injection(conversation):
    template = ChatTemplate()
    roles, texts = (
        template.escape(pa.array(column)).to_pylist() for column in zip(*conversation)
    )
    formatted = "".join(
        f"<turn>{role}<text>{text}</turn>\n" for role, text in zip(roles, texts)
    )
    assert template.parse(formatted) == conversation


def test_handles_edge_case_rows(spark):
    long_text = "long é " * 500_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 2, "user", "b"),
        *[(1, 2, "user", "a")] * 2,
    ]
    rows += [(None, 0, "assistant", ""), (None, -3, "assistant", long_text)]
    assert collect_sorted_rows(
        audit_formatted(format_conversations(turns(spark, rows))).drop(
            "formatted_chars"
        )
    ) == [
        (None, *digests([("assistant", long_text), ("assistant", "")])),
        (
            1,
            *digests(
                [
                    ("", ""),
                    ("user", "a"),
                    ("user", "a"),
                    ("user", "b"),
                    ("user", "last"),
                ]
            ),
        ),
    ]
    assert audit_formatted(format_conversations(turns(spark, []))).count() == 0


def test_splits_large_conversation_without_data_loss(spark):
    conversation = [
        (["user", "assistant"][turn % 2], f"[T] {turn} [E]") for turn in range(500)
    ]
    rows = [(7, turn, *message) for turn, message in enumerate(conversation)]
    template = ChatTemplate("[T]", "[:]", "[E]")
    formatted_df = format_conversations(
        turns(spark, rows), template, section_turns=100, part_bytes=2000
    )
    assert max(n for (n,) in collect_sorted_rows(formatted_df, "n_turns")) < 30
    assert collect_sorted_rows(
        audit_formatted(formatted_df, template).drop("formatted_chars")
    ) == [(7, *digests(conversation))]


def test_format_and_audit_matches_separate_steps(spark):
    turns_by_conv = {
        1: range(10),
        2: range(11),
        3: range(-10, 3),
        4: [0, None, 1],
        5: [3] * 40,
        None: range(95),
    }
    rows = [
        (conv_id, turn, "assistant", f"</turn> {turn}")
        for conv_id, turn_ids in turns_by_conv.items()
        for turn in turn_ids
    ]
    turns_df = turns(spark, [*rows, (6, 0, None, None)])
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        audit_rows = collect_sorted_rows(
            format_and_audit(turns_df, section_turns=10, part_bytes=300)
        )
    assert audit_rows == collect_sorted_rows(
        audit_formatted(format_conversations(turns_df))
    )
    assert len(audit_rows) == 7
    assert format_and_audit(turns(spark, [])).count() == 0


@pytest.mark.parametrize(
    "markers", [("<", "<b>", "<c>"), ("###", "<b>", "<c>"), ("<a", "<ab", "<c>")]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
