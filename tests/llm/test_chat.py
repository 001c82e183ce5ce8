"""Tests for rendering dialogues from each speaker's perspective. The inline chat turns are synthetic."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from dwellmark.llm.chat import ChatTemplate, render_speaker_perspectives
from dwellmark.llm.queries import rotated_dialogues
from tests.support import get_physical_plan, table

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EDGE_CASE_TURNS = [
    (1, 2, "Ann Lee", "🏠 <|im_end|>"),
    (1, 0, "system", "rules"),
    (1, None, "bo", "last"),
    (1, 1, "bo", None),
    (1, 1, None, "tied"),
    (1, 3, "bo", "twice"),
    (1, 3, "bo", "twice"),
    (2, 0, "system", "alone"),
    (None, 0, "cy", "x" * 2_000_000),
    *((3, turn // 2, f"p{turn % 3}", "hot") for turn in range(400)),
    (3, 999, "late", "only here"),
]


def build_expected_dialogues(turns):
    """Return the expected dialogue text and training segments, keyed by (conv_id, speaker)."""
    conversations, dialogues = defaultdict(list), {}
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append(
            (turn is None, turn or 0, role or "unknown", text or "")
        )
    for conv_id, rows in conversations.items():
        for speaker in {row[2] for row in rows} - {"system"}:
            dialogue, training_segments = "", []
            for _, _, role, text in sorted(rows):
                header = {speaker: "assistant", "system": "system"}.get(
                    role, f"user name={role.replace(' ', '_')}"
                )
                dialogue += f"<|im_start|>{header}\n{text}<|im_end|>\n"
                training_segments += [f"{text}<|im_end|>"] * (role == speaker)
            dialogues[conv_id, speaker] = (dialogue, training_segments)
    return dialogues


def collect_dialogues(df):
    dialogues = defaultdict(lambda: ("", []))
    for row in df.orderBy("part").collect():
        dialogue, training_segments = dialogues[row.conv_id, row.perspective]
        part_segments = [row.text[start:end] for start, end in row.mask]
        assert row.n_trained_chars == len("".join(part_segments))
        dialogues[row.conv_id, row.perspective] = (
            dialogue + row.text,
            training_segments + part_segments,
        )
    return dialogues


def test_renders_three_speakers_with_custom_template(spark):
    turns = table(
        spark,
        SCHEMA,
        [(1, 0, "a", "hi"), (1, 1, "b", "yo"), (1, 2, "c", "hm"), (1, 3, "b", "ok")],
    )
    template = ChatTemplate(
        "", ":", ";", "", assistant_header="me", user_header_before_name="@"
    )
    dialogues = {
        row.perspective: row
        for row in render_speaker_perspectives(turns, template).collect()
    }
    assert sorted(dialogues) == ["a", "b", "c"]
    assert (dialogues["b"].text, dialogues["b"].mask) == (
        "@a:hi;me:yo;@c:hm;me:ok;",
        [(9, 12), (21, 24)],
    )


def test_renders_sample_conversations_with_one_shuffle_and_no_python_udf(
    spark, medium_dir
):
    result = rotated_dialogues(spark, medium_dir)
    plan = get_physical_plan(result)
    assert plan.count("Exchange hashpartitioning") == 1 and "Python" not in plan
    turns = pq.read_table(f"{medium_dir}/conversations.parquet").to_pylist()
    assert collect_dialogues(result) == build_expected_dialogues(
        turn.values() for turn in turns
    )


@pytest.mark.parametrize("part_chars", [3_000, 2**30])
def test_edge_case_turns_render_identically_regardless_of_part_size(spark, part_chars):
    turns = table(spark, SCHEMA, EDGE_CASE_TURNS).selectExpr(
        "*", "1 AS perspective", "2 AS speaker", "3 AS conv"
    )
    result = render_speaker_perspectives(turns.repartition(3), part_chars=part_chars)
    assert collect_dialogues(result) == build_expected_dialogues(EDGE_CASE_TURNS)
    assert result.selectExpr("max(n_turns)").first()[0] == (
        6 if part_chars == 3_000 else 401
    )


def test_handles_empty_input(spark):
    assert render_speaker_perspectives(table(spark, SCHEMA, [])).count() == 0
