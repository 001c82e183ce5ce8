"""Chat formatting with perspective rotation: one training dialogue per participant.

In each participant's dialogue, their own turns use the assistant role, other speakers become users
named after their role, and system turns are unchanged. The loss mask covers the participant's own
text and its end-of-turn markers. Only DataFrame functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from dwellmark.functions.sql import assign, literal, named_columns, evaluate_once, quote
from dwellmark.operators.joins import materialize_lookup
from dwellmark.operators.ordering import with_running_totals

UNKNOWN_SPEAKER = "unknown"
# Fixed overhead added to each turn's text length, which also bounds the number of turns per part.
TURN_WEIGHT = 512


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as ``start + header + header_end + text + end + separator``. The default is ChatML."""

    start: str = "<|im_start|>"
    header_end: str = "\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    system_header: str = "system"
    assistant_header: str = "assistant"
    user_header_before_name: str = "user name="


def render_speaker_perspectives(
    turns: DataFrame,
    template: ChatTemplate | None = None,
    conv_id: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    system_speaker: str = "system",
    part_chars: int = 2**20,
) -> DataFrame:
    """Render each conversation once per non-system speaker.

    Returns ``conv_id``, ``perspective`` (the speaker), ``part``, ``n_turns``, ``text``, ``mask`` and
    ``n_trained_chars``. The mask lists the ``(start, end)`` spans to train on, as zero-based, end-exclusive
    code point offsets. It is computed from lengths, so template markers inside a text cannot shift it.

    Conversations longer than about ``part_chars`` characters are split at turn boundaries, so no task
    holds a long conversation in full. Concatenating the texts in ``part`` order restores the dialogue.

    Turns are ordered by number, nulls last, then by speaker and text. Duplicate rows are all
    rendered. A null speaker becomes ``unknown``, a null text becomes empty, and rows with a null id form
    one conversation. Conversations with only system turns produce no rows. Other columns are ignored.
    """
    normalized_turns = turns.select(
        *named_columns(
            conv=f"named_struct('id', {quote(conv_id)})",
            unnumbered=f"{quote(turn)} IS NULL",
            turn=quote(turn),
            speaker=f"coalesce(string({quote(speaker)}), {literal(UNKNOWN_SPEAKER)})",
            text=f"coalesce({quote(text)}, '')",
        )
    )
    perspectives = _split_parts_by_speaker(normalized_turns, part_chars).filter(
        f"perspective != {literal(system_speaker)}"
    )
    return _render_template(perspectives, template or ChatTemplate(), system_speaker)


def _split_parts_by_speaker(turns: DataFrame, part_chars: int) -> DataFrame:
    """Return the sorted ``turns`` of each part, with one row per speaker in the conversation.

    Most conversations fit in one part and skip the running totals needed to split long ones.
    """
    sort_cols = ["unnumbered", "turn", "speaker", "text"]
    weight_expr = f"(bigint(length(text)) + {TURN_WEIGHT})"
    sorted_turns = sort_array(collect_list(struct(*sort_cols))).alias("turns")
    conv_weights = turns.groupBy("conv").agg(
        *named_columns(weight=f"sum({weight_expr})")
    )
    long_convs = materialize_lookup(
        conv_weights.filter(f"weight > {part_chars}").select("conv")
    )

    short_convs = (
        turns.join(long_convs, "conv", "left_anti").groupBy("conv").agg(sorted_turns)
    )
    perspectives = short_convs.selectExpr(
        "conv",
        "0L AS part",
        "turns",
        "explode(array_distinct(turns.speaker)) AS perspective",
    )
    if long_convs.isEmpty():
        return perspectives
    turns_with_totals = with_running_totals(
        turns.join(long_convs, "conv", "left_semi"),
        ["conv"],
        sort_cols,
        {"reached": weight_expr},
    )
    parts = turns_with_totals.groupBy(
        "conv", *named_columns(part=f"(reached - {weight_expr}) DIV {part_chars}")
    ).agg(sorted_turns)
    speakers = materialize_lookup(
        turns_with_totals.selectExpr("conv", "speaker AS perspective").distinct()
    )
    return perspectives.unionByName(parts.join(speakers, "conv"))


def _render_template(
    perspectives: DataFrame, template: ChatTemplate, system_speaker: str
) -> DataFrame:
    header = f"""CASE t.speaker
        WHEN perspective THEN {literal(template.assistant_header)}
        WHEN {literal(system_speaker)} THEN {literal(template.system_header)}
        ELSE {literal(template.user_header_before_name)} || regexp_replace(t.speaker, r'\\s', '_') END"""
    messages = f"""transform(turns, t -> named_struct(
        'own', t.speaker = perspective,
        'head', {literal(template.start)} || {header} || {literal(template.header_end)},
        'body', t.text || {literal(template.end)}))"""
    body_start = "so_far.chars + length(m.head)"
    span = f"named_struct('start', {body_start}, 'end', {body_start} + length(m.body))"
    mask = f"""aggregate(messages,
        named_struct('chars', 0L, 'spans', cast(array() AS array<struct<start: bigint, end: bigint>>)),
        (so_far, m) -> named_struct(
            'chars', {body_start} + length(m.body) + {len(template.separator)},
            'spans', if(m.own, array_append(so_far.spans, {span}), so_far.spans)),
        so_far -> so_far.spans)"""
    with_messages = perspectives.selectExpr(
        "conv.id AS conv_id",
        "perspective",
        "part",
        f"{evaluate_once(messages)} AS messages",
    )
    rendered = assign(
        with_messages,
        n_turns="bigint(size(messages))",
        text=f"array_join(transform(messages, m -> m.head || m.body || {literal(template.separator)}), '')",
        mask=mask,
    )
    return assign(
        rendered, n_trained_chars="aggregate(mask, 0L, (n, s) -> n + s.end - s.start)"
    ).drop("messages")
