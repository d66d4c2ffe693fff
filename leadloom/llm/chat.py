"""Format conversations for fine-tuning and parse them back, using only native Spark expressions.

A formatted conversation is a sequence of messages. Adjacent turns with the same role share a message::

    <|start|>user<|message|>Hello.<|continue|>Are you there?<|end|><|start|>assistant<|message|>Yes.<|end|>
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from leadloom.functions.sql import literal, aliased_columns
from leadloom.operators.groups import (
    RegularGroups,
    apply_by_group,
    previous,
    running_sum,
)
from leadloom.operators.joins import broadcast_if_small, null_safe_join
from leadloom.session import checkpoint_to_parquet


@dataclass(frozen=True)
class ChatTemplate:
    """Message markers and the tokenizer's ``reserved`` tokens, none of which may appear unescaped in text.

    A control string in text is escaped by inserting a backslash after its first character, even if there
    are already backslashes there. Escaping is therefore reversible and leaves all other text unchanged.
    """

    start: str = "<|start|>"
    message: str = "<|message|>"
    next_turn: str = "<|continue|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
        "<|im_start|>",
        "<|im_end|>",
    )

    def __post_init__(self) -> None:
        special_chars = {control[:1] for control in self.controls} | {"\\"}
        for control in self.controls:
            is_prefix = sum(other.startswith(control) for other in self.controls) > 1
            if (
                len(control) < 2
                or control[0] == "\\"
                or special_chars & set(control[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"the control string {control!r} could overlap another or an escape"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.message, self.next_turn, self.end, *self.reserved

    def escaped(self, text: str) -> str:
        pattern = literal(self._control_heads)
        replacement = literal(r"$1\\")
        return f"regexp_replace({text}, {pattern}, {replacement})"

    def unescaped(self, text: str) -> str:
        pattern = literal(self._control_heads + r"\\")
        return f"regexp_replace({text}, {pattern}, '$1')"

    @property
    def _control_heads(self) -> str:
        """Regex matching the first character of an escaped or unescaped control string."""
        first_chars = re.escape(
            "".join(sorted({control[0] for control in self.controls}))
        )
        suffix_patterns = (
            rf"(?<={re.escape(control[0])})\\*+{re.escape(control[1:])}"
            for control in self.controls
        )
        return f"([{first_chars}])(?={'|'.join(suffix_patterns)})"


DEFAULT_TEMPLATE = ChatTemplate()

# When splitting a conversation into parts, this many bytes of text count as one additional turn.
_BYTES_PER_TURN = 16 << 10


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_role: str = "assistant",
    turns_per_part: int = 1000,
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as ``conv_id, part, n_parts, n_turns, n_messages, text, loss_spans``.

    ``loss_spans`` holds the zero-based ``start`` and ``length`` of each ``trained_role`` turn in code points, plus the
    UTF-8 equivalents ``byte_start`` and ``byte_length``. To mitigate skew, a conversation is split every
    ``turns_per_part`` rows regardless of turn numbering, or sooner if the turns are very long, so that a large one is
    formatted by many tasks. Concatenating its parts in order gives exactly the unsplit text. A part's ``open_role`` is
    the role of the message left open by the previous part, and ``n_messages`` counts only messages starting in the part.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Null turn numbers
    sort last, and ties are broken by role, then text prefix, then text hash. Duplicate rows are kept, empty input gives
    empty output, and other columns are ignored.
    """
    escaped_turn = f"struct({template.escaped('each.rank.role')} AS role, {template.escaped('each.text')} AS text)"
    sorted_turns = f"transform(sort_array(collect_list(struct(rank, text))), each -> {escaped_turn})"
    grouped_by_part = _assign_parts(turns_df, turns_per_part).groupBy(
        "conv_id", "part", "n_parts"
    )
    parts_df = grouped_by_part.agg(
        *aliased_columns(
            turns=sorted_turns, open_role=template.escaped("max(open_role)")
        )
    )
    return parts_df.selectExpr(
        "*", f"{_merge_adjacent_turns('turns')} AS messages"
    ).selectExpr(
        "conv_id",
        "part",
        "n_parts",
        "CAST(size(turns) AS BIGINT) AS n_turns",
        "size(messages) - bigint(messages[0].role <=> open_role) AS n_messages",
        f"{_render_messages('messages', template)} AS text",
        f"{_loss_spans('turns', template, trained_role)} AS loss_spans",
        "open_role",
    )


def _assign_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` and ``n_parts`` to each turn, and set ``open_role`` on a part's first turn to the previous role.

    Only multi-part conversations are sorted. Range partitioning samples the sort keys, so they hold a prefix and hash
    of the text instead of the full text. A row ID breaks ties, which lets the sort spread any number of duplicate rows
    across partitions.
    """
    weighted_df = turns_df.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    ).selectExpr(
        "conv_id",
        "struct(turn IS NULL, turn, role, left(text, 32), xxhash64(text)) AS rank",
        "text",
        f"least(1 + octet_length(text) DIV {_BYTES_PER_TURN}, {turns_per_part}) AS weight",
    )
    part_counts_df = weighted_df.groupBy("conv_id").agg(
        *aliased_columns(n_parts=f"ceil(sum(weight) / {turns_per_part})")
    )
    long_chats_df = broadcast_if_small(
        checkpoint_to_parquet(part_counts_df.filter("n_parts > 1"))
    )
    short_chat_turns_df = null_safe_join(
        weighted_df, long_chats_df, ["conv_id"], "left_anti"
    )

    def split_into_parts(df: DataFrame, conversations: RegularGroups) -> DataFrame:
        cumulative_df = conversations.scan(
            df,
            ["rank", "origin"],
            place=running_sum("weight"),
            before=previous("rank.role"),
        )
        part, prev_part = (
            f"({position} - 1) DIV {turns_per_part}"
            for position in ("place", "place - weight")
        )
        return cumulative_df.selectExpr(
            *weighted_df.columns,
            "n_parts",
            part,
            f"IF({part} > {prev_part}, before, NULL)",
        )

    long_chat_turns_df = null_safe_join(
        weighted_df, long_chats_df, ["conv_id"]
    ).selectExpr("*", "monotonically_increasing_id() AS origin")
    single_part_df = short_chat_turns_df.selectExpr(
        "*", "1L AS n_parts", "0L AS part", "string(NULL) AS open_role"
    )
    return single_part_df.union(
        apply_by_group(
            checkpoint_to_parquet(long_chat_turns_df), ["conv_id"], split_into_parts
        )
    )


def _merge_adjacent_turns(turns: str) -> str:
    """Merge adjacent turns with the same role into messages, each with a role and an array of texts.

    The accumulator holds only the indices where the role changes, to avoid copying the texts at every step.
    """
    message = f"struct({turns}[one].role AS role, slice({turns}, one + 1, next - one).text AS texts)"
    end_indices = f"array_append(slice(starts, 2, size(starts)), size({turns}))"
    return f"""
        aggregate(
            sequence(0, size({turns}) - 1), CAST(array() AS ARRAY<INT>),
            (starts, i) -> IF(get({turns}, i - 1).role <=> {turns}[i].role, starts, array_append(starts, i)),
            starts -> zip_with(starts, {end_indices}, (one, next) -> {message})
        )"""


def _turn_prefix(prev_role: str, role: str, template: ChatTemplate) -> str:
    """Return the markers between a ``prev_role`` turn and a ``role`` turn. ``prev_role`` is null for the first turn."""
    start, message, next_turn, end = map(literal, template.controls[:4])
    return f"IF({prev_role} = {role}, {next_turn}, concat(IF({prev_role} IS NULL, '', {end}), {start}, {role}, {message}))"


def _render_messages(messages: str, template: ChatTemplate) -> str:
    rendered_message = f"{_turn_prefix('before', 'each.role', template)} || array_join(each.texts, {literal(template.next_turn)})"
    prev_roles = (
        f"slice(array_prepend({messages}.role, open_role), 1, size({messages}))"
    )
    texts = f"zip_with({messages}, {prev_roles}, (each, before) -> {rendered_message})"
    return f"array_join({texts}, '') || IF(part = n_parts - 1, {literal(template.end)}, '')"


def _loss_spans(turns: str, template: ChatTemplate, trained_role: str) -> str:
    """Compute the spans of ``trained_role`` turns by accumulating the lengths of each turn's markers and text."""
    markers = _turn_prefix("seen.role", "turn.role", template)
    start = f"seen.chars + length({markers})"
    byte_start = f"seen.bytes + octet_length({markers})"
    span = f"""named_struct('start', {start}, 'length', length(turn.text),
                            'byte_start', {byte_start}, 'byte_length', octet_length(turn.text))"""
    spans = f"IF(turn.role = {template.escaped(literal(trained_role))}, array_append(seen.spans, {span}), seen.spans)"
    acc_schema = """STRUCT<role: STRING, chars: INT, bytes: INT,
                      spans: ARRAY<STRUCT<start: INT, length: INT, byte_start: INT, byte_length: INT>>>"""
    return f"""
        aggregate(
            {turns}, CAST(struct(open_role, 0, 0, array()) AS {acc_schema}),
            (seen, turn) -> named_struct('role', turn.role, 'chars', {start} + length(turn.text),
                                         'bytes', {byte_start} + octet_length(turn.text), 'spans', {spans}),
            seen -> seen.spans
        )"""


def parse_chats(
    chats_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse formatted ``text`` into ``turns`` of role and text, and extract the ``loss_text`` covered by its spans.

    Returns ``conv_id, part, n_parts, turns, loss_text, formatted_chars``, with all text unescaped. A continuation part
    is parsed by prepending an empty turn for its ``open_role``. Spans are sliced by byte offset to avoid a string scan.
    """
    _, message, next_turn, end = (
        literal(re.escape(marker)) for marker in template.controls[:4]
    )
    prefixed_text = f"concat_ws('', concat({literal(template.start)}, open_role, {literal(template.message)}), text)"
    messages = f"filter(split({prefixed_text}, {end}), each -> each != '')"
    role_body_pairs = f"transform({messages}, each -> split(substring(each, {len(template.start) + 1}), {message}))"
    turn = f"struct({template.unescaped('each[0]')} AS role, {template.unescaped('body')} AS text)"
    turns = f"flatten(transform({role_body_pairs}, each -> transform(split(each[1], {next_turn}), body -> {turn})))"
    span_text = template.unescaped(
        "string(substring(bytes, span.byte_start + 1, span.byte_length))"
    )
    span_texts = f"transform(loss_spans, span -> {span_text})"
    return chats_df.selectExpr(
        "conv_id",
        "part",
        "n_parts",
        f"filter({turns}, (each, place) -> place > 0 OR open_role IS NULL) AS turns",
        f"transform(array(binary(text)), bytes -> array_join({span_texts}, ''))[0] AS loss_text",
        "CAST(length(text) AS BIGINT) AS formatted_chars",
    )
