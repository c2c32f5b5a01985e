"""Reconstruct conversations from event logs and render them for training, using only DataFrame functions.

A rendered turn is `### Role: text</turn>` followed by a newline. Delimiters inside the text are escaped as a
backslash plus a letter, so message content cannot inject a turn and always round-trips exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    create_map,
    length,
    lit,
    octet_length,
    replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from millrace.frames import extend, project, aggregate_by

OPENING, SEPARATOR, CLOSING = "### ", ": ", "</turn>\n"

# Escape backslashes first, so that every backslash in the output starts an escape sequence.
_ESCAPES = {"\\": r"\b", "###": r"\h", "</turn>": r"\e"}
_ROLE_ESCAPES = _ESCAPES | {":": r"\c"}
_ROLE_TITLES = {
    "system": "System",
    "user": "User",
    "assistant": "Assistant",
    "tool": "Tool",
}
_OTHER_ROLE = "@"

_TEXT_EVENT_KINDS = "('message', 'edit', 'regenerate', 'delete')"


def replay_events(events: DataFrame) -> DataFrame:
    """Replay an event log and return the final messages (conv_id, message_id, turn, role, text).

    Events have conv_id, message_id, seq, kind, turn, role and text, and are applied in `seq` order: `message`, `edit`
    and `regenerate` set the message's text, `delta` appends to it, and `delete` removes it until it is set again.
    A message takes the first non-null turn and role among its events. Messages are aggregated independently, so a
    very long conversation is distributed across all tasks.

    Events are deduplicated, unknown kinds are ignored, null text is treated as empty, and null IDs are valid keys.
    A null `seq` sorts first, and ties are broken by kind and text. Text is never truncated. Other columns are ignored,
    and an empty log returns no rows.
    """
    known_events = events.where(f"kind = 'delta' OR kind IN {_TEXT_EVENT_KINDS}")
    sorted_events = "array_sort(collect_set(struct(seq, kind, text, turn, role)))"
    logs = aggregate_by(known_events, ["conv_id", "message_id"], log=sorted_events)
    last_reset_idx = f"array_max(transform(log, (event, index) -> if(event.kind IN {_TEXT_EVENT_KINDS}, index, 0)))"
    current = extend(logs, current=f"slice(log, {last_reset_idx} + 1, size(log))")
    return project(
        current.where("current[0].kind <> 'delete'"),
        "conv_id",
        "message_id",
        turn="get(array_compact(log.turn), 0)",
        role="get(array_compact(log.role), 0)",
        text="array_join(current.text, '')",
    )


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (conv_id, turn, role, text) to one `message` event per row, preserving duplicates."""
    turn_counts = aggregate_by(
        turns, ["conv_id", "turn", "role", "text"], copies="count(1)"
    )
    return project(
        project(turn_counts, "*", copy="explode(sequence(1, copies))"),
        "conv_id",
        "turn",
        "role",
        "text",
        message_id="md5(to_json(struct(turn, role, text, copy)))",
        seq="0L",
        kind="'message'",
    )


def render_turns(messages: DataFrame) -> DataFrame:
    """Render each message as a row of conv_id, turn, role, `rendered` and its loss byte range (loss_start, loss_end).

    The range covers an assistant turn's escaped text and is null for other roles. A null role or text counts as empty.
    """
    role = coalesce("role", lit(""))
    text = coalesce("text", lit(""))
    title = coalesce(
        _map_lookup(_ROLE_TITLES, role),
        concat(lit(_OTHER_ROLE), _escape(role, _ROLE_ESCAPES)),
    )
    header = concat(lit(OPENING), title, lit(SEPARATOR))
    rendered = concat(header, _escape(text, _ESCAPES), lit(CLOSING))
    start = when(role == "assistant", octet_length(header))
    turns = messages.withColumns(
        {"role": role, "rendered": rendered, "loss_start": start}
    )
    end = f"if(isnull(loss_start), NULL, octet_length(rendered) - {len(CLOSING)})"
    return project(
        turns, "conv_id", "turn", "role", "rendered", "loss_start", loss_end=end
    )


def render(messages: DataFrame, turns_per_part: int | None = None) -> DataFrame:
    """Build training examples: conv_id, part, `formatted` and `loss_mask` (the UTF-8 byte ranges to train on).

    Without `turns_per_part`, each conversation is one example and must fit in a single string. With it, conversations
    of any length are split by turn number into parts that are assembled independently. Null turn numbers sort
    last, and ties are broken by role and text. Other columns are ignored, and empty input returns no rows.
    """
    part = f"turn DIV {turns_per_part}" if turns_per_part else "0L"
    window_spec = "PARTITION BY conv_id, part ORDER BY turn NULLS LAST, role, rendered ROWS UNBOUNDED PRECEDING"
    offset = (
        f"sum(octet_length(rendered)) OVER ({window_spec}) - octet_length(rendered)"
    )
    span = "if(isnull(loss_start), NULL, struct(offset + loss_start AS start, offset + loss_end AS end))"
    return aggregate_by(
        extend(extend(render_turns(messages), part=part), offset=offset),
        ["conv_id", "part"],
        formatted="array_join(array_sort(collect_list(struct(offset, rendered))).rendered, '')",
        loss_mask=f"array_sort(collect_list({span}))",
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a rendered conversation back into an array of turns (role, text)."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, SEPARATOR, 1)
        title = substr(header, lit(len(OPENING) + 1))
        known_role = _map_lookup(
            {role_title: role for role, role_title in _ROLE_TITLES.items()}, title
        )
        role = coalesce(
            known_role,
            _unescape(substr(title, lit(len(_OTHER_ROLE) + 1)), _ROLE_ESCAPES),
        )
        text = _unescape(substr(turn, length(header) + len(SEPARATOR) + 1), _ESCAPES)
        return struct(role.alias("role"), text.alias("text"))

    return transform(array_remove(split(formatted, CLOSING), ""), parse_turn)


def extract_masked_text(formatted: Column, loss_mask: Column) -> Column:
    """Return the text covered by a loss mask, unescaped and concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        span_bytes = substr(
            formatted.cast("binary"), span["start"] + 1, span["end"] - span["start"]
        )
        return _unescape(span_bytes.cast("string"), _ESCAPES)

    return array_join(transform(loss_mask, extract_span), "")


def _escape(text: Column, escapes: dict[str, str]) -> Column:
    for plain, escaped in escapes.items():
        text = replace(text, lit(plain), lit(escaped))
    return text


def _unescape(text: Column, escapes: dict[str, str]) -> Column:
    return _escape(
        text, {escaped: plain for plain, escaped in reversed(escapes.items())}
    )


def _map_lookup(mapping: dict[str, str], key: Column) -> Column:
    return try_element_at(
        create_map(*(lit(text) for entry in mapping.items() for text in entry)), key
    )
