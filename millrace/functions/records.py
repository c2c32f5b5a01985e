"""SQL expressions for serializing and deserializing points in the hub's message formats."""

from __future__ import annotations

from millrace.functions import json_values as js
from millrace.functions.literals import is_in, translate
from millrace.functions.paths import last_or_empty
from millrace.functions.points import ADDRESS, ADDRESS_ITEMS
from millrace.functions.times import from_iso, from_millis, to_iso
from millrace.functions.values import parse_number

# Value types whose text is written as raw JSON rather than as a quoted string.
_UNQUOTED_TYPES = (
    "Byte",
    "Short",
    "Integer",
    "Long",
    "Float",
    "Double",
    "Boolean",
    "Object",
    "Array",
)

# Maps each supported value type to its Sparkplug B metric type.
SPARKPLUG_TYPES = {
    "Boolean": "Boolean",
    "Byte": "Int8",
    "Short": "Int16",
    "Integer": "Int32",
    "Long": "Int64",
    "Float": "Float",
    "Double": "Double",
    "String": "String",
    "Date": "DateTime",
    "UUID": "UUID",
    "Object": "String",
}


def named_struct(**fields: str) -> str:
    """Build a struct from the given fields."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
        + ")"
    )


def json_object(**fields: str) -> str:
    """Serialize the fields as a JSON object, including nulls. Non-finite numbers become strings."""
    return f"to_json({named_struct(**fields)}, map('ignoreNullFields', 'false'))"


def value_record() -> str:
    """Serialize a point's value, type, status and timestamps in the default JSON format."""
    return _with_typed_value(
        dataType="coalesce(value_type, '')",
        statusCode="status_code",
        **_timestamp_fields(),
    )


def point_record(topic_key: str = "Topic", value_key: str = "Value") -> str:
    """Serialize a complete point as nested JSON that a peer hub can deserialize."""
    topic = json_object(
        topicName="topic_name",
        topicType="topic_type",
        systemType="system_type",
        systemName="system_name",
        topicPath="topic_path",
        topicNode="topic_node",
        dataFormat="data_format",
        browsePath="array_compact(browse_path)",
    )
    return f"""concat('{{"{topic_key}":', {topic}, ',"{value_key}":', {value_record()}, '}}')"""


def simple_record() -> str:
    """Serialize a point as flat JSON, with its value in typed, string and numeric form."""
    return _with_typed_value(
        valueAsString="value_text",
        valueAsDouble=parse_number("value_text"),
        statusCode="status_code",
        nodeId="topic_node",
        systemName="system_name",
        topicName="topic_name",
        browsePath=ADDRESS,
        **_timestamp_fields(),
    )


def sparkplug_metric() -> str:
    """Convert a point to a Sparkplug metric, or null if Sparkplug does not support its value type."""
    metric = named_struct(
        metric_name=last_or_empty(ADDRESS_ITEMS),
        metric_type=translate("value_type", SPARKPLUG_TYPES),
        metric_value="value_text",
        metric_ms="unix_millis(source_time)",
    )
    return f"IF({is_in('value_type', SPARKPLUG_TYPES)}, {metric}, NULL)"


def sparkplug_message(
    sender: str, sequence_number: str, timestamp: str, metrics: str
) -> str:
    """Build a Sparkplug message. Its UUID depends only on the sender and sequence number, so retries reuse it."""
    digest = f"md5(concat({sender}, '/', string({sequence_number})))"
    return named_struct(
        message_seq=f"int({sequence_number} % 256)",
        time_ms=f"unix_millis({timestamp})",
        uuid=f"regexp_replace({digest}, '(.{{8}})(....)(....)(....)', '$1-$2-$3-$4-')",
        metrics=metrics,
    )


def value_members(node: str) -> str:
    """Extract the members of an object in the default JSON format, for use with `read_value`."""
    return js.members(
        node,
        value="value",
        status="statusCode",
        source_ms="sourceTimeMs",
        source_iso="sourceTime",
        server_ms="serverTimeMs",
        server_iso="serverTime",
    )


def read_value(members: str, arrival_time: str) -> dict[str, str]:
    """Build a point's value columns from `value_members`.

    Missing timestamps default to `arrival_time`; unparseable ones become null.
    """

    def parse_timestamp(prefix: str) -> str:
        millis = f"{members}.{prefix}_ms"
        iso = f"{members}.{prefix}_iso"
        return f"""CASE WHEN {millis} IS NOT NULL THEN {read_millis(millis)}
            WHEN {iso} IS NOT NULL THEN {from_iso(js.string_content(iso))}
            ELSE {arrival_time} END"""

    return {
        "value_type": js.type_of(f"{members}.value"),
        "value_text": js.text_of(f"{members}.value"),
        "status_code": f"coalesce({js.text_of(f'{members}.status')}, '')",
        "source_time": parse_timestamp("source"),
        "server_time": parse_timestamp("server"),
    }


def read_millis(node: str) -> str:
    """Convert a JSON number of epoch milliseconds to a timestamp, truncating any fraction. Other nodes yield null."""
    # Truncate the digits first, since a double would round a long fraction up to the next millisecond.
    decimal = rf"try_cast(regexp_replace({node}, r'(\.\d{{21}})\d+', '$1') AS DECIMAL(38, 22))"
    integer_part = f"substring_index({node}, '.', 1)"
    millis = f"IF({node} RLIKE '[eE]', try_cast({decimal} AS BIGINT), try_cast({integer_part} AS BIGINT))"
    return from_millis(millis)


def json_value_columns() -> dict[str, str]:
    """Return columns that expose a decoded JSON value as `value_number` if numeric, or as `value_text` otherwise."""
    is_numeric = "value_type IN ('Integer', 'Long', 'Double')"
    return {
        "value_number": f"IF({is_numeric}, try_cast(value_text AS DOUBLE), NULL)",
        "value_text": f"IF({is_numeric}, NULL, value_text)",
    }


def _timestamp_fields() -> dict[str, str]:
    return {
        "sourceTime": to_iso("source_time"),
        "serverTime": to_iso("server_time"),
        "sourceTimeMs": "unix_millis(source_time)",
        "serverTimeMs": "unix_millis(server_time)",
    }


def _with_typed_value(**fields: str) -> str:
    """Serialize the fields as single-line JSON, preceded by a `value` member whose JSON type varies by row."""
    is_raw_json = (
        f"{is_in('value_type', _UNQUOTED_TYPES)} AND {js.is_json('value_text')}"
    )
    value = rf"IF({is_raw_json}, replace(replace(value_text, '\n'), '\r'), {js.encode('value_text')})"
    return f"""concat('{{"value":', {value}, ',', substr({json_object(**fields)}, 2))"""
