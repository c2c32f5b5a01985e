"""Pure-Python, row-by-row reference implementations of the message formats and address-space traversal."""

import json
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)


class DecodeError(ValueError):
    pass


def deduplicate_by_seq(records: list[dict]) -> list[dict]:
    return sorted(
        {record["seq"]: record for record in records}.values(),
        key=lambda record: record["seq"],
    )


def number(text: str | None) -> float | None:
    trimmed = (text or "").strip("".join(map(chr, range(33))))
    match = re.fullmatch(
        r"([+-]?(NaN|Infinity))|([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[fFdD]?",
        trimmed,
        re.ASCII,
    )
    return float(match[1] or match[3]) if match else None


def levels(topic: str) -> list[str]:
    return [level.replace("\0", "/") for level in topic.replace("\\/", "\0").split("/")]


def matches_topic(pattern: str, topic: str) -> bool:
    if not pattern or not topic:
        return pattern == topic
    if pattern[0] == "#" or (pattern[0] == "+" and topic[0] != "/"):
        return matches_topic(pattern[1:], topic[1:]) or matches_topic(
            pattern, topic[1:]
        )
    return pattern[0] == topic[0] and matches_topic(pattern[1:], topic[1:])


def to_iso(micros: int) -> str:
    timespec = (
        "seconds"
        if micros % 10**6 == 0
        else "milliseconds" if micros % 1000 == 0 else "microseconds"
    )
    return (
        (EPOCH + micros * MICROSECOND)
        .isoformat(timespec=timespec)
        .replace("+00:00", "Z")
    )


def from_iso(text) -> int:
    if not isinstance(text, str) or not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)", text
    ):
        raise DecodeError(text)
    try:
        return (datetime.fromisoformat(text) - EPOCH) // MICROSECOND
    except ValueError as error:
        raise DecodeError(text) from error


def from_millis(millis) -> int:
    if not is_number(millis) or not -62135596800001 < millis < 253402300800000:
        raise DecodeError(millis)
    return int(millis) * 1000


def parse_json(payload: bytes | str | None):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(
            payload.decode() if isinstance(payload, bytes) else payload or "",
            parse_constant=reject_constant,
        )
    except ValueError as error:
        raise DecodeError(payload) from error


def is_number(value) -> bool:
    return type(value) in (int, float)


def to_text(value) -> str | None:
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    )


def build_typed_value(value, source_us: int, server_us: int, status: str = "") -> dict:
    type_names = {
        type(None): None,
        bool: "Boolean",
        str: "String",
        dict: "Object",
        list: "Array",
        float: "Double",
        int: "Long",
    }
    return {
        "value_type": (
            "Integer"
            if type(value) is int and -(2**31) <= value < 2**31
            else type_names[type(value)]
        ),
        "value_number": float(value) if is_number(value) else None,
        "value_text": None if is_number(value) else to_text(value),
        "text": to_text(value),
        "status": status,
        "source_us": source_us,
        "server_us": server_us,
    }


def decode_default_point(fields: dict, recv_time: int) -> dict:
    def parse_timestamp(name: str) -> int:
        if fields.get(name + "Ms") is not None:
            return from_millis(fields[name + "Ms"])
        return recv_time if fields.get(name) is None else from_iso(fields[name])

    return build_typed_value(
        fields.get("value"),
        parse_timestamp("sourceTime"),
        parse_timestamp("serverTime"),
        to_text(fields.get("statusCode")) or "",
    )


def get_at_path(value, path: str):
    for name, index in re.findall(r"([^.\[\]]+)|\[(\d+)\]", path):
        if name:
            value = value.get(name) if isinstance(value, dict) else None
        else:
            value = (
                value[int(index)]
                if isinstance(value, list) and int(index) < len(value)
                else None
            )
    return value


def decode_custom_point(fields: dict, recv_time: int, paths: dict) -> dict:
    time_path = paths["time_ms_path"] or paths["time_iso_path"]
    raw_time = get_at_path(fields, time_path) if time_path else None
    time_us = (
        from_millis(raw_time)
        if is_number(raw_time)
        else from_iso(raw_time) if isinstance(raw_time, str) else recv_time
    )
    return build_typed_value(
        get_at_path(fields, paths["value_path"] or "Value"), time_us, time_us
    )


def get_mqtt_drivers(drivers: list[dict]) -> dict[str, dict]:
    def get_encoding(driver: dict) -> str:
        json_encoding = "CustomJson" if driver["custom_json"] else "DefaultJson"
        return {"json": json_encoding, "sparkplugb": "SparkplugB"}.get(
            (driver["payload_format"] or "json").lower(), "Raw"
        )

    return {
        driver["system_name"]: {**driver, "encoding": get_encoding(driver)}
        for driver in drivers
        if driver["system_type"] == "Mqtt" and driver["enabled"] is not False
    }


def decode(message: dict, driver: dict) -> list[dict] | None:
    """Decode a message into points, or return None if it is malformed."""
    try:
        points_by_pos = dict(_decode_points(message, driver))
    except DecodeError:
        return None
    return [
        {**message, "pos": pos, "browse_path": levels(message["topic"]), **point}
        for pos, point in points_by_pos.items()
    ]


def _decode_points(message: dict, driver: dict):
    recv_time = message["recv_time"]
    if driver["encoding"] == "Raw":
        yield 0, build_typed_value(
            (message["payload"] or b"").decode(errors="replace"), recv_time, recv_time
        )
    elif driver["encoding"] == "SparkplugB":
        for pos, metric in enumerate(message["metrics"] or []):
            if metric and metric["metric_name"] is not None:
                time_us = (
                    recv_time
                    if metric["time_ms"] is None
                    else from_millis(metric["time_ms"])
                )
                path = [*levels(message["topic"]), metric["metric_name"]]
                yield pos, {
                    **build_typed_value(metric["value_text"], time_us, time_us),
                    "browse_path": path,
                }
    else:
        document = parse_json(message["payload"])
        paths = driver["custom_json"]
        for pos, item in enumerate(
            document if isinstance(document, list) else [document]
        ):
            if isinstance(item, dict):
                yield pos, (
                    decode_custom_point(item, recv_time, paths)
                    if paths
                    else decode_default_point(item, recv_time)
                )
        if not paths and not isinstance(document, dict | list):
            yield 0, build_typed_value(document, recv_time, recv_time)


def build_value_record(point: dict) -> dict:
    value = point["value_text"]
    if point["value_type"] in (
        "Byte",
        "Short",
        "Integer",
        "Long",
        "Float",
        "Double",
        "Boolean",
        "Object",
        "Array",
    ):
        try:
            value = parse_json(value)
        except DecodeError:
            value = point["value_text"]
    return {
        "value": value,
        "dataType": point["value_type"] or "",
        "statusCode": point["status_code"],
        "sourceTime": to_iso(point["source_time"]),
        "serverTime": to_iso(point["server_time"]),
        "sourceTimeMs": point["source_time"] // 1000,
        "serverTimeMs": point["server_time"] // 1000,
    }


def build_topic_record(point: dict) -> dict:
    field_names = (
        "topic_name",
        "topic_type",
        "system_type",
        "system_name",
        "topic_path",
        "topic_node",
        "data_format",
    )
    record = {
        re.sub("_(.)", lambda match: match[1].upper(), name): point[name]
        for name in field_names
    }
    return {
        **record,
        "browsePath": [item for item in point["browse_path"] if item is not None],
    }


def get_address(point: dict) -> str:
    return (
        "/".join(build_topic_record(point)["browsePath"])
        if point["topic_type"] == "Path"
        else point["topic_node"]
    )


def children(nodes: list[dict]) -> dict[tuple[str, str], dict[str, dict]]:
    """Map each (system, parent) to its children, keyed and sorted by ID, keeping each child's first reference type."""
    children_by_parent = defaultdict(dict)
    for node in sorted(nodes, key=lambda node: node["node_id"]):
        if node["node_class"] in ("Object", "Variable") and node["node_id"] not in (
            "i=84",
            "i=85",
            "i=86",
            "i=87",
        ):
            for reference in filter(None, node["parents"] or []):
                if reference["reference_type"] in (
                    "Organizes",
                    "HasComponent",
                    "HasProperty",
                ):
                    children_by_parent[
                        node["system_name"], reference["parent_id"]
                    ].setdefault(node["node_id"], {**node, **reference})
    return children_by_parent
