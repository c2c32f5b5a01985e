"""Convert client writes, publishes and variable changes into device commands."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from millrace.config import Driver
from millrace.frames import extend, project, union_all
from millrace.functions import json_values as js
from millrace.functions.deep_json import at_any_depth
from millrace.functions.literals import is_in, switch, translate
from millrace.functions.paths import drop_last, last_or_empty, split_levels
from millrace.functions.points import ADDRESS, FULL_NAME
from millrace.functions.records import (
    SPARKPLUG_TYPES,
    json_value_columns,
    named_struct,
    read_value,
    sparkplug_message,
    value_members,
    value_record,
)
from millrace.functions.times import to_iso
from millrace.functions.values import parse_number
from millrace.operators.address_space import NODE_KEY, exclude_standard_folders
from millrace.operators.changes import filter_by_systems
from millrace.operators.ordered import Groups, running_sum
from millrace.operators.requests import filter_by_kind
from millrace.operators.temporal_joins import asof_join
from millrace.operators.topic_names import IS_DEVICE_TOPIC, parse_topic_names

# Bit width of the signed OPC UA integer types. Each has an unsigned counterpart prefixed with U.
_INTEGER_BITS = {"Int16": 16, "Int32": 32, "Integer": 32, "Int64": 64}


def explode_write_requests(requests: DataFrame, system_type: str) -> DataFrame:
    """Explode write requests into one row per `pos`, dropping rows with a null `node_id` or `text`."""
    explode_expr = "posexplode(arrays_zip(node_ids, node_values)) AS (pos, pair)"
    pairs = project(
        filter_by_kind(requests, "write", system_type),
        "request_id",
        "request_time",
        "system_name",
        explode_expr,
    )
    writes = project(
        pairs, "* EXCEPT (pair)", node_id="pair.node_ids", text="pair.node_values"
    )
    return writes.where("node_id IS NOT NULL AND text IS NOT NULL")


def build_opc_commands(writes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Cast each exploded write to its Variable's `data_type`. Rejected writes have a `reason` and no value."""
    variables = project(
        exclude_standard_folders(nodes).where("node_class = 'Variable'"),
        *NODE_KEY,
        "data_type",
        known="true",
    )
    first_byte = "nullif(conv(hex(substr(binary(text), 1, 1)), 16, 10), '')"
    number_exprs = {
        name: f"double({parse_number('text', name)})" for name in ("Float", "Double")
    }
    text_exprs = {
        "String": "text",
        "Boolean": "string(lower(text) NOT IN ('0', 'false'))",
        "Byte": first_byte,
        "SByte": first_byte,
    }
    for name, bits in _INTEGER_BITS.items():
        in_range = f"whole BETWEEN {-(2 ** (bits - 1))} AND {2 ** (bits - 1) - 1}"
        text_exprs[name] = f"IF({in_range}, string(whole), NULL)"
        text_exprs[f"U{name}"] = (
            f"IF({in_range}, string(IF(whole < 0, whole + {2**bits}, whole)), NULL)"
        )
    typed = extend(
        writes.join(variables, NODE_KEY, "left"),
        whole=r"try_cast(IF(text RLIKE r'\A[+-]?\d+\z', text, NULL) AS BIGINT)",
    )
    converted = extend(
        typed,
        value_number=switch("data_type", number_exprs),
        value_text=switch("data_type", text_exprs),
    )
    reason = f"""CASE WHEN known IS NULL THEN 'unknown variable'
        WHEN {is_in("data_type", [*number_exprs, *text_exprs])} IS NOT TRUE THEN 'unsupported data type'
        WHEN value_number IS NULL AND value_text IS NULL THEN 'text does not fit the data type' END"""
    return project(
        converted,
        *writes.columns,
        "data_type",
        "value_number",
        "value_text",
        reason=reason,
    )


def build_mqtt_commands(writes: DataFrame, drivers: Sequence[Driver]) -> DataFrame:
    """Encode exploded writes as MQTT messages whose values round-trip through their system's payload format."""
    points = extend(
        filter_by_systems(writes, drivers),
        encoding=translate(
            "system_name", {driver.system_name: driver.encoding for driver in drivers}
        ),
        levels=split_levels("node_id"),
        value_type="'String'",
        value_text="text",
        status_code="''",
        source_time="request_time",
        server_time="request_time",
    )
    payloads = {
        driver.system_name: _json_payload(driver)
        for driver in drivers
        if driver.encoding.endswith("Json")
    }
    return project(
        points,
        "request_id",
        "pos",
        "system_name",
        "encoding",
        out_topic=f"array_join(IF(encoding = 'SparkplugB', {drop_last('levels')}, levels), '/')",
        metric_name=f"IF(encoding = 'SparkplugB', {last_or_empty('levels')}, NULL)",
        raw_payload="IF(endswith(encoding, 'Json'), NULL, text)",
        json_payload=switch("system_name", payloads, "string(NULL)"),
    )


def classify_publishes(requests: DataFrame, *extra_columns: str) -> DataFrame:
    """Assign each publish request a `route`: `text` or `json` for device writes, `pass` for other topics, or `reject`.

    Rejected requests have a `reason`. `extra_columns` may include `request_time` and a JSON value's `value_type`.
    """
    publishes = project(
        filter_by_kind(requests, "publish"),
        "request_id",
        "request_time",
        topic="coalesce(topic, '')",
        payload="coalesce(payload, '')",
    )
    return at_any_depth(
        lambda df: _assign_routes(df, extra_columns), publishes, "reason"
    )


def _assign_routes(publishes: DataFrame, extra_columns: Sequence[str]) -> DataFrame:
    expects_json = f"{IS_DEVICE_TOPIC} AND data_format = 'Json'"
    parsed = extend(
        parse_topic_names(publishes, "topic"),
        document=f"IF({expects_json}, {js.parse('payload')}, NULL)",
    )
    with_members = extend(
        extend(parsed, root=js.root("document")), members=value_members("root")
    )
    validated = extend(
        extend(with_members, **read_value("members", "request_time")),
        reason=f"""CASE WHEN system_type = 'Sys' THEN 'system topic'
            WHEN {expects_json} AND NOT {js.is_valid("document")} THEN {js.parse_error_reason("payload")}
            WHEN {expects_json} AND {js.is_object("root")} IS NOT TRUE THEN 'not a JSON object'
            WHEN source_time IS NULL OR server_time IS NULL THEN 'unreadable time' END""",
    )
    routed = extend(
        validated,
        route="""CASE WHEN reason IS NOT NULL THEN 'reject' WHEN system_type = 'Unknown' THEN 'pass'
            WHEN data_format = 'Value' THEN 'text' ELSE 'json' END""",
        **json_value_columns(),
    )
    return project(
        routed,
        "request_id",
        "route",
        *extra_columns,
        system_type="IF(route IN ('text', 'json'), system_type, NULL)",
        system_name="IF(route IN ('text', 'json'), system_name, NULL)",
        destination="CASE WHEN route = 'reject' THEN NULL WHEN topic_type = 'Node' THEN topic_node ELSE topic_path END",
        value_text="CASE WHEN route = 'json' THEN value_text WHEN route != 'reject' THEN payload END",
        value_number="IF(route = 'json', value_number, NULL)",
        status="IF(route = 'json', status_code, NULL)",
        source_us="IF(route = 'json', unix_micros(source_time), NULL)",
        reason="reason",
    )


def build_sparkplug_metrics(
    requests: DataFrame, drivers: Sequence[Driver]
) -> DataFrame:
    """Convert each client write or publish for the given brokers to an `out_topic` and one typed `metric`.

    Only JSON publishes carry their own type; all other values are typed as String.
    """
    writes = explode_write_requests(requests, "Mqtt").withColumnRenamed(
        "text", "value_text"
    )
    routed = classify_publishes(requests, "request_time", "value_type").where(
        "system_type = 'Mqtt'"
    )
    request_columns = ("request_id", "request_time", "system_name")
    publishes = project(
        routed,
        *request_columns,
        "value_type",
        "value_number",
        "value_text",
        pos="0",
        node_id="destination",
    )
    commands = extend(
        filter_by_systems(union_all([writes, publishes]), drivers),
        levels=split_levels("node_id"),
    )
    metric = named_struct(
        metric_name=last_or_empty("levels"),
        metric_type=translate("value_type", SPARKPLUG_TYPES, "String"),
        value_number="value_number",
        value_text="IF(value_number IS NULL, coalesce(value_text, ''), NULL)",
    )
    return project(
        commands,
        *request_columns,
        "pos",
        out_topic=f"array_join({drop_last('levels')}, '/')",
        metric=metric,
    )


def build_sparkplug_commands(
    metrics: DataFrame, sent_counts: Mapping[str, int]
) -> DataFrame:
    """Wrap each Sparkplug metric in a `payload`, numbered per system in request order starting from `sent_counts`."""
    order_by = ["request_time", "request_id", "pos"]
    numbered = Groups(metrics, ["system_name"]).scan(
        metrics, order_by, nth=running_sum("1")
    )
    sequence_number = f"(nth - 1 + {switch('system_name', sent_counts, '0')})"
    payload = sparkplug_message(
        "system_name", sequence_number, "request_time", "array(metric)"
    )
    return project(
        numbered, "request_id", "pos", "system_name", "out_topic", payload=payload
    )


def get_write_backs(requests: DataFrame, served: DataFrame) -> DataFrame:
    """Return changes to served variables to write back to their source, using the address of the hub's last update.

    The hub's own updates also appear as changes. They are identified by server time and dropped to prevent an
    infinite feedback loop.
    """
    changes = project(
        filter_by_kind(requests, "changed"),
        "request_id",
        "request_time",
        "payload",
        "server_time",
        full_name="topic",
    )
    source_columns = ["system_type", "system_name", "topic_node"]
    updates = project(
        served,
        "seq",
        "recv_time",
        "server_time",
        *source_columns,
        address=ADDRESS,
        full_name=FULL_NAME,
    )
    matched = asof_join(changes, updates, ["full_name"], "request_time")
    return project(
        matched.where(
            "current IS NOT NULL AND NOT server_time <=> current.server_time"
        ),
        "request_id",
        *(f"current.{name}" for name in (*source_columns, "address")),
        value_text="payload",
        server_us="unix_micros(coalesce(server_time, request_time))",
    )


def _json_payload(driver: Driver) -> str:
    paths = driver.custom_json
    if paths is None:
        return value_record()
    time_exprs = {
        paths.time_iso_path: to_iso("request_time"),
        paths.time_ms_path: "unix_millis(request_time)",
    }
    time_fields = {
        path: expr
        for path, expr in time_exprs.items()
        if path not in (None, paths.value_path)
    }
    return js.build({**time_fields, paths.value_path: "text"})
