"""Parse topic names such as `opc/press/path/Objects/Line/#`, which identify a system and the data to subscribe to."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.frames import extend, project
from millrace.functions.literals import literal

_FORMAT_PATTERN = "(?::(?:json|pretty|value))?"

# Topic name prefix for each system type, matched case-insensitively.
_TOPIC_PATTERNS = {
    "Opc": rf"opc/\w+/(?:node{_FORMAT_PATTERN}|path{_FORMAT_PATTERN}/[^/]*)/",
    "Plc": rf"plc/\w+/node{_FORMAT_PATTERN}/",
    "Mqtt": rf"mqtt/\w+/path{_FORMAT_PATTERN}/",
    "Sys": r"\$sys/",
}

IS_DEVICE_TOPIC = "(system_type IN ('Opc', 'Plc', 'Mqtt'))"


def system_type_of(name: str) -> str:
    """Return a SQL expression for the system type of a topic name: Opc, Plc, Mqtt, Sys or Unknown."""
    branches = " ".join(
        f"WHEN {name} RLIKE {literal('(?i)^' + pattern)} THEN '{system_type}'"
        for system_type, pattern in _TOPIC_PATTERNS.items()
    )
    return f"CASE {branches} ELSE 'Unknown' END"


def parse_topic_names(df: DataFrame, name: str = "topic_name") -> DataFrame:
    """Parse the topic name column `name` into its components.

    Adds `system_type`, `system_name`, `topic_type`, `topic_path`, `topic_node` and `data_format`. Missing components
    are empty strings. Sys and Unknown topics use the full name as the path.
    """
    with_system_type = extend(df, system_type=system_type_of(name))
    with_parts = extend(
        with_system_type,
        _parts=f"IF({IS_DEVICE_TOPIC}, split({name}, '/', 4), array('', '', '', {name}))",
    )
    is_node_topic = "startswith(lower(_parts[2]), 'node')"
    parsed = extend(
        with_parts,
        system_name="_parts[1]",
        topic_type=f"CASE WHEN system_type = 'Unknown' THEN 'Unknown' WHEN {is_node_topic} THEN 'Node' ELSE 'Path' END",
        topic_path=f"IF({is_node_topic}, '', _parts[3])",
        topic_node=f"""CASE WHEN NOT {is_node_topic} THEN ''
            WHEN system_type = 'Opc' THEN regexp_replace(_parts[3], '^([0-9]+)/', 'ns=$1;s=')
            ELSE _parts[3] END""",
        data_format="IF(endswith(lower(_parts[2]), ':value'), 'Value', 'Json')",
    )
    return project(parsed, "* EXCEPT (_parts)")
