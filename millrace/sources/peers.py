"""Parse the nested JSON point records published by peer hubs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.frames import extend, project
from millrace.functions import json_values as js
from millrace.functions.literals import is_in
from millrace.functions.records import read_value, value_members

SYSTEM_TYPES = ("Unknown", "Sys", "Opc", "Plc", "Mqtt")
TOPIC_TYPES = ("Unknown", "Node", "Path")
DATA_FORMATS = ("Json", "Value")

# Maps point columns to fields of a record's topic object. Missing fields default to an empty string.
_STRING_FIELDS = {
    "topic_name": "topicName",
    "system_type": "systemType",
    "system_name": "systemName",
    "topic_type": "topicType",
    "topic_path": "topicPath",
    "topic_node": "topicNode",
}


def read_point_records(messages: DataFrame) -> DataFrame:
    """Explode messages into one row per record, with the point columns, its index `pos`, and a `problem` if invalid.

    An invalid record does not affect the others. A message that is not valid JSON yields one row with `problem` set.
    """
    parsed_df = project(
        messages,
        "seq",
        "recv_time",
        "payload",
        document=js.parse("try_validate_utf8(string(payload))"),
    )
    parse_error = f"IF({js.is_valid('document')}, NULL, {js.parse_error_reason('string(payload)')})"
    root_df = project(
        parsed_df, "seq", "recv_time", unparsed=parse_error, root=js.root("document")
    )
    exploded_df = project(
        root_df, "* EXCEPT (root)", f"posexplode({js.as_array('root')}) AS (pos, item)"
    )
    records_df = extend(
        exploded_df,
        record=js.members("item", t1="Topic", t2="topic", v1="Value", v2="value"),
    )
    topic_value_df = extend(
        records_df,
        topic="coalesce(record.t1, record.t2)",
        value="coalesce(record.v1, record.v2)",
    )
    fields_df = extend(
        topic_value_df,
        t=js.members(
            "topic",
            **_STRING_FIELDS,
            data_format="dataFormat",
            browse_path="browsePath",
        ),
        v=value_members("value"),
    )
    path_items = f"transform(array_compact({js.elements('t.browse_path')}), level -> {js.text_of('level')})"
    columns = {
        **{name: f"coalesce({js.text_of(f't.{name}')}, '')" for name in _STRING_FIELDS},
        "data_format": f"coalesce({js.text_of('t.data_format')}, 'Value')",
        "browse_path": f"coalesce({path_items}, array())",
        **read_value("v", "recv_time"),
    }
    error_expr = f"""CASE WHEN unparsed IS NOT NULL THEN unparsed
        WHEN ({js.is_object("topic")} AND {js.is_object("value")}) IS NOT TRUE THEN 'no topic or value object'
        WHEN NOT {is_in("system_type", SYSTEM_TYPES)} THEN 'unknown system type'
        WHEN NOT {is_in("topic_type", TOPIC_TYPES)} THEN 'unknown topic type'
        WHEN NOT {is_in("data_format", DATA_FORMATS)} THEN 'unknown data format'
        WHEN NOT {js.is_array("t.browse_path")} THEN 'browse path is no list'
        WHEN source_time IS NULL OR server_time IS NULL THEN 'unreadable time' END"""
    return project(
        extend(fields_df, **columns),
        "seq",
        "pos",
        "recv_time",
        *columns,
        problem=error_expr,
    )
