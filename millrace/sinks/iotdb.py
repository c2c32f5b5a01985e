"""IoTDB sink: typed records under dot-separated device paths. Last write wins per device and millisecond."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.config import Logger
from millrace.frames import extend, project
from millrace.functions.literals import literal, is_in, translate
from millrace.functions.points import ADDRESS_ITEMS, NODEID
from millrace.functions.times import from_iso, to_iso, utc_month
from millrace.functions.values import parse_number
from millrace.operators.keyed import arrival_key, last_per_key
from millrace.operators.requests import HistoryCalls
from millrace.operators.temporal_joins import range_join
from millrace.operators.topic_names import IS_DEVICE_TOPIC
from millrace.sinks.table import Table
from millrace.workspace import Folder

KEY_COLUMNS = ("device", "time_ms")
DEFAULT_DATABASE = "root.gateway"

# Maps each supported value type to its IoTDB data type.
DATA_TYPES = {
    "Boolean": "BOOLEAN",
    "Byte": "INT32",
    "Short": "INT32",
    "Integer": "INT32",
    "Long": "INT64",
    "Date": "INT64",
    "Float": "FLOAT",
    "Double": "DOUBLE",
    "String": "TEXT",
    "UUID": "TEXT",
    "Object": "TEXT",
    "Bytes": "TEXT",
}

# Characters that are not allowed in a device path segment.
_RESERVED_CHARS = "/;:.-= "


def build_records(points: DataFrame, logger: Logger) -> DataFrame:
    """Build one record per device and millisecond, dropping NaN values, unparseable dates and unsupported types."""
    segments_sql = f"""IF(system_type = 'Plc', array('node', {_sanitize_name_sql("topic_node")}),
        transform({ADDRESS_ITEMS}, item -> {_sanitize_name_sql("item")}))"""
    value_sql = f"""CASE WHEN value_type = 'Date' THEN string(unix_millis({from_iso("value_text")}))
        WHEN value_type IN ('Float', 'Double') AND contains(value_text, 'NaN')
            AND isnan({parse_number("value_text")}) THEN NULL
        ELSE value_text END"""
    typed_df = project(
        points.where(f"{IS_DEVICE_TOPIC} AND {is_in('value_type', DATA_TYPES)}"),
        *arrival_key(points),
        "server_time",
        device=f"concat_ws('.', {_database(logger)}, system_name, {segments_sql})",
        time_ms="unix_millis(source_time)",
        data_type=translate("value_type", DATA_TYPES),
        value_text=value_sql,
        status="status_code",
    )
    return project(
        last_per_key(typed_df.where("value_text IS NOT NULL"), KEY_COLUMNS),
        *arrival_key(points),
        *KEY_COLUMNS,
        "data_type",
        "value_text",
        "status",
        server_iso=to_iso("server_time"),
        source_month=utc_month("timestamp_millis(time_ms)"),
    )


def write(points: DataFrame, logger: Logger, folder: Folder) -> Table:
    """Upsert points into the logger's table, and record each series with an unsupported value type."""
    table = Table(folder / "records", KEY_COLUMNS, "source_month", "time_ms")
    table.keep_last(build_records(points, logger))
    rejected_df = points.where(
        f"{IS_DEVICE_TOPIC} AND {is_in('value_type', DATA_TYPES)} IS NOT TRUE"
    )
    unhandled_df = project(
        rejected_df, "system_name", nodeid=NODEID, value_type="coalesce(value_type, '')"
    ).distinct()
    Table(folder / "unhandled_types", unhandled_df.columns).insert_missing(unhandled_df)
    return table


def answer_history(
    requests: HistoryCalls, records_df: DataFrame, logger: Logger
) -> DataFrame:
    """Return the records in each request's time window whose device matches `<database>.<system>.<segments>.<node>`."""
    # Join on the first path segment after the database and the last segment, then filter on the segments in between.
    position_sql = f"size(split({_database(logger)}, '[.]')) + 1"
    prefixed_df = extend(
        requests.windows, prefix=f"concat({_database(logger)}, '.', system_name, '.')"
    )
    top_sql = f"split_part(prefix, '.', {position_sql})"
    requests_df = project(
        prefixed_df,
        *HistoryCalls.WINDOW,
        "prefix",
        top=top_sql,
        leaf=_sanitize_name_sql("node"),
    )
    database = _database(logger)
    filtered_df = requests.narrow(
        records_df,
        "time_ms",
        lambda system: f"startswith(device, {database} || '.' || {system})",
    )
    keyed_df = extend(
        filtered_df,
        top=f"split_part(device, '.', {position_sql})",
        leaf="substring_index(device, '.', -1)",
    )
    joined_df = range_join(keyed_df, requests_df, ["top", "leaf"], "time_ms")
    matched_df = joined_df.where(
        "startswith(device, prefix) AND length(device) > length(prefix) + length(leaf)"
    )
    return project(
        matched_df, "request_id", *KEY_COLUMNS, "value_text", "status", "server_iso"
    )


def _database(logger: Logger) -> str:
    return literal(
        DEFAULT_DATABASE if logger.destination is None else logger.destination
    )


def _sanitize_name_sql(expr: str) -> str:
    return (
        f"translate({expr}, {literal(_RESERVED_CHARS)}, '{'_' * len(_RESERVED_CHARS)}')"
    )
