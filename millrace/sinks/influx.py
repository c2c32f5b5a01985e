"""InfluxDB sink: each point has three tags, a millisecond timestamp, and a numeric or text field. Last write wins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.config import Logger
from millrace.frames import extend, project
from millrace.functions.literals import literal
from millrace.functions.points import ADDRESS
from millrace.functions.times import utc_month
from millrace.functions.values import is_finite, parse_number
from millrace.operators.keyed import arrival_key, last_per_key
from millrace.operators.requests import HistoryCalls
from millrace.operators.temporal_joins import range_join
from millrace.sinks.table import Table
from millrace.workspace import Folder

KEY_COLUMNS = ("measurement", "tag", "address", "status", "time_ms")


def build_measurements(points: DataFrame, logger: Logger) -> DataFrame:
    """Build one row per series and millisecond. The measurement is the destination, defaulting to the system name."""
    tagged_df = project(
        points,
        *arrival_key(points),
        "value_text",
        measurement=(
            literal(logger.destination) if logger.destination else "system_name"
        ),
        tag=ADDRESS,
        address="topic_node",
        status="status_code",
        time_ms="unix_millis(source_time)",
    )
    parsed_df = extend(
        last_per_key(tagged_df, KEY_COLUMNS), field_value=parse_number("value_text")
    )
    return project(
        parsed_df,
        *arrival_key(points),
        *KEY_COLUMNS,
        "field_value",
        field_text="IF(field_value IS NULL, value_text, NULL)",
        source_month=utc_month("timestamp_millis(time_ms)"),
    )


def line_protocol_sql() -> str:
    """Return a SQL expression that serializes a row to line protocol with millisecond precision.

    The protocol supports neither empty tags nor non-finite numbers, so the former are omitted and the latter sent as text.
    """
    tag_exprs = [
        f"'{name}=' || nullif({_escape_sql(name, ', =')}, '')"
        for name in ("address", "status", "tag")
    ]
    series_sql = (
        f"concat_ws(',', {_escape_sql('measurement', ', ')}, {', '.join(tag_exprs)})"
    )
    text_sql = _escape_sql("coalesce(field_text, string(field_value))", '"')
    field_sql = f"""IF({is_finite("field_value")}, 'value=' || string(field_value), 'text="' || {text_sql} || '"')"""
    return f"concat_ws(' ', {series_sql}, {field_sql}, string(time_ms))"


def write(points: DataFrame, logger: Logger, folder: Folder) -> Table:
    """Upsert points into the logger's table, and export new and changed rows as line protocol."""
    table = Table(folder / "points", KEY_COLUMNS, "source_month", "time_ms")
    table.keep_last(build_measurements(points, logger))
    table.export_lines(folder / "line_protocol", line_protocol_sql())
    return table


def query_history(requests: HistoryCalls, measurements_df: DataFrame) -> DataFrame:
    """Return the stored rows in each request's time window, matching system to measurement and node to address."""
    requests_df = project(
        requests.windows,
        *HistoryCalls.WINDOW,
        measurement="system_name",
        address="node",
    )
    filtered_df = requests.narrow(
        measurements_df, "time_ms", lambda system: f"measurement = {system}"
    )
    matched_df = range_join(
        filtered_df, requests_df, ["measurement", "address"], "time_ms"
    )
    return project(
        matched_df,
        "request_id",
        "tag",
        "status",
        "time_ms",
        "field_value AS value_number",
        value_text="field_text",
    )


def _escape_sql(expr: str, special_chars: str) -> str:
    for char, escaped in {
        "\\": "\\\\",
        "\n": "\\n",
        "\r": "\\r",
        **{c: "\\" + c for c in special_chars},
    }.items():
        expr = f"replace({expr}, {literal(char)}, {literal(escaped)})"
    return expr
