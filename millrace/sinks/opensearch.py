"""OpenSearch sink: converts points to documents for monthly indexes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from millrace.config import Logger
from millrace.frames import project
from millrace.functions.literals import literal
from millrace.functions.points import ADDRESS
from millrace.functions.records import json_object, named_struct
from millrace.functions.times import timestamp_literal, utc_month
from millrace.functions.values import finite_or_null, parse_number
from millrace.operators.keyed import arrival_key, deduplicate
from millrace.sinks.table import Table
from millrace.workspace import Folder

DEFAULT_INDEX = "gateway"

DOCUMENT_JSON = json_object(
    topicName="topic_name",
    systemType="system_type",
    systemName="system_name",
    topicType="topic_type",
    topicPath="topic_path",
    topicNode="topic_node",
    browsePath="address",
    valueAsString="value_text",
    valueAsNumber="value_number",
    statusCode="status",
    sourceTime="source_ms",
    serverTime="server_ms",
)


def documents(
    points: DataFrame, logger: Logger, batch_time: datetime | None = None
) -> DataFrame:
    """Build one document per point for the index `<destination>-yyyy-MM`, dated by `batch_time` or else arrival time.

    Numeric index fields only accept finite numbers; other values are searchable as text.
    """
    prefix_sql = literal(
        DEFAULT_INDEX if logger.destination is None else logger.destination
    )
    month_sql = utc_month(timestamp_literal(batch_time) if batch_time else "recv_time")
    return project(
        deduplicate(points),
        *arrival_key(points),
        f"concat({prefix_sql}, '-', left(string({month_sql}), 7)) AS index_name",
        "topic_name",
        "system_type",
        "system_name",
        "topic_type",
        "topic_path",
        "topic_node",
        address=ADDRESS,
        value_text="value_text",
        value_number=finite_or_null(parse_number("value_text")),
        status="status_code",
        source_ms="unix_millis(source_time)",
        server_ms="unix_millis(server_time)",
    )


def write(
    points: DataFrame,
    logger: Logger,
    folder: Folder,
    batch_time: datetime | None = None,
) -> Table:
    """Insert new documents into the logger's table, and export them as idempotent bulk requests."""
    table = Table(folder / "documents", arrival_key(points))
    table.insert_missing(documents(points, logger, batch_time))
    document_id_sql = (
        f"concat_ws('-', {', '.join(f'string({name})' for name in table.key)})"
    )
    action_sql = json_object(
        index=named_struct(_index="index_name", _id=document_id_sql)
    )
    table.export_lines(folder / "bulk", rf"concat({action_sql}, '\n', {DOCUMENT_JSON})")
    return table
