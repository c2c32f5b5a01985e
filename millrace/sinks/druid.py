"""Sink for analytics stores such as Druid: one flat JSON event per point, with no rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.config import Logger
from millrace.frames import project
from millrace.functions.points import ADDRESS
from millrace.functions.records import json_object
from millrace.functions.values import parse_number
from millrace.operators.keyed import arrival_key, deduplicate
from millrace.sinks.table import Table
from millrace.workspace import Folder

EVENT_JSON = json_object(
    system="system_name",
    address="address",
    status="status",
    time="time_ms",
    value="value_number",
    text="value_text",
)


def events(points: DataFrame) -> DataFrame:
    """Return one event per deduplicated point, with its value as text and, if parseable, as a number."""
    events_df = project(
        points,
        *arrival_key(points),
        "system_name",
        address=ADDRESS,
        status="status_code",
        time_ms="unix_millis(source_time)",
        value_number=parse_number("value_text"),
        value_text="value_text",
    )
    return deduplicate(events_df)


def write(points: DataFrame, logger: Logger, folder: Folder) -> Table:
    """Insert new events into the logger's table and export them as JSON Lines."""
    table = Table(folder / "events", arrival_key(points))
    table.insert_missing(events(points))
    table.export_lines(folder / "json", EVENT_JSON)
    return table
