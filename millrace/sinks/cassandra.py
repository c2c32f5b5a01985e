"""Cassandra sink: wide-column rows keyed by system, address and millisecond, with last-write-wins semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.config import Logger
from millrace.frames import project
from millrace.functions.points import ADDRESS, NODEID
from millrace.functions.times import utc_month
from millrace.functions.values import finite_or_null, parse_number
from millrace.operators.keyed import arrival_key, last_per_key
from millrace.sinks.table import Table
from millrace.workspace import Folder

KEY = ("sys", "address", "source_ms")


def to_wide_rows(points: DataFrame) -> DataFrame:
    """Return the latest row per key, with the value as text and, if it is a finite number, also in numeric form."""
    keyed_df = project(
        points,
        *arrival_key(points),
        "value_text",
        "status_code",
        sys="system_name",
        address=ADDRESS,
        source_ms="unix_millis(source_time)",
        nodeid=NODEID,
        server_ms="unix_millis(server_time)",
    )
    return project(
        last_per_key(keyed_df, KEY),
        *arrival_key(points),
        *KEY,
        "nodeid",
        "server_ms",
        numericvalue=finite_or_null(parse_number("value_text")),
        stringvalue="value_text",
        status="status_code",
        source_month=utc_month("timestamp_millis(source_ms)"),
    )


def write(points: DataFrame, logger: Logger, folder: Folder) -> Table:
    """Upsert points into the logger's table."""
    table = Table(folder / "rows", KEY, "source_month", "source_ms")
    table.keep_last(to_wide_rows(points))
    return table
