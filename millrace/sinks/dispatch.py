"""Run multiple loggers concurrently over the same points, each writing to its own folder."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from millrace.config import PUBLISHER_KINDS, SERVER_KIND, Logger
from millrace.execution import run_concurrently, summarize_error
from millrace.frames import create_small_dataframe
from millrace.operators.keyed import mark_deduplicated, mark_file_backed, deduplicate
from millrace.operators.routing import filter_subscribed_points, served_by, taken_by
from millrace.sinks import (
    cassandra,
    druid,
    graph,
    history,
    influx,
    iotdb,
    namespace,
    opensearch,
    own_tables,
    publishers,
)
from millrace.sinks.table import Table
from millrace.workspace import Folder, new_scratch_folder

log = logging.getLogger(__name__)

# A sink writes the points routed to a logger, which may include duplicates, and returns its main table. Writes must
# be idempotent.
Sink = Callable[[DataFrame, Logger, Folder], Table]

SINKS: dict[str, Sink] = {
    "Jdbc": history.write,
    "InfluxDB": influx.write,
    "IoTDB": iotdb.write,
    "Cassandra": cassandra.write,
    "OpenSearch": opensearch.write,
    "Imply": druid.write,
    "Neo4j": graph.write,
    "Kafka": publishers.write,
    "Mqtt": publishers.write,
    SERVER_KIND: namespace.write,
}

# Folder name of each sink's main table. For Jdbc loggers, it comes from the logger's configuration.
_MAIN_TABLES = {
    "InfluxDB": "points",
    "IoTDB": "records",
    "Cassandra": "rows",
    "OpenSearch": "documents",
    "Imply": "events",
    "Neo4j": "nodes",
    "Kafka": "outbox",
    "Mqtt": "outbox",
    SERVER_KIND: "variables",
}


@dataclass(frozen=True)
class LoggerResult:
    """The result of running one logger: the `table` it wrote, the reason it was `skipped`, or the `error` it raised."""

    logger: Logger
    table: Table | None = None
    skipped: str | None = None
    error: Exception | None = None


def logger_folder(output: Folder, logger: Logger) -> Folder:
    """Return the folder for a logger's tables. The id is escaped to prevent path traversal outside `output`."""
    return output / f"logger-{quote(logger.logger_id, safe='')}"


def get_sink(logger: Logger) -> Sink:
    """Return the custom SQL sink if the logger defines its own statements, otherwise the sink for its kind."""
    return own_tables.write if _has_custom_tables(logger) else SINKS[logger.logger_kind]


def get_output_table(
    output: Folder, logger: Logger
) -> Table | own_tables.CustomTables | None:
    """Return the main table a logger wrote under `output` in this or a previous run, or None if there is none."""
    if get_skip_reason(logger):
        return None
    if _has_custom_tables(logger):
        folder = logger_folder(output, logger)
        return own_tables.CustomTables(logger, folder) if folder.has("tables") else None
    table = Table(
        logger_folder(output, logger)
        / _MAIN_TABLES.get(logger.logger_kind, history.get_logger_folder_name(logger))
    )
    return table if table.version else None


def stage_points(points: DataFrame, loggers: Sequence[Logger]) -> DataFrame:
    """Stage deduplicated points once for all loggers, sorted by topic so each can skip irrelevant Parquet pages."""
    table = Table(new_scratch_folder(points.sparkSession))
    table.append(
        mark_deduplicated(
            deduplicate(filter_subscribed_points(points, loggers))
        ).sortWithinPartitions("topic_name")
    )
    return mark_file_backed(table.read())


def run_loggers(
    points: DataFrame,
    loggers: Sequence[Logger],
    output: Folder,
    sink: Sink | None = None,
) -> list[LoggerResult]:
    """Write each logger's points using its own sink, or `sink` if given. Failures are isolated per logger."""

    def run_logger(logger: Logger) -> LoggerResult:
        if reason := get_skip_reason(logger):
            log.warning("Skipping logger %r: %s.", logger.logger_id, reason)
            return LoggerResult(logger, skipped=reason)
        try:
            write = sink or get_sink(logger)
            filter_points = served_by if logger.logger_kind == SERVER_KIND else taken_by
            return LoggerResult(
                logger,
                table=write(
                    filter_points(points, [logger]),
                    logger,
                    logger_folder(output, logger),
                ),
            )
        except Exception as error:
            log.exception("Logger %r failed.", logger.logger_id)
            return LoggerResult(logger, error=error)

    return run_concurrently(
        points.sparkSession, *(partial(run_logger, logger) for logger in loggers)
    )


def raise_failures(results: Sequence[LoggerResult]) -> None:
    """Raise an ExceptionGroup with the errors of all failed loggers, if any."""
    if failures := [result for result in results if result.error]:
        logger_ids = ", ".join(result.logger.logger_id for result in failures)
        raise ExceptionGroup(
            f"Loggers failed: {logger_ids}", [result.error for result in failures]
        )


def build_status_report(
    spark: SparkSession, results: Sequence[LoggerResult]
) -> DataFrame:
    """Return each logger's `status` (written, skipped or failed) and the `reason` for any skip or failure."""

    def get_status(result: LoggerResult) -> tuple[str, str | None]:
        if result.error:
            return "failed", summarize_error(result.error)
        return ("skipped", result.skipped) if result.skipped else ("written", None)

    records = [(result.logger.logger_id, *get_status(result)) for result in results]
    return create_small_dataframe(
        spark, records, "logger_id string, status string, reason string"
    )


def get_skip_reason(logger: Logger) -> str | None:
    """Return the reason a logger cannot write as configured, or None if it can."""
    if logger.logger_kind not in SINKS:
        return f"unknown kind {logger.logger_kind!r}"
    if logger.logger_kind == "Jdbc" and not history.get_duplicate_rule(logger):
        return f"unknown database type {logger.database_type!r}"
    return (
        publishers.get_format_error(logger)
        if logger.logger_kind in PUBLISHER_KINDS
        else None
    )


def _has_custom_tables(logger: Logger) -> bool:
    return logger.logger_kind == "Jdbc" and bool(
        logger.create_statements and logger.insert_statement
    )
