"""Outbox tables for Kafka and MQTT loggers: one `topic`, `key` and `payload` record per point or block of points."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.config import Logger
from millrace.frames import extend, project, aggregate_by
from millrace.functions.literals import literal
from millrace.functions.paths import drop_last
from millrace.functions.points import ADDRESS, ADDRESS_ITEMS
from millrace.functions.records import (
    point_record,
    simple_record,
    sparkplug_message,
    sparkplug_metric,
)
from millrace.operators.keyed import (
    arrival_key,
    mark_file_backed,
    deduplicate_and_number,
    deduplicate,
    materialize_and_measure,
)
from millrace.operators.routing import with_unified_topic
from millrace.sinks.table import Table
from millrace.sources.sparkplug import wire_payload_sql
from millrace.workspace import Folder

DEFAULT_KAFKA_TOPIC = "Gateway"

# SQL expression that encodes a single point in each message format.
_PAYLOAD_SQL_BY_FORMAT = {
    "Raw": "value_text",
    "Json": point_record(),
    "JsonSimple": simple_record(),
    "SparkplugB": sparkplug_metric(),
}


def get_format_error(logger: Logger) -> str | None:
    """Return an error message if the logger's message format settings are invalid, otherwise None."""
    if logger.format is None:
        return f"unknown message format {logger.message_format!r}"
    if logger.format == "Raw" and logger.bulk_messages:
        return "raw values cannot be sent in bulk"
    return None


def single_messages(
    points: DataFrame, logger: Logger, already_sent: int = 0
) -> DataFrame:
    """Build one message per point, with its `address`, value, status and source time as audit columns.

    Sparkplug messages are structs with sequence numbers starting at `already_sent`. They are addressed to the point's
    `folder`, because the last path segment becomes the metric name.
    """
    arrival_cols = arrival_key(points)
    messages_df = deduplicate(points)
    payload_sql = _PAYLOAD_SQL_BY_FORMAT[logger.format]
    extra_cols = {}
    if logger.format == "SparkplugB":
        messages_df = extend(
            deduplicate_and_number(points),
            metric=payload_sql,
            browse_path=drop_last(ADDRESS_ITEMS),
        )
        metrics_sql = "IF(metric IS NULL, array(), array(metric))"
        payload_sql = sparkplug_message(
            literal(logger.logger_id),
            f"(number + {already_sent})",
            "recv_time",
            metrics_sql,
        )
        extra_cols = {"folder": "array_join(browse_path, '/')"}
    if logger.logger_kind == "Kafka":
        key_sql = ADDRESS if logger.key_name is None else literal(logger.key_name)
        # Unlike hash partitioning, range partitioning spreads a hot key across files that stay ordered by file name.
        routed_df = extend(
            messages_df, out_topic=_base_topic_sql(logger), key=key_sql
        ).repartitionByRange("key", *arrival_cols)
        routed_df = routed_df.sortWithinPartitions("key", *arrival_cols)
    else:
        routed_df = extend(with_unified_topic(messages_df, logger), key=literal(None))
    return project(
        routed_df,
        *arrival_cols,
        topic="out_topic",
        key="key",
        payload=payload_sql,
        address=ADDRESS,
        value_text="value_text",
        status="status_code",
        source_ms="unix_millis(source_time)",
        **extra_cols,
    )


def bulk_messages(
    points: DataFrame, logger: Logger, already_sent: int = 0
) -> DataFrame:
    """Build one null-keyed message per `block_size` points in arrival order. `members` lists their arrival keys."""
    encoded_df = project(
        deduplicate_and_number(points),
        "seq",
        "recv_time",
        block_no=f"number DIV {logger.block_size} + {already_sent}",
        item=f"struct(struct({', '.join(arrival_key(points))}) AS member, {_PAYLOAD_SQL_BY_FORMAT[logger.format]} AS encoded)",
    )
    blocks_df = aggregate_by(
        encoded_df,
        ["block_no"],
        points="count(*)",
        first_seq="min(seq)",
        last_seq="max(seq)",
        completed="max(recv_time)",
        items="sort_array(collect_list(item))",
    )
    if logger.format == "SparkplugB":
        payload_sql = sparkplug_message(
            literal(logger.logger_id),
            "block_no",
            "completed",
            "array_compact(items.encoded)",
        )
    else:
        payload_sql = "concat('[', array_join(items.encoded, ','), ']')"
    return project(
        blocks_df,
        "* EXCEPT (completed, items)",
        topic=_base_topic_sql(logger),
        key=literal(None),
        payload=payload_sql,
        members="items.member",
    )


def write(
    points: DataFrame, logger: Logger, folder: Folder, full_blocks_only: bool = False
) -> Table:
    """Append messages for points not yet in the logger's outbox, continuing from the last sequence number.

    With `full_blocks_only`, a bulk logger defers the points in a partial final block to a later call. Sparkplug
    messages include the serialized bytes in `wire` alongside the `payload` struct.
    """
    if error := get_format_error(logger):
        raise ValueError(f"Logger {logger.logger_id!r}: {error}.")
    outbox = Table(folder / "outbox", arrival_key(points))
    already_sent = 0
    if outbox.version:
        points, stats = materialize_and_measure(
            get_unsent_points(points, logger, outbox), points="count(*)"
        )
        if not stats["points"]:
            return outbox
        if logger.bulk_messages or logger.format == "SparkplugB":
            already_sent = outbox.read().count()
    messages_df = (bulk_messages if logger.bulk_messages else single_messages)(
        points, logger, already_sent
    )
    if logger.bulk_messages and full_blocks_only:
        messages_df = messages_df.where(f"points = {logger.block_size}")
    outbox.append(
        extend(messages_df, wire=wire_payload_sql("payload"))
        if logger.format == "SparkplugB"
        else messages_df
    )
    return outbox


def write_with_lines(points: DataFrame, logger: Logger, folder: Folder) -> Table:
    """Call `write` for a JSON-format logger, then export the new payloads as newline-delimited JSON."""
    outbox = write(points, logger, folder)
    outbox.export_lines(folder / "payloads", "payload")
    return outbox


def get_unsent_points(points: DataFrame, logger: Logger, outbox: Table) -> DataFrame:
    """Return the points not included in any message in the logger's outbox."""
    if not logger.bulk_messages:
        return outbox.missing(points)
    (min_seq,) = points.selectExpr("coalesce(min(seq), 0)").first()
    sent_df = (
        outbox.read().where(f"last_seq >= {min_seq}").selectExpr("inline(members)")
    )
    return (
        points
        if sent_df.isEmpty()
        else mark_file_backed(points.join(sent_df, sent_df.columns, "left_anti"), False)
    )


def _base_topic_sql(logger: Logger) -> str:
    if logger.destination is not None:
        return literal(logger.destination)
    return literal(DEFAULT_KAFKA_TOPIC if logger.logger_kind == "Kafka" else "")
