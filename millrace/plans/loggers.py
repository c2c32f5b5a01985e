"""Jobs that run the configured loggers over the captured points."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.config import PUBLISHER_KINDS, Logger
from millrace.frames import create_small_dataframe, project
from millrace.operators.keyed import mark_file_backed
from millrace.operators.routing import taken_by
from millrace.plans.job import Job, columns
from millrace.sinks import graph, opensearch, publishers
from millrace.sinks.dispatch import stage_points

_STORED_COLUMNS = columns("* EXCEPT (seq, source_month)")

# Maps each output column of `json_simple_records` to its payload field and type.
_SIMPLE_MEMBERS = {
    "node_id": "nodeId string",
    "system_name": "systemName string",
    "topic_name": "topicName string",
    "address": "browsePath string",
    "source_iso": "sourceTime string",
    "server_iso": "serverTime string",
    "source_ms": "sourceTimeMs bigint",
    "server_ms": "serverTimeMs bigint",
    "value_text": "valueAsString string",
    "value_number": "valueAsDouble double",
    "status": "statusCode string",
}


def run_configured_loggers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: str | None = None,
    fail_on_error: bool = False,
) -> DataFrame:
    """Run every enabled logger with its own output, and account for each point it received.

    `config` is a folder of configuration tables or a YAML or JSON file, and defaults to `data_dir`. A failed or skipped
    logger does not affect the others; the `logger_status` table records each result. With `fail_on_error`, failures
    are raised after all loggers have finished and that table has been written.
    """
    job = Job(spark, data_dir, output_dir, config)
    loggers = job.config.enabled_loggers()
    return job.log_everywhere(
        stage_points(mark_file_backed(job.read("data_points")), loggers),
        loggers,
        fail_on_error,
    )


def influx_logger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: str | None = None,
) -> DataFrame:
    """Update each InfluxDB logger's measurements table and export it as line protocol."""
    job = Job(spark, data_dir, output_dir, config)
    return job.log(job.read("data_points"), ["InfluxDB"], _STORED_COLUMNS)


def iotdb_logger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: str | None = None,
) -> DataFrame:
    """Update each IoTDB logger's table of typed records and report series with unsupported types."""
    job = Job(spark, data_dir, output_dir, config)
    return job.log(job.read("data_points"), ["IoTDB"], _STORED_COLUMNS)


def cassandra_logger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: str | None = None,
) -> DataFrame:
    """Upsert points into each Cassandra logger's table, keyed by system, address and millisecond."""
    job = Job(spark, data_dir, output_dir, config)
    return job.log(job.read("data_points"), ["Cassandra"], _STORED_COLUMNS)


def druid_event_logger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: str | None = None,
) -> DataFrame:
    """Write each Imply logger's points as flat JSON events, one per line."""
    job = Job(spark, data_dir, output_dir, config)
    return job.log(job.read("data_points"), ["Imply"], columns("*"))


def search_index_logger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: str | None = None,
    batch_time: datetime | None = None,
) -> DataFrame:
    """Write each OpenSearch logger's points as documents in monthly indexes, and export them as bulk requests.

    The index month comes from `batch_time` (the write time) if given, otherwise from each point's arrival time.
    """
    job = Job(spark, data_dir, output_dir, config)
    sink = partial(opensearch.write, batch_time=batch_time)
    return job.log(job.read("data_points"), ["OpenSearch"], columns("*"), sink=sink)


def graph_latest_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: str | None = None,
) -> DataFrame:
    """Store the latest value of every OPC UA and MQTT node for each graph logger."""

    def select_output(nodes: DataFrame, logger: Logger) -> DataFrame:
        return nodes.where("seq IS NOT NULL").select(
            *graph.VALUE_KEY, *graph.VALUE_COLUMNS
        )

    job = Job(spark, data_dir, output_dir, config)
    return job.log(
        job.read("data_points"), ["Neo4j"], select_output, sink=graph.write_values
    )


def graph_topic_tree(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: str | None = None,
) -> DataFrame:
    """Merge the MQTT topics routed to graph loggers into one tree of folders and values, and return its edges."""
    job = Job(spark, data_dir, output_dir, config)
    points = taken_by(job.read("data_points"), job.config.enabled_loggers("Neo4j"))
    return graph.write_topic_tree(points, job.output).edges.read()


def kafka_logger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: str | None = None,
) -> DataFrame:
    """Write a keyed record per point for the Kafka loggers that send plain text or nested JSON."""

    def select_output(outbox: DataFrame, logger: Logger) -> DataFrame:
        payload_columns = {
            "raw_payload": "string(NULL)",
            "json_payload": "string(NULL)",
        }
        payload_columns[f"{logger.format.lower()}_payload"] = "payload"
        return project(
            outbox, "seq", kafka_topic="topic", record_key="key", **payload_columns
        )

    job = Job(spark, data_dir, output_dir, config)
    return job.log(
        job.read("data_points"),
        ["Kafka"],
        select_output,
        formats=["Raw", "Json"],
        bulk=False,
    )


def json_simple_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: str | None = None,
) -> DataFrame:
    """Write a flat JSON record per point for JsonSimple loggers, and return each payload with its parsed fields."""
    parsed_payload = f"from_json(payload, '{', '.join(_SIMPLE_MEMBERS.values())}')"
    select_output = columns(
        "seq",
        f"inline(array({parsed_payload})) AS ({', '.join(_SIMPLE_MEMBERS)})",
        "payload",
    )
    job = Job(spark, data_dir, output_dir, config)
    points = job.read("data_points")
    return job.log(
        points,
        PUBLISHER_KINDS,
        select_output,
        formats=["JsonSimple"],
        bulk=False,
        sink=publishers.write_with_lines,
    )


def bulk_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: str | None = None,
) -> DataFrame:
    """Batch each bulk logger's points into one message per block, and report loggers whose format cannot be batched."""

    def select_output(outbox: DataFrame, logger: Logger) -> DataFrame:
        seq_expr = (
            "payload.message_seq" if logger.format == "SparkplugB" else "int(NULL)"
        )
        return project(
            outbox,
            "block_no",
            "topic AS out_topic",
            "points",
            "first_seq",
            "last_seq",
            message_seq=seq_expr,
        )

    job = Job(spark, data_dir, output_dir, config)
    format_errors = [
        (logger.logger_id, error)
        for logger in job.config.enabled_loggers(*PUBLISHER_KINDS, bulk=True)
        if (error := publishers.get_format_error(logger))
    ]
    job.report(
        "logger_errors",
        create_small_dataframe(spark, format_errors, "logger_id string, reason string"),
    )
    bulk_formats = ["Json", "JsonSimple", "SparkplugB"]
    return job.log(
        job.read("data_points"),
        PUBLISHER_KINDS,
        select_output,
        formats=bulk_formats,
        bulk=True,
    )


def mqtt_unified_namespace(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: str | None = None,
) -> DataFrame:
    """Republish points under the plant-wide topic names defined by the MQTT loggers' rules."""
    job = Job(spark, data_dir, output_dir, config)
    select_output = columns("seq", "topic AS out_topic", "value_text")
    return job.log(
        job.read("data_points"),
        ["Mqtt"],
        select_output,
        formats=["Raw", "Json", "JsonSimple"],
        bulk=False,
    )


def sparkplug_publisher(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: str | None = None,
) -> DataFrame:
    """Write a sequence-numbered Sparkplug message per point, omitting the metric if its type is unsupported."""
    job = Job(spark, data_dir, output_dir, config)
    select_output = columns(
        "seq", "payload.message_seq", "folder", "inline_outer(payload.metrics)"
    )
    return job.log(
        job.read("data_points"),
        PUBLISHER_KINDS,
        select_output,
        formats=["SparkplugB"],
        bulk=False,
    )
