"""End-to-end pipelines from raw device traffic to a consumer: filter, decode, validate and write."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from millrace.config import (
    PUBLISHER_KINDS,
    SERVER_KIND,
    Logger,
    build_subscription_rules,
)
from millrace.execution import run_concurrently, meanwhile
from millrace.frames import extend, project, ensure_parallelism, aggregate_by, union_all
from millrace.functions.points import HAS_VALUE, IS_LOGGABLE
from millrace.functions.values import parse_number
from millrace.operators.address_space import NODE_KEY
from millrace.operators.changes import ITEM_KEY, detect_data_changes, filter_by_systems
from millrace.operators.keyed import deduplicate
from millrace.operators.lookups import Lookup
from millrace.operators.routing import filter_by_rules
from millrace.plans.job import Job, columns
from millrace.sinks import history, namespace
from millrace.sinks.dispatch import raise_failures, run_loggers
from millrace.sinks.table import Table
from millrace.sources import mqtt, opc, sparkplug, subscribed
from millrace.workspace import checkpoint


def mqtt_to_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the MQTT messages that JDBC loggers subscribe to into the history table, regardless of payload format.

    Malformed messages are quarantined. The first point for each key is kept, no matter how late it arrives.
    """
    job = Job(spark, data_dir, output_dir)
    with _decode_with_quarantine(job, job.read("mqtt_messages"), "Jdbc") as points:
        return _write_history(job, points)


def opc_to_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the readings of the OPC UA nodes that JDBC loggers select by node ID or wildcard path.

    A node that matches several addresses is stored under the smallest one. Paths that match no nodes are reported.
    """
    job = Job(spark, data_dir, output_dir)
    drivers = job.config.enabled_drivers("Opc")
    items_df = job.monitor(job.config.enabled_loggers("Jdbc"))
    min_address_df = aggregate_by(
        items_df, NODE_KEY, item="min_by(struct(topic_type, browse_path), address)"
    )
    readings_df = filter_by_systems(job.read("opc_readings"), drivers)
    return _write_history(
        job,
        opc.points_of(
            readings_df, Lookup(project(min_address_df, *NODE_KEY, "item.*"))
        ),
    )


def plc_to_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store value changes for the PLC addresses that JDBC loggers subscribe to, treating each response as one value."""
    job = Job(spark, data_dir, output_dir)
    return _write_history(
        job, _load_plc_points(job, job.config.enabled_loggers("Jdbc"))
    )


def sparkplug_to_plain_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Republish each Sparkplug metric as a plain value on its own topic, for consumers that cannot read Sparkplug."""
    job = Job(spark, data_dir, output_dir)
    logger_filters = {"formats": ["Raw"], "bulk": False}
    points = _load_mqtt_points(
        job, job.config.enabled_loggers("Mqtt", **logger_filters), "SparkplugB"
    )
    projection = columns(
        "part.topic_name", "seq", "part.pos", "topic AS out_topic", "payload"
    )
    return job.log(points, ["Mqtt"], projection, **logger_filters)


def sparkplug_to_influx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each Sparkplug metric as an InfluxDB point, tagged with its topic and name."""
    job = Job(spark, data_dir, output_dir)
    points = _load_mqtt_points(
        job, job.config.enabled_loggers("InfluxDB"), "SparkplugB"
    )
    return job.log(
        points,
        ["InfluxDB"],
        columns("measurement", "tag", "time_ms", "field_value", "field_text"),
    )


def sparkplug_bytes_to_loggers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: str | None = None,
    messages: DataFrame | None = None,
) -> DataFrame:
    """Decode binary Sparkplug payloads, store them as InfluxDB points and re-encode them for Sparkplug publishers.

    `messages` defaults to the `mqtt_messages` table. Malformed payloads are quarantined. Returns the stored points
    and the metrics of the non-bulk MQTT messages, decoded from the bytes in the outboxes.
    """
    job = Job(spark, data_dir, output_dir, config)
    drivers = job.config.enabled_drivers("Mqtt", "SparkplugB")
    logger_filters = {"formats": ["SparkplugB"], "bulk": False}
    publishers = job.config.enabled_loggers(*PUBLISHER_KINDS, formats=["SparkplugB"])
    other_publishers = [
        logger
        for logger in publishers
        if logger not in job.config.enabled_loggers("Mqtt", **logger_filters)
    ]
    source_df = ensure_parallelism(
        filter_by_systems(
            job.read("mqtt_messages") if messages is None else messages, drivers
        )
    )
    decoded_df = mqtt.decode_fully(
        sparkplug.unpack_metrics(source_df, drivers), drivers
    )
    points = subscribed.decoded_points(
        decoded_df, build_subscription_rules(job.config.consumers, drivers)
    )
    points = checkpoint(extend(points, part="struct(topic_name, part.pos)"))

    def format_influx_rows(df: DataFrame, logger: Logger) -> DataFrame:
        influx_columns = (
            "measurement AS target",
            "tag AS name",
            "time_ms",
            "field_value AS value_number",
        )
        return project(
            df,
            "'' AS topic_name",
            "seq",
            "part.pos",
            *influx_columns,
            value_text="field_text",
        )

    def decode_outbox_metrics(outbox_df: DataFrame, logger: Logger) -> DataFrame:
        payloads_df = sparkplug.decode_payloads(
            project(outbox_df, "seq", "part.*", "topic", payload="wire")
        )
        metrics_df = extend(payloads_df, metric="explode_outer(metrics)").where(
            "metric IS NOT NULL"
        )
        return project(
            extend(
                metrics_df,
                text=f"{sparkplug.normalize_metric_sql('metric')}.value_text",
            ),
            *(
                "topic_name",
                "seq",
                "pos",
                "topic AS target",
                "metric.metric_name AS name",
                "metric.time_ms",
            ),
            value_number=parse_number("text"),
            value_text="IF(value_number IS NULL, text, NULL)",
            message_seq="header.message_seq",
            wire_hex="IF(isnan(metric.value_double), NULL, metric.wire_hex)",
        )

    *result_dfs, _, _ = run_concurrently(
        spark,
        lambda: job.log(points, ["InfluxDB"], format_influx_rows),
        lambda: job.log(points, ["Mqtt"], decode_outbox_metrics, **logger_filters),
        lambda: raise_failures(run_loggers(points, other_publishers, job.output)),
        lambda: Table(job.output / "quarantine", ["seq"]).insert_missing(
            deduplicate(mqtt.unreadable_messages(decoded_df))
        ),
    )
    return union_all(result_dfs)


def opc_to_kafka(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish data changes from the OPC UA nodes that Kafka loggers select as keyed JSON records.

    A reading is published once for every rule and address that matches its node.
    """
    job = Job(spark, data_dir, output_dir)
    logger_filters = {"formats": ["Json"], "bulk": False}
    points = checkpoint(
        _load_opc_points(job, job.config.enabled_loggers("Kafka", **logger_filters))
    )
    record_columns = (
        "topic AS kafka_topic",
        "key AS record_key",
        "value_text",
        "status",
        "source_ms",
    )
    return job.log(
        points,
        ["Kafka"],
        columns("part.topic_name", "part.address", "seq", *record_columns),
        **logger_filters,
    )


def mqtt_to_opc_namespace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Expose each MQTT topic or metric as an OPC UA variable with its latest value and an `updates` count.

    Loads may overlap and arrive out of order. New points are first inserted into a ledger table, then merged
    incrementally into the variable table, so a failure between the two writes causes no data loss or double counting.
    """
    job = Job(spark, data_dir, output_dir)
    variable_table = namespace.get_variable_table(job.output)
    ledger = Table(job.output / "ledger", ["seq", "part"])
    with _decode_with_quarantine(job, job.read("mqtt_messages"), SERVER_KIND) as points:
        ledger.insert_missing(deduplicate(points.where(HAS_VALUE)))
    updates_df = namespace.build_variables(
        ledger.changes(variable_table.last_batch), count_updates=True
    )
    namespace.merge_variables(variable_table, updates_df, batch=ledger.version)
    variables_df = extend(
        variable_table.read(), value_number=parse_number("value_text")
    )
    value_text_expr = "IF(value_number IS NULL, value_text, NULL) AS value_text"
    return project(
        variables_df,
        "full_name",
        "updates",
        "seq",
        "value_number",
        value_text_expr,
        "good",
        "source_us",
        "server_us",
    )


@contextmanager
def _decode_with_quarantine(
    job: Job, messages: DataFrame, kind: str
) -> Iterator[DataFrame]:
    """Yield points from the messages that loggers of `kind` subscribe to, quarantining malformed ones concurrently."""
    drivers = job.config.enabled_drivers("Mqtt")
    subscribed_df = filter_by_rules(
        messages, build_subscription_rules(job.config.enabled_loggers(kind), drivers)
    )
    decoded_df = mqtt.decode_fully(
        ensure_parallelism(sparkplug.unpack_metrics(subscribed_df, drivers)), drivers
    )
    quarantine_table = Table(job.output / "quarantine", ["seq"])
    with meanwhile(
        job.spark,
        lambda: quarantine_table.insert_missing(
            deduplicate(mqtt.unreadable_messages(decoded_df))
        ),
    ):
        yield mqtt.points_of(decoded_df)


def _load_mqtt_points(
    job: Job, loggers: Sequence[Logger], encoding: str | None = None
) -> DataFrame:
    drivers = job.config.enabled_drivers("Mqtt", encoding)
    messages = ensure_parallelism(filter_by_systems(job.read("mqtt_messages"), drivers))
    return subscribed.mqtt_points(
        sparkplug.unpack_metrics(messages, drivers),
        drivers,
        build_subscription_rules(loggers, drivers),
    )


def _load_opc_points(job: Job, loggers: Sequence[Logger]) -> DataFrame:
    item_lookup = Lookup(job.monitor(loggers))
    changes_df = detect_data_changes(
        item_lookup.narrow(job.read("opc_readings"), ITEM_KEY),
        job.config.enabled_drivers("Opc"),
    )
    return subscribed.opc_points(changes_df, item_lookup)


def _load_plc_points(job: Job, loggers: Sequence[Logger]) -> DataFrame:
    drivers = job.config.enabled_drivers("Plc")
    return subscribed.plc_points(
        job.read("plc_polls"), drivers, build_subscription_rules(loggers, drivers)
    )


def _write_history(job: Job, points: DataFrame) -> DataFrame:
    table = history.history_table(job.output / "history")
    table.insert_missing(history.deduplicate_keep_first(points.where(IS_LOGGABLE)))
    return history.format_history_rows(table.read())
