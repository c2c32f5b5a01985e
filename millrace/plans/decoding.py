"""Jobs that decode raw device traffic into normalized, typed values."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.execution import run_concurrently
from millrace.frames import project, ensure_parallelism
from millrace.functions.deep_json import at_any_depth
from millrace.functions.literals import is_in
from millrace.functions.points import HAS_VALUE
from millrace.functions.records import json_value_columns
from millrace.functions.values import parse_number
from millrace.operators.changes import filter_by_systems
from millrace.operators.keyed import deduplicate
from millrace.plans.job import Job
from millrace.sinks.table import Table
from millrace.sources import mqtt, opc, peers, plc, sparkplug
from millrace.workspace import checkpoint

_SOURCE_US = "unix_micros(source_time)"
_STATUS_AND_TIMES = {
    "status": "status_code",
    "source_us": _SOURCE_US,
    "server_us": "unix_micros(server_time)",
}
_JSON_POINT = ("seq", "pos", "system_name", "topic", "value_type")


def decode_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message from brokers with raw payloads into one point, timestamped with its arrival time."""
    points_df = mqtt.points_of(_decode_messages(Job(spark, data_dir), "Raw"))
    base_columns = ("seq", "system_name", "browse_path", "value_text")
    return project(
        points_df,
        *base_columns,
        value_number=parse_number("value_text"),
        source_us=_SOURCE_US,
    )


def decode_default_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode points from messages in the hub's own JSON format, and report malformed messages with a reason."""
    points_df = _decode_valid_points(Job(spark, data_dir, output_dir), "DefaultJson")
    return project(points_df, *_JSON_POINT, **json_value_columns(), **_STATUS_AND_TIMES)


def decode_custom_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract points from vendor JSON using each system's configured paths, and report malformed messages."""
    points_df = _decode_valid_points(Job(spark, data_dir, output_dir), "CustomJson")
    return project(
        points_df, *_JSON_POINT, **json_value_columns(), source_us=_SOURCE_US
    )


def decode_sparkplug_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each named Sparkplug metric into one point, using the metric name as the last path segment."""
    points_df = mqtt.points_of(_decode_messages(Job(spark, data_dir), "SparkplugB"))
    return project(
        points_df,
        "seq",
        "pos",
        "system_name",
        "browse_path",
        "value_type",
        "value_text",
        source_us=_SOURCE_US,
    )


def sparkplug_wire_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write Sparkplug messages in their binary wire format, then read the payloads back and decode them.

    Malformed payloads are quarantined. `wire_hex` is null for NaN, which has many possible bit patterns.
    """
    job = Job(spark, data_dir, output_dir)
    messages_df = filter_by_systems(
        job.read("mqtt_messages"), job.config.enabled_drivers("Mqtt", "SparkplugB")
    )
    payloads_table = Table(job.output / "payloads", ["seq"])
    payloads_table.insert_missing(
        sparkplug.encode_payloads(
            deduplicate(messages_df.select("seq", "system_name", "topic", "metrics"))
        )
    )
    decoded_df = checkpoint(
        sparkplug.decode_payloads(ensure_parallelism(payloads_table.read()))
    )
    malformed_df = project(
        decoded_df.where("problem IS NOT NULL"),
        "* EXCEPT (header, metrics, problem)",
        reason="problem",
    )
    Table(job.output / "quarantine", ["seq"]).insert_missing(malformed_df)
    metrics_df = project(
        decoded_df, "seq", "posexplode(metrics) AS (pos, metric)"
    ).selectExpr("seq", "pos", "metric.*")
    wire_hex_expr = "IF(isnan(value_double), NULL, wire_hex) AS wire_hex"
    return project(
        metrics_df, "seq", "pos", wire_hex_expr, "* EXCEPT (seq, pos, wire_hex)"
    )


def import_point_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    peer_system: str = "relay",
) -> DataFrame:
    """Import point records from peer hubs into a point table, and report invalid records with a reason."""
    job = Job(spark, data_dir, output_dir)
    messages_df = deduplicate(
        job.read("mqtt_messages").where(is_in("system_name", [peer_system]))
    )
    records_df = at_any_depth(peers.read_point_records, messages_df)
    table = Table(job.output / "points", ["seq", "pos"])
    run_concurrently(
        spark,
        lambda: table.insert_missing(
            records_df.where(f"problem IS NULL AND {HAS_VALUE}").drop("problem")
        ),
        lambda: job.report(
            "invalid_records",
            project(
                records_df.where("problem IS NOT NULL"), "seq", "pos", reason="problem"
            ),
        ),
    )
    topic_columns = (
        "topic_name",
        "system_type",
        "system_name",
        "topic_type",
        "topic_path",
        "topic_node",
        "data_format",
    )
    return project(
        table.read(),
        "seq",
        "pos",
        *topic_columns,
        "browse_path",
        **json_value_columns(),
        **_STATUS_AND_TIMES,
    )


def normalize_opc_readings(
    spark: SparkSession,
    data_dir: str,
    status_names: Mapping[int, str] = opc.STATUS_NAMES,
) -> DataFrame:
    """Return each OPC UA reading with a normalized value type, a status name and missing timestamps filled in."""
    readings_df = opc.normalize_readings(
        deduplicate(Job(spark, data_dir).read("opc_readings")), status_names
    )
    return project(
        readings_df,
        "seq",
        "system_name",
        "node_id",
        "value_type",
        "value_text",
        **_STATUS_AND_TIMES,
    )


def convert_raw_values(
    spark: SparkSession,
    data_dir: str,
    conversions: Sequence[plc.Conversion] = plc.SIGNED_WORDS,
) -> DataFrame:
    """Convert each PLC response to one value in engineering units, using the formula for its address."""
    values_df = plc.engineering_values(
        Job(spark, data_dir).read("plc_polls"), conversions
    )
    return project(
        values_df,
        "seq",
        "system_name",
        "address",
        "raw_text",
        "engineering_value",
        "converted",
    )


def _decode_messages(
    job: Job, encoding: str, decode_fn: Callable = mqtt.decode_messages
) -> DataFrame:
    drivers = job.config.enabled_drivers("Mqtt", encoding)
    return decode_fn(
        deduplicate(filter_by_systems(job.read("mqtt_messages"), drivers)), drivers
    )


def _decode_valid_points(job: Job, encoding: str) -> DataFrame:
    decoded_df = _decode_messages(job, encoding, mqtt.decode_fully)
    job.report("unreadable_messages", mqtt.unreadable_messages(decoded_df))
    return mqtt.points_of(decoded_df)
