"""The input tables and their declared schemas.

Where present, `seq` is the arrival order. Rows with the same `seq` are duplicate deliveries of the same record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Value changes on the hub's bus, one per subscribed topic name.
    "data_points": """
        seq bigint, recv_time timestamp, topic_name string, system_type string, system_name string,
        topic_type string, topic_path string, topic_node string, data_format string, browse_path array<string>,
        value_type string, value_text string, status_code string, source_time timestamp, server_time timestamp""",
    # The relational history, one row per series (sys, nodeid) and sourcetime.
    "stored_history": """
        sys string, nodeid string, address string, sourcetime timestamp, servertime timestamp,
        numericvalue double, stringvalue string, status string""",
    # Messages as received from brokers. Sparkplug bodies are in `payload`, or unpacked in `metrics`.
    "mqtt_messages": """
        seq bigint, recv_time timestamp, system_name string, topic string, payload binary,
        metrics array<struct<metric_name: string, value_type: string, value_text: string, time_ms: bigint>>""",
    # Samples of monitored OPC UA variables, before any conversion.
    "opc_readings": """
        seq bigint, recv_time timestamp, system_name string, node_id string, opc_type string, value_text string,
        status_number bigint, source_time timestamp, server_time timestamp""",
    # Responses from cyclic polling of PLC addresses, one row per response.
    "plc_polls": """
        seq bigint, poll_time timestamp, system_name string, address string, scalar_value string,
        list_value array<string>, struct_value array<struct<field_name: string, value_text: string>>""",
    # The address spaces of OPC UA servers: each node with its parent references.
    "opc_nodes": """
        system_name string, node_id string, node_class string, browse_name string, display_name string,
        data_type string, parents array<struct<parent_id: string, reference_type: string>>""",
    # The three config tables used by `millrace.config`.
    "drivers": """
        system_name string, system_type string, enabled boolean, payload_format string,
        custom_json struct<value_path: string, time_ms_path: string, time_iso_path: string>,
        change_trigger string, sampling_ms int, publishing_ms int, buffer_size int, discard_oldest boolean,
        field_name string, changes_only boolean, keep_seconds int""",
    "loggers": """
        logger_id string, logger_kind string, enabled boolean, destination string, key_name string,
        message_format string, bulk_messages boolean, block_size int, queue_size int,
        database_type string, table_name string, root_nodes array<struct<system_name: string, node_id: string>>,
        create_statements array<string>, insert_statement string, query_statement string""",
    "logging_rules": "rule_id bigint, logger_id string, topic string, target_topic string",
    # Client subscribe, unsubscribe and disconnect events on the hub's own broker.
    "subscription_events": "seq bigint, event_time timestamp, client_id string, event_kind string, topic_name string",
    # Calls to the hub's query and write interfaces.
    "client_requests": """
        request_id bigint, request_time timestamp, request_kind string, system_type string, system_name string,
        node_ids array<string>, node_values array<string>, name_filter string, logger_id string, from_iso string,
        to_iso string, last_seconds int, topic string, payload string, server_time timestamp""",
    # Log records from the hub's components.
    "component_logs": "seq bigint, log_time timestamp, component string, log_level string, message string",
}


def read_table(
    spark: SparkSession, folder: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the file or folder `<folder>/<name>.<file_format>` with the table's declared schema."""
    # Partition discovery adds a `batch` column when another job has appended to the table.
    return (
        spark.read.schema(SCHEMAS[name])
        .load(f"{folder}/{name}.{file_format}", file_format)
        .drop("batch")
    )


def stream_table(
    spark: SparkSession,
    input_dir: str,
    name: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream the files that arrive in `input_dir` using the named table's schema.

    Options are passed to Spark's file source, e.g. `maxFilesPerTrigger` to limit the micro-batch size.
    """
    return spark.readStream.schema(SCHEMAS[name]).load(
        input_dir, file_format, **options
    )
