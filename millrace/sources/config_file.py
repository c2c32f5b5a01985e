"""Read a hub's YAML or JSON configuration file into the `drivers`, `loggers` and `logging_rules` tables.

Only settings that affect the data are read. Hosts, credentials and similar settings are ignored.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from millrace.frames import create_small_dataframe
from millrace.sources.tables import SCHEMAS
from millrace.workspace import Folder

SUFFIXES = (".yaml", ".yml", ".json")

# The system type of each section under `Drivers`.
_SYSTEM_TYPES = {"OpcUa": "Opc", "Mqtt": "Mqtt", "Plc4x": "Plc"}

# Maps each column to its key path within a config entry.
_DRIVER_SETTINGS = {
    "system_name": "Id",
    "enabled": "Enabled",
    "payload_format": "Format",
    "change_trigger": "MonitoringParameters.DataChangeTrigger",
    "sampling_ms": "MonitoringParameters.SamplingInterval",
    "publishing_ms": "SubscriptionSamplingInterval",
    "buffer_size": "MonitoringParameters.BufferSize",
    "discard_oldest": "MonitoringParameters.DiscardOldest",
    "changes_only": "Polling.OldNew",
    "keep_seconds": "KeepSeconds",
}
_JSON_PATHS = {
    "value_path": "Value",
    "time_ms_path": "TimestampMs",
    "time_iso_path": "TimestampIso",
}
_LOGGER_SETTINGS = {
    "logger_id": "Id",
    "enabled": "Enabled",
    "key_name": "KeyName",
    "message_format": "Format",
    "bulk_messages": "BulkMessages",
    "block_size": "WriteParameters.BlockSize",
    "queue_size": "WriteParameters.QueueSize",
    "table_name": "SqlTableName",
    "create_statements": "SqlCreateStatements",
    "insert_statement": "SqlInsertStatement",
    "query_statement": "SqlQueryStatement",
}
_DESTINATION_KEYS = {
    "InfluxDB": "Measurement",
    "IoTDB": "Database",
    "OpenSearch": "Index",
    "Kafka": "TopicName",
    "Mqtt": "Topic",
}


def read_config_file(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build the three config tables from a file with `Drivers`, `Loggers` and `Servers` sections."""
    config = _load(spark, path)
    servers = list(_entries(config, "Servers"))
    field_names = {
        schema.get("System"): schema.get("FieldName")
        for _, server in servers
        for schema in server.get("Schemas") or []
    }
    drivers = [
        {
            **_extract_settings(entry, _DRIVER_SETTINGS),
            "system_type": _SYSTEM_TYPES.get(kind, kind),
            "custom_json": (
                _extract_settings(entry["CustomJson"] or {}, _JSON_PATHS)
                if "CustomJson" in entry
                else None
            ),
            "field_name": field_names.get(entry["Id"]),
        }
        for kind, entry in _entries(config, "Drivers")
    ]
    consumers = [
        *_entries(config, "Loggers"),
        *(("OpcUaServer", entry) for kind, entry in servers if kind == "OpcUa"),
    ]
    loggers = [_logger(kind, entry) for kind, entry in consumers]
    rule_entries = [
        (entry["Id"], rule)
        for _, entry in consumers
        for rule in entry.get("Logging") or entry.get("Topics") or []
    ]
    rules = [
        {
            "rule_id": rule_id,
            "logger_id": logger_id,
            "topic": rule.get("Topic"),
            "target_topic": rule.get("Target"),
        }
        for rule_id, (logger_id, rule) in enumerate(rule_entries)
    ]
    if len({logger["logger_id"] for logger in loggers}) < len(loggers):
        raise ValueError(
            f"Loggers and OPC UA servers in {path} need distinct ids, which name their output folders."
        )
    return (
        _build_config_table(spark, "drivers", drivers),
        _build_config_table(spark, "loggers", loggers),
        _build_config_table(spark, "logging_rules", rules),
    )


def _logger(kind: str, entry: Mapping) -> dict[str, Any]:
    # An MQTT logger may nest its connection settings, including the base topic, in a separate block.
    connection = entry.get("Mqtt") or entry
    url_scheme = str(entry.get("Url") or "").removeprefix("jdbc:").partition(":")[0]
    return {
        **_extract_settings(entry, _LOGGER_SETTINGS),
        "logger_kind": kind,
        "destination": connection.get(_DESTINATION_KEYS.get(kind)),
        "database_type": (
            entry.get("SqlDbType") or url_scheme or None if kind == "Jdbc" else None
        ),
        "root_nodes": [
            {"system_name": str(schema.get("System")), "node_id": str(root)}
            for schema in entry.get("Schemas") or []
            for root in schema.get("RootNodes") or []
        ],
    }


def _load(spark: SparkSession, path: str) -> dict:
    folder, _, name = path.rpartition("/")
    text = Folder(spark, folder or ".").read_text(name)
    if name.endswith(".json"):
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "Reading a YAML configuration needs PyYAML; a JSON file works without."
        ) from error
    return yaml.safe_load(text)


def _entries(config: Mapping, section: str) -> Iterator[tuple[str, dict]]:
    """Yield the kind and settings of each component in a section. A missing ID defaults to the kind."""
    for kind, entries in (config.get(section) or {}).items():
        for entry in entries or []:
            yield kind, {"Id": kind, **entry}


def _extract_settings(entry: Mapping, key_paths: Mapping[str, str]) -> dict[str, Any]:
    def get_setting(key_path: str) -> Any:
        group, _, name = key_path.rpartition(".")
        return (entry.get(group) or {} if group else entry).get(name)

    return {column: get_setting(key_path) for column, key_path in key_paths.items()}


def _build_config_table(
    spark: SparkSession, name: str, records: list[dict]
) -> DataFrame:
    def cast_value(value: Any, field: StructField) -> Any:
        convert = {IntegerType(): int, StringType(): str}.get(field.dataType)
        return convert(value) if convert and value is not None else value

    schema = StructType.fromDDL(SCHEMAS[name])
    return create_small_dataframe(
        spark,
        [
            [cast_value(record.get(field.name), field) for field in schema]
            for record in records
        ],
        schema,
    )
