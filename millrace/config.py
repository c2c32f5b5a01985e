"""Hub configuration: connected systems (drivers), point consumers (loggers) and their subscription rules.

The configuration is small and determines the query plans, so it is loaded into plain Python objects once per job.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millrace.frames import (
    MAX_CONFIG_ROWS_SETTING,
    get_max_config_rows,
    project,
    union_all,
)
from millrace.operators.topic_names import parse_topic_names
from millrace.sources import config_file
from millrace.sources.tables import read_table

MESSAGE_FORMATS = ("Raw", "Json", "JsonSimple", "SparkplugB")
PUBLISHER_KINDS = ("Kafka", "Mqtt")
SERVER_KIND = "OpcUaServer"


@dataclass(frozen=True)
class JsonPaths:
    """Paths to the value and timestamp in a vendor's JSON messages, such as `a.b[1].c`."""

    value_path: str = "Value"
    time_ms_path: str | None = None
    time_iso_path: str | None = None


@dataclass(frozen=True)
class Driver:
    """Connection settings for one OPC UA server, MQTT broker or PLC."""

    system_name: str
    system_type: str
    enabled: bool = True
    keep_seconds: int | None = None
    payload_format: str = "Json"
    custom_json: JsonPaths | None = None
    change_trigger: str = "StatusValueTimestamp"
    sampling_ms: int = 0
    publishing_ms: int = 0
    buffer_size: int = 100
    discard_oldest: bool = False
    field_name: str = "BrowseName"
    changes_only: bool = True

    @property
    def encoding(self) -> str:
        """The payload encoding of an MQTT system: Raw, DefaultJson, CustomJson or SparkplugB."""
        normalized_format = self.payload_format.lower()
        if normalized_format == "json":
            return "CustomJson" if self.custom_json else "DefaultJson"
        return "SparkplugB" if normalized_format == "sparkplugb" else "Raw"


@dataclass(frozen=True)
class SubscriptionRule:
    """A logger's subscription to one topic name, including the name's parsed components."""

    rule_id: int
    topic_name: str
    system_type: str
    system_name: str
    topic_type: str
    topic_path: str
    topic_node: str
    data_format: str
    target_topic: str | None = None


@dataclass(frozen=True)
class Logger:
    """A consumer of points. `destination` is its measurement, database, index or topic, depending on its kind.

    `database_type`, `table_name` and the SQL statements apply to Jdbc loggers. `root_nodes` are the (system, node id)
    pairs below which a Neo4j logger replicates address spaces.
    """

    logger_id: str
    logger_kind: str
    enabled: bool = True
    destination: str | None = None
    key_name: str | None = None
    message_format: str = "Json"
    bulk_messages: bool = False
    block_size: int = 2000
    queue_size: int = 10000
    database_type: str | None = None
    table_name: str | None = None
    create_statements: tuple[str, ...] = ()
    insert_statement: str | None = None
    query_statement: str | None = None
    root_nodes: tuple[tuple[str, str], ...] = ()
    rules: tuple[SubscriptionRule, ...] = ()

    @property
    def format(self) -> str | None:
        """The canonical name of the message format, or None if it is unknown."""
        return next(
            (
                name
                for name in MESSAGE_FORMATS
                if name.lower() == self.message_format.lower()
            ),
            None,
        )

    @property
    def topics(self) -> set[str]:
        """The topic names that the logger subscribes to."""
        return {rule.topic_name for rule in self.rules}

    @property
    def targets(self) -> dict[str, str]:
        """The source-to-target topic mapping. Among a topic's rules that set a target, the highest rule id wins."""
        sorted_rules = sorted(self.rules, key=lambda rule: rule.rule_id)
        return {
            rule.topic_name: rule.target_topic
            for rule in sorted_rules
            if rule.target_topic is not None
        }


@dataclass(frozen=True)
class Configuration:
    """All drivers and loggers, including disabled ones."""

    drivers: tuple[Driver, ...] = ()
    loggers: tuple[Logger, ...] = ()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Configuration:
        """Load from a YAML or JSON file, or from a directory's `drivers`, `loggers` and `logging_rules` tables."""
        if path.endswith(config_file.SUFFIXES):
            return cls.from_tables(*config_file.read_config_file(spark, path))
        return cls.from_tables(
            *(
                read_table(spark, path, name)
                for name in ("drivers", "loggers", "logging_rules")
            )
        )

    @classmethod
    def from_tables(
        cls, drivers: DataFrame, loggers: DataFrame, rules: DataFrame
    ) -> Configuration:
        """Build the configuration from its three tables. Raise ValueError if they exceed the in-memory row limit."""
        rules_df = project(
            rules.where("topic IS NOT NULL"),
            "rule_id",
            "logger_id",
            "target_topic",
            topic_name="topic",
        )
        records = _collect_tables(
            drivers=drivers, loggers=loggers, rules=parse_topic_names(rules_df)
        )
        rules_by_logger = defaultdict(list)
        for record in records["rules"]:
            logger_id = record.pop("logger_id")
            rules_by_logger[logger_id].append(SubscriptionRule(**record))
        for record in records["drivers"]:
            if "custom_json" in record:
                record["custom_json"] = JsonPaths(**record["custom_json"])
        for record in records["loggers"]:
            record["create_statements"] = tuple(
                filter(None, record.get("create_statements", ()))
            )
            roots = filter(None, record.get("root_nodes", ()))
            record["root_nodes"] = tuple(
                (root.get("system_name"), root.get("node_id")) for root in roots
            )
        return cls(
            tuple(
                Driver(**_drop_unset_values(record)) for record in records["drivers"]
            ),
            tuple(
                Logger(
                    **_drop_unset_values(entry),
                    rules=tuple(rules_by_logger[entry["logger_id"]]),
                )
                for entry in records["loggers"]
            ),
        )

    def enabled_drivers(
        self, system_type: str, encoding: str | None = None
    ) -> list[Driver]:
        """Return the enabled drivers of a system type, optionally filtered by payload encoding."""
        return [
            driver
            for driver in self.drivers
            if driver.enabled
            and driver.system_type == system_type
            and encoding in (None, driver.encoding)
        ]

    @property
    def consumers(self) -> list[Logger]:
        """All enabled loggers and OPC UA servers."""
        return [logger for logger in self.loggers if logger.enabled]

    def enabled_loggers(
        self, *kinds: str, formats: Collection[str] = (), bulk: bool | None = None
    ) -> list[Logger]:
        """Return the enabled loggers that match the given kinds, formats and bulk setting.

        If `kinds` is empty, match every kind that stores or publishes points, which excludes OPC UA servers.
        """
        return [
            logger
            for logger in self.loggers
            if logger.enabled
            and (
                logger.logger_kind in kinds
                if kinds
                else logger.logger_kind != SERVER_KIND
            )
            and (not formats or logger.format in formats)
            and bulk in (None, logger.bulk_messages)
        ]


def build_subscription_rules(
    loggers: Iterable[Logger], drivers: Iterable[Driver]
) -> list[SubscriptionRule]:
    """Return the loggers' Json-format subscription rules for the drivers' systems, deduplicated by topic name."""
    systems = {(driver.system_type, driver.system_name) for driver in drivers}
    rules_by_topic = {
        rule.topic_name: rule
        for logger in loggers
        for rule in logger.rules
        if rule.data_format == "Json"
        and (rule.system_type, rule.system_name) in systems
    }
    return list(rules_by_topic.values())


def _collect_tables(**tables: DataFrame) -> dict[str, list[dict]]:
    """Collect several small tables in one Spark job, returning rows as dictionaries with null fields omitted."""
    tagged_df = union_all(
        project(df, origin=f"'{name}'", record="to_json(struct(*))")
        for name, df in tables.items()
    )
    limit = get_max_config_rows(tagged_df.sparkSession)
    rows = tagged_df.coalesce(1).take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"The configuration has more than {limit} rows; raise {MAX_CONFIG_ROWS_SETTING}."
        )
    return {
        name: [json.loads(record) for origin, record in rows if origin == name]
        for name in tables
    }


def _drop_unset_values(record: dict) -> dict:
    """Drop negative integers and zero sizes so that the defaults apply."""
    return {
        name: value
        for name, value in record.items()
        if not isinstance(value, int) or value >= (1 if name.endswith("_size") else 0)
    }
