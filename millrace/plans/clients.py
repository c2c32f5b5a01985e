"""Jobs that serve client requests and convert client writes into device commands."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.config import SERVER_KIND, Logger
from millrace.execution import run_concurrently, meanwhile
from millrace.frames import project, union_all
from millrace.functions.literals import is_in
from millrace.operators import commands, requests
from millrace.operators.address_space import NODE_NAME_COLUMNS, AddressSpace
from millrace.operators.requests import HistoryCalls
from millrace.operators.routing import served_by, taken_by
from millrace.plans.job import Job
from millrace.sinks import influx, iotdb
from millrace.sinks.table import Table
from millrace.workspace import checkpoint

_WRITE_KEY = ("request_id", "pos")


def read_node_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the node values for each read request, as of the request time."""
    job = Job(spark, data_dir)
    return requests.answer_reads(job.read("client_requests"), job.read("data_points"))


def browse_children(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the child nodes that match each browse request's name filter, and report invalid filters."""
    matches_df = requests.answer_browses(
        *_load_search_inputs(Job(spark, data_dir, output_dir), "browse")
    )
    return project(matches_df, "request_id", "node_id", *NODE_NAME_COLUMNS)


def find_nodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the nodes at any depth that match each find request's name filter, and report invalid filters."""
    matches_df = requests.answer_finds(
        *_load_search_inputs(Job(spark, data_dir, output_dir), "find")
    )
    return project(matches_df, "request_id", "node_id", "depth", *NODE_NAME_COLUMNS)


def history_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    match: str = "address",
) -> DataFrame:
    """Serve history requests for JDBC loggers, matching on `address` or `nodeid`, and report unparseable timestamps."""
    job = Job(spark, data_dir, output_dir)
    history_calls = HistoryCalls(
        job.read("client_requests"), job.config.enabled_loggers("Jdbc")
    )
    invalid_df = project(
        history_calls.windows.where("unreadable"), "request_id", "from_iso", "to_iso"
    )
    with meanwhile(spark, lambda: job.report("unreadable_requests", invalid_df)):
        return requests.answer_history(history_calls, job.read("stored_history"), match)


def influx_history_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve history requests for InfluxDB loggers from the captured points that each logger stores."""

    def query_influx(
        history_calls: HistoryCalls, points_df: DataFrame, logger: Logger
    ) -> DataFrame:
        return influx.query_history(
            history_calls, influx.build_measurements(points_df, logger)
        )

    return _query_logger_stores(Job(spark, data_dir), "InfluxDB", query_influx)


def iotdb_history_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve history requests for IoTDB loggers, matching the name at any depth below the system."""

    def query_iotdb(
        history_calls: HistoryCalls, points_df: DataFrame, logger: Logger
    ) -> DataFrame:
        return iotdb.answer_history(
            history_calls, iotdb.build_records(points_df, logger), logger
        )

    return _query_logger_stores(Job(spark, data_dir), "IoTDB", query_iotdb)


def opc_write_commands(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast writes to the target Variable's data type, issue the valid ones as commands and report the rest."""
    job = Job(spark, data_dir, output_dir)
    writes_df = commands.explode_write_requests(job.read("client_requests"), "Opc")
    validated_df = _issue_commands(
        job, commands.build_opc_commands(writes_df, job.read("opc_nodes"))
    )
    return project(
        validated_df,
        *_WRITE_KEY,
        "node_id",
        "data_type",
        "reason IS NULL AS ok",
        "value_number",
        "value_text",
    )


def plc_write_commands(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Issue writes to connected PLCs as text commands, and report writes that target any other PLC."""
    job = Job(spark, data_dir, output_dir)
    is_connected = is_in(
        "system_name",
        [driver.system_name for driver in job.config.enabled_drivers("Plc")],
    )
    writes_df = project(
        commands.explode_write_requests(job.read("client_requests"), "Plc"),
        *_WRITE_KEY,
        "system_name",
        address="node_id",
        value_text="text",
        reason=f"IF({is_connected}, NULL, 'controller is not connected')",
    )
    return project(
        _issue_commands(job, writes_df), "* EXCEPT (reason)", ok="reason IS NULL"
    )


def mqtt_write_commands(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode writes as MQTT messages in each system's payload format, and add them to that system's outbox."""
    job = Job(spark, data_dir, output_dir)
    writes_df = commands.explode_write_requests(job.read("client_requests"), "Mqtt")
    outbox = Table(job.output / "outbox", _WRITE_KEY, "system_name")
    outbox.insert_missing(
        commands.build_mqtt_commands(writes_df, job.config.enabled_drivers("Mqtt"))
    )
    return outbox.read().drop("system_name")


def sparkplug_device_commands(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Send client writes and publishes to Sparkplug brokers, each as a message with one typed metric.

    Each system has its own outbox and sequence number. The sequence number wraps after 255 and continues across runs.
    """
    job = Job(spark, data_dir, output_dir)
    outbox = Table(job.output / "outbox", _WRITE_KEY, "system_name")
    metrics_df = commands.build_sparkplug_metrics(
        job.read("client_requests"), job.config.enabled_drivers("Mqtt", "SparkplugB")
    )
    sent_counts = (
        dict(outbox.read().groupBy("system_name").count().collect())
        if outbox.version
        else {}
    )
    outbox.append(
        commands.build_sparkplug_commands(
            checkpoint(outbox.missing(metrics_df)), sent_counts
        )
    )
    message_columns = (
        "payload.message_seq",
        "payload.time_ms AS message_ms",
        "out_topic",
        "inline(payload.metrics)",
    )
    return project(outbox.read(), *_WRITE_KEY, "system_name", *message_columns)


def namespace_write_back(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write client changes to served variables back to their source, ignoring echoes of the hub's own updates."""
    job = Job(spark, data_dir, output_dir)
    served_df = served_by(
        job.read("data_points"), job.config.enabled_loggers(SERVER_KIND)
    )
    table = Table(job.output / "commands", ["request_id"])
    table.insert_missing(
        commands.get_write_backs(job.read("client_requests"), served_df)
    )
    return table.read()


def broker_ingress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route client publishes to separate tables for device commands, pass-through messages and rejects."""
    job = Job(spark, data_dir, output_dir)
    classified_df = commands.classify_publishes(job.read("client_requests"))
    requests_df = classified_df.drop("reason")
    commands_table, pass_through_table = (
        Table(job.output / name, ["request_id"])
        for name in ("commands", "pass_through")
    )
    run_concurrently(
        spark,
        lambda: commands_table.insert_missing(
            requests_df.where("route IN ('text', 'json')")
        ),
        lambda: pass_through_table.insert_missing(
            project(
                requests_df.where("route = 'pass'"),
                "request_id",
                "destination",
                "value_text",
            )
        ),
        lambda: job.report(
            "rejects",
            project(classified_df.where("route = 'reject'"), "request_id", "reason"),
        ),
    )
    return requests_df


def _load_search_inputs(job: Job, kind: str) -> tuple[DataFrame, AddressSpace]:
    def parse_and_validate_requests() -> DataFrame:
        requests_df = checkpoint(
            requests.parse_search_requests(job.read("client_requests"), kind)
        )
        job.report(
            "invalid_filters",
            project(
                requests_df.where("name_regex IS NULL"), "request_id", "name_filter"
            ),
        )
        return requests_df

    return tuple(
        run_concurrently(
            job.spark,
            parse_and_validate_requests,
            lambda: AddressSpace(job.read("opc_nodes")),
        )
    )


def _query_logger_stores(
    job: Job,
    kind: str,
    query_fn: Callable[[HistoryCalls, DataFrame, Logger], DataFrame],
) -> DataFrame:
    def query_store(logger: Logger) -> DataFrame:
        history_calls = HistoryCalls(job.read("client_requests"), [logger])
        return query_fn(
            history_calls,
            history_calls.narrow(
                taken_by(job.read("data_points"), [logger]), "source_time"
            ),
            logger,
        )

    # Fall back to a placeholder logger with no rules: it stores nothing but gives the empty result its schema.
    loggers = job.config.enabled_loggers(kind) or [Logger("", kind)]
    return union_all(
        run_concurrently(
            job.spark, *(partial(query_store, logger) for logger in loggers)
        )
    )


def _issue_commands(job: Job, writes_df: DataFrame) -> DataFrame:
    """Insert valid writes (null `reason`) into the command table, and report the rejected ones."""
    writes_df = checkpoint(writes_df)
    run_concurrently(
        job.spark,
        lambda: Table(job.output / "commands", _WRITE_KEY).insert_missing(
            writes_df.where("reason IS NULL").drop("reason")
        ),
        lambda: job.report("refused_writes", writes_df.where("reason IS NOT NULL")),
    )
    return writes_df
