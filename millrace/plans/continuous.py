"""Jobs that replay captured traffic through the streaming jobs in `millrace.streaming`.

Each job streams its input table in `batches` micro-batches and returns the final contents of its output tables. With
`stop_after`, it stops once after writing that batch and restarts from its checkpoint. A run without `output_dir` is a
trial run: it keeps no output and simulates a restart by default. Where supported, set `follow` to a trigger interval
such as "1 minute" to instead process files as they arrive in the input table's directory until the query is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.config import Logger, build_subscription_rules
from millrace.frames import extend, project, aggregate_by, union_all
from millrace.functions.literals import literal
from millrace.operators.lookups import Lookup
from millrace.operators.subscriptions import holdings
from millrace.operators.timed_paths import ALWAYS_US, FOREVER_US, ITEM_KEY
from millrace.plans.job import Job
from millrace.sinks import history
from millrace.sinks.dispatch import get_output_table
from millrace.sinks.rolling import RollingHistory
from millrace.streaming import monitored
from millrace.streaming.base import run_concurrently
from millrace.streaming.egress import Egress, LeaseTracker
from millrace.streaming.ingest import (
    ReportByException,
    Logging,
    MessageIngest,
    NodeDelivery,
    RollingLogging,
)
from millrace.streaming.queue_metrics import QueueMetrics
from millrace.streaming.series import (
    ActivitySessions,
    LatestValues,
    NewSeries,
    SilenceAlerts,
    SystemRates,
)
from millrace.streaming.throughput import LiveThroughput


def logger_restart_recovery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    stop_after: int | None = None,
) -> DataFrame:
    """Stream points into each JDBC logger's history table, with no data loss or duplicates across restarts."""
    job = Job(spark, data_dir, output_dir)
    default_insert_loggers = [
        logger
        for logger in job.config.enabled_loggers("Jdbc")
        if not logger.insert_statement
    ]
    loggers = default_insert_loggers or [Logger("", "Jdbc")]
    job.replay(
        Logging(job.output, loggers),
        job.read("data_points"),
        "seq",
        batches,
        stop_after,
    )
    return union_all(
        project(
            history.format_history_rows(table.read()),
            f"{literal(logger.logger_id)} AS logger_id",
            "*",
        )
        for logger in loggers
        if (table := get_output_table(job.output, logger))
    )


def stream_rolling_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: str | None = None,
    batches: int = 3,
    stop_after: int | None = None,
    follow: str | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Upsert points into a history table that other tools can read directly, and delete expired rows from disk.

    The table is seeded from the stored history, in the `history` directory. A row expires once its system has a row
    that is newer by more than the driver's `keep_seconds`. Later runs continue in `history-2`, and so on. The current
    table is registered as `table_name` in the Spark catalog for SQL tools, and expired daily partitions are dropped.
    """
    job = Job(spark, data_dir, output_dir, config)
    table = RollingHistory(
        job.output,
        job.read("stored_history"),
        history.get_retention_periods(job.config.drivers),
        table_name,
    )
    job.feed(
        RollingLogging(job.output, job.config.enabled_loggers("Jdbc"), table),
        follow,
        batches,
        stop_after,
    )
    history_df = history.format_history_rows(table.read(), history.MONTH)
    return history_df.selectExpr(*history.KEY, f"* EXCEPT ({', '.join(history.KEY)})")


def stream_logger_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: str | None = None,
    batches: int = 3,
    stop_after: int | None = None,
    follow: str | None = None,
    blocks_per_second: int = 1,
) -> DataFrame:
    """Publish per-second queue metrics for each logger: input, output, queue depth and overflows.

    Metrics are bucketed by arrival time, and each logger writes `blocks_per_second`. The `events` table holds the
    messages for the `logger/ID/metrics` topics; a late point adds corrections for every second it affects.
    """
    job = Job(spark, data_dir, output_dir, config)
    metrics_job = QueueMetrics(
        job.output, job.config.enabled_loggers(), blocks_per_second
    )
    job.feed(metrics_job, follow, batches, stop_after)
    return metrics_job.read()


def stream_logger_throughput(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: str | None = None,
    batches: int = 3,
    stop_after: int | None = None,
    follow: str | None = None,
    lateness_seconds: int = 60,
) -> DataFrame:
    """Count each logger's input and output values per second as points arrive, including idle seconds.

    One-second windows are evicted from streaming state after `lateness_seconds`. Later points are still counted, as
    corrections in the `rates` table, so the result matches `logger_throughput`.
    """
    job = Job(spark, data_dir, output_dir, config)
    throughput_job = LiveThroughput(
        job.output, job.config.enabled_loggers(), lateness_seconds
    )
    job.feed(throughput_job, follow, batches, stop_after)
    return throughput_job.read()


def stream_broker_egress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    stop_after: int | None = None,
    follow: str | None = None,
    lateness_seconds: int = 60,
    lease_seconds: int = 300,
    lanes: int = 4,
) -> DataFrame:
    """Join the point and subscription event streams to deliver each point to the clients subscribed at that time.

    The result matches `broker_egress` regardless of which stream is ahead. A point is emitted only once the event
    stream has advanced past its timestamp, so with `follow` that stream should include keep-alives (rows of any other
    `event_kind`). `lease_seconds` and `lanes` (the number of tasks a hot topic name is spread across) affect the
    checkpointed state and must not change across restarts.
    """
    job = Job(spark, data_dir, output_dir)
    lease_tracker = LeaseTracker(job.output / "subscriptions", lease_seconds)
    points_df = None if follow else job.read("data_points")
    egress_job = Egress(
        job.output, lease_tracker, lateness_seconds, lanes, capture=points_df
    )
    if follow:
        run_concurrently(
            {
                lease_tracker: job.stream("subscription_events"),
                egress_job: job.stream("data_points"),
            },
            follow,
        )
    else:
        # Captured input is complete, so the subscription state is final up to the last point.
        end_marker_df = aggregate_by(
            points_df, [], event_time="max(recv_time) + INTERVAL 1 MICROSECOND"
        ).dropna()
        job.replay(
            lease_tracker,
            union_all([job.read("subscription_events"), end_marker_df]),
            "event_time",
            batches,
            stop_after,
        )
        job.replay(egress_job, points_df, "seq", batches, stop_after)
    return egress_job.outbox.read()


def stream_address_space_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: str | None = None,
    batches: int = 3,
    stop_after: int | None = None,
    follow: str | None = None,
    changes: DataFrame | None = None,
) -> DataFrame:
    """Update wildcard monitoring as OPC UA nodes change, and capture readings only while their node is monitored.

    `changes` defaults to the `node_changes` table and has the `opc_nodes` columns plus `seq`, `change_time` and
    `deleted`. Rows with a null `change_time` form the initial snapshot. Returns one row per item and contiguous
    monitoring interval, with its `readings` count and `last_seq`. An interval bound is null if it is open-ended.
    """
    job = Job(spark, data_dir, output_dir, config)
    monitoring_job = monitored.Monitoring(
        job.output,
        build_subscription_rules(
            job.config.consumers, job.config.enabled_drivers("Opc")
        ),
    )
    if changes is None:
        changes = job.node_changes(live=bool(follow))
    if follow:
        monitoring_job.start(
            monitored.feed(changes, job.stream("opc_readings")), processingTime=follow
        ).awaitTermination()
    else:
        order_expr = f"coalesce(unix_micros(recv_time), {ALWAYS_US})"
        job.replay(
            monitoring_job,
            monitored.feed(changes, job.read("opc_readings")),
            order_expr,
            batches,
            stop_after,
        )
    item_lookup = Lookup(monitoring_job.items.read())
    readings_df = extend(
        monitoring_job.captured.read(), at="unix_micros(recv_time)"
    ).select(*ITEM_KEY, "seq", "at")
    return aggregate_by(
        union_all(
            [
                item_lookup.table,
                item_lookup.join_to(readings_df, ITEM_KEY, "seq").where(
                    "at >= since AND at < until"
                ),
            ]
        ),
        [
            *ITEM_KEY,
            f"timestamp_micros(nullif(since, {ALWAYS_US})) AS monitored_from",
            f"timestamp_micros(nullif(until, {FOREVER_US})) AS monitored_until",
        ],
        readings="count(seq)",
        last_seq="max(seq)",
    )


def stream_mqtt_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    stop_after: int | None = None,
) -> DataFrame:
    """Decode a stream of MQTT messages into point and quarantine tables, and return the counts per topic."""
    job = Job(spark, data_dir, output_dir)
    ingest_job = MessageIngest(job.output, job.config.enabled_drivers("Mqtt"))
    job.replay(ingest_job, job.read("mqtt_messages"), "seq", batches, stop_after)
    return ingest_job.counts.read()


def stream_latest_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    stop_after: int | None = None,
) -> DataFrame:
    """Maintain a table with the latest value of each series."""
    job = Job(spark, data_dir, output_dir)
    latest_values_job = LatestValues(job.output)
    job.replay(latest_values_job, job.read("data_points"), "seq", batches, stop_after)
    return latest_values_job.values.read()


def stream_report_by_exception(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    stop_after: int | None = None,
) -> DataFrame:
    """Emit a polled PLC value only when it differs from the previous poll, including across micro-batches."""
    job = Job(spark, data_dir, output_dir)
    reporting_job = ReportByException(job.output, job.config.enabled_drivers("Plc"))
    job.replay(reporting_job, job.read("plc_polls"), "seq", batches, stop_after)
    return reporting_job.published.read()


def stream_system_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    stop_after: int | None = None,
) -> DataFrame:
    """Count the values received per second from each source system."""
    job = Job(spark, data_dir, output_dir)
    rates_job = SystemRates(job.output)
    job.replay(rates_job, job.read("data_points"), "recv_time", batches, stop_after)
    return rates_job.rates.read().select(
        "system_type", "system_name", "second_start", "input_values", "valid_values"
    )


def stream_activity_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    stop_after: int | None = None,
) -> DataFrame:
    """Sessionize each series' value changes, starting a new session after a gap of more than ten seconds."""
    job = Job(spark, data_dir, output_dir)
    sessions_job = ActivitySessions(job.output)
    job.replay(sessions_job, job.read("data_points"), "seq", batches, stop_after)
    return sessions_job.sessions.read()


def stream_node_subscriptions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    stop_after: int | None = None,
) -> DataFrame:
    """Deliver node values to each client with an active subscription to their topic name."""
    job = Job(spark, data_dir, output_dir)
    delivery_job = NodeDelivery(
        job.output, holdings(job.read("subscription_events")).where("ended IS NULL")
    )
    job.replay(delivery_job, job.read("data_points"), "seq", batches, stop_after)
    return delivery_job.deliveries.read()


def stream_new_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    stop_after: int | None = None,
) -> DataFrame:
    """Emit each series once, when it first appears, unless it already exists in the stored history."""
    job = Job(spark, data_dir, output_dir)
    new_series_job = NewSeries(job.output, job.read("stored_history"))
    job.replay(new_series_job, job.read("data_points"), "seq", batches, stop_after)
    return new_series_job.catalog.read()


def stream_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    stop_after: int | None = None,
    silent_seconds: int = 600,
) -> DataFrame:
    """Raise an alert when a series stops producing values, and close it when the series resumes."""
    job = Job(spark, data_dir, output_dir)
    alerts_job = SilenceAlerts(job.output, silent_seconds)
    job.replay(alerts_job, job.read("data_points"), "recv_time", batches, stop_after)
    return alerts_job.alerts.read()
