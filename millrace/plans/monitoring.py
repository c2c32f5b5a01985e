"""Jobs that downsample device readings and monitor the hub's traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.execution import meanwhile
from millrace.frames import extend, project
from millrace.functions.records import json_object
from millrace.operators import changes, traffic, value_schemas
from millrace.operators.changes import ITEM_KEY
from millrace.plans.job import Job
from millrace.sinks.table import Table
from millrace.sources.tables import read_table


def data_change_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OPC UA readings whose status, value or source time changed, according to their system's trigger."""
    job = Job(spark, data_dir)
    changed_df = changes.detect_data_changes(
        job.read("opc_readings"), job.config.enabled_drivers("Opc")
    )
    return project(
        changed_df, "seq", *ITEM_KEY, "value_text", "status_number", "reason"
    )


def sample_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last OPC UA reading of each item in each of its system's sampling intervals."""
    job = Job(spark, data_dir)
    readings = project(
        job.read("opc_readings"),
        "seq",
        "recv_time",
        *ITEM_KEY,
        "value_text",
        "status_number",
    )
    sampled_df = changes.sample_readings(readings, job.config.enabled_drivers("Opc"))
    return project(
        sampled_df,
        "seq",
        *ITEM_KEY,
        "interval_start",
        "readings",
        "value_text",
        "status_number",
    )


def bounded_item_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OPC UA readings retained in each item's buffer per publishing interval, with the discard count."""
    job = Job(spark, data_dir)
    buffered_df = changes.buffer_readings(
        job.read("opc_readings"), job.config.enabled_drivers("Opc")
    )
    return project(
        buffered_df, "seq", *ITEM_KEY, "interval_start", "value_text", "discarded"
    )


def logger_throughput(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each logger's input and output per second, including idle seconds, and write JSON metrics events."""
    job = Job(spark, data_dir, output_dir)
    events = extend(
        traffic.compute_throughput(
            job.read("data_points"), job.config.enabled_loggers()
        ),
        topic="concat('logger/', logger_id, '/metrics')",
        payload=json_object(
            **{"Input v/s": "input_values", "Output v/s": "output_values"}
        ),
    )
    return job.report("metrics_events", events).read().drop("topic", "payload")


def logger_backlog(
    spark: SparkSession, data_dir: str, blocks_per_second: int = 1
) -> DataFrame:
    """Compute each logger's queue depth over time and flag overflows, to help size queues and blocks."""
    job = Job(spark, data_dir)
    return traffic.compute_backlog(
        job.read("data_points"), job.config.enabled_loggers(), blocks_per_second
    )


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each source system by its duplicate, empty, bad-status, incorrectly timestamped and out-of-order points."""
    return traffic.compute_source_quality(read_table(spark, data_dir, "data_points"))


def series_value_schemas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Catalog the value types of each series, and the paths, types and ranges of their nested fields.

    Also writes Object and Array values as VARIANT to `typed_values`, where `value:motor.rpm` selects a field,
    and the merged SQL schema of each series to `value_schemas`.
    """
    job = Job(spark, data_dir, output_dir)
    points = job.read("data_points")
    variant_table = Table(job.output / "typed_values", ["seq"])

    def write_variants_and_schemas() -> None:
        variant_table.insert_missing(value_schemas.parse_variant_values(points))
        job.report(
            "value_schemas", value_schemas.infer_merged_schemas(variant_table.read())
        )

    with meanwhile(spark, write_variants_and_schemas):
        return job.report(
            "value_catalog", value_schemas.build_member_catalog(points)
        ).read()


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each system's distinct series per ten-minute window and overall, to monitor cardinality for sinks."""
    return traffic.estimate_active_series(read_table(spark, data_dir, "data_points"))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay percentiles for each system."""
    return traffic.estimate_arrival_delays(read_table(spark, data_dir, "data_points"))


def approx_chattiest_series(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find series with at least `share` of their system's traffic, as candidates for sampling or change filters."""
    high_volume_df = traffic.find_high_volume_series(
        read_table(spark, data_dir, "data_points"), share
    )
    return project(
        high_volume_df,
        "system_name",
        "nodeid",
        "system_rows",
        estimated_rows="series_rows",
    )


def last_log_messages(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the latest `count` log records for each component, numbered from oldest to newest."""
    latest_df = traffic.get_latest_log_records(
        read_table(spark, data_dir, "component_logs"), count
    )
    return project(
        latest_df, "component", "pos", "seq", "log_time", "log_level", "message"
    )
