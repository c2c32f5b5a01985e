"""Shared job context: input tables, configuration and output location."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from millrace.config import Configuration, Driver, Logger, build_subscription_rules
from millrace.execution import run_concurrently
from millrace.frames import project, union_all
from millrace.functions.literals import literal, is_in
from millrace.operators.address_space import AddressSpace, resolve_monitored_items
from millrace.operators.routing import build_topic_table
from millrace.operators.timed_paths import NODE_CHANGES_SCHEMA
from millrace.operators.traffic import count_points_per_logger
from millrace.sinks.dispatch import (
    Sink,
    raise_failures,
    run_loggers,
    build_status_report,
)
from millrace.sinks.table import Table
from millrace.sources.tables import read_table, stream_table
from millrace.streaming.base import BATCH_BYTES, ContinuousJob
from millrace.streaming.replay import replay
from millrace.workspace import Folder, new_scratch_folder


class Job:
    """A single run over the tables in `data_dir`. Configuration is loaded from `config` if given, else `data_dir`."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        config: str | None = None,
    ):
        self.spark = spark
        self._data_dir = str(data_dir)
        self._config_path = str(config or data_dir)
        self._output = Folder(spark, str(output_dir)) if output_dir else None
        self.is_trial = not output_dir
        self._lock = threading.Lock()

    @property
    def output(self) -> Folder:
        """The job's output directory."""
        with self._lock:
            self._output = self._output or new_scratch_folder(self.spark)
        return self._output

    def read(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return read_table(self.spark, self._data_dir, name)

    def stream(self, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Stream existing and newly arriving files from an input table's directory."""
        return stream_table(
            self.spark,
            f"{self._data_dir}/{name}.parquet",
            name,
            maxBytesPerTrigger=str(batch_bytes),
        )

    def node_changes(self, live: bool = False) -> DataFrame:
        """Read the optional `node_changes` input table, as a stream if `live` is true."""
        reader = self.spark.readStream if live else self.spark.read
        return reader.schema(NODE_CHANGES_SCHEMA).parquet(
            f"{self._data_dir}/node_changes.parquet"
        )

    @cached_property
    def config(self) -> Configuration:
        """The configured drivers, loggers and rules."""
        return Configuration.load(self.spark, self._config_path)

    def restrict(self, drivers: Sequence[Driver], loggers: Sequence[Logger]) -> None:
        """Override the configuration with only the given drivers and loggers."""
        self.config = Configuration(tuple(drivers), tuple(loggers))

    def report(self, name: str, df: DataFrame) -> Table:
        """Write `df` to an output table that is overwritten on each run."""
        table = Table(self.output / name)
        table.replace(df)
        return table

    def monitor(self, loggers: Sequence[Logger]) -> DataFrame:
        """Write and return the monitored items that match the loggers' OPC rules, and report unresolved rules."""
        rules = build_subscription_rules(loggers, self.config.enabled_drivers("Opc"))
        has_path_rule = is_in(
            "system_name",
            [rule.system_name for rule in rules if rule.topic_type == "Path"],
        )
        topics_df = build_topic_table(self.spark, rules)
        address_space = AddressSpace(self.read("opc_nodes").where(has_path_rule))
        items_df = self.report(
            "monitored_items", resolve_monitored_items(address_space, topics_df)
        ).read()
        resolved_df = items_df.selectExpr("topic_name").distinct()
        self.report(
            "unresolved_rules", topics_df.join(resolved_df, "topic_name", "left_anti")
        )
        return items_df

    def replay(
        self,
        job: ContinuousJob,
        source_df: DataFrame,
        order: str | Callable,
        batches: int,
        stop_after: int | None,
    ) -> None:
        """Replay a table through a streaming job. A trial run (no `output_dir`) always simulates a restart."""
        if stop_after is None and self.is_trial:
            stop_after = batches // 2
        replay(job, source_df, order, batches, stop_after)

    def feed(
        self,
        job: ContinuousJob,
        follow: str | None,
        batches: int,
        stop_after: int | None,
    ) -> None:
        """Run a streaming job on `data_points`: poll for new files at the `follow` interval if set, else replay it."""
        if follow:
            job.start(
                self.stream("data_points"), processingTime=follow
            ).awaitTermination()
        else:
            self.replay(job, self.read("data_points"), "seq", batches, stop_after)

    def log(
        self,
        points: DataFrame,
        kinds: Sequence[str],
        projection: Callable[[DataFrame, Logger], DataFrame],
        *,
        formats: Sequence[str] = (),
        bulk: bool | None = None,
        sink: Sink | None = None,
    ) -> DataFrame:
        """Run the enabled loggers of the given kinds, and union each table's `projection`, tagged with `logger_id`."""
        loggers = self.config.enabled_loggers(*kinds, formats=formats, bulk=bulk)
        output = self.output
        if not loggers:
            # A placeholder logger with no rules writes an empty table, which gives the result its schema.
            loggers = [
                Logger(
                    "",
                    kinds[0],
                    message_format=next(iter(formats), "Json"),
                    bulk_messages=bool(bulk),
                )
            ]
            output = new_scratch_folder(self.spark)
        results = run_loggers(points, loggers, output, sink)
        raise_failures(results)
        return union_all(
            project(
                projection(result.table.read(), result.logger),
                f"{literal(result.logger.logger_id)} AS logger_id",
                "*",
            )
            for result in results
        )

    def log_everywhere(
        self, points: DataFrame, loggers: Sequence[Logger], fail_on_error: bool
    ) -> DataFrame:
        """Run loggers on stored points, write `logger_status`, and write and return the counts in `logger_accounts`."""
        results, counts_table = run_concurrently(
            self.spark,
            lambda: run_loggers(points, loggers, self.output),
            lambda: self.report(
                "logger_accounts", count_points_per_logger(points, loggers)
            ),
        )
        self.report("logger_status", build_status_report(self.spark, results))
        if fail_on_error:
            raise_failures(results)
        return counts_table.read()


def columns(*expressions: str) -> Callable[[DataFrame, Logger], DataFrame]:
    """Build a projection for `Job.log` that selects the same expressions for every logger."""
    return lambda df, logger: df.selectExpr(*expressions)
