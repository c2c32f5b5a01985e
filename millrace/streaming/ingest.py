"""Streaming ingestion jobs that decode broker messages, detect changes in polls, and log and deliver points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.config import Driver, Logger
from millrace.execution import run_concurrently
from millrace.frames import extend, project, aggregate_by, union_all
from millrace.operators.changes import POLL_KEY, filter_changed_polls, filter_by_systems
from millrace.operators.keyed import last_per_key, deduplicate
from millrace.operators.lookups import Lookup
from millrace.operators.requests import client_value_columns
from millrace.operators.routing import taken_by
from millrace.sinks import history
from millrace.sinks.dispatch import raise_failures, run_loggers
from millrace.sinks.rolling import RollingHistory
from millrace.sinks.table import ChangeLog, Table
from millrace.sources import mqtt, plc
from millrace.streaming.base import ContinuousJob
from millrace.workspace import Folder, checkpoint


class Logging(ContinuousJob):
    """Runs loggers of any type on a stream of points. Their tables are keyed, so batch writes are idempotent."""

    def __init__(self, folder: Folder, loggers: Sequence[Logger]):
        super().__init__(folder)
        self.loggers = loggers

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return taken_by(stream_df, self.loggers)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        raise_failures(run_loggers(batch_df, self.loggers, self.folder))


class RollingLogging(Logging):
    """Merges the points routed to any of the loggers into one rolling history, keeping the highest `seq` per key."""

    def __init__(
        self, folder: Folder, loggers: Sequence[Logger], table: RollingHistory
    ):
        super().__init__(folder, loggers)
        self.table = table

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(last_per_key(history.to_history_rows(batch_df), history.KEY))


class MessageIngest(ContinuousJob):
    """Decodes a stream of broker messages into `points` and `quarantine`, and maintains per-topic `counts`.

    Messages are deduplicated against a table of processed `seq` values, however late a duplicate arrives.
    """

    def __init__(self, folder: Folder, drivers: Sequence[Driver]):
        super().__init__(folder)
        self.drivers = drivers
        self.points = Table(folder / "points")
        self.quarantine = Table(folder / "quarantine")
        self.counts = Table(folder / "topic_counts", ["system_name", "topic"])
        self._ledger = Table(folder / "ledger", ["seq"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_by_systems(stream_df, self.drivers)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self._ledger.last_batch:
            return
        decoded_df = mqtt.decode_fully(
            self._ledger.missing(deduplicate(batch_df)), self.drivers
        )
        count_exprs = {
            "messages": "count(*)",
            "unreadable": "count(problem)",
            "points": "sum(size(array_compact(readings)))",
            "null_values": "sum(size(filter(readings, r -> r IS NOT NULL AND r.value_text IS NULL)))",
        }
        counts_df = aggregate_by(
            decoded_df,
            self.counts.key,
            **count_exprs,
            newest_source_us="unix_micros(max(array_max(readings.source_time)))",
        )
        update_exprs = {name: f"old.{name} + new.{name}" for name in count_exprs}
        update_exprs["newest_source_us"] = (
            "greatest(old.newest_source_us, new.newest_source_us)"
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.points.append(mqtt.points_of(decoded_df), batch_id),
            lambda: self.quarantine.append(
                mqtt.unreadable_messages(decoded_df), batch_id
            ),
            lambda: self.counts.upsert(counts_df, update=update_exprs, batch=batch_id),
        )
        self._ledger.append(project(decoded_df, "seq"), batch_id)


class ReportByException(ContinuousJob):
    """Appends to `published` each poll that differs from the previous poll of its address. Polls must arrive in order."""

    def __init__(self, folder: Folder, drivers: Sequence[Driver]):
        super().__init__(folder)
        self.drivers = drivers
        self.published = Table(folder / "published")
        self._last_changes = ChangeLog(folder / "last_changes", POLL_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_by_systems(stream_df, self.drivers)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_dfs = [self._last_changes.read()] if self._last_changes.exists else []
        polls_df = union_all([extend(batch_df, is_new="true"), *previous_dfs])
        changed_df = checkpoint(
            filter_changed_polls(polls_df, self.drivers).where("is_new").drop("is_new")
        )
        self.published.append(
            project(
                changed_df, "seq", *POLL_KEY, "poll_time", value_text=plc.FLAT_VALUE
            ),
            batch_id,
        )
        self._last_changes.record(last_per_key(changed_df, POLL_KEY), batch_id)


class NodeDelivery(ContinuousJob):
    """Appends each Node topic point to `deliveries` once per matching subscription (`client_id`, `topic_name`)."""

    def __init__(self, folder: Folder, subscriptions_df: DataFrame):
        super().__init__(folder)
        self.holders = Lookup(project(subscriptions_df, "client_id", "topic_name"))
        self.deliveries = Table(folder / "deliveries", ["seq"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where("topic_type = 'Node'")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.deliveries.last_batch:
            return
        # Deduplicate before fanning the points out to clients.
        new_points_df = self.deliveries.missing(deduplicate(batch_df))
        client_values_df = project(
            new_points_df,
            "topic_name",
            "seq",
            "system_name",
            node_id="topic_node",
            **client_value_columns(),
        )
        deliveries_df = self.holders.join_to(client_values_df, ["topic_name"], "seq")
        self.deliveries.append(
            project(deliveries_df, "client_id", "* EXCEPT (client_id, topic_name)"),
            batch_id,
        )
