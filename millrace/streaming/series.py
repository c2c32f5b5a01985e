"""Streaming jobs over data points: latest values, new series, sessionization, inactivity alerts and rates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.frames import extend, project, aggregate_by, union_all
from millrace.functions.points import ADDRESS, HAS_VALUE, IS_LOGGABLE, NODEID
from millrace.functions.times import SECOND_US, floor_div, floor_time, utc_day
from millrace.operators.keyed import first_per_key, last_per_key
from millrace.operators.lookups import Lookup
from millrace.operators.ordered import Groups, lead, running_max
from millrace.sinks.table import ChangeLog, Table
from millrace.streaming.base import ContinuousJob
from millrace.workspace import Folder, checkpoint, checkpoint_and_measure

SERIES_KEY = ["system_name", "nodeid"]


class LatestValues(ContinuousJob):
    """Maintains the point with the highest `seq` for each series in `values`, regardless of arrival order."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.values = ChangeLog(folder / "latest_values", SERIES_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return project(
            stream_df.where(HAS_VALUE),
            "system_name",
            f"{NODEID} AS nodeid",
            "seq",
            "value_type",
            "value_text",
            status="status_code",
            source_us="unix_micros(source_time)",
            server_us="unix_micros(server_time)",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.values.record(last_per_key(batch_df, SERIES_KEY), batch_id, version="seq")


class NewSeries(ContinuousJob):
    """Appends the first point of each series not present in `history` to `catalog`."""

    def __init__(self, folder: Folder, history: DataFrame):
        super().__init__(folder)
        self.known = checkpoint(
            project(history, "sys AS system_name", "nodeid").distinct()
        )
        self.catalog = Table(folder / "catalog", SERIES_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        metadata_cols = (
            "seq",
            "recv_time",
            "system_type",
            f"{ADDRESS} AS address",
            "value_type",
        )
        return project(
            stream_df.where(IS_LOGGABLE),
            "system_name",
            f"{NODEID} AS nodeid",
            *metadata_cols,
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_series_df = first_per_key(batch_df, SERIES_KEY).join(
            self.known, SERIES_KEY, "left_anti"
        )
        self.catalog.append(self.catalog.missing(new_series_df), batch_id)


class ActivitySessions(ContinuousJob):
    """Sessionizes each series into `sessions`, starting a new session after a gap of more than `gap_seconds`.

    Each batch merges its points with the stored sessions they could affect, so even a point that arrives months late
    can extend a session or merge two.
    """

    def __init__(self, folder: Folder, gap_seconds: int = 10):
        super().__init__(folder)
        self.quiet_us = gap_seconds * SECOND_US
        self.sessions = ChangeLog(folder / "sessions", [*SERIES_KEY, "first_time"])
        self._ledger = Table(folder / "ledger", ["seq"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return project(
            stream_df.where(IS_LOGGABLE),
            "seq",
            "system_name",
            "source_time",
            nodeid=NODEID,
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self._ledger.last_batch:
            return
        new_points_df = checkpoint(self._ledger.missing(batch_df.distinct()))
        intervals_df = project(
            new_points_df,
            *SERIES_KEY,
            first_time="source_time",
            last_time="source_time",
            points="1L",
            changed="true",
        )
        if self.sessions.exists:
            intervals_df = union_all(
                [
                    intervals_df,
                    extend(self._within_reach(new_points_df), changed="false"),
                ]
            )
        self.sessions.record(self._merge(intervals_df), batch_id, deleted="points = 0")
        self._ledger.append(project(new_points_df, "seq"), batch_id)

    def _within_reach(self, points_df: DataFrame) -> DataFrame:
        """Return stored sessions that end no earlier than one session gap before their series' earliest new point."""
        cutoff_lookup = Lookup(
            aggregate_by(
                points_df,
                SERIES_KEY,
                reach_us=f"unix_micros(min(source_time)) - {self.quiet_us}",
            )
        )
        (min_cutoff_us,) = cutoff_lookup.table.selectExpr(
            "coalesce(min(reach_us), 0)"
        ).first()

        def filter_by_cutoff(versions_df: DataFrame) -> DataFrame:
            # The first filter is pushed down to the scan, which uses file statistics to skip older batches.
            recent_df = versions_df.where(
                f"last_time >= timestamp_micros({min_cutoff_us})"
            )
            return cutoff_lookup.join_to(recent_df, SERIES_KEY, "first_time").where(
                "unix_micros(last_time) >= reach_us"
            )

        return self.sessions.read(filter_by_cutoff).drop("reach_us")

    def _merge(self, intervals_df: DataFrame) -> DataFrame:
        """Return new and updated sessions, plus a tombstone (0 points) for each stored session merged into another."""
        # Intervals starting in the same gap-sized bucket share a session, so pre-aggregate to shrink high-volume series.
        bucket_expr = floor_div("unix_micros(first_time)", max(self.quiet_us, 1))
        session_aggs = {
            "last_time": "max(last_time)",
            "points": "sum(points)",
            "changed": "any(changed)",
        }
        start_aggs = {
            "first_time": "min(first_time)",
            "stored_start": "min(IF(changed, NULL, first_time))",
        }
        buckets_df = checkpoint(
            aggregate_by(
                intervals_df,
                [*SERIES_KEY, f"{bucket_expr} AS period"],
                **start_aggs,
                **session_aggs,
            )
        )

        series_groups = Groups(buckets_df, SERIES_KEY)
        with_prev_end_df = series_groups.settled(
            series_groups.scan(
                buckets_df,
                "period",
                reach=running_max("last_time", including_self=False),
            )
        )
        continues_session = (
            f"unix_micros(first_time) - unix_micros(reach) <= {self.quiet_us}"
        )
        sessionized_df = series_groups.scan(
            with_prev_end_df,
            "period",
            start=running_max(f"IF({continues_session}, NULL, first_time)"),
        )
        changes_expr = (
            "stack(2, start, points, changed, nullif(stored_start, start), 0L, true)"
        )
        changes_df = project(
            sessionized_df,
            *SERIES_KEY,
            "last_time",
            f"{changes_expr} AS (first_time, points, changed)",
        )
        merged_df = aggregate_by(
            changes_df.where("first_time IS NOT NULL"),
            self.sessions.key,
            **session_aggs,
        )
        return merged_df.where("changed").drop("changed")


class SilenceAlerts(ContinuousJob):
    """Opens an alert when a series is inactive for more than `timeout_seconds`, and closes it when the series resumes.

    The current time is the latest arrival time across all series, never wall-clock time. Input must be in arrival order.
    """

    def __init__(self, folder: Folder, timeout_seconds: int = 600):
        super().__init__(folder)
        self.silent_us = timeout_seconds * SECOND_US
        self.alerts = ChangeLog(folder / "alerts", [*SERIES_KEY, "silent_since"])
        self._last_seen = Table(folder / "last_seen", SERIES_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return project(stream_df, "system_name", "recv_time", nodeid=NODEID)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self._last_seen.last_batch:
            return
        last_seen_dfs = [self._last_seen.read()] if self._last_seen.version else []
        # A gap inside a timeout-sized bucket cannot exceed the timeout, so only its first and last arrivals matter.
        bucket_expr = floor_div("unix_micros(recv_time)", max(self.silent_us, 1))
        bounds_aggs = {"first_seen": "min(recv_time)", "last_seen": "max(recv_time)"}
        buckets_df, metrics = checkpoint_and_measure(
            aggregate_by(
                union_all([batch_df, *last_seen_dfs]),
                [*SERIES_KEY, f"{bucket_expr} AS period"],
                **bounds_aggs,
            ),
            clock="coalesce(unix_micros(max(last_seen)), 0)",
        )
        with_next_arrival_df = Groups(buckets_df, SERIES_KEY).scan(
            buckets_df, "period", resumed_at=lead("first_seen")
        )
        gap_expr = f"coalesce(unix_micros(resumed_at), {metrics['clock']}) - unix_micros(last_seen)"
        gaps_df = with_next_arrival_df.where(f"{gap_expr} > {self.silent_us}")
        self.alerts.record(
            project(gaps_df, *SERIES_KEY, "last_seen AS silent_since", "resumed_at"),
            batch_id,
        )
        self._last_seen.replace(
            aggregate_by(buckets_df, SERIES_KEY, recv_time="max(last_seen)"),
            batch=batch_id,
        )


class SystemRates(ContinuousJob):
    """Maintains point counts per source system and arrival second in `rates`.

    No state is held in memory. Each batch adds its counts to the stored totals, so late points are always counted.
    Points are deduplicated against a ledger of `seq` values; a batch skips ledger files entirely below its lowest `seq`.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.rates = Table(
            folder / "rates", ["second_start", "system_type", "system_name"], "day"
        )
        self._ledger = Table(folder / "ledger", ["seq"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        second_expr = floor_time("recv_time", SECOND_US)
        return project(
            stream_df,
            "seq",
            "system_type",
            "system_name",
            second_start=second_expr,
            valid=IS_LOGGABLE,
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self._ledger.last_batch:
            return
        new_points_df = checkpoint(self._ledger.missing(batch_df.distinct()))
        count_aggs = {"input_values": "count(*)", "valid_values": "count_if(valid)"}
        counts_df = extend(
            aggregate_by(new_points_df, self.rates.key, **count_aggs),
            day=utc_day("second_start"),
        )
        self.rates.upsert(
            counts_df,
            update={name: f"old.{name} + new.{name}" for name in count_aggs},
            batch=batch_id,
        )
        self._ledger.append(project(new_points_df, "seq"), batch_id)
