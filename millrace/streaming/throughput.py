"""Streaming per-second input and output counts for each logger, computed in watermarked tumbling windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import window

from millrace.config import Logger
from millrace.frames import (
    extend,
    create_small_dataframe,
    project,
    aggregate_by,
    union_all,
)
from millrace.functions.points import IS_LOGGABLE
from millrace.functions.times import SECOND_US, floor_time
from millrace.operators.routing import fan_out, filter_subscribed_points
from millrace.operators.traffic import explode_seconds
from millrace.sinks.table import ChangeLog, Table
from millrace.streaming.base import BatchStateStore
from millrace.streaming.watermarked import WatermarkedJob
from millrace.workspace import Folder, checkpoint

_METRIC_KEY = ["logger_id", "second"]
_COUNT_AGGREGATES = {"input_values": "count(*)", "output_values": "count_if(taken)"}


class LiveThroughput(WatermarkedJob):
    """Writes running totals to `rates` for every second a batch updates, zero-filling the idle seconds in between.

    Totals are emitted immediately, so an idle source delays no output. State holds only the windows and `seq` values of
    the last `lateness_seconds`. A new point for an older second triggers a recount of that second from the arrivals on
    disk, recorded with `corrects` set. Batches without late points never read the stored arrivals.
    """

    output_mode = "update"

    def __init__(
        self, folder: Folder, loggers: Sequence[Logger], lateness_seconds: int = 60
    ):
        super().__init__(folder, lateness_seconds)
        self.loggers = loggers
        self.rates = ChangeLog(folder / "rates", _METRIC_KEY)
        self._arrivals = Table(folder / "arrivals")
        self._spans = BatchStateStore(folder / "spans")

    def read(self) -> DataFrame:
        """Return each logger's current totals for every second from its first point to its last."""
        return project(
            self.rates.read(),
            "logger_id",
            "timestamp_seconds(second) AS second_start",
            *_COUNT_AGGREGATES,
        )

    def select(self, stream_df: DataFrame) -> DataFrame:
        # Truncate timestamps to the second so the watermark passes all of a window's points at once.
        second_expr = floor_time("recv_time", SECOND_US)
        return project(
            filter_subscribed_points(stream_df, self.loggers),
            "seq",
            "topic_name",
            recv_time=second_expr,
            taken=IS_LOGGABLE,
        )

    def operate(self, watermarked_df: DataFrame) -> DataFrame:
        points_df = fan_out(
            watermarked_df.dropDuplicates(["seq", "recv_time"]), self.loggers
        )
        windows = points_df.groupBy("logger_id", window("recv_time", "1 second"))
        counts_df = windows.agg(
            *(F.expr(expr).alias(name) for name, expr in _COUNT_AGGREGATES.items())
        )
        return project(
            counts_df,
            "logger_id",
            *_COUNT_AGGREGATES,
            second="unix_seconds(window.start)",
            corrects="false",
        )

    def settle(
        self,
        results_df: DataFrame,
        input_df: DataFrame,
        late_df: DataFrame | None,
        batch_id: int,
    ) -> None:
        if batch_id <= self._arrivals.last_batch:
            return
        if late_df is not None:
            results_df = checkpoint(
                union_all([results_df, self._recount(_with_arrival_second(late_df))])
            )
        zero_counts_df = extend(
            self._new_seconds(results_df, batch_id),
            **dict.fromkeys(_COUNT_AGGREGATES, "0L"),
            corrects="false",
        )
        # Totals never decrease, so the maximum for a second is the count that includes all of its points.
        max_aggs = {name: f"max({name})" for name in (*_COUNT_AGGREGATES, "corrects")}
        self.rates.record(
            aggregate_by(
                union_all([results_df, zero_counts_df]), _METRIC_KEY, **max_aggs
            ),
            batch_id,
        )
        self._arrivals.append(_with_arrival_second(input_df), batch_id)

    def _recount(self, late_df: DataFrame) -> DataFrame:
        """Recompute the full totals of closed windows that received a non-duplicate late point."""
        arrival_dfs = [extend(late_df, is_new="true")]
        if self._arrivals.version:
            min_second, max_second = late_df.selectExpr(
                "min(second)", "max(second)"
            ).first()
            stored_df = self._arrivals.read().where(
                f"second BETWEEN {min_second} AND {max_second}"
            )
            arrival_dfs.append(
                extend(
                    stored_df.join(
                        late_df.select("second").distinct(), "second", "left_semi"
                    ),
                    is_new="false",
                )
            )
        points_df = fan_out(
            aggregate_by(
                union_all(arrival_dfs), late_df.columns, is_new="every(is_new)"
            ),
            self.loggers,
        )
        return aggregate_by(
            points_df, _METRIC_KEY, **_COUNT_AGGREGATES, corrects="any(is_new)"
        ).where("corrects")

    def _new_seconds(self, counts_df: DataFrame, batch_id: int) -> DataFrame:
        """Extend each logger's time range and return the seconds added at either end. Collects one row per logger."""
        bounds = self._spans.before(batch_id)
        new_ranges = []
        for logger_id, first, last in aggregate_by(
            counts_df, ["logger_id"], first="min(second)", last="max(second)"
        ).collect():
            start = bounds.get(f"start {logger_id}", first)
            end = bounds.get(f"end {logger_id}", first)
            new_ranges += [(logger_id, first, start - 1), (logger_id, end, last)]
            bounds[f"start {logger_id}"], bounds[f"end {logger_id}"] = min(
                start, first
            ), max(end, last + 1)
        self._spans.save(batch_id, bounds)
        ranges_df = create_small_dataframe(
            counts_df.sparkSession,
            new_ranges,
            "logger_id string, first bigint, last bigint",
        )
        return explode_seconds(ranges_df.where("first <= last"))


def _with_arrival_second(points_df: DataFrame) -> DataFrame:
    return project(
        points_df, "seq", "topic_name", "taken", second="unix_seconds(recv_time)"
    )
