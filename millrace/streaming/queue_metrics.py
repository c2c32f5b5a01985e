"""Input, output and queue depth metrics for each logger, per second of arrival time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.config import Logger
from millrace.frames import extend, project, aggregate_by, union_all
from millrace.functions.literals import literal, is_in, switch
from millrace.functions.points import HAS_TIME, HAS_VALUE
from millrace.functions.records import json_object
from millrace.functions.times import to_iso
from millrace.operators.keyed import deduplicate
from millrace.operators.ordered import Groups, running_max, running_sum
from millrace.operators.routing import fan_out
from millrace.sinks.table import ChangeLog, Table
from millrace.streaming.base import ContinuousJob, BatchStateStore
from millrace.workspace import Folder, checkpoint, checkpoint_and_measure

_METRIC_KEY = ["logger_id", "second"]
_OUTPUT_COLUMNS = [*_METRIC_KEY, "input_values", "output_values", "queued", "overflow"]

# Payload fields of a metrics event.
_EVENT_FIELDS = {
    "Input v/s": "input_values",
    "Output v/s": "output_values",
    "Queue Size": "queued",
    "Overflow": "overflow",
    "Time": to_iso("timestamp_seconds(second)"),
    "Correction": "corrects",
}


class QueueMetrics(ContinuousJob):
    """Maintains one row per logger and second, including idle seconds, and appends new or changed rows to `events`.

    Points with a value enter a logger's FIFO queue, and up to `blocks_per_second` blocks are dequeued at the end of
    each second. A batch recomputes only the seconds from its earliest point onward, starting from the prior queue
    state. A late point therefore corrects every second it affects, and no state is kept in memory between batches.
    """

    def __init__(
        self, folder: Folder, loggers: Sequence[Logger], blocks_per_second: int = 1
    ):
        super().__init__(folder)
        self.loggers = loggers
        self.events = Table(folder / "events")
        self._seconds = ChangeLog(folder / "seconds", _METRIC_KEY)
        self._arrivals = Table(folder / "arrivals", ["seq"])
        self._span = BatchStateStore(folder / "span")
        drain_rates = {
            logger.logger_id: f"{logger.block_size * blocks_per_second}L"
            for logger in loggers
        }
        self._rate = switch("logger_id", drain_rates, "1")
        self._capacity = switch(
            "logger_id",
            {logger.logger_id: logger.queue_size for logger in loggers},
            "0",
        )

    def read(self) -> DataFrame:
        """Return the current metrics for each logger and second."""
        return project(
            self._seconds.read(),
            "logger_id",
            "timestamp_seconds(second) AS second_start",
            *_OUTPUT_COLUMNS[2:],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_logged_topic = is_in(
            "topic_name", {topic for logger in self.loggers for topic in logger.topics}
        )
        return project(
            stream_df,
            "seq",
            "recv_time",
            second="unix_seconds(recv_time)",
            topic_name=f"IF(data_format = 'Json' AND {is_logged_topic}, topic_name, NULL)",
            joins=HAS_VALUE,
            is_refused=f"{HAS_VALUE} AND NOT {HAS_TIME}",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self._arrivals.last_batch:
            return
        new_arrivals_df, stats = checkpoint_and_measure(
            self._arrivals.missing(deduplicate(batch_df)),
            first="min(second)",
            end="max(second) + 1",
            first_received="min(IF(topic_name IS NULL, NULL, second))",
        )
        prev_span = self._span.before(batch_id)
        first, start, end = prev_span["first"], prev_span["end"], prev_span["end"]
        if stats["first"] is not None:
            if first == end:
                first, start, end = stats["first"], stats["first"], stats["end"]
            elif stats["first"] < first:
                first = start = stats["first"]
            elif stats["first_received"] is not None:
                start = min(start, stats["first_received"])
            end = max(end, stats["end"])
        arrivals_df = (
            union_all([new_arrivals_df, self._arrivals.read()])
            if self._arrivals.version
            else new_arrivals_df
        )
        metrics_df = events_df = checkpoint(
            self._work_out(arrivals_df.where(f"second >= {start}"), start, end)
        )
        if self._seconds.exists:
            stored_df = checkpoint(
                self._seconds.read(lambda df: df.where(f"second >= {start}"))
            )
            metrics_df, events_df = metrics_df.subtract(stored_df), metrics_df.select(
                _OUTPUT_COLUMNS
            ).subtract(stored_df.select(_OUTPUT_COLUMNS))
        events_df = extend(
            events_df,
            corrects=f"second >= {prev_span['first']} AND second < {prev_span['end']}",
        )
        message_exprs = {
            "topic": "'logger/' || logger_id || '/metrics'",
            "payload": json_object(**_EVENT_FIELDS),
        }
        self.events.append(
            project(events_df, *_METRIC_KEY, batch=f"{batch_id}L", **message_exprs),
            batch_id,
        )
        self._seconds.record(metrics_df, batch_id)
        self._span.save(batch_id, {"first": first, "end": end})
        self._arrivals.append(new_arrivals_df, batch_id)

    def _work_out(self, arrivals_df: DataFrame, start: int, end: int) -> DataFrame:
        """Compute the metrics for each second in [`start`, `end`), given all arrivals in that range.

        In addition to the output columns, each row records when its backlog is `drained` and when that second's points
        that will be rejected for their source time are dequeued. Later arrivals affect neither value.
        """
        points_df = fan_out(arrivals_df, self.loggers)
        rate = self._rate
        logger_ids_expr = f"CAST(array({', '.join(literal(logger.logger_id) for logger in self.loggers)}) AS array<string>)"
        time_spine_df = arrivals_df.sparkSession.range(start, end)
        input_dfs = [
            project(
                time_spine_df,
                f"explode({logger_ids_expr}) AS logger_id",
                second="id",
                carried="0L",
            ),
            aggregate_by(
                points_df,
                _METRIC_KEY,
                input_values="count(*)",
                joined="count_if(joins)",
            ),
        ]
        backlog_dfs = []
        if self._seconds.exists:
            still_queued = f"second < {start} AND drained >= {start}"
            backlog_dfs.append(
                checkpoint(self._seconds.read(lambda df: df.where(still_queued)))
            )
            prev_second_df = backlog_dfs[0].where(f"second = {start - 1}")
            input_dfs.append(
                project(
                    prev_second_df, "logger_id", second=f"{start}L", carried="queued"
                )
            )
        sum_exprs = {
            name: f"coalesce(sum({name}), 0)"
            for name in ("input_values", "joined", "carried")
        }
        counts_df = checkpoint(
            aggregate_by(union_all(input_dfs), _METRIC_KEY, **sum_exprs).where(
                f"second < {end}"
            )
        )

        # Queue depth is the running balance (arrivals minus drain rate) less its running minimum.
        logger_groups = Groups(counts_df, ["logger_id"])
        balance_df = logger_groups.settled(
            logger_groups.scan(
                counts_df, "second", balance=running_sum(f"carried + joined - {rate}")
            )
        )
        unused_capacity_df = logger_groups.scan(
            balance_df, "second", unused=running_max("-balance", including_self=False)
        )
        depths_df = checkpoint(
            extend(
                unused_capacity_df,
                ahead=f"balance - joined + {rate} + greatest(unused, 0)",
            )
        )

        metrics_df = checkpoint(
            depths_df.join(self._refusals(points_df, depths_df), _METRIC_KEY, "left")
        )
        rejections_df = project(
            union_all([metrics_df, *backlog_dfs]),
            "logger_id",
            "inline(refusals) AS (second, refused)",
        )
        return project(
            metrics_df.join(
                aggregate_by(rejections_df, _METRIC_KEY, refused="sum(refused)"),
                _METRIC_KEY,
                "left",
            ),
            *_METRIC_KEY,
            "input_values",
            output_values=f"least(ahead + joined, {rate}) - coalesce(refused, 0)",
            queued=f"greatest(ahead + joined - {rate}, 0)",
            overflow=f"""CASE int(queued > {self._capacity}) - int(ahead > {self._capacity})
                WHEN 1 THEN 'raised' WHEN -1 THEN 'cleared' END""",
            drained=f"second + (queued + {rate} - 1) DIV {rate}",
            refusals="refusals",
        )

    def _refusals(self, points_df: DataFrame, depths_df: DataFrame) -> DataFrame:
        """Count rejected points by arrival second and dequeue second, deriving the latter from queue position."""
        candidates_df = points_df.where("joins").join(
            points_df.where("is_refused").select(_METRIC_KEY).distinct(),
            _METRIC_KEY,
            "left_semi",
        )
        rejected_df = (
            Groups(candidates_df, _METRIC_KEY)
            .scan(candidates_df, ["recv_time", "seq"], place=running_sum("1"))
            .where("is_refused")
        )
        dequeue_times_df = extend(
            rejected_df.join(depths_df, _METRIC_KEY),
            leaves=f"second + (ahead + place - 1) DIV {self._rate}",
        )
        counts_df = aggregate_by(
            dequeue_times_df, [*_METRIC_KEY, "leaves"], refused="count(*)"
        )
        return aggregate_by(
            counts_df,
            _METRIC_KEY,
            refusals="sort_array(collect_list(struct(leaves, refused)))",
        )
