"""Route a stream of points to clients using a separate stream of subscription events. Either stream may lag.

A subscription has no known end time, but a stream-stream join can only evict state if its condition is time-bounded.
One query therefore converts the events into leases (short, finalized subscription intervals), and a second joins the
points to those leases. A point stays in the join state until the event stream reaches its timestamp, so it is
delivered to exactly the clients that were subscribed to its topic at that time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millrace.frames import extend, project, aggregate_by, union_all
from millrace.functions.times import SECOND_US
from millrace.operators.key_filters import KeyFilter
from millrace.operators.keyed import deduplicate
from millrace.operators.lookups import Lookup
from millrace.operators.subscriptions import OUTGOING, holdings
from millrace.operators.temporal_joins import range_join
from millrace.sinks.journal import Journal
from millrace.sinks.table import Table
from millrace.streaming.base import BATCH_BYTES, ContinuousJob, BatchStateStore
from millrace.streaming.watermarked import WatermarkedJob
from millrace.workspace import Folder, checkpoint, checkpoint_and_measure

# Window bounds are inclusive, in epoch microseconds.
_LEASE_SCHEMA = (
    "client_id string, topic_name string, window_start bigint, window_end bigint"
)
_DELIVERY_KEY = ["seq", "client_id"]


class LeaseTracker(ContinuousJob):
    """Appends subscription intervals to `leases` up to the latest event, split at multiples of `lease_seconds`.

    Every event advances the watermark, including no-op events such as broker keep-alives. Leases are never retracted,
    so a late event takes effect at the current watermark.
    """

    def __init__(self, folder: Folder, lease_seconds: int = 300):
        super().__init__(folder)
        self.lease_seconds = lease_seconds
        self.leases = Journal(folder / "leases", _LEASE_SCHEMA)
        self._unsettled = Table(folder / "unsettled_events")
        self._ledger = Table(folder / "ledger", ["seq"])
        self._clock = BatchStateStore(folder / "clock")

    @property
    def reached_us(self) -> int | None:
        """The lease watermark. All leases before this time have been written and are final."""
        return self._clock.latest.get("reached")

    def slot(self, micros_expr: str) -> str:
        """Return SQL for the start of the `lease_seconds` slot containing a timestamp. Leases never span slots."""
        return (
            f"({micros_expr} - pmod({micros_expr}, {self.lease_seconds * SECOND_US}L))"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self._ledger.last_batch:
            return
        prev_watermark_us = self._clock.before(batch_id).get("reached")
        prev_watermark_expr = (
            "bigint(NULL)" if prev_watermark_us is None else f"{prev_watermark_us}L"
        )
        new_events_df, stats = checkpoint_and_measure(
            extend(
                self._ledger.missing(deduplicate(batch_df)),
                event_time=f"greatest(event_time, timestamp_micros({prev_watermark_expr}))",
            ),
            reached=f"coalesce(unix_micros(max(event_time)), {prev_watermark_expr})",
        )
        if stats["reached"] is not None:
            self._lease(new_events_df, prev_watermark_expr, stats["reached"], batch_id)
            self._clock.save(batch_id, stats)
        self._ledger.append(new_events_df.select("seq"), batch_id)

    def _lease(
        self,
        new_events_df: DataFrame,
        prev_watermark_expr: str,
        watermark_us: int,
        batch_id: int,
    ) -> None:
        """Write leases up to but excluding the watermark, since more events may arrive with that exact timestamp."""
        events_df = (
            union_all([new_events_df, self._unsettled.read()])
            if self._unsettled.version
            else new_events_df
        )
        subscriptions_df = checkpoint(holdings(events_df, order=("event_time", "seq")))
        finalized_df = project(
            subscriptions_df,
            "client_id",
            "topic_name",
            first=f"greatest(unix_micros(began.event_time), {prev_watermark_expr})",
            last=f"least(unix_micros(ended.event_time), {watermark_us}L) - 1",
        ).where("first <= last")
        slot_length = f"{self.lease_seconds * SECOND_US}L"
        slots_df = extend(
            finalized_df,
            slot=f"explode(sequence({self.slot('first')}, last, {slot_length}))",
        )
        window_bounds = {
            "window_start": "greatest(first, slot)",
            "window_end": f"least(last, slot + {slot_length} - 1)",
        }
        # Sort by time so that a reader consuming a few files per batch never sees leases behind its watermark.
        self.leases.append(
            project(slots_df, "client_id", "topic_name", **window_bounds).orderBy(
                "window_start"
            ),
            batch_id,
        )

        watermark_expr = f"timestamp_micros({watermark_us})"
        active_df = subscriptions_df.where(
            f"began.event_time < {watermark_expr} AND (ended IS NULL OR ended.event_time >= {watermark_expr})"
        )
        subscribe_events_df = project(
            active_df, "began.*", "client_id", "topic_name", event_kind="'subscribe'"
        )
        self._unsettled.replace(
            union_all(
                [
                    events_df.where(f"event_time >= {watermark_expr}"),
                    subscribe_events_df,
                ]
            ),
            batch=batch_id,
        )


class Egress(WatermarkedJob):
    """Writes each point to `outbox` once per client with a lease covering its topic and timestamp.

    The join evicts points and leases once both streams have advanced past them. Points that arrive after that are
    joined to the leases on disk. To handle skew, each topic's points are salted across `num_salt_buckets` buckets, and
    its leases are replicated to every bucket.

    Every join input row is written to state, so rows that cannot match are filtered out first: points behind the lease
    watermark whose topic never had a subscriber and, if the points come from a known `capture`, leases covering none.
    """

    def __init__(
        self,
        folder: Folder,
        lease_tracker: LeaseTracker,
        lateness_seconds: int = 60,
        num_salt_buckets: int = 4,
        capture: DataFrame | None = None,
    ):
        super().__init__(
            folder,
            lateness_seconds,
            earliest_us=lease_tracker.lease_seconds * SECOND_US,
        )
        self._leasing = lease_tracker
        self._lanes = num_salt_buckets
        self.outbox = Table(folder / "outbox", _DELIVERY_KEY)
        self._occupied = None
        if capture is not None:
            join_key_hash = "xxhash64(topic_name, slot, lane) AS cell"
            self._occupied = Lookup(
                aggregate_by(self._placed(capture), [join_key_hash], newest="max(at)")
            )

    def select(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def operate(self, points_df: DataFrame) -> DataFrame:
        leases_df = project(
            self._leasing.leases.stream(BATCH_BYTES),
            "client_id",
            "window_end",
            held_name="topic_name",
            since="timestamp_micros(window_start)",
            held_slot=self._leasing.slot("window_start"),
            held_lane=f"explode(sequence(0, {self._lanes - 1}))",
        ).withWatermark("since", "1 second")
        join_condition = f"""topic_name = held_name AND slot = held_slot AND lane = held_lane AND at <= window_end
            AND recv_time >= since AND recv_time < since + INTERVAL {self._leasing.lease_seconds} SECONDS"""
        return _build_outgoing_records(
            self._wanted(self._placed(points_df)).join(
                self._usable(leases_df), expr(join_condition)
            )
        )

    def settle(
        self,
        results_df: DataFrame,
        batch_df: DataFrame,
        late_df: DataFrame | None,
        batch_id: int,
    ) -> None:
        if late_df is not None:
            min_recv_us, max_recv_us = late_df.selectExpr(
                "unix_micros(min(recv_time))", "unix_micros(max(recv_time))"
            ).first()
            leases_df = self._leasing.leases.read().where(
                f"window_end >= {min_recv_us} AND window_start <= {max_recv_us}"
            )
            results_df = results_df.union(
                _build_outgoing_records(
                    range_join(
                        late_df, leases_df, ["topic_name"], "unix_micros(recv_time)"
                    )
                )
            )
        self.outbox.insert_missing(results_df.dropDuplicates(_DELIVERY_KEY))

    def _placed(self, points_df: DataFrame) -> DataFrame:
        recv_us_expr = "unix_micros(recv_time)"
        return extend(
            points_df,
            at=recv_us_expr,
            slot=self._leasing.slot(recv_us_expr),
            lane=f"pmod(hash(seq), {self._lanes})",
        )

    def _wanted(self, points_df: DataFrame) -> DataFrame:
        # Read the watermark before the leases to guarantee that they are complete up to it.
        if (watermark_us := self._leasing.reached_us) is None:
            return points_df
        topic_hash = "xxhash64(topic_name)"
        return KeyFilter(self._leasing.leases.read(), topic_hash).where(
            points_df, topic_hash, f"_listed OR at >= {watermark_us}"
        )

    def _usable(self, leases_df: DataFrame) -> DataFrame:
        """Prune leases that cannot match the capture, keeping those at its end for on-time points that may follow."""
        if self._occupied is None:
            return leases_df
        (max_recv_us,) = self._occupied.table.selectExpr(
            "coalesce(max(newest), 0)"
        ).first()
        keyed_df = extend(leases_df, cell="xxhash64(held_name, held_slot, held_lane)")
        can_match = f"newest IS NOT NULL OR window_end >= {max_recv_us - self._lateness_seconds * SECOND_US}"
        return (
            self._occupied.join_to(keyed_df, ["cell"], None, "left")
            .where(can_match)
            .select(leases_df.columns)
        )


def _build_outgoing_records(deliveries_df: DataFrame) -> DataFrame:
    return project(deliveries_df, "client_id", "seq", **OUTGOING)
