"""Deduplicate streaming device traffic, downsample it as its drivers would, and emit it in arrival order.

Sampling, change detection and buffering follow `seq` within an item, while intervals and cross-system ordering use
timestamps. The two orderings can differ, so each item is downsampled in keyed state as its rows arrive, and the output
is buffered until no row with an earlier arrival time can appear.
"""

from __future__ import annotations

from abc import abstractmethod
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from millrace.config import Configuration, Driver
from millrace.frames import (
    estimate_size_bytes,
    extend,
    create_small_dataframe,
    project,
    aggregate_by,
    union_all,
)
from millrace.functions.literals import is_in, switch
from millrace.operators.changes import POLL_VALUE_EXPR, change_trigger_expr
from millrace.sinks.table import Table
from millrace.streaming.base import BATCH_BYTES, ROCKSDB_STATE_SETTINGS, ContinuousJob
from millrace.streaming.item_state import NEVER_US, OUTPUT, ItemProcessor, Thinning
from millrace.workspace import Folder, checkpoint_and_measure

# Number of state keys that each system's items are hashed into. Changing it invalidates checkpointed state.
ITEM_GROUPS = 64

_GROUP_KEY = ["system_type", "system_name", "item_group"]
_ITEM_KEY_SQL = "coalesce(node_id, address, '')"
_VALUE_COLUMNS = "node_id opc_type value_text status_number address scalar_value list_value struct_value".split()
_TIME_COLUMNS = ("source_time", "server_time", "poll_time")
_IS_TICK = "system_type = 'Tick'"
# Every traffic row is written to the deduplication state, so tracking its row count would add a lookup per row.
_SETTINGS = ROCKSDB_STATE_SETTINGS | {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}


class DeviceStream(ContinuousJob):
    """Base job for a `traffic` stream. Rows from other system types may be included and are also emitted in order.

    For live streams, `grace_period_seconds` sets how long past its interval a reading waits for further readings.
    Timers then emit it even if no more traffic arrives. A reading that misses the grace period is still processed, but
    starts a new interval. Without a grace period, the stream must be batched by `with_horizons`, and the result is
    identical to a single run over all rows.
    """

    # Deduplication key for rows that are not downsampled.
    identity = ("system_type", "seq")

    def __init__(
        self,
        folder: Folder,
        config: Configuration,
        grace_period_seconds: float | None = None,
    ):
        self._patience_ms = (
            None if grace_period_seconds is None else round(1000 * grace_period_seconds)
        )
        no_data_batches_enabled = str(self._patience_ms is not None).lower()
        super().__init__(
            folder,
            _SETTINGS
            | {
                "spark.sql.streaming.noDataMicroBatches.enabled": no_data_batches_enabled
            },
        )
        self.config = config
        self._waiting = Table(folder / "waiting_traffic")

    @abstractmethod
    def release(self, batch_df: DataFrame, batch_id: int, ended: bool) -> None:
        """Process the next batch of downsampled rows. `ended` is true once the stream is known to have no more rows."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        opc_drivers = self.config.enabled_drivers("Opc")
        plc_drivers = [
            driver
            for driver in self.config.enabled_drivers("Plc")
            if driver.changes_only
        ]
        sampling_configs = {
            ("Opc", driver.system_name): _build_thinning(driver)
            for driver in opc_drivers
        }
        sampling_configs |= {
            ("Plc", driver.system_name): Thinning() for driver in plc_drivers
        }
        is_stateful = " OR ".join(
            f"system_type = '{system_type}' AND {is_in('system_name', [driver.system_name for driver in drivers])}"
            for system_type, drivers in (("Opc", opc_drivers), ("Plc", plc_drivers))
        )
        is_live = self._patience_ms is not None
        if is_live:
            stream_df = extend(
                stream_df,
                horizon_us=f"unix_micros(recv_time) - {1000 * self._patience_ms}",
            )
        record_expr = f"struct({', '.join([*_VALUE_COLUMNS, *(f'unix_micros({name}) AS {name}' for name in _TIME_COLUMNS)])})"
        readings_df = project(
            stream_df.where(f"{is_stateful} OR {_IS_TICK}").dropDuplicates(
                ["system_type", "seq"]
            ),
            *_GROUP_KEY[:2],
            "seq",
            "horizon_us",
            *(() if is_live else ("next_horizon",)),
            item=_ITEM_KEY_SQL,
            item_group=f"string(pmod(xxhash64({_ITEM_KEY_SQL}), {ITEM_GROUPS}))",
            recv_us="unix_micros(recv_time)",
            watched=f"IF(system_type = 'Opc', to_json({change_trigger_expr(opc_drivers)}), to_json({POLL_VALUE_EXPR}))",
            record=f"to_json({record_expr})",
        )
        if not is_live:
            readings_df = readings_df.withWatermark("next_horizon", "0 seconds").where(
                "next_horizon IS NULL"
            )
        processor = ItemProcessor(sampling_configs, self._patience_ms)
        time_mode = "ProcessingTime" if is_live else "EventTime"
        processed_df = readings_df.groupBy(_GROUP_KEY).transformWithStateInPandas(
            processor, OUTPUT, "Append", time_mode
        )
        ((_, record_schema),) = stream_df.selectExpr(record_expr).dtypes
        downsampled_df = project(
            extend(processed_df, row=f"from_json(record, '{record_schema}')"),
            *_GROUP_KEY,
            "seq",
            *(f"row.{name}" for name in _VALUE_COLUMNS),
            **{name: f"timestamp_micros(row.{name})" for name in _TIME_COLUMNS},
            recv_time="IF(record IS NULL, NULL, timestamp_micros(recv_us))",
            hold_us="IF(record IS NULL, recv_us, NULL)",
        )
        passthrough_df = stream_df.where(f"NOT ({is_stateful})").dropDuplicates(
            list(self.identity)
        )
        passthrough_df = extend(
            passthrough_df, hold_us=f"IF({_IS_TICK}, horizon_us, NULL)"
        ).drop("horizon_us", "next_horizon")
        return union_all([passthrough_df, downsampled_df])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Rows with `hold_us` are watermark holds, not traffic: the earliest time their group or the input can still emit.
        batch_df, stats = checkpoint_and_measure(batch_df, rows="count(*)")
        if batch_id <= self._waiting.last_batch or (
            self._waiting.version and not stats["rows"]
        ):
            return
        buffered_dfs = [self._waiting.read()] if self._waiting.version else []
        combined_df = union_all([extend(batch_df, is_new="true"), *buffered_dfs])
        holds_df = aggregate_by(
            combined_df.where("hold_us IS NOT NULL"),
            _GROUP_KEY,
            hold_us="max(struct(is_new, hold_us)).hold_us",
        )
        holds_df, stats = checkpoint_and_measure(
            holds_df, frontier=f"coalesce(min(hold_us), {NEVER_US})"
        )
        traffic_df = combined_df.where("hold_us IS NULL").drop("is_new")
        is_ready = f"unix_micros(recv_time) < {stats['frontier']}"
        self.release(
            traffic_df.where(is_ready),
            batch_id,
            ended=self._patience_ms is None and stats["frontier"] == NEVER_US,
        )
        pending_dfs = [
            traffic_df.where(f"NOT {is_ready}"),
            holds_df.where(f"hold_us < {NEVER_US}"),
        ]
        self._waiting.replace(union_all(pending_dfs).hint("rebalance"), batch=batch_id)


def with_replay_columns(traffic_df: DataFrame) -> DataFrame:
    """Add placeholder columns to captured traffic for `with_horizons` to populate."""
    return extend(traffic_df, horizon_us="0L", next_horizon="timestamp(NULL)")


def with_horizons(traffic_df: DataFrame, num_batches: int) -> DataFrame:
    """Split each source by `seq` into `num_batches` batches, or more if they would exceed `BATCH_BYTES`.

    Expects the output of `with_replay_columns`. A batch's horizon is the earliest arrival time in any later batch.
    Each batch gets a tick row that also carries the next batch's horizon, because a Spark watermark only takes effect
    in the following batch.
    """
    num_batches = max(num_batches, estimate_size_bytes(traffic_df) // BATCH_BYTES)
    percentiles_expr = (
        f"array({', '.join(f'{i / num_batches}D' for i in range(1, num_batches + 1))})"
    )
    source_bounds = aggregate_by(
        traffic_df, ["system_type"], ends=f"percentile_approx(seq, {percentiles_expr})"
    ).collect()
    batch_exprs = {
        source: f"size(filter(array({', '.join(map(str, bounds))}), cut -> seq > cut))"
        for source, bounds in source_bounds
    }
    batched_df = extend(traffic_df, batch=switch("system_type", batch_exprs, "0")).drop(
        "horizon_us"
    )
    first_arrival_by_batch = dict(
        aggregate_by(
            batched_df, ["batch"], first="unix_micros(min(recv_time))"
        ).collect()
    )
    next_arrivals = (
        first_arrival_by_batch.get(batch_id + 1, NEVER_US)
        for batch_id in reversed(range(num_batches + 1))
    )
    horizons = list(accumulate(next_arrivals, min))[::-1]
    horizon_rows = zip(range(num_batches), horizons, horizons[1:])
    horizons_df = create_small_dataframe(
        traffic_df.sparkSession,
        horizon_rows,
        "batch int, horizon_us bigint, next_us bigint",
    )
    ticks_df = project(
        horizons_df,
        "batch",
        "horizon_us",
        system_type="'Tick'",
        seq="bigint(batch)",
        recv_time="timestamp_seconds(0)",
        next_horizon=f"timestamp_micros(least(next_us, {NEVER_US // 2}))",
    )
    return union_all(
        [
            batched_df.join(broadcast(horizons_df.drop("next_us")), "batch"),
            ticks_df.coalesce(1),
        ]
    )


def _build_thinning(driver: Driver) -> Thinning:
    return Thinning(
        1000 * driver.sampling_ms,
        1000 * driver.publishing_ms,
        driver.buffer_size,
        driver.discard_oldest,
    )
