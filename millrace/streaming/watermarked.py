"""Base class for jobs that use Spark's watermarked operators without losing late data.

A watermark bounds an operator's state by dropping late rows. Here every input row is also passed through to the sink,
so each batch can reconcile only the rows the operator may have dropped against the data on disk.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame

from millrace.frames import project, union_all
from millrace.functions.times import SECOND_US
from millrace.streaming.base import (
    ROCKSDB_STATE_SETTINGS,
    ContinuousJob,
    BatchStateStore,
)
from millrace.workspace import Folder, checkpoint_and_measure

_SETTINGS = {
    **ROCKSDB_STATE_SETTINGS,
    # The slowest input sets the global watermark, so it never advances past the input rows' own watermark.
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    # No output waits for the watermark, and state eviction alone does not justify a micro-batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class WatermarkedJob(ContinuousJob):
    """A job whose operators retain state for `lateness_seconds` behind the latest `recv_time`.

    Watermarks start at the epoch, so rows at or before `earliest_us` are treated as late even in the first batch.
    """

    def __init__(self, folder: Folder, lateness_seconds: int, earliest_us: int = 0):
        super().__init__(folder, _SETTINGS)
        self._lateness_seconds = lateness_seconds
        self._earliest_us = earliest_us
        self._clock = BatchStateStore(folder / "clock")

    @abstractmethod
    def select(self, stream_df: DataFrame) -> DataFrame:
        """Select the rows and columns the job needs, including `recv_time`."""

    @abstractmethod
    def operate(self, watermarked_df: DataFrame) -> DataFrame:
        """Apply the stateful operators to the selected, watermarked rows."""

    @abstractmethod
    def settle(
        self,
        results_df: DataFrame,
        input_df: DataFrame,
        late_df: DataFrame | None,
        batch_id: int,
    ) -> None:
        """Write the operators' output, `results_df`, for the batch of rows in `input_df`. Must be idempotent.

        `late_df` is None if all rows arrived on time. Otherwise it contains every row the operators dropped, and
        possibly some they still processed, since Spark applies a watermark one batch after it is reached.
        """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        input_df = self.select(stream_df)
        results_df = self.operate(
            input_df.withWatermark("recv_time", f"{self._lateness_seconds} seconds")
        )
        return union_all(
            [
                project(results_df, result="struct(*)"),
                project(input_df, row="struct(*)"),
            ]
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        bounds_aggs = {
            agg: f"unix_micros({agg}(row.recv_time))" for agg in ("min", "max")
        }
        # Materialize replayed batches too, because that is when the operators commit their state.
        combined_df, time_bounds = checkpoint_and_measure(batch_df, **bounds_aggs)
        results_df, input_df = (
            combined_df.where(f"{struct_col} IS NOT NULL").select(f"{struct_col}.*")
            for struct_col in ("result", "row")
        )
        watermark_us = max(self._clock.before(batch_id)["closed"], self._earliest_us)
        late_df = None
        if time_bounds["min"] is not None:
            if time_bounds["min"] <= watermark_us:
                late_df = input_df.where(f"unix_micros(recv_time) <= {watermark_us}")
            watermark_us = max(
                watermark_us, time_bounds["max"] - self._lateness_seconds * SECOND_US
            )
        self.settle(results_df, input_df, late_df, batch_id)
        self._clock.save(batch_id, {"closed": watermark_us})
