"""Replay captured traffic through a streaming job to backfill its tables and test failure recovery."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from millrace.frames import estimate_size_bytes, extend
from millrace.streaming.base import ContinuousJob

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_BYTES_PER_PARTITION = 1 << 20


class InjectedFailure(Exception):
    """Raised to deliberately fail a query after a batch is written but before Spark commits it."""


@dataclass
class _FailureInjector:
    batch: int | None
    stopped: bool = False

    def after_batch(self, batch_id: int) -> None:
        if batch_id == self.batch:
            self.batch, self.stopped = None, True
            raise InjectedFailure(
                f"Stopping after batch {batch_id} to rehearse a restart."
            )


def replay(
    job: ContinuousJob,
    capture: DataFrame,
    order: str | Callable[[DataFrame, int], DataFrame],
    batches: int,
    fail_after_batch: int | None = None,
) -> None:
    """Replay a table through a job as a file stream of roughly equal batches, in ascending `order`.

    `order` is either a column or a function that adds the `batch` column. If `fail_after_batch` is set, the job fails
    once after writing that batch (zero-based) and restarts from its checkpoint. After a real interruption, the replay
    resumes with the staged batches that have not yet been moved to the inbox.
    """
    spark = capture.sparkSession
    replay_folder = job.folder / "replay"
    if not replay_folder.has("_staged"):
        assign_batches = (
            order if callable(order) else partial(_assign_even_batches, order=order)
        )
        assign_batches(capture, batches).write.parquet(
            (replay_folder / "waiting").path, "append", partitionBy="batch"
        )
        if not replay_folder.names("waiting/batch=*"):
            # Stage one empty batch so that the job still creates its tables.
            capture.write.parquet(
                (replay_folder / "waiting" / "batch=0").path, "append"
            )
        replay_folder.publish_text("_staged", "")
    # Each state store partition writes a file per batch, and AQE does not coalesce the small ones.
    max_partitions = estimate_size_bytes(capture) // _BYTES_PER_PARTITION + 4
    job.settings.setdefault(
        _SHUFFLE_PARTITIONS_SETTING,
        str(min(int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)), max_partitions)),
    )
    stream_df = spark.readStream.schema(capture.schema).parquet(
        (replay_folder / "inbox" / "*").path
    )
    failure_injector = _FailureInjector(fail_after_batch)

    def run_query() -> None:
        failure_injector.stopped = False
        query = job.start(
            stream_df, failure_injector.after_batch, processingTime="0 seconds"
        )
        try:
            for batch_dir in [
                None,
                *sorted(
                    replay_folder.names("waiting/batch=*"),
                    key=lambda name: (len(name), name),
                ),
            ]:
                if batch_dir:
                    replay_folder.move(
                        f"waiting/{batch_dir}", f"inbox/{batch_dir.partition('=')[2]}"
                    )
                # Wait twice: the first call may return after an inbox listing that started before the files were moved.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()

    try:
        run_query()
    except StreamingQueryException:
        if not failure_injector.stopped:
            raise
        run_query()


def _assign_even_batches(capture: DataFrame, batches: int, order: str) -> DataFrame:
    order_expr = f"double({order})"
    probabilities = [i / batches for i in range(1, batches + 1)]
    upper_bounds = capture.selectExpr(f"{order_expr} AS position").approxQuantile(
        "position", probabilities, 0.1 / batches
    )
    return extend(
        capture,
        batch=" + ".join(
            ["0", *(f"int({order_expr} > {bound!r}D)" for bound in upper_bounds[:-1])]
        ),
    )
