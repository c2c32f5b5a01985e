"""Shared base for streaming jobs: checkpointed queries with at-least-once micro-batch processing."""

from __future__ import annotations

import json
import threading
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.execution import with_retries
from millrace.workspace import Folder, checkpoints

# Default maximum number of bytes read from a file source per micro-batch.
BATCH_BYTES = 256 << 20

# Store operator state on disk and checkpoint only the changes from each batch.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Delete shuffle files when their action completes instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_query_start_lock = threading.Lock()


class ContinuousJob(ABC):
    """A streaming job that stores its tables and streaming checkpoint in one folder.

    On restart, Spark reprocesses the uncommitted batch, so `write_batch` must be idempotent. Jobs must not drop late
    rows, so most keep their state in a table that is written last. A table needs no watermark to bound memory use and
    lets a hot key be split across tasks. `settings` are Spark settings that apply only to this job's query.
    DataFrame checkpoints created in `write_batch` are released when it returns or fails.
    """

    output_mode = "append"

    def __init__(self, folder: Folder, settings: Mapping[str, str] | None = None):
        self.folder = folder
        self.settings = _SHUFFLE_CLEANUP_SETTINGS | dict(settings or {})

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `write_batch`."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream to the job's tables."""

    def keep_trying(self, write_fn: Callable[[], None]) -> None:
        """Run a write with this job's retry policy."""
        with_retries(write_fn)

    def start(
        self,
        stream_df: DataFrame,
        after_batch: Callable[[int], None] | None = None,
        **trigger: str | bool,
    ) -> StreamingQuery:
        """Start the job or resume it from its checkpoint. The trigger defaults to `availableNow`.

        `after_batch` is called after a batch is written but before Spark commits it.
        """

        def attempt_write(batch_df: DataFrame, batch_id: int) -> None:
            with checkpoints(temporary=True):
                self.write_batch(batch_df, batch_id)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.keep_trying(lambda: attempt_write(batch_df, batch_id))
            if after_batch:
                after_batch(batch_id)

        writer = (
            self.prepare(stream_df)
            .writeStream.foreachBatch(process_batch)
            .trigger(**(trigger or {"availableNow": True}))
        )
        with _temporary_settings(stream_df.sparkSession, self.settings):
            return writer.start(
                outputMode=self.output_mode,
                checkpointLocation=(self.folder / "progress").path,
            )


def run_concurrently(
    streams: Mapping[ContinuousJob, DataFrame], trigger_interval: str
) -> None:
    """Run each job on its stream until one stops or fails, then stop the others."""
    with ExitStack() as stack:
        queries = []
        for job, stream_df in streams.items():
            queries.append(job.start(stream_df, processingTime=trigger_interval))
            stack.callback(queries[-1].stop)
        while not any(query.awaitTermination(1) for query in queries):
            pass


class BatchStateStore:
    """Persists a few integer values across micro-batches, using one small JSON file per batch."""

    def __init__(self, folder: Folder):
        self._folder = folder
        state_files = folder.names("*.json")
        self._last = (
            json.loads(folder.read_text(state_files[-1]))
            if state_files
            else {"batch": -1, "before": {}, "after": {}}
        )

    @property
    def batch(self) -> int:
        """The ID of the last saved batch, or -1 if there is none."""
        return self._last["batch"]

    @property
    def latest(self) -> Counter:
        """The state after the last saved batch. Missing keys default to 0."""
        return Counter(self._last["after"])

    def before(self, batch_id: int) -> Counter:
        """Return the state at the start of the current batch, even if the batch is being reprocessed."""
        return Counter(self._last["before"]) if batch_id == self.batch else self.latest

    def save(self, batch_id: int, state: Mapping[str, int]) -> None:
        """Save the state after a batch, unless that batch has already been saved."""
        if batch_id > self.batch:
            entry = {
                "batch": batch_id,
                "before": self._last["after"],
                "after": dict(state),
            }
            self._folder.publish_text(f"{batch_id:012}.json", json.dumps(entry))
            self._last = entry


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup, so they can be restored afterwards."""
    with _query_start_lock:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
