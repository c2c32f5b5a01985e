"""Folders on the cluster's shared file system, and reliable checkpoints that survive executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()
_temporary_checkpoints: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "temporary_checkpoints", default=None
)


@dataclass(frozen=True)
class Folder:
    """A folder on any Hadoop-compatible file system that Spark can access."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(
            status.getPath().getName()
            for status in self._files.globStatus(self._entry(pattern)) or ()
        )

    def has(self, name: str) -> bool:
        """Return whether the named entry exists."""
        return self._files.exists(self._entry(name))

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._hadoop_path(self.path))

    def set_time(self, name: str, epoch_ms: int) -> None:
        """Set a file's modification time."""
        self._files.setTimes(self._entry(name), epoch_ms, -1)

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._entry(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Fails if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename an entry within this folder. Never overwrites an existing entry."""
        target_path = self._entry(target)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            self._entry(source), target_path
        ):
            raise FileExistsError(
                f"Cannot create {(self / target).path}; is another job writing there?"
            )

    def _entry(self, name: str) -> Any:
        return self._hadoop_path((self / name).path)

    @cached_property
    def _hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _files(self) -> Any:
        return self._hadoop_path(self.path).getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )


class ManagedFolder(Folder):
    """A folder created by this run. Only managed folders support deletion."""

    @classmethod
    def from_draft(cls, parent: Folder, staging_name: str, name: str) -> ManagedFolder:
        """Rename a staging folder written by this run to its final name. Fails if the target already exists."""
        parent.move(staging_name, name)
        return cls(parent.spark, (parent / name).path)

    def remove(self, name: str = "") -> None:
        """Recursively delete the named entry, or the folder itself if no name is given. Ignores missing paths."""
        self._files.delete(self._entry(name), True)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder for intermediate data, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave the setting out. It gets a temporary folder that lasts as long as
    the process.
    """
    sc = spark.sparkContext
    with _setup_lock:
        current_checkpoint_dir = sc.getCheckpointDir()
        path = spark.conf.get(CHECKPOINT_SETTING, None) or current_checkpoint_dir
        if path is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
                )
            path = tempfile.mkdtemp(prefix="millrace-")
            atexit.register(shutil.rmtree, path, ignore_errors=True)
        if current_checkpoint_dir is None:
            sc.setCheckpointDir(path)
    return Folder(spark, path)


def new_scratch_folder(spark: SparkSession) -> Folder:
    """Return a unique scratch location under the shared folder."""
    return get_shared_folder(spark) / f"work-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared folder, truncating its lineage."""
    get_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (temp_folders := _temporary_checkpoints.get()) is not None:
        temp_folders.append(
            ManagedFolder(
                rows.sparkSession,
                checkpointed_df._jdf.queryExecution()
                .logical()
                .rdd()
                .getCheckpointFile()
                .get(),
            )
        )
    return checkpointed_df


@contextmanager
def checkpoints(*, temporary: bool) -> Iterator[None]:
    """Control whether checkpoints created in the block are deleted on exit. The innermost block takes precedence.

    Spark deletes them only after garbage collection, if at all, which can be long after a stream has filled the disk.
    """
    temp_folders: list[ManagedFolder] = []
    token = _temporary_checkpoints.set(temp_folders if temporary else None)
    try:
        yield
    finally:
        _temporary_checkpoints.reset(token)
        for folder in temp_folders:
            folder.remove()


def checkpoint_and_measure(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute aggregate metrics over it in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(F.expr(expr).alias(name) for name, expr in metrics.items())
    )
    return checkpoint(observed_df), observation.get
