"""Materialization of intermediate DataFrames in the cluster's shared storage.

Materializing a DataFrame truncates its lineage, so losing an executor recomputes one step rather than the whole
iteration, and it pins nondeterministic values. It also helps joins on skewed keys: with both sides read from
storage, Spark knows their sizes, and adaptive skew join optimization can split the partition of a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from millrace.workspace import new_scratch_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_INPUT_BYTES_PER_FILE = 16 << 20
_MAX_TASKS_PER_FILE = 10


class MaterializedTable:
    """A DataFrame written once to a new Parquet directory. Keyword arguments define metrics observed on write."""

    def __init__(self, rows: DataFrame, /, **metrics: str):
        spark = rows.sparkSession
        observation = Observation()
        metrics = {"count": "count(1)", **metrics}
        self._path = new_scratch_folder(spark).path
        aggregates = [expr(sql).alias(name) for name, sql in metrics.items()]
        with _enable_shuffle_cleanup(spark):
            _compact_small_output(rows).observe(observation, *aggregates).write.parquet(
                self._path
            )
        self.rows = spark.read.schema(rows.schema).parquet(self._path)
        self.measured = observation.get
        self.count: int = self.measured["count"]

    def release(self) -> None:
        """Delete this table's directory. Call only when no pending computation depends on it."""
        spark = self.rows.sparkSession
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._path)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def choose_num_partitions(
    spark: SparkSession, total_size: int | None, partition_size: int
) -> int:
    """Return a partition count that caps partitions at about `partition_size`, with at least one per core."""
    return max(
        -(-(total_size or 0) // partition_size), spark.sparkContext.defaultParallelism
    )


def _compact_small_output(rows: DataFrame) -> DataFrame:
    """Repartition a small result into fewer files. A tiny file per shuffle partition costs more than computing it."""
    spark = rows.sparkSession
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    num_files = choose_num_partitions(spark, input_bytes, _INPUT_BYTES_PER_FILE)
    is_overpartitioned = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        > _MAX_TASKS_PER_FILE * num_files
    )
    return rows.repartition(num_files) if is_overpartitioned else rows


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a write finishes, so they do not accumulate across iterations."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
