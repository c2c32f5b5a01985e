"""Helpers for running jobs and comparing rows. Rows are dictionaries, with timestamps as epoch microseconds."""

import json
import math
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.cli import discover_jobs
from millrace.operators.ordered import ROWS_PER_SLICE_SETTING
from millrace.sinks.table import Table
from millrace.sources.tables import SCHEMAS
from millrace.workspace import Folder

SECOND = 1_000_000
# 2025-03-31 23:00:00 UTC
START = 1_743_462_000 * SECOND

BACKGROUND_EXECUTOR = ThreadPoolExecutor(4)


class Dataset:
    """A directory of input tables. Results are cached across tests, so each job runs only once."""

    def __init__(self, spark: SparkSession, path: Path):
        self.spark = spark
        self.path = str(path)
        self._results: dict[str, Future] = {}

    def start(self, *job_names: str) -> None:
        """Submit jobs in the background. Small jobs are mostly idle, so they benefit from running concurrently."""
        for name in job_names:
            if name not in self._results:
                self._results[name] = BACKGROUND_EXECUTOR.submit(
                    lambda job: job(self.spark, self.path).toArrow(),
                    discover_jobs()[name],
                )

    def table_of(self, job: str) -> pa.Table:
        self.start(job)
        return self._results[job].result()

    def result(self, job: str) -> list[dict]:
        return rows(self.table_of(job))

    def input(self, name: str) -> list[dict]:
        return rows(pq.read_table(f"{self.path}/{name}.parquet"))

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as conn:
            for name in SCHEMAS:
                conn.read_parquet(f"{self.path}/{name}.parquet").create_view(name)
            return conn.sql(query).to_arrow_table()


def create_stress_session(spark: SparkSession) -> SparkSession:
    """Create a session with a tiny slice size, automatic broadcast joins disabled and a non-UTC time zone."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_SLICE_SETTING, "7")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


def make_arrow_table(schema: str, records: list[dict]) -> pa.Table:
    """Build an Arrow table from records. `schema` is a DDL string or an input table name. Missing columns are null."""
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    )


def make_df(spark: SparkSession, schema: str, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records))


def write_tables(data_dir: Path, **tables: list[dict]) -> Path:
    """Write all input tables as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return data_dir


def write_inbox_file(
    inbox_root: Path, table_name: str, records: list[dict], schema: str | None = None
) -> None:
    """Atomically add a Parquet file to a table's inbox directory."""
    inbox = inbox_root / f"{table_name}.parquet"
    inbox.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(schema or table_name, records), inbox / "_unfinished"
    )
    (inbox / "_unfinished").rename(inbox / uuid.uuid4().hex)


def wait_until(condition: Callable[[], object], timeout_seconds: float = 240) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "The condition did not come true in time."
        time.sleep(0.3)


@contextmanager
def following(
    job: Callable, spark: SparkSession, *folders: Path, **options
) -> Iterator[Callable]:
    """Run a streaming job in the background. Yield a function that waits for a condition and raises if the job fails."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job, session, *map(str, folders), follow="1 second", **options
        )

        def wait_for(condition: Callable[[], object]) -> Future:
            wait_until(lambda: future.done() or condition())
            assert not future.done(), future.result()
            return future

        try:
            yield wait_for
        finally:
            for query in session.streams.active:
                query.stop()


def read_plain_parquet(path: Path) -> list[dict]:
    """Read a directory as plain Parquet, returning the rows an external reader would see."""
    return rows(pq.read_table(path)) if any(path.glob("[!_]*/**/*.parquet")) else []


def make_point(seq: int, **overrides) -> dict:
    """Build a point with default values, received `seq` seconds after `START`."""
    timestamp = START + seq * SECOND
    return {
        "seq": seq,
        "recv_time": timestamp,
        "topic_name": "mqtt/plant/path/hall/#",
        "system_type": "Mqtt",
        "system_name": "plant",
        "topic_type": "Path",
        "topic_path": "hall/#",
        "topic_node": "",
        "data_format": "Json",
        "browse_path": ["hall", "oven"],
        "value_type": "Double",
        "value_text": f"{seq}.5",
        "status_code": "Good",
        "source_time": timestamp,
        "server_time": timestamp,
        **overrides,
    }


def rows(table: pa.Table | DataFrame) -> list[dict]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names).to_pylist()


def read_output_rows(spark: SparkSession, path: Path) -> list[dict]:
    """Read the rows of an output table."""
    return rows(Table(Folder(spark, str(path))).read())


def read_exported_lines(spark: SparkSession, path: Path) -> list[str]:
    """Read the lines of a text export."""
    return [
        row["value"]
        for row in rows(Table(Folder(spark, str(path)), file_format="text").read())
    ]


def column(records: list[dict], name: str) -> list:
    return [record[name] for record in records]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order. Floats are compared with a tolerance because summation order can vary."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _values_equal(
            actual_row, expected_row
        ), f"of {len(actual)} and {len(expected)} rows\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected), (
        actual[len(expected) :] or expected[len(actual) :]
    )[0]


def _row_sort_key(record: dict) -> tuple[str, list[str]]:
    exact_fields = {
        name: value
        for name, value in record.items()
        if not isinstance(value, float | dict)
    }
    rounded_floats = [
        f"{record[name]:.6g}"
        for name in sorted(record)
        if isinstance(record[name], float)
    ]
    return json.dumps(exact_fields, sort_keys=True, default=str), rounded_floats


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _values_equal(left[name], right[name]) for name in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return type(left) is type(right) and left == right
