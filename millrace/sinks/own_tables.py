"""Sink for relational loggers with user-defined CREATE, INSERT and SELECT statements.

The statements run as Spark SQL against tables in the Spark catalog, so no database server is needed. Each load is
staged in new tables in an isolated database, then committed with a single move, together with a manifest of the
inserted rows. Each table is stored as a plain Parquet folder.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from millrace.config import Logger
from millrace.execution import summarize_error
from millrace.frames import extend, create_small_dataframe, project, union_all
from millrace.functions import statements
from millrace.operators.keyed import arrival_key, deduplicate
from millrace.operators.requests import HistoryCalls
from millrace.operators.temporal_joins import range_join
from millrace.operators.user_sql import QUERY_ERRORS, SqlConsole
from millrace.sinks import history
from millrace.workspace import (
    Folder,
    checkpoint,
    checkpoint_and_measure,
    new_scratch_folder,
)

log = logging.getLogger(__name__)

_LOAD_COLUMN = "millrace_load"
_INSERTED_SCHEMA = "seq bigint, origin string"


class CustomTables:
    """Tables defined by a logger's `create_statements`, stored in its folder. `faults` maps failed statements to errors."""

    def __init__(self, logger: Logger, folder: Folder):
        self._logger = logger
        self._folder = folder
        self._spark = folder.spark
        self.faults: dict[str, str] = {}
        self._schemas: dict[str, StructType] | None = None

    def read(self, table: str | None = None) -> DataFrame:
        """Read a table by name, defaulting to the target of the insert statement."""
        table = (
            table or statements.build_bulk_insert(self._logger.insert_statement, "")[0]
        )
        if table not in self._layouts():
            raise ValueError(f"No create statement makes the table {table!r}.")
        schema = self._layouts()[table]
        folder = self._folder / "tables" / table
        if not folder.names(f"{_LOAD_COLUMN}=*"):
            return create_small_dataframe(self._spark, [], schema)
        return (
            self._spark.read.schema(schema).parquet(folder.path).to(schema.toNullable())
        )

    def read_all(self) -> dict[str, DataFrame]:
        """Read all tables into a dict keyed by table name."""
        return {name: self.read(name) for name in self._layouts()}

    def insert(self, points: DataFrame, stored: DataFrame | None = None) -> None:
        """Run the insert statement for all points and `stored` history rows that have not been loaded yet.

        The eight history columns are bound as positional parameters. Each load is atomic.
        """
        table, statement = statements.build_bulk_insert(
            self._logger.insert_statement, "millrace_rows"
        )
        df = extend(
            history.to_history_rows(deduplicate(points)),
            origin=f"to_json(struct({', '.join(arrival_key(points))}))",
        )
        if stored is not None:
            df = union_all(
                [
                    df,
                    extend(
                        stored,
                        origin="to_json(struct(sys, nodeid, unix_micros(sourcetime)))",
                    ),
                ]
            )
        if partitions := self._folder.names(f"tables/{table}/{_LOAD_COLUMN}=*"):
            df, stats = checkpoint_and_measure(df, first="coalesce(min(seq), 0)")
            manifest_paths = [
                (self._folder / f"tables/{table}/{partition}/_inserted/rows").path
                for partition in partitions
            ]
            inserted_df = self._spark.read.schema(_INSERTED_SCHEMA).parquet(
                *manifest_paths
            )
            overlap_filter = f"seq >= {stats['first']}" + (
                " OR seq IS NULL" if stored is not None else ""
            )
            df = df.join(inserted_df.where(overlap_filter), "origin", "left_anti")
        df, stats = checkpoint_and_measure(df, rows="count(*)")
        if partitions and not stats["rows"]:
            return
        params_df = df.selectExpr(
            *(f"{name} AS bound_{i}" for i, name in enumerate(history.COLUMNS, 1))
        )
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        with self._database(
            self._folder / staging_dir, millrace_rows=params_df
        ) as console:
            console.change(statement, "InsertIntoStatement")
            df.select("seq", "origin").write.parquet(
                (self._folder / f"{staging_dir}/{table}/_inserted/rows").path
            )
            self._folder.move(
                f"{staging_dir}/{table}",
                f"tables/{table}/{_LOAD_COLUMN}={len(partitions)}",
            )

    def answer(self, requests: HistoryCalls) -> DataFrame:
        """Run the query statement for all requests at once, binding system, node, window start and window end.

        The first five result columns are read as source time, server time, numeric value, text value and status.
        """
        query = statements.bind_placeholders(self._logger.query_statement)
        tables = self.read_all()
        time_bounds = {
            "bound_3": "timestamp_millis(window_start)",
            "bound_4": "timestamp_millis(window_end)",
        }
        valid_df = requests.windows.where("NOT unreadable")
        requests_df = project(
            valid_df,
            millrace_call="request_id",
            bound_1="system_name",
            bound_2="node",
            **time_bounds,
        )
        parsed = statements.parse_select(query)
        if parsed and parsed.table in tables:
            if (
                candidates_df := _join_candidate_rows(
                    tables[parsed.table], parsed, requests, requests_df
                )
            ) is not None:
                tables[parsed.table], offset = candidates_df, parsed.conditions_at
                query = f"{query[:offset]} millrace_call = call.millrace_call AND {query[offset:]}"
        console = SqlConsole(self._spark, millrace_calls=requests_df, **tables)
        result_df = console.query(
            f"SELECT call.millrace_call, found.* FROM millrace_calls call, LATERAL ({query}) found"
        )
        if len(result_df.columns) < 6:
            raise ValueError(
                "A query statement must return source time, server time, number, text and status."
            )
        return checkpoint(
            project(
                result_df.toDF(*(f"c{i}" for i in range(len(result_df.columns)))),
                request_id="c0",
                source_us="unix_micros(timestamp(c1))",
                server_us="unix_micros(timestamp(c2))",
                value_number="double(c3)",
                value_text="IF(c3 IS NULL, string(c4), NULL)",
                status="string(c5)",
            )
        )

    @contextmanager
    def noting_faults(self, statement: str) -> Iterator[None]:
        """Suppress query errors raised in the block, logging them and recording them in `faults`."""
        try:
            yield
        except QUERY_ERRORS as error:
            self.faults[statement] = summarize_error(error)
            log.warning(
                "A statement of logger %r failed: %s",
                self._logger.logger_id,
                summarize_error(error),
            )

    def _layouts(self) -> dict[str, StructType]:
        if self._schemas is None:
            with self._database(new_scratch_folder(self._spark)):
                pass
        return self._schemas

    @contextmanager
    def _database(self, folder: Folder, **views: DataFrame) -> Iterator[SqlConsole]:
        """Yield a SQL console whose database contains empty copies of the logger's tables."""
        console = SqlConsole(self._spark, **views)
        with console.own_database(folder):
            for statement in self._logger.create_statements:
                with self.noting_faults(statement):
                    console.change(statement, "CreateTable")
            self._schemas = console.own_schemas()
            yield console


def write(
    points: DataFrame, logger: Logger, folder: Folder, stored: DataFrame | None = None
) -> CustomTables:
    """Write points and optional `stored` history rows using the logger's custom insert statement."""
    tables = CustomTables(logger, folder)
    tables.insert(points, stored)
    return tables


def _join_candidate_rows(
    df: DataFrame,
    parsed: statements.ParsedSelect,
    requests: HistoryCalls,
    requests_df: DataFrame,
) -> DataFrame | None:
    """Join requests to candidate rows on the query's simple predicates, or return None if they provide no join key.

    Without this pre-join, Spark would compare every row against every distinct window.
    """
    dtypes = {name.lower(): dtype for name, dtype in df.dtypes}
    join_keys = {}
    for param in ("bound_1", "bound_2"):
        if {dtypes.get(name) for name in parsed.columns_equal_to(param)} == {"string"}:
            join_keys[param] = parsed.columns_equal_to(param)
    time_col = parsed.column_between("bound_3", "bound_4")
    if not join_keys:
        return None
    output_cols = [*(f"`{name}`" for name in df.columns), *requests_df.columns]
    for param, key_cols in join_keys.items():
        df = extend(
            df, **{param: f"explode(array_distinct(array({', '.join(key_cols)})))"}
        )
    if dtypes.get(time_col) != "timestamp":
        return df.join(requests_df, list(join_keys)).selectExpr(*output_cols)
    windows_df = extend(
        requests_df,
        window_start="unix_micros(bound_3)",
        window_end="unix_micros(bound_4)",
    )
    start_ms, end_ms = requests.overall
    filtered_df = df.where(
        f"{time_col} BETWEEN timestamp_millis({start_ms}) AND timestamp_millis({end_ms})"
    )
    return range_join(
        filtered_df, windows_df, list(join_keys), f"unix_micros({time_col})"
    ).selectExpr(*output_cols)
