"""Jobs that log points and then serve queries from each logger's output.

With `skip_logging`, a job queries the outputs that a previous run of any job wrote to `output_dir`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.config import Logger
from millrace.execution import run_concurrently
from millrace.frames import extend, create_small_dataframe, union_all
from millrace.functions.literals import literal, is_in
from millrace.functions.times import from_iso
from millrace.operators import requests
from millrace.operators.keyed import mark_file_backed
from millrace.operators.routing import taken_by
from millrace.operators.user_sql import SqlConsole
from millrace.plans.job import Job
from millrace.sinks import history, influx, iotdb, own_tables
from millrace.sinks.dispatch import (
    Sink,
    logger_folder,
    raise_failures,
    run_loggers,
    get_sink,
    build_status_report,
    get_output_table,
)
from millrace.sinks.own_tables import CustomTables
from millrace.sinks.table import Table
from millrace.workspace import Folder

# Database type and table name by logger id, used when the configuration omits them. Other loggers default to a
# PostgreSQL table named after the logger id.
DEFAULT_DATABASES = {"sql_main": ("QuestDB", "plant_history")}

DEFAULT_STATEMENTS = (
    "SELECT sys, status, COUNT(*) AS n, COUNT(DISTINCT nodeid) AS nodes FROM history"
    " GROUP BY sys, status ORDER BY n DESC, sys, status",
    "SELECT missing FROM history",
)

# Statements that `custom_sql_logger` uses when a logger does not configure its own.
DEFAULT_CREATE = """CREATE TABLE IF NOT EXISTS readings
    (site STRING, node STRING, tag STRING, ts TIMESTAMP, seen TIMESTAMP, num DOUBLE, txt STRING, quality STRING)"""
DEFAULT_INSERT = (
    "INSERT INTO readings VALUES (?,?,?,?,?,?,?,COALESCE(NULLIF(?,''),'Good'))"
)
DEFAULT_QUERY = """SELECT DISTINCT ts, seen, num, txt, quality FROM readings
    WHERE site=? AND ? IN (node,tag) AND ts>=? AND ts<=?"""

_CUSTOM_RESULT_SCHEMA = """request_id bigint, logger_id string, source_us bigint, server_us bigint, value_number double,
    value_text string, status string"""
_HISTORY_KINDS = ("Jdbc", "InfluxDB", "IoTDB")
_HISTORY_ROW_SCHEMA = """logger_id string, table_name string, sys string, nodeid string, address string,
    sourcetime timestamp, server_us bigint, numericvalue double, stringvalue string, status string"""
_HISTORY_RESULT_SCHEMA = """request_id bigint, logger_id string, series string, source_us bigint, status string,
    server_us bigint, value_number double, value_text string"""
_SQL_RESULT_SCHEMA = "logger_id string, statement_no int, row_no bigint, row_kind string, cells array<string>, message string"


def history_per_logger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: str | None = None,
    databases: Mapping[str, tuple[str, str]] = DEFAULT_DATABASES,
) -> DataFrame:
    """Write a named history table for each relational logger, applying its database type's duplicate rule.

    Rejected loads and unknown database types are reported in `logger_status` and do not affect other loggers.
    """
    job = Job(spark, data_dir, output_dir, config)
    loggers = _with_databases(job.config.enabled_loggers("Jdbc"), databases)
    _run_loggers(job, loggers)
    history_dfs = [
        extend(
            history.format_history_rows(table.read()),
            logger_id=literal(logger.logger_id),
            table_name=literal(logger.table_name),
        )
        for logger in loggers
        if isinstance(table := get_output_table(job.output, logger), Table)
    ]
    return union_all(
        [create_small_dataframe(spark, [], _HISTORY_ROW_SCHEMA), *history_dfs]
    )


def logged_history_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: str | None = None,
    skip_logging: bool = False,
) -> DataFrame:
    """Serve each history request from the output of its target relational, InfluxDB or IoTDB logger.

    Each relational logger is seeded with its own copy of the stored history. The `unanswered_requests` table lists
    requests with unparseable timestamps and requests whose logger cannot be queried.
    """
    job = Job(spark, data_dir, output_dir, config)
    loggers = job.config.enabled_loggers(*_HISTORY_KINDS)
    requests_df = job.read("client_requests")

    def seed_and_write(points: DataFrame, logger: Logger, folder: Folder) -> Table:
        if get_sink(logger) is own_tables.write:
            return own_tables.write(points, logger, folder, job.read("stored_history"))
        if logger.logger_kind == "Jdbc":
            history.seed_history_table(job.read("stored_history"), logger, folder)
        return get_sink(logger)(points, logger, folder)

    if not skip_logging:
        _run_loggers(job, loggers, seed_and_write)
    stores = {
        logger: table
        for logger in loggers
        if (table := get_output_table(job.output, logger))
    }
    stores = {
        logger: table
        for logger, table in stores.items()
        if logger.query_statement or isinstance(table, Table)
    }
    has_store = is_in("logger_id", [logger.logger_id for logger in stores])
    unanswered_dfs = [
        extend(
            requests.parse_history_windows(requests_df, list(stores)).where(
                "unreadable"
            ),
            reason="'unreadable time'",
        ),
        extend(
            requests.filter_by_kind(requests_df, "history").where(
                f"{has_store} IS NOT TRUE"
            ),
            reason="'no such history store'",
        ),
    ]
    job.report(
        "unanswered_requests",
        union_all(unanswered_dfs).select("request_id", "logger_id", "reason"),
    )
    result_dfs = run_concurrently(
        spark,
        *(
            partial(_answer_history_requests, requests_df, logger, table)
            for logger, table in stores.items()
        ),
    )
    empty_df = create_small_dataframe(spark, [], _HISTORY_RESULT_SCHEMA)
    return (
        union_all([empty_df, *result_dfs]).select(empty_df.columns).fillna("", "status")
    )


def logged_sql_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: str | None = None,
    skip_logging: bool = False,
    logger_id: str | None = None,
    statement: str | None = None,
    calls: Sequence[tuple[str, str]] | None = None,
    databases: Mapping[str, tuple[str, str]] = DEFAULT_DATABASES,
) -> DataFrame:
    """Run read-only SQL on the `history_per_logger` tables, each exposed as `history` and under its own name.

    `calls` holds (logger id, statement) pairs. If omitted, `statement` (or `DEFAULT_STATEMENTS`) runs against
    `logger_id` (or every logger). Each call returns a header and numbered data rows, or a single message row:
    `error` for a failed statement, `unsupported` for a logger without a queryable table.
    """
    job = Job(spark, data_dir, output_dir, config)
    configured_loggers = job.config.enabled_loggers("Jdbc")
    loggers = _with_databases(configured_loggers, databases)
    if not skip_logging:
        _run_loggers(job, loggers)
    consoles = {}
    for logger, configured_logger in zip(loggers, configured_loggers, strict=True):
        table = get_output_table(job.output, logger) or get_output_table(
            job.output, configured_logger
        )
        if isinstance(table, CustomTables):
            consoles[logger.logger_id] = SqlConsole(spark, **table.read_all())
        elif table:
            history_df = table.read().select(history.COLUMNS)
            consoles[logger.logger_id] = SqlConsole(
                spark, **{"history": history_df, logger.table_name: history_df}
            )
    if calls is None:
        target_ids = (
            [logger_id]
            if logger_id
            else [logger.logger_id for logger in job.config.consumers]
        )
        calls = [
            (target_id, sql)
            for target_id in target_ids
            for sql in ([statement] if statement else DEFAULT_STATEMENTS)
        ]

    unsupported_rows = []
    query_tasks = []
    last_numbers = {}
    for target_id, sql in calls:
        number = last_numbers[target_id] = last_numbers.get(target_id, -1) + 1
        if target_id in consoles:
            query_tasks.append(
                partial(_execute_statement, consoles[target_id], target_id, number, sql)
            )
        else:
            unsupported_rows.append(
                (
                    target_id,
                    number,
                    0,
                    "unsupported",
                    [],
                    "This logger has no table that answers SQL.",
                )
            )
    return union_all(
        [
            create_small_dataframe(spark, unsupported_rows, _SQL_RESULT_SCHEMA),
            *run_concurrently(spark, *query_tasks),
        ]
    )


def custom_sql_logger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: str | None = None,
    skip_logging: bool = False,
    create: str = DEFAULT_CREATE,
    insert: str = DEFAULT_INSERT,
    query: str = DEFAULT_QUERY,
) -> DataFrame:
    """Write to user-defined tables and serve history requests from them, using each Jdbc logger's SQL statements.

    `create`, `insert` and `query` are defaults for statements missing from a logger's configuration. The insert runs
    for the stored history and for every point, binding system, node id, address, source time, server time, number,
    text and status. The query binds a request's system, node, start and end, and returns the last five inserted
    fields. Failed statements are reported in the `faulty_statements` table and do not affect other loggers.
    """
    job = Job(spark, data_dir, output_dir, config)
    result_dfs = [create_small_dataframe(spark, [], _CUSTOM_RESULT_SCHEMA)]
    errors = []

    def run_logger(configured_logger: Logger) -> None:
        logger = replace(
            configured_logger,
            create_statements=configured_logger.create_statements or (create,),
            insert_statement=configured_logger.insert_statement or insert,
            query_statement=configured_logger.query_statement or query,
        )
        tables = CustomTables(logger, logger_folder(job.output, logger))
        if not skip_logging:
            with tables.noting_faults(logger.insert_statement):
                tables.insert(
                    taken_by(job.read("data_points"), [logger]),
                    job.read("stored_history"),
                )
        with tables.noting_faults(logger.query_statement):
            result_df = tables.answer(
                requests.HistoryCalls(job.read("client_requests"), [logger])
            )
            result_dfs.append(extend(result_df, logger_id=literal(logger.logger_id)))
        errors.extend((logger.logger_id, *error) for error in tables.faults.items())

    run_concurrently(
        spark,
        *(partial(run_logger, logger) for logger in job.config.enabled_loggers("Jdbc")),
    )
    job.report(
        "faulty_statements",
        create_small_dataframe(
            spark, errors, "logger_id string, statement string, reason string"
        ),
    )
    return union_all(result_dfs)


def _with_databases(
    loggers: Sequence[Logger], databases: Mapping[str, tuple[str, str]]
) -> list[Logger]:
    def apply_defaults(logger: Logger) -> Logger:
        default_type, default_table = databases.get(
            logger.logger_id, (history.DEFAULT_DATABASE_TYPE, logger.logger_id)
        )
        return replace(
            logger,
            database_type=logger.database_type or default_type,
            table_name=logger.table_name or default_table,
        )

    return list(map(apply_defaults, loggers))


def _run_loggers(job: Job, loggers: Sequence[Logger], sink: Sink | None = None) -> None:
    results = run_loggers(
        mark_file_backed(job.read("data_points")), loggers, job.output, sink
    )
    job.report("logger_status", build_status_report(job.spark, results))
    raise_failures(
        [
            result
            for result in results
            if not isinstance(result.error, history.DuplicateKeyError)
        ]
    )


def _answer_history_requests(
    client_requests: DataFrame, logger: Logger, table: Table | CustomTables
) -> DataFrame:
    calls = requests.HistoryCalls(client_requests, [logger])
    stored_df = table.read()
    if isinstance(table, CustomTables):
        result_df = table.answer(calls)
    elif logger.logger_kind == "Jdbc":
        result_df = extend(
            requests.answer_history(calls, stored_df),
            series="nodeid",
            source_us="unix_micros(sourcetime)",
        )
    elif logger.logger_kind == "InfluxDB":
        result_df = extend(
            influx.query_history(calls, stored_df),
            series="tag",
            source_us="time_ms * 1000",
        )
    else:
        time_columns = {
            "source_us": "time_ms * 1000",
            "server_us": f"unix_micros({from_iso('server_iso')})",
        }
        result_df = extend(
            iotdb.answer_history(calls, stored_df, logger),
            series="device",
            **time_columns,
        )
    return extend(result_df, logger_id=literal(logger.logger_id))


def _execute_statement(
    console: SqlConsole, logger_id: str, number: int, statement: str
) -> DataFrame:
    return extend(
        console.execute(statement),
        logger_id=literal(logger_id),
        statement_no=str(number),
        cells="IF(row_kind = 'error', array(), cells)",
        message="IF(row_kind = 'error', get(cells, 0), NULL)",
    )
