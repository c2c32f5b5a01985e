"""Relational history sink: one row per system, node and source time, in a table partitioned by month."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame

from millrace.config import Driver, Logger
from millrace.frames import extend, project, aggregate_by
from millrace.functions.points import ADDRESS, NODEID
from millrace.functions.times import SECOND_US, utc_month
from millrace.functions.values import parse_number
from millrace.operators.keyed import (
    arrival_key,
    first_per_key,
    last_per_key,
    deduplicate,
)
from millrace.sinks.table import Table
from millrace.workspace import Folder, checkpoint_and_measure

KEY = ["sys", "nodeid", "sourcetime"]
COLUMNS = [
    "sys",
    "nodeid",
    "address",
    "sourcetime",
    "servertime",
    "numericvalue",
    "stringvalue",
    "status",
]
MONTH = "source_month"

DEFAULT_DATABASE_TYPE = "PostgreSQL"
DEFAULT_TABLE_NAME = "history"

# How each database handles duplicate keys, looked up by a substring of the database type.
DUPLICATE_RULES = {
    "postgres": "first wins",
    "crate": "first wins",
    "mysql": "first wins",
    "sqlserver": "first wins",
    "questdb": "last wins",
    "risingwave": "last wins",
    "hsql": "refuse",
}


class DuplicateKeyError(ValueError):
    """Raised when a load has duplicate keys and the target table rejects duplicates."""


def history_table(folder: Folder) -> Table:
    """Return the history table stored in `folder`."""
    return Table(folder, KEY, MONTH, "sourcetime")


def with_month(df: DataFrame) -> DataFrame:
    """Add the month partition column to history rows."""
    return extend(df, **{MONTH: utc_month("sourcetime")})


def deduplicate_keep_first(points: DataFrame) -> DataFrame:
    """Return one history row per key, keeping the first point in arrival order."""
    return _split_value_columns(first_per_key(_project_history_columns(points), KEY))


def deduplicate_keep_last(points: DataFrame) -> DataFrame:
    """Return one history row per key, keeping the last point in arrival order."""
    return _split_value_columns(last_per_key(_project_history_columns(points), KEY))


def to_history_rows(points: DataFrame) -> DataFrame:
    """Convert each point to a history row, retaining its arrival key."""
    return _split_value_columns(_project_history_columns(points), *arrival_key(points))


def get_retention_periods(drivers: Sequence[Driver]) -> dict[str, int]:
    """Return the longest configured retention period per system in microseconds, omitting systems without one."""
    sorted_drivers = sorted(
        (d for d in drivers if d.keep_seconds is not None),
        key=lambda driver: driver.keep_seconds,
    )
    return {
        driver.system_name: driver.keep_seconds * SECOND_US for driver in sorted_drivers
    }


def format_history_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Format history rows for reports. Server times become `server_us`: they can be in 1601, which many tools reject."""
    return project(
        df,
        *(
            "unix_micros(servertime) AS server_us" if c == "servertime" else c
            for c in COLUMNS
        ),
        *extra_cols,
    )


def get_duplicate_rule(logger: Logger) -> str | None:
    """Return the `DUPLICATE_RULES` entry for the logger's database type, or None if there is no match."""
    database_type = (
        (logger.database_type or DEFAULT_DATABASE_TYPE).lower().replace(" ", "")
    )
    return next(
        (rule for keyword, rule in DUPLICATE_RULES.items() if keyword in database_type),
        None,
    )


def get_logger_folder_name(logger: Logger) -> str:
    """Return the folder name for the logger's table, escaped to prevent path traversal."""
    return quote(logger.table_name or DEFAULT_TABLE_NAME, safe="").replace(".", "%2E")


def seed_history_table(history_df: DataFrame, logger: Logger, folder: Folder) -> None:
    """Seed the logger's table with prior history unless it exists. Seeded rows precede all points in arrival order."""
    table = history_table(folder / get_logger_folder_name(logger))
    if not table.version:
        arrival_exprs = (
            {}
            if get_duplicate_rule(logger) == "first wins"
            else {"seq": f"{-(2**63)}L"}
        )
        table.append(with_month(extend(history_df, **arrival_exprs)))


def write(points: DataFrame, logger: Logger, folder: Folder) -> Table:
    """Write points to the logger's history table, handling duplicate keys according to its database type.

    A rejected load writes its duplicate keys to the `<table>.violations` table and raises `DuplicateKeyError`.
    """
    table = history_table(folder / get_logger_folder_name(logger))
    rule = get_duplicate_rule(logger)
    if rule == "first wins":
        table.insert_missing(deduplicate_keep_first(points))
    elif rule == "last wins":
        table.keep_last(
            _split_value_columns(
                last_per_key(_project_history_columns(points), KEY),
                *arrival_key(points),
            )
        )
    else:
        _append_or_reject(
            table,
            points,
            Table(folder / f"{get_logger_folder_name(logger)}.violations"),
        )
    return table


def append_if_unique(table: Table, points: DataFrame) -> DataFrame:
    """Append the points unless any key is duplicated or already stored. Return the violations (empty on success)."""
    keyed_df = project(
        points,
        "seq",
        "value_text",
        sys="system_name",
        nodeid=NODEID,
        sourcetime="source_time",
    ).distinct()
    key_stats_df = aggregate_by(
        keyed_df,
        KEY,
        points="count(*)",
        first_seq="min(seq)",
        last_seq="max(seq)",
        distinct_values="count(DISTINCT value_text)",
    )
    joined_df = key_stats_df.join(
        project(table.read(), *KEY, found="true"), KEY, "left"
    )
    duplicates_df = project(
        joined_df.where("points > 1 OR found"),
        *key_stats_df.columns,
        already_stored="found IS NOT NULL",
    )
    violations_df, stats = checkpoint_and_measure(duplicates_df, keys="count(*)")
    if not stats["keys"]:
        table.append(deduplicate_keep_first(points))
    return violations_df


def compare_with_history(points: DataFrame, history_df: DataFrame) -> DataFrame:
    """Reconcile points with stored history, giving each expected row a `verdict`: missing, matching or differing."""
    content_sql = "struct(numericvalue, stringvalue, status)"
    expected_df = deduplicate_keep_first(points)
    joined_df = expected_df.join(
        project(history_df, *KEY, stored=content_sql), KEY, "left"
    )
    verdict_sql = f"CASE WHEN stored IS NULL THEN 'missing' WHEN stored = {content_sql} THEN 'matching' ELSE 'differing' END"
    return project(joined_df, *expected_df.columns, verdict=verdict_sql)


def _append_or_reject(table: Table, points: DataFrame, violations_table: Table) -> None:
    """Insert the points or raise on duplicate keys. The arrival key is stored to distinguish replays from conflicts."""
    arrival_cols = arrival_key(points)
    incoming_df = _split_value_columns(
        deduplicate(_project_history_columns(points)), *arrival_cols
    )
    if not table.version:
        table.append(incoming_df.limit(0))
    existing_df = (
        table.read().join(incoming_df, KEY, "left_semi").selectExpr(*KEY, *arrival_cols)
    )
    counts_df = aggregate_by(
        incoming_df.selectExpr(*KEY, *arrival_cols).union(existing_df).distinct(),
        KEY,
        points="count(*)",
    )
    violations_df, stats = checkpoint_and_measure(
        counts_df.where("points > 1"), keys="count(*)"
    )
    if stats["keys"]:
        violations_table.replace(violations_df)
        raise DuplicateKeyError(f"the load repeats {stats['keys']} keys")
    table.insert_missing(incoming_df)


def _project_history_columns(points: DataFrame) -> DataFrame:
    return project(
        points,
        *arrival_key(points),
        "value_text",
        sys="system_name",
        nodeid=NODEID,
        address=ADDRESS,
        sourcetime="source_time",
        servertime="server_time",
        status="status_code",
    )


def _split_value_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Split `value_text` into `numericvalue` for numbers and `stringvalue` for everything else, including NaN."""
    parsed_df = extend(df, numericvalue=f"nanvl({parse_number('value_text')}, NULL)")
    split_df = extend(
        parsed_df, stringvalue="IF(numericvalue IS NULL, value_text, NULL)"
    )
    return with_month(split_df.selectExpr(*COLUMNS, *extra_cols))
