"""A history table in plain partitioned Parquet, with upserts and physical deletion of expired rows.

The table is partitioned by month and day, and a load overwrites only the daily partitions it affects. New files are
staged first and then moved into place one partition at a time, so an interrupted load resumes with the pending ones.

A run deletes files only from folders it created. A later run therefore copies the table to a new folder before its
first change, and leaves the old folder for the operator to clean up. If the table is registered in Spark's catalog,
its location and partitions are kept in sync.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame

from millrace.frames import extend, project, aggregate_by, union_all
from millrace.functions.literals import is_in, switch
from millrace.functions.times import utc_day
from millrace.operators.key_filters import DuplicateKeyFilter
from millrace.sinks.catalog import ExternalTable
from millrace.sinks.history import COLUMNS, KEY, MONTH, with_month
from millrace.sources.tables import SCHEMAS
from millrace.workspace import Folder, ManagedFolder, checkpoint

DAY_COLUMN = "source_day"

_SCHEMA = f"{SCHEMAS['stored_history']}, seq bigint, {MONTH} date, {DAY_COLUMN} date"
# A load is committed once its list of days to drop exists. Days with staged files are overwritten by those files.
_PENDING_ROWS = "_pending_rows"
_PENDING_DAYS = "_pending_days.json"
_PENDING_ROWS_PATH = f"{_PENDING_ROWS}/rows"


class RollingHistory:
    """The history table under `output`, initialized from `stored`, with per-system retention set by `retention_us`.

    In addition to the history columns, each row has the `seq` of its point, which is null for rows from `stored`.
    If `name` is given, the table is registered in the catalog. A name used by another output's history is rejected.
    """

    def __init__(
        self,
        output: Folder,
        stored: DataFrame,
        retention_us: Mapping[str, int],
        name: str | None = None,
    ):
        self._output, self._keep_us = output, retention_us
        self._listing = (
            ExternalTable(output.spark, name, _SCHEMA, [MONTH, DAY_COLUMN])
            if name
            else None
        )
        if (
            self._listing
            and self._listing.path
            and not self._listing.path.startswith((output / "history").path)
        ):
            raise ValueError(
                f"The name {name!r} belongs to the history in {self._listing.path}."
            )
        self._copies = max(
            (
                int(name.partition("-")[2] or 1)
                for name in output.names("history{,-[0-9]*}")
            ),
            default=0,
        )
        self.folder = output / _get_folder_name(self._copies)
        if not self._copies:
            self._copy(_with_partition_columns(extend(stored, seq="bigint(NULL)")))
        # Cache the min and max time per day and system with a retention period, to avoid a table scan on every load.
        self._extents: dict[tuple[date, str], tuple[int, int]] | None = None
        self._list()
        self._finish()

    def read(self) -> DataFrame:
        """Read the table from `folder` as plain Parquet."""
        return self._read(self.folder)

    def merge(self, df: DataFrame) -> dict[str, int]:
        """Upsert history rows and delete expired ones. `df` must have one row per key and include `seq`.

        Returns the cutoff of each system with a retention period: its latest time minus that period, in microseconds.
        """
        self._finish()
        if self._extents is None:
            self._extents = self._extents_of(self.read())
        df = checkpoint(_with_partition_columns(df))
        incoming_extents = self._extents_of(df)
        cutoffs: dict[str, int] = {}
        for (_, system), (_, max_us) in [
            *self._extents.items(),
            *incoming_extents.items(),
        ]:
            if system is not None:
                cutoff = max_us - self._keep_us[system]
                cutoffs[system] = max(cutoffs.get(system, cutoff), cutoff)
        retention_filter = (
            f"(unix_micros(sourcetime) >= {switch('sys', cutoffs)}) IS NOT FALSE"
        )

        stored = self.read().where(
            _day_filter_sql({day for day, _ in incoming_extents})
        )
        df = df.where(retention_filter)
        key_filter = DuplicateKeyFilter(KEY, stored, df)
        stored_keys_df = project(key_filter.contested(stored), *KEY, stored_seq="seq")
        newer_df = (
            key_filter.contested(df)
            .join(stored_keys_df, KEY, "left")
            .where("(seq > stored_seq) IS NOT FALSE")
        )
        upserts_df = checkpoint(newer_df.drop("stored_seq"))
        changes_df = union_all([upserts_df, key_filter.unopposed(df)])
        days = {
            day
            for (day, system), (min_us, _) in self._extents.items()
            if min_us < cutoffs.get(system, min_us)
        }
        days |= {day for (day,) in changes_df.select(DAY_COLUMN).distinct().collect()}
        if days:
            self._own()
            unexpired_df = self.read().where(
                f"{_day_filter_sql(days)} AND {retention_filter}"
            )
            unchanged_df = key_filter.decide(
                unexpired_df,
                lambda candidates: candidates.join(upserts_df, KEY, "left_anti"),
            )
            self.folder.remove(_PENDING_ROWS)
            self._save(
                union_all([unchanged_df, changes_df]), self.folder / _PENDING_ROWS_PATH
            )
            staged_extents = self._extents_of(
                self._read(self.folder / _PENDING_ROWS_PATH)
            )
            self.folder.publish_text(
                _PENDING_DAYS,
                json.dumps(sorted(map(str, days - {day for day, _ in staged_extents}))),
            )
            self._extents = {
                key: extent
                for key, extent in self._extents.items()
                if key[0] not in days
            } | staged_extents
            self._finish()
        return cutoffs

    def _finish(self) -> None:
        """Apply any pending partition changes from a committed load."""
        if not self.folder.has(_PENDING_DAYS):
            return
        days_to_drop = set(
            map(date.fromisoformat, json.loads(self.folder.read_text(_PENDING_DAYS)))
        )
        staged_days = _list_partition_days(self.folder / _PENDING_ROWS_PATH)
        if not isinstance(self.folder, ManagedFolder):
            unchanged_df = self.read().where(
                f"NOT {_day_filter_sql(days_to_drop | staged_days)}"
            )
            self._copy(
                union_all([unchanged_df, self._read(self.folder / _PENDING_ROWS_PATH)])
            )
            return
        for day in sorted(staged_days):
            self._write(_get_partition_path(day))
        self._drop(list(map(_get_partition_path, days_to_drop)))
        self._list()
        self.folder.remove(_PENDING_DAYS)
        self.folder.remove(_PENDING_ROWS)

    def _write(self, partition: str) -> None:
        self.folder.remove(partition)
        self.folder.move(f"{_PENDING_ROWS_PATH}/{partition}", partition)

    def _drop(self, partitions: Collection[str]) -> None:
        if self._listing:
            self._listing.drop(partitions)
        for partition in partitions:
            self.folder.remove(partition)
            month = partition.partition("/")[0]
            if not self.folder.names(f"{month}/{DAY_COLUMN}=*"):
                self.folder.remove(month)

    def _list(self) -> None:
        if self._listing:
            self._listing.show(
                self.folder,
                list(
                    map(_get_partition_path, sorted(_list_partition_days(self.folder)))
                ),
            )

    def _own(self) -> None:
        if not isinstance(self.folder, ManagedFolder):
            self._copy(self.read())

    def _copy(self, df: DataFrame) -> None:
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        self._save(df, self._output / staging_dir)
        self.folder = ManagedFolder.from_draft(
            self._output, staging_dir, _get_folder_name(self._copies + 1)
        )
        self._copies += 1
        self._list()

    def _extents_of(self, df: DataFrame) -> dict[tuple[date, str], tuple[int, int]]:
        """Return the min and max time per day and system. Systems with no retention period are grouped under None."""
        system_expr = f"IF({is_in('sys', self._keep_us)}, sys, NULL) AS sys"
        aggregations = {
            func: f"unix_micros({func}(sourcetime))" for func in ("min", "max")
        }
        return {
            row[:2]: row[2:]
            for row in aggregate_by(
                df, [DAY_COLUMN, system_expr], **aggregations
            ).collect()
        }

    @staticmethod
    def _read(folder: Folder) -> DataFrame:
        return folder.spark.read.schema(_SCHEMA).parquet(folder.path)

    @staticmethod
    def _save(df: DataFrame, folder: Folder) -> None:
        sorted_df = df.hint("rebalance", DAY_COLUMN).sortWithinPartitions(
            MONTH, DAY_COLUMN, *KEY
        )
        sorted_df.write.parquet(folder.path, partitionBy=[MONTH, DAY_COLUMN])


def _get_folder_name(copy_number: int) -> str:
    return "history" if copy_number <= 1 else f"history-{copy_number}"


def _get_partition_path(day: date) -> str:
    return f"{MONTH}={day.replace(day=1)}/{DAY_COLUMN}={day}"


def _list_partition_days(folder: Folder) -> set[date]:
    return {
        date.fromisoformat(name.partition("=")[2])
        for name in folder.names(f"{MONTH}=*/{DAY_COLUMN}=*")
    }


def _with_partition_columns(df: DataFrame) -> DataFrame:
    return extend(
        with_month(df.select(*COLUMNS, "seq")), **{DAY_COLUMN: utc_day("sourcetime")}
    )


def _day_filter_sql(days: Collection[date]) -> str:
    return is_in(f"string({DAY_COLUMN})", map(str, days))
