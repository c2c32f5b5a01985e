"""A versioned output table that tolerates repeated and interrupted loads without losing or duplicating rows.

Overwriting Parquet in place loses data if a job fails midway, so every write goes to a new `load=<id>` folder and is
committed only once a `_versions/<n>.json` manifest lists it. Data files are never deleted. Assumes a single writer.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import LongType, StructType

from millrace.execution import run_concurrently
from millrace.frames import create_small_dataframe, project, aggregate_by, union_all
from millrace.operators.key_filters import DuplicateKeyFilter
from millrace.operators.keyed import (
    arrival_key,
    mark_file_backed,
    materialize_and_measure,
)
from millrace.sinks.clustering import HourBuckets
from millrace.workspace import Folder, checkpoint_and_measure

# Updating a row rewrites its whole file, so this limits write amplification.
ROWS_PER_FILE = 1_000_000

_RELATIVE_FILE_PATH_SQL = (
    "'load=' || substring_index(_metadata.file_path, '/load=', -1)"
)


@dataclass(frozen=True)
class Table:
    """A versioned table in `folder`, created on first write.

    `key` lists the non-null primary key columns. `partition` is a low-cardinality column derived from the key, such
    as a month, and `time` is a key column; a load reads only the partitions and hours it affects. Writes that pass
    a streaming `batch` ID are idempotent: a batch that is already committed is skipped.
    """

    folder: Folder
    key: Sequence[str] = ()
    partition: str | None = None
    time: str | None = None
    file_format: str = "parquet"

    @property
    def version(self) -> int:
        """The number of commits, or 0 if the table does not exist. Uses exponential search to avoid listing files."""
        upper_bound = 1
        while self.folder.has(_get_version_path(upper_bound)):
            upper_bound *= 2
        versions = range(1, upper_bound)
        return bisect_left(
            versions,
            True,
            upper_bound // 2,
            key=lambda v: not self.folder.has(_get_version_path(v)),
        )

    @property
    def last_batch(self) -> int:
        """The highest committed batch ID, or -1 if there is none."""
        return self._state()["batch"]

    def paths(self) -> list[str]:
        """Return the folders and files that make up the current snapshot, for external Parquet readers."""
        return [(self.folder / part).path for part in self._state()["parts"]]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        manifest = self._state()
        return self._load(
            manifest,
            [part for part in manifest["parts"] if _is_in_partitions(part, partitions)],
        )

    def changes(self, since: int) -> DataFrame:
        """Return the rows inserted or updated after version `since`."""
        manifests = [
            self._state(version)
            for version in range(max(since, 0) + 1, self.version + 1)
        ]
        return self._load(
            self._state(),
            [part for manifest in manifests for part in manifest["added"]],
        )

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append rows atomically."""
        self.replace(df, partitions=(), batch=batch)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        batch: int | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions."""
        manifest = self._state()
        if batch is None or batch > manifest["batch"]:
            retained_parts = [
                part
                for part in manifest["parts"]
                if not _is_in_partitions(part, partitions)
            ]
            self._commit(
                manifest | {"schema": df.schema.jsonValue()},
                retained_parts,
                self._write(df),
                batch,
            )

    def compact(self) -> None:
        """Compact many small loads into one. This is not recorded as a data change, so nothing is re-exported."""
        self._commit(self._state(), self._write(self.read()), [], None)

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is not in the table."""
        if not self.version:
            return df
        df, stored_df = self._with_rivals(df, self._state())
        if not self.partition and stored_df.selectExpr(*self.key).isEmpty():
            return df
        key_filter = self._contest(df, stored_df)
        stored_keys_df = key_filter.contested(stored_df).selectExpr(*self.key)
        new_df = key_filter.decide(
            df,
            lambda candidates: candidates.join(
                stored_keys_df, list(self.key), "left_anti"
            ),
        )
        return mark_file_backed(new_df.selectExpr(*df.columns), False)

    def insert_missing(self, df: DataFrame) -> None:
        """Insert rows with new keys and leave existing rows unchanged. `df` must have one row per key."""
        if self.version:
            df, stats = materialize_and_measure(self.missing(df), rows="count(*)")
            if not stats["rows"]:
                return
        self.append(df)

    def keep_last(self, df: DataFrame) -> None:
        """Upsert rows, keeping the latest arrival. `df` must have one row per key and include the arrival key."""
        new_order, old_order = (
            ", ".join(f"{side}.{name}" for name in arrival_key(df))
            for side in ("new", "old")
        )
        self.upsert(df, when=f"({new_order}) > ({old_order})")

    def upsert(
        self,
        df: DataFrame,
        *,
        when: str = "true",
        update: Mapping[str, str] | None = None,
        batch: int | None = None,
    ) -> None:
        """Upsert rows like SQL MERGE, rewriting only files that contain a changed row. `df` must have one row per key.

        `when` is the condition for replacing a matched row, and `update` overrides individual columns of a matched
        row. Both can reference the stored row as `old` and the incoming row as `new`.
        """
        manifest, key = self._state(), list(self.key)
        if not manifest["version"] or (
            batch is not None and batch <= manifest["batch"]
        ):
            self.append(df, batch)
            return
        df, stored_df = self._with_rivals(df, manifest)
        key_filter = self._contest(df, stored_df)
        row_struct = f"struct({', '.join(df.columns)})"
        inserts_df, df, stored_df = (
            key_filter.unopposed(df),
            key_filter.contested(df),
            key_filter.contested(stored_df),
        )
        joined_df = project(df, *key, new=row_struct).join(
            project(stored_df, *key, "_file", old=row_struct), key, "left"
        )
        update_exprs = {
            name: f"IF({when}, new.{name}, old.{name})" for name in df.columns
        } | dict(update or {})
        columns = {
            name: f"IF(old IS NULL, new.{name}, {sql})"
            for name, sql in update_exprs.items()
        }
        diff_df = (
            project(joined_df, "_file", "old", **columns)
            .where(f"NOT old <=> {row_struct}")
            .drop("old")
        )
        changes_df, stats = checkpoint_and_measure(
            diff_df, rows="count(*)", files="to_json(collect_set(_file))"
        )
        if not stats["rows"] and batch is None and inserts_df.isEmpty():
            return
        files = [unquote(file) for file in json.loads(stats["files"])]
        updated_keys_df = changes_df.where("_file IS NOT NULL").select(key)
        unchanged_df = key_filter.decide(
            self._load(manifest, files),
            lambda old: old.join(updated_keys_df, key, "left_anti"),
        )
        added_parts, rewritten_parts = run_concurrently(
            df.sparkSession,
            lambda: self._write(union_all([changes_df.drop("_file"), inserts_df])),
            lambda: self._write(unchanged_df) if files else [],
        )
        self._commit(
            manifest,
            self._without(manifest["parts"], set(files)) + rewritten_parts,
            added_parts,
            batch,
        )

    def export_lines(self, folder: Folder, line_expr: str) -> None:
        """Export incrementally to gzipped text, writing `line_expr` for the `changes` since the last export."""
        export_table = Table(folder, file_format="text")
        export_table.append(
            project(self.changes(export_table.last_batch), value=line_expr),
            batch=self.version,
        )

    def unused_paths(self) -> list[str]:
        """Return superseded and uncommitted paths, which are safe to delete while no job is using the table."""
        active_parts = set(self._state()["parts"])
        all_parts = [
            part
            for load_dir in self.folder.names("load=*")
            for part in self._parts_of(load_dir)
        ]
        return [
            (self.folder / part).path for part in self._without(all_parts, active_parts)
        ]

    def _state(self, version: int | None = None) -> dict:
        version = self.version if version is None else version
        manifest = (
            json.loads(self.folder.read_text(_get_version_path(version)))
            if version
            else {}
        )
        return (
            {"schema": None, "parts": [], "added": [], "batch": -1}
            | manifest
            | {"version": version}
        )

    def _commit(
        self,
        manifest: dict,
        retained_parts: list[str],
        added_parts: list[str],
        batch: int | None,
    ) -> None:
        batch = manifest["batch"] if batch is None else batch
        new_manifest = {
            "schema": manifest["schema"],
            "parts": retained_parts + added_parts,
            "added": added_parts,
            "batch": batch,
        }
        self.folder.publish_text(
            _get_version_path(manifest["version"] + 1), json.dumps(new_manifest)
        )

    def _load(self, manifest: dict, parts: list[str], **extra_cols: str) -> DataFrame:
        if manifest["schema"] is None:
            raise FileNotFoundError(f"There is no table in {self.folder.path}.")
        schema = StructType.fromJson(manifest["schema"])
        if not parts:
            return project(
                create_small_dataframe(self.folder.spark, [], schema),
                "*",
                **dict.fromkeys(extra_cols, "string(NULL)"),
            )
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        df = reader.load(
            [(self.folder / part).path for part in parts], self.file_format
        )
        return project(df, *schema.names, **extra_cols)

    def _write(self, df: DataFrame) -> list[str]:
        load_dir = f"load={uuid.uuid4()}"
        if self.time:
            buckets = HourBuckets.of(df, self.time)
            df = buckets.gathered(df).sortWithinPartitions(
                self.partition, expr(buckets.number), *self.key
            )
        # Every text reader supports gzip, whereas zstd is portable only inside Parquet.
        compression = "zstd" if self.file_format == "parquet" else "gzip"
        writer = df.write.options(
            compression=compression, maxRecordsPerFile=ROWS_PER_FILE
        )
        writer.save(
            (self.folder / load_dir).path, self.file_format, partitionBy=self.partition
        )
        return self._parts_of(load_dir)

    def _parts_of(self, load_dir: str) -> list[str]:
        if not self.partition:
            return [load_dir]
        return [
            f"{load_dir}/{name}"
            for name in self.folder.names(f"{load_dir}/{self.partition}=*")
        ]

    def _without(self, parts: list[str], excluded: set[str]) -> list[str]:
        """Return `parts` minus `excluded`. A folder containing an excluded file is expanded to its remaining files."""
        expanded_dirs = {path.rpartition("/")[0] for path in excluded} & set(parts)
        files = [
            f"{part}/{name}"
            for part in sorted(expanded_dirs)
            for name in self.folder.names(f"{part}/part-*")
        ]
        return [
            part
            for part in parts + files
            if part not in excluded and part not in expanded_dirs
        ]

    def _contest(self, df: DataFrame, stored_df: DataFrame) -> DuplicateKeyFilter:
        """Build the key filter. Time series keys are mostly new and can skip the join; other tables update widely."""
        return (
            DuplicateKeyFilter(self.key, df, stored_df)
            if self.time
            else DuplicateKeyFilter(self.key)
        )

    def _with_rivals(
        self, df: DataFrame, manifest: dict
    ) -> tuple[DataFrame, DataFrame]:
        """Return the incoming rows and the stored rows that could match their keys, the latter with a `_file` column."""
        leading_col, partitions, predicate = self.key[0], None, "true"
        if self.partition:
            buckets = self.time and HourBuckets.of(df, self.time)
            exprs = {
                "touched": f"string({self.partition})",
                "hours": buckets.number if buckets else "0",
            }
            df, stats = checkpoint_and_measure(
                df, **{n: f"to_json(collect_set({x}))" for n, x in exprs.items()}
            )
            partitions = json.loads(stats["touched"])
            predicate = (
                buckets.among(json.loads(stats["hours"])) if buckets else predicate
            )
        elif isinstance(df.schema[leading_col].dataType, LongType):
            # Keys that start with a counter usually increase across loads, so file statistics can prune older loads.
            df, stats = materialize_and_measure(
                df, lowest=f"coalesce(min({leading_col}), 0)"
            )
            predicate = f"{leading_col} >= {stats['lowest']}"
        parts = [
            part for part in manifest["parts"] if _is_in_partitions(part, partitions)
        ]
        return df, self._load(manifest, parts, _file=_RELATIVE_FILE_PATH_SQL).where(
            predicate
        )


@dataclass(frozen=True)
class ChangeLog:
    """A keyed merge-on-read table for streaming data that has scattered updates or grows continuously.

    Each batch appends its new and changed rows without rewriting files, and reads select the latest version per key.
    Every `compact_every` batches, compaction drops the older versions from the snapshot.
    """

    folder: Folder
    key: Sequence[str]
    compact_every: int = 50

    @property
    def exists(self) -> bool:
        """Whether any batch has been written."""
        return Table(self.folder).version > 0

    def record(
        self,
        df: DataFrame,
        batch: int,
        deleted: str = "false",
        version: str | None = None,
    ) -> None:
        """Append a batch with one row per key. Rows matching the `deleted` condition become tombstones.

        `version` is an optional expression that orders a key's rows from oldest to newest. It defaults to the batch ID.
        """
        table = Table(self.folder)
        table.append(
            project(df, "*", _deleted=deleted, _version=version or f"{batch}L"), batch
        )
        if len(table.paths()) > self.compact_every:
            table.replace(self._newest(table.read()))

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current rows. `prefilter` runs first and must retain the latest version of every key it keeps."""
        return self._newest(prefilter(Table(self.folder).read())).drop(
            "_deleted", "_version"
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_df = aggregate_by(
            df, self.key, _row=f"max_by(struct({', '.join(df.columns)}), _version)"
        )
        return latest_df.selectExpr("_row.*").where("NOT _deleted")


def _get_version_path(version: int) -> str:
    return f"_versions/{version:012}.json"


def _is_in_partitions(part: str, partitions: Collection[str] | None) -> bool:
    """Return whether a path like `load=<id>/month=2025-03-01` is in one of the partitions. None matches all."""
    value = unquote(f"{part}/".split("/")[1].partition("=")[2])
    return (
        partitions is None
        or ("" if value == "__HIVE_DEFAULT_PARTITION__" else value) in partitions
    )
