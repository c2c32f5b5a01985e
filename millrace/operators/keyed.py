"""Deduplicate rows by key. These operators are aggregations, so each task pre-aggregates its rows before the shuffle.

For rows flagged by `mark_file_backed`, only the duplicate candidates are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from millrace.frames import aggregate_by
from millrace.operators.key_filters import DuplicateKeyFilter
from millrace.operators.ordered import is_small, with_row_number
from millrace.workspace import checkpoint_and_measure

# DataFrame-level flags, stored in the metadata of the `seq` column.
_FREE_OF_REPEATS = "free_of_repeats"
_STORED = "stored"


def arrival_key(rows: DataFrame) -> tuple[str, ...]:
    """Return the columns that identify and order rows: `seq`, plus `part` if one arrival produced several rows."""
    return ("seq", "part") if "part" in rows.columns else ("seq",)


def deduplicate(rows: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, unless the rows are flagged by `mark_deduplicated`."""
    if _has_metadata_flag(rows, _FREE_OF_REPEATS):
        return rows
    key = list(arrival_key(rows))
    return _deduplicate_by_key(
        rows, key, lambda candidates: candidates.dropDuplicates(key)
    )


def deduplicate_and_number(rows: DataFrame) -> DataFrame:
    """Drop duplicate deliveries and add `number`, a zero-based row number in arrival order."""
    return with_row_number(
        rows, arrival_key(rows), copies=not _has_metadata_flag(rows, _FREE_OF_REPEATS)
    )


def mark_deduplicated(rows: DataFrame) -> DataFrame:
    """Flag rows as free of duplicate deliveries, so `deduplicate` skips its shuffle for them and any subset of them."""
    return _with_metadata_flag(rows, _FREE_OF_REPEATS, True)


def mark_file_backed(rows: DataFrame, file_backed: bool = True) -> DataFrame:
    """Flag whether rows are read directly from files, which makes rescanning them cheaper than checkpointing."""
    return _with_metadata_flag(rows, _STORED, file_backed)


def materialize_and_measure(
    rows: DataFrame, /, **measures: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `checkpoint_and_measure`, but skip the checkpoint for rows flagged by `mark_file_backed`."""
    if _has_metadata_flag(rows, _STORED):
        return rows, aggregate_by(rows, [], **measures).first().asDict()
    return checkpoint_and_measure(rows, **measures)


def first_per_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the first row for each key, by arrival order."""
    return _deduplicate_by_key(
        rows, key, lambda candidates: _select_row_per_key("min_by", candidates, key)
    )


def last_per_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the last row for each key, by arrival order."""
    return _deduplicate_by_key(
        rows, key, lambda candidates: _select_row_per_key("max_by", candidates, key)
    )


def _deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], resolve: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    # A key with no timestamp or counter identifies a whole series, so nearly every row has a duplicate key.
    is_high_cardinality = any(
        dtype != "string" for name, dtype in rows.dtypes if name in key
    )
    if is_high_cardinality and _has_metadata_flag(rows, _STORED):
        return DuplicateKeyFilter(key, rows).decide(
            mark_file_backed(rows, False), resolve
        )
    return resolve(mark_file_backed(rows, False))


def _select_row_per_key(
    agg_function: str, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    non_key_columns = ", ".join(name for name in rows.columns if name not in key)
    # This is a sort aggregate, which is fastest with high-cardinality columns first: timestamps before system names.
    dtypes = dict(rows.dtypes)
    sort_key = sorted(key, key=lambda name: dtypes[name] == "string")
    if is_small(rows):
        # A small table is read by only one or two tasks, so it is faster to do all the sorting after the shuffle.
        rows = rows.repartition(*sort_key)
    selected = aggregate_by(
        rows,
        sort_key,
        _row=f"{agg_function}(struct({non_key_columns}), ({', '.join(arrival_key(rows))}))",
    )
    return selected.selectExpr(
        *(name if name in key else f"_row.{name}" for name in rows.columns)
    )


def _has_metadata_flag(rows: DataFrame, flag: str) -> bool:
    return "seq" in rows.columns and rows.schema["seq"].metadata.get(flag, False)


def _with_metadata_flag(rows: DataFrame, flag: str, value: bool) -> DataFrame:
    if _has_metadata_flag(rows, flag) == value:
        return rows
    return rows.withMetadata("seq", rows.schema["seq"].metadata | {flag: value})
