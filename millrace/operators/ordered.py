"""Skew-resistant window functions that stay parallel when one group holds much of the table.

A standard window sends each group to one task, and in plant data a single high-frequency series can be a third of
all rows. `Groups` computes group sizes first. Large groups are range-partitioned into slices on the order column,
and the window runs per slice. State carried between slices (the previous row, the running sum) comes from one
summary row per slice. Results match the standard window exactly, and the rows are still shuffled only once.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr

from millrace.frames import estimate_size_bytes, extend, project, aggregate_by
from millrace.workspace import checkpoint

ROWS_PER_SLICE_SETTING = "spark.millrace.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 100_000

# Caps the number of large groups and of range bounds. Any group left out by the cap holds less than
# 1 / MAX_SLICES of the rows, as does a slice.
MAX_SLICES = 8192
_SLICES_PER_CORE = 8
_SAMPLES_PER_SLICE = 20
# Approximate on-disk size of a telemetry row. Used to skip counting tables whose files fit in one slice.
_STORED_BYTES_PER_ROW = 32

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class Scan:
    """A window function over `value`, split into four SQL templates so it can be evaluated per slice.

    `summary` aggregates a slice to one row, `across_slices` derives each slice's carry from its group's summaries,
    `within_slice` evaluates the function within one slice, and `combined` merges that result with the carry.
    """

    value: str
    summary: str
    across_slices: str
    within_slice: str
    combined: str
    backward: bool = False

    @property
    def counts_copies(self) -> bool:
        """Whether duplicate rows affect a slice's summary."""
        return self.summary.startswith("sum")


def lag(value: str) -> Scan:
    """Build a scan for the previous row's value, which is null in a group's first row."""
    return _offset_scan(value, "lag", "max_by")


def lead(value: str) -> Scan:
    """Build a scan for the next row's value, which is null in a group's last row."""
    return _offset_scan(value, "lead", "min_by")


def running_sum(value: str) -> Scan:
    """Build a scan for the cumulative sum of a non-null value, including the current row."""
    return _aggregate_scan(
        value,
        "sum",
        _PRECEDING_FRAME,
        _CUMULATIVE_FRAME,
        "{within} + coalesce({carry}, 0)",
    )


def running_max(value: str, *, including_self: bool = True) -> Scan:
    """Build a scan for the maximum value up to the current row."""
    return _aggregate_scan(
        value,
        "max",
        _PRECEDING_FRAME,
        _CUMULATIVE_FRAME if including_self else _PRECEDING_FRAME,
        "greatest({within}, {carry})",
    )


def running_min(value: str, *, backward: bool = False) -> Scan:
    """Build a scan for the minimum value up to the current row or, if `backward`, from the current row onward."""
    return _aggregate_scan(
        value,
        "min",
        _PRECEDING_FRAME,
        _CUMULATIVE_FRAME,
        "least({within}, {carry})",
        backward,
    )


def group_sum(value: str) -> Scan:
    """Build a scan for the sum over the whole group."""
    return _aggregate_scan(
        value, "sum", _UNBOUNDED_FRAME, _UNBOUNDED_FRAME, "coalesce({carry}, {within})"
    )


class Groups:
    """A grouping of a table by `keys` that detects skewed groups and splits them for windows and joins.

    Computing group sizes takes a pass over the key columns. Use the cheapest DataFrame that contains all rows to be
    scanned, such as the input before deduplication, and reuse the instance for every scan by these keys.
    `rows_per_slice` can lower the session's setting.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], rows_per_slice: float = math.inf
    ):
        spark = rows.sparkSession
        rows_per_slice = min(rows_per_slice, _get_rows_per_slice(spark))
        self.keys = list(keys)
        self._measured = rows
        self._cuts: dict[str, list[float]] = {}
        self._large, self._large_rows = None, 0
        if not _fits_one_slice(rows, rows_per_slice):
            sizes = aggregate_by(rows, self.keys, _size="count(*)").where(
                f"_size > {rows_per_slice}"
            )
            large_groups = sizes.orderBy(desc("_size")).limit(MAX_SLICES).toArrow()
            self._large_rows = sum(large_groups["_size"].to_pylist())
            self._large = (
                broadcast(spark.createDataFrame(large_groups, sizes.schema))
                if self._large_rows
                else None
            )
        self._slices = _compute_slice_count(spark, self._large_rows, rows_per_slice)

    def refined(self, *keys: str) -> Groups:
        """Subdivide the groups by additional keys. Sizes are recomputed only if there are large groups."""
        if self._large_rows:
            return Groups(self._measured.dropna(subset=keys), [*self.keys, *keys])
        subgroups = copy.copy(self)
        subgroups.keys = [*self.keys, *keys]
        return subgroups

    def crowded(self, column: str) -> bool:
        """Return whether one value of an input column has more rows in the large groups than a slice should hold."""
        return (
            self._large_rows > 0
            and len(self._cuts_of(self._measured, column)) < self._slices
        )

    def settled(self, rows: DataFrame) -> DataFrame:
        """Checkpoint an expensive input if there are large groups, since `scan` then reads it more than once."""
        return checkpoint(rows) if self._large_rows else rows

    def scan(
        self,
        rows: DataFrame,
        order: str | Sequence[str],
        /,
        once: bool = False,
        **scans: Scan,
    ) -> DataFrame:
        """Add a column per scan, evaluated within each group in the order of the given columns.

        Keys must not be null. Slices are ranges of the first order column, a non-null number or timestamp. `once`
        deduplicates on the keys and order columns, which needs no extra shuffle unless that column is `crowded`.
        """
        order = [order] if isinstance(order, str) else list(order)
        if once and self.crowded(order[0]):
            return self.scan(rows.dropDuplicates([*self.keys, *order]), order, **scans)
        if self._large_rows:
            with_carries, partition_keys = self._with_carries(
                rows, order, scans, once
            ), [*self.keys, "_slice"]
        else:
            with_carries, partition_keys = (
                extend(rows, **{_carry_column(name): "NULL" for name in scans}),
                self.keys,
            )
        if once:
            with_carries = _drop_adjacent_duplicates(
                with_carries, partition_keys, order
            )
        result_exprs = {
            name: _finish(scan, _carry_column(name), partition_keys, order)
            for name, scan in scans.items()
        }
        return project(with_carries, *rows.columns, **result_exprs)

    def salted(
        self, left: DataFrame, right: DataFrame, salt_by: str, name: str
    ) -> tuple[DataFrame, DataFrame]:
        """Add a salt column `name` to both sides of a join, where `left` holds the grouped rows.

        In large groups, `left` rows are salted by the hash of `salt_by` and `right` rows are replicated per salt.
        """
        if self._large is None:
            return extend(left, **{name: "0"}), extend(right, **{name: "0"})
        num_salts = (
            f"coalesce(int(ceil(_size / {self._large_rows} * {self._slices})), 1)"
        )
        return (
            project(
                self._with_size(left),
                *left.columns,
                f"pmod(xxhash64({salt_by}), {num_salts}) AS {name}",
            ),
            project(
                self._with_size(right),
                *right.columns,
                f"explode(sequence(0L, {num_salts} - 1)) AS {name}",
            ),
        )

    def _with_carries(
        self, rows: DataFrame, order: list[str], scans: Mapping[str, Scan], once: bool
    ) -> DataFrame:
        """Add `_slice` and, for each scan, a column with the state carried from the group's other slices."""
        sliced = self._slice(rows, order[0])
        slice_key = [*self.keys, "_slice"]
        skewed_rows = sliced.where("_slice >= 0")
        if once and any(scan.counts_copies for scan in scans.values()):
            skewed_rows = skewed_rows.dropDuplicates([*slice_key, *order])
        summaries, carries = {}, {}
        for name, scan in scans.items():
            summaries[name] = scan.summary.format(
                value=scan.value, order=", ".join(order)
            )
            cross_slice_window = _window_spec(self.keys, ["_slice"], scan.backward)
            carries[_carry_column(name)] = scan.across_slices.format(
                value=name, window=cross_slice_window
            )
        return sliced.join(
            project(
                aggregate_by(skewed_rows, slice_key, **summaries), *slice_key, **carries
            ),
            slice_key,
            "left",
        )

    def _with_size(self, rows: DataFrame) -> DataFrame:
        """Add `_size`, which is null unless the row's group is large."""
        same_group = expr(
            " AND ".join(f"member.{name} <=> large.{name}" for name in self.keys)
        )
        return (
            rows.alias("member")
            .join(self._large.alias("large"), same_group, "left")
            .selectExpr("member.*", "_size")
        )

    def _slice(self, rows: DataFrame, column: str) -> DataFrame:
        """Add `_slice`: the range index of `column` for rows in large groups, and -1 for all others."""
        bucketed = _with_range_id(
            self._with_size(rows), column, self._cuts_of(rows, column)
        )
        return project(bucketed, *rows.columns, _slice="IF(_size IS NULL, -1, _range)")

    def _cuts_of(self, rows: DataFrame, column: str) -> list[float]:
        if column not in self._measured.columns:
            return self._find_cuts(rows, column)
        if column not in self._cuts:
            self._cuts[column] = self._find_cuts(self._measured, column)
        return self._cuts[column]

    def _find_cuts(self, rows: DataFrame, column: str) -> list[float]:
        skewed_rows = self._with_size(rows.selectExpr(*self.keys, column)).where(
            "_size IS NOT NULL"
        )
        return _sample_range_bounds(skewed_rows, column, self._large_rows, self._slices)


def with_row_number(
    rows: DataFrame, order: Sequence[str], copies: bool = True
) -> DataFrame:
    """Deduplicate on the order columns and add `number`, a global zero-based row number.

    Each slice numbers its own rows, offset by the row count of all preceding slices. Pass `copies=False` if the
    input has no duplicates, so that rows are counted without shuffling their keys.
    """
    rows_per_slice = _get_rows_per_slice(rows.sparkSession)
    if (
        _fits_one_slice(rows, rows_per_slice)
        or (row_count := rows.count()) <= rows_per_slice
    ):
        single_slice = _drop_adjacent_duplicates(
            extend(rows, _range=f"pmod(hash({order[0]}), 1)"), ["_range"], order
        )
        return project(
            single_slice,
            *rows.columns,
            number=f"row_number() OVER ({_window_spec(['_range'], order)}) - 1L",
        )
    num_slices = _compute_slice_count(rows.sparkSession, row_count, rows_per_slice)
    bounds = _sample_range_bounds(rows, order[0], row_count, num_slices)
    bucketed = _with_range_id(rows, order[0], bounds)
    rows_to_count = (
        bucketed.selectExpr("_range", *order).distinct() if copies else bucketed
    )
    sizes = dict(rows_to_count.groupBy("_range").count().collect())
    offsets = ", ".join(
        f"{size}L"
        for size in accumulate((sizes.get(i, 0) for i in range(len(bounds))), initial=0)
    )
    if not copies:
        deduplicated = bucketed
    elif len(bounds) < num_slices:
        deduplicated = bucketed.dropDuplicates(list(order))
    else:
        deduplicated = _drop_adjacent_duplicates(bucketed, ["_range"], order)
    row_number_expr = f"array({offsets})[_range] + row_number() OVER ({_window_spec(['_range'], order)}) - 1"
    return project(deduplicated, *rows.columns, number=row_number_expr)


def is_small(rows: DataFrame) -> bool:
    """Return whether a table's files fit in a few slices, so that even its largest group cannot overload a task."""
    return _fits_one_slice(rows, 4 * _get_rows_per_slice(rows.sparkSession))


def _get_rows_per_slice(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE)))


def _fits_one_slice(rows: DataFrame, rows_per_slice: float) -> bool:
    return estimate_size_bytes(rows) <= _STORED_BYTES_PER_ROW * rows_per_slice


def _compute_slice_count(
    spark: SparkSession, row_count: int, rows_per_slice: float
) -> int:
    # Slices are hash-partitioned across tasks, so several per core are needed to balance the load.
    min_slices = _SLICES_PER_CORE * spark.sparkContext.defaultParallelism
    return min(max(math.ceil(row_count / rows_per_slice), min_slices), MAX_SLICES)


def _sample_range_bounds(
    rows: DataFrame, column: str, row_count: int, num_slices: int
) -> list[float]:
    """Estimate bounds for equal-sized slices; fewer if many values tie. Sampling affects balance, never results."""
    fraction = min(1.0, _SAMPLES_PER_SLICE * num_slices / max(row_count, 1))
    sample = rows.selectExpr(f"double({column})").sample(fraction, seed=0).collect()
    values = sorted(value for (value,) in sample if math.isfinite(value)) or [0.0]
    return sorted(
        {values[index * len(values) // num_slices] for index in range(num_slices)}
    )


def _with_range_id(rows: DataFrame, column: str, bounds: Sequence[float]) -> DataFrame:
    """Add `_range`, the number of bounds at or below the column's value."""
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol="_at", outputCol="_range"
    )
    return project(
        bucketizer.transform(extend(rows, _at=f"double({column})")),
        *rows.columns,
        _range="int(_range)",
    )


def _drop_adjacent_duplicates(
    rows: DataFrame, partition_keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    sort_key = f"struct({', '.join(order)})"
    return extend(
        rows,
        _copy=f"lag({sort_key}) OVER ({_window_spec(partition_keys, order)}) <=> {sort_key}",
    ).where("NOT _copy")


def _offset_scan(value: str, offset_function: str, summary_function: str) -> Scan:
    # Wrapping in a struct distinguishes a null value in the adjacent row from no adjacent row in this slice.
    shifted = offset_function + "({value}) OVER ({window})"
    wrapped = f"named_struct('held', {value})"
    return Scan(
        wrapped,
        summary_function + "({value}, ({order}))",
        shifted,
        shifted,
        "coalesce({within}, {carry}).held",
    )


def _aggregate_scan(
    value: str,
    function: str,
    slice_frame: str,
    rows: str,
    combined: str,
    backward: bool = False,
) -> Scan:
    agg_expr = function + "({value})"
    across_slices, within_slice = (
        f"{agg_expr} OVER ({{window}} {frame})" for frame in (slice_frame, rows)
    )
    return Scan(value, agg_expr, across_slices, within_slice, combined, backward)


def _carry_column(name: str) -> str:
    return f"_carry_{name}"


def _window_spec(
    keys: Sequence[str], order: Sequence[str], descending: bool = False
) -> str:
    order_by = ", ".join(f"{name} DESC" if descending else name for name in order)
    return f"PARTITION BY {', '.join(keys)} ORDER BY {order_by}"


def _finish(
    scan: Scan, carry_column: str, keys: Sequence[str], order: Sequence[str]
) -> str:
    within_slice = scan.within_slice.format(
        value=scan.value, window=_window_spec(keys, order, scan.backward)
    )
    return scan.combined.format(within=within_slice, carry=carry_column)
