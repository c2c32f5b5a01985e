"""Cluster rows into files by hour, so that a load reads and rewrites only the affected hours."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame

from millrace.frames import estimate_size_bytes

_HOUR_MS = 3_600_000
# Times before 1970 or after 2100 are clamped to the first or last hour, which bounds the number of buckets.
_MAX_HOUR = 130 * 366 * 24
_MAX_RANGES = 32
# Loads up to this size skip rebalancing, as they produce only a few small files anyway.
_SMALL_LOAD_BYTES = 64 << 20


@dataclass(frozen=True)
class HourBuckets:
    """Hourly buckets over a `column` of timestamps or epoch milliseconds."""

    column: str
    is_timestamp: bool

    @classmethod
    def of(cls, df: DataFrame, column: str) -> HourBuckets:
        """Create hourly buckets for `column`, reading its type from the schema of `df`."""
        return cls(column, dict(df.dtypes)[column] == "timestamp")

    @property
    def number(self) -> str:
        """SQL expression for a row's bucket number, in hours since the epoch."""
        millis = f"unix_millis({self.column})" if self.is_timestamp else self.column
        return f"least(greatest({millis} DIV {_HOUR_MS}, 0), {_MAX_HOUR})"

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance a large load by hour. Spark splits any hour that is too large for one task."""
        if estimate_size_bytes(df) <= _SMALL_LOAD_BYTES:
            return df
        return (
            df.selectExpr("*", f"{self.number} AS _hour")
            .hint("rebalance", "_hour")
            .drop("_hour")
        )

    def among(self, hours: Collection[int]) -> str:
        """Build a data-skipping predicate that matches all rows in `hours` and excludes the widest gaps around them."""
        hour_pairs = pairwise([-1, *sorted(hours), _MAX_HOUR + 1])
        gaps = sorted(
            ((lower + 1, upper) for lower, upper in hour_pairs if upper > lower + 1),
            key=lambda gap: gap[0] - gap[1],
        )
        cast_fn = "timestamp_millis" if self.is_timestamp else "bigint"
        predicates = ["true"]
        for start, end in gaps[:_MAX_RANGES]:
            bounds = [f"{self.column} < {cast_fn}({start * _HOUR_MS})"] * (start > 0)
            bounds += [f"{self.column} >= {cast_fn}({end * _HOUR_MS})"] * (
                end <= _MAX_HOUR
            )
            predicates.append(f"({' OR '.join(bounds) or 'false'})")
        return " AND ".join(predicates)
