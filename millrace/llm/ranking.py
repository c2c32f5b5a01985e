"""The first rows of every group, without sorting a large group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.frames import extend

ROWS_PER_TASK = 1_000_000


def top_k_per_group(
    rows: DataFrame, group: str, order: str, count: int, most_rows: int
) -> DataFrame:
    """The first `count` rows of each `group` in the given SQL `order`, with their `rank` from 1.

    `most_rows` estimates the largest group. While that is more than a task should sort, the groups are dealt into
    heats, and only the best of each heat go on. The estimate affects the plan, never the result.
    """

    def leaders(entrants: DataFrame, heat: str) -> DataFrame:
        ranked = extend(
            entrants, rank=f"row_number() OVER (PARTITION BY {heat} ORDER BY {order})"
        )
        return ranked.where(f"rank <= {count}")

    while (heats := -(-most_rows // max(ROWS_PER_TASK, 4 * count))) > 1:
        rows = leaders(rows, f"{group}, pmod(xxhash64(struct(*)), {heats})").drop(
            "rank"
        )
        most_rows = heats * count
    return leaders(rows, group)
