"""Distributed suffix array with longest common prefixes (LCP), built by prefix doubling (Manber and Myers, 1993).

Uses only DataFrame functions. Each iteration ranks the distinct rank pairs, so identical suffixes share one row there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, monotonically_increasing_id

from millrace.frames import extend, project, union_all
from millrace.llm.storage import MaterializedTable
from millrace.operators.ordered import Groups, lag

_MIN_ROWS_PER_SLICE = 200
# A pair takes a few hundred bytes. Broadcasting the last few pairs avoids two shuffles of the full suffix table.
_MAX_BROADCAST_PAIRS = 20_000


def build_suffix_array(symbols: MaterializedTable) -> tuple[DataFrame, Groups]:
    """Sort the suffixes of multiple sequences.

    `symbols` has one row per position: `at` (consecutive within a sequence), `symbol`, the sequence `length` and the
    number of symbols `remaining` from that position. Returns the same rows and columns, plus `place`, which increases
    in sort order, and `lcp`, the length of the prefix shared with the previous suffix. Also returns the suffixes
    grouped by first symbol, for further scans in that order.
    """
    iterations = _run_prefix_doubling(symbols)
    ranked_df = union_all(
        table.rows.where("next_rank IS NULL").drop("next_rank", "rank")
        for table in iterations
    )
    sorted_suffixes = MaterializedTable(
        _add_ordered_id(ranked_df, "place", "ranks", "at")
    )
    for table in iterations:
        table.release()

    groups = build_balanced_groups(sorted_suffixes, "symbol")
    pairs_df = groups.scan(
        sorted_suffixes.rows, "place", theirs=lag("struct(at, ranks, remaining)")
    )
    output_columns = [*symbols.rows.columns, "place"]
    initial_pairs_df = project(
        pairs_df,
        *output_columns,
        "theirs",
        mine="struct(at, ranks, remaining)",
        lcp="0L",
    )
    return (
        _compute_lcp(initial_pairs_df, sorted_suffixes.rows).select(
            *output_columns, "lcp"
        ),
        groups,
    )


def build_balanced_groups(suffixes: MaterializedTable, *keys: str) -> Groups:
    """Group suffixes by `keys`, slicing large groups to avoid skewed tasks."""
    num_partitions = int(
        suffixes.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return Groups(
        suffixes.rows,
        keys,
        max(suffixes.count // (2 * num_partitions), _MIN_ROWS_PER_SLICE),
    )


def _add_ordered_id(df: DataFrame, name: str, *order: str) -> DataFrame:
    """Add a non-consecutive ID that increases with the `order` columns, which must form a unique key."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_df.withColumn(name, monotonically_increasing_id())


def _run_prefix_doubling(symbols: MaterializedTable) -> list[MaterializedTable]:
    """Return one table per iteration. In the k-th, `ranks` ends with the rank of each suffix's first 2^k symbols.

    A sequence drops out once 2^k covers its full length, which is marked by a null `next_rank`. Comparing the final
    `ranks` of any two suffixes gives the same order as comparing their symbols.
    """
    df = project(symbols.rows, "*", rank="symbol", ranks="array(symbol)")
    iterations = []
    while True:
        offset = 1 << len(iterations)
        lead_expr = (
            f"lead(rank, {offset}, -1L) OVER (PARTITION BY at + remaining ORDER BY at)"
        )
        iterations.append(
            MaterializedTable(
                extend(df, next_rank=f"if(length > {offset}, {lead_expr}, NULL)"),
                open="count(next_rank)",
            )
        )
        if not iterations[-1].measured["open"]:
            return iterations
        active_df = iterations[-1].rows.where("next_rank IS NOT NULL")
        rank_keys = ["rank", "next_rank"]
        ranked_df = active_df.join(
            _add_ordered_id(
                active_df.select(*rank_keys).distinct(), "name", *rank_keys
            ),
            rank_keys,
        )
        df = project(
            ranked_df,
            *symbols.rows.columns,
            rank="name",
            ranks="array_append(ranks, name)",
        )


def _compute_lcp(pairs_df: DataFrame, suffixes_df: DataFrame) -> DataFrame:
    """Increment `lcp` by the common prefix length of the suffixes `mine` and `theirs`.

    If their first k + 1 ranks match, so do their first 2^k symbols. Both suffixes then advance past those symbols,
    and the few pairs that have not reached a mismatch or the end of a sequence are compared again.
    """
    matching_levels = "coalesce(array_size(filter(zip_with(mine.ranks, theirs.ranks, (a, b) -> a = b), same -> same)), 0)"
    min_remaining = "least(mine.remaining, theirs.remaining)"
    left_df = project(suffixes_df, my_next="at", mine="struct(at, ranks, remaining)")
    right_df = project(
        suffixes_df, their_next="at", theirs="struct(at, ranks, remaining)"
    )
    finished_dfs = []
    while True:
        compared_df = extend(
            pairs_df,
            gain=f"least(shiftleft(1L, {matching_levels}) DIV 2, {min_remaining})",
        )
        advanced_df = extend(
            compared_df,
            lcp="lcp + gain",
            my_next="mine.at + gain",
            their_next="theirs.at + gain",
            open=f"gain > 1 AND gain < {min_remaining}",
        )
        table = MaterializedTable(
            advanced_df.drop("mine", "theirs"), open="count_if(open)"
        )
        finished_dfs.append(table.rows.where("NOT open"))
        if not table.measured["open"]:
            return union_all(finished_dfs)
        maybe_broadcast = (
            broadcast
            if table.measured["open"] <= _MAX_BROADCAST_PAIRS
            else lambda df: df
        )
        pairs_df = maybe_broadcast(
            maybe_broadcast(table.rows.where("open")).join(left_df, "my_next")
        ).join(right_df, "their_next")
