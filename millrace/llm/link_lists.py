"""Top-k adjacency lists, used for both the nodes of a nearest-neighbour graph and the queries against it.

Each row has `node`, the non-negative hash of its vector; `vector`, serialized as float32 bytes; and `links` with their
`scores`, in descending score order. `fresh` flags the links added in the last iteration. Rows are processed in blocks
partitioned by hash range, so block sizes are balanced regardless of the vector distribution.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from millrace.frames import extend
from millrace.llm.arrays import (
    lengths_to_offsets,
    from_lists,
    from_strings,
    offsets_to_row_indices,
    run_starts,
    to_lists,
)
from millrace.llm.storage import MaterializedTable

ADJACENCY_SCHEMA = "node bigint, vector binary, links array<bigint>, scores array<float>, fresh array<boolean>"
CANDIDATE_SCHEMA = "node bigint, links array<bigint>, scores array<float>"

_HASH_MULTIPLIER = 0x1E3779B97F4A7C15


@dataclass(frozen=True)
class HashRangePartitioner:
    """Partitions the hash space into `count` contiguous ranges, called blocks."""

    count: int

    @property
    def width(self) -> int:
        """The number of hash values per block."""
        return min(2**63 // self.count + 1, 2**63 - 1)

    def of(self, column: str) -> str:
        """Return SQL that maps a hash column to its block ID."""
        return f"{column} DIV {self.width}"

    def group(self, df: DataFrame) -> GroupedData:
        """Group rows by the block ID of their `node`."""
        return extend(df, block=self.of("node")).groupBy("block")


def score_threshold_sql(keep: int) -> str:
    """Return SQL for the score a candidate must exceed to enter the top `keep`."""
    return f"coalesce(get(scores, {keep - 1}), float('-inf'))"


def merge_candidates(
    lists: DataFrame, offers: DataFrame, blocks: HashRangePartitioner, keep: int
) -> MaterializedTable:
    """Merge candidates into each adjacency list and retain the top `keep`. The `fresh` metric counts the new links."""
    merged = (
        blocks.group(lists)
        .cogroup(blocks.group(offers))
        .applyInArrow(partial(_merge, keep=keep), ADJACENCY_SCHEMA)
    )
    return MaterializedTable(
        merged, fresh="coalesce(sum(size(array_remove(fresh, false))), 0)"
    )


def to_vector_matrix(table: pa.Table) -> np.ndarray:
    """Decode the `vector` column of a non-empty table into a matrix."""
    return (
        from_strings(table["vector"])[0].copy().view(np.float32).reshape(len(table), -1)
    )


def build_candidates_table(
    nodes: np.ndarray,
    node_indices: np.ndarray,
    links: np.ndarray,
    scores: np.ndarray,
    keep: int,
) -> pa.Table:
    """Build a `CANDIDATE_SCHEMA` table of the top `keep` links per node. `node_indices` indexes into `nodes`."""
    top_indices = _top_k_per_node(node_indices, links, scores, keep)
    starts = np.flatnonzero(run_starts(node_indices[top_indices]))
    offsets = np.append(starts, len(top_indices))
    columns = [
        nodes[node_indices[top_indices[starts]]],
        to_lists(links[top_indices], offsets),
        to_lists(scores[top_indices], offsets),
    ]
    return pa.table(columns, ["node", "links", "scores"])


def empty_candidates_table() -> pa.Table:
    """Return an empty table with `CANDIDATE_SCHEMA`."""
    empty = np.empty(0, np.int64)
    return build_candidates_table(empty, empty, empty, np.empty(0, np.float32), 0)


def _merge(lists: pa.Table, offers: pa.Table, *, keep: int) -> pa.Table:
    lists = lists.sort_by("node")
    (existing, existing_offsets), (candidates, candidate_offsets) = from_lists(
        lists["links"]
    ), from_lists(offers["links"])
    target_rows = np.searchsorted(lists["node"].to_numpy(), offers["node"].to_numpy())
    node_indices = np.concatenate(
        [
            offsets_to_row_indices(existing_offsets),
            target_rows[offsets_to_row_indices(candidate_offsets)],
        ]
    )
    links = np.concatenate([existing, candidates])
    scores = np.concatenate(
        [from_lists(lists["scores"])[0], from_lists(offers["scores"])[0]]
    )
    top_indices = _top_k_per_node(node_indices, links, scores, keep)
    offsets = lengths_to_offsets(
        np.bincount(node_indices[top_indices], minlength=len(lists))
    )
    merged = [
        to_lists(values, offsets)
        for values in (
            links[top_indices],
            scores[top_indices],
            top_indices >= len(existing),
        )
    ]
    return pa.table(
        [lists["node"], lists["vector"], *merged],
        ["node", "vector", "links", "scores", "fresh"],
    )


def _top_k_per_node(
    node_indices: np.ndarray, links: np.ndarray, scores: np.ndarray, keep: int
) -> np.ndarray:
    """Return indices of each node's top `keep` links, by node and descending score. Later duplicates are dropped."""
    codes = (
        pa.array(links + node_indices.astype(np.int64) * _HASH_MULTIPLIER)
        .dictionary_encode()
        .indices.to_numpy()
    )
    unique_indices = np.flatnonzero(run_starts(np.maximum.accumulate(codes)))
    # Flipping the non-sign bits of negative floats makes their bit patterns sort in numeric order.
    bits = scores[unique_indices].view(np.int32)
    order = unique_indices[
        np.argsort(
            (node_indices[unique_indices].astype(np.int64) << 33)
            - (bits ^ (bits >> 31 & 0x7FFFFFFF))
        )
    ]
    positions = np.arange(len(order))
    return order[
        positions - np.maximum.accumulate(positions * run_starts(node_indices[order]))
        < keep
    ]
