"""Exact top-k inner-product search over the sparse, non-negative integer vectors of one shard.

Each node is a ball around the centroid c of its vectors, so the score of a query q is at most dot(q, c) + radius * |q|
(Ram and Gray, "Maximum inner-product search using cone trees", 2012). This bound is loose for sparse vectors, so it is
tightened in two ways: terms absent from the node are excluded from |q|, and each term's contribution is capped by the
node's maximum offset above the centroid for that term.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass
from functools import cached_property
from itertools import count as counter

import numpy as np

from millrace.llm.arrays import lengths_to_offsets, run_starts

# Exceeds the relative error of any floating-point sum here. Norms are inflated by it so that upper bounds stay valid.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SparseEntries:
    """Sparse vectors in COO format, sorted by term: vector index (`owners`), term and int64 value of each non-zero."""

    owners: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def __getitem__(self, indices: np.ndarray) -> SparseEntries:
        return SparseEntries(
            self.owners[indices], self.terms[indices], self.values[indices]
        )

    def of(self, mask: np.ndarray) -> SparseEntries:
        """Return the entries of the vectors selected by `mask`, reindexing those vectors from 0."""
        selected = self[np.flatnonzero(mask[self.owners])]
        return SparseEntries(
            (np.cumsum(mask) - 1)[selected.owners], selected.terms, selected.values
        )


class BallNode:
    """A ball tree node over the vector IDs in `members`. Children are built lazily when a search first expands it."""

    def __init__(self, members: np.ndarray, entries: SparseEntries, leaf_size: int):
        self.members = members
        self._entries = entries
        self._leaf_size = leaf_size
        self.is_leaf = len(members) <= leaf_size
        starts = np.flatnonzero(run_starts(entries.terms))
        self._terms = entries.terms[starts]
        self._bounds = np.append(starts, len(entries.terms))
        self._centroid = np.add.reduceat(entries.values, starts) // len(members)
        self._reach = np.maximum.reduceat(entries.values, starts) - self._centroid
        squared_norms = self._sums(entries.values.astype(float) ** 2) + np.sum(
            self._centroid.astype(float) ** 2
        )
        self._distances = squared_norms * (1 + _TOLERANCE) - 2 * self._products(
            self._centroid
        )
        self.radius = math.ceil(math.sqrt(self._distances.max()))

    @cached_property
    def children(self) -> list[BallNode]:
        """Split the node in half along the axis from its centroid to its farthest vector, after one 2-means step."""
        is_left = np.arange(len(self.members)) == self._distances.argmax()
        for _ in range(2):
            term_sums = np.add.reduceat(
                self._entries.values * is_left[self._entries.owners], self._bounds[:-1]
            )
            order = np.argsort(
                self._products(term_sums / is_left.sum() - self._centroid)
            )
            is_left = np.argsort(order) < len(order) // 2
        entries, self._entries = self._entries, None
        return [
            BallNode(self.members[mask], entries.of(mask), self._leaf_size)
            for mask in (is_left, ~is_left)
        ]

    def bounds(
        self, queries: SparseEntries, query_count: int
    ) -> tuple[np.ndarray, SparseEntries]:
        """Return an upper bound on each query's score, and the query entries whose terms occur in this node."""
        term_idx = np.searchsorted(self._terms, queries.terms)
        shared = np.flatnonzero(np.append(self._terms, -1)[term_idx] == queries.terms)
        queries = queries[shared]
        term_idx = term_idx[shared]
        centroid_scores, term_margins = np.zeros((2, query_count), np.int64)
        np.add.at(
            centroid_scores, queries.owners, queries.values * self._centroid[term_idx]
        )
        np.add.at(term_margins, queries.owners, queries.values * self._reach[term_idx])
        norms = np.sqrt(
            np.bincount(queries.owners, queries.values.astype(float) ** 2, query_count)
        )
        radius_margins = np.minimum(
            np.ceil(self.radius * norms * (1 + _TOLERANCE)), 2.0**62
        ).astype(np.int64)
        return centroid_scores + np.minimum(radius_margins, term_margins), queries

    def scores(self, queries: SparseEntries) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct query IDs in `queries` and their exact inner products with every member."""
        query_ids, query_idx = np.unique(queries.owners, return_inverse=True)
        term_idx = np.searchsorted(self._terms, queries.terms)
        posting_counts = self._bounds[term_idx + 1] - self._bounds[term_idx]
        offsets = lengths_to_offsets(posting_counts)
        postings = self._entries[
            np.arange(offsets[-1])
            + np.repeat(self._bounds[term_idx] - offsets[:-1], posting_counts)
        ]
        scores = np.zeros(len(query_ids) * len(self.members), np.int64)
        flat_idx = (
            np.repeat(query_idx * len(self.members), posting_counts) + postings.owners
        )
        np.add.at(
            scores,
            flat_idx,
            np.repeat(queries.values, posting_counts) * postings.values,
        )
        return query_ids, scores.reshape(len(query_ids), -1)

    def _products(self, vector: np.ndarray) -> np.ndarray:
        return self._sums(
            np.repeat(vector.astype(float), np.diff(self._bounds))
            * self._entries.values
        )

    def _sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(self._entries.owners, entry_values, len(self.members))


def search(
    root: BallNode, queries: SparseEntries, query_count: int, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top `count` positive scores and their vector IDs, zero-padded. Ties go to the lower ID.

    All queries share one best-first traversal, which always expands the node with the highest upper bound. A subtree
    is pruned for a query once its bound falls below the lowest of that query's current top scores.
    """
    top_scores, top_ids = np.zeros((2, query_count, count), np.int64)
    heap: list[tuple[int, int, BallNode, np.ndarray, SparseEntries]] = []
    tiebreaker = counter()

    def push_node(node: BallNode, entries: SparseEntries) -> None:
        bounds, entries = node.bounds(entries, query_count)
        heapq.heappush(
            heap, (-bounds.max(initial=0), next(tiebreaker), node, bounds, entries)
        )

    push_node(root, queries)
    while heap:
        _, _, node, bounds, entries = heapq.heappop(heap)
        is_active = bounds >= np.maximum(top_scores[:, -1], 1)
        if not is_active.any():
            continue
        entries = entries[np.flatnonzero(is_active[entries.owners])]
        if not node.is_leaf:
            for child in node.children:
                push_node(child, entries)
            continue
        query_ids, leaf_scores = node.scores(entries)
        scores = np.hstack([top_scores[query_ids], leaf_scores])
        ids = np.hstack(
            [top_ids[query_ids], np.broadcast_to(node.members, leaf_scores.shape)]
        )
        best = np.lexsort((ids, -scores))[:, :count]
        top_scores[query_ids], top_ids[query_ids] = np.take_along_axis(
            scores, best, 1
        ), np.take_along_axis(ids, best, 1)
    return top_scores, top_ids
