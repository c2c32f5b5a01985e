"""Nearest-neighbour graph construction by NN-descent (Dong, Charikar and Li, 2011).

A neighbour's neighbour is likely to be a neighbour too. Each iteration joins every node's neighbourhood (its forward
and reverse neighbours, passed as `circles`) with its members' vectors and compares them pairwise to generate
candidates. Neighbourhood size is bounded by the degree. A vector is shuffled once to each block that needs it,
batched with other vectors for the same block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.frames import project, aggregate_by, union_all
from millrace.llm.arrays import (
    iter_row_slices,
    from_lists,
    from_strings,
    offsets_to_row_indices,
    run_starts,
    to_lists,
    to_strings,
)
from millrace.llm.link_lists import (
    CANDIDATE_SCHEMA,
    HashRangePartitioner,
    score_threshold_sql,
    build_candidates_table,
    merge_candidates,
    to_vector_matrix,
)
from millrace.llm.storage import MaterializedTable

_LONG_RANGE_LINKS = 2
_CANDIDATES_PER_NEIGHBOURHOOD = 4
_NEIGHBOURHOOD_BATCH_SIZE = 64
_VECTOR_BATCH_SIZE = 1 << 15
_VECTOR_BATCH_SCHEMA = (
    "block bigint, members array<bigint>, floors array<float>, vectors binary"
)


def build_graph(
    nodes: MaterializedTable,
    blocks: HashRangePartitioner,
    degree: int,
    tolerance: float,
) -> DataFrame:
    """Build the `links` of each `node`: its `degree` nearest neighbours, as many reverse ones, and a few long-range ones.

    `nodes` holds empty adjacency lists. Iteration stops once a step updates at most a `tolerance` fraction of all links.
    """
    neighbourhoods = MaterializedTable(_random_neighbourhoods(nodes, degree))
    graph = _run_local_join(
        nodes.rows, neighbourhoods.rows, blocks, degree, offers_per_circle=degree
    )
    # Keep a few links from the random initialisation to connect clusters that would otherwise be isolated.
    long_range_links = project(
        graph.rows, "node", links=f"slice(reverse(links), 1, {_LONG_RANGE_LINKS})"
    )
    for step in count():
        if graph.measured["fresh"] <= tolerance * degree * graph.count:
            break
        neighbourhoods.release()
        reverse_sample = _reverse_neighbours(
            graph.rows, f"xxhash64(source, node, {step})", degree
        )
        neighbourhoods = MaterializedTable(
            graph.rows.select(reverse_sample.columns).union(reverse_sample)
        )
        previous_graph = graph
        graph = _run_local_join(
            graph.rows,
            neighbourhoods.rows,
            blocks,
            degree,
            _CANDIDATES_PER_NEIGHBOURHOOD,
        )
        if step:
            previous_graph.release()
    neighbourhoods.release()
    all_links = union_all(
        [
            graph.rows,
            _reverse_neighbours(graph.rows, "score DESC, source", degree),
            long_range_links,
        ]
    )
    return MaterializedTable(
        aggregate_by(
            all_links, ["node"], links="array_distinct(flatten(collect_list(links)))"
        )
    ).rows


def _random_neighbourhoods(nodes: MaterializedTable, degree: int) -> DataFrame:
    """Return two independent random partitionings of the nodes into neighbourhoods of about `degree` members."""
    replicated = project(nodes.rows, member="node", draw="explode(array(1, 2))")
    id_expr = f"shiftrightunsigned(xxhash64(draw, pmod(xxhash64(member, draw), {max(nodes.count // degree, 1)})), 1)"
    neighbourhoods = aggregate_by(
        project(replicated, "member", node=id_expr),
        ["node"],
        links="array_sort(collect_list(member))",
    )
    return project(neighbourhoods, "*", fresh="array_repeat(true, size(links))")


def _reverse_neighbours(graph: DataFrame, order: str, degree: int) -> DataFrame:
    """Return each node's first `degree` reverse neighbours by `order`.

    The limit is also applied map-side, which trims high in-degree nodes before the shuffle.
    """
    edges = project(
        graph,
        "node AS source",
        "inline(arrays_zip(links, scores, fresh)) AS (node, score, is_fresh)",
    )
    ranked = project(
        edges, "*", place=f"row_number() OVER (PARTITION BY node ORDER BY {order})"
    )
    top_edges = ranked.where(f"place <= {degree}")
    return aggregate_by(
        top_edges,
        ["node"],
        links="collect_list(source)",
        fresh="collect_list(is_fresh)",
    )


def _run_local_join(
    graph: DataFrame,
    circles: DataFrame,
    blocks: HashRangePartitioner,
    degree: int,
    offers_per_circle: int,
) -> MaterializedTable:
    memberships = project(circles, block=blocks.of("node"), member="explode(links)")
    blocks_by_node = aggregate_by(
        memberships, ["member AS node"], blocks="collect_set(block)"
    )
    members = blocks_by_node.join(
        project(graph, "node", "vector", floor=score_threshold_sql(degree)), "node"
    )
    vector_batches = members.mapInArrow(
        _pack_vector_batches, _VECTOR_BATCH_SCHEMA
    ).groupBy("block")
    compare = partial(_compare_members, per_circle=offers_per_circle, keep=degree)
    return merge_candidates(
        graph,
        blocks.group(circles)
        .cogroup(vector_batches)
        .applyInArrow(compare, CANDIDATE_SCHEMA),
        blocks,
        degree,
    )


def _pack_vector_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks, row_offsets = from_lists(batch["blocks"])
        nodes = batch["node"].to_numpy()
        thresholds = batch["floor"].to_numpy()
        vectors = to_vector_matrix(batch)
        order = np.argsort(blocks)
        blocks = blocks[order]
        row_indices = offsets_to_row_indices(row_offsets)[order]
        block_offsets = np.append(np.flatnonzero(run_starts(blocks)), len(blocks))
        for chunk in iter_row_slices(block_offsets, _VECTOR_BATCH_SIZE):
            offsets = block_offsets[chunk.start : chunk.stop + 1]
            chunk_rows = row_indices[offsets[0] : offsets[-1]]
            offsets = offsets - offsets[0]
            data = to_strings(
                vectors[chunk_rows].view(np.uint8).ravel(), offsets * vectors[0].nbytes
            ).cast(pa.binary())
            columns = [
                blocks[block_offsets[chunk]],
                to_lists(nodes[chunk_rows], offsets),
                to_lists(thresholds[chunk_rows], offsets),
                data,
            ]
            yield pa.record_batch(columns, ["block", "members", "floors", "vectors"])


def _compare_members(
    circles: pa.Table, parcels: pa.Table, *, per_circle: int, keep: int
) -> pa.Table:
    """Return each member's top candidates within its neighbourhood that exceed its score threshold.

    Pairs in which neither member is new are skipped.
    """
    nodes, order = np.unique(from_lists(parcels["members"])[0], return_index=True)
    vectors = (
        from_strings(parcels["vectors"])[0]
        .reshape(len(nodes), -1)[order]
        .view(np.float32)
    )
    thresholds = from_lists(parcels["floors"])[0][order]
    member_matrix, new_mask = _build_member_matrix(circles, nodes)
    width, candidates = member_matrix.shape[1], []
    for start in range(0, len(member_matrix), _NEIGHBOURHOOD_BATCH_SIZE):
        members = member_matrix[start : start + _NEIGHBOURHOOD_BATCH_SIZE]
        is_new = new_mask[start : start + _NEIGHBOURHOOD_BATCH_SIZE]
        member_vectors = vectors[members]
        is_member = members >= 0
        scores = member_vectors @ member_vectors.transpose(0, 2, 1).copy()
        is_valid_pair = (
            is_member[:, :, None] & is_member[:, None, :] & ~np.eye(width, dtype=bool)
        )
        np.putmask(
            scores,
            ~(is_valid_pair & (is_new[:, :, None] | is_new[:, None, :])),
            -np.inf,
        )
        sorted_scores = np.sort(scores)
        # Keep the best score even if it ties with the cutoff, or equidistant members would never be linked.
        cutoffs = np.minimum(
            sorted_scores[:, :, max(width - per_circle - 1, 0)],
            np.nextafter(sorted_scores[:, :, -1], -np.inf),
        )
        pairs = np.flatnonzero(
            scores > np.maximum(cutoffs, thresholds[members])[:, :, None]
        )
        slots, targets = np.divmod(pairs, width)
        candidates.append(
            (
                members.ravel()[slots],
                members[slots // width, targets],
                scores.ravel()[pairs],
            )
        )
    sources, targets, scores = map(np.concatenate, zip(*candidates))
    return build_candidates_table(nodes, sources, nodes[targets], scores, keep)


def _build_member_matrix(
    circles: pa.Table, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of distinct member indices per neighbourhood, padded with -1, and a mask of the new members."""
    links, offsets = from_lists(circles["links"])
    neighbourhood_indices = np.repeat(
        np.unique(circles["node"].to_numpy(), return_inverse=True)[1], np.diff(offsets)
    )
    entries = np.sort(
        neighbourhood_indices << 33
        | np.searchsorted(nodes, links) << 1
        | from_lists(circles["fresh"])[0]
    )
    entries = entries[np.append(entries[:-1] >> 1 != entries[1:] >> 1, True)]
    sizes = np.bincount(entries >> 33)
    is_member = np.arange(sizes.max()) < sizes[:, None]
    member_matrix = np.full(is_member.shape, -1, np.int32)
    new_mask = np.zeros(is_member.shape, bool)
    member_matrix[is_member], new_mask[is_member] = (
        entries >> 1 & 0xFFFFFFFF,
        entries & 1,
    )
    return member_matrix, new_mask
