"""Batched greedy beam search over a nearest-neighbour graph.

Each query keeps a beam of its best nodes so far. Each iteration expands the nodes newly added to the beam and probes
the blocks that contain their neighbours with the query vector. A query converges when its beam stops improving.
`scan_blocks` is the exact, brute-force alternative, in which every query probes every block.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps

from millrace.frames import extend, project
from millrace.llm.arrays import (
    lengths_to_offsets,
    iter_row_slices,
    from_lists,
    offsets_to_row_indices,
    run_starts,
    to_lists,
    combine_chunks,
)
from millrace.llm.link_lists import (
    CANDIDATE_SCHEMA,
    HashRangePartitioner,
    score_threshold_sql,
    empty_candidates_table,
    build_candidates_table,
    merge_candidates,
    to_vector_matrix,
)
from millrace.llm.storage import MaterializedTable, choose_num_partitions

_PROBE_SCHEMA = (
    "node bigint, vector binary, floor float, block bigint, candidates array<bigint>"
)
_ENTRY_POINTS = 16
_QUERIES_PER_BLOCK = 256
# Blocks are replicated per lane (a salt), which bounds the probes per task even if every query probes the same block.
_QUERIES_PER_LANE = 50_000
_PAIR_BATCH_SIZE = 1 << 13
_SCAN_BATCH_SIZE = 256


def search_graph(
    queries: MaterializedTable,
    nodes: DataFrame,
    links: DataFrame,
    blocks: HashRangePartitioner,
    beam_width: int,
) -> DataFrame:
    """Traverse `links` to fill each query's empty adjacency list with its top `beam_width` `nodes` (node, vector).

    A query's entry points are the nodes whose hashes follow its own. They are effectively a small random sample, and
    include the query's own vector if it is in the graph.
    """
    query_blocks = HashRangePartitioner(
        choose_num_partitions(nodes.sparkSession, queries.count, _QUERIES_PER_BLOCK)
    )
    probes = _build_entry_probes(queries.rows, nodes, blocks)
    beams = queries
    while True:
        candidates = _cogroup_nodes_and_probes(
            nodes, probes, blocks, queries.count
        ).applyInArrow(partial(_score_candidates, keep=beam_width), CANDIDATE_SCHEMA)
        previous_beams = beams
        beams = merge_candidates(beams.rows, candidates, query_blocks, beam_width)
        if previous_beams is not queries:
            previous_beams.release()
        if not beams.measured["fresh"]:
            return beams.rows
        active_queries = beams.rows.where("array_contains(fresh, true)")
        frontier = project(
            active_queries,
            block=query_blocks.of("node"),
            opened="explode(filter(links, (link, index) -> fresh[index]))",
        )
        frontier_links = (
            frontier.distinct()
            .join(project(links, "links", opened="node"), "opened")
            .groupBy("block")
        )
        grouped_queries = query_blocks.group(
            extend(active_queries, floor=score_threshold_sql(beam_width))
        )
        probes = grouped_queries.cogroup(frontier_links).applyInArrow(
            partial(_plan_probes, block_width=blocks.width), _PROBE_SCHEMA
        )


def scan_blocks(
    queries: MaterializedTable,
    nodes: DataFrame,
    blocks: HashRangePartitioner,
    keep: int,
) -> DataFrame:
    """Return each query's exact top `keep` nodes, with one row per query (`node`) and neighbour (`found`)."""
    probes = project(
        queries.rows,
        "node",
        "vector",
        block=f"explode(sequence(0L, {blocks.count - 1}))",
    )
    cogrouped = _cogroup_nodes_and_probes(nodes, probes, blocks, queries.count)
    scored = cogrouped.applyInArrow(
        partial(_score_all, keep=keep), "node bigint, found bigint, score double"
    )
    ranked = project(
        scored,
        "node",
        "found",
        place="row_number() OVER (PARTITION BY node ORDER BY score DESC, found)",
    )
    return ranked.where(f"place <= {keep}").drop("place")


def _cogroup_nodes_and_probes(
    nodes: DataFrame, visits: DataFrame, blocks: HashRangePartitioner, queries: int
) -> PandasCogroupedOps:
    """Cogroup nodes and probes by block and lane, replicating the nodes to every lane."""
    num_lanes = queries // _QUERIES_PER_LANE + 1
    salted_nodes = project(
        nodes,
        "node",
        "vector",
        block=blocks.of("node"),
        lane=f"explode(sequence(0L, {num_lanes - 1}))",
    )
    return salted_nodes.groupBy("block", "lane").cogroup(
        extend(visits, lane=f"pmod(node, {num_lanes})").groupBy("block", "lane")
    )


def _build_entry_probes(
    queries: DataFrame, nodes: DataFrame, blocks: HashRangePartitioner
) -> DataFrame:
    """Build entry point probes (null candidates). If a query's block is empty, fall back to the first non-empty one."""
    non_empty_blocks = project(
        nodes, home=blocks.of("node"), block=blocks.of("node")
    ).distinct()
    fallback_block = non_empty_blocks.selectExpr("min(block)").first()[0] or 0
    assigned = project(queries, "node", "vector", home=blocks.of("node")).join(
        non_empty_blocks, "home", "left"
    )
    null_array_sql = "CAST(NULL AS array<bigint>)"
    block_sql = f"coalesce(block, {fallback_block})"
    return project(
        assigned,
        "node",
        "vector",
        floor="float('-inf')",
        block=block_sql,
        candidates=null_array_sql,
    )


def _plan_probes(queries: pa.Table, exits: pa.Table, *, block_width: int) -> pa.Table:
    """Build one probe per query and block, listing the frontier's neighbours that are not already in the beam."""
    exits = exits.sort_by("opened")
    frontier = exits["opened"].to_numpy()
    adjacency = combine_chunks(exits["links"])
    (beams, offsets), (fresh, _) = from_lists(queries["links"]), from_lists(
        queries["fresh"]
    )
    candidate_lists = []
    for beam, is_new in zip(
        np.split(beams, offsets[1:-1]), np.split(fresh, offsets[1:-1])
    ):
        neighbours = np.sort(
            adjacency.take(np.searchsorted(frontier, beam[is_new])).flatten().to_numpy()
        )
        is_candidate = run_starts(neighbours)
        positions = np.searchsorted(neighbours, beam)
        is_candidate[positions[np.append(neighbours, -1)[positions] == beam]] = False
        candidate_lists.append(neighbours[is_candidate])
    candidates = np.concatenate(candidate_lists)
    query_indices = offsets_to_row_indices(
        lengths_to_offsets([len(ids) for ids in candidate_lists])
    )
    starts = np.flatnonzero(
        run_starts(query_indices) | run_starts(candidates // block_width)
    )
    probes = queries.select(["node", "vector", "floor"]).take(query_indices[starts])
    probes = probes.append_column("block", [candidates[starts] // block_width])
    return probes.append_column(
        "candidates", to_lists(candidates, np.append(starts, len(candidates)))
    )


def _score_all(hosts: pa.Table, visits: pa.Table, *, keep: int) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(hosts) and len(visits):
        nodes = hosts["node"].to_numpy()
        vectors = to_vector_matrix(hosts).astype(float)
        keep = min(keep, len(hosts))
        for start in range(0, len(visits), _SCAN_BATCH_SIZE):
            batch = visits.slice(start, _SCAN_BATCH_SIZE)
            scores = to_vector_matrix(batch) @ vectors.T
            top_indices = np.argpartition(-scores, keep - 1)[:, :keep]
            top_scores = np.take_along_axis(scores, top_indices, axis=1)
            results.append(
                (
                    batch["node"].to_numpy().repeat(keep),
                    nodes[top_indices].ravel(),
                    top_scores.ravel(),
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["node", "found", "score"]
    )


def _score_candidates(hosts: pa.Table, visits: pa.Table, *, keep: int) -> pa.Table:
    if not len(visits) or not len(hosts):
        return empty_candidates_table()
    hosts = hosts.sort_by("node")
    nodes = hosts["node"].to_numpy()
    vectors = to_vector_matrix(hosts)
    query_ids = visits["node"].to_numpy()
    query_vectors = to_vector_matrix(visits)
    thresholds = visits["floor"].to_numpy()
    candidates, offsets = from_lists(visits["candidates"])
    if not len(candidates):
        entry_points = np.searchsorted(nodes, query_ids)[:, None] + np.arange(
            _ENTRY_POINTS
        )
        candidates = nodes[entry_points.ravel() % len(nodes)]
        offsets = np.arange(len(visits) + 1) * _ENTRY_POINTS
    results = []
    for batch in iter_row_slices(offsets, _PAIR_BATCH_SIZE):
        probe_indices = (
            offsets_to_row_indices(offsets[batch.start : batch.stop + 1]) + batch.start
        )
        links = candidates[offsets[batch.start] : offsets[batch.stop]]
        scores = np.einsum(
            "ij,ij->i",
            query_vectors.take(probe_indices, axis=0),
            vectors.take(np.searchsorted(nodes, links), axis=0),
        )
        above_threshold = np.flatnonzero(scores > thresholds[probe_indices])
        results.append(
            (
                probe_indices[above_threshold],
                links[above_threshold],
                scores[above_threshold],
            )
        )
    return build_candidates_table(query_ids, *map(np.concatenate, zip(*results)), keep)
