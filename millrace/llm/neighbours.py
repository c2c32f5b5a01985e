"""Approximate maximum inner product search, using greedy beam search over a graph built by NN-descent.

Identical vectors share one graph node, so a large group of duplicates neither skews a block nor displaces other edges.
Recall at a given beam width depends on the data and its size, so every search measures its own recall.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from millrace.frames import project
from millrace.llm.arrays import from_lists, to_strings
from millrace.llm.graph_search import scan_blocks, search_graph
from millrace.llm.link_lists import HashRangePartitioner
from millrace.llm.nn_descent import build_graph
from millrace.llm.storage import MaterializedTable, choose_num_partitions

_IS_VALID_VECTOR = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0) AND vec_id IS NOT NULL"
_MAX_ABS_COMPONENT = "greatest(array_max(embedding), -array_min(embedding))"
_INNER_PRODUCT = "aggregate(zip_with(asked, embedding, (a, b) -> coalesce(double(a) * b, 0)), 0D, (sum, x) -> sum + x)"

# Beam growth factor and maximum width. Wider beams would use too much task memory, so a full scan is used instead.
_WIDENING, _WIDEST_BEAM = 3, 2048


class NeighbourIndex:
    """A nearest-neighbour index over `vectors` (vec_id, embedding), stored in the shared directory.

    Other columns are ignored. Index and query rows are dropped if their id is null or their vector is null, all zeros,
    or contains a null or non-finite value. Rows are deduplicated, and shorter vectors are zero-padded. An id with
    several vectors can be returned once per vector, and as a query gets one ranking across all of them. An empty index
    or query table returns no rows.
    """

    def __init__(
        self,
        vectors: DataFrame,
        *,
        degree: int = 32,
        tolerance: float = 0.25,
        block_rows: int = 4096,
    ):
        self._rows = _usable(vectors)
        self._width = self._rows.measured["width"] or 1
        nodes = _init_adjacency_lists(
            self._rows.rows, self._width, f"{self._rows.measured['largest'] or 1}D"
        )
        self._nodes = nodes.rows
        self._blocks = HashRangePartitioner(
            choose_num_partitions(vectors.sparkSession, nodes.count, block_rows)
        )
        self.links = build_graph(nodes, self._blocks, degree, tolerance)
        self.attempts: list[tuple[int | None, float]] = []

    def search(
        self,
        queries: DataFrame,
        count: int = 20,
        beam: int = 192,
        recall: float = 0.93,
        probes: int = 256,
    ) -> DataFrame:
        """Find the `count` nearest neighbours of each row in `queries` (vec_id, embedding), excluding its own id.

        Returns query_id, rank (1-based, ties broken by the smaller id), vec_id and score, the inner product of the
        original vectors in double precision.

        Recall is measured against an exact search for up to `probes` queries, sampled by hash. While it is below
        `recall`, all queries are retried with a wider `beam`, eventually falling back to a full scan. A `recall`
        of 1 runs the full scan immediately. Afterwards, `attempts` lists each beam width with its measured
        recall, using None as the width for the full scan.
        """
        valid_queries = _usable(queries).rows
        candidates = self._finalists(
            _init_adjacency_lists(valid_queries, self._width, _MAX_ABS_COMPONENT),
            count,
            beam,
            recall,
            probes,
        )
        ranked_duplicates = project(
            self._rows.rows,
            "*",
            copy="row_number() OVER (PARTITION BY node ORDER BY vec_id)",
        )
        index_vectors = MaterializedTable(
            project(
                ranked_duplicates.where(f"copy <= {count + 1}"),
                "vec_id",
                "embedding",
                found="node",
            )
        ).rows
        query_vectors = project(
            valid_queries, "node", query_id="vec_id", asked="embedding"
        )
        pairs = query_vectors.join(candidates, "node").join(index_vectors, "found")
        scored = project(
            pairs.where("vec_id <> query_id"),
            "query_id",
            "vec_id",
            score=_INNER_PRODUCT,
        )
        rank_expr = (
            "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
        )
        return project(
            scored, "query_id", f"{rank_expr} AS rank", "vec_id", "score"
        ).where(f"rank <= {count}")

    def _finalists(
        self,
        query_nodes: MaterializedTable,
        count: int,
        beam: int,
        recall: float,
        probes: int,
    ) -> DataFrame:
        """Return 2 * `count` candidates (`found`) per query `node`, since single precision may misorder close scores."""
        self.attempts, beam = [], max(beam, 2 * count)
        if recall < 1:
            probe_queries = MaterializedTable(
                query_nodes.rows.orderBy("node").limit(probes)
            )
            # Fetch one extra neighbour, because a query that is in the index trivially matches itself.
            ground_truth = MaterializedTable(
                scan_blocks(probe_queries, self._nodes, self._blocks, count + 1)
            )
            while not self.attempts or beam <= _WIDEST_BEAM:
                beams = search_graph(
                    query_nodes, self._nodes, self.links, self._blocks, beam
                )
                candidates = project(
                    beams, "node", found=f"explode(slice(links, 1, {2 * count}))"
                )
                num_missed = (
                    ground_truth.count
                    - candidates.join(
                        ground_truth.rows, ["node", "found"], "left_semi"
                    ).count()
                )
                measured_recall = 1 - num_missed / max(
                    ground_truth.count - probe_queries.count, num_missed, 1
                )
                self.attempts.append((beam, measured_recall))
                if measured_recall >= recall:
                    return candidates
                beam *= _WIDENING
        self.attempts.append((None, 1.0))
        return scan_blocks(query_nodes, self._nodes, self._blocks, 2 * count)


def _usable(vectors: DataFrame) -> MaterializedTable:
    valid_vectors = (
        vectors.select("vec_id", "embedding").where(_IS_VALID_VECTOR).distinct()
    )
    with_node_ids = project(
        valid_vectors, "*", node="shiftrightunsigned(xxhash64(embedding), 1)"
    )
    return MaterializedTable(
        with_node_ids,
        width="max(size(embedding))",
        largest=f"double(max({_MAX_ABS_COMPONENT}))",
    )


def _init_adjacency_lists(
    vectors: DataFrame, width: int, scale_expr: str
) -> MaterializedTable:
    """Create an empty adjacency list per distinct vector. Dividing by `scale_expr` keeps products in float32 range."""

    def pack_vectors(embeddings: pa.Array) -> pa.Array:
        values, offsets = from_lists(embeddings)
        matrix = np.zeros((len(embeddings), width), np.float32)
        matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
        return to_strings(
            matrix.view(np.uint8).ravel(), np.arange(len(matrix) + 1) * 4 * width
        ).cast(pa.binary())

    scaled = expr(f"transform(slice(embedding, 1, {width}), x -> x / scale)")
    deduplicated = project(
        vectors.dropDuplicates(["node"]), "*", scale=f"double({scale_expr})"
    )
    packed = deduplicated.select(
        "node", arrow_udf(pack_vectors, "binary")(scaled).alias("vector")
    )
    element_types = {"links": "bigint", "scores": "float", "fresh": "boolean"}
    return MaterializedTable(
        project(
            packed,
            "*",
            **{
                name: f"CAST(array() AS array<{dtype}>)"
                for name, dtype in element_types.items()
            },
        )
    )
