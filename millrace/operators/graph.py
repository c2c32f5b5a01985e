"""Graph traversals of arbitrary depth over distinct edges (`system_name`, `parent_id`, `node_id`, ...), cycles allowed.

Each step joins the frontier with its outgoing edges. Periodic checkpoints truncate the lineage, so after an executor
loss only the steps since the last checkpoint are recomputed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from millrace.frames import extend, project, aggregate_by, union_all
from millrace.operators.lookups import Lookup
from millrace.workspace import checkpoint, checkpoint_and_measure

# Number of steps `find_reachable_nodes` runs in one query plan, unless its frontier needs salting.
STEPS_PER_CHECKPOINT = 5

# A frontier up to this size fits in one task and needs no salting or rebalancing.
_SMALL_FRONTIER_ROWS = 100_000
# The last few walks of a traversal are cheaper to process in one partition than in many nearly empty ones.
_TINY_FRONTIER_ROWS = 2_000
_PARENT_KEY = ("system_name", "parent_id")


def enumerate_walks(
    start_nodes: DataFrame,
    edges: DataFrame,
    *,
    on: Mapping[str, str] | None = None,
    where: str = "true",
    max_steps: int | None = None,
    merge: bool = False,
    **update_exprs: str,
) -> DataFrame:
    """Return all walks of one or more steps from `start_nodes` (`system_name`, `node_id`, ...) with no repeated node.

    Each walk has the columns of its start node and last edge, plus `trail` (its node ids in order) and `barred` (the
    visited nodes it could reach again). `update_exprs` recomputes start node columns at each step from the current
    walk and the edge. `on` adds join conditions, mapping edge columns to expressions over the walk, and `where`
    filters the walks after each step.

    Walks that differ only in `trail` expand identically, and there can be exponentially many. Set `merge` if only the
    one with the smallest trail is needed. The others are then pruned if they ever make up most of a level.
    """
    on = dict(on or {})
    start_columns = [name for name in start_nodes.columns if name != "node_id"]
    constant_columns = [name for name in start_columns if name not in update_exprs]
    edge_columns = [name for name in edges.columns if name not in (*_PARENT_KEY, *on)]
    state_columns = [*constant_columns, *edge_columns, *update_exprs]
    count_exprs = {
        "walks": "count(*)",
        "states": f"approx_count_distinct(xxhash64({', '.join(state_columns)}), 0.1)",
    }

    def traverse(edge_lookup: Lookup, merging: bool) -> DataFrame:
        levels = []
        frontier = extend(start_nodes, trail="array(node_id)", barred="array(node_id)")
        visited = f"IF({'on_cycle' if merging else 'true'}, sort_array(array_append(barred, node_id)), barred)"
        may_be_large, peak_frontier_rows = True, 0
        while True:
            parents = project(
                frontier, *start_columns, "trail", "barred", parent_id="node_id", **on
            )
            out_edges = (
                edge_lookup.narrowed_to(parents, [*_PARENT_KEY, *on])
                if levels
                else edge_lookup
            )
            joined = out_edges.join_to(
                parents,
                [*_PARENT_KEY, *on],
                ", ".join([*constant_columns, "trail"]) if may_be_large else None,
            )
            unvisited = joined.where("NOT array_contains(barred, node_id)")
            level = project(
                unvisited,
                *constant_columns,
                *edge_columns,
                **update_exprs,
                barred=visited,
                trail="array_append(trail, node_id)",
            )
            level = level.where(where)
            if merging:
                level = aggregate_by(
                    level, [*state_columns, "barred"], trail="min(trail)"
                )
            frontier, stats = checkpoint_and_measure(level, **count_exprs)
            levels.append(frontier)
            if not stats["walks"] or (
                max_steps is not None and len(levels) >= max_steps
            ):
                return union_all(levels[:max_steps] or [frontier.limit(0)])
            if merge and not merging and stats["walks"] > 2 * stats["states"]:
                return traverse(
                    Lookup(_with_cycle_flag(edge_lookup.table)), merging=True
                )
            may_be_large = stats["walks"] > _SMALL_FRONTIER_ROWS
            if edge_lookup.is_small and may_be_large:
                frontier = frontier.hint("rebalance")
            elif edge_lookup.is_small and stats["walks"] <= min(
                peak_frontier_rows, _TINY_FRONTIER_ROWS
            ):
                frontier = frontier.coalesce(1)
            peak_frontier_rows = max(peak_frontier_rows, stats["walks"])

    return traverse(Lookup(edges), merging=False)


def find_reachable_nodes(
    origins: DataFrame,
    edges: DataFrame,
    through: str = "true",
    steps: int = STEPS_PER_CHECKPOINT,
) -> DataFrame:
    """Return the distinct nodes reachable from each (`system_name`, `origin`), with shortest path length as `depth`.

    An origin reaches itself only through a cycle. The `shared` edge column flags nodes that may have several parents.
    Paths converge only at such nodes, so the search pauses there until the next checkpoint and resumes with the
    shortest path. Unlike `enumerate_walks`, its cost therefore does not grow with the number of paths. Extra origin
    and edge columns are propagated; edge columns must describe the target node. Only nodes whose columns satisfy the
    `through` condition are expanded.
    """
    pair_key = [*origins.columns, "node_id"]
    group_key = [
        *pair_key,
        *(
            name
            for name in edges.columns
            if name not in (*pair_key, "parent_id", "shared")
        ),
    ]
    edge_lookup, use_salting = Lookup(edges), False

    def expand_level(frontier: DataFrame, is_last: bool) -> DataFrame:
        parents = project(
            frontier.where("_moves"),
            *origins.columns,
            parent_id="node_id",
            depth="depth + 1",
        )
        is_deferred = f"(shared OR {is_last})"
        flags = {
            "_moves": f"({through}) AND NOT {is_deferred}",
            "_open": f"({through}) AND {is_deferred}",
        }
        # Multiple steps in the same plan reuse one shuffle of the full edge table.
        out_edges = (
            edge_lookup.narrowed_to(parents, _PARENT_KEY)
            if use_salting or steps == 1
            else edge_lookup
        )
        return project(
            out_edges.join_to(parents, _PARENT_KEY, "origin" if use_salting else None),
            *group_key,
            "depth",
            **flags,
        )

    visited = []
    frontier = extend(origins, node_id="origin", depth="0")
    while True:
        levels = _expand_frontier(
            extend(frontier, _moves="true"), expand_level, 1 if use_salting else steps
        )
        # Visited nodes are marked closed and win ties on depth, so only a shorter path reopens them.
        shortest = aggregate_by(
            union_all([levels, *visited]), group_key, best="min(struct(depth, _open))"
        )
        reached, stats = checkpoint_and_measure(
            project(shortest, *group_key, "best.*"), open="count_if(_open)"
        )
        if not stats["open"]:
            return reached.drop("_open")
        use_salting = not edge_lookup.is_small and stats["open"] > _SMALL_FRONTIER_ROWS
        frontier, visited = reached.where("_open"), [extend(reached, _open="false")]


def _with_cycle_flag(edges: DataFrame) -> DataFrame:
    """Add `on_cycle`, which is true if the edge's target node has several parents and is reachable from itself.

    The first node that a walk would revisit is always either such a node or its start node.
    """
    node_key = ["system_name", "node_id"]
    distinct_edges = edges.selectExpr(*_PARENT_KEY, "node_id").distinct()
    non_leaf_edges = distinct_edges.join(
        project(distinct_edges, "system_name", node_id="parent_id").distinct(),
        node_key,
        "left_semi",
    )
    flagged_edges = checkpoint(
        non_leaf_edges.join(
            aggregate_by(non_leaf_edges, node_key, shared="count(*) > 1"), node_key
        )
    )
    origins = project(
        flagged_edges.where("shared"), "system_name", origin="node_id"
    ).distinct()
    cycle_nodes = project(
        find_reachable_nodes(origins, flagged_edges, steps=1).where("origin = node_id"),
        *node_key,
        on_cycle="true",
    )
    return edges.join(cycle_nodes, node_key, "left")


def _expand_frontier(
    frontier: DataFrame,
    expand_level: Callable[[DataFrame, bool], DataFrame],
    steps: int,
) -> DataFrame:
    """Expand the frontier by `steps` levels and return their union. Rows flagged `_open` form the next frontier."""
    levels = []
    for step in range(1, steps + 1):
        frontier = expand_level(frontier, step == steps)
        levels.append(frontier)
    return union_all(levels)
