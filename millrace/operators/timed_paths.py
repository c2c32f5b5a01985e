"""Resolve wildcard paths in an address space that changes over time.

Each node version has a validity period, and a path is valid for the intersection of its nodes' periods. A single
traversal therefore resolves all versions, regardless of the number of changes. Periods are half-open intervals
[`since`, `until`), in microseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.frames import extend, project, aggregate_by, union_all
from millrace.operators.address_space import (
    NODE_KEY,
    AddressSpace,
    init_pattern_walks,
    expand_pattern_walks,
)
from millrace.operators.graph import find_reachable_nodes
from millrace.operators.lookups import Lookup
from millrace.operators.ordered import Groups, lead
from millrace.sources.tables import SCHEMAS
from millrace.workspace import checkpoint

# A change holds a node's full new state or marks it as deleted. A null `change_time` means an unbounded start.
NODE_CHANGES_SCHEMA = (
    f"seq bigint, change_time timestamp, deleted boolean, {SCHEMAS['opc_nodes']}"
)

ALWAYS_US, FOREVER_US = -(2**62), 2**62

ITEM_KEY = ["topic_name", *NODE_KEY, "address"]


def build_node_versions(changes: DataFrame) -> DataFrame:
    """Return each node version with its validity period. Ties on change time are resolved by the highest `seq`."""
    with_start = extend(
        changes, since=f"coalesce(unix_micros(change_time), {ALWAYS_US})"
    )
    with_end = Groups(changes, NODE_KEY).scan(
        with_start, ["since", "seq"], once=True, until=lead("since")
    )
    versions = extend(with_end, until=f"coalesce(until, {FOREVER_US})").where(
        "deleted IS NOT TRUE AND since < until"
    )
    return versions.drop("seq", "change_time", "deleted")


def prepend_snapshot(nodes: DataFrame, changes: DataFrame) -> DataFrame:
    """Add a snapshot of `nodes` to `changes` as the initial state, ordered before every change."""
    return union_all([changes, extend(nodes, seq=f"{ALWAYS_US}L")])


def resolve_over_time(
    versions: DataFrame, patterns: DataFrame, include_browse_path: bool = False
) -> DataFrame:
    """Return one row per `ITEM_KEY` and contiguous period in which `resolve_paths` would return that item.

    With `include_browse_path`, each item also has its `browse_path`, and its period ends when that path changes.
    Names may contain slashes, so several paths can map to one address; the smallest path valid at the time is used.
    """
    # The standard folders have null periods, so they do not constrain a path's validity.
    space = AddressSpace(versions)
    variable_paths = expand_pattern_walks(
        init_pattern_walks(patterns).join(
            space.nodes.select(*NODE_KEY, "since", "until"), NODE_KEY
        ),
        space.children(
            "node_class", "browse_name", "since AS node_since", "until AS node_until"
        ),
        where="(since < until) IS NOT FALSE",
        since="greatest(since, node_since)",
        until="least(until, node_until)",
    ).where("at_variable")
    # A Variable matches only while the traversal does not continue to a deeper Variable.
    path_key = ["topic_name", *NODE_KEY, "browse_path", "barred"]
    exclusions = project(
        variable_paths.where("last_passed IS NOT NULL"),
        *path_key[:2],
        "last_passed.*",
        "since",
        "until",
        veto="true",
    )
    deepest = merge_periods(
        union_all(
            [
                project(variable_paths, *path_key, "since", "until", veto="false"),
                exclusions,
            ]
        ),
        path_key,
    )
    item_periods = extend(deepest, address="array_join(browse_path, '/')", veto="false")
    if not include_browse_path:
        return merge_periods(item_periods, ITEM_KEY)
    candidates = extend(
        item_periods,
        paths=f"collect_set(browse_path) OVER (PARTITION BY {', '.join(ITEM_KEY)})",
    )
    path_pairs = project(
        candidates,
        *ITEM_KEY,
        "since",
        "until",
        own="browse_path",
        browse_path="explode(paths)",
    )
    return merge_periods(
        extend(path_pairs.where("own <= browse_path"), veto="own < browse_path"),
        [*ITEM_KEY, "browse_path"],
    )


def merge_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping and adjacent periods per key, subtracting the periods of rows with `veto` set."""
    # Repartition by key so that the aggregation and the windows share one shuffle.
    boundaries = project(
        periods.repartition(*keys),
        *keys,
        "veto",
        "stack(2, since, 1, until, -1) AS (since, step)",
    )
    deltas = aggregate_by(
        boundaries,
        [*keys, "since"],
        claims="sum(IF(veto, 0, step))",
        vetoes="sum(IF(veto, step, 0))",
    )
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY since)"
    states = extend(
        deltas, holds=f"sum(claims) {window} > 0 AND sum(vetoes) {window} = 0"
    )
    transitions = extend(states, turns=f"holds != lag(holds, 1, false) {window}").where(
        "turns"
    )
    return (
        extend(transitions, until=f"lead(since) {window}")
        .where("holds")
        .select(*keys, "since", "until")
    )


def find_affected_subgraph(nodes: DataFrame, changed_nodes: DataFrame) -> DataFrame:
    """Return the nodes whose items `changed_nodes` can affect, flagged as `affected`, plus their ancestors.

    A change affects all descendants. It also affects any ancestor Variable, which may lose its last member or gain
    its first, and re-evaluating that Variable requires all of its descendants too. `nodes` contains every version,
    so both old and new parents are included.
    """

    def build_edges(
        df: DataFrame, *transitions: tuple[str, str, str, str]
    ) -> DataFrame:
        pairs = ", ".join(
            f"'{role}' || {src}, '{next_role}' || {dst}"
            for role, src, next_role, dst in transitions
        )
        return project(
            df,
            "system_name",
            f"stack({len(transitions)}, {pairs}) AS (parent_id, node_id)",
        )

    attribute_dfs = [
        project(
            nodes,
            *NODE_KEY,
            parent="explode_outer(parents.parent_id)",
            is_variable="node_class = 'Variable'",
        ),
        project(
            nodes,
            "system_name",
            node_id="explode(parents.parent_id)",
            has_children="true",
        ).dropna(),
        project(changed_nodes, *NODE_KEY, changed="true"),
    ]
    flags = {
        name: f"count_if({name}) > 0"
        for name in ("is_variable", "has_children", "changed")
    }
    all_nodes = checkpoint(
        aggregate_by(
            union_all(attribute_dfs), NODE_KEY, parents="collect_set(parent)", **flags
        )
    )
    # Most nodes are single-parent leaves. They lead to no other nodes, so prune them from the search.
    is_inner = "has_children OR size(parents) > 1"
    inner_nodes = all_nodes.where(is_inner)
    leaves = extend(all_nodes.where(f"NOT ({is_inner})"), parent="get(parents, 0)")

    # One search covers three roles, encoded as id prefixes: ^ above a change, ! affected, + above an affected node.
    parent_edges = project(
        inner_nodes, "system_name", child="node_id", parent="explode(parents)"
    )
    upward_transitions = [
        (role, "child", next_role, "parent") for role, next_role in ("^^", "!+", "++")
    ]
    edge_dfs = [
        build_edges(
            inner_nodes.where("changed"),
            ("", "''", "!", "node_id"),
            ("", "''", "^", "node_id"),
        ),
        build_edges(
            leaves.where("changed AND parent IS NOT NULL"), ("", "''", "^", "parent")
        ),
        build_edges(inner_nodes.where("is_variable"), ("^", "node_id", "!", "node_id")),
        build_edges(parent_edges, ("!", "parent", "!", "child"), *upward_transitions),
    ]
    origins = project(all_nodes.where("changed"), "system_name", origin="''").distinct()
    reachable = find_reachable_nodes(
        origins, extend(union_all(edge_dfs).distinct(), shared="true"), steps=1
    )
    roles = project(
        reachable, "system_name", role="left(node_id, 1)", node_id="substr(node_id, 2)"
    )
    affected_parents = Lookup(
        project(
            roles.where("role = '!'"), "system_name", parent="node_id", inherits="true"
        )
    )
    affected_leaves = affected_parents.join_to(
        leaves, ["system_name", "parent"], "node_id", "left"
    ).where("changed OR inherits")
    return union_all(
        [
            aggregate_by(roles, NODE_KEY, affected="any(role = '!')"),
            project(affected_leaves, *NODE_KEY, affected="true"),
        ]
    )
