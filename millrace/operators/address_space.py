"""Traversal of OPC UA address spaces: per-system graphs of Objects and Variables that are not necessarily trees."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from millrace.frames import extend, project, aggregate_by, union_all
from millrace.functions.literals import literal, is_in, translate
from millrace.functions.paths import split_levels
from millrace.functions.records import json_object, named_struct
from millrace.operators.graph import enumerate_walks
from millrace.operators.lookups import Lookup
from millrace.workspace import checkpoint, checkpoint_and_measure

# The folders that the OPC UA standard defines for every server. Root organizes the other three.
STANDARD_FOLDERS = {"Root": "i=84", "Objects": "i=85", "Types": "i=86", "Views": "i=87"}
ROOT_ID = STANDARD_FOLDERS["Root"]
OBJECTS_ID = STANDARD_FOLDERS["Objects"]

# The reference types followed when browsing.
HIERARCHY_REFERENCES = ("Organizes", "HasComponent", "HasProperty")

NODE_KEY = ["system_name", "node_id"]
PARENT_KEY = ["system_name", "parent_id"]
NODE_NAME_COLUMNS = ["node_class", "browse_name", "display_name"]
IS_BROWSABLE = "node_class IN ('Object', 'Variable')"
IS_STANDARD_FOLDER = is_in("node_id", STANDARD_FOLDERS.values())
# The edge column required by `find_reachable_nodes`.
SHARED_FLAG_EXPR = "size(parent_ids) > 1 AS shared"


def exclude_standard_folders(nodes: DataFrame) -> DataFrame:
    """Filter out nodes that use the ID of a standard folder."""
    return nodes.where(f"NOT {IS_STANDARD_FOLDER}")


class AddressSpace:
    """The nodes of all systems plus the standard folders, checkpointed once for repeated joins.

    `top` is the ID of the start node for listings, exports and schemas in each system that contains it.
    """

    def __init__(self, nodes: DataFrame, top: str = OBJECTS_ID):
        self.top = literal(top)
        is_hierarchical = f"p.parent_id IS NOT NULL AND {is_in('p.reference_type', HIERARCHY_REFERENCES)}"
        source_nodes_df = extend(
            exclude_standard_folders(nodes),
            parents=f"filter(coalesce(parents, array()), p -> {is_hierarchical})",
        )
        root_reference = named_struct(
            parent_id=literal(ROOT_ID), reference_type="'Organizes'"
        )
        folder_structs = ", ".join(
            named_struct(
                node_id=f"'{node_id}'",
                node_class="'Object'",
                browse_name=f"'{name}'",
                display_name=f"'{name}'",
                parents=f"slice(array({root_reference}), 1, {int(name != 'Root')})",
            )
            for name, node_id in STANDARD_FOLDERS.items()
        )
        folders_df = project(
            nodes.selectExpr("system_name").distinct(),
            "system_name",
            f"inline(array({folder_structs}))",
        )
        self.nodes = checkpoint(
            extend(
                union_all([source_nodes_df, folders_df]),
                parent_ids="array_distinct(parents.parent_id)",
            )
        )

    @cached_property
    def tops(self) -> DataFrame:
        """The top node of each system."""
        return self.nodes.where(f"node_id = {self.top}").selectExpr(*NODE_KEY)

    def children(self, *child_exprs: str) -> DataFrame:
        """Return one edge per `parent_id` and child `node_id`, with `child_exprs` evaluated on the child."""
        return project(
            self.nodes.where(IS_BROWSABLE),
            *NODE_KEY,
            *child_exprs,
            parent_id="explode(parent_ids)",
        )

    def references(self, *child_exprs: str) -> DataFrame:
        """Like `children`, but return one edge per reference, with its `reference_type` and list index (`place`)."""
        exploded_df = project(
            self.nodes.where(IS_BROWSABLE),
            *NODE_KEY,
            *child_exprs,
            "posexplode(parents) AS (place, parent)",
        )
        return project(exploded_df, "* EXCEPT (parent)", "parent.*")

    def existing(self, df: DataFrame, id_column: str = "node_id") -> DataFrame:
        """Keep the rows whose `id_column` refers to a node that exists in their system."""
        node_keys_df = project(self.nodes, "system_name", f"node_id AS {id_column}")
        return df.join(node_keys_df, node_keys_df.columns, "left_semi")


def get_variable_paths(space: AddressSpace, max_depth: int | None = None) -> DataFrame:
    """Return one row per distinct `node_path` to each Variable below the top node, with that path's minimum depth."""
    walks_df = enumerate_walks(
        extend(space.tops, node_path="string(NULL)"),
        space.children(*NODE_NAME_COLUMNS, "data_type"),
        max_steps=max_depth,
        merge=True,
        node_path="concat_ws('/', node_path, browse_name)",
    )
    variables_df = walks_df.where("node_class = 'Variable'")
    paths_df = aggregate_by(
        variables_df,
        [*NODE_KEY, "node_path", "display_name", "data_type"],
        depth="min(size(trail) - 1)",
    )
    return project(
        paths_df, *NODE_KEY, "node_path", "depth", "display_name", "data_type"
    )


def resolve_paths(
    space: AddressSpace,
    patterns_df: DataFrame,
    *extra_columns: str,
    strict_depth: bool = False,
) -> DataFrame:
    """Resolve distinct patterns (`topic_name`, `system_name`, `topic_path`) to Variables and their addresses.

    The first level names the start node. Each later level matches children by browse name, or all children for `+`
    and `#`; a `#` and the last level apply recursively. Only the deepest Variables along a walk are kept, so a
    structure resolves to its members. With `strict_depth`, a walk must instead match every level, and only `#`
    repeats. Returns `topic_name`, the pattern's `extra_columns`, the node key, `address` and `browse_path`.
    """
    starts_df = space.existing(init_pattern_walks(patterns_df, *extra_columns))
    variables_df = expand_pattern_walks(
        starts_df, space.children("node_class", "browse_name")
    ).where("at_variable")
    if strict_depth:
        variables_df = variables_df.where(
            "size(trail) = size(labels) + 1 OR endless AND size(trail) > size(labels)"
        )
    ancestors_df = project(
        variables_df.where("last_passed IS NOT NULL"), "topic_name", "last_passed.*"
    )
    deepest_df = variables_df.join(
        ancestors_df.distinct(), ancestors_df.columns, "left_anti"
    )
    group_keys = [
        "topic_name",
        *extra_columns,
        *NODE_KEY,
        "array_join(browse_path, '/') AS address",
    ]
    return aggregate_by(deepest_df, group_keys, browse_path="min(browse_path)")


def init_pattern_walks(patterns_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Initialize a walk at each pattern's start node, without checking that the node exists."""
    levels_df = extend(patterns_df, levels=split_levels("topic_path")).where(
        "size(levels) > 1"
    )
    max_labels_expr = "int(coalesce(nullif(array_position(slice(levels, 2, size(levels)), '#'), 0), size(levels)))"
    return project(
        levels_df,
        "topic_name",
        "system_name",
        *extra_columns,
        node_id=f"coalesce({translate('levels[0]', STANDARD_FOLDERS)}, levels[0])",
        browse_path="slice(levels, 1, 1)",
        labels=f"transform(slice(levels, 2, {max_labels_expr}), level -> IF(level = '#', '+', level))",
        endless="array_contains(slice(levels, 2, size(levels)), '#')",
        at_variable="false",
        last_passed="CAST(NULL AS struct<node_id: string, browse_path: array<string>, barred: array<string>>)",
    )


def expand_pattern_walks(
    starts_df: DataFrame, edges_df: DataFrame, **extra_exprs: str
) -> DataFrame:
    """Enumerate matching walks. `at_variable` flags those ending at a Variable; `last_passed` is the prior Variable."""
    # Emit each edge under both its browse name and the wildcard, so that every step is an equi-join.
    return enumerate_walks(
        starts_df,
        extend(edges_df, label="explode(array_distinct(array(browse_name, '+')))"),
        on={"label": "element_at(labels, least(size(trail), size(labels)))"},
        merge=True,
        browse_path="array_append(browse_path, browse_name)",
        at_variable="node_class = 'Variable'",
        last_passed="IF(at_variable, struct(parent_id AS node_id, browse_path, barred), last_passed)",
        **extra_exprs,
    )


def resolve_monitored_items(space: AddressSpace, topics_df: DataFrame) -> DataFrame:
    """Resolve distinct, parsed OPC topic names to the nodes to monitor, with the topic columns for their data points.

    A Node topic references its node directly, whether or not that node exists in the address space.
    """
    topic_columns = ["topic_type", "topic_path", "data_format"]
    node_items_df = project(
        topics_df.where("topic_type = 'Node'"),
        "topic_name",
        "system_name",
        *topic_columns,
        node_id="topic_node",
        address="topic_node",
        browse_path="CAST(array() AS array<string>)",
    )
    return union_all(
        [
            node_items_df,
            resolve_paths(
                space, topics_df.where("topic_type = 'Path'"), *topic_columns
            ),
        ]
    )


def get_first_parent_paths(space: AddressSpace) -> DataFrame:
    """Return each node's `full_path` along first parents, its number of `ancestors`, and whether it is `rooted`."""
    nodes = space.nodes.where(IS_BROWSABLE).selectExpr(*NODE_KEY, "browse_name")
    parents_df = project(
        nodes, "system_name", parent_id="node_id", parent_name="browse_name"
    )
    valid_references_df = Lookup(parents_df).join_to(
        space.references("browse_name"), PARENT_KEY, "node_id"
    )
    first_parents_df = aggregate_by(
        valid_references_df,
        [*NODE_KEY, "browse_name"],
        parent="min_by(struct(parent_id, parent_name), place)",
    )
    edges_df = checkpoint(
        project(first_parents_df, *NODE_KEY, "browse_name", "parent.*")
    )

    # First-parent edges form a forest, so traversing down from its roots visits each node once.
    parentless_df = nodes.join(edges_df, NODE_KEY, "left_anti")
    roots_df = checkpoint(
        project(
            parentless_df,
            *NODE_KEY,
            full_path="browse_name",
            rooted=f"node_id = '{ROOT_ID}'",
        )
    )
    descendants_df = enumerate_walks(
        roots_df,
        edges_df.drop("parent_name"),
        full_path="concat(full_path, '/', browse_name)",
    )
    columns = [*NODE_KEY, "full_path", "size(trail) - 1 AS ancestors", "rooted"]
    paths_df = union_all(
        [extend(roots_df, trail="array(node_id)"), descendants_df]
    ).selectExpr(*columns)

    # The remaining nodes are on or below a cycle and have no root. Traverse upward until a node would be revisited.
    unreached_df, metrics = checkpoint_and_measure(
        edges_df.join(paths_df, NODE_KEY, "left_anti"), nodes="count(*)"
    )
    if metrics["nodes"]:
        reversed_edges_df = project(
            unreached_df,
            "system_name",
            "parent_name",
            parent_id="node_id",
            node_id="parent_id",
        )
        starts_df = project(
            unreached_df, *NODE_KEY, full_path="browse_name", rooted="false"
        )
        upward_walks_df = enumerate_walks(
            starts_df,
            reversed_edges_df,
            full_path="concat(parent_name, '/', full_path)",
        )
        longest_paths_df = aggregate_by(
            union_all([extend(starts_df, trail="array(node_id)"), upward_walks_df]),
            ["system_name", "trail[0] AS node_id", "rooted"],
            full_path="max_by(full_path, size(trail))",
            ancestors="max(size(trail) - 1)",
        )
        paths_df = union_all([paths_df, longest_paths_df])
    return exclude_standard_folders(paths_df)


def flatten_address_space(space: AddressSpace) -> DataFrame:
    """Return one row per walk from the top node, with its node IDs (`trail`), `path` and last reference `kind`."""
    edge_keys = [*NODE_KEY, "parent_id", *NODE_NAME_COLUMNS]
    edges_df = aggregate_by(
        space.references(*NODE_NAME_COLUMNS),
        edge_keys,
        kind="min_by(reference_type, place)",
    )
    return enumerate_walks(
        extend(space.tops, path="string(NULL)"),
        edges_df,
        path="concat_ws('/', path, browse_name)",
    )


def documents(space: AddressSpace) -> DataFrame:
    """Serialize each child of the top node and its descendants as one nested JSON `document`, with summary counts.

    Sorting by `trail` puts the walks in document order. Each walk opens its JSON object, then closes as many objects
    as needed to return to the level of the next walk.
    """
    leaf_json = json_object(
        NodeId="node_id",
        NodeClass="node_class",
        BrowseName="browse_name",
        DisplayName="display_name",
        BrowsePath="path",
        ReferenceType="kind",
        Nodes="CAST(array() AS array<int>)",
    )
    opening_expr = f"trim(TRAILING ']}}' FROM {leaf_json})"
    subtrees_df = aggregate_by(
        flatten_address_space(space),
        ["system_name", "trail[1] AS node_id"],
        entries="count(*)",
        variables="count_if(node_class = 'Variable')",
        depth="max(size(trail) - 1)",
        parts=f"sort_array(collect_list(struct(trail, size(trail) AS level, {opening_expr} AS opening)))",
    )
    next_level = "get(parts, i + 1).level"
    closing_expr = f"""CASE WHEN {next_level} IS NULL THEN repeat(']}}', part.level - 1)
        WHEN {next_level} <= part.level THEN repeat(']}}', part.level - {next_level} + 1) || ','
        ELSE '' END"""
    document_expr = (
        f"array_join(transform(parts, (part, i) -> part.opening || {closing_expr}), '')"
    )
    return project(subtrees_df, "* EXCEPT (parts)", document=document_expr)
