"""Graph sink: node and edge tables for latest values, the MQTT topic tree, and OPC UA address spaces."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from millrace.config import Logger
from millrace.frames import extend, project, aggregate_by, union_all
from millrace.functions.paths import last_or_empty
from millrace.functions.points import ADDRESS, ADDRESS_ITEMS
from millrace.functions.times import to_iso
from millrace.operators.address_space import NODE_NAME_COLUMNS
from millrace.operators.keyed import arrival_key, last_per_key, deduplicate
from millrace.sinks.table import Table
from millrace.workspace import Folder, checkpoint

VALUE_KEY = ("label", "system_name", "node_id", "node_name")
VALUE_COLUMNS = ("value_text", "value_type", "status", "source_iso", "server_iso")
EDGE_KEY = (
    "system_name",
    "parent_label",
    "parent_id",
    "label",
    "node_id",
    "reference_type",
)

_IS_SUPPORTED = "system_type IN ('Opc', 'Mqtt')"


class Graph(NamedTuple):
    """Node and edge tables of a graph. Nodes are written first, so an interrupted write leaves no dangling edges."""

    nodes: Table
    edges: Table


def get_logger_graph(folder: Folder) -> Graph:
    """Return a logger's graph. Node value columns come from points, and name columns from address spaces."""
    return Graph(Table(folder / "nodes", VALUE_KEY), Table(folder / "edges", EDGE_KEY))


def get_latest_node_values(points: DataFrame) -> DataFrame:
    """Return the latest value for each OPC UA node and MQTT value node."""
    labelled_df = project(
        points.where(_IS_SUPPORTED),
        *arrival_key(points),
        "value_text",
        "value_type",
        "status_code",
        "source_time",
        "server_time",
        "system_name",
        label="IF(system_type = 'Opc', 'OpcUaNode', 'MqttValue')",
        node_id=f"IF(system_type = 'Opc', topic_node, {ADDRESS})",
        node_name=f"IF(system_type = 'Opc', '', {last_or_empty(ADDRESS_ITEMS)})",
    )
    return project(
        last_per_key(labelled_df, VALUE_KEY),
        *VALUE_KEY,
        "value_text",
        "value_type",
        status="status_code",
        source_iso=to_iso("source_time"),
        server_iso=to_iso("server_time"),
        seq="seq",
    )


def build_topic_tree(points: DataFrame) -> DataFrame:
    """Build the HAS edges for MQTT points: `Mqtt` root -> system -> one folder per topic level -> value node."""
    addresses_df = project(
        points.where("system_type = 'Mqtt'"),
        "system_name",
        "topic_type",
        "topic_node",
        "browse_path",
    )
    items_df = project(
        addresses_df.distinct(), "system_name", items=ADDRESS_ITEMS
    ).where("size(items) > 0")
    paths_df = extend(
        items_df,
        chain="concat(array('Mqtt', system_name), items)",
        n="explode(sequence(1, size(items) + 1))",
    )
    return project(
        paths_df,
        "system_name",
        parent_path="array_join(slice(chain, 1, n), '/')",
        child_kind="IF(n > size(items), 'value', 'folder')",
        child_path="array_join(IF(n > size(items), items, slice(chain, 1, n + 1)), '/')",
        child_name="chain[n]",
    ).distinct()


def write_values(points: DataFrame, logger: Logger, folder: Folder) -> Table:
    """Upsert the latest values into the logger's node table, and record points from unsupported system types."""
    table = get_logger_graph(folder).nodes
    latest_df = extend(
        get_latest_node_values(points),
        **dict.fromkeys(NODE_NAME_COLUMNS, "string(NULL)"),
    )
    preserved_names = {name: f"old.{name}" for name in NODE_NAME_COLUMNS}
    table.upsert(
        latest_df, when="old.seq IS NULL OR new.seq >= old.seq", update=preserved_names
    )
    unsupported_df = project(
        points.where(f"NOT {_IS_SUPPORTED}"),
        *arrival_key(points),
        "system_type",
        "system_name",
        "topic_name",
    )
    Table(folder / "unsupported_points", arrival_key(points)).insert_missing(
        deduplicate(unsupported_df)
    )
    return table


def write_topic_tree(points: DataFrame, folder: Folder) -> Graph:
    """Insert missing folders, value nodes and edges into the MQTT topic graph."""
    edges_df = checkpoint(build_topic_tree(points))
    nodes_df = project(
        edges_df,
        "system_name",
        "stack(2, child_kind, child_path, child_name, 'folder', 'Mqtt', 'Mqtt') AS (kind, path, name)",
    )
    graph = Graph(
        Table(folder / "topic_nodes", ["system_name", "kind", "path"]),
        Table(folder / "topic_edges", edges_df.columns),
    )
    graph.nodes.insert_missing(
        aggregate_by(nodes_df, graph.nodes.key, name="min(name)")
    )
    graph.edges.insert_missing(edges_df)
    return graph


def write_address_space(references: DataFrame, folder: Folder) -> Graph:
    """Merge an address space's reachable references into a deduplicated node table and an edge table."""
    references = checkpoint(references)
    graph = Graph(
        Table(folder / "nodes", ["system_name", "node_id"]),
        Table(
            folder / "edges", ["system_name", "parent_id", "node_id", "reference_type"]
        ),
    )
    graph.nodes.upsert(references.drop("parent_id", "reference_type").distinct())
    graph.edges.insert_missing(references.selectExpr(*graph.edges.key))
    return graph


def write_rooted_references(references: DataFrame, folder: Folder) -> Graph:
    """Merge `rooted_references` into a logger's graph, preserving existing node values."""
    graph = get_logger_graph(folder)
    references = checkpoint(references)
    systems_df = project(
        references.where("label = 'OpcUaRoot'"),
        "system_name",
        label="parent_label",
        node_id="parent_id",
    )
    names_df = union_all(
        [
            references.selectExpr(
                "system_name", "label", "node_id", *NODE_NAME_COLUMNS
            ),
            systems_df,
        ]
    ).distinct()
    nodes_df = extend(
        names_df,
        node_name="''",
        seq="bigint(NULL)",
        **dict.fromkeys(VALUE_COLUMNS, "string(NULL)"),
    )
    graph.nodes.upsert(
        nodes_df,
        when="false",
        update={name: f"new.{name}" for name in NODE_NAME_COLUMNS},
    )
    graph.edges.insert_missing(references.selectExpr(*EDGE_KEY))
    return graph


def write(points: DataFrame, logger: Logger, folder: Folder) -> Table:
    """Write the points' topic tree and latest values to the graph tables."""
    write_topic_tree(points, folder)
    return write_values(points, logger, folder)
