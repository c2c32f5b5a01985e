"""Jobs over the OPC UA address spaces of the connected servers and of the hub itself."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.config import SERVER_KIND
from millrace.execution import run_concurrently
from millrace.frames import project, aggregate_by
from millrace.functions.times import SECOND_US, floor_time, timestamp_literal
from millrace.operators import address_space, api_schema, reachability
from millrace.operators.address_space import (
    NODE_KEY,
    NODE_NAME_COLUMNS,
    OBJECTS_ID,
    AddressSpace,
)
from millrace.operators.keyed import last_per_key
from millrace.operators.requests import client_value_columns
from millrace.operators.routing import served_by
from millrace.operators.topic_names import parse_topic_names
from millrace.plans.job import Job
from millrace.sinks import graph, namespace
from millrace.sinks.table import Table
from millrace.sources import opc
from millrace.sources.tables import read_table
from millrace.workspace import checkpoint


def browse_tree_flat(
    spark: SparkSession,
    data_dir: str,
    top: str = OBJECTS_ID,
    max_depth: int | None = None,
) -> DataFrame:
    """List the Variables under the node `top` in each system, with one row per path to each Variable."""
    return address_space.get_variable_paths(
        _load_address_space(spark, data_dir, top), max_depth
    )


def full_browse_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's full browse path, following the first parent at each level."""
    return address_space.get_first_parent_paths(_load_address_space(spark, data_dir))


def address_space_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-node issues that break browsing: unreachable nodes, cycles and dangling parent references."""
    return reachability.audit(_load_address_space(spark, data_dir))


def resolve_path_patterns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict_depth: bool = False,
) -> DataFrame:
    """Resolve the wildcard OPC paths of all logging rules to Variables, and report patterns with no matches."""
    job = Job(spark, data_dir, output_dir)
    topic_names = project(job.read("logging_rules"), topic_name="topic").distinct()
    patterns = checkpoint(
        parse_topic_names(topic_names).where(
            "system_type = 'Opc' AND topic_type = 'Path'"
        )
    )
    matches = address_space.resolve_paths(
        _load_address_space(spark, data_dir), patterns, strict_depth=strict_depth
    )
    resolved = job.report(
        "resolved_nodes",
        project(matches, "topic_name", "node_id", "address", "system_name"),
    ).read()
    job.report(
        "empty_patterns",
        project(patterns, "topic_name").subtract(
            project(resolved, "topic_name").distinct()
        ),
    )
    return resolved


def export_address_space(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top: str = OBJECTS_ID,
) -> DataFrame:
    """Export each child of the node `top` as a nested JSON document, one per line, partitioned by system."""
    job = Job(spark, data_dir, output_dir)
    documents = checkpoint(
        address_space.documents(_load_address_space(spark, data_dir, top))
    )
    table = Table(job.output / "documents", partition="system_name", file_format="text")
    table.replace(project(documents, "system_name", value="document"))
    return documents


def address_space_entries(
    spark: SparkSession, data_dir: str, top: str = OBJECTS_ID
) -> DataFrame:
    """Return the entries of `export_address_space` as flat rows, which scales to subtrees of any size.

    Sorting by `trail` reproduces the export order.
    """
    entries = address_space.flatten_address_space(
        _load_address_space(spark, data_dir, top)
    )
    return project(
        entries,
        *NODE_KEY,
        "trail",
        *NODE_NAME_COLUMNS,
        browse_path="path",
        reference_type="kind",
    )


def graph_address_space(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top: str = OBJECTS_ID,
) -> DataFrame:
    """Replicate the subgraph under `top` into node and edge tables, and return each edge with its child's names."""
    references = reachability.reachable_references(
        _load_address_space(spark, data_dir, top)
    )
    graph_tables = graph.write_address_space(
        references, Job(spark, data_dir, output_dir).output
    )
    joined = graph_tables.edges.read().join(graph_tables.nodes.read(), NODE_KEY)
    return project(joined, *graph_tables.edges.key, *NODE_NAME_COLUMNS)


def api_schema_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each system's typed query schema as a field catalog and as schema text, and report conflicting types."""
    job = Job(spark, data_dir, output_dir)
    schema = api_schema.derive_schema(
        _load_address_space(spark, data_dir), job.config.drivers
    )
    fields = job.report("type_catalog", schema.fields).read()
    text_table = Table(
        job.output / "schema_text", partition="system_name", file_format="text"
    )
    run_concurrently(
        spark,
        lambda: text_table.replace(api_schema.render_schema_lines(fields)),
        lambda: job.report("dismissed_types", schema.dismissed),
    )
    return fields


def api_schema_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Variable's leaf field in the typed schema with its latest value, if any, in client-facing format."""
    job = Job(spark, data_dir)
    leaf_fields = api_schema.derive_schema(
        _load_address_space(spark, data_dir), job.config.drivers
    ).fields.where("field_type = 'Node'")
    latest = opc.normalize_readings(last_per_key(job.read("opc_readings"), NODE_KEY))
    field_columns = ("system_name", "type_name", "node_id", "field_name")
    return project(
        leaf_fields.join(latest, NODE_KEY, "left"),
        *field_columns,
        "seq",
        **client_value_columns(),
    )


def nodes_with_value_and_history(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 3, 31, 17, tzinfo=UTC),
    end: datetime = datetime(2025, 3, 31, 23, tzinfo=UTC),
    chunk_seconds: int | None = None,
) -> DataFrame:
    """Return each Variable with its latest reading and an array of its stored history from `start` to `end`.

    By default, a node's history is collected into one row. With `chunk_seconds` it is split into one row per
    `chunk_start`, so that a series of any length is distributed across tasks.
    """
    job = Job(spark, data_dir)
    variables = project(
        address_space.exclude_standard_folders(job.read("opc_nodes")).where(
            "node_class = 'Variable'"
        ),
        *NODE_KEY,
        "browse_name",
    )
    latest = last_per_key(
        project(
            job.read("opc_readings"), *NODE_KEY, "seq", "value_text", "status_number"
        ),
        NODE_KEY,
    )
    chunk_key = (
        [f"{floor_time('sourcetime', f'{chunk_seconds * SECOND_US}L')} AS chunk_start"]
        if chunk_seconds
        else []
    )
    nested_history = aggregate_by(
        job.read("stored_history").where(
            f"sourcetime BETWEEN {timestamp_literal(start)} AND {timestamp_literal(end)}"
        ),
        ["sys AS system_name", "nodeid AS node_id", *chunk_key],
        entries="sort_array(collect_list(struct(unix_micros(sourcetime) AS source_us, numericvalue, stringvalue)))",
    )
    joined = variables.join(latest, NODE_KEY, "left").join(
        nested_history, NODE_KEY, "left"
    )
    return project(joined, "* EXCEPT (entries)", history="coalesce(entries, array())")


def subtree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, reporting and bad-status Variables and their readings per machine, line and system."""
    readings = project(
        read_table(spark, data_dir, "opc_readings"),
        *NODE_KEY,
        "seq",
        "recv_time",
        "status_number",
    )
    node_metrics = aggregate_by(
        readings.distinct(),
        NODE_KEY,
        reporting="1L",
        readings="count(*)",
        not_good="bigint(max_by(NOT status_number <=> 0, seq))",
        last_recv_time="max(recv_time)",
    )
    sum_columns = ["reporting", "readings", "not_good"]
    max_columns = ["last_recv_time"]
    return reachability.roll_up(
        _load_address_space(spark, data_dir), node_metrics, sum_columns, max_columns
    )


def aggregate_into_namespace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the current values of all systems into the variable table that the hub serves."""
    job = Job(spark, data_dir, output_dir)
    table = namespace.get_variable_table(job.output)
    namespace.merge_variables(
        table, namespace.build_variables(_read_served_points(job))
    )
    return table.read()


def namespace_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the folder tree under which the hub serves its variables."""
    job = Job(spark, data_dir, output_dir)
    return job.report(
        "folders", namespace.build_folders(_read_served_points(job))
    ).read()


def _load_address_space(
    spark: SparkSession, data_dir: str, top: str = OBJECTS_ID
) -> AddressSpace:
    return AddressSpace(read_table(spark, data_dir, "opc_nodes"), top)


def _read_served_points(job: Job) -> DataFrame:
    return served_by(job.read("data_points"), job.config.enabled_loggers(SERVER_KIND))
