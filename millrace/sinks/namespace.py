"""OPC UA namespace sink: exposes points from all systems as variables in a folder tree."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.config import Logger
from millrace.frames import extend, project, aggregate_by
from millrace.functions.paths import last_or_empty
from millrace.functions.points import ADDRESS_ITEMS, FULL_NAME
from millrace.functions.values import is_good_status
from millrace.operators.keyed import arrival_key
from millrace.sinks.table import Table
from millrace.workspace import Folder

# Folder IDs are prefixed with the node ID of the standard Objects folder.
_OBJECTS_NODE_ID_SQL = "'85'"
# Point columns that determine a variable's location in the folder tree.
_LOCATION_COLUMNS = [
    "system_type",
    "system_name",
    "topic_type",
    "topic_node",
    "browse_path",
]


def build_variables(points: DataFrame, count_updates: bool = False) -> DataFrame:
    """Build one variable per full name, with the name and data type of its first point and the value of its latest.

    `count_updates` adds the point count as an `updates` column and requires deduplicated input.
    """
    order_sql = f"({', '.join(arrival_key(points))})"
    value_sql = "struct(seq, value_text, status_code, source_time, server_time)"
    count_exprs = {"updates": "count(*)"} if count_updates else {}
    aggregated_df = aggregate_by(
        extend(points, items=ADDRESS_ITEMS).where("size(items) > 0"),
        [f"{FULL_NAME} AS full_name"],
        created=f"min_by(struct({last_or_empty('items')} AS variable_name, value_type AS data_type), {order_sql})",
        newest=f"max_by({value_sql}, {order_sql})",
        **count_exprs,
    )
    return project(
        aggregated_df,
        "full_name",
        "created.*",
        *count_exprs,
        "newest.seq",
        "newest.value_text",
        good=is_good_status("newest.status_code"),
        source_us="unix_micros(newest.source_time)",
        server_us="unix_micros(newest.server_time)",
    )


def get_variable_table(folder: Folder) -> Table:
    """Return the namespace's variable table under `folder`."""
    return Table(folder / "variables", ["full_name"])


def merge_variables(
    table: Table, variables_df: DataFrame, batch: int | None = None
) -> None:
    """Upsert the output of `build_variables`. Existing variables keep their name and data type and ignore stale values."""
    update_exprs = {"variable_name": "old.variable_name", "data_type": "old.data_type"}
    if "updates" in variables_df.columns:
        update_exprs["updates"] = "old.updates + new.updates"
    table.upsert(
        variables_df, when="new.seq >= old.seq", update=update_exprs, batch=batch
    )


def build_folders(points: DataFrame) -> DataFrame:
    """Build the ancestor folders of the points' variables, each with its parent and count of direct child `variables`."""
    relative_path_sql = "IF(topic_type = 'Path', array_compact(browse_path), array('Nodes', topic_node))"
    paths_df = project(
        aggregate_by(points, _LOCATION_COLUMNS, seq="min(seq)"),
        "seq",
        chain=f"concat(array({_OBJECTS_NODE_ID_SQL}, system_type, system_name), {relative_path_sql})",
    )
    levels_df = extend(
        paths_df.where("size(chain) > 3"), n="explode(sequence(2, size(chain) - 1))"
    )
    aggregated_df = aggregate_by(
        levels_df,
        ["array_join(slice(chain, 1, n), '/') AS folder_id"],
        named="min_by(struct(array_join(slice(chain, 1, n - 1), '/') AS parent_id, chain[n - 1] AS folder_name), seq)",
        variables="count(DISTINCT IF(n = size(chain) - 1, chain[n], NULL))",
    )
    return project(aggregated_df, "folder_id", "named.*", "variables")


def write(points: DataFrame, server: Logger, folder: Folder) -> Table:
    """Upsert the points' variables, and rebuild the `folders` table if any point has a new location."""
    table = get_variable_table(folder)
    locations_table = Table(folder / "places", _LOCATION_COLUMNS)
    locations_table.insert_missing(
        aggregate_by(points, _LOCATION_COLUMNS, seq="min(seq)")
    )
    Table(folder / "folders").replace(
        build_folders(locations_table.read()), batch=locations_table.version
    )
    merge_variables(table, build_variables(points))
    return table
