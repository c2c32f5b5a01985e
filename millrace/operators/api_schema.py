"""Derive a GraphQL schema for each address space, with one type per folder and one field per child."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from millrace.config import Driver
from millrace.frames import extend, project, aggregate_by, union_all
from millrace.functions.literals import is_in
from millrace.functions.paths import drop_last
from millrace.operators.address_space import AddressSpace
from millrace.operators.graph import enumerate_walks
from millrace.operators.lookups import Lookup
from millrace.workspace import checkpoint, checkpoint_and_measure

_TRAIL_KEY = ["system_name", "trail"]
_TYPE_KEY = ["system_name", "own_type"]


class ApiSchema(NamedTuple):
    """The `fields` of all types, and the Objects excluded because of a type name conflict (`dismissed`)."""

    fields: DataFrame
    dismissed: DataFrame


def to_graphql_identifier(name: str) -> str:
    """Return SQL that converts a name to a GraphQL identifier: ASCII word characters only, with no leading digit.

    GraphQL reserves a leading double underscore, so it is replaced with a single one.
    """
    sanitized = f"regexp_replace({name}, '[^A-Za-z0-9]', '_')"
    return f"regexp_replace({sanitized}, '^(?:(?=[0-9])|__)', '_')"


def derive_schema(space: AddressSpace, drivers: Sequence[Driver]) -> ApiSchema:
    """Derive a type for each Object below the root, named after its path, and list the fields of non-empty types.

    Different paths can produce the same type name. The first Object in depth-first order keeps the name, and the
    others are excluded along with their subtrees.
    """
    display_name_systems = [
        d.system_name
        for d in drivers
        if d.system_type == "Opc" and d.field_name == "DisplayName"
    ]
    label = f"IF({is_in('system_name', display_name_systems)} AND display_name != '', display_name, browse_name)"
    walks = enumerate_walks(
        extend(space.tops, types="array(system_name)", is_folder="true"),
        space.children(
            "node_class",
            f"{to_graphql_identifier(label)} AS field_name",
            "true AS from_folder",
        ),
        on={"from_folder": "is_folder"},
        merge=True,
        types="array_append(types, element_at(types, -1) || '_' || field_name)",
        is_folder="node_class = 'Object'",
    )
    entries = extend(walks.drop("barred"), own_type="element_at(types, -1)")
    conflicts = _find_type_name_conflicts(
        entries.where("is_folder").selectExpr(*_TRAIL_KEY, "own_type", "node_id")
    )
    valid_entries = checkpoint(_exclude_subtrees(entries, conflicts, "size(trail)"))

    variables = valid_entries.where("NOT is_folder")
    non_empty_types = project(
        variables, "system_name", own_type=f"explode({drop_last('types')})"
    ).distinct()
    fields = project(
        union_all(
            [
                variables,
                valid_entries.where("is_folder").join(
                    non_empty_types, _TYPE_KEY, "left_semi"
                ),
            ]
        ),
        "system_name",
        "element_at(types, -2) AS type_name",
        "node_id",
        "field_name",
        field_type="IF(is_folder, own_type, 'Node')",
    )
    return ApiSchema(
        fields,
        project(conflicts, "system_name", "node_id", "trail", type_name="own_type"),
    )


def render_schema_lines(fields: DataFrame) -> DataFrame:
    """Render the type definitions as ordered lines of GraphQL SDL (`system_name`, `value`)."""
    type_key = ["system_name", "type_name"]
    braces = "stack(2, 0, 'type ' || type_name || ' {', 2, '}') AS (rank, value)"
    field_lines = project(
        fields, *type_key, rank="1", value="'  ' || field_name || ': ' || field_type"
    )
    lines = union_all(
        [
            project(fields.selectExpr(*type_key).distinct(), *type_key, braces),
            field_lines,
        ]
    )
    return lines.orderBy(*type_key, "rank", "value").selectExpr("system_name", "value")


def _find_type_name_conflicts(folders: DataFrame) -> DataFrame:
    """Return the folders whose type name is already used by an earlier folder.

    Excluding a folder also excludes its descendants, which can free their names for later folders, so resolution
    iterates to a fixed point. It terminates because each name depends only on shorter names.
    """
    duplicates = Lookup(
        aggregate_by(folders, _TYPE_KEY, winner="min(trail)", claims="count(*)").where(
            "claims > 1"
        )
    )
    candidates, stats = checkpoint_and_measure(
        duplicates.join_to(folders, _TYPE_KEY, "trail"), unsettled="count(*)"
    )
    while stats["unsettled"]:
        eligible = _exclude_subtrees(
            candidates, candidates.where("trail > winner"), "size(trail) - 1"
        )
        winners = Lookup(aggregate_by(eligible, _TYPE_KEY, winner="min(trail)"))
        updated = winners.join_to(
            project(candidates, *folders.columns, earlier_winner="winner"),
            _TYPE_KEY,
            "trail",
            "left",
        )
        candidates, stats = checkpoint_and_measure(
            updated, unsettled="count_if(NOT winner <=> earlier_winner)"
        )
    return candidates.where("trail > winner")


def _exclude_subtrees(
    entries: DataFrame, roots: DataFrame, max_depth: str
) -> DataFrame:
    """Drop entries whose trail starts with a trail in `roots`, checking prefixes of up to `max_depth` nodes."""
    prefixes = project(
        entries,
        *_TRAIL_KEY,
        prefix=f"explode(transform(sequence(1, {max_depth}), n -> slice(trail, 1, n)))",
    )
    root_prefixes = Lookup(project(roots, "system_name", prefix="trail"))
    excluded = root_prefixes.join_to(
        prefixes, ["system_name", "prefix"], "trail", "left_semi"
    )
    return entries.join(excluded.selectExpr(*_TRAIL_KEY), _TRAIL_KEY, "left_anti")
