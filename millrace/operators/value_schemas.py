"""Infer each series' schema: its value types, and the member paths and types of its Object and Array values."""

from __future__ import annotations

import math
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from millrace.frames import extend, project, aggregate_by, union_all
from millrace.functions import json_values as js
from millrace.functions.deep_json import loads
from millrace.functions.literals import is_in
from millrace.functions.points import HAS_VALUE, NODEID
from millrace.functions.values import finite_or_null, parse_number
from millrace.operators.keyed import deduplicate

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SERIES_KEY = ["system_name", "nodeid"]

_IS_COMPOSITE = "coalesce(value_type IN ('Object', 'Array'), false)"
_NUMBER_TYPES = ("Byte", "Short", "Integer", "Long", "Float", "Double")
_MEMBERS_SCHEMA = "array<struct<member_path: string, member_type: string, occurrences: bigint, low: double, high: double>>"
_VALUE_TYPE_NAMES = {dict: "Object", list: "Array", str: "String", bool: "Boolean"}


def parse_variant_values(points: DataFrame) -> DataFrame:
    """Parse each series' Object and Array values into a VARIANT `value` whose members can be selected by path.

    `value_text` is retained only if it is not valid JSON of the declared type or cannot be stored as a VARIANT.
    """
    # VARIANT rejects duplicate keys, so fall back to deduplicating them, keeping the last occurrence of each.
    root_array = (
        f"transform(array({js.parse('value_text')}), document -> {js.root('document')})"
    )
    variant_expr = f"coalesce(try_parse_json(value_text), try_parse_json(transform({root_array}, top -> {js.text_of('top')})[0]))"
    has_expected_bracket = (
        r"left(ltrim(' \t\r\n', value_text), 1) = IF(value_type = 'Object', '{', '[')"
    )
    columns = (
        "seq",
        "system_name",
        f"{NODEID} AS nodeid",
        "source_time",
        "value_type",
        "value_text",
    )
    composites = deduplicate(
        project(
            points.where(f"{HAS_VALUE} AND value_type IN ('Object', 'Array')"), *columns
        )
    )
    parsed = extend(
        composites, value=f"IF({has_expected_bracket}, {variant_expr}, NULL)"
    )
    return extend(parsed, value_text="IF(value IS NULL, value_text, NULL)")


def infer_merged_schemas(values: DataFrame) -> DataFrame:
    """Infer the merged SQL type per series from `parse_variant_values` output, for use in `variant_get` or a cast."""
    return aggregate_by(
        values.where("value IS NOT NULL"),
        SERIES_KEY,
        sql_type="schema_of_variant_agg(value)",
    )


def build_member_catalog(points: DataFrame) -> DataFrame:
    """Return the counts, latest `seq` and finite numeric range per series, `member_path` and `member_type`.

    Duplicate points are counted once. In a path, `$` is the root value, `[]` any array element and `.name` a member.
    """
    values = project(
        points.where(HAS_VALUE),
        "seq",
        "system_name",
        "value_type",
        "value_text",
        nodeid=NODEID,
    )
    values = values.distinct()
    number = f"IF({is_in('value_type', _NUMBER_TYPES)}, {finite_or_null(parse_number('value_text'))}, NULL)"
    root_columns = {
        "member_path": "'$'",
        "member_type": "coalesce(value_type, '')",
        "occurrences": "1L",
        "low": number,
    }
    scalars = project(
        values.where(f"NOT {_IS_COMPOSITE}"),
        "seq",
        *SERIES_KEY,
        **root_columns,
        high="low",
    )

    # Parse the raw JSON, because VARIANT does not distinguish 5 from 5.0 and limits the nesting depth.
    arrow_type = to_arrow_type(DataType.fromDDL(_MEMBERS_SCHEMA))

    def list_members(value_types: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(members_of, value_types.to_pylist(), texts.to_pylist()), arrow_type
        )

    members = arrow_udf(list_members, _MEMBERS_SCHEMA).asNondeterministic()(
        "value_type", make_valid_utf8("value_text")
    )
    nested = values.where(_IS_COMPOSITE).select(
        "seq", *SERIES_KEY, members.alias("members")
    )
    return aggregate_by(
        union_all([scalars, project(nested, "seq", *SERIES_KEY, "inline(members)")]),
        [*SERIES_KEY, "member_path", "member_type"],
        occurrences="sum(occurrences)",
        points="count(*)",
        last_seq="max(seq)",
        min_number="min(low)",
        max_number="max(high)",
    )


def members_of(value_type: str, text: str) -> list[tuple]:
    """Return (path, type, count, finite min, finite max) for each path and type in an Object or Array value."""
    root = loads(text, _parse_integer, lambda digits: ("Double", float(digits)))
    if _VALUE_TYPE_NAMES.get(type(root)) != value_type:
        return [("$", "Invalid", 1, None, None)]
    occurrences, stack = {}, [("$", root)]
    while stack:
        path, value = stack.pop()
        if value is not None:
            member_type, number = (
                value
                if isinstance(value, tuple)
                else (_VALUE_TYPE_NAMES[type(value)], math.nan)
            )
            occurrences.setdefault((path, member_type), []).append(number)
        if isinstance(value, dict):
            stack += [
                (path + "." + re.sub(r"[\\.\[]", r"\\\g<0>", name), member)
                for name, member in value.items()
            ]
        elif isinstance(value, list):
            stack += [(path + "[]", element) for element in value]
    ranges = {
        key: sorted(filter(math.isfinite, numbers)) or [None]
        for key, numbers in occurrences.items()
    }
    return [
        (
            path.encode(errors="replace"),
            member_type,
            len(occurrences[path, member_type]),
            finite[0],
            finite[-1],
        )
        for (path, member_type), finite in ranges.items()
    ]


def _parse_integer(digits: str) -> tuple[str, float]:
    return "Integer" if -(2**31) <= float(digits) < 2**31 else "Long", float(digits)
