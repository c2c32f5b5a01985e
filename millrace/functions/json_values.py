"""Strict, schemaless JSON parsing built on `from_json`.

Value types in device messages are inferred from JSON syntax: `5`, `5.0` and `"5"` are three different values.
When reading a value as a string, `from_json` does not preserve whether it was quoted, while VARIANT reorders members
and rejects duplicate keys. `parse` therefore first inserts a marker after the opening quote of every string. The
result is a *node*: a string whose first character identifies the JSON type. Null and missing values are SQL nulls.

Spark's parser would round long numbers to doubles, so if the input contains any, `parse` converts its numbers to
unmarked strings. Nesting is limited to about `MAX_DEPTH` levels; `deep_json` works around this limit.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from millrace.functions.literals import literal

MAX_DEPTH = 1000
INVALID = "invalid JSON"
TOO_DEEP = "JSON nested too deeply"

_MARKER = "~"
# Matches the rest of a string after its opening quote. The closing quote is optional so that truncated input is
# scanned only once.
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+"?)'
_STRICT_PARSE_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_PLAIN_SCALAR_PATTERN = rf"\A(?:true|false|{_NUMBER_PATTERN})\z"
_LONG_NUMBER_PATTERN = r"\d(?:[\d.]{16}|[eE][+-]?\d{3})"
_UP_TO_NUMBER_PATTERN = (
    rf'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)({_NUMBER_PATTERN})(?!\s*:)'
)
_PATH_SEGMENT_PATTERN = re.compile(r"(.*?)((?:\[[0-9]+\])*)", re.DOTALL)


def parse(text: str) -> str:
    """Parse a complete JSON string into a *document* for use with `is_valid` and `root`.

    Spark ignores trailing content after the first value. To detect it, the input is wrapped in an array and followed
    by an unmarked sentinel string, which is the second element only if the input contains exactly one value.
    """
    marked = f"""regexp_replace({text}, {literal('(?s)"' + _STRING_TAIL_PATTERN)}, '"{_MARKER}$1')"""
    quoted = f"""regexp_replace({marked}, {literal(_UP_TO_NUMBER_PATTERN)}, '$1"$2"')"""
    lossless = f"IF({text} RLIKE {literal(_LONG_NUMBER_PATTERN)}, {quoted}, {marked})"
    return f"""from_json(concat('[', {lossless}, ',""]'), 'array<string>', {_STRICT_PARSE_OPTIONS})"""


def is_valid(document: str) -> str:
    """Check whether the parsed input was exactly one JSON value."""
    return f"(get({document}, 1) <=> '')"


def parse_error_reason(text: str) -> str:
    """Return why the input failed `is_valid`: `TOO_DEEP` if it may exceed the parser's depth limit, else `INVALID`."""
    without_strings = (
        f"""regexp_replace({text}, {literal('(?s)"' + _STRING_TAIL_PATTERN)}, '')"""
    )
    return rf"IF(regexp_count({without_strings}, r'[\[{{]') >= {MAX_DEPTH}, '{TOO_DEEP}', '{INVALID}')"


def root(document: str) -> str:
    """Return the root node of a document, or null if the document is invalid or the JSON `null`."""
    return f"IF({is_valid(document)}, get({document}, 0), NULL)"


def is_json(text: str) -> str:
    """Check whether a string is valid JSON. Numbers and booleans, the common case, skip the parser."""
    return f"({text} RLIKE {literal(_PLAIN_SCALAR_PATTERN)} OR {is_valid(parse(text))})"


def is_object(node: str) -> str:
    """Check whether a node is a JSON object."""
    return f"startswith({node}, '{{')"


def is_array(node: str) -> str:
    """Check whether a node is a JSON array."""
    return f"startswith({node}, '[')"


def is_string(node: str) -> str:
    """Check whether a node is a JSON string."""
    return f"startswith({node}, '{_MARKER}')"


def is_number(node: str) -> str:
    """Check whether a node is a JSON number."""
    return f"(left({node}, 1) NOT IN ('{_MARKER}', '{{', '[', 't', 'f'))"


def elements(node: str) -> str:
    """Return the elements of an array node, or null for any other node."""
    return f"from_json({node}, 'array<string>')"


def as_array(node: str) -> str:
    """Return the elements of an array node, or wrap any other node in a single-element array."""
    return f"IF({is_array(node)}, {elements(node)}, array({node}))"


def members(node: str, /, **names: str) -> str:
    """Extract object members in one pass as a struct of nodes. `names` maps struct field names to JSON keys."""
    schema = ", ".join(
        f"`{_MARKER}{name.replace('`', '``')}` string" for name in names.values()
    )
    output_fields = ", ".join(f"{field}: string" for field in names)
    return f"CAST(from_json({node}, {literal(schema)}) AS struct<{output_fields}>)"


def at_path(node: str, path: str) -> str:
    """Return the node at a path such as `a.b[1].c`, or null if the path does not exist."""
    for step in _parse_path(path):
        node = (
            f"get({elements(node)}, {step})"
            if isinstance(step, int)
            else f"{members(node, found=step)}.found"
        )
    return node


def type_of(node: str) -> str:
    """Return the value type of a node: String, Object, Array, Boolean, Integer, Long or Double."""
    return f"""CASE WHEN {is_string(node)} THEN 'String'
        WHEN {is_object(node)} THEN 'Object'
        WHEN {is_array(node)} THEN 'Array'
        WHEN {node} IN ('true', 'false') THEN 'Boolean'
        WHEN {node} RLIKE '[^-0-9]' THEN 'Double'
        WHEN try_cast({node} AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN 'Integer'
        WHEN {node} IS NOT NULL THEN 'Long' END"""


def string_content(node: str) -> str:
    """Return the content of a string node, or null for any other node."""
    return f"IF({is_string(node)}, substr({node}, 2), NULL)"


def text_of(node: str) -> str:
    """Return the content of a string node, or serialize any other node as compact JSON.

    Member order is preserved, and the last value is kept for duplicate keys.
    """
    # Gson, which ships with Spark, deduplicates object keys.
    deduplicated = f"coalesce(try_reflect('com.google.gson.JsonParser', 'parseString', {node}), {node})"
    unquoted = rf"""regexp_replace({deduplicated}, r'(?<=[\[,:])"({_NUMBER_PATTERN})"', '$1')"""
    unmarked = f"""regexp_replace({unquoted}, {literal('(?s)"' + _MARKER + _STRING_TAIL_PATTERN)}, '"$1')"""
    return rf"""CASE WHEN {is_string(node)} THEN substr({node}, 2)
        WHEN NOT {is_object(node)} AND NOT {is_array(node)} THEN {node}
        WHEN {node} RLIKE r'\\uD|[\u2028\u2029]' THEN {_restore_surrogates(unmarked)}
        ELSE {unmarked} END"""


def encode(value: str) -> str:
    """Serialize a SQL string or number as JSON. A SQL null becomes `null`."""
    return f"btrim(to_json(array({value})), '[]')"


def build(values_by_path: Mapping[str, str]) -> str:
    """Build a JSON string with each SQL value at its path. If two paths conflict, the later one takes precedence."""
    tree = None
    for path, value in values_by_path.items():
        tree = _set_at_path(tree, _parse_path(path), encode(value))
    return _render(tree)


def _restore_surrogates(json_text: str) -> str:
    """Decode the escapes that Spark emits for characters such as emoji by parsing the input as one JSON string."""
    escaped_backslashes = rf"replace({json_text}, r'\\', r'\u005c\u005c')"
    escaped_text = rf"""regexp_replace({escaped_backslashes}, r'"|\\(?!uD[89A-F]|u202[89]|u005c)', r'\\$0')"""
    wrapped = f"""concat('["', {escaped_text}, '"]')"""
    return f"get({elements(wrapped)}, 0)"


def _parse_path(path: str) -> list[str | int]:
    steps: list[str | int] = []
    for segment in path.split("."):
        name, indexes = _PATH_SEGMENT_PATTERN.fullmatch(segment).groups()
        steps += [name, *map(int, re.findall("[0-9]+", indexes))]
    return steps


def _set_at_path(
    tree: dict | list | str | None, steps: list[str | int], leaf: str
) -> dict | list | str:
    if not steps:
        return leaf
    step, *rest = steps
    if isinstance(step, str):
        fields = tree if isinstance(tree, dict) else {}
        return {**fields, step: _set_at_path(fields.get(step), rest, leaf)}
    items = list(tree) if isinstance(tree, list) else []
    items += [None] * (step + 1 - len(items))
    items[step] = _set_at_path(items[step], rest, leaf)
    return items


def _render(tree: dict | list | str | None) -> str:
    if isinstance(tree, dict):
        fields = ", ".join(
            f"concat({encode(literal(name))}, ':', {_render(child)})"
            for name, child in tree.items()
        )
        return f"concat('{{', concat_ws(',', {fields}), '}}')"
    if isinstance(tree, list):
        return f"concat('[', concat_ws(',', {', '.join(map(_render, tree))}), ']')"
    return tree or "'null'"
