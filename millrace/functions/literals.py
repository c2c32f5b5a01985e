"""Convert Python values, sets and mappings to SQL expressions."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping

# Quotes and backslashes would terminate or alter a literal, and `${...}` would be substituted by the SQL parser.
_UNSAFE_IN_LITERAL = re.compile(r"['\\$\x00-\x1f]")


def literal(text: str | None) -> str:
    """Return a safely escaped SQL string literal."""
    if text is None:
        return "CAST(NULL AS STRING)"
    return (
        "'"
        + _UNSAFE_IN_LITERAL.sub(lambda match: f"\\u{ord(match[0]):04x}", text)
        + "'"
    )


def is_in(text: str, values: Iterable[str]) -> str:
    """Check whether a string expression equals one of the given values."""
    in_list = ", ".join(map(literal, sorted(set(values))))
    return f"({text} IN ({in_list}))" if in_list else "false"


def switch(text: str, cases: Mapping[str, object], default: str = "NULL") -> str:
    """Build a CASE that maps strings to expressions, numbers or booleans. Keys with the same result share a branch."""
    keys_by_result = defaultdict(list)
    for key, result in cases.items():
        keys_by_result[str(result)].append(key)
    branches = " ".join(
        f"WHEN {is_in(text, keys)} THEN {result}"
        for result, keys in keys_by_result.items()
    )
    return f"CASE {branches} ELSE {default} END" if branches else default


def translate(text: str, mapping: Mapping[str, str], default: str | None = None) -> str:
    """Look up a string expression in a small mapping."""
    return switch(
        text, {key: literal(value) for key, value in mapping.items()}, literal(default)
    )
