"""SQL expressions for slash-separated topic paths and wildcard matching."""

from __future__ import annotations

from millrace.functions.literals import literal

# Regex equivalents of the two MQTT wildcards.
WILDCARDS = {"+": "[^/]+", "#": ".+"}


def split_levels(path: str) -> str:
    """Split a path on slashes that are not escaped by a backslash, preserving empty levels."""
    unescaped_levels = (
        rf"transform(split({path}, r'(?<!\\)/'), level -> {unescape_path('level')})"
    )
    return rf"IF(contains({path}, r'\/'), {unescaped_levels}, split({path}, '/'))"


def unescape_path(path: str) -> str:
    """Unescape the slashes in a path. Equivalent to joining its levels with slashes."""
    return rf"replace({path}, r'\/', '/')"


def drop_last(items: str) -> str:
    """Drop the last element of an array."""
    return f"slice({items}, 1, greatest(size({items}) - 1, 0))"


def last_or_empty(items: str) -> str:
    """Return the last element of a string array, defaulting to an empty string."""
    return f"coalesce(try_element_at({items}, -1), '')"


def wildcard_regex(path: str) -> str:
    """Convert a wildcard path to an anchored regex for matching topics. The regex is computed per row."""
    regex = rf"regexp_replace({path}, r'[\p{{Punct}}&&[^+#]]', r'\\$0')"
    for wildcard, replacement in WILDCARDS.items():
        regex = f"replace({regex}, '{wildcard}', '{replacement}')"
    return rf"concat(r'(?s)\A', {regex}, r'\z')"


def matches_any(topic: str, paths: set[str]) -> str:
    """Check whether a topic matches any of a fixed, non-empty set of wildcard paths. The pattern is compiled once."""
    alternatives = "|".join(
        "".join(map(_character_regex, path)) for path in sorted(paths)
    )
    pattern = literal(rf"(?s)\A(?:{alternatives})\z")
    return f"({topic} RLIKE {pattern})"


def _character_regex(character: str) -> str:
    is_regex_safe = character.isalnum() or not character.isascii()
    return WILDCARDS.get(character, character if is_regex_safe else "\\" + character)
