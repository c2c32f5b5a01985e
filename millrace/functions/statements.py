"""Rewrite single-row SQL statements with `?` placeholders to run over a whole table of parameter rows.

Placeholders become references to the columns `bound_1`, `bound_2` and so on, so values are never interpolated into SQL.
Spark parses the result; this module only needs to locate the top-level clauses.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import count

_TOKEN_PATTERN = re.compile(
    r"""(?is)\br'[^']*'|\br"[^"]*"|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|(?P<comment>--[^\n]*|/\*.*?\*/)|[?()]"""
)
_IDENTIFIER_PATTERN = r"`?(\w+)`?"
_COLUMN_PATTERN = rf"(?:\w+\.)?{_IDENTIFIER_PATTERN}"
_INSERT_PREFIX_PATTERN = re.compile(
    rf"(?i)INSERT\s+INTO\s+(?:TABLE\s+)?{_IDENTIFIER_PATTERN}\s*(?:\(_*\)\s*)?(?=(VALUES)\b|SELECT\b|WITH\b)"
)


@dataclass(frozen=True)
class ParsedSelect:
    """A single-table SELECT filtered by ANDed `conditions`, which start at offset `conditions_at` in the SQL text."""

    table: str
    conditions_at: int
    conditions: tuple[str, ...]

    def columns_equal_to(self, value: str) -> list[str]:
        """Return the columns an `=` or `IN` predicate compares to a bound value, or an empty list if there is none."""
        if column := self._column(
            f"{_COLUMN_PATTERN} ?= ?{value}", f"{value} ?= ?{_COLUMN_PATTERN}"
        ):
            return [column]
        in_list = self._column(rf"{value} IN ?\( ?((?:{_COLUMN_PATTERN} ?,? ?)+)\)")
        return re.findall(_COLUMN_PATTERN, in_list or "")

    def column_between(self, low: str, high: str) -> str | None:
        """Return the column constrained to the range between two bound values, if any."""
        lower_col = self._column(
            f"{_COLUMN_PATTERN} ?>=? ?{low}", f"{low} ?<=? ?{_COLUMN_PATTERN}"
        )
        upper_col = self._column(
            f"{_COLUMN_PATTERN} ?<=? ?{high}", f"{high} ?>=? ?{_COLUMN_PATTERN}"
        )
        return (
            lower_col
            if lower_col and lower_col == upper_col
            else self._column(f"{_COLUMN_PATTERN} BETWEEN {low} AND {high}")
        )

    def _column(self, *patterns: str) -> str | None:
        matches = (
            re.fullmatch(pattern, condition, re.IGNORECASE)
            for pattern in patterns
            for condition in self.conditions
        )
        return next((match[1].lower() for match in matches if match), None)


def bind_placeholders(statement: str) -> str:
    """Replace placeholders with `bound_N` column references, and strip comments and the trailing semicolon."""
    positions = count(1)

    def replace_token(token: re.Match) -> str:
        return (
            f" bound_{next(positions)} "
            if token[0] == "?"
            else " " if token["comment"] else token[0]
        )

    return _TOKEN_PATTERN.sub(replace_token, statement).strip().rstrip(";")


def build_bulk_insert(statement: str, source: str) -> tuple[str, str]:
    """Return an INSERT's target table and a bulk statement equivalent to running it for every row of `source`."""
    sql = bind_placeholders(statement)
    masked = _mask_strings_and_parens(sql)
    prefix = _INSERT_PREFIX_PATTERN.match(masked)
    if not prefix:
        raise ValueError(
            "An insert statement must be INSERT INTO table [(columns)], followed by VALUES or a query."
        )
    query = f"SELECT made.* FROM {source}, LATERAL ({sql[prefix.end() :]}) made"
    if prefix[2]:
        if not re.fullmatch(r"(?:\s*\(_*\)\s*,?)+", masked[prefix.end(2) :]):
            raise ValueError("Nothing may follow the rows of VALUES.")
        value_rows = re.compile(r"\((_*)\)").finditer(masked, prefix.end())
        query = " UNION ALL ".join(
            f"SELECT {sql[slice(*row.span(1))]} FROM {source}" for row in value_rows
        )
    return prefix[1].lower(), f"{sql[: prefix.end()]} {query}"


def parse_select(sql: str) -> ParsedSelect | None:
    """Parse the output of `bind_placeholders` into a `ParsedSelect`, or return None for unsupported statements."""
    masked = _mask_strings_and_parens(sql)
    match = re.match(
        rf"(?is)SELECT\b.*?\bFROM\s+{_IDENTIFIER_PATTERN}(?:\s+AS)?(?:\s+\w+)??\s+WHERE\b",
        masked,
    )
    if (
        not match
        or len(re.findall(r"(?i)\b(?:SELECT|TABLE|UNION|EXCEPT|INTERSECT)\b|\|>", sql))
        > 1
    ):
        return None
    end = (
        re.compile(r"(?i)\b(?:GROUP|HAVING|ORDER|SORT|LIMIT|OFFSET|WINDOW)\b|\Z")
        .search(masked, match.end())
        .start()
    )
    if re.search(r"(?i)\b(?:OR|CASE)\b", masked[match.end() : end]):
        return None
    conditions = re.compile(
        r"(?is)((?:\bBETWEEN\b.*?\bAND\b|.)+?)(?:\bAND\b|\Z)"
    ).finditer(masked, match.end(), end)
    normalized = (
        " ".join(sql[slice(*condition.span(1))].split()) for condition in conditions
    )
    return ParsedSelect(match[1].lower(), match.end(), tuple(normalized))


def _mask_strings_and_parens(sql: str) -> str:
    """Replace string literals and the contents of parentheses with underscores, preserving offsets."""
    parts, depth, pos = [], 0, 0
    for token in _TOKEN_PATTERN.finditer(sql):
        parts.append("_" * (token.start() - pos) if depth else sql[pos : token.start()])
        depth -= token[0] == ")"
        parts.append(
            token[0]
            if not depth and re.fullmatch(r"[()]|`\w+`", token[0])
            else "_" * len(token[0])
        )
        depth = depth + (token[0] == "(")
        pos = token.end()
    return "".join(parts) + sql[pos:]
