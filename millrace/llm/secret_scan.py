"""Detect credentials in text using only DataFrame functions.

Strong patterns are reported wherever they match. Weak patterns produce many false positives, so they are reported only
near a match with a complementary role: a secret near an identifier or an endpoint, or vice versa.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    expr,
    flatten,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    when,
    zip_with,
)

from millrace.frames import extend, project, aggregate_by
from millrace.llm.storage import MaterializedTable
from millrace.llm.texts import DOC_KEY

SPANS_SCHEMA = "array<struct<start: bigint, rank: int, kind: string, end: bigint, strong: boolean>>"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that accepts leftmost, non-overlapping matches of `pattern` that contain a match of `check`.

    `hints` are a cheap prefilter: a text can match only if it contains one of these substrings. A prefix that matches
    `lead` is treated as context and excluded from the span.
    """

    name: str
    role: str
    pattern: str
    check: str = ""
    hints: tuple[str, ...] = ("",)
    strong: bool = False
    lead: str = ""


def _assignment_pattern(key_pattern: str, value_pattern: str) -> str:
    return rf"""(?i)(?:{key_pattern})["']?\x20*+[:=]\x20*+["']?{value_pattern}"""


def _setting_pattern(key_pattern: str, value_pattern: str) -> str:
    """Build an assignment regex whose key starts at a word or subword boundary, as in `db_user` and `dbUser`."""
    return rf"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z])){_assignment_pattern(key_pattern, value_pattern)}"


# Rule order breaks ties between spans with the same start offset.
SECRET_RULES = (
    SecretRule(
        "assign",
        "secret",
        _assignment_pattern(
            "password|passwd|secret|token|api_?key", "[A-Za-z0-9+/_.=-]+"
        ),
        check=r"""^[^:=]*+[:=]\x20*+["']?+.{6}""",
        hints=(":", "="),
        strong=True,
    ),
    SecretRule(
        "access", "identifier", "AKIA[A-Z0-9]{16,}", hints=("AKIA",), strong=True
    ),
    SecretRule("hex", "secret", "[0-9a-f]{24,}", strong=True),
    SecretRule("session_id", "identifier", "ASIA[A-Z0-9]{16,}", hints=("ASIA",)),
    SecretRule(
        "account",
        "identifier",
        _setting_pattern("user(?:name)?|login|(?:client|key)_?id", r"[\w.@-]+"),
        hints=(":", "="),
    ),
    SecretRule(
        "short_secret",
        "secret",
        _setting_pattern("pwd|pass(?:phrase)?|pin", r"""[^\s"';,]+"""),
        hints=(":", "="),
    ),
    SecretRule(
        "url_password",
        "secret",
        r"://[^\s:/?#@]*+:[^\s/@]++(?=@)",
        hints=("://",),
        lead="://[^:]*+:",
    ),
    SecretRule(
        "blob",
        "secret",
        r"(?<![\w+/.-])[\w+/-]{32,}={0,2}",
        check="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    SecretRule(
        "url", "endpoint", r"""\b[a-z][a-z0-9+]{1,15}://[^\s/?#"']+""", hints=("://",)
    ),
    SecretRule(
        "host",
        "endpoint",
        _setting_pattern("host(?:name)?|server|endpoint", r"[\w-]++\.[\w.-]+"),
        hints=(":", "="),
    ),
)

# A blank line or a section header such as [production] begins a new scope.
_SCOPE_START = SecretRule(
    "scope", "scope", r"\n[\x20\t\r]*+(?=\n|\[[\w .-]++\])", hints=("\n",)
)


def find_secrets(docs: DataFrame, max_distance: int = 200) -> DataFrame:
    """Return doc_id and `spans` for each row of `docs`, with spans sorted by start and then by `SECRET_RULES` order.

    Each span has a kind, start and exclusive end offsets in code points, and a `strong` flag. A weak match is included
    only if a match with the complementary role is in the same scope, at most `max_distance` code points away.
    Null text is treated as empty, and duplicate rows get identical results. Other columns are ignored. Texts are never
    truncated, and empty input returns no rows.
    """
    matches = MaterializedTable(_extract_matches(docs)).rows
    findings = matches.where("strong").unionByName(
        _find_paired_weak_matches(matches, max_distance)
    )
    spans = aggregate_by(
        findings,
        ["doc_key"],
        spans="array_sort(collect_list(struct(start, rank, kind, end, strong)))",
    )
    docs_with_spans = project(docs, doc_key=DOC_KEY).join(
        MaterializedTable(spans).rows, "doc_key", "left"
    )
    return project(
        docs_with_spans,
        "doc_key.doc_id",
        spans=f"coalesce(spans, CAST(array() AS {SPANS_SCHEMA}))",
    )


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Return each match with its offsets and scope. Offsets are running sums of match and gap lengths."""
    rules = (*SECRET_RULES, _SCOPE_START)
    text = col("text").cast("string")
    match_columns = {
        f"found_{rule.name}": when(
            reduce(or_, map(text.contains, rule.hints)),
            regexp_extract_all(text, lit(rule.pattern), 0),
        )
        for rule in rules
    }
    matched = project(docs, "text", doc_key=DOC_KEY).withColumns(match_columns)
    match_arrays = (
        _measure_matches(rule, rank, col(f"found_{rule.name}"), text)
        for rank, rule in enumerate(rules)
    )
    all_matches = flatten(array_compact(array(*match_arrays)))
    exploded = matched.select("doc_key", posexplode(all_matches).alias("index", "part"))
    deduplicated = (
        exploded.select("doc_key", "index", "part.*").distinct().repartition("doc_key")
    )
    with_end = extend(
        deduplicated,
        end="sum(gap + length) OVER (PARTITION BY doc_key, rank ORDER BY index)",
    )
    with_offsets = extend(with_end.where("counts"), start="end - length")
    with_scope = extend(
        with_offsets,
        scope="count_if(role = 'scope') OVER (PARTITION BY doc_key ORDER BY start)",
    )
    return with_scope.where("role <> 'scope'").select(
        "doc_key", "scope", "start", "end", "rank", "kind", "role", "strong"
    )


def _measure_matches(
    rule: SecretRule, rank: int, matches: Column, text: Column
) -> Column:
    rule_metadata = {
        "rank": rank,
        "kind": rule.name,
        "role": rule.role,
        "strong": rule.strong,
    }

    def build_match_struct(match: Column, gap: Column) -> Column:
        prefix_length = length(regexp_extract(match, rule.lead, 0)) if rule.lead else 0
        length_columns = (length(gap) + prefix_length).alias("gap"), (
            length(match) - prefix_length
        ).alias("length")
        metadata_columns = (
            lit(value).alias(name) for name, value in rule_metadata.items()
        )
        return struct(
            *length_columns, match.rlike(rule.check).alias("counts"), *metadata_columns
        )

    num_matches = array_size(matches)
    return when(
        num_matches > 0,
        zip_with(
            matches,
            F.slice(split(text, rule.pattern), 1, num_matches),
            build_match_struct,
        ),
    )


def _find_paired_weak_matches(parts: DataFrame, max_distance: int) -> DataFrame:
    """Return weak matches near a complementary match. The range join is binned by offset, so each key has few rows."""
    bin_size = max(max_distance, 1)
    nearby_bins = f"explode(sequence(greatest(start - {max_distance}, 0) DIV {bin_size}, (end + {max_distance}) DIV {bin_size}))"
    weak_matches = project(
        parts.where("NOT strong"), "*", cell=nearby_bins, side="role = 'secret'"
    )
    candidates = project(
        parts,
        "doc_key",
        "scope",
        cell=f"explode(sequence(start DIV {bin_size}, end DIV {bin_size}))",
        side="role <> 'secret'",
        start=f"start - {max_distance}",
        end=f"end + {max_distance}",
    )
    key_condition = " AND ".join(
        f"weak.{key} = partner.{key}" for key in ("doc_key", "scope", "cell", "side")
    )
    join_condition = expr(
        f"{key_condition} AND weak.start <= partner.end AND partner.start <= weak.end"
    )
    return (
        weak_matches.alias("weak")
        .join(candidates.alias("partner"), join_condition, "left_semi")
        .select(*parts.columns)
        .distinct()
    )
