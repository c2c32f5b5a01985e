"""Remove duplicate runs of lines, keeping the first occurrence, using a suffix array over sequences of line ids.

Only DataFrame functions are used. A unique line cannot be part of a duplicate run, so unique lines split the
documents into sequences of repeated lines, and only those sequences are sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from millrace.frames import extend, project, aggregate_by
from millrace.llm.storage import MaterializedTable
from millrace.llm.suffix_array import build_balanced_groups, build_suffix_array
from millrace.llm.texts import DOC_KEY, join_on_doc_key
from millrace.operators.ordered import running_max

_MONOTONIC_ID = "monotonically_increasing_id()"
_SEQUENCE_WINDOW = "PARTITION BY doc_key, sequence"
# The lines before, between and after the removed ranges.
_KEPT_LINES = """flatten(zip_with(
    array_prepend(cuts.end, 0), array_append(cuts.start, size(lines)), (low, high) -> slice(lines, low + 1, high - low)
))"""


def deduplicate_lines(
    docs: DataFrame, min_chars: int = 50, **thresholds: int
) -> DataFrame:
    """Remove the lines flagged by `find_duplicate_ranges` from each `text` and count them in `removed_lines`.

    All rows and other columns are preserved; an existing `removed_lines` column is overwritten. Null text stays null,
    text with every line removed becomes empty, and duplicate rows get identical results. Texts and lines are never
    truncated, and empty input produces empty output.
    """
    duplicate_ranges = find_duplicate_ranges(docs, min_chars, **thresholds)
    doc_ranges = aggregate_by(
        duplicate_ranges,
        ["doc_key"],
        removed_lines="array_sort(collect_list(struct(start, end)))",
    )
    joined = join_on_doc_key(docs, doc_ranges, "removed_lines")
    lines_sql = r"if(isnull(removed_lines), NULL, split(text, '\n'))"
    split_docs = project(
        joined, document="struct(*)", cuts="removed_lines", lines=lines_sql
    )
    deduplicated_doc = (
        col("document")
        .withField(
            "text",
            expr(f"if(isnull(cuts), document.text, array_join({_KEPT_LINES}, '\n'))"),
        )
        .withField(
            "removed_lines",
            expr(
                "coalesce(aggregate(cuts, 0L, (sum, cut) -> sum + cut.end - cut.start), 0)"
            ),
        )
    )
    return split_docs.select(deduplicated_doc.alias("document")).select("document.*")


def find_duplicate_ranges(
    docs: DataFrame,
    min_chars: int = 50,
    min_words: int = 3,
    min_line_chars: int = 20,
    min_documents: int = 10,
) -> DataFrame:
    """Return disjoint, non-adjacent ranges of duplicate lines as doc_key, start and end (0-based, end exclusive).

    A run of lines is a duplicate if the same run starts earlier, either in a document with a smaller id or in the same
    document. Shorter runs must appear in more documents to rule out coincidental matches:

    - one, if the run has at least `min_chars` characters, counting one per line ending;
    - two, if it has at least `min_words` words or a line of `min_line_chars` characters, such as a URL or Chinese text;
    - `min_documents`, if it has any non-whitespace character.

    A duplicate extends to the longest match with any earlier occurrence. Lines are split on U+000A and compared
    exactly. Null ids sort first, texts sharing an id are ordered by hash, duplicate rows count once, and null text has
    no lines.
    """
    suffixes, _ = build_suffix_array(
        _find_repeated_lines(docs, min_chars, min_words, min_line_chars)
    )
    prefixes = MaterializedTable(
        extend(suffixes, depth="explode(depths)").drop("depths", "length", "remaining")
    )
    # Each suffix array interval contains all occurrences of one run of `depth` lines.
    groups = build_balanced_groups(prefixes, "symbol", "depth")
    start = running_max("if(lcp < depth, place, NULL)")
    runs = MaterializedTable(
        groups.scan(prefixes.rows, "place", interval=start).drop(
            "symbol", "place", "lcp"
        )
    ).rows
    prefixes.release()
    run_keys = ["interval", "depth"]
    min_docs_sql = f"CASE WHEN depth >= long_from THEN 1 WHEN depth >= wordy_from THEN 2 ELSE {min_documents} END"
    runs_by_doc = aggregate_by(
        runs, [*run_keys, "doc_key"], first="min(at)", needed=f"min({min_docs_sql})"
    )
    run_stats = aggregate_by(
        runs_by_doc, run_keys, first="min(first)", counts="count(1) >= min(needed)"
    )
    duplicates = runs.join(
        MaterializedTable(run_stats.where("counts")).rows, run_keys
    ).where("at > first")
    return _merged(
        project(duplicates, "doc_key", start="line_no", end="line_no + depth")
    )


def _find_repeated_lines(
    docs: DataFrame, min_chars: int, min_words: int, min_line_chars: int
) -> MaterializedTable:
    """Return repeated lines in corpus order for `build_suffix_array`, each with its candidate run lengths in `depths`.

    `long_from` and `wordy_from` are the minimum run lengths that reach `min_chars` and `min_words`, respectively.
    """
    is_long_line = rf"line RLIKE r'(?s)\S.{{{max(min_line_chars - 2, 0)}}}\s*+\S'"
    words_sql = rf"if({is_long_line}, {min_words}, regexp_count(line, r'\S+'))"
    keyed = project(docs, "text", doc_key=DOC_KEY)
    exploded = project(
        keyed, "doc_key", r"posexplode(split(text, '\n')) AS (line_no, line)"
    )
    hashed = extend(
        exploded, digest="unhex(md5(line))", chars="length(line) + 1", words=words_sql
    ).drop("line")
    lines = MaterializedTable(hashed.distinct())
    line_counts = aggregate_by(lines.rows, ["digest"], copies="count(1)")
    line_ids = MaterializedTable(
        project(line_counts.where("copies > 1"), "digest", symbol=_MONOTONIC_ID)
    )
    repeated = lines.rows.join(line_ids.rows, "digest")

    # All the windows below reuse this partitioning, and `at` is assigned in partition order.
    partitioned = repeated.drop("digest").repartitionByRange("doc_key")
    sequenced = extend(
        partitioned,
        sequence="line_no - row_number() OVER (PARTITION BY doc_key ORDER BY line_no)",
    )
    with_stats = extend(
        sequenced,
        chars_before=f"sum(chars) OVER ({_SEQUENCE_WINDOW} ORDER BY line_no) - chars",
        words_before=f"sum(words) OVER ({_SEQUENCE_WINDOW} ORDER BY line_no) - words",
        all_chars=f"sum(chars) OVER ({_SEQUENCE_WINDOW})",
        all_words=f"sum(words) OVER ({_SEQUENCE_WINDOW})",
        length=f"count(1) OVER ({_SEQUENCE_WINDOW})",
        remaining=f"max(line_no) OVER ({_SEQUENCE_WINDOW}) - line_no + 1",
    ).where(f"all_chars >= {min_chars} OR all_words > 0")
    thresholds = {
        "long_from": (min_chars, "chars"),
        "wordy_from": (min_words, "words"),
        "filled_from": (1, "words"),
    }
    lengths = extend(
        with_stats,
        **{
            name: _lines_needed_sql(*threshold)
            for name, threshold in thresholds.items()
        },
    )
    with_depths = extend(
        lengths,
        depths=f"array_distinct(concat({', '.join(map(_minimal_run_lengths_sql, thresholds))}))",
    )
    numbered = extend(
        with_depths.sortWithinPartitions("doc_key", "line_no"), at=_MONOTONIC_ID
    )
    output_columns = [
        "at",
        "symbol",
        "length",
        "remaining",
        "depths",
        "long_from",
        "wordy_from",
        "doc_key",
        "line_no",
    ]
    positions = MaterializedTable(numbered.select(output_columns))
    lines.release()
    line_ids.release()
    return positions


def _lines_needed_sql(threshold: int, unit: str) -> str:
    """Build SQL counting lines from the current one to reach `threshold` chars or words; null if too few remain."""
    frame = f"ORDER BY {unit}_before RANGE BETWEEN UNBOUNDED PRECEDING AND {threshold - 1} FOLLOWING"
    last_line = f"max(line_no) OVER ({_SEQUENCE_WINDOW} {frame})"
    return f"if(all_{unit} - {unit}_before >= {threshold}, {last_line} - line_no + 1, NULL)"


def _minimal_run_lengths_sql(needed: str) -> str:
    """Build SQL for the lengths of the minimal runs starting at the current line.

    A run is minimal if it meets the threshold but would not without its first or its last line. Every longer run is
    covered by the minimal runs within it, so merging their duplicates yields the longest duplicates. A sequence has
    at most two per line: the shortest that starts there and the shortest that ends there.
    """
    max_length = f"coalesce(lead({needed}) OVER ({_SEQUENCE_WINDOW} ORDER BY line_no), remaining)"
    return f"if(isnull({needed}), array(), sequence({needed}, greatest({needed}, {max_length})))"


def _merged(ranges: DataFrame) -> DataFrame:
    window = "PARTITION BY doc_key ORDER BY start"
    with_max_end = extend(
        ranges,
        reach=f"max(end) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
    )
    with_start = extend(
        with_max_end, first=f"max(if(start <= reach, NULL, start)) OVER ({window})"
    )
    return project(
        aggregate_by(with_start, ["doc_key", "first"], end="max(end)"),
        "doc_key",
        "first AS start",
        "end",
    )
