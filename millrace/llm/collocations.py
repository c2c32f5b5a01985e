"""Collocation extraction: find phrases whose parts occur together far more often than separately."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.frames import project, aggregate_by, union_all
from millrace.llm.phrase_mining import find_frequent_phrases
from millrace.llm.ranking import top_k_per_group
from millrace.operators.lookups import Lookup

_PHRASE_KEYS = ["lang", "phrase"]


def find_collocations(
    docs: DataFrame,
    *,
    count: int = 2000,
    min_count: int = 10,
    max_words: int = 3,
    absorb_percent: int = 50,
    **mining_options: float,
) -> DataFrame:
    """Return the top `count` collocations per language from documents with `lang` and `text` columns.

    A-Z is lowercased, words are split on spaces and tabs, and phrases never cross any of `.,;:!?` or a line break.
    Candidates have 2 to `max_words` words and frequency a >= `min_count`, including overlaps. A split into parts with
    frequencies l and r scores exactly floor(10^6 * a^2 / (l * r)); the lowest-scoring split is used, the first one on
    ties. A candidate is dropped if it is contained in a longer one with at least `absorb_percent` of its frequency.
    `mining_options` are passed to `find_frequent_phrases` and only affect performance.

    Returns lang, 1-based `rank`, `phrase`, `a`, `l`, `r`, the language's word count `n`, and `score`. Ties are broken
    by descending a, then by phrase. Other columns are ignored, and a null language becomes `und`. Rows are neither
    deduplicated nor truncated. Null and empty texts have no words; empty input returns no rows.
    """
    texts = project(docs, lang="coalesce(string(lang), 'und')", text="string(text)")
    frequent = find_frequent_phrases(
        texts, min_count=min_count, max_words=max_words, **mining_options
    )
    candidates = project(
        frequent.where("words > 1"),
        *_PHRASE_KEYS,
        "words",
        a="f",
        split="split(phrase, ' ')",
    )

    # Look up the counts of both parts of every split; each part is at least as frequent as the candidate itself.
    splits = f"""flatten(transform(sequence(1, words - 1), k -> array(
        struct(k, true AS leads, {_words("1", "k")} AS part),
        struct(k, false AS leads, {_words("k + 1", "words")} AS part))))"""
    parts = project(candidates, *_PHRASE_KEYS, "a", f"inline({splits})")
    counts = project(
        frequent.where(f"words BETWEEN 1 AND {max_words - 1}"),
        "lang",
        "f",
        part="phrase",
    )
    part_counts = Lookup(counts).join_to(parts, ["lang", "part"], "phrase", "left")
    split_counts = aggregate_by(
        part_counts,
        [*_PHRASE_KEYS, "a", "k"],
        l="max(IF(leads, f, 0))",
        r="max(IF(leads, 0, f))",
    )
    score = f"1000000 * {_widen_count('a')} * {_widen_count('a')} DIV ({_widen_count('l')} * {_widen_count('r')})"
    scored = project(
        split_counts, *_PHRASE_KEYS, "a", cut=f"struct({score} AS score, k, l, r)"
    )

    subphrases = f"""flatten(transform(sequence(2, words - 1), size ->
        transform(sequence(1, words - size + 1), first -> {_words("first", "size")})))"""
    nested = project(
        candidates.where("words > 2"),
        "lang",
        phrase=f"explode({subphrases})",
        longer="a",
    )
    stats = aggregate_by(
        union_all([scored, nested]),
        _PHRASE_KEYS,
        a="max(a)",
        cut="min(cut)",
        longer="max(longer)",
    )
    filtered = stats.where(
        f"longer IS NULL OR 100 * {_widen_count('longer')} < {absorb_percent} * {_widen_count('a')}"
    )

    top_phrases = top_k_per_group(
        filtered, "lang", "cut.score DESC, a DESC, phrase", count, candidates.count()
    )
    totals = project(frequent.where("words = 0"), "lang", n="f")
    output_columns = (
        "lang",
        "bigint(rank) AS rank",
        "phrase",
        "a",
        "cut.l",
        "cut.r",
        "n",
        "cut.score",
    )
    return project(top_phrases.join(totals, "lang"), *output_columns)


def _words(start: str, count: str) -> str:
    return f"array_join(slice(split, {start}, {count}), ' ')"


def _widen_count(count: str) -> str:
    """Cast a count to DECIMAL so that products stay exact beyond 64 bits."""
    return f"CAST({count} AS DECIMAL(19))"
