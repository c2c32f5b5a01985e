"""URL filtering by explicit rules, falling back to a tree of path templates learned for each host.

The tree is built from counts per host and path shape, so even a skewed host with a third of all pages is partially
aggregated within each task first, and its branches are then distributed across all tasks.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
    when,
)

from millrace.frames import extend, project, aggregate_by
from millrace.llm.storage import MaterializedTable

WILDCARD = "*"

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
# Path parts that are always treated as variables: hexadecimal IDs, UUIDs and numbers.
_PATH_VARIABLE_PATTERN = (
    r"\b(?=[a-fA-F-]{0,32}[0-9])[0-9a-fA-F][0-9a-fA-F-]{7,63}\b|[0-9]+"
)
_COUNT_AGGREGATES = {
    "pages": "sum(pages)",
    "labelled": "sum(labelled)",
    "bad": "sum(bad)",
}


def judge_urls(
    pages_df: DataFrame,
    rules: Mapping[str, str],
    *,
    min_support: int = 5,
    min_contrast: float = 3.0,
    prior_weight: float = 2.0,
    min_purity: float = 0.5,
) -> DataFrame:
    """Classify each `url` as allowed or blocked, training on rows whose boolean `bad` label is not null.

    `rules` maps patterns like `example.org/docs/` to `allow` or `block`. A rule matches its host and all subdomains
    by path prefix. The longest match takes precedence, and ties go to `block`. If no rule matches, a URL is blocked
    when the `purity` of its template (the smoothed fraction of good labels) is below `min_purity`. See
    `learn_templates` for the other parameters.

    Adds or replaces the columns host, path, rule, template, purity and verdict. A null URL or one without `://` has
    an empty host and path. Duplicate rows are each counted. Without labels, purity is 0.5. URLs are never truncated
    by length or depth, and empty input gives empty output.
    """
    url = coalesce(col("url"), lit(""))
    host = translate(
        regexp_extract(url, _URL_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    parsed_df = pages_df.drop("purity").withColumns(
        {"host": host, "path": regexp_extract(url, _URL_PATTERN, 2)}
    )
    # `template` initially holds the normalized path (its shape), which the learned template replaces after the join.
    normalized_df = MaterializedTable(
        parsed_df.withColumn(
            "template", regexp_replace("path", _PATH_VARIABLE_PATTERN, WILDCARD)
        )
    ).rows
    templates_df = learn_templates(
        project(normalized_df, "host", "bad", shape="template"),
        min_support,
        min_contrast,
        prior_weight,
    )
    joined_df = normalized_df.join(
        templates_df,
        (normalized_df.host == templates_df.host)
        & (normalized_df.template == templates_df.shape),
    )
    page_columns = [
        normalized_df[f"`{name}`"] for name in normalized_df.drop("template").columns
    ]
    scored_df = joined_df.select(*page_columns, templates_df.template, "purity")

    rule = _longest_matching_rule(rules)
    fallback_verdict = when(col("purity") < min_purity, "block").otherwise("allow")
    return scored_df.withColumns(
        {"rule": rule["text"], "verdict": coalesce(rule["verdict"], fallback_verdict)}
    )


def learn_templates(
    examples_df: DataFrame, min_support: int, min_contrast: float, prior_weight: float
) -> DataFrame:
    """Return the `template` and its `purity` for each distinct (host, shape) in `examples_df` (host, shape, bad).

    A segment becomes a wildcard if fewer than `min_support` of the host's pages have it at that depth. Each branch
    is then merged into its wildcard sibling, unless it has no siblings or its bad-label rate differs from theirs by
    more than `min_contrast` standard errors. Merged branches combine their subtrees, so their children become
    siblings. Template purity is smoothed towards host purity with a pseudo-count of `prior_weight`, and host purity
    is smoothed towards global purity in the same way.
    """
    counts_df = aggregate_by(
        examples_df,
        ["host", "shape"],
        pages="count(1)",
        labelled="count(bad)",
        bad="count_if(bad)",
    )
    shapes = MaterializedTable(
        counts_df,
        overall="(coalesce(sum(labelled - bad), 0) + 1) / (coalesce(sum(labelled), 0) + 2)",
    )
    merged_df = _merged(_build_tree_levels(shapes.rows, min_support), min_contrast)
    templates_df = MaterializedTable(
        aggregate_by(
            merged_df,
            ["host", "shape", *_COUNT_AGGREGATES],
            template="array_join(array_sort(collect_list(struct(depth, branch))).branch, '/')",
        )
    ).rows

    def build_purity_expr(prior: str) -> str:
        return f"(labelled - bad + {prior_weight}D * {prior}) / (labelled + {prior_weight}D)"

    global_prior = f"{shapes.measured['overall']}D"
    hosts_df = project(
        aggregate_by(shapes.rows, ["host"], **_COUNT_AGGREGATES),
        "host",
        prior=build_purity_expr(global_prior),
    )
    leaves_df = aggregate_by(
        templates_df, ["host", "template"], **_COUNT_AGGREGATES
    ).join(MaterializedTable(hosts_df).rows, "host")
    purity_df = project(
        leaves_df, "host", "template", purity=build_purity_expr("prior")
    )
    return MaterializedTable(
        templates_df.join(purity_df, ["host", "template"]).select(
            "host", "shape", "template", "purity"
        )
    ).rows


def _build_tree_levels(shapes_df: DataFrame, min_support: int) -> DataFrame:
    """Explode each shape into one `segment` row per depth, replacing rare segments with a wildcard."""
    segments_df = project(
        shapes_df, "*", "posexplode(split(shape, '/')) AS (depth, segment)"
    )
    join_keys = ["host", "depth", "segment"]
    frequent_df = MaterializedTable(
        aggregate_by(segments_df, join_keys, support="sum(pages)").where(
            f"support >= {min_support}"
        )
    ).rows
    segment_expr = f"if(isnull(support) AND segment <> '', '{WILDCARD}', segment)"
    return extend(
        segments_df.join(frequent_df, join_keys, "left"), segment=segment_expr
    ).drop("support")


def _merged(segments_df: DataFrame, min_contrast: float) -> DataFrame:
    """Add the `branch` assigned to each segment when the tree is merged top-down.

    Rather than making one pass per level, each pass evaluates all levels using the current estimate of their ancestor
    branches, starting from a fully merged tree. Each pass finalizes at least one more level, and usually all of them.
    Iteration stops when no assignment changes.
    """
    ancestor_window = "PARTITION BY host, shape ORDER BY depth ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    parent_expr = (
        f"xxhash64(host, bit_xor(xxhash64(depth, branch)) OVER ({ancestor_window}))"
    )
    current_df = extend(segments_df, branch=f"'{WILDCARD}'")
    while True:
        with_parents = MaterializedTable(
            project(
                current_df, *segments_df.columns, guess="branch", parent=parent_expr
            )
        )
        branches_df = with_parents.rows.join(
            _assign_branches(with_parents.rows, min_contrast), ["parent", "segment"]
        )
        assignments = MaterializedTable(
            branches_df, changed="count_if(branch <> guess)"
        )
        with_parents.release()
        current_df = assignments.rows
        if not assignments.measured["changed"]:
            return current_df


def _assign_branches(segments_df: DataFrame, min_contrast: float) -> DataFrame:
    """Assign each (parent, segment) a branch using a two-proportion z-test of its labels against its siblings'."""
    children_df = aggregate_by(segments_df, ["parent", "segment"], **_COUNT_AGGREGATES)
    parents_df = MaterializedTable(
        aggregate_by(
            segments_df,
            ["parent"],
            **{f"all_{name}": sql for name, sql in _COUNT_AGGREGATES.items()},
        )
    ).rows
    # Cross-multiply the z-test inequality to avoid dividing by counts, which may be zero.
    scaled_diff = "double(bad) * all_labelled - double(all_bad) * labelled"
    scaled_variance = "double(labelled) * (all_labelled - labelled) * all_bad * (all_labelled - all_bad)"
    is_significant = (
        f"pow({scaled_diff}, 2) * all_labelled > {min_contrast**2}D * {scaled_variance}"
    )
    branch_expr = f"if(pages = all_pages OR {is_significant}, segment, '{WILDCARD}')"
    return project(
        children_df.join(parents_df, "parent"), "parent", "segment", branch=branch_expr
    )


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    candidates = []
    for pattern, verdict in sorted(
        rules.items(), key=lambda rule: (-len(rule[0]), rule[1] != "block", rule[0])
    ):
        host, slash, path = pattern.partition("/")
        is_match = concat(lit("."), "host").endswith(f".{host}") & col(
            "path"
        ).startswith(slash + path)
        candidates.append(
            when(
                is_match,
                struct(lit(pattern).alias("text"), lit(verdict).alias("verdict")),
            )
        )
    return coalesce(
        *candidates, lit(None).cast("struct<text: string, verdict: string>")
    )
