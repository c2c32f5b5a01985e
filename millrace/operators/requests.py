"""Batch processing of client read, browse, find and history requests using joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from millrace.config import Logger
from millrace.frames import extend, project, aggregate_by
from millrace.functions.literals import literal, is_in
from millrace.functions.points import NODEID
from millrace.functions.times import from_iso, to_iso, utc_month
from millrace.operators.address_space import (
    NODE_NAME_COLUMNS,
    OBJECTS_ID,
    SHARED_FLAG_EXPR,
    AddressSpace,
)
from millrace.operators.graph import find_reachable_nodes
from millrace.operators.lookups import Lookup
from millrace.operators.temporal_joins import asof_join, range_join
from millrace.workspace import checkpoint_and_measure

_ORIGIN_KEY = ["system_name", "origin"]

# If requests target more systems than this, the scan is filtered by time only.
_MAX_SYSTEMS_IN_FILTER = 100


def filter_by_kind(
    requests: DataFrame, kind: str, system_type: str | None = None
) -> DataFrame:
    """Filter requests by kind and, optionally, system type. A request with a null system type defaults to Opc."""
    filtered = extend(
        requests.where(is_in("request_kind", [kind])),
        system_type="coalesce(system_type, 'Opc')",
    )
    return (
        filtered.where(is_in("system_type", [system_type])) if system_type else filtered
    )


def client_value_columns(prefix: str = "") -> dict[str, str]:
    """Return expressions for a point's client-facing value columns. `prefix` qualifies the inputs, e.g. `current.`."""
    return {
        "value_text": f"IF({prefix}seq IS NULL, NULL, coalesce({prefix}value_text, ''))",
        "value_type": f"IF({prefix}seq IS NULL, NULL, coalesce({prefix}value_type, ''))",
        "status": f"{prefix}status_code",
        "source_iso": to_iso(f"{prefix}source_time"),
        "server_iso": to_iso(f"{prefix}server_time"),
    }


def answer_reads(requests: DataFrame, points: DataFrame) -> DataFrame:
    """Return each requested node's value as of the read request's time, with its index in the request as `pos`."""
    series_key = ["system_type", "system_name", "node_id"]
    reads = project(
        filter_by_kind(requests, "read"),
        "request_id",
        "request_time",
        *series_key[:2],
        "posexplode(node_ids) AS (pos, node_id)",
    )
    value_columns = [
        "seq",
        "recv_time",
        "value_type",
        "value_text",
        "status_code",
        "source_time",
        "server_time",
    ]
    joined = asof_join(
        reads,
        project(points, *series_key[:2], *value_columns, node_id=NODEID),
        series_key,
        "request_time",
    )
    return project(
        joined,
        "request_id",
        "pos",
        "node_id",
        "current.seq",
        **client_value_columns("current."),
    )


def parse_search_requests(requests: DataFrame, kind: str) -> DataFrame:
    """Parse browse or find requests into a start node, `origin`, and a full-match name filter, `name_regex`.

    `name_regex` is null if the filter is not a valid regular expression, so one bad request cannot fail the job.
    """

    def try_compile(pattern: str) -> str:
        return f"try_reflect('java.util.regex.Pattern', 'compile', {pattern})"

    # A valid filter may end inside a \Q quote or a comment, which must be terminated before closing the group.
    anchored = ", ".join(
        try_compile(rf"r'\A(?:' || name_filter || {suffix} || r')\z'")
        for suffix in ("''", r"r'\E'", r"'\n'")
    )
    return project(
        filter_by_kind(requests, kind, "Opc"),
        "request_id",
        "system_name",
        "name_filter",
        origin=f"coalesce(get(node_ids, 0), '{OBJECTS_ID}')",
        name_regex=f"""CASE WHEN name_filter IS NULL THEN ''
            WHEN {try_compile("name_filter")} IS NOT NULL THEN coalesce({anchored}) END""",
    )


def answer_browses(requests: DataFrame, space: AddressSpace) -> DataFrame:
    """Return each origin's direct children whose browse name matches. Expects `parse_search_requests` output."""
    children = space.children(*NODE_NAME_COLUMNS).withColumnRenamed(
        "parent_id", "origin"
    )
    return _filter_names(space.existing(requests, "origin"), children)


def answer_finds(requests: DataFrame, space: AddressSpace) -> DataFrame:
    """Return each origin's matching descendants with their `depth`, traversing only Object nodes.

    Expects `parse_search_requests` output.
    """
    origins = space.existing(
        requests.where("name_regex IS NOT NULL").selectExpr(*_ORIGIN_KEY).distinct(),
        "origin",
    )
    reachable = find_reachable_nodes(
        origins,
        space.children(*NODE_NAME_COLUMNS, SHARED_FLAG_EXPR),
        through="node_class = 'Object'",
    )
    return _filter_names(requests, reachable.where("node_id != origin"))


def parse_history_windows(requests: DataFrame, loggers: Sequence[Logger]) -> DataFrame:
    """Parse history requests for the given loggers into a `node` and a time window in epoch milliseconds.

    `last_seconds` overrides `from_iso`, and a missing bound defaults to the request time. A request with an
    unparseable timestamp is flagged `unreadable` and has no window.
    """
    request_ms = "unix_millis(request_time)"
    history_requests = extend(
        filter_by_kind(requests, "history").where(
            is_in("logger_id", [logger.logger_id for logger in loggers])
        ),
        from_ms=f"IF(from_iso IS NULL, {request_ms}, unix_millis({from_iso('from_iso')}))",
        to_ms=f"IF(to_iso IS NULL, {request_ms}, unix_millis({from_iso('to_iso')}))",
    )
    return project(
        history_requests,
        "request_id",
        "logger_id",
        "system_name",
        "from_iso",
        "to_iso",
        node="get(node_ids, 0)",
        unreadable="from_ms IS NULL OR to_ms IS NULL",
        window_start=f"IF(from_ms IS NULL, NULL, coalesce({request_ms} - last_seconds * 1000L, from_ms))",
        window_end="to_ms",
    )


class HistoryCalls:
    """The `parse_history_windows` output for a set of loggers, and the time ranges a store must scan to serve it."""

    WINDOW = ("request_id", "window_start", "window_end")

    def __init__(self, requests: DataFrame, loggers: Sequence[Logger]):
        is_valid = "window_start <= window_end"
        bound_exprs = {
            "start": f"min(IF({is_valid}, window_start, NULL))",
            "end": f"max(IF({is_valid}, window_end, NULL))",
        }
        self.windows, bounds = checkpoint_and_measure(
            parse_history_windows(requests, loggers), **bound_exprs
        )
        self.overall = bounds["start"] or 0, bounds["end"] or 0
        self._spans = aggregate_by(
            self.windows.where(is_valid), ["system_name"], **bound_exprs
        ).take(_MAX_SYSTEMS_IN_FILTER + 1)

    def narrow(
        self,
        df: DataFrame,
        time_column: str,
        system_predicate: Callable[[str], str] | None = None,
    ) -> DataFrame:
        """Filter to the requested time ranges and systems, using predicates that are pushed down to the scan.

        `time_column` holds timestamps or epoch milliseconds. `system_predicate` builds a predicate from a system
        name given as a SQL literal.
        """
        cast_function = (
            "timestamp_millis"
            if dict(df.dtypes)[time_column] == "timestamp"
            else "bigint"
        )

        def between(start: int, end: int) -> str:
            return f"{time_column} >= {cast_function}({start}) AND {time_column} < {cast_function}({end + 1})"

        predicates = [between(*self.overall)]
        if "source_month" in df.columns:
            first_month, last_month = (
                utc_month(f"timestamp_millis({millis})") for millis in self.overall
            )
            predicates.append(f"source_month BETWEEN {first_month} AND {last_month}")
        if system_predicate and len(self._spans) <= _MAX_SYSTEMS_IN_FILTER:
            system_filters = (
                f"{system_predicate(literal(system))} AND {between(start, end)}"
                for system, start, end in self._spans
            )
            predicates.append(f"({' OR '.join(system_filters) or 'false'})")
        return df.where(" AND ".join(predicates))


def answer_history(
    requests: HistoryCalls, history: DataFrame, node_column: str = "address"
) -> DataFrame:
    """Return the history rows in each request's window whose `node_column` equals the requested node."""
    history = requests.narrow(history, "sourcetime", lambda system: f"sys = {system}")
    windows = project(
        requests.windows,
        "request_id",
        sys="system_name",
        **{node_column: "node"},
        window_start="window_start * 1000",
        window_end="window_end * 1000",
    )
    return project(
        range_join(history, windows, ["sys", node_column], "unix_micros(sourcetime)"),
        "request_id",
        "nodeid",
        "sourcetime",
        server_us="unix_micros(servertime)",
        value_number="numericvalue",
        value_text="IF(numericvalue IS NULL, stringvalue, NULL)",
        data_type="""CASE WHEN numericvalue IS NOT NULL THEN 'Double'
            WHEN stringvalue IS NOT NULL THEN 'String' ELSE '' END""",
        status="status",
    )


def _filter_names(requests: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join requests to their origin's `nodes` that match the name filter. Identical searches are evaluated once."""
    search_key = [*_ORIGIN_KEY, "name_regex"]
    request_lookup = Lookup(requests.selectExpr("request_id", *search_key))
    distinct_searches = Lookup(request_lookup.table.selectExpr(*search_key).distinct())
    matches = distinct_searches.join_to(nodes, _ORIGIN_KEY, "node_id").where(
        "browse_name RLIKE name_regex"
    )
    return request_lookup.join_to(matches, search_key, "node_id").drop(
        "origin", "name_regex"
    )
