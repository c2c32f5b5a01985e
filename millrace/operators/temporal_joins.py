"""Range and as-of joins that avoid a Cartesian product within each join key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.frames import extend, project, aggregate_by, union_all
from millrace.operators.lookups import Lookup
from millrace.operators.ordered import Groups, running_max

# Bin width grows by a factor of 2**4 from one grid level to the next.
_BITS_PER_GRID = 4


def range_join(
    df: DataFrame, windows: DataFrame, keys: Sequence[str], position: str
) -> DataFrame:
    """Join each row to the windows with the same key that contain its `position`, an integer expression.

    Windows run from `window_start` to `window_end` inclusive; reversed or null bounds match nothing. Each window
    uses the coarsest grid whose bins are no wider than the window, and the join is on key and bin. A window is
    therefore compared only with rows at most one window length away.
    """
    keys = list(keys)
    window_length = "double(window_end) - double(window_start) + 1"
    with_grid = extend(
        windows.where("window_start <= window_end"),
        _shift=f"int(least(log2({window_length}), 63) / {_BITS_PER_GRID}) * {_BITS_PER_GRID}",
    )
    overlapping_bins = "explode(sequence(shiftright(window_start, _shift), shiftright(window_end, _shift)))"
    bins = Lookup(extend(with_grid, _cell=overlapping_bins))
    grids = Lookup(
        aggregate_by(
            bins.table,
            [*keys, "_shift"],
            _from="min(window_start)",
            _to="max(window_end)",
        )
    )
    # Spark pushes this semi-join below any aggregation by the keys, so rows with unmatched keys are not aggregated.
    candidates = extend(grids.narrow(df, keys), _at=position)
    in_range = grids.join_to(candidates, keys, "_at").where("_at BETWEEN _from AND _to")
    joined = bins.join_to(
        extend(in_range, _cell="shiftright(_at, _shift)"),
        [*keys, "_shift", "_cell"],
        "_at",
    )
    return joined.where("_at BETWEEN window_start AND window_end").drop(
        "_at", "_shift", "_cell", "_from", "_to"
    )


def asof_join(
    requests: DataFrame, points: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Join each request to the point with the same key and highest `seq` received at or before `time_column`.

    The point's non-key columns are returned in the struct `current`, which is null if there is no match. Requests
    are unioned with the points and forward-filled with the latest point.
    """
    keys = list(keys)
    keys_not_null = " AND ".join(f"{name} IS NOT NULL" for name in keys)
    request_events = project(
        requests.where(keys_not_null),
        *keys,
        _time=time_column,
        _asks="true",
        _question="struct(*)",
    )
    fields = ", ".join(name for name in points.columns if name not in (*keys, "seq"))
    point_events = project(
        points, *keys, _time="recv_time", _asks="false", _point=f"struct(seq, {fields})"
    )
    updates = Lookup(request_events.selectExpr(*keys).distinct()).narrow(
        point_events, keys
    )
    groups = Groups(union_all([point_events, request_events]), keys)
    if groups.crowded("_time"):
        updates = aggregate_by(updates, [*keys, "_time", "_asks"], _point="max(_point)")
    filled = groups.scan(
        union_all([updates, request_events]),
        ["_time", "_asks"],
        current=running_max("_point"),
    )
    return union_all(
        [
            filled.where("_asks").selectExpr("_question.*", "current"),
            requests.where(f"NOT ({keys_not_null})"),
        ]
    )
