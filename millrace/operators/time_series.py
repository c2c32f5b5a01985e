"""Time series analytics on the relational history. Each series (`sys`, `nodeid`) is unique on `sourcetime`."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from millrace.frames import extend, project, aggregate_by
from millrace.functions.literals import literal
from millrace.functions.times import (
    DAY_US,
    HOUR_US,
    MINUTE_US,
    floor_div,
    floor_time,
    utc_day,
)
from millrace.functions.values import is_finite, is_good_status
from millrace.operators.lookups import Lookup
from millrace.operators.ordered import Groups, lead, group_sum, lag, running_sum
from millrace.workspace import checkpoint

SERIES_KEY = ["sys", "nodeid"]
IS_NUMERIC = is_finite("numericvalue")
IS_GOOD_NUMERIC = f"({IS_NUMERIC} AND {is_good_status('status')})"

_SOURCE_TIME_US = "unix_micros(sourcetime)"
# The next power of two above a day in microseconds. Dividing weights by it is exact and prevents overflow.
_WEIGHT_SCALE = 2**37


def hourly_rollup(history: DataFrame) -> DataFrame:
    """Compute the count, min, max, mean, first and last of each series' finite values per UTC hour."""
    return aggregate_by(
        history.where(IS_NUMERIC),
        [*SERIES_KEY, f"{floor_time('sourcetime', HOUR_US)} AS hour_start"],
        samples="count(*)",
        min_value="min(numericvalue)",
        max_value="max(numericvalue)",
        mean_value="avg(numericvalue)",
        open_value="min_by(numericvalue, sourcetime)",
        close_value="max_by(numericvalue, sourcetime)",
        not_good=f"count_if(NOT {is_good_status('status')})",
    )


def time_weighted_means(history: DataFrame) -> DataFrame:
    """Compute daily means, weighting each value by the time until the next row in its series.

    An unweighted mean of change-driven data is biased toward periods of frequent change. Intervals without a finite
    value are excluded from coverage.
    """
    intervals = _with_next_time(history).where(f"{IS_NUMERIC} AND until_us IS NOT NULL")
    daily_intervals = extend(
        intervals,
        day=f"explode(sequence({floor_div(_SOURCE_TIME_US, DAY_US)}, {floor_div('until_us - 1', DAY_US)}))",
    )
    durations = extend(
        daily_intervals,
        held_us=f"least(until_us, (day + 1) * {DAY_US}) - greatest({_SOURCE_TIME_US}, day * {DAY_US})",
    )
    return aggregate_by(
        durations,
        [*SERIES_KEY, "date_from_unix_date(int(day)) AS source_day"],
        covered_us="sum(held_us)",
        weighted_mean=f"sum(numericvalue * (held_us / {_WEIGHT_SCALE})) / (sum(held_us) / {_WEIGHT_SCALE})",
    )


def resample(
    history: DataFrame, step_minutes: int = 15, max_age_minutes: int = 60
) -> DataFrame:
    """Forward-fill each series at every multiple of the step while its latest row is under `max_age_minutes` old."""
    step_us = step_minutes * MINUTE_US
    tick_ranges = extend(
        _with_next_time(history),
        first_tick=floor_div(f"{_SOURCE_TIME_US} + {step_us - 1}", step_us),
        last_tick=floor_div(
            f"least(until_us, {_SOURCE_TIME_US} + {max_age_minutes * MINUTE_US}) - 1",
            step_us,
        ),
    )
    ticks = extend(
        tick_ranges,
        tick="explode(IF(first_tick <= last_tick, sequence(first_tick, last_tick), NULL))",
    )
    return project(
        ticks,
        *SERIES_KEY,
        f"timestamp_micros(tick * {step_us}) AS grid_time",
        "numericvalue",
        "stringvalue",
        "status",
        age_us=f"tick * {step_us} - {_SOURCE_TIME_US}",
    )


def find_gaps(
    history: DataFrame, factor: float = 5, min_intervals: int = 10
) -> DataFrame:
    """Find gaps longer than `factor` times the series' lower median interval, which is returned as `usual_us`."""
    groups = Groups(history, SERIES_KEY)
    with_next_time = groups.scan(
        history.selectExpr(*SERIES_KEY, "sourcetime"),
        "sourcetime",
        gap_end=lead("sourcetime"),
    )
    intervals = checkpoint(
        extend(
            with_next_time.where("gap_end IS NOT NULL"),
            gap_us=f"unix_micros(gap_end) - {_SOURCE_TIME_US}",
        )
    )
    medians = compute_medians(groups, intervals, "gap_us").where(
        f"samples >= {min_intervals}"
    )
    with_median = Lookup(project(medians, *SERIES_KEY, usual_us="lower")).join_to(
        intervals, SERIES_KEY, "sourcetime"
    )
    gaps = with_median.where(f"gap_us > usual_us * {factor}BD")
    return project(
        gaps, *SERIES_KEY, "sourcetime AS gap_start", "gap_end", "gap_us", "usual_us"
    )


def state_durations(history: DataFrame) -> DataFrame:
    """Compute the number of runs (`spells`) and their total and longest duration per series and text state.

    A run lasts until the next state change; the final run ends at the series' last row.
    """
    text_rows = history.where("numericvalue IS NULL AND stringvalue != 'NaN'")
    states = project(text_rows, *SERIES_KEY, "sourcetime", state="stringvalue")
    groups = Groups(states, SERIES_KEY)
    with_adjacent = groups.scan(
        states, "sourcetime", earlier=lag("state"), later=lead("sourcetime")
    )
    boundaries = extend(with_adjacent, begins="NOT state <=> earlier").where(
        "begins OR later IS NULL"
    )
    runs = groups.scan(
        groups.settled(boundaries), "sourcetime", until_us=lead(_SOURCE_TIME_US)
    ).where("begins")
    duration = f"coalesce(until_us - {_SOURCE_TIME_US}, 0)"
    return aggregate_by(
        runs,
        [*SERIES_KEY, "state"],
        spells="count(*)",
        total_us=f"sum({duration})",
        longest_us=f"max({duration})",
    )


def counter_increments(history: DataFrame, suffix: str = "count") -> DataFrame:
    """Sum daily increments for series whose address ends in `suffix`. A decrease is treated as a reset to zero."""
    is_counter = "address RLIKE " + literal(rf"(?i){re.escape(suffix)}\z")
    counters = Lookup(history.where(is_counter).selectExpr(*SERIES_KEY).distinct())
    numeric_rows = history.where(IS_NUMERIC).selectExpr(
        *SERIES_KEY, "sourcetime", "numericvalue"
    )
    readings = counters.join_to(numeric_rows, SERIES_KEY, "sourcetime", "left_semi")
    with_previous = Groups(numeric_rows, SERIES_KEY).scan(
        readings, "sourcetime", earlier=lag("numericvalue")
    )
    return aggregate_by(
        with_previous.where("earlier IS NOT NULL"),
        [*SERIES_KEY, f"{utc_day('sourcetime')} AS source_day"],
        amount="sum(IF(numericvalue < earlier, numericvalue, numericvalue - earlier))",
        increments="count(*)",
        resets="count_if(numericvalue < earlier)",
    )


def operating_ranges(history: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute each series' exact range and p05, p50 and p95 (to within 1 / `accuracy`) over good-status values."""
    stats = aggregate_by(
        history.where(IS_GOOD_NUMERIC),
        SERIES_KEY,
        samples="count(*)",
        min_value="min(numericvalue)",
        max_value="max(numericvalue)",
        at=f"percentile_approx(numericvalue, array(0.05, 0.5, 0.95), {accuracy})",
    )
    return project(stats, "* EXCEPT (at)", p05="at[0]", p50="at[1]", p95="at[2]")


def compute_medians(groups: Groups, df: DataFrame, value: str) -> DataFrame:
    """Compute each group's count (`samples`) and exact `lower` and `upper` medians without collecting its values."""
    value_counts = aggregate_by(
        df, [*groups.keys, f"{value} AS _value"], _count="count(*)"
    )
    ranked = groups.scan(
        groups.settled(value_counts),
        "_value",
        _up_to=running_sum("_count"),
        _total=group_sum("_count"),
    )
    return aggregate_by(
        ranked.where("2 * _up_to >= _total AND 2 * (_up_to - _count) <= _total"),
        groups.keys,
        samples="max(_total)",
        lower="min(_value)",
        upper="max(_value)",
    )


def _with_next_time(history: DataFrame) -> DataFrame:
    return Groups(history, SERIES_KEY).scan(
        history, "sourcetime", until_us=lead(_SOURCE_TIME_US)
    )
