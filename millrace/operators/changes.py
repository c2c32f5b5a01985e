"""Filter device readings according to server and driver settings: change detection, sampling and buffering."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from millrace.config import Driver
from millrace.frames import extend, project, aggregate_by
from millrace.functions.literals import is_in, switch
from millrace.functions.times import floor_time
from millrace.operators.keyed import deduplicate
from millrace.operators.ordered import Groups, group_sum, lag, running_sum
from millrace.workspace import checkpoint

ITEM_KEY = ("system_name", "node_id")
POLL_KEY = ("system_name", "address")

# The value compared between consecutive polls to detect a change.
POLL_VALUE_EXPR = "struct(scalar_value, coalesce(list_value, array()), coalesce(struct_value, array()))"


def filter_by_systems(df: DataFrame, drivers: Sequence[Driver]) -> DataFrame:
    """Return the rows whose `system_name` matches one of the drivers."""
    return df.where(is_in("system_name", [driver.system_name for driver in drivers]))


def change_trigger_expr(drivers: Sequence[Driver]) -> str:
    """Return SQL for a struct of the OPC UA reading fields that the system's change trigger compares."""

    def null_for_triggers(*triggers: str, expr: str) -> str:
        systems = [
            driver.system_name
            for driver in drivers
            if driver.change_trigger in triggers
        ]
        return f"IF({is_in('system_name', systems)}, NULL, {expr})"

    time_expr = null_for_triggers(
        "Status", "StatusValue", expr="unix_micros(source_time)"
    )
    return f"struct(status_number, {null_for_triggers('Status', expr='value_text')}, {time_expr})"


def detect_data_changes(readings: DataFrame, drivers: Sequence[Driver]) -> DataFrame:
    """Return the OPC UA readings that differ from the item's previous reading under the system's change trigger.

    Adds a `reason` column: first, status, value or time. Values are compared as exact text, with no deadband.
    """
    monitored = filter_by_systems(readings, drivers)
    previous_state = lag("struct(status_number, value_text, source_time)")
    with_previous = Groups(monitored, ITEM_KEY).scan(
        monitored, "seq", once=True, earlier=previous_state
    )

    def uses_trigger(trigger: str) -> str:
        return is_in(
            "system_name",
            [
                driver.system_name
                for driver in drivers
                if driver.change_trigger == trigger
            ],
        )

    reason = f"""CASE WHEN earlier IS NULL THEN 'first'
        WHEN NOT status_number <=> earlier.status_number THEN 'status'
        WHEN {uses_trigger("Status")} THEN NULL
        WHEN NOT value_text <=> earlier.value_text THEN 'value'
        WHEN {uses_trigger("StatusValue")} THEN NULL
        WHEN NOT source_time <=> earlier.source_time THEN 'time' END"""
    return project(with_previous, *readings.columns, reason=reason).where(
        "reason IS NOT NULL"
    )


def filter_changed_polls(polls: DataFrame, drivers: Sequence[Driver]) -> DataFrame:
    """Return the polls whose value differs from the previous poll of the same address (report by exception).

    Systems with `changes_only` disabled keep all their polls and skip the shuffle.
    """
    monitored = filter_by_systems(
        polls, [driver for driver in drivers if driver.changes_only]
    )
    with_previous = Groups(monitored, POLL_KEY).scan(
        monitored, "seq", earlier=lag(POLL_VALUE_EXPR)
    )
    changed = with_previous.where(f"NOT earlier <=> {POLL_VALUE_EXPR}").drop("earlier")
    return changed.unionByName(
        filter_by_systems(
            polls, [driver for driver in drivers if not driver.changes_only]
        )
    )


def sample_readings(readings: DataFrame, drivers: Sequence[Driver]) -> DataFrame:
    """Return each item's last reading per sampling interval, with `interval_start` and a `readings` count."""
    bucketed = _with_interval_start(
        deduplicate(filter_by_systems(readings, drivers)),
        {d.system_name: d.sampling_ms for d in drivers},
    )
    non_key_columns = ", ".join(
        name for name in readings.columns if name not in ITEM_KEY
    )
    group_key = [*ITEM_KEY, "interval_start", "_alone"]
    sampled = aggregate_by(
        bucketed,
        group_key,
        _last=f"max_by(struct({non_key_columns}), seq)",
        readings="count(*)",
    )
    return project(sampled, *ITEM_KEY, "_last.*", "interval_start", "readings")


def buffer_readings(readings: DataFrame, drivers: Sequence[Driver]) -> DataFrame:
    """Return the readings that fit in each item's buffer per publishing interval, with a `discarded` count."""
    monitored = filter_by_systems(readings, drivers)
    bucketed = _with_interval_start(
        monitored, {driver.system_name: driver.publishing_ms for driver in drivers}
    )
    buffers = Groups(bucketed, ITEM_KEY).refined("interval_start", "_alone")
    ranked = buffers.scan(
        bucketed, "seq", once=True, _rank=running_sum("1"), _total=group_sum("1")
    )
    buffer_size = switch(
        "system_name",
        {driver.system_name: driver.buffer_size for driver in drivers},
        "0",
    )
    discard_oldest = is_in(
        "system_name",
        [driver.system_name for driver in drivers if driver.discard_oldest],
    )
    buffered = ranked.where(
        f"IF({discard_oldest}, _total - _rank + 1, _rank) <= {buffer_size}"
    )
    return project(
        buffered,
        *readings.columns,
        "interval_start",
        discarded=f"greatest(_total - {buffer_size}, 0)",
    )


def apply_monitoring_filters(
    readings: DataFrame, drivers: Sequence[Driver]
) -> DataFrame:
    """Apply sampling, change detection and buffering, in that order, to get the readings a server would send."""
    sampled = checkpoint(sample_readings(readings, drivers).select(readings.columns))
    changes = checkpoint(detect_data_changes(sampled, drivers).select(readings.columns))
    return buffer_readings(changes, drivers).select(readings.columns)


def _with_interval_start(
    readings: DataFrame, interval_ms: Mapping[str, int]
) -> DataFrame:
    """Add `interval_start` and `_alone`, a key that gives each reading its own group if its system has no interval."""
    interval_us = {
        system: f"{millis * 1000}L"
        for system, millis in interval_ms.items()
        if millis > 0
    }
    return extend(
        readings,
        interval_start=floor_time(
            "recv_time", switch("system_name", interval_us, "1L")
        ),
        _alone=f"IF({is_in('system_name', interval_us)}, 0, seq)",
    )
