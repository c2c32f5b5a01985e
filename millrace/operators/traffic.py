"""Point traffic metrics: logger throughput, queue backlog and source data quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from millrace.config import SERVER_KIND, Logger
from millrace.frames import (
    extend,
    create_small_dataframe,
    project,
    aggregate_by,
    union_all,
)
from millrace.functions.literals import is_in, switch
from millrace.functions.points import HAS_TIME, HAS_VALUE, IS_LOGGABLE, NODEID
from millrace.functions.times import SECOND_US, floor_time, to_iso
from millrace.functions.values import is_good_status, parse_number
from millrace.operators.keyed import arrival_key, deduplicate
from millrace.operators.lookups import Lookup
from millrace.operators.ordered import (
    Groups,
    lag,
    running_max,
    running_min,
    running_sum,
)
from millrace.operators.routing import fan_out, filter_subscribed_points
from millrace.workspace import checkpoint

SOURCE_KEY = ["system_type", "system_name"]

# Maximum number of recent log records retained per component.
LOG_CAPACITY = 1000

_SECONDS_PER_CHUNK = 3600


def count_points_per_logger(points: DataFrame, loggers: Sequence[Logger]) -> DataFrame:
    """Count each logger's `received` points, split into `no_value`, `bad_time` and `taken`, and their `sources`.

    OPC UA servers accept any timestamp, so their `bad_time` points are counted as `taken`.
    """
    outcome_expr = f"CASE WHEN NOT {HAS_VALUE} THEN 'no_value' WHEN NOT {HAS_TIME} THEN 'bad_time' ELSE 'taken' END"
    outcomes = ("no_value", "bad_time", "taken")
    deduplicated = deduplicate(
        project(
            filter_subscribed_points(points, loggers),
            *arrival_key(points),
            "topic_name",
            *SOURCE_KEY,
            fate=outcome_expr,
        )
    )
    per_topic = aggregate_by(
        deduplicated,
        ["topic_name", *SOURCE_KEY],
        **{name: f"count_if(fate = '{name}')" for name in outcomes},
    )
    is_server = is_in(
        "logger_id",
        [logger.logger_id for logger in loggers if logger.logger_kind == SERVER_KIND],
    )
    accepted_bad_time = f"IF({is_server}, bad_time, 0)"
    per_logger = aggregate_by(
        extend(
            fan_out(per_topic, loggers),
            taken=f"taken + {accepted_bad_time}",
            bad_time=f"bad_time - {accepted_bad_time}",
        ),
        ["logger_id"],
        received=f"sum({' + '.join(outcomes)})",
        **{name: f"sum({name})" for name in outcomes},
        sources="count(DISTINCT system_type, system_name)",
    )
    logger_rows = [(logger.logger_id, logger.logger_kind) for logger in loggers]
    all_loggers = create_small_dataframe(
        points.sparkSession, logger_rows, "logger_id string, logger_kind string"
    )
    return all_loggers.join(broadcast(per_logger), "logger_id", "left").fillna(0)


def compute_throughput(points: DataFrame, loggers: Sequence[Logger]) -> DataFrame:
    """Return each logger's `input_values` and `output_values` for every second from its first point to its last."""
    deduplicated = project(
        filter_subscribed_points(points, loggers),
        "seq",
        "topic_name",
        second="unix_seconds(recv_time)",
        taken=IS_LOGGABLE,
    ).distinct()
    group_keys = ["logger_id", "second"]
    per_second = checkpoint(
        aggregate_by(
            fan_out(deduplicated, loggers),
            group_keys,
            received="count(*)",
            taken="count_if(taken)",
        )
    )
    spans = aggregate_by(
        per_second, ["logger_id"], first="min(second)", last="max(second)"
    )
    return aggregate_by(
        union_all(
            [extend(explode_seconds(spans), received="0L", taken="0L"), per_second]
        ),
        ["logger_id", "timestamp_seconds(second) AS second_start"],
        input_values="sum(received)",
        output_values="sum(taken)",
    )


def explode_seconds(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per `logger_id` and epoch `second`, from `first` to `last` inclusive."""
    # Explode in two steps with a shuffle in between, so that no single row or task holds a logger's entire span.
    chunks = extend(
        spans, chunk=f"explode(sequence(first, last, {_SECONDS_PER_CHUNK}))"
    )
    repartitioned = chunks.repartition(
        spans.sparkSession.sparkContext.defaultParallelism, "logger_id", "chunk"
    )
    seconds = f"explode(sequence(chunk, least(chunk + {_SECONDS_PER_CHUNK - 1}, last)))"
    return project(repartitioned, "logger_id", second=seconds)


def compute_backlog(
    points: DataFrame, loggers: Sequence[Logger], blocks_per_second: int = 1
) -> DataFrame:
    """Compute each logger's queue depth after every second with `arrivals`.

    Assumes that the sink drains whole blocks at a fixed rate. The depth follows Lindley's recursion, which has a
    closed form: the running balance (arrivals minus drained points) minus its running minimum. This takes two window
    scans and no iteration.
    """
    queued = filter_subscribed_points(points, loggers).where(HAS_VALUE)
    deduplicated = project(
        queued, "seq", "topic_name", second="unix_seconds(recv_time)"
    ).distinct()
    per_second = checkpoint(
        aggregate_by(
            fan_out(deduplicated, loggers), ["logger_id", "second"], arrivals="count(*)"
        )
    )
    drain_rate = switch(
        "logger_id",
        {
            logger.logger_id: f"{logger.block_size * blocks_per_second}BD"
            for logger in loggers
        },
        "0",
    )
    capacity = switch(
        "logger_id", {logger.logger_id: logger.queue_size for logger in loggers}, "0"
    )

    queues = Groups(per_second, ["logger_id"])
    cumulative = queues.settled(
        queues.scan(per_second, "second", arrived=running_sum("arrivals"))
    )
    with_min_balance = queues.scan(
        cumulative,
        "second",
        lowest=running_min(f"arrived - arrivals - {drain_rate} * second"),
    )
    depths = extend(
        with_min_balance,
        backlog=f"bigint(greatest(arrived - {drain_rate} * (second + 1) - lowest, 0))",
    )
    return project(
        depths,
        "logger_id",
        "timestamp_seconds(second) AS second_start",
        "arrivals",
        "backlog",
        over_capacity=f"backlog > {capacity}",
    )


def compute_source_quality(points: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Count duplicate, empty, NaN, bad-status, bad-timestamp, late, early and out-of-order points per source system."""
    stream_key = [*SOURCE_KEY, "topic_name", "nodeid"]
    point_metrics = project(
        points,
        "seq",
        *stream_key[:3],
        "source_time",
        nodeid=NODEID,
        delay_us="unix_micros(recv_time) - unix_micros(source_time)",
        no_value=f"NOT {HAS_VALUE}",
        is_nan=f"contains(value_text, 'NaN') AND isnan({parse_number('value_text')})",
        good=is_good_status("status_code"),
    )
    streams = Groups(point_metrics, stream_key)
    with_counts = extend(point_metrics, copies="1L")
    if streams.crowded("seq"):
        with_counts = aggregate_by(
            point_metrics, point_metrics.columns, copies="count(*)"
        )
    ordered = streams.scan(
        with_counts, "seq", newest=running_max("source_time"), earlier_seq=lag("seq")
    )

    def count_distinct_if(condition: str) -> str:
        return f"count_if(NOT seq <=> earlier_seq AND {condition})"

    return aggregate_by(
        ordered,
        SOURCE_KEY,
        points=count_distinct_if("true"),
        repeats=f"sum(copies) - {count_distinct_if('true')}",
        no_value=count_distinct_if("no_value"),
        nan_values=count_distinct_if("is_nan"),
        not_good=count_distinct_if("NOT good"),
        bad_time=count_distinct_if(f"NOT {HAS_TIME}"),
        late=count_distinct_if(
            f"{HAS_TIME} AND delay_us > {tolerance_seconds * SECOND_US}"
        ),
        ahead=count_distinct_if(
            f"{HAS_TIME} AND -delay_us > {tolerance_seconds * SECOND_US}"
        ),
        out_of_order=count_distinct_if(f"{HAS_TIME} AND source_time < newest"),
    )


def estimate_active_series(points: DataFrame, period_minutes: int = 10) -> DataFrame:
    """Estimate distinct `series` per system and arrival `period`; the `all` period merges a system's HLL sketches."""
    period_start = floor_time("recv_time", period_minutes * 60 * SECOND_US)
    # Hash the node id first, because the sketch ignores empty strings.
    sketches = aggregate_by(
        points,
        ["system_name", f"{period_start} AS start"],
        sketch=f"hll_sketch_agg(xxhash64({NODEID}), 14)",
    )
    periods = extend(
        sketches,
        period=f"explode(array(replace(left({to_iso('start')}, 16), 'T', ' '), 'all'))",
    )
    return aggregate_by(
        periods,
        ["system_name", "period"],
        series="hll_sketch_estimate(hll_union_agg(sketch))",
    )


def estimate_arrival_delays(points: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Return the maximum and approximate percentiles of the delay from source time to arrival, per source system.

    The percentiles have a relative error of 1 / `accuracy`.
    """
    delay = "unix_micros(recv_time) - unix_micros(source_time)"
    delay_stats = aggregate_by(
        project(points.where(HAS_TIME), "seq", *SOURCE_KEY, delay=delay).distinct(),
        SOURCE_KEY,
        points="count(*)",
        max_us="max(delay)",
        at=f"percentile_approx(delay, array(0.5, 0.95, 0.99), {accuracy})",
    )
    return project(
        delay_stats,
        *SOURCE_KEY,
        "points",
        "max_us",
        p50_us="at[0]",
        p95_us="at[1]",
        p99_us="at[2]",
    )


def find_high_volume_series(points: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the series that account for at least `min_share` of their system's rows.

    Counts are combined map-side, so they can be exact.
    """
    per_series = checkpoint(
        aggregate_by(
            points, ["system_name", f"{NODEID} AS nodeid"], series_rows="count(*)"
        )
    )
    totals = Lookup(
        aggregate_by(per_series, ["system_name"], system_rows="sum(series_rows)")
    )
    return totals.join_to(per_series, ["system_name"], "nodeid").where(
        f"series_rows >= system_rows * {min_share}BD"
    )


def get_latest_log_records(logs: DataFrame, count: int = 100) -> DataFrame:
    """Return each component's latest `count` records, numbered by `pos` from the oldest.

    A `count` of 0 or less returns all retained records, up to `LOG_CAPACITY`. Spark applies a rank limit this small
    in each task before the shuffle, so a high-volume component never needs a full sort.
    """
    count = count if 0 < count <= LOG_CAPACITY else LOG_CAPACITY
    ranked = extend(
        logs.distinct(),
        age="row_number() OVER (PARTITION BY component ORDER BY seq DESC)",
    )
    latest = ranked.where(f"age <= {count}")
    return project(
        latest, *logs.columns, pos="int(count(*) OVER (PARTITION BY component)) - age"
    )
