"""Reports and models over the stored history."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.frames import extend, project
from millrace.functions.times import utc_month
from millrace.operators import models, time_series
from millrace.operators.keyed import last_per_key
from millrace.operators.time_series import SERIES_KEY
from millrace.operators.user_sql import SqlConsole
from millrace.plans.job import Job
from millrace.sinks.table import Table
from millrace.sources.tables import read_table
from millrace.workspace import checkpoint

SYSTEM_SUMMARY_SQL = """
    SELECT sys, count(*) AS history_rows, count(DISTINCT nodeid) AS series,
        min(sourcetime) AS first_time, max(sourcetime) AS last_time, count(numericvalue) AS numeric_rows,
        count_if(numericvalue IS NULL AND stringvalue IS NOT NULL) AS text_rows
    FROM history GROUP BY sys"""

SERIES_OVERVIEW_SQL = """
    SELECT sys, nodeid, count(*) AS history_rows, max(sourcetime) AS last_time
    FROM history GROUP BY sys, nodeid"""


def execute_user_sql(
    spark: SparkSession, data_dir: str, statement: str = SERIES_OVERVIEW_SQL
) -> DataFrame:
    """Run a user query and return a header row followed by rows of strings, or a single error row.

    The query can read the tables `history` and `latest`, which holds the latest history row of each series.
    """
    return _create_console(spark, data_dir).execute(statement)


def history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, series count and time range of each system's history, using the SQL console."""
    return _create_console(spark, data_dir).query(SYSTEM_SUMMARY_SQL)


def history_hourly_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Downsample numeric series to hourly statistics, overwriting a month-partitioned table on each run."""
    job = Job(spark, data_dir, output_dir)
    table = Table(job.output / "hourly", [*SERIES_KEY, "hour_start"], "source_month")
    table.replace(
        extend(
            time_series.hourly_rollup(job.read("stored_history")),
            source_month=utc_month("hour_start"),
        )
    )
    return table.read().drop("source_month")


def time_weighted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' daily mean, weighting each value by its duration."""
    return time_series.time_weighted_means(_read_history(spark, data_dir))


def resample_history(
    spark: SparkSession, data_dir: str, step_minutes: int = 15, fresh_minutes: int = 60
) -> DataFrame:
    """Resample all series to a common time grid, forward-filling each value for up to `fresh_minutes`."""
    return time_series.resample(
        _read_history(spark, data_dir), step_minutes, fresh_minutes
    )


def history_gaps(spark: SparkSession, data_dir: str, factor: float = 5) -> DataFrame:
    """Detect outages: gaps longer than `factor` times the series' typical sampling interval."""
    return time_series.find_gaps(_read_history(spark, data_dir), factor)


def state_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and duration of each machine state or flag, for uptime and downtime reports."""
    return time_series.state_durations(_read_history(spark, data_dir))


def counter_increments(
    spark: SparkSession, data_dir: str, ending: str = "count"
) -> DataFrame:
    """Compute daily increments of cumulative counters whose address ends with `ending`, accounting for resets."""
    return time_series.counter_increments(_read_history(spark, data_dir), ending)


def approx_operating_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and normal operating range of each numeric series."""
    return time_series.operating_ranges(_read_history(spark, data_dir))


def baseline_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: datetime = datetime(2025, 3, 31, 23, tzinfo=UTC),
    threshold: float = 3.5,
) -> DataFrame:
    """Fit and save each series' baseline level and spread, then score the live points against the saved baselines."""
    job = Job(spark, data_dir, output_dir)
    baseline_table = job.report(
        "baselines", models.fit_baselines(job.read("stored_history"), train_before)
    )
    return models.score_points(
        job.read("data_points"), baseline_table.read(), threshold
    )


def next_value_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a one-step-ahead model per series, and predict the held-out last 20% of its values.

    The `forecast_errors` table compares each model with a naive forecast that repeats the previous value.
    """
    job = Job(spark, data_dir, output_dir)
    examples = checkpoint(models.build_forecast_examples(job.read("stored_history")))
    model_table = job.report(
        "forecast_models", models.fit_forecasts(examples.where("NOT held_out"))
    )
    scored = models.predict(examples.where("held_out"), model_table.read())
    predictions = checkpoint(
        project(scored, *SERIES_KEY, "sourcetime", "actual", "previous", "predicted")
    )
    job.report("forecast_errors", models.evaluate_forecasts(predictions))
    return predictions


def cluster_daily_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, clusters: int = 6
) -> DataFrame:
    """Cluster numeric series by the shape of their daily profile, and save each cluster's mean profile."""
    job = Job(spark, data_dir, output_dir)
    clustering = models.cluster_profiles(
        models.build_daily_profiles(job.read("stored_history")), clusters
    )
    job.report("cluster_means", clustering.means)
    return clustering.members


def _create_console(spark: SparkSession, data_dir: str) -> SqlConsole:
    history = _read_history(spark, data_dir)
    return SqlConsole(
        spark,
        history=history,
        latest=last_per_key(extend(history, seq="sourcetime"), SERIES_KEY).drop("seq"),
    )


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_history")
