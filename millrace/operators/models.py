"""Models of each series' normal behaviour, fitted by aggregation so that no series has to fit into one task."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, desc, lit, when

from millrace.frames import extend, create_small_dataframe, project, aggregate_by
from millrace.functions.points import NODEID
from millrace.functions.times import DAY_US, timestamp_literal
from millrace.functions.values import finite_or_null, is_finite, parse_number
from millrace.operators.lookups import Lookup
from millrace.operators.ordered import Groups, group_sum, lag, running_sum
from millrace.operators.time_series import (
    IS_NUMERIC,
    IS_GOOD_NUMERIC,
    SERIES_KEY,
    compute_medians,
)
from millrace.workspace import checkpoint_and_measure

# Scale factor from median absolute deviation (MAD) to standard deviation for a normal distribution.
MAD_TO_SIGMA = 1.4826

SLOTS_PER_DAY = 6

_DAY_FRACTION = f"(pmod(unix_micros(sourcetime), {DAY_US}) / {DAY_US})"
# Forecast features: the previous value, the previous change, and a cyclical encoding of the time of day.
_FEATURES = (
    "previous",
    "coalesce(previous - before_previous, 0)",
    f"sin(2 * pi() * {_DAY_FRACTION})",
    f"cos(2 * pi() * {_DAY_FRACTION})",
)
_RIDGE_PENALTY = 0.01


class Clustering(NamedTuple):
    """Cluster assignments (`members`, with `cluster_id` and `distance`) and centroids (`means`)."""

    members: DataFrame
    means: DataFrame


def fit_baselines(
    history: DataFrame, cutoff: datetime, min_samples: int = 20
) -> DataFrame:
    """Fit an outlier-robust baseline per series: the median (`center`) and median absolute deviation (`spread`)."""
    training = history.where(
        f"{IS_GOOD_NUMERIC} AND sourcetime < {timestamp_literal(cutoff)}"
    )
    training = training.selectExpr(*SERIES_KEY, "sourcetime", "numericvalue")
    series = Groups(training, SERIES_KEY)
    median_expr = "lower / 2 + upper / 2"
    medians = compute_medians(series, training, "numericvalue").where(
        f"samples >= {min_samples}"
    )
    centers = Lookup(project(medians, *SERIES_KEY, center=median_expr))
    deviations = compute_medians(
        series,
        centers.join_to(training, SERIES_KEY, "sourcetime"),
        "abs(numericvalue - center)",
    )
    return centers.table.join(
        project(deviations, *SERIES_KEY, "samples", spread=median_expr).where(
            "spread > 0"
        ),
        SERIES_KEY,
    )


def score_points(
    points: DataFrame, baselines: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Compute a robust z-score (`score`) and an `anomalous` flag for each finite value of a series with a baseline."""
    join_key = ["system_name", "nodeid"]
    values = project(
        points,
        "seq",
        "system_name",
        nodeid=NODEID,
        value_number=parse_number("value_text"),
    )
    baseline_lookup = Lookup(
        project(baselines, "sys AS system_name", "nodeid", "center", "spread")
    )
    with_baseline = baseline_lookup.join_to(
        values.where(is_finite("value_number")).distinct(), join_key, "seq"
    )
    score = f"(value_number - center) / ({MAD_TO_SIGMA}D * spread)"
    scored = project(
        with_baseline, "seq", *join_key, "value_number", "center", "spread", score=score
    )
    return extend(scored, anomalous=f"abs(score) > {threshold}D")


def build_forecast_examples(history: DataFrame, min_samples: int = 50) -> DataFrame:
    """Pair each finite value (`actual`) with the `features` known before it. The last 20% of a series is `held_out`."""
    values = project(
        history.where(IS_NUMERIC), *SERIES_KEY, "sourcetime", actual="numericvalue"
    )
    series = Groups(values, SERIES_KEY)
    ranked = series.scan(
        values,
        "sourcetime",
        rank=running_sum("1"),
        total=group_sum("1"),
        previous=lag("actual"),
    )
    eligible = series.settled(ranked.where(f"total >= {min_samples}"))
    lagged = series.scan(eligible, "sourcetime", before_previous=lag("previous"))
    return project(
        lagged.where("previous IS NOT NULL"),
        *values.columns,
        "previous",
        features=f"array({', '.join(_FEATURES)})",
        held_out="rank > total - total DIV 5",
    )


def fit_forecasts(examples: DataFrame) -> DataFrame:
    """Fit a ridge regression per series to predict the next change, returning `drift`, feature `means` and `weights`.

    A single aggregation builds each series' normal equations. They are small and positive definite, so Gauss-Jordan
    elimination solves them column by column, for all series at once.
    """
    n_features = len(_FEATURES)
    terms = [*(f"features[{i}]" for i in range(n_features)), "actual - previous"]
    covariances = {
        f"c{i}{j}": f"covar_pop({terms[i]}, {terms[j]})"
        for i in range(n_features)
        for j in range(n_features + 1)
    }
    covariances |= {
        f"c{i}{i}": f"var_pop({terms[i]}) * {1 + _RIDGE_PENALTY}D + 1e-12"
        for i in range(n_features)
    }
    means = ", ".join(f"avg({term})" for term in terms[:n_features])
    equations = aggregate_by(
        examples,
        SERIES_KEY,
        drift=f"avg({terms[n_features]})",
        means=f"array({means})",
        **covariances,
    )
    for pivot in range(n_features):
        columns = range(pivot + 1, n_features + 1)
        equations = extend(
            equations,
            **{
                f"c{pivot}{j}": f"try_divide(c{pivot}{j}, c{pivot}{pivot})"
                for j in columns
            },
        )
        non_pivot_cells = [
            (i, j) for i in range(n_features) if i != pivot for j in columns
        ]
        equations = extend(
            equations,
            **{
                f"c{i}{j}": f"c{i}{j} - c{i}{pivot} * c{pivot}{j}"
                for i, j in non_pivot_cells
            },
        )
    return project(
        equations,
        *SERIES_KEY,
        "drift",
        "means",
        weights=f"array({', '.join(f'c{i}{n_features}' for i in range(n_features))})",
    )


def predict(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Add the `predicted` column, falling back to the previous value if the estimate is null or not finite."""
    weighted_sum = " + ".join(
        f"weights[{i}] * (features[{i}] - means[{i}])" for i in range(len(_FEATURES))
    )
    with_model = Lookup(models).join_to(examples, SERIES_KEY, "sourcetime")
    estimated = extend(with_model, estimate=f"previous + drift + {weighted_sum}")
    return project(
        estimated,
        *examples.columns,
        predicted=f"coalesce({finite_or_null('estimate')}, previous)",
    )


def evaluate_forecasts(predictions: DataFrame) -> DataFrame:
    """Compute each series' mean absolute error relative to a naive last-value forecast. A ratio below 1 is better."""
    errors = aggregate_by(
        predictions,
        SERIES_KEY,
        model_error="avg(abs(predicted - actual))",
        naive_error="avg(abs(previous - actual))",
    )
    return extend(errors, error_ratio="try_divide(model_error, naive_error)")


def build_daily_profiles(history: DataFrame, min_span: float = 1e-6) -> DataFrame:
    """Compute standardized means per slot of the UTC day, skipping series that are flat or have an empty slot."""
    bucketed = extend(
        history.where(IS_NUMERIC),
        slot=f"pmod(unix_micros(sourcetime), {DAY_US}) DIV {DAY_US // SLOTS_PER_DAY}",
    )
    slot_means = ", ".join(
        f"avg(IF(slot = {slot}, numericvalue, NULL))" for slot in range(SLOTS_PER_DAY)
    )
    with_span = extend(
        aggregate_by(bucketed, SERIES_KEY, means=f"array({slot_means})"),
        span="array_max(means) - array_min(means)",
    )
    eligible = with_span.where(
        f"forall(means, m -> m IS NOT NULL) AND span > {min_span}D AND {is_finite('span')}"
    )
    scaled = extend(
        eligible, scaled="transform(means, m -> (m - array_min(means)) / span)"
    )
    centered = extend(
        scaled,
        centered=f"transform(scaled, m -> m - {_array_mean_expr('scaled', 'x')})",
    )
    return project(
        centered,
        *SERIES_KEY,
        profile=f"transform(centered, m -> m / sqrt({_array_mean_expr('centered', 'x * x')}))",
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 6, seed: int = 1
) -> Clustering:
    """Group profiles by k-means into `n_clusters` non-empty clusters, or one per distinct profile if there are fewer."""
    profiles, stats = checkpoint_and_measure(profiles, rows="count(*)")
    if stats["rows"] > 1 and n_clusters > 1:
        vectors = profiles.withColumn("features", array_to_vector(col("profile")))
        # The block solver fails when there are fewer distinct profiles than clusters.
        k_means = KMeans(
            predictionCol="label", k=n_clusters, seed=seed, tol=0.02, solver="row"
        )
        labelled = k_means.fit(vectors).transform(vectors)
    else:
        labelled = extend(profiles, label="0")

    # K-means can leave clusters empty. Reseed each one with the profile farthest from its assigned centroid.
    while True:
        centroids = _compute_centroids(labelled)
        records = [
            (row.label, cluster_id, row.mean, row.members)
            for cluster_id, row in enumerate(centroids)
        ]
        means = create_small_dataframe(
            profiles.sparkSession,
            records,
            "label int, cluster_id int, mean array<double>, members long",
        )
        squared_distance = "aggregate(zip_with(profile, mean, (p, m) -> (p - m) * (p - m)), 0D, (total, x) -> total + x)"
        members = extend(
            labelled.join(broadcast(means), "label"),
            distance=f"sqrt({squared_distance})",
        )
        splittable_labels = [row.label for row in centroids if row.varied]
        if len(centroids) >= n_clusters or not splittable_labels:
            return Clustering(
                project(members, *profiles.columns, "cluster_id", "distance"),
                means.drop("label"),
            )
        outlier = (
            members.where(col("label").isin(splittable_labels))
            .orderBy(desc("distance"), "profile")
            .first()
        )
        new_label = when(
            col("profile") == lit(outlier.profile), centroids[-1].label + 1
        ).otherwise(col("label"))
        labelled = labelled.withColumn("label", new_label)


def _compute_centroids(labelled: DataFrame) -> list[Row]:
    mean = (
        f"array({', '.join(f'avg(profile[{slot}])' for slot in range(SLOTS_PER_DAY))})"
    )
    clusters = aggregate_by(
        labelled,
        ["label"],
        mean=mean,
        members="count(*)",
        varied="min(profile) != max(profile)",
    )
    return sorted(clusters.collect())


def _array_mean_expr(array: str, term: str) -> str:
    return f"(aggregate({array}, 0D, (total, x) -> total + {term}) / {SLOTS_PER_DAY})"
