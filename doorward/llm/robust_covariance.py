"""Minimum covariance determinant (MCD) estimates per group, in Spark SQL (Rousseeuw and Van Driessen, 1999).

Each concentration step (C-step) ranks a group's points by distance from the current estimate and refits on the
nearest ones, which lowers the determinant. To avoid sorting a group in a single task, moments are aggregated
into narrow distance buckets, and the bucket that crosses the support threshold is weighted proportionally.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    expr,
    floor,
    inline,
    least,
    lit,
    log1p,
    struct,
)

from doorward.llm import chi_square
from doorward.plans.joins import lookup_join
from doorward.plans.lineage import materialize

_BANDS_PER_LOG_UNIT = 32
_MAX_STEPS = 30
# Stop iterating once every log-determinant decreases by less than this.
_TOLERANCE = 0.01
_REWEIGHTING_SHARE = 0.975


def estimate(
    points: DataFrame, min_stddevs: Sequence[float], support_fraction: float = 0.75
) -> DataFrame:
    """Estimate `(group, center, precision, log_det)` from `(group, vector)` rows.

    Runs C-steps on the nearest `support_fraction` of the points from two initializations: the empirical
    covariance and the coordinate-wise medians. The result with the lower determinant is reweighted once.
    The squares of `min_stddevs` are added to the covariance diagonal, so constant coordinates cannot make it
    singular. The `precision` matrix is flattened in row-major order.
    """
    num_dims = len(min_stddevs)
    ridge = [stddev**2 for stddev in min_stddevs]
    moment_aggs = [
        expr(f"sum({term}) AS {name}")
        for name, term in _moment_expressions(num_dims).items()
    ]

    medians = expr(
        _array_sql(f"approx_percentile(vector[{i}], 0.5, 100)" for i in range(num_dims))
    ).alias("medians")
    empirical_estimates = _estimate_from_moments(
        points.groupBy("group").agg(*moment_aggs, medians), ridge, 1.0
    )
    diagonal_precision = expr(
        _array_sql(
            f"{(i == j) / ridge[i]}D" for i in range(num_dims) for j in range(num_dims)
        )
    )
    initial_estimates = array(
        struct(lit(0).alias("start"), "center", "precision"),
        struct(
            lit(1).alias("start"),
            col("medians").alias("center"),
            diagonal_precision.alias("precision"),
        ),
    )
    models = materialize(
        empirical_estimates.select(
            "group", inline(initial_estimates), lit(float("inf")).alias("log_det")
        )
    )

    for _ in range(_MAX_STEPS):
        support_moments = _compute_support_moments(
            lookup_join(points, models, ["group"], "inner"),
            moment_aggs,
            num_dims,
            support_fraction,
        )
        models = materialize(
            _estimate_from_moments(
                support_moments, ridge, _consistency_factor(support_fraction, num_dims)
            )
        )
        if (
            models.agg(F.max(col("earlier") - col("log_det"))).first()[0] or 0
        ) < _TOLERANCE:
            break

    best_model_agg = F.min(struct("log_det", "start", "center", "precision")).alias(
        "model"
    )
    best_models = materialize(
        models.groupBy("group").agg(best_model_agg).select("group", "model.*")
    )
    inliers = lookup_join(points, best_models, ["group"], "inner").where(
        squared_mahalanobis_distance(num_dims)
        <= chi_square.quantile(_REWEIGHTING_SHARE, num_dims)
    )
    return _estimate_from_moments(
        inliers.groupBy("group").agg(*moment_aggs),
        ridge,
        _consistency_factor(_REWEIGHTING_SHARE, num_dims),
    )


def squared_mahalanobis_distance(num_dims: int) -> Column:
    """Return the squared Mahalanobis distance of `vector` from the estimate in `center` and `precision`."""
    terms = (
        f"{1 if i == j else 2} * precision[{i * num_dims + j}] * (vector[{i}] - center[{i}]) * (vector[{j}] - center[{j}])"
        for i, j in combinations_with_replacement(range(num_dims), 2)
    )
    return F.abs(expr(" + ".join(terms)))


def _moment_expressions(num_dims: int) -> dict[str, str]:
    first_moments = {f"sum_{i}": f"vector[{i}]" for i in range(num_dims)}
    second_moments = {
        f"sum_{i}_{j}": f"vector[{i}] * vector[{j}]"
        for i, j in combinations_with_replacement(range(num_dims), 2)
    }
    return {"n": "1D", **first_moments, **second_moments}


def _compute_support_moments(
    points_with_models: DataFrame,
    moment_aggs: Sequence[Column],
    num_dims: int,
    support_fraction: float,
) -> DataFrame:
    """Sum the moments of each model's nearest `support_fraction` of points, keeping its `log_det` as `earlier`."""
    distance_bucket = floor(
        _BANDS_PER_LOG_UNIT * log1p(squared_mahalanobis_distance(num_dims))
    ).alias("band")
    model_window = Window.partitionBy("group", "start")
    preceding_count = F.sum("n").over(model_window.orderBy("band")) - col("n")
    bucket_weight = least(
        (ceil(support_fraction * F.sum("n").over(model_window)) - preceding_count)
        / col("n"),
        lit(1.0),
    )
    return (
        points_with_models.groupBy("group", "start", distance_bucket)
        .agg(*moment_aggs, F.max("log_det").alias("log_det"))
        .withColumn("share", bucket_weight)
        .where("share > 0")
        .groupBy("group", "start")
        .agg(
            *(
                expr(f"sum(share * {name}) AS {name}")
                for name in _moment_expressions(num_dims)
            ),
            F.max("log_det").alias("earlier"),
        )
    )


def _consistency_factor(fraction: float, num_dims: int) -> float:
    """Return the correction factor for a covariance estimated from the central `fraction` of a normal distribution."""
    return fraction / chi_square.cdf(
        chi_square.quantile(fraction, num_dims), num_dims + 2
    )


def _estimate_from_moments(
    moments: DataFrame, ridge: Sequence[float], scale: float
) -> DataFrame:
    """Replace summed moments with `center`, `precision` and `log_det`, using Gauss-Jordan elimination."""
    num_dims = len(ridge)
    covariance = _array_sql(
        f"{scale}D * (sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / n) / n + {ridge[i] * (i == j)}D"
        for i in range(num_dims)
        for j in range(num_dims)
    )
    pivot = f"state.cells[k * {num_dims + 1}]"
    row = f"int(at div {num_dims})"
    column = f"at % {num_dims}"
    inverse_sql = f"""
        aggregate(sequence(0, {num_dims - 1}), named_struct('cells', {covariance}, 'log_det', 0D), (state, k) ->
            named_struct(
                'cells', transform(state.cells, (cell, at) -> CASE
                    WHEN {row} = k AND {column} = k THEN 1 / cell
                    WHEN {row} = k THEN cell / {pivot}
                    WHEN {column} = k THEN -cell / {pivot}
                    ELSE cell - state.cells[{row} * {num_dims} + k] * state.cells[k * {num_dims} + {column}] / {pivot}
                END),
                'log_det', state.log_det + ln({pivot})))"""
    return moments.withColumn("inverted", expr(inverse_sql)).select(
        *moments.drop(*_moment_expressions(num_dims)).columns,
        expr(_array_sql(f"sum_{i} / n" for i in range(num_dims))).alias("center"),
        col("inverted.cells").alias("precision"),
        "inverted.log_det",
    )


def _array_sql(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"
