"""Minimum covariance determinant (MCD) estimation for any number of groups, using only the DataFrame API.

A group's estimate is the mean and covariance of the fixed-size subset of its vectors with the smallest
covariance determinant. It is approximated with concentration steps (Rousseeuw and Van Driessen, 1999):
each step refits on the vectors nearest to the current fit and never increases the determinant. Diagonal
regularization (Boudt et al., 2020) keeps the covariance invertible when a feature is mostly constant.

Vectors are columns ``x0, x1, ...``. A fit is a row with ``mean_i`` and the Cholesky factor ``low_i_j``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, least, lit, log1p, row_number

from loadstone.llm.frames import keeps_only_result, skew_aware_join, materialize

# Vectors are aggregated into log-scale bins of squared distance, this many per factor of e. This reduces
# a group of any size to a few hundred rows before it is shuffled or sorted.
_NUM_DISTANCE_BINS = 64
_GROUPS_PER_FILE = 50_000


@keeps_only_result
def fit_groups(
    vectors: DataFrame,
    floors: Sequence[float],
    support: float = 0.75,
    max_steps: int = 20,
    tolerance: float = 0.01,
) -> DataFrame:
    """Compute one MCD fit per ``group`` from all of its vectors.

    ``floors`` are standard deviations whose squares are added to the covariance diagonal. Two initial fits,
    the classical estimate and a diagonal one centered on the medians, are refined together until no log
    determinant decreases by more than ``tolerance``. The fit with the smaller determinant is returned.
    The distance bin at the ``support`` cutoff is weighted proportionally, so no tie-breaking is needed.
    """
    if not 0.5 <= support < 1 or min(floors) <= 0 or max_steps < 1:
        raise ValueError(
            "support must lie in [0.5, 1); floors and max_steps must be positive"
        )
    initial_fits = materialize(_compute_initial_fits(vectors, floors))
    num_partitions = 1 + initial_fits.count() // _GROUPS_PER_FILE
    fits = initial_fits
    for _ in range(max_steps):
        fits = materialize(
            _run_concentration_step(vectors, fits, floors, support).repartition(
                num_partitions
            )
        )
        if fits.filter(col("earlier_log_det") - col("log_det") > tolerance).isEmpty():
            break
    rank = row_number().over(
        Window.partitionBy("group").orderBy(F.round("log_det", 9), "start")
    )
    best_fits = fits.withColumn("place", rank).filter("place = 1")
    return best_fits.drop("place", "start", "earlier_log_det").repartition(
        num_partitions
    )


def squared_mahalanobis_distance(num_features: int) -> Column:
    """Return the squared Mahalanobis distance between a row's vector and the fit in the same row."""
    whitened: list[str] = []
    for i in range(num_features):
        solved_terms = "".join(
            f" - low_{i}_{j} * {component}" for j, component in enumerate(whitened)
        )
        whitened.append(f"((x{i} - mean_{i}{solved_terms}) / low_{i}_{i})")
    return expr(" + ".join(f"pow({value}, 2)" for value in whitened))


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    return sum(
        math.exp((shape + n) * math.log(x) - x - math.lgamma(shape + n + 1))
        for n in range(400)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 300.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _moment_expressions(num_features: int) -> dict[str, str]:
    """Return the SQL expressions whose sums determine the mean and covariance, keyed by output column."""
    first_moments = {f"sum_{i}": f"x{i}" for i in range(num_features)}
    return (
        {"n": "1D"}
        | first_moments
        | {
            f"sum_{i}_{j}": f"x{i} * x{j}"
            for i, j in _lower_triangle_indices(num_features)
        }
    )


def _lower_triangle_indices(size: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(size) for j in range(i + 1)]


def _fit_columns(num_features: int) -> list[str]:
    return [f"mean_{i}" for i in range(num_features)] + [
        f"low_{i}_{j}" for i, j in _lower_triangle_indices(num_features)
    ]


def _moment_aggregates(num_features: int) -> list[Column]:
    return [
        expr(f"sum({product}) AS {name}")
        for name, product in _moment_expressions(num_features).items()
    ]


def _with_mean_and_cholesky(
    moments: DataFrame, floors: Sequence[float], scale: float
) -> DataFrame:
    """Add the means and the Cholesky factor of the scaled covariance, regularized by ``floors``."""
    num_features = len(floors)

    def build_residual_sql(i: int, j: int) -> str:
        solved_terms = "".join(f" - low_{i}_{k} * low_{j}_{k}" for k in range(j))
        return f"({scale}D * (sum_{i}_{j} / n - mean_{i} * mean_{j}){solved_terms})"

    fits = moments.selectExpr(
        "*", *(f"sum_{i} / n AS mean_{i}" for i in range(num_features))
    )
    for j, floor in enumerate(floors):
        pivot = f"sqrt({build_residual_sql(j, j)} + {floor**2}D)"
        below_diagonal = (
            f"{build_residual_sql(i, j)} / {pivot} AS low_{i}_{j}"
            for i in range(j + 1, num_features)
        )
        fits = fits.selectExpr("*", f"{pivot} AS low_{j}_{j}", *below_diagonal)
    return fits


def _compute_initial_fits(vectors: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Compute two initial fits per group. Medians use quantized values to bound the aggregation state."""
    num_features = len(floors)
    medians = [
        expr(f"median(rint(x{i} / {f / 8}D)) * {f / 8}D AS median_{i}")
        for i, f in enumerate(floors)
    ]
    group_stats = _with_mean_and_cholesky(
        vectors.groupBy("group").agg(*_moment_aggregates(num_features), *medians),
        floors,
        1.0,
    )
    median_fit = [f"median_{i}" for i in range(num_features)] + [
        f"{floors[i] * (i == j)}D" for i, j in _lower_triangle_indices(num_features)
    ]
    column_names = ", ".join(_fit_columns(num_features))
    stack_expr = f"stack(2, 0, {column_names}, 1, {', '.join(median_fit)}) AS (start, {column_names})"
    return group_stats.selectExpr("`group`", stack_expr, "double('inf') AS log_det")


def _run_concentration_step(
    vectors: DataFrame, fits: DataFrame, floors: Sequence[float], support: float
) -> DataFrame:
    """Run one concentration step (C-step) for every fit in a single pass over the vectors."""
    num_features = len(floors)
    keys = ["group", "start", "earlier_log_det"]
    prev_fits = fits.drop("earlier_log_det").withColumnRenamed(
        "log_det", "earlier_log_det"
    )
    joined = skew_aware_join(vectors, prev_fits, ["group"])
    distance_bin = F.floor(
        _NUM_DISTANCE_BINS * log1p(squared_mahalanobis_distance(num_features))
    ).alias("ring")
    bins = joined.groupBy(*keys, distance_bin).agg(*_moment_aggregates(num_features))
    fit_window = Window.partitionBy("group", "start")
    remaining_support = (
        ceil(support * F.sum("n").over(fit_window))
        - F.sum("n").over(fit_window.orderBy("ring"))
        + col("n")
    )
    support_bins = bins.withColumn(
        "weight", least(remaining_support / col("n"), lit(1.0))
    ).filter("weight > 0")
    moments = support_bins.groupBy(*keys).agg(
        *(
            expr(f"sum(weight * {name}) AS {name}")
            for name in _moment_expressions(num_features)
        )
    )
    # Trimming underestimates the covariance of normally distributed data, so apply a consistency correction.
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, num_features), num_features + 2
    )
    log_det = expr(
        " + ".join(f"2 * ln(low_{i}_{i})" for i in range(num_features))
    ).alias("log_det")
    return _with_mean_and_cholesky(moments, floors, consistency_factor).select(
        *keys, *_fit_columns(num_features), log_det
    )
