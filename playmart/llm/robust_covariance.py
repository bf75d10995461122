"""Minimum covariance determinant (MCD) estimation for many cohorts at once, without sampling.

The MCD estimate is the mean and covariance of the fixed-size subset with the smallest covariance determinant,
which makes it robust to outliers. It is fitted with concentration steps (Rousseeuw and Van Driessen, 1999):
select the rows closest to the current estimate and refit, until the determinant stops decreasing. A variance
floor on each axis keeps the matrix nonsingular when most rows share a value (Boudt et al., 2020).

Each step is one aggregation. Rows are bucketed into narrow distance bins (shells), and only a bounded number of
shell aggregates are combined per cohort. Sums are exact, so results are independent of partitioning.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, log2, posexplode

from playmart.llm.tasks import Columns, with_computed_columns
from playmart.operators.joins import HotKeys, skew_join
from playmart.operators.keyed import union_all
from playmart.scratch import materialize

# A cohort has converged once a step reduces its log-determinant by less than this.
TOLERANCE = 0.01

SHELLS_PER_DOUBLING = 32

# Fixed-point resolution: coordinates are quantized to multiples of this before summing.
_UNIT = 1e-3


def _chi_squared_cdf(x: float, dof: int) -> float:
    """Evaluate the chi-squared CDF using its power series."""
    half_x, shape = x / 2, dof / 2
    return sum(
        math.exp((shape + n) * math.log(half_x) - half_x - math.lgamma(shape + n + 1))
        for n in range(400)
    )


def consistency_factor(support: float, n_dims: int) -> float:
    """Return the ratio of a normal distribution's variance to that of its central ``support`` fraction."""
    low, high = 0.0, 10.0 * n_dims + 50
    for _ in range(50):
        cutoff = (low + high) / 2
        low, high = (
            (cutoff, high)
            if _chi_squared_cdf(cutoff, n_dims) < support
            else (low, cutoff)
        )
    return support / _chi_squared_cdf(cutoff, n_dims + 2)


def _lower_triangle(n_dims: int) -> list[tuple[int, int]]:
    return [(row, column) for row in range(n_dims) for column in range(row + 1)]


def squared_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector`` under a model's ``center`` and ``whitening``."""
    weights = {
        position: f"whitening[{i}]"
        for i, position in enumerate(_lower_triangle(n_dims))
    }
    whitened = (
        " + ".join(
            f"{weights[row, column]} * (vector[{column}] - center[{column}])"
            for column in range(row + 1)
        )
        for row in range(n_dims)
    )
    return expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in whitened))


def _estimate_from_moments(
    moments: pa.Array, floors: Sequence[float], inflation: float
) -> Columns:
    """Compute each cohort's center, whitening matrix and log-determinant from its count, sums and sums of products."""
    n_dims = len(floors)
    sums = moments.flatten().to_numpy().reshape(len(moments), -1)
    center = sums[:, 1 : n_dims + 1] / sums[:, :1] * _UNIT
    rows, columns = np.tril_indices(n_dims)
    products = np.empty((len(sums), n_dims, n_dims))
    products[:, rows, columns] = products[:, columns, rows] = (
        sums[:, n_dims + 1 :] / sums[:, :1] * _UNIT**2
    )
    covariance = inflation * (
        products - center[:, :, None] * center[:, None, :]
    ) + np.diag(np.square(floors))
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))[:, rows, columns]
    return center.tolist(), whitening.tolist(), np.linalg.slogdet(covariance)[1]


def _cumulative_fraction(partition_cols: Sequence[str], order_col: str) -> Column:
    """Return the fraction of the window partition's rows that precede the current group of ``n`` rows."""
    window = Window.partitionBy(*partition_cols)
    return (F.sum("n").over(window.orderBy(order_col)) - col("n")) / F.sum("n").over(
        window
    )


def _init_from_quartiles(df: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Initialize each cohort's center from its medians and its scales from its interquartile ranges."""
    values_df = df.select("cohort", posexplode("vector").alias("axis", "value"))
    counts_df = values_df.groupBy(
        "cohort", "axis", F.round("value", 2).alias("value")
    ).agg(count("*").alias("n"))
    ranked_df = counts_df.withColumn(
        "before", _cumulative_fraction(["cohort", "axis"], "value")
    )

    def quantile_sql(axis: int, fraction: float) -> str:
        return f"max(value) FILTER (WHERE axis = {axis} AND before <= {fraction})"

    # The interquartile range of a normal distribution is 1.349 standard deviations.
    scales = [
        f"hypot(({quantile_sql(axis, 0.75)} - {quantile_sql(axis, 0.25)}) / 1.349, {floor})"
        for axis, floor in enumerate(floors)
    ]
    whitening = (
        f"1 / {scales[row]}" if row == column else "0D"
        for row, column in _lower_triangle(len(floors))
    )
    return ranked_df.groupBy("cohort").agg(
        array(*(expr(quantile_sql(axis, 0.5)) for axis in range(len(floors)))).alias(
            "center"
        ),
        array(*map(expr, whitening)).alias("whitening"),
        lit(math.inf).alias("log_determinant"),
    )


def _concentration_step(
    joined_df: DataFrame, floors: Sequence[float], support: float
) -> DataFrame:
    """Refit each cohort on the closest distance bins that cover the ``support`` fraction of its rows."""
    n_dims = len(floors)
    shell = F.floor(log2(1 + squared_distance(n_dims)) * SHELLS_PER_DOUBLING)
    quantized_cols = (
        expr(f"bigint(rint(vector[{axis}] / {_UNIT})) AS x{axis}")
        for axis in range(n_dims)
    )
    terms = [f"x{axis}" for axis in range(n_dims)] + [
        f"x{i} * x{j}" for i, j in _lower_triangle(n_dims)
    ]
    bins_df = (
        joined_df.select(
            "cohort",
            col("log_determinant").alias("previous"),
            shell.alias("shell"),
            *quantized_cols,
        )
        .groupBy("cohort", "previous", "shell")
        .agg(
            count("*").alias("n"),
            *(expr(f"sum({term}) AS m{i}") for i, term in enumerate(terms)),
        )
    )
    inner_df = bins_df.withColumn(
        "before", _cumulative_fraction(["cohort"], "shell")
    ).filter(col("before") < support)
    totals = (
        F.sum(col(name).cast("decimal(28)")).cast("double")
        for name in bins_df.columns[3:]
    )
    moments_df = inner_df.groupBy("cohort", "previous").agg(
        array(*totals).alias("moments")
    )
    estimate = partial(
        _estimate_from_moments,
        floors=floors,
        inflation=consistency_factor(support, n_dims),
    )
    output_ddl = "center array<double>, whitening array<double>, log_determinant double"
    return with_computed_columns(
        moments_df, [col("moments")], estimate, output_ddl
    ).drop("moments")


def fit_cohorts(df: DataFrame, floors: Sequence[float], support: float) -> DataFrame:
    """Fit one model per ``cohort`` on the ``vector`` column, whose coordinates must have single-digit magnitude.

    ``floors`` are per-axis standard deviations added for regularization, and ``support`` is the fraction of rows
    each model is fitted on. A model consists of a ``center`` and the lower triangle of a ``whitening`` matrix.
    """
    hot_keys = HotKeys.count(df, ["cohort"])

    def run_step(models_df: DataFrame, fraction: float) -> DataFrame:
        joined_df = skew_join(
            df, models_df.drop("previous"), ["cohort"], counted_on=hot_keys
        )
        return materialize(_concentration_step(joined_df, floors, fraction), "models")

    # Quartiles ignore correlations. Fit a smaller subset first, or a nearby cluster could be permanently absorbed.
    initial_df = run_step(
        materialize(_init_from_quartiles(df, floors), "models"), support / 2
    )
    active_df = initial_df.withColumn("log_determinant", lit(math.inf))
    converged_dfs = []
    while not converged_dfs or not active_df.isEmpty():
        models_df = run_step(active_df, support)
        has_improved = col("log_determinant") < col("previous") - TOLERANCE
        active_df = models_df.filter(has_improved)
        converged_dfs.append(
            models_df.filter(~has_improved).select("cohort", "center", "whitening")
        )
    return union_all(converged_dfs)
