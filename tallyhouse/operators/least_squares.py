"""Fixed-effects least-squares regression, with one intercept per group for any number of groups."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Features are treated as collinear if their correlation matrix has an eigenvalue at or below this threshold.
SINGULARITY_THRESHOLD = 1e-11


@dataclass(frozen=True)
class RegressionResult:
    """Coefficients by feature (all ``None`` if the solution isn't unique) and the number of rows used."""

    coefficients: dict[str, float | None]
    row_count: int


def fit_fixed_effects(
    df: DataFrame, target: str, features: Sequence[str], group_cols: Sequence[str]
) -> RegressionResult:
    """Regress ``target`` on ``features``. All columns must be non-null doubles, and each group must be small.

    Demeaning within groups absorbs the intercepts. Spark then sums the cross products, and only the resulting small
    system of normal equations is solved on the driver.
    """
    columns = [*features, target]
    window = Window.partitionBy(*group_cols)
    # Subtract the group minimum first, so that a column that is constant within groups becomes exactly zero.
    shifted = df.select(
        *group_cols,
        *((F.col(name) - F.min(name).over(window)).alias(name) for name in columns),
    )
    demeaned = shifted.select(
        *((F.col(name) - F.avg(name).over(window)).alias(name) for name in columns)
    )
    cross_products = [
        F.expr(f"coalesce(sum({a} * {b}), 0)")
        for a, b in combinations_with_replacement(columns, 2)
    ]
    row_count, *sums = demeaned.agg(F.count("*"), *cross_products).first()

    upper = np.zeros((len(columns), len(columns)))
    upper[np.triu_indices(len(columns))] = sums
    moments = upper + np.triu(upper, 1).T
    return RegressionResult(
        dict(
            zip(features, _solve_normal_equations(moments[:-1, :-1], moments[:-1, -1]))
        ),
        row_count,
    )


def _solve_normal_equations(
    gram: np.ndarray, target_moments: np.ndarray
) -> list[float | None]:
    scale = np.sqrt(np.diag(gram))
    if scale.all():
        correlations = gram / np.outer(scale, scale)
        if np.linalg.eigvalsh(correlations)[0] > SINGULARITY_THRESHOLD:
            return (
                np.linalg.solve(correlations, target_moments / scale) / scale
            ).tolist()
    return [None] * len(scale)
