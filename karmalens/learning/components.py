"""Principal component analysis (PCA) of the scaled features."""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from karmalens.functions.numbers import weighted_sum
from karmalens.learning.scaling import SCALED_COLUMNS

log = logging.getLogger(__name__)

# When choosing a component's sign, weight magnitudes equal to this many decimals count as tied.
_TIE_DECIMALS = 12


@dataclass(frozen=True)
class Component:
    """A unit vector in the scaled feature space and its explained variance ratio."""

    weights: tuple[float, ...]
    variance_share: float


def compute_principal_components(
    scaled_df: DataFrame, num_components: int = 2
) -> list[Component]:
    """Return the top covariance eigenvectors, signed so the largest-magnitude weight is positive."""
    cov_exprs = (
        f"coalesce(covar_pop({a}, {b}), 0)"
        for a in SCALED_COLUMNS
        for b in SCALED_COLUMNS
    )
    covariance = np.reshape(
        list(scaled_df.selectExpr(*cov_exprs).collect()[0]), (len(SCALED_COLUMNS), -1)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    components = []
    for index in np.argsort(-eigenvalues, kind="stable")[:num_components]:
        weights = eigenvectors[:, index]
        weights = weights * np.sign(
            weights[np.abs(weights).round(_TIE_DECIMALS).argmax()]
        )
        variance_ratio = float(eigenvalues[index] / (eigenvalues.sum() or 1))
        components.append(Component(tuple(weights.tolist()), variance_ratio))
        log.info(
            "component %d holds %.1f%% of the variance, with weights %s",
            len(components),
            100 * variance_ratio,
            dict(zip(SCALED_COLUMNS, weights.round(4).tolist())),
        )
    return components


def project(scaled_df: DataFrame, components: list[Component]) -> DataFrame:
    """Return ``user_id`` and the user's projection onto each component."""
    projections = (
        weighted_sum(map(col, SCALED_COLUMNS), component.weights).alias(
            f"component_{i}"
        )
        for i, component in enumerate(components, start=1)
    )
    return scaled_df.select("user_id", *projections)
