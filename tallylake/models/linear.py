"""Per-tenant linear and logistic regression, fitted for all tenants in shared passes over the data.

Each task pre-aggregates gradients and Hessians, so it emits only a small matrix per tenant. The weights are
regularised towards a prior, which keeps the model stable for tenants with few examples or a single label value.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tallylake.session import MAX_TENANTS, collect_at_most, portable
from tallylake.sources.tables import create_local_df

# Fits normally converge in fewer than ten steps. Reaching this limit without converging raises an error.
_MAX_NEWTON_STEPS = 100
# A tenant has converged when a step's expected log-likelihood gain per example falls below this value.
_CONVERGENCE_TOLERANCE = 1e-3
# Round weights to this precision so that results do not depend on task completion order.
_DECIMALS = 6


@dataclass(frozen=True)
class Feature:
    """A non-null feature expression and its prior weight."""

    value: Column
    prior: float = 0.0


@dataclass(frozen=True)
class TenantModels:
    """The fitted weights of each tenant. Tenants without training examples fall back to the priors."""

    features: Mapping[str, Feature]
    weights: Mapping[str, np.ndarray]
    logistic: bool

    def predict(self, rows: DataFrame, name: str) -> DataFrame:
        """Score each row with its tenant's model and add the prediction as the column ``name``."""
        weight_rows = [
            {"tenant_id": tenant, "weights": weights.tolist()}
            for tenant, weights in self.weights.items()
        ]
        tenant_weights = create_local_df(
            rows.sparkSession, weight_rows, "tenant_id string, weights array<double>"
        )
        score = sum(
            feature.value * F.coalesce(F.col("weights")[index], F.lit(feature.prior))
            for index, feature in enumerate(self.features.values())
        )
        prediction = 1 / (1 + F.exp(-score)) if self.logistic else score
        return (
            rows.join(F.broadcast(tenant_weights), "tenant_id", "left")
            .withColumn(name, prediction)
            .drop("weights")
        )


def fit_per_tenant(
    examples: DataFrame,
    features: Mapping[str, Feature],
    label: Column,
    logistic: bool = False,
    ridge: float = 1.0,
) -> TenantModels:
    """Fit using Newton's method, which needs one pass for least squares and a few for logistic regression.

    Convergence is checked per tenant, so one tenant's data cannot affect another's weights.
    """
    prior = np.array([feature.prior for feature in features.values()], dtype=float)
    feature_columns = [
        feature.value.cast("double").alias(name) for name, feature in features.items()
    ]
    table = examples.select(
        "tenant_id", label.cast("double").alias("label"), *feature_columns
    )
    weights: dict[str, np.ndarray] = {}
    for _ in range(_MAX_NEWTON_STEPS):
        unconverged = []
        for tenant, sums in _aggregate_derivatives(
            table, weights, prior, logistic
        ).items():
            current = weights.get(tenant, prior)
            gradient = sums[1 : len(prior) + 1] - ridge * (current - prior)
            hessian = sums[len(prior) + 1 :].reshape(len(prior), -1) + ridge * np.eye(
                len(prior)
            )
            step = np.linalg.solve(hessian, gradient)
            gain = gradient @ step / 2 / sums[0]
            # Damp the logistic update, as a full Newton step can overshoot far from the optimum.
            weights[tenant] = np.round(
                current + step / (max(1.0, 2 * np.sqrt(gain)) if logistic else 1),
                _DECIMALS,
            )
            if logistic and gain > _CONVERGENCE_TOLERANCE:
                unconverged.append(tenant)
        if not unconverged:
            return TenantModels(features, weights, logistic)
        table = table.where(F.col("tenant_id").isin(unconverged))
    raise ArithmeticError(
        f"The models of {', '.join(unconverged)} did not converge in {_MAX_NEWTON_STEPS} steps"
    )


def _aggregate_derivatives(
    table: DataFrame, weights: dict[str, np.ndarray], prior: np.ndarray, logistic: bool
) -> dict[str, np.ndarray]:
    """Return one vector per tenant: the example count, then the gradient, then the flattened Hessian."""
    partial_sums = table.mapInPandas(
        partial(
            _sum_partition_derivatives,
            weights=dict(weights),
            prior=prior,
            logistic=logistic,
        ),
        "tenant_id string, cell int, value double",
    )
    cell_totals = partial_sums.groupBy("tenant_id", "cell").agg(
        F.sum("value").alias("value")
    )
    vectors = cell_totals.groupBy("tenant_id").agg(
        F.sort_array(F.collect_list(F.struct("cell", "value")))["value"]
    )
    return {
        tenant: np.array(sums)
        for tenant, sums in collect_at_most(vectors, MAX_TENANTS, "tenants")
    }


@portable
def _sum_partition_derivatives(
    batches: Iterator[pd.DataFrame],
    weights: dict[str, np.ndarray],
    prior: np.ndarray,
    logistic: bool,
) -> Iterator[pd.DataFrame]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for tenant, group in batch.groupby("tenant_id"):
            inputs = group.iloc[:, 2:].to_numpy()
            labels = group["label"].to_numpy()
            fitted = inputs @ weights.get(tenant, prior)
            variance = 1.0
            if logistic:
                fitted = (1 + np.tanh(fitted / 2)) / 2
                variance = fitted * (1 - fitted)
            cells = np.concatenate(
                [
                    [len(group)],
                    inputs.T @ (labels - fitted),
                    ((inputs.T * variance) @ inputs).ravel(),
                ]
            )
            sums[tenant] = sums.get(tenant, 0) + cells
    for tenant, cells in sums.items():
        yield pd.DataFrame(
            {
                "tenant_id": tenant,
                "cell": np.arange(len(cells), dtype="int32"),
                "value": cells,
            }
        )
