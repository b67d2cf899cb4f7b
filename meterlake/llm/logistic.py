"""Logistic regression for small models fitted on a bounded sample of labelled rows."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, lit, zip_with


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    bias: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    def logit_column(self, features: Column) -> Column:
        """Return a Spark expression that computes the logits for an array column of features."""
        weights = expr(
            f"array({', '.join(f'{weight!r}D' for weight in self.weights.tolist())})"
        )
        products = zip_with(features, weights, lambda value, weight: value * weight)
        return aggregate(products, lit(self.bias), lambda acc, product: acc + product)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray | None = None,
    penalty: float = 1.0,
) -> LinearModel:
    """Fit a logistic regression with an L2 ``penalty`` using Newton's method.

    Empty input gives a logit of 0, and single-class input gives a finite logit.
    """
    sample_weights = np.ones(len(labels)) if sample_weights is None else sample_weights
    design = np.column_stack([features, np.ones(len(labels))])
    ridge = np.append(np.full(features.shape[1], penalty), 0.01)

    def loss(params: np.ndarray) -> float:
        logits = design @ params
        return (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + ridge @ params**2 / 2
        )

    coefs = np.zeros(design.shape[1])
    for _ in range(100):
        probs = sigmoid(design @ coefs)
        gradient = design.T @ (sample_weights * (probs - labels)) + ridge * coefs
        hessian = (
            design.T * (sample_weights * probs * (1 - probs))
        ) @ design + np.diag(ridge)
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(coefs)
        if gradient @ step < 1e-8:
            return LinearModel(coefs[:-1], float(coefs[-1]))
        while loss(coefs - step) > current_loss:
            step /= 2
        coefs -= step
    raise ArithmeticError("The logistic regression did not converge")
