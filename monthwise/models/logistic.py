"""Logistic regression models, fitted with a distributed Newton's method and stored as a plain table for scoring.

MLlib's solver needs dozens of passes and a cached copy of the data for each model, and its result depends
on how the data is partitioned. With at most a few hundred features, Newton's method converges to the optimum
in about ten passes, and each pass is shared by all models.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from monthwise.functions.columns import quoted
from monthwise.functions.matrices import not_null_mask, to_matrix
from monthwise.operators.batches import map_vectors
from monthwise.operators.moments import sum_batch_stats
from monthwise.session import collect_bounded, create_small_dataframe

MAX_MODELS = 100
_MAX_PASSES = 100
# Fitting stops once a step's predicted loss reduction falls below this value.
_CONVERGENCE_TOLERANCE = 1e-12
_MODEL_SCHEMA = "model string, train_rows bigint, features array<string>, weights array<double>, intercept double"


class _OptimizerState:
    """Newton optimizer state for one model. The last element of ``weights`` is the intercept."""

    def __init__(self, size: int, penalty: float, standardize: bool) -> None:
        self.weights = np.zeros(size)
        self.rows = 0
        self.is_done = False
        self._ridge = np.append(np.full(size - 1, penalty), 0)
        self._standardize = standardize
        self._loss = np.inf
        self._step = None

    def advance(self, stats: np.ndarray) -> None:
        """Take one optimization step, given the output of ``_compute_loss_stats`` at the current weights."""
        (self.rows, num_positives, loss), gradient, hessian = np.split(
            stats, [3, 3 + len(self.weights)]
        )
        if num_positives in (0, self.rows):
            self.weights[-1] = np.inf if num_positives else -np.inf
            self.is_done = True
            return

        hessian = hessian.reshape(len(self.weights), -1) / self.rows
        if self._standardize and self._step is None:
            # At zero weights, the Hessian is a quarter of the features' second-moment matrix.
            variances = (
                (4 * np.diag(hessian) - np.square(4 * hessian[-1]))
                * self.rows
                / (self.rows - 1)
            )
            self._ridge *= np.where(variances > 1e-9, variances, 1)

        loss = loss / self.rows + self._ridge @ np.square(self.weights)
        if loss > self._loss + _CONVERGENCE_TOLERANCE:
            # The previous step overshot, so backtrack by half.
            self._step /= 2
            self.weights += self._step
            return
        self._loss = loss
        gradient = gradient / self.rows + 2 * self._ridge * self.weights
        self._step = np.linalg.solve(hessian + 2 * np.diag(self._ridge), gradient)
        self.weights -= self._step
        self.is_done = gradient @ self._step < _CONVERGENCE_TOLERANCE


def fit_models(
    examples: DataFrame,
    labels: Sequence[str],
    features: Sequence[str],
    penalty: float,
    standardize: bool = True,
) -> DataFrame:
    """Fit one model per 0/1 column in ``labels``, using the ``features`` array of rows where that label is not null.

    Each model minimizes the mean log loss plus ``penalty`` times the sum of squared weights. With ``standardize``,
    the penalty is applied as if the features had unit variance. A single-class label gets an infinite intercept,
    so its model always predicts that class, and a label with no rows predicts 0. ``examples`` is scanned on
    every pass, so it should be materialized.
    """
    states = {
        label: _OptimizerState(len(features) + 1, penalty, standardize)
        for label in labels
    }
    for _ in range(_MAX_PASSES):
        active_weights = {
            label: state.weights for label, state in states.items() if not state.is_done
        }
        if not active_weights:
            break
        for label, stats in _compute_loss_stats(
            examples, active_weights, len(features)
        ).items():
            states[label].advance(stats)
    else:
        raise RuntimeError(
            f"The models {list(active_weights)} did not converge; raise the penalty"
        )
    models = [
        {
            "model": label,
            "train_rows": int(state.rows),
            "features": list(features),
            "weights": state.weights[:-1],
            "intercept": state.weights[-1],
        }
        for label, state in states.items()
    ]
    return create_small_dataframe(examples.sparkSession, models, _MODEL_SCHEMA)


def score_rows(df: DataFrame, models: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the ``features`` array with one probability column per model, named after the model.

    ``features`` names the array's elements. Raises ``ValueError`` if a model was fitted on different features.
    """
    model_table = collect_bounded(models, MAX_MODELS, "models").sort_by("model")
    if any(
        model_features != list(features)
        for model_features in model_table["features"].to_pylist()
    ):
        raise ValueError(
            "The rows' features are not those that the models were fitted on"
        )
    weights = to_matrix(model_table["weights"], len(features))
    intercepts = model_table["intercept"].to_numpy()

    def predict_proba(vectors: np.ndarray) -> list[np.ndarray]:
        return list(_sigmoid(vectors @ weights.T + intercepts).T)

    fields = ", ".join(
        f"{quoted(name)} double" for name in model_table["model"].to_pylist()
    )
    return map_vectors(df, "features", len(features), predict_proba, fields)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _compute_loss_stats(
    examples: DataFrame, weights: Mapping[str, np.ndarray], dim: int
) -> dict[str, np.ndarray]:
    """Compute each model's row count, positive count, and summed loss, gradient and Hessian in one pass.

    Each model's statistics are concatenated into one flat array, in that order.
    """

    def compute_batch_stats(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
        design_matrix = np.column_stack(
            [to_matrix(batch["features"], dim), np.ones(len(batch))]
        )
        for label, model_weights in weights.items():
            inputs = design_matrix[not_null_mask(batch[label])]
            targets = batch[label].drop_null().to_numpy()
            logits = inputs @ model_weights
            probabilities = _sigmoid(logits)
            loss = np.logaddexp(0, logits).sum() - logits @ targets
            gradient = (probabilities - targets) @ inputs
            hessian = (inputs.T * (probabilities * (1 - probabilities))) @ inputs
            yield label, np.concatenate(
                [len(inputs), targets.sum(), loss, gradient, hessian], axis=None
            )

    stats_size = 3 + (dim + 1) + (dim + 1) ** 2
    stats = sum_batch_stats(
        examples.select("features", *map(quoted, weights)),
        compute_batch_stats,
        dim,
        stats_size,
    )
    return {label: stats.get(label, np.zeros(stats_size)) for label in weights}
