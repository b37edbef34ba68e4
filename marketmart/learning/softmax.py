"""Multinomial logistic regression over binary hashed word features, for hyperparameter tuning.

The objective matches MLlib's `LogisticRegression(standardization=False)`. MLlib scales its steps
by feature variance alone, which makes the penalty on rare features very steep. It therefore needs
more passes as the dataset grows, and each pass returns a full gradient. This solver preconditions
by variance plus penalty, so the number of steps does not depend on how rare a feature is.

Each example has a zero-based `label` and its distinct feature indices in `slots`. The weight matrix
has one column per label and one row per feature, followed by a row of intercepts.
"""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, explode

from marketmart.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate second derivative of the per-example loss.
_CURVATURE = 0.2
_LBFGS_HISTORY_SIZE = 10
# Fraction of the loss decrease predicted by the gradient that a step must achieve.
_ARMIJO_CONSTANT = 1e-4


def fit_weights(
    examples: DataFrame,
    n_features: int,
    n_labels: int,
    reg_param: float,
    *,
    tolerance: float,
    most_passes: int,
) -> np.ndarray:
    """Fit weights with L-BFGS, minimising mean log loss plus an L2 penalty scaled by `reg_param`.

    `examples` must be non-empty and is scanned on every pass, so materialize it first. Training
    stops when the preconditioned gradient norm is at most `tolerance`.
    """
    active_features = examples.select(
        explode(array_append("slots", n_features)).alias("slot")
    )
    counts = _to_dense_matrix(active_features.groupBy("slot").count(), n_features + 1)
    n_examples = counts[-1, 0]
    feature_means = counts[:-1] / counts[-1]

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = (
            total / n_examples for total in _loss_and_gradient(examples, weights)
        )
        gradient[:-1] += reg_param * weights[:-1]
        return loss + reg_param / 2 * np.sum(weights[:-1] ** 2), gradient

    def precondition(gradient: np.ndarray) -> np.ndarray:
        """Approximate the Newton step by assuming that features are independent."""
        centred = gradient[:-1] - feature_means * gradient[-1]
        step = centred / (_CURVATURE * feature_means * (1 - feature_means) + reg_param)
        return np.vstack(
            [step, gradient[-1] / _CURVATURE - np.sum(feature_means * step, axis=0)]
        )

    weights, history = np.zeros((n_features + 1, n_labels)), deque(
        maxlen=_LBFGS_HISTORY_SIZE
    )
    (loss, gradient), step_size = objective(weights), 1.0
    for _ in range(most_passes):
        if np.sum(gradient * precondition(gradient)) <= tolerance**2:
            break
        step = -step_size * _two_loop_recursion(gradient, history, precondition)
        new_loss, new_gradient = objective(weights + step)
        if new_loss > loss + _ARMIJO_CONSTANT * np.sum(gradient * step):
            step_size /= 2
            continue
        history.append((step, new_gradient - gradient))
        weights, loss, gradient, step_size = weights + step, new_loss, new_gradient, 1.0
    return weights


def count_correct(examples: DataFrame, weights: np.ndarray) -> int:
    """Count the examples whose predicted label matches their true label."""

    def count_per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            is_correct = (
                _compute_logits(batch, weights).argmax(axis=1)
                == batch["label"].to_numpy()
            )
            yield pa.record_batch({"hits": [is_correct.sum()]})

    batch_counts = _with_intercept(examples, weights).mapInArrow(
        count_per_batch, "hits long"
    )
    return batch_counts.agg(F.sum("hits")).first()[0] or 0


def _loss_and_gradient(
    examples: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the total log loss and its gradient. The loss is aggregated as an extra last row."""
    label_cols = [f"label_{label}" for label in range(weights.shape[1])]

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(label_cols), len(weights) + 1))
        for batch in filter(len, batches):
            logits = _compute_logits(batch, weights)
            true_label_index = np.arange(len(batch)), batch["label"].to_numpy()
            log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
            sums[0, -1] -= log_probs[true_label_index].sum()
            errors = np.exp(log_probs)
            errors[true_label_index] -= 1
            indices = batch["slots"].flatten().to_numpy()
            lengths = batch["slots"].value_lengths().to_numpy()
            for total, error in zip(sums, errors.T):
                total += np.bincount(indices, np.repeat(error, lengths), len(total))
        nonzero = np.flatnonzero(sums.any(axis=0)).astype(np.int32)
        yield pa.record_batch(
            [nonzero, *(total[nonzero] for total in sums)], ["slot", *label_cols]
        )

    schema = ", ".join(["slot int", *(f"{name} double" for name in label_cols)])
    partial_sums = _with_intercept(examples, weights).mapInArrow(
        aggregate_partition, schema
    )
    sums = _to_dense_matrix(
        partial_sums.groupBy("slot").sum(*label_cols), len(weights) + 1
    )
    return sums[-1, 0], sums[:-1]


def _with_intercept(examples: DataFrame, weights: np.ndarray) -> DataFrame:
    indices = array_append("slots", len(weights) - 1)
    return examples.select(col("label").cast("int"), indices.alias("slots"))


def _compute_logits(batch: pa.RecordBatch, weights: np.ndarray) -> np.ndarray:
    indices = batch["slots"].flatten().to_numpy()
    lengths = batch["slots"].value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    return np.column_stack(
        [np.add.reduceat(column[indices], starts) for column in weights.T]
    )


def _to_dense_matrix(df: DataFrame, n_rows: int) -> np.ndarray:
    """Collect rows of a unique index and its values into a matrix, zero-filling missing indices."""
    indices, *values = (column.to_numpy() for column in df.toArrow().columns)
    matrix = np.zeros((n_rows, len(values)))
    matrix[indices] = np.column_stack(values)
    return matrix


def _two_loop_recursion(
    gradient: np.ndarray,
    history: Sequence[tuple[np.ndarray, np.ndarray]],
    precondition: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion (Nocedal, 1980) to past steps and gradient deltas."""
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(np.sum(step * gradient) / np.sum(step * grad_delta))
        gradient = gradient - alphas[-1] * grad_delta
    direction = precondition(gradient)
    if history:
        step, grad_delta = history[-1]
        direction *= np.sum(step * grad_delta) / np.sum(
            grad_delta * precondition(grad_delta)
        )
    for step, grad_delta in history:
        direction += (
            alphas.pop() - np.sum(grad_delta * direction) / np.sum(step * grad_delta)
        ) * step
    return direction
