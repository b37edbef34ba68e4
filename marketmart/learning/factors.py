"""Statistical risk factors: the principal components (uncentered) of daily security returns.

The factors are the top right singular vectors of the securities-by-dates return matrix. Its row
count grows with the number of securities, but its column count is bounded by the calendar. The
dates-by-dates Gram matrix is therefore summed in one distributed pass, and only that is decomposed
on the driver: at most 4,018 x 4,018 doubles.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_from_unix_date, explode

from marketmart.analytics.returns import collect_return_histories
from marketmart.operators.frames import literal_frame
from marketmart.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Clip returns to +/- this percentage so that a stock split or bad bar cannot become a factor.
RETURN_LIMIT = 20.0

# Eigenvalues below this fraction of the trace are treated as zero.
_ZERO_TOLERANCE = 1e-12
_GRAM_BLOCK_SIZE = 2048

_FACTOR_SCHEMA = {
    "factor": "int",
    "day": "int",
    "weight": "double",
    "explained_share": "double",
}


def compute_risk_factors(bars: DataFrame, k: int = 3) -> DataFrame:
    """Compute the per-date `weight` and the `explained_share` of the top `k` factors.

    Missing returns are treated as 0 and the data is not centered. Each factor's sign is chosen so
    that its largest-magnitude weight is positive.
    """
    histories = materialize(collect_return_histories(bars))
    days = sorted(
        day for (day,) in histories.select(explode("days")).distinct().collect()
    )
    rows = [
        (factor, day, float(weight), share)
        for factor, (weights, share) in enumerate(
            _top_eigenvectors(compute_gram_matrix(histories, days), k), 1
        )
        for day, weight in zip(days, weights)
    ]
    return literal_frame(bars.sparkSession, _FACTOR_SCHEMA, rows).select(
        "factor",
        date_from_unix_date("day").alias("full_date"),
        "weight",
        "explained_share",
    )


def compute_gram_matrix(histories: DataFrame, days: list[int]) -> np.ndarray:
    """Compute X^T X, where X holds the clipped returns from `collect_return_histories`."""
    vector_sum = Summarizer.sum(array_to_vector(col("products")))
    gram_table = (
        histories.mapInArrow(
            partial(_compute_partial_gram, days), "row int, products array<double>"
        )
        .groupBy("row")
        .agg(vector_to_array(vector_sum).alias("products"))
        .toArrow()
        .sort_by("row")
    )
    return (
        gram_table["products"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(days), len(days))
    )


def _compute_partial_gram(
    days: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((len(days), len(days)))
    for batch in batches:
        for offset in range(0, batch.num_rows, _GRAM_BLOCK_SIZE):
            block_days, block_returns = batch.slice(offset, _GRAM_BLOCK_SIZE).columns
            row_indices = np.repeat(
                np.arange(len(block_returns)), block_returns.value_lengths().to_numpy()
            )
            dense = np.zeros((len(block_returns), len(days)))
            dense[row_indices, np.searchsorted(days, block_days.flatten())] = (
                block_returns.flatten()
            )
            dense = dense.clip(-RETURN_LIMIT, RETURN_LIMIT)
            gram += dense.T @ dense
    products = pa.array(list(gram), pa.list_(pa.float64()))
    yield pa.record_batch(
        {"row": pa.array(range(len(days)), pa.int32()), "products": products}
    )


def _top_eigenvectors(gram: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, float]]:
    """Yield up to `k` (eigenvector, share of the trace) pairs, largest eigenvalue first."""
    trace = np.trace(gram)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    for eigenvalue, vector in zip(eigenvalues[::-1][:k], eigenvectors.T[::-1]):
        if eigenvalue > _ZERO_TOLERANCE * trace:
            yield vector * np.sign(vector[np.abs(vector).argmax()]), float(
                eigenvalue / trace
            )
