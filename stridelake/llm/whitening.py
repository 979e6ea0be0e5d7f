"""PCA whitening: project embeddings onto their principal components and scale each component to unit variance.

Covariance is computed from sums of squares using the polarisation identity:
``2 cov(a, b) = var(a + b) - var(a) - var(b)``. To avoid floating-point cancellation, values are quantized to
integers and summed exactly. The result is therefore independent of partitioning and invariant to translation.

Vectors are shuffled once for deduplication. Spark then aggregates one sum per dimension and per pair of
dimensions, and only these aggregates are collected to the driver.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    count,
    floor,
    forall,
    lit,
    posexplode,
    transform,
)

from stridelake.session import materialize

# For values below this limit, summing the squared pairwise sums over a block of rows cannot overflow 64 bits.
_SMALL_ENTRY, _ROWS_AT_ONCE = 1 << 24, 512
_DIGIT_BITS = 24
# Eigenvalues below this fraction of the largest variance are treated as rounding noise.
_NOISE_THRESHOLD = 1e-11
_WHITENED_SCHEMA = "vec_id bigint, whitened array<double>, deviation bigint"


class WhiteningModel(NamedTuple):
    """Whitening parameters fitted on ``n`` distinct vectors, quantized as ``floor(scale * value)``."""

    scale: int
    n: int
    sums: np.ndarray  # Per-dimension sums, as Python integers.
    axes: (
        np.ndarray
    )  # One unit column vector per component, in descending order of variance.
    variances: np.ndarray
    total_variance: float
    identity_error: float  # Maximum absolute difference between the whitened covariance and the identity matrix.

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return _subtract_exact(vectors, self.sums // self.n).astype(float) - (
            self.sums % self.n / self.n
        ).astype(float)

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.axes / np.sqrt(self.variances)


def fit_whitening(
    embeddings: DataFrame, components: int | None = None, scale: int = 256
) -> WhiteningModel:
    """Fit the top ``components`` principal components (default: all) on the distinct ``embedding`` vectors.

    Each value ``c`` is quantized to ``floor(scale * c)`` and clamped to 64 bits. Null vectors and vectors with null
    or non-finite values are dropped, and shorter vectors are zero-padded to the maximum length. Zero-variance
    components are dropped, so fewer than two distinct vectors yield no components. Components with equal variance
    form an arbitrary basis of their eigenspace. The largest-magnitude entry of each axis is positive.
    """
    distinct_df, n, width = _deduplicate_vectors(
        _quantize_embeddings(embeddings, scale).select("vector")
    )
    if not width:
        return WhiteningModel(
            scale, n, np.zeros(0, object), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0
        )
    sums = _aggregate_exact(distinct_df, width, _column_sums, width)
    covariance = polarised_covariance(distinct_df, n, sums)
    variances, axes = np.linalg.eigh(covariance)
    top_indices = np.flatnonzero(variances > _NOISE_THRESHOLD * variances[-1])[::-1][
        :components
    ]
    variances = variances[top_indices]
    axes = axes[:, top_indices]
    axes = axes * np.sign(
        axes[np.abs(axes).argmax(axis=0), np.arange(len(top_indices))]
    )
    model = WhiteningModel(
        scale, n, sums, axes, variances, float(covariance.trace()), 0.0
    )
    return model._replace(identity_error=_identity_error(distinct_df, model))


def whiten(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return ``vec_id``, the ``whitened`` vector and its ``deviation`` for each row with a valid embedding.

    The deviation is an outlier score: the exact sum of ``(n * x - sums) ** 2``, or null if it overflows 64 bits.
    Vectors are preprocessed as in :func:`fit_whitening` and truncated to the fitted dimensions. Rows are transformed
    independently, including those with null or duplicate ids. Other columns are ignored, and empty input returns
    no rows. No shuffle is required.
    """
    return _quantize_embeddings(embeddings, model.scale).mapInArrow(
        partial(_whiten_batches, model), _WHITENED_SCHEMA
    )


def polarised_covariance(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Compute the covariance of ``vector`` over ``n`` rows with the given ``sums``, rounding each entry only once."""
    i, j = np.triu_indices(len(sums))
    square_sums = _aggregate_exact(
        vectors, len(sums), partial(_centred_square_sums, sums // n), len(i)
    )
    # Tasks centre on the floored mean. Correct for the remainder to get each variance scaled by n * n.
    remainders = sums % n
    scaled_variances = np.zeros((len(sums), len(sums)), object)
    scaled_variances[i, j] = (
        n * square_sums
        - np.where(i == j, remainders[i], remainders[i] + remainders[j]) ** 2
    )
    diagonal = scaled_variances.diagonal()
    cross_terms = np.triu(scaled_variances - diagonal[:, None] - diagonal, 1)
    return ((cross_terms + cross_terms.T + np.diag(2 * diagonal)) / (2 * n * n)).astype(
        float
    )


def _quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    embedding = col("embedding").cast("array<double>")
    # Spark orders NaN above infinity, so one comparison excludes both.
    is_finite = forall(embedding, lambda x: F.abs(x) < float("inf"))
    vector = transform(embedding, lambda x: floor(x * scale))
    return embeddings.filter(is_finite).select(
        col("vec_id").cast("long"), vector.alias("vector")
    )


def _deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int | None]:
    """Return the distinct vectors, their count and their width. Shorter vectors are zero-padded for comparison."""
    distinct_df = materialize(vectors.distinct())
    size = F.size("vector")
    n, min_width, width = distinct_df.agg(count("*"), F.min(size), F.max(size)).first()
    if min_width == width:
        return distinct_df, n, width
    return _deduplicate_vectors(
        distinct_df.withColumn(
            "vector", concat("vector", array_repeat(lit(0), width - size))
        )
    )


def _iter_matrices(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each block of rows with a matrix of its vectors, zero-padded or truncated to ``width``."""
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_AT_ONCE):
            block = batch.slice(offset, _ROWS_AT_ONCE)
            lengths = block["vector"].value_lengths().to_numpy()
            matrix = np.zeros((len(block), max(width, lengths.max())), np.int64)
            matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
                block["vector"].flatten().to_numpy()
            )
            yield block, matrix[:, :width]


def _subtract_exact(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Subtract ``centre`` exactly, using int64 for small differences and Python integers otherwise."""
    low, high = (
        bound.astype(object) - centre
        for bound in (vectors.min(axis=0), vectors.max(axis=0))
    )
    if np.maximum(-low, high).max(initial=0) < _SMALL_ENTRY:
        return vectors - centre.astype(np.int64)
    return vectors.astype(object) - centre


def _column_sums(vectors: np.ndarray) -> np.ndarray:
    return ((vectors >> 32).sum(axis=0).astype(object) << 32) + (
        vectors & 0xFFFFFFFF
    ).sum(axis=0).astype(object)


def _centred_square_sums(centre: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the centred sum of squares for each dimension, followed by those for its sum with each later one."""
    columns = np.ascontiguousarray(_subtract_exact(vectors, centre).T)
    totals = []
    for dimension, column in enumerate(columns):
        pair_sums = columns[dimension:] + column
        pair_sums[0] = column
        totals.append(np.einsum("ij,ij->i", pair_sums, pair_sums))
    return np.concatenate(totals).astype(object)


def _aggregate_exact(
    vectors: DataFrame, width: int, measure: Callable, output_size: int
) -> np.ndarray:
    """Sum the ``output_size`` integers from ``measure`` across blocks. Spark sums per digit to avoid overflow."""
    digits = vectors.mapInArrow(
        partial(_partition_digit_sums, width, measure),
        "place int, digits array<bigint>",
    )
    digit_sums = (
        digits.select("place", posexplode("digits"))
        .groupBy("pos", "place")
        .agg(F.sum("col"))
        .toArrow()
    )
    index, place, digit_sum = (column.to_numpy() for column in digit_sums.columns)
    totals = np.zeros(output_size, object)
    np.add.at(
        totals, index, digit_sum.astype(object) << (_DIGIT_BITS * place).astype(object)
    )
    return totals


def _partition_digit_sums(
    width: int, measure: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = sum(measure(matrix) for _, matrix in _iter_matrices(batches, width))
    place = 0
    signs, remaining = np.sign(totals), np.abs(totals)
    while remaining.any():
        yield pa.record_batch(
            {
                "place": np.int32([place]),
                "digits": [(signs * (remaining % (1 << _DIGIT_BITS))).astype(np.int64)],
            }
        )
        remaining = remaining >> _DIGIT_BITS
        place = place + 1


def _identity_error(distinct_df: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix.

    The covariance is computed directly from the whitened vectors, which are already centred.
    """
    products = distinct_df.mapInArrow(
        partial(_partition_gram_matrix, model), "products array<double>"
    )
    covariance = (
        products.select(posexplode("products"))
        .groupBy("pos")
        .agg((F.sum("col") / model.n).alias("value"))
    )
    identity = (col("pos") % (len(model.variances) + 1) == 0).cast("double")
    return covariance.agg(F.max(F.abs(col("value") - identity))).first()[0] or 0.0


def _partition_gram_matrix(
    model: WhiteningModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    gram_matrix = np.zeros((len(model.variances), len(model.variances)))
    for _, vectors in _iter_matrices(batches, len(model.sums)):
        whitened = model.whitened(vectors)
        gram_matrix += whitened.T @ whitened
    yield pa.record_batch(
        {"products": pa.array([gram_matrix.ravel()], pa.list_(pa.float64()))}
    )


def _whiten_batches(
    model: WhiteningModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = (model.sums % 2**64).astype(np.uint64)
    for block, vectors in _iter_matrices(batches, len(model.sums)):
        # Unsigned arithmetic is exact modulo 2 ** 64. A floating-point estimate detects overflow.
        deviation = (
            ((vectors.view(np.uint64) * np.uint64(model.n) - sums) ** 2)
            .sum(axis=1)
            .view(np.int64)
        )
        approx_deviation = ((model.n * model.centred(vectors)) ** 2).sum(axis=1)
        offsets = np.arange(len(block) + 1, dtype=np.int32) * len(model.variances)
        yield pa.record_batch(
            {
                "vec_id": block["vec_id"],
                "whitened": pa.ListArray.from_arrays(
                    offsets, model.whitened(vectors).ravel()
                ),
                "deviation": pa.array(
                    deviation, mask=(deviation < 0) | (approx_deviation > 1.5 * 2**63)
                ),
            }
        )
