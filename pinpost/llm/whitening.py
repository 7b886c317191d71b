"""PCA whitening of embeddings: project onto principal components and scale to unit variance.

The covariance matrix is never formed, since that would square the condition number. Each task
reduces its centred rows to an R factor by blockwise QR, and the factors are tree-reduced. The final
R has the same singular values as the full centred matrix, and ``bidiagonal`` decomposes it. Only a
few covariance-sized arrays are collected to the driver.

Vectors are read from the ``embedding`` column, as floats or integers. Vectors that are null, empty,
or contain a null or non-finite element are excluded. The rest must have the same dimension.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    get,
    lit,
    posexplode,
    transform,
    try_add,
    try_multiply,
    try_subtract,
)
from pyspark.sql.types import IntegralType

from pinpost.llm.batches import SharedBroadcast
from pinpost.llm.bidiagonal import principal_directions
from pinpost.llm.frames import (
    array_literal,
    reduce_vectors,
    sum_vectors,
    vector_to_batch,
)
from pinpost.llm.vectors import is_finite_vector, to_matrix
from pinpost.sources.scratch import materialize, scratch_scope

# Singular values below this fraction of the largest are only rounding error.
_NOISE_THRESHOLD = 1e-11
_BLOCK_ROWS = 2048


class WhiteningModel(NamedTuple):
    """A whitening transform fitted to ``count`` distinct vectors.

    The mean is ``origin + offsets / count``. Using one of the vectors as the origin avoids losing
    precision to a large common offset. ``directions`` has one unit column per standard deviation
    in ``spreads``. ``identity_error`` is the largest absolute difference measured between the
    covariance of the whitened vectors and the identity matrix.
    """

    count: int
    origin: np.ndarray
    offsets: np.ndarray
    directions: np.ndarray
    spreads: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.origin) - self.offsets / self.count

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.directions / self.spreads


@scratch_scope()
def fit(vectors: DataFrame, components: int) -> WhiteningModel:
    """Fit the top ``components`` principal components, by variance, to the deduplicated vectors.

    Uses the population variance. Zero-variance directions can't be whitened and are dropped, so
    fewer than two distinct vectors yield no components. Tied variances get an arbitrary orthogonal
    basis. Signs are normalised so that each direction's largest-magnitude entry is positive.
    """
    if components < 1:
        raise ValueError(f"There must be at least one component, not {components}")
    distinct_df = materialize(
        _filter_valid_vectors(vectors).select("embedding").distinct(), "vectors"
    )
    length = F.size("embedding")
    stats_df = distinct_df.agg(
        F.count("*"), F.min("embedding"), F.min(length), F.max(length)
    )
    count, min_vector, min_dim, dim = stats_df.first()
    if min_dim != dim:
        raise ValueError(
            f"Vectors of {min_dim} and {dim} components have no common covariance"
        )
    empty = np.empty(0)
    if not count:
        return WhiteningModel(0, empty, empty, np.empty((0, 0)), empty, empty, 0.0)

    origin = np.array(
        min_vector, np.int64 if _has_integer_elements(vectors) else np.float64
    )
    offsets = _sum_over_blocks(
        distinct_df, lambda block: (block - origin).sum(axis=0, dtype=np.float64), dim
    )
    model = WhiteningModel(
        count, origin, offsets, np.empty((dim, 0)), empty, empty, 0.0
    )
    singular_values, directions = principal_directions(
        _compute_r_factor(distinct_df, model), _NOISE_THRESHOLD
    )
    if not len(singular_values):
        return model

    relative_variances = (singular_values / singular_values[0]) ** 2
    directions *= np.sign(
        directions[np.abs(directions).argmax(axis=0), np.arange(len(singular_values))]
    )
    model = model._replace(
        directions=directions[:, :components],
        spreads=singular_values[:components] / np.sqrt(count),
        explained=relative_variances[:components] / relative_variances.sum(),
    )
    return model._replace(identity_error=_identity_error(distinct_df, model))


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Filter to rows with valid vectors and add the ``whitened`` array column.

    Duplicate rows and null ids are kept. An existing ``whitened`` column is overwritten.
    """
    broadcast_model = SharedBroadcast(vectors.sparkSession, model)

    @arrow_udf("array<double>")
    def whiten_udf(embeddings: pa.Array) -> pa.Array:
        matrix = broadcast_model.value.whitened(
            to_matrix(pa.record_batch({"embedding": embeddings}))
        )
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
        )

    whitened_col = (
        whiten_udf("embedding") if len(model.spreads) else array_literal([], "double")
    )
    return _filter_valid_vectors(vectors).withColumn("whitened", whitened_col)


def component_report(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return one row per valid input row and ``component``, numbered from 1.

    Each row has ``vec_id``, the model's count ``n``, the vector's ``deviation``, the ``whitened``
    value, the component's ``explained`` variance ratio, and ``identity_error``.
    ``deviation`` is the squared distance from the mean times n squared. For integer vectors it is
    an exact long, or null on overflow.
    """
    df = whiten(vectors.select("vec_id", "embedding"), model)
    deviation = _deviation(
        model, "long" if _has_integer_elements(vectors) else "double"
    )
    df = df.select("vec_id", deviation.alias("deviation"), "whitened")
    return df.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(array_literal(model.explained.tolist(), "double"), col("pos")).alias(
            "explained"
        ),
        lit(model.identity_error).alias("identity_error"),
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter((F.size("embedding") > 0) & is_finite_vector())


def _has_integer_elements(vectors: DataFrame) -> bool:
    return isinstance(vectors.schema["embedding"].dataType.elementType, IntegralType)


def _deviation(model: WhiteningModel, data_type: str) -> Column:
    origin, offsets = (
        array_literal(values.astype(model.origin.dtype).tolist(), data_type)
        for values in (model.origin, model.offsets)
    )

    def centre_and_scale(value: Column, index: Column) -> Column:
        scaled_offset = try_multiply(
            try_subtract(value, get(origin, index)), lit(model.count)
        )
        return try_subtract(scaled_offset, get(offsets, index))

    return aggregate(
        transform("embedding", centre_and_scale),
        lit(0).cast(data_type),
        lambda acc, x: try_add(acc, try_multiply(x, x)),
    )


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK_ROWS):
            yield to_matrix(batch.slice(start, _BLOCK_ROWS))


def _sum_over_blocks(
    vectors: DataFrame, block_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``block_fn`` to each block of vectors and sum the results."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield vector_to_batch(sum(map(block_fn, _blocks(batches)), np.zeros(size)))

    return sum_vectors(vectors.mapInArrow(sum_partition, "vector binary"), size)


def _compute_r_factor(vectors: DataFrame, model: WhiteningModel) -> np.ndarray:
    """Compute the R factor of the centred vectors by tall-skinny QR (Demmel et al., 2012)."""
    dim = len(model.origin)

    def update_r_factor(r_factor: np.ndarray, block: np.ndarray) -> np.ndarray:
        return np.linalg.qr(
            np.append(r_factor, block).reshape(-1, dim), mode="r"
        ).ravel()

    def factorise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        r_factor = np.zeros(dim**2)
        for block in _blocks(batches):
            r_factor = update_r_factor(r_factor, model.centred(block))
        yield vector_to_batch(r_factor)

    r_factors_df = vectors.mapInArrow(factorise_partition, "vector binary")
    return reduce_vectors(r_factors_df, update_r_factor, dim**2).reshape(dim, dim)


def _identity_error(vectors: DataFrame, model: WhiteningModel) -> float:
    def compute_gram(block: np.ndarray) -> np.ndarray:
        whitened = model.whitened(block)
        return (whitened.T @ whitened).ravel()

    identity = np.eye(len(model.spreads)).ravel()
    return float(
        np.abs(
            _sum_over_blocks(vectors, compute_gram, len(identity)) / model.count
            - identity
        ).max()
    )
