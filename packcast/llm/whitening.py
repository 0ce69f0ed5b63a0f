"""Whiten embeddings: centre them, project onto the principal axes and scale to unit variance.

Raw embeddings share a large mean and a few dominant directions, which make any two look similar
(Su et al. 2021). Fitting takes two passes, one for the mean and one for the centred cross-products,
so a large offset causes no loss of precision. Each task computes partial sums, which Spark then
aggregates. The axes are derived from the small covariance matrix and broadcast, so the vectors
themselves are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, size

from packcast.functions.batched import to_arrow
from packcast.llm.eigen import leading_eigenpairs
from packcast.runtime import create_local_df

# Limit on the total cells across a fit's covariance matrices: 4,096 dimensions, or 130 MB.
MAX_COVARIANCE_CELLS = 4096**2

# Summing the products of larger values could overflow.
_MAX_ABS_VALUE = 1e140

# An axis that explains less than this fraction of the total variance is rounding noise.
_NOISE_TOLERANCE = 1e-11

_AXES_SCHEMA = (
    "length int, n bigint, sums array<double>, components array<array<double>>,"
    " variances array<double>, total_variance double"
)


class PrincipalAxes(NamedTuple):
    """Unit ``components`` of ``n`` vectors of dimension ``length``, by descending ``variances``."""

    length: int
    n: int
    sums: list[float]
    components: list[list[float]]
    variances: list[float]
    total_variance: float


@dataclass(frozen=True)
class WhiteningModel:
    """Principal axes per vector length, since each length is a separate embedding space."""

    spaces: tuple[PrincipalAxes, ...]

    @classmethod
    def fit(cls, vectors: DataFrame, n_components: int) -> WhiteningModel:
        """Fit up to ``n_components`` principal axes to the valid ``embedding`` vectors.

        A vector is invalid if it is null or has an element that is null, non-finite or above 1e140
        in magnitude. Rows are not deduplicated, and other columns are ignored. Zero-variance
        directions are dropped, so ``n`` vectors give at most ``n - 1`` axes; empty input gives an
        empty model. Axes of equal variance are an arbitrary orthogonal basis of their subspace.
        Raises ``ValueError`` before computing covariances that would exceed
        ``MAX_COVARIANCE_CELLS``.
        """
        df = vectors.select(size("embedding"), _as_doubles("embedding"))
        totals = _sum_per_space(
            df, lambda _, block: np.append(len(block), block.sum(axis=0))
        )
        fittable_lengths = (
            length for length in totals if length and totals[length][0] > 1
        )
        means = {
            length: totals[length][1:] / totals[length][0]
            for length in fittable_lengths
        }
        if sum(length**2 for length in means) > MAX_COVARIANCE_CELLS:
            raise ValueError(
                f"Vectors of the lengths {sorted(means)} are too long to whiten."
            )
        covariances = _covariances(df, means)

        def compute_axes(length: int) -> PrincipalAxes:
            covariance = covariances.get(length, np.zeros((1, 1)))
            variances, components = leading_eigenpairs(covariance, n_components)
            n, *sums = totals[length].tolist()
            above_noise = variances > _NOISE_TOLERANCE * abs(
                total_variance := float(np.trace(covariance))
            )
            eigenpairs = (
                components[above_noise].tolist(),
                variances[above_noise].tolist(),
            )
            return PrincipalAxes(length, int(n), sums, *eigenpairs, total_variance)

        return cls(tuple(map(compute_axes, sorted(totals))))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WhiteningModel:
        """Load a model whose :meth:`table` was written to ``path`` as Parquet."""
        rows = spark.read.schema(_AXES_SCHEMA).parquet(path).collect()
        return cls(tuple(sorted(PrincipalAxes(*row) for row in rows)))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the model as one row per length, with the fields of :class:`PrincipalAxes`."""
        return create_local_df(spark, self.spaces, _AXES_SCHEMA)

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Add the array column ``whitened``, holding the whitened coordinates of ``embedding``.

        It is null for invalid vectors and for lengths that were not seen during fitting.
        """
        projections = vectors.sparkSession.sparkContext.broadcast(
            {axes.length: _projection(axes) for axes in self.spaces}
        )

        def whiten(embeddings: pa.Array) -> pa.Array:
            result_type = pa.list_(pa.float64())
            result_indices = np.zeros(len(embeddings), int)
            results = [pa.nulls(1, result_type)]
            for length, rows, block in _iter_valid_blocks(
                embeddings.value_lengths(), embeddings
            ):
                if length in projections.value:
                    mean, scaled_axes = projections.value[length]
                    result_indices[rows] = sum(map(len, results)) + np.arange(len(rows))
                    results.append(to_arrow((block - mean) @ scaled_axes, result_type))
            return pa.concat_arrays(results).take(result_indices)

        whitened = arrow_udf(whiten, "array<double>")(_as_doubles("embedding"))
        return vectors.withColumn("whitened", whitened)

    def identity_error(self, vectors: DataFrame) -> float:
        """Return the maximum absolute deviation of the whitened covariance from the identity.

        Takes one pass. It measures rounding error on the training data and drift on new data.
        """
        df = self.apply(vectors).select(size("embedding"), "whitened")
        origins = {axes.length: np.zeros(len(axes.variances)) for axes in self.spaces}
        errors = (cov - np.eye(len(cov)) for cov in _covariances(df, origins).values())
        return max(
            (float(np.abs(error).max(initial=0)) for error in errors), default=0.0
        )


def _as_doubles(name: str) -> Column:
    return col(name).cast("array<double>")


def _projection(axes: PrincipalAxes) -> tuple[np.ndarray, np.ndarray]:
    components = np.reshape(axes.components, (len(axes.variances), axes.length))
    return np.divide(axes.sums, axes.n), components.T / np.sqrt(axes.variances)


def _covariances(
    df: DataFrame, centres: Mapping[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Compute the covariance of each space in ``centres``, subtracting its centre first."""

    def compute_cross_products(space: int, block: np.ndarray) -> np.ndarray:
        if space not in centres:
            return np.empty(0)
        centred = np.column_stack([np.ones(len(block)), block - centres[space]])
        return (centred.T @ centred)[np.tri(centred.shape[1], dtype=bool)]

    covariances = {}
    for space, sums in _sum_per_space(df, compute_cross_products).items():
        moments = np.zeros((len(centres[space]) + 1,) * 2)
        lower_triangle = np.tri(len(moments), dtype=bool)
        moments[lower_triangle] = moments.T[lower_triangle] = sums / sums[0]
        covariances[space] = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return covariances


def _sum_per_space(
    df: DataFrame, statistic: Callable[[int, np.ndarray], np.ndarray]
) -> dict[int, np.ndarray]:
    """Sum ``statistic`` over blocks of vectors per space. ``df`` holds a space ID and a vector."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            for space, _, block in _iter_valid_blocks(*batch.columns):
                totals[space] += statistic(space, block)
        for space, sums in totals.items():
            key_columns = np.full(len(sums), space, np.int32), np.arange(
                len(sums), dtype=np.int32
            )
            yield pa.record_batch([*key_columns, sums], ["space", "cell", "total"])

    partial_sums = df.toDF("space", "vector").mapInArrow(
        sum_partition, "space int, cell int, total double"
    )
    summed = (
        partial_sums.groupBy("space", "cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    spaces, _, totals = (column.to_numpy() for column in summed.sort_by("cell").columns)
    return {space: totals[spaces == space] for space in np.unique(spaces).tolist()}


def _iter_valid_blocks(
    spaces: pa.Array, vectors: pa.Array
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each space in a batch with the row indices and the matrix of its valid vectors."""
    spaces = np.where(vectors.is_valid(), spaces.fill_null(-1), -1)
    for space in np.unique(spaces[spaces >= 0]).tolist():
        rows = np.flatnonzero(spaces == space)
        values = vectors.take(rows).flatten().to_numpy(zero_copy_only=False)
        block = values.reshape(len(rows), len(values) // len(rows))
        if (is_valid := (np.abs(block) <= _MAX_ABS_VALUE).all(axis=1)).any():
            yield space, rows[is_valid], block[is_valid]
