"""PCA whitening of embeddings: centre them, project onto the principal axes and scale each axis to unit variance.

Spark computes the mean and then the scatter matrix of the centred vectors, so only a d x d matrix is collected to the
driver. A rank-revealing pivoted Cholesky decomposition factors it, and one-sided Jacobi rotations orthogonalize the
factor's columns (Veselić and Hari, 1989). The squared column norms are the eigenvalues, and the column directions are
the components. Even tiny eigenvalues have a small relative error, which matters because whitening divides by them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalens.llm.arrays import list_array
from natalens.sources.tables import write_records

_EPSILON = np.finfo(float).eps
# Jacobi's method converges quadratically and takes about ten sweeps.
_MAX_SWEEPS = 100
_SCHEMA = "component int, vector array<double>, variance double, n long"


class Moments(NamedTuple):
    """The count, mean and scatter matrix (sum of outer products of deviations from the mean) of a set of vectors."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """A model fitted on ``n`` vectors: the top unit-norm ``components`` (rows) and their covariance ``eigenvalues``."""

    n: int
    mean: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        return self.eigenvalues / self.total_variance

    def whiten(self, vector: Column | str) -> Column:
        """Return one whitened coordinate per component, or null unless the vector is finite and of the fitted size."""
        mean = self.mean
        projection = self.components.T / np.sqrt(self.eigenvalues)

        @F.arrow_udf("array<double>")
        def whiten_batch(vectors: pa.Array) -> pa.Array:
            is_valid = vectors.value_lengths().fill_null(-1).to_numpy() == len(mean)
            matrix = _to_matrix(vectors.filter(is_valid), len(mean))
            is_finite = np.isfinite(matrix).all(axis=1)
            is_valid[is_valid] = is_finite
            coordinates = (matrix[is_finite] - mean) @ projection
            whitened = list_array(
                coordinates.ravel(), np.full(len(coordinates), projection.shape[1])
            )
            return whitened.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

        return whiten_batch(vector)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, overwriting the table at ``path``, so new vectors can be projected into the same space.

        Each ``component`` is a row with its eigenvalue as ``variance``. Component 0 stores the mean and total variance.
        """
        pairs = zip(
            [self.mean, *self.components],
            [self.total_variance, *self.eigenvalues],
            strict=True,
        )
        records = [
            (index, vector, variance, self.n)
            for index, (vector, variance) in enumerate(pairs)
        ]
        write_records(spark, records, _SCHEMA, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        table = spark.read.schema(_SCHEMA).parquet(path).toArrow().sort_by("component")
        if not len(table):
            raise FileNotFoundError(f"{path} holds no saved whitening")
        vectors = np.stack(table["vector"].to_numpy())
        variances = table["variance"].to_numpy()
        return cls(
            table["n"][0].as_py(),
            vectors[0],
            vectors[1:],
            variances[1:],
            float(variances[0]),
        )


def filter_valid_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """Keep rows whose vector is finite and has the most common length, breaking ties by the greater length.

    Null and empty vectors are dropped. All columns are preserved.
    """
    is_finite = F.forall(column, lambda x: F.abs(x.cast("double")) < float("inf"))
    finite_rows = rows.filter(is_finite & (F.size(column) > 0))
    return finite_rows.filter(
        F.size(column)
        == finite_rows.agg(-F.mode(-F.size(column), deterministic=True)).first()[0]
    )


def fit(
    rows: DataFrame, column: str = "embedding", n_components: int | None = None
) -> Whitening:
    """Fit on all rows that pass ``filter_valid_vectors``, including duplicates, using the population covariance.

    Keeps at most ``n_components`` components in descending eigenvalue order, each with its largest-magnitude entry
    positive. Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace. Zero-variance directions
    cannot be whitened and are dropped, so fewer than two distinct vectors yield no components. Other columns are
    ignored.
    """
    n, mean, scatter = compute_moments(filter_valid_vectors(rows, column), column)
    rotated = orthogonalize_columns(pivoted_cholesky(scatter))
    norms = np.linalg.norm(rotated, axis=0)
    top_indices = np.argsort(-norms, kind="stable")[:n_components]
    components = (rotated[:, top_indices] / norms[top_indices]).T
    for component in components:
        component *= np.sign(component[np.abs(component).argmax()])
    return Whitening(
        n,
        mean,
        components,
        norms[top_indices] ** 2 / max(n, 1),
        scatter.trace() / max(n, 1),
    )


def identity_error(
    rows: DataFrame, model: Whitening, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity, or 0 if it is empty."""
    # Use explode to block predicate pushdown, which would otherwise whiten every vector twice.
    whitened = rows.select(
        F.explode(F.array(model.whiten(column))).alias("vector")
    ).dropna()
    n, _, scatter = compute_moments(whitened, "vector")
    return float(np.abs(scatter / max(n, 1) - np.eye(len(scatter))).max(initial=0))


def compute_moments(rows: DataFrame, column: str) -> Moments:
    """Compute the count, mean and scatter matrix of finite, equal-length vectors in two passes.

    Vectors are centred before multiplication to avoid catastrophic cancellation.
    """
    vectors = rows.select(F.col(column).cast("array<double>").alias("vector"))
    by_dimension = vectors.select(
        F.posexplode("vector").alias("place", "entry")
    ).groupBy("place")
    # Clamp the mean to [min, max] so rounding error cannot give a constant dimension spurious variance.
    clamped_mean = F.expr("least(greatest(avg(entry), min(entry)), max(entry)) AS mean")
    means = (
        by_dimension.agg(F.count("*").alias("n"), clamped_mean)
        .toArrow()
        .sort_by("place")
    )
    mean, width = means["mean"].to_numpy(), len(means)
    if not width:
        return Moments(0, mean, np.zeros((0, 0)))

    def compute_partition_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_scatter = np.zeros((width, width))
        for batch in batches:
            centred = _to_matrix(batch["vector"], width) - mean
            partial_scatter += centred.T @ centred
        upper = partial_scatter[np.triu_indices(width)]
        yield pa.record_batch({"cell": np.arange(len(upper)), "product": upper})

    by_cell = vectors.mapInArrow(
        compute_partition_scatter, "cell long, product double"
    ).groupBy("cell")
    scatter = np.zeros((width, width))
    scatter[np.triu_indices(width)] = (
        by_cell.agg(F.sum("product").alias("sum")).toArrow().sort_by("cell")["sum"]
    )
    return Moments(means["n"][0].as_py(), mean, scatter + np.triu(scatter, 1).T)


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """Factor a positive semidefinite matrix as ``L @ L.T``, returning ``L`` with as many columns as the matrix's rank.

    Each step pivots on the dimension with the largest residual variance, so ``L`` is triangular in pivot order. A
    dimension is no longer eligible once its residual is within rounding error, relative to its original variance.
    """
    factor = np.zeros_like(scatter)
    residual = scatter.diagonal().copy()
    tolerance = 16 * len(scatter) * _EPSILON * residual
    is_unpivoted = np.ones(len(scatter), bool)
    for rank in range(len(scatter)):
        eligible = np.flatnonzero(is_unpivoted & (residual > tolerance))
        if not len(eligible):
            return factor[:, :rank]
        pivot = eligible[residual[eligible].argmax()]
        column = (
            scatter[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]
        ) / np.sqrt(residual[pivot])
        factor[is_unpivoted, rank] = column[is_unpivoted]
        residual -= factor[:, rank] ** 2
        is_unpivoted[pivot] = False
    return factor


def orthogonalize_columns(factor: np.ndarray) -> np.ndarray:
    """Orthogonalize the columns with one-sided Jacobi rotations, preserving ``factor @ factor.T``."""
    columns = factor.T.copy()
    tolerance = 2 * np.sqrt(len(factor)) * _EPSILON
    for _ in range(_MAX_SWEEPS):
        converged = True
        for left_indices, right_indices in _round_robin_pairs(len(columns)):
            left = columns[left_indices]
            right = columns[right_indices]
            left_norm_sq = np.vecdot(left, left)
            right_norm_sq = np.vecdot(right, right)
            dot = np.vecdot(left, right)
            # Scale the tolerance by the dot product's own terms so dimensions of very different scales are resolved too.
            error_scale = np.vecdot(np.abs(left), np.abs(right)) + _EPSILON * np.sqrt(
                left_norm_sq
            ) * np.sqrt(right_norm_sq)
            needs_rotation = np.abs(dot) > tolerance * error_scale
            converged &= not needs_rotation.any()
            ratio = (right_norm_sq - left_norm_sq)[needs_rotation] / (
                2 * dot[needs_rotation]
            )
            tangent = (np.copysign(1, ratio) / (np.abs(ratio) + np.hypot(1, ratio)))[
                :, None
            ]
            cosine = 1 / np.hypot(1, tangent)
            left = left[needs_rotation]
            right = right[needs_rotation]
            columns[left_indices[needs_rotation]] = cosine * (left - tangent * right)
            columns[right_indices[needs_rotation]] = cosine * (right + tangent * left)
        if converged:
            return columns.T
    raise ArithmeticError("the Jacobi rotations did not converge")


def _round_robin_pairs(count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs of indices below ``count``, in rounds of disjoint pairs that can be rotated in parallel."""
    left = np.arange(count)
    for round_index in range(count):
        right = (round_index - left) % count
        yield left[left < right], right[left < right]


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(float, copy=False)
        .reshape(len(vectors), width)
    )
