"""PCA whitening of embeddings, using a covariance weighted by the count of each distinct vector.

Duplicate vectors are aggregated before any shuffle, so even a very frequent vector is fitted and
whitened only once. Each task computes the outer products of its centred vectors, and Spark sums them
element-wise. Only the covariance matrix is collected to the driver, and only its eigenvectors are broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, desc, expr
from pyspark.sql.types import IntegralType

from crossweave.llm.columns import digest_sql, restore_columns, stash_columns
from crossweave.llm.kernels.moments import (
    centred_products,
    project_batches,
    project_lists,
    weighted_sums,
)
from crossweave.operators.joins import broadcast_if_small, lookup_join
from crossweave.scratch import materialize, measure, release

# A component is treated as rounding noise if its variance is below this fraction of the largest variance,
RANK_TOLERANCE = 1e-11
# or if its standard deviation is below this fraction of a mean computed in floating point.
MEAN_TOLERANCE = 1e-13

_VECTOR_KEY = ["digest", "digest2"]
# NaN sorts above infinity, and `array_contains` returns null for an absent value only if an element is null.
_IS_VALID_VECTOR_SQL = """double(array_max(vector)) < double('inf')
    AND NOT array_contains(CAST(vector AS array<double>), double('-inf'))"""


@dataclass(frozen=True)
class Whitening:
    """Whitening configuration. Keeps the top `components` principal components, or all of them if None.

    `weight` sets each distinct vector's weight in the fit: 'count' uses its row count, while 'one' stops
    heavily duplicated vectors from skewing the axes. Vectors longer than `max_dimension` are rejected,
    which bounds the size of the covariance matrix and the broadcast.
    """

    components: int | None = None
    weight: Literal["count", "one"] = "count"
    max_dimension: int = 4096

    def __post_init__(self):
        if (
            self.weight not in ("count", "one")
            or self.components is not None
            and self.components < 1
        ):
            raise ValueError(
                f"The weight must be 'count' or 'one', and components at least 1: {self}"
            )


@dataclass(frozen=True)
class Moments:
    """The total `weight` of a set of vectors, their weighted `sums`, and their `covariance` normalised by `weight`."""

    weight: int
    sums: list
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitened:
    """The whitened `rows` and the fitted transform.

    The columns of `axes` are unit eigenvectors in descending order of `variances`, each signed so that its
    largest-magnitude element is positive. `identity_error` is the maximum absolute difference between the
    identity matrix and the covariance of the output, computed with the same weights as the fit.
    """

    rows: DataFrame
    moments: Moments
    axes: np.ndarray
    variances: np.ndarray
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    def apply(self, vectors: DataFrame, vector: str = "embedding") -> DataFrame:
        """Apply the fitted transform to new `vectors`, such as search queries, adding a `whitened` column.

        Rows are processed independently, without a shuffle. The result is null if a vector is null, has a null
        or non-finite element, or does not match the fitted dimension. An existing `whitened` column is replaced.
        """
        sums = self.moments.sums
        total_weight = self.moments.weight
        projection = vectors.sparkSession.sparkContext.broadcast(
            self.axes / np.sqrt(self.variances)
        )
        whiten_udf = arrow_udf(
            lambda batch: project_lists(batch, sums, total_weight, projection.value),
            "array<double>",
        )
        valid_vector = expr(
            f"IF(size(vector) = {len(sums)} AND {_IS_VALID_VECTOR_SQL}, vector, NULL)"
        )
        return restore_columns(
            stash_columns(vectors, vector=vector).withColumn(
                "vector", whiten_udf(valid_vector)
            ),
            {"whitened": "vector"},
        )


def whiten_embeddings(
    vectors: DataFrame, config: Whitening = Whitening(), vector: str = "embedding"
) -> Whitened:
    """Fit a whitening transform and add `whitened` and `deviation` columns to every row.

    `whitened` is the centred vector projected onto the principal axes and scaled to unit variance.
    `deviation` is the squared norm of the centred vector after scaling it by the total weight. For integer
    vectors it is an exact bigint, or null on overflow.

    Both are null if a vector is null or empty, has a null or non-finite element, or does not have the most
    common length (ties go to the longer); such vectors are excluded from the fit. Zero-variance components
    are dropped, so a single vector yields an empty array, and empty input yields no rows. Duplicate rows are
    all counted and all returned, and ids are ignored. Components with equal variance get arbitrary orthogonal
    axes, consistent across rows. Existing columns with the output names are replaced.
    """
    rows = stash_columns(vectors, vector=vector)
    weight_sql = f"{'count' if config.weight == 'count' else '1L'} AS weight"
    vector_counts = materialize(
        rows.groupBy("vector")
        .count()
        .where(_IS_VALID_VECTOR_SQL)
        .selectExpr("*", weight_sql, "size(vector) AS size")
    )
    dimension_counts = vector_counts.groupBy("size").agg(
        F.sum("count").alias("count"), F.sum("weight").alias("weight")
    )
    dimension, _, total_weight = dimension_counts.orderBy(
        desc("count"), desc("size")
    ).first() or (0, 0, 0)
    if dimension > config.max_dimension:
        raise ValueError(
            f"Vectors of {dimension} entries exceed max_dimension, {config.max_dimension}."
        )

    distinct_vectors = vector_counts.where(f"size = {dimension}").selectExpr(
        *digest_sql("vector"), "weight", "vector"
    )
    moments = _compute_moments(distinct_vectors, dimension, total_weight)
    variances, axes = _compute_principal_axes(moments, config.components)
    projection = vectors.sparkSession.sparkContext.broadcast(axes / np.sqrt(variances))
    sums = moments.sums
    deviation_type = "long" if _has_integral_elements(distinct_vectors) else "double"
    whitened = measure(
        distinct_vectors.mapInArrow(
            lambda batches: project_batches(
                batches, sums, total_weight, projection.value
            ),
            f"digest long, digest2 long, weight long, vector array<double>, deviation {deviation_type}",
        )
    )
    projection.destroy()
    release(vector_counts)

    residuals = _compute_moments(
        whitened.rows, len(variances), total_weight
    ).covariance - np.eye(len(variances))
    keyed = rows.selectExpr(
        "* EXCEPT (vector)", *digest_sql(f"IF({_IS_VALID_VECTOR_SQL}, vector, NULL)")
    )
    joined = lookup_join(keyed, broadcast_if_small(whitened), _VECTOR_KEY)
    results = restore_columns(joined, {"whitened": "vector", "deviation": "deviation"})
    return Whitened(
        results, moments, axes, variances, float(np.abs(residuals).max(initial=0))
    )


def _compute_moments(
    distinct_vectors: DataFrame, dimension: int, weight: int
) -> Moments:
    """Compute the moments in two passes: one for the mean and one for the outer products of the centred vectors."""
    if not dimension:
        return Moments(weight, [], np.zeros((0, 0)))

    def sum_partials(kernel, sql_type: str) -> DataFrame:
        partials = distinct_vectors.select("weight", "vector").mapInArrow(
            kernel, f"cell long, total {sql_type}"
        )
        return partials.groupBy("cell").agg(F.sum("total").alias("total"))

    sql_type, python_type = (
        ("decimal(38)", int)
        if _has_integral_elements(distinct_vectors)
        else ("double", float)
    )
    sums = [
        python_type(total)
        for _, total in sorted(sum_partials(weighted_sums, sql_type).collect())
    ]
    cells = sum_partials(
        partial(centred_products, sums=sums, weight=weight), "double"
    ).toArrow()
    upper = np.zeros((dimension, dimension))
    upper.flat[cells["cell"].to_numpy()] = cells["total"].to_numpy() / weight
    if not np.isfinite(upper).all():
        raise ValueError(
            "The covariance of these vectors exceeds double precision; scale them down."
        )
    return Moments(weight, sums, upper + np.triu(upper, 1).T)


def _compute_principal_axes(
    moments: Moments, components: int | None
) -> tuple[np.ndarray, np.ndarray]:
    variances, axes = np.linalg.eigh(moments.covariance)
    rounding_errors = [
        MEAN_TOLERANCE * total / moments.weight
        for total in moments.sums
        if isinstance(total, float)
    ]
    noise_floor = max(
        RANK_TOLERANCE * variances.max(initial=0), np.square(rounding_errors).sum()
    )
    top_indices = np.flatnonzero(variances > noise_floor)[::-1][:components]
    signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[top_indices]]
    return variances[top_indices], axes[:, top_indices] * signs


def _has_integral_elements(df: DataFrame) -> bool:
    return isinstance(df.schema["vector"].dataType.elementType, IntegralType)
