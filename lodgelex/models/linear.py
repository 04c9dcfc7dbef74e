"""Linear models stored as tables with one row per term and applied with a join and a sum."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DoubleType, StructType

from lodgelex.functions import vectors
from lodgelex.functions.sql import (
    to_select_exprs,
    array_of,
    literal,
    literals,
    to_aliased_columns,
    unpivot_records,
)
from lodgelex.operators import joins
from lodgelex.schema import SENTIMENTS


def explode_vector_weights(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode ``features`` vectors into the long format returned by ``TfidfModel.weights``."""
    return df.selectExpr(*keep_cols, vectors.explode_vector("features"))


@dataclass(frozen=True)
class TermMatrix:
    """A dense matrix whose ``rows`` hold a ``term_index`` and ``width`` ``coefficients`` each."""

    rows: DataFrame
    n_terms: int
    width: int

    @classmethod
    def from_array(cls, spark: SparkSession, matrix: np.ndarray) -> "TermMatrix":
        """Create a matrix from a NumPy array with one row per term."""
        n_terms, width = matrix.shape
        offsets = width * np.arange(n_terms + 1, dtype=np.int32)
        columns = {
            "term_index": np.arange(n_terms, dtype=np.int64),
            "coefficients": pa.ListArray.from_arrays(offsets, matrix.ravel()),
        }
        return cls(spark.createDataFrame(pa.table(columns)), n_terms, width)

    @property
    def n_bytes(self) -> int:
        """Estimated size in bytes when used as a lookup table."""
        return self.n_terms * (joins.ROW_OVERHEAD_BYTES + 8 * self.width)

    def multiply(
        self, weights: DataFrame, keep_cols: Sequence[str], output_col: str
    ) -> DataFrame:
        """Multiply each document's weights by this matrix, producing the array ``output_col``.

        ``keep_cols`` must uniquely identify a document. A document's weights are contiguous, so
        partial aggregation reduces them to one row before the shuffle.
        """
        sum_exprs = (
            f"coalesce(sum(weight * coefficients[{k}]), 0D)" for k in range(self.width)
        )
        return (
            joins.lookup_join(weights, self.rows, ["term_index"], self.n_bytes, "left")
            .groupBy(*keep_cols)
            .agg(
                *to_aliased_columns(
                    {output_col: f"CAST({array_of(sum_exprs)} AS array<double>)"}
                )
            )
        )

    def project(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Multiply ``features`` by this matrix; like ``multiply``, but faster for wide matrices.

        If the matrix can be broadcast, it is applied to whole Arrow batches within each partition.
        Only the keys are shuffled, unless there are duplicate keys whose products must be summed.
        """
        if not joins.can_broadcast(self.n_bytes):
            return self.multiply(explode_vector_weights(df, [key]), [key], output_col)
        width, table = self.width, self.rows.toArrow()
        matrix = np.zeros((width, self.n_terms))
        coefficients = table["coefficients"].combine_chunks().flatten().to_numpy()
        matrix[:, table["term_index"].to_numpy()] = coefficients.reshape(
            len(table), width
        ).T
        broadcast_matrix = df.sparkSession.sparkContext.broadcast(matrix)

        def project_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lengths = batch["indices"].value_lengths().fill_null(0).to_numpy()
                nonempty_rows = np.flatnonzero(lengths)
                starts = (np.cumsum(lengths) - lengths)[nonempty_rows]
                term_indices = batch["indices"].flatten().to_numpy().astype(np.intp)
                weights = batch["values"].flatten().to_numpy()
                sums = np.zeros((len(batch), width))
                for k, column in enumerate(broadcast_matrix.value):
                    sums[nonempty_rows, k] = np.add.reduceat(
                        column.take(term_indices) * weights, starts
                    )
                offsets = width * np.arange(len(batch) + 1, dtype=np.int32)
                list_array = pa.ListArray.from_arrays(offsets, sums.ravel())
                yield pa.record_batch([batch.column(0), list_array], [key, output_col])

        sparse_vectors = df.selectExpr(key, "features.indices", "features.values")
        schema = StructType([sparse_vectors.schema[0]]).add(
            output_col, ArrayType(DoubleType())
        )
        products = sparse_vectors.mapInArrow(project_partition, schema)
        if (
            df.groupBy(key)
            .agg(*to_aliased_columns({"_copies": "count(*)"}))
            .filter("_copies > 1")
            .isEmpty()
        ):
            return products
        totals_expr = array_of(f"sum({output_col}[{k}])" for k in range(width))
        return products.groupBy(key).agg(
            *to_aliased_columns({output_col: f"CAST({totals_expr} AS array<double>)"})
        )


@dataclass(frozen=True)
class LinearModel:
    """A model that scores each output as ``intercept + dot(weights, coefficients)``.

    Classifiers order their classes by descending frequency, and ties resolve to the first class.
    """

    matrix: TermMatrix
    outputs: Sequence[str]
    intercepts: Sequence[float]

    def score(self, weights: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and a ``scores`` array for each document."""
        score_exprs = (
            f"scores[{k}] + {literal(intercept)}"
            for k, intercept in enumerate(self.intercepts)
        )
        products = self.matrix.multiply(weights, keep_cols, "scores")
        return products.selectExpr(*keep_cols, f"{array_of(score_exprs)} AS scores")

    def classify(self, weights: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return the ``predicted`` class and softmax class probabilities, e.g. ``p_negative``."""
        exp_scores = {
            name: f"exp(scores[{k}] - best)" for k, name in enumerate(self.outputs)
        }
        total = " + ".join(exp_scores.values())
        prediction = f"element_at(array({literals(self.outputs)}), int(array_position(scores, best)))"
        probabilities = {
            f"p_{name.lower()}": f"{exp_scores.get(name, '0D')} / ({total})"
            for name in SENTIMENTS
        }
        return (
            self.score(weights, keep_cols)
            .selectExpr("*", "array_max(scores) AS best")
            .selectExpr(
                *keep_cols, *to_select_exprs({"predicted": prediction, **probabilities})
            )
        )

    def coefficients(self, output_col: str = "sentiment") -> DataFrame:
        """Return the ``coefficient`` and ``intercept`` for each output and ``term_index``."""
        records = (
            {
                output_col: literal(name),
                "coefficient": f"coefficients[{k}]",
                "intercept": literal(intercept),
            }
            for k, (name, intercept) in enumerate(
                zip(self.outputs, self.intercepts, strict=True)
            )
        )
        return self.matrix.rows.selectExpr("term_index", unpivot_records(records))
