"""Latent semantic analysis: dimensionality reduction of a TF-IDF matrix with truncated SVD."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lodgelex.functions.sql import literals
from lodgelex.models.linear import TermMatrix
from lodgelex.models.svd import truncated_svd


@dataclass(frozen=True)
class LatentSpace:
    """Orthonormal components (``directions``) in term space, by descending singular value."""

    singular_values: list[float]
    directions: TermMatrix

    def coordinates(self, vectors: DataFrame, key: str) -> DataFrame:
        """Project each row's ``features`` onto the components as a ``coordinates`` array."""
        return self.directions.project(vectors, key, "coordinates")

    def loadings(self) -> DataFrame:
        """Return the ``singular_value`` and ``loading`` per ``component`` (1-based) and term."""
        values_expr = f"CAST(array({literals(self.singular_values)}) AS array<double>)"
        exploded = self.directions.rows.selectExpr(
            "*", "posexplode(coefficients) AS (k, loading)"
        )
        return exploded.selectExpr(
            "k + 1L AS component",
            "term_index",
            f"{values_expr}[k] AS singular_value",
            "loading",
        )


def fit_latent_space(
    vectors: DataFrame, n_features: int, n_components: int = 10, max_passes: int = 30
) -> LatentSpace:
    """Fit the top components of ``features``, which should be stored or materialized."""
    singular_values, components = truncated_svd(
        vectors, n_features, n_components, max_passes=max_passes
    )
    matrix = TermMatrix.from_array(vectors.sparkSession, components)
    return LatentSpace(singular_values.tolist(), matrix)
