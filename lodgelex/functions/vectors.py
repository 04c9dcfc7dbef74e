"""Expressions for TF-IDF weighting and sparse vectors.

A sparse vector is a ``struct<size int, indices array<int>, values array<double>>`` with ascending
indices. Any Parquet reader can load it, and ``to_ml_vector`` converts it to an MLlib vector.
"""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json
from pyspark.sql.types import StructType

from lodgelex.functions.sql import to_select_exprs, struct_of

FACTORED_TYPE = (
    "struct<size: int, indices: array<int>, weights: array<double>, norm: double>"
)


def idf(doc_freq: str, n_documents: str) -> str:
    """Compute smoothed inverse document frequency. A term in every document still has weight 1."""
    return f"(1D + ln((1D + {n_documents}) / (1D + {doc_freq})))"


def sublinear_weight(term_count: str) -> str:
    """Apply sublinear TF scaling, skipping the logarithm for the common count of 1."""
    return f"if({term_count} = 1, 1D, 1D + ln({term_count}))"


def sparse_vector(size: int, indices: str, values: str) -> str:
    """Build a sparse vector struct from its size, indices and values."""
    return struct_of({"size": str(size), "indices": indices, "values": values})


def l2_norm(values: str) -> str:
    """Compute the L2 norm of an array."""
    return f"sqrt(aggregate({values}, 0D, (total, x) -> total + x * x))"


def l2_normalize(values: str) -> str:
    """Scale an array to unit L2 norm. An all-zero array is returned unchanged.

    Scaling runs in the finish function of ``aggregate`` to avoid recomputing the sum per element.
    """
    scaled = f"if(total = 0D, {values}, transform({values}, x -> x / sqrt(total)))"
    return f"aggregate({values}, 0D, (total, x) -> total + x * x, total -> {scaled})"


def factored_vector(size: int, indices: str, weights: str) -> str:
    """Build a sparse unit vector stored as positive, unnormalized ``weights`` and their ``norm``."""
    fields = {
        "size": str(size),
        "indices": indices,
        "weights": weights,
        "norm": l2_norm(weights),
    }
    return struct_of(fields)


def to_unit_vector(factored: str) -> str:
    """Convert a factored vector to a sparse unit vector by dividing its weights by its norm."""
    values = f"transform({factored}.weights, x -> x / {factored}.norm)"
    fields = {field: f"{factored}.{field}" for field in ("size", "indices")}
    return struct_of({**fields, "values": values})


def explode_vector(vector: str, value_col: str = "weight") -> str:
    """Explode a vector into ``(term_index, value_col)`` rows; a zero vector gives one null row."""
    return f"inline_outer(arrays_zip({vector}.indices, {vector}.values)) AS (term_index, {value_col})"


def summary(vector: str, *column_names: str) -> list[str]:
    """Build scalar summary columns for a sparse vector, limited to ``column_names`` if given."""
    products = f"zip_with({vector}.indices, {vector}.values, (i, x) -> i * x)"
    columns = {
        "n_features": f"bigint({vector}.size)",
        "term_indices": f"array_join(CAST({vector}.indices AS array<string>), ',')",
        "n_nonzero": f"bigint(size({vector}.indices))",
        "weight_sum": f"aggregate({vector}.values, 0D, (total, x) -> total + x)",
        "index_weighted_sum": f"aggregate({products}, 0D, (total, x) -> total + x)",
    }
    return to_select_exprs({name: columns[name] for name in column_names or columns})


def to_ml_vector(vector: str) -> Column:
    """Convert a sparse vector struct to an MLlib vector column.

    A struct cannot be cast to ``VectorUDT``, but ``from_json`` can produce one inside the JVM.
    """
    udt_fields = {
        "type": "0",
        **{field: f"{vector}.{field}" for field in ("size", "indices", "values")},
    }
    vector_json = expr(f"to_json({struct_of({'vector': struct_of(udt_fields)})})")
    return from_json(vector_json, StructType().add("vector", VectorUDT())).getField(
        "vector"
    )
