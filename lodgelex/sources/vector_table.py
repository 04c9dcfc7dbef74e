"""Tables of sparse vectors, stored in a form suited to lossless compression."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lodgelex.functions import vectors
from lodgelex.sources.tables import Commit, Table


class VectorTable(Table):
    """A table that reads ``features`` as sparse vectors, even if stored as raw weights and a norm.

    After normalization to unit length, nearly every TF-IDF weight is a distinct double. A raw weight
    depends only on the term and its count, so Parquet dictionary-encodes it in under two bytes.
    """

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read the table at ``commit`` (default: latest), applying any stored norm."""
        df = super().read(commit)
        if "norm" not in df.schema["features"].dataType.names:
            return df
        return df.withColumn("features", expr(vectors.to_unit_vector("features")))
