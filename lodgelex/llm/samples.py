"""Bounded, deterministic sampling of classifier training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from lodgelex.llm.corpus import stage_and_count


def bounded_sample(df: DataFrame, n_rows: int, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows out of ``n_rows``, ordered by the ``draw`` hash.

    Most other rows are filtered out before the shuffle, so the sort does not grow with the input.
    """
    fraction = (1.1 * max_rows + 100) / max(n_rows, 1)
    if fraction < 1:
        df = df.filter(col("draw") < int((2 * fraction - 1) * 2**63))
    return df.distinct().orderBy("draw", *df.columns).limit(max_rows)


def sample_labels(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``draw`` for at most ``max_rows`` labelled documents.

    Labels other than 0 and 1 are ignored. Conflicting labels for a document resolve to 1.
    """
    valid_df, n_valid = stage_and_count(
        labels.selectExpr("doc_id", "try_cast(label AS double) AS label")
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("draw", xxhash64("doc_id", lit(seed)))
    )
    return (
        bounded_sample(valid_df, n_valid, max_rows) if n_valid > max_rows else valid_df
    )
