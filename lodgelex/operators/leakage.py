"""Detect train/test leakage: test reviews whose text also appears in the training set."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from lodgelex.functions.sql import to_aliased_columns
from lodgelex.operators import joins
from lodgelex.session import materialize, materialize_with_metrics


class Leakage(NamedTuple):
    """Leakage totals and per-review ``is_empty``, ``n_copies``, ``n_train_copies``, ``leaked``."""

    reviews: DataFrame
    n_test: int
    n_leaked: int
    n_empty_leaked: int


def split_leakage(split_df: DataFrame) -> Leakage:
    """Count occurrences of each row's ``clean_review``, overall and in the train ``split``.

    Text is cleaned once and shuffled only as SHA-256 digests. Digests are aggregated before the
    join to avoid fan-out, and only those with duplicates are joined back.
    """
    hashed_df = materialize(
        split_df.selectExpr(
            "* EXCEPT (clean_review)",
            "coalesce(clean_review, '') = '' AS is_empty",
            "unhex(sha2(coalesce(clean_review, ''), 256)) AS _digest",
        )
    )
    count_aggs = {"_copies": "count(*)", "_in_train": "count_if(split = 'train')"}
    leaked_count_template = (
        "coalesce(sum(if(_in_train > 0 AND {}, _copies - _in_train, 0)), 0)"
    )
    duplicates_df, metrics = materialize_with_metrics(
        hashed_df.groupBy("_digest", "is_empty").agg(*to_aliased_columns(count_aggs)),
        only="_copies > 1",
        n_repeated="count_if(_copies > 1)",
        n_test="coalesce(sum(_copies - _in_train), 0)",
        n_leaked=leaked_count_template.format("true"),
        n_empty_leaked=leaked_count_template.format("is_empty"),
    )
    n_bytes = metrics.pop("n_repeated") * (joins.ROW_OVERHEAD_BYTES + 32)
    reviews_df = joins.lookup_join(
        hashed_df, duplicates_df, ["_digest", "is_empty"], n_bytes, "left"
    ).selectExpr(
        "* EXCEPT (_digest, _copies, _in_train)",
        "coalesce(_copies, 1L) AS n_copies",
        "coalesce(_in_train, bigint(split = 'train')) AS n_train_copies",
        "split = 'test' AND coalesce(_in_train, 0) > 0 AS leaked",
    )
    return Leakage(reviews_df, **metrics)
