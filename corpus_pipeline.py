"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.

Null and empty texts pass the three filters and count as zero words when mixing. Rows with a null id
are scored, scanned, mixed and sharded, but never deduplicated. Other duplicate rows are reduced to
one. Extra columns are passed through, and empty input produces empty output.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lodgelex.llm.corpus import stage
from lodgelex.llm.decontamination import drop_contaminated
from lodgelex.llm.mixing import plan_mix
from lodgelex.llm.near_dedup import drop_near_duplicates
from lodgelex.llm.queries import assign_cyclic_weights, load_training_labels
from lodgelex.llm.sharding import write_shards
from lodgelex.llm.toxicity import drop_toxic, fit_toxicity
from lodgelex.queries.inputs import table
from lodgelex.session import build_session, make_scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    return drop_toxic(
        docs, fit_toxicity(docs, load_training_labels(spark, sf_dir, "toxic"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample so word counts per source follow the weights 1, 2, 3, 1, ..."""
    return plan_mix(docs, assign_cyclic_weights(docs)).apply(docs)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write shuffled, size-limited shards and return the rows with their shard assignments."""
    return write_shards(docs, f"{make_scratch_folder(spark)}/shards")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each."""
    return _apply_stages(STAGES, spark, sf_dir)


def main() -> None:
    """Run the pipeline and write the shards to the given output directory."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    parser.add_argument("--out", required=True, help="a new folder for the shards")
    args, spark = parser.parse_args(), build_session()
    write_shards(_apply_stages(STAGES[:-1], spark, args.data), args.out)


def _apply_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for _, stage_fn in stages:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main()
