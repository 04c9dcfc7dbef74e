"""Near-duplicate clustering with b-bit MinHash, verifying every edge on the full shingle sets.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that share an LSH band and have similar signatures form candidate clusters.
3. Only texts in candidate clusters are re-read and linked by exact Jaccard similarity.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode_outer, expr, xxhash64

from lodgelex.functions.sql import to_aliased_columns
from lodgelex.llm.corpus import (
    select_id_and_text,
    stage,
    stage_and_measure,
    with_ids,
    without_ids,
)
from lodgelex.llm.linking import Linker, PairPredicate
from lodgelex.llm.minhash import SKETCH_TYPE, MinHash
from lodgelex.llm.words import Ragged, map_texts, iter_text_slices
from lodgelex.operators.joins import salted_join


@dataclass(frozen=True)
class TileSizes:
    """Per-task batch sizes for pairwise comparison. They bound memory without affecting results."""

    signatures: int = 4000
    texts: int = 1000
    shingles: int = 1_000_000


def find_near_duplicate_clusters(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_sizes: TileSizes = TileSizes()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest ID in the connected component, and that document is kept. Words
    are delimited by ASCII whitespace, and only A-Z is lowercased.

    Null or blank texts have an empty shingle set and never match, even each other. Rows that share
    an ID are treated as one document, represented by a deterministically chosen text. Rows with a
    null ID are excluded. Empty input produces empty output. Other columns are ignored.
    """
    return _cluster_documents(docs, minhash, tile_sizes).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_sizes: TileSizes = TileSizes()
) -> DataFrame:
    """Keep one row per cluster from ``find_near_duplicate_clusters``, plus all null-ID rows."""
    duplicates, totals = stage_and_measure(
        _cluster_documents(docs, minhash, tile_sizes).filter("NOT kept OR n_rows > 1"),
        n="count(*)",
        n_repeated="count_if(kept)",
    )
    unique_docs = without_ids(docs, duplicates, totals["n"])
    if not totals["n_repeated"]:
        return unique_docs
    duplicate_id_docs = with_ids(docs, duplicates.filter("kept"), totals["n_repeated"])
    deduplicated = duplicate_id_docs.groupBy("doc_id").agg(
        expr("max_by(struct(*), xxhash64(coalesce(string(text), ''))) AS document")
    )
    return unique_docs.union(deduplicated.select("document.*"))


def _cluster_documents(
    docs: DataFrame, minhash: MinHash, tile_sizes: TileSizes
) -> DataFrame:
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    sketches = texts.select(
        "doc_id",
        xxhash64("text").alias("text_key"),
        map_texts(col("text"), minhash.sketch, SKETCH_TYPE).alias("sketch"),
    )
    documents = stage(
        sketches.groupBy("doc_id")
        .agg(
            *to_aliased_columns(
                {"n_rows": "count(*)", "sketch": "max_by(sketch, text_key)"}
            )
        )
        .select("doc_id", "n_rows", "sketch.*")
    )
    representatives = stage(
        documents.filter("n_shingles > 0")
        .groupBy("set_key", "n_shingles", "bands", "signature")
        .agg(F.min("doc_id").alias("node"))
    )
    edges, n_edges = _find_candidate_clusters(representatives, minhash, tile_sizes)
    if n_edges:
        edges = _verify_candidate_clusters(
            texts, representatives, edges, n_edges, minhash, tile_sizes
        )
    roots = representatives.join(edges, "node", "left").selectExpr(
        "set_key", "coalesce(root, node) AS root"
    )
    return (
        salted_join(documents.drop("bands", "signature"), roots, ["set_key"], "left")
        .withColumn("component_id", coalesce("root", "doc_id"))
        .selectExpr("* EXCEPT (set_key, root)", "doc_id = component_id AS kept")
    )


def _find_candidate_clusters(
    representatives: DataFrame, minhash: MinHash, tile_sizes: TileSizes
) -> tuple[DataFrame, int]:
    members = representatives.selectExpr(
        "explode(bands) AS `group`", "node", f"1D / {tile_sizes.signatures} AS weight"
    )
    return Linker(
        representatives.select("node", "signature"),
        partial(_make_signature_predicate, minhash),
    ).components(members)


def _verify_candidate_clusters(
    texts: DataFrame,
    representatives: DataFrame,
    clusters: DataFrame,
    n_edges: int,
    minhash: MinHash,
    tile_sizes: TileSizes,
) -> DataFrame:
    members = clusters.union(clusters.select("root", "root").distinct()).toDF(
        "node", "group"
    )
    candidates = stage(
        with_ids(texts, members.selectExpr("node AS doc_id"), 2 * n_edges)
        .groupBy(col("doc_id").alias("node"))
        .agg(expr("max_by(text, xxhash64(text)) AS text"))
        .join(members, "node")
        .join(representatives.select("node", "n_shingles", "signature"), "node")
    )
    linker = Linker(
        candidates.select("node", "signature", "text"),
        partial(_make_jaccard_predicate, minhash),
        partial(_filter_by_shingle_overlap, minhash, candidates),
    )
    weight_expr = f"least(greatest(n_shingles / {tile_sizes.shingles}, 1D / {tile_sizes.texts}), 1D) AS weight"
    return linker.components(candidates.selectExpr("`group`", "node", weight_expr))[0]


def _make_signature_predicate(minhash: MinHash, rows: pa.Table) -> PairPredicate:
    signatures = minhash.unpack(rows["signature"].to_pylist())

    def predicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            minhash.estimate(signatures[left], signatures[right])
            >= minhash.lowest_estimate
        )

    return predicate


def _make_jaccard_predicate(minhash: MinHash, rows: pa.Table) -> PairPredicate:
    """Build the exact Jaccard predicate. Shingles unique to one row only affect its set size."""
    signature_predicate = _make_signature_predicate(minhash, rows)
    batches = [
        minhash.shingle_sets(texts)
        for texts in iter_text_slices(rows["text"].combine_chunks())
    ]
    set_sizes = np.concatenate([batch.counts for batch in batches])
    shingle_sets = Ragged(
        np.concatenate([batch.values for batch in batches]), set_sizes
    )
    codes = pa.array(shingle_sets.values).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes)[codes] > 1
    shared = Ragged(codes[is_shared], shingle_sets.count_where(is_shared))
    shared_sets = np.split(shared.values, shared.offsets[1:-1])

    def predicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        def meets_threshold(overlap: np.ndarray) -> np.ndarray:
            return 100 * overlap >= minhash.percent * (
                set_sizes[left] + set_sizes[right] - overlap
            )

        can_match = meets_threshold(
            np.minimum(shared.counts[left], shared.counts[right])
        )
        overlap = np.zeros(len(left), np.int64)
        for pair_idx in np.flatnonzero(can_match & signature_predicate(left, right)):
            pair_sets = shared_sets[left[pair_idx]], shared_sets[right[pair_idx]]
            overlap[pair_idx] = len(np.intersect1d(*pair_sets, assume_unique=True))
        return meets_threshold(overlap)

    return predicate


def _filter_by_shingle_overlap(
    minhash: MinHash, candidates: DataFrame, crowd: DataFrame
) -> DataFrame:
    """Keep members that share enough shingles with the rest of their group to possibly match.

    This linear-time prefilter avoids pairwise comparison of pages that only share a template.
    """

    def extract_shingles(texts: list[bytes]) -> pa.Array:
        return minhash.shingle_sets(texts).to_arrow(np.int64)

    members = crowd.join(candidates.select("node", "n_shingles", "text"), "node")
    shingle_col = explode_outer(
        map_texts(col("text"), extract_shingles, "array<bigint>")
    )
    exploded = members.withColumn("shingle", shingle_col).drop("text")
    cross_label_shingles = (
        exploded.groupBy("group", "shingle")
        .agg(expr("min(label) < max(label) AS crosses"))
        .filter("crosses")
    )
    return (
        salted_join(exploded, cross_label_shingles, ["group", "shingle"], "left_semi")
        .groupBy(*crowd.columns, "n_shingles")
        .count()
        .filter(f"100 * count >= {minhash.percent} * n_shingles")
        .select(*crowd.columns)
    )
