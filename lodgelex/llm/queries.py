"""Corpus queries over the ``documents``, ``labels`` and ``benchmark`` tables."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from lodgelex.functions.sql import to_select_exprs
from lodgelex.llm.backoff import score_documents
from lodgelex.llm.decontamination import find_contamination
from lodgelex.llm.exact_dedup import build_index
from lodgelex.llm.license_rules import Priority
from lodgelex.llm.licenses import scan_licenses
from lodgelex.llm.minhash import MinHash
from lodgelex.llm.mixing import MixSettings, plan_mix
from lodgelex.llm.near_dedup import find_near_duplicate_clusters
from lodgelex.llm.pii import DISCOVERED_KIND, PII_RULES, detect_pii
from lodgelex.llm.quality import co_train
from lodgelex.llm.sharding import write_shards
from lodgelex.llm.toxicity import fit_toxicity
from lodgelex.queries.inputs import table, text_table
from lodgelex.session import collect_bounded, make_scratch_folder

HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 5 = 0"

_LOWERED_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load ``label_col`` from ``labels`` as ``label``, excluding the 20% holdout set."""
    labels = table(spark, data_dir, "labels").filter(f"NOT ({HOLDOUT_PREDICATE})")
    return labels.select("doc_id", col(label_col).alias("label"))


def assign_cyclic_weights(docs: DataFrame) -> dict[str | None, float]:
    """Assign weights 1, 2, 3, 1, ... to the sources in code point order, with null last."""
    sources_df = docs.selectExpr("string(source) AS source").distinct()
    rows = collect_bounded(sources_df, MixSettings.max_patterns, "sources")
    sources = sorted(
        (row.source for row in rows), key=lambda name: (name is None, name)
    )
    return {source: 1 + index % 3 for index, source in enumerate(sources)}


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a source mix the size of the corpus."""
    weights = assign_cyclic_weights(table(spark, data_dir, "documents"))
    mix = plan_mix(text_table(spark, data_dir, "documents"), weights)
    selection_df = mix.selection().join(
        broadcast(mix.sources), expr("sources[0] <=> source")
    )
    return selection_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(taken_for) AS taken",
        "size(taken_for) AS copies",
        "source",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps it."""
    return build_index(text_table(spark, data_dir, "documents")).groups()


EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = max(doc_id) OVER equal AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERED_SQL} AS lowered FROM documents)
WINDOW equal AS (PARTITION BY lowered)
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, excluding holdout labels from training."""
    docs = text_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, load_training_labels(spark, data_dir, "toxic"))
    scores = docs.select(
        "doc_id",
        expr(HOLDOUT_PREDICATE).alias("held_out"),
        model.score().alias("score"),
    )
    return scores.selectExpr("*", "int(score >= 0.5) AS predicted")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality from its text, its metadata and both."""
    docs = text_table(spark, data_dir, "documents")
    return co_train(
        docs, load_training_labels(spark, data_dir, "quality")
    ).scores.selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "score >= 0.5 AS kept",
        "content_score",
        "metadata_score",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram stupid-backoff model."""
    return score_documents(text_table(spark, data_dir, "documents")).selectExpr(
        "* EXCEPT (n_matched)",
        "n_matched[3] AS n_trigram",
        "n_matched[2] AS n_bigram",
        "n_matched[1] AS n_unigram",
        "n_matched[0] AS n_unseen",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs = text_table(spark, data_dir, "documents")
    benchmark = table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


_WORDS_SQL = rf"regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, {_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item, {_WORDS_SQL} AS words,
        least(len(words), 10) AS width
    FROM benchmark WHERE len(words) > 0
), windows AS (
    SELECT item, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM items
), runs AS (
    SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS place,
        unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM texts)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS found
    FROM (
        SELECT doc_id, item, unnest(range(place, place + width)) AS word
        FROM runs JOIN windows USING (run)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(found), 0) AS n_items,
    sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
    found IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates at 85% similarity and flag the document kept in each cluster."""
    return find_near_duplicate_clusters(
        text_table(spark, data_dir, "documents"), MinHash(percent=85)
    )


NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ')
        FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)]) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWERED_SQL}, '[^\x20\x09-\x0D]+') AS words
          FROM documents)
), entries AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM entries a JOIN entries b USING (shingle)
    GROUP BY one, other, a.n, b.n
    HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT other, origin FROM reached JOIN links ON doc_id = one
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(origin) AS component_id,
    doc_id = min(origin) AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest for the known types, plus all spans."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.stop)), ',')"

    count_exprs = {
        f"n_{rule.kind}": f"bigint(size(filter(spans, s -> s.kind = '{rule.kind}')))"
        for rule in PII_RULES
    }
    known_spans = f"filter(spans, s -> s.kind <> '{DISCOVERED_KIND}')"
    return detect_pii(text_table(spark, data_dir, "documents")).findings.selectExpr(
        "doc_id",
        *to_select_exprs(count_exprs),
        f"sha2({format_spans(known_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and match positions for the three key phrases."""
    phrases_expr = (
        f"filter(detections, d -> d.priority = {Priority.KEY_PHRASE}) AS phrases"
    )
    scanned_df = scan_licenses(text_table(spark, data_dir, "documents")).selectExpr(
        "*", phrases_expr
    )
    return scanned_df.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "bigint(array_min(phrases.start)) AS first_word",
        "bigint(array_max(phrases.start)) AS last_word",
        "array_join(array_sort(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shards and return each document's shard assignment."""
    shards = write_shards(
        table(spark, data_dir, "documents"), f"{make_scratch_folder(spark)}/shards"
    )
    return shards.select("doc_id", "shard", "shard_depth", "n_bytes")
