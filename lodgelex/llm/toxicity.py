"""Toxicity scoring with a factorization machine over hashed words.

The model has per-word weights and pairwise interactions, so it can learn that an insult and the
mention of a group are toxic together though neither is alone. Features are binary (word presence),
so one toxic sentence is not diluted by a long, harmless text around it.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, explode, expr

from lodgelex.errors import InvalidSettingError
from lodgelex.functions.sql import to_aliased_columns
from lodgelex.llm.corpus import select_id_and_text, stage_and_measure
from lodgelex.llm.factorization import (
    FactorizationMachine,
    fit_factorization_machine,
    sigmoid,
)
from lodgelex.llm.samples import sample_labels
from lodgelex.llm.words import (
    ALPHANUMERIC_TOKEN_TABLE,
    Ragged,
    Words,
    find_sorted,
    map_texts,
)

NEAR_DUPLICATE_SHINGLE_WIDTH = 5


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for training on a seeded sample of at most ``max_train_rows`` labelled documents.

    The vocabulary combines the ``telling_terms`` most discriminative hashed words with the
    ``common_terms`` most frequent ones, which may matter only in interactions. Each term has
    ``rank`` latent factors; rank 0 gives a linear model. The remaining settings are passed to
    ``fit_factorization_machine``.
    """

    max_train_rows: int = 40_000
    telling_terms: int = 1536
    common_terms: int = 512
    rank: int = 8
    steps: int = 800
    penalty: float = 0.02
    sparsity: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (self.max_train_rows, self.telling_terms, self.common_terms, self.steps)
        if min(sizes) < 1 or min(self.rank, self.penalty, self.sparsity) < 0:
            raise InvalidSettingError(f"these settings make no sense: {self}")


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine and its sorted term hashes, with size bounded by the settings."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text_col: str = "text") -> Column:
        """Return each text's toxicity probability. Null and empty texts count as having no words."""
        return map_texts(col(text_col), self._scores, "double")

    def _scores(self, texts: list[bytes]) -> pa.Array:
        term_indices = _lookup_term_indices(
            self.terms, _tokenize_and_hash(texts).distinct()
        )
        return pa.array(sigmoid(self.machine.logits(term_indices)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on the ``docs`` that have a ``label`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Exact and near duplicates with the same label are deduplicated to avoid overfitting to their
    rare words. Null labels and ids are ignored. With only one class, every text is assigned to it;
    with no labels, every text scores 0.1. Other columns are ignored.
    """
    texts = select_id_and_text(docs)
    sampled_labels = sample_labels(
        texts, labels, settings.max_train_rows, settings.seed
    )
    example_col = map_texts(
        col("text"), _build_examples, "struct<family bigint, terms array<bigint>>"
    )
    examples, class_counts = stage_and_measure(
        texts.join(broadcast(sampled_labels), "doc_id")
        .withColumn("example", example_col)
        .groupBy("doc_id", "label")
        .agg(F.max("example").alias("example"))
        .groupBy("example.family", "label")
        .agg(
            *to_aliased_columns(
                {"doc_id": "min(doc_id)", "terms": "min_by(example.terms, doc_id)"}
            )
        ),
        toxic="count_if(label = 1)",
        clean="count_if(label = 0)",
    )
    vocabulary = _select_terms(
        examples, class_counts["toxic"], class_counts["clean"], settings
    )
    terms = vocabulary["term"].to_numpy()

    def encode_terms(hashes: pa.Array) -> pa.Array:
        return _lookup_term_indices(terms, Ragged.from_arrow(hashes)).to_arrow(np.int32)

    term_indices = arrow_udf(encode_terms, "array<int>")("terms")
    training_table = (
        examples.withColumn("terms", term_indices).toArrow().sort_by("doc_id")
    )
    fm_model = fit_factorization_machine(
        Ragged.from_arrow(training_table["terms"]),
        training_table["label"].to_numpy(),
        _shrunk_log_odds(
            vocabulary["toxic"].to_numpy(),
            vocabulary["clean"].to_numpy(),
            **class_counts,
        ),
        settings.rank,
        settings.steps,
        settings.penalty,
        settings.sparsity,
        settings.seed,
    )
    return ToxicityModel(terms, fm_model)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(model.score() < threshold)


def _tokenize_and_hash(texts: list[bytes]) -> Ragged:
    """Return the word hashes of each text after Unicode case folding."""
    casefolded = [
        t if t.isascii() else t.decode(errors="replace").casefold().encode()
        for t in texts
    ]
    hashes = Words.split(casefolded, ALPHANUMERIC_TOKEN_TABLE).hashes()
    return Ragged(hashes.values.view(np.int64), hashes.counts)


def _build_examples(texts: list[bytes]) -> pa.StructArray:
    """Return each text's distinct terms and its minimum shingle hash, a near-duplicate key."""
    words = _tokenize_and_hash(texts)
    shingles = words.windows(NEAR_DUPLICATE_SHINGLE_WIDTH, whole_if_shorter=True)
    min_hashes = np.zeros(len(texts), np.uint64)
    has_shingles = shingles.counts > 0
    min_hashes[has_shingles] = np.minimum.reduceat(
        shingles.values, shingles.offsets[:-1][has_shingles]
    )
    return pa.StructArray.from_arrays(
        [min_hashes.view(np.int64), words.distinct().to_arrow(np.int64)],
        ["family", "terms"],
    )


def _lookup_term_indices(terms: np.ndarray, hashes: Ragged) -> Ragged:
    found, indices = find_sorted(terms, hashes.values)
    return Ragged(indices, hashes.count_where(found))


def _select_terms(
    examples: DataFrame, n_toxic: int, n_clean: int, settings: ToxicitySettings
) -> pa.Table:
    """Return the sorted vocabulary with each term's ``toxic`` and ``clean`` document counts."""
    counts = (
        examples.select("label", explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            *to_aliased_columns(
                {"toxic": "count_if(label = 1)", "clean": "count_if(label = 0)"}
            )
        )
        .filter("toxic + clean > 1")
    )
    base_rate = (n_toxic + 1) / (n_toxic + n_clean + 2)
    likelihood_ratio = " + ".join(
        f"{count_col} * ln(greatest({count_col}, 1) / ((toxic + clean) * {expected_rate}D))"
        for count_col, expected_rate in (("toxic", base_rate), ("clean", 1 - base_rate))
    )
    discriminative_df = counts.orderBy(expr(likelihood_ratio).desc(), "term").limit(
        settings.telling_terms
    )
    frequent_df = counts.orderBy(expr("toxic + clean").desc(), "term").limit(
        settings.common_terms
    )
    return discriminative_df.union(frequent_df).distinct().toArrow().sort_by("term")


def _shrunk_log_odds(
    toxic_freq: np.ndarray, clean_freq: np.ndarray, toxic: int, clean: int
) -> np.ndarray:
    """Compute each term's toxicity log odds ratio, shrunk to discount sampling noise.

    Two standard errors and a margin are subtracted. The result is clipped at zero and doubled, so
    that a single high-confidence term outweighs a low base rate.
    """
    base_rate = (toxic + 1) / (toxic + clean + 2)
    positives = toxic_freq + base_rate
    negatives = clean_freq + 1 - base_rate
    log_ratio = np.log(positives / negatives) - np.log(base_rate / (1 - base_rate))
    return 2 * np.maximum(
        log_ratio - 2 * np.sqrt(1 / positives + 1 / negatives) - 0.5, 0
    )
