"""Select vectorizer settings by cross-validation.

Each (config, fold) pair has its own vocabulary, IDF and complement naive Bayes model, trained only
on the other folds. The models are stored as columns of shared tables, so the number of passes over
the text does not grow with the number of configs or folds.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from lodgelex.functions import text
from lodgelex.functions.sql import (
    to_select_exprs,
    array_of,
    literal,
    literals,
    to_aliased_columns,
    unpivot_records,
    struct_of,
)
from lodgelex.models import naive_bayes
from lodgelex.models.evaluation import classification_report
from lodgelex.operators import joins, split, terms
from lodgelex.operators.sweep import Candidate, VectorizerGrid, max_ngram_length
from lodgelex.operators.validation import is_known_label
from lodgelex.schema import SENTIMENTS
from lodgelex.session import materialize_with_metrics, materialize_partitioned
from lodgelex.settings import VectorizerSettings

_CLASS_INDICES = range(len(SENTIMENTS))


def cross_validate(
    texts: DataFrame,
    key: str,
    configs: Mapping[str, VectorizerSettings],
    n_folds: int = 3,
    random_state: int = 42,
    max_text_share: float | None = None,
) -> DataFrame:
    """Return out-of-fold predictions for each labelled text under each config.

    ``texts`` has a unique ``key``, ``clean_review`` and ``sentiment``. The result has
    ``config_name``, the key, ``sentiment``, ``fold`` and ``predicted``. Every text has a sample
    weight of 1 unless ``max_text_share`` is set (see ``add_sample_weights``).
    """
    texts = texts.filter(is_known_label("sentiment"))
    classes = split.ShuffledClasses(texts, key, "sentiment", random_state)
    fold_expr, fold_sizes = split.fold_number(classes, n_folds)
    folds_df, metrics = materialize_with_metrics(
        texts.selectExpr(key, "clean_review", "sentiment", f"{fold_expr} AS fold"),
        n_words=f"coalesce(sum({text.token_count('clean_review')}), 0)",
    )

    candidates = [
        Candidate(settings, f"held_out = {held_out}")
        for settings in configs.values()
        for held_out in fold_sizes
    ]
    grid = VectorizerGrid(
        _compute_training_statistics(folds_df, max_ngram_length(configs), n_folds),
        candidates,
    )
    keep_cols = [key, "sentiment", "fold"]
    weighted_df = naive_bayes.add_sample_weights(
        folds_df, sum(classes.sizes.values()), max_text_share, ["fold"]
    )
    # Shuffle once, before texts are exploded into terms. Their weights then stay partitioned by key.
    entry_bytes = joins.ROW_OVERHEAD_BYTES + 8 * len(candidates)
    partitioned_df = joins.repartition_by_key(
        weighted_df, key, metrics["n_words"] * max_ngram_length(configs) * entry_bytes
    )
    raw_weights = materialize_partitioned(
        grid.raw_weights(partitioned_df, "clean_review", [*keep_cols, "vote"])
    )
    term_scores, n_bytes = _fit_fold_models(raw_weights, key, len(candidates), n_folds)

    known_terms = joins.lookup_join(raw_weights, term_scores, ["term"], n_bytes)
    score_exprs = {
        f"scores_{i}": _held_out_scores(i, n_folds) for i in range(len(configs))
    }
    scores = known_terms.groupBy(key).agg(*to_aliased_columns(score_exprs))
    training_sizes = [
        [
            classes.sizes.get(label, 0) - held_out.get(label, 0)
            for held_out in fold_sizes.values()
        ]
        for label in SENTIMENTS
    ]
    predictions = (
        {
            "config_name": literal(name),
            "predicted": _predict_class(scores_col, training_sizes),
        }
        for name, scores_col in zip(configs, score_exprs, strict=True)
    )
    return (
        folds_df.join(scores.hint("merge"), key, "left")
        .selectExpr(*keep_cols, unpivot_records(predictions))
        .selectExpr("config_name", *keep_cols, "predicted")
    )


def rank_configs(predictions: DataFrame) -> DataFrame:
    """Return each config's overall ``mean_f1`` and ``accuracy``, sorted by descending F1."""
    return (
        classification_report(predictions, "sentiment", "config_name")
        .selectExpr("config_name", "mean_f1", "accuracy")
        .distinct()
        .orderBy(desc("mean_f1"), "config_name")
    )


def _compute_training_statistics(
    folds_df: DataFrame, ngram_max: int, n_folds: int
) -> DataFrame:
    """Aggregate term statistics over the training folds for each ``held_out`` fold."""
    fold_stats = terms.term_statistics(folds_df, "clean_review", ngram_max, by=["fold"])
    held_out_expr = f"explode(array_remove(sequence(1L, {n_folds}L), fold)) AS held_out"
    return terms.sum_statistics(
        fold_stats.selectExpr("*", held_out_expr), by=["held_out"]
    )


def _fit_fold_models(
    raw_weights: DataFrame, key: str, n_models: int, n_folds: int
) -> tuple[DataFrame, int]:
    """Return each model's per-term class scores (``evidence_<i>``) and the table size in bytes."""
    training_weights = {}
    class_weights = {}
    totals = {}
    for i in range(n_models):
        weight_col, held_out = f"weight_{i}", i % n_folds + 1
        l2_norm = f"sqrt(sum({weight_col} * {weight_col}) OVER (PARTITION BY {key}))"
        is_excluded = f"fold = {held_out} OR {weight_col} = 0"
        training_weights[weight_col] = (
            f"if({is_excluded}, 0D, vote * {weight_col} / {l2_norm})"
        )
        in_vocabulary = f"sum({weight_col}) > 0"
        class_weights[f"masses_{i}"] = (
            f"if({in_vocabulary}, {naive_bayes.smoothed_class_weights(weight_col, SENTIMENTS, True)}, NULL)"
        )
        totals[f"totals_{i}"] = naive_bayes.sum_class_weights(
            f"masses_{i}", len(SENTIMENTS)
        )
    term_weights, metrics = materialize_with_metrics(
        raw_weights.selectExpr("term", "sentiment", *to_select_exprs(training_weights))
        .groupBy("term", "sentiment")
        .agg(
            *to_aliased_columns(
                {weight_col: f"sum({weight_col})" for weight_col in training_weights}
            )
        )
        .groupBy("term")
        .agg(*to_aliased_columns(class_weights)),
        n_bytes=joins.table_bytes_expr("term", numbers=2 * len(SENTIMENTS) * n_models),
        **totals,
    )
    score_exprs = {
        f"evidence_{i}": naive_bayes.term_class_scores(
            f"masses_{i}", metrics[f"totals_{i}"], True
        )
        for i in range(n_models)
    }
    return (
        term_weights.selectExpr("term", *to_select_exprs(score_exprs)),
        metrics["n_bytes"],
    )


def _held_out_scores(config_index: int, n_folds: int) -> str:
    """Build a SQL aggregate for a text's out-of-fold class scores under one config.

    L2 normalization is skipped because it would not change which score is highest.
    """
    fold_models = list(
        enumerate(range(config_index * n_folds, (config_index + 1) * n_folds), start=1)
    )
    when_clauses = (
        " ".join(
            f"WHEN {fold} THEN weight_{i} * evidence_{i}[{k}]"
            for fold, i in fold_models
        )
        for k in _CLASS_INDICES
    )
    return array_of(f"sum(CASE fold {clauses} END)" for clauses in when_clauses)


def _predict_class(scores_col: str, training_sizes: list[list[int]]) -> str:
    """Build SQL that selects the highest-scoring class among those seen in training.

    Ties, such as when a text has no known terms, go to the class with the most training rows.
    """
    candidates = []
    for k, label in enumerate(SENTIMENTS):
        size = f"element_at(array({literals(training_sizes[k])}), int(fold))"
        sort_keys = {
            "trained": f"{size} > 0",
            "score": f"coalesce({scores_col}[{k}], 0D)",
            "size": size,
        }
        candidates.append(struct_of({**sort_keys, "label": literal(label)}))
    return f"array_max({array_of(candidates)}).label"
