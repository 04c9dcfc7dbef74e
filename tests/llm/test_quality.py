"""Tests for co-training: pseudo-label exchange between views and edge-case rows."""

from collections import Counter

import pytest

from lodgelex.llm.quality import CoTrainingSettings, co_train
from tests.llm.corpora import corpus, label_table, make_random_text


def test_each_view_learns_unlabeled_patterns_from_pseudo_labels(spark):
    """Labels cover one spam pattern on one host; co-training finds a second pattern and host."""
    groups = [
        ("journal", " "),
        ("farm", " | "),
        ("journal", " "),
        ("farm", " ~ "),
        ("blog", " "),
        ("mirror", " | "),
    ]
    rows = [
        (i, make_random_text(i, 40).replace(" ", groups[i % 6][1], 12))
        for i in range(1800)
    ]
    docs = corpus(spark, rows, host=[groups[i % 6][0] for i in range(1800)])
    labels = label_table(spark, [(i, 1 - i % 2) for i in range(1800) if i % 6 < 2])

    def compute_mean_scores(rounds):
        result = co_train(docs, labels, CoTrainingSettings(["host"], rounds))
        means = (
            result.scores.groupBy((result.scores.doc_id % 6).alias("kind"))
            .avg()
            .collect()
        )
        return sorted(means), result.pseudo_labels

    (baseline, baseline_counts), (co_trained, co_trained_counts) = compute_mean_scores(
        0
    ), compute_mean_scores(2)
    assert (
        baseline_counts == {"content": 0, "metadata": 0}
        and min(co_trained_counts.values()) > 300
    )
    assert (
        co_trained[3]["avg(content_score)"] < 0.05 < baseline[3]["avg(content_score)"]
    )
    assert (
        co_trained[5]["avg(metadata_score)"]
        < 0.05
        < 0.3
        < baseline[5]["avg(metadata_score)"]
    )
    assert [round(group["avg(score)"], 1) for group in co_trained] == [1, 0] * 3


@pytest.mark.parametrize(
    ("labels", "lowest", "highest"),
    [
        ([], 0.5, 0.5),
        ([(1, 1), (1, 1), (3, 1), (4, 1), (2, None), (None, 0), (99, 0)], 0.51, 1),
    ],
)
def test_scores_all_edge_case_rows(spark, labels, lowest, highest):
    rows = [
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (None, "no id"),
        (4, "long\n" * 200_000),
    ]
    docs = corpus(
        spark,
        rows,
        source=[None, "a", "a", "a", "b", ""],
        lang=[None, *["en"] * 5],
        n_chars=[None, 0.0, float("nan"), float("nan"), -5.0, float("inf")],
    )
    result = co_train(docs, label_table(spark, labels), CoTrainingSettings(rounds=1))
    scores = result.scores.collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(lowest <= row.score <= highest for row in scores)
