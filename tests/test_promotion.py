"""Test retraining, model promotion and detection of data leakage that would inflate test scores."""

from collections import Counter

import pytest

from lodgelex.errors import TableExistsError
from lodgelex.operators.features import review_features
from lodgelex.operators.leakage import split_leakage
from lodgelex.plans.promotion import retrain_and_promote
from lodgelex.queries import classes, learning
from tests import plain
from tests.helpers import row_multiset, inject_task_failure, raw_reviews


def test_promotes_only_completed_version_with_higher_score(spark, workspace):
    def make_reviews(lovely_score, dirty_score):
        rows = [
            ("lovely view", None, lovely_score),
            ("dirty room", None, dirty_score),
        ] * 10
        return review_features(raw_reviews(spark, rows)).coalesce(1)

    eval_df = spark.createDataFrame(
        [(1, "lovely", "POSITIVE"), (2, "dirty", "NEGATIVE"), (3, "view", "unknown")],
        "text_id bigint, clean_review string, given_label string",
    ).coalesce(1)
    assert (
        retrain_and_promote(workspace, make_reviews(3.0, 9.0), "wrong", eval_df).label
        == "wrong"
    )
    with pytest.raises(Exception, match="made up for the test"):
        retrain_and_promote(
            workspace,
            make_reviews(9.0, 3.0),
            "right",
            inject_task_failure(eval_df, "text_id"),
        )
    assert workspace.serving_version().label == "wrong"

    for label in ("right", "as-good"):
        assert (
            retrain_and_promote(workspace, make_reviews(9.0, 3.0), label, eval_df).label
            == "right"
        )
    assert set(row_multiset(workspace.serving.read())) == {
        ("right", 2 / 3, True),
        ("as-good", 2 / 3, False),
    }
    assert workspace.version("wrong").load_scorer().version_label == "wrong"
    with pytest.raises(TableExistsError):
        retrain_and_promote(workspace, make_reviews(3.0, 9.0), "right", eval_df)


def test_both_versions_are_evaluated_on_ground_truth_labels(spark, medium_dir):
    rows = learning.retrain_and_promote_model(spark, medium_dir).collect()
    reviews = plain.read(medium_dir, "labeled_reviews")
    text_ids = sorted(
        review["text_id"]
        for review in reviews
        if review["given_label"] in plain.CLASSES
    )
    v1_rows, v2_rows = (
        [row for row in rows if row.version_label == v] for v in ("v1", "v2")
    )
    for version_rows in (v1_rows, v2_rows):
        assert sorted(row.text_id for row in version_rows) == text_ids
        mean_f1 = plain.mean_f1(
            [(row.given_label, row.predicted) for row in version_rows]
        )
        assert version_rows[0].mean_f1 == pytest.approx(mean_f1) and mean_f1 >= 0.5
    assert (
        v2_rows[0].serving
        == (v2_rows[0].mean_f1 > v1_rows[0].mean_f1)
        != v1_rows[0].serving
    )
    n_train = plain.compute_train_sizes(
        list(plain.load_review_labels(medium_dir).values())
    ).total()
    assert v1_rows[0].n_train == n_train < v2_rows[0].n_train


def test_leakage_check_uses_same_split_as_training(spark, odd_dir):
    reviews = plain.read(odd_dir, "hotel_reviews")
    text_by_id = {
        review["review_id"]: " ".join(plain.tokenize_review(review))
        for review in reviews
    }
    rows = classes.count_split_leakage(spark, odd_dir).collect()
    assert Counter(row[:3] for row in rows) == row_multiset(
        classes.stratified_split(spark, odd_dir)
    )

    text_counts = Counter(text_by_id[row.review_id] for row in rows)
    train_counts = Counter(
        text_by_id[row.review_id] for row in rows if row.split == "train"
    )
    test_ids = [row.review_id for row in rows if row.split == "test"]
    leaked_ids = {
        review_id for review_id in test_ids if train_counts[text_by_id[review_id]]
    }
    assert leaked_ids
    for row in rows:
        text = text_by_id[row.review_id]
        assert row[3:8] == (
            not text,
            text_counts[text],
            train_counts[text],
            row[0] in leaked_ids,
            len(leaked_ids),
        )
        assert row.leaked_pct == pytest.approx(100 * len(leaked_ids) / len(test_ids))


@pytest.mark.usefixtures("as_if_huge")
def test_duplicate_texts_do_not_fan_out_in_shuffle_join(spark):
    samples = [
        ("", "train"),
        (None, "test"),
        *[("twice", "test")] * 2,
        *[("hot", "train")] * 30,
    ]
    rows = [
        (i, *sample)
        for i, sample in enumerate([*samples, ("hot", "test"), ("once", "test")])
    ]
    leakage = split_leakage(
        spark.createDataFrame(rows, "id int, clean_review string, split string")
    )
    assert leakage[1:] == (5, 2, 1)
    assert row_multiset(leakage.reviews, "n_copies", "n_train_copies") == {
        (2, 1): 2,
        (2, 0): 2,
        (31, 30): 31,
        (1, 0): 1,
    }
