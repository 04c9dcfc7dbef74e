"""Tests for stratified splits, stable splits and cross-validation folds."""

import math
from collections import Counter

import pytest

from lodgelex.operators import split
from lodgelex.queries import classes
from lodgelex.settings import SplitSettings
from tests import plain
from tests.helpers import row_multiset, plan_of


def _make_reviews_df(spark, n_rows):
    label_expr = f"if(id * 10 < {n_rows}, 'NEGATIVE', if(id * 3 < {n_rows}, 'NEUTRAL', 'POSITIVE'))"
    return spark.range(n_rows).selectExpr("id", f"{label_expr} AS sentiment")


def _collect_test_ids(split_df):
    return {row.id for row in split_df.filter("split = 'test'").collect()}


@pytest.mark.parametrize(
    ("sizes", "test_size", "train"),
    [
        ((10, 25, 65), 0.2, (8, 20, 52)),
        ((19, 49, 126), 0.2, (15, 39, 101)),
        ((4, 4, 3), 0.2, (3, 3, 2)),
        ((6, 6, 6), 0.2, (5, 5, 4)),
        ((10, 25, 65), 50.9, (5, 13, 32)),
        ((10**12, 10**12, 10**12), 0.2, (8 * 10**11,) * 3),
    ],
)
def test_train_counts_are_allocated_by_largest_remainder(sizes, test_size, train):
    class_sizes = dict(zip(plain.CLASSES, sizes, strict=True))
    assert (
        tuple(
            split.allocate_train_counts(class_sizes, SplitSettings(test_size)).values()
        )
        == train
    )


@pytest.mark.parametrize(
    ("sizes", "test_size"),
    [((3, 3, 3), 0.2), ((1, 10, 10), 0.2), ((5, 5, 5), 13), ((5, 5, 5), 99)],
)
def test_rejects_split_that_cannot_include_every_class(sizes, test_size):
    with pytest.raises(split.ImpossibleSplitError):
        split.allocate_train_counts(
            dict(zip(plain.CLASSES, sizes, strict=True)), SplitSettings(test_size)
        )


def test_rejects_unlabelled_rows(spark):
    df = _make_reviews_df(spark, 50).selectExpr(
        "id", "nullif(sentiment, 'NEUTRAL') AS sentiment"
    )
    with pytest.raises(ValueError, match="without a sentiment"):
        split.with_stratified_split(df, "id")


@pytest.mark.parametrize("limits", ["as_if_huge", None])
@pytest.mark.parametrize("key", ["id", "string(id)"])
def test_stratified_split_matches_per_class_hash_ranking(request, spark, limits, key):
    if limits:
        request.getfixturevalue(limits)
    df = _make_reviews_df(spark, 1_003).selectExpr("*", f"{key} AS key")
    ranked = df.selectExpr("*", "xxhash64(42L, key) AS hash").orderBy("hash").collect()
    train_quotas = plain.compute_train_sizes([row.sentiment for row in ranked])
    expected = set()
    for row in ranked:
        train_quotas[row.sentiment] -= 1
        if train_quotas[row.sentiment] < 0:
            expected.add(row.id)
    assert (
        _collect_test_ids(split.with_stratified_split(df.repartition(7), "key"))
        == expected
    )


def test_split_depends_on_seed_not_id_order(spark):
    df = _make_reviews_df(spark, 2_000)
    split_df = split.with_stratified_split(df, "id")
    default_ids = _collect_test_ids(split_df)
    reseeded_ids = _collect_test_ids(
        split.with_stratified_split(df, "id", SplitSettings(random_state=43))
    )
    assert len(default_ids) == len(reseeded_ids) == 400
    assert 50 < len(default_ids & reseeded_ids) < 110
    assert 170 < sum(i < 1_000 for i in default_ids) < 230
    assert not any(node in plan_of(split_df) for node in ("Exchange", "Window", "Join"))


@pytest.mark.usefixtures("as_if_huge")
def test_rows_with_same_key_are_assigned_to_same_split(spark):
    df = spark.range(300).selectExpr(
        "if(id < 290, 0, id) AS id", "'NEUTRAL' AS sentiment"
    )
    split_counts = row_multiset(split.with_stratified_split(df, "id"), "id", "split")
    assert (split_counts.total(), len(split_counts)) == (300, 11)


def test_folds_are_balanced_within_each_class(spark):
    df = _make_reviews_df(spark, 101)
    fold_expr, sizes = split.fold_number(
        split.ShuffledClasses(df, "id", "sentiment", 42), 4
    )
    actual = row_multiset(df, fold_expr, "sentiment")
    assert actual == Counter(
        {(f, label): sizes[f][label] for f in sizes for label in plain.CLASSES}
    )
    for label in plain.CLASSES:
        counts = [actual[fold, label] for fold in range(1, 5)]
        assert max(counts) - min(counts) <= 1


def test_reviews_are_split_with_exact_class_sizes(spark, odd_dir):
    labels = plain.load_review_labels(odd_dir)
    split_rows = classes.stratified_split(spark, odd_dir).collect()
    assert sorted((row.review_id, row.sentiment) for row in split_rows) == sorted(
        labels.items()
    )
    train_counts = Counter(row.sentiment for row in split_rows if row.split == "train")
    assert train_counts == plain.compute_train_sizes(list(labels.values()))


def test_stable_split_approximates_test_fraction_per_class(spark, medium_dir):
    split_counts = row_multiset(
        classes.approx_stable_split(spark, medium_dir), "sentiment", "split"
    )
    for label, size in Counter(plain.load_review_labels(medium_dir).values()).items():
        assert split_counts[label, "test"] + split_counts[label, "train"] == size
        assert abs(split_counts[label, "test"] - 0.2 * size) <= 2 * math.sqrt(size) + 1


def test_stable_split_preserves_assignments_when_rows_are_added(spark):
    ids_before, ids_after = (
        _collect_test_ids(split.with_stable_split(_make_reviews_df(spark, n), "id"))
        for n in (300, 900)
    )
    assert ids_before == {i for i in ids_after if i < 300}
