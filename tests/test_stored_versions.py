"""Tests that a version's vectors and train split are stored compactly and losslessly."""

import random
from pathlib import Path

import pytest

from lodgelex.operators.features import review_features
from lodgelex.plans import version as versions
from lodgelex.plans.vectorize import split_features, vectorize
from tests.helpers import row_multiset, raw_reviews


@pytest.fixture(scope="module")
def features(spark):
    # Generate synthetic reviews from random two-letter words.
    rng = random.Random(0)
    words = [a + b for a in "bcdfghklmn" for b in "aeiou"]
    texts = [" ".join(rng.choices(words, k=20)) for _ in range(3000)]
    rows = [(text, None, 3.0 + i % 7) for i, text in enumerate([*texts, "", None])]
    return review_features(raw_reviews(spark, rows)).coalesce(1)


def _get_table_size_bytes(table):
    return sum(path.stat().st_size for path in Path(table.path).glob("part-*/part-*"))


def test_stored_vectors_are_lossless_and_smaller_than_raw_doubles(workspace, features):
    version = workspace.version()
    baseline_table = workspace.version("full").vectors
    stored = vectorize(features, version)
    computed_df = stored.vectorizer.transform(stored.vectors.drop("features"))
    baseline_table.save(computed_df)

    expected = sorted(computed_df.collect())
    assert (
        sorted(stored.vectors.collect())
        == expected
        == sorted(baseline_table.read().collect())
    )
    assert stored.vectors.dtypes == computed_df.dtypes
    assert _get_table_size_bytes(version.vectors) < 0.6 * _get_table_size_bytes(
        baseline_table
    )


def test_large_train_split_is_compressed(workspace, features, monkeypatch):
    baseline = workspace.version("short")
    compressed = workspace.version("long")
    split_features(features, baseline)
    monkeypatch.setattr(versions, "MAX_PLAIN_SPLIT_ROWS", 1000, raising=False)
    split_features(features, compressed)

    assert row_multiset(compressed.train_split.read()) == row_multiset(
        baseline.train_split.read()
    )
    assert (
        compressed.train_split.verify().fingerprint
        == baseline.train_split.head().fingerprint
    )
    assert _get_table_size_bytes(compressed.train_split) < 0.6 * _get_table_size_bytes(
        baseline.train_split
    )
