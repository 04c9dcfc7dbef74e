"""Test review text concatenation, cleaning, tokenization and labelling."""

import itertools
import json
import math
import random

import pytest

from lodgelex.functions import text
from lodgelex.functions.sql import literal, quoted
from lodgelex.operators.features import (
    drop_metadata,
    review_features,
    select_text_and_label,
)
from lodgelex.schema import FEATURE_COLUMNS
from lodgelex.settings import LabelThresholds
from tests import plain
from tests.helpers import plan_of, raw_reviews

# Synthetic cases: (positive_review, negative_review, full_review, clean_review)
TEXT_CASES = [
    (" Great staff!", "No Negative", "Great staff! No Negative", "great staff"),
    ("No Positive", "No Negative", "No Positive No Negative", ""),
    (None, "Room 101, didn't sleep", "Room 101, didn't sleep", "room didn t sleep"),
    (None, None, "", ""),
    ("casino positive", "no negatives", "casino positive no negatives", "casi s"),
    (
        "no-positive",
        "no  negative",
        "no-positive no  negative",
        "no positive no negative",
    ),
    ("I said no", "Negative vibe", "I said no Negative vibe", "i said vibe"),
    ("nono positivenegative", "", "nono positivenegative", "no negative"),
    ("\tCafé ", " naïve\n", "Café   naïve", "caf na ve"),
    ("\u3000\x1f10/10", "\u00a0", "10/10", ""),
    ("\u200b", "", "\u200b", ""),
    ("İSTANBUL", None, "İSTANBUL", "i stanbul"),
]

SCORE_CASES = [
    (-math.inf, "NEGATIVE"),
    (2.4, "NEGATIVE"),
    (5.99, "NEGATIVE"),
    (6.0, "NEUTRAL"),
    (7.99, "NEUTRAL"),
    (8.0, "POSITIVE"),
    (10.1, "POSITIVE"),
    (math.inf, None),
    (math.nan, None),
    (None, None),
]


def _collect_review_features(spark, rows, **options):
    return (
        review_features(raw_reviews(spark, rows), **options)
        .orderBy("review_id")
        .collect()
    )


def test_concatenates_and_cleans_review_text(spark):
    rows = _collect_review_features(
        spark, [(positive, negative, 9.0) for positive, negative, *_ in TEXT_CASES]
    )
    assert [(row.full_review, row.clean_review) for row in rows] == [
        c[2:] for c in TEXT_CASES
    ]
    assert [row.tokens for row in rows[:2]] == ['["great", "staff"]', "[]"]


def test_random_text_features_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["no", "No ", " positive", "NEGATIVE", "ab", "é", "İ", "K", "1", "'"]
    fragments += [*text.WHITESPACE, *" " * 9]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(4_000)]
    for row in _collect_review_features(
        spark, [(*pair, 9.0) for pair in itertools.batched(texts, 2)]
    ):
        tokens = plain.tokenize_review(row)
        assert row.full_review == f"{row.positive_review} {row.negative_review}".strip()
        assert (row.clean_review, row.tokens) == (" ".join(tokens), json.dumps(tokens))


def test_score_bins_have_inclusive_lower_bounds(spark):
    rows = _collect_review_features(
        spark, [("a", "b", score) for score, _ in SCORE_CASES]
    )
    assert [row.sentiment for row in rows] == [label for _, label in SCORE_CASES]


def test_label_thresholds_are_configurable_and_strictly_increasing(spark):
    rows = _collect_review_features(
        spark,
        [("a", "b", score) for score in (4.9, 5.0, 7.0)],
        cuts=LabelThresholds(5, 7),
    )
    assert tuple(row.sentiment for row in rows) == plain.CLASSES
    with pytest.raises(ValueError, match="floor"):
        LabelThresholds(7.5, 7.5)


def test_drop_metadata_removes_only_exact_name_matches(spark):
    df = spark.createDataFrame([(1.0, 2.0, "x", "y")], ["LAT", "lng", "tags", "b"])
    assert drop_metadata(df).columns == ["LAT", "b"]


def test_tokens_round_trip_through_json(spark):
    df = spark.createDataFrame([("a bb a",), ("",)], "clean string")
    round_trip_expr = text.tokens_from_json(text.tokens_to_json("clean"))
    rows = df.selectExpr(
        round_trip_expr, text.tokens("clean"), text.token_count("clean")
    ).collect()
    assert [tuple(row) for row in rows] == [
        (["a", "bb", "a"], ["a", "bb", "a"], 3),
        ([], [], 0),
    ]


def test_null_text_becomes_empty_string_in_model_input(spark):
    stored_df = spark.createDataFrame(
        [(None, None)], "clean_review string, sentiment string"
    )
    assert tuple(select_text_and_label(stored_df).first()) == ("", None)


def test_literals_and_identifiers_round_trip_through_sql(spark):
    values = ["it's", "a\\nb\\", "${spark.app.name}", '%_\n"']
    values += [-(2**63), 0.1, -math.inf, True, None]
    columns = [
        f"{literal(value)} AS {quoted(f'a`.{i}')}" for i, value in enumerate(values)
    ]
    row = spark.range(1).selectExpr(*columns).first()
    assert row.asDict() == {f"a`.{i}": value for i, value in enumerate(values)}


def test_feature_plan_prunes_columns_and_has_no_shuffle_or_python_udf(spark, odd_dir):
    features_df = review_features(
        spark.read.parquet(f"{odd_dir}/hotel_reviews.parquet")
    )
    assert set(features_df.columns) == {"review_id", *FEATURE_COLUMNS}
    assert not any(
        keyword in plan_of(features_df)
        for keyword in ("Exchange", "Python", "hotel_address")
    )
