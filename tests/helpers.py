"""Helpers for building small test inputs and inspecting results and query plans."""

import contextlib
import io
import random
from collections import Counter

from tests.odd_rows import REVIEW_CSV_HEADER

RAW_SCHEMA = (
    "review_id bigint, positive_review string, negative_review string, reviewer_score double, "
    "review_total_positive_word_counts bigint, review_total_negative_word_counts bigint"
)

_WORDS = "room clean staff noisy bed view small friendly breakfast cold a street quiet lift".split()


def raw_reviews(spark, rows):
    """Create a raw reviews DataFrame from ``(positive, negative, score)``, with ids from 0."""
    return spark.createDataFrame(
        [(i, *row, 1, 1) for i, row in enumerate(rows)], RAW_SCHEMA
    )


def random_texts(count, seed=0):
    """Word salad of 0 to 11 words, made up for the tests."""
    rng = random.Random(seed)
    return [" ".join(rng.choices(_WORDS, k=rng.randrange(12))) for _ in range(count)]


def row_multiset(rows, *columns):
    """Collect the rows as a multiset of tuples."""
    return Counter(
        map(tuple, (rows.selectExpr(*columns) if columns else rows).collect())
    )


def inject_task_failure(rows, column="id", value=2):
    """Pass rows through unchanged, but fail any task that encounters ``value`` in ``column``."""
    return rows.filter(
        f"isnull(assert_true({column} <> {value}, 'a failure made up for the test'))"
    )


def plan_of(rows):
    """Return the physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        rows.explain()
    return output.getvalue()


def file_states(directory):
    """Return the size and modification time of every file under a directory."""
    paths = (path for path in directory.rglob("*") if path.is_file())
    return {path: (path.stat().st_size, path.stat().st_mtime_ns) for path in paths}


def write_delivery(path, seed=0, last_score="9"):
    """Write a raw CSV file of 30 reviews, which is valid unless ``last_score`` is invalid."""
    scores = [*(3 + i % 8 for i in range(29)), last_score]
    reviews = zip(scores, random_texts(30, seed), strict=True)
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = [
        REVIEW_CSV_HEADER,
        *(f"{score},{text},No Negative,1,0" for score, text in reviews),
    ]
    path.write_text("\n".join(lines) + "\n")
