"""Apply saved models to incoming reviews, using the same code as in training."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lodgelex.functions.sql import literal
from lodgelex.operators.features import review_features, with_clean_review
from lodgelex.plans.training import classify_reviews
from lodgelex.plans.version import Version
from lodgelex.schema import REVIEW_TEXT_COLUMNS, SCORE
from lodgelex.sources.tables import Table
from lodgelex.streaming.feed import deduplicate_stream
from lodgelex.streaming.runner import StreamRun, append_stream


def stream_vectors(
    feed: DataFrame, version: Version, table: Table, run: StreamRun
) -> StreamingQuery:
    """Append each event's sparse ``features`` vector and the ``model_version`` that produced it."""
    vectorizer = version.load_vectorizer()
    rules = version.rules()

    def vectorize(events: DataFrame) -> DataFrame:
        return vectorizer.transform(with_clean_review(events, rules=rules)).selectExpr(
            "event_id",
            "review_id",
            "features",
            f"{literal(version.label)} AS model_version",
        )

    return append_stream(
        deduplicate_stream(feed, run, "review_id", *REVIEW_TEXT_COLUMNS),
        vectorize,
        table,
        run,
    )


def stream_predictions(
    feed: DataFrame, version: Version, table: Table, run: StreamRun
) -> StreamingQuery:
    """Append each event's predicted class and the sentiment label derived from its score."""
    scorer = version.load_scorer()
    rules = version.rules()

    def classify(events: DataFrame) -> DataFrame:
        passthrough_columns = ["event_id", "review_id", "sentiment"]
        return classify_reviews(
            scorer, review_features(events, rules=rules), passthrough_columns
        )

    events = deduplicate_stream(feed, run, "review_id", *REVIEW_TEXT_COLUMNS, SCORE)
    return append_stream(events, classify, table, run)
