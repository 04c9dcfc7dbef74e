"""Incremental metrics over the feed: data quality, class distribution and term frequencies.

Each micro-batch is aggregated independently and merged into a keyed table. The cost is therefore
proportional to the batch size, and a late event updates its day no matter how late it arrives.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lodgelex.functions import dates, labels, vectors
from lodgelex.functions.sql import literal, to_aliased_columns, percentage
from lodgelex.operators import terms, validation
from lodgelex.operators.features import (
    with_clean_review,
    with_full_review,
    with_sentiment,
)
from lodgelex.schema import REVIEW_TEXT_COLUMNS, KEPT_COLUMNS, SCORE
from lodgelex.settings import ReviewRules, VectorizerSettings
from lodgelex.sources.keyed_table import KeyedTable
from lodgelex.streaming.feed import deduplicate_stream
from lodgelex.streaming.runner import StreamRun, merge_stream


class Monitor(ABC):
    """Base class that aggregates the feed's ``columns`` by ``keys`` into a table at ``path``."""

    keys: tuple[str, ...]
    columns: tuple[str, ...]

    def __init__(
        self, spark: SparkSession, path: str, rules: ReviewRules = ReviewRules()
    ):
        self.rules = rules
        self.counts = KeyedTable(spark, path, self.keys, self._add_up)

    def start(self, feed: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start a streaming query that counts each event exactly once."""
        events = deduplicate_stream(feed, run, *self.columns)
        return merge_stream(events, self.count, self.counts, run)

    @abstractmethod
    def count(self, events: DataFrame) -> DataFrame:
        """Return the count increments for a batch of events."""

    @abstractmethod
    def report(self) -> DataFrame:
        """Return the metrics as of the last completed batch."""

    def _add_up(self, df: DataFrame) -> DataFrame:
        sums = {
            column: f"sum({column})" for column in df.columns if column not in self.keys
        }
        return df.groupBy(*self.keys).agg(*to_aliased_columns(sums))


class DailyQuality(Monitor):
    """Data quality checks per UTC event date. Failures are reported but do not stop the stream."""

    keys = ("event_day",)
    columns = ("written_at", "received_at", *KEPT_COLUMNS)

    def count(self, events: DataFrame) -> DataFrame:
        """Count events, late arrivals (over 24 hours after ``written_at``), errors and warnings."""
        delay = f"{dates.to_epoch_micros('received_at')} - {dates.to_epoch_micros('written_at')}"
        counts = {
            "n_events": "count(*)",
            "n_late": f"count_if({delay} > {dates.MICROS_PER_DAY})",
            **validation.quality_counts(self.rules),
        }
        day = to_aliased_columns({"event_day": dates.to_utc_date("written_at")})
        return with_full_review(events).groupBy(*day).agg(*to_aliased_columns(counts))

    def report(self) -> DataFrame:
        """Return the counts and validation result for each day."""
        return validation.with_verdict(self.counts.read())


class WeeklyClassShares(Monitor):
    """Class counts per hotel over a seven-day sliding window with a step of one UTC day."""

    keys = ("hotel_name", "window_start")
    columns = ("hotel_name", "written_at", SCORE)
    window_days = 7

    def count(self, events: DataFrame) -> DataFrame:
        """Pre-aggregate events by day, then explode the daily counts into their windows."""
        counts = {"n_events": "count(*)", **labels.class_counts()}
        window_starts = ", ".join(
            f"date_sub(day, {offset})" for offset in range(self.window_days)
        )
        return (
            with_sentiment(events.filter("written_at IS NOT NULL"))
            .groupBy(
                "hotel_name",
                *to_aliased_columns({"day": dates.to_utc_date("written_at")}),
            )
            .agg(*to_aliased_columns(counts))
            .selectExpr(
                "hotel_name",
                f"explode(array({window_starts})) AS window_start",
                *counts,
            )
        )

    def report(self) -> DataFrame:
        """Return the counts and percentage of negative reviews for each window."""
        negative_pct = percentage("n_negative", "n_events")
        return self.counts.read().selectExpr("*", f"{negative_pct} AS negative_pct")


class TermFrequencies(Monitor):
    """Per-term statistics. Rare terms are retained because later batches may raise their counts."""

    keys = ("term",)
    columns = REVIEW_TEXT_COLUMNS

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: ReviewRules = ReviewRules(),
        settings: VectorizerSettings = VectorizerSettings(),
    ):
        super().__init__(spark, path, rules)
        self.settings = settings

    def count(self, events: DataFrame) -> DataFrame:
        """Compute term statistics, treating each event as one document."""
        documents = with_clean_review(events, rules=self.rules)
        return terms.term_statistics(documents, "clean_review", self.settings.ngram_max)

    def report(self) -> DataFrame:
        """Return the terms that currently meet the minimum document frequency, with their IDF."""
        statistics = self.counts.read()
        corpus = statistics.filter(f"term = {terms.EMPTY_TERM}").selectExpr(
            terms.corpus_size_expr()
        )
        idf = vectors.idf("df", literal(corpus.first()[0]))
        frequent_terms = statistics.filter(terms.is_frequent(self.settings.min_df))
        return frequent_terms.selectExpr("*", f"{idf} AS idf")
