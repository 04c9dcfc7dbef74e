"""Settings that define a dataset version: review rules, label thresholds, split and vectorizer."""

import math
from dataclasses import dataclass

from lodgelex.errors import InvalidSettingError
from lodgelex.schema import MAX_SCORE, MIN_SCORE, PLACEHOLDERS


@dataclass(frozen=True)
class ReviewRules:
    """The review form's placeholders for blank text fields and its valid score range.

    Cleaning removes every placeholder from both text columns. The score bounds are inclusive.
    """

    positive_placeholders: tuple[str, ...] = (PLACEHOLDERS["positive_review"],)
    negative_placeholders: tuple[str, ...] = (PLACEHOLDERS["negative_review"],)
    lowest_score: float = MIN_SCORE
    highest_score: float = MAX_SCORE

    def __post_init__(self) -> None:
        if not -math.inf < self.lowest_score <= self.highest_score < math.inf:
            raise InvalidSettingError(
                f"the ends of the scale must be numbers in order: {self}"
            )
        for field_name in ("positive_placeholders", "negative_placeholders"):
            phrases = getattr(self, field_name)
            if isinstance(phrases, str) or not all(phrases):
                raise InvalidSettingError(
                    f"placeholders are a list of non-empty phrases: {self}"
                )
            object.__setattr__(self, field_name, tuple(phrases))

    @property
    def phrases(self) -> list[str]:
        """All placeholders, lowercased for matching during text cleaning."""
        all_placeholders = (*self.positive_placeholders, *self.negative_placeholders)
        return sorted({phrase.lower() for phrase in all_placeholders})

    def placeholders(self, text_column: str) -> tuple[str, ...]:
        """Return the placeholders for the given review text column."""
        is_positive = text_column == "positive_review"
        return self.positive_placeholders if is_positive else self.negative_placeholders


@dataclass(frozen=True)
class LabelThresholds:
    """Minimum scores for the neutral and positive classes."""

    neutral_floor: float = 6.0
    positive_floor: float = 8.0

    def __post_init__(self) -> None:
        if not self.neutral_floor < self.positive_floor:
            raise InvalidSettingError(f"the floors of the classes must rise: {self}")


@dataclass(frozen=True)
class SplitSettings:
    """Train/test split settings. ``test_size`` is a fraction if below 1, otherwise a row count."""

    test_size: float = 0.2
    random_state: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.test_size < math.inf:
            raise InvalidSettingError(
                f"the test size must be a positive number: {self}"
            )

    def test_rows(self, n_rows: int) -> int:
        """Return the test set size for a dataset of ``n_rows`` rows."""
        if self.test_size < 1:
            return math.ceil(self.test_size * n_rows)
        return math.floor(self.test_size)


@dataclass(frozen=True)
class VectorizerSettings:
    """Settings for vocabulary selection and term frequency weighting.

    A term is an n-gram of 1 to ``ngram_max`` words. Of the terms found in at least ``min_df``
    reviews, the ``max_features`` most frequent are kept (no limit if ``None``). With
    ``sublinear_tf``, a term frequency ``tf`` is scaled to ``1 + ln(tf)``.
    """

    max_features: int | None = 20_000
    min_df: int = 5
    ngram_max: int = 2
    sublinear_tf: bool = True

    def __post_init__(self) -> None:
        if self.ngram_max < 1:
            raise InvalidSettingError(f"a term has at least one word: {self}")
        if self.max_features is not None and self.max_features < 0:
            raise InvalidSettingError(f"the vocabulary cap cannot be negative: {self}")

    def vocabulary_size(self, n_frequent: int) -> int:
        """Return the vocabulary size for ``n_frequent`` terms, capped at ``max_features``."""
        return (
            n_frequent
            if self.max_features is None
            else min(self.max_features, n_frequent)
        )


@dataclass(frozen=True)
class BuildSettings:
    """All settings that control how a dataset is built from raw input."""

    cuts: LabelThresholds = LabelThresholds()
    split: SplitSettings = SplitSettings()
    vectorizer: VectorizerSettings = VectorizerSettings()
    rules: ReviewRules = ReviewRules()
