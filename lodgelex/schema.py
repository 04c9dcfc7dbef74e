"""Column names and types for each data layer."""

# Raw layer schema: each source file column and its Spark type, in the usual file order.
RAW_COLUMNS = {
    "hotel_address": "string",
    "additional_number_of_scoring": "bigint",
    "review_date": "string",
    "average_score": "double",
    "hotel_name": "string",
    "reviewer_nationality": "string",
    "negative_review": "string",
    "review_total_negative_word_counts": "bigint",
    "total_number_of_reviews": "bigint",
    "positive_review": "string",
    "review_total_positive_word_counts": "bigint",
    "total_number_of_reviews_reviewer_has_given": "bigint",
    "reviewer_score": "double",
    "tags": "string",
    "days_since_review": "string",
    "lat": "double",
    "lng": "double",
}

REVIEW_TEXT_COLUMNS = ("negative_review", "positive_review")
WORD_COUNTS = ("review_total_negative_word_counts", "review_total_positive_word_counts")
SCORE = "reviewer_score"

KEPT_COLUMNS = (*REVIEW_TEXT_COLUMNS, *WORD_COUNTS, SCORE)
METADATA_COLUMNS = tuple(column for column in RAW_COLUMNS if column not in KEPT_COLUMNS)
FEATURE_COLUMNS = (*KEPT_COLUMNS, "full_review", "clean_review", "tokens", "sentiment")

# Source headers capitalize every word except "of". Three columns don't follow this convention.
SOURCE_COLUMN_NAMES = {
    name: name.title().replace("_Of_", "_of_")
    for name in RAW_COLUMNS
    if name not in ("days_since_review", "lat", "lng")
}

# Review identifiers: a content-derived key for raw files, or the existing ID of a typed table.
REVIEW_KEYS = ("review_key", "review_id")

# Sentiment classes, in ascending score order.
SENTIMENTS = ("NEGATIVE", "NEUTRAL", "POSITIVE")

# Placeholder text the booking form inserts when a guest leaves a review field blank.
PLACEHOLDERS = {"positive_review": "No Positive", "negative_review": "No Negative"}

# Inclusive bounds of the valid score range.
MIN_SCORE = 2.5
MAX_SCORE = 10.0
