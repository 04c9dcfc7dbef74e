"""Shared SQL fragments for the DuckDB reference queries.

They implement the rules as simply as possible and intentionally share no logic with the Spark code.
"""

from lodgelex.functions.fields import NULL_MARKERS
from lodgelex.schema import RAW_COLUMNS

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"

MISSING = "('', " + ", ".join(f"'{marker}'" for marker in NULL_MARKERS) + ")"
INTEGER = r"' *[+-]?\d+ *'"
DECIMAL = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"

CLASSES = "(VALUES ('NEGATIVE'), ('NEUTRAL'), ('POSITIVE')) classes(sentiment)"

EVENTS = "(SELECT DISTINCT * FROM review_feed)"

LATEST_EDITS = """(
    SELECT * FROM review_feed
    QUALIFY row_number() OVER (
        PARTITION BY review_id ORDER BY written_at DESC NULLS LAST, event_id DESC) = 1
)"""

CURRENT_REVIEWS = f"""(
    SELECT * FROM hotel_reviews WHERE review_id NOT IN (SELECT review_id FROM review_feed)
    UNION ALL BY NAME
    SELECT * FROM {LATEST_EDITS}
)"""

EVENT_DAY = "CAST(make_timestamp(epoch_us(written_at)) AS DATE)"


def stripped(text_expr: str) -> str:
    """Build a SQL expression that trims leading and trailing whitespace."""
    return f"regexp_replace({text_expr}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def token_list(text_expr: str) -> str:
    """Build a SQL expression that cleans and tokenizes raw text."""
    cleaned = f"regexp_replace(lower(coalesce({text_expr}, '')), 'no positive|no negative', ' ', 'g')"
    return f"regexp_extract_all({cleaned}, '[a-z]+')"


def sentiment(neutral_floor: object = 6, positive_floor: object = 8) -> str:
    """Build a SQL expression that maps ``reviewer_score`` to a sentiment label."""
    return f"""CASE
        WHEN reviewer_score IS NULL OR isnan(reviewer_score) OR reviewer_score = 'inf' THEN NULL
        WHEN reviewer_score < {neutral_floor} THEN 'NEGATIVE'
        WHEN reviewer_score < {positive_floor} THEN 'NEUTRAL'
        ELSE 'POSITIVE' END"""


def tokenized(source: str, text_expr: str) -> str:
    """Build a subquery adding ``token_list``, ``n_tokens``, ``clean_review`` and ``tokens``."""
    return f"""(
        SELECT *,
            len(token_list) AS n_tokens,
            coalesce(array_to_string(token_list, ' '), '') AS clean_review,
            replace(CAST(to_json(token_list) AS VARCHAR), ',', ', ') AS tokens
        FROM (SELECT *, {token_list(text_expr)} AS token_list FROM {source})
    )"""


def features(
    source: str = "hotel_reviews", thresholds: tuple[int, int] = (6, 8)
) -> str:
    """Build a subquery adding the feature columns to ``source``."""
    full_review = stripped("concat(positive_review, ' ', negative_review)")
    columns = f"*, {full_review} AS full_review, {sentiment(*thresholds)} AS sentiment"
    return tokenized(f"(SELECT {columns} FROM {source})", "full_review")


FEATURES = features()
LABELED_TEXTS = tokenized("labeled_reviews", "review_text")

QUALITY_COUNTS = f"""
    count(*) FILTER (review_total_negative_word_counts IS NULL
        OR review_total_positive_word_counts IS NULL) AS n_null_counts,
    count(*) FILTER (reviewer_score IS NULL OR isnan(reviewer_score)) AS n_score_missing,
    count(*) FILTER (reviewer_score < 2.5) AS n_score_below,
    count(*) FILTER (reviewer_score > 10 AND NOT isnan(reviewer_score)) AS n_score_above,
    count(*) FILTER ({stripped("positive_review")} = 'No Positive') AS n_no_positive,
    count(*) FILTER ({stripped("negative_review")} = 'No Negative') AS n_no_negative,
    count(*) FILTER (full_review = '') AS n_empty,
    n_null_counts + n_score_missing + n_score_below + n_score_above = 0 AS passed
"""

FAILURE_REASONS = """concat_ws(',',
    if(review_total_negative_word_counts IS NULL
        OR review_total_positive_word_counts IS NULL, 'wrong_type', NULL),
    if(reviewer_score IS NULL OR isnan(reviewer_score), 'score_missing', NULL),
    if(reviewer_score < 2.5, 'score_below', NULL),
    if(reviewer_score > 10 AND NOT isnan(reviewer_score), 'score_above', NULL),
    if(sentiment IS NULL, 'label_unknown', NULL))"""

CLASS_COUNTS = """
    count(*) FILTER (sentiment = 'NEGATIVE') AS n_negative,
    count(*) FILTER (sentiment = 'NEUTRAL') AS n_neutral,
    count(*) FILTER (sentiment = 'POSITIVE') AS n_positive
"""

_CSV_FIELDS = """(
    SELECT *, list_transform(
        regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
    ) AS fields
    FROM review_csv_records
)"""

CSV_HEADERS = (
    f"(SELECT file_id, fields AS names FROM {_CSV_FIELDS} WHERE record_no = 0)"
)

CSV_RECORDS = f"""(
    SELECT file_id, names, fields, len(fields) > len(names) AS rejected
    FROM {_CSV_FIELDS} JOIN {CSV_HEADERS} USING (file_id)
    WHERE record_no <> 0 AND csv_text <> ''
)"""


def _csv_value(name: str, data_type: str) -> str:
    field = f"fields[list_position(names, '{name}')]"
    if data_type == "string":
        return f"if({field} IN {MISSING}, NULL, {field}) AS {name}"
    pattern = INTEGER if data_type == "bigint" else DECIMAL
    cast_expr = f"TRY_CAST({field} AS {data_type})"
    return f"if(regexp_full_match({field}, {pattern}), {cast_expr}, NULL) AS {name}"


CSV_TYPED = f"""(
    SELECT file_id, rejected, {", ".join(_csv_value(*column) for column in RAW_COLUMNS.items())}
    FROM {CSV_RECORDS}
)"""

CSV_REVIEWS = f"(SELECT * EXCLUDE (rejected) FROM {CSV_TYPED} WHERE NOT rejected)"


def term_counts(documents: str, key: str, ngram_max: object = 2) -> str:
    """Build a subquery for ``key``, ``term`` and ``tf`` from the documents' ``token_list``."""
    return f"""(
        WITH words AS (
            SELECT {key}, {ngram_max} AS longest,
                unnest(token_list) AS word, generate_subscripts(token_list, 1) AS place
            FROM {documents}
        ), runs AS (
            SELECT {key}, list(word) OVER (
                PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND longest - 1 FOLLOWING
            ) AS run
            FROM words WHERE len(word) > 1
        )
        SELECT {key}, array_to_string(run[1:n], ' ') AS term, count(*) AS tf
        FROM (SELECT *, generate_subscripts(run, 1) AS n FROM runs)
        GROUP BY ALL
    )"""


def frequent_terms(documents: str = FEATURES, key: str = "review_id") -> str:
    """Build a subquery for the ``df``, ``cf`` and ``idf`` of each term in at least 5 documents."""
    return f"""(
        SELECT term, count(*) AS df, CAST(sum(tf) AS BIGINT) AS cf,
            1 + ln((1 + (SELECT count(*) FROM {documents})) / (1 + count(*))) AS idf
        FROM {term_counts(documents, key)}
        GROUP BY term
        HAVING count(*) >= 5
    )"""


def vocabulary(
    documents: str = FEATURES, key: str = "review_id", cap: int = 20_000
) -> str:
    """Build a subquery for the top ``cap`` frequent terms by ``cf``, adding ``term_index``."""
    return f"""(
        SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, df, cf, idf
        FROM (SELECT * FROM {frequent_terms(documents, key)} ORDER BY cf DESC, term LIMIT {cap})
    )"""


def weights(
    documents: str = FEATURES, key: str = "review_id", model: str | None = None
) -> str:
    """Build a long-format TF-IDF subquery. ``model`` defaults to the documents' own vocabulary."""
    return f"""(
        SELECT *, raw_weight / sqrt(sum(raw_weight ** 2) OVER (PARTITION BY {key})) AS weight
        FROM (
            SELECT {key}, term, term_index, (1 + ln(tf)) * idf AS raw_weight
            FROM {term_counts(documents, key)}
            JOIN {model or vocabulary(documents, key)} USING (term)
        )
    )"""


VOCABULARY = vocabulary()
WEIGHTS = weights()


def train_counts(class_sizes: str, group_key: str) -> str:
    """Build a subquery adding each class's ``n_train``, given ``n_rows`` and ``test_size``."""
    return f"""(
        WITH totals AS (
            SELECT *, sum(n_rows) OVER (PARTITION BY {group_key}) AS n,
                n - CAST(if(test_size < 1, ceil(test_size * n), floor(test_size)) AS BIGINT) AS t
            FROM {class_sizes}
        ), shares AS (
            SELECT *, n_rows * t // n AS whole, n_rows * t - whole * n AS remainder FROM totals
        )
        SELECT *, CAST(whole + if(
            row_number() OVER (PARTITION BY {group_key} ORDER BY remainder DESC, sentiment)
                <= t - sum(whole) OVER (PARTITION BY {group_key}), 1, 0) AS BIGINT) AS n_train
        FROM shares
    )"""
