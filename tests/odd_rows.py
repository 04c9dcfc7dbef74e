"""Awkward rows for every input table. All of this text is made up for the tests."""

import math
from datetime import UTC, datetime, timedelta

REVIEW_TEXT_PAIRS = [
    (None, None),
    ("", ""),
    ("\t\u00a0", "\u3000\x1c\x85"),
    ("\u200b", None),
    ("  No Positive\u2003", "no negative"),
    ("No Negative", "No Positive"),
    ("I said no", "Negative vibe, piano positively"),
    ("nono positivenegative", "no-positive no  negative"),
    ("NA", "null"),
    ("nan", None),
    (" NA ", "#N/A N/A"),
    ('a "quoted", split\nline\\', '\\" two\r\nbreaks\rhere""'),
    (
        "Café naïve STRASSE \u212aelvin",
        "房间很安静 Тихий номер 👍 x² e\u0301e snake_case 42",
    ),
    ("a b c", "x"),
    ("clean room " * 4_000, "noisy street " * 3_000),
]

SCORES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    2.4,
    2.5,
    5.99,
    6.0,
    7.99,
    8.0,
    10.0,
    10.1,
    -0.0,
]


def _make_review_fields(i: int) -> dict:
    positive, negative = REVIEW_TEXT_PAIRS[i % len(REVIEW_TEXT_PAIRS)]
    return {
        "positive_review": positive,
        "negative_review": negative,
        "review_total_positive_word_counts": None if i % 5 == 0 else i,
        "review_total_negative_word_counts": None if i % 7 == 0 else 2**40,
        "reviewer_score": SCORES[i % len(SCORES)],
        "hotel_name": [None, "", "Odd Inn", " Odd Inn"][i % 4],
    }


_DATES = [
    "2/29/2023",
    "2/29/2024",
    "13/1/2023",
    "02/03/2024",
    "2/3/24",
    " 2/3/2024",
    "2/3/2024\n",
]
_IDS = [-(2**63), 2**63 - 1, -1, 0, *range(1, 27)]

HOTEL_REVIEWS = [
    {
        "review_id": review_id,
        "review_date": _DATES[i % len(_DATES)],
        **_make_review_fields(i),
    }
    for i, review_id in enumerate(_IDS)
]

_MIDNIGHT = datetime(2025, 2, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)
_DAY = timedelta(days=1)

# review_id, written_at, received_at
_EVENTS = [
    (1, None, _MIDNIGHT),
    (2, _MIDNIGHT, _MIDNIGHT - _MICROSECOND),
    (2, _MIDNIGHT - _MICROSECOND, _MIDNIGHT + 40 * _DAY),
    (3, _MIDNIGHT, _MIDNIGHT + _DAY + _MICROSECOND),
    (3, _MIDNIGHT, _MIDNIGHT + _DAY),
    (500, _MIDNIGHT - 20 * _DAY, _MIDNIGHT - 20 * _DAY),
    (500, None, _MIDNIGHT + 30 * _DAY),
    (501, datetime(1969, 12, 31, 23, tzinfo=UTC), _MIDNIGHT),
    *((600 + i, _MIDNIGHT + i * _DAY, _MIDNIGHT + i * _DAY) for i in range(7)),
]

REVIEW_FEED = 2 * [
    {
        "event_id": i,
        "review_id": review_id,
        "written_at": written_at,
        "received_at": received_at,
        **_make_review_fields(i),
    }
    for i, (review_id, written_at, received_at) in enumerate(_EVENTS)
]

LABELED_REVIEWS = [
    {
        "text_id": -2 * i - text_index - 1,
        "review_text": text_pair[text_index],
        "given_label": label,
    }
    for i, text_pair in enumerate(REVIEW_TEXT_PAIRS)
    for text_index, label in enumerate(
        ["NEUTRAL", [None, "", "neutral", "NEUTRAL ", "NEGATIVE"][i % 5]]
    )
]

DOCUMENTS = [
    {"doc_id": -i - 1, "text": text_pair[0]}
    for i, text_pair in enumerate(REVIEW_TEXT_PAIRS)
]

REVIEW_CSV_HEADER = (
    "reviewer_score,positive_review,negative_review,"
    "review_total_positive_word_counts,review_total_negative_word_counts"
)

_FILES = {
    1: [REVIEW_CSV_HEADER],
    2: [
        REVIEW_CSV_HEADER,
        "",
        '9,"two\n\nlines, ""quoted""",ends in \\,1,2',
        "",
        "2.5,nan,, 3 ,+4",
    ],
    3: [
        REVIEW_CSV_HEADER,
        "9,a trailing comma is a field,x,1,2,",
        "9,short",
        ",,,,",
        " ",
        '""',
    ],
    4: [
        REVIEW_CSV_HEADER,
        '"8,3",NA,"NA",12.0,8d',
        "#N/A, NA ,na,1e2,0x1F",
        "1e1,None,none,-0,007",
    ],
    5: ["Reviewer_Score,tags,extra", "9,#hash,1", "9,a,1," + "x," * 40],
    6: [REVIEW_CSV_HEADER, *["7,the very same,record,1,1"] * 6, "10,NULL!,,0,0"],
}

REVIEW_CSV_RECORDS = [
    {
        "record_id": 100 * file_id + record_no,
        "file_id": file_id,
        "record_no": record_no,
        "csv_text": text,
    }
    for file_id, records in _FILES.items()
    for record_no, text in enumerate(records)
]

SCHEMA_CONTRACTS = [
    {"contract_name": name, "contract_json": text}
    for name, text in {
        "no columns": '{"columns": {}}',
        "a list": '{"columns": ["tokens"]}',
        "not an object": "[1]",
        "blank": "",
        "it's odd": '{"columns": {"a`b\'c\\\\ ${x}": "float", "review_id": "integer"}}',
    }.items()
]

LABEL_SCHEMES = [
    {"scheme_name": "falling", "neutral_floor": 9.0, "positive_floor": 3.0}
]

VECTORIZER_CONFIGS = [
    {
        "config_name": "nothing is frequent",
        "max_features": 10,
        "min_df": 10**6,
        "ngram_max": 1,
        "sublinear_tf": False,
        "test_size": 2.0,
    }
]

ROWS_BY_TABLE = {
    "hotel_reviews": HOTEL_REVIEWS,
    "review_feed": REVIEW_FEED,
    "labeled_reviews": LABELED_REVIEWS,
    "documents": DOCUMENTS,
    "review_csv_records": REVIEW_CSV_RECORDS,
    "schema_contracts": SCHEMA_CONTRACTS,
    "label_schemes": LABEL_SCHEMES,
    "vectorizer_configs": VECTORIZER_CONFIGS,
}
