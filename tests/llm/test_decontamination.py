"""Test benchmark n-gram matching against a brute-force search."""

from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pytest

from lodgelex.llm import decontamination
from lodgelex.llm.decontamination import ScanSettings
from lodgelex.llm.words import ALPHANUMERIC_TOKEN_TABLE, Words
from tests.helpers import row_multiset, plan_of
from tests.llm.corpora import corpus, plain_words, make_random_text

PASSAGE = make_random_text(1, 25).split()
ITEMS = [
    (2, " ".join(PASSAGE)),
    (10, " ".join(PASSAGE[5:17])),
    (3, "Où est Ça?"),
    (3, "Où est Ça?"),
    (None, "lonely"),
    *[(4, None), (5, "?!")],
]
ROWS = [
    (1, "Before: " + ", ".join(PASSAGE).upper() + ". After"),
    (2, " ".join(PASSAGE[:9])),
    (3, " ".join(PASSAGE[9:])),
    (4, "😀 où  EST_Ça, but not où est ça; où est Ça"),
    (5, make_random_text(5, 150_000) + " " + " ".join(PASSAGE[-10:])),
    *[
        (6, None),
        (7, ""),
        (None, "so lonely"),
        (8, "lonely"),
        (8, "lonely"),
        (9, "lonelyness"),
    ],
]


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(ITEMS, "item_id bigint, text string")


def compute_expected_contamination(doc_id, text):
    ngram_index = {}
    for item_id, item_text in ITEMS:
        words = plain_words(item_text)
        for i in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(tuple(words[i : i + 10]), set()).add(
                str(item_id or "")
            )
    words = plain_words(text)
    matched_positions = set()
    matched_ids = set()
    for width in set(map(len, ngram_index)):
        for i in range(len(words) - width + 1):
            if item_ids := ngram_index.get(tuple(words[i : i + width])):
                matched_positions.update(range(i, i + width))
                matched_ids |= item_ids
    return (
        doc_id,
        len(words),
        len(matched_positions),
        len(matched_ids),
        ",".join(sorted(matched_ids)),
    )


@pytest.mark.parametrize("settings", [ScanSettings(), ScanSettings(broadcast_bytes=90)])
def test_single_and_multi_pass_scans_match_brute_force(spark, items, settings):
    result = decontamination.find_contamination(corpus(spark, ROWS), items, settings)
    assert "hashpartitioning" not in plan_of(result)
    columns = (
        "doc_id",
        "n_words",
        "n_hit",
        "size(item_ids)",
        "array_join(item_ids, ',')",
    )
    assert row_multiset(result, *columns) == Counter(
        compute_expected_contamination(*row) for row in ROWS
    )


def test_removes_contaminated_spans_or_documents(spark, items):
    docs = corpus(spark, [row for row in ROWS if row[0] != 5])
    spans = (
        decontamination.find_contamination(docs, items)
        .filter("doc_id = 4")
        .first()
        .spans
    )
    assert [ROWS[3][1][span.start : span.stop] for span in spans] == [
        "où  EST_Ça",
        "où est Ça",
    ]
    texts = {
        r.doc_id: r.text
        for r in decontamination.remove_contaminated_spans(docs, items).collect()
    }
    assert (texts[1], texts[2], texts[6], texts[8]) == (
        "Before: . After",
        ROWS[1][1],
        None,
        "",
    )
    clean_docs = decontamination.drop_contaminated(docs, items)
    assert row_multiset(clean_docs, "doc_id", "finding") == Counter(
        (i, "decoy") for i in (2, 6, 7, 9)
    )
    assert (
        decontamination.drop_contaminated(docs, items.limit(0)).count() == len(ROWS) - 1
    )


def test_hash_collision_is_not_a_match():
    windows = decontamination._WindowSet.of(
        pa.table({"item_id": ["1"], "text": ["one two"]}), 10
    )
    words = Words.split([b"One, two"], ALPHANUMERIC_TOKEN_TABLE)
    assert windows.occurrences(words) == [(0, 0, 2, {"1"})]
    assert (
        replace(windows, data=windows.data.replace(b"two", b"six")).occurrences(words)
        == []
    )
