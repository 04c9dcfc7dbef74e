"""Test exact deduplication against a dict-based reference, including under heavy key collisions."""

import hashlib
from collections import Counter, defaultdict

from lodgelex.llm.exact_dedup import build_index
from lodgelex.llm.extendible import KEY_BITS
from tests.helpers import row_multiset
from tests.llm.corpora import corpus, ascii_lower, make_random_text

LONG_TEXT = "long " * 200_000
ROWS = [
    *((i, "The same" if i % 3 else make_random_text(i, 8)) for i in range(150)),
    *enumerate(
        ["THE SAME", "the same ", "École", "école", "ÉCOLE", None, "", "\x00"],
        start=200,
    ),
    *enumerate([LONG_TEXT + "a", LONG_TEXT + "A", LONG_TEXT + "b"], start=300),
    *[
        (400, "twice"),
        (400, "twice"),
        (400, "and another"),
        (None, "twice"),
        (None, "no id"),
    ],
]


def expected_groups(rows):
    groups = defaultdict(set)
    for doc_id, text in rows:
        groups[ascii_lower(text)].add(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        keep_id, digest = (
            max(ids - {None}, default=None),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        expected.update(
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        )
    return expected


def test_groups_duplicates_without_storing_text_in_index(spark):
    index = build_index(corpus(spark, ROWS))
    assert row_multiset(index.groups()) == expected_groups(ROWS)
    assert index.overflow is None and set(row_multiset(index.buckets, "content")) == {
        (None,)
    }


def test_resolves_hash_collisions_by_chaining_and_byte_comparison(spark, tmp_path):
    index = build_index(
        corpus(spark, ROWS), str(tmp_path), bucket_bytes=1500, key_bits=4
    )
    assert row_multiset(index.groups()) == expected_groups(ROWS)

    entries = spark.read.parquet(str(tmp_path / "buckets")).drop("content").collect()
    assert max(row.link for row in entries) >= 3
    assert len({(r.key, r.link) for r in entries}) == len(
        {ascii_lower(text) for _, text in ROWS}
    )
    assert sum(row.group_size > 100 for row in entries) == 1
    assert all(
        row.key >> KEY_BITS + 1 - row.bucket.bit_length() == row.bucket
        for row in entries
    )
    buckets = {
        row.bucket for row in spark.read.parquet(str(tmp_path / "directory")).collect()
    }
    assert len(buckets) == index.directory.n_buckets > 4
    assert sum(2 ** (1 - bucket.bit_length()) for bucket in buckets) == 1
