"""Test that joining documents to IDs or findings returns the same rows with every join strategy."""

from collections import Counter

import pytest

from lodgelex.llm import corpus as corpus_module
from lodgelex.llm.corpus import join_findings, with_ids, without_ids
from lodgelex.operators import joins
from tests.helpers import row_multiset, plan_of
from tests.llm.corpora import corpus

FEW = 10
MILLIONS = 2_000_000
BILLIONS = 2_000_000_000


@pytest.mark.parametrize("n_ids", [FEW, MILLIONS, BILLIONS])
@pytest.mark.parametrize("listed", [[], [3, -(2**63), 77], [None, 2**63 - 1, 4]])
def test_id_count_hint_does_not_affect_results(spark, n_ids, listed):
    rows = [
        (doc_id, f"text {doc_id}")
        for doc_id in (*range(9), 3, None, -(2**63), 2**63 - 1)
    ]
    docs = corpus(spark, rows)
    ids = corpus(spark, [(doc_id, "") for doc_id in listed])
    for filter_fn, keep_matches in ((with_ids, True), (without_ids, False)):
        filtered = filter_fn(docs, ids, n_ids)
        assert filtered.columns == docs.columns
        expected = Counter(row for row in rows if (row[0] in listed) == keep_matches)
        assert row_multiset(filtered, "doc_id", "text") == expected


@pytest.mark.parametrize(("limit", "shuffles"), [(10_000, False), (100, True)])
def test_shuffles_texts_only_when_findings_exceed_broadcast_limit(
    spark, monkeypatch, limit, shuffles
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    docs = corpus(spark, [(1, "hit"), (2, "hit"), (3, "clean"), (4, None)])
    joined = join_findings(
        docs, spark.sql("SELECT 'hit' AS text, array(7, 8) AS places"), "text"
    )
    assert ("SortMergeJoin" in plan_of(joined)) == shuffles
    assert row_multiset(joined, "doc_id", "places[1]") == Counter(
        [(1, 8), (2, 8), (3, None), (4, None)]
    )


def test_applies_bloom_filter_before_shuffle(spark):
    docs = spark.range(100).selectExpr("id AS doc_id", "string(id) AS text")
    ids = spark.range(5).selectExpr("int(id) AS doc_id")
    filtered = with_ids(docs, ids, MILLIONS)
    plan = plan_of(filtered)
    assert (
        plan.index("SortMergeJoin")
        < plan.index("Exchange")
        < plan.index("BroadcastHashJoin")
    )
    assert filtered.count() == 5


def test_join_removes_bloom_filter_false_positives(spark, monkeypatch, as_if_huge):
    monkeypatch.setattr(corpus_module, "MAX_SIEVE_PAGES", 2)
    docs = spark.range(60_000).toDF("doc_id")
    ids = spark.range(0, 60_000, 6).toDF("doc_id")
    candidates, non_matches = corpus_module.split_by_bloom_filter(docs, ids, 10_000)
    assert 10_000 < candidates.count() == 60_000 - non_matches.count() < 20_000
    assert row_multiset(with_ids(docs, ids, 10_000), "doc_id % 6 = 0") == {
        (True,): 10_000
    }
    assert row_multiset(without_ids(docs, ids, 10_000), "doc_id % 6 = 0") == {
        (False,): 50_000
    }
