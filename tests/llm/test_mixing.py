"""Tests for source targets, token routing (against brute force) and document selection."""

import random
from collections import Counter
from itertools import product

import pytest

from lodgelex.errors import TooLargeError
from lodgelex.llm.flow import compute_capped_targets, route_tokens
from lodgelex.llm.mixing import MixSettings, plan_mix
from tests.helpers import row_multiset
from tests.llm.corpora import corpus, make_random_text, spaced_words


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    weights = {"a": 3, "b": 2, None: 1}
    caps = {"a": 10, "b": 50, None: 900, "unwanted": 900}
    assert compute_capped_targets(weights, caps, 120) == {
        "a": 10,
        "b": 50,
        None: 60,
        "unwanted": 0,
    }
    assert compute_capped_targets(weights, caps, 10**6) == {**caps, "unwanted": 0}


@pytest.mark.parametrize("seed", range(25))
def test_route_tokens_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    sizes = {
        tuple(p): rng.randint(1, 3) for p in rng.sample(["a", "b", "ab", "bc", "ac"], 3)
    }
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def score_flow(amounts):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts, strict=True):
            outflow[pattern] += amount
            inflow[source] += amount
        if any(outflow[p] > 2 * sizes[p] for p in sizes) or any(
            inflow[s] > quotas[s] for s in quotas
        ):
            return -1, 0
        return outflow.total(), -sum(
            1 + k // sizes[p] for p in sizes for k in range(outflow[p])
        )

    flows = route_tokens(sizes, quotas, max_epochs=2, steps=1)
    best_score = max(
        map(score_flow, product(*(range(quotas[source] + 1) for _, source in arcs)))
    )
    assert (
        score_flow([flows.get(source, {}).get(pattern, 0) for pattern, source in arcs])
        == best_score
    )


def test_each_source_is_within_half_a_document_of_its_target(spark):
    rows = [(i, make_random_text(i, 1 + i % 20)) for i in range(300)]
    rows += [
        (300, None),
        (301, ""),
        (None, "no id"),
        (7, rows[7][1]),
        (302, "\xa0one\tTwo\n"),
    ]
    sources = [
        "tiny" if i < 4 else None if i % 5 == 0 else "hot" for i in range(len(rows))
    ]
    docs = corpus(spark, rows, source=sources)
    weights = {"hot": 1, None: 2, "tiny": 3}
    mix = plan_mix(docs, weights)
    selection = mix.selection().collect()
    plan = {row.source: row for row in mix.sources.collect()}

    assert Counter((r.doc_id, r.size) for r in selection) == Counter(
        (doc_id, len(spaced_words(text))) for doc_id, text in rows
    )
    assert sum(row.target for row in plan.values()) == pytest.approx(
        sum(r.size for r in selection)
    )
    assert plan["tiny"].target == 3 * plan["tiny"].source_size == 30
    for source, source_plan in plan.items():
        copies = [
            (row.size, len(row.taken_for))
            for row in selection
            if row.sources == [source]
        ]
        assert abs(sum(size * n for size, n in copies) - source_plan.target) <= 10.5
        assert min(n for _, n in copies) + 1 >= max(n for _, n in copies) <= 3

    mixed_df = plan_mix(docs.repartition(5), weights).apply(docs)
    assert mixed_df.columns == docs.columns
    assert row_multiset(mixed_df, "doc_id", "draw") == Counter(
        (row.doc_id, "decoy") for row in selection for _ in row.taken_for
    )


def test_shared_documents_are_assigned_to_source_without_exclusive_documents(spark):
    rows = [(i, make_random_text(i, 10)) for i in range(41)]
    sources = [["web"]] * 20 + [["wiki", "web", "wiki"]] * 20 + [[]]
    docs = corpus(spark, rows, tags=sources)
    mix = plan_mix(docs, {"web": 1, "wiki": 1}, MixSettings("tags", budget=40 / 41))
    assignments = {row.doc_id: row.taken_for for row in mix.selection().collect()}
    assert [assignments[i] for i in range(41)] == [["web"]] * 20 + [["wiki"]] * 20 + [
        []
    ]


def test_counts_long_text_in_full_and_rejects_too_many_patterns(spark):
    docs = corpus(spark, [(1, "word " * 300_000), (2, "word")], source=["a", "b"])
    assert row_multiset(
        plan_mix(docs, {"a": 1}).selection(), "size", "size(taken_for)"
    ) == Counter([(300_000, 1), (1, 0)])
    with pytest.raises(TooLargeError):
        plan_mix(docs, {"a": 1}, MixSettings(max_patterns=1))


def test_empty_documents_are_not_upsampled_beyond_max_epochs(spark):
    docs = corpus(
        spark, [(0, "word"), *((i, None) for i in range(1, 20))], source=["a"] * 20
    )
    mix = plan_mix(docs, {"a": 1}, MixSettings(budget=9))
    assert row_multiset(mix.selection(), "size(taken_for)") == {(3,): 20}
