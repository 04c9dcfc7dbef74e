"""Tests for the toxicity factorization machine, including interactions a linear model misses."""

import random
from itertools import combinations

import numpy as np
import pytest

from lodgelex.llm.factorization import FactorizationMachine
from lodgelex.llm.toxicity import ToxicitySettings, drop_toxic, fit_toxicity
from lodgelex.llm.words import Ragged
from tests.helpers import row_multiset
from tests.llm.corpora import corpus, label_table, make_random_text

# The insults and groups are fictional test data.
INSULTS = ("grob", "snarf", "blÉch")
GROUPS = ("elves", "gnomes", "trolls")


def test_logits_sum_linear_terms_and_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.5, rng.normal(size=6), rng.normal(size=(3, 6)))
    interactions = sum(a @ b for a, b in combinations(model.factors.T[[0, 2, 5]], 2))
    logits = model.logits(Ragged(np.array([0, 2, 5]), np.array([0, 3])))
    assert logits == pytest.approx(
        [0.5, 0.5 + model.weights[[0, 2, 5]].sum() + interactions]
    )


@pytest.mark.parametrize(("rank", "lowest", "highest"), [(8, 0.97, 1), (0, 0, 0.7)])
def test_learns_insult_group_interaction_only_with_latent_factors(
    spark, rank, lowest, highest
):
    rng, rows, labels = random.Random(0), [], []
    for i in range(1200):
        n_insults = rng.choice([0, 1, 1, 2])
        words = rng.sample(INSULTS, n_insults) + rng.sample(GROUPS, 2 - n_insults)
        rows.append((i, f"{words[0]} {make_random_text(i, 12, 150)} {words[1]}"))
        labels.append((i, int(n_insults == 1)))
    docs = corpus(spark, rows)
    model = fit_toxicity(
        docs, label_table(spark, labels[:1000]), ToxicitySettings(rank=rank)
    )
    scores = dict(docs.select("doc_id", model.score()).collect())
    assert (
        lowest
        <= np.mean([(scores[i] >= 0.5) == label for i, label in labels[1000:]])
        <= highest
    )


def test_scores_edge_case_rows_and_detects_insult_at_end_of_long_text(spark):
    rows = [
        (i, f"{make_random_text(i, 30, 300)} {INSULTS[i % 3] * (i % 7 == 0)}")
        for i in range(700)
    ]
    labels = [(i, int(i % 7 == 0)) for i in range(700)] + [
        (1, None),
        (None, 1),
        (2, 5),
        (0, 0),
    ]
    long_text = make_random_text(1, 100_000, 300)
    edge_case_rows = [
        (700, None),
        (701, ""),
        (702, long_text),
        (703, f"{long_text} BLÉCH!"),
    ]
    edge_case_rows += [(None, "fine"), (None, "grob")]
    docs = corpus(spark, rows + rows[:9] + edge_case_rows)
    model = fit_toxicity(docs, label_table(spark, [*labels, (700, 0)]))
    filtered_df = drop_toxic(corpus(spark, edge_case_rows), model)
    assert set(row_multiset(filtered_df, "doc_id", "length(text)", "score")) == {
        (doc_id, length, "decoy")
        for doc_id, length in [(700, None), (701, 0), (702, len(long_text)), (None, 4)]
    }
    assert filtered_df.count() == 4


def test_scores_default_to_non_toxic_without_labels(spark):
    docs = corpus(spark, [(1, "grob"), (2, None)])
    scores = docs.select(fit_toxicity(docs, label_table(spark, [])).score()).collect()
    assert [row[0] for row in scores] == pytest.approx([0.1, 0.1])
