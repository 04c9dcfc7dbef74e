"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from lodgelex.llm import components
from lodgelex.llm.minhash import MinHash
from lodgelex.llm.near_dedup import (
    TileSizes,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from tests.helpers import row_multiset
from tests.llm.corpora import corpus, make_random_text, spaced_words


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["", f"typo{rng.randrange(3)}"])
    return " ".join(words)


def make_edge_case_rows():
    """Build a near-threshold cluster, a long chain, templated pages and borderline pairs."""
    rng = random.Random(0)
    chain_words = make_random_text(2, 400).split()
    boundary_words = make_random_text(3, 104).split()
    long_text = make_random_text(4, 60_000)
    texts = [
        *(
            apply_random_edits(make_random_text(1, 120), rng.randrange(4), rng)
            for _ in range(150)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)),
        *(
            f"{make_random_text(5, 100)} {make_random_text(100 + i, 12)}"
            for i in range(40)
        ),
        *(
            " ".join(boundary_words),
            " ".join(boundary_words[:89]),
            " ".join(boundary_words[16:]),
        ),
        *(long_text, f"{long_text} the end", long_text[: len(long_text) // 2]),
        *(None, "", " \n", "Two words", "two\tWORDS ", "two words more"),
        *("É", "é", "a " * 5, "a " * 9),
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-5))


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[endpoint] for endpoint in edge)
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def cluster_duplicates_brute_force(rows, threshold_percent):
    shingles = {}
    for doc_id, text in rows:
        words = spaced_words(text)
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap
        >= threshold_percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    roots = find_connected_components(shingles, edges)
    return Counter((i, len(shingles[i]), roots[i], roots[i] == i) for i in shingles)


@pytest.mark.parametrize(
    ("percent", "tiles"), [(80, TileSizes()), (85, TileSizes(6, 8, 2000))]
)
def test_clusters_match_brute_force_regardless_of_tile_size(spark, percent, tiles):
    rows = make_edge_case_rows()
    clusters_df = find_near_duplicate_clusters(
        corpus(spark, rows), MinHash(percent), tiles
    )
    assert row_multiset(clusters_df) == cluster_duplicates_brute_force(rows, percent)


def test_keeps_one_row_per_cluster_and_rows_with_null_id_or_empty_text(spark):
    text = make_random_text(1, 50)
    rows = [
        (3, text),
        (3, text),
        (4, text.upper()),
        (None, text),
        (None, text),
        (5, None),
        (6, ""),
    ]
    docs = corpus(spark, [*rows, (7, "one text"), (7, "or the other")])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert row_multiset(deduplicated_df, "doc_id", "kept") == Counter(
        (i, "decoy") for i in (3, None, None, 5, 6, 7)
    )


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 200, 360])
def test_jaccard_estimate_corrects_for_random_collisions(bits, shared):
    minhash = MinHash(width=1, bits=bits)
    texts = [
        " ".join(f"{pair}-{word}" for word in range(start, start + 400)).encode()
        for pair in range(60)
        for start in (0, 400 - shared)
    ]
    packed = minhash.sketch(texts).field("signature").to_pylist()
    assert 8 * len(packed[0]) == bits * minhash.n_hashes
    signatures = minhash.unpack(packed)
    estimates = minhash.estimate(signatures[::2], signatures[1::2])
    assert np.mean(estimates) == pytest.approx(shared / (800 - shared), abs=0.025)


def test_connected_components_converge_across_tasks_and_iterations(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 40)
    nodes = random.Random(1).sample(range(-50, 500), 90)
    edges = [*zip(nodes[:30], nodes[1:30]), *((nodes[30], node) for node in nodes[31:])]
    edges_df = spark.createDataFrame(
        [sorted(pair, reverse=True) for pair in edges], components.LINKS
    )
    star_edges_df, n_star_edges = components.connected_components(edges_df)
    expected = [
        pair
        for pair in find_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    ]
    assert row_multiset(star_edges_df) == Counter(expected) and n_star_edges == len(
        expected
    )
