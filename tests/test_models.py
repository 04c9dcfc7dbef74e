"""Learned models: held-out accuracy, and optimality against plain numpy."""

import re
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from lodgelex.errors import NotConvergedError, VersionMismatchError
from lodgelex.models.clustering import cluster_vectors, collapse_frequent_vectors
from lodgelex.models.cross_validation import cross_validate, rank_configs
from lodgelex.models.embeddings import fit_embeddings
from lodgelex.models.evaluation import classification_report
from lodgelex.models.latent import fit_latent_space
from lodgelex.models.ml_input import ml_input
from lodgelex.models.regression import fit_logistic, fit_score_model
from lodgelex.models.svd import truncated_svd
from lodgelex.models.topics import _compute_expected_counts, discover_topics
from lodgelex.operators.features import review_features
from lodgelex.operators.tfidf import fit_tfidf
from lodgelex.plans.training import classify_reviews, fit_classifier, train_for_serving
from lodgelex.queries import learning, streams
from lodgelex.settings import VectorizerSettings
from tests import plain
from tests.helpers import row_multiset, plan_of, random_texts, raw_reviews

VECTOR_SCHEMA = (
    "id bigint, features struct<size int, indices array<int>, values array<double>>"
)
TOPICS = [
    "bed pillow mattress duvet sheets blanket",
    "egg toast coffee juice bacon pastry",
]


@pytest.fixture(scope="module")
def matrix(medium_dir):
    return plain.TfidfMatrix(medium_dir)


def _assert_beats_majority_baseline(pairs):
    assert plain.mean_f1(pairs) >= 0.5
    assert plain.beats_majority_baseline(pairs)


def _make_vectors_df(spark, dense):
    rows = [
        (i, (len(row), np.flatnonzero(row).tolist(), row[row != 0].tolist()))
        for i, row in enumerate(dense)
    ]
    return spark.createDataFrame(rows, VECTOR_SCHEMA)


def _make_two_topic_reviews(spark):
    """Made-up reviews of four words each, alternately about sleep and about breakfast."""
    rng = np.random.default_rng(0)
    texts = [" ".join(rng.choice(TOPICS[i % 2].split(), 4)) for i in range(200)]
    return spark.createDataFrame(
        [*enumerate(texts), (200, None)], "id bigint, clean_review string"
    )


def test_the_classifier_is_useful_on_the_test_split(spark, medium_dir):
    rows = learning.train_and_test_model(spark, medium_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        plain.load_review_labels(medium_dir).items()
    )
    _assert_beats_majority_baseline(
        [(row.sentiment, row.predicted) for row in rows if row.split == "test"]
    )

    documents = plain.load_review_term_counts(medium_dir)
    by_text = defaultdict(set)
    for row in rows:
        by_text[frozenset(documents[row.review_id].items())].add(row.predicted)
    assert {len(predictions) for predictions in by_text.values()} == {1}
    assert by_text[frozenset()] == {"POSITIVE"}


def test_incoming_reviews_get_probabilities(spark, medium_dir):
    rows = learning.classify_incoming_reviews(spark, medium_dir).collect()
    reviews = {event["review_id"] for event in plain.read(medium_dir, "review_feed")}
    assert sorted(row.review_id for row in rows) == sorted(reviews)
    for row in rows:
        shares = dict(zip(plain.CLASSES, row[-3:], strict=True))
        assert sum(shares.values()) == pytest.approx(1) and min(shares.values()) >= 0
        assert shares[row.predicted] == max(shares.values())
    _assert_beats_majority_baseline(
        [(row.sentiment, row.predicted) for row in rows if row.sentiment]
    )


def test_streamed_reviews_are_classified(spark, medium_dir):
    rows = streams.stream_classify_reviews(spark, medium_dir).collect()
    events = {event["event_id"] for event in plain.read(medium_dir, "review_feed")}
    assert sorted(row.event_id for row in rows) == sorted(events)
    _assert_beats_majority_baseline(
        [(row.sentiment, row.predicted) for row in rows if row.sentiment]
    )


def test_the_classifier_carries_over_to_given_labels(spark, medium_dir):
    report = learning.evaluate_on_given_labels(spark, medium_dir).collect()
    given = Counter(
        text["given_label"] for text in plain.read(medium_dir, "labeled_reviews")
    )
    assert [row[:2] for row in report] == [
        (label, given[label]) for label in plain.CLASSES
    ]
    cells = {
        (row[0], label): row[2 + k]
        for row in report
        for k, label in enumerate(plain.CLASSES)
    }
    pairs = list(Counter(cells).elements())
    assert statistics.mean(row.f1 for row in report) == pytest.approx(
        plain.mean_f1(pairs)
    )
    _assert_beats_majority_baseline(pairs)


def test_undefined_ratios_are_zero(spark):
    pairs = [("NEGATIVE", "POSITIVE"), ("POSITIVE", "POSITIVE")]
    report = classification_report(
        spark.createDataFrame(pairs, "truth string, predicted string"), "truth"
    )
    assert [row[1:-1] for row in report.collect()] == [
        (1, 0, 0, 1, 0, 0, 0, 0.5),
        (0, 0, 0, 0, 0, 0, 0, 0.5),
        (1, 0, 0, 1, 0.5, 1, 2 / 3, 0.5),
    ]


@pytest.mark.parametrize("kind", ["bayes", "logistic"])
@pytest.mark.parametrize(
    ("low_score", "low_class"), [(3.0, "NEGATIVE"), (9.0, "POSITIVE")]
)
def test_an_unseen_class_is_never_predicted(
    spark, workspace, kind, low_score, low_class
):
    rows = [("lovely view", None, 9.0)] * 8 + [("dirty room", None, low_score)] * 6
    reviews = review_features(raw_reviews(spark, [*rows, (None, None, None)]))
    train_for_serving(reviews, workspace.version(), kind)
    scorer = workspace.version().load_scorer()
    found = classify_reviews(scorer, reviews, ["review_id", "clean_review"])
    assert set(row_multiset(found, "clean_review", "predicted", "p_neutral")) == {
        ("lovely view", "POSITIVE", 0),
        ("dirty room", low_class, 0),
        ("", "POSITIVE", 0),
    }


def test_every_copy_of_a_text_counts_unless_a_limit_is_set(spark):
    rows = [(text, None, 3.0 + i % 8) for i, text in enumerate(random_texts(80))]
    usual = review_features(raw_reviews(spark, rows))
    flooded = review_features(raw_reviews(spark, rows + 80 * rows[:1]))
    vectorizer = fit_tfidf(usual)
    models = [
        fit_classifier(
            vectorizer.transform(reviews), vectorizer.n_features, max_text_share=share
        )
        for reviews, share in ((usual, 1e-4), (flooded, 1e-4), (flooded, None))
    ]
    expected, limited, unlimited = (
        {row[:2]: row.coefficient for row in model.coefficients().collect()}
        for model in models
    )
    assert limited == pytest.approx(expected) and unlimited != pytest.approx(expected)


def test_a_classifier_is_refused_beside_another_vectorizer(spark, workspace):
    for seed in (1, 2):
        rows = [
            (text, None, 3.0 + i % 8) for i, text in enumerate(random_texts(40, seed))
        ]
        train_for_serving(
            review_features(raw_reviews(spark, rows)), workspace.version(f"v{seed}")
        )
    with pytest.raises(VersionMismatchError):
        workspace.version("v1").load_scorer(model_from=workspace.version("v2"))


def test_cross_validation_finds_a_config_that_beats_guessing(spark, medium_dir, caplog):
    caplog.set_level("INFO", "lodgelex")
    predictions = learning.cross_validate_configs(spark, medium_dir)
    given = plain.read(medium_dir, "labeled_reviews")
    texts = [text for text in given if text["given_label"] in plain.CLASSES]
    by_config = defaultdict(list)
    for row in predictions.collect():
        by_config[row.config_name].append((row.given_label, row.predicted))
    assert [len(pairs) for pairs in by_config.values()] == [len(texts)] * 5
    assert len(row_multiset(predictions, "text_id", "fold")) == len(texts)

    best = rank_configs(
        predictions.withColumnRenamed("given_label", "sentiment")
    ).first()
    assert f"the best config is {best.config_name}" in caplog.text
    assert best.mean_f1 == pytest.approx(max(map(plain.mean_f1, by_config.values())))
    assert (
        best.mean_f1
        > plain.mean_f1([(t["given_label"], "POSITIVE") for t in texts]) + 0.15
    )


def _fit_complement_naive_bayes(train, settings):
    """A function from term counts to the score of each class, from ``(counts, label, vote)``."""
    idf = plain.fit(
        (counts for counts, *_ in train), settings.max_features, settings.min_df
    )
    masses = {label: Counter(dict.fromkeys(idf, 1.0)) for label in plain.CLASSES}
    for counts, label, vote in train:
        weights = plain.weights(counts, idf, settings.sublinear_tf)
        for other in set(plain.CLASSES) - {label}:
            masses[other].update(
                {term: vote * weight for term, weight in weights.items()}
            )

    def scores(counts):
        weights = plain.weights(counts, idf, settings.sublinear_tf).items()
        return {
            label: -sum(
                weight * np.log(mass[term] / mass.total()) for term, weight in weights
            )
            for label, mass in masses.items()
        }

    return scores


@pytest.mark.parametrize(("limits", "share"), [("as_if_huge", 1e-4), (None, None)])
def test_each_fold_is_predicted_from_the_others_alone(request, spark, limits, share):
    if limits:
        request.getfixturevalue(limits)
    texts = random_texts(70) + 20 * ["noisy street"]
    labels = [plain.CLASSES[(0, 1, 1, 1, 2)[i % 5]] for i in range(90)]
    configs = {
        "pairs": VectorizerSettings(30, 2, 2),
        "words": VectorizerSettings(None, 1, 1, sublinear_tf=False),
        "empty": VectorizerSettings(min_df=1_000),
    }
    rows = [*zip(range(90), texts, labels, strict=True), (90, "clean room", "positive")]
    labelled = spark.createDataFrame(
        rows, "id bigint, clean_review string, sentiment string"
    )
    found = cross_validate(labelled, "id", configs, max_text_share=share).collect()
    assert len(found) == 3 * 90
    folds = {row.id: row.fold for row in found}
    copies = Counter((texts[i], labels[i], folds[i]) for i in folds)
    votes = {
        i: 1 / copies[texts[i], labels[i], folds[i]] if share else 1 for i in folds
    }
    for row in found:
        settings = configs[row.config_name]
        counts = [plain.count_terms(text.split(), settings.ngram_max) for text in texts]
        train = [
            (counts[i], labels[i], votes[i]) for i in folds if folds[i] != row.fold
        ]
        scores = _fit_complement_naive_bayes(train, settings)(counts[row.id])
        assert row.predicted == (
            max(scores, key=scores.get) if any(scores.values()) else "NEUTRAL"
        )


def test_logistic_regression_reaches_its_minimum(spark, medium_dir, matrix):
    rows = learning.fit_logistic_model(spark, medium_dir).collect()
    fitted = {(row.term, row.sentiment): row for row in rows}
    assert len(fitted) == 3 * len(matrix.terms)
    weights = np.array(
        [[fitted[t, c].coefficient for c in plain.CLASSES] for t in matrix.terms]
    )
    intercepts = np.array([fitted[matrix.terms[0], c].intercept for c in plain.CLASSES])
    labels = plain.load_review_labels(medium_dir)
    truth = np.array([[labels.get(i) == c for c in plain.CLASSES] for i in matrix.ids])

    losses, step = [], np.zeros_like(weights)
    for _ in range(150):
        odds = np.exp(matrix.times(weights) + intercepts)
        shares = odds / odds.sum(axis=1, keepdims=True)
        losses.append(-np.log(shares[truth]).mean() + 0.00005 * (weights**2).sum())
        errors = (shares - truth) * truth.any(axis=1, keepdims=True) / len(labels)
        step = 0.9 * step - 30 * (matrix.transposed_times(errors) + 0.0001 * weights)
        weights = weights + step
        intercepts = intercepts - errors.sum(axis=0)
    assert losses[0] <= 1.003 * min(losses)


def test_predicted_scores_beat_the_mean(spark, medium_dir):
    rows = learning.predict_reviewer_score(spark, medium_dir).collect()
    scores = {
        e["event_id"]: e["reviewer_score"]
        for e in plain.read(medium_dir, "review_feed")
    }
    valid = {
        i: score
        for i, score in scores.items()
        if score is not None and 2.5 <= score <= 10
    }
    assert sorted(row[:2] for row in rows) == [
        (i, valid.get(i)) for i in sorted(scores)
    ]
    assert all(2.5 <= row.predicted_score <= 10 for row in rows)
    errors = [row.predicted_score - row.valid_score for row in rows if row.valid_score]
    assert np.sqrt(np.mean(np.square(errors))) <= 0.85 * statistics.pstdev(
        valid.values()
    )


def test_clusters_are_settled_and_their_distances_exact(spark, medium_dir, matrix):
    found = {
        row.review_id: row
        for row in learning.cluster_reviews(spark, medium_dir).collect()
    }
    used = np.unique(matrix.rows)
    assert set(found) == {matrix.ids[i] for i in used}
    rows = [found[matrix.ids[i]] for i in used]
    assigned = np.array([row.cluster_no for row in rows])
    assert set(assigned) == set(range(10))

    members = np.zeros((len(matrix.ids), 10))
    members[used, assigned] = 1
    sums = matrix.transposed_times(members)
    means = sums / members.sum(axis=0)
    distances = (1 - 2 * matrix.times(means) + (means**2).sum(axis=0))[used]
    own = distances[np.arange(len(used)), assigned]
    assert np.allclose([row.squared_distance for row in rows], own)
    assert np.mean(distances.argmin(axis=1) == assigned) >= 0.98
    assert own.sum() <= 0.985 * (len(used) - (sums.sum(axis=1) ** 2).sum() / len(used))


def test_few_distinct_vectors_give_few_clusters(spark):
    dense = np.array([[1.0, 0], [1.0, 0], [0, 1.0], [0, 0]])
    found = (
        cluster_vectors(_make_vectors_df(spark, dense), "id", 2).orderBy("id").collect()
    )
    assert [(row.id, row.squared_distance) for row in found] == [(0, 0), (1, 0), (2, 0)]
    assert found[0].cluster_no == found[1].cluster_no != found[2].cluster_no
    assert cluster_vectors(_make_vectors_df(spark, dense[3:]), "id", 2).isEmpty()


def test_the_main_directions_are_those_of_the_matrix(spark, medium_dir, matrix):
    rows = learning.latent_term_directions(spark, medium_dir).collect()
    found = {(row.term, row.component): row for row in rows}
    assert len(rows) == 10 * len(matrix.terms)
    loadings = np.array(
        [[found[t, k].loading for k in range(1, 11)] for t in matrix.terms]
    )
    values = [found[matrix.terms[0], k].singular_value for k in range(1, 11)]
    assert np.allclose(loadings.T @ loadings, np.eye(10), atol=1e-8)
    assert np.allclose(np.linalg.norm(matrix.times(loadings), axis=0), values)

    basis = np.random.default_rng(0).normal(size=(len(matrix.terms), 25))
    for _ in range(40):
        basis = np.linalg.qr(matrix.transposed_times(matrix.times(basis))).Q
    exact = np.linalg.svd(matrix.times(basis), compute_uv=False)[:10]
    assert np.allclose(values, exact, rtol=0.002)


@pytest.mark.parametrize(("rank", "n_features"), [(3, 40), (5, 5), (0, 4)])
def test_a_matrix_gives_no_more_components_than_its_rank(spark, rank, n_features):
    rng = np.random.default_rng(1)
    dense = rng.normal(size=(30, rank)) @ rng.normal(size=(rank, n_features))
    values, directions = truncated_svd(
        _make_vectors_df(spark, dense), n_features, n_components=10
    )
    assert values == pytest.approx(np.linalg.svd(dense, compute_uv=False)[:rank])
    assert np.allclose(dense @ directions @ directions.T, dense)


def test_coordinates_in_a_full_latent_space_keep_all_dot_products(spark):
    dense = np.vstack([np.random.default_rng(2).normal(size=(20, 4)), np.zeros(4)])
    vectors = _make_vectors_df(spark, dense)
    found = (
        fit_latent_space(vectors, n_features=4).coordinates(vectors, "id").orderBy("id")
    )
    coordinates = np.array([row.coordinates for row in found.collect()])
    assert np.allclose(coordinates @ coordinates.T, dense @ dense.T)


def test_an_iterative_fit_refuses_a_model_that_is_too_large_to_ship(spark):
    with pytest.raises(ValueError, match="too large"):
        truncated_svd(
            _make_vectors_df(spark, np.eye(2)), n_features=10**8, n_components=10
        )


@pytest.mark.parametrize(
    "fit",
    [
        lambda rows: fit_logistic(
            rows, {"NEGATIVE": 30, "POSITIVE": 30}, 40, max_iterations=1
        ),
        lambda rows: fit_score_model(rows, 40, max_iterations=1),
        lambda rows: cluster_vectors(rows, "id", 40, max_iterations=1),
        lambda rows: truncated_svd(rows, 40, n_components=3, max_passes=1),
    ],
    ids=["logistic", "ridge", "k-means", "svd"],
)
def test_a_fit_that_reaches_its_limit_is_refused(spark, fit):
    rows = _make_vectors_df(
        spark, np.random.default_rng(3).normal(size=(60, 40))
    ).selectExpr(
        "*",
        "if(id < 30, 'NEGATIVE', 'POSITIVE') AS sentiment",
        "3D + id % 7 AS reviewer_score",
    )
    with pytest.raises(NotConvergedError):
        fit(rows.coalesce(2))


def test_mass_repeats_are_folded_without_shuffling_a_vector(spark):
    dense = np.vstack([np.eye(3), np.tile([1.0, 0, 0], (20, 1))])
    folded = collapse_frequent_vectors(
        ml_input(_make_vectors_df(spark, dense), 3, 2), "id"
    )
    assert sorted(row["count"] for row in folded.collect()) == [1, 1, 21]
    assert set(re.findall(r"hashpartitioning\((\w+)", plan_of(folded))) == {"_hash"}


def test_topics_keep_frequent_subject_words_and_need_few_reviews(spark):
    rng = np.random.default_rng(0)
    subjects = ["the room", "the breakfast"]
    details = (" ".join(rng.choice(TOPICS[i % 2].split(), 3)) for i in range(60))
    texts = [f"{subjects[i % 2]} {detail}" for i, detail in enumerate(details)]
    reviews = spark.createDataFrame(
        list(enumerate(texts)), "id bigint, clean_review string"
    )
    topics = discover_topics(reviews.coalesce(2), "id", n_topics=2, n_words=1)
    assert set(row_multiset(topics.descriptions, "top_words")) == {
        ("room",),
        ("breakfast",),
    }


def test_topics_recover_the_subjects_that_were_put_in(spark):
    topics = discover_topics(
        _make_two_topic_reviews(spark), "id", n_topics=2, n_words=6
    )
    words = {
        frozenset(r.top_words.split(", ")): r.topic_no
        for r in topics.descriptions.collect()
    }
    numbers = [words[frozenset(subject.split())] for subject in TOPICS]
    *mixtures, wordless = topics.mixtures.orderBy("id").collect()
    assert all(row.shares[numbers[row.id % 2]] > 0.8 for row in mixtures)
    assert wordless.shares == [0.5, 0.5]


def test_every_review_gets_a_whole_mixture_of_topics(spark, odd_dir):
    totals = (
        learning.review_topics(spark, odd_dir)
        .groupBy("review_id")
        .sum("share")
        .collect()
    )
    assert dict(totals) == pytest.approx(
        dict.fromkeys(plain.load_review_term_counts(odd_dir), 1.0)
    )


def test_reviews_of_one_subject_are_embedded_close_together_without_a_shared_word(
    spark,
):
    texts = enumerate(
        ["bed pillow duvet", "mattress sheets blanket", "egg toast", "unknown"]
    )
    reviews = spark.createDataFrame(list(texts), "id bigint, clean_review string")
    embedded = fit_embeddings(_make_two_topic_reviews(spark), n_dimensions=2).embed(
        reviews, "id"
    )
    sleep, more_sleep, food, unknown = (
        np.array(r.embedding) for r in sorted(embedded.collect())
    )
    assert sleep @ more_sleep > 0.9 and abs(sleep @ food) < 0.1 and not unknown.any()


def test_embeddings_tell_held_out_negative_reviews_from_positive_ones(
    spark, medium_dir
):
    embedded = dict(learning.embed_reviews(spark, medium_dir).collect())
    assert len(embedded) == len(plain.read(medium_dir, "hotel_reviews"))
    labels = {
        i: c for i, c in plain.load_review_labels(medium_dir).items() if c != "NEUTRAL"
    }
    points = np.array([[1, *embedded[i]] for i in labels])
    negative = np.array([label == "NEGATIVE" for label in labels.values()])
    probe = np.linalg.lstsq(points[::2], negative[::2])[0]
    guessed = points[1::2] @ probe > negative.mean()
    truth = negative[1::2]
    assert (guessed[truth].mean() + (~guessed[~truth]).mean()) / 2 > 0.75


def test_one_pass_of_the_topic_model_learns_from_every_review(spark):
    words = [f"word{i:03d}" for i in range(100)]
    texts = [" ".join([word] * (10 + 10 * i)) for i, word in enumerate(words)]
    reviews = spark.createDataFrame(
        list(enumerate(texts)), "id bigint, clean_review string"
    )
    settings = VectorizerSettings(min_df=1, ngram_max=1)
    topics = discover_topics(
        reviews.coalesce(2), "id", 2, settings=settings, n_passes=1
    )
    assert row_multiset(topics.mixtures, "round(shares[0] + shares[1], 9)") == {
        (1.0,): 100
    }
    assert "MapInArrow" in plan_of(topics.mixtures) and "Exchange" not in plan_of(
        topics.mixtures
    )

    counts = (
        fit_tfidf(reviews, settings).count(reviews.coalesce(2)).select("features.*")
    )
    affinities = np.random.default_rng(0).uniform(0.1, 1, (2, 100)).astype(np.float32)
    explained = _compute_expected_counts(counts, affinities).sum(axis=1)
    assert explained == pytest.approx(10 + 10 * np.arange(100), rel=1e-5)


def test_embedding_moves_no_vector_and_adds_up_repeated_keys(spark):
    model = fit_embeddings(_make_two_topic_reviews(spark), n_dimensions=2)
    texts = [(0, "bed pillow"), (1, ""), (None, "egg"), (None, "duvet"), (0, "toast")]
    reviews = spark.createDataFrame(texts, "id bigint, clean_review string")
    distinct = spark.createDataFrame(texts[:3], reviews.schema)
    assert "Exchange" not in plan_of(model.embed(distinct, "id"))

    joined = model.word_vectors.multiply(
        model.words.weights(reviews, ["id"]), ["id"], "sums"
    )
    embedded = model.embed(reviews, "id").collect()
    assert len(embedded) == 3
    for key, sums in joined.collect():
        assert np.allclose(np.linalg.norm(sums) * np.array(dict(embedded)[key]), sums)


def test_latent_coordinates_are_computed_where_the_vectors_lie(spark):
    vectors = _make_vectors_df(spark, np.eye(3)).localCheckpoint()
    found = fit_latent_space(vectors, n_features=3).coordinates(vectors, "id")
    assert "Exchange" not in plan_of(found)
    assert [
        np.linalg.norm(row.coordinates) for row in found.collect()
    ] == pytest.approx([1] * 3)


@pytest.mark.parametrize(
    ("query", "module"),
    [
        (learning.cluster_reviews, "clustering"),
        (learning.predict_reviewer_score, "regression"),
        (learning.fit_logistic_model, "regression"),
    ],
)
def test_no_task_of_a_fit_holds_more_vectors_than_its_share(
    spark, medium_dir, monkeypatch, query, module
):
    share, task_bytes = 256 << 10, []

    def measure_and_stop(vectors, *_):
        entries = vectors.selectExpr(
            "spark_partition_id() AS task", "size(features.indices) AS n"
        )
        task_bytes.extend(12 * n for _, n in entries.groupBy("task").sum("n").collect())
        raise InterruptedError

    monkeypatch.setattr("lodgelex.operators.joins.WORK_BYTES_PER_TASK", share)
    monkeypatch.setattr(f"lodgelex.models.{module}.ml_input", measure_and_stop)
    with pytest.raises(InterruptedError):
        query(spark, medium_dir)
    assert max(task_bytes) < 1.25 * share < sum(task_bytes) / 8
