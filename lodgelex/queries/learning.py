"""Queries that train models on the TF-IDF vectors of the hotel reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from lodgelex.functions import labels
from lodgelex.functions.sql import literal
from lodgelex.models import naive_bayes, regression
from lodgelex.models.clustering import cluster_vectors
from lodgelex.models.embeddings import fit_embeddings
from lodgelex.models.evaluation import classification_report
from lodgelex.models.latent import fit_latent_space
from lodgelex.models.topics import discover_topics
from lodgelex.operators.features import select_text_and_label
from lodgelex.operators.tfidf import fit_tfidf
from lodgelex.operators.validation import is_known_label
from lodgelex.plans import training
from lodgelex.plans.feature_store import merge_edits
from lodgelex.plans.promotion import TRIAL_PREDICTIONS, retrain_and_promote
from lodgelex.plans.vectorize import fit_and_checkpoint_corpus, vectorize
from lodgelex.plans.version import Version
from lodgelex.queries import inputs
from lodgelex.queries import sql_parts as sql
from lodgelex.schema import SCORE
from lodgelex.session import collect_bounded, materialize


def _texts(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return select_text_and_label(inputs.hotel_features(spark, data_dir), *more)


def _trained_version(spark: SparkSession, data_dir: str) -> Version:
    version = inputs.new_workspace(spark).version()
    training.train_for_serving(inputs.hotel_features(spark, data_dir), version)
    return version


def _stored_coefficients(version: Version, name: str) -> DataFrame:
    scorer = version.load_scorer(name)
    term_coefficients = scorer.vectorizer.with_term(scorer.model.coefficients())
    return term_coefficients.selectExpr("sentiment", "term", "coefficient", "intercept")


def train_and_test_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier on the train split; return predictions for the train and test splits."""
    workspace = inputs.populated_workspace(spark, data_dir)
    vectorize(workspace.feature_table().read(), workspace.version())
    predictions = training.train_and_test(workspace.version())
    return predictions.selectExpr("review_id", "sentiment", "split", "predicted")


def classify_incoming_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return class probabilities for the latest version of each review in the feed."""
    feed = inputs.table(spark, data_dir, "review_feed")
    predictions = inputs.new_workspace(spark).output("predictions")
    training.classify_backlog(_trained_version(spark, data_dir), feed, predictions)
    return predictions.read().drop("model_version")


def evaluate_on_given_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on score-derived labels and evaluate it on independently labelled text."""
    texts = inputs.labeled_texts(spark, data_dir).filter(is_known_label("given_label"))
    scorer = _trained_version(spark, data_dir).load_scorer()
    predictions = training.classify_reviews(scorer, texts, ["text_id", "given_label"])
    return classification_report(predictions, "given_label").drop("accuracy", "mean_f1")


def retrain_and_promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train v1, merge the feed, then train v2; return evaluation results and serving status."""
    workspace = inputs.populated_workspace(spark, data_dir)
    texts = inputs.labeled_texts(spark, data_dir)
    table = workspace.feature_table()
    retrain_and_promote(workspace, table.read(), "v1", texts)
    merge_edits(table, inputs.text_table(spark, data_dir, "review_feed"))
    retrain_and_promote(
        workspace,
        materialize(select_text_and_label(table.read(), "review_id")),
        "v2",
        texts,
    )

    def read_evaluation(label: str, mean_f1: float, is_serving: bool) -> DataFrame:
        version = workspace.version(label)
        return (
            version.table(TRIAL_PREDICTIONS)
            .read()
            .selectExpr(
                "model_version AS version_label",
                "text_id",
                "given_label",
                f"{literal(version.train_split.head().n_rows)} AS n_train",
                "predicted",
                f"{literal(mean_f1)} AS mean_f1",
                f"{literal(is_serving)} AS serving",
            )
        )

    first, second = collect_bounded(workspace.serving.read(), 2, "contenders")
    return read_evaluation(*first).union(read_evaluation(*second))


def cross_validate_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 3-fold cross-validation predictions on labelled texts per config; log the ranking."""
    texts = inputs.labeled_texts(spark, data_dir).withColumnRenamed(
        "given_label", "sentiment"
    )
    predictions = inputs.new_workspace(spark).output("cross_validation")
    configs = inputs.vectorizer_configs(spark, data_dir)
    training.select_best_config(texts, "text_id", configs, predictions)
    return predictions.read().withColumnRenamed("sentiment", "given_label")


def naive_bayes_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a multinomial naive Bayes model; return log likelihoods by term and class."""
    version = inputs.new_workspace(spark).version()
    reviews, vectorizer = fit_and_checkpoint_corpus(_texts(spark, data_dir), version)
    class_counts = naive_bayes.count_training_classes(reviews)
    weights = vectorizer.weights(reviews, ["sentiment"])
    model = naive_bayes.fit_multinomial_bayes(
        weights, class_counts, vectorizer.n_features
    )
    version.save_model(model, "naive_bayes")
    coefficients = _stored_coefficients(version, "naive_bayes")
    return coefficients.toDF("sentiment", "term", "log_likelihood", "log_prior")


NAIVE_BAYES_BASELINE_SQL = f"""
WITH model AS MATERIALIZED {sql.VOCABULARY}, classes AS (
    SELECT sentiment, ln(count(*) / sum(count(*)) OVER ()) AS log_prior
    FROM {sql.FEATURES} WHERE sentiment IS NOT NULL GROUP BY sentiment
), sums AS (
    SELECT sentiment, term, sum(weight) AS weight
    FROM {sql.weights(model="model")} JOIN {sql.FEATURES} USING (review_id) GROUP BY ALL
), smoothed AS (
    SELECT sentiment, term, log_prior, 1 + coalesce(weight, 0) AS mass
    FROM (SELECT *, unnest((SELECT list(term) FROM model)) AS term FROM classes)
    LEFT JOIN sums USING (sentiment, term)
)
SELECT sentiment, term, ln(mass / sum(mass) OVER (PARTITION BY sentiment)) AS log_likelihood,
    log_prior
FROM smoothed
"""


def fit_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a converged multinomial logistic regression; return coefficients by term and class."""
    version = inputs.new_workspace(spark).version()
    reviews, vectorizer = fit_and_checkpoint_corpus(_texts(spark, data_dir), version)
    vectors = vectorizer.transform(vectorizer.spread(reviews))
    model = training.fit_classifier(vectors, vectorizer.n_features, "logistic")
    version.save_model(model, "logistic")
    return _stored_coefficients(version, "logistic")


def predict_reviewer_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the score of each incoming review, so any label thresholds can be applied later."""
    reviews = inputs.hotel_features(spark, data_dir)
    vectorizer = fit_tfidf(reviews)
    vectors = vectorizer.transform(vectorizer.spread(reviews))
    model = regression.fit_score_model(vectors, vectorizer.n_features)
    events = inputs.event_features(spark, data_dir).selectExpr(
        "event_id", f"{labels.valid_score(SCORE)} AS valid_score", "clean_review"
    )
    keep_columns = ["event_id", "valid_score"]
    return regression.predict_scores(
        model, vectorizer.weights(events, keep_columns), keep_columns
    )


def cluster_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the reviews with at least one vocabulary term into ten clusters."""
    reviews = inputs.hotel_features(spark, data_dir)
    vectorizer = fit_tfidf(reviews)
    vectors = vectorizer.transform(vectorizer.spread(reviews))
    return cluster_vectors(vectors, "review_id", vectorizer.n_features)


def latent_term_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term loadings for the top ten TF-IDF SVD components; also save review coordinates."""
    reviews = inputs.hotel_features(spark, data_dir)
    vectorizer = fit_tfidf(reviews)
    vectors = materialize(
        vectorizer.transform(reviews).selectExpr("review_id", "features")
    )
    latent_space = fit_latent_space(vectors, vectorizer.n_features, n_components=10)
    coordinates_table = inputs.new_workspace(spark).output("review_coordinates")
    coordinates_table.save(latent_space.coordinates(vectors, "review_id"))
    loadings = vectorizer.with_term(latent_space.loadings())
    return loadings.selectExpr("component", "term", "singular_value", "loading")


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten topics; return one row per review and topic, with its top words and proportion."""
    topics = discover_topics(
        inputs.hotel_features(spark, data_dir), "review_id", n_topics=10
    )
    shares = topics.mixtures.selectExpr(
        "*", "posexplode_outer(shares) AS (topic_no, share)"
    )
    topic_lookup = broadcast(topics.descriptions)
    return shares.join(topic_lookup, "topic_no").selectExpr(
        "review_id", "bigint(topic_no) AS topic_no", "top_words", "share"
    )


def embed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a dense ``embedding`` for each review from word vectors trained on the reviews."""
    reviews = inputs.hotel_features(spark, data_dir)
    return fit_embeddings(reviews).embed(reviews, "review_id")
