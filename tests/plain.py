"""Brute-force Python reference implementations used to verify the Spark code."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

CLASSES = ("NEGATIVE", "NEUTRAL", "POSITIVE")


def read(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def tokens(text):
    segments = re.split("no (?:posi|nega)tive", (text or "").lower())
    return [token for segment in segments for token in re.findall("[a-z]+", segment)]


def tokenize_review(review):
    return tokens(
        f"{review['positive_review'] or ''} {review['negative_review'] or ''}"
    )


def sentiment(score):
    if score is None or not score < math.inf:
        return None
    return CLASSES[(score >= 6) + (score >= 8)]


def count_terms(token_list, ngram_max=2):
    words = [token for token in token_list if len(token) > 1]
    return Counter(
        " ".join(words[start : start + n])
        for n in range(1, ngram_max + 1)
        for start in range(len(words) - n + 1)
    )


def load_review_term_counts(data_dir):
    """Return the term counts of each hotel review, keyed by review ID."""
    reviews = read(data_dir, "hotel_reviews")
    return {
        review["review_id"]: count_terms(tokenize_review(review)) for review in reviews
    }


def load_review_labels(data_dir):
    """Return sentiment labels keyed by review ID, omitting unlabeled reviews."""
    reviews = read(data_dir, "hotel_reviews")
    labels = {
        review["review_id"]: sentiment(review["reviewer_score"]) for review in reviews
    }
    return {review_id: label for review_id, label in labels.items() if label}


def fit(documents, max_features=20_000, min_df=5):
    """Fit a vocabulary and return the IDF of each term, in alphabetical order."""
    documents = list(documents)
    doc_freq, corpus_freq = Counter(), Counter()
    for counts in documents:
        doc_freq.update(counts.keys())
        corpus_freq.update(counts)
    ranked_terms = sorted(
        (term for term in doc_freq if doc_freq[term] >= min_df),
        key=lambda t: (-corpus_freq[t], t),
    )
    vocabulary = sorted(ranked_terms[:max_features])
    return {
        term: 1 + math.log((1 + len(documents)) / (1 + doc_freq[term]))
        for term in vocabulary
    }


def weights(counts, idf, sublinear_tf=True):
    raw_weights = {
        term: (1 + math.log(count) if sublinear_tf else count) * idf[term]
        for term, count in sorted(counts.items())
        if term in idf
    }
    l2_norm = math.hypot(*raw_weights.values())
    return {term: weight / l2_norm for term, weight in raw_weights.items()}


def compute_train_sizes(labels):
    """Return the number of training rows per class in a stratified 80/20 split."""
    sizes, n = Counter(labels), len(labels)
    n_train = n - math.ceil(0.2 * n)
    train_sizes = Counter({label: size * n_train // n for label, size in sizes.items()})
    by_remainder = sorted(
        sizes, key=lambda label: (-(sizes[label] * n_train % n), label)
    )
    return train_sizes + Counter(by_remainder[: n_train - train_sizes.total()])


def mean_f1(pairs):
    """Return the macro-averaged F1 score of ``(label, prediction)`` pairs."""
    label_counts = Counter(t for t, _ in pairs)
    prediction_counts = Counter(p for _, p in pairs)
    true_positives = Counter(t for t, p in pairs if t == p)
    return sum(
        2 * true_positives[c] / max(label_counts[c] + prediction_counts[c], 1)
        for c in CLASSES
    ) / len(CLASSES)


def beats_majority_baseline(pairs):
    return sum(t == p for t, p in pairs) > max(Counter(t for t, _ in pairs).values())


class TfidfMatrix:
    """Sparse TF-IDF matrix ``A`` of the hotel reviews, with products ``A @ X`` and ``A.T @ X``."""

    def __init__(self, data_dir):
        documents = load_review_term_counts(data_dir)
        idf = fit(documents.values())
        self.ids, self.terms = list(documents), list(idf)
        term_index = {term: i for i, term in enumerate(idf)}
        entries = [
            (i, term_index[term], weight)
            for i, counts in enumerate(documents.values())
            for term, weight in weights(counts, idf).items()
        ]
        self.rows, self.columns, self.values = map(np.array, zip(*entries, strict=True))

    def times(self, dense):
        return self._product(dense, self.columns, self.rows, len(self.ids))

    def transposed_times(self, dense):
        return self._product(dense, self.rows, self.columns, len(self.terms))

    def _product(self, dense, input_indices, output_indices, size):
        sums = [
            np.bincount(output_indices, self.values * vector[input_indices], size)
            for vector in dense.T
        ]
        return np.column_stack(sums)
