"""Models trained on TF-IDF vectors: classifiers, a score model, topic clusters and embeddings."""
