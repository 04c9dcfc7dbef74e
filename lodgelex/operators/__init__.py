"""DataFrame-to-DataFrame operators: features, validation, splits, TF-IDF and reports."""
