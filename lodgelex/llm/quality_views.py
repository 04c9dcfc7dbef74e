"""Feature extraction for the quality classifier's content and metadata views."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import NumericType

from lodgelex.functions.sql import array_of, literal, quoted
from lodgelex.llm.words import WHITESPACE_TOKEN_TABLE, Ragged, Words, map_texts

VIEWS = ("content", "metadata")

WORD_SLOTS = 128
METADATA_SLOTS = 256

_BYTE_CLASSES = (
    *(
        chars.encode()
        for chars in (ascii_lowercase, ascii_uppercase, digits, " ", "\n", "\t")
    ),
    *(char.encode() for char in punctuation),
    bytes(range(128, 256)),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)],
    np.int64,
)
_N_LENGTH_BINS = 16
_N_STATISTICS = 4
_CONTENT_WIDTH = len(_BYTE_CLASSES) + _N_STATISTICS + _N_LENGTH_BINS + WORD_SLOTS

# Ratio features vary by tenths while binary features vary by 1. Scale the ratios up so the shared
# prior regularizes both comparably.
_SHARE_SCALE = 5


def build_view_columns(docs: DataFrame, metadata_cols: Sequence[str]) -> list[Column]:
    """Build the ``content`` (packed features) and ``metadata`` (hash bucket indices) columns.

    Each metadata value is hashed to one bucket. Numbers are first binned on a signed log2 scale.
    """
    bucket_exprs = []
    for field in docs.select(*map(quoted, metadata_cols)).schema:
        value = quoted(field.name)
        if isinstance(field.dataType, NumericType):
            value = f"sign({value}) * rint(log2(1D + abs(double({value}))))"
        bucket_exprs.append(
            f"pmod(hash({literal(field.name)}, string({value})), {METADATA_SLOTS})"
        )
    content = map_texts(col("text"), _extract_content_features, "binary")
    return [content.alias("content"), expr(array_of(bucket_exprs)).alias("metadata")]


def to_view_matrix(view: str, values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a view column to a dense matrix of shape (documents, features)."""
    if view == "content":
        packed = np.frombuffer(b"".join(values.to_pylist()), np.float16)
        return packed.reshape(len(values), _CONTENT_WIDTH).astype(np.float32)
    buckets = Ragged.from_arrow(values)
    matrix = np.zeros((len(values), METADATA_SLOTS), np.float32)
    matrix[buckets.owners, buckets.values] = 1
    return matrix


def _extract_content_features(texts: list[bytes]) -> pa.Array:
    """Extract character-class, repetition, length and hashed word features from each full text."""
    words = Words.split(texts, WHITESPACE_TOKEN_TABLE).hashes()
    byte_counts = np.stack(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    n_bytes = byte_counts.sum(axis=1)
    flat_indices = words.owners * WORD_SLOTS + (words.values % WORD_SLOTS).astype(
        np.int64
    )
    word_counts = np.bincount(flat_indices, minlength=len(texts) * WORD_SLOTS).reshape(
        -1, WORD_SLOTS
    )
    statistics = [
        _duplicate_ratio(words),
        _duplicate_ratio(words.windows(3)),
        [_duplicate_line_ratio(text) for text in texts],
        words.counts / np.maximum(n_bytes, 1),
    ]
    length_bins = np.minimum(np.log2(1 + words.counts).astype(int), _N_LENGTH_BINS - 1)
    features = np.hstack(
        [
            _SHARE_SCALE
            * np.sqrt(
                byte_counts @ _BYTE_CLASS_MATRIX / np.maximum(n_bytes, 1)[:, None]
            ),
            _SHARE_SCALE * np.transpose(statistics),
            np.eye(_N_LENGTH_BINS)[length_bins],
            np.sqrt(word_counts / np.maximum(words.counts, 1)[:, None]),
        ]
    )
    return pa.array([row.tobytes() for row in features.astype(np.float16)], pa.binary())


def _duplicate_ratio(items: Ragged) -> np.ndarray:
    return (items.counts - items.distinct().counts) / np.maximum(items.counts, 1)


def _duplicate_line_ratio(text: bytes) -> float:
    lines = text.splitlines()
    return (sum(map(len, lines)) - sum(map(len, set(lines)))) / max(len(text), 1)
