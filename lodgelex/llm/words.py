"""Vectorized tokenization and hashing within a Spark task, without a Python object per word."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Texts are processed in slices that fit in the CPU cache. A longer text is never split.
SLICE_BYTES = 1 << 19
MAX_TEXTS_PER_SLICE = 1024

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 << 20

_SPACE = ord(" ")
_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def _build_translation_table(is_delimiter: Callable[[bytes], bool]) -> bytes:
    all_bytes = (bytes([value]) for value in range(256))
    return b"".join(b" " if is_delimiter(byte) else byte.lower() for byte in all_bytes)


# Byte translation tables that lowercase A-Z and map word delimiters to spaces.
WHITESPACE_TOKEN_TABLE = _build_translation_table(bytes.isspace)
ALPHANUMERIC_TOKEN_TABLE = _build_translation_table(
    lambda byte: byte.isascii() and not byte.isalnum()
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that start at ``starts[i]`` and have length ``counts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_sorted(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``keys`` found in a sorted ``table`` and each match's first index."""
    indices = np.searchsorted(table, keys)
    found = indices < len(table)
    found[found] = table[indices[found]] == keys[found]
    return found, indices[found]


@dataclass(frozen=True)
class Ragged:
    """A ragged array with one list per text, stored as flat ``values`` and per-text ``counts``."""

    values: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from an Arrow list column that contains no nulls."""
        return cls(
            pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
        )

    def to_arrow(self, dtype: type) -> pa.ListArray:
        """Convert to an Arrow list column, casting the values to the NumPy ``dtype``."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.astype(dtype)
        )

    @property
    def offsets(self) -> np.ndarray:
        """The start offset of each list, followed by the final end offset."""
        return counts_to_offsets(self.counts)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def count_where(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def distinct(self) -> "Ragged":
        """Return a copy with each list sorted and deduplicated."""
        values, offsets = self.values.copy(), self.offsets
        for start, stop in pairwise(offsets.tolist()):
            values[start:stop].sort()
        is_first = np.ones(len(values), bool)
        is_first[1:] = values[1:] != values[:-1]
        is_first[offsets[:-1][self.counts > 0]] = True
        return Ragged(values[is_first], self.count_where(is_first))

    def windows(self, width: int, whole_if_shorter: bool = False) -> "Ragged":
        """Hash every sliding window of ``width`` hashes in each text, preserving order.

        With ``whole_if_shorter``, a non-empty text shorter than ``width`` yields a single window.
        """
        padding = width - 1
        starts = counts_to_offsets(self.counts + padding)
        padded = np.zeros(starts[-1] + padding, np.uint64)
        padded[concat_ranges(starts[:-1], self.counts)] = self.values
        sums = padded[padding:].copy()
        for shift in reversed(range(padding)):
            sums *= _GOLDEN_GAMMA
            sums += padded[shift : shift + len(sums)]
        min_windows = np.minimum(self.counts, int(whole_if_shorter))
        n_windows = np.maximum(self.counts - padding, min_windows)
        return Ragged(mix64(sums[concat_ranges(starts[:-1], n_windows)]), n_windows)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored as word offsets into a shared buffer of translated bytes."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: list[bytes], translation_table: bytes) -> "Words":
        """Tokenize UTF-8 texts with ``WHITESPACE_TOKEN_TABLE`` or ``ALPHANUMERIC_TOKEN_TABLE``."""
        data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        text_starts = 1 + counts_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        in_word = np.frombuffer(data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        stops = boundaries[1::2].copy()
        return cls(
            data,
            text_starts,
            starts,
            stops,
            np.diff(np.searchsorted(starts, text_starts)),
        )

    def hashes(self) -> Ragged:
        """Compute a 64-bit hash over all bytes of each word, read in 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            content = blocks[offsets] & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            return mix64(content + remaining_bytes.astype(np.uint64) * _GOLDEN_GAMMA)

        lengths = self.stops - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_word_ids = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, n_tail_blocks)
        block_offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail_hashes = hash_blocks(
            self.starts[word_ids] + block_offsets, lengths[word_ids] - block_offsets
        )
        hashes[long_word_ids] += np.add.reduceat(
            tail_hashes, counts_to_offsets(n_tail_blocks)[:-1]
        )
        return Ragged(hashes, self.counts)


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into ``(start, stop)`` chunks that exceed ``limit`` by at most one item."""
    chunk_ids = counts_to_offsets(weights)[:-1] // limit
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(weights)]
    )


def iter_text_slices(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield slices of whole texts as UTF-8 bytes, treating nulls as empty."""
    encoded = pc.fill_null(texts.cast(pa.large_binary()), b"")
    weights = np.maximum(
        pc.binary_length(encoded).to_numpy(), SLICE_BYTES // MAX_TEXTS_PER_SLICE
    )
    for start, stop in chunk_by_weight(weights, SLICE_BYTES):
        yield encoded[start:stop].to_pylist()


def limit_arrow_batches(spark: SparkSession) -> None:
    """Set a small Arrow batch size on the session, unless one is already configured.

    Several copies of each text batch are held off-heap. At Spark's default batch size, they exceed
    typical executor memory overhead. The setting is not restored, since plans run lazily.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def map_texts(
    text_col: Column, kernel: Callable[[list[bytes]], pa.Array], return_type: str
) -> Column:
    """Apply ``kernel`` to slices of a text column using an Arrow UDF."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(text_slice) for text_slice in iter_text_slices(texts)]
        )

    limit_arrow_batches(SparkSession.active())
    return arrow_udf(apply, return_type)(text_col.cast("string"))
