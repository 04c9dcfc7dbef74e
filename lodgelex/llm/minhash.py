"""Shingle sets and their b-bit MinHash signatures (Li and König, 2010), computed inside tasks."""

import hashlib
import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from lodgelex.errors import InvalidSettingError
from lodgelex.llm.words import WHITESPACE_TOKEN_TABLE, Ragged, Words, mix64

SKETCH_TYPE = (
    "struct<n_shingles bigint, set_key binary, bands array<bigint>, signature binary>"
)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH over ``width``-word shingles, with a Jaccard similarity threshold of ``percent``.

    A signature keeps ``bits`` bits of each MinHash value, and each band has ``band_rows`` values.
    The band count is chosen so that a pair exactly at the threshold shares no band with probability
    at most ``miss_rate``. The same bound applies to false negatives from the similarity estimate.
    More similar pairs are far less likely to be missed.
    """

    percent: int = 80
    width: int = 5
    bits: int = 2
    band_rows: int = 6
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        sizes_valid = min(self.width, self.band_rows) >= 1 and 1 <= self.bits <= 32
        if not (sizes_valid and 0 < self.percent < 100 and 0 < self.miss_rate < 1):
            raise InvalidSettingError(f"these settings make no sense: {self}")
        if self.n_hashes > 1024:
            raise InvalidSettingError(
                f"{self.percent}% needs under {self.band_rows} rows a band"
            )

    @property
    def n_bands(self) -> int:
        """Number of LSH bands needed to stay within ``miss_rate``."""
        band_match_prob = (self.percent / 100) ** self.band_rows
        return math.ceil(math.log(self.miss_rate) / math.log1p(-band_match_prob))

    @property
    def n_hashes(self) -> int:
        """Number of hash functions needed for all bands, rounded up to fill 64-bit words."""
        return 64 * math.ceil(self.n_bands * self.band_rows / 64)

    @cached_property
    def lowest_estimate(self) -> float:
        """Estimate cutoff with a false negative rate of at most ``miss_rate`` at the threshold."""
        n, collision_prob = self.n_hashes, 2.0**-self.bits
        p = collision_prob + (1 - collision_prob) * self.percent / 100
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return self._corrected(sum(tail_prob <= self.miss_rate for tail_prob in cdf))

    def shingle_sets(self, texts: list[bytes]) -> Ragged:
        """Return each text's sorted, distinct shingle hashes. A short text is a single shingle."""
        word_hashes = Words.split(texts, WHITESPACE_TOKEN_TABLE).hashes()
        return word_hashes.windows(self.width, whole_if_shorter=True).distinct()

    def sketch(self, texts: list[bytes]) -> pa.StructArray:
        """Return each shingle set's size, 128-bit digest, band keys and packed signature."""
        sets = self.shingle_sets(texts)
        digests = [
            hashlib.blake2b(shingles.data, digest_size=16).digest()
            for shingles in np.split(sets.values, sets.offsets[1:-1])
        ]
        min_hashes = self._minima(sets)
        banded = min_hashes[:, : self.n_bands * self.band_rows].reshape(
            -1, self.band_rows
        )
        bands = Ragged(banded.sum(axis=1), np.full(len(texts), self.n_bands))
        bit_planes = [
            np.packbits((min_hashes >> bit) & 1 == 1, axis=1)
            for bit in range(self.bits)
        ]
        signatures = [row.tobytes() for row in np.hstack(bit_planes)]
        return pa.StructArray.from_arrays(
            [sets.counts, digests, bands.to_arrow(np.int64), signatures],
            ["n_shingles", "set_key", "bands", "signature"],
        )

    def unpack(self, signatures: list[bytes]) -> np.ndarray:
        """Unpack signatures into an array indexed by document, bit plane and 64-bit word."""
        words = np.frombuffer(b"".join(signatures), np.uint64)
        return words.reshape(len(signatures), self.bits, self.n_hashes // 64)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity of unpacked signature pairs from values equal in all bits."""
        mismatch_counts = np.bitwise_count(np.bitwise_or.reduce(left ^ right, axis=1))
        return self._corrected(
            self.n_hashes - mismatch_counts.sum(axis=1, dtype=np.int64)
        )

    def _corrected(self, n_equal: np.ndarray | int) -> np.ndarray | float:
        """Correct the match rate for random b-bit collisions between different MinHash values."""
        collision_prob = 2.0**-self.bits
        return (n_equal / self.n_hashes - collision_prob) / (1 - collision_prob)

    def _minima(self, sets: Ragged) -> np.ndarray:
        """Return each set's minimum under each permutation, rehashed with the permutation index.

        Shingle hashes are already random, so multiplying by an odd number permutes them well.
        """
        salts = np.arange(self.n_hashes, dtype=np.uint64) << 32
        multipliers = mix64(salts + self.seed % 2**32 + 1).astype(np.uint32) | 1
        shingles = sets.values.astype(np.uint32)
        non_empty = sets.counts > 0
        starts = sets.offsets[:-1][non_empty]
        min_hashes = np.zeros((len(non_empty), self.n_hashes), np.uint64)
        for i, multiplier in enumerate(multipliers):
            min_hashes[non_empty, i] = np.minimum.reduceat(
                shingles * multiplier, starts
            )
        return mix64(min_hashes + salts)
