"""Deterministic stratified train/test splits and cross-validation folds.

Rows in each class are ordered by a seeded hash of their key, and each split is a contiguous range
of that order. Ranking the rows would send a whole class through one task. Instead, the boundary row
at each cut point is located using hash histograms, and rows are assigned by comparison with it. The
input rows are never shuffled, and the result is independent of row order and partitioning.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lodgelex.errors import ImpossibleSplitError, InvalidSettingError
from lodgelex.functions.sql import Scalar, literal, to_aliased_columns, unpivot_records
from lodgelex.session import collect_bounded
from lodgelex.settings import SplitSettings

MAX_CLASSES = 256

# Each histogram pass narrows the search for a cut point by this many bits of the hash.
BITS_PER_PASS = 10
# Stop refining once every cut point's bucket is small enough to collect and sort on the driver.
SORTED_ROWS = 10_000

Counts = Mapping[Scalar, int]


def allocate_train_counts(
    class_sizes: Counts, settings: SplitSettings
) -> dict[Scalar, int]:
    """Allocate training rows to each class proportionally, using the largest remainder method."""
    n_rows = sum(class_sizes.values())
    n_test = settings.test_rows(n_rows)
    n_train = n_rows - n_test
    if min(class_sizes.values(), default=2) < 2:
        raise ImpossibleSplitError(
            f"every class needs at least 2 rows: {dict(class_sizes)}"
        )
    if min(n_train, n_test) < len(class_sizes):
        raise ImpossibleSplitError(
            f"{n_train} train and {n_test} test rows cannot each hold {len(class_sizes)} classes"
        )
    quotas = {
        label: divmod(size * n_train, n_rows) for label, size in class_sizes.items()
    }
    n_unallocated = n_train - sum(base for base, _ in quotas.values())
    rounded_up_labels = sorted(quotas, key=lambda label: (-quotas[label][1], label))[
        :n_unallocated
    ]
    return {
        label: base + (label in rounded_up_labels)
        for label, (base, _) in quotas.items()
    }


class _Bucket(NamedTuple):
    """A class's ``size`` rows that share a hash prefix, with a cut point at offset ``place``."""

    label: Scalar
    prefix: int
    place: int
    size: int


class ShuffledClasses:
    """A seeded pseudo-random ordering of the rows in each class, which is never materialized.

    Rows with the same key are never separated, so split sizes are exact when keys are unique.
    """

    def __init__(self, df: DataFrame, key: str, label: str, random_state: int):
        self._key, self._label = key, label
        self._hash = _seeded_hash(key, random_state)
        self._rows = df.selectExpr(
            f"{label} AS label", f"{self._hash} AS hash", f"{key} AS key"
        )
        self._shift = 64 - BITS_PER_PASS
        self._coarse = self._histogram(self._rows, self._shift, MAX_CLASSES)
        if None in self._coarse:
            raise ImpossibleSplitError(f"rows without a {label} cannot be split by it")
        self.sizes = {
            label: sum(counts.values()) for label, counts in self._coarse.items()
        }

    def among_first(self, quotas: Sequence[Counts]) -> list[str]:
        """Return a SQL predicate per ``{label: n}`` quota, matching each class's first n rows."""
        cuts = {
            cut
            for quota in quotas
            for cut in quota.items()
            if cut[1] < self.sizes[cut[0]]
        }
        predicates = {
            cut: self._before(*row) for cut, row in self._rows_at(cuts).items()
        }
        return [
            " OR ".join(
                f"({self._label} = {literal(cut[0])} AND {predicates.get(cut, 'TRUE')})"
                for cut in quota.items()
            )
            or "FALSE"
            for quota in quotas
        ]

    def _before(self, row_hash: int, key: Scalar) -> str:
        tiebreaker = (
            f"{self._hash} = {literal(row_hash)} AND {self._key} < {literal(key)}"
        )
        return f"({self._hash} < {literal(row_hash)} OR {tiebreaker})"

    def _rows_at(
        self, cuts: set[tuple[Scalar, int]]
    ) -> dict[tuple[Scalar, int], tuple]:
        """Return the ``(hash, key)`` of the boundary row at each ``(label, offset)`` cut point."""
        if not cuts:
            return {}
        shift = self._shift
        buckets = {
            (label, offset): _Bucket(
                label, *_locate_position(self._coarse[label], offset)
            )
            for label, offset in cuts
        }
        while shift and max(bucket.size for bucket in buckets.values()) > SORTED_ROWS:
            step = min(BITS_PER_PASS, shift)
            histogram = self._histogram(
                self._within(buckets.values(), shift), shift - step, len(cuts)
            )
            for cut, (label, prefix, offset, _) in buckets.items():
                child_counts = {
                    child: n
                    for child, n in histogram[label].items()
                    if child >> step == prefix
                }
                buckets[cut] = _Bucket(label, *_locate_position(child_counts, offset))
            shift -= step

        key_counts = (
            self._within(buckets.values(), shift)
            .groupBy("label", "hash", "key")
            .count()
        )
        counts_by_bucket = defaultdict(dict)
        for label, row_hash, key, n in collect_bounded(
            key_counts, len(cuts) * SORTED_ROWS, "keys"
        ):
            counts_by_bucket[label, row_hash >> shift][row_hash, key] = n
        return {
            cut: _locate_position(
                counts_by_bucket[bucket.label, bucket.prefix], bucket.place
            )[0]
            for cut, bucket in buckets.items()
        }

    def _within(self, buckets: Iterable[_Bucket], shift: int) -> DataFrame:
        conditions = {
            f"(label = {literal(bucket.label)} AND shiftright(hash, {shift}) = {bucket.prefix})"
            for bucket in buckets
        }
        return self._rows.filter(" OR ".join(sorted(conditions)))

    @staticmethod
    def _histogram(
        df: DataFrame, shift: int, n_groups: int
    ) -> dict[Scalar, dict[int, int]]:
        counts = df.groupBy("label", expr(f"shiftright(hash, {shift})")).count()
        histogram = defaultdict(dict)
        for label, prefix, n in collect_bounded(
            counts, n_groups << BITS_PER_PASS, "hash buckets"
        ):
            histogram[label][prefix] = n
        return histogram


def _locate_position(counts: Mapping, place: int) -> tuple:
    """Return ``(group, offset within group, group size)`` for the row at index ``place``."""
    for group in sorted(counts):
        if place < counts[group]:
            return group, place, counts[group]
        place -= counts[group]
    raise RuntimeError("the rows changed while they were being split")


def _seeded_hash(key: str, random_state: int) -> str:
    return f"xxhash64({literal(random_state)}, {key})"


def with_stratified_split(
    df: DataFrame,
    key: str,
    settings: SplitSettings = SplitSettings(),
    label: str = "sentiment",
    classes: ShuffledClasses | None = None,
) -> DataFrame:
    """Add a ``split`` column ('train' or 'test') with exact sizes, preserving class proportions.

    Pass ``classes`` built from the same DataFrame and settings to avoid recounting the rows.
    """
    classes = classes or ShuffledClasses(df, key, label, settings.random_state)
    (is_train,) = classes.among_first([allocate_train_counts(classes.sizes, settings)])
    return df.selectExpr("*", f"if({is_train}, 'train', 'test') AS split")


def with_stable_split(
    df: DataFrame, key: str, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Add a ``split`` column based only on the key, so a row's assignment never changes.

    The trade-off is that the test fraction is approximate.
    """
    if settings.test_size >= 1:
        raise InvalidSettingError(
            "a stable split takes a share of the rows, not a number of them"
        )
    threshold = literal(math.floor(settings.test_size * 2**64) - 2**63)
    is_test = f"{_seeded_hash(key, settings.random_state)} < {threshold}"
    return df.selectExpr("*", f"if({is_test}, 'test', 'train') AS split")


def fold_number(
    classes: ShuffledClasses, n_folds: int
) -> tuple[str, dict[int, Counts]]:
    """Return a SQL expression for each row's 1-based fold number, and the class sizes per fold.

    Within a class, fold sizes differ by at most 1.
    """
    if n_folds < 2:
        raise InvalidSettingError("cross-validation takes at least 2 folds")
    bounds = [
        {label: size * fold // n_folds for label, size in classes.sizes.items()}
        for fold in range(n_folds + 1)
    ]
    when_clauses = (
        f"WHEN {condition} THEN {fold}L"
        for fold, condition in enumerate(classes.among_first(bounds[1:-1]), start=1)
    )
    fold_sizes = {
        fold: {
            label: bounds[fold][label] - bounds[fold - 1][label]
            for label in classes.sizes
        }
        for fold in range(1, n_folds + 1)
    }
    return f"CASE {' '.join(when_clauses)} ELSE {n_folds}L END", fold_sizes


def split_sizes(
    df: DataFrame, key: str, test_sizes: Mapping[str, float], random_state: int = 42
) -> DataFrame:
    """Count train and test rows per sentiment class for every named test size in one pass.

    Test sizes that cannot produce a valid stratified split are skipped.
    """
    classes = ShuffledClasses(df, key, "sentiment", random_state)
    quotas = {}
    for name, test_size in test_sizes.items():
        try:
            quotas[name] = allocate_train_counts(
                classes.sizes, SplitSettings(test_size, random_state)
            )
        except (ImpossibleSplitError, InvalidSettingError):
            continue
    conditions = classes.among_first(list(quotas.values()))
    split_records = [
        {"config_name": literal(name), "is_train": f"({condition})"}
        for name, condition in zip(quotas, conditions, strict=True)
    ]
    assignments = df.selectExpr(
        "sentiment",
        unpivot_records(split_records, "config_name string, is_train boolean"),
    )
    count_exprs = {"n_train": "count_if(is_train)", "n_test": "count_if(NOT is_train)"}
    return assignments.groupBy("config_name", "sentiment").agg(
        *to_aliased_columns(count_exprs)
    )
