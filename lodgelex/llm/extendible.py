"""Build and probe an extendible hash table directory (Fagin et al., 1979) with Spark.

A key is a leading 1 bit followed by ``KEY_BITS`` hash bits. The id of a bucket of depth d is the
leading 1 followed by the first d hash bits of its keys. Bucket 1 therefore covers all keys, and
bucket b splits into 2b and 2b + 1.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from lodgelex.errors import InvalidSettingError
from lodgelex.functions.sql import to_aliased_columns
from lodgelex.llm.corpus import stage_and_measure
from lodgelex.operators.joins import ROW_OVERHEAD_BYTES, lookup_join

KEY_BITS = 60

# Extra depth examined in the first pass, beyond what evenly filled buckets would need.
SPARE_BITS = 2
# The few buckets still over capacity go to a separate page with this many additional bits.
PAGE_BITS = 6

# Slots are packed into lines at one byte each for lookups, so 16 million fit in a broadcast.
LINE_SLOTS = 64
LINE_BYTES = 2 * ROW_OVERHEAD_BYTES + LINE_SLOTS

# Shuffles do not scale to millions of tasks. Above this limit, adjacent buckets share a partition.
MAX_OWNERS = 1 << 17


def hash_key(*columns: str, bits: int = KEY_BITS) -> str:
    """Return SQL for the key of ``columns``. Fewer ``bits`` zero the low bits, adding collisions."""
    hash_expr = f"shiftrightunsigned(xxhash64({', '.join(columns)}), {64 - bits})"
    return f"({1 << KEY_BITS}L | shiftleft({hash_expr}, {KEY_BITS - bits}))"


def bucket_prefix(bucket: str) -> str:
    """Return SQL for a bucket's hash prefix as a bit string, whose length is the local depth."""
    return f"substr(bin({bucket}), 2)"


@dataclass(frozen=True)
class DirectoryPage:
    """A mapping from each ``slot`` (the first ``depth`` bits of a key) to its ``bucket``."""

    depth: int
    slots: DataFrame
    max_lines: int

    def lines(self) -> DataFrame:
        """Return the bucket ``depths`` for each ``line`` of slots, null for slots on other pages."""
        entry = (
            f"struct(slot % {LINE_SLOTS}, tinyint(length({bucket_prefix('bucket')})))"
        )
        depths = f"transform(sequence(0L, {LINE_SLOTS - 1}), i -> try_element_at(by_place, i))"
        return (
            self.slots.groupBy(expr(f"slot DIV {LINE_SLOTS}").alias("line"))
            .agg(expr(f"map_from_entries(collect_list({entry})) AS by_place"))
            .selectExpr("line", f"{depths} AS depths")
        )


@dataclass(frozen=True)
class HashDirectory:
    """A mapping from every possible key to exactly one of ``n_buckets`` buckets.

    There is usually one page. Extra pages keep a few deep buckets from doubling the whole directory.
    """

    pages: tuple[DirectoryPage, ...]
    n_buckets: int

    @property
    def n_owners(self) -> int:
        """The number of partitions, each covering an equal-width key range."""
        return min(1 << self.pages[0].depth, MAX_OWNERS)

    def with_bucket(self, df: DataFrame) -> DataFrame:
        """Add a ``bucket`` column: the prefix of ``key`` at the local depth stored in its slot."""
        df = df.withColumn("bucket", lit(None).cast("bigint"))
        for page in self.pages:
            slot = _key_prefix("key", page.depth)
            page_bucket = expr(
                _key_prefix("key", f"depths[int({slot} % {LINE_SLOTS})]")
            )
            probe_df = df.withColumn("line", expr(f"{slot} DIV {LINE_SLOTS}"))
            df = lookup_join(
                probe_df, page.lines(), ["line"], page.max_lines * LINE_BYTES, "left"
            )
            df = df.withColumn("bucket", coalesce("bucket", page_bucket)).drop(
                "line", "depths"
            )
        return df

    def owner(self, bucket: str) -> str:
        """Return SQL for the id of the partition whose range contains the bucket's first key."""
        first_key = f"shiftleft({bucket}, {KEY_BITS} - length({bucket_prefix(bucket)}))"
        return f"int({_key_prefix(first_key, self.n_owners.bit_length() - 1)} - {self.n_owners})"


def grow_directory(
    entries: DataFrame, total_weight: int, capacity: int
) -> HashDirectory:
    """Split buckets one bit at a time until the total ``weight`` of each fits ``capacity``.

    Buckets within capacity are never split, and buckets with a single ``key`` cannot be. Each
    aggregation resolves multiple directory doublings at once and uses a map-side combine.
    """
    if capacity < 1:
        raise InvalidSettingError("a bucket's capacity must be positive")
    pages, n_buckets = [], 1
    roots = entries.sparkSession.range(1, 2, 1, 1).toDF("bucket")
    n_roots = 1
    root_depth = 0
    max_depth = min((total_weight // capacity).bit_length() + SPARE_BITS, KEY_BITS)
    while n_roots:
        overfull, metrics = stage_and_measure(
            _find_overfull_buckets(entries, capacity, root_depth, max_depth),
            n_split=f"count_if(depth < {max_depth})",
            n_deferred=f"count_if(depth = {max_depth})",
            page_depth=f"least(coalesce(max(depth) + 1, {root_depth}), {max_depth})",
        )
        children = overfull.filter(f"depth < {max_depth}").selectExpr(
            "explode(array(2 * bucket, 2 * bucket + 1)) AS bucket"
        )
        buckets = roots.union(children).join(overfull, "bucket", "left_anti")
        depth = metrics["page_depth"]
        lines_per_root = max((1 << (depth - root_depth)) // LINE_SLOTS, 1)
        pages.append(
            DirectoryPage(
                depth, _expand_slots(buckets, depth), n_roots * lines_per_root
            )
        )
        n_buckets += metrics["n_split"]

        roots = overfull.filter(f"depth = {max_depth}").select("bucket")
        n_roots = metrics["n_deferred"]
        probe_df = entries.selectExpr(
            "key", "weight", f"{_key_prefix('key', max_depth)} AS bucket"
        )
        entries = lookup_join(
            probe_df, roots, ["bucket"], n_roots * ROW_OVERHEAD_BYTES, "left_semi"
        )
        root_depth = max_depth
        max_depth = min(max_depth + PAGE_BITS, KEY_BITS)
    return HashDirectory(tuple(pages), n_buckets)


def _key_prefix(key: str, depth: int | str) -> str:
    return f"shiftright({key}, {KEY_BITS} - {depth})"


def _find_overfull_buckets(
    entries: DataFrame, capacity: int, min_depth: int, max_depth: int
) -> DataFrame:
    """Return ``depth`` and ``bucket`` for every bucket in the depth range that must be split."""
    leaf_stats = entries.groupBy(expr(_key_prefix("key", max_depth))).agg(
        *to_aliased_columns(
            {"weight": "sum(weight)", "low": "min(key)", "high": "max(key)"}
        )
    )
    return (
        leaf_stats.withColumn(
            "depth", expr(f"explode(sequence({min_depth}, {max_depth}))")
        )
        .groupBy("depth", expr(_key_prefix("low", "depth")).alias("bucket"))
        .agg(expr(f"sum(weight) > {capacity} AND min(low) < max(high) AS must_split"))
        .filter("must_split")
        .select("depth", "bucket")
    )


def _expand_slots(buckets: DataFrame, depth: int) -> DataFrame:
    """Expand each bucket into its directory slots, which double per level beyond its local depth."""
    doublings = f"{depth} - length({bucket_prefix('bucket')})"
    slot_range = f"sequence(shiftleft(bucket, {doublings}), shiftleft(bucket + 1, {doublings}) - 1)"
    return buckets.selectExpr(f"explode({slot_range}) AS slot", "bucket")
