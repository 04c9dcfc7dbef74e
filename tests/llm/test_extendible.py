"""Test the hash directory against sequential bucket splitting and check its query plan at scale."""

import random

import pyarrow as pa

from lodgelex.llm.extendible import (
    KEY_BITS,
    LINE_SLOTS,
    MAX_OWNERS,
    HashDirectory,
    DirectoryPage,
    grow_directory,
    hash_key,
)
from tests.helpers import plan_of


def split_buckets_sequentially(weights, capacity, bucket=1):
    if len(weights) < 2 or sum(weights.values()) <= capacity:
        return dict.fromkeys(weights, bucket)
    buckets = {}
    for child in (2 * bucket, 2 * bucket + 1):
        child_weights = {
            k: w
            for k, w in weights.items()
            if k >> (KEY_BITS - bucket.bit_length()) == child
        }
        buckets |= split_buckets_sequentially(child_weights, capacity, child)
    return buckets


def test_maps_keys_to_buckets_across_lines_and_pages(spark):
    rng = random.Random(0)
    bit_widths = [KEY_BITS] * 400 + [KEY_BITS - 12] * 20
    weights = {
        1 << KEY_BITS | rng.getrandbits(n): rng.randint(1, 9) for n in bit_widths
    }
    entries = spark.createDataFrame(
        pa.table({"key": [*weights], "weight": [*weights.values()]})
    )
    directory = grow_directory(entries, sum(weights.values()), 20)
    assert len(directory.pages) > 1 and directory.pages[0].max_lines > 1
    assert all(page.lines().count() <= page.max_lines for page in directory.pages)
    actual = directory.with_bucket(entries).select("key", "bucket").collect()
    assert sorted(map(tuple, actual)) == sorted(
        split_buckets_sequentially(weights, 20).items()
    )


def test_large_directory_uses_broadcast_join_and_caps_owner_count(spark):
    depth = 22
    slots = spark.range(1 << depth, 2 << depth).selectExpr("id AS slot", "id AS bucket")
    directory = HashDirectory(
        (DirectoryPage(depth, slots, (1 << depth) // LINE_SLOTS),), 1 << depth
    )
    bucketed = directory.with_bucket(
        spark.range(1000).selectExpr(f"{hash_key('id')} AS key")
    )
    assert "SortMergeJoin" not in plan_of(bucketed) and directory.n_owners == MAX_OWNERS
    for key, bucket, owner in bucketed.selectExpr(
        "*", directory.owner("bucket")
    ).collect():
        assert bucket == key >> (KEY_BITS - depth)
        assert owner == (bucket - (1 << depth)) * MAX_OWNERS >> depth
