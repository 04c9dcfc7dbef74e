"""Tests for sharding: completeness, size limits, minimal splitting and stability as data grows."""

from collections import Counter

from lodgelex.llm import extendible
from lodgelex.llm.sharding import assign_shards, write_shards
from tests.helpers import row_multiset
from tests.llm.corpora import corpus, make_random_text

LIMIT = 1000
ROWS = [(i, "é" + make_random_text(i, i % 30)) for i in range(120)]


def shard_sizes(rows):
    sizes = Counter()
    for row in rows:
        assert row.n_bytes == len((row.text or "").encode())
        sizes[row.shard] += row.n_bytes
    return sizes


def test_only_oversized_buckets_split_and_new_rows_preserve_shard_prefixes(spark):
    before = assign_shards(corpus(spark, ROWS[:90]), LIMIT).collect()
    after = assign_shards(corpus(spark, ROWS[::-1]), LIMIT).collect()
    sizes = shard_sizes(after)
    assert max(sizes.values()) <= LIMIT and len({row.shard_depth for row in after}) > 1
    for shard in sizes:
        assert (
            sum(size for other, size in sizes.items() if other.startswith(shard[:-1]))
            > LIMIT
        )
    shard_by_id = {row.doc_id: row.shard for row in after}
    assert len(shard_by_id) == len(after) == len(ROWS)
    assert all(shard_by_id[row.doc_id].startswith(row.shard) for row in before)


def test_shared_tasks_preserve_assignments_and_write_one_file_per_shard(
    spark, tmp_path, monkeypatch
):
    docs = corpus(spark, ROWS)
    expected = row_multiset(assign_shards(docs, LIMIT), "doc_id", "shard")
    monkeypatch.setattr(extendible, "MAX_OWNERS", 2)
    assert (
        row_multiset(
            write_shards(docs, str(tmp_path / "shards"), LIMIT), "doc_id", "shard"
        )
        == expected
    )
    file_names = [path.name for path in tmp_path.rglob("*.parquet")]
    assert len(file_names) == len({shard for _, shard in expected})
    assert {name[:10] for name in file_names} == {"part-00000", "part-00001"}


def test_writes_all_edge_case_rows_and_only_single_document_shards_exceed_limit(
    spark, tmp_path
):
    rows = [*ROWS[:20], (20, None), (21, ""), (None, "no id"), *[(22, "x" * 300)] * 20]
    rows += [(23, "long " * 2000)] * 2
    written_rows = write_shards(
        corpus(spark, rows), str(tmp_path / "shards"), LIMIT
    ).collect()
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(rows)
    assert {row.key for row in written_rows} == {"decoy"}
    sizes = shard_sizes(written_rows)
    assert [size for size in sizes.values() if size > LIMIT] == [10_000, 10_000]
    assert len(list(tmp_path.rglob("*.parquet"))) == len(sizes)
