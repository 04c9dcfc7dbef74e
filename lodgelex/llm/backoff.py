"""Stupid-backoff scores (Brants et al., 2007) from n-gram count tables that are joined by hash.

For each order, the n-grams of all documents are exploded, aggregated into a hash-partitioned count
table, and joined with that table; the joined counts are then aggregated per document. No table is
broadcast, collected or pruned in a way that changes a score.

One row per n-gram would need several times the corpus size in scratch space. Instead, documents are
grouped into blocks, and each row packs the distinct n-grams of one block in one hash partition.
This also removes skew: an n-gram has at most one entry per block, however frequent it is.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lodgelex.errors import InvalidSettingError
from lodgelex.llm.corpus import select_id_and_text, stage, stage_and_measure
from lodgelex.llm.words import (
    ALPHANUMERIC_TOKEN_TABLE,
    Ragged,
    Words,
    find_sorted,
    limit_arrow_batches,
    concat_ranges,
    chunk_by_weight,
    iter_text_slices,
)
from lodgelex.operators.joins import ROW_OVERHEAD_BYTES
from lodgelex.session import default_settings

_BLOCKS_SCHEMA = "block bigint, doc_ids array<bigint>, lengths array<bigint>, vocabulary binary, words binary"
_NGRAMS_SCHEMA = "part bigint, block bigint, keys binary, counts binary"
_COUNT_TABLE_SCHEMA = "part bigint, keys binary, counts binary"
_JOINED_SCHEMA = "block bigint, part bigint, counts binary"
_SCORES_SCHEMA = (
    "doc_id bigint, n_words bigint, log10_score double, n_matched array<bigint>"
)

# Above this limit, each task processes several hash partitions or blocks sequentially.
MAX_TASKS = 100_000

# Delete each order's shuffle files once its counts are staged, without waiting for GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class BackoffSettings:
    """Scoring settings: the maximum n-gram ``order`` and the ``discount`` factor per backoff step.

    ``block_bytes`` (bytes of text) and ``partition_words`` (number of n-grams) control how much a
    task holds in memory at a time. They do not affect the scores.
    """

    order: int = 3
    discount: float = 0.4
    block_bytes: int = 6 << 20
    partition_words: int = 1_000_000

    def __post_init__(self) -> None:
        if min(self.order, self.block_bytes, self.partition_words) < 1:
            raise InvalidSettingError("the order and the sizes must be positive")
        if not 0 < self.discount <= 1:
            raise InvalidSettingError("the discount must lie above 0 and be at most 1")


def score_documents(
    docs: DataFrame,
    training: DataFrame | None = None,
    settings: BackoffSettings = BackoffSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log10_score``, ``perplexity`` and ``n_matched`` per row.

    A word scores count(context, word) / count(context) for the longest context it was seen with,
    multiplied by the discount for each backoff step. With no context, this is its relative
    frequency, and an unseen word uses the discount as its count. ``n_matched[k]`` is the number of
    words whose longest matched n-gram has k words. Words are runs of letters and digits, with A-Z
    lowercased, and n-grams are identified by 64-bit hashes.

    Counts come from the ``training`` corpus. Without one, scoring is leave-one-out: a row scored
    against its own n-grams would never back off.

    Text that is null or has no words gets score 0 and null perplexity. Null and duplicate ids are
    passed through, and duplicate rows contribute to each other's counts. Empty input gives empty
    output; an empty training corpus leaves every word unseen. Other columns are ignored.
    """
    leave_one_out = training is None
    blocks, n_words = _build_blocks(docs, settings)
    train_blocks, n_train_words = (
        (blocks, n_words) if leave_one_out else _build_blocks(training, settings)
    )
    n_partitions = 1 + max(n_words, n_train_words) // settings.partition_words

    def join_counts(order: int) -> DataFrame:
        ngrams = _explode_ngrams(blocks, order, n_partitions)
        train_ngrams = (
            ngrams
            if leave_one_out
            else _explode_ngrams(train_blocks, order, n_partitions)
        )
        # Leave-one-out can prune singletons: their count is 0 once their own document is excluded.
        table = _build_count_table(train_ngrams, min_count=1 + leave_one_out)
        cogrouped = ngrams.groupBy("part").cogroup(table.groupBy("part"))
        return stage(
            cogrouped.applyInArrow(_join_partition, _JOINED_SCHEMA)
        ).withColumn("n", lit(order))

    def score_block(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _score_block_documents(
            block, counts, n_train_words, leave_one_out, settings
        )

    with default_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        joined = reduce(DataFrame.union, map(join_counts, range(settings.order, 0, -1)))
    grouped_blocks, grouped_counts = (
        df.repartition(min(n_partitions, MAX_TASKS), "block").groupBy("block")
        for df in (blocks, joined)
    )
    scores = grouped_blocks.cogroup(grouped_counts).applyInArrow(
        score_block, _SCORES_SCHEMA
    )
    perplexity = "power(10, try_divide(-log10_score, n_words)) AS perplexity"
    return scores.selectExpr(
        "doc_id", "n_words", "log10_score", perplexity, "n_matched"
    )


def _build_blocks(docs: DataFrame, settings: BackoffSettings) -> tuple[DataFrame, int]:
    """Encode the corpus as blocks of whole documents and return them with the total word count.

    Block ids are assigned during encoding. Staging keeps them stable across task retries.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, batch in enumerate(
            _rebatch(batches, settings.block_bytes), first_block_id
        ):
            yield _encode_block(block_id, batch)

    limit_arrow_batches(docs.sparkSession)
    blocks, totals = stage_and_measure(
        select_id_and_text(docs).mapInArrow(encode_partition, _BLOCKS_SCHEMA),
        n_words="coalesce(sum(aggregate(lengths, 0L, (total, n) -> total + n)), 0)",
    )
    return blocks, totals["n_words"]


def _rebatch(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``target_bytes``, regardless of input batch size."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        row_sizes = pc.binary_length(combined["text"]).to_numpy() + ROW_OVERHEAD_BYTES
        chunks = [
            combined[start:stop]
            for start, stop in chunk_by_weight(row_sizes, target_bytes)
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def _encode_block(block_id: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    chunks = [
        Words.split(texts, ALPHANUMERIC_TOKEN_TABLE).hashes()
        for texts in iter_text_slices(docs["text"])
    ]
    encoded = pa.array(
        np.concatenate([chunk.values for chunk in chunks])
    ).dictionary_encode()
    lengths = np.concatenate([chunk.counts for chunk in chunks])
    return pa.record_batch(
        {
            "block": [block_id],
            "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
            "lengths": pa.ListArray.from_arrays([0, len(docs)], lengths),
            "vocabulary": [encoded.dictionary.to_numpy().tobytes()],
            "words": [encoded.indices.to_numpy().tobytes()],
        }
    )


def _decode_block(block: pa.RecordBatch | pa.Table) -> Ragged:
    hashes = _unpack(block["vocabulary"], np.uint64)[_unpack(block["words"], np.int32)]
    return Ragged(hashes, pc.list_flatten(block["lengths"]).to_numpy())


def _unpack(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _pack_counts(counts: np.ndarray) -> bytes:
    """Serialize counts in the narrowest integer type that fits, with a one-byte width header."""
    downcast = counts.astype(np.min_scalar_type(counts.max(initial=0)))
    return (
        bytes([downcast.itemsize])
        + downcast.view(np.uint8).reshape(-1, downcast.itemsize).T.tobytes()
    )


def _unpack_counts(column: pa.ChunkedArray) -> np.ndarray:
    chunks = [np.zeros(0, np.int64)]
    for packed in column.to_pylist():
        byte_planes = np.frombuffer(packed, np.uint8)[1:].reshape(packed[0], -1)
        chunks.append(np.frombuffer(byte_planes.T.tobytes(), f"u{packed[0]}"))
    return np.concatenate(chunks, dtype=np.int64, casting="unsafe")


def _explode_ngrams(blocks: DataFrame, order: int, n_partitions: int) -> DataFrame:
    """Return each block's distinct n-grams and their counts, partitioned by hash range."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            keys, counts = np.unique(
                _decode_block(block).windows(order).values, return_counts=True
            )
            partition_ids = (((keys >> 32) * n_partitions) >> 32).astype(np.int64)
            starts = np.flatnonzero(np.diff(partition_ids, prepend=-1))
            if bounds := list(pairwise([*starts.tolist(), len(keys)])):
                yield pa.record_batch(
                    {
                        "part": partition_ids[starts],
                        "block": pa.repeat(block["block"][0], len(bounds)),
                        "keys": [keys[start:stop].tobytes() for start, stop in bounds],
                        "counts": [
                            _pack_counts(counts[start:stop]) for start, stop in bounds
                        ],
                    }
                )

    ngrams = blocks.drop("doc_ids").mapInArrow(explode, _NGRAMS_SCHEMA)
    return ngrams.repartition(min(n_partitions, MAX_TASKS), "part")


def _build_count_table(ngrams: DataFrame, min_count: int) -> DataFrame:
    """Return one row per hash partition, with its sorted n-grams and their corpus-wide counts."""

    def aggregate_counts(partition: pa.Table) -> pa.Table:
        keys = _unpack(partition["keys"], np.uint64)
        sort_indices = np.argsort(keys)
        keys = keys[sort_indices]
        group_starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        counts = np.add.reduceat(
            _unpack_counts(partition["counts"])[sort_indices], group_starts
        )
        is_frequent = counts >= min_count
        return pa.table(
            {
                "part": partition["part"][:1],
                "keys": [keys[group_starts[is_frequent]].tobytes()],
                "counts": [_pack_counts(counts[is_frequent])],
            }
        )

    return ngrams.groupBy("part").applyInArrow(aggregate_counts, _COUNT_TABLE_SCHEMA)


def _join_partition(ngrams: pa.Table, table: pa.Table) -> pa.Table:
    """Left join one partition to the count table. Return counts in key order, omitting the keys."""
    table_keys = _unpack(table["keys"], np.uint64)
    table_counts = _unpack_counts(table["counts"])

    def lookup_counts(packed_keys: bytes) -> bytes:
        found, indices = find_sorted(table_keys, np.frombuffer(packed_keys, np.uint64))
        counts = np.zeros(len(found), np.int64)
        counts[found] = table_counts[indices]
        return _pack_counts(counts)

    counts = pa.array(map(lookup_counts, ngrams["keys"].to_pylist()), pa.binary())
    return pa.table(
        {"block": ngrams["block"], "part": ngrams["part"], "counts": counts}
    )


def _get_counts_by_position(
    words: Ragged, order: int, joined: pa.Table, leave_one_out: bool
) -> np.ndarray:
    """Return the count of the n-gram ending at each word, or 0 where too few words precede it."""
    ngrams = words.windows(order)
    _, ngram_ids = np.unique(ngrams.values, return_inverse=True)
    in_key_order = joined.filter(pc.field("n") == order).sort_by("part")
    counts = _unpack_counts(in_key_order["counts"])[ngram_ids]
    if leave_one_out:
        seen = np.flatnonzero(counts)
        doc_ngram_keys = ngrams.owners[seen] * len(ngram_ids) + ngram_ids[seen]
        _, inverse, in_doc_counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        counts[seen] -= in_doc_counts[inverse]
    counts_by_position = np.zeros(len(words.values), np.int64)
    counts_by_position[concat_ranges(words.offsets[:-1] + order - 1, ngrams.counts)] = (
        counts
    )
    return counts_by_position


def _score_block_documents(
    block: pa.Table,
    joined: pa.Table,
    n_train_words: int,
    leave_one_out: bool,
    settings: BackoffSettings,
) -> pa.Table:
    words = _decode_block(block)
    doc_indices = words.owners
    n_docs = len(words.counts)
    n_levels = settings.order + 1
    context_counts = np.maximum(n_train_words - leave_one_out * words.counts, 1)[
        doc_indices
    ]
    relative_freqs = 1 / context_counts
    matched_order = np.zeros(len(doc_indices), np.int16)
    for order in range(1, n_levels):
        counts = _get_counts_by_position(words, order, joined, leave_one_out)
        seen = (counts > 0) & (context_counts > 0)
        np.divide(counts, context_counts, out=relative_freqs, where=seen)
        matched_order[seen] = order
        context_counts = np.roll(counts, 1)
    backoff_steps = (
        np.minimum(concat_ranges(1, words.counts), settings.order) - matched_order
    )
    scores = np.log10(relative_freqs) + backoff_steps * math.log10(settings.discount)
    match_counts = np.bincount(
        doc_indices * n_levels + matched_order, minlength=n_docs * n_levels
    )
    return pa.table(
        {
            "doc_id": pc.list_flatten(block["doc_ids"]),
            "n_words": words.counts,
            "log10_score": np.bincount(doc_indices, scores, n_docs).astype(np.float64),
            "n_matched": Ragged(match_counts, np.full(n_docs, n_levels)).to_arrow(
                np.int64
            ),
        }
    )
