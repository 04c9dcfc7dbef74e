"""Detect and remove benchmark passages in a training corpus.

Words are runs of digits, a-z and non-ASCII characters, after lowercasing A-Z. A window is a word
n-gram from a benchmark item; an item shorter than the window width forms a single window. Window
hashes are broadcast, documents are scanned map-side, and every hash match is verified against the
actual words.
"""

from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, collect_list, lit, sha2

from lodgelex.errors import InvalidSettingError
from lodgelex.llm.corpus import stage, stage_and_measure, join_findings
from lodgelex.llm.words import (
    ALPHANUMERIC_TOKEN_TABLE,
    Words,
    find_sorted,
    limit_arrow_batches,
    concat_ranges,
    iter_text_slices,
)

_SPAN_ARROW_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("first_word", "n_words", "start", "stop")]
)
_FINDING_ARROW_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(_SPAN_ARROW_TYPE)),
        ("item_ids", pa.list_(pa.string())),
        ("cut_text", pa.string()),
    ]
)
_FINDING_TYPE = (
    "struct<n_words bigint, spans array<struct<first_word int, n_words int, start int, stop int>>,"
    " item_ids array<string>, cut_text string>"
)


@dataclass(frozen=True)
class ScanSettings:
    """Contamination scan settings. ``width`` is the number of words per window.

    A benchmark with more than ``broadcast_bytes`` of text is split into shards of about that size,
    and the corpus is scanned once per shard. Sharding does not affect the result.
    """

    width: int = 10
    broadcast_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if min(self.width, self.broadcast_bytes) < 1:
            raise InvalidSettingError(
                "the window width and the broadcast size must be positive"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: ScanSettings = ScanSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` for each row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``n_hit`` counts the words covered by
    any matching window. ``spans`` are the contiguous runs of matched words, with ``start`` and
    ``stop`` in code points. ``item_ids`` are distinct and sorted as strings; a null item id is
    treated as the empty string.

    Null text in either input has no words. Null and duplicate document ids are passed through. An
    empty benchmark matches nothing, and empty input returns an empty result. Other columns are
    ignored.
    """
    return _scan_documents(
        docs.select("doc_id", "text"), benchmark, settings
    ).selectExpr(
        "document.doc_id",
        "finding.n_words",
        "aggregate(finding.spans, 0L, (n, span) -> n + span.n_words) AS n_hit",
        "finding.item_ids",
        "finding.spans",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: ScanSettings = ScanSettings()
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, preserving all columns."""
    return (
        _scan_documents(docs, benchmark, settings)
        .filter("size(finding.spans) = 0")
        .select("document.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, settings: ScanSettings = ScanSettings()
) -> DataFrame:
    """Remove the spans reported by ``find_contamination`` from ``text``, preserving all rows."""
    cleaned_doc = col("document").withField(
        "text", coalesce("finding.cut_text", "document.text")
    )
    return (
        _scan_documents(docs, benchmark, settings)
        .select(cleaned_doc.alias("cut"))
        .select("cut.*")
    )


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, settings: ScanSettings
) -> DataFrame:
    """Return each row as a ``document`` struct alongside its ``finding``.

    For every benchmark shard but the last scanned, only matches are staged, keyed by text digest.
    """
    items, metrics = stage_and_measure(
        benchmark.selectExpr(
            "coalesce(string(item_id), '') AS item_id", "string(text) AS text"
        )
        .filter("text <> ''")
        .distinct(),
        n_bytes="coalesce(sum(octet_length(text) + octet_length(item_id)), 0)",
    )
    n_shards = 1 + metrics["n_bytes"] // settings.broadcast_bytes
    df = docs.selectExpr("struct(*) AS document", "string(text) AS text")

    def scan_shard(shard: int, prior_findings: Column) -> Column:
        shard_items = items.filter(
            f"pmod(xxhash64(item_id, text), {n_shards}) = {shard}"
        )
        return _scan(shard_items, settings.width, prior_findings).alias("finding")

    prior_findings = lit(None).cast(f"array<{_FINDING_TYPE}>")
    if n_shards > 1:
        df = df.withColumn("digest", sha2("text", 256))
        scans = (
            df.select("digest", scan_shard(shard, prior_findings))
            for shard in range(1, n_shards)
        )
        findings_by_digest = (
            reduce(DataFrame.union, map(_stage_hits, scans))
            .groupBy("digest")
            .agg(collect_list("finding").alias("earlier"))
        )
        df = join_findings(df, findings_by_digest, "digest")
        prior_findings = col("earlier")
    return df.select("document", scan_shard(0, prior_findings))


def _stage_hits(scan: DataFrame) -> DataFrame:
    """Stage the distinct findings that have at least one match, omitting their text."""
    finding_without_text = col("finding").withField(
        "cut_text", lit(None).cast("string")
    )
    return stage(
        scan.filter("size(finding.spans) > 0")
        .withColumn("finding", finding_without_text)
        .distinct()
    )


def _scan(items: DataFrame, width: int, prior_findings: Column) -> Column:
    """Match ``items`` against the ``text`` column and merge the result with ``prior_findings``.

    The caller must ensure that ``items`` is small enough to collect and broadcast.
    """
    broadcast_windows = items.sparkSession.sparkContext.broadcast(
        vars(_WindowSet.of(items.toArrow(), width))
    )

    def scan(texts: pa.Array, prior_batch: pa.Array) -> pa.Array:
        windows = _WindowSet(**broadcast_windows.value)
        findings = []
        for chunk in iter_text_slices(texts):
            prior_chunk = prior_batch.slice(len(findings), len(chunk)).to_pylist()
            findings += _compute_findings(chunk, windows, prior_chunk)
        return pa.array(findings, _FINDING_ARROW_TYPE)

    limit_arrow_batches(items.sparkSession)
    return arrow_udf(scan, _FINDING_TYPE)("text", prior_findings)


@dataclass(frozen=True)
class _WindowSet:
    """Benchmark windows sorted by hash, each with its byte range and item id."""

    widths: list[int]
    hashes: np.ndarray
    # Prefilter indexed by the low bits of a hash. Lets nearly all windows skip the binary search.
    occupied: np.ndarray
    data: bytes
    starts: np.ndarray
    stops: np.ndarray
    item_ids: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, width: int) -> "_WindowSet":
        words = Words.split(
            items["text"].cast(pa.large_binary()).to_pylist(), ALPHANUMERIC_TOKEN_TABLE
        )
        word_hashes = words.hashes()
        windows = word_hashes.windows(width, whole_if_shorter=True)
        sort_order = np.argsort(windows.values)
        hashes = windows.values[sort_order]
        item_indices = windows.owners[sort_order]
        first_words = concat_ranges(word_hashes.offsets[:-1], windows.counts)[
            sort_order
        ]
        widths = np.minimum(words.counts, width)[item_indices]
        occupied = np.zeros(1 << max((4 * len(hashes)).bit_length(), 20), bool)
        occupied[hashes & (len(occupied) - 1)] = True
        item_ids = np.array(items["item_id"].to_pylist(), object)[item_indices]
        starts = words.starts[first_words]
        stops = words.stops[first_words + widths - 1]
        distinct_widths = np.unique(widths).tolist()
        return cls(
            distinct_widths, hashes, occupied, words.data, starts, stops, item_ids
        )

    def occurrences(self, words: Words) -> list[tuple[int, int, int, frozenset[str]]]:
        """Return ``(text index, first word, width, item ids)`` for each verified window match."""

        @cache
        def get_matching_item_ids(passage: bytes, hash_idx: int) -> frozenset[str]:
            same_hash = range(
                hash_idx, np.searchsorted(self.hashes, self.hashes[hash_idx], "right")
            )
            return frozenset(
                self.item_ids[i]
                for i in same_hash
                if self.data[self.starts[i] : self.stops[i]].split() == passage.split()
            )

        word_hashes, verified = words.hashes(), []
        for width in self.widths:
            windows = word_hashes.windows(width)
            candidates = np.flatnonzero(
                self.occupied[windows.values & (len(self.occupied) - 1)]
            )
            found, hash_indices = find_sorted(self.hashes, windows.values[candidates])
            text_indices = (
                np.searchsorted(windows.offsets, candidates[found], "right") - 1
            )
            first_words = candidates[found] - windows.offsets[text_indices]
            positions = word_hashes.offsets[text_indices] + first_words
            matches = np.stack(
                [
                    text_indices,
                    first_words,
                    words.starts[positions],
                    words.stops[positions + width - 1],
                    hash_indices,
                ]
            )
            for text_idx, first_word, start, stop, hash_idx in matches.T.tolist():
                if item_ids := get_matching_item_ids(words.data[start:stop], hash_idx):
                    verified.append((text_idx, first_word, width, item_ids))
        return verified


def _compute_findings(
    texts: list[bytes], windows: _WindowSet, prior_findings: list[list | None]
) -> list[dict]:
    words = Words.split(texts, ALPHANUMERIC_TOKEN_TABLE)
    matches_by_text: dict[int, list] = {}
    for text_idx, *match in windows.occurrences(words):
        matches_by_text.setdefault(text_idx, []).append(match)
    for text_idx, text_findings in enumerate(prior_findings):
        for finding in text_findings or ():
            item_ids = frozenset(finding["item_ids"])
            spans = [
                (span["first_word"], span["n_words"], item_ids)
                for span in finding["spans"]
            ]
            matches_by_text.setdefault(text_idx, []).extend(spans)

    findings = [
        {"n_words": n, "spans": [], "item_ids": []} for n in words.counts.tolist()
    ]
    for text_idx, matches in matches_by_text.items():
        is_matched = np.zeros(words.counts[text_idx], bool)
        for first_word, width, _ in matches:
            is_matched[first_word : first_word + width] = True
        findings[text_idx]["item_ids"] = sorted(
            frozenset().union(*{match[2] for match in matches})
        )
        findings[text_idx] |= _extract_and_remove_spans(
            texts[text_idx], words, text_idx, is_matched
        )
    return findings


def _extract_and_remove_spans(
    content: bytes, words: Words, text_idx: int, is_matched: np.ndarray
) -> dict:
    """Return the spans of matched words in one text, and the text with those spans removed."""
    byte_offset = words.text_starts[text_idx]
    word_offset = np.searchsorted(words.starts, byte_offset)
    runs = np.flatnonzero(np.diff(is_matched, prepend=False, append=False)).reshape(
        -1, 2
    )
    spans = []
    clean_segments = []
    byte_pos = 0
    char_pos = 0
    for first_word, stop_word in runs.tolist():
        start = words.starts[word_offset + first_word] - byte_offset
        stop = words.stops[word_offset + stop_word - 1] - byte_offset
        clean_segments.append(content[byte_pos:start].decode(errors="replace"))
        start_char = char_pos + len(clean_segments[-1])
        byte_pos = stop
        char_pos = start_char + len(content[start:stop].decode(errors="replace"))
        spans.append((first_word, stop_word - first_word, start_char, char_pos))
    return {
        "spans": spans,
        "cut_text": "".join(clean_segments)
        + content[byte_pos:].decode(errors="replace"),
    }
