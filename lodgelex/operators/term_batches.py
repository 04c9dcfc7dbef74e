"""Executor-side term counting over Arrow batches of ``to_space_delimited_words`` output."""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# N-grams use far more memory than their source text, so process about this much text at a time.
SLICE_BYTES = 2 << 20


def factored_vectors(
    texts: pa.Array, vocabulary: pa.Table, ngram_max: int, log_table: np.ndarray | None
) -> pa.StructArray:
    """Return each text's factored vector. ``vocabulary`` has ``term`` and ``idf``, in index order.

    Sublinear TF scaling is applied if ``log_table`` supplies precomputed ``ln(tf)`` from tf = 1.
    """
    idf, vectors = vocabulary["idf"].to_numpy(), []
    for text_slice in _slices(texts):
        n_texts = text_slice.stop - text_slice.start
        doc_ids, terms = _occurrences(texts[text_slice], ngram_max)
        term_ids = (
            pc.index_in(terms, value_set=vocabulary["term"]).fill_null(-1).to_numpy()
        )
        in_vocabulary = term_ids >= 0
        doc_ids, indices, tf = _count_pairs(
            doc_ids[in_vocabulary], term_ids[in_vocabulary]
        )
        weights = tf * idf[indices]
        if log_table is not None:
            log_tf = np.where(
                tf <= len(log_table), log_table.take(tf - 1, mode="clip"), np.log(tf)
            )
            weights = weights / tf * (1 + log_tf)
        offsets = np.searchsorted(doc_ids, np.arange(n_texts + 1)).astype(np.int32)
        fields = {
            "size": np.full(n_texts, len(idf), np.int32),
            "indices": pa.ListArray.from_arrays(offsets, indices.astype(np.int32)),
            "weights": pa.ListArray.from_arrays(offsets, weights),
            "norm": np.sqrt(np.bincount(doc_ids, weights * weights, n_texts)),
        }
        vectors.append(pa.record_batch(fields).to_struct_array())
    return pa.concat_arrays(vectors)


def partial_statistics(
    batches: Iterator[pa.RecordBatch], ngram_max: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``df`` and ``cf`` per ``term`` for each slice of ``text``, weighted by ``copies``."""
    for batch in batches:
        for text_slice in _slices(batch["text"]):
            copies = batch["copies"][text_slice].to_numpy()
            doc_ids, terms = _occurrences(batch["text"][text_slice], ngram_max)
            encoded = terms.dictionary_encode()
            doc_ids, term_ids, tf = _count_pairs(doc_ids, encoded.indices.to_numpy())
            df, cf = np.zeros((2, len(encoded.dictionary) + 1), np.int64)
            np.add.at(df, term_ids, copies[doc_ids])
            np.add.at(cf, term_ids, copies[doc_ids] * tf)
            df[-1] = cf[-1] = copies.sum()
            with_empty_term = pa.concat_arrays([encoded.dictionary, pa.array([""])])
            yield pa.record_batch({"term": with_empty_term, "df": df, "cf": cf})


def partial_phrase_statistics(
    batches: Iterator[pa.RecordBatch], ngram_max: int, words: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Yield ``partial_statistics`` for the empty term and phrases made up only of ``words``."""
    for statistics in partial_statistics(batches, ngram_max):
        phrases = statistics.filter(pc.match_substring(statistics["term"], " "))
        tokens = pc.split_pattern(phrases["term"], " ")
        is_unlisted = pc.invert(pc.is_in(tokens.flatten(), value_set=words))
        keep_mask = np.ones(len(phrases), bool)
        keep_mask[pc.list_parent_indices(tokens).filter(is_unlisted).to_numpy()] = False
        yield phrases.filter(keep_mask)
        yield statistics.filter(pc.equal(statistics["term"], ""))


def _slices(texts: pa.Array) -> list[slice]:
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE_BYTES
    split_points = (np.flatnonzero(np.diff(slice_ids)) + 1).tolist()
    return [slice(*bounds) for bounds in pairwise([0, *split_points, len(texts)])]


def _occurrences(texts: pa.Array, ngram_max: int) -> tuple[np.ndarray, pa.Array]:
    """Return parallel arrays of document indices and terms, with one entry per occurrence."""
    tokens = pc.split_pattern(texts.cast(pa.string()), " ")
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 1)
    words = tokens.flatten().filter(is_word)
    word_doc_ids = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    doc_ids, terms = [word_doc_ids], [words]
    for n in range(2, min(ngram_max, len(words)) + 1):
        n_ngrams = len(words) - n + 1
        ngrams = pc.binary_join_element_wise(
            *(words.slice(i, n_ngrams) for i in range(n)), " "
        )
        in_same_doc = word_doc_ids[:n_ngrams] == word_doc_ids[n - 1 :]
        doc_ids.append(word_doc_ids[:n_ngrams][in_same_doc])
        terms.append(ngrams.filter(in_same_doc))
    return np.concatenate(doc_ids), pa.concat_arrays(terms)


def _count_pairs(
    doc_ids: np.ndarray, numbers: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (document index, term index) pairs in ascending order, with counts."""
    packed_pairs, counts = np.unique(doc_ids << 32 | numbers, return_counts=True)
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF, counts
