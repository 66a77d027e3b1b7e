"""Substring deduplication with sharded Aho-Corasick automata.

Scanning the whole corpus with automata for all repeated passages would be quadratic in the corpus size. Instead, the
documents are hash-partitioned into shards, and each shard's automaton holds only that shard's candidate passages:

1. Word-window fingerprints are shuffled into buckets and matched to the nearest earlier document that contains them.
2. Matched windows are merged into passages, whose text is read from the source and sent to the later document's shard.
3. Each shard builds an automaton from its passages and scans its documents, verifying each passage by exact match
   and locating every occurrence. Nothing is removed based on a hash match alone.

Matching the nearest earlier document, rather than the first, avoids skew when a passage has many duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reelhouse.llm.arrays import (
    byte_lengths,
    pack_binary,
    ranges,
    slice_by_size,
    unpack_binary,
)
from reelhouse.llm.frames import materialise_frame
from reelhouse.llm.words import VERBATIM, TokenisedBatch
from reelhouse.session import get_shuffle_partitions

# These limits bound per-task memory. The number of shards, buckets and automata grows with the corpus.
SHARD_TEXT_BYTES = 1 << 20
BUCKET_TEXT_BYTES = 1 << 22
AUTOMATON_LETTERS = 1 << 19

# A window that repeats within its document is flagged by inverting its position's bits, and is matched at this sentinel
# position. No real position is adjacent to it, so the window becomes a standalone passage that matches in any context.
_ANY_POSITION = -2

_BUCKET_SCHEMA = "bucket long, fingerprints binary, doc_ids binary, positions binary"
_MATCH_SCHEMA = "source_id long, doc_id long, shift int, start int"
_PASSAGE_SCHEMA = "doc_id long, source_id long, n_words long, passage string"
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(
    documents: DataFrame, window_words: int = 50, passes: int = 2
) -> DataFrame:
    """Remove every window of `window_words` consecutive words that also occurs in a document with a smaller id.

    Returns one row per input row: `doc_id`, the remaining `text`, `n_words` before removal, `n_removed`, and the
    `removed` word ranges. Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input, so a passage is kept only in its first document, where all its occurrences are preserved.

    Null, empty and short texts are returned unchanged. So are rows with a null id, which never count as an earlier
    document. Rows with the same id are not deduplicated against each other. Other columns are ignored.

    The fingerprints take about twice as much space as the text. They are shuffled in `passes` sequential parts,
    which costs one scan per pass but reduces peak scratch space proportionally.
    """
    if window_words < 1 or passes < 1:
        raise ValueError("window_words and passes must be at least 1")
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    num_buckets = max(
        math.ceil(text_bytes / passes / BUCKET_TEXT_BYTES), num_partitions
    )
    num_shards = max(math.ceil(text_bytes / SHARD_TEXT_BYTES), num_partitions)

    def group_by_shard(df: DataFrame, key_expr: str) -> GroupedData:
        return df.withColumn(
            "shard", F.pmod(F.xxhash64(F.expr(key_expr)), num_shards)
        ).groupBy("shard")

    pass_matches = [
        materialise_frame(
            _find_candidate_windows(texts, window_words, num_buckets, part, passes),
            "traces",
        )
        for part in range(passes)
    ]
    grouped_matches = group_by_shard(reduce(DataFrame.union, pass_matches), "source_id")
    shard_key = "coalesce(doc_id, xxhash64(text))"
    passages = (
        group_by_shard(texts, shard_key)
        .cogroup(grouped_matches)
        .applyInArrow(
            lambda sources, matches: _extract_passages(sources, matches, window_words),
            _PASSAGE_SCHEMA,
        )
    )
    return (
        group_by_shard(texts, shard_key)
        .cogroup(group_by_shard(passages, "doc_id"))
        .applyInArrow(_clean_shard, _RESULT_SCHEMA)
    )


def _find_candidate_windows(
    texts: DataFrame, window_words: int, num_buckets: int, part: int, passes: int
) -> DataFrame:
    """Find windows with equal fingerprints, at word `start` in `source_id` and word `start + shift` in `doc_id`."""

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                byte_lengths(batch["text"]), BUCKET_TEXT_BYTES
            ):
                words = TokenisedBatch(batch["text"][row_slice], VERBATIM)
                starts, fingerprints = words.windows(window_words)
                in_part = (fingerprints >> 48) % passes == part
                starts = starts[in_part]
                row_idx = words.row[starts]
                positions = (starts - words.first[row_idx]).astype(np.int32)
                yield _partition_windows(
                    fingerprints[in_part],
                    batch["doc_id"][row_slice].to_numpy()[row_idx],
                    positions,
                    num_buckets,
                )

    # The salts depend on which rows share a slice, so a retried task must see its rows in the same order.
    sorted_texts = texts.dropna().sortWithinPartitions("doc_id", "text")
    return (
        sorted_texts.mapInArrow(fingerprint_batches, _BUCKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_match_within_bucket, _MATCH_SCHEMA)
    )


def _find_repeated_fingerprints(
    fingerprints: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate fingerprints and of their previous occurrences in document id order."""
    order = np.argsort(fingerprints)
    repeats = np.flatnonzero(np.diff(fingerprints[order]) == 0)
    is_repeated = np.zeros(len(order), bool)
    is_repeated[order[repeats]] = is_repeated[order[repeats + 1]] = True
    indices = np.flatnonzero(is_repeated)
    indices = indices[np.lexsort((doc_ids[indices], fingerprints[indices]))]
    matches_previous = np.diff(fingerprints[indices]) == 0
    return indices[1:][matches_previous], indices[:-1][matches_previous]


def _partition_windows(
    fingerprints: np.ndarray,
    doc_ids: np.ndarray,
    positions: np.ndarray,
    num_buckets: int,
) -> pa.RecordBatch:
    """Pack the windows of one slice into one row per bucket.

    Only a window's earliest document goes to the unsalted bucket. Documents in the slice that share a window are
    matched in a bucket salted per slice, so even a passage that occurs in every document is distributed evenly.
    """
    later, earlier = _find_repeated_fingerprints(fingerprints, doc_ids)
    is_earliest = np.ones(len(fingerprints), bool)
    is_earliest[later] = False
    group_ids = np.cumsum(is_earliest[earlier]) - 1
    is_cross_doc = doc_ids[later] != doc_ids[earlier]
    positions[earlier[~is_cross_doc]] ^= -1
    shared = np.concatenate(
        [
            earlier[is_earliest[earlier]][np.unique(group_ids[is_cross_doc])],
            later[is_cross_doc],
        ]
    )

    indices = np.concatenate([np.flatnonzero(is_earliest), np.sort(shared)])
    salts = np.zeros(len(indices), np.uint64)
    salts[len(indices) - len(shared) :] = fingerprints.sum()
    bucket = ((fingerprints[indices] ^ salts) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket, kind="stable")
    bucket_ids, bucket_starts = np.unique(bucket[order], return_index=True)
    indices, offsets = indices[order], np.append(bucket_starts, len(indices))
    columns = {"fingerprints": fingerprints, "doc_ids": doc_ids, "positions": positions}
    packed_columns = {
        name: pack_binary(values[indices], offsets) for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket_ids.astype(np.int64), **packed_columns})


def _match_within_bucket(cells: pa.Table) -> pa.Table:
    doc_ids = unpack_binary(cells["doc_ids"], np.int64)
    positions = unpack_binary(cells["positions"], np.int32)
    later, earlier = _find_repeated_fingerprints(
        unpack_binary(cells["fingerprints"], np.uint64), doc_ids
    )
    cross_doc_idx = np.flatnonzero(doc_ids[later] != doc_ids[earlier])
    # Restore input order so that matches for the same document pair are adjacent and compress well.
    cross_doc_idx = cross_doc_idx[np.argsort(earlier[cross_doc_idx])]
    later = later[cross_doc_idx]
    earlier = earlier[cross_doc_idx]
    start = np.maximum(positions[earlier], ~positions[earlier])
    shift = np.where(positions[later] < 0, _ANY_POSITION, positions[later]) - start
    return pa.table(
        {
            "source_id": doc_ids[earlier],
            "doc_id": doc_ids[later],
            "shift": shift,
            "start": start,
        }
    )


def _extract_passages(
    sources: pa.Table, matches: pa.Table, window_words: int
) -> pa.Table:
    """Merge windows that are consecutive in both documents into passages, and extract their text from the source."""
    matches = matches.sort_by(
        [(name, "ascending") for name in ("source_id", "doc_id", "shift", "start")]
    )
    source_id, doc_id, shift, start = (
        matches[name].to_numpy() for name in ("source_id", "doc_id", "shift", "start")
    )
    # Split very long duplicates into overlapping chunks so that no passage exceeds the automaton size limit.
    chunk_id = start // (AUTOMATON_LETTERS // 64)
    is_passage_start = np.ones(len(matches), bool)
    is_passage_start[1:] = np.diff(start) > 1
    for values in (source_id, doc_id, shift, chunk_id):
        is_passage_start[1:] |= values[1:] != values[:-1]
    first = np.flatnonzero(is_passage_start)
    last = np.flatnonzero(np.roll(is_passage_start, -1))

    sources = sources.drop_null()
    sources = sources.filter(
        np.isin(sources["doc_id"].to_numpy(), source_id[first])
    ).sort_by("doc_id")
    words = TokenisedBatch(sources["text"], VERBATIM)
    ids = sources["doc_id"].to_numpy()
    # If several rows share the source id, extract a candidate passage from each at the same position.
    low = np.searchsorted(ids, source_id[first])
    high = np.searchsorted(ids, source_id[first], "right")
    row_idx = ranges(low, high - low)
    first = np.repeat(first, high - low)
    last = np.repeat(last, high - low)
    begin = words.first[row_idx] + start[first]
    end = words.first[row_idx] + start[last] + window_words
    in_bounds = end <= words.first[row_idx + 1]
    first = first[in_bounds]
    begin = begin[in_bounds]
    end = end[in_bounds]
    passage_texts = pa.array(words.phrases(begin, end), pa.string())
    return pa.table(
        {
            "doc_id": doc_id[first],
            "source_id": source_id[first],
            "n_words": end - begin,
            "passage": passage_texts,
        }
    )


def _build_automata(passages: pa.Table) -> Iterator[ahocorasick.Automaton]:
    """Yield size-bounded automata that map each passage to its earliest source id and word count."""
    distinct_passages = passages.group_by(
        ["passage", "n_words"], use_threads=False
    ).aggregate([("source_id", "min")])
    for row_slice in (
        slice_by_size(byte_lengths(distinct_passages["passage"]), AUTOMATON_LETTERS)
        if len(distinct_passages)
        else ()
    ):
        automaton = ahocorasick.Automaton()
        for passage in distinct_passages[row_slice].to_pylist():
            automaton.add_word(
                passage["passage"], (passage["source_id_min"], passage["n_words"])
            )
        automaton.make_automaton()
        yield automaton


def _clean_shard(documents: pa.Table, passages: pa.Table) -> pa.Table:
    words = TokenisedBatch(documents["text"], VERBATIM)
    doc_ids = documents["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
    removal_mask = np.zeros(len(words), bool)
    for automaton in _build_automata(passages):
        matches = (
            (end_offset, *metadata)
            for end_offset, metadata in automaton.iter(words.spaced)
        )
        end_offsets, source_id, n_words = np.fromiter(matches, (np.int64, 3)).T
        end = np.searchsorted(words.gaps, end_offsets)
        begin, row_idx = end - n_words, words.row[end - 1]
        is_duplicate = (words.row[begin] == row_idx) & (source_id < doc_ids[row_idx])
        removal_mask |= words.covered(begin[is_duplicate], end[is_duplicate])
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "text": words.without(removal_mask),
            "n_words": words.counts,
            "n_removed": words.count(removal_mask),
            "removed": words.spans(removal_mask),
        }
    )
