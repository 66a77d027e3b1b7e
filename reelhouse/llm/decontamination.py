"""Detect and remove benchmark contamination in a training corpus.

The benchmark's word windows (n-grams) are broadcast as a hash index, so the corpus is scanned without a shuffle.
Hash matches are verified against the actual words to rule out collisions.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import Any, Literal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.arrays import (
    lengths_to_offsets,
    byte_lengths,
    to_list_array,
    slice_by_size,
    to_struct_array,
    text_slices,
)
from reelhouse.llm.frames import materialise_frame, unused_column_name, with_fields
from reelhouse.llm.words import NORMALISED, TokenisedBatch
from reelhouse.operators.ranking import running_total

# Bytes of benchmark text per broadcast. The hash index uses about ten times as much memory in each Python worker.
BROADCAST_TEXT_BYTES = 16 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Add each document's word count (`n_words`), matched word positions (`hit_words`) and matched `item_ids`.

    Text is tokenised into alphanumeric words with A-Z lowercased, so matching ignores case, punctuation and whitespace.
    A window is `window_words` consecutive words from a `benchmark` item (`item_id`, `text`); a shorter item forms a
    single window. Word positions are zero-based, item IDs are strings, and both lists are sorted and deduplicated.

    Null and empty texts have no words in either input. Items with a null ID contribute to `hit_words` but not to
    `item_ids`. Rows are processed independently, so duplicates are kept. Existing output columns are overwritten.

    A benchmark with more than `broadcast_bytes` of text is split into chunks of that size, with one scan per chunk.
    """
    hits_col = unused_column_name(documents, "found")
    scanned = _scan(documents, benchmark, window_words, broadcast_bytes, hits_col)
    return with_fields(
        scanned, F.col(hits_col), ["n_words", "hit_words", "item_ids"]
    ).drop(hits_col)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    remove: Literal["documents", "spans"] = "documents",
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Drop documents flagged by `find_contamination`, or remove only the matched words from their `text`.

    The input columns are preserved. Uncontaminated rows, including those without text, are returned unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError('remove must be "documents" or "spans"')
    hits_col = unused_column_name(documents, "found")
    scanned = _scan(documents, benchmark, window_words, broadcast_bytes, hits_col)
    hit_words = F.col(hits_col)["hit_words"]
    if remove == "documents":
        return scanned.filter(F.size(hit_words) == 0).drop(hits_col)
    return scanned.withColumn(
        "text", F.arrow_udf(_remove_hit_words, "string")("text", hit_words)
    ).drop(hits_col)


def _scan(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    broadcast_bytes: int,
    hits_col: str,
) -> DataFrame:
    """Scan the documents against every benchmark chunk and merge the hits into the struct column `hits_col`."""
    sc = documents.sparkSession.sparkContext
    hit_exprs = (
        _benchmark_hits_column(sc.broadcast(_build_window_index(chunk, window_words)))
        for chunk in _split_benchmark(benchmark, broadcast_bytes)
    )
    scanned = documents.withColumn(hits_col, next(hit_exprs))
    chunk_hits_col = unused_column_name(documents, "more")
    for chunk_hits in hit_exprs:
        merged_hits = F.col(hits_col)
        for field in ("hit_words", "item_ids"):
            merged_hits = merged_hits.withField(
                field,
                F.sort_array(
                    F.array_union(F.col(hits_col)[field], F.col(chunk_hits_col)[field])
                ),
            )
        # Materialise between chunks so that each worker holds only one index at a time.
        scanned = (
            materialise_frame(scanned, "scanned")
            .withColumn(chunk_hits_col, chunk_hits)
            .withColumn(hits_col, merged_hits)
            .drop(chunk_hits_col)
        )
    return scanned


def _split_benchmark(benchmark: DataFrame, chunk_bytes: int) -> Iterator[pa.Table]:
    """Yield the benchmark items as one or more Arrow tables, each exceeding `chunk_bytes` by at most one item."""
    items = benchmark.filter("text != ''").selectExpr(
        "string(item_id) AS item_id", "text", "octet_length(text) AS size"
    )
    total_bytes = items.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= chunk_bytes:
        yield items.toArrow()
        return
    items = materialise_frame(
        running_total(items.distinct(), ["item_id", "text"], "size", "end"), "benchmark"
    )
    for chunk_index in range(
        math.ceil(items.agg(F.max("end")).first()[0] / chunk_bytes)
    ):
        yield items.filter(
            F.col("end").between(
                chunk_index * chunk_bytes + 1, (chunk_index + 1) * chunk_bytes
            )
        ).toArrow()


def _build_window_index(items: pa.Table, window_words: int) -> dict[str, Any]:
    """Build an index of the items' word windows, using plain arrays that can be broadcast.

    `hashes` is sorted, and `occupied` is a bitmap of their low bits that cheaply filters out most non-matching windows.
    `places` holds each window's start and end offsets in the `spaced` text and its item's index in `item_ids`.
    """
    words = TokenisedBatch(items["text"], NORMALISED)
    starts, hashes = words.shingles(window_words)
    order = np.argsort(hashes)
    starts, hashes = starts[order], hashes[order]
    sizes = np.minimum(words.counts[words.row[starts]], window_words)
    bitmap = np.zeros(16 << len(hashes).bit_length(), bool)
    bitmap[hashes & (len(bitmap) - 1)] = True
    locations = np.column_stack(
        [words.gaps[starts], words.gaps[starts + sizes] + 1, words.row[starts]]
    )
    return {
        "sizes": np.unique(sizes).tolist(),
        "occupied": bitmap,
        "hashes": hashes,
        "places": locations.astype(np.int32),
        "spaced": words.spaced,
        "item_ids": items["item_id"].to_pylist(),
    }


def _benchmark_hits_column(broadcast_index: Broadcast) -> Column:
    @F.arrow_udf("n_words long, hit_words array<int>, item_ids array<string>")
    def benchmark_hits(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _match_windows(TokenisedBatch(chunk, NORMALISED), broadcast_index.value)
                for chunk in text_slices(texts)
            ]
        )

    # Mark the UDF as nondeterministic so that Spark does not evaluate it twice when filtering on its result.
    return benchmark_hits.asNondeterministic()("text")


def _match_windows(words: TokenisedBatch, index: dict[str, Any]) -> pa.Array:
    hit_mask = np.zeros(len(words), bool)
    items_by_phrase: dict[str, set[str | None]] = {}
    items_by_row: dict[int, set[str | None]] = defaultdict(set)
    for size in index["sizes"]:
        starts, hashes = words.windows(size)
        candidates = np.flatnonzero(
            index["occupied"][hashes.view(np.int64) & (len(index["occupied"]) - 1)]
        )
        low, high = (
            np.searchsorted(index["hashes"], hashes[candidates], side)
            for side in ("left", "right")
        )
        starts = starts[candidates][low < high]
        index_slices = map(slice, low[low < high], high[low < high])
        for start, phrase, index_slice in zip(
            starts.tolist(), words.phrases(starts, starts + size), index_slices
        ):
            if phrase not in items_by_phrase:
                locations = index["places"][index_slice].tolist()
                matched_items = (
                    item
                    for begin, end, item in locations
                    if index["spaced"][begin:end] == phrase
                )
                items_by_phrase[phrase] = {
                    index["item_ids"][item] for item in matched_items
                }
            if items_by_phrase[phrase]:
                hit_mask[start : start + size] = True
                items_by_row[words.row[start]] |= items_by_phrase[phrase]
    positions = np.flatnonzero(hit_mask)
    item_ids = [sorted(items_by_row[row] - {None}) for row in range(len(words.counts))]
    return to_struct_array(
        n_words=words.counts,
        hit_words=to_list_array(
            (positions - words.first[words.row[positions]]).astype(np.int32),
            lengths_to_offsets(words.count(hit_mask)),
        ),
        item_ids=pa.array(item_ids, pa.list_(pa.string())),
    )


def _remove_hit_words(texts: pa.Array, hit_words: pa.Array) -> pa.Array:
    cleaned = []
    for row_slice in slice_by_size(byte_lengths(texts)):
        words = TokenisedBatch(texts[row_slice], NORMALISED)
        positions = hit_words[row_slice]
        hit_mask = np.zeros(len(words), bool)
        hit_mask[
            np.repeat(words.first[:-1], positions.value_lengths())
            + positions.flatten().to_numpy()
        ] = True
        cleaned.append(words.without(hit_mask))
    return pa.concat_arrays(cleaned)
