"""Detect benchmark contamination in training documents.

Each task splits its documents into shards, builds an FM-index over each shard's words, and searches it for benchmark
n-grams. Sharding is independent of content, so duplicates and frequent passages do not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr
from pyspark.sql.types import StructType

from millrace.frames import project
from millrace.llm.arrays import (
    lengths_to_offsets,
    from_lists,
    offsets_to_row_indices,
    to_lists,
)
from millrace.llm.fm_index import PADDING, FmIndex
from millrace.llm.shards import search_shards
from millrace.llm.texts import Words, byte_class

# Digits, lowercase ASCII letters and all non-ASCII bytes.
WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

_SPANS_SCHEMA = (
    "array<struct<first_word: bigint, n_words: bigint, start: bigint, end: bigint>>"
)
_MATCHES_SCHEMA = (
    f"n_words bigint, spans {_SPANS_SCHEMA}, item_ids array<string>, clean_text string"
)
_DOCUMENT_END, _FIRST_WORD = 1, 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    min_hit_percent: int = 5,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Flag the words in each `text` that match a window of a `benchmark` item (item_id, text).

    A window is `window_words` consecutive words, or the whole item if it is shorter. Matching ignores ASCII case and
    punctuation. Each shard is indexed once and searched for the benchmark in blocks of about `block_bytes`.

    Adds or replaces these columns: `n_words`; `n_hit`; `spans`, the merged runs of matched words with their
    code point offsets; `item_ids`, sorted as strings; `clean_text`, the text with the spans removed; and
    `contaminated`, true if at least one word and at least `min_hit_percent` of all words match.

    Rows are evaluated independently, including duplicates. A null or empty text has no words and is clean. Items
    without words match nothing, items with the same ID count as one, and a null ID becomes the empty string. Text is
    never truncated, and empty input returns no rows.
    """
    items = project(
        benchmark, item_id="coalesce(string(item_id), '')", text="string(text)"
    ).distinct()
    match_schema = StructType.fromDDL(_MATCHES_SCHEMA)
    input_docs = docs.drop(*match_schema.names).withColumn(
        "text", col("text").cast("string")
    )
    results = search_shards(
        input_docs,
        items,
        partial(_search_shard, window_words=window_words),
        StructType([*input_docs.schema.toNullable(), *match_schema]),
        shard_bytes=shard_bytes,
        block_bytes=block_bytes,
    )
    hit_count = expr("aggregate(spans, 0L, (total, span) -> total + span.n_words)")
    return results.withColumns(
        {
            "n_hit": hit_count,
            "clean_text": coalesce("clean_text", "text"),
            "contaminated": (hit_count > 0)
            & (100 * hit_count >= min_hit_percent * col("n_words")),
        }
    )


def _search_shard(
    shard: pa.StructArray, blocks: Iterator[pa.StructArray], window_words: int
) -> Iterator[dict]:
    """Search a shard for benchmark windows and yield its columns plus those in `_MATCHES_SCHEMA`."""
    texts = shard.field("text")
    words = Words(texts, WORD_BYTES, lower=True)
    codes, vocabulary = words.coded()
    index = FmIndex(np.insert(codes + _FIRST_WORD, words.bounds[1:], _DOCUMENT_END))
    # Track the length of the longest matching window that starts at each word.
    match_lengths = np.zeros(len(codes), np.int64)
    item_ids = [set() for _ in range(len(texts))]
    for block in blocks:
        windows = _BenchmarkWindows(block, window_words)
        window_idx, positions = windows.find(index, vocabulary)
        doc_idx = (
            np.searchsorted(
                words.bounds + np.arange(len(words.bounds)), positions, "right"
            )
            - 1
        )
        np.maximum.at(match_lengths, positions - doc_idx, windows.lengths[window_idx])
        for row, item_id in windows.sources(window_idx, doc_idx):
            item_ids[row].add(item_id)
    starts = np.flatnonzero(match_lengths)
    ranges_by_doc = _merge_spans(
        offsets_to_row_indices(words.bounds)[starts],
        starts,
        starts + match_lengths[starts],
    )
    spans, clean_texts = _remove_spans(texts, words, ranges_by_doc)
    match_columns = {
        "n_words": np.diff(words.bounds),
        "spans": spans,
        "item_ids": list(map(sorted, item_ids)),
    }
    yield {
        **dict(zip(shard.type.names, shard.flatten())),
        **match_columns,
        "clean_text": clean_texts,
    }


class _BenchmarkWindows:
    """The deduplicated word windows (n-grams) of a batch of benchmark items."""

    def __init__(self, items: pa.StructArray, window_words: int):
        words = Words(items.field("text"), WORD_BYTES, lower=True)
        codes, self._vocabulary = words.coded()
        item_idx = offsets_to_row_indices(words.bounds)
        # A window ends at each word that has enough words before it, and at the last word of every item.
        pos = np.arange(len(codes))
        ends = pos[
            (pos - words.bounds[item_idx] >= window_words - 1)
            | (pos + 1 == words.bounds[item_idx + 1])
        ]
        window_pos = ends[:, None] + np.arange(1 - window_words, 1)
        windows = np.where(
            window_pos >= words.bounds[item_idx[ends], None],
            codes[window_pos.clip(0)],
            PADDING,
        )
        self._windows, window_idx, counts = np.unique(
            windows, axis=0, return_inverse=True, return_counts=True
        )
        self._items = to_lists(
            item_idx[ends][np.argsort(window_idx.ravel())], lengths_to_offsets(counts)
        )
        self._item_ids = items.field("item_id").to_pylist()
        self.lengths = (self._windows != PADDING).sum(axis=1)

    def find(
        self, index: FmIndex, shard_vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window index and position of every match in a shard's FM-index."""
        codes = (
            pc.index_in(self._vocabulary, value_set=shard_vocabulary)
            .fill_null(-_FIRST_WORD)
            .to_numpy()
        )
        phrases = np.where(
            self._windows == PADDING, PADDING, (codes + _FIRST_WORD)[self._windows]
        )
        candidates = np.flatnonzero(phrases.all(axis=1))
        candidate_idx, positions = index.find(phrases[candidates])
        return candidates[candidate_idx], positions

    def sources(
        self, window_idx: np.ndarray, doc_idx: np.ndarray
    ) -> Iterator[tuple[int, str]]:
        """Yield (document index, item ID) for every benchmark item with a window matched in that document."""
        doc_idx, window_idx = np.divmod(np.unique(doc_idx << 32 | window_idx), 1 << 32)
        items, offsets = from_lists(self._items.take(window_idx))
        for row, item_idx in zip(
            *np.divmod(
                np.unique(doc_idx[offsets_to_row_indices(offsets)] << 32 | items),
                1 << 32,
            )
        ):
            yield row, self._item_ids[item_idx]


def _merge_spans(
    doc_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict[int, list[tuple[int, int]]]:
    """Merge overlapping and adjacent word ranges within each document."""
    order = np.argsort(starts)
    doc_idx = doc_idx[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = np.ones(len(doc_idx), bool)
    is_start[1:] = (starts[1:] > max_ends[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    ranges_by_doc: dict[int, list[tuple[int, int]]] = {}
    for row, start, stop in zip(
        doc_idx[is_start].tolist(),
        starts[is_start].tolist(),
        max_ends[np.roll(is_start, -1)].tolist(),
    ):
        ranges_by_doc.setdefault(row, []).append((start, stop))
    return ranges_by_doc


def _remove_spans(
    texts: pa.Array, words: Words, ranges_by_doc: dict[int, list[tuple[int, int]]]
) -> tuple[list, list]:
    """Return each document's spans and its text with those spans removed (None if it has no spans)."""
    spans: list[list[tuple]] = [[] for _ in range(len(texts))]
    clean_texts: list[str | None] = [None] * len(texts)
    for row, ranges in ranges_by_doc.items():
        text = texts[row].as_buffer().to_pybytes()
        clean_parts = []
        byte_offset = 0
        char_offset = 0
        for first, end in ranges:
            start = words.starts[first] - words.text_bounds[row]
            stop = words.ends[end - 1] - words.text_bounds[row]
            clean_parts.append(text[byte_offset:start].decode(errors="replace"))
            char_start = char_offset + len(clean_parts[-1])
            byte_offset = stop
            char_offset = char_start + len(text[start:stop].decode(errors="replace"))
            spans[row].append(
                (first - words.bounds[row], end - first, char_start, char_offset)
            )
        clean_texts[row] = "".join(clean_parts) + text[byte_offset:].decode(
            errors="replace"
        )
    return spans, clean_texts
