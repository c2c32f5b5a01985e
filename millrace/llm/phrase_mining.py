"""Frequent phrase mining with Toivonen's algorithm ("Sampling large databases for association rules", 1996).

Mining a sample at a lowered support threshold yields *candidate* phrases. Their *negative border* is every other phrase
whose two longest subphrases are both candidates, plus any single words that the sample missed. A pass over the full
corpus computes exact counts for these two sets only. A border phrase that turns out to be frequent is a *failure*:
longer phrases containing it may have been missed. It becomes a candidate, and the next pass counts the phrases that
this adds to the border. Once a pass has no failures, all frequent phrases have been found.

Candidates are broadcast as a fixed-size Bloom filter. A false positive only adds a candidate, and counts are keyed by
phrase text, so the result is exact for any sample and any filter size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from millrace.frames import project, aggregate_by, union_all
from millrace.llm.arrays import offsets_to_row_indices, combine_chunks
from millrace.llm.storage import MaterializedTable, choose_num_partitions
from millrace.llm.texts import (
    Words,
    byte_class,
    hash_words,
    text_slices,
    with_computed_columns,
)

# Punctuation and line breaks end a text segment. Phrases never span segments.
_DELIMITERS = rb".,;:!?\x0A-\x0D"
_DELIMITER_BYTES = byte_class(rb"[%b]" % _DELIMITERS)
_WORD_BYTES = byte_class(rb"[^\x20\x09%b]" % _DELIMITERS)

# Fraction of the sample-scaled support threshold that a phrase must reach to become a candidate.
_SAMPLE_SUPPORT_FACTOR = 0.8
_TEXT_BYTES_PER_TASK = 24 << 20
_BITS_PER_CHUNK = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COUNTS_SCHEMA = "lang string, phrase string, f bigint"


def find_frequent_phrases(
    docs: DataFrame,
    *,
    min_count: int,
    max_words: int,
    sample_share: float = 0.02,
    filter_bits: int = 1 << 26,
) -> DataFrame:
    """Find all phrases of up to `max_words` words that occur at least `min_count` times within a language.

    `docs` has the string columns `lang` (non-null) and `text`. Returns lang, `phrase` (its words joined by spaces),
    the number of `words` and the count `f`. The count of the empty phrase is the language's total word count.
    """
    spark = docs.sparkSession
    text_bytes = docs.selectExpr("sum(octet_length(text))").first()[0] or 0
    run_pass = partial(
        _run_mining_pass,
        parts=choose_num_partitions(spark, text_bytes, _TEXT_BYTES_PER_TASK),
    )
    # Maximum-length phrases are never subphrases, so it does not matter whether they are candidates or on the border.
    sample_phrases = run_pass(
        docs.sample(sample_share, seed=0),
        int(_SAMPLE_SUPPORT_FACTOR * sample_share * min_count),
        max_words - 1,
    )
    candidate_filter = _build_bloom_filter(sample_phrases.rows, filter_bits)
    previous_filter = None
    results = []
    while previous_filter is None or (candidate_filter != previous_filter.value).any():
        broadcast_filter = spark.sparkContext.broadcast(candidate_filter)
        results.append(
            run_pass(docs, min_count, max_words, broadcast_filter, previous_filter).rows
        )
        candidate_filter = candidate_filter | _build_bloom_filter(
            results[-1].where(f"words < {max_words}"), filter_bits
        )
        previous_filter = broadcast_filter
    return union_all(results)


class _Phrases:
    """The phrases in a batch of texts, each identified by its length and the position of its first word."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        words = Words(texts, _WORD_BYTES, lower=True)
        langs = langs.dictionary_encode()
        self.first_words = words.bounds[:-1]
        self._codes, self._vocabulary = words.coded()
        self._lang_codes = langs.indices.to_numpy()[
            offsets_to_row_indices(words.bounds)
        ]
        self._langs = langs.dictionary
        delimiter_offsets = np.flatnonzero(
            np.frombuffer(words.data.tobytes().translate(_DELIMITER_BYTES), bool)
        )
        self._opens_piece = np.zeros(len(self._codes) + 1, bool)
        self._opens_piece[
            np.append(np.searchsorted(words.starts, delimiter_offsets), words.bounds)
        ] = True

    def bits(self, max_words: int, filter_bits: int) -> Iterator[np.ndarray]:
        """Yield the Bloom filter bit index of every phrase, one array per phrase length starting at 1."""
        word_hashes = hash_words(self._vocabulary)[self._codes]
        hashes = hash_words(self._langs)[self._lang_codes]
        for offset in range(max_words):
            hashes = (
                hashes[: len(word_hashes[offset:])] + word_hashes[offset:]
            ) * _HASH_MULTIPLIER
            yield (
                (hashes >> np.uint64(32)) * np.uint64(filter_bits) >> np.uint64(32)
            ).view(np.int64)

    def to_count(
        self, max_words: int, bloom_filters: list[np.ndarray | None]
    ) -> Iterator[list[np.ndarray]]:
        """For each length starting at 1, yield one position mask per filter marking candidate and negative border phrases.

        A filter of None treats every phrase as a candidate.
        """
        filter_bits = max(
            8 if bloom is None else 8 * len(bloom) for bloom in bloom_filters
        )
        masks = [np.ones(len(self._codes), bool) for _ in bloom_filters]
        yield masks
        for length, bits in enumerate(self.bits(max_words - 1, filter_bits), 1):
            byte_index, bit_offset, same_segment = (
                bits >> 3,
                (bits & 7).astype(np.uint8),
                ~self._opens_piece[length:-1],
            )
            hits = [
                (
                    True
                    if bloom is None
                    else (bloom[byte_index] >> bit_offset & 1).view(bool)
                )
                for bloom in bloom_filters
            ]
            masks = [
                (mask & hit)[:-1] & (mask & hit)[1:] & same_segment
                for mask, hit in zip(masks, hits)
            ]
            yield masks

    def counts(self, positions: np.ndarray, length: int) -> pa.RecordBatch:
        """Count each distinct phrase of `length` words at `positions`, returning rows of `_COUNTS_SCHEMA`."""
        codes = {
            f"word{offset}": self._codes[positions + offset] for offset in range(length)
        }
        occurrences = pa.table({"lang": self._lang_codes[positions], **codes})
        counts = occurrences.group_by(
            occurrences.column_names, use_threads=False
        ).aggregate([([], "count_all")])
        words = [
            self._vocabulary.cast(pa.binary()).take(combine_chunks(counts[name]))
            for name in codes
        ]
        phrases = (
            pc.binary_join_element_wise(*words, b" ")
            if words
            else pa.repeat(b"", len(counts))
        )
        columns = [
            self._langs.take(combine_chunks(counts["lang"])),
            phrases.view(pa.string()),
            combine_chunks(counts["count_all"]),
        ]
        return pa.record_batch(columns, ["lang", "phrase", "f"])


def _run_mining_pass(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    proposed: Broadcast | None = None,
    counted: Broadcast | None = None,
    *,
    parts: int,
) -> MaterializedTable:
    """Return the frequent phrases among the `proposed` candidates and their border, excluding those already `counted`."""

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bloom_filters = [
            proposed and proposed.value,
            *([counted.value] if counted else []),
        ]
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        ):
            phrases = _Phrases(chunk["text"], chunk["lang"])
            for length, (mask, *counted_masks) in enumerate(
                phrases.to_count(max_words, bloom_filters), 1
            ):
                positions = np.flatnonzero(
                    mask & ~counted_masks[0] if counted_masks else mask
                )
                for num_words in (0, 1) if length == 1 else (length,):
                    if len(positions):
                        yield phrases.counts(positions, num_words)

    # Tasks have already pre-aggregated their counts, so shuffle directly without another map-side aggregation.
    partial_counts = docs.mapInArrow(count_phrases, _COUNTS_SCHEMA).repartition(
        parts, "lang", "phrase"
    )
    frequent = aggregate_by(partial_counts, ["lang", "phrase"], f="sum(f)").where(
        f"f >= {min_count}"
    )
    return MaterializedTable(
        project(frequent, "*", words="IF(phrase = '', 0, size(split(phrase, ' ')))")
    )


def _build_bloom_filter(phrases: DataFrame, filter_bits: int) -> np.ndarray:
    """Build a Bloom filter of phrases as a byte array. Tasks build it in chunks, so the driver collects only the filter."""
    chunk_bits = min(_BITS_PER_CHUNK, -(-filter_bits // 8) * 8)
    num_chunks = -(-filter_bits // chunk_bits)

    def compute_bit_positions(
        texts: pa.Array, langs: pa.Array, word_counts: pa.Array
    ) -> list[np.ndarray]:
        parsed = _Phrases(texts, langs)
        lengths = word_counts.to_numpy()
        positions = np.zeros(len(texts), np.int64)
        for length, bits in enumerate(
            parsed.bits(lengths.max(), num_chunks * chunk_bits), 1
        ):
            positions[lengths == length] = bits[parsed.first_words[lengths == length]]
        return list(np.divmod(positions, chunk_bits))

    def build_chunk_bitmap(rows: pa.Table) -> pa.Table:
        bitmap = np.zeros(chunk_bits, bool)
        bitmap[rows["bit"].to_numpy()] = True
        return pa.table(
            {
                "chunk": rows["chunk"][:1],
                "marks": [np.packbits(bitmap, bitorder="little").tobytes()],
            }
        )

    texts = project(phrases.where("words > 0"), "lang", "words", text="phrase")
    bits = (
        with_computed_columns(
            texts, compute_bit_positions, "chunk bigint, bit bigint", "lang", "words"
        )
        .select("chunk", "bit")
        .distinct()
    )
    bloom_filter = np.zeros((num_chunks, chunk_bits // 8), np.uint8)
    for chunk, bitmap in (
        bits.groupBy("chunk")
        .applyInArrow(build_chunk_bitmap, "chunk bigint, marks binary")
        .collect()
    ):
        bloom_filter[chunk] = np.frombuffer(bitmap, np.uint8)
    return bloom_filter.ravel()
