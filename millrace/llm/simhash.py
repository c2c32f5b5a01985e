"""Near-duplicate detection with 64-bit SimHash fingerprints and pigeonhole blocks (Manku et al., 2007).

When split into `d + k` blocks, two fingerprints within Hamming distance `d` match on at least `k` blocks. Only distinct
fingerprints are joined, on every combination of `k` blocks, so a group of exact duplicates costs one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, posexplode, struct

from millrace.frames import project, aggregate_by
from millrace.llm.arrays import (
    lengths_to_offsets,
    from_lists,
    from_strings,
    offsets_to_row_indices,
)
from millrace.llm.components import connected_components, contract_to_stars
from millrace.llm.storage import MaterializedTable
from millrace.llm.texts import DOC_KEY, Words, with_computed_columns

_SEED = 42
_COMPARISONS_PER_ROW = (
    100  # Approximate cost of shuffling one row, measured in vectorised comparisons.
)
_LINKS_IN_MEMORY = 1 << 19


def add_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add the `fingerprint` (bigint) of each `text`: the bits that are set in over half its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than `shingle_words` forms one shingle.
    Null texts and texts without words have fingerprint 0.
    """
    return with_computed_columns(
        docs,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint bigint",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 1024,
) -> DataFrame:
    """Return doc_id, doc_key, fingerprint, component_id and is_first for each row of `docs`.

    Documents are linked if their fingerprints are within Hamming distance `max_distance`. `component_id` is the
    smallest doc_id in the connected component, and `is_first` marks that document. Null ids sort last, and ties on id
    are broken by text hash. Duplicate rows get identical results. Texts without words are linked to each other. Texts
    are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    keyed = project(docs, "text", doc_key=DOC_KEY)
    fingerprints = MaterializedTable(
        add_fingerprints(keyed, shingle_words).drop("text")
    ).rows
    distinct_fingerprints = MaterializedTable(
        aggregate_by(
            fingerprints,
            ["fingerprint"],
            first="min(struct(isnull(doc_key.doc_id) AS last, doc_key))",
        )
    )
    edges = _find_near_duplicate_links(
        distinct_fingerprints.rows,
        block_masks(distinct_fingerprints.count, max_distance),
        max_distance,
        tile_size,
    )
    roots = project(connected_components(edges), "root", fingerprint="node")
    with_root = project(
        distinct_fingerprints.rows.join(roots, "fingerprint", "left"),
        "first",
        root="coalesce(root, fingerprint)",
    )
    representatives = MaterializedTable(
        aggregate_by(with_root, ["root"], first="min(first).doc_key")
    ).rows
    members = fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    return project(
        members.join(representatives, "root"),
        "doc_key.doc_id",
        "doc_key",
        "fingerprint",
        component_id="first.doc_id",
        is_first="doc_key = first",
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, of each group of `near_duplicate_groups`: that of the smallest id.

    The texts meet only the keys of the documents that lose a row. Those are stored, so Spark knows their size: it
    leaves the texts where they are while the keys fit its broadcast limit, and shuffles them beyond that.
    """
    groups = find_near_duplicate_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    key_counts = aggregate_by(groups, ["doc_key", "is_first"], copies="count(1)")
    duplicate_keys = MaterializedTable(
        key_counts.where("copies > 1 OR NOT is_first"),
        repeated_firsts="count_if(is_first)",
    )
    keyed = docs.select(expr(DOC_KEY).alias("doc_key"), struct("*").alias("document"))
    deduplicated = keyed.join(duplicate_keys.rows, "doc_key", "left_anti")
    if duplicate_keys.measured["repeated_firsts"]:
        repeated_representatives = keyed.join(
            duplicate_keys.rows.where("is_first"), "doc_key", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            repeated_representatives.dropDuplicates(["doc_key"])
        )
    return deduplicated.select("document.*")


def block_masks(count: int, max_distance: int) -> list[int]:
    """Return bitmasks such that fingerprints within `max_distance` bits match under at least one.

    More blocks mean more masks but smaller buckets. The block count minimises the estimated cost for `count`
    fingerprints; it does not affect which pairs are found.
    """

    def estimate_cost(num_blocks: int) -> float:
        key_bits = 64 * (num_blocks - max_distance) / num_blocks
        return comb(num_blocks, max_distance) * (
            _COMPARISONS_PER_ROW + count / 2**key_bits
        )

    num_blocks = min(range(max_distance + 1, 65), key=estimate_cost)
    masks = [
        sum(1 << bit for bit in range(64) if bit * num_blocks // 64 == block)
        for block in range(num_blocks)
    ]
    return [
        sum(combination)
        for combination in combinations(masks, num_blocks - max_distance)
    ]


def _find_near_duplicate_links(
    distinct_fingerprints: DataFrame,
    masks: list[int],
    max_distance: int,
    tile_size: int,
) -> DataFrame:
    """Return edges (node, smaller) with the same connected components as the full set of near-duplicate pairs.

    Buckets are split into tiles of about `tile_size`, so each pair of tiles can be compared in a separate task.
    """
    signed_masks = lit(np.array(masks, np.uint64).view(np.int64))
    with_masks = distinct_fingerprints.select(
        "fingerprint", posexplode(signed_masks).alias("choice", "mask")
    )
    entries = project(with_masks, "fingerprint", "choice", blocks="fingerprint & mask")
    bucket_keys = ["choice", "blocks"]
    tile_counts = aggregate_by(
        entries, bucket_keys, tiles=f"ceil(count(1) / {tile_size})"
    )
    skewed_buckets = MaterializedTable(tile_counts.where("tiles > 1")).rows
    tiled = project(
        entries.join(skewed_buckets, bucket_keys, "left"),
        "*",
        tile="pmod(xxhash64(fingerprint), coalesce(tiles, 1))",
    )
    tiles = aggregate_by(
        tiled, [*bucket_keys, "tile"], these="collect_list(fingerprint)"
    )
    other_tiles = project(tiles, *bucket_keys, other_tile="tile", those="these")
    tile_pairs = tiles.join(other_tiles, bucket_keys).where(
        "tile < other_tile OR (tile = other_tile AND size(these) > 1)"
    )
    repartitioned = tile_pairs.repartition(*bucket_keys, "tile", "other_tile").select(
        "these", "those"
    )
    return repartitioned.mapInArrow(
        partial(_verify_candidate_pairs, max_distance=max_distance),
        "node bigint, smaller bigint",
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare pairs of tiles and yield a spanning forest of the fingerprint pairs within `max_distance` bits."""
    edges = [np.empty((2, 0), np.int64)]
    buffer_size = 0
    for batch in batches:
        (left_values, left_offsets), (right_values, right_offsets) = from_lists(
            batch["these"]
        ), from_lists(batch["those"])
        for left, right in zip(
            np.split(left_values, left_offsets[1:-1]),
            np.split(right_values, right_offsets[1:-1]),
        ):
            rows, columns = np.nonzero(
                np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                <= max_distance
            )
            edges.append(np.array([left[rows], right[columns]]))
            buffer_size += len(rows) + 1
            if buffer_size > _LINKS_IN_MEMORY:
                yield pa.record_batch(
                    list(contract_to_stars(*np.hstack(edges))), ["node", "smaller"]
                )
                edges, buffer_size = edges[:1], 0
    yield pa.record_batch(
        list(contract_to_stars(*np.hstack(edges))), ["node", "smaller"]
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray]:
    words = Words(texts, lower=True)
    word_bytes, word_offsets = from_strings(words.strings())
    # Append a space to every word so that each shingle is a contiguous slice of the buffer.
    text_buffer = np.insert(word_bytes, word_offsets[1:], ord(" ")).tobytes()
    buffer_offsets = word_offsets + np.arange(len(word_offsets))

    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingle_offsets = lengths_to_offsets(shingle_counts)
    doc_indices = offsets_to_row_indices(shingle_offsets)
    start_word = (
        np.arange(shingle_offsets[-1]) + (words.bounds - shingle_offsets)[doc_indices]
    )
    end_word = np.minimum(start_word + shingle_words, words.bounds[doc_indices + 1])
    shingles = (
        text_buffer[start:stop]
        for start, stop in zip(
            memoryview(buffer_offsets[start_word]),
            memoryview(buffer_offsets[end_word] - 1),
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)),
        np.uint64,
        shingle_offsets[-1],
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    nonempty_docs = np.flatnonzero(shingle_counts)
    for bit in range(64):
        votes = np.add.reduceat(hashes >> bit & 1, shingle_offsets[nonempty_docs])
        fingerprints[nonempty_docs] |= (
            2 * votes > shingle_counts[nonempty_docs]
        ).astype(np.uint64) << bit
    return (fingerprints.view(np.int64),)
