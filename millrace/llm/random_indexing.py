"""Build word vectors by random indexing (Kanerva et al., 2000) and pool them into one vector per document.

Each word has a sparse index vector of +1 and -1 entries, derived from hashes of its spelling and its shape (the
character classes it contains). Its context vector is the sum of its neighbours' index vectors over all occurrences.
The word vector is the sum of the two, each normalised to unit length.

Every word in the corpus has its own vector, in a table that is never broadcast or collected. Each block of documents
is materialized as bags of word indices while it looks up the vectors it needs through the `exchange` module.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from millrace.frames import project, aggregate_by, union_all
from millrace.llm.arrays import (
    lengths_to_offsets,
    from_lists,
    from_strings,
    offsets_to_row_indices,
    to_lists,
    to_strings,
    combine_chunks,
)
from millrace.llm.exchange import (
    RESPONSE_SCHEMA,
    DEFAULT_FAN_OUT,
    REQUEST_SCHEMA,
    Exchange,
    RequestBatch,
    RoutingPlan,
    unpack_responses,
    pack,
    unpack,
    unpack_keys,
)
from millrace.llm.storage import MaterializedTable, choose_num_partitions
from millrace.llm.texts import Words, byte_class, hash_words, text_slices

DIMENSIONS = 32
POOLED_WIDTH = 2 * DIMENSIONS + 3

# Quantisation scale: vectors are stored as one int8 per dimension, where this value represents 1.0.
STEPS = 12

BLOCK_BYTES = 8 << 20

_CHARACTER_KINDS = (
    rb"[a-z] [A-Z] [0-9] [\x80-\xFF] [.] [,;:] [!?] [^\w.,;:!?\x80-\xFF]".split()
)
_KIND_BITS = sum(
    np.frombuffer(byte_class(pattern), np.uint8) << bit
    for bit, pattern in enumerate(_CHARACTER_KINDS)
)
_BAG_OF_WORDS_SCHEMA = "task int, place int, vocabulary int, text_hashes array<bigint>, words binary, gaps binary, counts binary"
_WORD_BATCH_SIZE = 1 << 15
# Blocks look up their vectors in rounds to limit how many responses are on disk at once.
_TURNS, _LEAST_BLOCKS_PER_TURN = 3, 32


class WordVectors:
    """Vectors for all words in `docs`. `block_bytes` and `fan_out` affect only the execution plan, not the vectors."""

    def __init__(
        self,
        docs: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        fan_out: int = DEFAULT_FAN_OUT,
    ):
        texts = project(docs, text="string(text)")
        self._block_bytes = block_bytes
        self._fan = fan_out
        self._blocks = choose_num_partitions(
            docs.sparkSession,
            texts.agg(F.sum(octet_length("text"))).first()[0],
            block_bytes,
        )
        self._routes = routes = RoutingPlan(self._blocks, fan_out)

        def finalize_bucket(parcels: pa.Table) -> pa.Table:
            contexts = RequestBatch(parcels)
            return routes.parcels(
                0,
                contexts.keys,
                _finalize_vectors(contexts.keys, contexts.sums().T).T,
                routes.levels,
            )

        send_contexts = partial(
            _send_contexts, routes=routes, blocks=self._blocks, block_bytes=block_bytes
        )
        exchange = Exchange(routes, texts.mapInArrow(send_contexts, REQUEST_SCHEMA))
        self._buckets = MaterializedTable(
            exchange.at_buckets.applyInArrow(finalize_bucket, REQUEST_SCHEMA)
        ).rows
        exchange.release()

    @property
    def table(self) -> DataFrame:
        """Return each `word` key and its `vector` as bytes, unpacked from the stored rows (one per bucket)."""
        return self._buckets.mapInArrow(_to_word_rows, "word bigint, vector binary")

    def pooled(
        self, docs: DataFrame, column_ddl: str, then: Callable[[np.ndarray], pa.Array]
    ) -> DataFrame:
        """Pool each row's word vectors, apply `then`, and materialize the output as `column_ddl` (name and type).

        Returns that column and `text_hash`, the xxhash64 of the text. Out-of-vocabulary words get the zero vector.
        """
        texts = project(docs, text="string(text)", text_hash="xxhash64(text)")
        bags = MaterializedTable(
            texts.mapInArrow(
                partial(_build_bags_of_words, block_bytes=self._block_bytes),
                _BAG_OF_WORDS_SCHEMA,
            )
        )
        routes = self._routes
        vector_buckets = self._buckets
        if bags.count > 2 * self._blocks:
            routes = RoutingPlan(bags.count, self._fan)
            vector_buckets = vector_buckets.mapInArrow(
                partial(_split_buckets, routes=routes), REQUEST_SCHEMA
            )
        pool_block = partial(_pool_block, name=column_ddl.split()[0], then=then)
        num_rounds = min(bags.count // _LEAST_BLOCKS_PER_TURN, _TURNS) or 1
        results = []
        for round_index in range(num_rounds):
            blocks = _assign_block_ids(
                bags.rows.where(f"task % {num_rounds} = {round_index}")
            )
            requests = blocks.select("block", "words").mapInArrow(
                partial(_request_vectors, routes=routes), REQUEST_SCHEMA
            )
            exchange = Exchange(routes, requests)
            responses = exchange.at_buckets.cogroup(
                vector_buckets.groupBy("bucket")
            ).applyInArrow(_look_up_vectors, RESPONSE_SCHEMA)
            cogrouped = (
                blocks.drop("words")
                .groupBy("block")
                .cogroup(exchange.returned(responses))
            )
            results.append(
                MaterializedTable(
                    cogrouped.applyInArrow(
                        pool_block, f"text_hash bigint, {column_ddl}"
                    )
                ).rows
            )
            exchange.release()
        bags.release()
        return union_all(results)


def word_keys(words: pa.Array) -> np.ndarray:
    """Hash each word to a key whose low byte is a bitmask of the character classes in the word."""
    data, offsets = from_strings(words)
    return hash_words(words) << 8 | np.bitwise_or.reduceat(
        _KIND_BITS[data], offsets[:-1]
    )


def index_vectors(keys: np.ndarray) -> np.ndarray:
    """Return the index vector of each word, one row per key."""
    indices = np.arange(len(keys))
    return _sum_context_vectors(keys, indices, indices)


def pool_vectors(
    vectors: np.ndarray, codes: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Pool word vectors into one feature row per bag of distinct words. An empty bag yields zeros.

    Each row starts with the mean vector, which summarises the words, and a variant that sums each word only once,
    which shrinks as the text gets more repetitive. Three L2 norms follow: those of these two vectors, which measure
    word similarity, and that of the per-dimension maximum magnitudes, which grows with vocabulary diversity.
    """
    pooled = np.zeros((len(offsets) - 1, 3, DIMENSIONS))
    for row in np.flatnonzero(np.diff(offsets)):
        bag = slice(*offsets[row : row + 2])
        for start in range(bag.start, bag.stop, _WORD_BATCH_SIZE):
            chunk = slice(start, min(start + _WORD_BATCH_SIZE, bag.stop))
            chunk_vectors = vectors.take(codes[chunk], axis=0)
            pooled[row, :2] += np.array(
                [counts[chunk], np.ones(len(chunk_vectors))]
            ) @ chunk_vectors.astype(float)
            pooled[row, 2] = np.maximum(
                pooled[row, 2], np.abs(chunk_vectors).max(axis=0)
            )
        pooled[row, :2] /= counts[bag].sum()
    return (
        np.hstack([pooled[:, 0], pooled[:, 1], np.linalg.norm(pooled, axis=2)]) / STEPS
    ).astype(np.float32)


def as_lists(pooled: np.ndarray) -> pa.Array:
    """Convert pooled vectors to an array<float> column."""
    return to_lists(pooled.ravel(), np.arange(len(pooled) + 1) * POOLED_WIDTH)


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    """Regroup a task's rows into blocks of about `block_bytes` of text. Empty texts also count towards the size."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in text_slices(batch["text"], block_bytes // 8):
            buffer.append(batch[row_slice])
            buffered_bytes += buffer[-1].nbytes + POOLED_WIDTH * len(buffer[-1])
            if buffered_bytes >= block_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _sum_context_vectors(
    keys: np.ndarray, word_indices: np.ndarray, neighbour_indices: np.ndarray
) -> np.ndarray:
    """Sum the index vectors of each key's neighbours. `word_indices` and `neighbour_indices` index into `keys`."""
    # Each index vector entry encodes a dimension and a sign in six bits. Two entries come from spelling, three from shape.
    shape_hashes = ((keys & 0xFF) + 1) * np.uint64(0x9E3779B97F4A7C15)
    row_offsets = word_indices.astype(np.int64) * DIMENSIONS
    sums = np.zeros(len(keys) * DIMENSIONS, np.int32)
    for hash_bits in (
        keys >> 8,
        keys >> 14,
        shape_hashes >> 58,
        shape_hashes >> 52,
        shape_hashes >> 46,
    ):
        dimension = (hash_bits % DIMENSIONS).astype(np.uint8)
        sign = 1 - 2 * (hash_bits // DIMENSIONS % 2).astype(np.int32)
        np.add.at(
            sums, row_offsets + dimension[neighbour_indices], sign[neighbour_indices]
        )
    return sums.reshape(-1, DIMENSIONS)


def _encode_words(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct word keys, plus the key index and document index of each word occurrence."""
    words = Words(combine_chunks(texts))
    codes, vocabulary = words.coded()
    keys, key_indices = np.unique(word_keys(vocabulary), return_inverse=True)
    return (
        keys,
        key_indices.astype(np.int32)[codes],
        offsets_to_row_indices(words.bounds),
    )


def _send_contexts(
    batches: Iterator[pa.RecordBatch],
    *,
    routes: RoutingPlan,
    blocks: int,
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    # No response is expected, so the sender id only needs to balance the load across relays.
    rng = np.random.default_rng(TaskContext.get().partitionId())
    for block in _iter_blocks(batches, block_bytes):
        keys, codes, doc_indices = _encode_words(block["text"])
        same_doc = doc_indices[1:] == doc_indices[:-1]
        left = codes[:-1][same_doc]
        right = codes[1:][same_doc]
        contexts = _sum_context_vectors(
            keys, np.concatenate([left, right]), np.concatenate([right, left])
        )
        yield from routes.parcels(rng.integers(blocks), keys, contexts.T).to_batches()


def _finalize_vectors(keys: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    vectors = np.zeros((len(keys), DIMENSIONS), np.int8)
    for start in range(0, len(vectors), _WORD_BATCH_SIZE):
        chunk = slice(start, start + _WORD_BATCH_SIZE)
        components = np.array([index_vectors(keys[chunk]), contexts[chunk]], float)
        vectors[chunk] = np.rint(
            STEPS
            * (
                components / np.linalg.norm(components, axis=2, keepdims=True).clip(1)
            ).sum(axis=0)
        )
    return vectors


def _unpack_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each stored bucket's keys and its vector matrix, with one column per key."""
    for batch in batches:
        for keys, vectors in zip(batch["keys"], batch["numbers"]):
            yield unpack_keys(keys), unpack(vectors).reshape(DIMENSIONS, -1)


def _to_word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for keys, vectors in _unpack_buckets(batches):
        packed = to_strings(
            vectors.T.ravel().view(np.uint8), np.arange(len(keys) + 1) * DIMENSIONS
        )
        yield pa.record_batch(
            {"word": keys.view(np.int64), "vector": packed.cast(pa.binary())}
        )


def _split_buckets(
    batches: Iterator[pa.RecordBatch], *, routes: RoutingPlan
) -> Iterator[pa.RecordBatch]:
    for keys, vectors in _unpack_buckets(batches):
        yield from routes.parcels(0, keys, vectors, routes.levels).to_batches()


def _build_bags_of_words(
    batches: Iterator[pa.RecordBatch], *, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block: its words and a sparse document-term matrix as index deltas (`gaps`) and `counts`."""
    for block_index, block in enumerate(_iter_blocks(batches, block_bytes)):
        keys, codes, doc_indices = _encode_words(block["text"])
        flat_indices, counts = np.unique(
            doc_indices.astype(np.int64) * len(keys) + codes, return_counts=True
        )
        yield pa.record_batch(
            {
                "task": np.int32([TaskContext.get().partitionId()]),
                "place": np.int32([block_index]),
                "vocabulary": np.int32([len(keys)]),
                "text_hashes": to_lists(
                    combine_chunks(block["text_hash"]), [0, len(block)]
                ),
                "words": [pack(keys.view(np.int64))],
                "gaps": [pack(np.diff(flat_indices, prepend=0))],
                "counts": [pack(counts)],
            }
        )


def _assign_block_ids(bags: DataFrame) -> DataFrame:
    """Assign consecutive block ids starting at 0. The global window sorts only one count per task."""
    block_counts = aggregate_by(bags, ["task"], blocks="count(*)")
    task_offsets = project(
        block_counts, "task", first="sum(blocks) OVER (ORDER BY task) - blocks"
    )
    return project(
        bags.join(task_offsets, "task"),
        "* EXCEPT (task, place, first)",
        block="first + place",
    )


def _request_vectors(
    batches: Iterator[pa.RecordBatch], *, routes: RoutingPlan
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, packed_keys in zip(batch["block"].to_pylist(), batch["words"]):
            yield from routes.parcels(block_id, unpack_keys(packed_keys)).to_batches()


def _look_up_vectors(parcels: pa.Table, table: pa.Table) -> pa.Table:
    requests = RequestBatch(parcels)
    lookup = RequestBatch(table)
    vectors = np.zeros((len(requests.keys), DIMENSIONS), np.int8)
    if len(requests.keys) and len(lookup.keys):
        indices = np.searchsorted(lookup.keys, requests.keys) % len(lookup.keys)
        found = lookup.keys[indices] == requests.keys
        vectors[found] = lookup.sums(np.int8).T[indices[found]]
    return requests.answer(vectors.T)


def _pool_block(
    bags: pa.Table, answers: pa.Table, *, name: str, then: Callable
) -> pa.Table:
    vocab_size, (hashes, _) = bags["vocabulary"][0].as_py(), from_lists(
        bags["text_hashes"]
    )
    vectors = (
        np.ascontiguousarray(unpack_responses(answers, vocab_size).T)
        if vocab_size
        else np.empty((0, DIMENSIONS), np.int8)
    )
    doc_indices, codes = np.divmod(
        np.cumsum(unpack(bags["gaps"][0]), dtype=np.int64), max(vocab_size, 1)
    )
    pooled = pool_vectors(
        vectors,
        codes,
        unpack(bags["counts"][0]),
        lengths_to_offsets(np.bincount(doc_indices, minlength=len(hashes))),
    )
    return pa.table({"text_hash": hashes, name: then(pooled)})
