"""Document scoring by cross-entropy difference (Moore and Lewis, 2010), using exact n-gram counts at any scale.

Documents are hash-partitioned into blocks of bounded size. Each block pre-aggregates its n-gram counts and sends them
through the `exchange` to the bucket that owns each hash. The buckets sum the counts and respond with the totals. No
table is broadcast or pruned, and frequent n-grams cause no skew because each block sends an n-gram at most once.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length

from millrace.frames import project, union_all
from millrace.llm.arrays import offsets_to_row_indices, combine_chunks
from millrace.llm.exchange import (
    RESPONSE_SCHEMA,
    DEFAULT_FAN_OUT,
    REQUEST_SCHEMA,
    Exchange,
    RequestBatch,
    RoutingPlan,
    unpack_responses,
)
from millrace.llm.storage import MaterializedTable, choose_num_partitions
from millrace.llm.texts import Words, hash_words

_SIZE_COLUMNS = ("words", "target_tokens", "background_tokens")
_TOTALS_SCHEMA = ", ".join(
    [RESPONSE_SCHEMA, *(f"{name} bigint" for name in _SIZE_COLUMNS)]
)
_LOSS_SCHEMA = "doc_id bigint, in_target boolean, n_tokens bigint, target_loss double, background_loss double"

_START = 0x243F6A8885A308D2
_END = 0x13198A2E03707344
_MIXER = np.uint64(0x9E3779B97F4A7C15)


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    *,
    order: int = 2,
    smoothing: float = 100.0,
    block_bytes: int = 6 << 20,
    fan: int = DEFAULT_FAN_OUT,
) -> DataFrame:
    """Score each document's similarity to the documents in `target_ids`, relative to the rest of the corpus.

    Returns one row per row of `docs`: doc_id, in_target, n_tokens, the bits per token under each model (target_loss,
    background_loss) and their difference `score`, which is lower for documents more similar to the target.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. To keep the models comparable,
    both share the corpus vocabulary and back off to a uniform distribution over it, both give `smoothing`
    pseudo-counts to the next lower order, and the larger model's counts are scaled down to the smaller one's
    size. Scoring is leave-one-out: a document's own counts are excluded so that they do not bias its score.

    A null or empty text has only the end token. Duplicate rows are each counted, and a null id is never in the target.
    If the target or background is empty, all scores are 0. Texts are never truncated. Other columns are ignored,
    and empty input returns no rows. `block_bytes` and `fan` affect only the execution plan, not the scores.
    """
    total_bytes = docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()[
        0
    ]
    num_blocks = choose_num_partitions(docs.sparkSession, total_bytes, block_bytes)
    # Union the target ids in as marker rows, since a join would shuffle the texts an extra time.
    texts = project(docs, doc_id="bigint(doc_id)", text="string(text)", is_mark="false")
    target_markers = project(
        target_ids.select("doc_id").dropna().distinct(),
        doc_id="bigint(doc_id)",
        is_mark="true",
    )
    block_expr = (
        f"pmod(if(isnull(doc_id), xxhash64(text), xxhash64(doc_id)), {num_blocks})"
    )
    partitioned = project(union_all([texts, target_markers]), "*", block=block_expr)
    routes = RoutingPlan(num_blocks, fan)

    def count_block_ngrams(rows: pa.Table) -> pa.Table:
        return _count_ngrams(rows, order, routes)

    exchange = Exchange(
        routes,
        partitioned.groupBy("block").applyInArrow(count_block_ngrams, REQUEST_SCHEMA),
    )
    totals = MaterializedTable(
        exchange.at_buckets.applyInArrow(_aggregate_counts, _TOTALS_SCHEMA),
        **{name: f"sum({name})" for name in _SIZE_COLUMNS},
    )
    score_block = partial(
        _score_block, order=order, smoothing=smoothing, corpus=totals.measured
    )
    losses = (
        partitioned.groupBy("block")
        .cogroup(exchange.returned(totals.rows))
        .applyInArrow(score_block, _LOSS_SCHEMA)
    )
    return project(losses, "*", score="target_loss - background_loss")


class _TokenizedBlock:
    """A block's documents as token hashes, with each document wrapped in start and end tokens."""

    def __init__(self, rows: pa.Table):
        docs = rows.filter(pc.invert(rows["is_mark"]))
        self.doc_ids = docs["doc_id"]
        self.in_target = pc.is_in(
            self.doc_ids, combine_chunks(rows["doc_id"].filter(rows["is_mark"]))
        ).to_numpy()
        self.sides = np.array([self.in_target, ~self.in_target])
        words = Words(docs["text"], lower=True)
        codes, vocabulary = words.coded()
        boundary_tokens = np.tile(np.array([_START, _END], np.uint64), len(docs))
        self._tokens = np.insert(
            hash_words(vocabulary)[codes], words.bounds.repeat(2)[1:-1], boundary_tokens
        )
        self.bounds = words.bounds + 2 * np.arange(len(docs) + 1)
        self.doc = offsets_to_row_indices(self.bounds)
        self.n_tokens = np.diff(self.bounds) - 1

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted n-gram hashes and, for each order, the index of the n-gram ending at each token.

        Unigram hashes are even and all others are odd.
        """
        hashes = [self._tokens & ~np.uint64(1)]
        for length in range(1, order):
            context = np.roll(hashes[-1], 1)
            context[self.bounds[:-1]] = length
            hashes.append((context ^ context >> 29) * _MIXER + self._tokens | 1)
        unique_hashes, codes = zip(
            *(np.unique(order_hashes, return_inverse=True) for order_hashes in hashes)
        )
        sorted_hashes = np.sort(np.concatenate(unique_hashes))
        indices = [
            np.searchsorted(sorted_hashes, order_hashes)[order_codes]
            for order_hashes, order_codes in zip(unique_hashes, codes)
        ]
        return sorted_hashes, np.array(indices, np.int32)


def _count_ngrams(rows: pa.Table, order: int, routes: RoutingPlan) -> pa.Table:
    block = _TokenizedBlock(rows)
    ngrams, codes = block.ngrams(order)
    counts = np.array(
        [
            np.bincount(codes[:, doc_mask[block.doc]].ravel(), minlength=len(ngrams))
            for doc_mask in block.sides
        ]
    )
    return routes.parcels(rows["block"][0].as_py(), ngrams, counts)


def _aggregate_counts(parcels: pa.Table) -> pa.Table:
    """Sum a bucket's n-gram counts and return its responses.

    The first row also holds the bucket's vocabulary size and its target and background token counts.
    """
    requests = RequestBatch(parcels)
    totals = requests.sums()
    is_unigram = requests.keys & 1 == 0
    responses = requests.answer(totals)
    sizes = is_unigram.sum(), *totals[:, is_unigram & (requests.keys != _START)].sum(
        axis=1
    )
    for name, size in zip(_SIZE_COLUMNS, sizes):
        responses = responses.append_column(
            name, [size * (np.arange(len(responses)) == 0)]
        )
    return responses


def _score_block(
    rows: pa.Table, answers: pa.Table, *, order: int, smoothing: float, corpus: dict
) -> pa.Table:
    block = _TokenizedBlock(rows)
    ngrams, codes = block.ngrams(order)
    totals = unpack_responses(answers, len(ngrams)) if len(ngrams) else np.empty((2, 0))
    doc_counts_by_order = [
        _occurrence_counts(block.doc.astype(np.int64) << 32 | order_codes)
        for order_codes in codes
    ]
    sizes = corpus["target_tokens"] or 0, corpus["background_tokens"] or 0
    losses = []
    for doc_mask, model_counts, size in zip(block.sides, totals, sizes):
        scale = min(sizes) / max(size, 1)
        token_mask = doc_mask[block.doc]
        probability = 1 / (corpus["words"] or 1)
        context_count = scale * (size - doc_mask * block.n_tokens)[block.doc]
        for order_codes, doc_counts in zip(codes, doc_counts_by_order):
            count = scale * (model_counts[order_codes] - token_mask * doc_counts)
            probability = (count + smoothing * probability) / (
                context_count + smoothing
            )
            context_count = np.roll(count, 1)
        probability[block.bounds[:-1]] = 1
        losses.append(
            np.add.reduceat(-np.log2(probability), block.bounds[:-1]) / block.n_tokens
        )
    columns = [block.doc_ids, block.in_target, block.n_tokens, *losses]
    return pa.table(
        columns, ["doc_id", "in_target", "n_tokens", "target_loss", "background_loss"]
    )


def _occurrence_counts(values: np.ndarray) -> np.ndarray:
    _, codes, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts.astype(np.int32)[codes]
