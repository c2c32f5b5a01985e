"""Ranked lexical search using integer BM25, so scores and ties are reproducible across machines.

A score is the inner product of a query's term weights and a document's term impacts. The first pass collects corpus
statistics. The second builds a ball tree per document shard, runs all queries against it, and merges the top results
across shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from millrace.frames import extend, create_small_dataframe, project, aggregate_by
from millrace.llm import ball_tree
from millrace.llm.arrays import offsets_to_row_indices
from millrace.llm.ranking import top_k_per_group
from millrace.llm.shards import search_shards
from millrace.llm.storage import MaterializedTable
from millrace.llm.texts import Words, ascii_lower, byte_class, text_slices
from millrace.operators.lookups import Lookup

# Matches ASCII letters, ASCII digits and any non-ASCII character.
_TERM_CHARACTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_TERM_BYTES = byte_class(_TERM_CHARACTER.encode())


@dataclass(frozen=True)
class _Bm25Params:
    """BM25's k1 (in tenths) and b (in percent), with the corpus's document count and total term count."""

    saturation: int
    normalization: int
    documents: int
    terms: int

    def impacts(
        self, term_freqs: np.ndarray, doc_indices: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        """Compute each term's contribution to its document's score, per unit of query weight."""
        length_norms = [
            self.normalization * length * self.documents // self.terms
            for length in doc_lengths.tolist()
        ]
        damping = self.saturation * (
            100 - self.normalization + np.array(length_norms, np.int64)
        )
        return 1_000_000_000 * term_freqs // (1000 * term_freqs + damping[doc_indices])


def ranked_search(
    docs: DataFrame,
    queries: DataFrame,
    *,
    count: int = 20,
    saturation_percent: int = 120,
    normalization_percent: int = 25,
    leaf_size: int = 16,
    shard_bytes: int = 8 << 20,
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Return the exact top `count` documents (doc_id, text) with a positive score for each query (item_id, text).

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Let N be the number of
    documents with any terms and L the total term count. A term with document frequency df has weight
    floor(1000 ln((2N + 2) / (2df + 1))). If it occurs tf times in a document of n terms, each occurrence in the query
    adds its weight times 10^9 tf div (1000 tf + k m) to the score. Here k is `saturation_percent` / 10,
    m = 100 - b + b n N div L, and b is `normalization_percent`.

    Returns item_id, `rank` (1-based), doc_id and `score`; other columns are ignored. Ties are broken by ascending
    doc_id, nulls last. Texts are never truncated. Null and empty texts have no terms, so they never match as queries
    or documents; empty input produces no rows. Every row of `docs` is a document, including duplicates. Queries that
    share an ID, including null, are combined into one query from their distinct texts.
    """
    if saturation_percent % 10:
        raise ValueError("saturation_percent must be a multiple of 10.")
    docs = project(docs, doc_id="bigint(doc_id)", text="string(text)")
    tokenize_sql = f"explode(regexp_extract_all({ascii_lower('string(text)')}, r'{_TERM_CHARACTER}+', 0))"
    tokenized = project(
        queries.select("item_id", "text").distinct(), "item_id", term=tokenize_sql
    )
    query_terms = MaterializedTable(
        aggregate_by(tokenized, ["item_id", "binary(term) AS term"], repeats="count(*)")
    ).rows

    doc_freqs = _document_frequencies(docs, query_terms)
    num_docs, total_terms = (
        doc_freqs.measured[name] or 0 for name in ("documents", "terms")
    )
    matched_terms = Lookup(doc_freqs.rows).join_to(query_terms, ["term"], "item_id")
    weighted = extend(
        matched_terms,
        weight=f"repeats * floor(1000 * ln({2 * num_docs + 2}D / (2 * df + 1)))",
    )
    query_vectors = aggregate_by(
        weighted, ["item_id"], entries="collect_list(struct(term, weight))"
    )

    scoring = _Bm25Params(
        saturation_percent // 10, normalization_percent, num_docs, total_terms
    )
    hits = search_shards(
        docs,
        query_vectors,
        partial(_search_shard, scoring=scoring, count=count, leaf_size=leaf_size),
        StructType.fromDDL(
            f"item_id {dict(queries.dtypes)['item_id']}, doc_id bigint, score bigint"
        ),
        shard_bytes=shard_bytes,
        block_bytes=block_bytes,
    )
    max_hits_per_query = count * (doc_freqs.measured["text_bytes"] or 0) // shard_bytes
    top_hits = top_k_per_group(
        hits, "item_id", "score DESC, doc_id NULLS LAST", count, max_hits_per_query
    )
    return top_hits.select("item_id", "rank", "doc_id", "score")


def _document_frequencies(docs: DataFrame, query_terms: DataFrame) -> MaterializedTable:
    """Compute `df` for at least the query terms. The empty term is a sentinel that carries the corpus totals."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch["text"][rows]
            for batch in batches
            for rows in text_slices(batch["text"])
        ):
            postings, vocabulary, doc_lengths = _build_postings(texts)
            totals = np.zeros((2, len(vocabulary) + 1), np.int64)
            totals[:, -1] = doc_lengths.sum(), texts.nbytes
            terms = pa.concat_arrays([vocabulary.cast(pa.binary()), pa.array([b""])])
            doc_freqs = np.append(
                np.bincount(postings.terms), np.count_nonzero(doc_lengths)
            )
            yield pa.record_batch(
                [terms, doc_freqs, *totals], ["term", "df", "terms", "text_bytes"]
            )

    counts = docs.select("text").mapInArrow(
        count_terms, "term binary, df bigint, terms bigint, text_bytes bigint"
    )
    term_lookup = Lookup(
        query_terms.select("term")
        .union(create_small_dataframe(docs.sparkSession, [(b"",)], "term binary"))
        .distinct()
    )
    aggregations = {name: f"sum({name})" for name in counts.columns[1:]}
    term_stats = aggregate_by(
        term_lookup.narrow(counts, ["term"]), ["term"], **aggregations
    )
    return MaterializedTable(
        term_stats,
        documents="max(df)",
        terms="max(terms)",
        text_bytes="max(text_bytes)",
    )


def _build_postings(
    texts: pa.Array,
) -> tuple[ball_tree.SparseEntries, pa.Array, np.ndarray]:
    """Return the term frequency postings, the vocabulary indexed by term ID, and each text's length in terms."""
    words = Words(texts, _TERM_BYTES, lower=True)
    term_ids, vocabulary = words.coded()
    pairs, term_freqs = np.unique(
        term_ids.astype(np.int64) << 32 | offsets_to_row_indices(words.bounds),
        return_counts=True,
    )
    postings = ball_tree.SparseEntries(
        pairs & 0xFFFFFFFF, (pairs >> 32).astype(np.int32), term_freqs
    )
    return postings, vocabulary, np.diff(words.bounds)


def _search_shard(
    shard: pa.StructArray,
    blocks: Iterator[pa.StructArray],
    scoring: _Bm25Params,
    count: int,
    leaf_size: int,
) -> Iterator[dict]:
    shard = shard.sort(by="doc_id")
    postings, vocabulary, doc_lengths = _build_postings(shard.field("text"))
    if not len(vocabulary):
        return
    impacts = scoring.impacts(postings.values, postings.owners, doc_lengths)
    root = ball_tree.BallNode(
        np.arange(len(shard)),
        ball_tree.SparseEntries(postings.owners, postings.terms, impacts),
        leaf_size,
    )
    for block in blocks:
        entries = block.field("entries")
        terms, weights = entries.flatten().flatten()
        term_ids = (
            pc.index_in(terms.cast(vocabulary.type), value_set=vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
        )
        queries = ball_tree.SparseEntries(
            pc.list_parent_indices(entries).to_numpy(), term_ids, weights.to_numpy()
        )
        scores, doc_indices = ball_tree.search(
            root, queries[np.argsort(term_ids)], len(block), count
        )
        query_indices, hit_indices = np.nonzero(scores)
        yield {
            "item_id": block.field("item_id").take(query_indices),
            "doc_id": shard.field("doc_id").take(
                doc_indices[query_indices, hit_indices]
            ),
            "score": scores[query_indices, hit_indices],
        }
