"""Run a set of queries against every shard of a corpus, indexing each shard only once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.frames import project, union_all
from millrace.llm.arrays import run_starts, combine_chunks
from millrace.llm.storage import MaterializedTable, choose_num_partitions

# Query sets up to this size are broadcast, which avoids shuffling the corpus.
MAX_BROADCAST_BYTES = 8 << 20

SearchFn = Callable[[pa.StructArray, Iterator[pa.StructArray]], Iterable[dict]]


def search_shards(
    docs: DataFrame,
    queries: DataFrame,
    search_fn: SearchFn,
    schema: StructType,
    *,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    """Call `search_fn(shard, blocks)` once per shard of `docs`, passing all `queries` in blocks.

    A shard holds about `shard_bytes` of `text` and a block about `block_bytes`; oversized rows are not split.
    `search_fn` yields dicts keyed by the column names in `schema`. Query sets too large to broadcast are shuffled to
    the shards without passing through the driver, and each task holds one shard and one block at a time.
    """
    spark = docs.sparkSession
    arrow_schema = to_arrow_schema(schema)
    sized_docs = project(
        docs, doc="struct(*)", size="coalesce(octet_length(text), 0) + 64L"
    )
    query_table = MaterializedTable(
        project(queries, question="struct(*)", size="octet_length(to_json(struct(*)))"),
        size="sum(size)",
    )

    def search_shard(
        shard: pa.StructArray, query_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for result in search_fn(
            shard, _chunk_by_size(query_batches, "question", block_bytes)
        ):
            yield pa.RecordBatch.from_pydict(result, arrow_schema)

    if (query_table.measured["size"] or 0) <= MAX_BROADCAST_BYTES:
        broadcast_queries = spark.sparkContext.broadcast(query_table.rows.toArrow())

        def search_with_broadcast(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in _chunk_by_size(batches, "doc", shard_bytes):
                yield from search_shard(shard, broadcast_queries.value.to_batches())

        return sized_docs.mapInArrow(search_with_broadcast, schema)

    def search_with_shuffle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(_split_by_shard(batches), itemgetter(0)):
            shard_batches = map(itemgetter(1), group)
            doc_chunks = []
            for batch in shard_batches:
                doc_chunks.append(batch["doc"].drop_null())
                if len(doc_chunks[-1]) < len(batch):
                    break
            if len(shard := pa.concat_arrays(doc_chunks)):
                yield from search_shard(
                    shard, chain([batch[len(doc_chunks[-1]) :]], shard_batches)
                )

    num_shards = choose_num_partitions(
        spark, sized_docs.selectExpr("sum(size)").first()[0], shard_bytes
    )
    # Shard by row position, since hashing the content would send all duplicates to the same shard.
    sharded_docs = MaterializedTable(
        project(
            sized_docs,
            "*",
            shard=f"pmod(xxhash64(monotonically_increasing_id()), {num_shards})",
        )
    ).rows
    replicated_queries = project(
        query_table.rows.repartition(num_shards),
        "*",
        shard=f"explode(sequence(0L, {num_shards - 1}))",
    )
    shuffled = union_all([sharded_docs, replicated_queries]).repartition(
        num_shards, "shard"
    )
    return shuffled.sortWithinPartitions("shard", shuffled.doc.isNull()).mapInArrow(
        search_with_shuffle, schema
    )


def _chunk_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.StructArray]:
    """Yield consecutive chunks of `column`, ending each once its cumulative `size` reaches `target_bytes`."""
    buffer, remaining_bytes = [], target_bytes
    for batch in batches:
        while len(batch):
            cumulative_sizes = np.cumsum(batch["size"].to_numpy())
            num_rows = min(
                int(np.searchsorted(cumulative_sizes, remaining_bytes)) + 1, len(batch)
            )
            buffer.append(combine_chunks(batch[column])[:num_rows])
            batch = batch[num_rows:]
            remaining_bytes = remaining_bytes - cumulative_sizes[num_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_arrays(buffer)
                buffer, remaining_bytes = [], target_bytes
    if buffer:
        yield pa.concat_arrays(buffer)


def _split_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches at shard boundaries and yield (shard id, batch) pairs."""
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        for start, stop in pairwise(
            [*np.flatnonzero(run_starts(shard_ids)), len(batch)]
        ):
            yield shard_ids[start], batch[start:stop]
