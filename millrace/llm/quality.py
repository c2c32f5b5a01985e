"""A text quality classifier that feeds pooled random-indexing word vectors into a calibrated two-layer network."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from millrace.frames import project, aggregate_by
from millrace.llm.arrays import from_lists
from millrace.llm.network import Network
from millrace.llm.random_indexing import POOLED_WIDTH, WordVectors, as_lists
from millrace.llm.storage import MaterializedTable


class QualityModel:
    """Predicts the probability that a document has label 1, using only its text."""

    def __init__(self, vectors: WordVectors, network: Network):
        self.vectors, self.network = vectors, network

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
    ) -> QualityModel:
        """Train word vectors on all `docs` (doc_id, text) and the network on `labels` (doc_id, label).

        The network trains on at most `max_examples` labelled documents, sampled by id hash. Labels other than 0 and 1
        or with no matching document are ignored, and multiple labels for a document are averaged. If several texts share
        an id, only one is used. Without both classes, every text scores the smoothed positive rate (0.5 with no labels).
        """
        vectors = WordVectors(docs)
        valid_labels = (
            labels.where("label IN (0, 1)")
            .groupBy("doc_id")
            .agg(avg("label").alias("label"))
        )
        matched_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
        sampled_labels = MaterializedTable(
            matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
        ).rows
        labelled_docs = docs.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        features = vectors.pooled(
            labelled_docs, "features array<float>", as_lists
        ).dropDuplicates(["text_hash"])
        examples = aggregate_by(
            labelled_docs, ["doc_id", "label"], text_hash="min(xxhash64(text))"
        ).join(features, "text_hash")
        # Train on an executor so the driver holds neither the sample nor the memory retained after training.
        serialised_networks = (
            examples.withColumn("draw", F.hash("doc_id"))
            .repartition(1)
            .mapInArrow(_fit, "network binary")
        )
        networks = [
            cloudpickle.loads(row.network) for row in serialised_networks.collect()
        ]
        return cls(
            vectors,
            (
                networks[0]
                if networks
                else Network(np.zeros((0, POOLED_WIDTH), np.float32), np.zeros(0))
            ),
        )

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add `score` (0 to 1) and `predicted` (1 if score >= `threshold`), replacing existing columns with these names.

        Every row is scored on its full text, including duplicates. A null text is treated as empty,
        out-of-vocabulary words map to the zero vector, and empty input returns no rows.
        """
        scored_texts = self.vectors.pooled(
            docs, "score double", self.network.probabilities
        )
        # Materialise the scores so that the AQE skew join can split the rows of a heavily duplicated text.
        scores = MaterializedTable(
            aggregate_by(scored_texts, ["text_hash"], score="min(score)")
        ).rows
        joined = project(docs, text_hash="xxhash64(text)", document="struct(*)").join(
            scores, "text_hash"
        )
        scored_docs = joined.select(
            col("document").withField("score", col("score")).alias("document")
        )
        return scored_docs.select("document.*").withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if example_batches := list(batches):
        table = pa.Table.from_batches(example_batches).sort_by(
            [("draw", "ascending"), ("doc_id", "ascending")]
        )
        network = Network(
            from_lists(table["features"])[0].reshape(-1, POOLED_WIDTH),
            table["label"].to_numpy(),
        )
        yield pa.record_batch([[cloudpickle.dumps(network)]], ["network"])
