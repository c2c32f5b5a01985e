"""Corpus pipeline: quality filtering, line deduplication, near-duplicate removal, decontamination and tokenization.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the `labels` and `benchmark` tables, and processes the
full output of the previous stage. All stages but the last preserve the input columns, passing extra columns through
unchanged regardless of their names. Empty input produces empty output, and texts are processed in full without
truncation. A stage that shortens a text also updates `n_chars`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from millrace.llm import pieces
from millrace.llm.decontamination import find_contamination
from millrace.llm.line_dedup import deduplicate_lines
from millrace.llm.queries import fit_quality_model, read
from millrace.llm.simhash import drop_near_duplicates
from millrace.llm.storage import MaterializedTable


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as an empty string."""
    scored_df = fit_quality_model(docs, read(spark, sf_dir, "labels")).score(
        _wrap_rows(docs)
    )
    return scored_df.where("predicted = 1").select("document.*")


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence.

    Documents reduced to whitespace or to under 20% of their length are dropped. Such a remainder is just the edited
    part of a near-duplicate, which later stages could no longer match to its source.
    """
    deduplicated_df = deduplicate_lines(_wrap_rows(docs))
    keep_condition = r"removed_lines = 0 OR text RLIKE r'\S' AND 5L * length(text) >= length(document.text)"
    return _unwrap_rows(deduplicated_df.where(keep_condition), col("text"))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, that of the smallest id, of every SimHash group. All texts without words are one group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and strip benchmark passages from those below the contamination threshold."""
    contamination_df = find_contamination(
        _wrap_rows(docs), read(spark, sf_dir, "benchmark")
    )
    return _unwrap_rows(contamination_df.where("NOT contaminated"), col("clean_text"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning doc_id, n_tokens, token_ids and round_trips. Null or empty text has no tokens."""
    return pieces.encode(docs, pieces.Vocabulary.load()).select(
        "doc_id", "n_tokens", "token_ids", "round_trips"
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_text),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, keeping each output as Parquet until the next one is written."""
    docs = read(spark, sf_dir, "documents")
    previous_table = None
    for _, stage in STAGES:
        current_table = MaterializedTable(stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.release()
        docs = current_table.rows
        previous_table = current_table
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the id, the text and the full row as a struct, so that operators cannot overwrite the input columns."""
    return docs.select("doc_id", "text", struct("*").alias("document"))


def _unwrap_rows(wrapped_df: DataFrame, text: Column) -> DataFrame:
    document = col("document").withField("text", text)
    if "n_chars" in wrapped_df.schema["document"].dataType.names:
        unchanged = text.eqNullSafe(col("document.text"))
        document = document.withField(
            "n_chars", when(unchanged, col("document.n_chars")).otherwise(length(text))
        )
    return wrapped_df.select(document.alias("document")).select("document.*")
