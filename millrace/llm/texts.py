"""Vectorised processing of a task's texts in slices of bounded size."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from millrace.llm.arrays import (
    lengths_to_offsets,
    iter_row_slices,
    from_strings,
    to_strings,
)

SLICE_BYTES = 4 << 20

# Identifies a document even if IDs repeat or are null. Rows with the same key are duplicates of one document.
DOC_KEY = "named_struct('doc_id', doc_id, 'text_hash', xxhash64(text))"


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


def ascii_lower(text_expr: str) -> str:
    """Return a SQL expression that lowercases A-Z and leaves all other characters unchanged."""
    return f"translate({text_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


class Words:
    """Texts tokenized into words, defined as maximal runs of bytes in a byte class. A null text has no words.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` begins at byte `text_bounds[t]` and at word `bounds[t]`.
    """

    def __init__(
        self, texts: pa.Array, word_bytes: bytes = NON_SPACE, *, lower: bool = False
    ):
        self.data, self.text_bounds = from_strings(
            pc.ascii_lower(texts) if lower else texts
        )
        self._inside = np.frombuffer(self.data.tobytes().translate(word_bytes), bool)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    def strings(self) -> pa.Array:
        """Return all words in order."""
        return to_strings(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        encoded = self.strings().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across tasks."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over row slices of about `slice_bytes` each, without splitting any text."""
    return iter_row_slices(
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy()), slice_bytes
    )


def with_computed_columns(
    docs_df: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    *extra_columns: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of `schema`, replacing any of the same name, without a shuffle.

    `func` receives a slice of `text` and of `extra_columns` as Arrow arrays, and returns one array per new column.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_schema)

    def compute(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for row_slice in text_slices(columns[0], slice_bytes):
            outputs = func(*(column[row_slice] for column in columns))
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(outputs, arrow_type, strict=True)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so the optimizer does not inline it into every filter and column that uses it.
    udf_column = arrow_udf(compute, result_schema).asNondeterministic()(
        col("text").cast("string"), *extra_columns
    )
    struct_name = result_schema.names[0]
    return docs_df.withColumn(struct_name, udf_column).withColumns(
        {name: col(struct_name)[name] for name in result_schema.names}
    )


def join_on_doc_key(docs_df: DataFrame, results_df: DataFrame, name: str) -> DataFrame:
    """Left join column `name` onto the documents. `results_df` must have at most one row per `doc_key`."""
    lookup_df = results_df.select("doc_key", name).hint("shuffle_hash")
    keyed_df = docs_df.select(
        expr(DOC_KEY).alias("doc_key"), struct("*").dropFields(name).alias("document")
    )
    return keyed_df.join(lookup_df, "doc_key", "left").select("document.*", name)
