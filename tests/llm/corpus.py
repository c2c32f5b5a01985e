"""Small test corpora. All text is synthetic."""

import os
import random

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df, rows

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "doc_key",
    "document",
    "spans",
    "score",
    "fingerprint",
    "lines",
    "block",
    "node",
    "at",
    "start",
    "a.b c",
)

EDGE_CASE_DOCS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "One"),
    (904, "ÄÖ straße İ 日本語 🔧🔧 e\u0301 \u00a0 \x00 \u2581"),
    (905, "a row that comes twice, word for word"),
    (905, "a row that comes twice, word for word"),
    (906, "one id with a first text"),
    (906, "one id, and here is its second text"),
    (None, "a text without any id"),
    (None, None),
    (-(2**63), "the smallest id"),
]


def data_dir(scale: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def query_duckdb(query: str, scale: str = "sf0.01") -> list[dict]:
    """Run a DuckDB query against the corpus tables and return the rows."""
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir(scale)}/{name}.parquet").create_view(name)
        return rows(conn.sql(query).to_arrow_table())


def documents(spark: SparkSession, pairs: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) pairs, with each conflicting column set to "extra"."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, "extra")
    schema = "doc_id bigint, text string, " + ", ".join(
        f"`{name}` string" for name in CONFLICTING_COLUMNS
    )
    return make_df(
        spark,
        schema,
        [{"doc_id": doc_id, "text": text, **extra_columns} for doc_id, text in pairs],
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "an er in on th re st ou ea ti"
) -> str:
    """Generate random text from words of one to three syllables."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, using a null-safe sort."""
    return sort_records(map(tuple, df.select(*columns).collect()))


def sort_records(records) -> list:
    return sorted(records, key=repr)
