"""Bloom-style filters that separate out rows with no join match or duplicate key, without shuffling the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from millrace.frames import extend, project, aggregate_by, union_all
from millrace.operators.ordered import is_small
from millrace.workspace import checkpoint

# Maximum number of 64-bit words in a filter, which bounds the broadcast size regardless of key count.
_BITMAP_WORDS = 1 << 18
_WORD = f"pmod(shiftright(_hash, 6), {_BITMAP_WORDS})"
_BIT = "shiftleft(1L, int(_hash & 63))"


class KeyFilter:
    """A single-hash Bloom filter built from `key_hash`, a 64-bit hash expression over the rows.

    There are no false negatives. The false positive rate is about 6% per million keys, so an exact join must follow.
    If `reused` is set, the filter is checkpointed so that it is computed only once.
    """

    def __init__(self, rows: DataFrame, key_hash: str, reused: bool = True):
        bitmap = aggregate_by(
            project(rows, _hash=key_hash),
            [f"{_WORD} AS _word"],
            _bits=f"bit_or({_BIT})",
        )
        self._words = broadcast(checkpoint(bitmap) if reused else bitmap)

    def where(
        self, rows: DataFrame, key_hash: str, condition: str = "_listed"
    ) -> DataFrame:
        """Filter batch or streaming rows by `condition`, in which `_listed` is true if the row's key bit is set."""
        joined = extend(rows, _hash=key_hash).join(
            self._words, expr(f"_word = {_WORD}"), "left"
        )
        return (
            extend(joined, _listed=f"(coalesce(_bits, 0) & {_BIT}) != 0")
            .where(condition)
            .select(rows.columns)
        )


class DuplicateKeyFilter:
    """Separates rows whose `key` may be duplicated in `tables` from rows whose key is known to be unique.

    Duplicates and corrections are rare, so only key hashes are shuffled to find them. The trade-off is that the tables
    are scanned several times and must be materialized. If there are no tables or all are small, every row is treated
    as a duplicate candidate.
    """

    def __init__(self, key: Sequence[str], *tables: DataFrame):
        self._filter = None
        if not all(map(is_small, tables)):
            dtypes = dict(tables[0].dtypes)
            self._hash = f"xxhash64({', '.join(f'try_cast({name} AS {dtypes[name]})' for name in key)})"
            hashes = union_all(project(table, key_hash=self._hash) for table in tables)
            self._filter = KeyFilter(
                aggregate_by(hashes, ["key_hash"], rows="count(*)").where("rows > 1"),
                "key_hash",
            )

    def contested(self, rows: DataFrame) -> DataFrame:
        """Return all rows with a duplicate key, plus some false positives. The rows must come from `tables`."""
        return self._filter.where(rows, self._hash) if self._filter else rows

    def unopposed(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is known to be unique (the complement of `contested`)."""
        return (
            self._filter.where(rows, self._hash, "NOT _listed")
            if self._filter
            else rows.limit(0)
        )

    def decide(
        self, rows: DataFrame, resolve: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `resolve` to the duplicate candidates and union the result with the unique rows."""
        return (
            union_all([self.unopposed(rows), resolve(self.contested(rows))])
            if self._filter
            else resolve(rows)
        )
