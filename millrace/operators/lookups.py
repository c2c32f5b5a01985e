"""Join events to lookup tables that are usually small but grow with the plant, such as one row per series or topic."""

from __future__ import annotations

import copy
import re
from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from millrace.operators.key_filters import KeyFilter
from millrace.operators.ordered import Groups
from millrace.workspace import checkpoint_and_measure

_BYTES_PER_FIELD = 16
# Up to this size, shuffling a table is faster than building a key filter for it.
_TINY_TABLE_BYTES = 1 << 20


class Lookup:
    """A checkpointed lookup table whose join strategy is chosen from its measured size rather than an estimate.

    A `bounded` table, whose size is limited by the check in `create_small_dataframe`, is not checkpointed or measured.
    """

    def __init__(self, table: DataFrame, bounded: bool = False):
        self.table = table
        self.is_small = True
        self._size = 0
        if not bounded:
            varlen_columns = [
                name
                for name, dtype in table.dtypes
                if dtype in ("string", "binary") or dtype.endswith(">")
            ]
            size_exprs = [
                f"coalesce(octet_length(string({name})), 0L)" for name in varlen_columns
            ]
            row_size = " + ".join(
                [*size_exprs, str(_BYTES_PER_FIELD * len(table.columns))]
            )
            self.table, stats = checkpoint_and_measure(
                table, size=f"coalesce(sum({row_size}), 0)"
            )
            self._size = stats["size"]
            self.is_small = self._size <= _get_broadcast_threshold(table.sparkSession)
        self._groups = cache(partial(Groups, self.table))

    def join_to(
        self,
        df: DataFrame,
        keys: Sequence[str],
        salt_by: str | None,
        how: str = "inner",
    ) -> DataFrame:
        """Join `df` to the table, broadcasting the table if it is small and otherwise salting skewed keys on both sides.

        `salt_by` names a column that varies within a join key, or is None if `df` has no skewed keys.
        """
        keys = list(keys)
        table = self.table
        salt_columns = []
        if self.is_small:
            return df.join(broadcast(table), keys, how)
        if salt_by:
            df, table = Groups(df, keys).salted(df, table, salt_by, "_row_salt")
            salt_columns.append("_row_salt")
        if how == "inner":
            table, df = self._groups(tuple(keys)).salted(
                table, df, ", ".join(self.table.columns), "_table_salt"
            )
            salt_columns.append("_table_salt")
        return df.join(table, keys + salt_columns, how).drop(*salt_columns)

    def narrowed_to(self, df: DataFrame, keys: Sequence[str]) -> Lookup:
        """Return a lookup prefiltered to roughly the keys in `df`, to reduce the shuffle in repeated selective joins.

        The join keys must have the same types on both sides.
        """
        if self.is_small or self._size <= _TINY_TABLE_BYTES:
            return self
        filtered = copy.copy(self)
        key_hash = f"xxhash64({', '.join(keys)})"
        filtered.table = KeyFilter(df, key_hash, reused=False).where(
            self.table, key_hash
        )
        return filtered

    def narrow(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Drop unmatched rows early with a broadcast semi join. Skipped for large tables to avoid a shuffle."""
        return (
            df.join(broadcast(self.table), list(keys), "left_semi")
            if self.is_small
            else df
        )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)
