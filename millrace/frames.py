"""Helpers for applying SQL expressions to DataFrames. Keyword argument names become column aliases."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONFIG_ROWS_SETTING = "spark.millrace.maxConfigRows"
DEFAULT_MAX_CONFIG_ROWS = 200_000


def project(rows: DataFrame, /, *exprs: str, **named_exprs: str) -> DataFrame:
    """Select `exprs` unchanged, followed by `named_exprs` aliased to their keywords."""
    return rows.selectExpr(*exprs, *_alias_expressions(named_exprs))


def extend(rows: DataFrame, /, **named_exprs: str) -> DataFrame:
    """Append columns, replacing any existing columns with the same names."""
    return project(
        rows,
        *(f"`{name}`" for name in rows.columns if name not in named_exprs),
        **named_exprs,
    )


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggregations: str
) -> DataFrame:
    """Group by the key expressions and evaluate aggregate expressions."""
    return rows.groupBy(*map(expr, keys)).agg(
        *map(expr, _alias_expressions(aggregations))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a file scan with too few partitions for the available cores. Use before expensive per-row work."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if 2 * rows.rdd.getNumPartitions() <= parallelism
        else rows
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and does not trigger a Spark job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_max_config_rows(spark: SparkSession) -> int:
    """Return the maximum number of configuration rows that may be held in memory and broadcast."""
    return int(spark.conf.get(MAX_CONFIG_ROWS_SETTING, str(DEFAULT_MAX_CONFIG_ROWS)))


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from local tuples, such as settings. A row limit ensures that it is safe to broadcast."""
    records = list(records)
    if len(records) > get_max_config_rows(spark):
        raise ValueError(
            f"{len(records)} rows are too many for a local table; raise {MAX_CONFIG_ROWS_SETTING}."
        )
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    columns = {
        name: [record[index] for record in records]
        for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns, to_arrow_schema(schema)), schema)


def _alias_expressions(named_exprs: Mapping[str, str]) -> list[str]:
    return [f"{sql} AS `{name}`" for name, sql in named_exprs.items()]
