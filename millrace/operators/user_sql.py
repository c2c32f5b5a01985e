"""Run user-supplied SQL against named tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.execution import summarize_error
from millrace.frames import create_small_dataframe, project
from millrace.functions.literals import literal
from millrace.functions.times import to_iso
from millrace.operators.ordered import with_row_number
from millrace.workspace import Folder, checkpoint

# Exceptions raised by an invalid or rejected statement, during parsing, analysis or execution.
QUERY_ERRORS = (PySparkException, Py4JJavaError, ValueError)

_RESULT_SCHEMA = "row_no bigint, row_kind string, cells array<string>"
_COMMENTS_PATTERN = r"(?:\s|--[^\r\n\\]*+[\r\n]|/\*(?:(?!/\*|\*/).)*+\*/)*+"
_METADATA_STATEMENT_PATTERN = re.compile(
    rf"(?is){_COMMENTS_PATTERN}(?:DESC|DESCRIBE|EXPLAIN|SHOW)\b"
)

_SANDBOX_SETTINGS = {
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
    "spark.sql.sources.default": "parquet",
}
# Built-in functions that can call arbitrary Java methods.
_REFLECTION_FUNCTIONS = ("reflect", "try_reflect", "java_method")
# Parsed plan nodes that build an identifier or statement dynamically, reference a table or database, or contain a
# nested plan. The latter two groups map each node name to the accessor for its identifier or plan.
_DYNAMIC_SQL_PATTERN = re.compile("WithUnresolvedIdentifier|ExecuteImmediate|Procedure")
_IDENTIFIER_ACCESSORS = {
    "UnresolvedRelation": "multipartIdentifier",
    "UnresolvedTable": "multipartIdentifier",
    "UnresolvedView": "multipartIdentifier",
    "UnresolvedTableOrView": "multipartIdentifier",
    "UnresolvedNamespace": "multipartIdentifier",
    "UnresolvedIdentifier": "nameParts",
}
_NESTED_PLAN_ACCESSORS = {
    "ExplainCommand": "logicalPlan",
    "DescribeQueryCommand": "plan",
    "InsertIntoStatement": "table",
}


class SqlConsole:
    """Runs statements in an isolated session that exposes only the given tables, under their keyword names.

    Queries, DESCRIBE, EXPLAIN and SHOW are accepted. Statements that modify state, reference a file or a catalog
    table, or call Java methods are rejected.
    """

    def __init__(self, spark: SparkSession, /, **tables: DataFrame):
        self._spark = spark
        self._session = spark.newSession()
        self._own_names = {name.lower() for name in tables}
        self._has_database = False
        for setting, value in (
            spark.conf.getAll.items() - self._session.conf.getAll.items()
        ):
            if spark.conf.isModifiable(setting):
                self._session.conf.set(setting, value)
        for setting, value in _SANDBOX_SETTINGS.items():
            self._session.conf.set(setting, value)
        self._state = self._session._jsparkSession.sessionState()
        for name in _REFLECTION_FUNCTIONS:
            self._state.functionRegistry().dropFunction(
                self._state.sqlParser().parseFunctionIdentifier(name)
            )
        global_temp_database = spark.conf.get("spark.sql.globalTempDatabase")
        for name, df in tables.items():
            staging_view = f"millrace_{uuid.uuid4().hex}"
            df.createGlobalTempView(staging_view)
            self._session.table(
                f"{global_temp_database}.{staging_view}"
            ).createOrReplaceTempView(_quote_identifier(name))
            spark.catalog.dropGlobalTempView(staging_view)

    def query(self, statement: str) -> DataFrame:
        """Return the result of a statement with its original column types. Raises if the statement is invalid."""
        self._check(self._state.sqlParser().parsePlan(statement))
        if not _METADATA_STATEMENT_PATTERN.match(statement):
            # DESCRIBE QUERY only accepts queries, so a command fails to parse here instead of running.
            self._session.sql(f"DESCRIBE QUERY {statement}")
        return self._session.sql(statement)

    @contextmanager
    def own_database(self, folder: Folder) -> Iterator[None]:
        """Create a temporary database in a new folder. On exit, drop both along with any remaining contents."""
        if folder.has(""):
            raise FileExistsError(f"{folder.path} is not a new folder.")
        name = f"millrace_{uuid.uuid4().hex}"
        self._session.sql(f"CREATE DATABASE {name} LOCATION {literal(folder.path)}")
        self._session.catalog.setCurrentDatabase(name)
        self._has_database = True
        try:
            yield
        finally:
            self._session.sql(f"DROP DATABASE {name} CASCADE")

    def own_schemas(self) -> dict[str, StructType]:
        """Return the schema of each table in the console's temporary database."""
        names = [
            row.tableName
            for row in self._session.sql("SHOW TABLES").collect()
            if not row.isTemporary
        ]
        return {
            name: self._session.table(_quote_identifier(name)).schema for name in names
        }

    def change(self, statement: str, statement_type: str) -> None:
        """Run a `CreateTable` or an `InsertIntoStatement` (Spark's plan node names) in the temporary database."""
        plan = self._state.sqlParser().parsePlan(statement)
        if plan.nodeName() != statement_type or not self._has_database:
            raise ValueError(
                f"Only a plain {statement_type} is accepted here, not {plan.nodeName()}."
            )
        self._check(plan)
        if statement_type == "CreateTable":
            spec = plan.tableSpec()
            has_custom_storage = (
                spec.location().isDefined()
                or spec.optionExpression().options().nonEmpty()
            )
            provider = (
                spec.provider().get() if spec.provider().isDefined() else "parquet"
            )
            if (
                has_custom_storage
                or spec.serde().isDefined()
                or provider.lower() != "parquet"
            ):
                raise ValueError(
                    "A table is kept as Parquet in its owner's folder, and takes no location or options."
                )
        self._session.sql(statement)

    def execute(self, statement: str) -> DataFrame:
        """Return a `header` row of column names followed by `data` rows of string `cells`, or a single `error` row.

        `row_no` numbers the rows from 0 in result order. The statement is evaluated eagerly, so that runtime errors
        are also reported as an `error` row.
        """
        try:
            result = self.query(statement)
            cells = [
                _cast_to_string(f"c{index}", data_type)
                for index, (_, data_type) in enumerate(result.dtypes)
            ]
            renamed = result.toDF(*(f"c{index}" for index in range(len(cells))))
            with_row_id = project(
                renamed,
                cells=f"array({', '.join(cells)})",
                place="monotonically_increasing_id()",
            )
            data = checkpoint(with_row_id)
        except QUERY_ERRORS as error:
            return create_small_dataframe(
                self._spark, [(0, "error", [summarize_error(error)])], _RESULT_SCHEMA
            )
        header = create_small_dataframe(
            self._spark, [(0, "header", result.columns)], _RESULT_SCHEMA
        )
        return header.union(
            with_row_number(data, ["place"]).selectExpr("number + 1", "'data'", "cells")
        )

    def _check(self, plan: Any) -> None:
        """Validate that a parsed plan references only the console's tables and its own subqueries."""
        node_name = plan.nodeName()
        if _DYNAMIC_SQL_PATTERN.search(node_name):
            raise ValueError("Names and statements must be spelled out.")
        if node_name in _IDENTIFIER_ACCESSORS and (
            parts := _items(getattr(plan, _IDENTIFIER_ACCESSORS[node_name])())
        ):
            is_console_table = self._has_database or parts[0].lower() in self._own_names
            in_catalog = not is_console_table and self._session.catalog.tableExists(
                _quote_identifier(parts[0])
            )
            if len(parts) > 1 or node_name == "UnresolvedNamespace" or in_catalog:
                raise ValueError(
                    f"{'.'.join(parts)} is none of the tables that this statement may use."
                )
        nested_plans = (
            [getattr(plan, _NESTED_PLAN_ACCESSORS[node_name])()]
            if node_name in _NESTED_PLAN_ACCESSORS
            else []
        )
        for child in (
            *_items(plan.children()),
            *_items(plan.innerChildren()),
            *nested_plans,
        ):
            self._check(child)


def _cast_to_string(column: str, data_type: str) -> str:
    return to_iso(column) if data_type == "timestamp" else f"string({column})"


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _items(scala_seq: Any) -> list:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]
