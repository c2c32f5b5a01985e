"""Register partitioned Parquet folders as external tables with stable names in the Spark catalog, for SQL tools."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import SparkSession

from millrace.functions.literals import literal
from millrace.workspace import Folder

# Table property that marks a table as registered by this module and stores the root folder of its partitions.
_FOLDER_PROPERTY = "millrace.folder"


class ExternalTable:
    """An external table whose `name` may be database-qualified. Partitions are given as paths, like `a=1/b=2`.

    Only catalog metadata is modified. Dropping a partition of a managed table would delete its files, so an existing
    table is rejected unless it is an external table registered by this class.
    """

    def __init__(
        self, spark: SparkSession, name: str, schema: str, partition_by: Sequence[str]
    ):
        self._spark = spark
        self._name = ".".join(
            f"`{part.replace('`', '``')}`" for part in name.split(".")
        )
        self._layout = (
            f"({schema}) USING parquet PARTITIONED BY ({', '.join(partition_by)})"
        )
        self.path: str | None = None
        if spark.catalog.tableExists(self._name):
            self.path = dict(
                spark.sql(f"SHOW TBLPROPERTIES {self._name}").collect()
            ).get(_FOLDER_PROPERTY)
            if (
                not self.path
                or spark.catalog.getTable(self._name).tableType != "EXTERNAL"
            ):
                raise ValueError(f"The name {name!r} belongs to another table.")

    def show(self, folder: Folder, partitions: Collection[str]) -> None:
        """Sync the catalog to exactly these partitions of `folder`. Safe to retry after an interruption."""
        location_clause = f"LOCATION {literal(folder.path)}"
        properties_clause = (
            f"TBLPROPERTIES ({literal(_FOLDER_PROPERTY)} = {literal(folder.path)})"
        )
        if self.path is None:
            self._spark.sql(
                f"CREATE TABLE {self._name} {self._layout} {location_clause} {properties_clause}"
            )
            self.path = folder.path
        existing_partitions = {
            partition
            for (partition,) in self._spark.sql(
                f"SHOW PARTITIONS {self._name}"
            ).collect()
        }
        self.drop(existing_partitions.difference(partitions))
        if self.path != folder.path:
            # Relocate partitions one at a time so that readers never miss one while the table location changes.
            for partition in existing_partitions.intersection(partitions):
                self._alter(
                    f"{_partition_clause(partition)} SET LOCATION {literal((folder / partition).path)}"
                )
            self._alter(f"SET {location_clause}")
            self._alter(f"SET {properties_clause}")
            self.path = folder.path
        if new_partitions := set(partitions) - existing_partitions:
            self._alter(
                f"ADD IF NOT EXISTS {' '.join(map(_partition_clause, new_partitions))}"
            )
        self._spark.catalog.refreshTable(self._name)

    def drop(self, partitions: Collection[str]) -> None:
        """Drop partitions from the catalog so that new queries do not read their files."""
        if partitions:
            self._alter(
                f"DROP IF EXISTS {', '.join(map(_partition_clause, partitions))}"
            )

    def _alter(self, clause: str) -> None:
        self._spark.sql(f"ALTER TABLE {self._name} {clause}")


def _partition_clause(partition: str) -> str:
    column_values = (segment.split("=") for segment in partition.split("/"))
    return f"PARTITION ({', '.join(f'{column} = {literal(value)}' for column, value in column_values)})"
