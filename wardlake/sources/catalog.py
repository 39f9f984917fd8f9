"""Register Parquet directories as external tables, and queries as views, in the Spark catalog."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.catalog import Table as Description
from pyspark.sql.types import StructType


def sql_string_literal(text: str) -> str:
    """Quote and escape `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", r"\'") + "'"


@dataclass(frozen=True)
class CatalogEntry:
    """An external table or view whose comment identifies the data it was last registered for."""

    spark: SparkSession
    name: str

    def describe(self) -> Description | None:
        """Return the entry's catalog metadata, or None if it does not exist."""
        catalog = self.spark.catalog
        return catalog.getTable(self.name) if catalog.tableExists(self.name) else None

    def point_to_folder(
        self, location: str, schema: StructType, partition_col: str | None, comment: str
    ) -> None:
        """Register this entry as an external table at `location`.

        An unpartitioned table with an unchanged schema is altered in place, so it stays available.
        """
        existing = self.describe()
        nullable_schema = schema.toNullable()
        if (
            existing
            and existing.tableType != "VIEW"
            and not partition_col
            and self._is_flat(nullable_schema)
        ):
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {sql_string_literal(location)}"
            )
            self._set_comment("TABLE", comment)
            return
        self._drop(existing)
        create_sql = (
            f"CREATE TABLE {self.name} ({nullable_schema.toDDL()}) USING parquet"
            f" OPTIONS (partitionOverwriteMode 'dynamic') LOCATION {sql_string_literal(location)}"
        )
        if partition_col:
            pending_comment = sql_string_literal(f"Unfinished: {comment}")
            self.spark.sql(
                f"{create_sql} PARTITIONED BY ({partition_col}) COMMENT {pending_comment}"
            )
            self.spark.catalog.recoverPartitions(self.name)
            self._set_comment("TABLE", comment)
        else:
            self.spark.sql(f"{create_sql} COMMENT {sql_string_literal(comment)}")

    def point_to_query(self, query: str, comment: str) -> None:
        """Register this entry as a view. An existing view is altered in place to stay available."""
        existing = self.describe()
        if existing and existing.tableType == "VIEW":
            self.spark.sql(f"ALTER VIEW {self.name} AS {query}")
            self._set_comment("VIEW", comment)
        else:
            self._drop(existing)
            self.spark.sql(
                f"CREATE VIEW {self.name} COMMENT {sql_string_literal(comment)} AS {query}"
            )

    def drop(self) -> None:
        """Drop the catalog entry without deleting any data files."""
        self._drop(self.describe())

    def _drop(self, existing: Description | None) -> None:
        if existing:
            self.spark.sql(
                f"DROP {'VIEW' if existing.tableType == 'VIEW' else 'TABLE'} {self.name}"
            )

    def _set_comment(self, object_type: str, comment: str) -> None:
        properties = f"TBLPROPERTIES ('comment' = {sql_string_literal(comment)})"
        self.spark.sql(f"ALTER {object_type} {self.name} SET {properties}")

    def _is_flat(self, schema: StructType) -> bool:
        """Return whether the table is unpartitioned and has exactly the columns in `schema`."""
        describe_rows = self.spark.sql(f"DESCRIBE TABLE {self.name}").collect()
        expected = [(column.name, column.dataType.simpleString()) for column in schema]
        return [(row.col_name, row.data_type) for row in describe_rows] == expected
