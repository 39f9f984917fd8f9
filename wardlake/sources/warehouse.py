"""A warehouse of Parquet tables under a single root, with one catalog database per layer."""

import atexit
import logging
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlake import storage
from wardlake.functions.columns import quoted
from wardlake.scratch import ScratchFolder
from wardlake.sources.catalog import CatalogEntry, sql_string_literal
from wardlake.sources.changes import (
    BOOKKEEPING,
    CHANGE_TYPE,
    MERGE_NO,
    build_current_rows_query,
)

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold", "quarantine")
# The partition column of the large tables; see `functions.dates.year_month`.
MONTH_COLUMN = "year_month"


class TableVersion(NamedTuple):
    """A table's number of overwrites (`edition`) and of merges since the last overwrite."""

    edition: int
    merges: int = 0


@dataclass(frozen=True)
class Table:
    """An external Parquet table. Write methods return the row count observed during the write.

    Parquet has no transactions, so data is staged in an inactive directory and committed with an
    empty marker file. Editions (full overwrites) alternate between two directories. Each merge adds
    a directory of changes, and the table is exposed as a merge-on-read view until it is compacted.
    """

    spark: SparkSession
    name: str
    path: str
    partition: str | None = None

    def version(self) -> TableVersion:
        """Return the latest committed version according to the marker files."""
        markers = storage.names(self.spark, f"{self.path}/*/.edition-*")
        edition = max(
            (int(name.removeprefix(".edition-")) for name in markers), default=0
        )
        return TableVersion(
            edition, len(self._merge_markers(edition)) if edition else 0
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version, refreshing a stale catalog entry."""
        version = self.version()
        is_current = self._comment() == self._label(version)
        return version.edition > 0 and (is_current or self._rediscover(version))

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        if not self.exists():
            raise LookupError(f"Table {self.name} has not been written to {self.path}")
        return self.spark.table(self.name)

    def read_partitions(self, partitions: Collection) -> DataFrame:
        """Read the given partitions. Partition pruning avoids listing files in the others."""
        return self.read().filter(F.col(self.partition).isin(list(partitions)))

    def read_changes(self, since: TableVersion) -> DataFrame:
        """Read changes merged after a version of the current edition, including `BOOKKEEPING`."""
        in_range = F.col(MERGE_NO).between(since.merges + 1, self.version().merges)
        return self.spark.table(self._entry("__changes").name).filter(in_range)

    def overwrite(
        self,
        df: DataFrame,
        audit: Callable[[DataFrame], object] | None = None,
        tidy: bool = True,
    ) -> int:
        """Replace the table's data and schema.

        `audit` is called on the staged data before it is published. If it raises or the write
        fails, the table is unchanged. Set `tidy=False` to skip rebalancing into fewer files.
        """
        # Sync the catalog so it does not point to the directory that is about to be overwritten.
        self.exists()
        version = TableVersion(self.version().edition + 1)
        edition_dir = self._folder(version.edition)

        def save(writer: DataFrameWriter) -> None:
            static_writer = writer.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            static_writer.parquet(edition_dir, partitionBy=self.partition)

        row_count, _ = self._write(self._balanced(df) if tidy else df, save)
        if audit:
            audit(self.spark.read.schema(df.schema).parquet(edition_dir))
        storage.touch(self.spark, f"{edition_dir}/.edition-{version.edition}")
        self._register_edition(self._entry(), version, df.schema)
        if version.edition > 1:
            self._entry("__base").drop()
            self._entry("__changes").drop()
        return row_count

    def amend(self, changes: DataFrame, keys: Sequence[str]) -> int:
        """Write change records that upsert or delete rows by `keys`, depending on `CHANGE_TYPE`."""
        if not self.exists():
            return self.overwrite(
                changes.filter(F.col(CHANGE_TYPE) != "deleted").drop(*BOOKKEEPING)
            )
        (edition, merges), existing_df = self.version(), self.spark.table(self.name)
        version = TableVersion(edition, merges + 1)
        aligned_df = _align_to_stored_schema(existing_df, changes)
        merge_dir = f"{self._folder(edition)}/_changes/{MERGE_NO}={version.merges}"
        row_count, _ = self._write(
            aligned_df, lambda writer: writer.parquet(merge_dir, mode="overwrite")
        )
        if row_count:
            marker = f".merge-{version.merges}-{','.join(keys)}"
            storage.touch(self.spark, f"{self._folder(edition)}/{marker}")
            if not merges:
                self._register_edition(
                    self._entry("__base"), version, existing_df.schema
                )
            self._register_changes(version, aligned_df.schema, keys)
        return row_count

    def compact(self) -> int:
        """Rewrite the current rows into fewer files, discarding superseded row versions."""
        current_df = self.read()
        return Table(
            self.spark, self.name, self.path, self._partition_column()
        ).overwrite(current_df)

    def append(self, df: DataFrame) -> int:
        """Append rows with schema evolution, matching columns by name.

        New columns are added to the table and read as null for existing rows, whose files are
        not rewritten. Columns missing from `df` are null in the new rows.
        """
        if not self.exists():
            return self.overwrite(df)
        existing_df = self.spark.table(self.name)
        aligned_df = _align_to_stored_schema(existing_df, df)
        if new_columns := aligned_df.schema.toNullable()[len(existing_df.columns) :]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({new_columns.toDDL()})"
            )
        row_count, _ = self._insert(aligned_df, overwrite=False)
        return row_count

    def replace_partitions(self, df: DataFrame, partitions: Collection) -> int:
        """Overwrite the given partitions with `df`, leaving all others unchanged."""
        if not self.exists():
            return self.overwrite(df)
        if not partitions:
            return 0
        row_count, written_partitions = self._insert(df, overwrite=True)
        # Dynamic overwrite skips partitions with no incoming rows, so truncate those explicitly.
        for partition_value in set(partitions) - written_partitions:
            self._empty_partition(partition_value)
        return row_count

    def mark(self, tag: str) -> None:
        """Tag the current edition. Overwriting the table clears the tag."""
        storage.touch(self.spark, self._marker(tag))

    def is_marked(self, tag: str) -> bool:
        """Return whether the current edition is tagged with `tag`."""
        return storage.exists(self.spark, self._marker(tag)) and self.exists()

    def _marker(self, tag: str) -> str:
        edition_dir = self._folder(self.version().edition)
        return f"{edition_dir}/.mark-{uuid.uuid5(uuid.NAMESPACE_OID, tag).hex}"

    def _merge_markers(self, edition: int) -> list[str]:
        return storage.names(self.spark, f"{self._folder(edition)}/.merge-*")

    def _folder(self, edition: int) -> str:
        return f"{self.path}/{'odd' if edition % 2 else 'even'}"

    def _partition_column(self) -> str | None:
        partition_dirs = storage.names(
            self.spark, f"{self._folder(self.version().edition)}/*=*"
        )
        return partition_dirs[0].split("=")[0] if partition_dirs else self.partition

    def _insert(self, df: DataFrame, overwrite: bool) -> tuple[int, set]:
        aligned_df = self._balanced(
            df.select(*map(quoted, self.spark.table(self.name).columns))
        )
        write_stats = self._write(
            aligned_df, lambda writer: writer.insertInto(self.name, overwrite)
        )
        if df.sparkSession is not self.spark:
            # A micro-batch runs in a separate session with its own file listing cache.
            self.spark.catalog.refreshTable(self.name)
        return write_stats

    def _empty_partition(self, value: object) -> None:
        target = f"{self.name} PARTITION ({self.partition} = {sql_string_literal(str(value))})"
        nulls = ", ".join(
            "NULL" for name in self.read().columns if name != self.partition
        )
        self.spark.sql(f"INSERT OVERWRITE {target} SELECT {nulls} WHERE false")

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance so small partitions get one file each and large ones are split across tasks."""
        return df.hint("rebalance", self.partition) if self.partition else df

    def _write(
        self, df: DataFrame, save: Callable[[DataFrameWriter], None]
    ) -> tuple[int, set]:
        """Run `save` and return the row count and the partition values written."""
        metric_exprs = [F.count("*").alias("rows")]
        if self.partition:
            metric_exprs.append(F.collect_set(self.partition).alias("partitions"))
        observation = Observation()
        save(df.observe(observation, *metric_exprs).write)
        metrics = observation.get
        log.info("Wrote %d rows for %s", metrics["rows"], self.name)
        return metrics["rows"], set(metrics.get("partitions", ()))

    def _entry(self, suffix: str = "") -> CatalogEntry:
        return CatalogEntry(self.spark, self.name + suffix)

    def _label(self, version: TableVersion) -> str:
        return f"Edition {version.edition} with {version.merges} merges of {self.path}"

    def _comment(self) -> str | None:
        """Return the `_label` in the catalog. Raise if the name is registered for another path."""
        existing = self._entry().describe()
        if existing and not (existing.description or "").endswith(
            f" merges of {self.path}"
        ):
            raise ValueError(
                f"{self.name} is not stored in {self.path}; choose other databases"
            )
        return existing and existing.description

    def _register_edition(
        self, entry: CatalogEntry, version: TableVersion, schema: StructType
    ) -> None:
        partition = self.partition or self._partition_column()
        edition_dir = self._folder(version.edition)
        label = self._label(version)
        entry.point_to_folder(edition_dir, schema, partition, label)

    def _register_changes(
        self, version: TableVersion, schema: StructType, keys: Sequence[str]
    ) -> None:
        base = self._entry("__base")
        changes = self._entry("__changes")
        label = self._label(version)
        changes_schema = StructType(list(schema)).add(MERGE_NO, "integer")
        changes_dir = f"{self._folder(version.edition)}/_changes"
        changes.point_to_folder(changes_dir, changes_schema, MERGE_NO, label)
        committed_changes = (
            f"(SELECT * FROM {changes.name} WHERE {MERGE_NO} <= {version.merges})"
        )
        base_schema = self.spark.table(base.name).schema
        query = build_current_rows_query(
            base.name, base_schema, committed_changes, changes_schema, keys
        )
        self._entry().point_to_query(query, label)

    def _stored_schema(self, path: str) -> StructType | None:
        try:
            return self.spark.read.parquet(path, mergeSchema=True).schema
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return None
            raise

    def _rediscover(self, version: TableVersion) -> bool:
        """Rebuild missing or stale catalog entries from the committed files."""
        edition_dir = self._folder(version.edition)
        schema = self._stored_schema(edition_dir)
        if version.merges:
            latest_changes = self.spark.read.parquet(
                f"{edition_dir}/_changes/{MERGE_NO}={version.merges}"
            )
            schema = schema or latest_changes.drop(*BOOKKEEPING).schema
            keys = self._merge_markers(version.edition)[0].split("-", 2)[2].split(",")
            self._register_edition(self._entry("__base"), version, schema)
            self._register_changes(version, latest_changes.schema, keys)
        elif schema:
            self._register_edition(self._entry(), version, schema)
        return schema is not None


def _align_to_stored_schema(existing_df: DataFrame, df: DataFrame) -> DataFrame:
    """Return `df` with all existing columns first (null if missing), then its new columns."""
    return existing_df.limit(0).unionByName(df, allowMissingColumns=True)


@dataclass(frozen=True)
class Warehouse:
    """Resolves tables named `<name>_<layer>.<table>` and stored under `<root>/<layer>/<table>`.

    `databases` overrides the database name for individual layers.
    """

    spark: SparkSession
    root: str
    name: str = "hospital"
    databases: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse on shared scratch storage, removed on application exit."""
        name = f"hospital_{uuid.uuid4().hex[:12]}"

        def drop_databases() -> None:
            if SparkSession.getActiveSession():
                for database in spark.catalog.listDatabases(f"{name}_*"):
                    spark.sql(f"DROP DATABASE {database.name} CASCADE")

        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(drop_databases)
        return cls(spark, ScratchFolder(spark, "warehouse").path, name)

    def table(self, layer: str, name: str, partition: str | None = None) -> Table:
        """Return a table, in the layer's database unless `name` is qualified as `database.table`.

        Creates the database if it does not exist.
        """
        database, _, table = name.rpartition(".")
        database = database or self.databases.get(layer, f"{self.name}_{layer}")
        layer_dir = storage.qualify_path(self.spark, f"{self.root}/{layer}")
        if not self.spark.catalog.databaseExists(database):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_string_literal(layer_dir)}"
            )
        return Table(
            self.spark, f"{database}.{table}", f"{layer_dir}/{name}", partition
        )

    def publish(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return the stored rows."""
        table = self.table(layer, name)
        table.overwrite(df)
        return table.read()

    def open_tables(self) -> list[str]:
        """Register all published tables in the catalog for SQL access and return their names."""
        tables = [
            self.table(layer, name)
            for layer in LAYERS
            for name in storage.names(self.spark, f"{self.root}/{layer}/*")
        ]
        return [table.name for table in tables if table.exists()]

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, under the same root as its target tables."""
        return f"{self.root}/checkpoints/{stream_name}"
