"""External catalog tables and views defined over existing directories."""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake.errors import CatalogConflict
from orderlake.functions.sql_text import quoted, string_literal
from orderlake.schemas import struct_of
from orderlake.sources.file_versions import list_versions, filter_by_versions
from orderlake.sources.filesystem import FileSystem
from orderlake.sources.table import PartitionedTable, folder_value

RAW_TABLE = "raw"
CURATED_TABLE = "orders"


@dataclass(frozen=True)
class CatalogTable:
    """A file-backed catalog table, identified by database and table name."""

    spark: SparkSession
    database: str
    table: str

    @property
    def name(self) -> str:
        return f"{self.database}.{self.table}"

    @property
    def identifier(self) -> str:
        return f"{quoted(self.database)}.{quoted(self.table)}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.identifier)

    def read(self, versions: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtered to file ``versions`` from :meth:`list_files`."""
        df = self.spark.table(self.identifier)
        return df if versions is None else filter_by_versions(df, versions)

    def properties(self) -> dict[str, str]:
        return self._describe().get("table_properties", {})

    def preview(self, num_rows: int = 10) -> DataFrame:
        """Return up to ``num_rows`` arbitrary rows. Spark stops scanning once it has enough."""
        return self.read().limit(num_rows)

    def list_files(self) -> DataFrame:
        """List the current file versions under the table's location.

        The table is refreshed after listing. Otherwise a file in an unregistered partition would
        be bookmarked without ever being read.
        """
        listing = list_versions(self.spark, self._describe()["location"])
        self.refresh()
        return listing

    def refresh(self) -> None:
        """Make new partitions, and new files in existing partitions, visible to SQL."""
        if self._describe().get("partition_columns"):
            self.spark.sql(f"REPAIR TABLE {self.identifier} SYNC PARTITIONS")
        else:
            self.forget_cached_files()

    def forget_cached_files(self) -> None:
        """Invalidate the session's file cache so it sees new files in registered partitions."""
        self.spark.catalog.refreshTable(self.identifier)

    def add_partitions(self, folders: Collection[str], columns: Sequence[str]) -> None:
        """Register the partition folders missing from the catalog, without listing files."""

        def get_partition_segments(folder: str) -> list[str]:
            return folder.split("/")[-len(columns) :]

        def build_partition_clause(folder: str) -> str:
            values = map(folder_value, get_partition_segments(folder))
            spec = (
                f"{quoted(c)} = {string_literal(v) if v else 'NULL'}" for c, v in values
            )
            return f"PARTITION ({', '.join(spec)}) LOCATION {string_literal(folder)}"

        rows = (
            self.spark.sql(f"SHOW PARTITIONS {self.identifier}").collect()
            if folders
            else []
        )
        registered = {row[0] for row in rows}
        if clauses := [
            build_partition_clause(path)
            for path in folders
            if "/".join(get_partition_segments(path)) not in registered
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.identifier} ADD IF NOT EXISTS {' '.join(clauses)}"
            )
        self.forget_cached_files()

    def define_view(self, query: str, properties: Mapping[str, str]) -> "CatalogTable":
        """Create the view, or replace an existing view with matching ``properties``."""
        if self.exists() and not properties.items() <= self.properties().items():
            raise CatalogConflict(
                f"{self.name} exists and isn't a view with {dict(properties)}"
            )
        properties_sql = ", ".join(
            " = ".join(map(string_literal, entry)) for entry in properties.items()
        )
        definition = (
            f"VIEW {self.identifier} TBLPROPERTIES ({properties_sql}) AS {query}"
        )
        self.spark.sql(f"CREATE OR REPLACE {definition}")
        return self

    def register(
        self,
        location: str,
        file_format: str,
        schema: StructType,
        partition_columns: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
        new_folders: Collection[str] | None = None,
    ) -> "CatalogTable":
        """Create an external table at ``location``, or update its definition.

        Pass ``new_folders`` to skip partition discovery on an existing table. These partition
        folders do not have to exist yet.
        """
        location = FileSystem(self.spark, location).qualify(location)
        if self.exists():
            self._drop_outdated_definition(location, schema)
        if is_new := not self.exists():
            create_database(self.spark, self.database)
            partitions_sql = ", ".join(map(quoted, partition_columns))
            options_sql = ", ".join(
                f"{key} {string_literal(options[key])}" for key in options or {}
            )
            self.spark.sql(
                f"CREATE TABLE {self.identifier} ({schema.toDDL()}) USING {file_format}"
                + (f" OPTIONS ({options_sql})" if options_sql else "")
                + (f" PARTITIONED BY ({partitions_sql})" if partitions_sql else "")
                + f" LOCATION {string_literal(location)}"
            )
        if is_new or new_folders is None:
            self.refresh()
        self.add_partitions(new_folders or (), partition_columns)
        return self

    def _drop_outdated_definition(self, location: str, schema: StructType) -> None:
        # Only an external table can be dropped without deleting its data files.
        metadata = self._describe()
        if metadata["type"] != "EXTERNAL" or metadata.get("location") != location:
            raise CatalogConflict(
                f"{self.name} exists and isn't an external table at {location}"
            )
        if _column_types(self.read().schema) != _column_types(schema):
            self.spark.sql(f"DROP TABLE {self.identifier}")

    def _describe(self) -> dict:
        (row,) = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.identifier} AS JSON"
        ).collect()
        metadata = json.loads(row[0])
        if "location" in metadata:
            uri = metadata["location"]
            metadata["location"] = FileSystem(self.spark, uri).qualify(uri)
        return metadata


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create the database if it does not exist."""
    location_clause = f" LOCATION {string_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}{location_clause}")


def crawl_curated_folder(table: PartitionedTable, database: str) -> CatalogTable:
    """Register or refresh the ``orders`` table using the merged schema of the curated files."""
    return register_curated_table(
        table.require_files().with_schema_of_files(), database
    )


def register_curated_table(
    table: PartitionedTable, database: str, new_folders: Collection[str] | None = None
) -> CatalogTable:
    """Register or refresh the ``orders`` table, preserving its existing columns.

    ``new_folders`` are relative to the table path. If omitted, full partition discovery runs.
    """
    table.files.make_folder(table.path)
    catalog_table = CatalogTable(table.spark, database, CURATED_TABLE)
    schema = (
        struct_of(catalog_table.read().schema, table.schema)
        if catalog_table.exists()
        else table.schema
    )
    folders = new_folders and [
        table.files.qualify(f"{table.path}/{name}") for name in new_folders
    ]
    return catalog_table.register(
        table.path, "parquet", schema, table.partition_columns, None, folders
    )


def _column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}
