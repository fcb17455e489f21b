"""Reads, appends and crash-safe rewrites for partitioned Parquet tables, such as the curated table."""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, nvl, substring_index
from pyspark.sql.types import DataType, IntegralType, StructType

from orderlake.errors import ProcessedDataEmpty
from orderlake.functions.dates import utc_stamp
from orderlake.functions.sql_text import string_literal
from orderlake.schemas import CURATED, CURATED_PARTITIONS, struct_of
from orderlake.sources import swaps
from orderlake.sources.filesystem import FileSystem
from orderlake.sources.writing import (
    create_append_writer,
    repartition_for_write,
    with_default_compression,
    concurrent_writers,
)

# Partition values as strings. Null maps to the empty string, as both share a partition directory.
Partition = tuple[str, ...]

# Optional repartition key: rows with the same value in this column are written together.
FILE_NO = "_file_no"

# Minimum rows per table partition for a task to write its own file without a shuffle.
MIN_FILE_ROWS = 10_000

_MAX_CONCURRENT_WRITERS = 16
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_VALUE_SEPARATOR = "\x1f"


@dataclass(frozen=True)
class PartitionedTable:
    """A plain Parquet table at ``path``, readable by any engine. Supports one writer at a time.

    Partition and file sets scale with the size of a change, not the size of the table.
    """

    spark: SparkSession
    path: str
    schema: StructType = field(default_factory=lambda: CURATED)
    partition_columns: Sequence[str] = CURATED_PARTITIONS

    @cached_property
    def files(self) -> FileSystem:
        return FileSystem(self.spark, self.path)

    def has_files(self) -> bool:
        return self.files.has_data_files(self.path)

    def require_files(self) -> "PartitionedTable":
        """Return the table, or raise :class:`ProcessedDataEmpty` if it has no data files."""
        if not self.has_files():
            raise ProcessedDataEmpty(
                f"{self.path} holds no files; no load has written to it yet"
            )
        return self

    def with_columns(self, **columns: DataType) -> "PartitionedTable":
        """Return the table with extra schema columns, read as null from files that lack them."""
        return replace(self, schema=struct_of(self.schema, **columns))

    def with_schema_of_files(self) -> "PartitionedTable":
        """Return the table with the merged schema of all its files.

        Declared columns come first, so the order doesn't depend on which file is read first.
        Partition columns keep their declared types, which directory names alone don't determine.
        """
        if not self.has_files():
            return self
        reader = self.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
        column_types = {
            column.name: column.dataType for column in reader.parquet(self.path).schema
        }
        return self.with_columns(**dict(sorted(column_types.items())))

    def for_rewrite(self) -> "PartitionedTable":
        """Recover the table and return it with its merged schema, so a rewrite drops no columns."""
        self.recover()
        return self.with_schema_of_files()

    def read(self) -> DataFrame:
        """Read all rows in schema column order. The result is empty if the path doesn't exist."""
        if not self.files.exists(self.path):
            null_columns = [
                lit(None).cast(column.dataType).alias(column.name)
                for column in self.schema
            ]
            return self.spark.range(1).select(*null_columns).limit(0)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions. Partition pruning skips all other files."""
        return self.read().filter(self.is_partition_among(partitions))

    def is_partition_among(self, partitions: Collection[Partition]) -> Column:
        partition_keys = sorted(
            _VALUE_SEPARATOR.join(partition) for partition in partitions
        )
        return concat_ws(_VALUE_SEPARATOR, *self._partition_texts()).isin(
            partition_keys
        )

    def read_with_file(self) -> DataFrame:
        """Read all rows with ``_file``, the URL-encoded source file path relative to the table."""
        if not self.files.exists(self.path):
            return self.read().withColumn("_file", lit(""))
        relative_path = substring_index(
            "_metadata.file_path", "/", -1 - len(self.partition_columns)
        )
        return self.read().withColumn("_file", relative_path)

    def files_of(self, df: DataFrame) -> set[str]:
        """Return the distinct source files of rows read with :meth:`read_with_file`."""
        return {row[0] for row in df.select("_file").distinct().collect()}

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read the given files. Spark prunes by file path, so no other files are opened."""
        return self.read_with_file().filter(is_in_files(files)).drop("_file")

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct table partitions present in ``df``."""
        partitions_df = df.select(*self.partition_columns).distinct()
        return set(map(tuple, partitions_df.select(*self._partition_texts()).collect()))

    def partitions_with(self, files: Collection[str]) -> set[Partition]:
        """Return the partitions containing ``files``, as returned by :meth:`files_of`."""
        return {
            tuple(map(self._folder_value, unquote(file).split("/")[:-1]))
            for file in files
        }

    def partitions(self) -> set[Partition]:
        """Return the existing partitions, based only on directory names."""
        return set(self.partition_folders().values())

    def partition_folders(self) -> dict[str, Partition]:
        """Map each partition directory, relative to the table, to its partition values."""
        depth = len(self.partition_columns)
        if not depth:
            raise ValueError(f"{self.path} is not partitioned")
        path_segments = [
            path.split("/")[-depth:]
            for path in self.files.glob(self.path + "/*=*" * depth)
        ]
        return {
            "/".join(segments): tuple(map(self._folder_value, segments))
            for segments in path_segments
        }

    def append(self, df: DataFrame, max_rows_per_file: int = 0) -> None:
        """Append ``df`` as new files. A crash during the commit can leave a partial write."""
        self.recover()
        writer = self._writer(self._arrange(df))
        writer.option("maxRecordsPerFile", max_rows_per_file).parquet(self.path)

    def append_scan(self, scan_df: DataFrame, also: DataFrame | None = None) -> None:
        """Append a file scan like :meth:`append`, without shuffling its large partitions.

        ``scan_df`` is evaluated several times. Pass rows that are expensive to compute in ``also``.
        """
        self.recover()
        repartitioned_df = repartition_for_write(
            scan_df, self.partition_columns, MIN_FILE_ROWS, also
        )
        with concurrent_writers(repartitioned_df.sparkSession, _MAX_CONCURRENT_WRITERS):
            self._writer(repartitioned_df).parquet(self.path)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        with self.change() as change:
            change.staged.append(df)
            change.publish(change.staged.partitions())

    def rewrite(self, df: DataFrame, replacing: Collection[Partition]) -> None:
        """Replace the given partitions with ``df`` in a crash-safe commit.

        Rows that belong to other partitions are appended, leaving existing files there unchanged.
        """
        with self.change() as change:
            change.staged.append(df)
            change.publish(replacing)

    def rewrite_files(self, df: DataFrame, replacing: Collection[str]) -> None:
        """Replace the given files (see :meth:`files_of`) with ``df`` in a crash-safe commit."""
        with self.change() as change:
            change.staged.append(df)
            change.publish_for_files(replacing)

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Open a hidden staging area. Staged rows are discarded on exit unless published."""
        self.recover()
        staging_dir = self.files.make_own_folder(
            f"{self.path}/{swaps.STAGING}", utc_stamp()
        )
        swap = swaps.Swap(self.files, self.path, staging_dir)
        try:
            yield Change(self, swap)
        finally:
            if not swap.is_under_way():
                self.files.remove_own_folder(staging_dir)

    def recover(self) -> None:
        """Complete any interrupted commits. Call this before a read-modify-write."""
        swaps.recover_interrupted_swaps(self.files, self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return with_default_compression(
            create_append_writer(df), self.spark
        ).partitionBy(*self.partition_columns)

    def _arrange(self, df: DataFrame) -> DataFrame:
        if FILE_NO in df.columns:
            return df.repartition(*self.partition_columns, FILE_NO).drop(FILE_NO)
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        return df.hint("rebalance", *self.partition_columns)

    def _partition_texts(self) -> list[Column]:
        return [
            nvl(col(name).cast("string"), lit("")) for name in self.partition_columns
        ]

    def _folder_value(self, folder_name: str) -> str:
        column, value = folder_value(folder_name)
        is_integer = value and isinstance(self.schema[column].dataType, IntegralType)
        # Other writers zero-pad numbers, as in month=09.
        return str(int(value)) if is_integer else value


class Change:
    """A pending write to a table. ``staged`` can be written and validated like any other table."""

    def __init__(self, table: PartitionedTable, swap: swaps.Swap):
        self._table = table
        self._swap = swap
        self.staged = replace(table, path=swap.rows_path)

    def publish(self, replacing: Collection[Partition] = ()) -> None:
        """Move the staged files into the table without rereading or rewriting any rows."""
        partition_dirs = self._table.partition_folders() if replacing else {}
        self._swap.run(
            [
                path
                for path, partition in partition_dirs.items()
                if partition in replacing
            ]
        )

    def publish_for_files(self, replacing: Collection[str]) -> None:
        """Like :meth:`publish`, but replace individual files and keep the rest of their partitions."""
        self._table.files.remember_own_files(self.staged.path)
        self._swap.run(files=list(map(unquote, replacing)))


def folder_value(folder_name: str) -> tuple[str, str]:
    """Parse a partition directory name into ``(column, value)``. Null becomes the empty string."""
    column, _, value = map(unquote, folder_name.partition("="))
    return column, "" if value == _NULL_PARTITION_VALUE else value


def is_in_files(files: Collection[str]) -> Column:
    """Build a predicate matching :meth:`PartitionedTable.read_with_file` rows from ``files``."""
    return expr(f"_file IN ({', '.join(map(string_literal, sorted(files) or ['/']))})")


def read_months(
    table: PartitionedTable,
    regions: Sequence[str],
    start_month: tuple[int, int],
    end_month: tuple[int, int],
) -> DataFrame:
    """Read curated rows for the given regions over an inclusive ``(year, month)`` range."""
    year_month = col("year").cast("bigint") * 100 + col("month")
    in_range = year_month.between(
        start_month[0] * 100 + start_month[1], end_month[0] * 100 + end_month[1]
    )
    return (
        table.require_files()
        .read()
        .filter(col("region").isin(list(regions)) & in_range)
    )
