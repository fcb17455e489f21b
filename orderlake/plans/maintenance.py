"""Repair and compaction jobs for the curated table. Each rewrites only the affected partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    count_distinct,
    floor,
    lit,
    month,
    pmod,
    when,
    xxhash64,
    year,
)

from orderlake.functions.dates import parse_time_with_fallback
from orderlake.operators.joins import lookup
from orderlake.operators.ranking import first_per_group
from orderlake.plans.merges import append_idempotent
from orderlake.schemas import BIGINT, ORDER_KEY, STRING, struct_of
from orderlake.sources.scratch import Scratch
from orderlake.sources.table import FILE_NO, PartitionedTable

# Less common date formats sent by stores, beyond the four tried during cleaning.
RECOVERY_FORMATS = (
    "yyyy-MM-dd",
    "yyyy-MM-dd'T'HH:mm:ss'Z'",
    "dd.MM.yyyy HH:mm",
    "yyyy-MM-dd HH:mm:ss.SSS",
)
MAX_ROWS_PER_FILE = 1_000_000
_FILE_HEADROOM_RATIO = 0.05

# A row's physical location, which distinguishes even exact duplicates.
_ROW_LOCATION_COLUMNS = ("source_file", "source_row")


def get_removed_rows_table(table: PartitionedTable, path: str) -> PartitionedTable:
    """Return the table of full rows removed by :func:`repair_keys`, with their source locations."""
    schema = struct_of(table.schema, source_file=STRING, source_row=BIGINT)
    return PartitionedTable(table.spark, path, schema, partition_columns=())


def repair_keys(table: PartitionedTable, removed_path: str) -> None:
    """Keep the first row per order; move duplicates and null-key rows to ``removed_path``."""
    table = table.for_rewrite()
    if not table.has_files():
        return
    existing = _with_row_location(table.read())
    has_key = col("order_id").isNotNull()
    invalid_ids = (
        existing.groupBy(*ORDER_KEY).count().filter(~has_key | (col("count") > 1))
    )
    sort_order = [asc_nulls_last(name) for name in ("date", *existing.columns)]
    with Scratch(table.spark) as scratch:
        invalid_ids = scratch.save(invalid_ids.drop("count"))
        candidates = scratch.save(lookup(existing, invalid_ids, ORDER_KEY, "left_semi"))
        first_rows = first_per_group(candidates.filter(has_key), ORDER_KEY, sort_order)
        removed = scratch.save(_exclude_rows(candidates, first_rows))
        if partitions := table.partitions_of(removed):
            append_idempotent(
                removed,
                get_removed_rows_table(table, removed_path),
                origin=_ROW_LOCATION_COLUMNS,
            )
            retained = _exclude_rows(
                _with_row_location(table.read_partitions(partitions)), removed
            )
            table.rewrite(retained.drop(*_ROW_LOCATION_COLUMNS), partitions)


def reparse_dates(
    table: PartitionedTable,
    formats: Sequence[str] = RECOVERY_FORMATS,
    flag_column: str | None = None,
) -> None:
    """Retry unparsed order dates with ``formats`` and move recovered rows to their partitions.

    Only the source partitions are rewritten; each destination month just gets a new file.
    If given, ``flag_column`` records whether each rewritten row was recovered.
    """
    is_unparsed = col("order_date_parsed").isNull()
    parsed_time = col("_time")
    is_recovered = parsed_time.isNotNull()
    reparse_columns = {
        "_time": when(is_unparsed, parse_time_with_fallback(col("order_date"), formats))
    }
    table = table.for_rewrite()
    partitions = table.partitions_of(
        table.read().withColumns(reparse_columns).filter(is_unparsed & is_recovered)
    )
    if not partitions:
        return
    new_values = {
        "order_date_parsed": parsed_time,
        "date_parse_failed": lit(False),
        "year": year(parsed_time),
        "month": month(parsed_time),
    }
    updates = {
        name: when(is_recovered, value).otherwise(col(name))
        for name, value in new_values.items()
    }
    if flag_column:
        updates[flag_column] = is_recovered
    updated = (
        table.read_partitions(partitions)
        .withColumns(reparse_columns)
        .withColumns(updates)
    )
    table.rewrite(updated.drop("_time"), partitions)


def file_counts(table: PartitionedTable) -> DataFrame:
    """Return ``row_count`` and ``file_count`` per partition, reading only file footers."""
    partitions = table.read().groupBy(*table.partition_columns)
    return partitions.agg(
        count("*").alias("row_count"),
        count_distinct("_metadata.file_name").alias("file_count"),
    )


def compact(
    table: PartitionedTable, max_rows_per_file: int = MAX_ROWS_PER_FILE
) -> None:
    """Rewrite partitions that have too few or too many files.

    The target file count is at least the minimum required by ``max_rows_per_file`` and less than
    twice that minimum. Partitions already in that range are skipped.
    """
    table = table.for_rewrite()
    if not table.has_files():
        return
    min_files = ceil(col("row_count") / max_rows_per_file)
    num_files = col("file_count")
    # Add headroom: hashing distributes rows unevenly, so files sized to the limit often exceed it.
    target_files = (min_files + floor(min_files * _FILE_HEADROOM_RATIO)).alias("_files")
    out_of_range = file_counts(table).filter(
        (num_files < min_files) | (num_files >= 2 * min_files)
    )
    with Scratch(table.spark) as scratch:
        target_counts = scratch.save(
            out_of_range.select(*table.partition_columns, target_files)
        )
        if partitions := table.partitions_of(target_counts):
            bucketed = _assign_file_numbers(
                table.read_partitions(partitions), target_counts
            )
            with table.change() as change:
                change.staged.append(bucketed, max_rows_per_file)
                change.publish(partitions)


def _assign_file_numbers(df: DataFrame, target_counts: DataFrame) -> DataFrame:
    """Hash each row to one of its partition's ``_files`` output files to allow parallel writes."""
    hashed = df.withColumn(
        FILE_NO, xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    joined = lookup(
        hashed, target_counts, target_counts.drop("_files").columns, "inner"
    )
    return joined.withColumn(FILE_NO, pmod(FILE_NO, "_files")).drop("_files")


def _with_row_location(df: DataFrame) -> DataFrame:
    location_exprs = col("_metadata.file_path"), col("_metadata.row_index")
    return df.withColumns(dict(zip(_ROW_LOCATION_COLUMNS, location_exprs)))


def _exclude_rows(df: DataFrame, excluded: DataFrame) -> DataFrame:
    return lookup(
        df, excluded.select(*_ROW_LOCATION_COLUMNS), _ROW_LOCATION_COLUMNS, "left_anti"
    )
