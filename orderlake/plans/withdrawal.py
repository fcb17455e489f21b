"""Roll back bad uploads that have already been loaded."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, coalesce, lit

from orderlake.operators.cleaning import clean, select_published_columns
from orderlake.operators.joins import lookup
from orderlake.schemas import ORDER_KEY, UNDECLARED
from orderlake.sketches.membership import prefilter_by_batch_ids
from orderlake.sources.bookmark import Bookmark
from orderlake.sources.file_versions import source_version
from orderlake.sources.raw_zone import RawZone, select_upload_columns
from orderlake.sources.scratch import Scratch
from orderlake.sources.table import PartitionedTable


def withdraw_uploads(
    spark: SparkSession,
    raw_folder: str,
    target_path: str,
    folders: Collection[tuple[str, str]],
    flag_column: str | None = None,
) -> None:
    """Remove rows loaded from the given ``(region, date)`` upload folders from the curated table.

    An order that was also uploaded elsewhere is replaced by its earliest remaining upload and
    flagged in ``flag_column``, if given. Only files that contain a withdrawn row are rewritten.

    Raw files are not deleted. Their current versions are recorded first, so batch loads and
    cleaning streams into this table skip them; a corrected file is loaded as usual.
    """
    zone = RawZone(spark, raw_folder)
    withdrawals = Bookmark.of_withdrawals(spark, target_path)
    is_withdrawn = _in_folders(folders)
    withdrawn_files = (
        zone.read_lines().filter(is_withdrawn).select(*source_version()).distinct()
    )
    withdrawals.commit(withdrawals.pending(withdrawn_files))

    table = PartitionedTable(spark, target_path).for_rewrite()
    with Scratch(spark) as scratch:
        removed = scratch.save(
            table.read_with_file().filter(is_withdrawn).select("order_id", "_file")
        )
        if not (affected_files := table.files_of(removed)):
            return
        candidates = prefilter_by_batch_ids(read_active_uploads(zone, table), removed)
        matched = lookup(candidates, removed.select("order_id"), ORDER_KEY, "left_semi")
        flags = {flag_column: lit(True)} if flag_column else {}
        replacements = select_published_columns(clean(matched)).withColumns(flags)
        retained = table.read_files(affected_files).filter(~is_withdrawn)
        with table.change() as change:
            change.staged.append_scan(retained, also=replacements)
            change.publish_for_files(affected_files)


def read_active_uploads(zone: RawZone, table: PartitionedTable) -> DataFrame:
    """Read uploads not withdrawn from the table, including undeclared fields if it stores them."""
    withdrawals = Bookmark.of_withdrawals(zone.spark, table.path)
    active_files = (
        withdrawals.pending(zone.list_files())
        if withdrawals.ledger.has_files()
        else None
    )
    return select_upload_columns(
        zone.read(active_files), *{UNDECLARED}.intersection(table.schema.names)
    )


def read_active_upload_stream(zone: RawZone, table: PartitionedTable) -> DataFrame:
    """Read uploads as a stream, excluding those already withdrawn from the table."""
    withdrawals = Bookmark.of_withdrawals(zone.spark, table.path).ledger
    return (
        zone.stream_without(withdrawals.read())
        if withdrawals.has_files()
        else zone.stream()
    )


def _in_folders(folders: Collection[tuple[str, str]]) -> Column:
    row_folder = array(*(coalesce(name, lit("")) for name in ("region", "date")))
    target_folders = array(*(lit(list(folder)) for folder in folders)).cast(
        "array<array<string>>"
    )
    return array_contains(target_folders, row_folder)
