"""Incremental input batches: files not committed by an earlier run, and the orders they contain."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, lit

from orderlake.functions.dates import ORDER_DATE_FORMATS
from orderlake.operators.cleaning import clean, select_published_columns, require_rows
from orderlake.plans.merges import append_new_orders
from orderlake.schemas import UNDECLARED
from orderlake.sources.bookmark import Bookmark, FileSource
from orderlake.sources.raw_zone import select_upload_columns
from orderlake.sources.scratch import Scratch
from orderlake.sources.table import PartitionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DedupCounts:
    """Row counts before and after deduplication. Used for monitoring only, never control flow."""

    rows_before: int
    rows_after: int

    @property
    def removed(self) -> int:
        return self.rows_before - self.rows_after

    def __str__(self) -> str:
        return f"{self.rows_before} rows before, {self.rows_after} after, {self.removed} removed"


class Batch:
    """The uncommitted uploads of a source. Raises ``RawDataEmpty`` if there are none.

    The file list is snapshotted once, so files that arrive mid-run are left for the next run.
    Pass ``listing`` to reuse a recent file listing of the source.
    """

    def __init__(
        self,
        source: FileSource,
        bookmark: Bookmark,
        scratch: Scratch,
        listing: DataFrame | None = None,
    ):
        listing = source.list_files() if listing is None else listing
        self._bookmark = bookmark
        self._files = scratch.save(bookmark.pending(listing))
        self._records = require_rows(source.read(self._files), source.name)

    def stage(
        self,
        target_table: PartitionedTable,
        staging_table: PartitionedTable,
        date_formats: Sequence[str] = ORDER_DATE_FORMATS,
        audit_values: Mapping[str, object] | None = None,
    ) -> DedupCounts:
        """Clean the uploads and write orders not yet in ``target_table`` to ``staging_table``.

        ``audit_values``, such as a run number, are added as literal columns.
        Undeclared fields are preserved if the target table has a column for them.
        """
        before_dedup = Observation()
        after_dedup = Observation()
        row_count = count("*").alias("rows")
        passthrough_cols = {UNDECLARED}.intersection(
            target_table.schema.names, self._records.columns
        )
        raw_df = select_upload_columns(self._records, *passthrough_cols)
        cleaned_df = select_published_columns(
            clean(raw_df.observe(before_dedup, row_count), date_formats)
        )
        audit_cols = {name: lit(value) for name, value in (audit_values or {}).items()}
        append_new_orders(
            cleaned_df.observe(after_dedup, row_count).withColumns(audit_cols),
            target_table,
            into=staging_table,
        )
        counts = DedupCounts(before_dedup.get["rows"], after_dedup.get["rows"])
        log.info("Deduplication: %s", counts)
        return counts

    def commit(self) -> None:
        """Commit the batch's files to the bookmark. This is always the last step of a run."""
        self._bookmark.commit(self._files)
