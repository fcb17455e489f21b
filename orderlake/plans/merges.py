"""Strategies for merging a batch into an existing table: insert-only, upsert and backfill.

The table is much larger than a batch, so it is never shuffled. Its id column is scanned and
prefiltered by the batch's ids, and full rows are read only from files that must be rewritten.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from orderlake.operators.cleaning import clean, select_published_columns, standardize
from orderlake.operators.dedup import latest_uploads
from orderlake.operators.joins import lookup
from orderlake.schemas import ORDER_KEY
from orderlake.sketches.membership import BroadcastBloomFilter, prefilter_by_batch_ids
from orderlake.sources.scratch import Scratch
from orderlake.sources.table import PartitionedTable


def append_new_orders(
    orders: DataFrame, table: PartitionedTable, into: PartitionedTable | None = None
) -> None:
    """Append the deduplicated orders whose ids are not in any partition (null-safe match).

    Writes to ``into`` if given. ``orders`` is evaluated once, and the append is idempotent.
    """
    table.recover()
    with Scratch(table.spark) as scratch:
        batch = scratch.save(orders)
        if not table.has_files():
            (into or table).append_scan(batch)
            return
        existing_ids = scratch.save(
            prefilter_by_batch_ids(table.read().select("order_id"), batch)
        )
        possible_matches, new_orders = BroadcastBloomFilter(existing_ids).split(batch)
        false_positives = lookup(
            possible_matches, existing_ids.distinct(), ORDER_KEY, "left_anti"
        )
        (into or table).append_scan(new_orders, also=false_positives)


def append_idempotent(
    rows: DataFrame, table: PartitionedTable, origin: Sequence[str]
) -> None:
    """Atomically append rows whose ``origin`` key (e.g. source file) is not yet in the table."""
    table.recover()
    if table.has_files():
        rows = lookup(
            rows, table.read().select(*origin).distinct(), origin, "left_anti"
        )
    table.rewrite(rows, replacing=())


def upsert_latest(
    raw: DataFrame, table: PartitionedTable, action_column: str | None = None
) -> None:
    """Upsert each order's latest upload as its only row, moving it between partitions if needed.

    Only files that contain an uploaded order are rewritten. If given, ``action_column`` records
    whether each merged row was ``inserted`` or ``updated``.
    """
    table = table.for_rewrite()
    with Scratch(table.spark) as scratch:
        incoming = scratch.save(
            select_published_columns(standardize(latest_uploads(raw)))
        )
        locations = scratch.save(locate_stored_orders(incoming, table))
        affected_files = table.files_of(locations)
        matched_ids = locations.select("order_id").distinct()
        if action_column:
            actions = matched_ids.withColumn(action_column, lit("updated"))
            incoming = incoming.join(actions, "order_id", "left").fillna(
                "inserted", action_column
            )
        retained = lookup(
            table.read_files(affected_files), matched_ids, ORDER_KEY, "left_anti"
        )
        table.rewrite_files(
            retained.unionByName(incoming, allowMissingColumns=True), affected_files
        )


def locate_stored_orders(orders: DataFrame, table: PartitionedTable) -> DataFrame:
    """Return the id and ``_file`` of each table row whose id is in the deduplicated ``orders``."""
    locations = prefilter_by_batch_ids(
        table.read_with_file().select("order_id", "_file"), orders
    )
    return lookup(locations, orders.select("order_id"), ORDER_KEY, "left_semi")


def backfill(raw: DataFrame, table: PartitionedTable) -> None:
    """Overwrite only the partitions present in the cleaned uploads.

    Existing rows in those partitions are lost unless they are also in ``raw``, so it should cover
    whole months. Use ``audits.reconciliation.compute_overwrite_impact`` to count them beforehand.
    """
    table.overwrite_partitions(select_published_columns(clean(raw)))
