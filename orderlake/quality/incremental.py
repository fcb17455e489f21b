"""Validate a table together with a batch of new orders, without shuffling the stored ids.

Every stored and staged row is scanned, regardless of table size. Only the uniqueness check needs
a shuffle. Once a set of ids passes it, a marker file named after their checksum is written under
``<table>/_checked``, and later runs skip the check if their ids have the same checksum.
The checksum depends on the ids rather than on file names, sizes or timestamps: any change to the
ids triggers a full check, while compacting or moving rows does not.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, lit, when

from orderlake.functions.values import record_digest
from orderlake.quality.checks import UNIQUE, Check, evaluate
from orderlake.schemas import ORDER_KEY
from orderlake.sources.table import PartitionedTable


def evaluate_with_batch(
    table: PartitionedTable, staging_table: PartitionedTable, checks: Sequence[Check]
) -> tuple[list[Row], int]:
    """Return the check results for the union of stored and staged rows, and the staged row count.

    The staged orders must be deduplicated and must not already exist in the table.
    """
    combined_df = table.read().unionByName(staging_table.read())
    old_checksum, new_checksum, staged_count = _id_checksums(
        table.read(), staging_table.read()
    )
    marker_prefix = f"{table.path}/_checked/unique-ids"
    is_known_unique = not table.has_files() or table.files.exists(
        f"{marker_prefix}-{old_checksum}"
    )
    results = evaluate(
        combined_df, checks, known_unique=ORDER_KEY if is_known_unique else ()
    ).collect()

    key_results = (
        r
        for r in results
        if r.expectation_type == UNIQUE and r.column_name in ORDER_KEY
    )
    if any(r.unexpected_count == 0 for r in key_results) and not table.files.exists(
        f"{marker_prefix}-{new_checksum}"
    ):
        table.files.create_text(f"{marker_prefix}-{new_checksum}", "")
    return results, staged_count


def _id_checksums(stored_df: DataFrame, staged_df: DataFrame) -> tuple[str, str, int]:
    """Return the checksum of the stored ids, the checksum of all ids and the staged row count.

    Each checksum combines the number of ids with the sum of their 128-bit hashes.
    """
    digest = record_digest(ORDER_KEY).alias("digest")
    ids_df = stored_df.select(digest, lit(True).alias("old")).union(
        staged_df.select(digest, lit(False))
    )
    terms = [
        lit(1),
        *(col(f"digest.{half}").cast("decimal(28)") for half in ("high", "low")),
    ]
    checksums = (
        concat_ws("_", *(F.sum(when(condition, term)).cast("string") for term in terms))
        for condition in (col("old"), lit(True))
    )
    return tuple(ids_df.agg(*checksums, count_if(~col("old"))).first())
