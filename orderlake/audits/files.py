"""Audits of changes to previously seen upload files: rewrites and bookmark state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, struct, when

from orderlake.functions.values import record_digest
from orderlake.operators.joins import lookup
from orderlake.operators.skew import HOT_KEY_ROWS
from orderlake.operators.timeline import Timeline
from orderlake.schemas import ORDER_FIELDS
from orderlake.sources.file_versions import VERSION_COLUMNS, current_uploads
from orderlake.sources.scratch import materialize

# Conditions that classify an order by comparing the old and new versions of a rewritten file.
_CHANGE_CONDITIONS = {
    "added_orders": "NOT in_old",
    "dropped_orders": "NOT in_new",
    "changed_orders": "in_old AND in_new AND NOT alike",
    "kept_orders": "alike",
}


def diff_file_versions(
    raw: DataFrame, history: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Count added, dropped, changed and unchanged orders between consecutive file versions.

    Loads keep an order's first upload, so drops and changes never reach the published table.
    """
    rewrites = materialize(_with_previous_version(history, hot_key_rows))
    rewrite_versions = rewrites.selectExpr(
        "upload_id AS rewrite_id",
        "stack(2, upload_id, true, previous_upload_id, false) AS (upload_id, is_new)",
    )
    keyed = raw.filter(col("order_id").isNotNull())
    records = keyed.select(
        "upload_id", "order_id", record_digest(ORDER_FIELDS).alias("digest")
    )
    change_counts = (
        lookup(records, rewrite_versions, ["upload_id"], "inner")
        .groupBy("rewrite_id", "order_id", "digest")
        .agg(
            expr("bool_or(NOT is_new) AS was_sent"), expr("bool_or(is_new) AS is_sent")
        )
        .groupBy("rewrite_id", "order_id")
        .agg(
            expr("bool_or(was_sent) AS in_old"),
            expr("bool_or(is_sent) AS in_new"),
            expr("bool_and(was_sent AND is_sent) AS alike"),
        )
        .groupBy(col("rewrite_id").alias("upload_id"))
        .agg(
            *(
                count_if(expr(cond)).alias(name)
                for name, cond in _CHANGE_CONDITIONS.items()
            )
        )
    )
    return rewrites.join(change_counts, "upload_id", "left").fillna(
        0, list(_CHANGE_CONDITIONS)
    )


def get_bookmark_states(ledger: DataFrame, history: DataFrame) -> DataFrame:
    """Classify each bookmarked path as ``current``, ``outdated`` or ``vanished``.

    Orders from a missing file cannot be reloaded. Duplicate commits suggest overlapping runs.
    """
    commits = ledger.groupBy(*VERSION_COLUMNS).agg(
        count("*").alias("commits"), F.max("committed_at").alias("committed_at")
    )
    version = struct("modified_at", "size_bytes")
    current_versions = current_uploads(history).select(
        "file_path", version.alias("listed")
    )
    is_current = bool_or(version == col("listed"))
    state = (
        when(is_current, "current").when(~is_current, "outdated").otherwise("vanished")
    )
    by_path = lookup(commits, current_versions, ["file_path"]).groupBy("file_path")
    return by_path.agg(
        state.alias("state"),
        count("*").alias("version_count"),
        (F.sum("commits") - count("*")).alias("repeated_commits"),
        F.max("committed_at").alias("last_committed_at"),
    )


def _with_previous_version(history: DataFrame, hot_key_rows: int) -> DataFrame:
    def add_previous(versions: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.previous(versions, "previous_upload_id", col("upload_id"))

    by_path = Timeline(["file_path"], ["modified_at", "upload_id"])
    versions = history.select("upload_id", "file_path", "modified_at")
    return by_path.apply(versions, add_previous, hot_key_rows).dropna(
        subset=["previous_upload_id"]
    )
