"""Order status history, reconstructed from the re-sent records that deduplication discards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct

from orderlake.functions.dates import epoch_micros
from orderlake.operators.skew import HOT_KEY_ROWS
from orderlake.operators.timeline import Timeline, TimelineStep
from orderlake.schemas import ORDER_KEY

_MICROS_PER_HOUR = 3_600_000_000


def build_status_history(raw: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Build an SCD Type 2 status history per order, with validity periods from upload times."""

    def add_valid_to(events: DataFrame, timeline: Timeline) -> DataFrame:
        versions = _collapse_status_runs(events, timeline)
        return timeline.following(versions, "valid_to", col("uploaded_at"))

    return _apply_over_status_timeline(raw, add_valid_to, hot_key_rows).selectExpr(
        "order_id",
        "version_no",
        "status",
        "uploaded_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        "observation_count",
    )


def status_transitions(raw: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Count each status transition and compute the mean and max hours between its two uploads."""

    def add_next_status(events: DataFrame, timeline: Timeline) -> DataFrame:
        versions = _collapse_status_runs(events, timeline)
        return timeline.following(versions, "next", struct("status", "uploaded_at"))

    changes = _apply_over_status_timeline(raw, add_next_status, hot_key_rows).filter(
        "next IS NOT NULL"
    )
    gap_micros = epoch_micros(col("next.uploaded_at")) - epoch_micros(
        col("uploaded_at")
    )
    gap_hours = gap_micros / _MICROS_PER_HOUR
    transition_key = col("status").alias("from_status"), col("next.status").alias(
        "to_status"
    )
    return changes.groupBy(*transition_key).agg(
        count("*").alias("change_count"),
        avg(gap_hours).alias("mean_hours"),
        F.max(gap_hours).alias("max_hours"),
    )


def _apply_over_status_timeline(
    raw: DataFrame, step: TimelineStep, hot_key_rows: int
) -> DataFrame:
    events = raw.select("order_id", "status", "uploaded_at").dropna()
    return Timeline(ORDER_KEY, ["uploaded_at"]).apply(events, step, hot_key_rows)


def _collapse_status_runs(events: DataFrame, timeline: Timeline) -> DataFrame:
    """Collapse an order's consecutive uploads with the same status, keeping the earliest time."""
    status = col("status")
    uploaded_at = col("uploaded_at")
    observations = events.groupBy("order_id", uploaded_at).agg(
        F.min(status).alias("status")
    )
    observations = timeline.previous(observations, "status_before", status)
    status_changed = ~status.eqNullSafe(col("status_before"))
    return (
        timeline.running_total(
            observations, "version_no", status_changed.cast("bigint")
        )
        .groupBy("order_id", "version_no", status)
        .agg(
            F.min(uploaded_at).alias("uploaded_at"),
            count("*").alias("observation_count"),
        )
    )
