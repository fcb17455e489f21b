"""Loads, merges and repairs run on a sandbox copy of a lake. Each returns the job's output."""

import logging
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    is_variant_null,
    lit,
    map_filter,
    map_keys,
    sort_array,
    try_variant_get,
)

from orderlake.errors import LoadFailed, QualityGateFailed, RawDataEmpty
from orderlake.operators.cleaning import clean
from orderlake.plans import maintenance, merges, quarantine
from orderlake.plans.cleaning_job import load_new_uploads, run_cleaning_job
from orderlake.plans.gated_load import GatedLoad
from orderlake.plans.quality_job import run_quality_job
from orderlake.plans.withdrawal import withdraw_uploads
from orderlake.quality.report import explode_report_outcomes
from orderlake.schemas import (
    BIGINT,
    CURATED_COLUMNS,
    BOOLEAN,
    STRING,
    UNDECLARED,
    VARIANT,
)
from orderlake.sources import catalog
from orderlake.sources.bookmark import DAILY_JOB, Bookmark
from orderlake.sources.crawler import get_file_source
from orderlake.sources.lake import Location
from orderlake.sources.reports import read_reports
from orderlake.sources.sandbox import Sandbox

log = logging.getLogger(__name__)

FAULTY_FOLDERS = (
    ("EU", "2026-09-18"),
    ("EU", "2026-09-19"),
    ("EU", "2026-09-20"),
    ("US", "2026-10-05"),
)

# Undeclared fields that stores are known to send: output column -> (variant path, data type).
EXTRACTED_FIELDS = {
    "coupon_code": ("$.coupon_code", "string"),
    "loyalty_points": ("$.loyalty_points", "string"),
    "tax_rate": ("$.tax_rate", "double"),
    "gift_wrap": ("$.gift_wrap", "boolean"),
    "tags": ("$.tags", "array<string>"),
    "shipping_mode": ("$.shipping.mode", "string"),
    "shipping_days": ("$.shipping.days", "bigint"),
}


def clean_orders_job(spark: SparkSession, lake: Location) -> DataFrame:
    """Run the cleaning job on catalog table ``raw`` and return the curated table."""
    sandbox = Sandbox(spark, lake)
    raw = sandbox.attach_raw()
    run_cleaning_job(
        spark, "clean-orders", raw.database, raw.table, sandbox.curated.path
    )
    return sandbox.curated.read()


def quality_check_job(spark: SparkSession, lake: Location) -> DataFrame:
    """Run the quality job on the curated table and return its report, even if the gate fails."""
    sandbox = Sandbox(spark, lake)
    try:
        run_quality_job(spark, sandbox.restore_curated().path, sandbox.path("reports"))
    except QualityGateFailed as exc:
        log.error("%s", exc)
    return explode_report_outcomes(read_reports(spark, sandbox.path("reports")))


def daily_gated_load(
    spark: SparkSession,
    lake: Location,
    run_times: Sequence[str] = ("2026-09-26", "2026-10-10"),
) -> DataFrame:
    """Run the daily load at ``run_times`` and after the last upload; return the catalog table."""
    sandbox = Sandbox(spark, lake)
    catalog_table = catalog.register_curated_table(sandbox.curated, sandbox.database)
    load = GatedLoad(
        spark, sandbox.curated.path, sandbox.path("reports"), sandbox.database
    )
    for _ in sandbox.replay_uploads(run_times):
        try:
            load.run_daily(sandbox.zone.folder)
        except LoadFailed as exc:
            if exc.error not in (RawDataEmpty.code, QualityGateFailed.code):
                raise
    return catalog_table.read().select(*CURATED_COLUMNS)


def gated_load_onto_history(spark: SparkSession, lake: Location) -> DataFrame:
    """Try to load all uploads into the existing table; return check outcomes and row counts."""
    sandbox = Sandbox(spark, lake)
    table = sandbox.restore_curated()
    load = GatedLoad(spark, table.path, sandbox.path("reports"), sandbox.database)
    result = load.attempt(get_file_source(sandbox.attach_raw()))
    row_counts = {
        "staged_rows": result.staged_rows,
        "published_rows": table.read().count(),
    }
    return explode_report_outcomes(read_reports(spark, result.report.path)).withColumns(
        {name: lit(count).cast("bigint") for name, count in row_counts.items()}
    )


def ingest_jsonl_orders(spark: SparkSession, lake: Location) -> DataFrame:
    """Build the curated table from JSON Lines uploads, quarantining invalid lines."""
    sandbox = Sandbox(spark, lake)
    zone = sandbox.restore_lines()
    quarantine.ingest_lines(
        spark, zone.folder, sandbox.curated.path, sandbox.path("quarantine")
    )
    return sandbox.curated.read()


def evolving_schema_load(
    spark: SparkSession,
    lake: Location,
    run_days: Sequence[str] = ("2026-09-19", "2026-09-29"),
) -> DataFrame:
    """Load uploads with their undeclared fields and extract the known ones as result columns."""
    sandbox = Sandbox(spark, lake)
    table = sandbox.curated.with_columns(**{UNDECLARED: VARIANT})
    catalog_table = catalog.register_curated_table(table, sandbox.database)
    paths = sandbox.zone.folder, table.path, sandbox.path("quarantine")
    for _ in sandbox.replay_lines(run_days):
        with suppress(RawDataEmpty):
            quarantine.ingest_lines(
                spark, *paths, database=catalog_table.database, carry_undeclared=True
            )
    fields = col(UNDECLARED).cast("map<string, variant>")
    non_null_fields = map_filter(
        fields, lambda _, value: value.isNotNull() & ~is_variant_null(value)
    )
    return catalog_table.read().select(
        *CURATED_COLUMNS,
        array_join(sort_array(map_keys(non_null_fields)), ",").alias("extra_fields"),
        *(
            try_variant_get(UNDECLARED, *spec).alias(name)
            for name, spec in EXTRACTED_FIELDS.items()
        ),
    )


def withdraw_bad_uploads(
    spark: SparkSession,
    lake: Location,
    folders: Sequence[tuple[str, str]] = FAULTY_FOLDERS,
) -> DataFrame:
    """Load all uploads, then withdraw ``folders``, flagging replacement rows as ``replaced``."""
    sandbox = Sandbox(spark, lake)
    zone = sandbox.zone
    table = sandbox.curated.with_columns(replaced=BOOLEAN)
    zone.write_scan(sandbox.load("raw_orders"))
    with suppress(RawDataEmpty):
        load_new_uploads(zone, table, Bookmark.of_job(spark, table.path, DAILY_JOB))
    withdraw_uploads(spark, zone.folder, table.path, folders, flag_column="replaced")
    return table.read().fillna({"replaced": False})


def quarantine_and_publish(spark: SparkSession, lake: Location) -> DataFrame:
    """Publish valid rows and return them along with the quarantined rows and their reasons."""
    sandbox = Sandbox(spark, lake)
    table = sandbox.curated.with_columns(upload_id=BIGINT)
    quarantine_table = quarantine.get_quarantined_rows_table(
        spark, sandbox.path("quarantine")
    )
    raw = sandbox.load("raw_orders")
    quarantine.publish_valid_rows(
        raw, table, quarantine_table.path, sandbox.path("reports")
    )
    columns = ["order_id", "upload_id", "region", "date", "quantity"]
    published = table.read().selectExpr(*columns, "'published' AS outcome")
    return published.unionByName(
        quarantine_table.read().selectExpr(*columns, "reason AS outcome")
    )


def backfill_overwrite_partitions(spark: SparkSession, lake: Location) -> DataFrame:
    """Overwrite the partitions present in the uploads and return the curated table."""
    sandbox = Sandbox(spark, lake)
    merges.backfill(sandbox.load("raw_orders"), sandbox.restore_curated())
    return sandbox.curated.read()


def append_unseen_orders(spark: SparkSession, lake: Location) -> DataFrame:
    """Append orders not yet in the curated table, flagging them as ``inserted``."""
    sandbox = Sandbox(spark, lake)
    table = sandbox.restore_curated().with_columns(inserted=BOOLEAN)
    batch = clean(sandbox.load("raw_orders")).select(*CURATED_COLUMNS)
    merges.append_new_orders(batch.withColumn("inserted", lit(True)), table)
    return table.read().fillna({"inserted": False})


def upsert_latest_orders(spark: SparkSession, lake: Location) -> DataFrame:
    """Upsert each order's latest upload into the curated table, recording the ``merge_action``."""
    sandbox = Sandbox(spark, lake)
    table = sandbox.restore_curated().with_columns(merge_action=STRING)
    merges.upsert_latest(
        sandbox.load("raw_orders"), table, action_column="merge_action"
    )
    return table.read().fillna({"merge_action": "kept"})


def repair_duplicate_keys(spark: SparkSession, lake: Location) -> DataFrame:
    """Deduplicate the curated table by order id and remove rows with a null id."""
    sandbox = Sandbox(spark, lake)
    maintenance.repair_keys(sandbox.restore_curated(), sandbox.path("removed"))
    return sandbox.curated.read()


def reparse_failed_dates(
    spark: SparkSession,
    lake: Location,
    formats: Sequence[str] = maintenance.RECOVERY_FORMATS,
) -> DataFrame:
    """Retry unparsed dates in the curated table, flagging recovered rows as ``repaired``."""
    table = Sandbox(spark, lake).restore_curated().with_columns(repaired=BOOLEAN)
    maintenance.reparse_dates(table, formats, flag_column="repaired")
    return table.read().fillna({"repaired": False})
