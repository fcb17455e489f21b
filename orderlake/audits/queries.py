"""Entry points that run the audits against a data lake."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.audits import (
    files,
    prices,
    reconciliation,
    retries,
    spellings,
    statuses,
    uploads,
)
from orderlake.sources.lake import Location, load_table, load_tables


def conflicting_retries(spark: SparkSession, lake: Location) -> DataFrame:
    """Find orders with conflicting duplicates, where deduplication loses information."""
    return retries.find_conflicting_duplicates(load_table(spark, lake, "raw_orders"))


def resent_uploads(spark: SparkSession, lake: Location) -> DataFrame:
    """Count previously sent records per upload and identify the original of each duplicate file."""
    return retries.resent_uploads(load_table(spark, lake, "raw_orders"))


def retry_upload_groups(spark: SparkSession, lake: Location) -> DataFrame:
    """Group uploads connected by re-sent records, so an incident can be replayed in full."""
    return retries.group_retried_uploads(load_table(spark, lake, "raw_orders"))


def order_status_history(spark: SparkSession, lake: Location) -> DataFrame:
    """Build each order's status history with validity periods, which deduplication discards."""
    return statuses.build_status_history(load_table(spark, lake, "raw_orders"))


def status_transitions(spark: SparkSession, lake: Location) -> DataFrame:
    """Measure how often and how fast statuses change, to show how stale a first upload gets."""
    return statuses.status_transitions(load_table(spark, lake, "raw_orders"))


def double_submitted_orders(spark: SparkSession, lake: Location) -> DataFrame:
    """Find purchases resubmitted within five minutes under a new order id."""
    return retries.find_double_submissions(load_table(spark, lake, "curated_orders"))


def reference_integrity(spark: SparkSession, lake: Location) -> DataFrame:
    """Check each upload folder's stores and products against the master data."""
    tables = load_tables(spark, lake, "raw_orders", "stores", "products")
    return uploads.count_master_data_mismatches(*tables)


def date_format_census(spark: SparkSession, lake: Location) -> DataFrame:
    """Profile each store's date formats, including unparsed and ambiguous dates."""
    return uploads.profile_date_formats(load_table(spark, lake, "raw_orders"))


def currency_mapping_audit(spark: SparkSession, lake: Location) -> DataFrame:
    """Show how each raw currency value is normalized, exposing malformed and foreign codes."""
    return uploads.profile_currency_mappings(
        *load_tables(spark, lake, "raw_orders", "stores")
    )


def late_arrival_profile(spark: SparkSession, lake: Location) -> DataFrame:
    """Summarize upload delay per region and count late arrivals for an earlier month."""
    return uploads.summarize_late_arrivals(load_table(spark, lake, "curated_orders"))


def store_upload_gaps(spark: SparkSession, lake: Location) -> DataFrame:
    """Find days with no uploads from a store, which the empty input check cannot detect."""
    return uploads.find_upload_gaps(*load_tables(spark, lake, "raw_orders", "stores"))


def reconcile_raw_curated(spark: SparkSession, lake: Location) -> DataFrame:
    """Classify each order as not yet loaded, curated only, matching or mismatched."""
    return reconciliation.reconcile(
        *load_tables(spark, lake, "raw_orders", "curated_orders")
    )


def overwrite_loss_audit(spark: SparkSession, lake: Location) -> DataFrame:
    """Dry-run a backfill, counting published rows it would delete and keys it would duplicate."""
    tables = load_tables(spark, lake, "raw_orders", "curated_orders")
    return reconciliation.compute_overwrite_impact(*tables)


def price_outliers(spark: SparkSession, lake: Location) -> DataFrame:
    """Find zero, negative and outlier prices, which cleaning and quality checks do not flag."""
    return prices.find_price_outliers(load_table(spark, lake, "curated_orders"))


def fill_missing_prices(spark: SparkSession, lake: Location) -> DataFrame:
    """Impute missing prices from the last known price for the product, region and currency."""
    return prices.get_last_known_prices(load_table(spark, lake, "curated_orders"))


def fill_currency_from_store(spark: SparkSession, lake: Location) -> DataFrame:
    """Impute missing or malformed order currencies from the store's home currency."""
    return prices.impute_currencies_from_stores(
        *load_tables(spark, lake, "curated_orders", "stores")
    )


def misspelled_order_ids(spark: SparkSession, lake: Location) -> DataFrame:
    """Find order ids that deduplication misses because of case, padding or missing hyphens."""
    return spellings.find_noncanonical_ids(
        *load_tables(spark, lake, "raw_orders", "curated_orders")
    )


def recover_price_texts(spark: SparkSession, lake: Location) -> DataFrame:
    """Parse price strings such as 12,5 or $9.50, which cleaning flags as missing."""
    return spellings.recover_unparsed_prices(load_table(spark, lake, "raw_orders"))


def rewritten_file_changes(spark: SparkSession, lake: Location) -> DataFrame:
    """Count added, dropped, changed and unchanged orders for each rewrite of an upload."""
    return files.diff_file_versions(
        *load_tables(spark, lake, "raw_orders", "raw_files")
    )


def bookmark_audit(spark: SparkSession, lake: Location) -> DataFrame:
    """Report whether each bookmarked file is unchanged, rewritten or missing since it was read."""
    return files.get_bookmark_states(
        *load_tables(spark, lake, "file_ledger", "raw_files")
    )
