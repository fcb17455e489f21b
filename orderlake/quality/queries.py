"""Lake queries for quality checks, drill-downs and report history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlake.operators.cleaning import clean
from orderlake.quality import checks, drilldown, profiling, rules
from orderlake.schemas import CURATED_PARTITIONS, ORDER_KEY, RAW_COLUMNS
from orderlake.sources.lake import Location, load_table, load_tables
from orderlake.sources.reports import read_reports
from orderlake.sources.sandbox import Sandbox

# Reports are read one file at a time.
_REPORTS_PER_FILE = 1000


def check_key_not_null(spark: SparkSession, lake: Location) -> DataFrame:
    """Check that every published row has an order id (critical)."""
    return _evaluate_published_check(spark, lake, checks.KEY_PRESENT)


def check_key_unique(spark: SparkSession, lake: Location) -> DataFrame:
    """Check that order ids are unique across all partitions (critical)."""
    return _evaluate_published_check(spark, lake, checks.KEY_UNIQUE)


def check_row_count(spark: SparkSession, lake: Location) -> DataFrame:
    """Check that the published table has at least one row (critical)."""
    return _evaluate_published_check(spark, lake, checks.HAS_ROWS)


def check_quantity_range(spark: SparkSession, lake: Location) -> DataFrame:
    """Check that at least 99% of non-null quantities are 1 or more (critical)."""
    return _evaluate_published_check(spark, lake, checks.QUANTITY_POSITIVE)


def check_price_present(spark: SparkSession, lake: Location) -> DataFrame:
    """Check that at least 90% of rows have a price (warning)."""
    return _evaluate_published_check(spark, lake, checks.PRICE_PRESENT)


def check_currency_pattern(spark: SparkSession, lake: Location) -> DataFrame:
    """Check that at least 90% of cleaned currencies are three uppercase letters (warning)."""
    return _evaluate_published_check(spark, lake, checks.CURRENCY_WELL_FORMED)


def check_date_parsed(spark: SparkSession, lake: Location) -> DataFrame:
    """Check that at least 90% of rows have a parsed order timestamp (warning)."""
    return _evaluate_published_check(spark, lake, checks.DATE_PARSED)


def quality_suite(spark: SparkSession, lake: Location) -> DataFrame:
    """Run all seven checks on the cleaned uploads as a dry run of a load."""
    cleaned_df = clean(load_table(spark, lake, "raw_orders"))
    results_df = checks.evaluate(cleaned_df, known_unique=ORDER_KEY)
    return results_df.withColumn("check_no", col("check_no").cast("int"))


def quality_rule_suite(spark: SparkSession, lake: Location) -> DataFrame:
    """Evaluate the user-defined rule table against the published orders."""
    return rules.evaluate_rules(
        *load_tables(spark, lake, "curated_orders", "quality_rules")
    )


def quality_by_partition(spark: SparkSession, lake: Location) -> DataFrame:
    """Run all seven checks per region and month to catch failures masked at table level."""
    orders_df = load_table(spark, lake, "curated_orders")
    return checks.evaluate(orders_df, by=CURATED_PARTITIONS).select(
        *CURATED_PARTITIONS,
        col("check_no").cast("int"),
        "severity",
        "checked_count",
        "unexpected_count",
        "success",
    )


def upload_batch_verdicts(spark: SparkSession, lake: Location) -> DataFrame:
    """Return an independent pass, warn or reject verdict for each region's daily upload."""
    return drilldown.evaluate_upload_folders(load_table(spark, lake, "raw_orders"))


def quality_failed_rows(spark: SparkSession, lake: Location) -> DataFrame:
    """Return every published row that a check counts as unexpected, for stores to correct."""
    return drilldown.get_failed_rows(load_table(spark, lake, "curated_orders"))


def quality_top_bad_values(spark: SparkSession, lake: Location) -> DataFrame:
    """Return the top 20 failing values for each of the key, quantity, currency and date checks."""
    return drilldown.get_top_bad_values(load_table(spark, lake, "curated_orders"))


def profile_raw_columns(spark: SparkSession, lake: Location) -> DataFrame:
    """Compute the null, blank and distinct counts, length range and mode of every raw column."""
    return profiling.profile(load_table(spark, lake, "raw_orders"), RAW_COLUMNS)


def upload_distribution_drift(spark: SparkSession, lake: Location) -> DataFrame:
    """Measure distribution drift between the uploads and the published history."""
    uploads_df, published_df = load_tables(spark, lake, "raw_orders", "curated_orders")
    return profiling.distribution_drift(uploads_df, published_df)


def _evaluate_published_check(
    spark: SparkSession, lake: Location, check: checks.Check
) -> DataFrame:
    return checks.evaluate(load_table(spark, lake, "curated_orders"), [check]).drop(
        "check_no"
    )
