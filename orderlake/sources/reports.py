"""Read data quality reports from any job, in pretty-printed or single-line JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    inline,
    lit,
    raise_error,
    split,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from orderlake.functions.json_lines import STRICT_JSON, json_struct
from orderlake.schemas import CHECK_RESULT, QUALITY_REPORT, STRING, struct_of
from orderlake.sources.file_versions import read_whole_files

REPORT_FILES = "*.json"

# Legacy reports use ``column`` instead of ``column_name``.
_REPORT_JSON_SCHEMA = struct_of(
    QUALITY_REPORT, results=ArrayType(struct_of(CHECK_RESULT, column=STRING))
)
_JSON_OPTIONS_WITH_NAN = STRICT_JSON | {"allowNonNumericNumbers": "true"}


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read a report file, or a folder of reports, as nested rows."""
    return parse_reports(read_report_texts(spark, path))


def read_report_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read the full text of each report file into a ``value`` column."""
    files = read_whole_files(spark, path, REPORT_FILES)
    return files.select(col("content").cast("string").alias("value"))


def parse_reports(texts: DataFrame) -> DataFrame:
    """Parse the output of :func:`read_report_texts`. A file may hold concatenated reports.

    A malformed report, or one without a timestamp, fails the job with an error naming the file.
    """
    # Splitting is safe: within a JSON document, "}" is never followed by "{" on the next line.
    documents = explode(split("value", r"(?<=\})[ \t\r]*\n\s*(?=\{)")).alias("document")
    report = expr(json_struct("document", _REPORT_JSON_SCHEMA, _JSON_OPTIONS_WITH_NAN))
    parsed = texts.select("_metadata.file_path", documents).withColumn("report", report)
    parse_error = raise_error(concat(lit("UNREADABLE_REPORT: "), "file_path"))
    validated_report = when(
        col("report.timestamp_utc").isNull(), parse_error
    ).otherwise(col("report"))
    reports = parsed.select(inline(array(validated_report)))

    results = transform(
        "results",
        lambda result: result.withField(
            "column_name", coalesce(result["column_name"], result["column"])
        ).dropFields("column"),
    )
    return reports.withColumn("results", results).select(*QUALITY_REPORT.names)
