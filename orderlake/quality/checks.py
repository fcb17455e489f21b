"""Five reusable check types, the curated table's seven checks, and check evaluation."""

import json
import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    from_json,
    get,
    inline,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType, StructType

from orderlake.functions.sql_text import quoted
from orderlake.functions.values import CURRENCY_CODE, sum_or_zero
from orderlake.sources.scratch import new_scratch_path
from orderlake.sources.writing import create_append_writer

log = logging.getLogger(__name__)

NOT_NULL = "not_null"
UNIQUE = "unique"
ROW_COUNT = "row_count"
BETWEEN = "between"
REGEX = "regex"
KINDS = (NOT_NULL, UNIQUE, ROW_COUNT, BETWEEN, REGEX)
CRITICAL, WARNING = "critical", "warning"


@dataclass(frozen=True)
class Check:
    """A data quality expectation for a table. NaN is always treated as null.

    ``not_null`` checks all rows; ``unique``, ``between`` and ``regex`` check non-null values.
    These pass if there is nothing to check or the passing fraction is at least ``mostly``.
    ``row_count`` compares the number of rows with the bounds. Bounds are inclusive and optional.
    """

    check_no: int
    kind: str
    column: str | None = None
    severity: str = CRITICAL
    mostly: float = 1.0
    min_value: float | None = None
    max_value: float | None = None
    regex: str | None = None

    def obstacle(self, spark: SparkSession, schema: StructType) -> str | None:
        """Return the reason the check cannot be applied to ``schema``, or None if it can."""
        if self.kind not in KINDS:
            return f"unknown kind {self.kind!r}"
        if self.kind == ROW_COUNT:
            return None
        if self.column not in schema.names:
            return f"unknown column {self.column!r}"
        column_type = schema[self.column].dataType
        if self.kind == BETWEEN and not isinstance(column_type, NumericType):
            return f"{self.column} is not a number"
        if self.kind == REGEX and not isinstance(column_type, StringType):
            return f"{self.column} is not text"
        if self.kind == REGEX and not _is_valid_regex(spark, self.regex):
            return f"invalid regular expression {self.regex!r}"
        return None

    def value(self, schema: StructType) -> Column:
        """Return the checked column with NaN replaced by null."""
        name = quoted(self.column)
        is_float = isinstance(schema[self.column].dataType, (FloatType, DoubleType))
        return expr(f"if(isnan({name}), NULL, {name})" if is_float else name)

    def is_unexpected(self, schema: StructType) -> Column:
        """Return a predicate for rows that fail a ``not_null``, ``between`` or ``regex`` check."""
        value = self.value(schema)
        if self.kind == NOT_NULL:
            return value.isNull()
        if self.kind == REGEX:
            return ~value.rlike(self.regex)
        if self.kind == BETWEEN:
            return (value < lit(self.min_value)) | (value > lit(self.max_value))
        raise ValueError(f"a {self.kind} check cannot be decided row by row")

    def counts(self, schema: StructType) -> tuple[Column, Column]:
        """Return aggregate expressions for a row-level check's checked and unexpected counts."""
        checked = F.count("*" if self.kind == NOT_NULL else self.value(schema))
        return checked, count_if(self.is_unexpected(schema))


# Checks for the curated table, with their severities and pass thresholds.
KEY_PRESENT = Check(1, NOT_NULL, "order_id")
KEY_UNIQUE = Check(2, UNIQUE, "order_id")
HAS_ROWS = Check(3, ROW_COUNT, min_value=1)
QUANTITY_POSITIVE = Check(4, BETWEEN, "quantity", mostly=0.99, min_value=1)
PRICE_PRESENT = Check(5, NOT_NULL, "unit_price", WARNING, mostly=0.9)
CURRENCY_WELL_FORMED = Check(
    6, REGEX, "currency_clean", WARNING, mostly=0.9, regex=CURRENCY_CODE
)
DATE_PARSED = Check(7, NOT_NULL, "order_date_parsed", WARNING, mostly=0.9)
ORDER_CHECKS = (
    KEY_PRESENT,
    KEY_UNIQUE,
    HAS_ROWS,
    QUANTITY_POSITIVE,
    PRICE_PRESENT,
    CURRENCY_WELL_FORMED,
    DATE_PARSED,
)

COUNTS = ("row_count", "checked_count", "unexpected_count")
CHECKS_PER_PASS = 250

_ENTRY_TYPE = "struct<position: int, checked_count: bigint, unexpected_count: bigint>"
_SETTINGS_TYPE = (
    "array<struct<check_no: bigint, kind: string, column: string, severity: string,"
    " mostly: double, min_value: double, max_value: double>>"
)


def meets_threshold(
    checked: Column, unexpected: Column, mostly: Column | float
) -> Column:
    """Return whether the passing fraction is at least ``mostly``; true if no rows were checked."""
    return coalesce(try_divide(checked - unexpected, checked) >= mostly, lit(True))


def evaluate(
    rows: DataFrame,
    checks: Sequence[Check] = ORDER_CHECKS,
    by: Sequence[str] = (),
    known_unique: Collection[str] = (),
) -> DataFrame:
    """Evaluate each check on the whole table, or per group if ``by`` is given.

    A check that cannot be applied fails with null counts and doesn't stop the others. Columns in
    ``known_unique`` skip duplicate detection. Suites too large for one plan run in several passes.
    """
    if len(checks) <= CHECKS_PER_PASS:
        return evaluate_counts(
            compute_check_counts(rows, checks, by, known_unique), checks, by
        )
    scratch_path = new_scratch_path(rows.sparkSession, "outcomes")
    for start in range(0, len(checks), CHECKS_PER_PASS):
        outcomes = evaluate(
            rows, checks[start : start + CHECKS_PER_PASS], by, known_unique
        )
        create_append_writer(outcomes).parquet(scratch_path)
    return rows.sparkSession.read.schema(outcomes.schema).parquet(scratch_path)


def compute_check_counts(
    rows: DataFrame,
    checks: Sequence[Check],
    by: Sequence[str],
    known_unique: Collection[str],
) -> DataFrame:
    """Compute the :data:`COUNTS` for each check, keyed by its ``position`` in ``checks``.

    All row-level checks share one column-pruned scan. All uniqueness checks share a second scan
    and a single shuffle of their columns' distinct values.
    """
    schema = rows.schema
    null_bigint = lit(None).cast("bigint")
    entries, unique_columns = [], {}
    for position, check in enumerate(checks):
        error = check.obstacle(rows.sparkSession, schema)
        if error:
            log.warning("Check %s cannot be applied: %s", check.check_no, error)
        if error or check.kind == ROW_COUNT:
            entries.append(_build_entry(position, null_bigint, null_bigint))
        elif check.kind == UNIQUE and check.column in known_unique:
            entries.append(_build_entry(position, F.count(check.value(schema)), lit(0)))
        elif check.kind == UNIQUE:
            unique_columns[position] = check.value(schema)
        else:
            entries.append(_build_entry(position, *check.counts(schema)))

    scan_counts = rows.groupBy(*by).agg(
        F.count("*").alias("row_count"), _build_entry_array(entries)
    )
    all_counts = (
        scan_counts.unionByName(_tally_repeats(rows, unique_columns, by))
        if unique_columns
        else scan_counts
    )
    return all_counts.select(*by, "row_count", inline("entries"))


def evaluate_counts(
    counts: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Derive check outcomes from the output of :func:`compute_check_counts`."""
    check = col("check")
    row_count, checked, unexpected = map(col, COUNTS)
    out_of_bounds = (row_count < check["min_value"]) | (row_count > check["max_value"])
    success = when(
        check["kind"] == ROW_COUNT, ~out_of_bounds.eqNullSafe(True)
    ).otherwise(
        checked.isNotNull() & meets_threshold(checked, unexpected, check["mostly"])
    )
    settings = from_json(lit(json.dumps(list(map(asdict, checks)))), _SETTINGS_TYPE)
    return counts.withColumn("check", get(settings, "position")).select(
        *by,
        "check.check_no",
        check["kind"].alias("expectation_type"),
        check["column"].alias("column_name"),
        "check.severity",
        *COUNTS,
        success.alias("success"),
    )


def _build_entry(position: int, checked: Column, unexpected: Column) -> Column:
    return struct(lit(position), checked, unexpected).cast(_ENTRY_TYPE)


def _build_entry_array(entries: Sequence[Column]) -> Column:
    return array(*entries).cast(f"array<{_ENTRY_TYPE}>").alias("entries")


def _tally_repeats(
    rows: DataFrame, values: Mapping[int, Column], by: Sequence[str]
) -> DataFrame:
    """Count duplicates for all uniqueness checks with one scan and one shuffle of their values.

    ``values`` maps each check's position to the column it checks.
    """
    position = col("_position")
    aliases = {index: f"_value_{index}" for index in values}
    keys = (
        when(position == index, values[index]).alias(aliases[index]) for index in values
    )

    def build_uniqueness_entry(index: int) -> Column:
        count = when(col(aliases[index]).isNotNull(), col("_copies"))
        return _build_entry(
            index, sum_or_zero(count), sum_or_zero(when(count > 1, count))
        )

    return (
        rows.withColumn("_position", explode(lit(list(values))))
        .groupBy(*by, position, *keys)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*by)
        .agg(
            sum_or_zero(when(position == min(values), col("_copies"))).alias(
                "row_count"
            ),
            _build_entry_array(list(map(build_uniqueness_entry, values))),
        )
    )


def _is_valid_regex(spark: SparkSession, regex: str | None) -> bool:
    # Compile on the JVM: Spark uses Java regex syntax, which differs from Python's.
    if regex is None:
        return False
    try:
        getattr(spark._jvm, "java.util.regex.Pattern").compile(regex)
    except IllegalArgumentException:
        return False
    return True
