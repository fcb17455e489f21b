"""Infer data quality checks, bounds and pass thresholds from published historical data."""

import math
import re
import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    percentile_approx,
    substring_index,
    translate,
    when,
)
from pyspark.sql.types import NumericType, StringType

from orderlake.functions.values import is_finite
from orderlake.operators.ranking import top_per_group
from orderlake.quality.checks import (
    BETWEEN,
    CRITICAL,
    NOT_NULL,
    REGEX,
    UNIQUE,
    WARNING,
    Check,
    evaluate,
)
from orderlake.quality.profiling import unpivot_columns
from orderlake.quality.rules import checks_as_table
from orderlake.sources.scratch import Scratch

COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "product_name",
    "quantity",
    "unit_price",
    "store_id",
    "payment_method",
    "status",
    "order_date_parsed",
    "currency_clean",
    "line_total",
)

# Pattern levels, strictest first: exact value, character classes, then any alphanumeric.
_ALPHANUMERIC = string.ascii_uppercase + string.ascii_lowercase + string.digits
_PATTERN_LEVELS = ("exact", "classes", "layout")
_CHAR_CLASSES = "A" * 26 + "a" * 26 + "9" * 10
_CLASS_PATTERNS = {"A": "[A-Z]", "a": "[a-z]", "9": "[0-9]", "x": "[A-Za-z0-9]"}

_MIN_PATTERN_SHARE = 0.05
_MIN_COVERAGE = 0.95
_MIN_KEY_DISTINCT_RATIO = 0.9
_TAIL_QUANTILE = 0.005
_MIN_PASS_RATE = 0.7
_CRITICAL_PASS_RATE = 0.99
_STDDEV_TOLERANCE = 3


def suggest_checks(history: DataFrame, columns: Sequence[str] = COLUMNS) -> list[Check]:
    """Suggest checks from historical data, with thresholds based on monthly pass rate variance.

    Each threshold is the overall pass rate minus three standard deviations of the monthly rate.
    Checks with a threshold near 1 are marked critical, and those with a low one are dropped.
    """

    def get_columns_of_type(data_type: type) -> list[str]:
        return [
            name
            for name in columns
            if isinstance(history.schema[name].dataType, data_type)
        ]

    candidates = [
        *(Check(0, NOT_NULL, name) for name in columns),
        *_suggest_range_checks(history, get_columns_of_type(NumericType)),
        *_suggest_text_checks(history, get_columns_of_type(StringType)),
    ]
    indexed_checks = [
        replace(check, check_no=index) for index, check in enumerate(candidates)
    ]
    upload_month = substring_index("date", "-", 2)
    checked_count = col("checked_count")
    pass_rate = 1 - col("unexpected_count") / checked_count
    pass_rate_stats = (
        evaluate(
            history.withColumn("upload_month", upload_month),
            indexed_checks,
            by=["upload_month"],
        )
        .filter(checked_count > 0)
        .groupBy("check_no")
        .agg(
            (F.sum(checked_count * pass_rate) / F.sum(checked_count)).alias("mean"),
            (F.sum(checked_count * pass_rate * pass_rate) / F.sum(checked_count)).alias(
                "mean_square"
            ),
        )
    )
    suggested = []
    for index, mean, mean_square in sorted(pass_rate_stats.collect()):
        margin = _STDDEV_TOLERANCE * math.sqrt(max(mean_square - mean**2, 0))
        threshold = math.floor((mean - margin) * 1000) / 1000
        if threshold >= _MIN_PASS_RATE:
            severity = CRITICAL if threshold >= _CRITICAL_PASS_RATE else WARNING
            check_no = len(suggested) + 1
            suggested.append(
                replace(
                    indexed_checks[index],
                    check_no=check_no,
                    mostly=threshold,
                    severity=severity,
                )
            )
    return suggested


def evaluate_suggested_checks(checks: Sequence[Check], orders: DataFrame) -> DataFrame:
    """Return the checks as a rule table, joined with their results on ``orders``."""
    results = evaluate(orders, checks).selectExpr(
        "check_no AS rule_id", "checked_count", "unexpected_count", "success"
    )
    return checks_as_table(orders.sparkSession, checks).join(results, "rule_id")


def _suggest_range_checks(history: DataFrame, columns: Sequence[str]) -> list[Check]:
    """Suggest a range check per numeric column, using quantile bounds to exclude outliers."""
    if not columns:
        return []
    finite_values = [
        when(is_finite(col(name)), col(name).cast("double")) for name in columns
    ]
    quantiles = [_TAIL_QUANTILE, 1 - _TAIL_QUANTILE]
    ranges = history.agg(
        *(percentile_approx(value, quantiles) for value in finite_values)
    ).first()
    return [
        Check(0, BETWEEN, name, min_value=bounds[0], max_value=bounds[1])
        for name, bounds in zip(columns, ranges)
        if bounds
    ]


def _suggest_text_checks(history: DataFrame, columns: Sequence[str]) -> list[Check]:
    """Suggest uniqueness checks for likely keys, and regex checks where a few patterns dominate."""
    if not columns:
        return []
    with Scratch(history.sparkSession) as scratch:
        counts = (
            unpivot_columns(history, columns)
            .dropna()
            .groupBy("column_name", "value")
            .count()
        )
        value_counts = scratch.save(counts)
        column_stats = (
            value_counts.groupBy("column_name")
            .agg(F.sum("count"), count("*"))
            .collect()
        )
        pattern_counts = defaultdict(dict)
        for name, level, pattern, row_count in _get_top_patterns(
            value_counts
        ).collect():
            pattern_counts[name, level][pattern] = row_count

    checks = []
    for name, non_null_count, distinct_count in sorted(column_stats):
        if distinct_count > _MIN_KEY_DISTINCT_RATIO * non_null_count:
            checks.append(Check(0, UNIQUE, name))
        for level in _PATTERN_LEVELS:
            frequent = {
                pattern: n
                for pattern, n in pattern_counts[name, level].items()
                if n >= _MIN_PATTERN_SHARE * non_null_count
            }
            if sum(frequent.values()) >= _MIN_COVERAGE * non_null_count:
                alternatives = map(
                    re.escape if level == "exact" else _pattern_to_regex,
                    sorted(frequent),
                )
                checks.append(
                    Check(0, REGEX, name, regex=f"^({'|'.join(alternatives)})$")
                )
                break
    return checks


def _get_top_patterns(value_counts: DataFrame) -> DataFrame:
    """Return the top patterns per column and level, including all that meet the minimum share."""
    pattern_counts = (
        value_counts.withColumnRenamed("value", "exact")
        .withColumn("classes", translate("exact", _ALPHANUMERIC, _CHAR_CLASSES))
        .withColumn("layout", translate("classes", "Aa9", "xxx"))
        .unpivot(["column_name", "count"], list(_PATTERN_LEVELS), "view", "form")
        .groupBy("column_name", "view", "form")
        .agg(F.sum("count").alias("rows"))
    )
    max_patterns = math.floor(1 / _MIN_PATTERN_SHARE)
    return top_per_group(
        pattern_counts, ["column_name", "view"], [desc("rows")], max_patterns, "n"
    ).drop("n")


def _pattern_to_regex(form: str) -> str:
    tokens = []
    for symbol, run in groupby(form):
        token = _CLASS_PATTERNS.get(symbol, re.escape(symbol))
        run_length = len(list(run))
        tokens.append(token if run_length == 1 else f"{token}{{{run_length}}}")
    return "".join(tokens)
