"""User-defined quality checks stored in a rule table."""

import json
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline, lit, when
from pyspark.sql.types import ArrayType

from orderlake.quality.checks import ROW_COUNT, Check, evaluate
from orderlake.schemas import QUALITY_RULES


def checks_from_table(rules_df: DataFrame) -> list[Check]:
    """Collect a rule table as checks; its rows are configuration used to build the query plan."""
    return [
        Check(
            check_no=rule.rule_id,
            kind=rule.kind,
            column=rule.column_name,
            severity=rule.severity,
            mostly=_number_or_default(rule.mostly, default=1.0),
            min_value=_number_or_default(rule.min_value),
            max_value=_number_or_default(rule.max_value),
            regex=rule.regex_text,
        )
        for rule in rules_df.collect()
    ]


def checks_as_table(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    """Convert checks to a rule table that can be saved, edited and read by :func:`checks_from_table`."""
    rules = [
        {
            "rule_id": check.check_no,
            "kind": check.kind,
            "column_name": check.column,
            "min_value": check.min_value,
            "max_value": check.max_value,
            "regex_text": check.regex,
            "mostly": check.mostly,
            "severity": check.severity,
        }
        for check in checks
    ]
    parsed_rules = from_json(lit(json.dumps(rules)), ArrayType(QUALITY_RULES))
    return spark.range(1, numPartitions=1).select(inline(parsed_rules))


def evaluate_rules(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Evaluate a rule table against ``df`` and return one result per rule."""
    is_row_count_rule = col("expectation_type") == ROW_COUNT
    checked_count = when(is_row_count_rule, col("row_count")).otherwise(
        col("checked_count")
    )
    return evaluate(df, checks_from_table(rules_df)).select(
        col("check_no").alias("rule_id"),
        "severity",
        checked_count.alias("checked_count"),
        "unexpected_count",
        "success",
    )


def _number_or_default(
    value: float | None, default: float | None = None
) -> float | None:
    return default if value is None or math.isnan(value) else value
