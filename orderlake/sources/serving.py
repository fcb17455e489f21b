"""Run ad hoc SQL against catalog tables and export the results as CSV."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from orderlake.functions.sql_text import quoted

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)

# Without a marker, a null in a single-column result would be a blank line, which CSV readers skip.
_SINGLE_COLUMN_NULL_MARKER = r"\N"
# Spark reads "" as null unless nullValue is set to a value that never occurs in the data.
_NULL_SENTINEL = "\x00null\x00"


@dataclass(frozen=True)
class SavedResult:
    """A directory of CSV files with headers. Null is an empty field; the empty string is ``""``."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the CSV files using the saved schema."""
        null_value = (
            _SINGLE_COLUMN_NULL_MARKER if len(self.schema) == 1 else _NULL_SENTINEL
        )
        reader = self.spark.read.schema(self.schema).options(**_CSV_OPTIONS)
        return reader.csv(self.path, multiLine=True, nullValue=null_value)


def run_sql(
    spark: SparkSession,
    query: str,
    database: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Resolve ``query`` against ``database``, binding ``:name`` markers to ``parameters``."""
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(quoted(database))
    try:
        return spark.sql(query, args=dict(parameters) if parameters else None)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def save_csv(df: DataFrame, output_dir: str) -> SavedResult:
    """Write ``df`` as CSV to a new subdirectory in parallel, serializing nested values as JSON."""
    json_columns = {
        column.name: to_json(quoted(column.name))
        for column in df.schema
        if isinstance(column.dataType, _NESTED_TYPES)
    }
    serialized_df = df.withColumns(json_columns)
    path = f"{output_dir}/{uuid.uuid4()}"
    null_value = _SINGLE_COLUMN_NULL_MARKER if len(serialized_df.schema) == 1 else ""
    serialized_df.write.options(**_CSV_OPTIONS).csv(path, nullValue=null_value)
    return SavedResult(df.sparkSession, path, serialized_df.schema)


def export_query(
    spark: SparkSession, query: str, database: str, output_dir: str
) -> SavedResult:
    """Run a SQL query against ``database`` and save the result as CSV."""
    return save_csv(run_sql(spark, query, database), output_dir)
