"""Document keys and helpers for joining per-document results back to the source rows.

A document is identified by its ``doc_id`` and a hash of its text. Results therefore join to the
correct rows even when ids are null or duplicated, and identical texts with different ids never
share a join key.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64
from pyspark.sql.types import StructType

from orderlake.functions.names import unique_column_name
from orderlake.llm.expressions import null_to_empty
from orderlake.operators.ranking import first_per_group

KEY = ["doc_id", "text_hash"]
KEY_SCHEMA = "doc_id long, text_hash long"


def key_columns() -> list[Column]:
    """Build the :data:`KEY` columns from ``doc_id`` and ``text``."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(null_to_empty("text")).alias("text_hash"),
    ]


def join_doc_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``results`` on the document key and add the columns from ``build_columns``.

    ``results`` must have at most one row per key. ``build_columns`` receives that row as a struct,
    which is null for unmatched documents.
    """
    result_col = unique_column_name(docs, "found")
    result_structs = results.select(struct("*").alias(result_col))
    join_condition = struct(*key_columns()) == struct(
        *(col(result_col)[c].alias(c) for c in KEY)
    )
    return (
        docs.join(result_structs, join_condition, "left")
        .withColumns(dict(build_columns(col(result_col))))
        .drop(result_col)
    )


def deduplicate_excluding(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate by document key and drop keys in ``excluded``, shuffling ``docs`` only once."""
    key_col = unique_column_name(docs, "key")
    key_type = StructType.fromDDL(KEY_SCHEMA)
    # Both join keys need exactly the same type, or an implicit cast would cause another shuffle.
    keyed_docs = docs.withColumn(key_col, struct(*key_columns()).cast(key_type))
    excluded_keys = excluded.select(struct(*KEY).cast(key_type).alias(key_col))
    return (
        first_per_group(keyed_docs, [key_col], [key_col])
        .join(excluded_keys, key_col, "left_anti")
        .drop(key_col)
    )
