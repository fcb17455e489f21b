"""Temporary column names that do not collide with the caller's columns."""

from pyspark.sql import DataFrame


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to a lowercase ``name`` until it is unique in ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
