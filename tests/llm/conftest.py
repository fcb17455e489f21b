import zlib

import duckdb
import pytest


@pytest.fixture(scope="session")
def corpus_sql(small_data):
    """Connect DuckDB to the snapshot's documents and add a ``crc32`` UDF, as none is built in."""
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{small_data}/documents.parquet'"
    )
    connection.create_function(
        "crc32", lambda s: zlib.crc32(s.encode()), ["VARCHAR"], "BIGINT"
    )
    return connection
