"""Streaming validation of raw lines, with a dead-letter output for invalid ones.

Both outputs are partitions of one file sink, ``output=accepted`` and ``output=dead_letters``. The
sink's metadata log commits each batch to both atomically, so a restart cannot lose or duplicate a
line. Each line is parsed once and there is no shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, when
from pyspark.sql.types import StructType

from orderlake.functions import json_lines
from orderlake.schemas import ORDER_FIELDS, ORDER_RECORD, STRING, struct_of
from orderlake.sources.raw_zone import LINE_ORIGIN
from orderlake.streaming.runs import run_available_now

ACCEPTED = "accepted"
DEAD_LETTERS = "dead_letters"


def route_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines and assign each a route: malformed, no_key, bad_type or accepted."""
    json_lines.allow_repeated_keys(lines.sparkSession)
    route = (
        when(isnull("record"), "malformed")
        .when(
            ~expr(json_lines.json_type("record.order_id")).eqNullSafe("string"),
            "no_key",
        )
        .when(expr(json_lines.json_type("record.quantity")) != "bigint", "bad_type")
        .otherwise(ACCEPTED)
    )
    return (
        lines.filter(json_lines.is_non_blank("line_text"))
        .withColumn("record", expr(json_lines.order_record("line_text")))
        .select(
            "*", *map(expr, json_lines.order_fields("record")), route.alias("route")
        )
        .drop("record")
        .withColumn("order_id", when(col("route") != "no_key", col("order_id")))
    )


def route_stream(lines: DataFrame, output_path: str, checkpoint: str) -> None:
    """Write each ``line_text`` to exactly one output; other input columns are source metadata."""
    is_accepted = col("route") == ACCEPTED
    routed_df = route_lines(lines).withColumns(
        {
            "line_text": when(~is_accepted, col("line_text")),
            "output": when(is_accepted, ACCEPTED).otherwise(DEAD_LETTERS),
        }
    )
    writer = routed_df.writeStream.format("parquet").partitionBy("output")
    run_available_now(writer.option("path", output_path), checkpoint)


def read_accepted_records(
    spark: SparkSession, output_path: str, origin_schema: StructType = LINE_ORIGIN
) -> DataFrame:
    """Read valid records as the ``origin_schema`` columns followed by the declared order fields."""
    return _read_output(spark, output_path, origin_schema, ACCEPTED).select(
        *origin_schema.names, *ORDER_FIELDS
    )


def dead_letters(
    spark: SparkSession, output_path: str, origin_schema: StructType = LINE_ORIGIN
) -> DataFrame:
    """Read rejected lines with their raw text, route and, if it could be parsed, order id."""
    rejected_df = _read_output(spark, output_path, origin_schema, DEAD_LETTERS)
    return rejected_df.select(*origin_schema.names, "route", "order_id", "line_text")


def _read_output(
    spark: SparkSession, output_path: str, origin_schema: StructType, partition: str
) -> DataFrame:
    # Spark only uses the sink's metadata log, which hides uncommitted files, when reading the root.
    schema = struct_of(
        origin_schema, ORDER_RECORD, route=STRING, line_text=STRING, output=STRING
    )
    return (
        spark.read.schema(schema)
        .parquet(output_path)
        .filter(col("output") == partition)
    )
