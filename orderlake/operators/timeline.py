"""Skew-tolerant ordered window functions that split hot keys across tasks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from orderlake.operators.skew import HOT_KEY_ROWS, apply_per_key
from orderlake.sources.scratch import materialize

Aggregate = Callable[[Column], Column]
TimelineStep = Callable[[DataFrame, "Timeline"], DataFrame]


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by ``keys`` and sorted by ``order``, which must be unique within a key.

    A standard window sorts all rows of a key in one task. A ``segmented`` timeline first
    range-partitions the rows into segments of similar size and runs a window per key and segment.
    Each segment is aggregated to one summary row, and the state carried over from other segments
    is prepended as a seed row, so both modes give the same results.
    """

    keys: Sequence[str]
    order: Sequence[str]
    segmented: bool = True

    def apply(
        self, df: DataFrame, step: TimelineStep, hot_key_rows: int = HOT_KEY_ROWS
    ) -> DataFrame:
        """Run ``step`` with segmented windows for hot keys and standard windows for all others."""
        return apply_per_key(
            df,
            self.keys,
            step=lambda regular_df: step(regular_df, replace(self, segmented=False)),
            hot_step=lambda hot_df: step(hot_df, self),
            hot_key_rows=hot_key_rows,
        )

    def previous(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add ``output_col``: the last non-null ``value`` in the key's preceding rows."""
        return self._scan(
            df, output_col, value, _last_non_null, self._edge(max_by), own_row=False
        )

    def following(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add ``output_col``: the first non-null ``value`` in the key's following rows."""
        return self._scan(
            df,
            output_col,
            value,
            _last_non_null,
            self._edge(min_by),
            own_row=False,
            direction=desc,
        )

    def previous_max(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add ``output_col``: the maximum ``value`` in the key's preceding rows."""
        return self._scan(df, output_col, value, F.max, F.max, own_row=False)

    def running_total(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add ``output_col``: the cumulative sum of ``value`` per key, through the current row."""
        return self._scan(df, output_col, value, F.sum, F.sum, own_row=True)

    def _edge(self, select_by: Callable[[Column, Column], Column]) -> Aggregate:
        return lambda value: select_by(
            value, when(value.isNotNull(), struct(*self.order))
        )

    def _scan(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        window_agg: Aggregate,
        segment_agg: Aggregate,
        own_row: bool,
        direction: Callable[[str], Column] = asc,
    ) -> DataFrame:
        def build_window_expr(
            partition_cols: Sequence[str], order_by: Sequence[Column], frame_end: int
        ) -> Column:
            window = Window.partitionBy(*partition_cols).orderBy(*order_by)
            return window_agg(col(output_col)).over(
                window.rowsBetween(Window.unboundedPreceding, frame_end)
            )

        order_by = [direction(column) for column in self.order]
        frame_end = 0 if own_row else -1
        df = df.withColumn(output_col, value)
        if not self.segmented:
            return df.withColumn(
                output_col, build_window_expr(self.keys, order_by, frame_end)
            )

        # Spark resamples range bounds on every evaluation, so materialize to keep segments stable.
        partitioned_df = df.repartitionByRange(*self.keys, *self.order)
        marker_cols = {"_segment": spark_partition_id(), "_seed": lit(False)}
        df = materialize(partitioned_df.withColumns(marker_cols))
        segment_keys = [*self.keys, "_segment"]
        seed_value = build_window_expr(self.keys, [direction("_segment")], -1)
        seed_df = (
            df.groupBy(*segment_keys)
            .agg(segment_agg(col(output_col)).alias(output_col))
            .withColumns({output_col: seed_value, "_seed": lit(True)})
        )
        return (
            df.unionByName(seed_df, allowMissingColumns=True)
            .withColumn(
                output_col,
                build_window_expr(segment_keys, [desc("_seed"), *order_by], frame_end),
            )
            .filter(~col("_seed"))
            .drop("_segment", "_seed")
        )


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)
