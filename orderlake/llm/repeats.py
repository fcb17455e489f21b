"""Exact substring deduplication using sharded suffix arrays.

A *window* is a substring of ``min_bytes`` bytes within one document. Every byte of a window that
also occurs at another position is removed (Lee et al., "Deduplicating Training Data Makes Language
Models Better", 2022). Rather than building a corpus-wide suffix array on one machine, identical
windows are co-located by partitioning on their :mod:`anchor <orderlake.llm.anchors>`:

1. Count anchors. Windows whose anchor occurs once are unique, so their bytes are not shuffled.
2. Extract the remaining runs of windows as *pieces*. Identical pieces are aggregated before the
   shuffle, and skewed anchors with too many distinct pieces are split using longer anchors, up to
   the full window size.
3. Concatenate each shard's pieces and build a suffix array by induced sorting. Adjacent suffixes
   with a common prefix of at least ``min_bytes`` bytes start identical windows.

Both the anchor count and the suffix array emit *unique* windows. Each has exactly one position,
which avoids joining back to every copy of a passage. Hashes are only used for partitioning, so the
result is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    first,
    get,
    inline,
    inline_outer,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from orderlake.functions.names import unique_column_name
from orderlake.llm.anchors import iter_anchored_runs
from orderlake.llm.arrays import (
    to_binary_column,
    factorize,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    runs,
)
from orderlake.llm.documents import KEY, KEY_SCHEMA, key_columns, join_doc_results
from orderlake.llm.expressions import bind, evaluate_once, null_to_empty, array_sum
from orderlake.llm.induced_sorting import permuted_lcp_array, suffix_array
from orderlake.llm.workspace import (
    Workspace,
    group_by_shard,
    materialize,
    reuse_worker_memory,
    shard_count,
)

_RUN_SCHEMA = f"{KEY_SCHEMA}, start int, stop int"
_PIECE_SCHEMA = f"{KEY_SCHEMA}, copies long, start int, anchor long, piece binary"
_SPANS = "array<struct<start:int,stop:int>>"
_PIECES_PER_BATCH = 4096


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for the duplicate substring search.

    ``min_bytes`` is the minimum match length. The other fields limit per-task memory and do not
    affect the result.
    """

    min_bytes: int = 200
    shard_bytes: int = 2 << 20
    max_pieces_per_anchor: int = 4096

    def __post_init__(self):
        if min(self.min_bytes, self.shard_bytes, self.max_pieces_per_anchor) < 1:
            raise ValueError("all sizes must be positive")

    @property
    def anchor_lengths(self) -> list[int]:
        window_size = self.min_bytes
        return sorted(
            {
                max(1, window_size * 8 // 25),
                window_size - window_size // 12,
                window_size,
            }
        )


def with_repeats(
    docs: DataFrame,
    config: RepeatSearchConfig = RepeatSearchConfig(),
    output_col: str = "removed_spans",
) -> DataFrame:
    """Add ``output_col`` with the maximal spans (``start``, ``stop``) of duplicated UTF-8 bytes.

    All occurrences are marked, including overlapping ones and those within a single document.
    Matches never cross document boundaries. Null, empty and short texts have no spans. Each row
    counts as an occurrence, so duplicate rows are marked in full, and ids may be null or
    non-unique. Long texts are not truncated. All rows and other columns are preserved, an existing
    ``output_col`` is overwritten, and empty input produces empty output.
    """
    reuse_worker_memory(docs.sparkSession)
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    with Workspace(docs.sparkSession) as workspace:
        known_unique = workspace.save(
            _merge_adjacent_runs(_windows_with_unique_anchor(texts, config))
        )
        pieces = _build_pieces(
            _extract_candidate_passages(texts, known_unique, config), config, workspace
        )
        unique_runs = _unique_by_suffix_array(pieces, config).unionByName(
            known_unique.select(*KEY, inline("unique"))
        )
        doc_results = materialize(_merge_adjacent_runs(unique_runs))

    def build_span_column(doc_result: Column) -> dict[str, Column]:
        n_bytes = octet_length(null_to_empty("text"))
        return {
            output_col: _covered_bytes(doc_result["unique"], n_bytes, config.min_bytes)
        }

    return join_doc_results(docs, doc_results, build_span_column)


def remove_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove duplicated spans from ``text`` and drop rows that become empty as a result.

    Characters partially covered by a span are removed entirely to keep the text valid UTF-8. Rows
    without duplicates, including null and empty texts, are unchanged, as are all other columns.
    """
    spans_col = unique_column_name(docs, "spans")
    cleaned_col = unique_column_name(docs, "rest")
    is_unchanged = size(spans_col) == 0
    text = when(is_unchanged, col("text")).otherwise(
        text_outside_spans(col("text"), col(spans_col))
    )
    cleaned = with_repeats(docs, config, spans_col).withColumn(
        cleaned_col, evaluate_once(text)
    )
    filtered = cleaned.filter(is_unchanged | (col(cleaned_col) != ""))
    return filtered.withColumn("text", col(cleaned_col)).drop(spans_col, cleaned_col)


def count_removed_bytes(spans: Column) -> Column:
    return array_sum(transform(spans, lambda span: span["stop"] - span["start"]))


def bytes_outside_spans(text: Column, spans: Column) -> Column:
    """Return exactly the bytes outside ``spans``. The result may not be valid UTF-8."""

    def remove_spans(data: Column) -> Column:
        return _concat_spans(data, _complement_spans(spans, F.length(data)))

    return bind(null_to_empty(text).cast("binary"), remove_spans).cast("binary")


def text_outside_spans(text: Column, spans: Column) -> Column:
    """Return the characters that lie entirely outside ``spans``."""

    def remove_spans(data: Column) -> Column:
        def align_to_char(offset: Column, direction: int) -> Column:
            def is_char_start(position: Column) -> Column:
                return ~substring(data, position + 1, 1).between(
                    lit(b"\x80"), lit(b"\xbf")
                )

            candidates = sequence(offset, offset + 3 * direction)
            return coalesce(get(F.filter(candidates, is_char_start), 0), offset)

        gaps = _complement_spans(spans, F.length(data))
        aligned_gaps = transform(
            gaps,
            lambda g: _span(align_to_char(g["start"], 1), align_to_char(g["stop"], -1)),
        )
        return _concat_spans(data, aligned_gaps)

    return bind(null_to_empty(text).cast("binary"), remove_spans)


def _windows_with_unique_anchor(
    texts: DataFrame, config: RepeatSearchConfig
) -> DataFrame:
    window_size = config.min_bytes
    anchor_length = config.anchor_lengths[0]

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run_batch in iter_anchored_runs(
                *flatten_bytes(batch["text"]), window_size, anchor_length
            ):
                positions = _run_rows(
                    batch, run_batch.row, run_batch.start, run_batch.windows
                )
                yield positions.append_column("anchor", pa.array(run_batch.anchor))

    anchored_runs = texts.select(*key_columns(), "text").mapInArrow(
        find_anchors, f"{_RUN_SCHEMA}, anchor long"
    )
    position_cols = [*KEY, "start", "stop"]
    anchor_counts = anchored_runs.groupBy("anchor").agg(
        count("*").alias("runs"),
        *(first(column).alias(column) for column in position_cols),
    )
    return anchor_counts.filter("runs = 1").select(*position_cols)


def _extract_candidate_passages(
    texts: DataFrame, known_unique: DataFrame, config: RepeatSearchConfig
) -> DataFrame:
    """Extract the bytes of every run of windows not already known to be unique."""

    def build_passage_column(doc_result: Column) -> dict[str, Column]:
        def extract_passages(data: Column) -> Column:
            def to_passage(gap: Column) -> Column:
                length = gap["stop"] - gap["start"] + config.min_bytes - 1
                piece = substring(data, gap["start"] + 1, length)
                return struct(gap["start"].alias("start"), piece.alias("piece"))

            n_windows = F.length(data) - config.min_bytes + 1
            return transform(
                _complement_spans(doc_result["unique"], n_windows), to_passage
            )

        return {"passages": bind(col("text").cast("binary"), extract_passages)}

    doc_passages = join_doc_results(texts, known_unique, build_passage_column).select(
        *key_columns(), "passages"
    )
    exploded = doc_passages.select(
        *KEY, lit(1).cast("long").alias("copies"), inline_outer("passages")
    )
    return exploded.filter(col("piece").isNotNull())


def _build_pieces(
    passages: DataFrame, config: RepeatSearchConfig, workspace: Workspace
) -> DataFrame:
    """Return distinct pieces with occurrence counts, splitting anchors that exceed the piece limit."""
    unskewed_pieces = []
    for anchor_length in config.anchor_lengths:
        pieces = workspace.save(
            _split_passages(passages, config.min_bytes, anchor_length)
        )
        anchor_counts = pieces.groupBy("anchor").count()
        skewed_anchors = workspace.save(
            anchor_counts.filter(col("count") > config.max_pieces_per_anchor)
        )
        if anchor_length == config.min_bytes or skewed_anchors.isEmpty():
            break
        unskewed_pieces.append(pieces.join(skewed_anchors, "anchor", "left_anti"))
        passages = pieces.join(skewed_anchors, "anchor", "left_semi")
    return reduce(DataFrame.unionByName, unskewed_pieces, pieces)


def _split_passages(
    passages: DataFrame, window_size: int, anchor_length: int
) -> DataFrame:
    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["piece"])
            for run_batch in iter_anchored_runs(
                data, offsets, window_size, anchor_length, _PIECES_PER_BATCH
            ):
                lengths = run_batch.windows + window_size - 1
                content = data[
                    concat_ranges(offsets[run_batch.row] + run_batch.start, lengths)
                ]
                start = batch["start"].to_numpy()[run_batch.row] + run_batch.start
                yield (
                    batch.select([*KEY, "copies"])
                    .take(run_batch.row)
                    .append_column("start", pa.array(start, pa.int32()))
                    .append_column("anchor", pa.array(run_batch.anchor))
                    .append_column(
                        "piece", to_binary_column(content, lengths_to_offsets(lengths))
                    )
                )

    pieces = passages.select(*KEY, "copies", "start", "piece").mapInArrow(
        extract_pieces, _PIECE_SCHEMA
    )
    # A piece's position only matters if it occurs once, so taking the first is safe.
    position_aggs = (first(column).alias(column) for column in (*KEY, "start"))
    return pieces.groupBy("anchor", "piece").agg(
        F.sum("copies").alias("copies"), *position_aggs
    )


def _unique_by_suffix_array(pieces: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    window_size = config.min_bytes

    def search_shard(shard: pa.Table) -> pa.Table:
        _, anchor_ids = factorize(shard["anchor"].to_numpy())
        copies = shard["copies"].to_numpy()
        is_singleton = np.bincount(anchor_ids, copies)[anchor_ids] == 1
        # Skip anchors whose pieces are all duplicated, since they cannot contain a unique window.
        is_candidate = np.bincount(anchor_ids, copies == 1)[anchor_ids] > 0
        unique_runs = _unique_windows(
            shard.filter(is_candidate & ~is_singleton), window_size
        )
        return pa.concat_tables(
            [_all_windows(shard.filter(is_singleton), window_size), unique_runs]
        )

    total_bytes = pieces.agg(F.sum(F.length("piece"))).first()[0]
    n_shards = shard_count(pieces.sparkSession, total_bytes, config.shard_bytes)
    sharded = pieces.withColumn("shard", pmod(xxhash64("anchor"), lit(n_shards)))
    return group_by_shard(sharded).applyInArrow(search_shard, _RUN_SCHEMA)


def _unique_windows(pieces: pa.Table, window_size: int) -> pa.Table:
    """Return the runs of windows that occur exactly once, weighting each piece by ``copies``."""
    data, offsets = flatten_bytes(pieces["piece"])
    suffixes = suffix_array(data)
    group_ids = np.cumsum((permuted_lcp_array(data, suffixes) < window_size)[suffixes])

    # Suffixes that start too close to the end of a piece to hold a full window get zero weight.
    lengths = np.diff(offsets)
    piece_ids = np.arange(len(lengths), dtype=np.int32).repeat(lengths)
    weights = (
        np.minimum(pieces["copies"].to_numpy(), 2).astype(np.uint8).repeat(lengths)
    )
    weights[
        concat_ranges(
            offsets[1:] - window_size + 1, np.full(len(lengths), window_size - 1)
        )
    ] = 0
    weights = weights[suffixes]
    unique_starts = suffixes[
        (weights == 1) & (np.bincount(group_ids, weights) == 1)[group_ids]
    ]

    piece_by_start = np.full(len(data), -1, np.int32)
    piece_by_start[unique_starts] = piece_ids[unique_starts]
    starts, counts = runs(piece_by_start)
    starts, counts = (
        starts[piece_by_start[starts] >= 0],
        counts[piece_by_start[starts] >= 0],
    )
    row_indices = piece_by_start[starts]
    doc_offsets = (
        pieces["start"].to_numpy()[row_indices] + starts - offsets[row_indices]
    )
    return _run_rows(pieces, row_indices, doc_offsets, counts)


def _all_windows(pieces: pa.Table, window_size: int) -> pa.Table:
    counts = np.diff(flatten_bytes(pieces["piece"])[1]) - window_size + 1
    return _run_rows(pieces, np.arange(len(counts)), pieces["start"].to_numpy(), counts)


def _run_rows(
    source: pa.Table | pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
) -> pa.Table | pa.RecordBatch:
    return (
        source.select(KEY)
        .take(row_indices)
        .append_column("start", pa.array(starts, pa.int32()))
        .append_column("stop", pa.array(starts + counts, pa.int32()))
    )


def _merge_adjacent_runs(unique_runs: DataFrame) -> DataFrame:
    """Merge adjacent runs per document. Runs are disjoint, so they merge where a start equals a stop."""
    # A document's runs are spread over all tasks, so map-side aggregation would not help.
    endpoint_aggs = (collect_list(column).alias(column) for column in ("start", "stop"))
    doc_endpoints = unique_runs.repartition(*KEY).groupBy(*KEY).agg(*endpoint_aggs)
    starts = sort_array(array_except("start", "stop"))
    stops = sort_array(array_except("stop", "start"))
    return doc_endpoints.select(*KEY, zip_with(starts, stops, _span).alias("unique"))


def _covered_bytes(unique_runs: Column, n_bytes: Column, window_size: int) -> Column:
    """Return the byte spans covered by duplicate windows.

    A byte is retained only if every window that contains it is unique.
    """

    def to_retained_span(run: Column) -> Column:
        start = when(run["start"] == 0, 0).otherwise(run["start"] + window_size - 1)
        return _span(
            start,
            when(run["stop"] > n_bytes - window_size, n_bytes).otherwise(run["stop"]),
        )

    retained_spans = F.filter(transform(unique_runs, to_retained_span), _is_non_empty)
    return when(n_bytes < window_size, array().cast(_SPANS)).otherwise(
        _complement_spans(retained_spans, n_bytes)
    )


def _complement_spans(spans: Column, end: Column) -> Column:
    """Return the complement of sorted, disjoint ``spans`` in ``[0, end)``, treating null as empty."""

    def find_gaps(non_null_spans: Column) -> Column:
        starts = concat(array(lit(0)), non_null_spans["stop"])
        stops = concat(non_null_spans["start"], array(end))
        return F.filter(zip_with(starts, stops, _span), _is_non_empty)

    return bind(coalesce(spans, array().cast(_SPANS)), find_gaps)


def _concat_spans(data: Column, spans: Column) -> Column:
    def extract_span(span: Column) -> Column:
        return substring(data, span["start"] + 1, span["stop"] - span["start"]).cast(
            "string"
        )

    return array_join(transform(spans, extract_span), "")


def _span(start: Column, stop: Column) -> Column:
    return struct(start.alias("start"), stop.alias("stop"))


def _is_non_empty(span: Column) -> Column:
    return span["start"] < span["stop"]
