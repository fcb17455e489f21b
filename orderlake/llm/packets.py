"""Shuffle billions of small integer records without the overhead of one Spark row per record.

A *block* of documents sends each *shard* one packet: a row whose payload holds all its records for
that shard, encoded as varints. A shard responds with the same number of records in the same order,
so response records need no join key. Spark handles partitioning, spilling and retries as usual.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderlake.llm.arrays import (
    to_binary_column,
    rebatch_by_size,
    flatten_bytes,
    lengths_to_offsets,
    runs,
)

PACKET_SCHEMA = "block long, shard int, records long, payload binary"

Fields = Sequence[np.ndarray]

_CHUNK_SIZE = 1 << 16
_LOOKUP_BATCH_BYTES = 4 << 20


def encode(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative integers as LEB128 varints, returning the bytes and each varint's size."""
    chunks = [np.empty(0, np.uint8)]
    sizes = np.ones(len(numbers), np.uint8)
    for start in range(0, len(numbers), _CHUNK_SIZE):
        remaining = numbers[start : start + _CHUNK_SIZE]
        chunk_sizes = sizes[start : start + _CHUNK_SIZE]
        for bits in range(7, int(remaining.max()).bit_length(), 7):
            chunk_sizes += remaining >= 1 << bits
        offsets = lengths_to_offsets(chunk_sizes)
        data = np.empty(offsets[-1], np.uint8)
        offsets = offsets[:-1]
        while len(remaining):
            has_more = remaining > 0x7F
            data[offsets] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
            active_idx = has_more.nonzero()[0]
            remaining = remaining[active_idx] >> 7
            offsets = offsets[active_idx] + 1
        chunks.append(data)
    return np.concatenate(chunks), sizes


def decode(data: np.ndarray) -> np.ndarray:
    """Decode the LEB128 varints produced by :func:`encode`."""
    numbers = np.empty(np.count_nonzero(data < 0x80), np.int64)
    start = n_decoded = 0
    while n_decoded < len(numbers):
        chunk = data[start : start + _CHUNK_SIZE]
        offsets = (chunk < 0x80).nonzero()[0]
        chunk = chunk[: offsets[-1] + 1]
        decoded = numbers[n_decoded : n_decoded + len(offsets)]
        decoded[:] = chunk[offsets]
        active_idx = np.arange(len(offsets))
        while len(active_idx):
            # For the first varint, index -1 wraps to the chunk's last byte, which is also a terminator.
            prev_bytes = chunk[offsets - 1]
            continuation_idx = (prev_bytes > 0x7F).nonzero()[0]
            active_idx = active_idx[continuation_idx]
            offsets = offsets[continuation_idx] - 1
            decoded[active_idx] = (
                decoded[active_idx] << 7 | prev_bytes[continuation_idx] & 0x7F
            )
        start = start + len(chunk)
        n_decoded = n_decoded + len(decoded)
    return numbers


def encode_numbers(numbers: np.ndarray) -> pa.Array:
    """Encode ``numbers`` as a single-row binary column."""
    data, _ = encode(numbers)
    return to_binary_column(data, np.array([0, len(data)]))


def decode_numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode all rows of a binary column into one integer array."""
    return decode(flatten_bytes(column)[0])


def decode_fields(packets: pa.Table, n_fields: int) -> np.ndarray:
    """Decode the records in ``packets`` into ``n_fields`` arrays, one per field."""
    return decode_numbers(packets["payload"]).reshape(-1, n_fields).T


class Route:
    """Hash partitioning of one block's records across shards."""

    def __init__(
        self, block: pa.Table | pa.RecordBatch, hashes: np.ndarray, n_shards: int
    ):
        shard_ids = (hashes % hashes.dtype.type(n_shards)).astype(
            np.min_scalar_type(n_shards)
        )
        self._block = block["block"][0].as_py()
        self._order = np.argsort(shard_ids, kind="stable")
        self._targets = shard_ids[self._order]

    def send(self, fields: Fields) -> pa.RecordBatch:
        starts, record_counts = runs(self._targets)
        columns = {
            "block": np.full(len(starts), self._block, np.int64),
            "shard": self._targets[starts].astype(np.int32),
            "records": record_counts,
            "payload": _encode_payloads(
                _as_records(fields).take(self._order, axis=0), record_counts
            ),
        }
        return pa.record_batch(columns)

    def receive(self, responses: pa.Table, n_fields: int) -> np.ndarray:
        """Decode the response fields and restore the original record order."""
        fields = np.empty((n_fields, len(self._order)), np.int64)
        for field, values in zip(
            fields, decode_fields(responses.sort_by("shard"), n_fields)
        ):
            field[self._order] = values
        return fields


def build_responses(requests: pa.Table, fields: Fields) -> pa.Table:
    """Build response packets with one record from ``fields`` for each record in ``requests``."""
    payloads = _encode_payloads(_as_records(fields), requests["records"].to_numpy())
    return requests.drop_columns("payload").append_column("payload", payloads)


def serve_lookups(
    requests: DataFrame, n_fields: int, lookup_fn: Callable[[int, np.ndarray], Fields]
) -> DataFrame:
    """Respond to every request record using ``lookup_fn(shard, fields)``, in bounded batches.

    Any task can serve any shard, so adaptive query execution can split skewed shards.
    """

    def serve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "payload", _LOOKUP_BATCH_BYTES):
            shard_ids = batch["shard"].to_numpy()
            for start, count in zip(*runs(shard_ids)):
                shard_requests = batch.slice(start, count)
                results = lookup_fn(
                    int(shard_ids[start]), decode_fields(shard_requests, n_fields)
                )
                yield from build_responses(shard_requests, results).to_batches()

    rebalanced = requests.hint("rebalance", "shard").sortWithinPartitions("shard")
    return rebalanced.mapInArrow(serve_partition, PACKET_SCHEMA)


def build_requests(
    blocks: DataFrame, request_fn: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    """Build request packets by applying ``request_fn`` to each row of ``blocks``."""

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(batch.num_rows):
                yield request_fn(batch.slice(row_idx, 1))

    return blocks.mapInArrow(generate_requests, PACKET_SCHEMA)


def empty_packets(spark: SparkSession, n_shards: int) -> DataFrame:
    """Return one empty packet per shard, for steps that must process every shard."""
    return spark.range(n_shards).selectExpr(
        "-1L AS block", "int(id) AS shard", "0L AS records", "X'' AS payload"
    )


def cogroup_responses(
    blocks: DataFrame,
    responses: DataFrame,
    merge_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each block with its responses and apply ``merge_fn`` to produce the output rows."""
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(merge_fn, schema)
    )


def _as_records(fields: Fields) -> np.ndarray:
    max_value = max(int(field.max(initial=0)) for field in fields)
    return np.stack(
        fields, axis=1, dtype=np.min_scalar_type(max_value), casting="unsafe"
    )


def _encode_payloads(records: np.ndarray, counts: np.ndarray) -> pa.Array:
    data, sizes = encode(records.ravel())
    packet_starts = lengths_to_offsets(counts)[:-1] * records.shape[1]
    return to_binary_column(
        data, lengths_to_offsets(np.add.reduceat(sizes, packet_starts, dtype=np.uint32))
    )
