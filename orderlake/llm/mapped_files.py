"""Store named arrays in a single file in the shared folder for tasks to memory-map."""

import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.fs

_LOCAL_SCHEME = "file:"


def write_arrays(path: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write an Arrow file atomically, so that a retried task can safely overwrite it."""
    columns = {
        name: pa.LargeListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    batch = pa.record_batch(columns)
    fs, path = _resolve_filesystem(path)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)
    fs.move(temp_path, path)


def mmap_arrays(path: str) -> dict[str, np.ndarray]:
    """Return read-only views of the arrays. Files on unmounted storage are downloaded in full."""
    fs, path = _resolve_filesystem(path)
    with fs.open_input_file(path) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if path.startswith(_LOCAL_SCHEME):
        local_path = "/" + path.removeprefix(_LOCAL_SCHEME).lstrip("/")
        return pyarrow.fs.LocalFileSystem(use_mmap=True), local_path
    return pyarrow.fs.FileSystem.from_uri(path)
