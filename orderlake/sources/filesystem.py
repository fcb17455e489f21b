"""Hadoop file system operations that Spark's readers and writers do not provide."""

import posixpath
import re
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

Move = tuple[str, str]

# Renames are I/O-bound, so many can run concurrently.
_MAX_CONCURRENT_RENAMES = 32
_RENAMES_PER_THREAD = 8


def glob_escaped(path: str) -> str:
    """Escape glob metacharacters so that readers match ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """The Hadoop file system for ``root``, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own_folders: set[str] = set()
        self._own_files: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def glob(self, pattern: str) -> list[str]:
        statuses = self._hadoop.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def has_data_files(self, folder: str) -> bool:
        """Check whether ``folder`` contains a file visible to Spark, stopping at the first one."""
        return self.exists(folder) and any(
            is_file or self.has_data_files(f"{folder}/{name}")
            for name, is_file in self._visible_entries(folder)
        )

    def data_files(self, folder: str) -> Iterator[str]:
        """Recursively yield the files under ``folder`` that are visible to Spark."""
        for name, is_file in self._visible_entries(folder):
            yield from (
                [f"{folder}/{name}"] if is_file else self.data_files(f"{folder}/{name}")
            )

    def make_folder(self, path: str) -> None:
        if not self.exists(path):
            self._hadoop.mkdirs(self._path(path))

    def make_own_folder(self, parent: str, prefix: str) -> str:
        """Create a unique folder owned by this instance. Only owned folders can be deleted."""
        folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(folder)
        self._own_folders.add(folder)
        return folder

    def remove_own_folder(self, folder: str) -> None:
        """Delete a folder that this instance created with :meth:`make_own_folder`."""
        if folder not in self._own_folders:
            raise PermissionError(f"{folder} was not made by this run")
        self._hadoop.delete(self._path(folder), True)
        self._own_folders.remove(folder)

    def remember_own_files(self, staging_folder: str) -> None:
        """Track the files under ``staging_folder``, a direct child of an owned folder, as owned.

        Relative paths are enough to identify them because Spark generates unique file names.
        """
        if posixpath.dirname(staging_folder) not in self._own_folders:
            raise PermissionError(f"{staging_folder} was not made by this run")
        self._own_files.update(
            path.removeprefix(f"{staging_folder}/")
            for path in self.data_files(staging_folder)
        )

    def remove_own_files(self, folder: str, paths: Collection[str]) -> None:
        """Delete ``paths`` under ``folder``, skipping any that this instance does not own."""
        for path in self._own_files.intersection(paths):
            self._hadoop.delete(self._path(f"{folder}/{path}"), False)
            self._own_files.remove(path)

    def rename(self, source: str, target: str) -> None:
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def rename_all(self, moves: Sequence[Move]) -> None:
        """Rename paths concurrently. Each target's parent folder must already exist."""
        _run_in_parallel(self.rename, moves)

    def move_files(self, moves: Sequence[Move]) -> None:
        """Move files, skipping missing sources so that a retry completes an interrupted move."""

        def move_if_exists(source: str, target: str) -> None:
            if self.exists(source):
                self.rename(source, target)

        for folder in {posixpath.dirname(target) for _, target in moves}:
            self.make_folder(folder)
        _run_in_parallel(move_if_exists, moves)

    def move_folder(self, source: str, target: str) -> None:
        """Move a folder, or merge its data files into an existing target.

        Retrying completes an interrupted move.
        """
        if self.exists(source):
            self.make_folder(posixpath.dirname(target))
            self.rename_all(list(self._fewest_moves(source, target)))

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        temp_path = f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        self.rename(temp_path, path)

    def _fewest_moves(self, source: str, target: str) -> Iterator[Move]:
        if not self.exists(target):
            yield source, target
            return
        for name, is_file in self._visible_entries(source):
            move = f"{source}/{name}", f"{target}/{name}"
            yield from [move] if is_file else self._fewest_moves(*move)

    def _visible_entries(self, folder: str) -> Iterator[tuple[str, bool]]:
        """Yield ``(name, is_file)`` for each entry that Spark does not treat as hidden."""
        for status in self._hadoop.listStatus(self._path(folder)):
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                yield name, status.isFile()


def _run_in_parallel(action: Callable[[str, str], None], moves: Sequence[Move]) -> None:
    num_threads = min(len(moves) // _RENAMES_PER_THREAD + 1, _MAX_CONCURRENT_RENAMES)
    with ThreadPoolExecutor(num_threads) as pool:
        list(pool.map(lambda move: action(*move), moves))
