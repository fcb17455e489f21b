"""Crash-safe commits of staged files to a table, without losing or duplicating rows.

A swap is a fixed sequence of moves: archive individually replaced files, archive each replaced
partition and move in its replacement, then add all remaining staged files. A manifest in the
staging directory lists the replaced paths, and its file name records the next move. Moves are
idempotent, so the next job resumes from the manifest. Until one is written, the table is unchanged.

Files from earlier runs are never deleted. They are archived under ``_retired``, which readers
ignore, so that a change can be inspected or rolled back.
"""

import json
import logging
import posixpath
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from functools import partial

from orderlake.sources.filesystem import FileSystem

log = logging.getLogger(__name__)

STAGING, RETIRED = "_staging", "_retired"
_NEXT_MOVE, _FINISHED = "next-move-", "finished"


class Swap:
    """A resumable commit of the files staged under ``rows_path`` to the table at ``table_path``."""

    def __init__(self, files: FileSystem, table_path: str, folder: str):
        self._files = files
        self._table_path = table_path
        self._folder = folder
        self._archive = f"{table_path}/{RETIRED}/{posixpath.basename(folder)}"
        self.rows_path = f"{folder}/rows"

    def run(self, folders: Collection[str] = (), files: Collection[str] = ()) -> None:
        """Commit the staged files, replacing the given partition directories and files.

        Replaced files that were published by the same run are intermediate output and are deleted.
        """
        emptied_dirs = self._folders_emptied_by(files)
        individual_files = [
            file for file in files if posixpath.dirname(file) not in emptied_dirs
        ]
        manifest = {
            "folders": sorted({*folders, *emptied_dirs}),
            "files": sorted(individual_files),
        }
        self._files.create_text(self._note(0), json.dumps(manifest))
        self.resume()
        self._files.remove_own_files(self._archive, files)
        if folders or files:
            log.info("What was replaced is kept under %s", self._archive)

    def is_under_way(self) -> bool:
        """Return whether the swap is in progress, so the table depends on the staged files."""
        return self._next_move() is not None

    def resume(self) -> None:
        start_index = self._next_move()
        manifest = json.loads(self._files.read_text(self._note(start_index)))
        moves = list(self._moves(**manifest))
        for move_index in range(start_index, len(moves)):
            moves[move_index]()
            self._files.rename(self._note(move_index), self._note(move_index + 1))
        self._files.rename(self._note(len(moves)), f"{self._folder}/{_FINISHED}")

    def _folders_emptied_by(self, files: Collection[str]) -> set[str]:
        """Return fully replaced partition directories, which are moved whole so none is left empty."""
        replaced_counts = Counter(
            folder for folder in map(posixpath.dirname, files) if folder
        )
        return {
            folder
            for folder, replaced_count in replaced_counts.items()
            if replaced_count
            == len(list(self._files.data_files(f"{self._table_path}/{folder}")))
        }

    def _moves(
        self, folders: list[str], files: list[str]
    ) -> Iterator[Callable[[], None]]:
        table_path = self._table_path
        move_folder = self._files.move_folder
        if files:
            archive_moves = [
                (f"{table_path}/{file}", f"{self._archive}/{file}") for file in files
            ]
            yield partial(self._files.move_files, archive_moves)
        for folder in folders:
            yield partial(
                move_folder, f"{table_path}/{folder}", f"{self._archive}/{folder}"
            )
            yield partial(
                move_folder, f"{self.rows_path}/{folder}", f"{table_path}/{folder}"
            )
        yield partial(move_folder, self.rows_path, table_path)

    def _next_move(self) -> int | None:
        # Object stores rename by copying, so a crash can leave a stale manifest behind.
        if self._files.exists(f"{self._folder}/{_FINISHED}"):
            return None
        manifest_paths = self._files.glob(self._note("*"))
        return max(
            (int(path.rpartition(_NEXT_MOVE)[2]) for path in manifest_paths),
            default=None,
        )

    def _note(self, move_index: int | str) -> str:
        return f"{self._folder}/{_NEXT_MOVE}{move_index}"


def recover_interrupted_swaps(files: FileSystem, table_path: str) -> None:
    """Complete any swaps left unfinished by an interrupted job."""
    for staging_dir in files.glob(f"{table_path}/{STAGING}/*"):
        swap = Swap(files, table_path, staging_dir)
        if swap.is_under_way():
            log.warning("Finishing the interrupted change %s", staging_dir)
            swap.resume()
