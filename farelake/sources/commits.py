"""Commit protocol for staged Parquet files, so that an interrupted job neither loses nor duplicates rows.

Spark's append and overwrite modes leave a table partially updated if the application dies during the
commit, and a rerun cannot tell what was applied. Jobs therefore write to a staging directory, record
the pending changes in a commit file, and only then rename the data files into place. Without a commit
file the table is unchanged; with one, the next writer completes the renames.

Renames need not be atomic. They may copy and then delete, file by file, as on an object store: a file
already at its destination is not moved again, and a commit resumes from the latest phase it reached.

Nothing is deleted: superseded files stay in the table's ``_replaced`` directory, so a bad run can be
rolled back. Each table supports a single writer at a time.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from urllib.parse import quote

from farelake.sources.storage import Storage

# Commit phases. Each is a directory that the commit file moves through as the commit progresses.
_CLEARING = "clearing"
_FILLING = "filling"
_DONE = "done"

# Hidden table directories for uncommitted and superseded files.
STAGING, REPLACED = "_staging", "_replaced"


@dataclass(frozen=True)
class StagedChange:
    """An uncommitted write stored in ``staged``. Entries are table-relative paths of date partitions or files."""

    table: str
    location: str
    staged: str
    added: list[str]
    replaced: list[str]


def generate_unique_name() -> str:
    """Generate a unique file or directory name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"


class CommitLog:
    """A table's commit log. ``on_published`` is called with each change once its files are in place."""

    def __init__(
        self,
        storage: Storage,
        log_dir: str,
        on_published: Callable[[StagedChange], None],
    ):
        self._storage = storage
        self._folder = log_dir
        self._on_published = on_published

    def is_done(self, key: str) -> bool:
        """Return whether a commit with this key has completed."""
        return self._has_done(_commit_file_name(key))

    def unfinished(self) -> list[tuple[str, str]]:
        """Return the phase and file name of each incomplete commit."""
        phases = {
            name: phase
            for phase in (_CLEARING, _FILLING)
            for name in self._storage.names(f"{self._folder}/{phase}")
        }
        return [
            (phase, name) for name, phase in phases.items() if not self._has_done(name)
        ]

    def commit(self, changes: Sequence[StagedChange], key: str | None = None) -> None:
        """Commit the changes together: if interrupted, either all or none of them take effect after recovery."""
        temp_path = f"{changes[0].staged}/_note"
        commit_file = _commit_file_name(key or generate_unique_name())
        self._storage.write_text(
            temp_path, json.dumps([asdict(change) for change in changes])
        )
        phase = _CLEARING if any(change.replaced for change in changes) else _FILLING
        self._file_under(temp_path, phase, commit_file)
        self._finish(changes, phase, commit_file)

    def recover(self) -> None:
        """Complete any commits left by an interrupted writer."""
        for phase, commit_file in self.unfinished():
            raw_changes = json.loads(
                self._storage.read_text(f"{self._folder}/{phase}/{commit_file}")
            )
            self._finish(
                [StagedChange(**change) for change in raw_changes], phase, commit_file
            )

    def _has_done(self, commit_file: str) -> bool:
        return self._storage.exists(f"{self._folder}/{_DONE}/{commit_file}")

    def _finish(
        self, changes: Sequence[StagedChange], phase: str, commit_file: str
    ) -> None:
        if phase == _CLEARING:
            for change in changes:
                self._set_aside(change)
            self._file_under(
                f"{self._folder}/{_CLEARING}/{commit_file}", _FILLING, commit_file
            )
        for change in changes:
            self._storage.move_all(self._moves(change.staged, change.location))
            self._on_published(change)
        self._file_under(f"{self._folder}/{_FILLING}/{commit_file}", _DONE, commit_file)

    def _file_under(self, source: str, phase: str, commit_file: str) -> None:
        self._storage.make_folder(f"{self._folder}/{phase}")
        self._storage.move(source, f"{self._folder}/{phase}/{commit_file}")

    def _set_aside(self, change: StagedChange) -> None:
        archive_dir = f"{change.location}/{REPLACED}/{generate_unique_name()}"
        remaining = [
            name
            for name in change.replaced
            if self._storage.exists(f"{change.location}/{name}")
        ]
        for directory in {
            posixpath.dirname(f"{archive_dir}/{name}") for name in remaining
        }:
            self._storage.make_folder(directory)
        self._storage.move_all(
            {f"{change.location}/{name}": f"{archive_dir}/{name}" for name in remaining}
        )

    def _moves(self, source: str, target: str) -> dict[str, str]:
        """Plan renames for the entries still in ``source``. File names are unique; partitions may need merging."""
        moves = {}
        existing = set(self._storage.names(target))
        for name in self._storage.names(source):
            if name not in existing:
                moves[f"{source}/{name}"] = f"{target}/{name}"
            elif "=" in name:
                moves |= self._moves(f"{source}/{name}", f"{target}/{name}")
        return moves


def _commit_file_name(key: str) -> str:
    return f"commit-{quote(key, safe='')}.json"
