"""List and rename files on the file systems configured in Spark. This module never reads or writes table data."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import SparkSession


class Storage:
    """Wrapper for the Hadoop FileSystem calls needed to commit a write.

    Object stores implement a rename as a server-side copy. For those, increase ``renames_at_once`` up to the
    client's connection pool size.
    """

    def __init__(self, spark: SparkSession, renames_at_once: int = 8):
        self._renames_at_once = renames_at_once
        self._scratch: tuple[str, ...] = ()
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._settings), path

    def qualify(self, location: str) -> str:
        """Return the location as a fully qualified path, including its scheme."""
        fs, path = self._resolve(location)
        return fs.makeQualified(path).toString().rstrip("/")

    def uri(self, location: str) -> str:
        """Return the location as a percent-encoded URI, as Spark reports it in ``_metadata.file_path``."""
        return self._path(self.qualify(location)).toUri().toString().rstrip("/")

    def exists(self, location: str) -> bool:
        """Return whether a file or directory exists at the location."""
        fs, path = self._resolve(location)
        return fs.exists(path)

    def names(self, directory: str) -> list[str]:
        """List a directory's entries, excluding those Spark treats as hidden (prefixed with ``_`` or ``.``)."""
        fs, path = self._resolve(directory)
        entries = (
            (status.getPath().getName() for status in fs.listStatus(path))
            if fs.exists(path)
            else ()
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, path = self._resolve(directory)
        if not fs.mkdirs(path):
            raise OSError(f"could not create {directory}")

    def make_scratch(self, directory: str) -> None:
        """Create a new scratch directory whose contents ``delete_scratch`` is allowed to delete."""
        if self.exists(directory):
            raise FileExistsError(directory)
        self.make_folder(directory)
        self._scratch += (f"{self.qualify(directory)}/",)

    def delete_scratch(self, directory: str) -> None:
        """Delete a directory, raising unless it is under one that this instance created with ``make_scratch``."""
        if not self.qualify(directory).startswith(self._scratch):
            raise PermissionError(f"{directory} was not made by this run")
        fs, path = self._resolve(directory)
        fs.delete(path, True)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        fs, path = self._resolve(source)
        if not fs.rename(path, self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def move_all(self, moves: Mapping[str, str]) -> None:
        """Run renames concurrently, since they are I/O-bound on remote storage."""
        with ThreadPoolExecutor(self._renames_at_once) as pool:
            list(pool.map(self.move, moves.keys(), moves.values()))

    def write_text(self, location: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        fs, path = self._resolve(location)
        with closing(fs.create(path, False)) as stream:
            stream.write(bytearray(text.encode()))

    def read_text(self, location: str) -> str:
        """Read a small text file."""
        fs, path = self._resolve(location)
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()
