"""Lightweight metadata operations on any file system Spark supports, through the Hadoop FileSystem API."""

import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_MAX_PARALLEL_MOVES = 8


class Files:
    """A Hadoop FileSystem wrapper that resolves paths relative to a root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._made_here: set[str] = set()

    def url(self, path: str) -> str:
        """Return the full path for use with Spark readers and writers."""
        return f"{self.root}/{path}" if path else self.root

    def qualified_root(self) -> str:
        """Return the root as an absolute path including the file system scheme."""
        return self._system.makeQualified(self._path("")).toString()

    def exists(self, path: str = "") -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._path(path))

    def names(self, directory: str = "") -> list[str]:
        """List sorted entry names, excluding those Spark treats as hidden; empty if the directory is missing."""
        entries = (
            self._system.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        return sorted(
            name
            for entry in entries
            if not (name := entry.getPath().getName()).startswith(("_", "."))
        )

    def data_files(self, directory: str) -> Iterator[str]:
        """Yield file paths relative to ``directory``, recursing into Hive-style partitions."""
        for name in self.names(directory):
            yield from (
                (f"{name}/{child}" for child in self.data_files(f"{directory}/{name}"))
                if "=" in name
                else [name]
            )

    def size(self, path: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def modified(self, path: str) -> int:
        """Return a file's modification time in epoch milliseconds."""
        return self._system.getFileStatus(self._path(path)).getModificationTime()

    def set_modified(self, path: str, millis: int) -> None:
        """Set a file's modification time. Object stores ignore this."""
        self._system.setTimes(self._path(path), millis, -1)

    def make_folder(self, path: str = "") -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str = "") -> str:
        """Read a small UTF-8 file into a string."""
        try:
            stream = self._system.open(self._path(path))
            try:
                return bytes(stream.readAllBytes()).decode()
            finally:
                stream.close()
        except Py4JJavaError as error:
            raise OSError(f"cannot read {self.url(path)}") from error

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        if self.exists(path):
            raise FileExistsError(self.url(path))
        directory, separator, _ = path.rpartition("/")
        temp_path = f"{directory}{separator}_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, path: str, new_path: str, target: "Files | None" = None) -> None:
        """Rename a file or directory, optionally into another root on the same file system."""
        destination = (target or self)._path(new_path)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._path(path), destination):
            raise OSError(f"cannot move {self.url(path)} to {destination.toString()}")

    def move_all(
        self, renames: Mapping[str, str], target: "Files | None" = None
    ) -> None:
        """Rename paths in parallel. Missing sources are skipped so that retries are idempotent."""

        def move_if_exists(path: str) -> None:
            if self.exists(path):
                self.move(path, renames[path], target)

        with ThreadPoolExecutor(_MAX_PARALLEL_MOVES) as pool:
            list(pool.map(move_if_exists, renames))

    def merge(
        self, source_dir: str, destination_dir: str, target: "Files | None" = None
    ) -> None:
        """Merge one directory into another, moving new partitions whole and existing ones file by file."""

        def plan_moves(source: str, destination: str) -> Iterator[tuple[str, str]]:
            for name in self.names(source):
                pair = f"{source}/{name}", f"{destination}/{name}".lstrip("/")
                partition_exists = "=" in name and (target or self).exists(pair[1])
                yield from plan_moves(*pair) if partition_exists else [pair]

        self.move_all(dict(plan_moves(source_dir, destination_dir)), target)

    def scratch_name(self, prefix: str) -> str:
        """Generate a unique temporary directory path and register it so that ``discard`` can delete it."""
        path = f"{prefix}{uuid.uuid4().hex}"
        self._made_here.add(path)
        return path

    def discard(self, path: str) -> None:
        """Delete a path from this instance's ``scratch_name``, or a direct child of one. Ignore other paths."""
        if path in self._made_here or path.rpartition("/")[0] in self._made_here:
            self._made_here.discard(path)
            self._system.delete(self._path(path), True)

    def _path(self, path: str):
        return self._new_path(self.url(path))
