"""Folder-level operations on any file system that Spark can write to."""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import compress
from uuid import uuid4

from pyspark.sql import SparkSession

from postloom.session import get_shared_folder

logger = logging.getLogger(__name__)

# On an object store, each call is a network round trip and a rename is a copy.
MAX_PARALLEL_CALLS = 32
CALLS_PER_THREAD = 4


def unique_name() -> str:
    """Generate a unique name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"


def output_folder(spark: SparkSession, path: str | None = None) -> str:
    """Return `path` if given, otherwise a new path in the cluster's shared folder."""
    folder = (
        path.rstrip("/")
        if path
        else f"{get_shared_folder(spark)}/postloom-{unique_name()}"
    )
    logger.info("Writing under %s", folder)
    return folder


class FileSystem:
    """Wraps the Hadoop file system for `location`. Never overwrites or deletes anything."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(hadoop_conf)

    def qualified(self, path: str) -> str:
        """Return `path` fully qualified with its scheme, and with any '..' resolved."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of the file or folder at `path`."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match `pattern`."""
        return [match.getPath().toString() for match in self._matches(pattern)]

    def visible(self, pattern: str) -> list[str]:
        """Return the paths matching `pattern`, excluding those where '*' matched a hidden name."""
        depth = pattern.partition("*")[2].rstrip("/").count("/") + 1
        return [
            path
            for path in self.glob(pattern)
            if all(map(_is_visible, path.split("/")[-depth:]))
        ]

    def children(self, folder: str) -> list[str]:
        """List the non-hidden files and folders in `folder`."""
        paths = (
            entry.getPath().toString()
            for entry in self._fs.listStatus(self._path(folder))
        )
        return list(filter(_is_visible, paths))

    def ancestors(self, path: str) -> Iterator[str]:
        """Yield `path` and its parent folders, nearest first."""
        folder = self._path(path)
        while not folder.isRoot():
            yield folder.toString()
            folder = folder.getParent()

    def existing(self, paths: Iterable[str]) -> list[str]:
        """Filter `paths` to those that exist."""
        paths = list(paths)
        return list(compress(paths, _parallel_map(self.exists, paths)))

    def make_folder(self, path: str) -> None:
        """Create the folder `path` and its parents if they don't exist."""
        self._fs.mkdirs(self._path(path))

    def move_all(self, targets: Mapping[str, str]) -> None:
        """Rename each source to its target, in parallel."""
        _parallel_map(lambda source: self.move(source, targets[source]), list(targets))

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, which must not exist yet."""
        if self.exists(target):
            raise FileExistsError(target)
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"Could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Atomically create a small file."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{unique_name()}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._path(pattern)) or []


class RunFolder(FileSystem):
    """A new folder under `parent`, and the only place where the library deletes files.

    It can't be opened on an existing folder, so everything in it was created by this run.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.path = self.qualified(f"{parent}/run-{unique_name()}")
        if self.exists(self.path) or not self._fs.mkdirs(self._path(self.path)):
            raise OSError(f"Could not create {self.path}")

    def remove(self, *paths: str, within: str | None = None) -> None:
        """Recursively delete `paths`. Raises first if any is outside this folder or `within`."""
        for path in paths:
            for allowed_root in filter(None, (self.path, within)):
                if not f"{self.qualified(path)}/".startswith(
                    f"{self.qualified(allowed_root)}/"
                ):
                    raise PermissionError(
                        f"Nothing is removed, as {path} lies outside {allowed_root}"
                    )
        for path in paths:
            if self.exists(path) and not self._fs.delete(self._path(path), True):
                raise OSError(f"Could not remove {path}")


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[RunFolder]:
    """Yield a temporary folder under `parent` and delete it on exit."""
    folder = RunFolder(spark, parent)
    try:
        yield folder
    finally:
        folder.remove(folder.path)


def _is_visible(path: str) -> bool:
    return not path.rpartition("/")[2].startswith(("_", "."))


def _parallel_map(func: Callable[[str], object], paths: list[str]) -> list:
    num_threads = min(MAX_PARALLEL_CALLS, len(paths) // CALLS_PER_THREAD)
    if num_threads < 2:
        return list(map(func, paths))
    with ThreadPoolExecutor(num_threads) as pool:
        return list(pool.map(func, paths))
