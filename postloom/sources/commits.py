"""A commit log of small numbered files that track a table's active folders.

Changes are written to new folders and then recorded in the next commit file. A job that fails
before committing leaves the previous state intact, and readers are unaffected.
"""

import json
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from postloom.sources.files import FileSystem, unique_name

COMMITS_DIR = "_commits"
REWRITTEN_DIR = "_rewritten"


@dataclass(frozen=True)
class Commit:
    """A table snapshot: its data folders and the labels of the changes applied so far."""

    version: int = 0
    folders: list[str] = field(default_factory=list)
    labels: list[str] = field(default_factory=list)


class CommitLog:
    """The commit log of the table at `root`. If two writers race, the later one fails."""

    def __init__(self, spark: SparkSession, root: str):
        self.files = FileSystem(spark, root)
        self.root = self.files.qualified(root)

    def current(self) -> Commit:
        """Return the latest commit, or version 0. Uses binary search to avoid listing the log."""

        def is_missing(version: int) -> bool:
            return not self.files.exists(self._path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return self.at(
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def at(self, version: int) -> Commit:
        """Return the commit for `version`."""
        if not version:
            return Commit()
        return Commit(**json.loads(self.files.read_text(self._path(version))))

    def commit(
        self, base_commit: Commit, folders: Iterable[str], labels: Sequence[str] = ()
    ) -> Commit:
        """Write and return the commit that follows `base_commit`."""
        commit = Commit(
            base_commit.version + 1, list(folders), [*base_commit.labels, *labels]
        )
        self.files.create_text(self._path(commit.version), json.dumps(asdict(commit)))
        return commit

    def folders(self, pattern: str) -> list[str]:
        """Return the paths that match `pattern`, relative to the table root."""
        matches = self.files.glob(f"{self.root}/{pattern}")
        return [path.removeprefix(f"{self.root}/") for path in matches]

    def _path(self, version: int) -> str:
        return f"{self.root}/{COMMITS_DIR}/{version:012d}.json"


class FolderRewrites(CommitLog):
    """Tracks copy-on-write folder rewrites in a file-based table. Old files are left untouched.

    `<root>/<folder>` is rewritten to `<root>/_rewritten/revision=<id>/<folder>`. The library's
    readers and the catalog resolve the new location. Reading the root directly returns the old files.
    """

    @staticmethod
    def new_revision(suffix: str = "") -> str:
        """Return a unique revision path, relative to the root, for staging replacement folders."""
        return f"{REWRITTEN_DIR}/revision={unique_name()}{suffix}"

    @staticmethod
    def home_of(folder: str) -> str:
        """Return the original relative path of `folder`, stripping any revision prefix."""
        return (
            folder.split("/", 2)[2]
            if folder.startswith(f"{REWRITTEN_DIR}/")
            else folder
        )

    def switch(self, base_commit: Commit, folders: Iterable[str]) -> None:
        """Atomically activate the given revision folders. A missing folder is treated as empty."""
        replacements = {self.home_of(folder): folder for folder in folders}
        for original in replacements:
            self.files.make_folder(f"{self.root}/{original}")
        if replacements:
            active = {
                self.home_of(folder): folder for folder in base_commit.folders
            } | replacements
            self.commit(base_commit, active.values())

    def resolve(self, paths: Iterable[str]) -> list[str]:
        """Resolve fully qualified `paths` under the root to their current locations."""
        rewritten = {
            f"{self.root}/{self.home_of(folder)}/": folder
            for folder in self.current().folders
        }

        def resolve_path(path: str) -> list[str]:
            for original, folder in rewritten.items():
                if f"{path}/".startswith(original):
                    return [f"{self.root}/{folder}"]
                if original.startswith(f"{path}/"):
                    return [
                        resolved
                        for child in self.files.children(path)
                        for resolved in resolve_path(child)
                    ]
            return [path]

        return self.files.existing(
            dict.fromkeys(resolved for path in paths for resolved in resolve_path(path))
        )


def resolve_current_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Resolve a glob over one table's folders to their current locations, skipping hidden ones."""
    fs = FileSystem(spark, pattern)
    matches = fs.visible(pattern)
    for folder in fs.ancestors(matches[0]) if matches else ():
        if fs.exists(f"{folder}/{REWRITTEN_DIR}"):
            return FolderRewrites(spark, folder).resolve(matches)
    return matches
