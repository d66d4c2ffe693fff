"""Output directories with atomic commits.

Each write goes to a new directory and is then committed by creating an empty marker file. Nothing is modified in
place, so a job can be interrupted at any point and can read the table it is overwriting. Commit metadata (``facts``),
such as the input consumed, is written before the marker, so it becomes visible atomically with the data.
"""

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

APPEND = "append"
REPLACE = "replace"
# A patch is a dynamic partition overwrite: it replaces only the partitions it contains, such as ``month=202306``.
PATCH = "patch"

_LABEL_PATTERN = r"[\w.-]+"
_COMMIT_MARKER_PATTERN = re.compile(
    rf"(?P<number>\d+)-(?P<mode>{APPEND}|{REPLACE}|{PATCH})-(?P<label>{_LABEL_PATTERN})-[0-9a-f]{{8}}"
)


class ConcurrentWriteError(RuntimeError):
    """Raised when a write is not committed because it conflicts with a concurrent write to the same directory."""


class FileInfo(NamedTuple):
    path: str
    size: int
    modified: int


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path``, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Location:
    """A path on any Hadoop-compatible file system available to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def make_file(self) -> None:
        self._files.create(self._path, False).close()

    def write_json(self, content: dict) -> None:
        """Create a JSON file atomically by writing a hidden temporary file and renaming it."""
        temp_path = Location(
            self._spark, f"{self.path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        )._path
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(json.dumps(content), "ascii"))
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path):
            raise OSError(f"cannot write {self.path}")

    def read_json(self) -> dict:
        stream = self._files.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def names(self) -> list[str]:
        """List the directory's entry names, which must not contain commas. Avoids making a JVM call per entry."""
        if not self.exists():
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return re.findall(
            rf"/{re.escape(self._path.getName())}/([^/,]+)(?:,|}}$)", listing
        )

    def files(self) -> list[FileInfo]:
        """Recursively list the files at this path, skipping those that Spark treats as hidden or in progress."""
        file_infos = []
        pending_paths = [self._path] if self.exists() else []
        while pending_paths:
            for status in self._files.listStatus(pending_paths.pop()):
                path = status.getPath()
                path_str = path.toString()
                if re.search(r"/[_.][^/]*$|\._COPYING_$", path_str):
                    continue
                if status.isDirectory():
                    pending_paths.append(path)
                else:
                    file_infos.append(
                        FileInfo(
                            path_str, status.getLen(), status.getModificationTime()
                        )
                    )
        return sorted(file_infos)


class Commit(NamedTuple):
    """A single write. ``label`` identifies the step that produced it, so a restart can detect completed steps."""

    number: int
    mode: str
    label: str
    path: str

    @property
    def name(self) -> str:
        return self.path.rpartition("=")[2]


def get_summary_path(commit_path: str) -> str:
    """Return a commit's summary path. It is outside the commit directory so readers do not load it as table data."""
    base_path, _, commit_name = commit_path.rpartition("/commit=")
    return f"{base_path}/_summaries/{commit_name}"


class OutputFolder:
    """The commit log and data under one output path. Writes may run concurrently only if they are all appends.

    A *version* is the snapshot after the commit with that number; version 0 precedes the first commit. Paths
    allocated for writing are added to ``created_paths``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        created_paths: set[str] | None = None,
        through: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self._made = set() if created_paths is None else created_paths
        self._through = through
        self._facts: dict[Commit, dict] = {}

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def create(self) -> None:
        Location(self.spark, f"{self.path}/_commits").make_folder()

    def at(self, version: int) -> "OutputFolder":
        """Return a snapshot of the folder as of ``version``, for time-travel reads."""
        return OutputFolder(self.spark, self.path, through=version)

    def commits(self) -> list[Commit]:
        """Return all completed commits, oldest first."""
        commits = self._parsed(Location(self.spark, f"{self.path}/_commits").names())
        return [
            commit
            for commit in commits
            if self._through is None or commit.number <= self._through
        ]

    def version(self) -> int:
        return max((commit.number for commit in self.commits()), default=0)

    def current(self) -> list[Commit]:
        """Return the commits in the current snapshot: the latest full overwrite and all later commits."""
        commits = self.commits()
        start = max(
            (index for index, commit in enumerate(commits) if commit.mode == REPLACE),
            default=0,
        )
        return commits[start:]

    def facts(self, commit: Commit) -> dict:
        if commit not in self._facts:
            metadata_file = Location(
                self.spark, f"{self.path}/_commits/{commit.name}.json"
            )
            self._facts[commit] = (
                metadata_file.read_json() if metadata_file.exists() else {}
            )
        return self._facts[commit]

    def last_facts(self) -> dict:
        """Return the metadata of the latest commit."""
        commits = self.commits()
        return self.facts(commits[-1]) if commits else {}

    def recall(self, key: str, default: object = None) -> object:
        """Return the metadata value for ``key`` from the latest commit that has it, or ``default``."""
        commit_facts = (self.facts(commit) for commit in reversed(self.commits()))
        return next((facts[key] for facts in commit_facts if key in facts), default)

    def partitions(self) -> dict[str, list[str]]:
        """Map each partition's directory name to the paths that hold its current data."""
        paths_by_partition = {}
        for commit in self.current():
            for name, path in self._partitions_of(commit).items():
                paths_by_partition[name] = (
                    [path]
                    if commit.mode == PATCH
                    else [*paths_by_partition.get(name, []), path]
                )
        return paths_by_partition

    def current_paths(self) -> list[str]:
        """Return the current snapshot's commit directories, or its partition directories if it includes a patch."""
        current_commits = self.current()
        if any(commit.mode == PATCH for commit in current_commits):
            return sorted(
                path for paths in self.partitions().values() for path in paths
            )
        return [commit.path for commit in current_commits]

    def superseded(self, retained_versions: Iterable[int] = ()) -> list[str]:
        """Return the existing directories that neither the current snapshot nor a retained version references."""
        commits = self.commits()
        existing_commits = self._present()
        live_versions = {
            *retained_versions,
            *(commit.number for commit in commits[-1:]),
        }
        live_paths = {
            path
            for version in live_versions
            for path in self.at(version).current_paths()
        }
        live_parent_paths = {path.rpartition("/")[0] for path in live_paths}
        stale_paths = []
        commits_with_summary = self._parsed(
            Location(self.spark, f"{self.path}/_summaries").names()
        )
        for commit in commits:
            if commit.path not in live_paths and commit in existing_commits:
                candidate_paths = (
                    self._partitions_of(commit).values()
                    if commit.path in live_parent_paths
                    else [commit.path]
                )
                stale_paths += sorted(set(candidate_paths) - live_paths)
        return stale_paths + [
            get_summary_path(commit.path)
            for commit in sorted(set(commits_with_summary) & set(commits[:-1]))
        ]

    def unfinished(self) -> list[Commit]:
        """Return the uncommitted writes, which were either interrupted or are still in progress."""
        return sorted(self._present() - set(self.commits()))

    @contextmanager
    def writing(
        self, label: str, mode: str = REPLACE, facts: dict | None = None
    ) -> Iterator[str]:
        """Yield a new directory path to write to, and commit it if the block exits without an error.

        The block may add entries to ``facts`` before the commit.
        """
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label holds only letters, digits, '_', '.' and '-', not {label!r}"
            )
        prior_commits = set(self.commits())
        commit_name = (
            f"{len(prior_commits) + 1:08d}-{mode}-{label}-{uuid.uuid4().hex[:8]}"
        )
        path = self._folder(commit_name)
        self._made.update([path, get_summary_path(path)])
        yield path
        if facts:
            Location(self.spark, f"{self.path}/_commits/{commit_name}.json").write_json(
                facts
            )
        if any(
            {mode, commit.mode} != {APPEND}
            for commit in set(self.commits()) - prior_commits
        ):
            raise ConcurrentWriteError(
                f"another job wrote to {self.path} during {label}; one would hide the other's rows"
            )
        Location(self.spark, f"{self.path}/_commits/{commit_name}").make_file()

    def note(self, label: str, **facts: object) -> None:
        """Create a metadata-only commit with the given label and ``facts``."""
        with self.writing(label, APPEND, facts):
            pass

    def _parsed(self, names: Iterable[str]) -> list[Commit]:
        matches = filter(None, map(_COMMIT_MARKER_PATTERN.fullmatch, names))
        return sorted(
            Commit(
                int(match["number"]),
                match["mode"],
                match["label"],
                self._folder(match[0]),
            )
            for match in matches
        )

    def _present(self) -> set[Commit]:
        return set(
            self._parsed(
                name.removeprefix("commit=")
                for name in Location(self.spark, self.path).names()
            )
        )

    def _partitions_of(self, commit: Commit) -> dict[str, str]:
        return {
            name: f"{commit.path}/{name}"
            for name in Location(self.spark, commit.path).names()
            if "=" in name
        }

    def _folder(self, commit_name: str) -> str:
        return f"{self.path}/commit={commit_name}"
