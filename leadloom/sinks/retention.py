"""Retention cleanup for table and export versions that are no longer needed.

A version is retained while it is current, published under the table's name, or leased by a reader.
A stream leases every commit it has not yet read. Leases are stored alongside the table, so they outlive the process.

A job deletes only the folders it created. Versions written by other jobs are still expired, so that
no reader can acquire a new lease on them, and are reported for separate cleanup.
"""

import logging
from collections.abc import Iterable
from typing import NamedTuple

from py4j.protocol import Py4JJavaError

from leadloom.sinks.folders import APPEND, Location, OutputFolder
from leadloom.sinks.store import Store

RETENTION_LOG = "retention_log"

REASON_OTHER_WRITER = "written by another job"
REASON_DELETE_FAILED = "the file system did not remove it"

_AT, _AFTER, _RELEASED = "at", "after", "released"


class VersionLeases:
    """Reader leases on the versions of one folder. Each reader has one lease, and a new lease replaces it."""

    def __init__(self, folder: OutputFolder):
        self._folder = folder
        self._notes = OutputFolder(folder.spark, f"{folder.path}/_holds")
        self._expiries = OutputFolder(folder.spark, f"{folder.path}/_expiries")

    def hold(self, reader_id: str, version: int | None = None) -> int:
        """Lease a version (the current one by default) until the reader releases it, and return its number.

        The lease is recorded before it is validated, and cleanup records its expiry before reading the leases.
        In a race, at least one of the two therefore sees the other.
        """
        version = self._folder.version() if version is None else version
        previous_lease = self._standing().get(reader_id, (_RELEASED, 0))
        if previous_lease != (_AT, version):
            self._note(reader_id, _AT, version)
            if not self._is_whole(version, reader_id):
                self._note(reader_id, *previous_lease)
                raise LookupError(
                    f"version {version} of {self._folder.path} does not exist or has been given up"
                )
        return version

    def follow(self, reader_id: str, after: int) -> None:
        """Lease every commit with a version greater than ``after``, including future commits."""
        if self._standing().get(reader_id) != (_AFTER, after):
            self._note(reader_id, _AFTER, after)

    def release(self, reader_id: str) -> None:
        if reader_id in self._standing():
            self._note(reader_id, _RELEASED, 0)

    def versions(self) -> set[int]:
        """Return the currently leased versions."""
        leases = self._standing().values()
        latest_version = self._folder.version()
        unread_ranges = (
            range(version + 1, latest_version + 1)
            for lease_type, version in leases
            if lease_type == _AFTER
        )
        return {version for lease_type, version in leases if lease_type == _AT}.union(
            *unread_ranges
        )

    def expire(self) -> int:
        """Block new leases on all versions superseded so far, and return the current version."""
        version = self._folder.version()
        if version > self._expired_before():
            self._expiries.note(str(version))
        return version

    def _expired_before(self) -> int:
        return max(
            (int(commit.label) for commit in self._expiries.commits()), default=0
        )

    def _is_whole(self, version: int, reader_id: str) -> bool:
        is_superseded = any(
            commit.number > version and commit.mode != APPEND
            for commit in self._folder.commits()
        )
        is_shared = any(
            lease == (_AT, version)
            for other_id, lease in self._standing().items()
            if other_id != reader_id
        )
        is_expired = (
            is_superseded and version < self._expired_before() and not is_shared
        )
        return 0 <= version <= self._folder.version() and not is_expired

    def _note(self, reader_id: str, lease_type: str, version: int) -> None:
        self._notes.note(f"{reader_id}.{lease_type}.{version}")

    def _standing(self) -> dict[str, tuple[str, int]]:
        entries = (commit.label.rsplit(".", 2) for commit in self._notes.commits())
        latest_leases = {
            reader_id: (lease_type, int(version))
            for reader_id, lease_type, version in entries
        }
        return {
            reader_id: lease
            for reader_id, lease in latest_leases.items()
            if lease[0] != _RELEASED
        }


class CleanupResult(NamedTuple):
    """The deleted folders (``freed``) and the remaining folders or files, each mapped to a reason (``left``)."""

    freed: list[str]
    left: dict[str, str]


def find_removable_folders(store: Store, folder: OutputFolder) -> list[str]:
    """Return the superseded folders of a table or export that no leased or published version needs."""
    return folder.superseded(
        [*VersionLeases(folder).versions(), store.shown().versions.get(folder.name, 0)]
    )


def expire_superseded_versions(
    store: Store, label: str, table_names: Iterable[str] | None = None
) -> CleanupResult:
    """Expire unneeded versions of the given tables (all by default) and delete the folders ``store`` created for them.

    Retained versions are never modified, so this is safe to interrupt at any point. The result is also recorded in
    ``retention_log`` under ``label``.
    """
    result = CleanupResult([], {})
    for folder in (
        store.folders() if table_names is None else map(store.folder, table_names)
    ):
        if not folder.superseded():
            continue
        for path in find_removable_folders(
            store, folder.at(VersionLeases(folder).expire())
        ):
            remaining = _remove_if_owned(store, path)
            result.left.update(remaining)
            if not remaining:
                result.freed.append(path)
    if result.freed or result.left:
        store.folder(RETENTION_LOG).note(label, **result._asdict())
    for path, reason in result.left.items():
        logging.getLogger(__name__).warning("could not free %s: %s", path, reason)
    return result


def _remove_if_owned(store: Store, path: str) -> dict[str, str]:
    """Delete a commit or partition folder if ``store`` created it. Return any remaining paths with the reason."""
    if store.made.isdisjoint([path, path.rpartition("/")[0]]):
        return {path: REASON_OTHER_WRITER}
    folder = Location(store.spark, path)
    reason = REASON_DELETE_FAILED
    try:
        folder.remove()
    except Py4JJavaError as error:
        reason = f"{REASON_DELETE_FAILED}: {error.java_exception.getMessage()}"
    return (
        dict.fromkeys([file.path for file in folder.files()] or [path], reason)
        if folder.exists()
        else {}
    )
