"""Access to the tables, exports and metadata under one output root."""

from collections.abc import Callable, Collection
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import SparkSession

from leadloom.functions.sql import is_in
from leadloom.sinks.folders import ConcurrentWriteError, Location, OutputFolder

_FINISHED_RUNS = "finished_runs"
_DEPARTURES = "departures"


class ProjectSet(NamedTuple):
    """A set of projects, identified by id in the CRM tables and by name in the ad tables."""

    ids: Collection[str] = ()
    names: Collection[str] = ()

    def own(self, columns: Collection[str]) -> str:
        """Build a null-safe SQL predicate matching these projects' rows in a table with the given ``columns``.

        The quarantine table's ``project`` column holds a name if ``feed`` is an ad platform, and an id otherwise.
        """
        feed_predicate = f"IF(feed IN ('social', 'search'), {is_in('project', self.names)}, {is_in('project', self.ids)})"
        predicates = {
            "project_id": is_in("project_id", self.ids),
            "project_name": is_in("project_name", self.names),
            "project": feed_predicate if "feed" in columns else "false",
        }
        return f"({' OR '.join(['false', *(predicates[name] for name in predicates if name in columns)])}) <=> true"


class PublishedSnapshot(NamedTuple):
    """The state visible to readers: each table's version as of the last completed run that wrote it.

    ``inputs`` is that run's input folder, which contains the inherited rows. The tables are registered in ``databases``.
    """

    versions: dict[str, int]
    inputs: str | None
    databases: list[str]


class Store:
    """The output folders under ``root``. ``made`` tracks the paths written through this instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self.made: set[str] = set()

    def folder(self, name: str) -> OutputFolder:
        return OutputFolder(self.spark, f"{self.root}/{name}", self.made)

    def folders(self) -> list[OutputFolder]:
        return [
            self.folder(name)
            for name in sorted(Location(self.spark, self.root).names())
        ]

    def shown(self) -> PublishedSnapshot:
        metadata = self.folder(_FINISHED_RUNS).last_facts()
        return (
            PublishedSnapshot(**metadata)
            if metadata
            else PublishedSnapshot({}, None, [])
        )

    def show(
        self, update_fn: Callable[[PublishedSnapshot], PublishedSnapshot]
    ) -> PublishedSnapshot:
        """Atomically update the published snapshot for all tables. On a write conflict, retry from the latest one."""
        while (snapshot := self.shown()) != update_fn(snapshot):
            metadata = {}
            with suppress(ConcurrentWriteError), self.folder(_FINISHED_RUNS).writing(
                "shown", facts=metadata
            ):
                metadata.update(update_fn(self.shown())._asdict())
        return snapshot

    def departures(self) -> OutputFolder:
        """Return the log of completed offboardings. Each entry lists the offboarded project ``ids`` and ``names``."""
        return self.folder(_DEPARTURES)

    def departed(self) -> ProjectSet:
        offboarding_log = self.departures()
        entries = [
            offboarding_log.facts(commit) for commit in offboarding_log.commits()
        ]
        return ProjectSet(
            *(
                sorted({project for entry in entries for project in entry[field]})
                for field in ProjectSet._fields
            )
        )
