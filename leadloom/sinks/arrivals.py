"""Tables of landed pages that track which pages each load has yet to consume.

Pages arrive in two ways. A *landing* is the data appended to the table by one fetch. A *delivery* is the set of new
input files discovered by a job. Each load records the last landing and delivery it consumed in its own commit
metadata (``facts``). It therefore processes every page exactly once, even across reruns and interruptions, and never
rereads a file.

Files are identified by path, size and modification time. Each delivery also stores an index of page IDs and hashes,
used to deduplicate pages when a file is appended to, copied or merged with others.
"""

import re
import threading
from collections.abc import Sequence
from contextlib import suppress
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from leadloom.functions.sql import literal, is_in
from leadloom.operators.joins import null_safe_join
from leadloom.schemas import LONG, TEXT, TableSpec
from leadloom.session import observed
from leadloom.sinks.files import read_parquet, write_parquet
from leadloom.sinks.folders import (
    APPEND,
    PATCH,
    REPLACE,
    Commit,
    ConcurrentWriteError,
    FileInfo,
    OutputFolder,
)
from leadloom.sinks.tables import Table
from leadloom.sources.inputs import TableInput, no_rows

_PAGE_INDEX_SCHEMA = {"page_id": LONG, "page_hash": LONG}
_BATCH_SUFFIX_PATTERN = r"\.batch\d+"


def get_batch_label(landing_label: str, batch_number: int) -> str:
    """Return the label of an intermediate batch. Loads skip it until the final batch commits as ``landing_label``."""
    return f"{landing_label}.batch{batch_number}"


class Arrival(NamedTuple):
    """A landing (``delivery`` is 0), or a delivery with the last landing that preceded it. Sorts oldest first."""

    landing: int
    delivery: int
    label: str


class PendingLoad(NamedTuple):
    """The arrivals that a load has yet to consume. The load must commit ``facts`` with its write."""

    table: "PageTable"
    arrivals: list[Arrival]
    facts: dict

    def pages(self) -> DataFrame:
        return self.table.pages_of([arrival.label for arrival in self.arrivals])

    def numbered_pages(self) -> DataFrame:
        """Return the pages with a ``landing`` column: the 1-based position of their arrival, oldest first."""
        labels = [arrival.label for arrival in self.arrivals]
        position_expr = f"array_position(CAST(array({', '.join(map(literal, labels))}) AS ARRAY<STRING>), arrival)"
        return self.table.labelled(labels).selectExpr(
            "* EXCEPT (arrival)", f"int({position_expr}) AS landing"
        )


class PageTable(Table):
    """A table of landed pages. Unlike other tables, it keeps reading new input files after it has been overwritten."""

    def __init__(self, folder: OutputFolder, spec: TableSpec, initial: TableInput):
        super().__init__(folder, spec, initial)
        self._deliveries = OutputFolder(self.spark, f"{folder.path}/_deliveries")
        self._receiving = threading.Lock()

    def read(self) -> DataFrame:
        if self.inherits():
            return super().read()
        self.receive()
        stored_df = self._read_folders(self.folder.current_paths())
        return reduce(
            DataFrame.union,
            self._delivered(self._unstored(self._deliveries.commits())),
            stored_df,
        )

    def waiting_for(self, target: Table) -> PendingLoad:
        """Return the completed landings and the deliveries that ``target`` has not consumed yet."""
        self.receive()
        offset_key = f"took_{self.spec.name}"
        arrivals = self.arrivals()
        last_landing, last_delivery = target.folder.recall(offset_key, (0, 0))
        pending = [
            arrival
            for arrival in arrivals
            if (
                arrival.delivery > last_delivery
                if arrival.delivery
                else arrival.landing > last_landing
            )
        ]
        last_landing = max(
            [
                last_landing,
                *(arrival.landing for arrival in pending if not arrival.delivery),
            ]
        )
        return PendingLoad(
            self,
            pending,
            {
                offset_key: [
                    last_landing,
                    max([last_delivery, *(arrival.delivery for arrival in pending)]),
                ]
            },
        )

    def arrivals(self) -> list[Arrival]:
        landings = (
            commit
            for commit in self.folder.commits()
            if commit.mode == APPEND and _get_landing_label(commit) == commit.label
        )
        deliveries = self._deliveries.commits() if self._initial.is_read else []
        return sorted(
            [Arrival(commit.number, 0, commit.label) for commit in landings]
            + [
                Arrival(
                    self._deliveries.facts(commit)["after"], commit.number, commit.name
                )
                for commit in deliveries
            ]
        )

    def receive(self) -> None:
        """Register new or modified input files as a delivery."""
        with self._receiving:
            input_files = set(self._initial.files())
            while input_files - self._known_files().keys():
                # Unlike an append, a patch fails if another job has registered a delivery concurrently.
                facts = {"after": self.folder.version()}
                with suppress(ConcurrentWriteError), self._deliveries.writing(
                    "delivery", PATCH, facts
                ) as path:
                    facts.update(
                        self._indexed(
                            sorted(input_files - self._known_files().keys()), path
                        )
                    )

    def pages_of(self, labels: Sequence[str]) -> DataFrame:
        """Return the pages of the arrivals with the given labels."""
        deliveries = self._unstored(
            [commit for commit in self._deliveries.commits() if commit.name in labels]
        )
        return self._together(
            [
                *(df.drop("arrival") for df in self._stored(labels)),
                *self._delivered(deliveries),
            ]
        )

    def labelled(self, labels: Sequence[str]) -> DataFrame:
        """Like ``pages_of``, with each page's label in an ``arrival`` column. Each delivery is scanned separately."""
        deliveries = self._unstored(
            [commit for commit in self._deliveries.commits() if commit.name in labels]
        )
        delivery_dfs = (
            df.selectExpr("*", f"{literal(delivery.name)} AS arrival")
            for delivery in deliveries
            for df in self._delivered([delivery], among=deliveries)
        )
        return self._together([*self._stored(labels), *delivery_dfs], arrival=TEXT)

    def keep(self, condition: str, label: str) -> None:
        """Retain pages matching ``condition``. Arrival labels are preserved, so loads still see only unconsumed pages."""
        self.receive()
        deliveries = self._deliveries.commits()
        labels = {
            *map(_get_landing_label, self.folder.commits()),
            *(delivery.name for delivery in deliveries),
        }
        retained_df = self.labelled(sorted(labels)).filter(condition)
        with self.writing(
            label, REPLACE, {"stores_deliveries": len(deliveries)}
        ) as path:
            write_parquet(self._declared(retained_df, "arrival"), path)

    def not_stored_by(self, version: int, pages_df: DataFrame) -> DataFrame:
        """Filter out input pages that overwrites up to ``version`` copied into the table. Supports streaming input."""
        stored_deliveries = self._deliveries.commits()[
            : self._stored_deliveries(self.folder.at(version))
        ]
        return (
            self._unindexed(pages_df, stored_deliveries)
            if stored_deliveries
            else pages_df
        )

    def _together(self, dfs: list[DataFrame], **extra_columns: str) -> DataFrame:
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else no_rows(self.spark, self.spec.columns | extra_columns)
        )

    def _stored(self, labels: Sequence[str]) -> list[DataFrame]:
        """Read the given arrivals' stored pages. Labels come from a column for overwrites and the path for appends."""
        current_commits = self.folder.current()
        replaced_labels = {
            *map(_get_landing_label, set(self.folder.commits()) - set(current_commits))
        }
        replaced_labels |= {
            commit.name
            for commit in self._deliveries.commits()[
                : self._stored_deliveries(self.folder)
            ]
        }
        folders = [
            commit.path
            for commit in current_commits
            if (
                not replaced_labels.isdisjoint(labels)
                if commit.mode == REPLACE
                else _get_landing_label(commit) in labels
            )
        ]
        if not folders:
            return []
        schema = self.spec.columns | {"arrival": TEXT, "commit": TEXT}
        landing_label_expr = rf"regexp_extract(commit, r'^\d+-{APPEND}-(.*?)({_BATCH_SUFFIX_PATTERN})?-\w+$', 1)"
        df = read_parquet(self.spark, self.folder.path, schema, folders=folders)
        filtered_df = df.filter(f"arrival IS NULL OR {is_in('arrival', labels)}")
        return [
            filtered_df.selectExpr(
                *self.spec.columns,
                f"coalesce(arrival, {landing_label_expr}) AS arrival",
            )
        ]

    def _stored_deliveries(self, folder: OutputFolder) -> int:
        """Return the number of deliveries copied into the table by the folder's latest overwrite."""
        return sum(
            folder.facts(base_commit).get("stores_deliveries", 0)
            for base_commit in folder.current()[:1]
        )

    def _unstored(self, deliveries: list[Commit]) -> list[Commit]:
        stored_deliveries = set(
            self._deliveries.commits()[: self._stored_deliveries(self.folder)]
        )
        return [
            delivery for delivery in deliveries if delivery not in stored_deliveries
        ]

    def _delivered(
        self, deliveries: list[Commit], among: list[Commit] | None = None
    ) -> list[DataFrame]:
        """Read the pages of the given deliveries from the input files that still exist unmodified.

        Pages seen in an earlier delivery are dropped, unless that delivery is also being read and is missing files.
        """
        if not deliveries:
            return []
        input_files = set(self._initial.files())
        delivery_by_file = self._known_files()
        incomplete_deliveries = {
            delivery_by_file[file] for file in delivery_by_file.keys() - input_files
        } & set(among or deliveries)
        with_duplicates = [
            commit for commit in deliveries if self._deliveries.facts(commit)["repeats"]
        ]
        dfs = []
        for group in (
            set(deliveries) - set(with_duplicates),
            *({commit} for commit in with_duplicates),
        ):
            if files := [
                file
                for file in delivery_by_file
                if delivery_by_file[file] in group and file in input_files
            ]:
                prior_deliveries = [
                    commit
                    for commit in self._deliveries.commits()
                    if commit < min(group) and commit not in incomplete_deliveries
                ]
                pages_df = self._initial.read(files).select(*self.spec.columns)
                dfs.append(
                    self._unindexed(pages_df, prior_deliveries)
                    if prior_deliveries and min(group) in with_duplicates
                    else pages_df
                )
        return dfs

    def _known_files(self) -> dict[FileInfo, Commit]:
        """Map every file ever delivered to the first delivery that contained it."""
        newest_first = reversed(self._deliveries.commits())
        return {
            FileInfo(*file): commit
            for commit in newest_first
            for file in self._deliveries.facts(commit)["files"]
        }

    def _indexed(self, files: list[FileInfo], path: str) -> dict:
        """Write the page index of a new delivery and return its commit metadata.

        Page IDs almost always increase between deliveries, in which case no earlier index has to be read.
        """
        index_df = self._hashed(self._initial.read(files)).select(*_PAGE_INDEX_SCHEMA)
        with observed(
            index_df, ids="array(coalesce(min(page_id), 0), coalesce(max(page_id), 0))"
        ) as (observed_df, metrics):
            write_parquet(observed_df, path)
        min_id, max_id = metrics["ids"]
        id_ranges = {
            commit: self._deliveries.facts(commit)["ids"]
            for commit in self._deliveries.commits()
        }
        overlapping = [
            commit
            for commit, (range_min, range_max) in id_ranges.items()
            if range_min <= max_id and min_id <= range_max
        ]
        has_duplicates = False
        if overlapping:
            written_df = read_parquet(self.spark, path, _PAGE_INDEX_SCHEMA)
            has_duplicates = not null_safe_join(
                written_df, self._index(overlapping), written_df.columns, "left_semi"
            ).isEmpty()
        return {"files": files, "ids": [min_id, max_id], "repeats": has_duplicates}

    def _hashed(self, pages_df: DataFrame) -> DataFrame:
        return pages_df.selectExpr(
            "*", f"xxhash64({', '.join(self.spec.columns)}) AS page_hash"
        )

    def _index(self, deliveries: list[Commit]) -> DataFrame:
        folders = [delivery.path for delivery in deliveries]
        return read_parquet(
            self.spark, self._deliveries.path, _PAGE_INDEX_SCHEMA, folders=folders
        )

    def _unindexed(self, pages_df: DataFrame, deliveries: list[Commit]) -> DataFrame:
        new_pages_df = null_safe_join(
            self._hashed(pages_df),
            self._index(deliveries),
            list(_PAGE_INDEX_SCHEMA),
            "left_anti",
        )
        return new_pages_df.drop("page_hash")


def _get_landing_label(commit: Commit) -> str:
    return re.sub(f"{_BATCH_SUFFIX_PATTERN}$", "", commit.label)
