from datetime import date, datetime
from pathlib import Path

import pytest

from leadloom import cli, feeds, schemas
from leadloom.plans.crm_loads import deals_delta_load
from leadloom.plans.crm_tables import staging_compaction
from leadloom.run import Run
from leadloom.schemas import DATE, LONG, TableSpec
from leadloom.sinks.folders import Location
from leadloom.sinks.retention import (
    REASON_OTHER_WRITER,
    REASON_DELETE_FAILED,
    RETENTION_LOG,
    VersionLeases,
    find_removable_folders,
    expire_superseded_versions,
)
from leadloom.streaming.deals import stream_current_deals
from tests.helpers import (
    SimulatedCrash,
    make_df,
    append_input_file,
    page,
    project,
    collect_rows,
    write_inputs,
)

NUMBERS_SPEC = TableSpec("numbers", {"id": LONG}, summary_by=("id",))


@pytest.fixture
def job(spark, tmp_path) -> Run:
    return Run(spark, tmp_path, tmp_path / "store")


def rebuild_table(job: Run, day: int) -> None:
    with job.at(datetime(2023, 7, day)) as run:
        run.publish(NUMBERS_SPEC, run.spark.range(day, day + 1, numPartitions=1))


def test_retention_bounds_storage_and_preserves_leased_versions(spark, job, tmp_path):
    reader = Run(spark, tmp_path, job.output)
    version_counts = []
    for day in range(1, 11):
        rebuild_table(job, day)
        if day == 3:
            leased_df = reader.read_held(NUMBERS_SPEC, "audit")
        if day == 7:
            assert (
                collect_rows(leased_df)
                == collect_rows(reader.read_held(NUMBERS_SPEC, "audit", version=3))
                == [(3,)]
            )
            VersionLeases(reader.folder(NUMBERS_SPEC.name)).release("audit")
        assert expire_superseded_versions(job.store, f"day-{day}").left == {}
        version_counts.append(
            len({path.parent for path in tmp_path.rglob("*.parquet")})
        )
    assert version_counts == [2, 2, 2, 3, 3, 3, 2, 2, 2, 2]
    assert collect_rows(reader.read(NUMBERS_SPEC)) == [(10,)]
    for version in (3, 11):
        with pytest.raises(LookupError):
            reader.read_held(NUMBERS_SPEC, "latecomer", version)
    assert VersionLeases(reader.folder(NUMBERS_SPEC.name)).versions() == set()


def test_other_writers_versions_and_undeletable_files_are_retained_and_reported(
    spark, job, tmp_path, monkeypatch
):
    rebuild_table(Run(spark, tmp_path, job.output), 1)
    rebuild_table(job, 2)
    rebuild_table(job, 3)
    other_writer_path, own_path, _ = (
        commit.path for commit in job.folder(NUMBERS_SPEC.name).commits()
    )
    with monkeypatch.context() as patch:
        patch.setattr(Location, "remove", lambda location: None)
        retained = expire_superseded_versions(job.store, "refused").left
    assert retained[other_writer_path] == REASON_OTHER_WRITER
    assert (
        retained[f"file:{next(Path(own_path).glob('*.parquet'))}"]
        == REASON_DELETE_FAILED
    )
    assert job.folder(RETENTION_LOG).last_facts() == {"freed": [], "left": retained}

    assert own_path in expire_superseded_versions(job.store, "again").freed
    assert (
        list(Path(other_writer_path).glob("*.parquet")) and not Path(own_path).exists()
    )


def test_required_versions_survive_interrupted_cleanup_and_unfinished_run(
    job, monkeypatch
):
    original_remove = Location.remove

    def remove_then_crash(location: Location) -> None:
        original_remove(location)
        raise SimulatedCrash

    for day in (1, 2, 3, 4):
        rebuild_table(job, day)
    job.publish(NUMBERS_SPEC, job.spark.range(5, 6))
    leased_df = job.read_held(NUMBERS_SPEC, "audit", version=2)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "remove", remove_then_crash)
        expire_superseded_versions(job.store, "stopped")
    assert (collect_rows(leased_df), collect_rows(job.read(NUMBERS_SPEC))) == (
        [(2,)],
        [(5,)],
    )
    expire_superseded_versions(job.store, "resumed")
    assert [
        commit.number
        for commit in job.folder(NUMBERS_SPEC.name).commits()
        if Path(commit.path).exists()
    ] == [2, 4, 5]


def test_overwritten_partition_expires_independently_once_no_lease_references_it(
    spark, job
):
    spec = TableSpec("days", {"day": DATE, "n": LONG}, by_month_of="day")
    table, (may, june) = job.table(spec), (date(2023, month, 1) for month in (5, 6))
    table.replace(make_df(spark, spec.columns, [(may, 1), (june, 1)]), "all")
    for n in (2, 3):
        table.replace_parts(
            make_df(spark, spec.columns, [(june, n)]), [202306], f"june-{n}"
        )
    VersionLeases(table.folder).hold("audit", 2)
    assert expire_superseded_versions(job.store, "first").freed == [
        f"{table.folder.commits()[0].path}/month=202306"
    ]
    assert collect_rows(job.read_held(spec, "audit", 2)) == [(may, 1), (june, 2)]
    VersionLeases(table.folder).release("audit")
    assert expire_superseded_versions(job.store, "second").freed == [
        table.folder.commits()[1].path
    ]
    assert collect_rows(table.read()) == [(may, 1), (june, 3)]


def test_commits_are_retained_until_streams_consume_them(spark, job, tmp_path, capsys):
    input_dir = write_inputs(tmp_path / "inputs", crm_accounts=[project("1")])
    stream_current_deals(spark, input_dir, output=job.output)
    append_input_file(
        Path(input_dir),
        "crm_pages",
        [page(1, {"result": [{"ID": 1, "DATE_MODIFY": "2023-06-01T00:00:00"}] * 2})],
    )
    deals_delta_load(spark, input_dir, output=job.store)
    staging_compaction(spark, input_dir, output=job.store)
    staging_folder = job.folder(feeds.DEALS.table.name)
    commit_path = staging_folder.commits()[0].path
    assert (
        commit_path
        not in find_removable_folders(job.store, staging_folder)
        + expire_superseded_versions(job.store, "early").freed
    )
    cli.main(["outputs", "--output", job.output])
    assert (
        f"{schemas.DEALS_STAGING.name}\theld\t{commit_path}\n"
        in capsys.readouterr().out
    )

    assert collect_rows(
        stream_current_deals(spark, input_dir, output=job.output), "versions_seen"
    ) == [(2,)]
    assert expire_superseded_versions(job.store, "late").freed == [commit_path]
    assert collect_rows(
        stream_current_deals(spark, input_dir, output=job.output), "versions_seen"
    ) == [(2,)]
