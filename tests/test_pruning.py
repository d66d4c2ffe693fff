"""Tests that incremental runs avoid unnecessary reads and rewrites.

Files that should be pruned are deliberately corrupted so that any attempt to read them fails.
"""

import os
from datetime import date, datetime, timedelta
from pathlib import Path

from leadloom import feeds, schemas
from leadloom.plans.ad_history import social_history_refresh
from leadloom.plans.crm_loads import deals_delta_load
from leadloom.plans.crm_tables import CURRENT_DEALS, deals_upsert, staging_compaction
from leadloom.plans.requests import ad_request_plan, crm_high_water_marks
from leadloom.run import Run
from leadloom.schemas import LONG, TIME, TableSpec
from leadloom.sinks.tables import BucketedTable, ClusteredTable, compute_summary_stats
from leadloom.streaming import streams
from tests.helpers import (
    AD_ACCOUNT,
    make_ad_page,
    make_df,
    append_input_file,
    page,
    project,
    collect_rows,
    write_inputs,
)


def corrupt_files(*directories: Path) -> dict[Path, bytes]:
    """Zero out the Parquet files, preserving their size and timestamps, and return their original contents."""
    originals = {
        path: path.read_bytes()
        for directory in directories
        for path in directory.rglob("*.parquet")
    }
    for path, content in originals.items():
        original_stat = path.stat()
        path.write_bytes(bytes(len(content)))
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert originals
    return originals


def deal(page_id: int, deal_id: int, day: int, **overrides) -> dict:
    return page(
        page_id,
        {"result": [{"ID": deal_id, "DATE_MODIFY": f"2023-06-{day:02d}T00:00:00"}]},
        **overrides,
    )


def test_watermarks_and_ingest_seq_are_computed_without_scanning_staging(
    spark, tmp_path
):
    def make_staging_rows(day: int) -> list[dict]:
        return [
            {
                "project_id": "1",
                "id": 1,
                "ingest_seq": day,
                "date_modify": datetime(2023, 6, day),
            }
        ]

    def get_deals_watermark() -> list[tuple]:
        watermarks_df = crm_high_water_marks(spark, input_dir, output=store_dir).filter(
            "feed = 'fact_deals'"
        )
        return collect_rows(watermarks_df, "staged_rows", "day(mark)")

    input_dir = Path(write_inputs(tmp_path / "inputs", crm_accounts=[project("1")]))
    store_dir = tmp_path / "store"
    append_input_file(input_dir, "deals_staging", make_staging_rows(5))
    append_input_file(input_dir, "crm_pages", [deal(1, 1, 4), deal(2, 1, 10)])
    deals_delta_load(spark, input_dir, output=store_dir, run_time=datetime(2023, 6, 11))
    originals = corrupt_files(
        input_dir / "deals_staging.parquet", *store_dir.glob("fact_deals_tmp/commit=*")
    )
    append_input_file(
        input_dir, "crm_pages", [deal(3, 1, 9), deal(4, 1, 10), deal(5, 1, 12)]
    )
    deals_delta_load(spark, input_dir, output=store_dir, run_time=datetime(2023, 6, 13))
    assert get_deals_watermark() == [(4, 12)]

    for path, content in originals.items():
        path.write_bytes(content)
    ingest_order = collect_rows(
        Run(spark, input_dir, store_dir).read(schemas.DEALS_STAGING),
        "ingest_seq",
        "day(date_modify)",
    )
    assert [day for _, day in ingest_order] == [5, 10, 10, 12]
    append_input_file(input_dir, "deals_staging", make_staging_rows(20))
    assert get_deals_watermark() == [(5, 20)]
    staging_compaction(spark, input_dir, output=store_dir)
    corrupt_files(*store_dir.glob("fact_deals_tmp/commit=*"))
    assert get_deals_watermark() == [(4, 20)]


def test_ad_watermark_tracks_each_refresh_and_can_move_backwards(spark, tmp_path):
    input_dir = tmp_path / "inputs"
    store_dir = tmp_path / "store"
    history_rows = [AD_ACCOUNT | {"ingest_seq": 1, "date": date(2023, 4, 7)}]
    write_inputs(
        input_dir,
        ad_accounts=[AD_ACCOUNT | {"source_name": "social"}],
        ad_history=history_rows,
    )
    for day, report, watermark in [
        (3, [{"date_start": "2023-06-02"}], date(2023, 6, 2)),
        (4, [], date(2023, 4, 7)),
    ]:
        append_input_file(input_dir, "ad_pages", [make_ad_page(day, {"data": report})])
        social_history_refresh(
            spark, input_dir, output=store_dir, run_time=datetime(2023, 6, day)
        )
        run = Run(spark, input_dir, store_dir)
        spec = feeds.SOCIAL.history
        with_month_df = run.read(spec).selectExpr(
            "*", "int(date_format(date, 'yyyyMM')) AS month"
        )
        assert collect_rows(run.summary(spec)) == collect_rows(
            compute_summary_stats(with_month_df, spec, "month")
        )
        originals = corrupt_files(*store_dir.glob("ad_history_social/commit=*"))
        assert set(
            collect_rows(ad_request_plan(spark, input_dir, output=store_dir), "mark")
        ) == {(watermark,)}
        for path, content in originals.items():
            path.write_bytes(content)


def test_upsert_reads_only_matching_buckets_and_rewrites_only_changed_buckets(
    spark, tmp_path
):
    input_dir = tmp_path / "inputs"
    store_dir = tmp_path / "store"
    staging_rows = [
        {"project_id": "1", "id": 5000 * n, "date_modify": datetime(2023, 6, 5)}
        for n in range(100)
    ]
    write_inputs(input_dir, crm_accounts=[project("1")], deals_staging=staging_rows)
    deals_upsert(spark, input_dir, output=store_dir, run_time=datetime(2023, 6, 6))

    table = Run(spark, input_dir, store_dir).stored(CURRENT_DEALS)
    (changed_bucket,), (unchanged_bucket,) = (
        table.parts_of(table.read().filter(f"id = {deal_id}")) for deal_id in (0, 5000)
    )
    matching_dirs = {f"bucket={changed_bucket}", f"bucket={unchanged_bucket}"}
    originals = corrupt_files(
        *(
            entry
            for entry in store_dir.glob("current_deals/*/bucket=*")
            if entry.name not in matching_dirs
        )
    )
    append_input_file(
        input_dir, "crm_pages", [deal(1, 0, 7), deal(2, 1, 7), deal(3, 5000, 1)]
    )
    merged_df = deals_upsert(
        spark, input_dir, output=store_dir, run_time=datetime(2023, 6, 8)
    )
    assert changed_bucket != unchanged_bucket
    assert [
        entry.name for entry in Path(table.folder.commits()[-1].path).glob("bucket=*")
    ] == [f"bucket={changed_bucket}"]

    for path, content in originals.items():
        path.write_bytes(content)
    actions = collect_rows(merged_df, "id", "action")
    assert actions == [
        (0, "updated"),
        (1, "inserted"),
        *((row["id"], "kept") for row in staging_rows[1:]),
    ]


def test_table_is_rebucketed_when_buckets_exceed_size_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(BucketedTable, "MIN_BUCKETS", 2)
    monkeypatch.setattr(BucketedTable, "BUCKET_BYTES", 4000)
    table = Run(spark, tmp_path, tmp_path).table(
        TableSpec("numbers", {"id": LONG}, bucket_by="id")
    )
    table.replace(spark.range(10), "few")
    assert table.buckets() == 2
    table.replace_parts(spark.range(10_000), [0, 1], "many")
    assert table.buckets() > 8 and table.read().count() == 10_000
    assert (7,) in collect_rows(table.read_parts(table.parts_of(spark.range(7, 8))))


def test_batch_deduplication_reads_bounded_file_count_as_month_grows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ClusteredTable, "FILE_ROWS", 100)
    schema = {"id": LONG, "time": TIME}
    start = datetime(2023, 6, 1)
    file_counts = []
    read_files = ClusteredTable.read_files
    monkeypatch.setattr(
        ClusteredTable,
        "read_files",
        lambda *args: file_counts.append(len(args[1])) or read_files(*args),
    )
    for num_rows in (600, 6000):
        dedup_table = Run(spark, tmp_path, tmp_path / str(num_rows)).table(
            streams.dedup_table_spec("seen", schema)
        )
        # A third of the rows have a null timestamp, so they all cluster under the same hour.
        rows = [
            (n, start + timedelta(minutes=n) if n % 3 else None)
            for n in range(num_rows)
        ]
        streams.append_new_rows(
            dedup_table, make_df(spark, schema, rows), "time", "backlog"
        )
        new_rows = [(-1, start), (-2, datetime(2023, 6, 30))]
        appended_df = streams.append_new_rows(
            dedup_table,
            make_df(spark, schema, [rows[3], rows[500], *new_rows, *new_rows]),
            "time",
            "batch",
        )
        assert collect_rows(appended_df, *schema) == sorted(new_rows)
        assert len(dedup_table.read().inputFiles()) > num_rows / 100
        assert 2 <= file_counts[-1] <= 4
