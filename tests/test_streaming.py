"""Check that streaming results match batch results regardless of arrival order, crashes and restarts."""

import pytest
from leadloom.plans.crm_tables import staging_compaction
from leadloom.streaming import deals, pages, stages
from tests.helpers import collect_rows, write_inputs

# Maps each job to its streaming inputs and the last table written in each micro-batch.
STREAMS = {
    pages.stream_page_ingest: (["crm_pages"], "live_fact_leads_tmp"),
    pages.stream_current_leads: (["crm_pages"], "quarantine"),
    pages.stream_social_day_upsert: (["ad_pages"], "quarantine"),
    pages.stream_feed_health: (["crm_pages"], pages.FEED_HEALTH.name),
    deals.stream_current_deals: (["deals_staging"], deals.LIVE_DEALS.name),
    deals.stream_lead_deal_match: (
        ["deals_staging", "leads_staging"],
        deals.MATCHES.name,
    ),
    stages.stream_stage_history_dedup: (
        ["stage_history_staging"],
        stages.LIVE_EVENTS.name,
    ),
    stages.stream_stage_counts: (["stage_history_staging"], stages.STAGE_COUNTS.name),
    stages.stream_stalled_deals: (["stage_history_staging"], stages.DEAL_ALERTS.name),
}


def test_single_file_source_accepts_new_rows_but_rejects_deletions(spark, tmp_path):
    def run_stream(*deal_ids: int) -> list[tuple]:
        input_dir = write_inputs(
            tmp_path / "inputs",
            deals_staging=[{"project_id": "1", "id": deal_id} for deal_id in deal_ids],
        )
        return collect_rows(
            deals.stream_current_deals(spark, input_dir, output=tmp_path),
            "id",
            "versions_seen",
        )

    assert run_stream(1, 1) == [(1, 2)]
    assert run_stream(1, 2, 1, 1) == [(1, 3), (2, 1)]
    with pytest.raises(ValueError, match="lost rows"):
        run_stream(2)


def test_stream_starts_from_compacted_table_and_skips_later_compactions(
    spark, tmp_path
):
    input_dir = write_inputs(
        tmp_path / "inputs",
        deals_staging=[{"project_id": "1", "id": 1, "ingest_seq": n} for n in (1, 2)],
    )
    for _ in range(2):
        staging_compaction(spark, input_dir, output=tmp_path)
        assert collect_rows(
            deals.stream_current_deals(spark, input_dir, output=tmp_path),
            "versions_seen",
        ) == [(1,)]
