"""Tests that rebuild optimizations reduce shuffle volume without changing results. All data is synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial

import pytest

from leadloom import schemas
from leadloom.operators import ad_history, joins
from leadloom.operators.versions import ENTITY_KEY, holding_both_maxima
from leadloom.run import Run
from tests.helpers import AD_ACCOUNT, collect_rows, measure_shuffle_bytes, write_inputs


def test_text_columns_are_not_shuffled_for_leads_without_ties(sparing_spark, tmp_path):
    rng = random.Random(1)
    versions = [
        dict.fromkeys(["date_modify", "insert_date"], datetime(2023, 6, day))
        for day in (1, 2)
    ]
    rows = [
        version | {"id": n, "comments": rng.randbytes(500).hex()}
        for n in range(500)
        for version in versions
    ]
    staging_df = Run(
        sparing_spark, write_inputs(tmp_path, leads_staging=rows + rows[:4])
    ).read(schemas.LEADS_STAGING)
    current_df = holding_both_maxima(staging_df, schemas.LEAD_SCHEMA)
    assert collect_rows(current_df, "id", "comments") == [
        (row["id"], row["comments"]) for row in rows[1::2]
    ]
    assert measure_shuffle_bytes(current_df) < 50_000


@pytest.mark.parametrize(
    ("keys", "words"), [(("id",), 1), (ENTITY_KEY, 4), (ENTITY_KEY, 1 << 20)]
)
def test_shuffle_optimization_preserves_current_rows_with_ties_nulls_and_saturated_filter(
    spark, sparing_spark, awkward_dir, monkeypatch, keys, words
):
    def collect_current_rows(session) -> list[tuple]:
        staging_df = Run(session, awkward_dir).read(schemas.DEALS_STAGING)
        return collect_rows(
            holding_both_maxima(
                staging_df.union(staging_df.filter("id % 3 = 0")),
                schemas.DEAL_SCHEMA,
                keys,
            )
        )

    monkeypatch.setattr(joins, "sifted", partial(joins.sifted, words=words))
    assert collect_current_rows(sparing_spark) == collect_current_rows(spark) != []


@pytest.fixture
def history(spark, tmp_path):
    """Return daily history for 1,000 ads, stored in date order, plus duplicates, some with a null ``ingest_seq``."""
    rng = random.Random(2)
    ads = [
        AD_ACCOUNT | {"ad_id": n or None, "ad_name": rng.randbytes(30).hex()}
        for n in range(1000)
    ]
    daily_rows = [
        ad | {"date": date(2023, 6, 1) + timedelta(n), "spend": Decimal(n)}
        for n in range(20)
        for ad in ads
    ]
    rows = [
        row | {"ingest_seq": seq}
        for seq, row in enumerate(daily_rows + daily_rows[:50])
    ] + daily_rows[:9]
    return Run(spark, write_inputs(tmp_path, ad_history=rows)).read_ad_history()


def test_ad_deduplication_shuffles_less_than_half_of_baseline(history):
    baseline_df = history.groupBy(*schemas.AD_DAY_SCHEMA).min("ingest_seq")
    assert collect_rows(
        ad_history.deduplicate_clustered_by_ad(history)
    ) == collect_rows(baseline_df, "*")
    assert (
        measure_shuffle_bytes(ad_history.deduplicate_clustered_by_ad(history))
        < measure_shuffle_bytes(baseline_df) / 2
    )


def test_history_append_shuffles_less_than_half_of_baseline(history):
    baseline_df = history.groupBy(*schemas.AD_DAY_SCHEMA).min("ingest_seq")
    combined_df = ad_history.append_to_history(
        history.filter("day(date) < 20"), history.filter("day(date) = 20")
    )
    assert measure_shuffle_bytes(combined_df) < measure_shuffle_bytes(baseline_df) / 2
    assert collect_rows(combined_df) == collect_rows(baseline_df)
