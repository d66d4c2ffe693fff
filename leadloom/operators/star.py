"""The advertising star schema: an ad dimension with surrogate keys and a fact table that references it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from leadloom.functions.sql import aliased_columns
from leadloom.operators.groups import add_row_number
from leadloom.operators.joins import null_safe_join
from leadloom.operators.versions import get_min_rows_by_key
from leadloom.session import checkpoint

SCOPE_KEY = ("project_name", "platform")
AD_KEY = (*SCOPE_KEY, "ad_id")
ACCOUNT_AD_KEY = (*AD_KEY, "account_id", "source_id")
AD_ATTRIBUTES = ("ad_name", "campaign_name", "account_id", "source_id")


def _get_first_seen_rows(
    rows: DataFrame, order_by: Sequence[str], keys: Sequence[str] = AD_KEY
) -> DataFrame:
    return get_min_rows_by_key(rows, keys, order_by, [*order_by, *AD_ATTRIBUTES])


def build_ad_dimension(history: DataFrame, key_per_account: bool = False) -> DataFrame:
    """Return the first ingested row per project, platform and ad, with ``cons_ad_id`` numbered from 0 in that order.

    With ``key_per_account``, an ad gets a row for each account and source it ran under, so every fact has a key.
    """
    # Row numbering reads its input up to three times. Checkpoint the one row per ad so the history is scanned once.
    first_seen = checkpoint(
        _get_first_seen_rows(
            history, ["ingest_seq"], ACCOUNT_AD_KEY if key_per_account else AD_KEY
        )
    )
    ads = add_row_number(first_seen, SCOPE_KEY, ["ingest_seq"], "place")
    return ads.selectExpr(
        *SCOPE_KEY, "place - 1 AS cons_ad_id", "ad_id", *AD_ATTRIBUTES
    )


def build_new_dimension_rows(dimension: DataFrame, records: DataFrame) -> DataFrame:
    """Build rows for fetched ads missing from the dimension, assigning the next surrogate keys in landing order."""
    order_by = ["page_id", "position"]
    new_ads = null_safe_join(
        _get_first_seen_rows(records, order_by),
        dimension.select(*AD_KEY),
        AD_KEY,
        "left_anti",
    )
    max_keys = dimension.groupBy(*SCOPE_KEY).agg(
        *aliased_columns(last_key="max(cons_ad_id)")
    )
    return null_safe_join(
        add_row_number(new_ads, SCOPE_KEY, order_by, "place", sized_by=records),
        max_keys,
        SCOPE_KEY,
        "left",
    ).selectExpr(
        *SCOPE_KEY,
        "coalesce(last_key, -1) + place AS cons_ad_id",
        "ad_id",
        *AD_ATTRIBUTES
    )


def build_marketing_fact(history: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add ``cons_ad_id`` to every history row. It is null if the ad was first seen under another account."""
    return null_safe_join(
        history, dimension.select(*ACCOUNT_AD_KEY, "cons_ad_id"), ACCOUNT_AD_KEY, "left"
    )
