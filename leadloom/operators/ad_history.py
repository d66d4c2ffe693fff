"""Incremental updates and deduplication for the daily ad history."""

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from leadloom.functions.sql import literal, aliased_columns
from leadloom.operators.groups import apply_by_group
from leadloom.operators.star import AD_KEY
from leadloom.schemas import AD_ACCOUNT_SCHEMA, AD_DAY_SCHEMA
from leadloom.sources.pages import IS_VALID_PAGE

ACCOUNT_DAY_KEY = [*AD_ACCOUNT_SCHEMA, "date"]

# Each row is held in the hash table of every aggregate in the task, about 1 KB per row in total.
ROWS_PER_TASK = 200_000


class HistoryChange(NamedTuple):
    """The changes from a refresh: the account watermark days to delete (``given_up``) and rows to insert (``added``)."""

    given_up: DataFrame
    added: DataFrame


def deduplicate_ad_days(history_df: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in ``ingest_seq``, keeping the lowest value."""
    # With a plain min, Spark would optimize away the sort in deduplicate_clustered_by_ad.
    return history_df.groupBy(*AD_DAY_SCHEMA).agg(
        *aliased_columns(ingest_seq="min_by(ingest_seq, ingest_seq)")
    )


def deduplicate_clustered_by_ad(history_df: DataFrame) -> DataFrame:
    """Apply ``deduplicate_ad_days`` with rows clustered by ad, in preparation for writing.

    An ad's rows differ only in a few metrics, so this shuffle, later ones and the output files compress far better.
    """
    sorted_df = history_df.sortWithinPartitions("ad_id", "date")
    return apply_by_group(
        sorted_df,
        AD_KEY,
        lambda df, _: deduplicate_ad_days(df),
        history_df,
        ROWS_PER_TASK,
    )


def aggregate_distinct_ad_days(
    history_df: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Deduplicate and apply ``aggregate`` in a single shuffle, provided each of its groupings includes ``keys``."""
    return apply_by_group(
        history_df,
        keys,
        lambda df, _: aggregate(deduplicate_ad_days(df)),
        rows_per_task=ROWS_PER_TASK,
    )


def find_refetched_days(watermarks_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return each account's watermark (``mark``) as ``date`` if a valid page's requested range covers that day.

    The last stored day is often incomplete, but may only be deleted once its replacement has landed.
    """
    slices_df = (
        records_df.filter(IS_VALID_PAGE)
        .select(*AD_ACCOUNT_SCHEMA, "slice_start", "slice_end")
        .distinct()
    )
    covered_df = slices_df.join(watermarks_df, list(AD_ACCOUNT_SCHEMA)).filter(
        "mark BETWEEN slice_start AND slice_end"
    )
    return covered_df.selectExpr(*AD_ACCOUNT_SCHEMA, "mark AS date").distinct()


def append_to_history(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Append new rows to the existing ones and deduplicate. Differing rows for the same ad and day are all kept."""
    columns = ("ingest_seq", *AD_DAY_SCHEMA)
    return deduplicate_clustered_by_ad(
        existing_df.selectExpr(*columns).union(new_df.selectExpr(*columns))
    )


def filter_from_watermark(
    df: DataFrame, watermarks_df: DataFrame, today: date
) -> DataFrame:
    """Keep rows dated from their account's watermark through ``today``. Accounts without a watermark are dropped."""
    return (
        df.join(watermarks_df, list(AD_ACCOUNT_SCHEMA))
        .filter(f"date BETWEEN mark AND {literal(today)}")
        .select(*df.columns)
    )


def apply_history_change(
    history_df: DataFrame,
    change: HistoryChange,
    watermarks_df: DataFrame,
    is_deduplicated: bool,
) -> DataFrame:
    """Apply ``change`` to the history. The added records must already have an ``ingest_seq``.

    ``history_df`` only needs to contain the affected days. A new row can only duplicate a stored row on its account's
    watermark day, so if the history ``is_deduplicated`` already, all other days skip deduplication.
    """
    retained_df = history_df.join(change.given_up, ACCOUNT_DAY_KEY, "left_anti")
    if not is_deduplicated:
        return append_to_history(retained_df, change.added)
    watermark_days_df = watermarks_df.withColumnRenamed("mark", "date")
    unchanged_df = history_df.join(watermark_days_df, ACCOUNT_DAY_KEY, "left_anti")
    return unchanged_df.unionByName(
        append_to_history(
            retained_df.join(watermark_days_df, ACCOUNT_DAY_KEY, "left_semi"),
            change.added,
        )
    )
