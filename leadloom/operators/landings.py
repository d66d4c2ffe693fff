"""Select which pending landing supplies each day of an ad account.

Successive fetches request overlapping days, and any of them may have partially failed. Loading a day from two
landings would double-count it, and always using the latest landing could lose all of its rows.

The ``records`` here carry their page's ``CONTEXT_COLUMNS``, in which ``landing`` increases with every arrival. A
landing *settles* a day if it has requests whose slice includes the day, and all of them completed. Every decision is
made on a table with one row per landing, account and day, so large accounts do not cause skew.
"""

from datetime import date

from pyspark.sql import DataFrame

from leadloom.functions.sql import literal, aliased_columns
from leadloom.operators.ad_history import (
    ACCOUNT_DAY_KEY,
    HistoryChange,
    filter_from_watermark,
    find_refetched_days,
)
from leadloom.operators.joins import broadcast_if_small, null_safe_join
from leadloom.schemas import AD_ACCOUNT_SCHEMA
from leadloom.session import checkpoint
from leadloom.sources.pages import IS_VALID_PAGE, filter_well_formed

CONTEXT_COLUMNS = (
    "landing",
    "page_id",
    "request_id",
    *AD_ACCOUNT_SCHEMA,
    "slice_start",
    "slice_end",
    "call_outcome",
)

_REQUEST_KEY = ["landing", "request_id"]


def build_basic_change(
    records: DataFrame, watermarks: DataFrame, today: date
) -> HistoryChange:
    """Delete each last stored day that a valid page's request covers, and add all records from the watermark on."""
    return HistoryChange(
        find_refetched_days(watermarks, records),
        filter_from_watermark(filter_well_formed(records), watermarks, today),
    )


def build_regular_change(
    records: DataFrame, watermarks: DataFrame, today: date
) -> HistoryChange:
    """Like ``build_basic_change``, but skip ``held_requests`` and take each day from the latest landing that settles it.

    A day that no landing settles comes from the latest landing that has rows for it.
    """
    deferred_requests = held_requests(records)
    loadable_records = null_safe_join(
        records, deferred_requests, [*_REQUEST_KEY, *AD_ACCOUNT_SCHEMA], "left_anti"
    )
    change = build_basic_change(loadable_records, watermarks, today)
    selected_landings = _select_landing_per_day(
        get_requested_days(
            records, _get_completed_requests(loadable_records), watermarks, today
        ),
        change.added,
    )
    return HistoryChange(
        change.given_up, _filter_to_selected_landings(change.added, selected_landings)
    )


def build_settled_change(
    records: DataFrame, watermarks: DataFrame, today: date
) -> tuple[HistoryChange, DataFrame]:
    """Take each day from the watermark on from one source, and also return the requested days that remain unsettled.

    Sources in order of precedence: the latest landing that settles the day, even if it has no rows; the stored rows,
    if any; the latest landing with rows. A landing contributes only rows of completed requests, within their slices.
    """
    completed_requests = _get_completed_requests(records)
    requested_days = checkpoint(
        get_requested_days(records, completed_requests, watermarks, today)
    )
    candidate_rows = filter_from_watermark(
        filter_well_formed(records).filter("date BETWEEN slice_start AND slice_end"),
        watermarks,
        today,
    )
    candidate_rows = null_safe_join(
        candidate_rows, completed_requests, _REQUEST_KEY, "left_semi"
    )
    selected_landings = (
        _select_landing_per_day(requested_days, candidate_rows)
        .join(watermarks, list(AD_ACCOUNT_SCHEMA))
        .filter("is_settled OR is_backfill OR date > mark")
    )
    unsettled_days = (
        requested_days.groupBy(*ACCOUNT_DAY_KEY)
        .agg(*aliased_columns(is_settled="bool_or(is_settled)"))
        .filter("NOT is_settled")
    )
    change = HistoryChange(
        selected_landings.filter("date = mark").select(*ACCOUNT_DAY_KEY),
        _filter_to_selected_landings(candidate_rows, selected_landings),
    )
    return change, unsettled_days.select(*ACCOUNT_DAY_KEY)


def held_requests(records: DataFrame) -> DataFrame:
    """Return the fetched requests that must not be loaded yet.

    An incomplete report would overwrite a day with partial data, so it is deferred. So are the account's reports
    in the same landing that end after its start, because they would advance the watermark past the gap.
    """
    landing_account_key = ["landing", *AD_ACCOUNT_SCHEMA]
    reports = (
        records.filter("position <= 0 AND call_outcome IS NOT NULL")
        .groupBy(*landing_account_key, "request_id")
        .agg(
            *aliased_columns(
                is_whole="bool_or(call_outcome = 'end')",
                first_day="min(slice_start)",
                last_day="max(slice_end)",
            )
        )
    )
    gaps = (
        reports.filter("NOT is_whole")
        .groupBy(*landing_account_key)
        .agg(*aliased_columns(gap="min(first_day)"))
    )
    return checkpoint(
        null_safe_join(reports, gaps, landing_account_key).filter(
            "NOT is_whole OR last_day > gap"
        )
    )


def get_requested_days(
    records: DataFrame,
    completed_requests: DataFrame,
    watermarks: DataFrame,
    today: date,
) -> DataFrame:
    """Return each landing's requested days from the watermark to today, with an ``is_settled`` flag."""
    pages = records.filter("position <= 0 AND slice_start <= slice_end")
    flagged_pages = null_safe_join(
        pages,
        completed_requests.selectExpr("*", "true AS is_answered"),
        _REQUEST_KEY,
        "left",
    )
    slices = flagged_pages.select(
        "landing", *AD_ACCOUNT_SCHEMA, "slice_start", "slice_end", "is_answered"
    ).distinct()
    first_day = "greatest(slice_start, mark)"
    last_day = f"least(slice_end, {literal(today)})"
    days = slices.join(watermarks, list(AD_ACCOUNT_SCHEMA)).selectExpr(
        "*",
        f"explode(IF({first_day} <= {last_day}, sequence({first_day}, {last_day}), NULL)) AS date",
    )
    return days.groupBy("landing", *ACCOUNT_DAY_KEY).agg(
        *aliased_columns(is_settled="bool_and(is_answered <=> true)")
    )


def _get_completed_requests(records: DataFrame) -> DataFrame:
    """Return the requests that were paginated to the end, or were landed by other means and have a valid page."""
    return (
        records.filter(f"({IS_VALID_PAGE}) AND coalesce(call_outcome, 'end') = 'end'")
        .select(*_REQUEST_KEY)
        .distinct()
    )


def _select_landing_per_day(
    requested_days: DataFrame, candidate_rows: DataFrame
) -> DataFrame:
    """Select one ``landing`` per account and day: the latest that settles it, or else the latest with rows."""
    columns = [*ACCOUNT_DAY_KEY, "landing"]
    candidate_landings = (
        requested_days.filter("is_settled")
        .select(*columns, "is_settled")
        .union(candidate_rows.selectExpr(*columns, "false"))
    )
    selected_landings = candidate_landings.groupBy(*ACCOUNT_DAY_KEY).agg(
        *aliased_columns(best="max(struct(is_settled, landing))")
    )
    return checkpoint(selected_landings.select(*ACCOUNT_DAY_KEY, "best.*"))


def _filter_to_selected_landings(
    candidate_rows: DataFrame, selected_landings: DataFrame
) -> DataFrame:
    selected_keys = selected_landings.select("landing", *ACCOUNT_DAY_KEY)
    return null_safe_join(
        candidate_rows,
        broadcast_if_small(selected_keys),
        selected_keys.columns,
        "left_semi",
    )
