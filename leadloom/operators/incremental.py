"""High-water marks, the fetch slices derived from them, and the ingest order of loaded rows.

A watermark is the latest timestamp among the stored rows. Every write records it in the table's summary, so it
advances exactly when a load commits and can be read without a table scan.
"""

from datetime import date, datetime
from itertools import accumulate

from pyspark.sql import DataFrame

from leadloom.feeds import SOCIAL
from leadloom.functions.sql import literal, aliased_columns
from leadloom.operators.groups import RegularGroups, apply_by_group, running_sum
from leadloom.operators.joins import broadcast_if_small
from leadloom.schemas import AD_ACCOUNT_SCHEMA
from leadloom.session import checkpoint
from leadloom.settings import AD_BACKFILL_START

SOCIAL_SLICE_DAYS = 7

# Page ids that differ only in this many low bits belong to the same bucket.
_PAGE_BUCKET_BITS = 16
_SMALL_BUCKET_COUNT = 16


def compute_crm_watermarks(projects: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``staged_rows``, ``mark`` and ``mark_source`` to each registered project and feed.

    ``changes`` summarizes the staged rows: their ``project_id``, ``feed``, ``row_count`` and latest ``change_time``.
    """
    staging_stats = changes.groupBy("project_id", "feed").agg(
        *aliased_columns(_rows="sum(row_count)", _newest="max(change_time)")
    )
    source_expr = """CASE
        WHEN _newest IS NOT NULL THEN 'staging'
        WHEN start_date IS NOT NULL THEN 'registry'
        ELSE 'default' END"""
    return projects.join(staging_stats, ["project_id", "feed"], "left").selectExpr(
        "* EXCEPT (_rows, _newest)",
        "coalesce(_rows, 0) AS staged_rows",
        "coalesce(_newest, load_start) AS mark",
        f"{source_expr} AS mark_source",
    )


def compute_ad_watermarks(accounts: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``mark``, the latest stored date, to each ad account, and set ``is_backfill`` if it has no history."""
    latest_dates = history.groupBy(*AD_ACCOUNT_SCHEMA).agg(
        *aliased_columns(_newest="max(date)")
    )
    return accounts.join(latest_dates, list(AD_ACCOUNT_SCHEMA), "left").selectExpr(
        *AD_ACCOUNT_SCHEMA,
        f"coalesce(_newest, {literal(AD_BACKFILL_START)}) AS mark",
        "_newest IS NULL AS is_backfill",
    )


def build_daily_slices(watermarks: DataFrame, cutoff: datetime) -> DataFrame:
    """Split the interval from each ``mark`` to the cutoff into 24-hour slices with inclusive bounds.

    The first slice is always emitted. If the watermark is after the cutoff, that slice ends before it starts.
    """
    last_start = f"greatest(mark, {literal(cutoff)} - INTERVAL 1 MICROSECOND)"
    return watermarks.selectExpr(
        "*",
        f"posexplode(sequence(mark, {last_start}, INTERVAL 24 HOURS)) AS (slice_no, slice_start)",
    ).selectExpr(
        "*", f"least(slice_start + INTERVAL 24 HOURS, {literal(cutoff)}) AS slice_end"
    )


def build_ad_slices(watermarks: DataFrame, today: date) -> DataFrame:
    """Build inclusive date ranges from each ``mark`` to today.

    Social accounts get weekly ranges that overlap by one day. Search accounts get a single range.
    """
    is_weekly = f"platform = {literal(SOCIAL.name)}"
    starts_expr = f"""CASE WHEN NOT {is_weekly} THEN array(mark)
        WHEN mark <= {literal(today)} THEN sequence(mark, {literal(today)}, INTERVAL {SOCIAL_SLICE_DAYS} DAYS) END"""
    return watermarks.selectExpr(
        "*", f"posexplode({starts_expr}) AS (slice_no, slice_start)"
    ).selectExpr(
        "*",
        f"IF({is_weekly}, date_add(slice_start, {SOCIAL_SLICE_DAYS}), {literal(today)}) AS slice_end",
    )


class LoadOrder:
    """Assigns sequence numbers to new records, ordered by page and by position within the page.

    Gaps in the sequence are allowed, so within a bucket of page ids the number is computed directly from those two
    values. Only the buckets are sorted to get their cumulative offsets, which are inlined as a map literal if there
    are few buckets and joined as a lookup table otherwise.
    """

    def __init__(
        self, records: DataFrame, page: str = "page_id", place: str = "position"
    ):
        self._page = page
        self._place = place
        self._stretch = f"shiftright({page}, {_PAGE_BUCKET_BITS})"
        size_expr = f"(max({page}) - min({page}) + 1) * (max({place}) + 1)"
        self._stretches = records.groupBy(*aliased_columns(_stretch=self._stretch)).agg(
            *aliased_columns(
                _size=size_expr, _last=f"max({page})", _stride=f"max({place}) + 1"
            )
        )
        self._first = self._stretches.dropna().take(_SMALL_BUCKET_COUNT + 1)

    def after(self, existing: DataFrame, records: DataFrame) -> DataFrame:
        """Assign the records, or a subset of them, an increasing ``ingest_seq`` above the maximum in ``existing``."""
        (max_seq,) = existing.selectExpr("coalesce(max(ingest_seq), 0)").first()
        seq_expr = f"{max_seq + 1}L + _end - (_last - {self._page} + 1) * _stride + {self._place} AS ingest_seq"
        return self._with_stretch(records).selectExpr(*records.columns, seq_expr)

    def _with_stretch(self, records: DataFrame) -> DataFrame:
        if len(self._first) <= _SMALL_BUCKET_COUNT:
            buckets = sorted(map(tuple, self._first)) or [(0, 0, 0, 0)]
            end_offsets = accumulate(size for _, size, _, _ in buckets)
            map_entries = (
                f"{key}L, array({end}L, {last}L, {stride}L)"
                for (key, _, last, stride), end in zip(buckets, end_offsets)
            )
            with_bucket = records.selectExpr(
                "*", f"map({', '.join(map_entries)})[{self._stretch}] AS _own"
            )
            return with_bucket.selectExpr(
                "*", "_own[0] AS _end", "_own[1] AS _last", "_own[2] AS _stride"
            )

        def add_end_offsets(rows: DataFrame, groups: RegularGroups) -> DataFrame:
            return groups.scan(rows, ["_stretch"], _end=running_sum("_size"))

        buckets = checkpoint(self._stretches.selectExpr("*", "true AS _all"))
        bucket_offsets = broadcast_if_small(
            apply_by_group(buckets, ["_all"], add_end_offsets), buckets
        )
        return records.selectExpr("*", f"{self._stretch} AS _stretch").join(
            bucket_offsets, "_stretch"
        )


def assign_ingest_seq(
    records: DataFrame,
    existing: DataFrame,
    page: str = "page_id",
    place: str = "position",
) -> DataFrame:
    """Assign new records an ``ingest_seq`` above the maximum in ``existing``, ordered by page and position."""
    return LoadOrder(records, page, place).after(existing, records)
