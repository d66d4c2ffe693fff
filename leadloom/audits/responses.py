"""Audits of raw API responses before they are loaded."""

from pyspark.sql import DataFrame, SparkSession

from leadloom import feeds, schemas
from leadloom.functions.sql import literal, aliased_columns, is_in
from leadloom.operators.chains import REQUEST_KEY, resolve_page_chains
from leadloom.run import Run
from leadloom.schemas import AD_ACCOUNT_SCHEMA
from leadloom.sources import ad_records, crm_records
from leadloom.sources.pages import IS_VALID_PAGE

_RECORD_FEEDS = (*feeds.CORE_DELTA_FEEDS, feeds.LEAD_EVENTS, feeds.TASKS)


def page_chain_walk(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return one row per page reached by following each CRM request's ``next`` pointers from offset 0."""
    chains = resolve_page_chains(
        Run(spark, data_dir, **options).read(schemas.CRM_PAGES)
    ).filter("on_chain")
    return chains.select(
        *REQUEST_KEY,
        "step",
        "page_id",
        "page_start",
        "records",
        "records_before",
        "outcome",
    )


def crm_request_audit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Classify each CRM request as ``failed``, ``cut_short``, ``count_mismatch`` (against the API's total) or ``ok``."""
    pages = Run(spark, data_dir, **options).read(schemas.CRM_PAGES)
    response_stats = (
        resolve_page_chains(pages)
        .groupBy(*REQUEST_KEY)
        .agg(
            *aliased_columns(
                good_attempts="sum(landings)",
                chain_pages="count_if(on_chain)",
                records="sum(records) FILTER (WHERE on_chain)",
                announced="max(total) FILTER (WHERE page_start = 0)",
                is_complete="bool_or(outcome = 'end') FILTER (WHERE on_chain)",
            )
        )
    )
    verdict_expr = """CASE
        WHEN is_complete IS NULL THEN 'failed'
        WHEN NOT is_complete THEN 'cut_short'
        WHEN announced != records THEN 'count_mismatch'
        ELSE 'ok' END"""
    return (
        pages.groupBy(*REQUEST_KEY)
        .agg(*aliased_columns(attempts="count(*)"))
        .join(response_stats, REQUEST_KEY, "left")
        .selectExpr(
            *REQUEST_KEY,
            "attempts",
            "attempts - coalesce(good_attempts, 0) AS failed_attempts",
            "coalesce(chain_pages, 0) AS chain_pages",
            "coalesce(records, 0) AS records",
            "announced",
            f"{verdict_expr} AS verdict",
        )
    )


def ad_request_audit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Classify each ad request by its latest valid page: ``failed``, ``at_limit``, ``bad_records``, ``empty`` or ``ok``."""
    request_key = [*AD_ACCOUNT_SCHEMA, "request_id"]
    pages = Run(spark, data_dir, **options).read(schemas.AD_PAGES)
    attempts = (
        ad_records.parse_ad_records(
            pages, *feeds.PLATFORMS, context=["page_id", *request_key]
        )
        .groupBy(*request_key, "page_id")
        .agg(
            *aliased_columns(
                is_good=f"bool_or({IS_VALID_PAGE})",
                records="count_if(position >= 0)",
                malformed="count_if(position >= 0 AND reason IS NOT NULL)",
            )
        )
    )
    verdict_expr = f"""CASE
        WHEN answer IS NULL THEN 'failed'
        WHEN platform = {literal(feeds.SOCIAL.name)} AND answer.records >= {feeds.AD_PAGE_LIMIT} THEN 'at_limit'
        WHEN answer.malformed > 0 THEN 'bad_records'
        WHEN answer.records = 0 THEN 'empty'
        ELSE 'ok' END"""
    return (
        attempts.groupBy(*request_key)
        .agg(
            *aliased_columns(
                attempts="count(*)",
                failed_attempts="count_if(NOT is_good)",
                answer="max(struct(page_id, records, malformed)) FILTER (WHERE is_good)",
            )
        )
        .selectExpr(
            "* EXCEPT (answer)",
            "coalesce(answer.records, 0) AS records",
            "coalesce(answer.malformed, 0) AS malformed",
            f"{verdict_expr} AS verdict",
        )
    )


def crm_quarantine(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Quarantine failed pages and malformed records across all projects, and return them with reject reasons."""
    run = Run(spark, data_dir, **options)
    label = run.label("validate-crm")
    run.quarantine(
        crm_records.find_crm_rejects(run.read(schemas.CRM_PAGES), _RECORD_FEEDS), label
    )
    rejects = run.table(schemas.QUARANTINE).written_by(label)
    return rejects.selectExpr(
        "page_id", "position", "feed", "project AS project_id", "reason", "bad_columns"
    )


def ad_quarantine(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Quarantine failed report pages and malformed rows across all ad accounts, and return them with reject reasons."""
    run = Run(spark, data_dir, **options)
    label = run.label("validate-ads")
    run.quarantine(
        ad_records.parse_ad_records(run.read(schemas.AD_PAGES), *feeds.PLATFORMS), label
    )
    rejects = run.table(schemas.QUARANTINE).written_by(label)
    return rejects.selectExpr(
        "page_id", "position", "feed AS platform", "project AS project_name", "reason"
    )


def crm_field_profile(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Profile the keys and JSON types in raw deals and leads to detect schema drift and fields that are not loaded."""
    profiled_feeds = (feeds.DEALS, feeds.LEADS)
    pages = Run(spark, data_dir, **options).read(schemas.CRM_PAGES)
    fields = crm_records.unpivot_record(
        crm_records.extract_raw_objects(
            pages, profiled_feeds, ["project_id", "feed", "fetched_at"]
        )
    )
    is_loaded = " OR ".join(
        f"(feed = {literal(feed.name)} AND {is_in('field', feed.final.columns)})"
        for feed in profiled_feeds
    )
    return (
        fields.selectExpr(
            "project_id",
            "feed",
            "lower(field) AS field",
            "field AS spelling",
            "json_type",
            "fetched_at",
        )
        .groupBy("project_id", "feed", "field", "json_type")
        .agg(
            *aliased_columns(
                occurrences="count(*)",
                spellings="count(DISTINCT spelling)",
                first_seen="min(fetched_at)",
                last_seen="max(fetched_at)",
                is_loaded=f"({is_loaded})",
            )
        )
    )
