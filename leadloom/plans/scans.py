"""Read landed and archived data as typed rows for inspection, before any registry, watermark or load logic applies."""

from pyspark.sql import DataFrame, SparkSession

from leadloom import feeds, schemas
from leadloom.feeds import Feed, Platform
from leadloom.run import Run
from leadloom.schemas import RECORD_POSITION_SCHEMA
from leadloom.sources.ad_records import parse_ad_records
from leadloom.sources.crm_records import crm_records
from leadloom.sources.csv_archive import (
    FILE_COLUMNS,
    LINE_COLUMNS,
    parse_archive_cells,
    split_file_contents,
)
from leadloom.sources.pages import filter_well_formed


def _read_crm_rows(run: Run, feed: Feed) -> DataFrame:
    records = filter_well_formed(crm_records(run.read(schemas.CRM_PAGES), feed))
    return records.selectExpr("feed", *RECORD_POSITION_SCHEMA, *feed.final.columns)


def _read_ad_rows(run: Run, platform: Platform) -> DataFrame:
    return filter_well_formed(
        parse_ad_records(run.read(schemas.AD_PAGES), platform)
    ).selectExpr(*RECORD_POSITION_SCHEMA, *platform.columns)


def scan_deals(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Read every well-formed deal record from the landed pages."""
    return _read_crm_rows(Run(spark, data_dir, **options), feeds.DEALS)


def scan_leads(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Read every well-formed lead record from the landed pages."""
    return _read_crm_rows(Run(spark, data_dir, **options), feeds.LEADS)


def scan_stage_history(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Read every well-formed stage event from the landed pages; ``feed`` distinguishes deals from leads."""
    run = Run(spark, data_dir, **options)
    return _read_crm_rows(run, feeds.DEAL_EVENTS).union(
        _read_crm_rows(run, feeds.LEAD_EVENTS)
    )


def scan_social_insights(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Read every well-formed row of the landed social reports."""
    return _read_ad_rows(Run(spark, data_dir, **options), feeds.SOCIAL)


def scan_search_report(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Read every well-formed row of the landed search reports, flattened and with cost in currency units."""
    return _read_ad_rows(Run(spark, data_dir, **options), feeds.SEARCH)


def scan_history_text(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Read the archived history files as raw strings, including values that cannot be cast to their column type."""
    cells = parse_archive_cells(
        split_file_contents(
            Run(spark, data_dir, **options).read(schemas.AD_HISTORY_FILES)
        )
    )
    return (
        cells.filter("reason IS NULL")
        .selectExpr(*FILE_COLUMNS, "line_no", *LINE_COLUMNS)
        .fillna("")
    )
