"""Deal-level reports and point-in-time deal aggregates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadloom import feeds, schemas
from leadloom.functions.money import amount, total_amount
from leadloom.functions.sql import all_not_null, literal, aliased_columns, is_in
from leadloom.functions.text import join_non_null
from leadloom.functions.times import to_date, month_start
from leadloom.operators.groups import RegularGroups, apply_by_group, following
from leadloom.operators.joins import null_safe_join
from leadloom.operators.tasks import IS_CLOSING, TASK_KEY
from leadloom.operators.versions import (
    ENTITY_KEY,
    VERSION_RANK,
    greatest_rows,
    latest_versions,
)
from leadloom.plans.dictionaries import EnumFields, get_latest_dictionary_pages
from leadloom.run import Run
from leadloom.schemas import AMOUNT, BY_PROJECT, LONG, TEXT, TableSpec
from leadloom.settings import CRM_BACKFILL_START
from leadloom.sources import crm_records
from leadloom.sources.pages import Field, filter_well_formed

ENRICHED_DEALS = TableSpec(
    "deals_enriched",
    {
        "project_id": TEXT,
        "id": LONG,
        "stage_id": TEXT,
        "stage_name": TEXT,
        "category_name": TEXT,
        "amount": AMOUNT,
        "lead_id": LONG,
        "lead_status": TEXT,
        "lead_campaign": TEXT,
        "manager_id": LONG,
    },
    BY_PROJECT,
)

LABEL_FIELDS = {
    name: feeds.ENUM_FIELDS[f"dim_{name}"]
    for name in ("brand", "model", "dealer", "city")
}

# 2^13 registers give a HyperLogLog sketch a standard error of about 1%.
_HLL_PRECISION_BITS = 13
_TRAILING_DAYS = 28


def deals_enriched(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish the latest version of each deal, enriched with its stage name, category name and source lead."""
    run = Run(spark, data_dir, **options)
    pages = get_latest_dictionary_pages(run, feeds.STATUSES, feeds.CATEGORIES)
    stages = (
        filter_well_formed(crm_records.crm_records(pages, feeds.STATUSES))
        .filter("startswith(entity_id, 'DEAL_STAGE') AND status_id IS NOT NULL")
        .groupBy("project_id", *aliased_columns(stage_id="status_id"))
        .agg(*aliased_columns(stage_name="min(name)"))
    )
    categories = (
        filter_well_formed(crm_records.crm_records(pages, feeds.CATEGORIES))
        .filter(all_not_null("id"))
        .groupBy("project_id", *aliased_columns(category_id="id"))
        .agg(*aliased_columns(category_name="min(name)"))
    )
    leads = latest_versions(
        run.read(schemas.LEADS_STAGING), ["status_id", "utm_campaign", "assigned_by_id"]
    ).toDF("project_id", "lead_id", "lead_status", "lead_campaign", "manager_id")
    deals = latest_versions(
        run.read(schemas.DEALS_STAGING),
        ["stage_id", "category_id", "opportunity", "lead_id"],
    )
    for join_key, lookup_df in (
        ("lead_id", leads),
        ("stage_id", stages),
        ("category_id", categories),
    ):
        deals = null_safe_join(deals, lookup_df, ["project_id", join_key], "left")
    return run.publish(ENRICHED_DEALS, deals.selectExpr("*", f"{amount()} AS amount"))


def deals_month_end_snapshots(
    spark: SparkSession,
    data_dir: str,
    first_month: date = CRM_BACKFILL_START.date(),
    **options,
) -> DataFrame:
    """Compute the deal count and total amount per stage at each month end, through the month of the run."""
    run = Run(spark, data_dir, **options)
    last_month = month_start(literal(run.today))
    versions = (
        run.read(schemas.DEALS_STAGING)
        .filter(all_not_null("id", "date_modify"))
        .selectExpr(
            "*",
            f"greatest({month_start('date_modify')}, {month_start(literal(first_month))}) AS month",
        )
        .filter(f"month <= {last_month}")
    )
    months_expr = f"sequence(month, coalesce(add_months(next_month, -1), {last_month}), INTERVAL 1 MONTH)"

    def build_validity_intervals(df: DataFrame, _: RegularGroups) -> DataFrame:
        """Deduplicate to one row per deal and month before adding ``next_month``, so hot keys can't skew the window."""
        month_end_versions = greatest_rows(
            df, [*ENTITY_KEY, "month"], VERSION_RANK, ["stage_id", "opportunity"]
        )
        return RegularGroups(ENTITY_KEY).scan(
            month_end_versions, ["month"], next_month=following("month")
        )

    return (
        apply_by_group(versions, ENTITY_KEY, build_validity_intervals)
        .selectExpr(
            "project_id",
            "stage_id",
            f"{amount()} AS amount",
            f"explode({months_expr}) AS month",
        )
        .groupBy(
            "project_id", *aliased_columns(month_end="last_day(month)"), "stage_id"
        )
        .agg(*aliased_columns(deals="count(*)", total_amount=total_amount()))
    )


def deal_enum_attributes(
    spark: SparkSession, data_dir: str, fields: EnumFields = LABEL_FIELDS, **options
) -> DataFrame:
    """Decode the enum fields of each deal's latest raw record into one label column per attribute."""
    run = Run(spark, data_dir, **options)
    enum_field_names = list(
        dict.fromkeys(
            field.lower() for field_group in fields.values() for field in field_group
        )
    )
    choice_exprs = ", ".join(
        f"transform({crm_records.parse_enum_ids(field)}, item -> struct({literal(field)} AS field, item AS item))"
        for field in enum_field_names
    )
    non_text_fields = {
        name: data_type
        for name, data_type in feeds.DEALS.fields.items()
        if data_type != TEXT
    }
    records = crm_records.crm_records(
        run.read(schemas.CRM_PAGES),
        feeds.DEALS,
        crm_records.columns(non_text_fields)
        | {"choices": Field(f"concat({choice_exprs})")},
    )
    latest_records = greatest_rows(
        filter_well_formed(records).filter(all_not_null("id")),
        ENTITY_KEY,
        ["date_modify", "page_id", "position"],
        ["choices"],
    )
    enum_items = crm_records.parse_enum_items(
        crm_records.field_metadata_records(
            get_latest_dictionary_pages(run, feeds.CUSTOM_FIELDS)
        )
    )
    labels = enum_items.selectExpr(
        "project_id", "lower(uf_id) AS field", "id AS item", "name"
    ).filter(is_in("field", enum_field_names))

    # collect_set stays small because each deal's labels come from a single record.
    def concat_labels(field_group: tuple[str, ...]) -> str:
        return join_non_null(
            f"sort_array(collect_set(name) FILTER (WHERE {is_in('field', map(str.lower, field_group))}))",
            "|",
        )

    return (
        latest_records.selectExpr(*ENTITY_KEY, "inline_outer(choices)")
        .join(labels, ["project_id", "field", "item"], "left")
        .groupBy(*ENTITY_KEY)
        .agg(
            *aliased_columns(
                **{
                    name: concat_labels(field_group)
                    for name, field_group in fields.items()
                }
            )
        )
    )


def deal_task_summary(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count the linked tasks, open tasks and deadline changes for each current deal."""
    run = Run(spark, data_dir, **options)
    is_deadline_change = "field_name = 'DEADLINE'"
    task_stats = (
        run.read(schemas.TASK_HISTORY)
        .filter(f"{is_deadline_change} OR ({IS_CLOSING})")
        .distinct()
        .groupBy(*TASK_KEY)
        .agg(
            *aliased_columns(
                moved=f"count_if({is_deadline_change})",
                closed=f"max(created_date) FILTER (WHERE {IS_CLOSING})",
            )
        )
    )
    task_links = (
        run.read(schemas.TASKS_STAGING)
        .filter("id IS NOT NULL AND startswith(ufcrmtask, 'D_')")
        .selectExpr("project_id", "id AS task_id", "ufcrmtask AS link")
        .distinct()
    )
    deal_task_stats = (
        null_safe_join(task_links, task_stats, TASK_KEY, "left")
        .groupBy("project_id", "link")
        .agg(
            *aliased_columns(
                tasks="count(*)",
                open_tasks="count_if(closed IS NULL)",
                deadline_changes="sum(moved)",
                last_closed="max(closed)",
            )
        )
    )
    return (
        latest_versions(run.read(schemas.DEALS_STAGING), ["stage_id"])
        .selectExpr("*", "concat('D_', id) AS link")
        .join(deal_task_stats, ["project_id", "link"], "left")
        .drop("link")
        .fillna(0)
    )


def approx_active_deals(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate the distinct deals modified per project, daily and over a trailing 28-day window.

    Staging rows are pre-aggregated into one HyperLogLog sketch per project and day before any shuffle.
    The 28-day counts come from unions of the daily sketches.
    """
    versions = (
        Run(spark, data_dir, **options)
        .read(schemas.DEALS_STAGING)
        .filter(all_not_null("id", "date_modify"))
    )
    return (
        versions.groupBy("project_id", *aliased_columns(day=to_date("date_modify")))
        .agg(*aliased_columns(sketch=f"hll_sketch_agg(id, {_HLL_PRECISION_BITS})"))
        .selectExpr("*", f"explode(sequence(0, {_TRAILING_DAYS - 1})) AS age")
        .groupBy("project_id", *aliased_columns(day="day + age"))
        .agg(
            *aliased_columns(
                deals_1d="max(IF(age = 0, hll_sketch_estimate(sketch), NULL))",
                deals_28d="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
        .filter(all_not_null("deals_1d"))
    )
