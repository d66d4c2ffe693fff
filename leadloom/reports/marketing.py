"""Reports comparing ad spend with the resulting leads, deals and revenue.

Ad and CRM data are aggregated to the report's grain without a row-level join between them, which avoids double counting.
"""

from pyspark.sql import DataFrame, SparkSession

from leadloom import feeds, schemas
from leadloom.functions.money import total, total_amount, total_spend
from leadloom.functions.sql import all_not_null, aliased_columns, is_in, safe_divide
from leadloom.functions.text import tidy
from leadloom.functions.times import to_date
from leadloom.operators.ad_history import deduplicate_ad_days
from leadloom.operators.star import SCOPE_KEY
from leadloom.reports.leads import LEAD_KEY, get_current_leads, get_deals_from_leads
from leadloom.run import Run
from leadloom.sources.registry import (
    broadcast_if_small_registry,
    get_registered_projects,
    join_registered_projects,
)


def build_lead_outcomes(run: Run, *columns: str) -> DataFrame:
    """Return the current leads of registered projects with ``project_name``, ``platform``, deal counts and revenue."""
    outcomes = (
        get_deals_from_leads(run)
        .groupBy(*LEAD_KEY)
        .agg(
            *aliased_columns(
                deals="count(*)",
                won_deals="count_if(is_won)",
                revenue="sum(amount) FILTER (WHERE is_won)",
            )
        )
    )
    leads = get_current_leads(run, "utm_source", *columns).join(
        outcomes, LEAD_KEY, "left"
    )
    return join_registered_projects(
        leads, run.read(schemas.CRM_ACCOUNTS), "project_name"
    ).selectExpr(
        "project_name",
        f"{tidy('utm_source')} AS platform",
        *columns,
        "1 AS leads",
        "deals",
        "won_deals",
        "revenue",
    )


def build_daily_funnel(run: Run) -> DataFrame:
    """Aggregate spend, clicks, leads, deals and revenue by registered project, platform and day."""
    accounts = run.read(schemas.CRM_ACCOUNTS)
    projects = broadcast_if_small_registry(
        get_registered_projects(accounts).select("project_name"), accounts
    )
    ads = deduplicate_ad_days(
        run.read_ad_history().join(projects, "project_name", "left_semi")
    )
    leads = build_lead_outcomes(run, "date_create").selectExpr(
        "*", f"{to_date('date_create')} AS day"
    )
    return (
        ads.selectExpr(*SCOPE_KEY, "date AS day", "spend", "clicks")
        .unionByName(leads, allowMissingColumns=True)
        .filter(
            f"{all_not_null('day')} AND {is_in('platform', (platform.name for platform in feeds.PLATFORMS))}"
        )
        .groupBy(*SCOPE_KEY, "day")
        .agg(
            *aliased_columns(
                spend=total_spend(),
                clicks=total("clicks"),
                leads=total("leads"),
                deals=total("deals"),
                won_deals=total("won_deals"),
                revenue=total_amount("revenue"),
            )
        )
    )


def marketing_funnel_daily(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the daily marketing funnel with cost per lead. Deals and revenue count toward the lead's creation date."""
    return build_daily_funnel(Run(spark, data_dir, **options)).selectExpr(
        "*", f"{safe_divide('spend', 'leads')} AS cost_per_lead"
    )


def campaign_return_on_spend(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Compute return on ad spend per campaign from the won revenue of leads tagged with any of its current or past names.

    A name used by several campaigns is attributed to the one with the lowest id.
    """
    run = Run(spark, data_dir, **options)
    campaign_key = [*SCOPE_KEY, "campaign_id"]
    tag_key = [*SCOPE_KEY, "tag"]
    ad_history = run.read_ad_history().filter(all_not_null("campaign_id"))
    outcome_aggs = {
        "leads": total("leads"),
        "won_deals": total("won_deals"),
        "revenue": total_amount("revenue"),
    }
    campaign_lookup = ad_history.groupBy(
        *SCOPE_KEY, *aliased_columns(tag=tidy("campaign_name"))
    ).agg(*aliased_columns(campaign_id="min(campaign_id)"))
    attributed_outcomes = (
        build_lead_outcomes(run, "utm_campaign")
        .groupBy(*SCOPE_KEY, *aliased_columns(tag=tidy("utm_campaign")))
        .agg(*aliased_columns(**outcome_aggs))
        .join(campaign_lookup, tag_key)
    )
    return (
        deduplicate_ad_days(ad_history)
        .select(*campaign_key, "spend")
        .unionByName(attributed_outcomes, allowMissingColumns=True)
        .groupBy(*campaign_key)
        .agg(*aliased_columns(spend=total_spend(), **outcome_aggs))
        .selectExpr("*", f"{safe_divide('revenue', 'spend')} AS return_on_spend")
    )
