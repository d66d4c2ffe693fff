"""Lead conversion, attribution and search term reports."""

from pyspark.sql import DataFrame, SparkSession

from leadloom import schemas
from leadloom.functions.money import amount, total, total_amount
from leadloom.functions.sql import all_not_null, aliased_columns
from leadloom.functions.stages import is_won
from leadloom.functions.text import tidy
from leadloom.functions.times import week_start
from leadloom.operators.groups import (
    RegularGroups,
    apply_by_group,
    remaining_sum,
    running_max,
    running_min,
    running_sum,
)
from leadloom.operators.joins import null_safe_join
from leadloom.operators.versions import latest_versions
from leadloom.run import Run
from leadloom.session import checkpoint

LEAD_KEY = ["project_id", "lead_id"]

# Minimum share of a project's leads for a term to be reported. The sketch's count error is below
# 0.25%, so every term above 1% is included and every term below 0.5% is excluded.
_MIN_TERM_SHARE = 0.0075
_MAX_TRACKED_TERMS = 2000


def get_deals_from_leads(run: Run) -> DataFrame:
    """Return current deals linked to a lead: ``LEAD_KEY``, ``deal_created``, ``is_won``, ``amount`` and ``deal_id``."""
    deals = latest_versions(
        run.read(schemas.DEALS_STAGING),
        ["lead_id", "date_create", "stage_id", "opportunity"],
    )
    return deals.filter(all_not_null("lead_id")).selectExpr(
        *LEAD_KEY,
        "date_create AS deal_created",
        f"{is_won()} AS is_won",
        f"{amount()} AS amount",
        "id AS deal_id",
    )


def get_current_leads(run: Run, *columns: str) -> DataFrame:
    """Return ``LEAD_KEY`` and ``columns`` from the latest version of each lead."""
    return latest_versions(run.read(schemas.LEADS_STAGING), columns).withColumnRenamed(
        "id", "lead_id"
    )


def lead_cohort_conversion(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute deal conversions and won revenue for weekly lead cohorts by source and manager."""
    run = Run(spark, data_dir, **options)
    cohort_key = ["project_id", "week", "source", "manager_id"]
    leads = (
        get_current_leads(run, "date_create", "utm_source", "assigned_by_id")
        .filter(all_not_null("date_create"))
        .selectExpr(
            *LEAD_KEY,
            "date_create",
            f"{week_start('date_create')} AS week",
            f"{tidy('utm_source')} AS source",
            "assigned_by_id AS manager_id",
        )
    )
    converted_leads = (
        null_safe_join(get_deals_from_leads(run), leads, LEAD_KEY)
        .groupBy(*cohort_key, "lead_id")
        .agg(
            *aliased_columns(
                is_quick="bool_or(deal_created BETWEEN date_create AND date_create + INTERVAL 168 HOURS)",
                won="count_if(is_won)",
                amount="sum(amount) FILTER (WHERE is_won)",
            )
        )
    )
    return (
        leads.selectExpr(*cohort_key, "true AS is_lead")
        .unionByName(converted_leads, allowMissingColumns=True)
        .groupBy(*cohort_key)
        .agg(
            *aliased_columns(
                leads="count(is_lead)",
                with_deal="count(lead_id)",
                with_deal_in_7_days="count_if(is_quick)",
                won_deals=total("won"),
                won_amount=total_amount(),
            )
        )
    )


def deal_touch_attribution(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Attribute won revenue to traffic sources using first-touch, last-touch and linear models.

    A deal's touches are the earlier leads that share its lead's contact. A placeholder contact can have
    millions of leads and deals, so a many-to-many join is avoided. Both are unioned into one sorted timeline
    per contact, where each deal counts the preceding leads and each lead sums its shares of the following deals.
    """
    run = Run(spark, data_dir, **options)
    contact_key = ["project_id", "contact_id", "lone_lead"]
    leads = get_current_leads(
        run, "contact_id", "date_create", "utm_source"
    ).selectExpr(
        *LEAD_KEY,
        "nullif(contact_id, '') AS contact_id",
        "IF(contact_id != '', NULL, lead_id) AS lone_lead",
        "date_create",
        f"coalesce({tidy('utm_source')}, 'none') AS source",
    )
    won_deals = null_safe_join(
        get_deals_from_leads(run).filter("is_won AND amount IS NOT NULL"),
        leads,
        LEAD_KEY,
    )
    touches = leads.selectExpr(
        *contact_key,
        "date_create AS time",
        "false AS is_deal",
        "lead_id AS id",
        "source",
        "NULL AS amount",
    )
    conversions = won_deals.selectExpr(
        *contact_key, "deal_created", "true", "deal_id", "NULL", "amount"
    )
    timeline = checkpoint(touches.union(conversions).filter(all_not_null("time")))

    def add_attribution_columns(df: DataFrame, groups: RegularGroups) -> DataFrame:
        order_by = ["time", "is_deal", "id"]
        touch_expr = "IF(is_deal, NULL, struct(time, id, source))"
        with_prior_touches = groups.scan(
            df,
            order_by,
            earlier=running_sum("int(NOT is_deal)"),
            first=running_min(touch_expr),
            last=running_max(touch_expr),
        )
        return groups.scan(
            with_prior_touches.filter("earlier > 0"),
            order_by,
            later=remaining_sum("int(is_deal)"),
            share=remaining_sum("double(amount) / earlier"),
        )

    source_by_model_expr = "IF(is_deal, map('first', first.source, 'last', last.source), map('share', source))"
    return (
        apply_by_group(timeline, contact_key, add_attribution_columns)
        .filter("later > 0")
        .selectExpr(
            "project_id",
            "amount",
            "later",
            "share",
            f"explode({source_by_model_expr}) AS (rule, source)",
        )
        .groupBy("project_id", "source")
        .agg(
            *aliased_columns(
                touches="sum(later) FILTER (WHERE rule = 'share')",
                first_touch=total_amount("IF(rule = 'first', amount, NULL)"),
                last_touch=total_amount("IF(rule = 'last', amount, NULL)"),
                equal_share="sum(share) FILTER (WHERE rule = 'share')",
            )
        )
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find search terms used by about 1% or more of a project's leads. A top-k sketch avoids shuffling the long tail."""
    terms = get_current_leads(Run(spark, data_dir, **options), "utm_term").selectExpr(
        "project_id", f"{tidy('utm_term')} AS term"
    )
    top_k_expr = (
        f"approx_top_k(term, {int(1 / _MIN_TERM_SHARE) * 2}, {_MAX_TRACKED_TERMS})"
    )
    return (
        terms.filter(all_not_null("term"))
        .groupBy("project_id")
        .agg(*aliased_columns(top=top_k_expr, all_leads="count(*)"))
        .selectExpr("project_id", "all_leads", "inline(top) AS (term, leads)")
        .filter(f"leads >= {_MIN_TERM_SHARE} * all_leads")
        .drop("all_leads")
    )
