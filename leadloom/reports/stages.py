"""Reports on deal stage transitions, funnels and durations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadloom import schemas
from leadloom.functions.money import amount
from leadloom.functions.sql import (
    all_not_null,
    literal,
    aliased_columns,
    safe_divide,
    struct,
)
from leadloom.functions.stages import WON, is_open
from leadloom.functions.times import to_date, month_start
from leadloom.operators.groups import (
    RegularGroups,
    apply_by_group,
    following,
    running_max,
    running_sum,
)
from leadloom.operators.joins import null_safe_join
from leadloom.operators.medians import median_seconds
from leadloom.operators.moves import (
    DEAL_KEY,
    TRANSITION_ORDER,
    build_stage_transitions,
    filter_valid_events,
)
from leadloom.operators.versions import VERSION_RANK, greatest_rows
from leadloom.run import Run
from leadloom.session import checkpoint
from leadloom.settings import CRM_BACKFILL_START

# Accuracy for percentile_approx. The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def _read_deal_events(spark: SparkSession, data_dir: str, options: dict) -> DataFrame:
    return Run(spark, data_dir, **options).read(schemas.DEAL_EVENTS_STAGING)


def stage_transitions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count transitions between each pair of stages, with the exact mean and median time spent in the source stage."""
    transition_key = ["project_id", "from_stage", "to_stage"]
    transitions = checkpoint(
        build_stage_transitions(_read_deal_events(spark, data_dir, options))
        .filter(all_not_null("next_stage"))
        .selectExpr(
            *DEAL_KEY, "stage_id AS from_stage", "next_stage AS to_stage", "seconds"
        )
    )
    transition_stats = transitions.groupBy(*transition_key).agg(
        *aliased_columns(
            transitions="count(*)",
            deals="count(DISTINCT owner_id)",
            mean_seconds="avg(seconds)",
        )
    )
    share_expr = safe_divide(
        "transitions", "sum(transitions) OVER (PARTITION BY project_id, from_stage)"
    )
    return transition_stats.join(
        median_seconds(transitions, transition_key), transition_key
    ).selectExpr("*", f"{share_expr} AS share")


def stage_funnel(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """For each monthly cohort of deals, count how many reached each stage and how many of those were won."""
    events = filter_valid_events(_read_deal_events(spark, data_dir, options))
    cohort_key = ["project_id", "cohort"]
    is_won = f"max({struct(*TRANSITION_ORDER)}).stage_semantic_id = '{WON}'"
    deals = checkpoint(
        events.groupBy(*DEAL_KEY).agg(
            *aliased_columns(cohort=month_start("min(created_time)"), is_won=is_won)
        )
    )
    deal_stages = (
        events.select(*DEAL_KEY, "stage_id").distinct().join(deals, list(DEAL_KEY))
    )
    stage_counts = deal_stages.groupBy(*cohort_key, "stage_id").agg(
        *aliased_columns(deals_reached="count(*)", deals_won="count_if(is_won)")
    )
    with_cohort_size = null_safe_join(
        stage_counts,
        deals.groupBy(*cohort_key).agg(*aliased_columns(cohort_deals="count(*)")),
        cohort_key,
    )
    return with_cohort_size.selectExpr(
        "*", f"{safe_divide('deals_reached', 'cohort_deals')} AS reach_rate"
    )


def open_deals_daily(
    spark: SparkSession,
    data_dir: str,
    first_day: date = CRM_BACKFILL_START.date(),
    **options,
) -> DataFrame:
    """Count the deals in each open stage at the end of each day, through the run date.

    Each stage interval emits a +1 delta on its first day and a -1 delta on the day after its last. Only
    the running totals of these deltas are exploded into daily rows, never the individual deals.
    """
    run = Run(spark, data_dir, **options)
    start_date = literal(first_day)
    end_date = literal(run.today)
    events = filter_valid_events(run.read(schemas.DEAL_EVENTS_STAGING)).selectExpr(
        "*", f"{to_date('created_time')} AS day"
    )
    entry_expr = f"struct(greatest(day, {start_date}) AS day, 1 AS change, day >= {start_date} AS is_entry)"
    exit_expr = f"struct(coalesce(next_day, {end_date} + 1) AS day, -1 AS change, false AS is_entry)"

    def build_stage_intervals(df: DataFrame, _: RegularGroups) -> DataFrame:
        """Deduplicate to one row per deal and day before adding ``next_day``, so hot keys can't skew the window."""
        end_of_day_stages = greatest_rows(
            df, [*DEAL_KEY, "day"], TRANSITION_ORDER, ["stage_id", "stage_semantic_id"]
        )
        return RegularGroups(DEAL_KEY).scan(
            end_of_day_stages, ["day"], next_day=following("day")
        )

    daily_deltas = (
        apply_by_group(
            events.filter(f"day <= {end_date}"), DEAL_KEY, build_stage_intervals
        )
        .filter(f"{is_open()} AND (next_day IS NULL OR next_day > {start_date})")
        .selectExpr(
            "project_id", "stage_id", f"inline(array({entry_expr}, {exit_expr}))"
        )
        .groupBy("project_id", "stage_id", "day")
        .agg(*aliased_columns(change="sum(change)", entered="count_if(is_entry)"))
    )
    return (
        RegularGroups(["project_id", "stage_id"])
        .scan(
            daily_deltas,
            ["day"],
            open_deals=running_sum("change"),
            next_day=following("day"),
        )
        .filter("open_deals > 0")
        .selectExpr(
            "project_id",
            "stage_id",
            "open_deals",
            "entered",
            "posexplode(sequence(day, next_day - 1)) AS (age, day)",
        )
        .selectExpr(
            "project_id",
            "day",
            "stage_id",
            "open_deals",
            "IF(age = 0, entered, 0) AS entered_today",
        )
    )


def stage_moves_with_amount(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """As-of join each stage transition to the timestamp and amount of the deal version in effect at that time.

    Transitions and versions are unioned into one sorted timeline per deal, so a transition is never
    joined to more than one version.
    """
    run = Run(spark, data_dir, **options)
    transitions = filter_valid_events(run.read(schemas.DEAL_EVENTS_STAGING)).selectExpr(
        "*", "1 AS moves"
    )
    versions = (
        run.read(schemas.DEALS_STAGING)
        .filter(all_not_null("id", "date_modify"))
        .selectExpr(
            "project_id",
            "string(id) AS owner_id",
            "date_modify AS created_time",
            "0 AS moves",
            f"{struct(*VERSION_RANK, f'{amount()} AS amount')} AS version",
        )
    )
    order_by = ["created_time", "moves", *TRANSITION_ORDER[1:]]

    def forward_fill_versions(df: DataFrame, groups: RegularGroups) -> DataFrame:
        timeline = df.groupBy(*DEAL_KEY, *order_by).agg(
            *aliased_columns(version="max(version)")
        )
        return groups.scan(
            timeline,
            order_by,
            move_no=running_sum("moves"),
            in_force=running_max("version"),
        )

    return (
        apply_by_group(
            transitions.unionByName(versions, allowMissingColumns=True),
            DEAL_KEY,
            forward_fill_versions,
        )
        .filter("moves = 1")
        .selectExpr(
            *DEAL_KEY,
            "CAST(move_no AS INT) AS move_no",
            "created_time",
            "stage_id",
            "in_force.date_modify AS version_time",
            "in_force.amount",
        )
    )


def approx_stage_duration_quantiles(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Estimate the p50, p90 and p99 duration of each stage using mergeable quantile sketches."""
    return (
        build_stage_transitions(_read_deal_events(spark, data_dir, options))
        .filter(all_not_null("seconds"))
        .groupBy("project_id", "stage_id")
        .agg(
            *aliased_columns(
                stays="count(*)",
                quantiles=f"percentile_approx(seconds, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
            )
        )
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p50_seconds",
            "quantiles[1] AS p90_seconds",
            "quantiles[2] AS p99_seconds",
        )
    )
