"""Change history reports that current-state tables cannot provide: ad renames, lead edits and task lifecycles."""

from pyspark.sql import DataFrame, SparkSession

from leadloom import schemas
from leadloom.functions.sql import all_not_null, literal, aliased_columns
from leadloom.functions.times import month_start, seconds_between, format_timestamp
from leadloom.operators.groups import RegularGroups, apply_by_group, previous
from leadloom.operators.medians import median_seconds
from leadloom.operators.periods import build_scd2_periods
from leadloom.operators.star import AD_KEY
from leadloom.operators.tasks import IS_CLOSING, IS_STATUS_CHANGE, TASK_KEY
from leadloom.operators.versions import ENTITY_KEY, deduplicate_changes, greatest_rows
from leadloom.run import Run
from leadloom.session import checkpoint


def ad_name_history(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build the SCD Type 2 history of each ad's name and campaign name."""
    name_columns = ["ad_name", "campaign_name"]
    history = (
        Run(spark, data_dir, **options)
        .read_ad_history()
        .filter(all_not_null("ad_id", "date", *name_columns))
    )

    def build_name_periods(df: DataFrame, _: RegularGroups) -> DataFrame:
        """Deduplicate to one row per ad and day before windowing, so hot keys need no special handling."""
        return build_scd2_periods(
            greatest_rows(df, [*AD_KEY, "date"], ["ingest_seq"], name_columns),
            RegularGroups(AD_KEY),
            "date",
            name_columns,
        )

    return apply_by_group(history, AD_KEY, build_name_periods).withColumnRenamed(
        "observations", "days_seen"
    )


def lead_field_changes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return one row per field changed since a lead's previous version, with both values as strings and the editor."""
    staging = Run(spark, data_dir, **options).read(schemas.LEADS_STAGING)
    audit_columns = [*ENTITY_KEY, "date_modify", "modify_by_id"]
    fields = schemas.omit(schemas.LEAD_SCHEMA, *audit_columns)
    string_exprs = [
        format_timestamp(name, "T") if data_type == schemas.TIME else f"string({name})"
        for name, data_type in fields.items()
    ]
    field_names = ", ".join(map(literal, fields))
    unpivot_expr = f"inline(arrays_zip(array({field_names}), old, new)) AS (field, old_value, new_value)"

    def with_previous_values(
        staged: DataFrame, lead_groups: RegularGroups
    ) -> DataFrame:
        versions = deduplicate_changes(staged, schemas.LEAD_SCHEMA).selectExpr(
            *audit_columns, f"array({', '.join(string_exprs)}) AS new"
        )
        return lead_groups.scan(versions, ["date_modify"], old=previous("new"))

    return (
        apply_by_group(
            staging.filter(all_not_null("id")), ENTITY_KEY, with_previous_values
        )
        .selectExpr(*ENTITY_KEY, "date_modify", unpivot_expr, "modify_by_id")
        .filter("NOT old_value <=> new_value")
    )


def task_cycle_times(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute closed and reopened task counts and the exact mean and median time to close, per project and start month."""
    cohort_key = ["project_id", "month"]
    changes = Run(spark, data_dir, **options).read(schemas.TASK_HISTORY)
    tasks = checkpoint(
        changes.groupBy(*TASK_KEY)
        .agg(
            *aliased_columns(
                started="min(created_date)",
                closed=f"min(created_date) FILTER (WHERE {IS_CLOSING})",
                last_opened=f"max(created_date) FILTER (WHERE {IS_STATUS_CHANGE} AND NOT ({IS_CLOSING}))",
            )
        )
        .selectExpr(
            "project_id",
            f"{month_start('started')} AS month",
            f"{seconds_between('started', 'closed')} AS seconds",
            "last_opened > closed AS is_reopened",
        )
    )
    cohort_stats = tasks.groupBy(*cohort_key).agg(
        *aliased_columns(
            tasks="count(*)",
            closed_tasks="count(seconds)",
            reopened_tasks="count_if(is_reopened)",
            mean_seconds="avg(seconds)",
        )
    )
    return cohort_stats.join(median_seconds(tasks, cohort_key), cohort_key, "left")
