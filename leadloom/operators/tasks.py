"""Task status derived from the task change history."""

from pyspark.sql import DataFrame

from leadloom.functions.sql import all_not_null, aliased_columns

TASK_KEY = ["project_id", "task_id"]

# A task is closed when its STATUS field changes to 5.
IS_STATUS_CHANGE = "field_name = 'STATUS'"
IS_CLOSING = f"{IS_STATUS_CHANGE} AND value_after = '5'"


def find_never_closed_tasks(task_links: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the tasks that were never closed, with their ``last_change`` and number of distinct ``links``."""
    tasks = (
        task_links.filter(all_not_null("id"))
        .withColumnRenamed("id", "task_id")
        .groupBy(*TASK_KEY)
        .agg(
            *aliased_columns(
                last_change="max(changeddate)", links="count(DISTINCT ufcrmtask)"
            )
        )
    )
    return tasks.join(
        changes.filter(IS_CLOSING).select(*TASK_KEY).distinct(), TASK_KEY, "left_anti"
    )
