"""Deal details and funnels: two feeds defined entirely by the ``deal_details.json`` specification."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from leadloom.functions.sql import aliased_columns
from leadloom.operators.joins import broadcast_if_small
from leadloom.plans.crm_export import get_latest_export_path, read_export
from leadloom.plans.crm_run import select_export_tables, load_and_export
from leadloom.plans.crm_tables import DEFAULT_VERSION_RULE
from leadloom.run import Run

DEFAULT_SPEC_PATH = f"file://{Path(__file__).resolve().with_suffix('.json')}"


def crm_feed_from_spec(
    spark: SparkSession,
    data_dir: str,
    specification: str = DEFAULT_SPEC_PATH,
    **options,
) -> DataFrame:
    """Load and export the feeds in a specification file, and return deal details joined with their funnel name.

    Both tables are read back from the export, where empty strings are null. If a funnel has several names, the
    minimum is used. For a specification without ``deal_details`` and ``dim_funnels``, use ``crm_configured_run``.
    """
    with Run(spark, data_dir, **options) as run:
        tables = select_export_tables(run, [], specification)
        if not {"deal_details", "dim_funnels"} <= set(tables):
            raise ValueError(
                f"{specification} lacks deal_details or dim_funnels; crm_configured_run takes any feeds"
            )
        load_and_export(run, tables, DEFAULT_VERSION_RULE)
        path = get_latest_export_path(run)
    deals_df, funnels_df = (
        read_export(spark, path, name, tables[name].columns)
        for name in ("deal_details", "dim_funnels")
    )
    funnel_names_df = funnels_df.groupBy(
        "project_id", *aliased_columns(category_id="id")
    ).agg(*aliased_columns(category_name="min(name)"))
    columns = [name for name in tables["deal_details"].columns if name != "project_id"]
    columns.insert(columns.index("category_id") + 1, "category_name")
    return deals_df.join(
        broadcast_if_small(funnel_names_df), ["project_id", "category_id"], "left"
    ).select("project_id", *columns)
