"""Jobs that publish the advertising star schema, including the end-to-end ads pipeline."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from leadloom import feeds, schemas
from leadloom.feeds import Platform
from leadloom.functions.money import total, total_spend
from leadloom.functions.sql import literal, aliased_columns
from leadloom.operators import star
from leadloom.operators.joins import broadcast_if_small
from leadloom.plans.ad_history import export_history, refresh_history
from leadloom.run import Run
from leadloom.schemas import (
    AD_DAY_SCHEMA,
    AD_KEY_SCHEMA,
    DIM_AD_SCHEMA,
    TEXT,
    Schema,
    TableSpec,
    pick,
)
from leadloom.session import cached, checkpoint, run_concurrently
from leadloom.sinks.files import read_csv, read_parquet, write_csv, write_parquet
from leadloom.sources.ad_records import parse_ad_records
from leadloom.sources.pages import filter_well_formed
from leadloom.sources.registry import filter_registered_ad_pages

PUBLISHED_DIMENSION_TABLE = TableSpec(
    "dim_ad", DIM_AD_SCHEMA | {"platform": TEXT}, star.SCOPE_KEY
)
STABLE_DIMENSION_TABLE = TableSpec(
    "ad_keys",
    pick(AD_DAY_SCHEMA, *star.SCOPE_KEY)
    | AD_KEY_SCHEMA
    | pick(AD_DAY_SCHEMA, "ad_id", *star.AD_ATTRIBUTES),
)


class StarSchema(NamedTuple):
    dimension: DataFrame
    fact: DataFrame


def _write_per_project(
    rows: DataFrame, path: str, columns: Schema, file_format: str
) -> DataFrame:
    """Write the rows partitioned by project and return a DataFrame over the written files."""
    if file_format == "csv":
        write_csv(
            rows.selectExpr(*columns, "project_name AS project"), path, ["project"]
        )
        return read_csv(rows.sparkSession, path, columns | {"project": TEXT}).drop(
            "project"
        )
    if file_format == "parquet":
        write_parquet(rows.selectExpr(*columns), path, ["project_name"])
        return read_parquet(rows.sparkSession, path, columns, ["project_name"])
    raise ValueError(f"a star is written as parquet or csv, not {file_format!r}")


def publish_star(
    run: Run,
    platform: Platform,
    history: DataFrame,
    file_format: str = "parquet",
    key_per_account: bool = False,
) -> StarSchema:
    """Publish a platform's ``dim_ad`` and ``fact_marketing`` tables.

    Both are written in one commit because surrogate keys are only consistent within a single build.
    """
    fact_columns = AD_KEY_SCHEMA | pick(
        AD_DAY_SCHEMA, "date", *platform.fact_measures, "project_name", "source_id"
    )
    dimension = checkpoint(star.build_ad_dimension(history, key_per_account))
    fact = star.build_marketing_fact(history, broadcast_if_small(dimension))
    commit_metadata = {
        "file_format": file_format,
        "columns": {"dim_ad": DIM_AD_SCHEMA, "fact_marketing": fact_columns},
    }
    with run.folder(platform.star_folder).writing(
        run.label("star"), facts=commit_metadata
    ) as path:
        written_dfs = run_concurrently(
            run.spark,
            partial(
                _write_per_project,
                dimension,
                f"{path}/dim_ad",
                DIM_AD_SCHEMA,
                file_format,
            ),
            partial(
                _write_per_project,
                fact,
                f"{path}/fact_marketing",
                fact_columns,
                file_format,
            ),
        )
    return StarSchema(*written_dfs)


def social_star_build(
    spark: SparkSession,
    data_dir: str,
    file_format: str = "parquet",
    key_per_account: bool = False,
    **options,
) -> DataFrame:
    """Publish the social star schema and return its fact table: every history row with its ad's surrogate key."""
    with Run(spark, data_dir, **options) as run:
        return publish_star(
            run,
            feeds.SOCIAL,
            run.read_ad_history(feeds.SOCIAL),
            file_format,
            key_per_account,
        ).fact


def search_star_build(
    spark: SparkSession,
    data_dir: str,
    file_format: str = "parquet",
    key_per_account: bool = False,
    **options,
) -> DataFrame:
    """Publish the search star schema and return its fact table: every history row with its ad's surrogate key."""
    with Run(spark, data_dir, **options) as run:
        return publish_star(
            run,
            feeds.SEARCH,
            run.read_ad_history(feeds.SEARCH),
            file_format,
            key_per_account,
        ).fact


def ad_dimension_publish(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish the ad dimension for all platforms, with first-seen names and consecutive surrogate keys."""
    run = Run(spark, data_dir, **options)
    return run.publish(
        PUBLISHED_DIMENSION_TABLE, star.build_ad_dimension(run.read_ad_history())
    )


def ad_dimension_upsert(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Append newly fetched ads to a dimension with stable surrogate keys. ``is_new`` flags rows added by this run.

    The dimension is initialized from the stored history and is append-only after that.
    """
    run = Run(spark, data_dir, **options)
    table = run.table(STABLE_DIMENSION_TABLE)
    label = run.label("new-ads")
    pending = run.pages(schemas.AD_PAGES).waiting_for(table)
    pages = filter_registered_ad_pages(pending.pages(), run.ad_accounts())
    initialize_table = partial(
        table.start, lambda: star.build_ad_dimension(run.read_ad_history())
    )
    with run, cached(parse_ad_records(pages, *feeds.PLATFORMS)) as records:
        run_concurrently(
            spark, initialize_table, partial(run.quarantine, records, label)
        )
        table.append(
            star.build_new_dimension_rows(table.read(), filter_well_formed(records)),
            label,
            **pending.facts,
        )
    existing_df = table.written_before(label)
    new_df = table.written_by(label)
    return existing_df.selectExpr("*", "false AS is_new").union(
        new_df.selectExpr("*", "true")
    )


def ads_full_run(
    spark: SparkSession,
    data_dir: str,
    file_format: str = "parquet",
    key_per_account: bool = False,
    **options,
) -> DataFrame:
    """Refresh and export both platforms' histories, publish their star schemas, and summarize the written tables.

    Returns one row per project and platform. Restarting an interrupted run with the same output
    and run time neither loses history nor trims it twice.
    """
    with Run(spark, data_dir, **options) as run:
        return refresh_and_publish(run, file_format, key_per_account)


def refresh_and_publish(
    run: Run, file_format: str = "parquet", key_per_account: bool = False
) -> DataFrame:
    """Run the steps of ``ads_full_run`` for both platforms concurrently."""

    def run_platform(platform: Platform) -> DataFrame:
        publish = partial(
            publish_star,
            run,
            platform,
            refresh_history(run, platform),
            file_format,
            key_per_account,
        )
        star_schema, _ = run_concurrently(
            run.spark, publish, partial(export_history, run, platform)
        )
        return _summarize_star(star_schema, platform)

    return reduce(
        DataFrame.union,
        run_concurrently(
            run.spark,
            *(partial(run_platform, platform) for platform in feeds.PLATFORMS),
        ),
    )


def _summarize_star(star_schema: StarSchema, platform: Platform) -> DataFrame:
    fact_df = star_schema.fact.selectExpr(
        "project_name", "true AS is_fact", "cons_ad_id", "clicks", "spend", "date"
    )
    dimension_df = star_schema.dimension.selectExpr("project_name", "false AS is_fact")
    return (
        fact_df.unionByName(dimension_df, allowMissingColumns=True)
        .groupBy("project_name")
        .agg(
            *aliased_columns(
                platform=literal(platform.name),
                dim_rows="count_if(NOT is_fact)",
                fact_rows="count_if(is_fact)",
                unkeyed_rows="count_if(is_fact AND cons_ad_id IS NULL)",
                key_sum=total("cons_ad_id"),
                clicks=total("clicks"),
                spend=total_spend(),
                newest_date="max(date)",
            )
        )
    )
