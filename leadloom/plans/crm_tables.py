"""Tables derived from CRM staging. Each is written alongside its previous version and swapped in once complete."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadloom import feeds, schemas
from leadloom.feeds import Feed
from leadloom.functions.sql import all_not_null, literal
from leadloom.operators import versions
from leadloom.operators.groups import RegularGroups, apply_by_group, add_row_number
from leadloom.operators.joins import broadcast_if_small
from leadloom.operators.periods import build_scd2_periods
from leadloom.run import Run
from leadloom.schemas import BY_PROJECT, INT, LONG, TEXT, TIME, TableSpec, pick
from leadloom.session import run_concurrently, scratch_scope, checkpoint_to_parquet
from leadloom.sinks.tables import BucketedTable, Table
from leadloom.sources.crm_records import crm_records
from leadloom.sources.pages import filter_well_formed
from leadloom.sources.registry import filter_enabled_pages, join_registered_projects

# Rules for selecting the current version of a deal or lead during a rebuild; see ``operators.versions``.
VERSION_RULES = {
    "both_maxima": versions.holding_both_maxima,
    "both_maxima_per_project": partial(
        versions.holding_both_maxima, keys=versions.ENTITY_KEY
    ),
    "latest": versions.latest_versions,
}
DEFAULT_VERSION_RULE = "both_maxima"

_TRACKED_COLUMNS = ("stage_id", "opportunity", "lead_id", "category_id", "utm_source")

# Deal ids are sequential within a project, and most updates affect recent deals. Bucketing by id range therefore makes
# the number of buckets a batch touches scale with its projects rather than its deals.
CURRENT_DEALS = TableSpec(
    "current_deals",
    schemas.DEAL_SCHEMA | {"action": TEXT, "merged_at": TIME},
    bucket_by="project_id, shiftright(id, 12)",
)
DEAL_PERIODS = TableSpec(
    "deal_version_history",
    pick(schemas.DEAL_SCHEMA, *versions.ENTITY_KEY)
    | {"version_no": INT}
    | pick(schemas.DEAL_SCHEMA, *_TRACKED_COLUMNS)
    | {"valid_from": TIME, "valid_to": TIME},
    BY_PROJECT,
)
DEAL_CHANGES = TableSpec(
    "deal_changes",
    schemas.PROJECT_SCHEMA
    | {"change_no": LONG}
    | pick(
        schemas.DEALS_STAGING.columns, "id", "date_modify", "stage_id", "ingest_seq"
    ),
    BY_PROJECT,
)


def build_final_rows(
    staging_df: DataFrame, feed: Feed, rule: str = DEFAULT_VERSION_RULE
) -> DataFrame:
    """Deduplicate staging into final rows: the latest row per key, current deals and leads, or distinct rows."""
    if feed.key:
        order_columns = (feed.change_time, *versions.LOAD_RANK)
        keyed_df = staging_df.filter(all_not_null(*feed.key))
        return versions.greatest_rows(
            keyed_df, [*BY_PROJECT, *feed.key], order_columns, feed.final.columns
        )
    if feed in (feeds.DEALS, feeds.LEADS):
        return VERSION_RULES[rule](staging_df, feed.final.columns)
    return staging_df.selectExpr(*feed.final.columns).distinct()


def rebuild_final_table(
    run: Run, feed: Feed, rule: str = DEFAULT_VERSION_RULE
) -> Table:
    """Overwrite a feed's final table, unless the rule, key, columns and staging state match the last build."""
    table = run.table(feed.final)
    staging = run.stored(feed.table)
    fingerprint = [rule, *feed.key, *feed.final.columns, *staging.state()]
    if table.folder.last_facts().get("built_from") != fingerprint:
        with scratch_scope():
            table.replace(
                build_final_rows(staging.read(), feed, rule),
                run.label(rule),
                built_from=fingerprint,
            )
    return table


def publish_latest(run: Run, feed: Feed) -> DataFrame:
    snapshot_spec = TableSpec(
        f"latest_{feed.name}", feed.final.columns | {"staged_rows": LONG}, BY_PROJECT
    )
    latest_df = versions.latest_versions(
        run.read(feed.table), feed.final.columns, staged_rows="count(*)"
    )
    return run.publish(snapshot_spec, latest_df)


def compact_staging(run: Run, feed: Feed) -> DataFrame:
    """Compact deal or lead staging to one row per distinct version, and return the rows with their ``copies`` count.

    The most recently loaded duplicate is kept, so watermarks and rebuilds are unaffected.
    """
    compacted_spec = replace(feed.table, columns=feed.table.columns | {"copies": LONG})
    return run.publish(
        compacted_spec,
        versions.deduplicate_refetches(run.read(feed.table), feed.final.columns),
    )


def deals_rebuild(
    spark: SparkSession, data_dir: str, rule: str = DEFAULT_VERSION_RULE, **options
) -> DataFrame:
    """Rebuild the final deals from the staged rows with both the latest change time and latest load time per id."""
    with Run(spark, data_dir, **options) as run:
        return rebuild_final_table(run, feeds.DEALS, rule).read()


def leads_rebuild(
    spark: SparkSession, data_dir: str, rule: str = DEFAULT_VERSION_RULE, **options
) -> DataFrame:
    """Rebuild the final leads from the staged rows with both the latest change time and latest load time per id."""
    with Run(spark, data_dir, **options) as run:
        return rebuild_final_table(run, feeds.LEADS, rule).read()


def stage_history_rebuild(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rebuild the final deal stage events, dropping refetched duplicates."""
    with Run(spark, data_dir, **options) as run:
        return rebuild_final_table(run, feeds.DEAL_EVENTS).read()


def deals_latest_version(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish exactly one current row per project and deal, with its staged row count."""
    with Run(spark, data_dir, **options) as run:
        return publish_latest(run, feeds.DEALS)


def leads_latest_version(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish exactly one current row per project and lead, with its staged row count."""
    with Run(spark, data_dir, **options) as run:
        return publish_latest(run, feeds.LEADS)


def staging_compaction(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compact deal staging by removing refetched duplicates, without affecting downstream tables."""
    with Run(spark, data_dir, **options) as run:
        return compact_staging(run, feeds.DEALS)


def lead_staging_compaction(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compact lead staging by removing refetched duplicates, without affecting downstream tables."""
    with Run(spark, data_dir, **options) as run:
        return compact_staging(run, feeds.LEADS)


def deals_upsert(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Upsert landed deal versions into the current deals table, which is initialized from staging.

    ``action`` indicates whether this merge inserted, updated or kept a deal. Only buckets containing deals from the
    batch are read, and only buckets with a changed deal are rewritten.
    """
    with Run(spark, data_dir, **options) as run:
        table = run.table(CURRENT_DEALS)
        label = run.label("merge-deals")
        if not table.holds(label):
            _merge_deals(run, table, label)
        return table.read().selectExpr(
            *schemas.DEAL_SCHEMA,
            f"IF(merged_at = {literal(run.time)}, action, 'kept') AS action",
        )


def _merge_deals(run: Run, table: BucketedTable, label: str) -> None:
    def read_latest_staged_deals() -> DataFrame:
        return versions.latest_versions(
            run.read(schemas.DEALS_STAGING),
            schemas.DEAL_SCHEMA,
            action="NULL",
            merged_at="NULL",
        )

    page_table = run.pages(schemas.CRM_PAGES)
    pending, _ = run_concurrently(
        run.spark,
        partial(page_table.waiting_for, table),
        partial(table.start, read_latest_staged_deals),
    )
    if not pending.arrivals:
        return
    pages_df = filter_enabled_pages(
        pending.pages(), run.read(schemas.CRM_ACCOUNTS), feeds.DEALS
    )
    with run.screened(crm_records(pages_df, feeds.DEALS), label) as records_df:
        valid_df = filter_well_formed(records_df).filter(
            all_not_null("id", "date_modify")
        )
        order_columns = ["date_modify", "page_id", "position"]
        batch_df = checkpoint_to_parquet(
            versions.greatest_rows(
                valid_df, versions.ENTITY_KEY, order_columns, schemas.DEAL_SCHEMA
            )
        )

    join_keys = list(versions.ENTITY_KEY)
    matched_df = table.read_parts(table.parts_of(batch_df)).join(
        broadcast_if_small(batch_df.select(*join_keys)), join_keys, "left_semi"
    )
    merged_df = versions.merge_versions(
        matched_df, batch_df, schemas.DEAL_SCHEMA
    ).filter("action != 'kept'")
    changed_df = checkpoint_to_parquet(
        merged_df.selectExpr("*", f"{literal(run.time)} AS merged_at")
    )
    buckets = table.parts_of(changed_df)
    unchanged_df = table.read_parts(buckets).join(
        broadcast_if_small(changed_df.select(*join_keys)), join_keys, "left_anti"
    )
    table.replace_parts(
        unchanged_df.unionByName(changed_df), buckets, label, **pending.facts
    )


def deal_version_history(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish SCD Type 2 deal history, with one period per change of stage, amount, lead, category or source."""

    def build_history(staged_df: DataFrame, deal_groups: RegularGroups) -> DataFrame:
        return build_scd2_periods(
            versions.deduplicate_changes(staged_df, _TRACKED_COLUMNS),
            deal_groups,
            "date_modify",
            _TRACKED_COLUMNS,
        )

    with Run(spark, data_dir, **options) as run:
        staging_df = run.read(schemas.DEALS_STAGING).filter(all_not_null("id"))
        return run.publish(
            DEAL_PERIODS, apply_by_group(staging_df, versions.ENTITY_KEY, build_history)
        )


def deal_changes_ordered(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish a change feed of each registered project's staged deals, numbered by change time and id."""
    with Run(spark, data_dir, **options) as run:
        staging_df = run.read(schemas.DEALS_STAGING)
        changes_df = (
            join_registered_projects(
                staging_df, run.read(schemas.CRM_ACCOUNTS), "load_start"
            )
            .filter(f"date_modify BETWEEN load_start AND {literal(run.cutoff)}")
            .selectExpr(
                *schemas.omit(DEAL_CHANGES.columns, "change_no"),
                "id IS NULL AS lacks_id",
            )
        )
        order_columns = ["date_modify", "lacks_id", "id", "ingest_seq"]
        numbered_df = add_row_number(
            changes_df, BY_PROJECT, order_columns, "change_no", sized_by=staging_df
        )
        return run.publish(DEAL_CHANGES, numbered_df, order_by="change_no")
