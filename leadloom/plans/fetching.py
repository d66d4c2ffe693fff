"""Jobs that fetch API pages, either standalone or as part of a source's end-to-end pipeline.

Requests come from the ``fetch_requests`` input if it exists, and are otherwise planned from the watermarks.
``connect`` is the client factory. If it is omitted, responses are replayed from the ``recorded_responses`` input,
so a run can be tested without calling any service.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from leadloom import feeds, schemas
from leadloom.feeds import Feed
from leadloom.functions.sql import aliased_columns, is_in
from leadloom.plans import crm_run
from leadloom.plans.ad_history import refresh_platforms
from leadloom.plans.crm_tables import DEFAULT_VERSION_RULE
from leadloom.plans.requests import (
    REQUEST_SCHEMA,
    build_ad_requests,
    build_crm_requests,
    filter_by_ad_watermarks,
    filter_by_crm_watermarks,
)
from leadloom.run import Run
from leadloom.schemas import TEXT, TableSpec
from leadloom.session import run_concurrently, get_shuffle_partitions
from leadloom.sinks.arrivals import get_batch_label
from leadloom.sinks.tables import Table
from leadloom.sources import fetch
from leadloom.sources.fetch import Client, FetchPolicy
from leadloom.sources.inputs import has_input

ClientFactory = Callable[[], Client] | None

UNMAPPED_AD_ACCOUNTS = TableSpec("unmapped_ad_accounts", schemas.AD_ACCOUNTS.columns)

# Default mapping from ad registry source to reporting platform. Override it with the ``source_names`` run option.
SOURCE_TO_PLATFORM = {"social": "social", "video": "social", "search": "search"}


def remote_page_fetch(
    spark: SparkSession,
    data_dir: str,
    connect: ClientFactory = None,
    policy: FetchPolicy | None = None,
    crm_feeds: Sequence[Feed] = feeds.CORE_FEEDS,
    **options,
) -> DataFrame:
    """Fetch all requests for the available account registries, then land and return every attempt.

    Pages are appended one batch of requests at a time, so a restart repeats only the batch that was in progress.
    Returns each call's sequence number within its request, page, attempt, response, record count and outcome.
    """
    run = Run(spark, data_dir, **options)
    fetch_steps = []

    def fetch_ad_reports() -> DataFrame:
        pages_df = fetch_and_land_pages(
            run,
            schemas.AD_PAGES,
            build_ad_requests(run, read_listed_requests(run)),
            connect,
            policy,
        )
        return pages_df.withColumnRenamed("platform", "feed")

    if has_input(spark, run.data_dir, schemas.AD_ACCOUNTS):
        fetch_steps.append(fetch_ad_reports)
    if (
        crm_feeds
        and has_input(spark, run.data_dir, schemas.CRM_ACCOUNTS)
        or not fetch_steps
    ):
        fetch_steps.append(partial(_fetch_crm_pages, run, crm_feeds, connect, policy))
    columns = (
        "request_id",
        "feed",
        "call_no",
        "page",
        "attempt",
        "status",
        "body",
        "call_records",
        "call_outcome",
    )
    calls_df = reduce(
        DataFrame.union,
        (
            pages_df.select(*columns)
            for pages_df in run_concurrently(spark, *fetch_steps)
        ),
    )
    return calls_df.withColumnsRenamed(
        {"call_records": "records", "call_outcome": "outcome"}
    )


def crm_fetch_to_export(
    spark: SparkSession,
    data_dir: str,
    connect: ClientFactory = None,
    policy: FetchPolicy | None = None,
    tables: Sequence[str] = crm_run.CORE_TABLES,
    rule: str = DEFAULT_VERSION_RULE,
    specification: str | None = None,
    **options,
) -> DataFrame:
    """Run the CRM pipeline end to end: fetch changes since the watermarks, load, rebuild and export.

    Returns the ``crm_full_run`` statistics plus counts of ``requests``, ``calls`` and ``incomplete`` requests per
    project and table. Successful pages of incomplete requests are staged but do not update any dictionary. Page tables
    in the input directory are ignored. Feeds in the ``specification`` file are also fetched and loaded.
    """
    run = Run(
        spark,
        data_dir,
        without_inputs=[spec.starts_from for spec in crm_run.PAGE_TABLES],
        **options,
    )
    selected_tables = crm_run.select_export_tables(run, tables, specification)
    # Tables that share pages are fetched once, using the built-in feed's watermarks if there is one.
    feeds_built_in_last = sorted(
        (table.feed for table in selected_tables.values()),
        key=lambda feed: feed in feeds.ALL_FEEDS,
    )
    feeds_by_name = {feed.name: feed for feed in feeds_built_in_last}
    if feeds_without_endpoint := [
        name for name, feed in feeds_by_name.items() if not feed.endpoint
    ]:
        raise ValueError(
            f"the specification names no endpoint for {', '.join(feeds_without_endpoint)}"
        )
    calls_df = _fetch_crm_pages(
        run, list(feeds_by_name.values()), connect, policy, from_marks=True
    )
    counts_df = calls_df.groupBy("project_id", *aliased_columns(table_name="feed")).agg(
        *aliased_columns(
            requests="count_if(page_start = 0 AND attempt = 1)",
            calls="count(*)",
            incomplete=f"count_if({is_in('call_outcome', fetch.TERMINAL_FAILURE_OUTCOMES)})",
        )
    )
    with run:
        stats_df = crm_run.load_and_export(run, selected_tables, rule).join(
            counts_df, crm_run.TABLE_KEY, "left"
        )
    return stats_df.select(*counts_df.columns, *crm_run.TABLE_STATS_SCHEMA).fillna(0)


def ads_fetch_to_history(
    spark: SparkSession,
    data_dir: str,
    connect: ClientFactory = None,
    policy: FetchPolicy | None = None,
    **options,
) -> DataFrame:
    """Run the ads pipeline end to end: fetch reports since the watermarks, then rewrite and return the history.

    A partially fetched report is not loaded, so it deletes nothing and is requested again. Registry rows whose source
    name maps to no platform are written to ``unmapped_ad_accounts``. Pages in the input directory are ignored.
    """
    run = Run(
        spark,
        data_dir,
        without_inputs=[schemas.AD_PAGES.name],
        **{"source_names": SOURCE_TO_PLATFORM} | options,
    )
    run.publish(
        UNMAPPED_AD_ACCOUNTS,
        run.read(schemas.AD_ACCOUNTS).filter(
            f"{run.platform_of('source_name')} IS NULL"
        ),
    )
    with run:
        fetch_and_land_pages(
            run,
            schemas.AD_PAGES,
            filter_by_ad_watermarks(
                run, build_ad_requests(run, read_listed_requests(run))
            ),
            connect,
            policy,
        )
        return refresh_platforms(run)


def read_listed_requests(run: Run) -> DataFrame | None:
    return (
        run.read(schemas.FETCH_REQUESTS)
        if has_input(run.spark, run.data_dir, schemas.FETCH_REQUESTS)
        else None
    )


def _fetch_crm_pages(
    run: Run,
    wanted: Sequence[Feed],
    connect: ClientFactory,
    policy: FetchPolicy | None,
    from_marks: bool = False,
) -> DataFrame:
    """Fetch incremental feeds and then dictionaries, sequentially because both call the same CRM portals."""
    dictionary_feeds = [feed for feed in wanted if feed.load_mode == "replace"]
    listed_requests_df = read_listed_requests(run)
    incremental_feeds = [feed for feed in wanted if feed not in dictionary_feeds]
    requests_df = build_crm_requests(run, incremental_feeds, listed_requests_df)
    if from_marks and listed_requests_df is not None:
        requests_df = filter_by_crm_watermarks(run, requests_df, incremental_feeds)
    incremental_pages_df = fetch_and_land_pages(
        run, schemas.CRM_PAGES, requests_df, connect, policy
    )
    dictionary_pages_df = fetch_and_land_pages(
        run,
        schemas.DICTIONARY_PAGES,
        build_crm_requests(run, dictionary_feeds, listed_requests_df),
        connect,
        policy,
    )
    return incremental_pages_df.unionByName(
        dictionary_pages_df, allowMissingColumns=True
    )


def fetch_and_land_pages(
    run: Run,
    spec: TableSpec,
    requests_df: DataFrame,
    connect: ClientFactory,
    policy: FetchPolicy | None,
) -> DataFrame:
    """Execute the requests once per run, append every attempt to a page table, and return the attempts.

    Requests are batched and persisted first, so a restart uses the same plan. Each batch is committed separately.
    Loads wait for the final batch, since a partial fetch would advance their watermarks past slices not yet fetched.
    """
    table, label = run.table(spec), run.label("fetch")
    if not table.holds(label):
        policy = policy or (FetchPolicy() if connect else fetch.UNTHROTTLED_POLICY)
        if connect is None:
            if not has_input(run.spark, run.data_dir, schemas.RECORDED_RESPONSES):
                raise ValueError(
                    "a fetch needs a client, or the input recorded_responses"
                )
            requests_df = fetch.with_recordings(
                requests_df, run.read(schemas.RECORDED_RESPONSES), policy
            )
        # Register existing input pages first, since they predate this fetch.
        table.receive()
        plan_table, num_batches = _plan_fetch_batches(
            run, spec, requests_df, policy, label
        )
        columns = spec.columns | {
            name: REQUEST_SCHEMA[name]
            for name in spec.columns
            if name in REQUEST_SCHEMA
        }
        landed_df, last_id = table.read(), 0
        for batch_no in range(1, num_batches + 1):
            batch_label = (
                label if batch_no == num_batches else get_batch_label(label, batch_no)
            )
            if not table.holds(batch_label):
                last_id = max(
                    last_id,
                    landed_df.selectExpr("max(greatest(page_id, request_id))").first()[
                        0
                    ]
                    or 0,
                )
                batch_df = (
                    plan_table.written_by(label)
                    .filter(f"batch = '{batch_no}' AND {run.staying(REQUEST_SCHEMA)}")
                    .drop("batch")
                )
                table.append(
                    fetch.fetch_pages(
                        batch_df,
                        connect or fetch.replaying,
                        columns,
                        policy,
                        last_id + 1,
                    ),
                    batch_label,
                )
                landed_df = table.written_by(batch_label)
    return table.pages_of([label])


def _plan_fetch_batches(
    run: Run, spec: TableSpec, requests_df: DataFrame, policy: FetchPolicy, label: str
) -> tuple[Table, int]:
    """Persist the requests with a 1-based ``batch`` number, and return the plan table and the number of batches."""
    columns = dict(requests_df.dtypes) | {"batch": TEXT}
    plan_table = run.table(
        TableSpec(f"requests_for_{spec.name}", columns, ("batch",), is_named=False)
    )
    if not plan_table.holds(label):
        num_batches = max(
            math.ceil(
                requests_df.count()
                / (policy.requests_per_task * get_shuffle_partitions(run.spark))
            ),
            1,
        )
        batch_expr = f"pmod(hash({fetch.REQUEST_HASH}), {num_batches}) + 1 AS batch"
        plan_table.replace(
            requests_df.selectExpr("*", batch_expr), label, batches=num_batches
        )
    (plan_commit,) = (
        commit for commit in plan_table.folder.commits() if commit.label == label
    )
    return plan_table, plan_table.folder.facts(plan_commit)["batches"]
