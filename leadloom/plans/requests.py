"""Plan the API requests for a run.

Accounts, feeds and days are represented as rows instead of loops, so one plan covers all projects.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from leadloom import feeds, schemas
from leadloom.feeds import Feed
from leadloom.functions.sql import literal, is_in
from leadloom.functions.times import seconds_between, format_timestamp
from leadloom.operators.incremental import (
    compute_ad_watermarks,
    build_ad_slices,
    compute_crm_watermarks,
    build_daily_slices,
)
from leadloom.operators.tasks import find_never_closed_tasks
from leadloom.plans.crm_loads import summarize_staged_changes
from leadloom.run import Run
from leadloom.schemas import AD_ACCOUNT_SCHEMA, LONG, TEXT, TableSpec
from leadloom.sources.ad_records import REPORT_FIELDS
from leadloom.sources.inputs import no_rows, find_unparseable_rows
from leadloom.sources.registry import (
    broadcast_if_small_registry,
    enabled_feeds,
    registered_ad_accounts,
    filter_registered_ad_pages,
    get_registered_projects,
    registry_problems,
)

REGISTRY_PROBLEMS = TableSpec(
    "registry_problems", schemas.CRM_ACCOUNTS.columns | {"problem": TEXT}
)

# Request fields passed to the API client. For ad reports, the feed is the platform. Only explicit requests have an id.
_API_CALL_SCHEMA = {
    "host": TEXT,
    "endpoint": TEXT,
    "params": "MAP<STRING, STRING>",
    "record_path": TEXT,
}
REQUEST_SCHEMA = (
    {"request_id": LONG}
    | schemas.CRM_REQUEST_SCHEMA
    | AD_ACCOUNT_SCHEMA
    | _API_CALL_SCHEMA
)


def crm_worklist(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the feeds that a regular run loads for each project, and publish the registry's invalid rows."""
    run = Run(spark, data_dir, **options)
    accounts = run.read(schemas.CRM_ACCOUNTS)
    unparseable_rows = find_unparseable_rows(
        spark, run.data_dir, schemas.CRM_ACCOUNTS
    ).selectExpr("*", "'unreadable_cell'")
    run.publish(REGISTRY_PROBLEMS, registry_problems(accounts).union(unparseable_rows))
    return enabled_feeds(accounts, feeds.CORE_FEEDS).select(
        "project_id",
        "feed",
        "load_mode",
        "target_table",
        "delta_field",
        "entity_type_id",
        "folder",
    )


def crm_high_water_marks(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the watermark of each project's incremental feeds and its lag behind the cutoff."""
    run = Run(spark, data_dir, **options)
    incremental_feeds = (*feeds.CORE_DELTA_FEEDS, feeds.TASKS)
    feed_names = ", ".join(literal(feed.name) for feed in incremental_feeds)
    projects = get_registered_projects(run.read(schemas.CRM_ACCOUNTS)).selectExpr(
        "*", f"explode(array({feed_names})) AS feed"
    )
    lag = seconds_between("mark", literal(run.cutoff))
    return compute_crm_watermarks(
        projects, summarize_staged_changes(run, incremental_feeds)
    ).selectExpr(
        "project_id",
        "feed",
        "staged_rows",
        "mark",
        "mark_source",
        f"{lag} AS lag_seconds",
    )


def crm_request_plan(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Split the time since each watermark into the 24-hour slices that a regular run requests."""
    return _plan_crm_slices(
        Run(spark, data_dir, **options), feeds.CORE_DELTA_FEEDS
    ).selectExpr(
        "project_id",
        "feed",
        "slice_no",
        f"{format_timestamp('slice_start')} AS lower_bound",
        f"{format_timestamp('slice_end')} AS upper_bound",
        "delta_field",
        "endpoint",
        "entity_type_id",
    )


def ad_request_plan(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the date ranges to fetch for each ad account, beginning with its last stored day."""
    slices = _plan_ad_slices(Run(spark, data_dir, **options))
    return slices.select(
        *AD_ACCOUNT_SCHEMA,
        "slice_no",
        "slice_start",
        "slice_end",
        "mark",
        "is_backfill",
    )


def open_tasks(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the tasks whose history has to be fetched again because they were never closed."""
    return _get_open_tasks(Run(spark, data_dir, **options))


def fetch_manifest(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Dry-run a fetch of all feeds, listing every request it would send with its parameters as JSON."""
    run = Run(spark, data_dir, **options)
    requests = build_crm_requests(run, feeds.ALL_FEEDS).union(build_ad_requests(run))
    return requests.selectExpr(
        "* EXCEPT (request_id, params, record_path)", "to_json(params) AS params"
    )


def build_crm_requests(
    run: Run, selected_feeds: Sequence[Feed], explicit_requests: DataFrame | None = None
) -> DataFrame:
    """Build one request per delta feed slice, per dictionary, and per open task for task histories.

    If ``explicit_requests`` (rows of ``fetch_requests``) is given, its rows for enabled projects replace the planned
    slices and dictionaries.
    """
    accounts = run.read(schemas.CRM_ACCOUNTS)
    request_dfs = [no_rows(run.spark, REQUEST_SCHEMA)]
    for mode in dict.fromkeys(feed.load_mode for feed in selected_feeds):
        mode_feeds = [feed for feed in selected_feeds if feed.load_mode == mode]
        params = {"'entityTypeId'": "entity_type_id"}
        df = enabled_df = enabled_feeds(accounts, mode_feeds)
        if explicit_requests is not None:
            df = explicit_requests.drop(*AD_ACCOUNT_SCHEMA).join(
                broadcast_if_small_registry(enabled_df, accounts),
                ["project_id", "feed"],
            )
        if mode == "delta":
            df = _plan_crm_slices(run, mode_feeds) if explicit_requests is None else df
            # CRM API parameters for an inclusive range, ordered by change time and id.
            params |= {
                "concat('filter[>=', delta_field, ']')": format_timestamp(
                    "slice_start"
                ),
                "concat('filter[<=', delta_field, ']')": format_timestamp("slice_end"),
                "concat('order[', delta_field, ']')": "'ASC'",
                "'order[ID]'": "'ASC'",
            }
        elif mode == "per_task":
            df = _get_open_tasks(run).join(
                broadcast_if_small_registry(enabled_df, accounts), "project_id"
            )
            params |= {"'taskId'": "task_id"}
        request_dfs.append(_to_requests(df, params, host="url"))
    return reduce(DataFrame.union, request_dfs).filter(run.staying(REQUEST_SCHEMA))


def build_ad_requests(
    run: Run, explicit_requests: DataFrame | None = None
) -> DataFrame:
    """Build one request for daily ad-level metrics per registered ad account and planned or explicit date range."""
    slices = (
        _plan_ad_slices(run)
        if explicit_requests is None
        else filter_registered_ad_pages(
            _to_ad_slices(explicit_requests), run.ad_accounts()
        )
    )
    fields = {name: ", ".join(paths) for name, paths in REPORT_FIELDS.items()}
    search_query = f"SELECT {fields[feeds.SEARCH.name]} FROM ad_group_ad WHERE segments.date BETWEEN '%s' AND '%s'"
    # Report API parameters for each platform.
    social_params = {
        "fields": literal(fields[feeds.SOCIAL.name]),
        "time_range": "to_json(struct(slice_start AS since, slice_end AS until))",
        "level": "'ad'",
        "limit": literal(feeds.AD_PAGE_LIMIT),
        "time_increment": "1",
    }
    search_params = {
        "customer_id": "account_id",
        "query": f"format_string({literal(search_query)}, string(slice_start), string(slice_end))",
        "page_size": literal(feeds.AD_PAGE_LIMIT),
    }
    platform_configs = (
        (feeds.SOCIAL, "concat('act_', account_id, '/insights')", social_params),
        (feeds.SEARCH, "'search'", search_params),
    )
    request_dfs = (
        _to_requests(
            slices.filter(is_in("platform", [platform.name])),
            {literal(name): value for name, value in params.items()},
            feed="platform",
            endpoint=endpoint,
            record_path=literal(platform.record_path),
        )
        for platform, endpoint, params in platform_configs
    )
    return reduce(DataFrame.union, request_dfs).filter(run.staying(REQUEST_SCHEMA))


def filter_by_crm_watermarks(
    run: Run, requests: DataFrame, selected_feeds: Sequence[Feed]
) -> DataFrame:
    """Drop delta feed requests whose slice does not overlap the range from the watermark to the cutoff."""
    delta_feeds = [feed for feed in selected_feeds if feed.load_mode == "delta"]
    if not delta_feeds:
        return requests
    accounts = run.read(schemas.CRM_ACCOUNTS)
    join_keys = ["project_id", "feed"]
    watermarks = compute_crm_watermarks(
        enabled_feeds(accounts, delta_feeds), summarize_staged_changes(run, delta_feeds)
    ).select(*join_keys, "mark")
    joined = requests.join(
        broadcast_if_small_registry(watermarks, accounts), join_keys, "left"
    )
    return joined.filter(
        f"mark IS NULL OR slice_end >= mark AND slice_start <= {literal(run.cutoff)}"
    ).select(*REQUEST_SCHEMA)


def filter_by_ad_watermarks(run: Run, requests: DataFrame) -> DataFrame:
    """Keep the requests whose dates overlap the range from their account's watermark to today."""
    watermarks = broadcast_if_small_registry(_get_ad_watermarks(run), run.ad_accounts())
    is_due = f"date(slice_end) >= mark AND date(slice_start) <= {literal(run.today)}"
    return (
        requests.join(watermarks, list(AD_ACCOUNT_SCHEMA))
        .filter(is_due)
        .select(*REQUEST_SCHEMA)
    )


def _plan_crm_slices(run: Run, selected_feeds: Sequence[Feed]) -> DataFrame:
    projects = enabled_feeds(run.read(schemas.CRM_ACCOUNTS), selected_feeds)
    return build_daily_slices(
        compute_crm_watermarks(projects, summarize_staged_changes(run, selected_feeds)),
        run.cutoff,
    )


def _get_ad_watermarks(run: Run) -> DataFrame:
    return compute_ad_watermarks(
        registered_ad_accounts(run.ad_accounts()), run.ad_history_ends()
    )


def _plan_ad_slices(run: Run) -> DataFrame:
    return build_ad_slices(_get_ad_watermarks(run), run.today)


def _to_ad_slices(explicit_requests: DataFrame) -> DataFrame:
    date_bounds = (
        f"date({bound}) AS {bound}" for bound in ("slice_start", "slice_end")
    )
    return explicit_requests.selectExpr(
        "request_id",
        "project_name",
        "feed AS platform",
        "account_id",
        "source_id",
        *date_bounds,
    )


def _get_open_tasks(run: Run) -> DataFrame:
    return find_never_closed_tasks(
        run.read(schemas.TASKS_STAGING), run.read(schemas.TASK_HISTORY)
    )


def _to_requests(df: DataFrame, params: dict[str, str], **overrides: str) -> DataFrame:
    """Conform rows to ``REQUEST_SCHEMA``, taking each column from ``overrides``, then ``df``, and defaulting to null.

    Both the keys and values of ``params`` are SQL expressions. Null parameters are omitted.
    """
    map_entries = ", ".join(
        f"{name}, string({value})" for name, value in params.items()
    )
    column_exprs = {name: name for name in df.columns} | overrides
    column_exprs["params"] = (
        f"map_filter(map({map_entries}), (name, value) -> value IS NOT NULL)"
    )
    return df.selectExpr(
        *(
            f"CAST({column_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
            for name, data_type in REQUEST_SCHEMA.items()
        )
    )
