"""Schemas for all inputs and for the tables shared by several jobs.

A schema is an ordered mapping from column name to Spark SQL type. Timestamps are wall-clock times with no time zone.
"""

from dataclasses import dataclass

Schema = dict[str, str]

TEXT = "STRING"
INT = "INT"
LONG = "BIGINT"
DATE = "DATE"
TIME = "TIMESTAMP_NTZ"
SPEND = "DECIMAL(19,6)"
AMOUNT = "DECIMAL(18,2)"


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def pick(schema: Schema, *names: str) -> Schema:
    return {name: schema[name] for name in names}


def omit(schema: Schema, *names: str) -> Schema:
    return {name: data_type for name, data_type in schema.items() if name not in names}


@dataclass(frozen=True)
class TableSpec:
    """A table definition: its directory under the output root and, optionally, the input that seeds it.

    ``by_month_of`` names a date column used to partition the table by month, so each month can be overwritten
    independently. ``bucket_by`` partitions it into hash buckets of the given expressions. With ``summary_by``, each
    write also stores the table's row count and the min/max of the ``extremes_of`` columns, grouped by those keys.
    ``is_named`` makes the table queryable by name in SQL, and ``is_specified`` marks a table declared in a file.
    """

    name: str
    columns: Schema
    partition_by: tuple[str, ...] = ()
    starts_from: str | None = None
    by_month_of: str | None = None
    bucket_by: str | None = None
    summary_by: tuple[str, ...] = ()
    extremes_of: tuple[str, ...] = ()
    is_named: bool = True
    is_specified: bool = False


# Summary key that groups rows by the file they are stored in.
FILE_COLUMN = "stored_file"


def _input_table_spec(
    name: str, columns: Schema, **summary: tuple[str, ...]
) -> TableSpec:
    return TableSpec(name, columns, starts_from=name, is_named=False, **summary)


def staging(
    name: str,
    columns: Schema,
    change_time: str,
    starts_from: str | None = None,
    **spec_kwargs,
) -> TableSpec:
    """Build an incremental feed's staging spec. Its summary tracks each project's high-water mark and max ingest sequence."""
    min_max_columns = (
        change_time,
        *(name for name in LOAD_ORDER_SCHEMA if name in columns),
    )
    return TableSpec(
        name,
        columns | LOAD_TIME_SCHEMA,
        (),
        starts_from,
        summary_by=BY_PROJECT,
        extremes_of=min_max_columns,
        **spec_kwargs,
    )


PROJECT_SCHEMA = {"project_id": TEXT}
LOAD_TIME_SCHEMA = {"insert_date": TIME}
LOAD_ORDER_SCHEMA = {"ingest_seq": LONG}
RECORD_POSITION_SCHEMA = {"page_id": LONG, "position": INT}
BY_PROJECT = ("project_id",)

# Fields retained for each CRM entity. Column names are the API's field names, lowercased.
DEAL_SCHEMA = {
    "id": LONG,
    "stage_id": TEXT,
    "opportunity": TEXT,
    "lead_id": LONG,
    "date_create": TIME,
    "date_modify": TIME,
    "category_id": TEXT,
    "utm_source": TEXT,
} | PROJECT_SCHEMA

LEAD_SCHEMA = {
    "id": LONG,
    "title": TEXT,
    "name": TEXT,
    "second_name": TEXT,
    "last_name": TEXT,
    "company_title": TEXT,
    "company_id": TEXT,
    "contact_id": TEXT,
    "is_return_customer": TEXT,
    "birthdate": TEXT,
    "status_id": TEXT,
    "status_description": TEXT,
    "comments": TEXT,
    "opportunity": TEXT,
    "is_manual_opportunity": TEXT,
    "assigned_by_id": LONG,
    "created_by_id": LONG,
    "modify_by_id": LONG,
    "date_create": TIME,
    "date_modify": TIME,
    "date_closed": TIME,
    "opened": TEXT,
    "utm_source": TEXT,
    "utm_medium": TEXT,
    "utm_campaign": TEXT,
    "utm_content": TEXT,
    "utm_term": TEXT,
} | PROJECT_SCHEMA

STAGE_EVENT_SCHEMA = {
    "id": TEXT,
    "type_id": TEXT,
    "owner_id": TEXT,
    "created_time": TIME,
    "category_id": TEXT,
    "stage_semantic_id": TEXT,
    "stage_id": TEXT,
} | PROJECT_SCHEMA

TASK_LINK_SCHEMA = {"id": LONG, "changeddate": TIME, "ufcrmtask": TEXT} | PROJECT_SCHEMA

TASK_CHANGE_SCHEMA = PROJECT_SCHEMA | {
    "task_id": LONG,
    "created_date": TIME,
    "field_name": TEXT,
    "value_before": TEXT,
    "value_after": TEXT,
}

STATUS = {
    "id": LONG,
    "entity_id": TEXT,
    "status_id": TEXT,
    "name": TEXT,
    "sort": TEXT,
    "category_id": TEXT,
} | PROJECT_SCHEMA
CATEGORY_SCHEMA = {
    "id": TEXT,
    "name": TEXT,
    "sort": LONG,
    "entitytypeid": INT,
} | PROJECT_SCHEMA
USER_SCHEMA = {
    "id": LONG,
    "name": TEXT,
    "last_name": TEXT,
    "uf_department": TEXT,
} | PROJECT_SCHEMA

# Key columns of an ad account, and the report columns at one row per ad per day.
AD_ACCOUNT_SCHEMA = {
    "project_name": TEXT,
    "platform": TEXT,
    "account_id": LONG,
    "source_id": LONG,
}
AD_REPORT_SCHEMA = {
    "ad_id": LONG,
    "ad_name": TEXT,
    "campaign_id": LONG,
    "campaign_name": TEXT,
    "date": DATE,
    "impressions": LONG,
    "reach": LONG,
    "clicks": LONG,
    "engagements": LONG,
    "spend": SPEND,
}
AD_DAY_SCHEMA = AD_ACCOUNT_SCHEMA | AD_REPORT_SCHEMA

AD_KEY_SCHEMA = {"cons_ad_id": LONG}
DIM_AD_SCHEMA = AD_KEY_SCHEMA | pick(
    AD_DAY_SCHEMA, "ad_id", "ad_name", "campaign_name", "project_name", "source_id"
)
FACT_MARKETING_SCHEMA = AD_KEY_SCHEMA | pick(
    AD_DAY_SCHEMA,
    "date",
    "impressions",
    "reach",
    "clicks",
    "spend",
    "project_name",
    "source_id",
)

CRM_ACCOUNTS = _input_table_spec(
    "crm_accounts",
    {
        "project_id": TEXT,
        "project_name": TEXT,
        "url": TEXT,
        "account_id": LONG,
        "start_date": TIME,
        "exception_tables": TEXT,
        "export_directory": TEXT,
    },
)
AD_ACCOUNTS = _input_table_spec(
    "ad_accounts",
    {"account_id": LONG, "source_id": LONG, "source_name": TEXT, "project_name": TEXT},
)

_ATTEMPT_SCHEMA = {"page_id": LONG, "request_id": LONG}
RESPONSE_SCHEMA = {"fetched_at": TIME, "status": INT, "body": TEXT}
# Metadata that a fetch records for each API call. Pages landed by other means may lack these columns.
CALL_SCHEMA = {
    "call_no": INT,
    "page": TEXT,
    "attempt": INT,
    "call_records": LONG,
    "call_outcome": TEXT,
}
CRM_REQUEST_SCHEMA = {
    "feed": TEXT,
    "project_id": TEXT,
    "task_id": LONG,
    "slice_start": TIME,
    "slice_end": TIME,
}

CRM_PAGES = _input_table_spec(
    "crm_pages",
    _ATTEMPT_SCHEMA
    | CRM_REQUEST_SCHEMA
    | {"page_start": LONG}
    | RESPONSE_SCHEMA
    | CALL_SCHEMA,
)
DICTIONARY_PAGES = _input_table_spec(
    "dictionary_pages", omit(CRM_PAGES.columns, "task_id", "slice_start", "slice_end")
)
AD_PAGES = _input_table_spec(
    "ad_pages",
    _ATTEMPT_SCHEMA
    | AD_ACCOUNT_SCHEMA
    | {"slice_start": DATE, "slice_end": DATE}
    | RESPONSE_SCHEMA
    | CALL_SCHEMA,
)
# Pages fetched by a repair are stored separately from those consumed by regular loads.
REPAIR_PAGES = TableSpec("crm_repair_pages", CRM_PAGES.columns, is_named=False)
PAGE_TABLE_NAMES = tuple(
    spec.name for spec in (CRM_PAGES, DICTIONARY_PAGES, AD_PAGES, REPAIR_PAGES)
)

AD_HISTORY = _input_table_spec(
    "ad_history",
    LOAD_ORDER_SCHEMA | AD_DAY_SCHEMA,
    summary_by=tuple(AD_ACCOUNT_SCHEMA),
    extremes_of=("date", "ingest_seq"),
)
AD_HISTORY_FILES = _input_table_spec(
    "ad_history_files",
    {"file_id": LONG, "project_name": TEXT, "platform": TEXT, "content": TEXT},
)
FETCH_REQUESTS = _input_table_spec(
    "fetch_requests",
    {"request_id": LONG}
    | omit(CRM_REQUEST_SCHEMA, "task_id")
    | omit(AD_ACCOUNT_SCHEMA, "platform"),
)
MARKET_DAYS = _input_table_spec(
    "market_days",
    {"row_id": LONG, "market_id": LONG, "project_name": TEXT, "day": DATE}
    | {"social_spend": SPEND, "search_spend": SPEND, "leads": LONG, "revenue": SPEND},
)
RECORDED_RESPONSES = _input_table_spec(
    "recorded_responses",
    {
        "response_id": LONG,
        "request_id": LONG,
        "page": TEXT,
        "attempt": INT,
        "status": INT,
        "body": TEXT,
    },
)

DEALS_STAGING = staging(
    "fact_deals_tmp", LOAD_ORDER_SCHEMA | DEAL_SCHEMA, "date_modify", "deals_staging"
)
LEADS_STAGING = staging(
    "fact_leads_tmp", LOAD_ORDER_SCHEMA | LEAD_SCHEMA, "date_modify", "leads_staging"
)
DEAL_EVENTS_STAGING = staging(
    "deals_stage_history_tmp",
    STAGE_EVENT_SCHEMA,
    "created_time",
    "stage_history_staging",
)
LEAD_EVENTS_STAGING = staging(
    "leads_stage_history_tmp", STAGE_EVENT_SCHEMA, "created_time"
)
TASKS_STAGING = staging("tasks_tmp", TASK_LINK_SCHEMA, "changeddate", "tasks_staging")
TASK_HISTORY = TableSpec(
    "tasks_history_tmp", TASK_CHANGE_SCHEMA, starts_from="task_history_staging"
)

QUARANTINE = TableSpec(
    "quarantine",
    RECORD_POSITION_SCHEMA
    | {"feed": TEXT, "project": TEXT, "reason": TEXT, "bad_columns": TEXT, "raw": TEXT}
    | LOAD_TIME_SCHEMA,
)
