"""Source feed definitions and their target tables. Additional CRM feeds are defined through a ``specification``."""

from dataclasses import dataclass, field, replace

from leadloom import schemas
from leadloom.schemas import (
    LOAD_ORDER_SCHEMA,
    LOAD_TIME_SCHEMA,
    PROJECT_SCHEMA,
    TEXT,
    Schema,
    TableSpec,
    omit,
)


@dataclass(frozen=True)
class Feed:
    """Configuration for a CRM feed.

    ``load_mode`` is ``delta`` (append records changed since the high-water mark on ``change_time``),
    ``replace`` (overwrite a project's rows with a full refresh) or ``per_task``. Rows are loaded into
    ``table``, and ``final`` is rebuilt from it, keeping the latest row per project and key if ``key`` is set.
    ``name`` matches the ``feed`` column of its pages. ``read_from`` maps renamed columns to their source fields.
    """

    name: str
    endpoint: str | None
    load_mode: str
    table: TableSpec
    final: TableSpec | None = None
    change_time: str | None = None
    record_path: str = "result"
    entity_type_id: int | None = None
    key: tuple[str, ...] = ()
    read_from: dict[str, str] = field(default_factory=dict)

    @property
    def fields(self) -> Schema:
        """The table columns read from the source record, excluding page and run metadata."""
        return omit(
            self.table.columns, *LOAD_ORDER_SCHEMA, *PROJECT_SCHEMA, *LOAD_TIME_SCHEMA
        )

    @property
    def delta_field(self) -> str | None:
        """The field name used for ``change_time`` in API requests."""
        return (
            self.change_time
            and self.read_from.get(self.change_time, self.change_time).upper()
        )


# CRM API endpoints and record paths. In the API, entity type 1 is a lead and 2 is a deal.
DEALS = Feed(
    "fact_deals",
    "crm.deal.list",
    "delta",
    schemas.DEALS_STAGING,
    final=TableSpec("fact_deals", schemas.DEAL_SCHEMA),
    change_time="date_modify",
)
LEADS = Feed(
    "fact_leads",
    "crm.lead.list",
    "delta",
    schemas.LEADS_STAGING,
    final=TableSpec("fact_leads", schemas.LEAD_SCHEMA),
    change_time="date_modify",
)
DEAL_EVENTS = Feed(
    "deals_stage_history",
    "crm.stagehistory.list",
    "delta",
    schemas.DEAL_EVENTS_STAGING,
    final=TableSpec("deals_stage_history", schemas.STAGE_EVENT_SCHEMA),
    change_time="created_time",
    record_path="result.items",
    entity_type_id=2,
)
LEAD_EVENTS = Feed(
    "leads_stage_history",
    "crm.stagehistory.list",
    "delta",
    schemas.LEAD_EVENTS_STAGING,
    final=TableSpec("leads_stage_history", schemas.STAGE_EVENT_SCHEMA),
    change_time="created_time",
    record_path="result.items",
    entity_type_id=1,
)
TASKS = Feed(
    "tasks",
    "tasks.task.list",
    "delta",
    schemas.TASKS_STAGING,
    change_time="changeddate",
)
TASK_CHANGES = Feed(
    "tasks_history", "tasks.task.history.list", "per_task", schemas.TASK_HISTORY
)

STATUSES = Feed(
    "dim_status",
    "crm.status.list",
    "replace",
    TableSpec("dim_status", schemas.STATUS | LOAD_TIME_SCHEMA),
)
CATEGORIES = Feed(
    "dim_deals_categories",
    "crm.category.list",
    "replace",
    TableSpec("dim_deals_categories", schemas.CATEGORY_SCHEMA | LOAD_TIME_SCHEMA),
    record_path="result.categories",
    entity_type_id=2,
)
USERS = Feed(
    "users",
    "user.get",
    "replace",
    TableSpec("users", schemas.USER_SCHEMA | LOAD_TIME_SCHEMA),
)
CUSTOM_FIELDS = Feed(
    "dim_custom_fields",
    "crm.deal.fields",
    "replace",
    TableSpec(
        "enum_dimensions",
        PROJECT_SCHEMA | {"dim_name": TEXT, "uf_id": TEXT, "id": TEXT, "name": TEXT},
        ("dim_name",),
    ),
    record_path="result.*",
)

# A regular CRM run loads and exports the core feeds; the others have dedicated jobs.
CORE_DELTA_FEEDS = (DEALS, LEADS, DEAL_EVENTS)
CORE_DIMENSION_FEEDS = (STATUSES, CATEGORIES)
CORE_FEEDS = CORE_DELTA_FEEDS + CORE_DIMENSION_FEEDS
ALL_FEEDS = (*CORE_FEEDS, LEAD_EVENTS, TASKS, TASK_CHANGES, USERS, CUSTOM_FIELDS)


def _custom_field_names(first: int, last: int) -> tuple[str, ...]:
    return tuple(f"UF_CRM_{number}" for number in range(first, last + 1))


# Default mapping from each enum dimension to the custom fields that supply its values. Jobs can override it.
ENUM_FIELDS = {
    "dim_brand": _custom_field_names(101, 102),
    "dim_model": _custom_field_names(103, 107),
    "dim_trim": _custom_field_names(108, 112),
    "dim_gearbox": _custom_field_names(113, 113),
    "dim_sales_type": _custom_field_names(114, 115),
    "dim_dealer": _custom_field_names(116, 119),
    "dim_city": _custom_field_names(120, 123),
    "dim_enquiry": _custom_field_names(124, 125),
}


@dataclass(frozen=True)
class Platform:
    """An ad platform's configuration: report record path, unsupported measure (``lacks``) and fact table measures."""

    name: str
    record_path: str
    lacks: str
    fact_measures: tuple[str, ...]

    @property
    def history(self) -> TableSpec:
        return replace(
            schemas.AD_HISTORY,
            name=f"ad_history_{self.name}",
            starts_from=None,
            by_month_of="date",
        )

    @property
    def star_folder(self) -> str:
        return f"ad_star_{self.name}"

    @property
    def columns(self) -> Schema:
        """The schema of the platform's published history."""
        return omit(schemas.AD_DAY_SCHEMA, "platform", self.lacks)


SOCIAL = Platform(
    "social",
    "data",
    lacks="engagements",
    fact_measures=("impressions", "reach", "clicks", "spend"),
)
SEARCH = Platform(
    "search", "results", lacks="reach", fact_measures=("impressions", "clicks", "spend")
)
PLATFORMS = (SOCIAL, SEARCH)

# Maximum page size, in rows, for an ad report request.
AD_PAGE_LIMIT = 1000
