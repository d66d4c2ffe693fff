"""Parse report records from both advertising platforms into the ad history schema."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame

from leadloom.feeds import SEARCH, SOCIAL, Platform
from leadloom.functions import json
from leadloom.functions.money import micros_to_currency
from leadloom.functions.sql import literal
from leadloom.schemas import AD_ACCOUNT_SCHEMA, AD_REPORT_SCHEMA, LONG, SPEND, TEXT
from leadloom.sources.pages import (
    Field,
    open_pages,
    explode_records,
    parse_record_fields,
    typed_field,
)

CONTEXT_COLUMNS = ("page_id", *AD_ACCOUNT_SCHEMA)

# JSON path of each history column, by platform. For search, the ad group is stored as the ad.
_FIELD_PATHS = {
    SOCIAL.name: {
        "ad_id": "ad_id",
        "ad_name": "ad_name",
        "campaign_id": "campaign_id",
        "campaign_name": "campaign_name",
        "date": "date_start",
        "impressions": "impressions",
        "reach": "reach",
        "clicks": "clicks",
        "spend": "spend",
    },
    SEARCH.name: {
        "ad_id": "ad_group.id",
        "ad_name": "ad_group.name",
        "campaign_id": "campaign.id",
        "campaign_name": "campaign.name",
        "impressions": "metrics.impressions",
        "clicks": "metrics.clicks",
        "engagements": "metrics.engagements",
        "spend": "metrics.cost_micros",
        "date": "segments.date",
    },
}

# Fields to request from each platform's report API.
REPORT_FIELDS = {
    platform: tuple(paths.values()) for platform, paths in _FIELD_PATHS.items()
}


def parse_ad_records(
    pages_df: DataFrame, *platforms: Platform, context: Sequence[str] = CONTEXT_COLUMNS
) -> DataFrame:
    """Parse and validate the given platforms' records. The account comes from the page, not from the record."""
    return reduce(
        DataFrame.union,
        (
            _parse_platform_records(pages_df, platform, context)
            for platform in platforms
        ),
    )


def _parse_platform_records(
    pages_df: DataFrame, platform: Platform, context: Sequence[str]
) -> DataFrame:
    paths = _FIELD_PATHS[platform.name]
    platform_pages_df = pages_df.filter(f"platform = {literal(platform.name)}")
    records_df = explode_records(
        open_pages(
            platform_pages_df, {platform.name: platform.record_path}, "platform"
        ),
        context,
    )
    parsed_df = records_df.selectExpr(
        "*", f"{json.parse('record', _string_struct_type(paths.values()))} AS _row"
    )
    return parse_record_fields(
        parsed_df,
        context,
        {name: _build_field(name, paths.get(name)) for name in AD_REPORT_SCHEMA},
    )


def _string_struct_type(paths: Iterable[str]) -> str:
    """Build a struct type from dotted paths. Leaf fields are strings, since numbers may or may not be quoted."""
    struct_fields = []
    for name, split_paths in groupby(
        (path.partition(".") for path in paths), key=lambda parts: parts[0]
    ):
        child_paths = [rest for _, _, rest in split_paths if rest]
        struct_fields.append(
            f"{name}: {_string_struct_type(child_paths) if child_paths else 'STRING'}"
        )
    return f"STRUCT<{', '.join(struct_fields)}>"


def _build_field(name: str, path: str | None) -> Field:
    """Build the ``Field`` for a history column. A nested field is also invalid if its parent object is missing."""
    data_type = AD_REPORT_SCHEMA[name]
    raw_expr = f"_row.{path}"
    if path is None:
        return Field(f"CAST(NULL AS {data_type})")
    if path.endswith("_micros"):
        micros, is_invalid = typed_field(name, raw_expr, LONG)
        value = micros_to_currency(micros)
    else:
        text_expr = (
            json.number_text("record", literal(path), raw_expr)
            if name == "spend"
            else raw_expr
        )
        value, is_invalid = typed_field(
            name,
            (
                json.restore_decimals(text_expr)
                if data_type in (TEXT, SPEND)
                else text_expr
            ),
            data_type,
        )
    parent_path = path.rpartition(".")[0]
    return Field(
        value,
        (
            f"_row.{parent_path} IS NULL OR {is_invalid or 'false'}"
            if parent_path
            else is_invalid
        ),
    )
