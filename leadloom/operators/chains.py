"""Resolve which landed pages make up the response to a paginated request.

A request's chain starts at its valid page with offset 0 and follows each page's ``next`` offset. If
several valid pages share an offset, the most recently landed one is used. The request is complete
if the chain reaches a page without ``next``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from leadloom.feeds import ALL_FEEDS, Feed
from leadloom.functions.parsing import parse_api_value
from leadloom.functions.sql import aliased_columns
from leadloom.operators.groups import (
    RegularGroups,
    apply_by_group,
    following,
    position,
    previous,
    running_min,
    running_sum,
)
from leadloom.operators.versions import greatest_rows
from leadloom.schemas import LONG
from leadloom.session import LoopState, checkpoint, checkpoint_with_metrics
from leadloom.sources.pages import open_pages

REQUEST_KEY = ["project_id", "feed", "request_id"]
_LINK_COLUMNS = ("page_id", "records", "total", "next", "is_last")


def resolve_page_chains(
    pages: DataFrame, feeds: Sequence[Feed] = ALL_FEEDS
) -> DataFrame:
    """Return one row per request and offset with a valid page. Response bodies are parsed once and then dropped.

    ``landings`` counts the valid pages at the offset; ``page_id``, ``records`` and ``total`` describe the latest.
    Where ``on_chain`` is true, ``step`` is the zero-based page index, ``records_before`` is the record count
    of the earlier pages, and ``outcome`` is ``more``, ``end`` or ``broken``.

    A page almost always points to the next landed offset, so one scan in offset order resolves a chain
    of any length. Iterative pointer traversal is only used for requests whose chain skips a landed page.
    """
    scanned_df = apply_by_group(
        _links(pages, feeds), REQUEST_KEY, _follow_adjacent_offsets, sized_by=pages
    )
    checkpointed_df, metrics = checkpoint_with_metrics(
        scanned_df, jumps="count_if(jumps)"
    )
    if not metrics["jumps"]:
        return checkpointed_df.drop("jumps")

    jump_requests_df = checkpointed_df.filter("jumps").select(*REQUEST_KEY)
    links = checkpointed_df.join(jump_requests_df, REQUEST_KEY, "left_semi").select(
        *REQUEST_KEY, "page_start", *_LINK_COLUMNS, "landings"
    )
    reachable_df = _find_reachable_offsets(links)
    chains_df = apply_by_group(
        links.join(reachable_df, reachable_df.columns, "left_semi"),
        REQUEST_KEY,
        _follow_adjacent_offsets,
        sized_by=reachable_df,
    )
    unreachable_df = links.join(
        reachable_df, reachable_df.columns, "left_anti"
    ).selectExpr("*", "false AS on_chain")
    resolved_df = checkpointed_df.join(jump_requests_df, REQUEST_KEY, "left_anti")
    return checkpoint(
        resolved_df.unionByName(chains_df)
        .unionByName(unreachable_df, allowMissingColumns=True)
        .drop("jumps")
    )


def newest_complete_chains(pages: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return ``project_id``, ``feed`` and ``page_id`` for the pages of the latest complete request per project and feed."""
    chains_df = resolve_page_chains(pages, feeds).filter("on_chain")
    latest_requests_df = (
        chains_df.filter("outcome = 'end'")
        .groupBy("project_id", "feed")
        .agg(*aliased_columns(request_id="max(request_id)"))
    )
    return chains_df.join(latest_requests_df, REQUEST_KEY, "left_semi").select(
        "project_id", "feed", "page_id"
    )


def _links(pages: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    valid_df = open_pages(
        pages, {feed.name: feed.record_path for feed in feeds}
    ).filter("records IS NOT NULL")
    return valid_df.selectExpr(
        *REQUEST_KEY,
        "page_start",
        "page_id",
        "CAST(size(records) AS BIGINT) AS records",
        f"{parse_api_value('total', LONG)} AS total",
        f"{parse_api_value('next', LONG)} AS next",
        "next IS NULL AS is_last",
        "1 AS landings",
    )


def _follow_adjacent_offsets(links: DataFrame, requests: RegularGroups) -> DataFrame:
    """Follow each chain as long as every page points to the next landed offset.

    Negative offsets are unreachable and are sorted last.
    """
    order = ["is_negative", "page_start"]
    links = greatest_rows(
        links,
        [*REQUEST_KEY, "page_start"],
        ["page_id"],
        _LINK_COLUMNS,
        landings="sum(landings)",
    )
    with_neighbours_df = requests.scan(
        links.selectExpr("*", "page_start < 0 AS is_negative"),
        order,
        before=previous("struct(next)"),
        after=following("IF(is_negative, NULL, page_start)"),
    )
    scanned_df = requests.scan(
        with_neighbours_df,
        order,
        on_chain=running_min(
            "NOT is_negative AND page_start <=> IF(before IS NULL, 0, before.next)"
        ),
        place=position(),
        records_through=running_sum("records"),
    )
    return scanned_df.selectExpr(
        *links.columns,
        "on_chain",
        "CAST(place - 1 AS INT) AS step",
        "records_through - records AS records_before",
        "CASE WHEN is_last THEN 'end' WHEN next = after THEN 'more' ELSE 'broken' END AS outcome",
        "on_chain AND next > after AS jumps",
    )


def _find_reachable_offsets(links: DataFrame) -> DataFrame:
    """Find the offsets on each chain by pointer doubling: iteration n adds the steps from 2^(n-1) up to 2^n."""
    page_key = [*REQUEST_KEY, "page_start"]
    pointers_df = links.filter("next > page_start").select(*page_key, "next")
    reachable_df = links.filter("page_start = 0").select(*page_key)
    reachable_state = LoopState()
    with LoopState() as pointer_state:
        while True:
            pointers_df = pointer_state.save(pointers_df)
            new_offsets_df = pointers_df.join(
                reachable_df, page_key, "left_semi"
            ).selectExpr(*REQUEST_KEY, "next AS page_start")
            if new_offsets_df.isEmpty():
                return reachable_df
            reachable_df = reachable_state.save(
                reachable_df.unionByName(new_offsets_df)
            )
            next_hop_df = pointers_df.selectExpr(
                *REQUEST_KEY, "page_start AS next", "next AS beyond"
            )
            pointers_df = pointers_df.join(
                next_hop_df, [*REQUEST_KEY, "next"]
            ).selectExpr(*page_key, "beyond AS next")
