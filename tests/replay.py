"""Sequential reference implementation of the paginated fetch that replays recorded responses."""

import json
import re

import duckdb

from leadloom import feeds

RECORD_PATHS = {
    feed.name: feed.record_path for feed in (*feeds.ALL_FEEDS, *feeds.PLATFORMS)
}


def query_as_dicts(connection: duckdb.DuckDBPyConnection, query: str) -> list[dict]:
    result = connection.sql(query)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def load_recordings(connection: duckdb.DuckDBPyConnection) -> dict:
    responses = connection.sql(
        "SELECT * EXCLUDE (response_id) FROM recorded_responses ORDER BY response_id"
    ).fetchall()
    return {row[:3]: row[3:] for row in responses}


def replay_request(request: dict, recordings: dict) -> tuple[list[dict], bool]:
    """Replay a request and return its calls, including retries, and whether pagination completed."""
    calls = []
    requested_pages = ["0"]
    is_ad_report = request["feed"] in ("social", "search")
    while not calls or calls[-1]["outcome"] in ("more", "retry"):
        page = requested_pages[-1]
        attempt = 1 + sum(call["page"] == page for call in calls)
        offset = 0 if is_ad_report else int(page)
        status, body = recordings.get(
            (request["request_id"], page, attempt), (None, None)
        )
        try:
            records = payload = json.loads(body)
            for key in RECORD_PATHS[request["feed"]].split("."):
                records = records[key]
        except (KeyError, TypeError, ValueError):
            records = None
        record_count = (
            len(records) if status == 200 and isinstance(records, list) else None
        )
        if record_count is None:
            failures = 1 + sum(
                call["records"] is None and (call["page"] == "0") == (page == "0")
                for call in calls
            )
            outcome = (
                "refused"
                if status == 400
                else "exhausted" if failures == 10 else "retry"
            )
        elif (next_cursor := payload.get("next")) is None:
            outcome = "end"
        elif is_ad_report:
            outcome = (
                "more"
                if isinstance(next_cursor, str)
                and next_cursor not in ("", *requested_pages)
                else "broken"
            )
        else:
            outcome = (
                "more"
                if re.fullmatch(r"\d+", str(next_cursor)) and int(next_cursor) > offset
                else "broken"
            )
        if outcome == "more":
            requested_pages.append(
                next_cursor if is_ad_report else str(int(next_cursor))
            )
        call = {
            "call_no": len(calls) + 1,
            "page": page,
            "attempt": attempt,
            "page_start": offset,
        }
        calls.append(
            request
            | call
            | {
                "status": status,
                "body": body,
                "records": record_count,
                "outcome": outcome,
            }
        )
    return calls, calls[-1]["outcome"] == "end"


def assign_page_ids(calls: list[dict]) -> list[dict]:
    return [call | {"page_id": page_id} for page_id, call in enumerate(calls)]
