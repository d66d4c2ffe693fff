"""Fetch planned requests on the executors using a caller-supplied client.

The library stores no credentials and implements no protocol. It builds requests, handles pagination
and retries, and records every attempt as a row. Spark may rerun a task, so requests are sent at
least once; write the rows to storage before reading them downstream.
"""

import itertools
import json
import logging
import re
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadloom.functions.sql import aliased_columns
from leadloom.schemas import Schema, to_ddl
from leadloom.session import pickle_by_value, get_shuffle_partitions
from leadloom.sources.pages import HTTP_OK

# Not retryable: a request rejected with this status will never succeed.
HTTP_BAD_REQUEST = 400

# Possible outcomes of the final call of a request that did not complete.
TERMINAL_FAILURE_OUTCOMES = ("refused", "exhausted", "broken")

REQUEST_HASH = "xxhash64(request_id, feed, project_id, project_name, account_id, source_id, slice_start, task_id)"

_PAGES_PER_BATCH = 64


class Response(NamedTuple):
    """A client response. ``cursor`` paginates ad reports whose body has no ``next`` field."""

    status: int | None
    body: str | None
    cursor: str | None = None


# A client takes a request, including the ``page`` and ``attempt`` of this call, and a page token: None for the
# first page, then an offset or a cursor.
Client = Callable[[dict, int | str | None], Response]


@dataclass(frozen=True)
class FetchPolicy:
    """Retry and rate-limit settings for a service.

    A request's first page may fail ``attempts`` times, and its later pages share a second budget of the same size.
    ``lanes`` is the maximum number of concurrent requests per account, or None for no limit. Pages are written after
    about ``requests_per_task`` requests per shuffle partition, which bounds the work lost if a run is interrupted.
    """

    attempts: int = 10
    retry_seconds: float = 90
    pause_seconds: float = 2
    lanes: int | None = 8
    requests_per_task: int = 250


UNTHROTTLED_POLICY = FetchPolicy(retry_seconds=0, pause_seconds=0, lanes=None)


def with_recordings(
    requests: DataFrame, responses: DataFrame, policy: FetchPolicy
) -> DataFrame:
    """Add each request's ``recorded`` responses for ``replaying``, keeping the latest per page and attempt."""
    calls = responses.where(f"attempt <= {policy.attempts}").groupBy(
        "request_id", "page", "attempt"
    )
    latest_responses = calls.agg(
        *aliased_columns(answer="max_by(struct(status, body), response_id)")
    )
    recorded = (
        "map_from_entries(collect_list(struct(concat(attempt, ' ', page), answer)))"
    )
    return requests.join(
        latest_responses.groupBy("request_id").agg(*aliased_columns(recorded=recorded)),
        "request_id",
        "left",
    )


def replaying() -> Client:
    """Return a client that replays a request's recorded responses to simulate a run. Unrecorded calls time out."""

    def replay(request: dict, page_token: int | str | None) -> Response:
        recorded = (request["recorded"] or {}).get(
            f"{request['attempt']} {request['page']}"
        )
        return Response(**recorded) if recorded else Response(None, None)

    return replay


def fetch_pages(
    requests: DataFrame,
    client_factory: Callable[[], Client],
    columns: Schema,
    policy: FetchPolicy,
    first_id: int,
) -> DataFrame:
    """Return one row of ``columns`` per attempt, with ids from ``first_id``. Each task calls ``client_factory`` once.

    For a failed call, ``call_outcome`` is ``retry``, or the terminal ``refused`` or ``exhausted``. For a valid page it
    is ``more``, ``end``, or ``broken`` if the next page token is invalid, and ``call_records`` is the record count.
    """
    num_partitions = get_shuffle_partitions(requests.sparkSession)
    schema = StructType.fromDDL(to_ddl(columns))
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = client_factory()
        page_ids = itertools.count(
            first_id + TaskContext.get().partitionId(), num_partitions
        )
        request_rows = (
            request
            for batch in batches
            for request in batch.to_pylist(maps_as_pydicts="strict")
        )
        pages = (
            page
            for request in request_rows
            for page in _paginate_with_retries(client, request, policy, page_ids)
        )
        while page_batch := list(itertools.islice(pages, _PAGES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(page_batch, arrow_schema)

    bucket = F.expr(
        f"pmod({REQUEST_HASH}, {policy.lanes})" if policy.lanes else REQUEST_HASH
    )
    partitioned = requests.repartition(
        num_partitions, "host", "account_id", bucket
    ).sortWithinPartitions(F.expr(REQUEST_HASH))
    return partitioned.mapInArrow(pickle_by_value(fetch_partition), schema)


def _paginate_with_retries(
    client: Client, request: dict, policy: FetchPolicy, page_ids: Iterator[int]
) -> Iterator[dict]:
    """Yield one row per attempt until the request reaches its last page or fails permanently."""
    page_token = None
    attempt = 1
    seen_pages = set()
    outcome = "more"
    call_numbers = itertools.count(1)
    failure_counts = {"first page": 0, "later pages": 0}
    while outcome in ("more", "retry"):
        page_id = next(page_ids)
        page = str(page_token or 0)
        if request["request_id"] is None:
            request = request | {"request_id": page_id}
        call = request | {
            "page": page,
            "attempt": attempt,
            "page_start": page_token if isinstance(page_token, int) else 0,
        }
        call["call_no"] = next(call_numbers)
        seen_pages.add(page)
        response = _send(client, call, page_token)

        payload, call["call_records"] = _parse_valid_response(
            response, request["record_path"]
        )
        if response.status == HTTP_BAD_REQUEST:
            outcome = "refused"
        elif payload is None:
            retry_scope = "first page" if page_token is None else "later pages"
            attempt = attempt + 1
            failure_counts[retry_scope] += 1
            outcome = (
                "exhausted"
                if failure_counts[retry_scope] >= policy.attempts
                else "retry"
            )
        elif (next_token := response.cursor or payload.get("next")) is None:
            outcome = "end"
        else:
            page_token = (
                _next_cursor(next_token, seen_pages)
                if request["platform"]
                else _next_offset(next_token, page_token)
            )
            attempt = 1
            outcome = "broken" if page_token is None else "more"
        yield call | response._asdict() | {
            "page_id": page_id,
            "fetched_at": datetime.now(),
            "call_outcome": outcome,
        }
        time.sleep(policy.retry_seconds if outcome == "retry" else policy.pause_seconds)


def _next_offset(next_token: object, offset: int | None) -> int | None:
    """Parse the next CRM offset: an integer, quoted or not, greater than ``offset``, as in ``operators.chains``."""
    match = re.fullmatch(r"0*([0-9]{1,19})", str(next_token))
    return int(match[1]) if match and (offset or 0) < int(match[1]) < 2**63 else None


def _next_cursor(next_token: object, seen_pages: set[str]) -> str | None:
    return (
        next_token
        if isinstance(next_token, str) and next_token and next_token not in seen_pages
        else None
    )


def _send(client: Client, request: dict, page_token: int | str | None) -> Response:
    """Send a request. A timeout or connection error returns a response without a status; other errors propagate."""
    try:
        return Response(*client(request, page_token))
    except OSError as error:
        logging.getLogger(__name__).info(
            "no response from %s: %s", request["endpoint"], type(error).__name__
        )
        return Response(None, None)


def _parse_valid_response(
    response: Response, record_path: str
) -> tuple[dict, int] | tuple[None, None]:
    """Return a valid page's parsed body and record count. NaN is invalid JSON, so ``parse_constant=int`` rejects it."""
    if response.status != HTTP_OK:
        return None, None
    try:
        payload = records = json.loads(response.body, parse_constant=int)
        for segment in record_path.removesuffix(".*").split("."):
            records = records[segment]
    except (KeyError, RecursionError, TypeError, ValueError):
        return None, None
    is_valid = isinstance(records, dict if record_path.endswith(".*") else list)
    return (payload, len(records)) if is_valid else (None, None)
