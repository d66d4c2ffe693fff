"""Resolve a crawl's "not modified" revisit records to the original responses they refer to.

A crawler stores no payload for a 304 response. If the cache validators match, the payload comes from the latest
earlier full response for the URL, and the 304's headers update the stored ones (RFC 9111, 3.2 and 4.3.4).
"""

from pyspark.sql import DataFrame

from leadloom.functions.sql import literal, is_in
from leadloom.llm import urls
from leadloom.llm.rows import deduplicate_by_id
from leadloom.llm.warc import header
from leadloom.operators.groups import apply_by_group, running_max
from leadloom.session import checkpoint_to_parquet

# Headers that a 304 must not update: hop-by-hop headers and those that describe the stored payload.
_HOP_BY_HOP_HEADERS = "connection keep-alive proxy-authenticate proxy-authorization proxy-connection te trailer upgrade".split()
_PAYLOAD_HEADERS = "content-encoding content-length content-md5 content-range content-type transfer-encoding".split()

_RECORD_KEY = "unhex(md5(to_json(struct(record_id, warc_type, target_uri, unix_micros(warc_date)))))"
_IS_FULL_RESPONSE = (
    "warc_type = 'response' AND status = 200 AND is_truncated IS NOT TRUE"
)
_IS_REVISIT = (
    f"warc_type = 'revisit' AND endswith({header('warc_headers', 'warc-profile')}, '/server-not-modified') "
    "OR warc_type IN ('response', 'revisit') AND status = 304"
)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per "not modified" revisit in ``records``, the output of ``warc.parse_records``.

    Each row has the revisit's ``record_id, target_uri, canonical_url, warc_date``, the ``response_id`` and
    ``response_date`` of the latest full response strictly before it, and an ``outcome``:

    - ``resolved``: the validators match. Only these rows have the merged ``http_headers`` and the ``payload``.
    - ``mismatch``: the validators differ, so the server referred to a version missing from the crawl.
    - ``unvalidated``: validators are present, but the two records have none in common.
    - ``no_response``: there is no earlier full response, or the revisit has no usable URL or date.

    Timestamp ties between responses are broken by the highest ``record_id``. Records are deduplicated on id,
    type, URL and date. Payloads are shuffled once, and a URL may have any number of captures. All-null rows are
    skipped, empty input returns no rows, and other columns are ignored.
    """
    metadata = checkpoint_to_parquet(
        records.selectExpr(
            f"{_RECORD_KEY} AS key",
            f"CASE WHEN {_IS_FULL_RESPONSE} THEN true WHEN {_IS_REVISIT} THEN false END AS is_full",
            "record_id",
            "target_uri",
            f"{urls.canonicalize_url('target_uri')} AS canonical_url",
            "warc_date",
            "http_headers",
            f"{_cache_validators()} AS validators",
        )
    )
    captures = deduplicate_by_id(metadata.filter("is_full IS NOT NULL"), "key")
    # Filter with a generator, since Spark would push a regular predicate down into the parser and run it twice.
    raw_payloads = records.selectExpr(
        f"inline(IF({_IS_FULL_RESPONSE}, array(struct({_RECORD_KEY} AS key, payload)), NULL))"
    )
    payloads = deduplicate_by_id(
        raw_payloads, "key", ids_from=metadata.filter("is_full")
    )

    responses = captures.filter("is_full").selectExpr(
        "key AS response_key",
        "struct(record_id, warc_date, http_headers, validators) AS response",
    )
    revisits = _with_latest_response(captures).join(responses, "response_key", "left")
    outcomes = checkpoint_to_parquet(
        revisits.selectExpr(
            "*",
            f"{_validation_outcome('validators', 'response.validators')} AS outcome",
        )
    )
    return outcomes.join(
        payloads.withColumnRenamed("key", "response_key"), "response_key", "left"
    ).selectExpr(
        "record_id",
        "target_uri",
        "canonical_url",
        "warc_date",
        "outcome",
        "response.record_id AS response_id",
        "response.warc_date AS response_date",
        f"IF(outcome = 'resolved', {_merge_headers('response.http_headers', 'http_headers')}, NULL) AS http_headers",
        "IF(outcome = 'resolved', payload, NULL) AS payload",
    )


def _with_latest_response(captures: DataFrame) -> DataFrame:
    """Return the revisits with a ``response_key``, using an as-of join implemented as a running maximum per URL.

    A revisit sorts before responses with the same timestamp. An unmatched revisit keeps its own key, which
    matches no response and avoids skew on a null join key.
    """
    has_url_and_date = "canonical_url IS NOT NULL AND warc_date IS NOT NULL"
    latest_response = running_max(
        "IF(is_full, struct(warc_date, record_id, key), NULL)"
    )
    timelines = apply_by_group(
        captures.filter(has_url_and_date),
        ["canonical_url"],
        lambda df, groups: groups.scan(
            df, ["warc_date", "is_full", "key"], latest=latest_response
        ),
    )
    all_captures = timelines.unionByName(
        captures.filter(f"NOT ({has_url_and_date})"), allowMissingColumns=True
    )
    return (
        all_captures.filter("NOT is_full")
        .selectExpr("*", "coalesce(latest.key, key) AS response_key")
        .drop("latest")
    )


def _cache_validators() -> str:
    """Build SQL for a capture's ETag, Last-Modified date and payload digest. Unparseable dates are kept as text."""
    last_modified = header("http_headers", "last-modified")
    http_date_pattern = literal(
        r"(?i)^[a-z]+, *0?(\d+)[ -]([a-z]{3})[ -]\d*(\d\d) +([\d:]+) *(?:GMT|UTC|\+0000)$"
    )
    return f"""named_struct(
        'etag', nullif(coalesce({header("http_headers", "etag")}, {header("warc_headers", "warc-etag")}), ''),
        'modified', nullif(lower(regexp_replace({last_modified}, {http_date_pattern}, '$1 $2 $3 $4')), ''),
        'digest', lower({header("warc_headers", "warc-payload-digest")})
    )"""


def _validation_outcome(new: str, stored: str) -> str:
    """Build SQL that determines the outcome from the strongest validator present on both records.

    A new weak ETag matches a stored strong one, but not vice versa. A digest can only confirm a match, since some
    crawlers record the digest of the 304's own empty body.
    """
    etag_matches = f"{new}.etag IN ({stored}.etag, 'W/' || {stored}.etag)"
    has_no_validators = f"coalesce({new}.etag, {stored}.etag, {new}.modified, {stored}.modified) IS NULL"
    fallback_match = (
        f"IF({new}.digest = {stored}.digest OR {has_no_validators}, true, NULL)"
    )
    validators_match = f"coalesce({etag_matches}, {new}.modified = {stored}.modified, {fallback_match})"
    return f"""
        CASE WHEN {stored} IS NULL THEN 'no_response'
             ELSE CASE {validators_match} WHEN true THEN 'resolved' WHEN false THEN 'mismatch' ELSE 'unvalidated' END END"""


def _merge_headers(stored: str, new: str) -> str:
    """Build SQL that upserts the 304's updatable headers into the stored ones, replacing all values for each name."""
    connection_headers = (
        f"split(lower(coalesce({header(new, 'connection')}, '')), ' *, *')"
    )
    is_protected = f"{is_in('each.name', _HOP_BY_HOP_HEADERS + _PAYLOAD_HEADERS)} OR array_contains({connection_headers}, each.name)"
    updates = f"filter(coalesce({new}, array()), each -> NOT ({is_protected}))"
    unchanged_headers = f"filter(coalesce({stored}, array()), each -> NOT array_contains(updates.name, each.name))"
    return f"transform(array({updates}), updates -> concat({unchanged_headers}, updates))[0]"
