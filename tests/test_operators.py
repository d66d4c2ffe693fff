"""Tests comparing the shared operators with brute-force results on skewed inputs."""

import random
import statistics
from datetime import date, datetime
from itertools import groupby

import pytest

from leadloom import schemas
from leadloom.operators import groups, versions
from leadloom.operators.chains import resolve_page_chains
from leadloom.operators.components import find_connected_components
from leadloom.operators.incremental import (
    build_ad_slices,
    build_daily_slices,
    assign_ingest_seq,
)
from leadloom.operators.medians import median_seconds
from leadloom.operators.star import build_ad_dimension, build_marketing_fact
from leadloom.reports.people import find_earlier_name_matches
from tests.helpers import (
    AD_ACCOUNT,
    make_df,
    sort_rows,
    page,
    explain_plan,
    collect_rows,
)


@pytest.mark.parametrize("max_bytes", [100, groups.MAX_BROADCAST_BYTES])
def test_oversized_hot_group_summaries_are_not_broadcast(spark, monkeypatch, max_bytes):
    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", max_bytes)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(50).selectExpr(
        "'hot' AS key", "id", "repeat('x', int(id) * 10) AS text"
    )
    windowed_df = groups.HotGroups(["key"]).scan(
        df, ["id"], before=groups.previous("text")
    )
    assert ("BroadcastExchange" in explain_plan(windowed_df)) == (max_bytes > 100)
    assert collect_rows(windowed_df, "id", "length(before)") == [
        (0, None),
        *((n + 1, n * 10) for n in range(49)),
    ]


@pytest.mark.parametrize("is_split", [False, True])
def test_window_functions_match_with_and_without_group_splitting(
    spark, splitting_spark, is_split
):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, None, "hot", "hot", f"k{n % 40}"]),
            n,
            rng.choice([None, None, n % 7]),
        )
        for n in range(600)
    ]
    rows = [(key, n or None, None if n < 200 else value) for key, n, value in rows]
    df = make_df(
        splitting_spark if is_split else spark,
        "key STRING, n BIGINT, value BIGINT",
        rows,
    )
    names = [
        "running_sum",
        "running_min",
        "running_max",
        "remaining_sum",
        "group_sum",
        "previous",
        "following",
    ]
    functions = {"place": groups.position()} | {
        name: getattr(groups, name)("value") for name in names
    }
    windowed_df = groups.apply_by_group(
        df,
        ["key"],
        lambda subset_df, grouping: grouping.scan(subset_df, ["n"], **functions),
    )

    def aggregate_non_null(function, values):
        non_null_values = [value for value in values if value is not None]
        return function(non_null_values) if non_null_values else None

    expected = []
    for _, group_rows in groupby(sort_rows(rows), key=lambda row: row[0]):
        group_rows = list(group_rows)
        values = [value for *_, value in group_rows]
        for i, row in enumerate(group_rows):
            running_aggs = [
                aggregate_non_null(function, values[: i + 1])
                for function in (sum, min, max)
            ]
            expected.append(
                (
                    *row,
                    i + 1,
                    *running_aggs,
                    aggregate_non_null(sum, values[i:]),
                    aggregate_non_null(sum, values),
                    [None, *values][i],
                    [*values, None][i + 1],
                )
            )
    assert len(groups.find_hot_groups(df, ["key"])) == (2 if is_split else 0)
    assert collect_rows(windowed_df) == expected


def test_medians_are_exact_within_and_across_buckets(spark):
    rng = random.Random(2)
    values_by_key = {
        f"g{n}": [rng.randrange(10 ** (n % 8 + 1)) for _ in range(n + 1)]
        for n in range(40)
    }
    values_by_key |= {
        "edge": [16383, 16384],
        "ties": [5] * 900 + [10**7] * 900,
        None: [-3, 0, 4],
    }
    rows = [
        (key, value)
        for key, values in values_by_key.items()
        for value in [*values, None]
    ]
    medians_df = median_seconds(
        make_df(spark, "key STRING, seconds BIGINT", [*rows, ("open", None)]), ["key"]
    )
    assert dict(collect_rows(medians_df)) == {
        key: statistics.median(values) for key, values in values_by_key.items()
    }


@pytest.mark.parametrize("edges_per_task", [10, 10**6])
def test_connected_components_handle_long_paths_hubs_and_ids_shared_across_projects(
    spark, edges_per_task
):
    path = random.Random(3).sample(range(-60, 60), 120)
    edges = [("1", max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [("1", 2**62, 1000 + n) for n in range(200)] * 2 + [
        ("2", 5, 4),
        ("2", 9, 8),
    ]
    edges_df = make_df(spark, "project_id STRING, id BIGINT, lower_id BIGINT", edges)
    components_df = find_connected_components(edges_df, ["project_id"], edges_per_task)
    expected = [("1", n, -60) for n in range(-59, 60)] + [
        ("1", n, 1000) for n in [*range(1001, 1200), 2**62]
    ]
    assert collect_rows(components_df) == [*expected, ("2", 5, 4), ("2", 9, 8)]


def test_fuzzy_name_matches_agree_with_all_pairs_comparison(splitting_spark):
    def edit_distance(a: str, b: str) -> int:
        if not a or not b:
            return len(a + b)
        if a[0] == b[0]:
            return edit_distance(a[1:], b[1:])
        return 1 + min(
            edit_distance(a[1:], b),
            edit_distance(a, b[1:]),
            edit_distance(a[1:], b[1:]),
        )

    rng = random.Random(4)
    names = ["".join(rng.choices("aaб🚗", k=rng.randint(1, 4))) for _ in range(150)]
    names += ["x" * 62 + suffix for suffix in ("a", "ab", "abc", "b", "ab")]
    leads = [("1", n, "Ivo", name, "1970-01-01") for n, name in enumerate(names)]
    schema = (
        "project_id STRING, id BIGINT, name STRING, last_name STRING, birthdate STRING"
    )
    expected = []
    for n, name in enumerate(names):
        matches = [
            m
            for m in range(n)
            if abs(len(names[m]) - len(name)) < 2 and edit_distance(name, names[m]) < 2
        ]
        if matches:
            expected.append(
                (
                    "1",
                    n,
                    matches[0],
                    edit_distance(name, names[matches[0]]),
                    len(matches),
                )
            )
    assert (
        collect_rows(find_earlier_name_matches(make_df(splitting_spark, schema, leads)))
        == expected
    )


def test_long_page_chain_excludes_chain_of_unreachable_pages(spark):
    last_offset = 6000
    bodies = [
        {"result": [{}], "next": offset + 2 if offset < last_offset else None}
        for offset in range(last_offset + 5)
    ]
    pages = [
        page(offset, body, request_id=1, page_start=offset)
        for offset, body in enumerate(bodies)
    ]
    chain_df = resolve_page_chains(
        make_df(spark, schemas.CRM_PAGES.columns, pages)
    ).filter("on_chain")
    assert collect_rows(
        chain_df, "step", "page_start", "records_before", "outcome"
    ) == [
        (step, 2 * step, step, "end" if 2 * step == last_offset else "more")
        for step in range(last_offset // 2 + 1)
    ]


def test_version_selection_rules_handle_late_arrivals_ties_and_shared_ids(spark):
    # (project ID, deal ID, modified day, loaded day, stage ID)
    records = [
        ("1", 1, 1, 1, "a"),
        ("1", 1, 2, 2, "b"),
        ("1", 2, 1, 1, "c"),
        ("1", 2, 1, 2, "c"),
        ("1", 3, 2, 1, "d"),
        ("1", 3, 1, 2, "e"),
        ("1", 4, 1, 1, "f"),
        ("1", 4, 1, 1, "g"),
        ("1", 5, 1, 1, "h"),
        ("2", 5, 2, 2, "i"),
        ("1", 6, 2, 1, "j"),
        ("2", 6, 1, 2, "k"),
        ("1", 7, None, 1, "l"),
        ("1", None, 1, 1, "m"),
    ]
    rows = [
        (
            n,
            project_id,
            deal_id,
            modified_day and datetime(2024, 1, modified_day),
            datetime(2024, 1, loaded_day),
            stage,
        )
        for n, (project_id, deal_id, modified_day, loaded_day, stage) in enumerate(
            records
        )
    ]
    columns = (
        "ingest_seq",
        "project_id",
        "id",
        "date_modify",
        "insert_date",
        "stage_id",
    )
    staging_df = make_df(
        spark, schemas.pick(schemas.DEALS_STAGING.columns, *columns), rows
    )

    def concat_stages(current_df) -> str:
        return "".join(stage for (stage,) in collect_rows(current_df, "stage_id"))

    assert (
        concat_stages(versions.holding_both_maxima(staging_df, ["stage_id"])) == "bcfgi"
    )
    assert (
        concat_stages(
            versions.holding_both_maxima(staging_df, ["stage_id"], versions.ENTITY_KEY)
        )
        == "bcfghijk"
    )
    assert (
        concat_stages(versions.latest_versions(staging_df, ["stage_id"])) == "bcdghijkl"
    )


@pytest.mark.parametrize(
    ("cutoff", "expected"),
    [
        ((2, 12), [((1, 10), (2, 10)), ((2, 10), (2, 12))]),
        ((3, 10), [((1, 10), (2, 10)), ((2, 10), (3, 10))]),
        ((1, 8), [((1, 10), (1, 8))]),
    ],
)
def test_daily_slices(spark, cutoff, expected):
    slices_df = build_daily_slices(
        make_df(spark, "mark TIMESTAMP_NTZ", [(datetime(2024, 1, 1, 10),)]),
        datetime(2024, 1, *cutoff),
    )
    bounds = collect_rows(slices_df, "slice_start", "slice_end")
    assert [
        tuple((timestamp.day, timestamp.hour) for timestamp in row) for row in bounds
    ] == expected


def test_ad_slices(spark):
    watermarks = [
        ("social", date(2024, 1, 1)),
        ("social", date(2024, 1, 16)),
        ("search", date(2024, 1, 16)),
    ]
    slices_df = build_ad_slices(
        make_df(spark, "platform STRING, mark DATE", watermarks), date(2024, 1, 15)
    )
    expected = [
        ("search", 16, 15),
        ("social", 1, 8),
        ("social", 8, 15),
        ("social", 15, 22),
    ]
    assert (
        collect_rows(slices_df, "platform", "day(slice_start)", "day(slice_end)")
        == expected
    )


@pytest.mark.parametrize(
    "pages", [(3, 4, 9), (-(2**63), 0, 2**63 - 1), range(0, 2_000_000, 50_000)]
)
def test_ingest_seq_continues_above_existing_max_in_page_and_position_order(
    spark, pages
):
    records_df = make_df(
        spark,
        schemas.RECORD_POSITION_SCHEMA,
        [(page_id, position) for position in (49, 0, 1) for page_id in pages],
    )
    sequenced_df = assign_ingest_seq(
        records_df, make_df(spark, schemas.LOAD_ORDER_SCHEMA, [(70,), (5,)])
    )
    sequence = [70, *(seq for *_, seq in collect_rows(sequenced_df))]
    assert sequence == sorted(set(sequence)) and len(sequence) == 3 * len(pages) + 1


def test_ad_dimension_keeps_first_name_and_assigns_per_account_keys_only_when_enabled(
    spark,
):
    ads = [
        (1, 9, "old"),
        (1, 4, "x"),
        (1, 9, "new"),
        (2, 9, "other"),
        (1, None, "unknown"),
    ]
    rows = [
        AD_ACCOUNT
        | {"ingest_seq": n, "account_id": account_id, "ad_id": ad_id, "ad_name": name}
        for n, (account_id, ad_id, name) in enumerate(ads)
    ]
    history_df = make_df(spark, schemas.AD_HISTORY.columns, rows)
    per_account_fact_df = build_marketing_fact(
        history_df, build_ad_dimension(history_df, key_per_account=True)
    )
    assert collect_rows(per_account_fact_df, "ingest_seq", "cons_ad_id") == list(
        enumerate([0, 1, 0, 2, 3])
    )
    dimension_df = build_ad_dimension(history_df)
    assert collect_rows(dimension_df, "cons_ad_id", "ad_name") == [
        (0, "old"),
        (1, "x"),
        (2, "unknown"),
    ]
    fact_df = build_marketing_fact(history_df, dimension_df)
    assert collect_rows(fact_df, "ingest_seq", "cons_ad_id") == list(
        enumerate([0, 1, 0, None, 2])
    )
