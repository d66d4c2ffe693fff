"""Check that approximate reports match exact results within their documented error bounds."""

import math
import random
from datetime import datetime, timedelta

import pytest

from leadloom import plain_sql
from leadloom.reports.deals import approx_active_deals
from leadloom.reports.leads import approx_frequent_terms
from leadloom.reports.stages import approx_stage_duration_quantiles
from tests.awkward_data import generate_edge_case_tables
from tests.helpers import connect_duckdb, collect_rows, write_inputs


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write the edge-case data plus one project large enough to force every sketch to approximate."""
    rng = random.Random(5)
    tables = generate_edge_case_tables(seed=3)
    start = datetime(2023, 1, 1)
    for n in range(40_000):
        base_row = {
            "project_id": "big",
            "ingest_seq": 10**6 + n,
            "date_modify": start + timedelta(days=n % 40),
        }
        term = f" Term {int(rng.paretovariate(0.7))}" if n % 2 else f"rare {n}"
        created_time = start + timedelta(seconds=rng.randrange(10**7))
        tables["deals_staging"].append(base_row | {"id": rng.randrange(30_000)})
        tables["leads_staging"].append(base_row | {"id": n, "utm_term": term})
        tables["stage_history_staging"].append(
            base_row
            | {
                "id": str(n),
                "owner_id": str(n % 999),
                "created_time": created_time,
                "stage_id": "NEW",
                "stage_semantic_id": "P",
            }
        )
    return write_inputs(tmp_path_factory.mktemp("large"), **tables)


def test_active_deals(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql("""
        WITH days AS (SELECT DISTINCT project_id, id, CAST(date_modify AS DATE) AS day
                      FROM deals_staging WHERE id IS NOT NULL)
        SELECT d.project_id, d.day, count(DISTINCT id) FILTER (c.day = d.day), count(DISTINCT id)
        FROM (SELECT DISTINCT project_id, day FROM days) d
        JOIN days c ON c.project_id = d.project_id AND c.day BETWEEN d.day - 27 AND d.day
        GROUP BY ALL ORDER BY ALL""")
    for approx_row, exact_row in zip(
        collect_rows(approx_active_deals(spark, data_dir)),
        exact_counts.fetchall(),
        strict=True,
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_stage_duration_quantiles(spark, data_dir):
    stage_durations = connect_duckdb(data_dir).sql(f"""
        SELECT project_id, stage_id, list(seconds ORDER BY seconds) FROM ({plain_sql.build_statement("moves")})
        WHERE seconds IS NOT NULL GROUP BY ALL ORDER BY ALL""")
    for row, (*stage_key, durations) in zip(
        collect_rows(approx_stage_duration_quantiles(spark, data_dir)),
        stage_durations.fetchall(),
        strict=True,
    ):
        count = len(durations)
        assert row[:3] == (*stage_key, count)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert (
                estimate
                in durations[
                    max(math.floor((quantile - 0.005) * count) - 1, 0) : math.ceil(
                        (quantile + 0.005) * count
                    )
                ]
            )
