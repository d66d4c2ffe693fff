"""Model tests covering held-out performance, recovery of known parameters, and degenerate inputs."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from leadloom import plain_sql
from leadloom.models.funnel_mix import (
    _with_adstock,
    fit_marketing_mix,
    funnel_mix_model,
)
from leadloom.models.outcomes import deal_win_model, lead_conversion_model
from leadloom.models.stage_chances import (
    compute_absorption_probabilities,
    stage_win_probability,
)
from leadloom.session import observed
from tests.helpers import (
    AD_ACCOUNT,
    assert_same_rows,
    connect_duckdb,
    make_df,
    collect_rows,
    write_inputs,
)

JUNE = date(2023, 6, 1)
AD_DAYS = f"({plain_sql.build_statement('ad_days')})"


def log_loss(labels, probabilities) -> float:
    return -np.mean(np.log(np.where(labels == 1, probabilities, 1 - probabilities)))


@pytest.mark.parametrize(
    ("model", "size", "least_area"),
    [
        (lead_conversion_model, "sf0.01", 0.6),
        (lead_conversion_model, "sf0.1", 0.68),
        (deal_win_model, "sf0.01", 0.6),
        (deal_win_model, "sf0.1", 0.7),
    ],
)
def test_outcome_models_meet_min_auc_and_beat_baseline_on_test_split(
    spark, data_root, model, size, least_area
):
    scored_pdf = model(spark, data_root / size).toArrow().to_pandas()
    train = scored_pdf[scored_pdf.split == "train"]
    test = scored_pdf[scored_pdf.split == "test"]
    num_positives = test.label.sum()
    auc = (
        test.probability.rank()[test.label == 1].mean() - (num_positives + 1) / 2
    ) / (len(test) - num_positives)
    assert auc >= least_area
    assert log_loss(test.label, test.probability) < log_loss(
        test.label, train.label.mean()
    )


def predict_after_one_observation(
    spark, input_dir, model, table: str, outcome_col: str, *outcomes: str
) -> list[float]:
    """Run an observed query, then score in the same session and return the predicted probability per label.

    The generated input is perfectly separable by ``utm_source``.
    """
    timestamps = dict.fromkeys(
        ["date_create", "date_modify", "insert_date"], datetime(2023, 1, 1)
    )
    rows = [
        timestamps
        | {
            "project_id": "1",
            "id": n,
            "utm_source": "ab"[n % 2],
            outcome_col: outcomes[n % 2],
        }
        for n in range(80)
    ]
    session = spark.newSession()
    with observed(session.range(1), size="count(*)") as (observed_df, _):
        observed_df.collect()
    scored_df = model(session, write_inputs(input_dir, **{table: rows}))
    return [
        probability
        for _, probability in sorted(
            set(collect_rows(scored_df, "label", "probability"))
        )
    ]


def test_lead_model_scores_after_observed_query(spark, tmp_path):
    lead_args = lead_conversion_model, "leads_staging", "status_id", "JUNK", "CONVERTED"
    junk_score, converted_score = predict_after_one_observation(
        spark, tmp_path, *lead_args
    )
    assert junk_score < 0.3 and converted_score > 0.7


def test_deal_model_scores_after_observed_query(spark, tmp_path):
    deal_args = deal_win_model, "deals_staging", "stage_id", "C1:LOSE", "C1:WON"
    lost_score, won_score = predict_after_one_observation(spark, tmp_path, *deal_args)
    assert lost_score < 0.3 and won_score > 0.7


def test_stage_probabilities_match_fixed_point_iteration(spark, awkward_dir):
    relation = connect_duckdb(awkward_dir).sql(
        f"""
        SELECT project_id, stage_id, list((next_semantic, next_stage)) FILTER (next_stage IS NOT NULL)
        FROM ({plain_sql.build_statement("moves")}) WHERE stage_semantic_id NOT IN ('S', 'F') GROUP BY ALL"""
    )
    transitions = {
        (project_id, stage): outgoing or []
        for project_id, stage, outgoing in relation.fetchall()
    }
    terminal_probs = {"S": (1, 0), "F": (0, 1)}
    probs = dict.fromkeys(transitions, (0.0, 0.0))
    for _ in range(500):
        for (project_id, stage), outgoing in transitions.items():
            if outgoing:
                probs[project_id, stage] = np.mean(
                    [
                        terminal_probs.get(semantic) or probs[project_id, target]
                        for semantic, target in outgoing
                    ],
                    axis=0,
                )
    expected = [
        (*stage, len(transitions[stage]), *map(float, probs[stage]))
        for stage in transitions
    ]
    assert_same_rows(collect_rows(stage_win_probability(spark, awkward_dir)), expected)


@pytest.mark.parametrize("stages_per_block", [1, 100])
def test_closed_loops_and_dead_ends_have_zero_win_and_loss_probability(
    spark, stages_per_block
):
    transitions = [
        ("1", "new", "offer", 2, 0, 0),
        ("1", "new", "loop", 1, 0, 0),
        ("1", "new", "dead", 1, 0, 0),
        ("1", "offer", None, 4, 3, 1),
        ("1", "loop", "loop", 5, 0, 0),
        ("1", "dead", None, 0, 0, 0),
        ("2", "new", None, 0, 0, 0),
    ]
    schema = "project_id STRING, stage_id STRING, target STRING, moves BIGINT, wins BIGINT, losses BIGINT"
    assert collect_rows(
        compute_absorption_probabilities(
            make_df(spark, schema, transitions), stages_per_block
        )
    ) == [
        ("1", "dead", 0, 0, 0),
        ("1", "loop", 5, 0, 0),
        ("1", "new", 4, 0.375, 0.125),
        ("1", "offer", 4, 0.75, 0.25),
        ("2", "new", 0, 0, 0),
    ]


@pytest.mark.parametrize("stages_per_block", [700, 2500])
def test_long_markov_chain_with_self_loops_is_solved_exactly(spark, stages_per_block):
    transitions = [("1", "1999", None, 1, 1, 0)]
    transitions += [("1", str(stage), str(stage), 999, 0, 0) for stage in range(2000)]
    transitions += [
        ("1", str(stage), str(min(stage + 40, 1999)), 1, 0, 0) for stage in range(1999)
    ]
    schema = "project_id STRING, stage_id STRING, target STRING, moves BIGINT, wins BIGINT, losses BIGINT"
    probabilities_df = compute_absorption_probabilities(
        make_df(spark, schema, transitions), stages_per_block
    )
    assert (
        collect_rows(probabilities_df, "round(win_probability, 9)") == [(1.0,)] * 2000
    )


def test_mix_model_includes_zero_lead_days_and_full_adstock_history(spark):
    rows = [
        (
            "One",
            "social",
            JUNE + timedelta(day),
            *((100, 5) if day < 30 else (1000, 0)),
            0,
        )
        for day in range(120)
    ]
    schema = "project_name STRING, platform STRING, day DATE, spend DOUBLE, leads BIGINT, revenue DOUBLE"
    assert collect_rows(
        fit_marketing_mix(make_df(spark, schema, rows)), "days", "daily_spend"
    ) == [(120, 775)]
    impulse_df = make_df(
        spark, schema, [(*row[:3], float(row[2] == JUNE), 0, 0) for row in rows]
    )
    adstock = collect_rows(
        _with_adstock(impulse_df).where("decay = 0.8"), "day", "carried"
    )
    assert [value for _, value in adstock] == pytest.approx(
        [0.2 * 0.8**day for day in range(120)], rel=1e-9, abs=0
    )


def test_mix_model_recovers_known_parameters_and_reallocates_budget(spark):
    rng, rows = random.Random(6), []
    for platform, decay, ceiling in (("social", 0.5, 400), ("search", 0.0, 100)):
        adstock = 0
        for day in range(200):
            spend = rng.choice([0, 100, 200])
            adstock = decay * adstock + (1 - decay) * spend
            leads = round(10 + ceiling * adstock / (adstock + 200) + rng.gauss(0, 1))
            rows.append(
                ("One", platform, JUNE + timedelta(day), spend, leads, 50 * leads)
            )
    funnel_df = make_df(
        spark,
        "project_name STRING, platform STRING, day DATE, spend DOUBLE, leads BIGINT, revenue DOUBLE",
        rows,
    )
    search, social = sorted(fit_marketing_mix(funnel_df).collect())
    assert (social.decay, search.decay) == (0.5, 0.0)
    assert (
        social.lead_ceiling,
        search.lead_ceiling,
        social.baseline_leads,
    ) == pytest.approx((400, 100, 10), rel=0.15)
    assert social.held_out_r_squared > 0.99
    assert social.proposed_spend - social.daily_spend == pytest.approx(
        search.daily_spend - search.proposed_spend
    )
    assert social.proposed_spend > social.daily_spend


def test_proposals_preserve_total_budget_and_do_not_reduce_expected_revenue(
    spark, awkward_dir
):
    mix_pdf = funnel_mix_model(spark, awkward_dir).toArrow().to_pandas()
    totals = mix_pdf.groupby("project_name").sum(numeric_only=True)
    assert len(mix_pdf) == 4 and mix_pdf.drop(columns="held_out_r_squared").notna().all(
        axis=None
    )
    assert np.allclose(totals.proposed_spend, totals.daily_spend)
    assert (totals.proposed_revenue >= totals.daily_revenue - 1e-9).all()
