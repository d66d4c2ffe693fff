from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from leadloom import schemas
from leadloom.models.marketing_mix import fit_markets, marketing_mix_model
from tests.helpers import connect_duckdb, make_df

# Synthetic ground truth: the baseline, then each platform's adstock carryover, half-saturation point and ceiling.
TRUE_PARAMETERS = [20, 0.6, 150, 40, 0.2, 60, 25]
PARAMETER_NAMES = [
    "base",
    *(
        f"{platform}_{name}"
        for platform in ("social", "search")
        for name in ("carry", "half", "ceiling")
    ),
]


def predicted(parameters: list[float], spend: list[tuple]) -> np.ndarray:
    """Predict outcomes one day at a time by applying adstock and saturation to spend."""
    (carryover, half_saturation, ceiling), adstock, outcomes = (
        np.reshape(parameters[1:], (2, 3)).T,
        np.zeros(2),
        [],
    )
    for daily_spend in spend:
        adstock = np.array(daily_spend, float) + carryover * adstock
        outcomes.append(
            parameters[0] + ceiling @ (adstock / (adstock + half_saturation))
        )
    return np.array(outcomes)


def make_daily_market_rows(market_id: int, spend: np.ndarray) -> list[dict]:
    return [
        {
            "project_name": "One",
            "market_id": market_id,
            "day": date(2022, 1, 1) + timedelta(day),
            "leads": 3,
        }
        | {"social_spend": Decimal(int(social)), "search_spend": Decimal(int(search))}
        | {"revenue": round(Decimal(revenue), 6)}
        for day, ((social, search), revenue) in enumerate(
            zip(spend, predicted(TRUE_PARAMETERS, spend))
        )
    ]


def test_fit_recovers_true_parameters_despite_missing_days_without_holdout_leakage(
    spark,
):
    spend = (
        np.random.default_rng(1).integers(0, 200, (150, 2))
        * (np.arange(150) % 10 > 1)[:, None]
    )
    active_days = [
        row
        for row, has_spend in zip(make_daily_market_rows(1, spend), spend.any(axis=1))
        if has_spend
    ]
    altered_holdout = [
        row
        | {"market_id": 2}
        | ({"revenue": Decimal(0)} if row in active_days[-28:] else {})
        for row in active_days
    ]
    search_only = [
        row | {"social_spend": -5 if row["day"].day % 2 else None}
        for row in make_daily_market_rows(3, spend * [0, 1])
    ]
    rows = [
        *active_days,
        *altered_holdout,
        *search_only,
        *make_daily_market_rows(4, spend * 0),
        *make_daily_market_rows(5, spend[:55]) * 2,
    ]
    fits = (
        fit_markets(make_df(spark, schemas.MARKET_DAYS.columns, rows))
        .toPandas()
        .set_index(["market_id", "target"])
    )

    assert (
        len(fits) == 8
        and fits.notna().all(axis=None)
        and (fits.filter(like="half") > 0).all(axis=None)
    )
    assert list(fits.loc[(1, "revenue"), PARAMETER_NAMES]) == pytest.approx(
        TRUE_PARAMETERS, rel=0.03
    )
    assert fits.loc[(1, "revenue"), PARAMETER_NAMES].equals(
        fits.loc[(2, "revenue"), PARAMETER_NAMES]
    )
    assert list(fits.loc[(3, "revenue"), ["social_ceiling", "social_share"]]) == [0, 0]
    assert list(
        fits.loc[(4, "leads"), ["base", "search_ceiling", "budget"]]
    ) == pytest.approx([3, 0, 0])


def test_model_beats_mean_baseline_and_errors_and_allocations_match_parameters(
    spark, data_root
):
    data_dir = data_root / "sf0.1"
    fits = marketing_mix_model(spark, data_dir).toPandas()
    days = connect_duckdb(data_dir).sql("FROM market_days ORDER BY day").df()
    errors = fits.groupby("target")[["test_error", "baseline_error"]].sum()
    assert (errors.test_error / errors.baseline_error <= [0.21, 0.24]).all()
    for _, fit in fits.head(6).iterrows():
        market_days, parameters = days[days.market_id == fit.market_id], list(
            fit[PARAMETER_NAMES]
        )
        residuals = (
            predicted(
                parameters, market_days[["social_spend", "search_spend"]].to_numpy()
            )
            - market_days[fit.target]
        )
        assert fit.test_error == pytest.approx(residuals.abs().tail(28).mean())
        allocations = [
            fit.budget * np.array([share, 1 - share])
            for share in (fit.social_share, *np.linspace(0, 1, 21))
        ]
        lifts = [
            predicted(parameters, [allocation] * 300)[-1] - fit.base
            for allocation in allocations
        ]
        assert lifts[0] >= 0.999 * max(lifts)
