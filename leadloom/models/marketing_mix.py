"""Marketing mix model: estimate how platform spend drives leads and revenue per market, and optimize the budget split.

A platform's *adstock* is the day's spend plus the decay rate ``carry`` times the previous day's adstock. An outcome is
predicted as the intercept ``base`` plus, for each platform, ``ceiling * adstock / (adstock + half)``.

Spark aggregates the input by market and day and fits each market independently, so a task holds one daily time series
at a time regardless of the market's row count. For fixed decay rates and half-saturation points, the intercept and
ceilings have a closed-form solution. Only those four nonlinear parameters are tuned, by coarse-to-fine grid search.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from leadloom import schemas
from leadloom.functions.sql import all_not_null, aliased_columns
from leadloom.run import Run
from leadloom.session import pickle_by_value

MARKET_KEYS = ("project_name", "market_id")
PLATFORMS = ("social", "search")
TARGETS = ("leads", "revenue")

# Search bounds for the decay rate and for the log of the half-saturation point relative to the platform's mean adstock.
_LOWEST = np.array([0.0, -3.0])
_HIGHEST = np.array([0.95, 3.0])
_GRID_POINTS, _PASSES, _SHRINKAGE = 7, 14, 0.65

_METRIC_COLUMNS = (
    "base",
    *(
        f"{platform}_{name}"
        for platform in PLATFORMS
        for name in ("carry", "half", "ceiling")
    ),
    "test_error",
    "baseline_error",
    "budget",
    "social_share",
)


class ResponseModel(NamedTuple):
    """Fitted parameters for one target. Every field except ``base`` has one entry per platform."""

    base: float
    carry: np.ndarray
    half: np.ndarray
    ceiling: np.ndarray

    def gain(self, adstock: np.ndarray) -> np.ndarray:
        return self.ceiling @ (adstock / (adstock + self.half[:, None]))


def marketing_mix_model(
    spark: SparkSession,
    data_dir: str,
    test_days: int = 28,
    min_days: int = 56,
    **options,
) -> DataFrame:
    """Fit each market's lead and revenue response to both platforms, and recommend a daily budget split."""
    return fit_markets(
        Run(spark, data_dir, **options).read(schemas.MARKET_DAYS), test_days, min_days
    )


def fit_markets(
    market_days_df: DataFrame, test_days: int = 28, min_days: int = 56
) -> DataFrame:
    """Fit ``market_days`` data and return one row per market and target, for markets with at least ``min_days`` days.

    The last ``test_days`` observed days are held out. ``test_error`` is the model's mean absolute error on them, and
    ``baseline_error`` is the error of predicting the training mean. ``social_share`` is the split of the mean daily
    ``budget`` that maximizes the steady-state response. Null or negative spend and missing days count as zero spend.
    """
    if not 0 < test_days < min_days:
        raise ValueError("a market needs days to test on, and more days than these")

    def fit_market(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, rows = pdf.sort_values("day"), []
        spend = pdf[list(PLATFORMS)].to_numpy().T
        day_gaps = np.diff(pdf["day"], prepend=pdf["day"].iloc[0])
        for target in TARGETS if len(pdf) >= min_days else ():
            y, train, test = (
                pdf[target].to_numpy(),
                slice(-test_days),
                slice(-test_days, None),
            )
            model = fit_response(spend[:, train], day_gaps[train], y[train])
            predicted = model.base + model.gain(
                compute_adstock(spend, day_gaps, model.carry)
            )
            errors = [
                np.abs(y - y_pred)[test].mean()
                for y_pred in (predicted, y[train].mean())
            ]
            budget = spend[:, train].sum(axis=0).mean()
            parameters = [model.base, *np.column_stack(model[1:]).flat]
            metrics = [
                *parameters,
                *errors,
                budget,
                optimize_budget_share(model, budget),
            ]
            rows.append([*(pdf[key].iloc[0] for key in MARKET_KEYS), target, *metrics])
        return pd.DataFrame(rows, columns=[*MARKET_KEYS, "target", *_METRIC_COLUMNS])

    agg_exprs = {name: f"double(greatest(sum({name}_spend), 0))" for name in PLATFORMS}
    agg_exprs |= {name: f"double(coalesce(sum({name}), 0))" for name in TARGETS}
    daily_df = (
        market_days_df.where(all_not_null(*MARKET_KEYS, "day"))
        .groupBy(*MARKET_KEYS, *aliased_columns(day="unix_date(day)"))
        .agg(*aliased_columns(**agg_exprs))
    )
    output_schema = schemas.pick(schemas.MARKET_DAYS.columns, *MARKET_KEYS) | {
        "target": schemas.TEXT
    }
    output_schema |= dict.fromkeys(_METRIC_COLUMNS, "DOUBLE")
    return daily_df.groupBy(*MARKET_KEYS).applyInPandas(
        pickle_by_value(fit_market), schemas.to_ddl(output_schema)
    )


def compute_adstock(
    spend: np.ndarray, day_gaps: np.ndarray, decay_rates: np.ndarray
) -> np.ndarray:
    """Return one row of daily adstock per decay rate. ``day_gaps`` holds the days since the previous observation.

    The recurrence is evaluated as a prefix scan: each iteration doubles the number of days accumulated.
    """
    decay = decay_rates[:, None] ** day_gaps
    adstock, stride = spend + np.zeros_like(decay), 1
    while stride < len(day_gaps):
        adstock[:, stride:] += decay[:, stride:] * adstock[:, :-stride]
        decay[:, stride:] = decay[:, stride:] * decay[:, :-stride]
        stride *= 2
    return adstock


def fit_response(
    spend: np.ndarray, day_gaps: np.ndarray, y: np.ndarray
) -> ResponseModel:
    """Fit by iteratively reweighted least squares, down-weighting high predictions as larger outcomes vary more."""
    offsets = np.stack(
        np.meshgrid(*[np.linspace(-1, 1, _GRID_POINTS)] * 2), axis=-1
    ).reshape(-1, 2)
    centres, radius, weights = (
        [(_LOWEST + _HIGHEST) / 2] * 2,
        (_HIGHEST - _LOWEST) / 2,
        np.ones(len(y)),
    )
    for _ in range(_PASSES):
        grids = [
            np.clip(centre + radius * offsets, _LOWEST, _HIGHEST) for centre in centres
        ]
        half_saturations = [
            np.exp(grid[:, 1]) * (platform_spend.mean() or 1) / (1 - grid[:, 0])
            for platform_spend, grid in zip(spend, grids)
        ]
        adstocks = [
            compute_adstock(platform_spend, day_gaps, grid[:, 0])
            for platform_spend, grid in zip(spend, grids)
        ]
        curves = [
            adstock / (adstock + half[:, None])
            for adstock, half in zip(adstocks, half_saturations)
        ]
        best_indices, ceilings = _select_best_curve_pair(
            *curves, y, weights / weights.sum()
        )

        gain = ceilings @ [curve[index] for curve, index in zip(curves, best_indices)]
        intercept = np.average(y - gain, weights=weights)
        centres, radius = [
            grid[index] for grid, index in zip(grids, best_indices)
        ], radius * _SHRINKAGE
        weights = 1 / np.maximum(intercept + gain, np.abs(y).mean() / 4 or 1) ** 2
    decay_rates = np.array(centres)[:, 0]
    return ResponseModel(
        intercept,
        decay_rates,
        np.array([half[index] for half, index in zip(half_saturations, best_indices)]),
        ceilings,
    )


def _select_best_curve_pair(
    curves_a: np.ndarray, curves_b: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple:
    """Return the indices and ceilings of the curve pair, one per platform, with the best non-negative least squares fit.

    The optimum is either the unconstrained solution or one that sets a platform's ceiling to zero.
    """
    curves_a, curves_b, y = (
        (x - (x @ weights)[..., None]) * np.sqrt(weights)
        for x in (curves_a, curves_b, y)
    )
    # The epsilon gives a platform with no spend, whose curve is flat, a ceiling of 0.
    aa = (curves_a**2).sum(axis=1)[:, None] + 1e-12
    bb = (curves_b**2).sum(axis=1) + 1e-12
    ab = curves_a @ curves_b.T
    ay, by = (curves_a @ y)[:, None], curves_b @ y
    joint_fit = np.array([ay * bb - by * ab, by * aa - ay * ab]) / np.maximum(
        aa * bb - ab**2, 1e-9 * aa * bb
    )
    single_fits = [
        np.broadcast_arrays(ay / aa, 0 * ab),
        np.broadcast_arrays(0 * ab, by / bb),
    ]
    coef_a, coef_b = np.maximum([joint_fit, *single_fits], 0).swapaxes(0, 1)
    explained_variance = (
        2 * (coef_a * ay + coef_b * by - coef_a * coef_b * ab)
        - coef_a**2 * aa
        - coef_b**2 * bb
    )
    best_index = np.unravel_index(explained_variance.argmax(), explained_variance.shape)
    return best_index[1:], np.array([coef_a[best_index], coef_b[best_index]])


def optimize_budget_share(model: ResponseModel, budget: float) -> float:
    """Return the first platform's optimal budget share, to the nearest 0.001. Ties go to the share closest to 0.5."""
    shares = np.linspace(0, 1, 1001)
    shares = shares[np.argsort(np.abs(shares - 0.5), kind="stable")]
    steady_state_adstock = (
        budget * np.array([shares, 1 - shares]) / (1 - model.carry[:, None])
    )
    return shares[model.gain(steady_state_adstock).argmax()]
