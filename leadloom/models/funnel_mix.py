"""Marketing mix model: estimate how platform spend drives a project's leads and revenue, and allocate its budget.

Spend carries over to later days as geometric adstock with a daily ``decay``. A platform's daily leads
follow the saturation curve ``baseline_leads + lead_ceiling * x / (x + half_spend)``, where x is the
adstocked spend. Decay and half-saturation point are found by grid search. At each grid point, baseline
and ceiling have a closed-form solution in terms of a few means over the days. The point with the lowest
squared error is selected and then refined on a finer grid.

Every window partition is bounded by one project's date range or by a fixed number of budget steps.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leadloom.functions.sql import aliased_columns, safe_divide, struct
from leadloom.operators.star import SCOPE_KEY
from leadloom.operators.versions import get_min_rows_by_key
from leadloom.reports.marketing import build_daily_funnel
from leadloom.run import Run
from leadloom.session import checkpoint

ADSTOCK_DECAYS = (0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8)
# Candidate half-saturation points (adstocked spend that yields half the ceiling), as multiples of mean daily spend.
HALF_SATURATION_MULTIPLIERS = (0.25, 0.5, 1.0, 2.0, 4.0, 8.0, 16.0)
REFINEMENT_MULTIPLIERS = tuple(round(2 ** (eighths / 8), 3) for eighths in range(-7, 8))
# Every Nth week is held out of the validation fit and used to evaluate it.
HELD_OUT_WEEK = 5

_PLATFORM_WINDOW = f"PARTITION BY {', '.join(SCOPE_KEY)}"
_FIT_KEYS = [*SCOPE_KEY, "is_trial"]


def funnel_mix_model(
    spark: SparkSession, data_dir: str, max_shift_percent: int = 20, **options
) -> DataFrame:
    """Fit a response curve per registered project and platform, and propose a daily budget allocation."""
    return fit_marketing_mix(
        build_daily_funnel(Run(spark, data_dir, **options)), max_shift_percent
    )


def fit_marketing_mix(funnel: DataFrame, max_shift_percent: int = 20) -> DataFrame:
    """Fit the model to ``spend``, ``leads`` and ``revenue`` per ``day``. Return one row per project and platform.

    ``daily_leads`` and ``daily_revenue`` are what the model attributes to the current ``daily_spend``,
    with each lead valued at the platform's mean revenue per lead. The proposal preserves the project's
    total budget and shifts each platform's share by at most ``max_shift_percent`` percentage points.
    ``held_out_r_squared`` is the R-squared of a validation fit on the held-out weeks, relative to
    predicting the training mean. The returned parameters are fitted on all days.
    """
    daily = checkpoint(
        _with_adstock(_fill_date_gaps(funnel.repartition("project_name")))
    )
    daily = daily.selectExpr("*", "explode(array(true, false)) AS is_trial")
    coarse_fits = _fit_response_curve(
        daily, "daily_spend", HALF_SATURATION_MULTIPLIERS
    ).selectExpr(*_FIT_KEYS, "decay", "half_spend AS rough_half")
    fits = _fit_response_curve(
        daily.join(coarse_fits, [*_FIT_KEYS, "decay"]),
        "rough_half",
        REFINEMENT_MULTIPLIERS,
    )
    scored = fits.selectExpr(
        "*", f"max(r_squared) OVER ({_PLATFORM_WINDOW}) AS held_out_r_squared"
    )
    proposals = _optimize_budget_split(scored.filter("NOT is_trial"), max_shift_percent)
    outcome_exprs = (
        f"{expression} AS {scenario}_{metric}"
        for scenario in ("daily", "proposed")
        for metric, expression in (
            ("spend", f"{scenario}_spend"),
            ("leads", _predicted_leads(f"{scenario}_spend")),
            ("revenue", f"lead_worth * {_predicted_leads(f'{scenario}_spend')}"),
        )
    )
    fit_columns = (
        "days",
        "decay",
        "half_spend",
        "lead_ceiling",
        "baseline_leads",
        "held_out_r_squared",
    )
    return proposals.selectExpr(*SCOPE_KEY, *fit_columns, *outcome_exprs)


def _saturation(spend: str) -> str:
    return f"IF({spend} > 0 AND half_spend > 0, ({spend}) / ({spend} + half_spend), 0)"


def _predicted_leads(spend: str) -> str:
    return f"lead_ceiling * {_saturation(spend)}"


def _fill_date_gaps(funnel: DataFrame) -> DataFrame:
    """Return each platform's daily spend and leads (as ``y``), filling missing dates with zeros."""
    days_until_next = (
        f"coalesce(datediff(lead(day) OVER ({_PLATFORM_WINDOW} ORDER BY day), day), 1)"
    )
    revenue_per_lead = safe_divide(
        f"sum(revenue) OVER ({_PLATFORM_WINDOW})",
        f"sum(leads) OVER ({_PLATFORM_WINDOW})",
    )
    return (
        funnel.selectExpr(
            "*", f"{days_until_next} AS span", f"{revenue_per_lead} AS worth"
        )
        .selectExpr("*", "explode(sequence(0, span - 1)) AS later")
        .selectExpr(
            *SCOPE_KEY,
            "day + later AS day",
            "double(IF(later = 0, spend, 0)) AS spend",
            "double(IF(later = 0, leads, 0)) AS y",
            "coalesce(worth, 0) AS lead_worth",
        )
        .selectExpr(
            "*",
            f"pmod(weekofyear(day), {HELD_OUT_WEEK}) = 0 AS is_held_out",
            f"greatest(avg(spend) OVER ({_PLATFORM_WINDOW}), 0) AS daily_spend",
        )
    )


def _with_adstock(daily: DataFrame) -> DataFrame:
    """Return a row per day and ``decay``, with adstock ``carried = decay * previous carried + (1 - decay) * spend``.

    The recurrence is computed by recursive doubling: each iteration doubles the number of days summed,
    until the weight of older days underflows to 0.
    """
    daily = daily.selectExpr(
        "*", f"explode(CAST(array{ADSTOCK_DECAYS} AS ARRAY<DOUBLE>)) AS decay"
    )
    daily = daily.selectExpr("*", "(1 - decay) * spend AS carried")
    lag_days = 1
    while max(ADSTOCK_DECAYS) ** lag_days > 0:
        lagged = (
            f"lag(carried, {lag_days}, 0) OVER ({_PLATFORM_WINDOW}, decay ORDER BY day)"
        )
        daily = daily.selectExpr(
            "* EXCEPT (carried)",
            f"carried + pow(decay, {lag_days}) * {lagged} AS carried",
        )
        lag_days *= 2
    return daily


def _fit_response_curve(
    daily: DataFrame, base_spend: str, multipliers: Sequence[float]
) -> DataFrame:
    """Grid-search ``decay`` and ``half_spend`` (multiples of ``base_spend``) for each platform's best non-negative fit."""

    def moments_expr(condition: str) -> str:
        products = {"x": "x", "y": "y", "xx": "x * x", "xy": "x * y", "yy": "y * y"}
        return struct(
            *(
                f"avg(IF({condition}, {product}, NULL)) AS {name}"
                for name, product in products.items()
            )
        )

    def mse_expr(
        moments: str, baseline: str = "baseline_leads", ceiling: str = "lead_ceiling"
    ) -> str:
        """Return the mean squared error of ``baseline + ceiling * x``, expanded in terms of ``moments``."""
        squares = (
            f"{moments}.yy + pow({baseline}, 2) + pow({ceiling}, 2) * {moments}.xx"
        )
        return f"({squares} - 2 * ({baseline} * {moments}.y + {ceiling} * {moments}.xy - {baseline} * {ceiling} * {moments}.x))"

    is_validation = "(is_trial AND is_held_out)"
    slope = "(seen.xy - seen.x * seen.y) / IF(seen.xx - seen.x * seen.x > 1e-9, seen.xx - seen.x * seen.x, NULL)"
    # The non-negative least-squares solution is the unconstrained fit, a zero-intercept fit or a constant.
    candidate_fits = f"""array(
        struct(seen.y - {slope} * seen.x AS baseline_leads, {slope} AS lead_ceiling),
        struct(0 AS baseline_leads, try_divide(seen.xy, seen.xx) AS lead_ceiling),
        struct(coalesce(seen.y, 0) AS baseline_leads, 0 AS lead_ceiling))"""
    fits = (
        daily.selectExpr(
            "*",
            f"explode(array({', '.join(f'{multiplier} * {base_spend}' for multiplier in multipliers)})) AS half_spend",
        )
        .selectExpr("*", f"{_saturation('carried')} AS x")
        .groupBy(*_FIT_KEYS, "daily_spend", "lead_worth", "decay", "half_spend")
        .agg(
            *aliased_columns(
                days="datediff(max(day), min(day)) + 1",
                seen=moments_expr(f"NOT {is_validation}"),
                unseen=moments_expr(is_validation),
            )
        )
        .selectExpr("*", f"inline({candidate_fits})")
        .filter("baseline_leads >= 0 AND lead_ceiling >= 0")
        .selectExpr(
            "* EXCEPT (seen, unseen)",
            f"round({mse_expr('seen')}, 9) AS error",
            f"1 - {safe_divide(mse_expr('unseen'), mse_expr('unseen', 'seen.y', '0'))} AS r_squared",
        )
    )
    return get_min_rows_by_key(
        fits,
        _FIT_KEYS,
        ["error", "lead_ceiling > 0", "decay", "half_spend"],
        fits.columns,
    )


def _optimize_budget_split(fits: DataFrame, max_shift_percent: int) -> DataFrame:
    """Add each platform's ``proposed_spend``.

    Budget is reallocated in steps of one percent. The steps that platforms can give up are pooled and
    reassigned greedily by marginal revenue, then marginal leads. This is optimal under diminishing returns.
    """
    step_spend = "daily_spend + step * unit"
    marginal_leads = (
        f"{_predicted_leads(f'{step_spend} + unit')} - {_predicted_leads(step_spend)}"
    )
    order_by = "is_possible DESC, lead_worth * gain DESC, gain DESC, step, platform"
    ranked_steps = (
        fits.selectExpr(
            "*", "sum(daily_spend) OVER (PARTITION BY project_name) / 100 AS unit"
        )
        .selectExpr(
            "*", f"explode(sequence(-{max_shift_percent}, {max_shift_percent})) AS step"
        )
        .selectExpr(
            "*",
            f"{step_spend} >= 0 AND step < {max_shift_percent} AS is_possible",
            f"{marginal_leads} AS gain",
        )
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY project_name ORDER BY {order_by}) AS place",
            "count_if(is_possible AND step < 0) OVER (PARTITION BY project_name) AS pool",
        )
    )
    net_steps = "count_if(place <= pool) - count_if(is_possible AND step < 0)"
    return ranked_steps.groupBy(*fits.columns, "unit").agg(
        *aliased_columns(proposed_spend=f"daily_spend + unit * ({net_steps})")
    )
