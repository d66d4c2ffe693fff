"""Win probability per stage, modelled as an absorbing Markov chain over the observed stage transitions."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from leadloom import schemas
from leadloom.functions.sql import aliased_columns
from leadloom.functions.stages import LOST, WON, is_open
from leadloom.operators.joins import null_safe_join
from leadloom.operators.moves import build_stage_transitions
from leadloom.run import Run
from leadloom.session import LoopState, checkpoint_to_parquet, pickle_by_value

_STAGE_KEY = ["project_id", "stage_id"]
_TRANSITION_KEY = [*_STAGE_KEY, "target", "ending"]
_VISITS_SCHEMA = "project_id STRING, stage_id STRING, target STRING, share DOUBLE"


def stage_win_probability(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the eventual win and loss probabilities per project and open stage, allowing for cycles."""
    transitions_df = build_stage_transitions(
        Run(spark, data_dir, **options).read(schemas.DEAL_EVENTS_STAGING)
    )
    counts_df = (
        transitions_df.where(is_open())
        .groupBy(
            *_STAGE_KEY,
            *aliased_columns(
                target=f"IF({is_open('next_semantic')}, next_stage, NULL)"
            ),
        )
        .agg(
            *aliased_columns(
                moves="count(next_stage)",
                wins=f"count_if(next_semantic = '{WON}')",
                losses=f"count_if(next_semantic = '{LOST}')",
            )
        )
    )
    return compute_absorption_probabilities(counts_df)


def compute_absorption_probabilities(
    counts_df: DataFrame, stages_per_block: int = 1000
) -> DataFrame:
    """Solve each project's Markov chain from its ``moves``, ``wins`` and ``losses`` per stage and open ``target``.

    Uses block Gauss-Jordan elimination, which is exact for paths of any length. Each iteration computes one
    block's exit probabilities and redirects transitions into that block to its exits. After the last iteration,
    every transition leads to an absorbing state.
    """
    counts_df = checkpoint_to_parquet(counts_df)
    totals_df = counts_df.groupBy(*_STAGE_KEY).agg(
        *aliased_columns(transitions="sum(moves)")
    )
    unpivoted_df = null_safe_join(counts_df, totals_df, _STAGE_KEY).selectExpr(
        *_STAGE_KEY,
        "transitions",
        f"stack(3, target, NULL, moves, NULL, '{WON}', wins, NULL, '{LOST}', losses) AS (target, ending, count)",
    )
    observed_df = unpivoted_df.where(
        "count > 0 AND coalesce(target, ending) IS NOT NULL"
    )
    state = LoopState()
    transitions_df = state.save(
        observed_df.selectExpr(*_TRANSITION_KEY, "count / transitions AS share")
    )

    max_stages = (
        totals_df.groupBy("project_id")
        .count()
        .agg(*aliased_columns(most="coalesce(max(count), 0)"))
        .first()
        .most
    )
    num_blocks = math.ceil(max_stages / stages_per_block)
    for block in range(num_blocks):
        source_in_block, target_in_block = (
            f"({column} IS NOT NULL AND pmod(hash({column}), {num_blocks}) = {block})"
            for column in ("stage_id", "target")
        )
        grouped_block = transitions_df.where(source_in_block).groupBy(
            *_STAGE_KEY, *aliased_columns(target=f"IF({target_in_block}, target, NULL)")
        )
        visits_df = (
            grouped_block.agg(*aliased_columns(share="sum(share)"))
            .groupBy("project_id")
            .applyInPandas(pickle_by_value(_compute_expected_visits), _VISITS_SCHEMA)
        )
        exits_df = _compose_transitions(
            visits_df,
            transitions_df.where(f"{source_in_block} AND NOT {target_in_block}"),
        )
        outside_df = transitions_df.where(f"NOT {source_in_block}")
        redirected_df = outside_df.where(f"NOT {target_in_block}").union(
            _compose_transitions(outside_df.where(target_in_block), exits_df)
        )
        transitions_df = state.save(
            exits_df.union(
                redirected_df.groupBy(*_TRANSITION_KEY).agg(
                    *aliased_columns(share="sum(share)")
                )
            )
        )

    probabilities_df = transitions_df.groupBy(*_STAGE_KEY).agg(
        *aliased_columns(
            win_probability=f"least(sum(IF(ending = '{WON}', share, 0)), 1)",
            loss_probability=f"least(sum(IF(ending = '{LOST}', share, 0)), 1)",
        )
    )
    return totals_df.join(probabilities_df, _STAGE_KEY, "left").fillna(0.0)


def _compose_transitions(first_df: DataFrame, second_df: DataFrame) -> DataFrame:
    """Compose each transition in ``first_df`` with those following it in ``second_df`` (a sparse matrix product)."""
    incoming_df = first_df.selectExpr(*_STAGE_KEY, "target AS via", "share AS arriving")
    joined_df = incoming_df.join(
        second_df.withColumnRenamed("stage_id", "via"), ["project_id", "via"]
    )
    return joined_df.groupBy(*_TRANSITION_KEY).agg(
        *aliased_columns(share="sum(arriving * share)")
    )


def _compute_expected_visits(steps: pd.DataFrame) -> pd.DataFrame:
    """Compute the expected visits from each stage to each ``target`` in a block. A null ``target`` exits the block."""
    stages = pd.Index(steps["stage_id"].unique())
    internal_steps = steps[steps["target"].isin(stages)]
    transition_matrix = np.zeros((len(stages), len(stages)))
    transition_matrix[
        stages.get_indexer(internal_steps["stage_id"]),
        stages.get_indexer(internal_steps["target"]),
    ] = internal_steps["share"]

    # Drop stages that cannot reach an exit: they are never absorbed and would make the system singular.
    can_exit = frontier = stages.isin(steps["stage_id"][steps["target"].isna()])
    while frontier.any():
        frontier = transition_matrix[:, frontier].any(axis=1) & ~can_exit
        can_exit = can_exit | frontier
    stages = stages[can_exit]
    visits = np.linalg.inv(
        np.eye(len(stages)) - transition_matrix[np.ix_(can_exit, can_exit)]
    )
    sources, targets = np.nonzero(visits > 0)
    columns = {
        "stage_id": stages[sources],
        "target": stages[targets],
        "share": visits[sources, targets],
    }
    return pd.DataFrame({"project_id": steps["project_id"].iloc[0]} | columns)
