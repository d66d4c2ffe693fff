"""Deal stage transitions: valid stage events, deduplicated and in chronological order."""

from pyspark.sql import DataFrame

from leadloom.functions.parsing import parse_api_value
from leadloom.functions.sql import all_not_null
from leadloom.functions.times import seconds_between
from leadloom.operators.groups import RegularGroups, apply_by_group, following
from leadloom.operators.versions import greatest_rows
from leadloom.schemas import LONG

DEAL_KEY = ("project_id", "owner_id")
TRANSITION_ORDER = ("created_time", "event_no", "stage_id", "stage_semantic_id")


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep events with a deal, a timestamp and a stage. Duplicates remain, for aggregates they do not affect."""
    parsed_events = events.selectExpr("*", f"{parse_api_value('id', LONG)} AS event_no")
    return parsed_events.selectExpr(*DEAL_KEY, *TRANSITION_ORDER).filter(
        all_not_null(*DEAL_KEY, *TRANSITION_ORDER)
    )


def get_latest_transitions(valid_events: DataFrame) -> DataFrame:
    """Return the latest stage transition for each deal."""
    return greatest_rows(valid_events, DEAL_KEY, TRANSITION_ORDER, TRANSITION_ORDER)


def build_stage_transitions(events: DataFrame) -> DataFrame:
    """Return each transition with ``next_stage``, ``next_semantic`` and the ``seconds`` until the next one.

    All three are null for a deal's latest transition.
    """

    def add_next_transition(
        valid_events: DataFrame, deal_groups: RegularGroups
    ) -> DataFrame:
        next_transition = following("struct(created_time, stage_id, stage_semantic_id)")
        return deal_groups.scan(
            valid_events.distinct(), TRANSITION_ORDER, next_move=next_transition
        )

    return apply_by_group(
        filter_valid_events(events),
        DEAL_KEY,
        add_next_transition,
        sized_by=events.filter(all_not_null(*DEAL_KEY)),
    ).selectExpr(
        *DEAL_KEY,
        *TRANSITION_ORDER,
        "next_move.stage_id AS next_stage",
        "next_move.stage_semantic_id AS next_semantic",
        f"{seconds_between('created_time', 'next_move.created_time')} AS seconds",
    )
