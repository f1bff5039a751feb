"""Build leads: one scored row per place that is still in business."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadgrid.functions.phones import is_callable
from leadgrid.functions.scoring import (
    STANDARD_RULES,
    LeadRules,
    is_in_business,
    priority_tier,
)
from leadgrid.operators.skew import first_per_key
from leadgrid.operators.staging import PLACE_COLUMNS, stage_places

_SCORE_DEPENDENCIES = {
    "has_phone": ["phone_clean"],
    "priority_tier": ["rating", "review_count"],
}
_LEAD_SELECTION_COLUMNS = ["place_id", "ingested_at", "load_seq", "business_status"]

LEAD_COLUMNS = (*PLACE_COLUMNS, *_SCORE_DEPENDENCIES)


def recency_sort_keys() -> list[Column]:
    """Return sort keys that are highest for a place's latest row; a null ``ingested_at`` counts as the latest."""
    return [F.isnull("ingested_at"), F.col("ingested_at"), F.col("load_seq")]


def _score_columns(rules: LeadRules) -> dict[str, Column]:
    return {
        "has_phone": is_callable(F.col("phone_clean")),
        "priority_tier": priority_tier(F.col("rating"), F.col("review_count"), rules),
    }


def with_scores(places_df: DataFrame, rules: LeadRules = STANDARD_RULES) -> DataFrame:
    """Add ``has_phone`` and ``priority_tier``."""
    return places_df.withColumns(_score_columns(rules))


def build_leads(
    staged_df: DataFrame,
    rules: LeadRules = STANDARD_RULES,
    columns: Sequence[str] = LEAD_COLUMNS,
) -> DataFrame:
    """Keep the latest row per place, then drop closed places, so a stale row cannot make a closed place a lead."""
    latest_df = first_per_key(
        staged_df, ["place_id"], [key.desc() for key in recency_sort_keys()]
    )
    scores = {
        name: score for name, score in _score_columns(rules).items() if name in columns
    }
    return (
        latest_df.filter(is_in_business(F.col("business_status"), rules))
        .withColumns(scores)
        .select(*columns)
    )


def leads_from_raw(
    raw_df: DataFrame, *columns: str, rules: LeadRules = STANDARD_RULES
) -> DataFrame:
    """Build leads with the given columns (default: all), parsing only the required document fields."""
    columns = columns or LEAD_COLUMNS
    source_columns = (
        source for name in columns for source in _SCORE_DEPENDENCIES.get(name, [name])
    )
    return build_leads(
        stage_places(
            raw_df, *dict.fromkeys([*_LEAD_SELECTION_COLUMNS, *source_columns])
        ),
        rules,
        columns,
    )
