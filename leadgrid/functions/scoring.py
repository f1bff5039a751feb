"""Lead qualification, priority scoring and call list ordering."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadgrid.settings import CLOSED_STATUSES


@dataclass(frozen=True)
class LeadRules:
    """Statuses that disqualify a place, and the minimum rating and review count for each tier.

    Review count is a proxy for footfall. Ratings with fewer than ``trusted_reviews`` reviews are ignored as unreliable.
    """

    closed_statuses: Sequence[str] = CLOSED_STATUSES
    trusted_reviews: float = 10
    high_rating: float = 4.2
    high_reviews: float = 300
    good_rating: float = 4.0
    fair_rating: float = 3.5
    established_reviews: float = 50


STANDARD_RULES = LeadRules()


def is_in_business(status: Column, rules: LeadRules = STANDARD_RULES) -> Column:
    """Check whether the status is non-null and not a closed status. Never returns null."""
    return status.isNotNull() & ~status.isin(*rules.closed_statuses)


def priority_tier(
    rating: Column, review_count: Column, rules: LeadRules = STANDARD_RULES
) -> Column:
    """Classify a lead as ``HIGH``, ``MEDIUM`` or ``LOW``. A null rating or review count gives ``LOW``."""
    is_trusted = review_count >= rules.trusted_reviews
    is_high = (rating >= rules.high_rating) & (review_count >= rules.high_reviews)
    is_established = (rating >= rules.fair_rating) & (
        review_count >= rules.established_reviews
    )
    is_medium = (rating >= rules.good_rating) | is_established
    return (
        F.when(is_trusted & is_high, "HIGH")
        .when(is_trusted & is_medium, "MEDIUM")
        .otherwise("LOW")
    )


def is_high_priority() -> Column:
    """Check whether a lead is in the top tier."""
    return F.col("priority_tier") == "HIGH"


def call_order() -> list[Column]:
    """Return ascending sort keys for the call list: highest tier, then highest rating, then most reviews, then id.

    Nulls sort first. The keys are plain value expressions, so they work in a struct as well as in a sort.
    """
    tier_rank = (
        F.when(is_high_priority(), 0)
        .when(F.col("priority_tier") == "MEDIUM", 1)
        .otherwise(2)
    )
    return [
        tier_rank,
        -F.col("rating"),
        -F.col("review_count").cast("long"),
        F.col("place_id"),
    ]
