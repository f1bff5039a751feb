"""Greedy set cover: find a small set of searches that returns every known place."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadgrid.history.latest import filter_with_place_id
from leadgrid.history.searches import SEARCH_KEYS
from leadgrid.operators.skew import salted_join
from leadgrid.sources.scratch import materialize

# Use integer weights so that sums do not depend on the order of addition.
_FULL_WEIGHT = 1_000_000
_MIN_VOTE_SHARE = 0.8


def search_cover(sightings_df: DataFrame) -> DataFrame:
    """Select searches that together cover all places, with each search uniquely covering at least one place.

    A search is required if it is the only one that returned some place. Others are added greedily, in batches, until
    all places are covered. Finally, searches made redundant by later selections are pruned.
    """
    coverage_df = materialize(
        filter_with_place_id(sightings_df).select("place_id", *SEARCH_KEYS).distinct()
    )
    search_counts_df = materialize(coverage_df.groupBy("place_id").count())
    # Places returned by fewer searches get a higher weight, as they are less likely to be covered incidentally.
    weights_df = search_counts_df.select(
        "place_id", F.ceil(_FULL_WEIGHT / F.col("count")).alias("weight")
    )
    remaining_df = materialize(
        salted_join(
            coverage_df,
            weights_df,
            ["place_id"],
            spread_by=SEARCH_KEYS,
            sizes=search_counts_df,
        )
    )
    selected_df = batch_df = materialize(
        remaining_df.filter(F.col("weight") == _FULL_WEIGHT)
        .select(*SEARCH_KEYS)
        .distinct()
    )
    while True:
        covered_df = (
            _filter_by_searches(remaining_df, batch_df).select("place_id").distinct()
        )
        uncovered_df = salted_join(
            remaining_df,
            covered_df,
            ["place_id"],
            "left_anti",
            spread_by=SEARCH_KEYS,
            sizes=search_counts_df,
        )
        if (remaining_df := materialize(uncovered_df)).isEmpty():
            return _prune_redundant_searches(
                _filter_by_searches(coverage_df, selected_df)
            )
        batch_df = materialize(_select_best_searches(remaining_df))
        selected_df = selected_df.union(batch_df)


def _select_best_searches(remaining_df: DataFrame) -> DataFrame:
    """Select searches that are the highest-gain candidate for at least ``_MIN_VOTE_SHARE`` of their places by weight.

    All places vote using the same ranking, so the top search gets all its votes and every iteration makes progress.
    """
    gains_df = remaining_df.groupBy(*SEARCH_KEYS).agg(F.sum("weight").alias("gain"))
    best_search = F.max(
        F.struct("gain", F.xxhash64(*SEARCH_KEYS).alias("draw"), *SEARCH_KEYS)
    ).alias("favourite")
    votes_df = (
        _filter_by_searches(remaining_df, gains_df)
        .groupBy("place_id", "weight")
        .agg(best_search)
        .select("weight", "favourite.*")
    )
    vote_totals_df = votes_df.groupBy(*SEARCH_KEYS, "gain").agg(
        F.sum("weight").alias("votes")
    )
    return vote_totals_df.filter(
        F.col("votes") >= _MIN_VOTE_SHARE * F.col("gain")
    ).select(*SEARCH_KEYS)


def _filter_by_searches(coverage_df: DataFrame, searches_df: DataFrame) -> DataFrame:
    return salted_join(coverage_df, searches_df, SEARCH_KEYS, spread_by=["place_id"])


def _prune_redundant_searches(coverage_df: DataFrame) -> DataFrame:
    """Drop redundant searches until each uniquely covers a place, then return place counts per remaining search.

    Each place votes for its top-ranked search, preferring required ones, so coverage is preserved. All places use
    the same ranking, so the lowest-ranked redundant search gets no votes and every iteration makes progress.
    """
    search_key = F.struct(*SEARCH_KEYS)
    while True:
        coverage_df = materialize(coverage_df)
        uniquely_covered_df = (
            coverage_df.groupBy("place_id")
            .agg(F.count("*").alias("count"), F.min(search_key).alias("search"))
            .filter("count = 1")
        )
        unique_counts_df = (
            uniquely_covered_df.select("search.*")
            .groupBy(*SEARCH_KEYS)
            .agg(F.count("*").alias("sole_places"))
        )
        report_df = materialize(
            coverage_df.groupBy(*SEARCH_KEYS)
            .agg(F.count("*").alias("places"))
            .join(unique_counts_df, list(SEARCH_KEYS), "left")
        )
        if report_df.filter(F.isnull("sole_places")).isEmpty():
            return report_df
        rank_key = F.struct(
            F.isnotnull("sole_places"), "places", F.xxhash64(*SEARCH_KEYS), search_key
        )
        votes_df = (
            _filter_by_searches(coverage_df, report_df)
            .groupBy("place_id")
            .agg(F.max_by(search_key, rank_key).alias("search"))
        )
        coverage_df = _filter_by_searches(
            coverage_df, votes_df.select("search.*").distinct()
        )
