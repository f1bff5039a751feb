"""Validate sketches and the search set cover against exact counts, since neither has a unique expected result."""

from collections import Counter, defaultdict
from datetime import timedelta

from leadgrid.history.search_cover import search_cover
from leadgrid.queries import history
from leadgrid.session import ROWS_PER_SLICE, temporary_settings
from tests.builders import make_df, make_sighting, collect_sorted
from tests.comparison import load_records


def test_weekly_percentile_rank_error_is_within_one_percent(spark, data_dir):
    latest_sightings = {}
    for row in sorted(
        load_records("sightings", data_dir),
        key=lambda row: (row["fetched_at"], row["sighting_id"]),
    ):
        if row["place_id"] is not None:
            latest_sightings[
                row["fetched_at"].date() - timedelta(row["fetched_at"].weekday()),
                row["place_id"],
            ] = row
    series = defaultdict(list)
    for (week, _), row in latest_sightings.items():
        for metric in ("rating", "review_count"):
            if row[metric] is not None:
                series[week, row["business_type"], metric].append(row[metric])
    results = {
        row[:3]: row[3:]
        for row in collect_sorted(history.approx_tier_thresholds(spark, data_dir))
    }
    assert results.keys() == series.keys()
    for key, (count, *percentiles) in results.items():
        assert count == len(series[key])
        for quantile, estimate in zip((0.25, 0.5, 0.6), percentiles, strict=True):
            assert estimate in series[key]
            assert (
                sum(value < estimate for value in series[key])
                <= (quantile + 0.01) * count + 1
            )
            assert (
                sum(value <= estimate for value in series[key])
                >= (quantile - 0.01) * count - 1
            )


def test_rolling_distinct_counts_are_within_five_percent(spark, data_dir):
    rows_by_type_and_day = defaultdict(list)
    for row in load_records("judged_sightings", data_dir):
        rows_by_type_and_day[row["business_type"], row["fetched_at"].date()].append(row)
    results = {
        row[:2]: row[2:]
        for row in collect_sorted(history.approx_distinct_coverage(spark, data_dir))
    }
    assert results.keys() == rows_by_type_and_day.keys()
    for (business_type, day), estimates in results.items():
        window = [
            row
            for days_ago in range(28)
            for row in rows_by_type_and_day.get(
                (business_type, day - timedelta(days_ago)), []
            )
        ]
        for column, estimate in zip(
            ("place_id", "cell_id", "area"), estimates, strict=True
        ):
            exact_count = len({row[column] for row in window} - {None})
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_frequent_values_include_all_heavy_hitters_and_exclude_rare_values(
    spark, data_dir
):
    rows = load_records("sightings", data_dir)
    fields = ("place_id", "phone", "name")
    exact_counts = Counter(
        (field, row[field])
        for row in rows
        for field in fields
        if row[field] is not None
    )
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted(history.frequent_sighting_values(spark, data_dir))
    }
    assert estimates.keys() >= {
        value for value, count in exact_counts.items() if count >= 0.002 * len(rows)
    }
    for value, estimate in estimates.items():
        assert (
            exact_counts[value]
            >= 0.001 * len(rows)
            >= abs(estimate - exact_counts[value])
        )


def test_search_cover_is_complete_and_has_no_redundant_searches(spark, data_dir):
    places_by_search = defaultdict(set)
    for row in load_records("sightings", data_dir):
        if row["place_id"] is not None:
            places_by_search[row["cell_id"], row["business_type"]].add(row["place_id"])
    selected_searches = {
        row[:2]: row[2:]
        for row in collect_sorted(history.refresh_search_cover(spark, data_dir))
    }
    coverage_counts = Counter(
        place for search in selected_searches for place in places_by_search[search]
    )
    assert coverage_counts.keys() == set().union(*places_by_search.values())
    for search, (place_count, exclusive_count) in selected_searches.items():
        assert place_count == len(places_by_search[search])
        assert (
            exclusive_count
            == sum(coverage_counts[place] == 1 for place in places_by_search[search])
            > 0
        )


def test_search_cover_prefers_search_with_highest_coverage(spark):
    place_cell_pairs = [
        (place, cell_id)
        for i, place in enumerate("abc")
        for cell_id in (f"{i}_0", "9_9")
    ]
    rows = [
        make_sighting(i, place, cell_id=cell_id)
        for i, (place, cell_id) in enumerate(place_cell_pairs)
    ]
    assert collect_sorted(search_cover(make_df(spark, "sightings", rows))) == [
        ("9_9", "restaurant", 3, 3)
    ]


def test_search_cover_is_independent_of_hot_key_splitting(spark, awkward_dir):
    expected = collect_sorted(history.refresh_search_cover(spark, awkward_dir))
    with temporary_settings(spark, {ROWS_PER_SLICE: "5"}):
        assert (
            collect_sorted(history.refresh_search_cover(spark, awkward_dir)) == expected
        )
