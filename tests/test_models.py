"""Tests for the ML models: holdout accuracy, label leakage and degenerate inputs."""

import math
import random
from collections import Counter, defaultdict
from itertools import count
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from leadgrid.history.latest import get_latest_per_place
from leadgrid.models.business_type import classify_business_types
from leadgrid.models.footfall import estimate_footfall
from leadgrid.models.load_volume import score_load_volumes
from leadgrid.models.zones import assign_sales_zones
from leadgrid.queries import models
from leadgrid.settings import BUSINESS_TYPES
from leadgrid.sources.inputs import read_input
from tests.builders import (
    document,
    make_df,
    leads,
    location,
    to_metres,
    make_sighting,
    collect_sorted,
)
from tests.comparison import load_records


@pytest.fixture
def places(spark, sample_dir):
    return get_latest_per_place(read_input(spark, sample_dir, "sightings"))


def training_values(sample_dir, column):
    return [
        row[column]
        for row in load_records("latest_sightings", sample_dir)
        if row["sighting_id"] % 5
    ]


def with_holdout_value(places_df, column, value):
    return places_df.withColumn(
        column, F.when(F.col("sighting_id") % 5 == 0, value).otherwise(F.col(column))
    )


def test_business_type_classifier_beats_majority_baseline_without_leakage(
    places, sample_dir
):
    predictions_df, accuracy = classify_business_types(places)
    rows = predictions_df.collect()
    [(majority_class, _)] = Counter(
        training_values(sample_dir, "business_type")
    ).most_common(1)
    assert accuracy == pytest.approx(
        fmean(row.predicted_type == row.business_type for row in rows)
    )
    assert accuracy >= fmean(row.business_type == majority_class for row in rows) + 0.25

    masked_predictions_df = classify_business_types(
        with_holdout_value(places, "business_type", "hostel")
    ).predictions
    assert collect_sorted(
        masked_predictions_df, "place_id", "predicted_type"
    ) == collect_sorted(predictions_df, "place_id", "predicted_type")


def test_predicted_type_is_case_insensitive_and_never_null(spark):
    training_rows = [
        make_sighting(5 * n + 1, f"h{n}", name="Boys Hostel", business_type="hostel")
        for n in range(6)
    ]
    training_rows += [make_sighting(5 * n + 2, f"r{n}") for n in range(9)]
    holdout_rows = [
        make_sighting(5 * n, str(n), name=name)
        for n, name in enumerate(["boys hostel", "BOYS HOSTEL", None, "🍛"])
    ]
    predictions_df = classify_business_types(
        make_df(spark, "sightings", training_rows + holdout_rows)
    ).predictions
    _, types, confidences = zip(
        *collect_sorted(predictions_df, "place_id", "predicted_type", "confidence"),
        strict=True,
    )
    assert types[:2] == ("hostel", "hostel") and set(types) <= set(BUSINESS_TYPES)
    assert all(0 <= confidence <= 1 for confidence in confidences)


def test_single_occurrence_term_is_a_feature_in_both_models(spark):
    training_rows = [
        make_sighting(1, "h", name="Rare", business_type="hostel", review_count=9_000),
        make_sighting(2, "r", name="Odd"),
    ]
    holdout_rows = [
        make_sighting(5, "like h", name="Rare"),
        make_sighting(10, "like r", name="Odd"),
    ]
    places_df = make_df(spark, "sightings", training_rows + holdout_rows)
    types = collect_sorted(
        classify_business_types(places_df).predictions, "place_id", "predicted_type"
    )
    footfall = dict(
        collect_sorted(
            estimate_footfall(places_df).predictions,
            "place_id",
            "predicted_log_reviews",
        )
    )
    assert types == [("like h", "hostel"), ("like r", "restaurant")]
    assert footfall["like h"] > footfall["like r"]


def test_footfall_model_beats_mean_baseline_without_leakage(places, sample_dir):
    predictions_df, rmse = estimate_footfall(places)
    holdout_rows = predictions_df.filter("row_kind = 'held_out'").collect()
    known_counts = [
        reviews
        for reviews in training_values(sample_dir, "review_count")
        if reviews is not None and reviews >= 0
    ]
    training_mean = fmean(map(math.log1p, known_counts))
    assert rmse**2 == pytest.approx(
        fmean(
            (row.predicted_log_reviews - row.log_reviews) ** 2 for row in holdout_rows
        )
    )
    assert rmse <= 0.9 * math.sqrt(
        fmean((training_mean - row.log_reviews) ** 2 for row in holdout_rows)
    )

    masked_predictions_df = estimate_footfall(
        with_holdout_value(places, "review_count", 7)
    ).predictions
    prediction_cols = ["place_id", "predicted_log_reviews"]
    assert dict(
        collect_sorted(masked_predictions_df, *prediction_cols)
    ) == pytest.approx(dict(collect_sorted(predictions_df, *prediction_cols)))


@pytest.mark.parametrize("known_counts", [[], [5], [5, 50]])
def test_footfall_is_finite_with_little_or_no_training_data(spark, known_counts):
    rows = [
        make_sighting(i, str(i), review_count=reviews)
        for i, reviews in enumerate(known_counts, 1)
    ]
    rows.append(make_sighting(9, "unknown", review_count=-1, name=None, address=None))
    [estimate] = estimate_footfall(
        make_df(spark, "sightings", rows)
    ).predictions.collect()
    assert estimate.row_kind == "unknown" and math.isfinite(
        estimate.predicted_log_reviews
    )


def test_sales_zones_converge_to_twelve_clusters(spark, data_dir):
    points = {
        row["place_id"]: (row["x"], row["y"])
        for row in load_records("located_leads", data_dir)
        if row["has_phone"]
    }
    rows = models.sales_zones(spark, data_dir).collect()
    centroids = {
        (row.zone_no, to_metres(row.center_lat, row.center_lng)) for row in rows
    }
    assert sorted(zone_no for zone_no, _ in centroids) == list(range(1, 13))
    assert sorted(row.place_id for row in rows) == sorted(points)
    points_by_zone = defaultdict(list)
    for row in rows:
        points_by_zone[row.zone_no].append(points[row.place_id])
        min_distance = min(
            math.dist(points[row.place_id], centroid) for _, centroid in centroids
        )
        assert row.distance_m == pytest.approx(min_distance, abs=1e-4)
    updated_centroids = {
        zone_no: tuple(map(fmean, zip(*zone_points, strict=True)))
        for zone_no, zone_points in points_by_zone.items()
    }
    updated_inertia = sum(
        math.dist(point, updated_centroids[zone_no]) ** 2
        for zone_no, zone_points in points_by_zone.items()
        for point in zone_points
    )
    assert updated_inertia >= 0.99 * sum(row.distance_m**2 for row in rows)


def test_assigns_one_zone_per_location_when_few_distinct_locations(spark):
    leads_df = leads(
        spark, *(document(str(i), location=location(i % 3, 0)) for i in range(30))
    )
    assert set(
        collect_sorted(assign_sales_zones(leads_df), "zone_no", "distance_m")
    ) == {(1, 0), (2, 0), (3, 0)}


def test_load_scores_flag_spikes_and_drops_but_not_trend_or_weekly_seasonality(spark):
    rng, ids = random.Random(1), count()
    volumes = [
        (100 + 2 * day) * (1.3 if day % 7 == 0 else 1) * rng.uniform(0.97, 1.03)
        for day in range(50)
    ]
    volumes[30], volumes[31] = volumes[30] * 4, volumes[31] / 4
    rows = [
        make_sighting(next(ids), "p", day)
        for day, volume in enumerate(volumes)
        for _ in range(int(volume))
    ]
    verdicts = [
        row[1]
        for row in collect_sorted(
            score_load_volumes(make_df(spark, "sightings", rows)),
            "load_date",
            "verdict",
        )
    ]
    assert (
        verdicts
        == ["no_history"] * 4 + ["normal"] * 26 + ["spike", "drop"] + ["normal"] * 18
    )
