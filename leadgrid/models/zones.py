"""Cluster callable leads by location into compact sales zones."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadgrid.functions import hexgrid
from leadgrid.functions.evaluation import pushdown_barrier
from leadgrid.sources.scratch import materialize
from leadgrid.spatial.points import select_valid_locations

NUM_ZONES = 12
# Clustering has converged when a centroid update would reduce the squared error by at most this fraction.
CONVERGENCE_TOLERANCE = 0.005

Centroids = list[tuple[float, float]]


def assign_sales_zones(
    leads_df: DataFrame, num_zones: int = NUM_ZONES, seed: int = 1
) -> DataFrame:
    """Return the k-means zone, its centroid and the distance to it for each callable lead with a valid location.

    No zone is empty, so there are fewer than ``num_zones`` only if there are fewer distinct locations.
    """
    points_df = materialize(select_valid_locations(leads_df.filter("has_phone")))
    locations_df = points_df.groupBy("x", "y").count()
    centroids = sorted(
        (location.x, location.y) for location in locations_df.take(num_zones + 1)
    )
    if len(centroids) > num_zones:
        features_df = locations_df.withColumn(
            "features", array_to_vector(F.array("x", "y"))
        )
        model = KMeans(k=num_zones, seed=seed, maxIter=10, weightCol="count").fit(
            features_df
        )
        centroids = _refine_centroids(
            points_df,
            [(float(x), float(y)) for x, y in model.clusterCenters()],
            num_zones,
        )
    return _with_nearest_centroid(points_df, centroids or [(0.0, 0.0)]).select(
        "place_id",
        "zone_no",
        hexgrid.to_lat(F.col("centre_y")).alias("center_lat"),
        hexgrid.to_lng(F.col("centre_x")).alias("center_lng"),
        "distance_m",
    )


def _refine_centroids(
    points_df: DataFrame, centroids: Centroids, num_zones: int
) -> Centroids:
    """Run further k-means iterations until no zone is empty and the centroids have converged.

    An empty zone is reseeded at the lead furthest from its centroid. Each iteration collects one row per zone.
    """
    while True:
        zone_stats = (
            _with_nearest_centroid(points_df, centroids)
            .groupBy("centre_x", "centre_y")
            .agg(
                F.avg("x").alias("mean_x"),
                F.avg("y").alias("mean_y"),
                F.expr("sum(distance_m * distance_m) AS error"),
                F.expr(
                    "count(*) * (pow(avg(x - centre_x), 2) + pow(avg(y - centre_y), 2)) AS gain"
                ),
                F.max(F.struct("distance_m", "x", "y")).alias("furthest"),
            )
            .collect()
        )
        new_centroids = sorted((zone.mean_x, zone.mean_y) for zone in zone_stats)
        error_reduction = sum(zone.gain for zone in zone_stats)
        squared_error = sum(zone.error for zone in zone_stats)
        if len(zone_stats) < num_zones:
            furthest_leads = sorted(
                (zone.furthest for zone in zone_stats), reverse=True
            )
            centroids = new_centroids + [
                (lead.x, lead.y)
                for lead in furthest_leads[: num_zones - len(zone_stats)]
            ]
        elif (
            new_centroids == centroids
            or error_reduction <= CONVERGENCE_TOLERANCE * squared_error
        ):
            return centroids
        else:
            centroids = new_centroids


def _with_nearest_centroid(points_df: DataFrame, centroids: Centroids) -> DataFrame:
    candidates = (
        F.struct(
            hexgrid.length(F.col("x") - x, F.col("y") - y).alias("distance_m"),
            F.lit(zone_no).alias("zone_no"),
            F.lit(x).alias("centre_x"),
            F.lit(y).alias("centre_y"),
        )
        for zone_no, (x, y) in enumerate(centroids, start=1)
    )
    return points_df.withColumn(
        "zone", pushdown_barrier(F.array_min(F.array(*candidates)))
    ).select(*points_df.columns, "zone.*")
