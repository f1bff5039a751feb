"""Change detection and version history over each place's ordered sightings.

A window partitioned by place is skewed when one place appears in every search, as all its rows go to one task.
The timeline of such a place is instead split into chunks of similar size, even within a single timestamp. Each
chunk is processed independently, and the results are merged using one summary row per chunk.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadgrid.history.latest import SIGHTING_ORDER, filter_with_place_id
from leadgrid.operators.skew import find_hot_keys
from leadgrid.sources.scratch import Materialiser, materialize

TRACKED_FIELDS = ("name", "address", "phone", "business_status")

_PLACE_KEYS = ["place_id"]
_CHUNK_KEYS = ["place_id", "piece"]


def find_skewed_places(sightings: DataFrame) -> dict[str, int]:
    """Map the id of each place with too many sightings for one task to the number of chunks it needs."""
    return dict(
        find_hot_keys(
            filter_with_place_id(sightings).groupBy("place_id").count(), _PLACE_KEYS
        )
    )


def split_skewed_timelines(
    sightings: DataFrame,
    hot_keys: Mapping[str, int],
    checkpoint: Materialiser = materialize,
) -> DataFrame:
    """Deduplicate the sightings of skewed places and range-partition them into chunks.

    ``hot_keys`` comes from :func:`find_skewed_places`. The chunk number, ``piece``, increases along each timeline.
    """
    deduplicated = sightings.filter(F.col("place_id").isin(*hot_keys)).distinct()
    partitioned = deduplicated.repartitionByRange(
        sum(hot_keys.values()), *_PLACE_KEYS, *SIGHTING_ORDER
    )
    return checkpoint(partitioned.withColumn("piece", F.spark_partition_id()))


def detect_value_changes(
    sightings: DataFrame,
    value_col: str,
    previous_col: str,
    checkpoint: Materialiser = materialize,
) -> DataFrame:
    """Return each place's first sighting and every sighting at which ``value_col`` changes.

    ``value_col`` must not be null. Its previous value is added as ``previous_col``. ``checkpoint`` materializes
    intermediate results.
    """
    hot_keys = find_skewed_places(sightings)
    has_changed = ~F.col(value_col).eqNullSafe(F.col(previous_col))

    def filter_changes(df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        ordered_window = Window.partitionBy(*partition_keys).orderBy(*SIGHTING_ORDER)
        return df.withColumn(
            previous_col, F.lag(value_col).over(ordered_window)
        ).filter(has_changed)

    changes = filter_changes(
        sightings.filter(~F.col("place_id").isin(*hot_keys)), _PLACE_KEYS
    )
    if not hot_keys:
        return changes
    chunk_changes = checkpoint(
        filter_changes(
            split_skewed_timelines(sightings, hot_keys, checkpoint), _CHUNK_KEYS
        )
    )
    boundaries = (
        chunk_changes.groupBy(*_CHUNK_KEYS)
        .agg(F.max_by(value_col, F.struct(*SIGHTING_ORDER)).alias("closing"))
        .select(
            *_CHUNK_KEYS,
            F.lag("closing")
            .over(Window.partitionBy("place_id").orderBy("piece"))
            .alias("inherited"),
        )
    )
    merged = chunk_changes.join(boundaries, _CHUNK_KEYS).withColumn(
        previous_col, F.coalesce(previous_col, "inherited")
    )
    return changes.unionByName(merged.filter(has_changed).drop("piece", "inherited"))


def place_history(sightings: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each place's tracked fields. Reverting to earlier values starts a new version."""
    tracked = filter_with_place_id(sightings).select(
        "place_id", *SIGHTING_ORDER, *TRACKED_FIELDS
    )
    hot_keys = find_skewed_places(tracked)
    versions = _build_versions(
        tracked.filter(~F.col("place_id").isin(*hot_keys)), _PLACE_KEYS
    )
    if not hot_keys:
        return versions
    chunk_versions = materialize(
        _build_versions(split_skewed_timelines(tracked, hot_keys), _CHUNK_KEYS)
    )
    merged = (
        chunk_versions.join(_get_chunk_boundaries(chunk_versions), _CHUNK_KEYS)
        .groupBy(
            "place_id", F.expr("int(version_no + shift) AS version_no"), *TRACKED_FIELDS
        )
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by(F.coalesce("valid_to", "next_piece_at"), "piece").alias(
                "valid_to"
            ),
            F.sum("sighting_count").alias("sighting_count"),
        )
    )
    return versions.unionByName(merged)


def _build_versions(df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Build versions independently for each group of sightings. Duplicate sightings share a rank and count once."""
    group_window = Window.partitionBy(*partition_keys)
    ordered_window = group_window.orderBy(*SIGHTING_ORDER)
    values = F.struct(*TRACKED_FIELDS)
    position = F.col("position")
    marker_cols = {
        "position": F.dense_rank().over(ordered_window).cast("long"),
        "opens_version": ~values.eqNullSafe(F.lag(values).over(ordered_window)),
        "is_last": F.lead("sighting_id").over(ordered_window).isNull(),
    }
    return (
        df.withColumns(marker_cols)
        .filter("opens_version OR is_last")
        .withColumn("end", F.max(position).over(group_window) + 1)
        .filter("opens_version")
        .select(
            *partition_keys,
            F.row_number().over(ordered_window).alias("version_no"),
            *TRACKED_FIELDS,
            F.col("fetched_at").alias("valid_from"),
            F.lead("fetched_at").over(ordered_window).alias("valid_to"),
            (F.coalesce(F.lead(position).over(ordered_window), "end") - position).alias(
                "sighting_count"
            ),
        )
    )


def _get_chunk_boundaries(chunk_versions: DataFrame) -> DataFrame:
    """Return each chunk's version number offset (``shift``) and the start time of the next chunk."""
    values = F.struct(*TRACKED_FIELDS)
    chunk_window = Window.partitionBy("place_id").orderBy("piece")
    cumulative_versions = F.sum(F.col("versions") - F.col("continues")).over(
        chunk_window
    )
    return (
        chunk_versions.groupBy(*_CHUNK_KEYS)
        .agg(
            F.count("*").alias("versions"),
            F.min("valid_from").alias("begins_at"),
            F.min_by(values, "version_no").alias("opening"),
            F.max_by(values, "version_no").alias("closing"),
        )
        .withColumn(
            "continues",
            F.col("opening")
            .eqNullSafe(F.lag("closing").over(chunk_window))
            .cast("int"),
        )
        .select(
            *_CHUNK_KEYS,
            (cumulative_versions - F.col("versions")).alias("shift"),
            F.lead("begins_at").over(chunk_window).alias("next_piece_at"),
        )
    )
