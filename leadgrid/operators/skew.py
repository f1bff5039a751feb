"""Aggregations and joins for data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadgrid.session import get_broadcast_row_limit, get_rows_per_slice
from leadgrid.sources.literals import create_dataframe
from leadgrid.sources.scratch import materialize

SALT_COLUMN = "_salt"
MAX_HOT_KEYS = 1_000
MAX_SALT_BUCKETS = 65_536


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order``. Null keys form one group.

    Spark also applies the rank limit before the shuffle, so each task emits one row per key regardless of
    input size. Unlike ``max_by`` over a struct, this form allows column pruning.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their ``rank`` and the ``group_size`` before the limit.

    Counting in the same window would shuffle a whole group to one task. Instead, ``df`` is read twice,
    and each task emits one count and at most ``limit`` rows per group. Null keys also form groups.
    """
    grouped = df.withColumn("_group", F.struct(*keys))
    sizes = grouped.groupBy("_group").agg(F.count("*").alias("group_size"))
    ranked = grouped.withColumn(
        "rank", F.row_number().over(Window.partitionBy("_group").orderBy(*order))
    )
    return ranked.filter(F.col("rank") <= limit).join(sizes, "_group").drop("_group")


def find_hot_keys(sizes: DataFrame, keys: Sequence[str]) -> list[Row]:
    """Return the ``keys`` whose row ``count`` exceeds one salt bucket, with the buckets needed as ``_slices``.

    Only the ``MAX_HOT_KEYS`` largest are returned. Any other key has under 0.1% of the rows and
    is processed unsalted, with the same result.
    """
    count = F.col("count")
    rows_per_bucket = get_rows_per_slice(sizes.sparkSession)
    num_buckets = F.least(
        F.ceil(count / rows_per_bucket), F.lit(MAX_SALT_BUCKETS)
    ).alias("_slices")
    return (
        sizes.filter(count > rows_per_bucket)
        .orderBy(count.desc())
        .select(*keys, num_buckets)
        .take(MAX_HOT_KEYS)
    )


def salt_join_inputs(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    sizes: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join inputs and the join keys, salted with ``SALT_COLUMN`` if ``df`` has hot keys.

    Rows with a hot key are assigned to salt buckets by a hash of ``spread_by``, and only that key's lookup rows are
    replicated to each bucket. Rows with a null key never match and are spread across all buckets. ``sizes`` provides
    the row ``count`` per key; if omitted, the keys of ``df`` are read a second time to compute it.
    """
    keys = list(keys)
    hot_keys = find_hot_keys(
        df.groupBy(*keys).count() if sizes is None else sizes, keys
    )
    if not hot_keys:
        return df, lookup, keys
    schema = StructType([df.schema[key] for key in keys]).add("_slices", "long")
    hot_keys_df = F.broadcast(create_dataframe(df.sparkSession, hot_keys, schema))
    num_buckets = F.coalesce("_slices", F.lit(1))
    has_null_key = F.array_contains(F.array(*(F.isnull(key) for key in keys)), True)
    salt = F.pmod(
        F.xxhash64(*spread_by),
        F.when(has_null_key, MAX_SALT_BUCKETS).otherwise(num_buckets),
    )
    salted = df.join(hot_keys_df, keys, "left").withColumn(SALT_COLUMN, salt)
    replicated = lookup.join(hot_keys_df, keys, "left").withColumn(
        SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.drop("_slices"), replicated.drop("_slices"), [*keys, SALT_COLUMN]


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Equi-join a possibly skewed ``df`` to a ``lookup`` with few rows per key; see :func:`salt_join_inputs`."""
    salted, replicated, join_keys = salt_join_inputs(
        df, lookup, keys, spread_by=spread_by, sizes=sizes
    )
    return salted.join(replicated, join_keys, how).drop(SALT_COLUMN)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup`` that has a few small values per key.

    Triggers a count of the lookup. Up to ``spark.leadgrid.broadcastRows`` rows, it is broadcast to avoid
    shuffling ``df``; larger lookups fall back to :func:`salted_join`.
    """
    if lookup.count() <= get_broadcast_row_limit(df.sparkSession):
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how, spread_by=spread_by, sizes=sizes)


def with_group_size(
    df: DataFrame, keys: Sequence[str], name: str, *, spread_by: Sequence[str]
) -> DataFrame:
    """Add the row count per key as column ``name``. Rows with a null key get a count of 1. Reads ``df`` twice."""
    key_counts = materialize(df.groupBy(*keys).count().filter("count > 1"))
    joined = salted_join(
        df,
        key_counts.withColumnRenamed("count", name),
        keys,
        "left",
        spread_by=spread_by,
        sizes=key_counts,
    )
    return joined.withColumn(name, F.coalesce(name, F.lit(1)))


def with_running_total(
    df: DataFrame,
    name: str,
    value_column: str,
    *,
    keys: Sequence[str] = (),
    order: str,
    block: Column,
) -> DataFrame:
    """Add the running total of ``value_column`` within ``keys``, sorted by ``order``, which must have no ties.

    ``block`` is a coarse, non-decreasing function of ``order`` with bounded cardinality. Rows are summed
    within their block, and only the block totals are shuffled to a single task. Keys and block must not
    be null.
    """
    blocked = df.withColumn("_block", block)
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        blocked.groupBy(*keys, "_block")
        .agg(F.sum(value_column).alias("_total"))
        .select(
            *keys,
            "_block",
            F.coalesce(F.sum("_total").over(preceding_blocks), F.lit(0)).alias(
                "_offset"
            ),
        )
    )
    running_sum = F.sum(value_column).over(
        Window.partitionBy(*keys, "_block").orderBy(order)
    )
    return (
        blocked.join(offsets, [*keys, "_block"])
        .withColumn(name, F.col("_offset") + running_sum)
        .drop("_block", "_offset")
    )
