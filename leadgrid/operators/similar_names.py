"""Find leads with near-duplicate names within a pincode.

Prefix filtering keeps the similarity join exact without an all-pairs comparison. With each name's trigrams sorted by
ascending frequency, two similar names must share a prefix trigram (Xiao, Wang, Lin and Yu, "Efficient Similarity
Joins for Near Duplicate Detection", WWW 2008), so common words such as "restaurant" do not generate candidate pairs.
A 128-bit bitmap prunes most of the remaining candidates (Sandes, Teodoro and Melo, "Bitmap Filter", 2017).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadgrid.functions.evaluation import pushdown_barrier
from leadgrid.functions.names import normalize_name, trigrams
from leadgrid.operators.skew import salted_join, with_group_size
from leadgrid.session import get_parallelism
from leadgrid.sources.scratch import materialize

MIN_SIMILARITY = 0.7
# Many-to-many joins split both sides into blocks of this size and join each pair of blocks separately.
BLOCK_ROWS = 4_000

_SPELLING_KEYS = ["pincode", "spelling"]
_EPSILON = 1e-9


def similar_name_pairs(
    leads: DataFrame, threshold: float = MIN_SIMILARITY, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return all lead pairs whose normalized names have a trigram Jaccard similarity of at least ``threshold``.

    Names are deduplicated before comparison, and matches are expanded to lead pairs only at the end.
    """
    normalized = leads.select(
        "place_id", "pincode", normalize_name(F.col("name")).alias("spelling")
    ).dropna()
    listings = materialize(normalized.filter(F.length("spelling") >= 3))
    names = materialize(
        listings.groupBy(*_SPELLING_KEYS).agg(
            F.min("place_id").alias("id"), F.count("*").alias("count")
        )
    )
    exact_matches = names.filter("count > 1").selectExpr(
        "id AS id_a", "id AS id_b", "pincode"
    )
    pairs = exact_matches.union(
        _generate_candidate_pairs(
            _build_prefix_index(names, threshold), threshold, block_rows
        )
    )
    for side in "ab":
        details = names.select("id", "spelling", _block_count("count", block_rows))
        pairs = pairs.join(
            details.toDF(f"id_{side}", f"spelling_{side}", f"blocks_{side}"),
            f"id_{side}",
        )
        pairs = pairs.withColumn(
            f"grams_{side}", pushdown_barrier(trigrams(F.col(f"spelling_{side}")))
        )
    overlap = F.size(F.array_intersect("grams_a", "grams_b"))
    scored = pairs.withColumn(
        "similarity", overlap / F.size(F.array_union("grams_a", "grams_b"))
    )
    leads_by_name = salted_join(
        listings, names, _SPELLING_KEYS, spread_by=["place_id"], sizes=names
    )
    block_id = _hash_block_id("place_id", _block_count("count", block_rows))
    return _expand_to_lead_pairs(
        scored.filter(F.col("similarity") >= threshold),
        leads_by_name.select("id", block_id, "place_id"),
    )


def _build_prefix_index(names: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index of each name's prefix trigrams, at least one of which a similar name must contain.

    Each posting has the name's trigram count (``size``), the count from this position onward (``left``), and a
    bitmap of all the name's trigrams.
    """
    grams = names.select(
        "pincode", "id", F.explode(trigrams(F.col("spelling"))).alias("gram")
    )
    hashed = grams.withColumn("gram", F.xxhash64("gram"))
    size = F.size("ranked")
    prefix = F.slice(
        "ranked", 1, (size - F.ceil(size * threshold - _EPSILON) + 1).cast("int")
    )
    return materialize(
        with_group_size(hashed, ["pincode", "gram"], "frequency", spread_by=["id"])
        .groupBy("id", "pincode")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "gram"))).alias("ranked"),
            F.expr("bit_or(shiftleft(bigint(gram < 0), int(gram & 63))) AS low_bits"),
            F.expr("bit_or(shiftleft(bigint(gram >= 0), int(gram & 63))) AS high_bits"),
        )
        .select(
            "id",
            "pincode",
            "low_bits",
            "high_bits",
            size.alias("size"),
            F.posexplode(prefix),
        )
        .selectExpr(
            "id",
            "pincode",
            "low_bits",
            "high_bits",
            "size",
            "size - pos AS left",
            "col.*",
        )
        .filter("frequency > 1")
    )


def _generate_candidate_pairs(
    postings: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return candidates ``(id_a, id_b, pincode)``, shorter name first, forming a superset of the similar pairs."""
    num_blocks = _block_count("frequency", block_rows)
    join_keys = ["pincode", "gram", "block_a", "block_b"]

    def min_overlap(total_size: Column) -> Column:
        return total_size * (threshold / (1 + threshold)) - _EPSILON

    def partition_by_block(df: DataFrame, side: str, other_side: str) -> DataFrame:
        df = df.withColumn(f"block_{side}", _hash_block_id("id", num_blocks))
        df = df.withColumn(f"block_{other_side}", _explode_block_ids(num_blocks))
        return df.repartition(get_parallelism(df.sparkSession), *join_keys).alias(side)

    shorter = partition_by_block(
        postings.filter(F.col("left") >= min_overlap(F.col("size") * 2)), "a", "b"
    )
    total_size = F.expr("a.size + b.size")
    # Each bit set in only one of the bitmaps implies at least one trigram that is not shared.
    hamming_distance = F.expr(
        "bit_count(a.low_bits ^ b.low_bits) + bit_count(a.high_bits ^ b.high_bits)"
    )
    return (
        shorter.join(partition_by_block(postings, "b", "a").hint("merge"), join_keys)
        .filter(
            (hamming_distance <= total_size - 2 * min_overlap(total_size))
            & (F.col("b.left") >= min_overlap(total_size))
        )
        .filter("a.size < b.size OR (a.size = b.size AND a.id < b.id)")
        .selectExpr("a.id AS id_a", "b.id AS id_b", "pincode")
        .distinct()
    )


def _expand_to_lead_pairs(matches: DataFrame, leads_by_name: DataFrame) -> DataFrame:
    """Expand matched name pairs into the pairs of leads with those names."""
    for side in "ab":
        matches = matches.withColumn(
            f"block_{side}", _explode_block_ids(F.col(f"blocks_{side}"))
        )
    for side in "ab":
        join_keys = [f"id_{side}", f"block_{side}"]
        matches = matches.join(
            leads_by_name.toDF(*join_keys, f"lead_{side}"), join_keys
        )
    return matches.filter("id_a != id_b OR lead_a < lead_b").selectExpr(
        "least(lead_a, lead_b) AS place_a",
        "greatest(lead_a, lead_b) AS place_b",
        "pincode",
        "similarity",
    )


def _block_count(count_column: str, block_rows: int) -> Column:
    return F.ceil(F.col(count_column) / block_rows)


def _hash_block_id(id_column: str, num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(id_column), num_blocks)


def _explode_block_ids(num_blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_blocks - 1))
