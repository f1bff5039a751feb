"""Helpers for projecting, filtering and sampling document tables, shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadgrid.operators.skew import join_lookup

_LABELS = (0, 1)


def select_versioned_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the full ``row``, ``doc`` id, ``text`` and a ``version`` hash that distinguishes texts sharing an id."""
    return docs.select(
        F.struct("*").alias("row"),
        F.col(id_col).alias("doc"),
        F.col(text_col).cast("string").alias("text"),
        F.hash(text_col).alias("version"),
    )


def filter_texts_by_doc(texts: DataFrame, doc_ids_df: DataFrame) -> DataFrame:
    """Semi-join the output of :func:`select_versioned_texts` to the materialised ``doc_ids_df`` on ``doc``."""
    return join_lookup(
        texts, doc_ids_df.select("doc"), ["doc"], "left_semi", spread_by=["version"]
    )


def get_labelled_texts(
    docs: DataFrame,
    labels: DataFrame | None,
    *,
    id_col: str,
    text_col: str,
    label_col: str,
) -> DataFrame:
    """Return all distinct (``text``, ``label``) rows.

    Labels are joined from ``labels`` by id, or read from ``docs`` if ``labels`` is None. Null text is treated as empty,
    and labels other than 0 and 1 are dropped.
    """
    text = F.coalesce(text_col, F.lit("")).alias("text")
    label = F.col(label_col).try_cast("double").alias("label")
    is_valid_label = F.col("label").isin(*_LABELS)
    if labels is None:
        labelled_df = docs.select(text, label).filter(is_valid_label)
    else:
        doc_id = F.col(id_col).alias("doc")
        valid_labels_df = labels.select(doc_id, label).filter(is_valid_label)
        labelled_df = join_lookup(
            docs.select(doc_id, text), valid_labels_df, ["doc"], spread_by=["text"]
        )
    return labelled_df.select("text", F.col("label").cast("int")).distinct()


def sample_examples(
    docs: DataFrame,
    labels: DataFrame | None,
    limit: int,
    *,
    id_col: str,
    text_col: str,
    label_col: str,
    per_label: bool = False,
) -> DataFrame:
    """Sample up to ``limit`` distinct (``text``, ``label``) rows, in total or ``per_label``, by hashing both columns.

    Labels are joined from ``labels`` by id, or read from ``docs`` if ``labels`` is None. Only hashes are joined to the
    labels, and only sampled texts are shuffled. Null text is treated as empty; labels other than 0 and 1 are dropped.
    """
    text = F.coalesce(text_col, F.lit(""))
    label = F.col(label_col).try_cast("double").alias("label")
    sample_hashes = F.array(*(F.xxhash64(text, F.lit(value)) for value in _LABELS))
    if labels is None:
        labelled_df = docs.select(sample_hashes.alias("draws"), label)
    else:
        doc_id = F.col(id_col).alias("doc")
        hashed_df = docs.select(doc_id, sample_hashes.alias("draws"))
        labelled_df = join_lookup(
            hashed_df, labels.select(doc_id, label), ["doc"], spread_by=["draws"]
        )

    def select_lowest_hashes(label_values: Sequence[int]) -> DataFrame:
        sample_hash = F.get("draws", F.col("label").cast("int")).alias("draw")
        return (
            labelled_df.filter(F.col("label").isin(*label_values))
            .select(sample_hash)
            .distinct()
            .orderBy("draw")
            .limit(limit)
        )

    selected_hashes_df = (
        select_lowest_hashes([0]).union(select_lowest_hashes([1]))
        if per_label
        else select_lowest_hashes(_LABELS)
    )
    candidates_df = docs.select(
        text.alias("text"), F.posexplode(sample_hashes).alias("label", "draw")
    )
    return (
        candidates_df.join(F.broadcast(selected_hashes_df), "draw", "left_semi")
        .select("text", "label")
        .distinct()
    )
