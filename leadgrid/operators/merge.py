"""Upsert batches of documents into the raw store."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadgrid.operators.documents import with_parsed_json, with_raw_fields
from leadgrid.operators.skew import join_lookup, salted_join
from leadgrid.sources.scratch import materialize

# The id has its own column so that merges need not parse the document. The file key and index record lineage.
STORE_COLUMNS = {
    "load_seq": "bigint",
    "place_id": "string",
    "raw_data": "variant",
    "ingested_at": "timestamp_ntz",
    "file_key": "string",
    "doc_index": "int",
    "action": "string",
}
STORE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in STORE_COLUMNS.items()
)


def align_to_store_schema(df: DataFrame, action: str) -> DataFrame:
    """Set ``action`` and select the store columns, filling any that are missing from ``df`` with nulls."""
    df = df.withColumn("action", F.lit(action))
    input_columns = df.columns
    return df.selectExpr(
        *(
            name if name in input_columns else f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in STORE_COLUMNS.items()
        )
    )


def raw_to_store_rows(raw_df: DataFrame) -> DataFrame:
    """Convert rows with JSON strings to the store schema; invalid JSON yields a null document."""
    return align_to_store_schema(
        with_raw_fields(
            with_parsed_json(raw_df, "raw_data", F.col("raw_data")), "place_id"
        ),
        "kept",
    )


def merge_documents(store_df: DataFrame, batches: Sequence[DataFrame]) -> DataFrame:
    """Upsert the stored batches in order and return the store, with the last batch's ``action`` on each row.

    Each batch has the store schema, one row per ``place_id`` and the action "inserted". A document fully replaces
    every stored row with the same id, or is inserted if none matches. Nothing is deleted. A null id never matches,
    so such a document is inserted each time it is merged. Only the batch ids are joined to the stored rows, so
    stored documents are not shuffled as long as those ids can be broadcast.
    """
    source_df = _deduplicate_batches(batches)
    source_ids_df = source_df.select("place_id", F.lit(True).alias("is_replaced"))
    flagged_df = join_lookup(
        store_df,
        source_ids_df,
        ["place_id"],
        "left",
        spread_by=["load_seq", "ingested_at"],
    )
    matched_df = materialize(
        flagged_df.filter("is_replaced").select("load_seq", "place_id")
    )
    # Both joins use the same rows and columns so that they reuse a single shuffle of the documents.
    keyed_source_df = source_df.filter("place_id IS NOT NULL").drop("load_seq")
    updated_df = salted_join(
        matched_df, keyed_source_df, ["place_id"], spread_by=["load_seq"]
    )
    inserted_df = keyed_source_df.join(
        matched_df.select("place_id").distinct(), "place_id", "left_anti"
    )
    return (
        align_to_store_schema(flagged_df.filter("is_replaced IS NULL"), "kept")
        .unionByName(updated_df.replace("inserted", "updated", "action"))
        .unionByName(inserted_df, allowMissingColumns=True)
        .unionByName(source_df.filter("place_id IS NULL"))
    )


def _deduplicate_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Keep each id's latest document and all null-id documents, with the last batch's action given an empty store."""
    if len(batches) == 1:
        return batches[0]
    combined_df = reduce(
        DataFrame.union,
        (
            batch_df.withColumn("batch", F.lit(batch_index))
            for batch_index, batch_df in enumerate(batches)
        ),
    )
    batch_index = F.col("batch")
    place_window = Window.partitionBy("place_id")
    is_unique = F.isnull("place_id") | (F.count("*").over(place_window) == 1)
    action = (
        F.when(batch_index < len(batches) - 1, "kept")
        .when(is_unique, "inserted")
        .otherwise("updated")
    )
    flagged_df = combined_df.withColumns(
        {
            "action": action,
            "stays": is_unique | (batch_index == F.max(batch_index).over(place_window)),
        }
    )
    return materialize(flagged_df.filter("stays").select(*STORE_COLUMNS))


def build_store_report(store_df: DataFrame) -> DataFrame:
    """Return each stored row with its main document fields and its action from the last merge."""
    fields = [
        "place_id",
        "name",
        "phone",
        "rating",
        "review_count",
        "business_status",
        "business_type",
        "cell_id",
    ]
    return with_raw_fields(store_df, *fields).select(
        "load_seq", "action", "ingested_at", *fields
    )
