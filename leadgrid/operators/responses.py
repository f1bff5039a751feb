"""Convert places API responses into archive files and aggregate API usage metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadgrid.functions.file_keys import file_key
from leadgrid.functions.json_values import (
    json_array_elements,
    is_object,
    json_object_entries,
    get_json_value,
)
from leadgrid.functions.times import hour_start
from leadgrid.operators.archive import parse_archive_entries
from leadgrid.operators.documents import with_parsed_json
from leadgrid.operators.skew import first_per_key
from leadgrid.settings import REQUESTED_FIELDS

HTTP_OK, HTTP_TOO_MANY_REQUESTS = 200, 429

# Lineage fields identifying the search that found each landed document, mapped to their source request columns.
SEARCH_TAGS = {
    "_business_type": "business_type",
    "_search_lat": "search_lat",
    "_search_lng": "search_lng",
    "_h3_index": "cell_id",
}


def with_parsed_responses(responses: DataFrame) -> DataFrame:
    """Add each call's ``file_key``, parsed ``answer`` and ``usable`` flag (HTTP 200 with a JSON object body)."""
    parsed = with_parsed_json(
        responses, "answer", F.when(F.col("status_code") == HTTP_OK, F.col("body"))
    )
    key = file_key(F.col("cell_id"), F.col("business_type"))
    return parsed.withColumns(
        {"file_key": key, "usable": is_object(F.col("answer"))}
    ).drop("body")


def files_from_responses(responses: DataFrame, planned_files: DataFrame) -> DataFrame:
    """Build an archive row for each planned ``file_key`` from the earliest usable response for its cell and type.

    A search with no results produces an empty array, because the file's existence marks the search as complete.
    """
    usable = with_parsed_responses(responses).filter("usable")
    earliest = first_per_key(
        usable, ["file_key"], [F.asc("requested_at"), F.asc("request_id")]
    )
    tags = [F.col(column).alias(tag) for tag, column in SEARCH_TAGS.items()]
    documents = F.transform(
        F.filter(json_array_elements(F.col("answer"), "$.places"), is_object),
        lambda place: F.struct(
            *(
                get_json_value(place, f"$.{field}").alias(field)
                for field in REQUESTED_FIELDS
            ),
            *tags,
        ),
    )
    join_keys = ["cell_id", "business_type"]
    return (
        earliest.drop("file_key")
        .join(planned_files.select(*join_keys, "file_key"), join_keys)
        .select(
            "file_key",
            F.col("requested_at").alias("landed_at"),
            F.coalesce(F.to_json(documents), F.lit("[]")).alias("body"),
        )
    )


def build_landing_report(files: DataFrame) -> DataFrame:
    """Return each document's id, tags and non-null field count. An empty file yields a row with only its key."""
    non_null_fields = F.filter(
        json_object_entries(F.col("document")),
        lambda field: ~F.is_variant_null(field.value),
    )
    entries = parse_archive_entries(files, *SEARCH_TAGS.values())
    return entries.select(
        "file_key",
        "doc_index",
        "place_id",
        F.array_size(non_null_fields).alias("field_count"),
        *SEARCH_TAGS.values(),
    )


def summarise_api_calls(responses: DataFrame, files: DataFrame) -> DataFrame:
    """Count paid API calls by outcome for each hour and business type.

    A call is useful only if it is the first usable one for a search whose file has not landed. Calls are
    pre-aggregated by search and hour before that call is selected, so heavily retried searches stay cheap.
    """
    status = F.col("status_code")
    calls = (
        with_parsed_responses(responses)
        .select(
            "request_id",
            "file_key",
            "business_type",
            "requested_at",
            "attempt",
            "status_code",
            "usable",
        )
        .distinct()
    )
    counts = {
        "calls": F.count("*"),
        "usable": F.count_if("usable"),
        "throttled": F.count_if(status == HTTP_TOO_MANY_REQUESTS),
        "timed_out": F.count_if(status.isNull()),
        "retries": F.count_if(F.col("attempt") > 1),
    }
    first_usable_hour = F.min(F.when(F.col("usable") > 0, F.col("hour_start"))).over(
        Window.partitionBy("file_key")
    )
    return (
        calls.groupBy(
            "file_key",
            "business_type",
            hour_start(F.col("requested_at")).alias("hour_start"),
        )
        .agg(*(count.alias(name) for name, count in counts.items()))
        .join(files.select("file_key", F.lit(True).alias("landed")), "file_key", "left")
        .withColumn(
            "useful", F.isnull("landed") & (F.col("hour_start") == first_usable_hour)
        )
        .groupBy("hour_start", "business_type")
        .agg(
            F.count_if("useful").alias("useful"),
            *(F.sum(name).alias(name) for name in counts),
        )
        .selectExpr(
            "hour_start",
            "business_type",
            "calls",
            "useful",
            "usable - useful AS redundant",
            "throttled",
            "timed_out",
            "calls - usable - throttled - timed_out AS other_failures",
            "retries",
        )
    )
