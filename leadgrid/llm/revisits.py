"""Resolve a crawl's "not modified" revisit records to their original responses.

On an HTTP 304, a crawler stores headers but no body. The body comes from the latest earlier full response for the
same URL, provided the validators match, and the headers are updated following HTTP caching rules (RFC 9111).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadgrid.sources.scratch import materialize, workspace

# Query parameters used only for referral tracking.
_TRACKING_PARAMETER = "(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"
# Headers that a 304 must not update: hop-by-hop headers and those describing the stored payload.
_NON_UPDATABLE_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)
# Revisits sort first on timestamp ties, so they match only strictly earlier responses.
_SORT_KEYS = ("canonical_url", "date", "is_response", "record_id", "location")


def canonical_url(url: Column) -> Column:
    """Normalise a URL by lowercasing its scheme and host and sorting its query parameters; null if it has no host.

    Drops credentials, the scheme's default port, tracking parameters and the fragment. An empty path becomes "/".
    """
    pattern = (
        r"^\s*([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#\s]+)([^?#]*)\??([^#]*)"
    )
    scheme, host, path, query = (
        F.regexp_extract(F.trim(url), pattern, group) for group in (1, 2, 3, 4)
    )
    origin = F.regexp_replace(
        F.lower(F.concat(scheme, host)), "^(?:(http://.*):80|(https://.*):443)$", "$1$2"
    )
    parameters = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER),
    )
    query = F.regexp_replace(F.array_join(F.sort_array(parameters), "&"), "^(?=.)", "?")
    return F.when(
        url.rlike(pattern), F.concat(origin, F.regexp_replace(path, "^$", "/"), query)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row for each revisit record with the server-not-modified profile or status 304.

    ``records`` are those of :func:`leadgrid.llm.warc.list_records`. A full response has status 200 and is not
    truncated. Returned are the revisit's ``record_id``, ``url``, ``canonical_url`` and ``date``, and:

    - ``outcome``: ``resolved``, ``validator_mismatch`` or ``no_earlier_response``.
    - ``validator``: what decided, the first that both records have of ``etag``, ``last-modified`` and
      ``payload-digest``. A weak tag in the revisit matches both forms, a strong one only itself. If they have none
      in common it is null, and the server's word is taken.
    - ``original_record_id``, ``original_date``: the latest full response strictly before the revisit. Of several at
      one time, that with the highest record id counts. An older one never stands in for one that does not match.
    - ``status``, ``headers``, ``location``: if resolved, the original's status, its headers updated by those that the
      revisit may change, and its place, for :func:`leadgrid.llm.warc.with_payloads`.

    A record without a date or a usable address matches nothing. Repeated revisits are each returned. Null headers
    count as none. Other columns are ignored.
    """
    original = F.col("original")
    headers = F.col("headers")
    validator_checks = {
        "etag": _etag_matches(
            _first_header_value(headers, "etag"),
            _first_header_value(original["headers"], "etag"),
        ),
        "last-modified": _first_header_value(headers, "last-modified")
        == _first_header_value(original["headers"], "last-modified"),
        "payload-digest": F.col("payload_digest") == original["payload_digest"],
    }
    outcome = (
        F.when(original.isNull(), "no_earlier_response")
        .when(F.coalesce(*validator_checks.values(), F.lit(True)), "resolved")
        .otherwise("validator_mismatch")
    )
    is_resolved = F.col("outcome") == "resolved"
    return (
        _with_latest_response(_build_event_blocks(records))
        .withColumn("outcome", outcome)
        .select(
            "record_id",
            "url",
            "canonical_url",
            "date",
            "outcome",
            F.coalesce(
                *(
                    F.when(is_match.isNotNull(), name)
                    for name, is_match in validator_checks.items()
                )
            ).alias("validator"),
            original["record_id"].alias("original_record_id"),
            original["date"].alias("original_date"),
            F.when(is_resolved, 200).alias("status"),
            F.when(is_resolved, _merge_headers(original["headers"], headers)).alias(
                "headers"
            ),
            F.when(is_resolved, original["location"]).alias("location"),
        )
    )


def _build_event_blocks(records: DataFrame) -> DataFrame:
    """Range-partition full responses and revisits by ``_SORT_KEYS``, adding the partition id as ``block``.

    Blocks are similar in size. A boundary can fall anywhere, even between events with the same URL and timestamp.
    """
    warc_type = F.col("warc_type")
    status = F.col("status")
    is_response = (
        (warc_type == "response") & (status == 200) & F.col("truncated").isNull()
    )
    is_revisit = (warc_type == "revisit") & (
        F.col("profile").endswith("/server-not-modified") | (status == 304)
    )
    non_null_headers = F.filter(
        "headers",
        lambda header: header["name"].isNotNull() & header["value"].isNotNull(),
    )
    headers = F.transform(
        non_null_headers,
        lambda header: header.withField("name", F.lower(header["name"])),
    )
    with workspace(records.sparkSession) as checkpoint:
        events_df = checkpoint(
            records.filter(is_response | is_revisit).select(
                "record_id",
                "url",
                canonical_url(F.col("url")).alias("canonical_url"),
                "date",
                (warc_type == "response").alias("is_response"),
                "payload_digest",
                F.coalesce(headers, F.array()).alias("headers"),
                "location",
            )
        )
        eligible_df = events_df.filter(
            "NOT is_response OR (canonical_url IS NOT NULL AND date IS NOT NULL)"
        )
        return materialize(
            eligible_df.repartitionByRange(*_SORT_KEYS).withColumn(
                "block", F.spark_partition_id()
            )
        )


def _with_latest_response(events_df: DataFrame) -> DataFrame:
    """As-of join each revisit to the latest earlier response for its URL, added as ``original``.

    A window function handles matches within a block. Only a block's first URL can have responses in earlier blocks,
    and the latest of those is the last response in its own block, so carrying forward one row per block is enough.
    """
    response = F.when(
        F.col("is_response"),
        F.struct("record_id", "date", "payload_digest", "headers", "location"),
    )
    sortable_response = F.when(
        F.col("is_response"), F.struct(*_SORT_KEYS, response.alias("response"))
    )
    boundaries_df = events_df.groupBy("block").agg(
        F.min("canonical_url").alias("canonical_url"),
        F.max(sortable_response).alias("last"),
    )
    carry_forward_df = (
        boundaries_df.join(
            boundaries_df.selectExpr(
                "block AS source", "last.canonical_url", "last.response"
            ),
            "canonical_url",
        )
        .filter("source < block")
        .groupBy("block", "canonical_url")
        .agg(F.max_by("response", "source").alias("response"))
        .withColumns({"date": F.col("response.date"), "is_response": F.lit(True)})
    )
    history_window = (
        Window.partitionBy("block", "canonical_url")
        .orderBy(*_SORT_KEYS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        events_df.withColumn("response", response)
        .withColumn("headers", F.when(~F.col("is_response"), F.col("headers")))
        .unionByName(carry_forward_df, allowMissingColumns=True)
        .withColumn(
            "original", F.last("response", ignorenulls=True).over(history_window)
        )
        .filter("NOT is_response")
    )


def _header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: header["name"] == name)["value"]


def _first_header_value(headers: Column, name: str) -> Column:
    return F.get(_header_values(headers, name), 0)


def _etag_matches(new_etag: Column, stored_etag: Column) -> Column:
    return (new_etag == stored_etag) | (new_etag == F.concat(F.lit("W/"), stored_etag))


def _merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Upsert the updatable new headers into the stored headers, replacing all stored fields with the same name."""
    hop_by_hop_names = F.split(
        F.lower(F.array_join(_header_values(new_headers, "connection"), ",")),
        r"\s*,\s*",
    )

    def is_updated(header: Column) -> Column:
        is_protected = header["name"].isin(*_NON_UPDATABLE_HEADERS) | F.array_contains(
            hop_by_hop_names, header["name"]
        )
        return F.array_contains(new_headers["name"], header["name"]) & ~is_protected

    return F.concat(
        F.filter(stored_headers, lambda header: ~is_updated(header)),
        F.filter(new_headers, is_updated),
    )
