"""Parse landed archive files into documents and report on the archive's contents.

All functions take the archive as rows of ``file_key``, ``landed_at`` and ``body``, whether these come
from a table or a directory. With ``dated``, the dated copies written by refresh runs also count as place files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadgrid.functions.file_keys import is_place_file, parse_search_key
from leadgrid.functions.json_values import (
    ANY_OBJECT_SCHEMA,
    json_type,
    json_object_entries,
)
from leadgrid.operators.documents import (
    PLACE_SCHEMA,
    with_document_fields,
    with_parsed_json,
)
from leadgrid.operators.leads import recency_sort_keys
from leadgrid.operators.skew import first_per_key
from leadgrid.sources.scratch import materialize

# Sort keys for the documents of a place: the latest document has the highest values.
LANDING_ORDER = ("landed_at", "file_key", "doc_index")
UNREADABLE_FILE_REASON = "unreadable_file"
_LINEAGE_COLUMNS = ("file_key", "doc_index", "landed_at", "cell_id", "business_type")
_DOCUMENT_FIELDS = tuple(
    column for column in PLACE_SCHEMA if column not in _LINEAGE_COLUMNS
)
SCANNED_COLUMNS = (*_LINEAGE_COLUMNS, *_DOCUMENT_FIELDS)
RECONCILED_FIELDS = (
    "address",
    "business_status",
    "name",
    "phone",
    "rating",
    "review_count",
)


def place_files(files_df: DataFrame, dated: bool = False) -> DataFrame:
    """Keep the search response files, adding the ``cell_id`` and ``business_type`` parsed from their keys."""
    key = F.col("file_key")
    return files_df.filter(is_place_file(key, dated)).withColumns(parse_search_key(key))


def with_document_count(files_df: DataFrame) -> DataFrame:
    """Add the number of ``documents`` in each file, without extracting them; null if the file is unreadable."""
    parsed_df = with_parsed_json(
        files_df, "documents", F.col("body"), f"array<{ANY_OBJECT_SCHEMA}>"
    )
    return parsed_df.withColumn("documents", F.array_size(F.array_compact("documents")))


def parse_archive_entries(
    files_df: DataFrame, *fields: str, dated: bool = False
) -> DataFrame:
    """Explode each place file into one row per array element, with its ``place_id`` and any extra ``fields``.

    ``document`` is null unless the element is an object. A file with no elements still yields one row, and ``readable``
    flags whether it was an array, so a single scan of the bodies supports both loading and error reporting.
    """
    entries_df = (
        with_parsed_json(
            place_files(files_df, dated), "elements", F.col("body"), "array<variant>"
        )
        .withColumn("readable", F.isnotnull("elements"))
        .select("*", F.posexplode_outer("elements").alias("doc_index", "document"))
        .drop("body", "elements")
    )
    return with_document_fields(entries_df, "place_id", *fields)


def filter_documents(entries_df: DataFrame) -> DataFrame:
    """Keep the entries that are place documents."""
    return entries_df.filter(F.col("document").isNotNull()).drop("readable")


def parse_load_entries(files_df: DataFrame, dated: bool = False) -> DataFrame:
    """Return each document as ``raw_data`` with its lineage, plus one row per unreadable file.

    ``reason`` gives the rejection reason if an entry cannot be stored under a place id, and is null otherwise.
    """
    reason = F.when(~F.col("readable"), UNREADABLE_FILE_REASON).when(
        F.isnull("place_id"), "missing_place_id"
    )
    entries_df = parse_archive_entries(files_df, dated=dated).filter(
        "document IS NOT NULL OR NOT readable"
    )
    return entries_df.select(
        "place_id",
        *LANDING_ORDER,
        F.col("document").alias("raw_data"),
        reason.alias("reason"),
    )


def reject_key() -> Column:
    """Build a unique key per rejected entry, so one grouping with ``place_id`` covers both store and quarantine."""
    return F.when(
        F.isnotnull("reason"), F.concat_ws("#", "file_key", "doc_index")
    ).alias("reject")


def filter_rejected_entries(entries_df: DataFrame) -> DataFrame:
    """Keep the rows from :func:`parse_load_entries` that should be quarantined."""
    return entries_df.dropna(subset="reason").select(
        "file_key", "doc_index", "reason", F.col("raw_data").cast("string")
    )


def parse_typed_entries(files_df: DataFrame, dated: bool = False) -> DataFrame:
    """Return the rows from :func:`parse_archive_entries` with the ``SCANNED_COLUMNS`` and an ``is_document`` flag."""
    entries_df = parse_archive_entries(files_df, *_DOCUMENT_FIELDS, dated=dated)
    return entries_df.select(
        *SCANNED_COLUMNS, "readable", F.isnotnull("document").alias("is_document")
    )


def get_latest_entries(files_df: DataFrame, dated: bool = False) -> DataFrame:
    """Return the latest valid entry per place and all rejected entries from :func:`parse_load_entries`."""
    return _deduplicate_by_place(parse_load_entries(files_df, dated))


def get_batch_entries(files_df: DataFrame, dated: bool = False) -> DataFrame:
    """Return the latest document per place and each unreadable file with its ``reason``.

    Documents without an id are treated as a single place, so that the staging checks can detect the missing id.
    """
    entries_df = parse_load_entries(files_df, dated).withColumn(
        "reason",
        F.when(F.col("reason") == UNREADABLE_FILE_REASON, UNREADABLE_FILE_REASON),
    )
    return _deduplicate_by_place(entries_df)


def _deduplicate_by_place(entries_df: DataFrame) -> DataFrame:
    latest_first = [F.desc(column) for column in LANDING_ORDER]
    return first_per_key(
        entries_df.select("*", reject_key()), ["place_id", "reject"], latest_first
    ).drop("reject")


def get_listed_keys(tasks_df: DataFrame) -> DataFrame:
    """Return the distinct file keys listed by fetch tasks, with their occurrence count and first run date."""
    return (
        tasks_df.select("run_date", F.explode("file_keys").alias("file_key"))
        .filter(F.col("file_key").isNotNull())
        .groupBy("file_key")
        .agg(
            F.count("*").alias("times_listed"),
            F.min("run_date").alias("first_run_date"),
        )
    )


def build_key_inventory(files_df: DataFrame, cells: DataFrame) -> DataFrame:
    """List each object and its size as ``planned``, ``unplanned`` (cell not in the plan) or ``stray`` (other key)."""
    key = F.col("file_key")
    parsed_df = files_df.withColumns(
        {
            name: F.when(is_place_file(key), part)
            for name, part in parse_search_key(key).items()
        }
    )
    planned_df = cells.select(F.col("cell_id").alias("planned_cell"))
    # Objects without a cell id join on their file key to avoid partition skew from null join keys.
    joined_df = parsed_df.join(
        planned_df, F.coalesce("cell_id", key) == F.col("planned_cell"), "left"
    )
    kind = (
        F.when(F.isnull("cell_id"), "stray")
        .when(F.isnull("planned_cell"), "unplanned")
        .otherwise("planned")
    )
    return joined_df.select(
        key, kind.alias("kind"), "cell_id", "business_type", "size_bytes", "landed_at"
    )


def build_load_file_report(tasks_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Report the load status and document counts for each listed file key."""
    listed_keys_df = get_listed_keys(tasks_df)
    file_stats_df = (
        parse_archive_entries(files_df.join(listed_keys_df, "file_key", "left_semi"))
        .groupBy("file_key")
        .agg(
            F.max("readable").alias("readable"),
            F.count("document").alias("documents"),
            (F.count("document") - F.count("place_id")).alias("documents_without_id"),
        )
    )
    status = (
        F.when(F.isnull("found"), "not_found")
        .when(F.isnull("readable"), "stray")
        .when(~F.col("readable"), "unreadable")
        .when(F.col("documents") == 0, "empty")
        .otherwise("loaded")
    )
    return (
        listed_keys_df.join(
            files_df.select("file_key", F.lit(True).alias("found")), "file_key", "left"
        )
        .join(file_stats_df, "file_key", "left")
        .select(
            *listed_keys_df.columns,
            status.alias("status"),
            "documents",
            "documents_without_id",
        )
        .fillna(0, ["documents", "documents_without_id"])
    )


def reconcile(files_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Compare each place's latest archived document with its current row in the raw store."""
    fields = F.struct(*RECONCILED_FIELDS)
    archived_df = (
        parse_archive_entries(files_df, *RECONCILED_FIELDS)
        .dropna(subset="place_id")
        .groupBy("place_id")
        .agg(
            F.max_by(
                fields.withField("file_key", F.col("file_key")),
                F.struct(*LANDING_ORDER),
            ).alias("archived")
        )
    )
    stored_df = (
        staged_df.dropna(subset="place_id")
        .groupBy("place_id")
        .agg(
            F.max_by(fields, F.struct(*recency_sort_keys())).alias("stored"),
            F.count("*").alias("store_rows"),
        )
    )
    differing_fields = F.concat_ws(
        ",",
        *(
            F.when(~F.col("archived")[name].eqNullSafe(F.col("stored")[name]), name)
            for name in RECONCILED_FIELDS
        ),
    )
    status = (
        F.when(F.isnull("stored"), "only_archive")
        .when(F.isnull("archived"), "only_store")
        .when(differing_fields == "", "same")
        .otherwise("different")
    )
    return archived_df.join(stored_df, "place_id", "full").select(
        "place_id",
        status.alias("status"),
        F.when(status == "different", differing_fields).alias("differing_fields"),
        "archived.file_key",
        F.coalesce("store_rows", F.lit(0)).alias("store_rows"),
    )


def detect_schema_drift(files_df: DataFrame) -> DataFrame:
    """Profile field paths (two levels deep) by JSON type, with their share of documents and landing time range.

    Documents are first counted by schema, so only one sample per schema has to be flattened.
    """
    schemas_df = (
        filter_documents(parse_archive_entries(files_df))
        .groupBy(F.sha2(F.schema_of_variant("document"), 256))
        .agg(
            F.any_value("document").alias("example"),
            F.count("*").alias("documents"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    # Append a null sentinel field to every schema; its count is the total number of documents.
    field_counts_df = materialize(
        schemas_df.select(
            "*",
            F.inline_outer(
                F.array_append(_typed_fields(F.col("example")), F.lit(None))
            ),
        )
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("documents").alias("documents"),
            F.min("first_landed_at").alias("first_landed_at"),
            F.max("last_landed_at").alias("last_landed_at"),
        )
    )
    share = (
        F.col("documents")
        / field_counts_df.filter(F.isnull("field_path")).select("documents").scalar()
    )
    return field_counts_df.dropna(subset="field_path").select(
        "field_path",
        "json_type",
        "documents",
        share.alias("share"),
        "first_landed_at",
        "last_landed_at",
    )


def _typed_fields(document: Column) -> Column:
    """Return the distinct ``(field_path, json_type)`` pairs of a document's top-level fields and their children."""

    def describe_field(value: Column, *keys: Column) -> Column:
        return F.struct(
            F.concat_ws(".", *keys).alias("field_path"),
            json_type(value).alias("json_type"),
        )

    def flatten_field(field: Column) -> Column:
        children = F.transform(
            json_object_entries(field.value),
            lambda child: describe_field(child.value, field.key, child.key),
        )
        return F.array_append(
            F.coalesce(children, F.array()), describe_field(field.value, field.key)
        )

    return F.array_distinct(
        F.flatten(F.transform(json_object_entries(document), flatten_field))
    )
