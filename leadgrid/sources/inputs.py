"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from leadgrid.session import repartition_by_hash, get_task_slots
from leadgrid.sources import filesystem
from leadgrid.sources.literals import create_dataframe

# A task reads whole row groups. Below this size per task slot, reads are skewed: a few tasks get most of the file.
_EVEN_SHARE_BYTES = 24 * 2**20

SCHEMAS = {
    "sightings": """
        sighting_id bigint, place_id string, name string, address string, phone string, website string,
        google_maps_url string, rating double, review_count int, business_status string, latitude double,
        longitude double, business_type string, search_lat double, search_lng double, cell_id string,
        fetched_at timestamp_ntz, ingested_at timestamp_ntz""",
    "raw_places": "load_seq bigint, raw_data string, ingested_at timestamp_ntz",
    "landed_files": "file_key string, landed_at timestamp_ntz, body string",
    "api_responses": """
        request_id bigint, cell_id string, business_type string, search_lat double, search_lng double,
        attempt int, requested_at timestamp_ntz, status_code int, body string""",
    "fetch_tasks": "task_id bigint, run_date date, cell_id string, file_keys array<string>",
    "search_cells": "cell_id string, lat double, lng double",
    "hubs": "hub_id bigint, hub_name string, lat double, lng double, rings int",
    "territories": "territory_id bigint, territory_name string, boundary array<array<double>>",
    "check_rules": """
        rule_id bigint, dataset string, metric string, column_name string, comparator string, threshold double,
        valid_values array<string>, invalid_values array<string>, valid_regex string, valid_min_length int,
        valid_min double, valid_max double""",
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table: a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of one input table, however its folder is partitioned."""
    columns = [field.split()[0] for field in SCHEMAS[name].split(",")]
    return (
        spark.read.schema(SCHEMAS[name])
        .parquet(input_path(data_dir, name))
        .selectExpr(*columns)
    )


def read_optional_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it does not exist yet, as in a new installation."""
    if filesystem.exists(spark, input_path(data_dir, name)):
        return read_input(spark, data_dir, name)
    return create_dataframe(spark, [], SCHEMAS[name])


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table whose JSON text is about to be parsed.

    Parsing costs ten times as much as shuffling the text, so a file with too few row groups to keep the cluster
    busy is first repartitioned by its key, the first column.
    """
    df = read_input(spark, data_dir, name)
    slots = get_task_slots(spark)
    if filesystem.is_file_smaller_than(
        spark, input_path(data_dir, name), slots * _EVEN_SHARE_BYTES
    ):
        return repartition_by_hash(df, df.columns[0], tasks=slots)
    return df


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables."""
    return [read_input(spark, data_dir, name) for name in names]
