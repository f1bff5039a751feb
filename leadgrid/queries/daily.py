"""Entry points for the daily pipeline and its load steps."""

import uuid
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadgrid.operators.leads import leads_from_raw
from leadgrid.operators.merge import build_store_report
from leadgrid.operators.planning import MAX_AGE, unprocessed_cells
from leadgrid.operators.responses import build_landing_report, with_parsed_responses
from leadgrid.plans.catch_up import catch_up, build_status_report
from leadgrid.plans.daily_load import DailyInputs, DailyLoad, make_replay_fetcher
from leadgrid.plans.daily_run import run_day, run_day_with_quarantine
from leadgrid.plans.locations import Locations
from leadgrid.plans.marts import build_layers, describe_layers
from leadgrid.plans.raw_store import RawStore, load_listed_files
from leadgrid.queries.defaults import (
    RUN_AT,
    read_archived_files,
    resolve_output_locations,
)
from leadgrid.sources.call_list_csv import empty_call_list, read_call_list
from leadgrid.sources.catalog import Catalog
from leadgrid.sources.inputs import read_for_parsing, read_input, read_optional_input
from leadgrid.sources.places_service import Transport, fetch_places, replay_calls


def read_recorded_inputs(spark: SparkSession, data_dir: str) -> DailyInputs:
    """Read the daily inputs, with a fetcher that replays the calls recorded in ``api_responses``."""
    return DailyInputs(
        search_cells=read_input(spark, data_dir, "search_cells"),
        fetch=make_replay_fetcher(read_for_parsing(spark, data_dir, "api_responses")),
        landed_files=read_optional_input(spark, data_dir, "landed_files"),
        raw_places=read_for_parsing(spark, data_dir, "raw_places"),
    )


def daily_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Run the daily pipeline, stopping at the first failed quality gate, and report on all nine stages."""
    return run_day(
        read_recorded_inputs(spark, data_dir),
        resolve_output_locations(spark, output_dir),
        run_at,
    ).stages(spark)


def daily_run_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Run the daily pipeline, quarantining invalid leads, and return the exported call list (empty if the gate fails)."""
    locations = resolve_output_locations(spark, output_dir)
    report = run_day_with_quarantine(
        read_recorded_inputs(spark, data_dir), locations, run_at
    )
    return (
        read_call_list(spark, locations.exports, run_at.date())
        if report.passed
        else empty_call_list(spark)
    )


def refresh_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = RUN_AT,
    max_age: timedelta = MAX_AGE,
) -> DataFrame:
    """Run the daily pipeline, also refetching stale files, and return the leads with their previous phone and tier.

    ``file_key`` identifies a lead's source file if that file landed in this run, and is null otherwise.
    """
    inputs = read_recorded_inputs(spark, data_dir)
    outputs = run_day_with_quarantine(
        inputs, resolve_output_locations(spark, output_dir), run_at, max_age=max_age
    ).outputs
    source_files = outputs["load"].select("place_id", "file_key").dropna().distinct()
    previous_leads = leads_from_raw(
        inputs.raw_places, "place_id", "phone_clean", "priority_tier"
    )
    return (
        outputs["marts"]
        .select(
            "place_id",
            "name",
            "phone_clean",
            "business_status",
            "has_phone",
            "priority_tier",
            "ingested_at",
        )
        .join(
            source_files.join(outputs["land"], "file_key", "left_semi"),
            "place_id",
            "left",
        )
        .join(
            previous_leads.toDF("place_id", "old_phone", "old_tier"), "place_id", "left"
        )
    )


def warehouse_catch_up(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = RUN_AT,
    prefix: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Run the backlog and daily loads twice to simulate a restart, and return archive, layer and export counts."""
    inputs = read_recorded_inputs(spark, data_dir)
    locations = resolve_output_locations(spark, output_dir)
    locations = replace(locations, archive=archive_dir or locations.archive)
    catalog = _build_catalog(spark, locations, prefix)
    for _ in range(2):
        report = catch_up(
            inputs,
            read_input(spark, data_dir, "fetch_tasks"),
            locations,
            catalog,
            run_at,
        )
    call_list = (
        read_call_list(spark, locations.exports, run_at.date())
        if report.passed
        else empty_call_list(spark)
    )
    return build_status_report(
        inputs.search_cells,
        read_archived_files(spark, data_dir, locations.archive),
        catalog,
        call_list,
    )


def fetch_places_live(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Search each unprocessed cell for every business type, with up to two retries, and return the API call log.

    Requests are sent through ``transport``. If it is omitted, the recorded ``api_responses`` are replayed.
    """
    cells = unprocessed_cells(
        read_input(spark, data_dir, "search_cells"),
        read_archived_files(spark, data_dir, archive_dir),
    )
    if transport is None:
        calls = replay_calls(cells, read_input(spark, data_dir, "api_responses"))
    else:
        calls = fetch_places(cells, transport)
    response_json = F.when(F.col("usable"), F.to_json("answer")).alias("answer")
    return with_parsed_responses(calls).select(
        "cell_id", "business_type", "attempt", "status_code", "usable", response_json
    )


def daily_load_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Simulate load failures after landing and after merging, then rerun the load and return the raw store report."""
    locations = resolve_output_locations(spark, output_dir)

    def create_load() -> DailyLoad:
        return DailyLoad(read_recorded_inputs(spark, data_dir), locations, run_at)

    create_load().land()
    second_attempt = create_load()
    second_attempt.land()
    second_attempt.merge()
    return build_store_report(create_load().run())


def land_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Land the API responses as tagged JSON files and return the documents read back from them."""
    load = DailyLoad(
        read_recorded_inputs(spark, data_dir),
        resolve_output_locations(spark, output_dir),
        run_at,
    )
    load.land()
    return build_landing_report(load.archive.read(load.new_files()))


def merge_listed_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = RUN_AT,
    prefix: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Upsert the files listed in ``fetch_tasks`` into the raw store, publish it, and return the store report."""
    tasks = read_input(spark, data_dir, "fetch_tasks")
    locations = resolve_output_locations(spark, output_dir)
    store = RawStore(spark, locations, read_for_parsing(spark, data_dir, "raw_places"))
    if load_listed_files(
        store,
        tasks,
        read_archived_files(spark, data_dir, archive_dir, to_parse=True),
        run_at,
    ):
        store.publish(_build_catalog(spark, locations, prefix))
    return build_store_report(store.read())


def build_warehouse_layers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Build the raw table, the staging view and the marts in the catalog, and list them with their sizes."""
    locations = resolve_output_locations(spark, output_dir)
    catalog = _build_catalog(spark, locations, prefix)
    build_layers(
        RawStore(spark, locations, read_for_parsing(spark, data_dir, "raw_places")),
        locations,
        catalog,
    )
    return describe_layers(catalog)


def _build_catalog(
    spark: SparkSession, locations: Locations, prefix: str | None
) -> Catalog:
    """Build a catalog, defaulting to a unique prefix so that trial runs never overwrite shared tables."""
    return Catalog(
        spark,
        locations.warehouse,
        f"trial_{uuid.uuid4().hex[:8]}_" if prefix is None else prefix,
    )
