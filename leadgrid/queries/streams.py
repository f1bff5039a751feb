"""Replay historical data through the streaming jobs in out-of-order batches, restarting before each batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadgrid.queries.defaults import resolve_output_folder
from leadgrid.sources.inputs import read_input
from leadgrid.streaming.archive import CellCompletion, FileIngest
from leadgrid.streaming.job import StreamJob
from leadgrid.streaming.leads import (
    AreaSummary,
    LeadsUpsert,
    NewLeadAlerts,
    StatusChanges,
)
from leadgrid.streaming.monitors import FreshnessGaps, HourlyQuality
from leadgrid.streaming.replay import replay


def _replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: type[StreamJob],
    output_dir: str | None,
    **static: DataFrame
) -> DataFrame:
    history = read_input(spark, data_dir, table).select(*job.reads)
    return replay(
        history, partial(job, **static), resolve_output_folder(spark, output_dir)
    )


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge files as they land and return the resulting raw store."""
    return _replay(spark, data_dir, "landed_files", FileIngest, output_dir)


def stream_cell_completion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the planned cells for which a completion event was emitted."""
    cells = read_input(spark, data_dir, "search_cells")
    return _replay(
        spark, data_dir, "landed_files", CellCompletion, output_dir, cells=cells
    )


def stream_leads_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert and delete leads as sightings arrive, and return the resulting leads table."""
    return _replay(spark, data_dir, "sightings", LeadsUpsert, output_dir)


def stream_area_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the area summary as leads arrive, relocate or close, and return the result."""
    return _replay(spark, data_dir, "sightings", AreaSummary, output_dir)


def stream_new_lead_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one alert for each place that ever qualified as a callable high-priority lead."""
    return _replay(spark, data_dir, "sightings", NewLeadAlerts, output_dir)


def stream_status_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the change feed of businesses that closed or reopened."""
    return _replay(spark, data_dir, "sightings", StatusChanges, output_dir)


def stream_hourly_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute hourly data quality metrics for incoming rows."""
    return _replay(spark, data_dir, "sightings", HourlyQuality, output_dir)


def stream_freshness_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect gaps of more than a day in which no data was fetched."""
    return _replay(spark, data_dir, "sightings", FreshnessGaps, output_dir)
