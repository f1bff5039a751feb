"""Default parameters, output locations and input readers for the built-in jobs."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from leadgrid.operators.leads import leads_from_raw
from leadgrid.operators.staging import stage_places
from leadgrid.plans.locations import Locations
from leadgrid.sources.archive_folder import ArchiveFolder, with_size
from leadgrid.sources.inputs import read_for_parsing, read_input, read_optional_input
from leadgrid.sources.scratch import new_scratch_folder

RUN_AT = datetime(2025, 4, 1, 6)
EARLIER_RUN_AT = datetime(2025, 3, 1, 6)
LAST_LIST_DATE = date(2025, 2, 28)
MONTH_ENDS = (date(2025, 1, 31), date(2025, 2, 28), date(2025, 3, 31))


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new scratch folder."""
    return output_dir or new_scratch_folder(spark, "output")


def resolve_output_locations(spark: SparkSession, output_dir: str | None) -> Locations:
    """Return the standard output locations under :func:`resolve_output_folder`."""
    return Locations.under(resolve_output_folder(spark, output_dir))


def read_archived_files(
    spark: SparkSession, data_dir: str, archive_dir: str | None, to_parse: bool = False
) -> DataFrame:
    """Read the ``landed_files`` table, plus any files that have since landed in ``archive_dir``.

    The table is optional when ``archive_dir`` is set.
    """
    if archive_dir:
        return ArchiveFolder(spark, archive_dir).scan(
            read_optional_input(spark, data_dir, "landed_files")
        )
    return with_size(
        (read_for_parsing if to_parse else read_input)(spark, data_dir, "landed_files")
    )


def read_staged_places(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read and stage the ``raw_places`` input, selecting ``columns`` (all by default)."""
    return stage_places(read_for_parsing(spark, data_dir, "raw_places"), *columns)


def read_current_leads(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Build leads from the ``raw_places`` input, selecting ``columns`` (all by default)."""
    return leads_from_raw(read_for_parsing(spark, data_dir, "raw_places"), *columns)


def read_leads_with_coordinates(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Return each lead's place ID, coordinates and any additional ``columns``."""
    return read_current_leads(
        spark, data_dir, "place_id", "latitude", "longitude", *columns
    )
