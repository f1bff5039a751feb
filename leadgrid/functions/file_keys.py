"""Archive file keys. Each search response is stored as ``raw/<cell>/<business type>.json``.

Files are never overwritten, so a repeated search is stored as a dated copy under ``refresh/<date>`` instead of
``raw``. Functions only include these copies when ``dated`` is set.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadgrid.settings import BUSINESS_TYPES

_SEARCH_SUFFIX_PATTERN = rf"/([^/]+)/({'|'.join(BUSINESS_TYPES)})\.json\z"
_PLACE_FILE_PATTERN = rf"\Araw{_SEARCH_SUFFIX_PATTERN}"
_RAW_OR_REFRESH_PATTERN = (
    r"\A(?:raw|refresh/[0-9]{4}-[0-9]{2}-[0-9]{2})" + _SEARCH_SUFFIX_PATTERN
)


def file_key(cell_id: Column, business_type: Column) -> Column:
    """Build the archive key of the search response for a cell and business type."""
    return F.concat(F.lit("raw/"), cell_id, F.lit("/"), business_type, F.lit(".json"))


def build_refresh_key(run_date: date, cell_id: Column, business_type: Column) -> Column:
    """Build the archive key of a search response refreshed on ``run_date``."""
    return F.concat(
        F.lit(f"refresh/{run_date}/"),
        cell_id,
        F.lit("/"),
        business_type,
        F.lit(".json"),
    )


def is_place_file(key: Column, dated: bool = False) -> Column:
    """Check whether the key exactly matches the search key pattern, excluding temporary files and other folders."""
    return key.rlike(_RAW_OR_REFRESH_PATTERN if dated else _PLACE_FILE_PATTERN)


def parse_search_key(key: Column) -> dict[str, Column]:
    """Extract ``cell_id`` and ``business_type`` from a raw or refresh file key."""
    return {
        "cell_id": F.regexp_extract(key, _SEARCH_SUFFIX_PATTERN, 1),
        "business_type": F.regexp_extract(key, _SEARCH_SUFFIX_PATTERN, 2),
    }
