"""Test data builders. All names, addresses and phone numbers are synthetic."""

import json
import math
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadgrid.operators.leads import build_leads
from leadgrid.operators.staging import stage_places
from leadgrid.sources.inputs import SCHEMAS, input_path

RUN_AT = datetime(2025, 4, 1, 6)
NEW_YEAR = datetime(2025, 1, 1)
ADDRESS = "1-2, Mill Rd, Old Bazaar, Testpur, Nowhere Pradesh 500001, India"
PHONE = "+91 00000 12345"


def make_arrow_table(name, rows):
    """Build an Arrow table from dicts using the named input's schema. Missing fields are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(folder, **tables):
    """Write the input tables to a folder. Omitted tables are written empty; tables passed as ``None`` are skipped."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        if (rows := tables.get(name, [])) is not None:
            pq.write_table(make_arrow_table(name, rows), input_path(folder, name))
    return str(folder)


def collect_sorted(df, *columns):
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def to_degrees(x, y):
    """Convert a point in metres to latitude and longitude."""
    return y / 111_000 + 16, x / 107_000 + 82


def to_metres(lat, lng):
    return (lng - 82) * 107_000, (lat - 16) * 111_000


def location(x, y):
    return dict(zip(("latitude", "longitude"), to_degrees(x, y), strict=True))


def make_cell(q, r):
    lat, lng = to_degrees(461 * math.sqrt(3) * (q + r / 2), 691.5 * r)
    return {"cell_id": f"{q}_{r}", "lat": lat, "lng": lng}


def document(place_id, name="Corner Cafe", **fields):
    """Build a place document that passes every check by default."""
    return {
        "id": place_id,
        "displayName": {"text": name},
        "formattedAddress": ADDRESS,
        "internationalPhoneNumber": PHONE,
        "rating": 4.5,
        "userRatingCount": 400,
        "businessStatus": "OPERATIONAL",
        "location": location(0, 0),
    } | fields


def _as_text(content):
    return (
        content if content is None or isinstance(content, str) else json.dumps(content)
    )


def make_raw_rows(*documents, ingested_at=RUN_AT - timedelta(hours=1)):
    """Build raw store rows from documents or JSON strings, with ``load_seq`` starting at 1."""
    return [
        {
            "load_seq": load_seq,
            "raw_data": _as_text(content),
            "ingested_at": ingested_at,
        }
        for load_seq, content in enumerate(documents, start=1)
    ]


def stage_documents(spark, *documents):
    return stage_places(make_df(spark, "raw_places", make_raw_rows(*documents)))


def leads(spark, *documents):
    return build_leads(stage_documents(spark, *documents))


def make_landed_file(cell_id, business_type, body, landed_at=NEW_YEAR):
    return {
        "file_key": f"raw/{cell_id}/{business_type}.json",
        "landed_at": landed_at,
        "body": _as_text(body),
    }


def make_response(request_id, cell_id, business_type, body, **columns):
    return {
        "request_id": request_id,
        "cell_id": cell_id,
        "business_type": business_type,
        "search_lat": 16.0,
        "search_lng": 82.0,
        "attempt": 1,
        "requested_at": RUN_AT - timedelta(hours=1),
        "status_code": 200,
        "body": _as_text(body),
    } | columns


def make_sighting(sighting_id, place_id, day=0, **columns):
    """Build a sighting of a high-priority lead with a phone number, fetched ``day`` days after ``NEW_YEAR``."""
    return {
        "sighting_id": sighting_id,
        "place_id": place_id,
        "name": "Corner Cafe",
        "address": ADDRESS,
        "phone": PHONE,
        "rating": 4.5,
        "review_count": 400,
        "business_status": "OPERATIONAL",
        **location(0, 0),
        "business_type": "restaurant",
        "search_lat": 16.0,
        "search_lng": 82.0,
        "cell_id": "0_0",
        "fetched_at": NEW_YEAR + timedelta(days=day),
        "ingested_at": NEW_YEAR + timedelta(days=int(day), hours=23),
    } | columns
