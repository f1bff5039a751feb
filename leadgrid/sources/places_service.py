"""Nearby searches against the places service, made from executors."""

import hashlib
import json
import math
import time
import urllib.error
import urllib.request
from collections import defaultdict, deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from http import HTTPStatus
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadgrid.session import repartition_by_hash, get_task_slots
from leadgrid.settings import (
    BUSINESS_TYPES,
    MAX_RESULTS,
    REQUESTED_FIELDS,
    SEARCH_RADIUS_M,
)
from leadgrid.sources.inputs import SCHEMAS
from leadgrid.sources.scratch import materialize, new_scratch_folder
from leadgrid.tasks import register_pickle_by_value

# A transport sends one search request and returns the HTTP status and body; both are None if there was no response.
Reply = tuple[int | None, str | None]
Transport = Callable[[dict], Reply]


class ServiceUnavailable(Exception):
    """The service did not pass the availability probe before the timeout."""


@dataclass(frozen=True)
class HttpTransport:
    """Posts search requests to the service at ``base_url``."""

    base_url: str
    api_key: str = field(repr=False)
    timeout_seconds: float = 30

    def __call__(self, payload: dict) -> Reply:
        # The path and headers are defined by the service. The field mask also determines the cost of a call.
        headers = {
            "Content-Type": "application/json",
            "X-Goog-Api-Key": self.api_key,
            "X-Goog-FieldMask": ",".join(f"places.{name}" for name in REQUESTED_FIELDS),
        }
        request = urllib.request.Request(
            f"{self.base_url}/v1/places:searchNearby",
            json.dumps(payload).encode(),
            headers,
        )
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode(errors="replace")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode(errors="replace")
        except (OSError, HTTPException):
            return None, None


@dataclass(frozen=True)
class FetchPolicy:
    """Retry, timeout and concurrency settings for service calls.

    ``parallel_calls`` is the number of tasks, each making one call at a time; set it from the service's
    quota. By default there is one per task slot. A retried task repeats its calls, so each task is limited to about
    ``cells_per_task`` cells.
    """

    retries: int = 2
    retry_pause_seconds: float = 5
    probe_interval_seconds: float = 30
    probe_timeout_seconds: float = 300
    parallel_calls: int | None = None
    cells_per_task: int = 5_000


def build_nearby_search_request(
    lat: float, lng: float, business_type: str, max_results: int = MAX_RESULTS
) -> dict:
    """Build the request payload to search for places of one type around a point."""
    circle = {"center": {"latitude": lat, "longitude": lng}, "radius": SEARCH_RADIUS_M}
    return {
        "includedTypes": [business_type],
        "maxResultCount": max_results,
        "locationRestriction": {"circle": circle},
    }


def wait_until_available(
    transport: Transport, lat: float, lng: float, policy: FetchPolicy
) -> None:
    """Poll with a minimal search until it succeeds, so that an outage does not exhaust every cell's retries."""
    deadline = time.monotonic() + policy.probe_timeout_seconds
    while not _is_successful_response(
        *transport(
            build_nearby_search_request(lat, lng, BUSINESS_TYPES[0], max_results=1)
        )
    ):
        if time.monotonic() + policy.probe_interval_seconds > deadline:
            raise ServiceUnavailable(
                f"no usable answer within {policy.probe_timeout_seconds} seconds"
            )
        time.sleep(policy.probe_interval_seconds)


def fetch_places(
    cells: DataFrame, transport: Transport, policy: FetchPolicy = FetchPolicy()
) -> DataFrame:
    """Search every cell for every business type and return one ``api_responses`` row per call.

    Each failed search is retried individually with linear backoff; if all retries fail, its cell stays pending for
    the next run. Calls are billed, so responses are persisted chunk by chunk, and reading them triggers no new calls.
    """
    spark = cells.sparkSession
    schema = StructType.fromDDL(SCHEMAS["api_responses"])
    cells = materialize(cells.select("cell_id", "lat", "lng"))
    if probe_cell := cells.first():
        wait_until_available(transport, probe_cell.lat, probe_cell.lng, policy)
    register_pickle_by_value(_search_cells)
    search = partial(
        _search_cells, lambda _cell: transport, policy, to_arrow_schema(schema)
    )
    num_tasks = policy.parallel_calls or get_task_slots(spark)
    chunk_folders = [
        new_scratch_folder(spark, "answers")
        for _ in range(math.ceil(cells.count() / num_tasks / policy.cells_per_task))
    ]
    for index, folder in enumerate(chunk_folders):
        chunk = cells.where(
            F.pmod(F.hash("cell_id"), F.lit(len(chunk_folders))) == index
        )
        repartition_by_hash(chunk, "cell_id", tasks=num_tasks).mapInArrow(
            search, schema
        ).write.parquet(folder)
    return spark.read.schema(schema).parquet(*chunk_folders)


def replay_calls(
    cells: DataFrame, responses: DataFrame, retries: int = FetchPolicy.retries
) -> DataFrame:
    """Replay each search's recorded ``responses`` in order and return the calls :func:`fetch_places` would make.

    Once a search's recorded responses are exhausted, further calls get no response, as if they had timed out.
    """
    schema = StructType.fromDDL(SCHEMAS["api_responses"])
    search_keys = ["cell_id", "business_type"]
    attempt_number = F.row_number().over(
        Window.partitionBy(*search_keys).orderBy("requested_at", "request_id")
    )
    replies = (
        responses.dropDuplicates(["request_id"])
        .withColumn("turn", attempt_number)
        .where(F.col("turn") <= retries + 1)
        .groupBy("cell_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("turn", "business_type", "status_code", "body"))
            ).alias("replies")
        )
    )
    register_pickle_by_value(_search_cells)
    replay = partial(
        _search_cells,
        _make_replay_transport,
        FetchPolicy(retries, retry_pause_seconds=0),
        to_arrow_schema(schema),
    )
    return (
        cells.select("cell_id", "lat", "lng")
        .join(replies, "cell_id", "left")
        .mapInArrow(replay, schema)
    )


def _make_replay_transport(cell: dict) -> Transport:
    replies_by_type = defaultdict(deque)
    for reply in cell["replies"] or ():
        replies_by_type[reply["business_type"]].append(
            (reply["status_code"], reply["body"])
        )

    def pop_next_reply(payload: dict) -> Reply:
        replies = replies_by_type[payload["includedTypes"][0]]
        return replies.popleft() if replies else (None, None)

    return pop_next_reply


def _search_cells(
    connect: Callable[[dict], Transport],
    policy: FetchPolicy,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for cell in batch.to_pylist():
            transport = connect(cell)
            calls = [
                call
                for business_type in BUSINESS_TYPES
                for call in _search_with_retries(transport, policy, cell, business_type)
            ]
            yield pa.RecordBatch.from_pylist(calls, schema)


def _search_with_retries(
    transport: Transport, policy: FetchPolicy, cell: dict, business_type: str
) -> Iterator[dict]:
    for retry in range(policy.retries + 1):
        time.sleep(policy.retry_pause_seconds * retry)
        requested_at = datetime.now(UTC).replace(tzinfo=None)
        status, body = transport(
            build_nearby_search_request(cell["lat"], cell["lng"], business_type)
        )
        request_key = (
            f"{cell['cell_id']}/{business_type}/{requested_at}/{retry}".encode()
        )
        yield {
            "request_id": int.from_bytes(
                hashlib.blake2b(request_key, digest_size=8).digest(), signed=True
            ),
            "cell_id": cell["cell_id"],
            "business_type": business_type,
            "search_lat": cell["lat"],
            "search_lng": cell["lng"],
            "attempt": retry + 1,
            "requested_at": requested_at,
            "status_code": status,
            "body": body,
        }
        if _is_successful_response(status, body):
            return


def _is_successful_response(status: int | None, body: str | None) -> bool:
    try:
        return status == HTTPStatus.OK and isinstance(json.loads(body or ""), dict)
    except ValueError:
        return False
