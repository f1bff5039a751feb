"""Tests for the live Places fetch with stubbed transports. The URL and API key are dummy values."""

import io
import json
import urllib.error
import urllib.request
import uuid

import pytest
from pyspark import TaskContext

from leadgrid.operators.planning import unprocessed_cells
from leadgrid.session import temporary_settings
from leadgrid.settings import BUSINESS_TYPES
from leadgrid.sources.places_service import (
    FetchPolicy,
    HttpTransport,
    ServiceUnavailable,
    fetch_places,
    build_nearby_search_request,
    wait_until_available,
)
from tests.builders import make_cell, make_df, collect_sorted

NO_WAIT_POLICY = FetchPolicy(
    retry_pause_seconds=0, probe_interval_seconds=0, probe_timeout_seconds=0
)


def test_retries_only_failed_searches_up_to_three_attempts(spark):
    def transport(request):
        return (
            (200, '{"places": [')
            if request["includedTypes"] == ["hostel"]
            else (200, "{}")
        )

    calls_df = fetch_places(
        make_df(spark, "search_cells", [make_cell(0, 0)]), transport, NO_WAIT_POLICY
    )
    expected = [
        *((business_type, 1) for business_type in BUSINESS_TYPES),
        ("hostel", 2),
        ("hostel", 3),
    ]
    assert collect_sorted(calls_df, "business_type", "attempt") == sorted(expected)
    assert calls_df.select("request_id").distinct().count() == len(expected)


def test_repeated_actions_do_not_repeat_api_calls(spark, tmp_path):
    def transport(_request):
        (tmp_path / uuid.uuid4().hex).touch()
        return 200, "{}"

    three_batch_policy = FetchPolicy(parallel_calls=2, cells_per_task=1)
    calls_df = fetch_places(
        make_df(spark, "search_cells", [make_cell(0, r) for r in range(5)]),
        transport,
        three_batch_policy,
    )
    assert len(calls_df.collect()) == len(calls_df.collect()) == 20
    assert len(list(tmp_path.iterdir())) == 20 + 1


def test_small_input_is_fetched_in_parallel(spark):
    def transport(_request):
        task_context = TaskContext.get()
        return 200, json.dumps({"task": task_context and task_context.partitionId()})

    cells_df = make_df(spark, "search_cells", [make_cell(q, 0) for q in range(200)])
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        unprocessed_df = unprocessed_cells(cells_df, make_df(spark, "landed_files", []))
        calls_df = fetch_places(
            unprocessed_df, transport, FetchPolicy(parallel_calls=8)
        )
    assert calls_df.select("body").distinct().count() == 8


def test_fetch_raises_when_service_is_unavailable(spark):
    with pytest.raises(ServiceUnavailable):
        fetch_places(
            make_df(spark, "search_cells", [make_cell(0, 0)]),
            lambda _request: (503, "{}"),
            NO_WAIT_POLICY,
        )


def test_availability_check_polls_until_success():
    responses = [(None, None), (429, "{}"), (200, "{}")]
    wait_until_available(
        lambda _request: responses.pop(0), 16, 82, FetchPolicy(probe_interval_seconds=0)
    )
    assert not responses


def test_request_includes_api_key_field_mask_and_radius(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        raise urllib.error.HTTPError(
            request.full_url, 429, "", {}, io.BytesIO(b"slow down")
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = HttpTransport("https://places.example", "made-up-key")
    assert transport(build_nearby_search_request(16, 82, "hostel")) == (
        429,
        "slow down",
    )
    assert (
        sent_requests[0].get_header("X-goog-api-key")
        == "made-up-key"
        not in repr(transport)
    )
    assert sent_requests[0].get_header("X-goog-fieldmask").count("places.") == 10
    assert (
        json.loads(sent_requests[0].data)["locationRestriction"]["circle"]["radius"]
        == 500
    )


def test_timeout_returns_no_status_or_body(monkeypatch):
    def fake_urlopen(request, timeout):
        raise TimeoutError

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert HttpTransport("https://places.example", "made-up-key")({}) == (None, None)
