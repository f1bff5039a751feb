"""Shared fixtures for the corpus operator tests."""

import pytest

from leadgrid.llm.queries import WORD_TOKENIZER
from leadgrid.llm.tokenization import resolve_tokenizer_path
from leadgrid.session import BROADCAST_ROWS, ROWS_PER_SLICE, temporary_settings


@pytest.fixture
def large_plans(spark):
    """Disable broadcasts and lower the key-splitting threshold so small inputs exercise the large-data code paths."""
    settings = {
        BROADCAST_ROWS: "0",
        ROWS_PER_SLICE: "200",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def tokenizer_path():
    return resolve_tokenizer_path(WORD_TOKENIZER)
