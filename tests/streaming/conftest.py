"""Input feed and output path fixtures for the streaming tests."""

import pytest

from quotewell.schemas import MESSAGES_SCHEMA, PRICES_SCHEMA
from tests.streaming.feeds import Feed


@pytest.fixture
def destination(tmp_path) -> str:
    return str(tmp_path / "destination")


@pytest.fixture
def messages(spark, tmp_path) -> Feed:
    return Feed(spark, tmp_path / "messages", MESSAGES_SCHEMA)


@pytest.fixture
def prices(spark, tmp_path) -> Feed:
    return Feed(spark, tmp_path / "prices", PRICES_SCHEMA)
