"""Tests for Spark config defaults that the library sets temporarily."""

from contextlib import ExitStack

from quotewell.settings import unless_set

KEY = "spark.quotewell.testEntry"


def test_config_stays_set_until_last_overlapping_context_exits(spark):
    first, second = ExitStack(), ExitStack()
    first.enter_context(unless_set(spark, KEY, "ours"))
    second.enter_context(unless_set(spark, KEY, "ours"))
    first.close()
    assert spark.conf.get(KEY) == "ours"
    second.close()
    assert spark.conf.get(KEY, None) is None


def test_existing_session_config_is_not_overridden(spark, configure):
    configure(KEY, "theirs")
    with unless_set(spark, KEY, "ours"):
        assert spark.conf.get(KEY) == "theirs"
    assert spark.conf.get(KEY) == "theirs"
