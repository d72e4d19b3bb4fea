"""Tests for message log audits on hand-written cases."""

from quotewell.plans import log_audit
from quotewell.schemas import MESSAGES_SCHEMA
from tests.builders import at, make_df, make_quote_message
from tests.compare import assert_same_rows


def test_key_conflicts_count_distinct_records_and_prices(spark):
    retained = make_quote_message("a", 7.0, 2**62, at(), partition=0)
    conflicting = [
        make_quote_message("a", 0.0, 1, at(), partition=1),
        make_quote_message("a", -0.0, 2, at(), partition=1),
    ]
    redelivered = [make_quote_message("b", 1.0, 3, at())] * 2
    messages_df = make_df(
        spark, [*conflicting, retained, retained, *redelivered], MESSAGES_SCHEMA
    )
    assert_same_rows(
        log_audit.find_key_conflicts(messages_df), [(at(), "a", 3, 2, 7.0, 0.0, 7.0)]
    )


def test_large_offset_gap_is_reported_as_one_row(spark):
    messages_df = make_df(
        spark,
        [
            make_quote_message("a", 1.0, 5, at(hours=2)),
            make_quote_message("a", 1.0, 2**62, at()),
        ],
        MESSAGES_SCHEMA,
    )
    assert_same_rows(
        log_audit.find_missing_offsets(messages_df),
        [(0, 6, 2**62 - 1, 2**62 - 6, at(hours=2), at())],
    )
    assert_same_rows(log_audit.compute_lateness(messages_df), [(0, 2, 1, 1, 1, 7200.0)])
