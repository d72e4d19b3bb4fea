"""Tests for JSON payload parsing. The malformed payloads are synthetic."""

import json
import math
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotewell.functions.payloads import (
    as_object,
    document_members,
    members,
    number_member,
    number_members,
)
from tests.builders import make_df
from tests.compare import assert_same_rows

VALID_NUMBER_CASES = {
    '{"usd": 1.5}': 1.5,
    '{"usd":2}': 2.0,
    '{"eur": 2, "usd": -1e-8}': -1e-8,
    ' \n{ "usd" : 0 }': 0.0,
    '{"usd": 1.5}xx': 1.5,
    '{"usd": 1}{"usd": 2}': 1.0,
    '{"usd": 1, "usd": 2}': 2.0,
    '{"usd": "x", "usd": 2}': 2.0,
    '{"\\u0075sd": 3}': 3.0,
    '{"note": "\\"usd\\": 9}", "usd": 4}': 4.0,
    '{"usd": 123456789012345678901234567890}': 1.2345678901234568e29,
    '{"usd": NaN}': math.nan,
    '{"usd": -Infinity}': -math.inf,
    '{"usd": 1e400}': math.inf,
}

INVALID_NUMBER_PAYLOADS = [
    *[
        '{"usd": null}',
        "{}",
        '{"USD": 3}',
        '{"eur": 3}',
        '{"usd": "12"}',
        '{"usd": "NaN"}',
        '{"usd": true}',
    ],
    *[
        '{"usd": [1]}',
        '{"usd": {"usd": 1}}',
        '{"a": {"usd": 1}}',
        '{"usd": 1, "usd": null}',
        '{"usd": 1, "usd": "2"}',
    ],
    *[
        "",
        "null",
        "12",
        "not json",
        '[{"usd": 4}]',
        'x{"usd": 1}',
        '{"usd": 1',
        '{"usd": 1,}',
        '{"usd": 1, "eur"',
    ],
    *[
        "{'usd': 1}",
        "{usd: 1}",
        '{"usd": 01}',
        '{"usd": 1.}',
        '{"usd": +1}',
        '{"usd": 1d}',
        None,
    ],
]

names = st.sampled_from(["usd", "eur", "USD"]) | st.text(max_size=4)
scalars = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text()
)
json_values = st.recursive(
    scalars,
    lambda children: st.lists(children) | st.dictionaries(names, children),
    max_leaves=8,
)
json_object_lists = st.lists(
    st.dictionaries(names, json_values, max_size=4), min_size=20, max_size=40
)


def make_text_df(spark, texts):
    return make_df(spark, [(text,) for text in texts], "text string")


def test_number_member_accepts_only_unquoted_top_level_numbers(spark):
    expected = [
        *VALID_NUMBER_CASES.items(),
        *((text, None) for text in INVALID_NUMBER_PAYLOADS),
    ]
    payloads_df = make_text_df(spark, [text for text, _ in expected])
    assert_same_rows(
        payloads_df.select("text", number_member(F.col("text"), "usd")),
        expected,
        tolerance=0,
    )


def test_number_members_returns_each_key_once(spark):
    expected = {
        '{"usd":1,"eur":2e400}': [("usd", 1.0), ("eur", math.inf)],
        '{"usd": 1, "eur": 2, "usd": 3}': [("eur", 2.0), ("usd", 3.0)],
        '{"U,S:D": 1, "eur": "2"}': [("U,S:D", 1.0), ("eur", None)],
        "{}": [],
        '{"usd":1,}': None,
        '{"usd":1"eur":2}': None,
    }
    result_df = make_text_df(spark, expected).select(
        "text", number_members(F.col("text"))
    )
    assert dict(result_df.collect()) == expected


@pytest.mark.parametrize("name", ["a.b", "x'y", "US D"])
def test_number_member_matches_key_literally(spark, name):
    payloads_df = make_text_df(spark, [json.dumps({"a": {"b": 1}, "axb": 2, name: 3})])
    assert payloads_df.select(number_member(F.col("text"), name)).first()[0] == 3


def test_number_member_finds_key_after_very_long_value(spark):
    payloads_df = make_text_df(
        spark, [json.dumps({"padding": 'x"\\' * 200_000, "usd": 7})]
    )
    assert payloads_df.select(number_member(F.col("text"), "usd")).first()[0] == 7


def test_document_members_requires_exactly_one_object(spark):
    member_counts = {"{}": 0, ' {"a": 1, "b": {}} ': 2, '{"a": 1, "a": 2}': 1}
    invalid = [
        "",
        "[]",
        "null",
        "<html>",
        '{"a": 1} x',
        '{"a": 1},{"seal": 1}',
        '{"a": 1}]',
        '{"a": {"usd": 1}',
        None,
    ]
    payloads_df = make_text_df(spark, [*member_counts, *invalid])
    assert_same_rows(
        payloads_df.select("text", F.array_size(document_members(F.col("text")))),
        [*member_counts.items(), *((text, None) for text in invalid)],
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(objects=json_object_lists, escaped=st.booleans())
def test_parsing_matches_stdlib_json(spark, objects, escaped):
    df = make_text_df(spark, [json.dumps(obj, ensure_ascii=escaped) for obj in objects])
    nested_objects = F.transform(
        document_members(F.col("text")),
        lambda m: F.struct(m["name"], as_object(m["value"])),
    )
    for obj, (price, fields) in zip(
        objects,
        df.select(number_member(F.col("text"), "usd"), nested_objects).collect(),
    ):
        assert price == (
            float(obj["usd"]) if type(obj.get("usd")) in (int, float) else None
        )
        assert {name: text and json.loads(text) for name, text in fields} == {
            name: value if isinstance(value, dict) else None
            for name, value in obj.items()
        }


def test_accepts_oversized_objects_and_rejects_unsupported_infinity_literals(spark):
    nested = "[" * 1100 + "]" * 1100
    digits = "1" * 1200
    valid = {
        f'{{"x": {nested}, "usd": 1}}': 1.0,
        f'{{"{"N" * 60_000}": 0, "usd": 2}} rest': 2.0,
        f'{{"usd": 3, "x": {digits}}}': 3.0,
        f'{{ "usd": 3, "x": {digits}}}': 3.0,
        f'{{ "usd": 0.{digits}}}': 1 / 9,
        '{"note": "+INF", "usd": 4}': 4.0,
    }
    malformed = [
        '{"usd": 1, "x": +INF}',
        '{"usd": +INF}',
        '{"usd": -INF}',
        '{"usd": +Infinity}',
        f'{{"usd": 1, "x": [{nested}}}',
    ]
    parsed_df = make_text_df(spark, [*valid, *malformed]).select(
        number_member(F.col("text"), "usd"), members(F.col("text")).isNull()
    )
    assert parsed_df.collect() == [
        *((price, False) for price in valid.values()),
        *[(None, True)] * len(malformed),
    ]


def test_tokenizer_fallback_matches_parser(spark):
    texts = [
        text
        for text in (*VALID_NUMBER_CASES, *INVALID_NUMBER_PAYLOADS)
        if text and text != "{}"
    ]
    texts += [
        '{"usd": 1, "x": "a\nb"}',
        '{"usd": 1, "x": "\\q"}',
        '{"x": [{}, [], [1, {"y": null}]], "usd": 5}',
        '{"x": [1,]}',
    ]
    # Force the tokenizer fallback by adding a member that the parser could misread.
    fallback_texts = [text.replace("{", '{"note": "+INF", ', 1) for text in texts]
    cols = (
        number_member(F.col("text"), "usd").cast("string"),
        members(F.col("text")).isNull(),
    )
    assert (
        make_text_df(spark, fallback_texts).select(*cols).collect()
        == make_text_df(spark, texts).select(*cols).collect()
    )


def test_as_object_preserves_number_literal_outside_double_range(spark):
    payloads_df = make_text_df(spark, ['{"a": {"usd": 1e400, "eur": 2, "note": "x"}}'])
    assert (
        payloads_df.select(
            as_object(document_members(F.col("text"))[0]["value"])
        ).first()[0]
        == '{"usd":1e400,"eur":2,"note":"x"}'
    )


def test_duplicate_key_does_not_significantly_slow_parsing(spark):
    def measure_parse_seconds(last_key):
        body = (
            "{"
            + "".join(f'"coin-{n}": {{"usd": 1}}, ' for n in range(40_000))
            + f'"{last_key}": {{"usd": 2}}}}'
        )
        start_time = time.monotonic()
        last_member = (
            make_text_df(spark, [body])
            .select(F.element_at(document_members(F.col("text")), -1))
            .first()[0]
        )
        assert last_member.name == last_key
        return time.monotonic() - start_time

    assert measure_parse_seconds("coin-7") < 3 * measure_parse_seconds("new") + 5
