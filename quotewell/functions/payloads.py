"""Strict reading of JSON objects with built-in expressions.

`from_json` into a map of strings copes with values of mixed types, but it drops the quotes around
strings, so that `12` and `"12"` look alike. Every string is therefore tagged with a leading
apostrophe before parsing. The values of members keep that tag until they are read as a number or object.

Nearly every payload is a flat list of prices. A pattern reads those several times faster than the parser.
The few texts that the parser would misread, or refuses for their size, are split token by token instead.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotewell.functions import json_tokens
from quotewell.functions.arrays import bind_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_STRING_BODY = r'((?:[^"\\]++|\\.)*+)'
_NUMBER = json_tokens.NUMBER
_NUMBER_MEMBERS_SCHEMA = "array<struct<name: string, number: double>>"

# Spellings of infinity that only the parser accepts, and numbers that may be beyond a double's range.
_MISPARSED_NUMBER_PATTERN = r"[-+]INF|\+Infinity|[0-9][eE]\+?[0-9]{3}|[0-9]{200}"

# The least of the parser's limits on nesting and lengths.
_PARSER_LIMIT = 1000


def members(text: Column) -> Column:
    """The (name, value) members of the JSON object that starts `text`; null if there is none.

    Text after the object is ignored. Of repeated names the last counts.
    """
    return _exact_members(
        text,
        F.from_json(_tag_strings(text), "map<string, string>", _STRICT_JSON_OPTIONS),
        whole_text=False,
    )


def document_members(text: Column) -> Column:
    """Like `members`, but null unless the object is the whole text."""
    # The parser stops at the end of the first value. It only reaches a seal placed behind the text,
    # as the second element of a list, if the text is exactly one value.
    seal = F.xxhash64(text).cast("string")
    sealed = F.concat(
        F.lit("["), _tag_strings(text), F.lit(',{"seal":'), seal, F.lit("}]")
    )
    parsed = bind_once(
        F.from_json(sealed, "array<map<string, string>>", _STRICT_JSON_OPTIONS),
        lambda pair: F.when(F.get(pair, 1)["seal"] == seal, F.get(pair, 0)),
    )
    return _exact_members(text, parsed, whole_text=True)


def as_object(value: Column) -> Column:
    """A member's value as JSON text if it is an object; otherwise null."""
    bare_numbers = F.regexp_replace(value, r'(?<=[:,\[])"(NaN|-?Infinity)"', "$1")
    return F.when(
        value.startswith("{"),
        F.regexp_replace(bare_numbers, f'"\'{_STRING_BODY}"', '"$1"'),
    )


def number_member(text: Column, name: str) -> Column:
    """The unquoted number that the object starting `text` holds under `name`; otherwise null."""
    named = F.filter(members(text), lambda member: member["name"] == name)
    parsed = _as_number(F.get(named, 0)["value"])
    if not re.fullmatch("[a-z]+", name):
        return parsed
    other = f'"(?!{name}")[a-z]++": ?{_NUMBER}'
    flat = rf'^\{{(?:{other}, ?)*+"{name}": ?({_NUMBER})(?:, ?{other})*+\}}'
    may_hold_name = text.contains(name) | text.contains("\\u")
    return F.when(
        may_hold_name,
        F.coalesce(F.regexp_extract(text, flat, 1).try_cast("double"), parsed),
    )


def number_members(text: Column) -> Column:
    """The `name` of every member of an object, with its `number`, or null if it holds anything else."""
    parsed = F.transform(
        members(text),
        lambda member: F.struct(member["name"], _as_number(member["value"])),
    )
    member = f'"([a-z]++)"(?!.*"\\1"): ?{_NUMBER}'
    is_flat = text.rlike(rf'^\{{(?:{member}(?:, ?(?=")|(?=\}})))++\}}\z')
    split = F.map_entries(F.str_to_map(F.translate(text, '{}" ', "")))
    return F.when(is_flat, split.cast(_NUMBER_MEMBERS_SCHEMA)).otherwise(
        parsed.cast(_NUMBER_MEMBERS_SCHEMA)
    )


def _as_number(value: Column) -> Column:
    """A member's value if it is an unquoted number, which may be NaN or infinite; otherwise null."""
    return F.btrim(value, F.lit('"')).try_cast("double")


def _tag_strings(text: Column) -> Column:
    return F.regexp_replace(text, f'"{_STRING_BODY}("?)', "\"'$1$2")


def _exact_members(text: Column, parsed: Column, whole_text: bool) -> Column:
    """The members of the map that the parser has made of `text`, unless it cannot be relied on there."""
    is_long = F.octet_length(text) > _PARSER_LIMIT
    is_misread = text.rlike(_MISPARSED_NUMBER_PATTERN)
    by_token = F.when(
        is_long | is_misread,
        json_tokens.parse_object_entries(_tag_strings(text), whole_text),
    )
    return bind_once(
        F.coalesce(F.when(~is_misread, F.map_entries(parsed)), by_token),
        _deduplicate_members,
    )


def _deduplicate_members(entries: Column) -> Column:
    def last_places(places: Column) -> Column:
        return F.filter(
            places, lambda one, at: ~one["key"].eqNullSafe(F.get(places, at + 1)["key"])
        )["at"]

    names = entries["key"]
    by_name = F.sort_array(
        F.transform(names, lambda name, at: F.struct(name.alias("key"), at.alias("at")))
    )
    last_of_each_name = F.transform(
        F.sort_array(bind_once(by_name, last_places)), lambda at: entries[at]
    )
    distinct = F.when(
        F.size(F.array_distinct(names)) == F.size(names), entries
    ).otherwise(last_of_each_name)
    return F.transform(
        distinct,
        lambda entry: F.struct(
            F.substr(entry["key"], F.lit(2)).alias("name"),
            entry["value"].alias("value"),
        ),
    )
