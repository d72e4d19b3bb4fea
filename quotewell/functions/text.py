"""Formatting of names, numbers and timestamps for dashboard display."""

import zoneinfo

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quotewell.functions.arrays import bind_once
from quotewell.functions.prices import is_finite

# Integers wider than 64 bits are stored as this many 18-digit groups, enough for the largest double.
_N_GROUPS, _GROUP = 18, 10**18

# IANA zone names missing from Java's zone list, mapped to equivalents that it accepts.
_ZONE_ALIASES = {
    "EST": "-05:00",
    "HST": "-10:00",
    "MST": "-07:00",
    "ROC": "Asia/Taipei",
}


def upper_case(name: Column) -> Column:
    """Uppercase with full Unicode case mapping. Avoids `upper`, which is locale-dependent and takes seconds to initialize."""
    return F.format_string("%S", name)


def capitalized(name: Column) -> Column:
    """Uppercase the first character of `name`. As in a browser, a character above U+FFFF is left unchanged."""
    first_char = F.left(name, F.lit(1))
    return F.when(
        F.octet_length(first_char) < 4,
        F.concat(upper_case(first_char), F.substr(name, F.lit(2))),
    ).otherwise(name)


def format_fixed_point(number: Column, decimals: int) -> Column:
    """Format the exact binary value to `decimals` places, rounding half away from zero; null if not finite.

    Spark's formatters either start from the shortest decimal representation or round half to even, so they
    differ from a browser: 1.005 must give 1.00, and 0.125 must give 0.13.
    """
    if not 1 <= decimals <= 10:
        raise ValueError(f"there must be 1 to 10 decimals, not {decimals}")
    magnitude, scale = F.abs(number), 10**decimals

    def round_fraction(fraction: Column) -> Column:
        # Split the fraction into high and low bits, which can each be scaled without rounding error (Dekker 1971).
        split_product = fraction * (2**27 + 1)
        high = split_product - (split_product - fraction)
        units = F.floor(fraction * scale)
        return units + (
            (high * scale - (units + 0.5)) + (fraction - high) * scale >= 0
        ).cast("long")

    def format_digits(units: Column) -> Column:
        integer_part = F.floor(magnitude) + (units == scale).cast("long")
        return F.concat(
            integer_part.cast("string"),
            F.lit("."),
            F.lpad((units % scale).cast("string"), decimals, "0"),
        )

    large_value_text = F.concat(_exact_digits(magnitude), F.lit("." + "0" * decimals))
    return _prepend_sign(
        number,
        F.when(
            magnitude < 2.0**59, bind_once(round_fraction(magnitude % 1), format_digits)
        ).otherwise(large_value_text),
    )


def money(number: Column) -> Column:
    """Format the shortest decimal representation with comma separators and 2 to 4 decimals; null if not finite."""
    magnitude = F.abs(number)
    large_value_text = F.concat(_shortest_digits(magnitude), F.lit(".0000"))
    ungrouped = F.when(
        magnitude < 2.0**53, magnitude.cast("decimal(24, 4)").cast("string")
    ).otherwise(large_value_text)
    grouped = F.regexp_replace(ungrouped, r"[0-9](?=(?:[0-9]{3})+\.)", "$0,")
    return _prepend_sign(number, F.regexp_replace(grouped, "0{1,2}$", ""))


def signed_percent(change: Column) -> Column:
    """Format a percent change, e.g. +1.23% or -0.50%. Zero has no sign, and a missing value is shown as N/A."""
    plus_sign = F.when(change > 0, "+").otherwise("")
    return F.coalesce(
        F.concat(plus_sign, format_fixed_point(change, 2), F.lit("%")), F.lit("N/A")
    )


def tone(change: Column) -> Column:
    return (
        F.when(change > 0, "positive").when(change < 0, "negative").otherwise("neutral")
    )


def format_timestamp(
    ts: Column | str, pattern: str, zone: Column | str = "UTC"
) -> Column:
    """Format `ts` as local time in `zone`, regardless of the session time zone."""
    since_epoch = F.unix_micros(ts) * F.expr("INTERVAL '0.000001' SECOND")
    utc_ts = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
    local_ts = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ts)
    # date_format would convert through the session time zone, where the time may fall in a DST gap.
    return F.to_csv(F.struct(local_ts), {"timestampNTZFormat": pattern})


def resolve_time_zone(spark: SparkSession, name: Column) -> Column:
    """Resolve `name` to a zone id if it exactly matches an IANA zone name; otherwise fall back to UTC."""
    java_zone_ids = (
        spark._jvm.java.time.ZoneId.getAvailableZoneIds()
        .toString()
        .strip("[]")
        .split(", ")
    )
    supported_zones = ",".join(
        sorted(zoneinfo.available_timezones().intersection(java_zone_ids))
    )
    zone = F.when(F.array_contains(F.split(F.lit(supported_zones), ","), name), name)
    for alias, zone_id in _ZONE_ALIASES.items():
        zone = zone.when(name == alias, zone_id)
    return zone.otherwise("UTC")


def _prepend_sign(number: Column, digits: Column) -> Column:
    return F.when(
        is_finite(number), F.concat(F.when(number < 0, "-").otherwise(""), digits)
    )


def _exact_digits(magnitude: Column) -> Column:
    """Return the exact decimal digits of a double too large for a long, by repeatedly doubling its leading bits."""

    def multiply_by_two(groups: Column, _: Column) -> Column:
        carries = F.transform(
            F.slice(groups, 2, _N_GROUPS),
            lambda group: (group >= _GROUP // 2).cast("long"),
        )
        return F.zip_with(
            groups,
            carries,
            lambda group, carry: group * 2 % _GROUP + F.coalesce(carry, F.lit(0)),
        )

    n_doublings = F.floor(F.log2(magnitude)) - 56
    initial_groups = F.array_append(
        F.array_repeat(F.lit(0).cast("long"), _N_GROUPS - 1),
        F.floor(magnitude / 2.0**n_doublings),
    )
    groups = F.aggregate(
        F.sequence(F.lit(1), n_doublings), initial_groups, multiply_by_two
    )
    padded = F.transform(groups, lambda group: F.lpad(group.cast("string"), 18, "0"))
    return F.ltrim(F.array_join(padded, ""), F.lit("0"))


def _shortest_digits(magnitude: Column) -> Column:
    """Return the shortest round-trip digits of a large integer-valued double, right-padded with zeros."""

    def expand_scientific(text: Column) -> Column:
        digits = F.replace(F.substring_index(text, "e", 1), F.lit("."))
        return F.rpad(digits, F.substring_index(text, "e", -1).cast("int") + 1, "0")

    candidates = F.array(
        *(F.format_string(f"%.{decimals}e", magnitude) for decimals in (14, 15, 16, 17))
    )
    return bind_once(
        F.filter(candidates, lambda text: text.cast("double") == magnitude)[0],
        expand_scientific,
    )
