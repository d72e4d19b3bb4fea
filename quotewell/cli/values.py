"""Custom argparse type converters."""

import re
from datetime import timedelta
from pathlib import Path

from quotewell.functions.times import DAY, HOUR, MINUTE, SECOND

_UNITS = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}


def duration(text: str) -> timedelta:
    """Parse a duration such as `10s`, `15m`, `24h` or `7d`."""
    match = re.fullmatch(r"([0-9]+)([smhd])", text)
    if match is None:
        raise ValueError(f"not a duration: {text!r}")
    return int(match[1]) * _UNITS[match[2]]


def horizons(text: str) -> dict[str, timedelta]:
    """Parse comma-separated durations into a dict keyed by their original text."""
    return {label: duration(label) for label in text.split(",")}


def properties_file(path: str) -> dict[str, str]:
    """Read `name=value` properties from a local file, which keeps passwords off the command line."""
    lines = (
        line.strip() for line in Path(path).read_text(encoding="utf-8").splitlines()
    )
    entries = (
        line.split("=", 1) for line in lines if line and not line.startswith("#")
    )
    return {name.strip(): value.strip() for name, value in entries}
