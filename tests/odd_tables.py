"""Small synthetic test datasets for every input table, with a high proportion of edge cases."""

import json
import math
import random
from collections.abc import Mapping
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from quotewell.schemas import TABLE_SCHEMAS
from tests.builders import (
    EDGE_CASE_NAMES,
    make_arrow_table,
    at,
    message,
    make_edge_case_prices,
    make_quote_message,
    make_random_walk,
)

INVALID_PAYLOADS = [
    None,
    "",
    "oops",
    '{"usd": 1',
    '[{"usd": 1}]',
    '{"usd": "1"}',
    "{}",
    '{"usd": NaN}',
    b'{"usd": 1}\xff',
]
FAILED_POLLS = [
    (None, None),
    (429, '{"status": {"error_code": 429}}'),
    (500, "<html>down</html>"),
    *((200, body) for body in (None, "", "{}", "[]", '{"busy": {"usd": 1.')),
]
EDGE_CASE_QUOTES = [
    {},
    None,
    3,
    {"usd": "2"},
    {"usd": None, "eur": 1},
    {"USD": 1},
    {"usd": 0, "eur": -1},
]


def price_history() -> list[tuple]:
    """Return the edge-case price series plus three correlated coins, one of which has a gap."""
    rng = random.Random(10)
    base_series = [
        (ts, price)
        for ts, _, price in make_random_walk(
            rng, "", (at(hours=n) for n in range(72)), step=0.05
        )
    ]
    correlated_rows = [
        (ts, f"kin-{i}", price * rng.uniform(0.99, 1.01))
        for i in range(3)
        for ts, price in base_series
        if i or not at(hours=30) < ts < at(hours=36)
    ]
    return make_edge_case_prices() + correlated_rows


def price_messages(history: list[tuple]) -> list[tuple]:
    rng = random.Random(11)
    prices = [
        (ts, coin, rng.choice([7.0, price]))
        for ts, coin, price in history
        if ts > at(days=8, hours=20)
    ]
    for coin in ["busy", "quorlith", "gone", "newcomer", *EDGE_CASE_NAMES]:
        count = 400 if coin == "busy" else 25
        timestamps = (
            at(days=8, hours=22, seconds=30 * rng.randrange(4000)) for _ in range(count)
        )
        prices += make_random_walk(rng, coin, timestamps)
    records, offset = [], 1000
    for ts, coin, price in sorted(
        prices, key=lambda row: row[0] + rng.choice([0] * 9 + [5]) * timedelta(hours=1)
    ):
        offset = offset + rng.choice([1] * 9 + [70])
        partition = len(coin) % 3
        random_value = rng.random()
        if random_value < 0.1:
            records.append(
                message(coin, rng.choice(INVALID_PAYLOADS), offset, ts, partition)
            )
        elif random_value < 0.13:
            records.append(
                message(
                    rng.choice([None, b"\xc3("]), '{"usd": 1}', offset, ts, partition
                )
            )
        elif random_value < 0.2:
            records.append(
                message(
                    coin,
                    f'{{"eur": {random_value}, "usd": {price}}} tail',
                    offset,
                    ts,
                    partition,
                )
            )
        else:
            records.append(make_quote_message(coin, price, offset, ts, partition))
        if rng.random() < 0.15:
            offset += 1
            records.append(
                make_quote_message(
                    coin, rng.choice([price, 0, 9.5]), offset, ts, rng.randrange(3)
                )
            )
    return records + rng.sample(records, 40)


def price_snapshots() -> list[tuple]:
    rng, snapshots = random.Random(12), []

    def make_random_quote() -> object:
        price_usd = rng.uniform(1, 2)
        return rng.choice(
            [
                {"usd": price_usd},
                {"eur": rng.random(), "usd": price_usd},
                rng.choice(EDGE_CASE_QUOTES),
            ]
        )

    for snapshot_id in rng.sample(range(1000), 150):
        quotes = {
            coin: make_random_quote()
            for coin in rng.sample(["busy", "gone", *EDGE_CASE_NAMES], 5)
        }
        body = json.dumps(quotes, ensure_ascii=rng.random() < 0.5)
        if rng.random() < 0.2:
            body = body[:-1] + ', "busy": {"usd": 1, "usd": 4}}'
        status, body = rng.choice(FAILED_POLLS) if rng.random() < 0.35 else (200, body)
        snapshots.append(
            (
                snapshot_id,
                rng.randrange(3),
                at(hours=rng.randrange(200)),
                "usd,eur",
                status,
                body,
            )
        )
    return snapshots + rng.sample(snapshots, 15)


def sink_batches(history: list[tuple]) -> list[tuple]:
    rng = random.Random(13)
    existing_keys = [(ts, coin) for ts, coin, _ in history if ts > at(days=8, hours=12)]
    keys = existing_keys + [
        (at(days=9, minutes=n), coin)
        for n in range(12)
        for coin in ["busy", "newcomer", *EDGE_CASE_NAMES]
    ]
    return [
        (
            batch_id,
            attempt,
            *key,
            rng.choice([1.0, 1.0, 2.0, 0.0, -1.0, 1e-8, math.inf, math.nan]),
        )
        for batch_id, attempts in {3: [1], 4: [1, 2], 9: [1, 2, 4], 2**40: [2]}.items()
        for attempt in attempts
        for key in rng.choices(keys, k=70)
    ]


def api_requests(history: list[tuple]) -> list[tuple]:
    rng, requests = random.Random(14), []
    limits = [
        None,
        "0",
        "3",
        "007",
        "150",
        "999999999",
        "1000000000",
        "-1",
        "",
        "1.5",
        "ten",
        "5\n",
        "٥",
    ]
    for request_id in range(300):
        ts, coin, _ = rng.choice(history)
        request_ts = ts - rng.choice([0, 0, 4, 10, 11, 20_000]) * timedelta(minutes=1)
        endpoint = rng.choice(
            ["analysis", "analysis", "history", "latest", "coins", "Analysis"]
        )
        requests.append(
            (
                request_id,
                request_ts,
                endpoint,
                rng.choice([coin] * 6 + ["BUSY", None]),
                rng.choice(limits),
            )
        )
    return requests


def live_sessions(history: list[tuple]) -> list[tuple]:
    rng, sessions = random.Random(15), []
    timezones = ["UTC", "America/New_York", "Asia/Kathmandu", "Nowhere/Else", None]
    for session_id in range(40):
        ts, coin, _ = rng.choice(history)
        closed_at = ts + timedelta(seconds=rng.choice([-5, 0, 9, 10, 500, 990, 1500]))
        sessions.append(
            (
                session_id,
                rng.choice([coin] * 5 + ["unknown"]),
                ts,
                closed_at,
                rng.choice(timezones),
            )
        )
    open_sessions = [
        (50, "busy", at(days=8, hours=23), None, "UTC"),
        (51, "busy", at(days=20), None, "UTC"),
    ]
    dst_session = (
        52,
        "busy",
        at(days=6, hours=6, minutes=55),
        at(days=6, hours=7, minutes=5),
        "America/New_York",
    )
    return [*sessions, *open_sessions, dst_session]


def make_all_table_rows() -> dict[str, list[tuple]]:
    history = price_history()
    coin_lists = {
        0: ["busy", "gone", "busy", "misspelt"],
        1: EDGE_CASE_NAMES,
        7: ["a,b"],
    }
    return {
        "price_history": history,
        "price_messages": price_messages(history),
        "price_snapshots": price_snapshots(),
        "tracked_coins": [
            (list_id, 3000 * n + 1, name)
            for list_id, names in coin_lists.items()
            for n, name in enumerate(names)
        ],
        "sink_batches": sink_batches(history),
        "api_requests": api_requests(history),
        "live_sessions": live_sessions(history),
    }


def write_tables(output_dir: Path, rows_by_table: Mapping[str, list[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


ROWS = make_all_table_rows()
