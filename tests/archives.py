"""Test archive builders. All quotes, posts and malformed messages are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.builders import ABSENT, utc_time, make_message, post_json, quote_json
from tickmood.functions.times import HOUR, MICROSECOND, MINUTE, SECOND
from tickmood.schemas import (
    MESSAGE_SCHEMA,
    MODEL_WEIGHTS_SCHEMA,
    POSTS,
    QUOTES,
    TREND,
    WORD_VECTOR_SCHEMA,
)

SCHEMAS = {
    "quote_messages": MESSAGE_SCHEMA,
    "post_messages": MESSAGE_SCHEMA,
    "price_quotes": QUOTES.schema,
    "social_posts": POSTS.schema,
    "trend_history": TREND.schema,
    "word_vectors": WORD_VECTOR_SCHEMA,
    "model_weights": MODEL_WEIGHTS_SCHEMA,
}

VECTORS = {
    "rise": [1.0, 0.0, 0.5],
    "fall": [-1.0, 0.25, 0.0],
    "bitcoin": [0.0, 0.5, 0.0],
    "🚀": [2.0, 0.0, 0.0],
}
MODEL = {
    "word_vectors": [
        {"word": word, "vector": vector} for word, vector in VECTORS.items()
    ],
    "model_weights": [{"intercept": 0.0625 + 2**-20, "coefficients": [2.0, -1.0, 0.5]}],
}

# Timestamps cluster around midnight and around the jobs' default run times and range boundaries.
_STORED_BASE_TIMES = [
    "02-27 14:15",
    "03-04 05:50",
    "03-05 00:00",
    "03-05 14:00",
    "03-07 00:00",
    "03-07 23:56",
]
_STREAMED_BASE_TIMES = ["03-07 23:56", "03-08 00:00", "03-08 06:00"]

_SYMBOLS = ["BTCUSDT"] * 6 + ["btcusdt", "BTCUSDT3X", " BTCUSDT", "ÉTH€", ""]
_PRICES = [0.1, 0.2, 0.15, 0.15, 0.15, 0.0, -3.5, 1e-8, 41258.70478199, 123456789012.5]
_DELAYS = [None, -SECOND, 0 * SECOND, 0.3 * SECOND, 2 * SECOND, 2 * SECOND, 61 * SECOND]
_TOKENS = "Rising rises FALLING falls bitcoin #Bitcoin $BTC bitcoins the it's the, 🚀 🚀s ÉCLAIRS 比特币 mining_rig".split()
_SEPARATORS = [" ", " ", " ", "  ", "\t", "\r\n", "\x0b", "\x0c", "\u00a0", "\u3000"]


def write_archive(output_dir: Path, **tables: list[dict]) -> str:
    """Write ``tables`` to ``output_dir`` as Parquet. Model tables default to ``MODEL``; the rest default to empty."""
    for name, schema in SCHEMAS.items():
        rows = {**MODEL, **tables}.get(name, [])
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 5) -> dict[str, list[dict]]:
    """Generate tables with ties, duplicates, nulls and extreme values. Ids and offsets are not in timestamp order."""
    rng = random.Random(seed)

    def random_timestamp(base_times: list[str]) -> datetime:
        jitter = rng.choice(
            [0 * SECOND, MINUTE - MICROSECOND, 30 * SECOND, rng.random() * MINUTE]
        )
        return (
            utc_time(f"2024-{rng.choice(base_times)}")
            + rng.choice([-9, -3, -2, -1, 0, 1, 2, 4]) * MINUTE
            + jitter
        )

    def add_random_delay(
        time: datetime | None, delays: list[timedelta | None]
    ) -> datetime | None:
        delay = rng.choice(delays)
        return None if time is None or delay is None else time + delay

    def random_price() -> float:
        return (
            rng.choice(_PRICES)
            if rng.random() < 0.93
            else rng.choice([math.nan, math.inf, -math.inf])
        )

    def random_text() -> str:
        return "".join(
            rng.choice(_TOKENS) + rng.choice(_SEPARATORS)
            for _ in range(rng.choice([0, 1, 2, 5, 9]))
        )

    def make_stored_quote() -> dict:
        time = random_timestamp(_STORED_BASE_TIMES)
        symbol = rng.choice([*_SYMBOLS, "X" * 16]).ljust(15)
        numeric_fields = {
            "askprice": random_price(),
            "askqty": random_price(),
            "bidprice": random_price(),
            "bidqty": 1.0,
        }
        return {
            "timestamp": time,
            "processedat": add_random_delay(time, _DELAYS),
            "symbol": symbol,
            **numeric_fields,
        }

    def make_stored_post() -> dict:
        time = random_timestamp(_STORED_BASE_TIMES)
        time -= time.microsecond % 1000 * MICROSECOND
        received_at = add_random_delay(
            time, [None, -0.2 * SECOND, 0 * SECOND, 7 * SECOND, 5 * HOUR]
        )
        timestamps = {
            "timestamp": time,
            "receivedat": received_at,
            "processedat": add_random_delay(received_at, _DELAYS),
        }
        return {
            **timestamps,
            "text": random_text(),
            "prediction": rng.choice([True, False, None]),
        }

    def make_quote_message() -> dict:
        time = random_timestamp(_STREAMED_BASE_TIMES)
        fields = {
            "u": rng.choice([ABSENT, *range(60)]),
            "s": rng.choice(_SYMBOLS),
            "a": f"{random_price():.8f}",
        }
        if rng.random() < 0.15:
            fields |= rng.choice(
                [
                    {"A": ABSENT},
                    {"B": 2.5},
                    {"s": 5},
                    {"s": "X" * 16},
                    {"timestamp": -1},
                    {"b": None},
                ]
            )
        lags = [
            0 * SECOND,
            SECOND,
            SECOND,
            60 * SECOND,
            60 * SECOND + MICROSECOND,
            3 * HOUR,
            -HOUR,
        ]
        return make_message(quote_json(time, **fields), add_random_delay(time, lags))

    def make_post_message() -> dict:
        time = random_timestamp(_STREAMED_BASE_TIMES)
        post_id = 2**63 - 1 - rng.randrange(150)
        fields = {
            "id": rng.choice([post_id, None]),
            "id_str": rng.choice([str(post_id), ABSENT, "x"]),
            "text": random_text(),
        }
        if rng.random() < 0.2:
            fields |= rng.choice(
                [
                    {"text": 5},
                    {"timestamp_ms": "now"},
                    {"receivedat": "?"},
                    {"user": {"receivedat": 1}},
                ]
            )
        return make_message(
            post_json(time, **fields),
            add_random_delay(time, [0 * SECOND, 7 * SECOND, 10 * MINUTE, 2 * HOUR]),
        )

    def add_duplicates_and_ids(rows: list[dict], id_column: str) -> list[dict]:
        rows = [
            *rows,
            *rng.choices(rows, k=len(rows) // 10),
            *[rows[0]] * (len(rows) // 3),
        ]
        return [
            {**row, id_column: row_id}
            for row, row_id in zip(rows, rng.sample(range(-500, 10**6), len(rows)))
        ]

    malformed_messages = [
        make_message(payload)
        for payload in (
            None,
            "",
            "[]",
            "null",
            "{oops",
            b"\xff\xfe",
            quote_json() + " tail",
        )
    ]
    extreme_times = [
        utc_time("1970-01-01 00:00"),
        utc_time("9999-12-31 23:58"),
        utc_time("9999-12-31 23:59"),
    ]
    overlap_time = utc_time("2024-03-07 23:56")
    overlap_fields = {"askprice": 3.0, "askqty": 4.0, "bidprice": 1.0, "bidqty": 2.0}
    stored_quotes = [make_stored_quote() for _ in range(700)]
    stored_quotes.append(
        {"timestamp": overlap_time, "symbol": "BTCUSDT".ljust(15), **overlap_fields}
    )
    stored_posts = [make_stored_post() for _ in range(300)]
    stored_posts += [
        {"timestamp": overlap_time, "text": body}
        for body in ("Bitcoin is rising", "rises " * 12_000)
    ]
    quote_messages = [make_quote_message() for _ in range(400)] + [
        make_message(quote_json(t)) for t in [overlap_time, *extreme_times]
    ]
    post_messages = [make_post_message() for _ in range(200)] + [
        make_message(post_json(t)) for t in [overlap_time, *extreme_times]
    ]
    minutes = sorted(
        {
            random_timestamp(_STORED_BASE_TIMES[:3]).replace(second=0, microsecond=0)
            for _ in range(35)
        }
    )
    return {
        "price_quotes": add_duplicates_and_ids(stored_quotes, "id"),
        "social_posts": add_duplicates_and_ids(stored_posts, "id"),
        "quote_messages": add_duplicates_and_ids(
            quote_messages + malformed_messages, "msg_offset"
        ),
        "post_messages": add_duplicates_and_ids(
            post_messages + malformed_messages, "msg_offset"
        ),
        "trend_history": [
            {
                "id": 2**63 - 1 - 7 * index,
                "timestamp": time,
                "asktrend": rng.random() < 0.5,
                "avgaskprice": random_price(),
            }
            for index, time in enumerate(minutes)
        ],
    }
