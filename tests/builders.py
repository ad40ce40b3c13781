"""Row and message builders for tests. All prices, posts and malformed payloads are synthetic."""

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickmood.functions.times import EPOCH, micros, utc
from tickmood.schemas import MESSAGE_SCHEMA, POSTS, QUOTES, TREND
from tickmood.session import create_local_df

ABSENT = object()


def utc_time(time_str: str, day: str = "2024-03-06") -> datetime:
    """Parse a full ISO timestamp, or a time of day on ``day``, as a UTC datetime."""
    return utc(time_str if "-" in time_str else f"{day} {time_str}")


def make_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from dicts. Ids and offsets default to the 1-based row number, other columns to null."""
    rows_with_ids = [
        {"id": row_number, "msg_offset": row_number, **row}
        for row_number, row in enumerate(rows, 1)
    ]
    return create_local_df(
        spark,
        [[row.get(name) for name in schema.names] for row in rows_with_ids],
        schema,
    )


def make_quote(time: str, ask: float, **columns) -> dict:
    defaults = {
        "askqty": 1.0,
        "bidprice": ask,
        "bidqty": 1.0,
        "symbol": "BTCUSDT".ljust(15),
    }
    return {"timestamp": utc_time(time), "askprice": ask, **defaults, **columns}


def post(time: str, text: str = "bitcoin", **columns) -> dict:
    return {"timestamp": utc_time(time), "text": text, **columns}


def make_trend_row(
    time: str, is_uptrend: bool, avg_ask_price: float = 1.0, **columns
) -> dict:
    return {
        "timestamp": utc_time(time),
        "asktrend": is_uptrend,
        "avgaskprice": avg_ask_price,
        **columns,
    }


def quotes(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, QUOTES.schema, rows)


def posts(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, POSTS.schema, rows)


def trend(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, TREND.schema, rows)


def _json(keys: dict) -> str:
    return json.dumps(
        {key: value for key, value in keys.items() if value is not ABSENT}
    )


def quote_json(time: datetime = utc_time("10:00"), **keys) -> str:
    """Build a quote JSON payload with valid defaults. ``keys`` override fields; pass ``ABSENT`` to omit one."""
    defaults = {
        "u": 7,
        "s": "BTCUSDT",
        "b": "1.00000000",
        "B": "2.00000000",
        "a": "3.00000000",
        "A": "4.00000000",
    }
    return _json({**defaults, "timestamp": time.timestamp(), **keys})


def post_json(time: datetime = utc_time("10:00"), **keys) -> str:
    """Build a post JSON payload with valid defaults. ``keys`` override fields; pass ``ABSENT`` to omit one."""
    defaults = {
        "id": 1234567890123456789,
        "id_str": "1234567890123456789",
        "text": "Bitcoin is rising",
    }
    return _json(
        {
            **defaults,
            "timestamp_ms": str(micros(time - EPOCH) // 1000),
            "receivedat": time.timestamp(),
            **keys,
        }
    )


def make_message(
    payload: str | bytes | None, appended_at: datetime = utc_time("10:00"), **columns
) -> dict:
    return {
        "appendedat": appended_at,
        "value": payload.encode() if isinstance(payload, str) else payload,
        **columns,
    }


def messages(spark: SparkSession, *payloads: str | bytes | None) -> DataFrame:
    return make_df(
        spark, MESSAGE_SCHEMA, [make_message(payload) for payload in payloads]
    )
