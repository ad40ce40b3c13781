"""Decode, validate and encode messages in the wire formats of the quote and post feeds.

None of these functions shuffle, so they work on both batch and streaming DataFrames.
"""

from collections.abc import Iterable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    isnotnull,
    isnull,
    json_tuple,
    length,
    rtrim,
    size,
    struct,
    timestamp_seconds,
    to_json,
    when,
)

from tickmood.functions import json_values as js
from tickmood.functions.numbers import is_finite, format_price
from tickmood.functions.text import matched_terms
from tickmood.schemas import MAX_SYMBOL_LENGTH

# The instrument and keywords tracked by default.
DEFAULT_SYMBOL = "BTCUSDT"
DEFAULT_KEYWORDS = ("bitcoin",)

# How long after its event time a message may reach the topic before it counts as late.
QUOTE_GRACE = timedelta(seconds=60)
POST_GRACE = timedelta(minutes=10)

# Deduplication keys: the decoded columns that identify a redelivered message.
QUOTE_IDENTITY = ("symbol", "update_id")
POST_IDENTITY = ("post_id",)

# Numeric quote columns and their JSON keys. Price and quantity keys differ only by case.
QUOTE_NUMBERS = {"askprice": "a", "askqty": "A", "bidprice": "b", "bidqty": "B"}

# The declared JSON keys of a post message in wire order, mapped to the types they are archived as.
POST_KEYS = {
    "created_at": js.SCALAR,
    "id": js.LONG,
    "id_str": js.SCALAR,
    "text": js.SCALAR,
    "source": js.SCALAR,
    "truncated": js.BOOLEAN,
    "in_reply_to_status_id": js.SCALAR,
    "in_reply_to_status_id_str": js.SCALAR,
    "in_reply_to_user_id": js.SCALAR,
    "in_reply_to_user_id_str": js.SCALAR,
    "in_reply_to_screen_name": js.SCALAR,
    "user": js.ANY,
    "geo": js.ANY,
    "coordinates": js.ANY,
    "place": js.ANY,
    "contributors": js.ANY,
    "is_quote_status": js.SCALAR,
    "quote_count": js.INT,
    "reply_count": js.INT,
    "retweet_count": js.INT,
    "favorite_count": js.INT,
    "entities": js.ANY,
    "favorited": js.SCALAR,
    "retweeted": js.SCALAR,
    "possibly_sensitive": js.SCALAR,
    "filter_level": js.SCALAR,
    "lang": js.SCALAR,
    "timestamp_ms": js.EPOCH_MILLIS,
    "receivedat": js.EPOCH_SECONDS,
}


def decode_quotes(messages: DataFrame) -> DataFrame:
    """Parse quote messages into typed columns and add a rejection ``reason``, which is null for valid messages."""
    fields = {
        "update_id": ("u", js.BARE_LONG),
        "symbol": ("s", js.STRING),
        "timestamp": ("timestamp", js.EPOCH_SECONDS),
        **{name: (key, js.FINITE_NUMBER) for name, key in QUOTE_NUMBERS.items()},
    }
    symbol_too_long = length("symbol") > MAX_SYMBOL_LENGTH
    reason = _missing_field_reason("timestamp", *QUOTE_NUMBERS, "symbol").when(
        symbol_too_long, "symbol"
    )
    return _with_rejection_reason(js.parse_object(messages, "value", fields), reason)


def decode_posts(
    messages: DataFrame, **more_fields: tuple[str, js.FieldType]
) -> DataFrame:
    """Parse post messages into typed columns and add a rejection ``reason``, which is null for valid messages.

    Only the five core keys and ``more_fields`` are converted; use ``decode_all_post_fields`` for the rest.
    """
    fields = {
        "post_id": ("id_str", js.LONG),
        "numeric_id": ("id", js.LONG),
        "timestamp": ("timestamp_ms", js.EPOCH_MILLIS),
        "receivedat": ("receivedat", js.EPOCH_SECONDS),
        "text": ("text", js.STRING),
        **more_fields,
    }
    parsed = js.parse_object(messages, "value", fields).withColumn(
        "post_id", coalesce("post_id", "numeric_id")
    )
    return _with_rejection_reason(
        parsed.drop("numeric_id"), _missing_field_reason("timestamp", "text")
    )


def _missing_field_reason(*required_cols: str) -> Column:
    reason = when(~col("well_formed"), "malformed")
    for name in required_cols:
        reason = reason.when(isnull(name), name)
    return reason


def _with_rejection_reason(parsed: DataFrame, reason: Column) -> DataFrame:
    # Keep the raw payload only for rejected messages: it dominates row size and only the quarantine needs it.
    payload = when(isnotnull("reason"), col("value"))
    return (
        js.with_columns_evaluated_once(parsed, {"reason": reason})
        .withColumn("value", payload)
        .drop("well_formed")
    )


def prefilter_by_symbol(messages: DataFrame, symbol: str) -> DataFrame:
    """Filter unparsed messages to those containing ``symbol`` or an escape sequence that could encode it."""
    payload = col("value").cast("string")
    return messages.filter(payload.contains(symbol) | payload.contains("\\"))


def filter_valid_messages(decoded: DataFrame) -> DataFrame:
    """Return the messages that passed validation. The offset is used as ``id``, so ids are stable across replays."""
    return (
        decoded.filter(col("reason").isNull())
        .drop("reason", "value")
        .withColumn("id", col("msg_offset"))
    )


def rejected(decoded: DataFrame) -> DataFrame:
    """Return the invalid messages, each with its original payload and the first check that it failed."""
    return decoded.filter(col("reason").isNotNull()).select(
        "msg_offset", "appendedat", "value", "reason"
    )


def decode_all_post_fields(messages: DataFrame) -> DataFrame:
    """Parse well-formed post messages into one typed column per declared key; a bad value nulls only its column."""
    fields = {
        key.removesuffix("_ms"): (key, field_type)
        for key, field_type in POST_KEYS.items()
    }
    payload = col("value").cast("string")
    typed_cols = [
        (
            js.as_json_text(col(name), payload, key).alias(f"{name}_json")
            if field_type is js.ANY
            else name
        )
        for name, (key, field_type) in fields.items()
    ]
    return (
        js.parse_object(messages, "value", fields)
        .filter("well_formed")
        .select("msg_offset", "appendedat", *typed_cols)
    )


def relay_quotes(feed: DataFrame, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """Filter the feed to messages for ``symbol`` and set their ``timestamp`` field to the receipt time."""
    return (
        _add_receipt_timestamp(
            prefilter_by_symbol(feed, symbol), "s", stamp_key="timestamp"
        )
        .filter(col("s") == symbol)
        .drop("s")
    )


def relay_posts(
    feed: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Filter the feed to messages matching a keyword and set their ``receivedat`` field to the receipt time."""
    timestamped = _add_receipt_timestamp(feed, "text", stamp_key="receivedat")
    return timestamped.filter(size(matched_terms("text", keywords)) > 0).drop("text")


def route_posts(
    feed: DataFrame, terms_by_topic: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Like ``relay_posts``, but for several topics: return one row per message and matching ``topic``."""
    topics = (
        when(size(matched_terms("text", terms)) > 0, topic)
        for topic, terms in terms_by_topic.items()
    )
    timestamped = _add_receipt_timestamp(feed, "text", stamp_key="receivedat")
    return (
        timestamped.withColumn("topic", explode_outer(array(*topics)))
        .filter(isnotnull("topic"))
        .drop("text")
    )


def _add_receipt_timestamp(
    feed: DataFrame, filter_key: str, stamp_key: str
) -> DataFrame:
    """Write the receipt time to ``stamp_key`` in each JSON payload and extract ``filter_key`` as a column.

    Messages without a string under ``filter_key`` are dropped.
    """
    payload = col("value").cast("string")
    parsed = js.parse_object(
        feed,
        "value",
        {filter_key: (filter_key, js.STRING), "stamp": (stamp_key, js.ANY)},
    )
    updated_payload = js.set_number(
        payload,
        stamp_key,
        js.epoch_seconds_text("appendedat"),
        has_value=isnotnull("stamp"),
    )
    filtered = parsed.filter(isnotnull(filter_key))
    return filtered.select(
        "msg_offset",
        "appendedat",
        updated_payload.cast("binary").alias("value"),
        filter_key,
    )


def encode_quotes(quotes: DataFrame) -> DataFrame:
    """Serialize stored quotes as wire messages, dropping those with non-finite numbers that JSON cannot represent."""
    body = struct(
        col("id").alias("u"),
        rtrim("symbol").alias("s"),
        *(
            format_price(col(name)).alias(QUOTE_NUMBERS[name])
            for name in ("bidprice", "bidqty", "askprice", "askqty")
        ),
    )
    value = js.append_member(
        to_json(body), "timestamp", js.epoch_seconds_text("timestamp")
    )
    for name in QUOTE_NUMBERS:
        quotes = quotes.filter(is_finite(name))
    return quotes.select(
        col("id").alias("msg_offset"),
        col("timestamp").alias("appendedat"),
        value.cast("binary").alias("value"),
    )


def parse_quote_wire_fields(messages: DataFrame) -> DataFrame:
    """Parse messages from ``encode_quotes``, keeping prices and quantities as the strings a consumer receives."""
    names = (
        "id",
        "symbol",
        "bid_text",
        "bid_qty_text",
        "ask_text",
        "ask_qty_text",
        "timestamp",
    )
    value = col("value").cast("string")
    fields = messages.select(
        value,
        json_tuple(value, "u", "s", "b", "B", "a", "A", "timestamp").alias(*names),
    )
    return fields.select(
        col("id").cast("long"),
        "value",
        *names[1:-1],
        timestamp_seconds(col("timestamp").cast("decimal(20,6)")).alias("timestamp"),
    )
