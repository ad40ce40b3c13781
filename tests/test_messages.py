"""Tests for message encoding, decoding and relaying. Malformed payloads are synthetic."""

import json
import math
import re
from decimal import Decimal

import pytest

from tests.builders import (
    ABSENT,
    utc_time,
    messages,
    post_json,
    make_quote,
    quote_json,
    quotes,
)
from tests.compare import collect_records, collect_sorted_tuples
from tickmood.functions.times import EPOCH, MICROSECOND, micros
from tickmood.operators import messages as wire
from tickmood.plans import feeds
from tickmood.sources.archive import Archive

MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "5",
    "[]",
    f"[{quote_json()}]",
    quote_json()[:-1],
    quote_json() + " tail",
    quote_json() + "}",
    quote_json() + ",null]} junk",
    post_json() + ",null]} junk",
    quote_json() + ',null],"x":[0',
    quote_json() + ',{}],"x":[0',
    '0],"_items":[' + quote_json(),
    quote_json() + quote_json(),
    quote_json() + "," + quote_json(),
    quote_json().replace('"', "'"),
    quote_json(extra=math.nan),
    quote_json().replace("}", ",}"),
    quote_json(extra="é").encode().replace(b"\\u00e9", b"\xe9"),
]

QUOTE_REJECTION_REASONS = {
    quote_json(): None,
    f" {quote_json()}\n": None,
    quote_json(u=ABSENT, a=0, A=-1.5, b="1e3", timestamp="5", depth={"a": "x"}): None,
    quote_json(s="€" * 15): None,
    quote_json(timestamp=253402300799.5): None,
    "{}": "timestamp",
    quote_json(timestamp=253402300800, a=None): "timestamp",
    quote_json(timestamp="-0.0000001"): "timestamp",
    quote_json(timestamp="1e-999999999"): "timestamp",
    quote_json(timestamp=1e300): "timestamp",
    quote_json(timestamp=True): "timestamp",
    quote_json(a=ABSENT): "askprice",
    quote_json(a="NaN", s=None): "askprice",
    quote_json(a="1f"): "askprice",
    quote_json(a="0x1p3"): "askprice",
    quote_json(A="1e999"): "askqty",
    quote_json(A=ABSENT): "askqty",
    quote_json(b="-Infinity"): "bidprice",
    quote_json(b=[1]): "bidprice",
    quote_json(B=""): "bidqty",
    quote_json(B=True): "bidqty",
    quote_json(s="X" * 16): "symbol",
    quote_json(s=123): "symbol",
    quote_json(s=ABSENT, S="BTCUSDT"): "symbol",
}

POST_REJECTION_REASONS = {
    post_json(text=""): None,
    post_json(timestamp_ms=0, receivedat="soon", id="x", id_str=[]): None,
    post_json(timestamp_ms="-1", text=None): "timestamp",
    post_json(timestamp_ms=1709719200000.5): "timestamp",
    post_json(timestamp_ms=253402300800000): "timestamp",
    post_json(timestamp_ms=10**30): "timestamp",
    post_json(timestamp_ms=ABSENT, limit={"timestamp_ms": "5"}): "timestamp",
    post_json(text=5): "text",
    post_json(text={"text": "x"}): "text",
    post_json(text=ABSENT, Text="x", retweeted_status={"text": "x"}): "text",
}


def exact(text):
    """Parse JSON without losing numeric precision; return None for invalid input."""
    try:
        return json.loads(text, parse_float=Decimal)
    except (TypeError, ValueError):
        return None


def parse_json_objects(messages_df):
    parsed = ((row, exact(row["value"])) for row in collect_records(messages_df))
    return [(row, body) for row, body in parsed if isinstance(body, dict)]


def to_epoch_seconds(timestamp):
    return Decimal(micros(timestamp - EPOCH)).scaleb(-6)


@pytest.mark.parametrize(
    "decode, reasons",
    [
        (wire.decode_quotes, QUOTE_REJECTION_REASONS),
        (wire.decode_posts, POST_REJECTION_REASONS),
    ],
)
def test_decode_reports_first_matching_rejection_reason(spark, decode, reasons):
    expected = {**dict.fromkeys(MALFORMED_PAYLOADS, "malformed"), **reasons}
    actual = [
        row["reason"] for row in collect_records(decode(messages(spark, *expected)))
    ]
    assert dict(zip(expected, actual)) == expected


def test_json_keys_are_case_sensitive(spark):
    decoded_df = wire.decode_quotes(messages(spark, quote_json()))
    assert collect_sorted_tuples(
        decoded_df, "bidprice", "bidqty", "askprice", "askqty"
    ) == [(1.0, 2.0, 3.0, 4.0)]


def test_timestamps_are_truncated_to_exact_microseconds(spark):
    micros_by_literal = {
        "1709719200.0000019": 1,
        "1709719200.99999999": 999_999,
        "1.709719200000003e9": 3,
        '"1709719200"': 0,
    }
    payloads = [
        quote_json(timestamp="TIME").replace('"TIME"', literal)
        for literal in micros_by_literal
    ]
    actual = [
        row["timestamp"]
        for row in collect_records(wire.decode_quotes(messages(spark, *payloads)))
    ]
    assert actual == [
        utc_time("10:00") + microseconds * MICROSECOND
        for microseconds in micros_by_literal.values()
    ]


def test_invalid_field_does_not_affect_other_columns(spark):
    fields = {
        "reply_count": "many",
        "quote_count": 2**31,
        "retweet_count": "4",
        "truncated": 1,
        "lang": {"a": 1},
    }
    fields |= {
        "user": "bob",
        "geo": None,
        "favorited": False,
        "in_reply_to_user_id": 2**63 - 1,
    }
    fields |= {
        "coordinates": {"coordinates": "x", "at": [79.0, -2.9]},
        "place": "{}",
        "entities": 5,
    }
    (row,) = collect_records(
        wire.decode_all_post_fields(messages(spark, post_json(**fields), "{oops"))
    )
    assert {name: value for name, value in row.items() if value is not None} == {
        "msg_offset": 1,
        "appendedat": utc_time("10:00"),
        "id": 1234567890123456789,
        "id_str": "1234567890123456789",
        "text": "Bitcoin is rising",
        "in_reply_to_user_id": "9223372036854775807",
        "user_json": '"bob"',
        "coordinates_json": '{"coordinates":"x","at":[79.0,-2.9]}',
        "place_json": '"{}"',
        "entities_json": "5",
        "retweet_count": 4,
        "favorited": "false",
        "timestamp": utc_time("10:00"),
        "receivedat": utc_time("10:00"),
    }


def test_archived_fields_match_source_messages(spark, archive_dir):
    archived_by_offset = {
        row["msg_offset"]: row
        for row in collect_records(feeds.decode_post_fields(spark, archive_dir))
    }
    source_messages = parse_json_objects(Archive(spark, archive_dir).post_messages())
    assert len(archived_by_offset) == len(source_messages)
    for message, body in source_messages:
        row = archived_by_offset[message["msg_offset"]]
        assert row["id"] == body.get("id")
        assert row["text"] == (None if body.get("text") is None else str(body["text"]))
        for key in ("user", "geo", "coordinates", "place", "contributors", "entities"):
            assert exact(row[f"{key}_json"]) == body.get(key)


def test_relay_replaces_only_top_level_timestamp(spark):
    payloads = [
        '{"s": "BTCUSDT", "x": 1.0, "big": 0.12345678901234567890123, "n": null, "timestamp": 5}',
        '{"timestamp": "soon", "s": "BTCUSDT", "Timestamp": 2}',
        '{"s": "BTCUSDT", "note": "} \\"timestamp\\": 1", "depth": {"timestamp": 1}} ',
        '{"s": "BTCUSDT", "depth": {"timestamp": 1}, "timestamp": 2, "n": null, "a": 1, "A": "1"}',
        '{"s": "BTCUSDT", "timestamp": {"seconds": [1, {}]}}',
        '{"s": "BTCUSDT", "timestamp": 1, "timestamp": null}',
        '{"s": "\\u0042TCUSDT", "\\u0074imestamp": 1, "depth": {"timestamp": 2}}',
    ]
    ignored_payloads = [
        '{"s": "btcusdt"}',
        '{"s": "BTCUSDT "}',
        '{"depth": {"s": "BTCUSDT"}}',
        '{"s": "BTCUSDT"',
        None,
    ]
    relayed = [
        row["value"].decode()
        for row in collect_records(
            wire.relay_quotes(messages(spark, *payloads, *ignored_payloads))
        )
    ]
    assert list(map(exact, relayed)) == [
        {**exact(text), "timestamp": 1709719200} for text in payloads
    ]
    assert relayed[0] == payloads[0].replace(
        '"timestamp": 5', '"timestamp":1709719200.000000'
    )
    assert relayed[5].count("timestamp") == 1


def test_relay_preserves_other_fields_verbatim_with_nested_timestamp(spark):
    other_fields = [
        '"s":"BTCUSDT", "huge": 1e400,"depth":{"timestamp":1},"digits":'
        + "1234567890" * 4
        + "123",
        '"depth":{"timestamp":1,"timestamp":[{"timestamp":2}]},"s":"BTCUSDT"',
        '"s":"BTCUSDT","é":"\\\\","🚀":"\\",\\"timestamp\\":[{","long":"'
        + "\\n" * 50_000
        + '","x":["timestamp"]',
    ]
    timestamp_fields = [
        '"timestamp" : 5',
        '"timestamp":{"a":1,"a":2}',
        '"ti\\u006Destamp":null',
    ]
    payloads = [
        f" {{ {timestamp_field} ,{fields}}} "
        for fields in other_fields
        for timestamp_field in timestamp_fields
    ]
    relayed = [
        row["value"].decode()
        for row in collect_records(wire.relay_quotes(messages(spark, *payloads)))
    ]
    assert relayed == [
        f'{{{fields},"timestamp":1709719200.000000}}'
        for fields in other_fields
        for _ in timestamp_fields
    ]


def test_malformed_messages_are_never_published(spark):
    assert wire.relay_quotes(messages(spark, *MALFORMED_PAYLOADS)).isEmpty()
    assert wire.relay_posts(messages(spark, *MALFORMED_PAYLOADS)).isEmpty()


def test_quote_feed_filters_by_symbol_and_sets_timestamp(spark, archive_dir):
    expected = {
        row["msg_offset"]: (
            {**body, "timestamp": to_epoch_seconds(row["appendedat"])},
            row["appendedat"],
            body.get("u"),
        )
        for row, body in parse_json_objects(
            Archive(spark, archive_dir).quote_messages()
        )
        if body.get("s") == "BTCUSDT"
    }
    published = collect_sorted_tuples(feeds.publish_quote_feed(spark, archive_dir))
    assert [
        (offset, (exact(value), *rest)) for offset, value, *rest in published
    ] == sorted(expected.items())


def test_post_feed_filters_by_keyword_and_sets_receivedat(spark, archive_dir):
    expected = {
        row["msg_offset"]: (
            {**body, "receivedat": to_epoch_seconds(row["appendedat"])},
            body["text"],
            row["appendedat"],
        )
        for row, body in parse_json_objects(Archive(spark, archive_dir).post_messages())
        if isinstance(body.get("text"), str)
        and "bitcoin" in re.findall(r"\w+", body["text"].lower())
    }
    published = collect_sorted_tuples(feeds.publish_post_feed(spark, archive_dir))
    assert [
        (offset, (exact(value), *rest)) for offset, value, *rest in published
    ] == sorted(expected.items())


def test_verbose_relay_prints_every_message(spark, awkward, capsys):
    published = collect_sorted_tuples(
        feeds.publish_quote_feed(spark, awkward, verbose=True), "value"
    )
    assert sorted(capsys.readouterr().out.splitlines()) == [
        value for (value,) in published
    ]


def test_numbers_are_formatted_with_eight_decimal_places(spark):
    expected_text_by_ask = {
        0.0: "0.00000000",
        1e-8: "0.00000001",
        -1e-9: "0.00000000",
        -0.123456786: "-0.12345679",
        9999999.99999999: "9999999.99999999",
        1e25: "10000000000000000000000000.00000000",
    }
    encoded_df = wire.encode_quotes(
        quotes(
            spark,
            *(
                make_quote("1969-12-31 23:59:59.75", ask)
                for ask in expected_text_by_ask
            ),
        )
    )
    parsed_rows = collect_records(wire.parse_quote_wire_fields(encoded_df))
    assert [row["ask_text"] for row in parsed_rows] == list(
        expected_text_by_ask.values()
    )
    assert {row["timestamp"] for row in parsed_rows} == {
        utc_time("1969-12-31 23:59:59.75")
    }


def test_exported_quotes_round_trip(spark, archive_dir):
    stored_rows = collect_sorted_tuples(
        Archive(spark, archive_dir).quotes(),
        "id",
        "symbol",
        "timestamp",
        *wire.QUOTE_NUMBERS,
    )
    expected = [
        (row[0], row[1].rstrip(" "), *row[2:])
        for row in stored_rows
        if all(map(math.isfinite, row[3:]))
    ]
    decoded_df = wire.decode_quotes(
        feeds.export_quotes_as_messages(spark, archive_dir).select("value")
    )
    assert (
        collect_sorted_tuples(
            decoded_df, "update_id", "symbol", "timestamp", *wire.QUOTE_NUMBERS
        )
        == expected
    )
