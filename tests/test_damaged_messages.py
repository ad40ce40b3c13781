"""Fuzz message handling with randomly corrupted synthetic payloads and compare it with a pure Python reference parser."""

import json
import math
import random
import re
from decimal import Decimal

import pytest

from tests.builders import messages, post_json, quote_json
from tests.compare import collect_records
from tickmood.functions.times import from_micros
from tickmood.operators import messages as wire

FRAGMENTS = [
    *'{}[]",:\\ \t\n-+.0e9aA\x00é',
    "null",
    "true",
    "NaN",
    "1e400",
    "\\u0041",
    "\\ud83d\\ude80",
    '"s":',
    "//",
]
VALUES = [
    None,
    True,
    0,
    -1,
    1.5,
    10**20,
    10**60,
    "",
    "x",
    " 7",
    "7.",
    ".5",
    "1_0",
    "٣",
    "+7",
    "1e3",
    [],
    [7],
    {"a": 7},
]
NUMBER = re.compile(r"\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*", re.ASCII)
INTEGER = re.compile(r"\s*[-+]?\d+\s*", re.ASCII)


def generate_corrupted_messages(build, keys, count=6000):
    rng = random.Random(11)
    for _ in range(count):
        text = build(
            **{key: rng.choice(VALUES) for key in rng.sample(keys, rng.randrange(3))}
        )
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", *FRAGMENTS])
                + text[position + rng.choice([0, 1, 1, 5]) :]
            )
        yield text


def parse(text):
    def reject_constant(constant):
        raise ValueError(constant)

    def parse_decimal(literal):
        return Decimal(repr(float(literal)) if "e" in literal.lower() else literal)

    try:
        body = json.loads(
            text, parse_float=parse_decimal, parse_constant=reject_constant
        )
    except ValueError:
        return None
    return body if isinstance(body, dict) else None


def number(value, pattern=NUMBER):
    return (
        Decimal(str(value))
        if type(value) in (str, int, Decimal) and pattern.fullmatch(str(value))
        else None
    )


def parse_finite_number(value):
    return (
        float(parsed)
        if (parsed := number(value)) is not None and math.isfinite(parsed)
        else None
    )


def epoch_to_datetime(epoch, units_per_second):
    in_range = epoch is not None and 0 <= epoch < 253_402_300_800 * units_per_second
    return from_micros(int(epoch * (10**6 // units_per_second))) if in_range else None


def read_quote(body):
    symbol = body.get("s")
    return {
        "timestamp": epoch_to_datetime(number(body.get("timestamp")), 1),
        **{
            name: parse_finite_number(body.get(key))
            for name, key in wire.QUOTE_NUMBERS.items()
        },
        "symbol": symbol if isinstance(symbol, str) and len(symbol) <= 15 else None,
    }


def read_post(body):
    text = body.get("text")
    millis = number(body.get("timestamp_ms"), INTEGER)
    return {
        "timestamp": epoch_to_datetime(millis, 1000),
        "text": text if isinstance(text, str) else None,
    }


@pytest.mark.parametrize(
    "decode, build, keys, read",
    [
        (
            wire.decode_quotes,
            quote_json,
            ["u", "s", "a", "A", "b", "B", "timestamp", "other"],
            read_quote,
        ),
        (
            wire.decode_posts,
            post_json,
            ["id", "id_str", "text", "timestamp_ms", "receivedat", "other"],
            read_post,
        ),
    ],
    ids=["quotes", "posts"],
)
def test_decoding(spark, decode, build, keys, read):
    payloads = list(generate_corrupted_messages(build, keys))
    for payload, row in zip(
        payloads, collect_records(decode(messages(spark, *payloads))), strict=True
    ):
        expected = (
            {"malformed": None} if (body := parse(payload)) is None else read(body)
        )
        assert row["reason"] == next(
            (name for name, value in expected.items() if value is None), None
        ), payload
        assert row["reason"] or expected.items() <= row.items(), payload


def test_relaying(spark):
    payloads = list(
        generate_corrupted_messages(quote_json, ["u", "timestamp", "other"])
    )
    bodies = [
        body for body in map(parse, payloads) if body and body.get("s") == "BTCUSDT"
    ]
    relayed = [
        parse(row["value"])
        for row in collect_records(wire.relay_quotes(messages(spark, *payloads)))
    ]
    assert relayed == [{**body, "timestamp": 1709719200} for body in bodies]


def test_archiving(spark):
    payloads = list(generate_corrupted_messages(post_json, list(wire.POST_KEYS)))
    archived = collect_records(wire.decode_all_post_fields(messages(spark, *payloads)))
    users = [
        json.loads(payload).get("user")
        for payload in payloads
        if parse(payload) is not None
    ]
    assert [
        row["user_json"] and json.loads(row["user_json"]) for row in archived
    ] == users


def test_pathological_messages_do_not_crash_decoder(spark):
    reason_by_payload = {
        post_json(text="long " * 1_000_000): None,
        post_json(receivedat="9" * 5000, id_str="9" * 5000): None,
        post_json(receivedat="TWICE").replace('"TWICE"', '{"k": 1, "k": 2}'): None,
        post_json(other="DEEP").replace('"DEEP"', "[" * 200 + "]" * 200): None,
        "[" * 100_000: "malformed",
        '{"text":' * 100_000: "malformed",
    }
    assert [
        row.reason
        for row in wire.decode_posts(messages(spark, *reason_by_payload)).collect()
    ] == list(reason_by_payload.values())
