"""Test reports on small synthetic datasets against hand-calculated results."""

import math
from datetime import date

import pytest
from pytest import approx

from tests.archives import write_archive
from tests.builders import (
    utc_time,
    make_message,
    make_trend_row,
    post,
    post_json,
    make_quote,
    quote_json,
)
from tests.compare import collect_sorted_tuples
from tickmood.functions.times import SECOND
from tickmood.plans import feeds, monitoring, predictions, storage, text, trend

DAY = date(2024, 3, 6)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a job on an archive of the given rows. IDs and offsets are sequential by default."""

    def run_job(job, **tables):
        indexed_tables = {
            name: [
                {"id": n, "msg_offset": n, **row} for n, row in enumerate(tables[name])
            ]
            for name in tables
        }
        return collect_sorted_tuples(
            job(spark, write_archive(tmp_path, **indexed_tables))
        )

    return run_job


def make_delayed_quote(time: str, delay: float | None) -> dict:
    return make_quote(
        time,
        1.0,
        processedat=None if delay is None else utc_time(time) + delay * SECOND,
    )


def make_received_post(time: str, delay: float | None = None) -> dict:
    return post(
        "00:00",
        receivedat=utc_time(time),
        processedat=None if delay is None else utc_time(time) + delay * SECOND,
    )


def make_scored_posts(time: str, *predicted_labels: bool | None) -> list[dict]:
    return [post(time, prediction=label) for label in predicted_labels]


def test_rate_summary(report):
    quotes = [
        make_quote(time, 1.0)
        for time in ("10:00", "10:01", "10:01:59", "10:05", "10:05")
    ]
    rows = report(
        monitoring.rate_summary,
        price_quotes=quotes,
        social_posts=[make_received_post("11:00:30"), post("11:00")],
    )
    assert rows == [
        ("posts", 1, 1, 1.0, 1, utc_time("11:00")),
        ("quotes", 5, 3, approx(5 / 3), 2, utc_time("10:01")),
    ]


def test_delay_summary(report):
    quotes = [make_delayed_quote("10:00", delay) for delay in (0.5, -1, 2, None)]
    rows = report(
        monitoring.delay_summary,
        price_quotes=quotes,
        social_posts=[make_received_post("10:00")],
    )
    assert rows == [("posts", 1, 0, None, None), ("quotes", 4, 3, 0.5, 2.0)]


def test_delay_spikes(report):
    delays = [("2024-03-05 23:59", 9), ("2024-03-05 23:59", -1)]
    delays += [("00:00", 3), ("00:01", None), ("00:02", 2.5), ("00:03", 2)]
    rows = report(
        monitoring.delay_spikes,
        price_quotes=[make_delayed_quote(*pair) for pair in delays],
    )
    assert rows == [
        ("quotes", utc_time("2024-03-05 23:59"), 2, 3, 9.0),
        ("quotes", utc_time("00:02"), 1, 1, 2.5),
    ]


def test_rate_delay_correlation(report):
    """Correlate message rates of 1, 2 and 3 with mean delays of 1, 3 and 2."""
    delays = [
        ("10:00", 1),
        ("10:01", 3),
        ("10:01", None),
        ("10:02", 0),
        ("10:02", 2),
        ("10:02", 4),
        ("10:03", None),
    ]
    quotes = [make_delayed_quote(*pair) for pair in delays]
    posts = [make_received_post("10:00", 1), make_received_post("10:01", 2)]
    rows = report(
        monitoring.rate_delay_correlation, price_quotes=quotes, social_posts=posts
    )
    assert rows == [("posts", DAY, 2, None), ("quotes", DAY, 3, approx(0.5))]


def test_feed_outages(report):
    quotes = [
        make_quote(time, 1.0) for time in ("10:00", "10:02", "10:02", "10:04:00.5")
    ]
    posts = [
        make_received_post("23:00"),
        make_received_post("2024-03-07 01:00"),
        post("05:00"),
    ]
    assert report(monitoring.feed_outages, price_quotes=quotes, social_posts=posts) == [
        ("posts", utc_time("23:00"), utc_time("2024-03-07 01:00"), 7200.0),
        ("quotes", utc_time("10:02"), utc_time("10:04:00.5"), 120.5),
    ]


def test_post_delivery_lag(report):
    posts = [
        post("10:00", receivedat=utc_time("10:00") + lag * SECOND)
        for lag in (-0.2, 7, 7.9, 3600)
    ] + [post("10:00")]
    assert report(monitoring.post_delivery_lag, social_posts=posts) == [
        (-1, 1, 0.25),
        (7, 2, 0.75),
        (3600, 1, 1.0),
    ]


def test_audit_stored_tables(report):
    quotes = [
        make_quote("10:00", 1.0, id=1),
        make_quote("10:00", 0.0, id=1),
        make_delayed_quote("10:00", -1),
    ]
    quotes.append(make_quote("10:01", math.nan, symbol="X" * 16))
    history = [
        make_trend_row("10:00", False, 5.0),
        make_trend_row("10:01", False, 5.0),
        make_trend_row("10:02", True, 4.0),
    ]
    history.append(make_trend_row("10:04", True))
    posts = [
        post("10:00"),
        post("10:00", prediction=True, processedat=utc_time("09:00")),
        make_received_post("10:00", -2),
    ]
    assert report(
        storage.audit_stored_tables,
        price_quotes=quotes,
        social_posts=posts,
        trend_history=history,
    ) == [
        ("price_quotes", "bad_price", 2),
        ("price_quotes", "long_symbol", 1),
        ("price_quotes", "negative_delay", 1),
        ("price_quotes", "repeated_content", 1),
        ("price_quotes", "repeated_key", 1),
        ("price_quotes", "unstamped", 3),
        ("social_posts", "negative_delay", 1),
        ("social_posts", "repeated_content", 1),
        ("social_posts", "repeated_key", 0),
        ("social_posts", "unstamped", 1),
        ("trend_history", "repeated_key", 0),
        ("trend_history", "wrong_flag", 1),
    ]


def test_feed_quality_by_hour(report):
    deliveries = [(1, "10:01"), (2, "10:01:01"), (1, "11:00"), (3, "09:59")]
    quotes = [
        make_message(quote_json(u=update_id), utc_time(time))
        for update_id, time in deliveries
    ] + [make_message("{oops")]
    assert report(
        feeds.feed_quality_by_hour,
        quote_messages=quotes,
        post_messages=[make_message(post_json())] * 2,
    ) == [
        ("posts", utc_time("10:00"), 2, 0, 0, 0, 1),
        ("quotes", utc_time("09:00"), 1, 0, 0, 1, 0),
        ("quotes", utc_time("10:00"), 3, 1, 1, 0, 0),
        ("quotes", utc_time("11:00"), 1, 0, 1, 0, 1),
    ]


def test_grace_period_effect(report):
    """The quote arriving 30 seconds late flips the first trend flag; the one 300 seconds late adds the second row."""
    deliveries = [("10:00", 5, 0), ("10:01", 4, 0), ("10:01", 8, 30), ("10:02", 1, 300)]
    quotes = [
        make_message(quote_json(utc_time(time), a=ask), utc_time(time) + lag * SECOND)
        for time, ask, lag in deliveries
    ]
    expected = [
        (1, 2, 2, 1, 1),
        (10, 2, 2, 1, 1),
        (60, 1, 2, 1, 0),
        (600, 0, 2, 0, 0),
        (3600, 0, 2, 0, 0),
    ]
    assert report(trend.grace_period_effect, quote_messages=quotes) == expected


def test_late_quote_effect(report):
    quote_specs = [
        ("10:00", 2.0, None),
        ("10:00", 4.0, utc_time("10:00:59")),
        ("10:00", 9.0, utc_time("10:01")),
    ]
    quote_specs.append(("10:01", 7.0, utc_time("12:00")))
    quotes = [
        make_quote(time, ask, processedat=processed_at)
        for time, ask, processed_at in quote_specs
    ] + [make_quote("10:02", 1.0)]
    rows = report(trend.late_quote_effect, price_quotes=quotes)
    assert rows == [
        ("BTCUSDT", utc_time("10:00"), 3, 1, 3.0, 5.0),
        ("BTCUSDT", utc_time("10:01"), 1, 1, None, 7.0),
    ]


def test_minute_price_bars(report):
    quotes = [
        make_quote("10:00", 5.0, id=9, bidprice=4.0),
        make_quote("10:00", 3.0, id=8, bidprice=3.5),
        make_quote("10:00:30", 1.0),
    ]
    quotes += [
        make_quote("10:00:40", 2.0, bidprice=1.5),
        make_quote("10:00:50", 9.0, bidprice=math.nan),
    ]
    rows = report(trend.minute_price_bars, price_quotes=quotes)
    assert rows == [("BTCUSDT", utc_time("10:00"), 3.0, 5.0, 1.0, 2.0, 0.25, 4)]


def test_trend_by_bucket_width(report):
    asks = [
        ("10:50", 1.0),
        ("10:50", 1.0),
        ("10:54:59", 7.0),
        ("10:55", 3.0),
        ("11:00", 2.0),
    ]
    assert report(
        trend.trend_by_bucket_width, price_quotes=[make_quote(*pair) for pair in asks]
    ) == [
        ("BTCUSDT", 5, utc_time("10:50"), True, 3.0),
        ("BTCUSDT", 5, utc_time("10:55"), False, 3.0),
        ("BTCUSDT", 15, utc_time("10:45"), False, 3.0),
        ("BTCUSDT", 60, utc_time("10:00"), False, 3.0),
    ]


def test_trend_backlog(report):
    quotes = [
        make_quote(f"2024-03-07 {time}", 1.0)
        for time in ("23:00:59", "23:01", "23:01", "23:57:59", "23:58")
    ]
    rows = report(
        trend.trend_backlog,
        price_quotes=quotes,
        trend_history=[make_trend_row("2024-03-07 23:00", True)],
    )
    assert rows == [(utc_time("2024-03-07 23:00"), 3, 2, 58)]


def test_label_coverage(report):
    posts = [
        post(time)
        for time in (
            "09:00",
            "10:00",
            "10:00:59",
            "10:01",
            "10:01:30",
            "10:02:59",
            "10:03",
        )
    ]
    history = [make_trend_row("10:00", True), make_trend_row("10:02", False)]
    assert report(text.label_coverage, social_posts=posts, trend_history=history) == [
        (DAY, 7, 2, 1, 1, 3, 2)
    ]


def test_training_vocabulary(report):
    posts = [
        post("10:00", "Rises rising"),
        post("10:01", "the rise falls"),
        post("12:00", "moon"),
    ]
    posts += [post("10:01", "")] * 2
    history = [make_trend_row("10:00", True), make_trend_row("10:01", False)]
    rows = report(text.training_vocabulary, social_posts=posts, trend_history=history)
    assert rows == [("fall", 1, 1, 0, 0.0), ("rise", 3, 2, 1, 2.0)]


def test_unknown_word_share(report):
    posts = [
        post("10:00", "Bitcoin is rising moon"),
        post("10:59", "moon moon"),
        post("11:00", "the"),
    ]
    rows = report(text.unknown_word_share, social_posts=posts)
    assert rows == [
        (utc_time("10:00"), 2, 5, 3, 0.6, 1),
        (utc_time("11:00"), 1, 0, 0, None, 1),
    ]


def test_minute_vote_backtest(report):
    posts = (
        make_scored_posts("10:00", True, False, None)
        + make_scored_posts("10:01", False)
        + make_scored_posts("10:02", True)
        + make_scored_posts("10:05", None)
    )
    history = [make_trend_row(time, True) for time in ("10:00", "10:01", "10:05")]
    rows = report(
        predictions.minute_vote_backtest, social_posts=posts, trend_history=history
    )
    assert rows == [
        (utc_time("10:00"), 2, 1, True, True, 1.0),
        (utc_time("10:01"), 1, 0, False, False, 0.5),
    ]


def test_signal_price_correlation(report):
    """Correlate returns of 1, -0.5 and 1 with sentiment scores of 1, 0 and 1 and post volumes of 1, 2 and 1."""
    quotes = [make_quote(f"10:0{n}", ask) for n, ask in enumerate([1.0, 2.0, 1.0, 2.0])]
    posts = (
        make_scored_posts("10:00", True)
        + make_scored_posts("10:01", False, False)
        + make_scored_posts("10:02", True)
    )
    stats_by_offset = {
        -2: (1, None, None),
        -1: (2, approx(-1), approx(1)),
        0: (3, approx(1), approx(-1)),
    }
    expected = [
        (offset, *stats_by_offset.get(-abs(offset), (0, None, None)))
        for offset in range(-10, 11)
    ]
    assert (
        report(
            predictions.signal_price_correlation,
            price_quotes=quotes,
            social_posts=posts,
        )
        == expected
    )


def test_evaluate_stored_predictions(report):
    posts = (
        make_scored_posts("10:00", True, True, False, None)
        + make_scored_posts("10:01", True, False)
        + make_scored_posts("2024-03-07 10:00", True)
    )
    history = [
        make_trend_row("10:00", True),
        make_trend_row("10:01", False),
        make_trend_row("2024-03-07 10:00", True),
    ]
    assert report(
        predictions.evaluate_stored_predictions,
        social_posts=posts,
        trend_history=history,
    ) == [
        ("2024-03-06", 2, 1, 1, 1, approx(7 / 12)),
        ("2024-03-07", 1, 0, 0, 0, None),
        ("all", 3, 1, 1, 1, 0.625),
    ]


def test_simulate_trading(report):
    """A tied vote opens a long position at 10.1 and a second long signal holds it.

    The next signal expires without a quote, then the position reverses twice.
    """
    signals = [
        ("10:00", True),
        ("10:00:59", False),
        ("10:01", True),
        ("10:02", False),
        ("10:03", False),
        ("10:04", True),
    ]
    posts = [
        post("01:00", processedat=utc_time(time), prediction=is_up)
        for time, is_up in signals
    ] + make_scored_posts("10:00", False)
    prices = [
        ("10:01", 9.0, 0.0),
        ("10:01:05", 10.1, 10.0),
        ("10:01:05", 1.0, 1.0),
        ("10:02", 11.0, 11.0),
    ]
    prices += [("10:04", 10.5, 10.3), ("10:05", 10.4, 10.2)]
    quotes = [make_quote(time, ask, bidprice=bid) for time, ask, bid in prices]
    assert report(
        predictions.simulate_trading, social_posts=posts, price_quotes=quotes
    ) == [
        (utc_time("10:01:05"), "long", 10.1, utc_time("10:04"), 10.3, 0.2, 0.2),
        (utc_time("10:04"), "short", 10.3, utc_time("10:05"), 10.4, -0.1, 0.1),
        (utc_time("10:05"), "long", 10.4, None, None, None, None),
    ]


def test_account_track_record(report):
    def make_post_message(post_id, time, post_text, user, **extra_fields):
        return make_message(
            post_json(
                utc_time(time),
                id_str=str(post_id),
                text=post_text,
                user=user,
                **extra_fields,
            )
        )

    max_int64 = 2**63 - 1
    posts = [
        make_post_message(1, "10:00", "rising", {"id": 7, "screen_name": "old"}),
        make_post_message(
            2, "10:00", "falling", {"id": 7}, retweeted_status={"user": {"id": 7}}
        ),
        make_post_message(
            3,
            "10:09",
            "rising",
            {"id": 7, "screen_name": "new"},
            retweeted_status={"user": [1], "id": 2},
        ),
        make_post_message(1, "10:00", "rising", {"id": 7, "screen_name": "repeat"}),
        make_post_message(
            4,
            "10:00",
            "rising",
            '{"id": 7}',
            retweeted_status={"user": {"id": max_int64, "screen_name": "x"}},
        ),
        make_post_message(
            5, "10:09", "rising", {"screen_name": 5, "id": 8}, retweeted_status="gone"
        ),
        *(
            make_post_message(n, "10:00", "rising", {"id": invalid_id})
            for n, invalid_id in enumerate(["7", 7.0, 2**63, None], 6)
        ),
    ]
    quotes = [make_message(quote_json(utc_time(time))) for time in ("10:00", "10:01")]
    assert report(
        predictions.account_track_record, post_messages=posts, quote_messages=quotes
    ) == [
        (7, "new", 3, 1, 2, 1, 0.5),
        (8, None, 1, 0, 0, 0, None),
        (max_int64, None, 0, 1, 0, 0, None),
    ]
