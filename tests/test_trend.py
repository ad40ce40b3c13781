import math

import pytest

from tests.builders import (
    utc_time,
    make_trend_row,
    post,
    posts,
    make_quote,
    quotes,
    trend,
)
from tests.compare import collect_sorted_tuples
from tickmood.jobs.trend_upkeep import refresh_trend, repair_trend
from tickmood.operators.labels import label_posts
from tickmood.operators.prices import compute_price_moves
from tickmood.operators.trend import (
    compute_bucket_means,
    compute_minute_trend,
    filter_priced_quotes,
)
from tickmood.sources.store import Store

MORNING_QUOTES = [
    make_quote("10:00:00", 100.0),
    make_quote("10:00:59.999999", 102.0),
    make_quote("10:01:00", 101.0),
    make_quote("10:01:30", math.nan),
    make_quote("10:02:30", 99.0),
    make_quote("10:03:00", 500.0, symbol="btcusdt"),
    make_quote("10:04:10", 98.0),
    make_quote("10:05:20", 105.0),
    make_quote("10:06:05", 104.0),
]
MORNING_TREND = [
    (utc_time("10:00"), True, 101.0),
    (utc_time("10:01"), False, 101.0),
    (utc_time("10:04"), True, 98.0),
    (utc_time("10:05"), False, 105.0),
]


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.quotes.append(quotes(spark, *MORNING_QUOTES))
    return store


def test_trend_treats_ties_as_up_and_does_not_span_gaps(spark):
    assert (
        collect_sorted_tuples(
            compute_minute_trend(
                filter_priced_quotes(quotes(spark, *MORNING_QUOTES), "BTCUSDT")
            )
        )
        == MORNING_TREND
    )


def test_means_are_compared_exactly_at_any_magnitude(spark):
    cases = {
        "doubles say down": ([0.1, 0.2], [0.15], True),
        "one tick in three": ([1.0, 1.0, 1.00000001], [1.0], False),
        "below a tick": ([1.000000004], [1.0], True),
        "large tie": ([1e15, 0.1, 0.2], [1e15, 0.15, 0.15], True),
        "large, one tick": ([1e15, 0.00000002], [1e15, 0.00000001], False),
        "beyond decimals, up": ([1e200], [1e300], True),
        "beyond decimals, down": ([1e300], [5.0], False),
    }
    rows = [
        make_quote(time, ask, symbol=name)
        for name, (first_asks, second_asks, _) in cases.items()
        for time, asks in (("10:00", first_asks), ("10:01", second_asks))
        for ask in asks
    ]
    flags = collect_sorted_tuples(
        compute_minute_trend(quotes(spark, *rows), by=["symbol"]), "symbol", "asktrend"
    )
    assert dict(flags) == {name: is_up for name, (_, _, is_up) in cases.items()}


def test_means_preserve_prices_not_representable_in_ticks(spark):
    quotes_df = quotes(
        spark,
        make_quote("10:00", 1e-10),
        make_quote("10:00", 3e-10),
        make_quote("10:01", 1e300),
        make_quote("10:01", 0.0),
    )
    assert [
        mean
        for (mean,) in collect_sorted_tuples(
            compute_bucket_means(quotes_df), "avgaskprice"
        )
    ] == pytest.approx([2e-10, 5e299], abs=0)


def test_refresh_appends_only_newly_closed_minutes(store):
    expected_by_run_time = {
        "10:02:40": ["10:00"],
        "10:05:30": ["10:01"],
        "10:06:10": ["10:04"],
        "10:06:50": [],
        "10:07:00": ["10:05"],
    }
    for run_time, minutes in expected_by_run_time.items():
        appended_df = refresh_trend(store.trend, store.quotes.read, utc_time(run_time))
        assert collect_sorted_tuples(appended_df, "timestamp") == [
            (utc_time(time),) for time in minutes
        ]
    assert refresh_trend(store.trend, store.quotes.read, utc_time("10:07")).isEmpty()
    assert collect_sorted_tuples(store.trend.read().drop("id")) == MORNING_TREND
    assert len(set(collect_sorted_tuples(store.trend.read(), "id"))) == len(
        MORNING_TREND
    )


def test_late_quote_updates_trend_only_on_repair(spark, store):
    store.trend.append(
        trend(
            spark,
            make_trend_row("09:00", True, id=50),
            make_trend_row("10:00", True, 101.0, id=7),
        )
    )
    store.quotes.append(quotes(spark, make_quote("10:00:30", 401.0, id=99)))
    refresh_trend(store.trend, store.quotes.read, utc_time("10:03"))
    assert (7, utc_time("10:00"), True, 101.0) in collect_sorted_tuples(
        store.trend.read()
    )

    outcomes_df = repair_trend(store.trend, store.quotes.read())
    expected = [
        ("replaced", True),
        ("replaced", False),
        ("inserted", False),
        ("inserted", False),
    ]
    assert [row[1:] for row in collect_sorted_tuples(outcomes_df)] == expected
    repaired = collect_sorted_tuples(store.trend.read())
    assert repaired[:2] == [
        (7, utc_time("10:00"), False, 201.0),
        (50, utc_time("09:00"), True, 1.0),
    ]
    assert len({row[0] for row in repaired}) == len(repaired) == 5

    written_files = set(store.trend.read().inputFiles())
    repair_trend(store.trend, store.quotes.read())
    assert set(store.trend.read().inputFiles()) == written_files


def test_label_posts_joins_on_exact_minute(spark):
    times = ["10:00:00", "10:00:59.999", "10:01:00", "10:02:10", "10:04:30", "10:06:00"]
    trend_df = trend(
        spark,
        make_trend_row("10:00", True),
        make_trend_row("10:01", False),
        make_trend_row("10:04", True),
        make_trend_row("10:05", False),
    )
    labelled_df = label_posts(posts(spark, *map(post, times)), trend_df)
    assert collect_sorted_tuples(labelled_df, "id", "label") == [
        (1, 1),
        (2, 1),
        (3, 0),
        (5, 1),
    ]


def test_as_of_ask_breaks_ties_by_highest_id_and_expires(spark, as_if_large):
    quotes_df = quotes(
        spark,
        make_quote("10:00", 2.0, id=9),
        make_quote("10:00", 3.0, id=4),
        make_quote("10:06:00.001", 1.0, id=1),
    )
    moves_df = compute_price_moves(
        posts(spark, *map(post, ["09:59", "10:00", "10:05", "10:05:00.001"])), quotes_df
    )
    assert collect_sorted_tuples(moves_df.drop("timestamp")) == [
        (1, None, 2.0, None),
        (2, 2.0, 2.0, True),
        (3, 2.0, None, None),
        (4, None, 1.0, None),
    ]
