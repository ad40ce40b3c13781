"""Streams give the same tables whatever their batch boundaries, even if batches fail and are repeated."""

import random
from collections import Counter
from contextlib import suppress
from functools import partialmethod

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, udf

from tests.archives import write_archive
from tests.builders import utc_time, make_df, make_message, post_json, quote_json
from tests.compare import (
    assert_same_rows,
    collect_records,
    run_sql,
    collect_sorted_tuples,
)
from tests.test_against_sql import WALL_CLOCK_QUERIES, EXACT_MATCH_QUERIES
from tests.test_estimates import assert_frequent_tokens
from tickmood.functions.times import MINUTE, micros
from tickmood.ml.registry import read_model
from tickmood.plans import feeds, ingest, live_tables
from tickmood.schemas import MESSAGE_SCHEMA, SYMBOL_TREND
from tickmood.session import ROCKSDB_STATE_SETTINGS, settings_changed
from tickmood.sources.archive import Archive
from tickmood.sources.store import Store
from tickmood.sources.topics import FolderTopic
from tickmood.streaming.batches import (
    AVAILABLE_NOW_TRIGGER,
    await_queries,
    start_batches,
)
from tickmood.streaming.clock import Reading, TopicClock
from tickmood.streaming.ingest import ingest_quotes
from tickmood.streaming.replay import Replay
from tickmood.streaming.tallies import SLIDING_SIGNAL, maintain_sliding_signal
from tickmood.streaming.trend import (
    LABELLED_POSTS,
    UNCOUNTED_QUOTES,
    LabelStream,
    TrendStream,
)
from tickmood.streaming.unique import UNIQUE_POSTS, store_unique_posts


@pytest.fixture
def unreliable(monkeypatch):
    """Replay in three parts, and make every batch fail once after its writes, so that Spark runs it again."""
    failures = []

    def start_twice(stream, handle, *args, **kwargs):
        def handle_then_fail(batch):
            handle(batch)
            failures.append(batch.number)
            raise RuntimeError("lost before the commit")

        with suppress(StreamingQueryException):
            start_batches(stream, handle_then_fail, *args, **kwargs).awaitTermination()
        return start_batches(stream, handle, *args, **kwargs)

    for module in ("delay", "ingest", "relay", "tallies", "trend", "unique", "views"):
        monkeypatch.setattr(f"tickmood.streaming.{module}.start_batches", start_twice)
    monkeypatch.setattr(Replay, "run", partialmethod(Replay.run, parts=3))
    yield
    assert len(failures) >= 2


@pytest.fixture
def without_state_settings(spark, settings):
    """Leave the state store unconfigured, as in a session that ``build_session`` did not make."""
    settings(ROCKSDB_STATE_SETTINGS)
    for name in ROCKSDB_STATE_SETTINGS:
        spark.conf.unset(name)


@pytest.mark.parametrize(
    "job",
    [
        ingest.ingest_quotes,
        ingest.ingest_posts_scored,
        live_tables.stream_trend,
        live_tables.stream_label_posts,
        live_tables.stream_minute_means,
        live_tables.stream_latest_quotes,
        live_tables.stream_message_rates,
        live_tables.stream_moving_delay,
        live_tables.stream_sliding_signal,
        live_tables.stream_unique_quotes,
    ],
    ids=lambda job: job.__name__,
)
def test_repeated_batches_change_nothing(spark, awkward, unreliable, job):
    expected = run_sql(awkward, {**EXACT_MATCH_QUERIES, **WALL_CLOCK_QUERIES}[job])
    assert_same_rows(collect_records(job(spark, awkward).drop("processedat")), expected)


def test_a_repeated_batch_is_routed_once(spark, awkward, sample, unreliable):
    for folder in (awkward, sample):
        job = feeds.route_posts_by_terms
        assert_same_rows(
            collect_records(job(spark, folder)),
            run_sql(folder, EXACT_MATCH_QUERIES[job]),
        )


def test_a_lost_checkpoint_doubles_no_row(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"), {"maxFilesPerTrigger": "1"})
    store = Store(spark, str(tmp_path))
    for checkpoint, offsets in [("lost", [0, 1, 2]), ("new", [3])]:
        for offset in offsets:
            rows = [
                make_message(quote_json(), msg_offset=offset),
                make_message("{oops", msg_offset=offset + 10),
            ]
            topic.publish(
                make_df(spark, MESSAGE_SCHEMA, rows[: 1 + (offset > 0)]).coalesce(1)
            )
        await_queries(
            ingest_quotes(
                topic, store, str(tmp_path / checkpoint), AVAILABLE_NOW_TRIGGER
            )
        )
    assert collect_sorted_tuples(store.quotes.read(), "id") == [(0,), (1,), (2,), (3,)]
    assert collect_sorted_tuples(store.rejected_quotes.read(), "msg_offset") == [
        (11,),
        (12,),
        (13,),
    ]


def test_a_tally_refuses_the_totals_of_a_lost_checkpoint(spark, tmp_path, empty):
    topic = FolderTopic(str(tmp_path / "topic"))
    table = Store(spark, str(tmp_path)).table(SLIDING_SIGNAL)
    topic.publish(make_df(spark, MESSAGE_SCHEMA, [make_message(post_json())]))
    model = read_model(Archive(spark, empty))
    await_queries(
        maintain_sliding_signal(
            topic.stream(spark),
            model,
            table,
            str(tmp_path / "lost"),
            AVAILABLE_NOW_TRIGGER,
        )
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        await_queries(
            maintain_sliding_signal(
                topic.stream(spark),
                model,
                table,
                str(tmp_path / "new"),
                AVAILABLE_NOW_TRIGGER,
            )
        )
    assert collect_sorted_tuples(table.read(), "posts") == [(1,)] * 5


def test_a_replay_scans_the_archive_equally_often_for_any_number_of_parts(
    spark, tmp_path
):
    def rows_scanned(parts: int) -> int:
        seen = spark.sparkContext.accumulator(0)
        offset = udf(
            lambda number: seen.add(1) or number * 7 % 80, "long"
        ).asNondeterministic()
        archived = spark.range(80, numPartitions=1).select(
            offset("id").alias("msg_offset")
        )
        replay = Replay(archived, f"{tmp_path}/{parts}")
        for part in replay.in_parts(parts):
            delivered = collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/{parts}"))
            assert delivered == [(number,) for number in range(len(delivered))]
            assert len(delivered) == pytest.approx(80 * (part + 1) / parts, abs=2)
        return seen.value

    assert rows_scanned(2) == rows_scanned(8) > 0


def test_deduplication_decodes_once_and_keeps_its_state_on_disk_in_any_session(
    spark, tmp_path, settings
):
    on_heap = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    settings({"spark.sql.streaming.stateStore.providerClass": on_heap})
    topic = FolderTopic(str(tmp_path / "topic"))
    table = Store(spark, str(tmp_path)).table(UNIQUE_POSTS)
    topic.publish(make_df(spark, MESSAGE_SCHEMA, [make_message(post_json())] * 5))
    query = store_unique_posts(
        topic.stream(spark), table, str(tmp_path / "checkpoint"), AVAILABLE_NOW_TRIGGER
    )
    await_queries(query)
    assert sum(progress.numInputRows for progress in query.recentProgress) == 5
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == on_heap


def test_unique_posts_need_no_state_settings(spark, tmp_path, without_state_settings):
    rows = [
        make_message(post_json(id_str=post_id), msg_offset=offset)
        for offset, post_id in enumerate("787")
    ]
    stored = live_tables.stream_unique_posts(
        spark, write_archive(tmp_path, post_messages=rows)
    )
    assert collect_sorted_tuples(stored, "msg_offset", "post_id") == [(0, 7), (1, 8)]


def test_unique_quotes_need_no_state_settings(spark, tmp_path, without_state_settings):
    rows = [
        make_message(quote_json(u=update), msg_offset=offset)
        for offset, update in enumerate([7, 8, 7])
    ]
    stored = live_tables.stream_unique_quotes(
        spark, write_archive(tmp_path, quote_messages=rows)
    )
    assert collect_sorted_tuples(stored, "msg_offset", "update_id") == [(0, 7), (1, 8)]


def test_state_settings_are_unset_again_after_a_failed_start(
    spark, without_state_settings
):
    with pytest.raises(RuntimeError, match="cannot start"), settings_changed(
        spark, ROCKSDB_STATE_SETTINGS
    ):
        assert {
            name: spark.conf.get(name) for name in ROCKSDB_STATE_SETTINGS
        } == ROCKSDB_STATE_SETTINGS
        raise RuntimeError("cannot start")
    assert [spark.conf.get(name, None) for name in ROCKSDB_STATE_SETTINGS] == [
        None,
        None,
    ]


def test_a_restart_without_state_settings_remembers_the_posts(
    spark, tmp_path, without_state_settings
):
    topic = FolderTopic(str(tmp_path / "topic"))
    table = Store(spark, str(tmp_path)).table(UNIQUE_POSTS)
    for deliveries in ({0: "7"}, {1: "7", 2: "8"}):
        rows = [
            make_message(post_json(id_str=post_id), msg_offset=offset)
            for offset, post_id in deliveries.items()
        ]
        topic.publish(make_df(spark, MESSAGE_SCHEMA, rows))
        await_queries(
            store_unique_posts(
                topic.stream(spark),
                table,
                str(tmp_path / "checkpoint"),
                AVAILABLE_NOW_TRIGGER,
            )
        )
    assert collect_sorted_tuples(table.read(), "id", "post_id") == [(0, 7), (2, 8)]


def test_a_token_that_is_pruned_early_and_floods_later_is_reported(
    spark, tmp_path, unreliable
):
    rng, uses, rows = random.Random(6), Counter(), []
    for number in range(900):
        tokens = [f"rare{rng.randrange(10**6)}" for _ in range(30)] + [
            f"common{rng.randrange(3)}"
        ]
        tokens += ["flood"] if number % 40 == 0 or number >= 600 else []
        uses.update((utc_time("10:00"), token) for token in tokens)
        rows.append(make_message(post_json(text=" ".join(tokens)), msg_offset=number))
    reported = collect_sorted_tuples(
        live_tables.stream_frequent_words(
            spark, write_archive(tmp_path, post_messages=rows)
        )
    )
    assert_frequent_tokens(reported, uses)
    assert {row[1]: row[3] for row in reported}["flood"] < uses[
        utc_time("10:00"), "flood"
    ]


def test_a_small_batch_adds_one_file_however_it_was_divided(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    store = Store(spark, str(tmp_path / "store"))
    topic.publish(
        make_df(spark, MESSAGE_SCHEMA, [make_message(quote_json())] * 40).repartition(5)
    )
    await_queries(
        ingest_quotes(topic, store, str(tmp_path / "checkpoint"), AVAILABLE_NOW_TRIGGER)
    )
    assert store.quotes.read().count() == 40
    assert len(store.quotes.read().inputFiles()) == 1


def test_receipts_count_mixed_and_wholly_rejected_batches_and_skip_empty_ones(
    spark, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    store = Store(spark, str(tmp_path / "store"))
    receipts = []
    # The damaged payloads are made up for the test.
    mixed = [
        make_message(quote_json(), utc_time("10:02")),
        make_message(quote_json()),
        make_message("{"),
    ]
    for batch in (mixed, [], [make_message(None, utc_time("10:05"), msg_offset=9)]):
        topic.publish(make_df(spark, MESSAGE_SCHEMA, batch).repartition(3))
        await_queries(
            ingest_quotes(
                topic,
                store,
                str(tmp_path / "checkpoint"),
                AVAILABLE_NOW_TRIGGER,
                [receipts.append],
            )
        )
    counted = [
        (receipt.messages, receipt.rejected, receipt.last_appended)
        for receipt in receipts
    ]
    assert counted == [(3, 1, utc_time("10:02")), (1, 1, utc_time("10:05"))]
    assert (store.quotes.read().count(), store.rejected_quotes.read().count()) == (2, 2)


def test_a_later_copy_with_a_lower_offset_is_still_a_repeat(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    table = Store(spark, str(tmp_path)).table(UNIQUE_POSTS)
    for offsets in ([2**62 + 1, 2**62], [5]):
        topic.publish(
            make_df(
                spark,
                MESSAGE_SCHEMA,
                [make_message(post_json(), msg_offset=offset) for offset in offsets],
            )
        )
        await_queries(
            store_unique_posts(
                topic.stream(spark),
                table,
                str(tmp_path / "checkpoint"),
                AVAILABLE_NOW_TRIGGER,
            )
        )
    assert collect_sorted_tuples(table.read(), "id") == [(2**62,)]


def publish_quotes(spark, topic, *quotes):
    """Each quote is its own time, its ask and the time at which it was appended."""
    topic.publish(
        make_df(
            spark,
            MESSAGE_SCHEMA,
            [
                make_message(quote_json(utc_time(t), a=ask), utc_time(sent))
                for t, ask, sent in quotes
            ],
        )
    )


def test_trend_rows_appear_once_the_grace_period_is_over(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    table = Store(spark, str(tmp_path)).table(SYMBOL_TREND)
    uncounted = Store(spark, str(tmp_path)).table(UNCOUNTED_QUOTES)
    trend = TrendStream(table, uncounted, str(tmp_path / "checkpoint"))

    def after(*quotes):
        publish_quotes(spark, topic, *quotes)
        await_queries(trend.start(topic.stream(spark), AVAILABLE_NOW_TRIGGER))
        return collect_sorted_tuples(table.read(), "timestamp", "asktrend")

    from_the_future = ("2030-01-01 00:00", 1, "10:02")
    assert (
        after(
            ("10:00", 5, "10:00"),
            ("10:01", 6, "10:01"),
            from_the_future,
            ("10:02", 9, "10:02:59.999999"),
        )
        == []
    )
    just_in_time = ("10:01:59.999999", 1, "10:02:59.999999")
    assert after(just_in_time, ("10:03", 1, "10:03")) == [(utc_time("10:00"), False)]
    out_of_order = ("10:01", 900, "10:01")
    stamped_by_a_broken_clock = ("10:02", 900, "2999-01-01 00:00")
    assert after(out_of_order, stamped_by_a_broken_clock) == [
        (utc_time("10:00"), False)
    ]
    set_aside = [
        (utc_time("10:01"), "minute_closed"),
        (utc_time("10:02"), "beyond_grace"),
    ]
    assert collect_sorted_tuples(uncounted.read(), "timestamp", "reason") == set_aside
    for _ in range(2):
        trend.close()
    expected = [
        (utc_time("10:00"), False),
        (utc_time("10:01"), True),
        (utc_time("10:02"), False),
    ]
    assert collect_sorted_tuples(table.read(), "timestamp", "asktrend") == expected
    with pytest.raises(StreamingQueryException, match="was closed"):
        after(("10:09", 1, "10:09"))


def test_minutes_wait_for_a_lagging_partition(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    store = Store(spark, str(tmp_path))
    trend = TrendStream(
        store.table(SYMBOL_TREND),
        store.table(UNCOUNTED_QUOTES),
        str(tmp_path / "checkpoint"),
    )
    for ahead, behind in [("11:00", "10:00"), ("12:00", "10:01"), ("13:00", "10:30")]:
        publish_quotes(spark, topic, (ahead, 5, ahead), (behind, 5, behind))
        await_queries(
            trend.start(
                topic.stream(spark).withColumn("partition", col("msg_offset")),
                AVAILABLE_NOW_TRIGGER,
            )
        )
    assert collect_sorted_tuples(trend.table.read(), "timestamp") == [
        (utc_time("10:00"),)
    ]
    assert store.table(UNCOUNTED_QUOTES).read().isEmpty()


def test_the_clock_leaves_a_silent_partition_behind_and_never_goes_back():
    clock = TopicClock().advanced([Reading(0, 10, 0), Reading(1, 50, 0)], MINUTE)
    later = clock.advanced([Reading(1, 90, micros(2 * MINUTE))], MINUTE)
    woken = later.advanced([Reading(0, 20, micros(2 * MINUTE))], MINUTE)
    assert (clock.micros, later.micros, woken.micros) == (10, 90, 90)


def test_posts_wait_for_a_lagging_quote_stream(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    quote_topic = FolderTopic(str(tmp_path / "quotes"))
    post_topic = FolderTopic(str(tmp_path / "posts"))
    tables = map(store.table, [LABELLED_POSTS, SYMBOL_TREND, UNCOUNTED_QUOTES])
    labeller = LabelStream(*tables, str(tmp_path / "checkpoint"))

    def labels():
        await_queries(
            labeller.start(
                quote_topic.stream(spark),
                post_topic.stream(spark),
                AVAILABLE_NOW_TRIGGER,
            )
        )
        return collect_sorted_tuples(store.table(LABELLED_POSTS).read(), "id", "label")

    post_topic.publish(
        make_df(spark, MESSAGE_SCHEMA, [make_message(post_json(utc_time("10:00:30")))])
    )
    assert labels() == []
    publish_quotes(
        spark,
        quote_topic,
        ("10:00", 5, "10:00"),
        ("10:01", 5, "10:01"),
        ("12:00", 1, "12:00"),
    )
    assert labels() == [(1, 1)]
    post_topic.publish(
        make_df(
            spark,
            MESSAGE_SCHEMA,
            [
                make_message(
                    post_json(utc_time("10:00:40")), utc_time("10:09"), msg_offset=2
                )
            ],
        )
    )
    assert labels() == [(1, 1), (2, 1)]
