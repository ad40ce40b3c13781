"""Tests for the live service and its CLI."""

import time
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.archives import write_archive
from tests.builders import utc_time, make_df, make_message, post_json, quote_json
from tests.compare import collect_records, run_sql, collect_sorted_tuples
from tickmood import cli
from tickmood.functions.times import MINUTE, SECOND, start_of_minute
from tickmood.ml.registry import get_current_version
from tickmood.plans import ingest, ingest_sql
from tickmood.schemas import MESSAGE_SCHEMA
from tickmood.sources.archive import Archive
from tickmood.sources.store import Store
from tickmood.sources.topics import FolderTopic
from tickmood.streaming.service import LiveService


@pytest.fixture
def topics(spark, tmp_path):
    """Publish 20 minutes of synthetic data with alternating prices and posts that predict each move."""
    quote_topic = FolderTopic(str(tmp_path / "quotes"))
    post_topic = FolderTopic(str(tmp_path / "posts"))
    minutes = [(utc_time("10:00") + index * MINUTE, index % 2) for index in range(20)]
    quote_topic.publish(
        make_df(
            spark,
            MESSAGE_SCHEMA,
            [
                make_message(quote_json(start, a=5 + is_high), start)
                for start, is_high in minutes
            ],
        )
    )
    texts = ["buy rally moon", "sell crash dump"]
    post_topic.publish(
        make_df(
            spark,
            MESSAGE_SCHEMA,
            [
                make_message(post_json(start, text=texts[is_high]))
                for start, is_high in minutes * 5
            ],
        )
    )
    return quote_topic, post_topic


def wait_until(condition, timeout_seconds=180):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "the service did not get there in time"
        time.sleep(0.5)


def read_append_times(spark, archive_dir):
    return dict(
        collect_sorted_tuples(
            Archive(spark, archive_dir).post_messages(), "msg_offset", "appendedat"
        )
    )


def compute_accuracy(archive_dir, posts):
    trend_by_minute = {
        row["timestamp"]: row["asktrend"]
        for row in run_sql(archive_dir, ingest_sql.SERVICE_MINUTES)
    }
    pairs = [
        (row["prediction"], trend_by_minute[start_of_minute(row["timestamp"])])
        for row in posts
    ]
    is_correct = [
        predicted == actual
        for predicted, actual in pairs
        if None not in (predicted, actual)
    ]
    return sum(is_correct) / len(is_correct)


def test_service_automatically_refreshes_trains_and_starts_scoring(
    spark, topics, tmp_path
):
    store = Store(spark, str(tmp_path / "store"))
    model_dir = str(tmp_path / "models")
    intervals = {"refresh_interval": 2 * SECOND, "retrain_interval": 3 * SECOND}
    with LiveService(
        *topics, store, str(tmp_path / "checkpoint"), model_dir, **intervals
    ).start() as service:
        wait_until(lambda: get_current_version(spark, model_dir))
        topics[1].publish(
            make_df(
                spark,
                MESSAGE_SCHEMA,
                [make_message(post_json(text="buy rally moon"), msg_offset=500)],
            )
        )
        service.catch_up()
    assert not spark.streams.active
    assert store.trend.read().count() == 19
    assert collect_sorted_tuples(
        store.posts.read().dropna(subset="prediction"), "id", "prediction"
    ) == [(500, True)]


def test_refresh_does_not_finalize_minutes_still_in_backlog(
    spark, topics, tmp_path, monkeypatch
):
    backlog_topic = FolderTopic(str(tmp_path / "backlog"), {"maxFilesPerTrigger": "1"})
    for ask_by_time in (
        {"10:00": 5, "10:01": 5, "10:02": 9},
        {"10:02:30": 0, "10:03": 1},
    ):
        rows = [
            make_message(quote_json(utc_time(time_str), a=ask), utc_time(time_str))
            for time_str, ask in ask_by_time.items()
        ]
        backlog_topic.publish(make_df(spark, MESSAGE_SCHEMA, rows).coalesce(1))
    store = Store(spark, str(tmp_path / "store"))
    original_append = store.quotes.append

    def append_second_batch_after_refresh(batch_df):
        if store.quotes.days():
            wait_until(store.trend.days)
        original_append(batch_df)

    monkeypatch.setattr(store.quotes, "append", append_second_batch_after_refresh)
    with LiveService(
        backlog_topic,
        topics[1],
        store,
        str(tmp_path / "checkpoint"),
        refresh_interval=SECOND,
    ).start():
        wait_until(lambda: store.trend.read().count() == 3)
    assert [
        is_up
        for _, is_up in collect_sorted_tuples(
            store.trend.read(), "timestamp", "asktrend"
        )
    ] == [True, False, False]
    assert len(set(collect_sorted_tuples(store.trend.read(), "id"))) == 3


def test_service_writes_to_jdbc_store(spark, topics, tmp_path):
    topics[0].publish(
        make_df(spark, MESSAGE_SCHEMA, [make_message(None, msg_offset=900)])
    )
    store = Store(spark, f"jdbc:derby:memory:{tmp_path.name};create=true")
    service = LiveService(*topics, store, str(tmp_path / "checkpoint"))
    for _ in range(2):
        service.drain()
        service.refresh(utc_time("10:15"))
    tables = (store.quotes, store.posts, store.trend, store.rejected_quotes)
    assert [table.read().count() for table in tables] == [20, 100, 14, 1]


def test_ingest_failure_stops_all_streams(spark, topics, tmp_path):
    Path(topics[0].path, "damaged.parquet").write_text("made up to be unreadable")
    service = LiveService(
        *topics, Store(spark, str(tmp_path / "store")), str(tmp_path / "checkpoint")
    )
    with pytest.raises(StreamingQueryException):
        service.start().wait()
    assert not spark.streams.active


def test_lifecycle_scores_only_posts_appended_after_training(spark, sample):
    posts = collect_records(ingest.collect_train_resume(spark, sample))
    append_times = read_append_times(spark, sample)
    valid_posts = run_sql(sample, ingest_sql.UNSCORED_POSTS)
    assert sorted(row["msg_offset"] for row in posts) == sorted(
        row["msg_offset"] for row in valid_posts
    )
    for row in posts:
        assert (
            row["scored"]
            == (append_times[row["msg_offset"]] >= ingest.ROLLOUT_AT)
            == (row["prediction"] is not None)
        )
    assert compute_accuracy(sample, posts) > 0.6
    text_by_offset = {row["msg_offset"]: row["text"].lower() for row in valid_posts}
    text_prediction_pairs = {
        (text_by_offset[row["msg_offset"]], row["prediction"])
        for row in posts
        if row["scored"]
    }
    assert len(text_prediction_pairs) == len(dict(text_prediction_pairs))


def test_lifecycle_stores_unscored_posts_without_training_data(spark, tmp_path):
    rows = [
        make_message(
            post_json(), ingest.ROLLOUT_AT + offset * MINUTE, msg_offset=offset
        )
        for offset in (-1, 0, 1)
    ]
    stored_df = ingest.collect_train_resume(
        spark, write_archive(tmp_path, post_messages=rows)
    )
    assert (
        collect_sorted_tuples(stored_df, "scored", "prediction") == [(False, None)] * 3
    )


def test_retraining_advances_model_version_for_each_third_of_posts(spark, sample):
    posts = collect_records(ingest.retrain_while_scoring(spark, sample))
    append_times = read_append_times(spark, sample)
    assert len(posts) == len(run_sql(sample, ingest_sql.UNSCORED_POSTS))
    versions = [
        row["model_version"] or 0
        for row in sorted(posts, key=lambda row: append_times[row["msg_offset"]])
    ]
    assert versions == sorted(versions)
    assert [
        versions.count(version) / len(posts) for version in range(3)
    ] == pytest.approx([1 / 3] * 3, abs=0.02)
    assert all(
        (row["model_version"] is None) == (row["prediction"] is None) for row in posts
    )
    assert compute_accuracy(sample, posts) > 0.6


def test_batch_log_counts_every_message_exactly_once(spark, sample, monkeypatch):
    archive = Archive(spark, sample)
    batches_by_feed = defaultdict(list)
    counted_offsets = []
    original_read = FolderTopic.read

    def spy_read(topic, spark, after=None):
        if after is not None:
            counted_offsets.extend(
                (topic.path, offset)
                for offset in collect_sorted_tuples(
                    original_read(topic, spark, after), "msg_offset"
                )
            )
        return original_read(topic, spark, after)

    monkeypatch.setattr(FolderTopic, "read", spy_read)
    for row in collect_records(ingest.monitor_live_ingest(spark, sample)):
        batches_by_feed[row["feed"]].append(row)
    for feed, messages_df in {
        "quotes": archive.quote_messages(),
        "posts": archive.post_messages(),
    }.items():
        expected_backlog = messages_df.count()
        assert len(batches_by_feed[feed]) > 1
        for batch in batches_by_feed[feed]:
            expected_backlog -= batch["messages"]
            assert batch["backlog"] == expected_backlog
            assert batch["rows_per_second"] > 0
            assert (
                batch["max_delay"]
                >= (batch["storedat"] - batch["processedat"]).total_seconds()
                > 0
            )
        assert expected_backlog == 0
    assert len(counted_offsets) == len(set(counted_offsets)) > 0


def test_cli_runs_full_lifecycle(spark, topics, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    store_arg = f"--store {tmp_path}/store"
    model_arg = f"--model {tmp_path}/models"
    source_args = f"--quotes {tmp_path}/relayed --posts {topics[1].path}"

    def run_cli(command: str, exit_code: int = 0) -> str:
        assert cli.main(command.split()) == exit_code
        return capsys.readouterr().out

    run_cli(f"train {store_arg} {model_arg}", exit_code=1)
    run_cli(f"backfill {store_arg} {model_arg}", exit_code=1)
    run_cli(
        f"relay-quotes --feed {topics[0].path} --target {tmp_path}/relayed --checkpoint {tmp_path}/relay --drain"
    )
    run_cli(
        f"serve {source_args} {store_arg} {model_arg} --checkpoint {tmp_path}/service --drain"
    )
    assert "test" in run_cli(f"train {store_arg} {model_arg}")
    assert "scored 100 posts" in run_cli(f"backfill {store_arg} {model_arg}")
    assert "appended 0 minutes" in run_cli(f"refresh-trend {store_arg}")
    assert "inserted 0 quotes" in run_cli(f"replay {source_args} {store_arg}")
    assert "wrong_flag" in run_cli(f"audit {store_arg}")
    assert "replaced" in run_cli(f"repair-trend {store_arg}")
    run_cli(
        f"dashboard {store_arg} --start 2024-03-06T10:05 --output {tmp_path}/series"
    )
    assert (
        collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/series/quote_rate"), "messages"
        )
        == [(1,)] * 15
    )
    assert "candidate" in run_cli(f"promote {store_arg} {model_arg}")
    assert "compacted" in run_cli(f"compact {store_arg}")
    assert "of 1 days" in run_cli(f"retire {store_arg} --cutoff 2024-03-06T10:05")
    assert "price_quotes/day=2024-03-06/hour=10/part-" in run_cli(
        f"superseded {store_arg}"
    )
    route_args = f"--route {tmp_path}/up moon --route {tmp_path}/any #btc buy sell"
    run_cli(
        f"route-posts --feed {topics[1].path} {route_args} --checkpoint {tmp_path}/routes --drain"
    )
    assert [
        spark.read.parquet(f"{tmp_path}/{name}").count() for name in ("up", "any")
    ] == [50, 100]


def test_cli_runs_job_by_name(spark, empty, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    assert (
        cli.main(["run", "--job", "monitoring.delay_summary", "--archive", empty]) == 0
    )
    assert "max_delay" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["run", "--job", "monitoring.nothing", "--archive", empty])
    assert "has no job" in capsys.readouterr().err
