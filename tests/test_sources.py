import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import (
    utc_time,
    messages,
    make_trend_row,
    post,
    post_json,
    posts,
    make_quote,
    quote_json,
    quotes,
    trend,
)
from tests.compare import collect_sorted_tuples
from tickmood.jobs import recovery
from tickmood.jobs.trend_upkeep import refresh_trend
from tickmood.ml.registry import read_model
from tickmood.plans.feeds import publish_quote_feed
from tickmood.plans.storage import write_time_partitioned_store
from tickmood.schemas import LONG, POSTS, QUOTES
from tickmood.sources.archive import Archive
from tickmood.sources.database import build_create_table_sql
from tickmood.sources.store import Store
from tickmood.sources.tables import ParquetTable
from tickmood.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)

THREE_DAY_POSTS = [
    post("2024-03-05 23:59:59.999999", ""),
    post("2024-03-06 00:00", " spaces \t kept ", prediction=False),
    post(
        "2024-03-06 12:00",
        "🚀 比特币 " * 10_000,
        receivedat=utc_time("12:00:07.000001"),
    ),
    post("2024-03-07 00:00"),
]


@pytest.fixture(params=["parquet", "database"])
def store(request, spark, tmp_path):
    """Create a store for each backend. The database backend is Derby, embedded in the Spark session's process."""
    location = (
        str(tmp_path)
        if request.param == "parquet"
        else f"jdbc:derby:memory:{tmp_path.name};create=true"
    )
    return Store(spark, location).create()


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path), POSTS).replace(
        posts(spark, *THREE_DAY_POSTS)
    )


def test_rows_round_trip_and_filter_by_time_range(spark, store):
    assert store.posts.read().isEmpty()
    store.posts.append(posts(spark, *THREE_DAY_POSTS))
    assert collect_sorted_tuples(store.create().posts.read()) == collect_sorted_tuples(
        posts(spark, *THREE_DAY_POSTS)
    )
    assert collect_sorted_tuples(
        store.posts.read(utc_time("00:00"), utc_time("2024-03-07 00:00")), "id"
    ) == [(2,), (3,), (4,)]
    assert collect_sorted_tuples(store.posts.read(end=utc_time("00:00")), "id") == [
        (1,),
        (2,),
    ]
    assert store.posts.read(start=utc_time("2025-01-01 00:00")).isEmpty()


def test_append_missing_completes_partial_append_without_duplicates(spark, store):
    store.posts.append(posts(spark, *THREE_DAY_POSTS[:2]))
    store.posts.append_missing(posts(spark, *THREE_DAY_POSTS))
    assert collect_sorted_tuples(store.posts.read()) == collect_sorted_tuples(
        posts(spark, *THREE_DAY_POSTS)
    )


def test_jdbc_append_tolerates_already_committed_rows(spark, tmp_path):
    table = Store(
        spark, f"jdbc:derby:memory:{tmp_path.name};create=true"
    ).posts.create()
    table.append(posts(spark, *THREE_DAY_POSTS[:1]))
    table.append(posts(spark, *THREE_DAY_POSTS))
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        posts(spark, *THREE_DAY_POSTS)
    )


def test_jdbc_read_balances_partitions_with_skewed_and_outlier_timestamps(
    spark, tmp_path
):
    table = Store(
        spark, f"jdbc:derby:memory:{tmp_path.name};create=true", connections=5
    ).posts.create()
    rows = (
        [post(f"10:{n:02}:00.000001") for n in range(49)]
        + [post("10:30")] * 50
        + [post("9999-06-01 00:00")]
    )
    table.append(posts(spark, *rows))
    assert (
        collect_sorted_tuples(
            table.read().groupBy(spark_partition_id()).count(), "count"
        )
        == [(20,)] * 5
    )
    assert (
        collect_sorted_tuples(
            table.read(utc_time("10:30")).groupBy(spark_partition_id()).count(), "count"
        )
        == [(14,)] * 5
    )


def test_postgresql_ddl_has_native_types_and_all_constraints():
    assert build_create_table_sql(POSTS, "jdbc:postgresql://localhost/market") == (
        'CREATE TABLE social_posts ("id" BIGINT NOT NULL, "timestamp" TIMESTAMPTZ NOT NULL, "receivedat" TIMESTAMPTZ,'
        ' "processedat" TIMESTAMPTZ, "text" TEXT NOT NULL, "prediction" BOOLEAN, PRIMARY KEY ("timestamp", "id"))'
    )


def test_range_read_prunes_day_partitions(table):
    assert {
        Path(path).parent.name
        for path in table.read(utc_time("01:00"), utc_time("13:00")).inputFiles()
    } == {"day=2024-03-06"}


def get_hour_partitions(paths):
    return {Path(path).parent.name for path in paths}


def test_refresh_prunes_hour_partitions_by_high_water_mark(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    input_files = []
    store.quotes.append(
        quotes(
            spark,
            *(
                make_quote(time, 1.0)
                for time in ("03:00", "09:58", "09:59", "10:00", "14:00")
            ),
        )
    )
    store.trend.append(trend(spark, make_trend_row("09:58", True)))

    def read_quotes(start, end):
        input_files.extend(store.quotes.read(start, end).inputFiles())
        return store.quotes.read(start, end)

    assert collect_sorted_tuples(
        refresh_trend(store.trend, read_quotes, utc_time("10:30")), "timestamp"
    ) == [(utc_time("09:59"),)]
    assert get_hour_partitions(input_files) == {"hour=9", "hour=10"}


@pytest.mark.parametrize(
    "load, rewritten", [("append", "hour=9"), ("replace", "day=2024-03-06")]
)
def test_upsert_rewrites_only_hour_partition_unless_day_was_bulk_loaded(
    spark, tmp_path, load, rewritten
):
    table = ParquetTable(spark, str(tmp_path), QUOTES)
    getattr(table, load)(
        quotes(
            spark,
            make_quote("08:00", 1.0),
            make_quote("09:00", 2.0),
            make_quote("09:30", 3.0),
        )
    )
    files_before = set(table.read().inputFiles())
    table.upsert(quotes(spark, make_quote("09:00", 7.0, id=2)))
    assert get_hour_partitions(files_before - set(table.read().inputFiles())) == {
        rewritten
    }
    assert collect_sorted_tuples(table.read(), "id", "askprice") == [
        (1, 1.0),
        (2, 7.0),
        (3, 3.0),
    ]


def test_upsert_rewrites_only_affected_day_partitions(spark, table):
    files_before = set(table.read().inputFiles())
    table.upsert(
        posts(spark, post("00:00", "changed", id=2), post("01:00", "new", id=9))
    )
    assert {
        Path(path).parent.name for path in files_before - set(table.read().inputFiles())
    } == {"day=2024-03-06"}
    text_by_id = dict(collect_sorted_tuples(table.read(), "id", "text"))
    assert text_by_id == {
        1: "",
        2: "changed",
        3: THREE_DAY_POSTS[2]["text"],
        4: "bitcoin",
        9: "new",
    }


def test_temp_files_from_failed_write_are_not_committed(spark, table):
    stale_task_dir = Path(
        table.path,
        "_temporary",
        "0",
        "task_202403060000000000_0001_m_000000",
        "day=2024-03-07",
    )
    shutil.copytree(Path(table.path, "day=2024-03-07"), stale_task_dir)
    for file in stale_task_dir.glob("*.parquet"):
        shutil.copy(file, stale_task_dir / "part-crashed.parquet")
    table.append(posts(spark, post("01:00", id=9)))
    assert collect_sorted_tuples(table.read(), "id") == [(1,), (2,), (3,), (4,), (9,)]


def test_replace_rejects_non_table_directory(spark, tmp_path):
    unrelated_file = tmp_path / POSTS.name / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.touch()
    with pytest.raises(ValueError, match="not a table"):
        ParquetTable(spark, str(tmp_path), POSTS).replace(
            posts(spark, *THREE_DAY_POSTS)
        )
    assert unrelated_file.exists()


def test_store_supports_custom_table_names(spark, tmp_path):
    Store(spark, str(tmp_path), table_names={"social_posts": "chatter"}).posts.append(
        posts(spark, post("01:00"))
    )
    assert [folder.name for folder in tmp_path.iterdir()] == ["chatter"]


def test_create_rejects_schema_mismatch(spark, table, tmp_path):
    with pytest.raises(ValueError, match="holds"):
        ParquetTable(
            spark, str(tmp_path), POSTS.extended(POSTS.name, post_id=LONG)
        ).create()


def test_store_load_is_idempotent(spark, awkward, tmp_path):
    first_result = collect_sorted_tuples(
        write_time_partitioned_store(spark, awkward, str(tmp_path))
    )
    assert (
        collect_sorted_tuples(
            write_time_partitioned_store(spark, awkward, str(tmp_path))
        )
        == first_result
    )
    stored_df = ParquetTable(spark, str(tmp_path), QUOTES).read()
    assert repr(collect_sorted_tuples(stored_df)) == repr(
        collect_sorted_tuples(Archive(spark, awkward).quotes())
    )


def test_replay_quotes_assigns_unused_ids_and_is_idempotent(spark, store):
    store.quotes.append(
        quotes(
            spark, make_quote("10:00", 3.0, askqty=4.0, bidprice=1.0, bidqty=2.0, id=-1)
        )
    )
    messages_df = messages(
        spark, quote_json(), quote_json(a="5"), quote_json(a="5.0"), "not a quote"
    )
    assert collect_sorted_tuples(
        recovery.replay_quotes(messages_df, store), "msg_offset"
    ) == [(2,)]
    assert recovery.replay_quotes(messages_df, store).isEmpty()
    assert collect_sorted_tuples(store.quotes.read(), "id", "askprice") == [
        (-2, 5.0),
        (-1, 3.0),
    ]
    assert collect_sorted_tuples(
        store.rejected_quotes.read(), "msg_offset", "value"
    ) == [(4, b"not a quote")]


def test_replay_and_backfill_preserve_existing_posts(spark, tmp_path, empty):
    store = Store(spark, str(tmp_path))
    model = read_model(Archive(spark, empty))
    store.posts.append(
        posts(
            spark,
            post("10:00", "rising", prediction=False, processedat=utc_time("10:01")),
        )
    )
    messages_df = messages(
        spark,
        post_json(text="rising"),
        post_json(text="Rising"),
        post_json(text="Rising", receivedat=1),
    )
    assert collect_sorted_tuples(
        recovery.replay_posts(messages_df, store), "msg_offset", "receivedat"
    ) == [(2, utc_time("10:00"))]
    assert recovery.replay_posts(messages_df, store).isEmpty()

    assert recovery.backfill_predictions(store.posts, model).count() == 1
    assert recovery.backfill_predictions(store.posts, model).isEmpty()
    assert collect_sorted_tuples(
        store.posts.read(), "id", "prediction", "processedat"
    ) == [(-1, True, None), (1, False, utc_time("10:01"))]


def test_archived_topic_can_be_multi_file_directory(spark, tmp_path):
    messages(spark, *[quote_json()] * 5).repartition(3).write.parquet(
        str(tmp_path / "quote_messages.parquet")
    )
    assert publish_quote_feed(spark, f"{tmp_path}/").count() == 5


def test_open_topic_parses_kafka_and_folder_locations():
    assert open_topic("kafka://one:9092,two:9092/quotes") == KafkaTopic(
        "one:9092,two:9092", "quotes"
    )
    assert open_topic("hdfs:///topics/quotes") == FolderTopic("hdfs:///topics/quotes")
    assert open_topic("/topic?maxFilesPerTrigger=5") == FolderTopic(
        "/topic", {"maxFilesPerTrigger": "5"}
    )
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic("kafka://one:9092")


def test_offsets_are_unique_across_kafka_partitions(spark):
    kafka_df = spark.range(6).selectExpr(
        "id % 3 AS partition", "id div 3 AS offset", "now() timestamp", "NULL value"
    )
    assert collect_sorted_tuples(from_kafka_records(kafka_df), "msg_offset") == [
        (0,),
        (1,),
        (2,),
        (65536,),
        (65537,),
        (65538,),
    ]
