"""Test Kafka topics against a fake connector that echoes the options it receives."""

import json
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.builders import utc_time, messages
from tests.compare import collect_records
from tickmood.sources.store import Store
from tickmood.sources.topics import open_topic
from tickmood.streaming.ingest import ingest_quotes

CONNECTION = {"kafka.bootstrap.servers": "one:9092", "subscribe": "quotes"}


@pytest.fixture(autouse=True)
def connector(spark, monkeypatch):
    """Register a fake Kafka connector. Its classes are local so they are pickled by value for the Python workers."""
    appended_at = utc_time("10:00")

    class Reader(DataSourceReader):
        def __init__(self, record):
            self.record = record

        def read(self, partition):
            yield self.record

    class StreamReader(SimpleDataSourceStreamReader):
        def __init__(self, record):
            self.record = record

        def initialOffset(self):
            return {"delivered": 0}

        def read(self, start):
            return self.readBetweenOffsets(start, None), {"delivered": 1}

        def readBetweenOffsets(self, start, end):
            return iter([self.record][start["delivered"] :])

    class Writer(DataSourceWriter):
        def __init__(self, options):
            self.options = options

        def write(self, rows):
            for row in rows:
                Path(self.options["log"]).write_text(
                    f"{self.options['topic']} {list(row.asDict())} {bytes(row.value)}"
                )
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        def schema(self):
            return "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"

        def record(self):
            return (
                None,
                json.dumps(dict(self.options)).encode(),
                "quotes",
                3,
                2,
                appended_at,
            )

        def reader(self, schema):
            return Reader(self.record())

        def simpleStreamReader(self, schema):
            return StreamReader(self.record())

        def writer(self, schema, overwrite):
            return Writer(dict(self.options))

    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(
        "tickmood.sources.topics.KAFKA_FORMAT", FakeKafkaDataSource.name()
    )


def test_ingest_subscribes_from_earliest_offset(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    topic = open_topic("kafka://one:9092/quotes?maxOffsetsPerTrigger=9")
    query = ingest_quotes(topic, store, str(tmp_path / "checkpoint"))
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    (row,) = collect_records(store.rejected_quotes.read())
    assert (row["msg_offset"], row["appendedat"]) == (2 * 65536 + 3, utc_time("10:00"))
    assert json.loads(row["value"]) == {
        **CONNECTION,
        "startingoffsets": "earliest",
        "maxoffsetspertrigger": "9",
    }


def test_batch_read_uses_starting_timestamp(spark):
    topic = open_topic("kafka://one:9092/quotes")
    (row,) = collect_records(topic.read(spark, after=utc_time("09:59:59.9")))
    start_options = {
        "startingtimestamp": "1709719199900",
        "startingoffsetsbytimestampstrategy": "latest",
    }
    assert json.loads(row["value"]) == {**CONNECTION, **start_options}
    assert topic.read(spark, after=utc_time("10:00")).isEmpty()


def test_messages_are_published_without_a_key(spark, tmp_path):
    open_topic(f"kafka://one:9092/quotes?log={tmp_path}/log").publish(
        messages(spark, "{}")
    )
    assert (tmp_path / "log").read_text() == "quotes ['value'] b'{}'"
