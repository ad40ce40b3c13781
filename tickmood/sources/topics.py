"""Message topics backed by a Kafka broker or a directory.

Each message has a unique ``msg_offset``, a topic append time ``appendedat``, and a binary ``value``.
``arrivedat`` is when it became available to read; the two timestamps differ when historical data is replayed.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tickmood.functions import times
from tickmood.schemas import MESSAGE_SCHEMA
from tickmood.session import create_empty_df
from tickmood.sources import files

KAFKA_FORMAT = "kafka"

_KAFKA_SCHEME = "kafka://"
_PARTITION_BITS = 16


class Topic(Protocol):
    """Interface for reading from and publishing to a topic."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest or resuming from the query's checkpoint."""

    def read(self, spark: SparkSession, after: datetime | None = None) -> DataFrame:
        """Read the messages currently in the topic, optionally only those that arrived later than ``after``."""

    def publish(self, messages_df: DataFrame, may_be_retry: bool = False) -> None:
        """Publish each ``value`` as one message without a key.

        With ``may_be_retry``, a directory-backed topic skips existing offsets. A broker cannot detect duplicates.
        """

    def stream_writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream. The caller sets the checkpoint location and starts it."""


def open_topic(address: str) -> Topic:
    """Open the topic at ``kafka://host:port[,host:port...]/name``. Any other address is treated as a directory.

    Spark source options can be passed as a URL query string, for example ``?maxOffsetsPerTrigger=1000000``.
    """
    location, _, query_string = address.partition("?")
    options = dict(parse_qsl(query_string))
    if not location.startswith(_KAFKA_SCHEME):
        return FolderTopic(location, options)
    servers, _, topic_name = location.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not topic_name:
        raise ValueError(f"expected {_KAFKA_SCHEME}host:port/topic, got {location}")
    return KafkaTopic(servers, topic_name, options)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in ``path``, creating the directory if needed."""
    files.make_dirs(spark, path)
    return spark.readStream.schema(schema).options(**(options or {})).parquet(path)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. ``options``, such as ``maxBytesPerTrigger``, are passed to the file source."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._with_arrival(
            read_parquet_stream(spark, self.path, MESSAGE_SCHEMA, self.options)
        )

    def read(self, spark: SparkSession, after: datetime | None = None) -> DataFrame:
        if not files.exists(spark, self.path):
            return create_empty_df(spark, MESSAGE_SCHEMA).withColumn(
                "arrivedat", times.timestamp_literal(None)
            )
        return _filter_arrived_after(
            self._with_arrival(spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)),
            after,
        )

    def publish(self, messages_df: DataFrame, may_be_retry: bool = False) -> None:
        if may_be_retry:
            messages_df = messages_df.join(
                self.read(messages_df.sparkSession), "msg_offset", "left_anti"
            )
        messages_df.select(MESSAGE_SCHEMA.names).write.mode("append").parquet(self.path)

    def stream_writer(self, messages_df: DataFrame) -> DataStreamWriter:
        return (
            messages_df.select(MESSAGE_SCHEMA.names)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    @staticmethod
    def _with_arrival(messages_df: DataFrame) -> DataFrame:
        return messages_df.select(
            "*", col("_metadata.file_modification_time").alias("arrivedat")
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which receives ``options`` such as ``maxOffsetsPerTrigger``."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        options = self._settings(subscribe=self.name, startingOffsets="earliest")
        return from_kafka_records(
            spark.readStream.format(KAFKA_FORMAT).options(**options).load()
        )

    def read(self, spark: SparkSession, after: datetime | None = None) -> DataFrame:
        options = self._settings(subscribe=self.name)
        if after is not None:
            options["startingTimestamp"] = str(
                times.micros(times.utc(after) - times.EPOCH) // 1000
            )
            options["startingOffsetsByTimestampStrategy"] = "latest"
        return _filter_arrived_after(
            from_kafka_records(
                spark.read.format(KAFKA_FORMAT).options(**options).load()
            ),
            after,
        )

    def publish(self, messages_df: DataFrame, may_be_retry: bool = False) -> None:
        messages_df.select("value").write.save(
            format=KAFKA_FORMAT, mode="append", **self._settings(topic=self.name)
        )

    def stream_writer(self, messages_df: DataFrame) -> DataStreamWriter:
        return (
            messages_df.select("value")
            .writeStream.format(KAFKA_FORMAT)
            .options(**self._settings(topic=self.name))
        )

    def _settings(self, **default_options: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            **default_options,
            **self.options,
        }


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Offsets are per partition, so the partition is packed into the low bits."""
    offset = shiftleft("offset", _PARTITION_BITS) + col("partition")
    messages_df = records_df.select(
        offset, "timestamp", "value", "timestamp", "partition"
    )
    return messages_df.toDF(*MESSAGE_SCHEMA.names, "arrivedat", "partition")


def _filter_arrived_after(messages_df: DataFrame, after: datetime | None) -> DataFrame:
    return (
        messages_df
        if after is None
        else messages_df.filter(col("arrivedat") > times.timestamp_literal(after))
    )
