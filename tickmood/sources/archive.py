"""A read-only export of a deployment's topics, tables and model, each stored as ``<name>.parquet`` in one directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickmood.schemas import (
    MESSAGE_SCHEMA,
    MODEL_WEIGHTS_SCHEMA,
    POSTS,
    QUOTES,
    TREND,
    WORD_VECTOR_SCHEMA,
)
from tickmood.session import ensure_min_parallelism

QUOTE_TOPIC = "quote_messages"
POST_TOPIC = "post_messages"


@dataclass(frozen=True)
class Archive:
    """Reader for archived datasets. Uses explicit schemas to avoid triggering schema inference jobs."""

    spark: SparkSession
    folder: str

    def quotes(self) -> DataFrame:
        return self._read(QUOTES.name, QUOTES.schema)

    def posts(self) -> DataFrame:
        return self._read(POSTS.name, POSTS.schema)

    def trend(self) -> DataFrame:
        return self._read(TREND.name, TREND.schema)

    def quote_messages(self) -> DataFrame:
        return self._read(QUOTE_TOPIC, MESSAGE_SCHEMA)

    def post_messages(self) -> DataFrame:
        return self._read(POST_TOPIC, MESSAGE_SCHEMA)

    def messages_to_decode(self, topic: str) -> DataFrame:
        """Batch-read an archived topic. Small topics are repartitioned because decoding costs far more than reading."""
        return ensure_min_parallelism(self._read(topic, MESSAGE_SCHEMA), "msg_offset")

    def word_vectors(self) -> DataFrame:
        return self._read("word_vectors", WORD_VECTOR_SCHEMA)

    def model_weights(self) -> DataFrame:
        return self._read("model_weights", MODEL_WEIGHTS_SCHEMA)

    def message_stream(self, topic: str) -> DataFrame:
        """Stream a topic directly from the archive, with no ordering guarantee."""
        # The file source requires a directory or a glob; braces form a glob that also matches a single file.
        return self.spark.readStream.schema(MESSAGE_SCHEMA).parquet(
            f"{self.folder}/{{{topic}.parquet}}"
        )

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
