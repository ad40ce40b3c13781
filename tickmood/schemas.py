"""Schemas and primary keys for all stored tables."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TICK_SUM = DecimalType(38, 0)
TIMESTAMP = TimestampType()

MAX_SYMBOL_LENGTH = 15


def columns(**column_types: DataType) -> StructType:
    """Build a schema from column names and types, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """A table definition: ``key`` is the primary key, and ``time`` is the column used to partition by UTC day.

    An ``hourly`` table also partitions streaming writes by hour, which keeps operations on recent rows cheap.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    time: str | None = "timestamp"
    optional: tuple[str, ...] = ()
    hourly: bool = False

    def extended(self, name: str, **optional_columns: DataType) -> "TableSpec":
        """Return a copy of this spec with the given name and additional nullable columns."""
        schema = StructType([*self.schema, *columns(**optional_columns)])
        return replace(
            self, name=name, schema=schema, optional=(*self.optional, *optional_columns)
        )


MESSAGE_SCHEMA = columns(msg_offset=LONG, appendedat=TIMESTAMP, value=BINARY)
WORD_VECTOR_SCHEMA = columns(word=STRING, vector=ArrayType(FloatType()))
MODEL_WEIGHTS_SCHEMA = columns(intercept=DOUBLE, coefficients=ArrayType(DOUBLE))

QUOTES = TableSpec(
    "price_quotes",
    columns(
        id=LONG,
        timestamp=TIMESTAMP,
        processedat=TIMESTAMP,
        askprice=DOUBLE,
        askqty=DOUBLE,
        bidprice=DOUBLE,
        bidqty=DOUBLE,
        symbol=STRING,
    ),
    key=("timestamp", "id"),
    optional=("processedat",),
    hourly=True,
)

# Rollups of expired quotes. ``retired`` counts them all; ``quotes`` and the exact sums cover those with a finite ask.
QUOTE_SUMMARIES = TableSpec(
    "quote_summaries",
    columns(
        symbol=STRING,
        timestamp=TIMESTAMP,
        retired=LONG,
        quotes=LONG,
        ask_ticks=TICK_SUM,
        ask_remainder=DOUBLE,
        avgaskprice=DOUBLE,
    ),
    key=("symbol", "timestamp"),
    optional=("avgaskprice",),
)

POSTS = TableSpec(
    "social_posts",
    columns(
        id=LONG,
        timestamp=TIMESTAMP,
        receivedat=TIMESTAMP,
        processedat=TIMESTAMP,
        text=STRING,
        prediction=BOOLEAN,
    ),
    key=("timestamp", "id"),
    optional=("receivedat", "processedat", "prediction"),
)

TREND = TableSpec(
    "trend_history",
    columns(id=LONG, timestamp=TIMESTAMP, asktrend=BOOLEAN, avgaskprice=DOUBLE),
    key=("timestamp",),
)

SYMBOL_TREND = TableSpec(
    "symbol_trend",
    columns(symbol=STRING, timestamp=TIMESTAMP, asktrend=BOOLEAN, avgaskprice=DOUBLE),
    key=("symbol", "timestamp"),
)


def _build_quarantine_spec(name: str) -> TableSpec:
    schema = StructType([*MESSAGE_SCHEMA, *columns(reason=STRING)])
    return TableSpec(
        name,
        schema,
        key=("appendedat", "msg_offset"),
        time="appendedat",
        optional=("value",),
    )


REJECTED_QUOTES = _build_quarantine_spec("rejected_quotes")
REJECTED_POSTS = _build_quarantine_spec("rejected_posts")
