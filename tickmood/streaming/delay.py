"""Per-symbol moving average of the processing delay, emitted as quotes are stored."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, rtrim
from pyspark.sql.streaming import StreamingQuery

from tickmood.functions.times import as_seconds
from tickmood.operators.monitoring import QUOTE_DELAY_WINDOW_ROWS, get_quote_timings
from tickmood.operators.ordered import OrderedSeries
from tickmood.schemas import DOUBLE, LONG, STRING, TIMESTAMP, TableSpec, columns
from tickmood.session import settings_changed
from tickmood.sources.tables import Table
from tickmood.streaming.batches import (
    LIVE_TRIGGER,
    MicroBatch,
    BatchStateStore,
    Trigger,
    start_batches,
)

MOVING_DELAYS = TableSpec(
    "moving_delays",
    columns(id=LONG, symbol=STRING, time=TIMESTAMP, delta_prices=DOUBLE),
    key=("time", "id"),
    time="time",
    optional=("delta_prices",),
)

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_RECENT_DELAYS_SCHEMA = columns(id=LONG, symbol=STRING, delay=LONG)


def emit_moving_delays(
    quotes_df: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: Trigger = LIVE_TRIGGER,
    window_rows: int = QUOTE_DELAY_WINDOW_ROWS,
) -> StreamingQuery:
    """For each quote in a stream ordered by ``id``, append the mean delay of its symbol's last ``window_rows`` quotes.

    Each symbol's most recent rows are carried over from the previous batch as state. The batch is partitioned by row
    position rather than by symbol, so a high-volume symbol is spread across many tasks.
    """
    state_store = BatchStateStore(
        table.spark, f"{checkpoint}/last_delays", _RECENT_DELAYS_SCHEMA
    )
    recency_rank = row_number().over(Window.partitionBy("symbol").orderBy(desc("id")))

    def process_batch(batch: MicroBatch) -> None:
        combined_df = state_store.received(batch).unionByName(
            batch.rows, allowMissingColumns=True
        )
        state_store.leave(
            batch,
            combined_df.withColumn("age", recency_rank).filter(
                col("age") < window_rows
            ),
        )
        moving_avg_df = OrderedSeries(combined_df, order=["symbol", "id"]).moving_mean(
            "mean", "delay", window_rows, by=["symbol"]
        )
        is_new = col("time").isNotNull()
        batch.append(
            table,
            moving_avg_df.filter(is_new).withColumn(
                "delta_prices", as_seconds(col("mean"))
            ),
        )

    timings_df = get_quote_timings(quotes_df, "symbol").select(
        "id", rtrim("symbol").alias("symbol"), "time", "delay"
    )
    # Up to this threshold, Spark applies the row_number limit within each task before the shuffle.
    threshold = max(window_rows, int(table.spark.conf.get(_GROUP_LIMIT_SETTING)))
    with settings_changed(table.spark, {_GROUP_LIMIT_SETTING: str(threshold)}):
        return start_batches(timings_df, process_batch, checkpoint, trigger)
