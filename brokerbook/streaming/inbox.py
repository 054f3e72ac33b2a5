"""Helpers to stream from an inbox directory, process micro-batches exactly once, and replay a table into an inbox."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brokerbook.operators.batches import id_ranges
from brokerbook.sources.location import Location
from brokerbook.sources.workspace import scratch_scope
from brokerbook.tables import Table

DEFAULT_DELIVERY_COUNT = 3


def read_inbox(inbox: Location, table: Table) -> DataFrame:
    """Stream Parquet files from `inbox` and its subdirectories, using the table's declared schema."""
    reader = inbox.spark.readStream.schema(table.schema).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(inbox.make_folder().path)


def start_foreach_batch(
    stream: DataFrame,
    checkpoint: Location,
    handler: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `handler` with each micro-batch and its 1-based step number.

    `every` is the trigger interval, such as "30 seconds"; without it the query processes the available input and
    stops. After a failure, Spark retries the last step with the same rows. Handlers key their writes by step to make
    retries idempotent, so the checkpoint must be retained for as long as the tables the query wrote to.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, batch_id + 1)

    writer = stream.writeStream.option("checkpointLocation", checkpoint.path)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(process_batch).start()


def replay(
    df: DataFrame,
    inbox: Location,
    order_col: str | None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> Iterator[int]:
    """Replay `df` into an inbox as a series of atomic deliveries, yielding after each one.

    Rows are split by ranges of `order_col`, or by row hash if it is None. All deliveries are staged once in a
    directory hidden from the stream, so an interrupted replay resumes with the same deliveries.
    """
    prepared_dir = inbox / "_prepared"
    if not prepared_dir.exists():
        if order_col:
            bounds_exceeded = (
                (F.col(order_col) > ids.last).cast("int")
                for ids in id_ranges(df, deliveries, order_col)
            )
            delivery = sum(bounds_exceeded, F.lit(0))
        else:
            delivery = F.pmod(F.xxhash64(*df.columns), deliveries)
        staging_dir = inbox.draft()
        df.withColumn("delivery", delivery).write.partitionBy("delivery").parquet(
            staging_dir.path
        )
        staging_dir.move_to(prepared_dir)
    for index in range(deliveries):
        name = f"delivery={index}"
        if (prepared_dir / name).exists():
            (prepared_dir / name).move_to(inbox / name)
        elif not (inbox / name).exists():
            df.filter(F.lit(False)).write.parquet((inbox / name).path)
        yield index
