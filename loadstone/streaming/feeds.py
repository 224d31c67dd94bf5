"""Run a load on each micro-batch of a stream.

Spark delivers each micro-batch at least once. The batch id is committed together with the
target's rows, so a batch that is replayed after a restart is detected and has no effect.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loadstone.context import RunContext
from loadstone.plans.base import QueryLoad
from loadstone.plans.progress import MICRO_BATCH, Batch
from loadstone.plans.sequences import run_deliveries
from loadstone.sources.folders import Folder
from loadstone.warehouse import Warehouse

DEFAULT_BATCH_BYTES = 256 * 1024**3


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_batch_bytes: int | None = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read a Parquet directory, or a single file, as a stream.

    A backlog is processed in micro-batches of about ``max_batch_bytes``; None removes the limit.
    """
    reader = spark.readStream.schema(schema)
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    location = Folder(spark, path)
    if location.is_file():
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        parent, name = posixpath.split(location.uri)
        return reader.parquet(f"{parent}/{{{name}}}")
    return reader.parquet(location.uri)


@dataclass(frozen=True)
class StreamingSource:
    """A stream that replaces the first source of a load.

    Attributes:
        stream: The streaming DataFrame. Select the needed columns here, since Spark cannot prune
            them from inside a micro-batch.
        load: The load to run for each micro-batch, with its usual checks and audit row.
        delivered_at: An optional timestamp column. The load runs once per distinct value in a micro-batch,
            oldest first, using that value as the load time. A delivery must not span micro-batches.
        checkpoint: The checkpoint location. Defaults to a path under the target table's directory.
    """

    stream: DataFrame
    load: QueryLoad
    delivered_at: str | None = None
    checkpoint: str | None = None

    def start(
        self,
        warehouse: Warehouse,
        run_factory: Callable[[], RunContext],
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query.

        Args:
            warehouse: The warehouse that holds the source and target tables.
            run_factory: Creates a run context per micro-batch, so that the business date can advance.
            interval: The trigger interval, such as '1 minute'. If omitted, process the available data and stop.
        """
        table = warehouse.table(self.load.target)
        checkpoint = (
            self.checkpoint or f"{table.folder.uri}/streams/{self.load.model_name}"
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        source = self.load.sources[0]

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch ids are scoped to a checkpoint, and the query id is stable for that checkpoint's lifetime.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            view = warehouse.with_rows(source, batch_df)
            series = f"{MICRO_BATCH} {batch_id} of {query_id}"
            if self.delivered_at:
                run_deliveries(
                    self.load, view, run_factory(), source, self.delivered_at, series
                )
            else:
                self.load.run(view, run_factory(), Batch(series, "all"))

        writer = self.stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.option("checkpointLocation", checkpoint).start()

    def catch_up(
        self, warehouse: Warehouse, run_factory: Callable[[], RunContext]
    ) -> None:
        """Process all data that has arrived since the last checkpoint, then return."""
        self.start(warehouse, run_factory).awaitTermination()
