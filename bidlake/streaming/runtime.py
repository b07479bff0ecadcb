"""Shared streaming utilities: job startup, deduplication and idempotent micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bidlake.storage.journal import UpsertTable
from bidlake.storage.location import Location
from bidlake.storage.scratch import materialize, owning_tables, table_folder

# Without a watermark the state outgrows the heap, so use RocksDB unless the session overrides it.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for streaming jobs that store their output and checkpoint under one directory."""

    def __init__(self, folder: Location):
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to ``stream`` and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the output table."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        writer = self.writer(stream).option(
            "checkpointLocation", (self.folder / "checkpoint").path
        )
        conf = stream.sparkSession.conf
        unset_keys = [key for key in _STATE_SETTINGS if conf.get(key, None) is None]
        # A query copies the session config on start, so these settings can be reverted right afterwards.
        for key in unset_keys:
            conf.set(key, _STATE_SETTINGS[key])
        try:
            return (writer.trigger(**trigger) if trigger else writer).start()
        finally:
            for key in unset_keys:
                conf.unset(key)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.read()


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, regardless of how late its duplicates arrive."""
    # Unlike batch deduplication, streaming deduplication shuffles every duplicate to the key's task.
    # Deduplicate within each Arrow batch before the shuffle so that a hot key cannot overload one task.
    locally_deduplicated = stream.mapInArrow(
        partial(_first_row_per_key, list(keys)), stream.schema
    )
    return locally_deduplicated.dropDuplicates(list(keys))


def create_upsert_writer(table: UpsertTable, updates: DataFrame) -> DataStreamWriter:
    """Create a writer that upserts the changed rows of a streaming aggregation."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if str(batch_id) in table.batches():
            _drain(batch_df)
        else:
            table.upsert(str(batch_id), batch_df)

    return updates.writeStream.outputMode("update").foreachBatch(upsert_batch)


def create_idempotent_writer(
    stream: DataFrame,
    folder: Location,
    get_committed: Callable[[], Sequence[str]],
    handler: Callable[[str, DataFrame], None],
) -> DataStreamWriter:
    """Create a writer that calls ``handler`` with the ID and rows of each micro-batch not in ``get_committed()``.

    Each batch is first materialized and read back in the Spark session of ``folder``. This allows it
    to be reused and lets joins use adaptive query execution, which is disabled in stateful streams.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if str(batch_id) in get_committed():
            _drain(batch_df)
            return
        with owning_tables(folder.spark):
            handler(str(batch_id), materialize(batch_df, table_folder(folder.spark)))

    return stream.writeStream.foreachBatch(process_batch)


def _drain(batch_df: DataFrame) -> None:
    """Write a replayed, already committed batch to the noop sink, since state only advances if it is computed."""
    batch_df.write.format("noop").mode("append").save()


def _first_row_per_key(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed_keys = pa.table(batch.select(keys)).append_column(
            "_row", pa.array(np.arange(batch.num_rows))
        )
        first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("_row", "min")]
        )
        yield batch.take(first_indices["_row_min"].to_numpy())
