"""Streaming counterparts of the batch refresh: bronze, the preferred rows and the monthly summary."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct, when
from pyspark.sql.streaming import DataStreamWriter

from bidlake.operators.skew import find_hot_keys, salted_lookup_join
from bidlake.operators.versions import DELIVERY_PREFERENCE, FEED_PREFERENCE
from bidlake.plans.deliveries import (
    CHANGE_TRACKING_FIELDS,
    PreferredRowStore,
    IncrementalSummary,
)
from bidlake.schema import APPLICATION_COL, FILINGS_SCHEMA, YEAR_COL
from bidlake.storage.formats import JSON_OPTIONS, read_json
from bidlake.storage.journal import Journal, UpsertTable
from bidlake.storage.location import Location
from bidlake.streaming.runtime import (
    StreamJob,
    create_idempotent_writer,
    create_upsert_writer,
    deduplicate_stream,
)


class BronzeLanding(StreamJob):
    """Appends records to gzip JSON files, dropping duplicates sent by the source."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        sink = deduplicate_stream(stream, ["row_id"]).writeStream.format("json")
        return sink.options(**JSON_OPTIONS, compression="gzip", path=self._files)

    def read(self) -> DataFrame:
        return read_json(self.folder.spark, [self._files], FILINGS_SCHEMA)

    @property
    def _files(self) -> str:
        return (self.folder / "raw.json").path


class PreferredVersions(StreamJob):
    """Maintains the preferred row for each application from a stream of deliveries with ``batch_no``.

    The current preferred row is held in streaming state, so micro-batches never read the stored table.
    """

    def __init__(self, folder: Location):
        super().__init__(folder)
        self._table = UpsertTable(folder / "preferred", [APPLICATION_COL])

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        preferred_row = max_by(
            struct(*stream.columns), DELIVERY_PREFERENCE.merit(stream)
        )
        preferred_df = (
            stream.filter(DELIVERY_PREFERENCE.eligible)
            .groupBy(APPLICATION_COL)
            .agg(preferred_row.alias("row"))
        )
        return create_upsert_writer(self._table, preferred_df.select("row.*"))

    def read(self) -> DataFrame:
        return self._table.read()


class MonthlySummaries(StreamJob):
    """Maintains each funding year's monthly summary, retracting rows superseded by amendments."""

    def __init__(self, folder: Location):
        super().__init__(folder)
        self._store = PreferredRowStore(folder / "counted", FEED_PREFERENCE)
        self._summary = IncrementalSummary(folder / "summary", self._store, [YEAR_COL])

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._store.merge(str(batch_id), batch_df)
            self._summary.catch_up()

        required_columns = dict.fromkeys(
            [APPLICATION_COL, *FEED_PREFERENCE.columns, *CHANGE_TRACKING_FIELDS]
        )
        return stream.select(*required_columns).writeStream.foreachBatch(process_batch)

    def read(self) -> DataFrame:
        return self._summary.read()


class UpdateClassifier(StreamJob):
    """Classifies each incoming record against a static table of preferred rows.

    The ``verdict`` column is one of ignored (ineligible version), new, resent, newer or stale.
    """

    def __init__(self, folder: Location, published: DataFrame):
        super().__init__(folder)
        self._verdicts = Journal(folder / "verdicts")
        self._stored = published.select(
            APPLICATION_COL,
            col("row_id").alias("stored_row_id"),
            FEED_PREFERENCE.merit(published).alias("stored_merit"),
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        updates = stream.select("batch_no", APPLICATION_COL, *FEED_PREFERENCE.columns)
        unique_updates = deduplicate_stream(updates, ["row_id", "batch_no"])
        return create_idempotent_writer(
            unique_updates, self.folder, self._verdicts.entries, self._judge
        )

    def read(self) -> DataFrame:
        return self._verdicts.read()

    def _judge(self, batch_id: str, batch_df: DataFrame) -> None:
        classification = (
            when(FEED_PREFERENCE.priority.isNull(), "ignored")
            .when(col("stored_row_id").isNull(), "new")
            .when(col("row_id") == col("stored_row_id"), "resent")
            .when(FEED_PREFERENCE.merit(batch_df) > col("stored_merit"), "newer")
            .otherwise("stale")
        )
        joined_df = salted_lookup_join(
            batch_df, self._stored, find_hot_keys(batch_df, APPLICATION_COL), "left"
        )
        self._verdicts.append(
            batch_id,
            joined_df.select(
                "row_id",
                "batch_no",
                APPLICATION_COL,
                "stored_row_id",
                classification.alias("verdict"),
            ),
        )
