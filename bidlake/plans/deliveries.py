"""Incremental updates of the preferred rows and the monthly summary from feed deliveries.

Each delivery writes only the applications that changed, along with the previous row for each. These
change records serve as the upserts to the stored table, the change log for consumers, and the input
that a summary uses to retract the contributions of replaced rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, when, xxhash64

from bidlake.functions.dates import certified_month
from bidlake.functions.numbers import exact_sum, services_requested
from bidlake.operators.batches import union_by_name
from bidlake.operators.monthly import average_services
from bidlake.operators.versions import DELIVERY_PREFERENCE, MODIFIED_COL, Preference
from bidlake.schema import APPLICATION_COL, REQUEST_COL, YEAR_COL
from bidlake.storage.journal import Journal, UpsertTable
from bidlake.storage.location import Location
from bidlake.storage.scratch import workspace

# Fields required by a table of current filings: ranking columns, status and amounts.
CURRENT_FIELDS = (
    APPLICATION_COL,
    "row_id",
    "batch_no",
    "form_version",
    YEAR_COL,
    "fcc_form_470_status",
    MODIFIED_COL,
    "certified_date_time",
    REQUEST_COL,
    "quantity",
    "entities",
)
# Fields of the previous row that are stored in each change record.
CHANGE_TRACKING_FIELDS = (
    "row_id",
    "form_version",
    YEAR_COL,
    "quantity",
    "entities",
    "certified_date_time",
)

# Maximum delivery row count for which the keys are broadcast, as 8-byte hashes.
_BROADCAST_ROWS = 2_000_000


class PreferredRowStore:
    """A persisted table with the preferred row of every application seen so far."""

    def __init__(
        self, location: Location, preference: Preference = DELIVERY_PREFERENCE
    ):
        self._table = UpsertTable(location, [APPLICATION_COL])
        self._preference = preference

    def applied(self) -> list[str]:
        """Return the labels of the deliveries merged so far, in merge order."""
        return self._table.batches()

    def merge(
        self, label: str, delivery: DataFrame, row_count: int | None = None
    ) -> None:
        """Upsert a delivery's preferred rows. Does nothing if ``label`` has already been merged."""
        applied_labels = self.applied()
        if label in applied_labels:
            return
        incoming_df = delivery.filter(self._preference.eligible)
        candidates = [self._contenders(incoming_df, incoming_df.columns, "offer")]
        if applied_labels:
            existing_df = self._held(
                incoming_df, delivery.count() if row_count is None else row_count
            )
        else:
            existing_df = incoming_df.limit(0)
        candidates.append(self._contenders(existing_df, CHANGE_TRACKING_FIELDS, "held"))
        best_per_side = (
            union_by_name(candidates)
            .groupBy(APPLICATION_COL)
            .agg(*(F.max(side).alias(side) for side in ("offer", "held")))
        )
        should_upsert = col("offer").isNotNull() & (
            col("held").isNull() | (col("offer.merit") > col("held.merit"))
        )
        self._table.upsert(
            label,
            best_per_side.filter(should_upsert).select(
                "offer.row.*", col("held.row").alias("displaced")
            ),
        )

    def read(self) -> DataFrame:
        """Return the current preferred row of each application."""
        return self._table.read().drop("displaced")

    def changes(self, labels: Sequence[str] | None = None) -> DataFrame:
        """Return the rows upserted by the given deliveries; ``displaced`` is null for an insert."""
        return self._table.read_batches(labels)

    def _contenders(
        self, df: DataFrame, columns: Sequence[str], side: str
    ) -> DataFrame:
        candidate = struct(
            self._preference.merit(df).alias("merit"), struct(*columns).alias("row")
        )
        return df.select(APPLICATION_COL, candidate.alias(side))

    def _held(self, incoming_df: DataFrame, row_count: int) -> DataFrame:
        """Return a superset of the current stored rows for the applications in ``incoming_df``.

        Only the buckets containing those applications are read. For a small delivery, a broadcast semi join
        also filters the rows as they are scanned, so only the delivery's applications are shuffled.
        """
        existing_df = self._table.read_unmerged(touching=incoming_df)
        if row_count > _BROADCAST_ROWS:
            return existing_df
        key_hashes = incoming_df.select(xxhash64(APPLICATION_COL).alias("offered"))
        return existing_df.join(
            broadcast(key_hashes),
            xxhash64(APPLICATION_COL) == col("offered"),
            "left_semi",
        )


class IncrementalSummary:
    """The monthly summary of a :class:`PreferredRowStore`, with a snapshot persisted after each delivery."""

    def __init__(
        self,
        location: Location,
        store: PreferredRowStore,
        group_cols: Sequence[str] = (),
    ):
        self._journal = Journal(location)
        self._store = store
        self._by = list(group_cols)

    def catch_up(self) -> None:
        """Apply the changes from each delivery that is in the store but not yet in the summary."""
        applied_labels = list(self._journal.entries())
        for label in self._store.applied()[len(applied_labels) :]:
            changes = self._store.changes([label])
            replaced_df = changes.filter(col("displaced").isNotNull()).select(
                "displaced.*"
            )
            contributions = [
                self._contributions(changes, 1),
                self._contributions(replaced_df, -1),
            ]
            if applied_labels:
                contributions.append(self._journal.read(applied_labels[-1:]))
            totals = (
                union_by_name(contributions)
                .groupBy(*self._by, "month")
                .agg(
                    F.sum("applications").alias("applications"),
                    exact_sum(col("total")).alias("total"),
                )
            )
            self._journal.append(
                label,
                totals.filter("applications > 0").withColumn("delivery", lit(label)),
            )
            applied_labels.append(label)

    def history(self) -> DataFrame:
        """Return the summary snapshot for every ``delivery``."""
        return self._averages(self._journal.read())

    def read(self) -> DataFrame:
        """Return the summary as of the latest delivery."""
        return self._averages(
            self._journal.read(list(self._journal.entries())[-1:])
        ).drop("delivery")

    def _contributions(self, df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            *self._by,
            certified_month().alias("month"),
            lit(sign).alias("applications"),
            (services_requested() * sign).alias("total"),
        )

    def _averages(self, totals: DataFrame) -> DataFrame:
        average = average_services(col("total"), col("applications"))
        return totals.select("delivery", *self._by, "month", "applications", average)


def merge_deliveries(store: PreferredRowStore, deliveries: DataFrame) -> None:
    """Merge pending deliveries into the store, one at a time in ascending ``batch_no`` order.

    After an interruption, calling this again resumes from the first unmerged delivery.
    """
    spark = deliveries.sparkSession
    is_pending = ~col("batch_no").cast("string").isin(store.applied())
    with workspace(spark) as staging_dir:
        # Stage the deliveries partitioned by batch in a single scan, so each merge reads only its own partition.
        deliveries.filter(is_pending).write.partitionBy("batch_no").parquet(
            staging_dir.path
        )
        staged_df = (
            spark.read.schema(deliveries.schema)
            .parquet(staging_dir.path)
            .select(*deliveries.columns)
        )
        for batch_no, row_count in sorted(
            staged_df.groupBy("batch_no").count().collect()
        ):
            store.merge(
                str(batch_no), staged_df.filter(col("batch_no") == batch_no), row_count
            )
    if not store.applied():
        # Create an empty table so readers see the expected schema even when there are no deliveries.
        store.merge("empty", deliveries)


def build_change_log(store: PreferredRowStore) -> DataFrame:
    """Return every insert and update in the store, with the old and new row ID, version and quantity."""
    old_new_cols = (
        column
        for name in ("row_id", "form_version", "quantity")
        for column in (
            col("displaced")[name].alias(f"old_{name}"),
            col(name).alias(f"new_{name}"),
        )
    )
    change_type = when(col("displaced").isNull(), "insert").otherwise("update")
    return store.changes().select(
        "batch_no", APPLICATION_COL, change_type.alias("change_type"), *old_new_cols
    )
