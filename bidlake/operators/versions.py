"""Ranking and deduplication of application versions.

The feed repeats an application for every revision and service request. Nearly every job starts by
deduplicating it to one preferred row, or to the requests of the preferred revision.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bitwise_not,
    coalesce,
    col,
    concat,
    desc_nulls_last,
    lit,
    struct,
    translate,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StringType

from bidlake.operators.ordered import first_value, with_window_measures, long_row_number
from bidlake.operators.skew import find_hot_keys, with_key_aggregates
from bidlake.schema import APPLICATION_COL, REQUEST_COL

MODIFIED_COL = "last_modified_date_time"


@dataclass(frozen=True)
class TieBreak:
    """A tie-break column, sorted ascending unless ``greatest`` is set. Nulls always sort last."""

    column: str
    greatest: bool = False


@dataclass(frozen=True)
class Preference:
    """The eligible versions in priority order, and the tie-breaks for rows of the same version."""

    tie_breaks: tuple[TieBreak, ...]
    column: str = "form_version"
    versions: tuple[str, ...] = ("Current", "Original")

    def then(self, *tie_breaks: TieBreak) -> "Preference":
        """Return a copy of this preference with ``tie_breaks`` appended."""
        return replace(self, tie_breaks=self.tie_breaks + tie_breaks)

    @property
    def columns(self) -> list[str]:
        """The columns used for ranking."""
        return [self.column, *(tie_break.column for tie_break in self.tie_breaks)]

    @property
    def eligible(self) -> Column:
        """Whether a row's version exactly matches one of ``versions``; null for a null version."""
        return col(self.column).isin(*self.versions)

    @property
    def priority(self) -> Column:
        """The version's priority, starting at 1 for the most preferred; null for an ineligible version."""
        version = col(self.column)
        return coalesce(
            *(when(version == v, rank) for rank, v in enumerate(self.versions, start=1))
        )

    @property
    def order(self) -> list[Column]:
        """A sort order that puts the preferred row first."""
        return [self.priority.asc()] + [
            desc_nulls_last(tie.column) if tie.greatest else asc_nulls_last(tie.column)
            for tie in self.tie_breaks
        ]

    def merit(self, df: DataFrame) -> Column:
        """Return a struct sort key that is greatest for the preferred row, for use with ``max``."""
        column_types = {field.name: field.dataType for field in df.schema}
        sort_keys = [-self.priority] + [
            (
                col(tie.column)
                if tie.greatest
                else _invert_sort_key(col(tie.column), column_types[tie.column])
            )
            for tie in self.tie_breaks
        ]
        return struct(
            *(sort_key.alias(f"part_{i}") for i, sort_key in enumerate(sort_keys))
        )


LATEST_REVISION = Preference(
    (TieBreak(MODIFIED_COL, greatest=True), TieBreak(REQUEST_COL))
)
FEED_PREFERENCE = LATEST_REVISION.then(TieBreak("row_id"))
# A redelivered record must not replace the copy from its first delivery.
DELIVERY_PREFERENCE = FEED_PREFERENCE.then(TieBreak("batch_no"))


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their row number in ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``limit``
    rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1, "_first").drop("_first")


def deduplicate_by_preference(
    df: DataFrame,
    keys: Sequence[str] = (APPLICATION_COL,),
    preference: Preference = FEED_PREFERENCE,
) -> DataFrame:
    """Return the preferred row per key. Null is a valid key, and keys with no eligible row are dropped."""
    return first_row_per_key(df.filter(preference.eligible), keys, preference.order)


def rank_versions(filings: DataFrame) -> DataFrame:
    """Rank each application's eligible rows by preference, and add the top-ranked row's ID to each."""
    eligible_df = filings.filter(FEED_PREFERENCE.eligible).select(
        APPLICATION_COL, *FEED_PREFERENCE.columns
    )
    ranked_df = with_window_measures(
        eligible_df,
        find_hot_keys(eligible_df, APPLICATION_COL),
        FEED_PREFERENCE.order,
        {"version_rank": long_row_number(), "winner_row_id": first_value("row_id")},
        distinct=True,
    )
    return ranked_df.select(
        "row_id",
        APPLICATION_COL,
        "form_version",
        FEED_PREFERENCE.priority.alias("priority"),
        "version_rank",
        "winner_row_id",
    )


def live_requests(filings: DataFrame) -> DataFrame:
    """Return one row per service request in each application's latest preferred revision."""
    eligible_df = filings.filter(FEED_PREFERENCE.eligible)
    revision = struct((-FEED_PREFERENCE.priority).alias("standing"), MODIFIED_COL)

    def select_latest_requests(df: DataFrame) -> DataFrame:
        latest_df = df.filter(revision == col("_latest")).drop("_latest")
        return first_row_per_key(latest_df, [APPLICATION_COL, REQUEST_COL], ["row_id"])

    hot_keys = find_hot_keys(eligible_df, APPLICATION_COL)
    return with_key_aggregates(
        eligible_df, hot_keys, {"_latest": F.max(revision)}, select_latest_requests
    )


def _invert_sort_key(value: Column, data_type: DataType) -> Column:
    """Return a key that sorts in the reverse order of ``value``. Nulls are preserved."""
    if isinstance(data_type, StringType):
        # Complementing the bytes reverses the order; the trailing G sorts a prefix after the longer string.
        return concat(
            translate(F.hex(value), "0123456789ABCDEF", "FEDCBA9876543210"), lit("G")
        )
    return bitwise_not(value) if isinstance(data_type, IntegralType) else -value
