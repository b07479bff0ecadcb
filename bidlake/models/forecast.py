"""Forecast monthly application counts by state."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    ceil,
    col,
    floor,
    get,
    lit,
    month,
    pmod,
    posexplode,
    when,
    year,
)

from bidlake.functions.dates import iso_date
from bidlake.operators.versions import deduplicate_by_preference
from bidlake.schema import STATE_COL
from bidlake.storage.scratch import materialize

# Exponential decay factor: a season's weight relative to the following season.
_DECAY = 0.8


def forecast_season(
    filings_df: DataFrame, start: date, damping: float = 1.0
) -> DataFrame:
    """Return actual and forecast counts for the twelve months from ``start``, for each state with earlier filings.

    A single state's monthly count is too noisy to extrapolate. Instead, the forecast multiplies
    three more stable estimates, all from data before ``start``: the state's share of all applications,
    the month's share of a season, and the last season's total scaled by a growth factor. That factor
    is the last season's growth raised to ``damping``; values below 1 dampen the trend.
    """
    certified_date = iso_date(col("certified_date_time"))
    month_offset = (
        (year(certified_date) - start.year) * 12 + month(certified_date) - start.month
    )
    counts_df = materialize(
        deduplicate_by_preference(filings_df)
        .select(STATE_COL, month_offset.alias("months_on"))
        .filter(col(STATE_COL).isNotNull() & (col("months_on") < 12))
        .groupBy(
            STATE_COL,
            floor(col("months_on") / 12).alias("season"),
            pmod("months_on", lit(12)).alias("step"),
        )
        .count()
    )
    is_past = col("season") < 0
    count = col("count")
    # Use integer thousandths for deterministic sums; floating-point addition is order-dependent.
    weight = when(
        is_past, count * ceil(1000 * F.pow(lit(_DECAY), -col("season") - 1))
    ).otherwise(0)
    totals = counts_df.agg(
        array(
            *(
                F.sum(when(col("step") == step, weight).otherwise(0))
                for step in range(12)
            )
        ).alias("steps"),
        *(
            F.sum(when(col("season") == -n, count).otherwise(0)).alias(f"season_{n}")
            for n in (1, 2)
        ),
    ).first()
    monthly_factors = _forecast_per_weight(
        totals["steps"], totals["season_1"], totals["season_2"], damping
    )
    actuals = (
        F.sum(when(~is_past & (col("step") == step), count).otherwise(0))
        for step in range(12)
    )
    return (
        counts_df.groupBy(STATE_COL)
        .agg(F.sum(weight).alias("weight"), array(*actuals).alias("actuals"))
        .filter("weight > 0")
        .select(STATE_COL, "weight", posexplode("actuals").alias("step", "actual"))
        .select(
            STATE_COL,
            add_months(lit(start.replace(day=1)), col("step")).alias("month_start"),
            "actual",
            F.round(col("weight") * get(lit(monthly_factors), col("step")), 4).alias(
                "forecast"
            ),
        )
    )


def _forecast_per_weight(
    monthly_weights: list[int | None],
    last_total: int | None,
    prior_total: int | None,
    damping: float,
) -> list[float]:
    """Return the expected applications per unit of state weight for each month of the season."""
    total_weight = sum(weight or 0 for weight in monthly_weights)
    if not total_weight:
        return [0.0] * 12
    growth = (last_total / prior_total) ** damping if prior_total else 1.0
    return [
        last_total * growth * weight / total_weight**2 for weight in monthly_weights
    ]
