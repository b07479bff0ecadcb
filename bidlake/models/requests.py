"""Models that predict a service request's type and quantity."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher, IndexToString, RFormula, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    concat_ws,
    count,
    exp,
    floor,
    greatest,
    ifnull,
    least,
    lit,
    log,
    log2,
    trim,
    when,
)

from bidlake.errors import NoTrainingDataError
from bidlake.functions.capacity import megabits
from bidlake.functions.numbers import whole_number
from bidlake.functions.text import ascii_lower, null_if_blank
from bidlake.operators.skew import find_hot_keys_by_count, salted_lookup_join
from bidlake.schema import YEAR_COL
from bidlake.storage.scratch import materialize

_MAX_INT = 2**31 - 1


def predict_types(filings_df: DataFrame, held_out_year: str) -> DataFrame:
    """Return ``predicted_type`` and ``confidence`` for rows that are in the held-out year or have no type.

    Fits naive Bayes on log-bucketed request amounts, using labelled rows from all other years.
    Missing and invalid inputs are encoded as their own category, so they also carry signal.
    """
    # Cross correlated features so that naive Bayes does not double-count them.
    features = {
        "category": _cross_features(col("service_category")),
        "amounts": _cross_features(
            _log2_bucket("quantity", 1), _log2_bucket("entities", 1)
        ),
        "capacity": _cross_features(
            _log2_bucket("minimum", 1),
            when(col("minimum").isNull(), _log2_bucket("maximum", 1)),
        ),
    }
    requests_df = _prepare_requests(filings_df, held_out_year).withColumns(features)
    is_training = col("service_type").isNotNull() & ~col("held_out")
    counts_df = _aggregate_by_features(
        requests_df, is_training, [*features, "service_type"]
    )
    train_df = counts_df.filter("learned")
    indexer = StringIndexer(
        inputCol="service_type", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    model = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=list(features), outputCol="features", numFeatures=1 << 14
            ),
            NaiveBayes(smoothing=0.01, weightCol="count"),
            IndexToString(
                inputCol="prediction", outputCol="predicted_type", labels=indexer.labels
            ),
        ]
    ).fit(indexer.transform(train_df))
    confidence = F.round(array_max(vector_to_array(col("probability"))), 6).alias(
        "confidence"
    )
    predictions_df = _score_requests(
        requests_df.filter(~is_training),
        counts_df,
        model,
        list(features),
        "predicted_type",
        confidence,
    )
    return predictions_df.select(
        "row_id", "service_type", "predicted_type", "confidence"
    )


def estimate_quantities(filings_df: DataFrame, held_out_year: str) -> DataFrame:
    """Return ``estimated_quantity`` for rows that are in the held-out year or have no valid quantity.

    Quantities span orders of magnitude, so this fits a log-log regression on entity count and
    capacity, using valid rows from all other years. Each service type has its own coefficients,
    so the heterogeneous untyped rows cannot bias the other types.
    """
    buckets = {
        "entities": _log2_bucket("entities", 4),
        "capacity": coalesce(_log2_bucket("minimum", 1), _log2_bucket("maximum", 1)),
    }
    # When the type is missing, use the category and the presence of a capacity as a proxy.
    fallback_type = _cross_features(
        col("service_category"), buckets["capacity"].isNull()
    )
    numeric_features = {
        f"{name}_size": ifnull(bucket, lit(0)) for name, bucket in buckets.items()
    }
    numeric_features |= {
        f"{name}_missing": bucket.isNull().cast("int")
        for name, bucket in buckets.items()
    }
    features = {
        "kind": coalesce(
            ascii_lower(null_if_blank(trim("service_type"))), fallback_type
        ),
        **numeric_features,
    }
    known_quantity = when(col("quantity") >= 1, col("quantity"))
    requests_df = _prepare_requests(filings_df, held_out_year).withColumns(
        {"known_quantity": known_quantity, **features}
    )
    is_training = col("known_quantity").isNotNull() & ~col("held_out")
    # Use integer ten-thousandths for deterministic sums; floating-point addition is order-dependent.
    mean_log_quantity = (
        F.sum((log("known_quantity") * 1e4).cast("bigint")) / count("*") / 1e4
    )
    counts_df = _aggregate_by_features(
        requests_df, is_training, list(features), mean_log_quantity.alias("label")
    )
    formula = "label ~ kind + " + " + ".join(
        f"kind:{name}" for name in numeric_features
    )
    model = Pipeline(
        stages=[
            RFormula(
                formula=formula,
                handleInvalid="keep",
                stringIndexerOrderType="alphabetAsc",
            ),
            LinearRegression(weightCol="count", regParam=1e-3),
        ]
    ).fit(counts_df.filter("learned"))
    # Coefficients fitted on few rows can extrapolate badly, so clip predictions to the largest training label.
    (max_label,) = counts_df.filter("learned").agg(F.max("label")).first()
    clipped_prediction = greatest(
        least(F.round("prediction", 4), lit(max_label)), lit(0.0)
    )
    estimate = F.round(exp(clipped_prediction), 2).alias("estimated_quantity")
    predictions_df = _score_requests(
        requests_df.filter(~is_training), counts_df, model, list(features), estimate
    )
    return predictions_df.select("row_id", "known_quantity", "estimated_quantity")


def _prepare_requests(filings_df: DataFrame, held_out_year: str) -> DataFrame:
    """Return deduplicated requests with their amounts parsed as numbers."""
    return filings_df.select(
        "row_id",
        "service_type",
        "service_category",
        col(YEAR_COL).eqNullSafe(held_out_year).alias("held_out"),
        *(whole_number(col(name)).alias(name) for name in ("quantity", "entities")),
        *(
            megabits(col(f"{bound}_capacity")).alias(bound)
            for bound in ("minimum", "maximum")
        ),
    ).distinct()


def _aggregate_by_features(
    requests_df: DataFrame,
    is_training: Column,
    columns: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Materialize the request ``count`` and ``aggregates``, grouped by ``columns`` and the training flag ``learned``."""
    grouped = requests_df.groupBy(is_training.alias("learned"), *columns)
    counts_df = materialize(grouped.agg(count("*").alias("count"), *aggregates))
    if counts_df.filter("learned").isEmpty():
        raise NoTrainingDataError(
            "No row outside the held-out year has the value that is to be learned."
        )
    return counts_df


def _score_requests(
    requests_df: DataFrame,
    counts_df: DataFrame,
    model: PipelineModel,
    features: Sequence[str],
    *outputs: Column | str,
) -> DataFrame:
    """Score each distinct feature combination once and join the predictions back to the requests."""
    scoring_df = counts_df.filter(~col("learned"))
    predictions_df = model.transform(scoring_df.select(*features).distinct()).select(
        *features, *outputs
    )
    return salted_lookup_join(
        requests_df,
        predictions_df,
        find_hot_keys_by_count(scoring_df, *features),
        "left",
    )


def _log2_bucket(column: str, buckets_per_doubling: int) -> Column:
    """Bucket a column on a log2 scale, returning null unless the value is positive."""
    return when(
        col(column) > 0,
        floor(log2(least(column, lit(_MAX_INT))) * buckets_per_doubling),
    )


def _cross_features(*values: Column) -> Column:
    return concat_ws(
        "/", *(ifnull(value.cast("string"), lit("none")) for value in values)
    )
