"""Cluster applicants by filing behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    count_distinct,
    count_if,
    lit,
    log1p,
    stddev_pop,
)

from bidlake.schema import APPLICANT_COL, APPLICATION_COL
from bidlake.storage.scratch import materialize

_FEATURE_COLS = ["axis_0", "axis_1", "axis_2", "axis_3"]
# When fitting centroids, points that are equal at this precision are merged into one weighted point.
_DECIMAL_PLACES = 2
_POINTS_PER_TASK = 10_000
_MAX_TASKS = 4096


def segment_applicants(filings_df: DataFrame, num_segments: int = 6) -> DataFrame:
    """Return each applicant's filing features and ``segment``, assigned by k-means on the standardised features.

    Segments are numbered in order of filing volume.
    """
    features_df = materialize(_build_applicant_features(filings_df))
    scaled_df = features_df.withColumns(_standardise_features(features_df))
    centroids = _fit_centroids(
        scaled_df,
        num_segments,
        partitions=min(1 + features_df.count() // _POINTS_PER_TASK, _MAX_TASKS),
    )
    distances = array(
        *(
            sum(
                (F.col(name) - coord) ** 2
                for name, coord in zip(_FEATURE_COLS, centroid)
            )
            for centroid in centroids
        )
    )
    nearest_index = array_position(distances, array_min(distances)) - 1
    return scaled_df.select(
        *features_df.columns, nearest_index.cast("int").alias("segment")
    )


def _build_applicant_features(filings_df: DataFrame) -> DataFrame:
    flags = {
        "category1_share": F.col("service_category") == "Category 1",
        "current_share": F.col("form_version") == "Current",
    }
    return (
        filings_df.filter(F.col(APPLICANT_COL).isNotNull())
        .select(
            "row_id",
            APPLICANT_COL,
            APPLICATION_COL,
            *(flag.alias(name) for name, flag in flags.items()),
        )
        .distinct()
        .groupBy(APPLICANT_COL)
        .agg(
            count_distinct(APPLICATION_COL).alias("applications"),
            count("*").alias("row_count"),
            *((count_if(name) / count("*")).alias(name) for name in flags),
        )
    )


def _standardise_features(features_df: DataFrame) -> dict[str, Column]:
    features = [
        log1p("applications"),
        log1p("row_count"),
        F.col("category1_share"),
        F.col("current_share"),
    ]
    # Round off floating-point error, which depends on summation order.
    moments = features_df.agg(
        *(array(F.round(avg(col), 9), F.round(stddev_pop(col), 9)) for col in features)
    ).first()
    return {
        name: (feature - mean) / stddev if stddev else lit(0.0)
        for name, feature, (mean, stddev) in zip(_FEATURE_COLS, features, moments)
    }


def _fit_centroids(
    scaled_df: DataFrame, num_segments: int, partitions: int
) -> list[list[float]]:
    train_df = scaled_df.groupBy(
        *(F.round(name, _DECIMAL_PLACES).alias(name) for name in _FEATURE_COLS)
    ).count()
    # Initial centroids are sampled by row position, so partitioning and ordering must depend only on the data.
    train_df = train_df.repartition(partitions, *_FEATURE_COLS).sortWithinPartitions(
        *_FEATURE_COLS
    )
    train_df = (
        VectorAssembler(inputCols=_FEATURE_COLS, outputCol="features")
        .transform(train_df)
        .persist()
    )
    try:
        if train_df.count() > num_segments:
            k_means = KMeans(
                k=num_segments, seed=0, weightCol="count", maxIter=100, tol=5e-3
            )
            centroids = k_means.fit(train_df).clusterCenters()
        else:
            centroids = train_df.select(*_FEATURE_COLS).collect() or [
                [0.0] * len(_FEATURE_COLS)
            ]
    finally:
        train_df.unpersist()
    return sorted(
        [round(float(coord), 9) for coord in centroid] for centroid in centroids
    )
