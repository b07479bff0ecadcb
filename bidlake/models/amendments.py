"""Predict the probability that an original filing will be amended."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, lit, log, substring

from bidlake.operators.versions import FEED_PREFERENCE
from bidlake.schema import APPLICATION_COL, YEAR_COL, document_url
from bidlake.storage.scratch import materialize

_FEATURES = ["size", "has_document", "outside_contact"]


def predict_amendment_risk(filings_df: DataFrame, scoring_year: str) -> DataFrame:
    """Return the ``amended`` label and its ``probability`` for each application originally filed for ``scoring_year``.

    Fits a logistic regression on applications from all other years. Features come from the original
    rows only: the row count, whether a document is attached, and whether the contact's ZIP code
    differs from the applicant's.
    """
    applications_df = materialize(_build_original_features(filings_df, scoring_year))
    train_df = materialize(
        applications_df.filter(~col("scored")).groupBy("amended", *_FEATURES).count()
    )
    scoring_df = applications_df.filter("scored")
    labels = [row["amended"] for row in train_df.select("amended").distinct().collect()]
    if len(labels) < 2:
        # With fewer than two classes, predict the only observed label, or 0.5 if there is no training data.
        baseline = float(labels[0]) if labels else 0.5
        return scoring_df.select(
            APPLICATION_COL, "amended", lit(baseline).alias("probability")
        )
    assembled_df = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        train_df
    )
    regression = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-5)
    model = regression.fit(
        assembled_df.withColumn("label", col("amended").cast("double"))
    )
    # Score with the coefficients directly: the model references the session, which cannot always be sent to executors.
    terms = (
        col(name).cast("double") * float(weight)
        for name, weight in zip(_FEATURES, model.coefficients)
    )
    probability = F.round(1 / (1 + exp(-sum(terms, model.intercept))), 6)
    return scoring_df.select(
        APPLICATION_COL, "amended", probability.alias("probability")
    )


def _build_original_features(filings_df: DataFrame, scoring_year: str) -> DataFrame:
    is_original = col("form_version") == "Original"

    def any_original_matches(condition: Column) -> Column:
        return count_if(is_original & condition) > 0

    eligible_df = filings_df.filter(
        FEED_PREFERENCE.eligible & col(APPLICATION_COL).isNotNull()
    ).select(
        "row_id",
        APPLICATION_COL,
        "form_version",
        (col(YEAR_COL) == scoring_year).alias("in_year"),
        document_url().isNotNull().alias("documented"),
        (substring("contact_zip", 1, 5) != substring("billed_entity_zip", 1, 5)).alias(
            "elsewhere"
        ),
    )
    return (
        eligible_df.distinct()
        .groupBy(APPLICATION_COL)
        .agg(
            any_original_matches(col("in_year")).alias("scored"),
            (count_if(~is_original) > 0).alias("amended"),
            F.round(log(count_if(is_original)), 1).alias("size"),
            any_original_matches(col("documented")).alias("has_document"),
            any_original_matches(col("elsewhere")).alias("outside_contact"),
        )
        .filter(col("size").isNotNull())
    )
